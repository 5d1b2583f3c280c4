"""Encode text to SentencePiece token ids and decode token ids back to text.

Texts are stored once in dictionary-encoded *blocks*: a list of distinct words, plus each text as indices (slots)
into that list. Only the dictionaries are shuffled, to and from lattice segmentation. Blocks are stored in a
bucketed table, so they can be joined to their segmented words without being shuffled themselves.
"""

import math
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from cartsignal.llm.batches import (
    sizes_to_offsets,
    split_text_batches,
    release_memory_after,
    to_bytes,
    to_lists,
)
from cartsignal.llm.frames import columns_except
from cartsignal.llm.lattice import id_type, segment_words
from cartsignal.llm.pieces import Vocabulary, WordSplitter
from cartsignal.sources.frames import as_struct
from cartsignal.sources.scratch import new_scratch_path

BLOCK_BYTES = 32 << 20

# Each word is segmented once per this many input partitions, which bounds the list of blocks collected per word.
_PARTITIONS_PER_LEXICON = 256
_WORDS_PER_TASK = 100_000
_BLOCK_BITS = 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` that match the model's own tokenizer, without BOS or EOS tokens.

    Null text yields null and empty text yields an empty array. Duplicate rows and other columns are preserved,
    except an existing ``token_ids`` column. ``block_bytes`` bounds per-task memory and does not affect the result.
    See ``pieces.MAX_WORD_BYTES`` for the handling of very long runs without a word boundary.

    If ``decoded`` is true, also add a new ``text`` column in the same pass, equal to :func:`decode` of the ids.
    """
    # Name the null-text flag "token_ids" so it cannot collide with a passthrough column.
    row_struct = F.struct(
        F.col("text").isNull().alias("token_ids"),
        *columns_except(docs, "text", "token_ids"),
    )
    input_df = docs.select(row_struct.alias("row"), "text")
    row_type = input_df.schema["row"].dataType
    chunk_type = StructType(
        [
            StructField("rows", ArrayType(row_type)),
            *as_struct("offsets array<long>, slots binary"),
        ]
    )
    block_schema = as_struct("block long, n_words long, words array<string>").add(
        "chunks", ArrayType(chunk_type)
    )
    num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = input_df.mapInArrow(
        lambda batches: release_memory_after(
            _pack_blocks(batches, vocabulary, block_bytes)
        ),
        block_schema,
    )
    blocks = _write_bucketed_blocks(packed, num_buckets)

    lexicons = (
        _segment_blocks(blocks, vocabulary)
        .repartition(num_buckets, "block")
        .groupBy("block")
    )
    lexicons = lexicons.agg(F.collect_list("entry").alias("lexicon"))
    output_schema = as_struct("ids array<int>, text string").add("row", row_type)
    encoded = (
        blocks.join(lexicons.hint("merge"), "block", "left")
        .select("chunks", "lexicon")
        .mapInArrow(
            lambda batches: release_memory_after(
                _unpack_blocks(batches, vocabulary, decoded)
            ),
            output_schema,
        )
    )
    has_text = ~F.col("row.token_ids")
    return encoded.select(
        *[F.col("row")[name].alias(name) for name in row_type.names[1:]],
        F.when(has_text, F.col("ids")).alias("token_ids"),
        *[F.when(has_text, F.col("text")).alias("text")] * decoded,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to the normalised form of the original text.

    Null input yields null. BOS and EOS tokens are dropped, out-of-vocabulary ids decode as the unknown token,
    and byte tokens that are not valid UTF-8 become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode(ids, vocabulary)

    return decode_udf(token_ids)


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocabulary.surfaces)),
        flat_ids,
        vocabulary.unknown_id,
    )
    data, offsets = to_bytes(pa.array(vocabulary.surfaces).take(flat_ids))
    offsets = offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    prefix = " " if vocabulary.adds_space else ""
    texts = [
        data[start:end].tobytes().decode(errors="replace").removeprefix(prefix)
        for start, end in pairwise(offsets)
    ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


def _write_bucketed_blocks(blocks: DataFrame, num_buckets: int) -> DataFrame:
    """Write blocks to a scratch table bucketed by block id, read it back, and drop its catalog entry."""
    spark = blocks.sparkSession
    table_name = f"word_blocks_{uuid.uuid4().hex}"
    writer = blocks.write.bucketBy(num_buckets, "block").option("compression", "zstd")
    writer.saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, "word-blocks")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _segment_blocks(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per ``block`` and word. ``entry`` is the word's 4-byte slot followed by its packed token ids."""
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    num_partitions = max(
        math.ceil(total_words / _WORDS_PER_TASK),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    group_keys = ["word", "lexicon"]
    words = (
        blocks.select("block", F.posexplode("words").alias("slot", "word"))
        .withColumn(
            "lexicon",
            F.floor(F.shiftright("block", _BLOCK_BITS) / _PARTITIONS_PER_LEXICON),
        )
        # Lattices are about 30x larger than their words, so Spark must not size these partitions by input size.
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.collect_list(F.struct("block", "slot")).alias("places"))
    )
    segmented = segment_words(words, vocabulary, group_keys, "places").select(
        F.inline("places"), "ids"
    )
    return segmented.select(
        "block", F.concat(F.unhex(F.lpad(F.hex("slot"), 8, "0")), "ids").alias("entry")
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    splitter = WordSplitter(vocabulary)
    block_id = TaskContext.get().partitionId() << _BLOCK_BITS
    buffer = []
    buffered_bytes = 0
    for chunk in split_text_batches(batches):
        words, offsets = splitter.split(chunk["text"])
        # Copy the rows so the source batch can be freed.
        buffer.append(
            (pa.concat_arrays([chunk["row"]]), offsets, words.dictionary_encode())
        )
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= block_bytes:
            yield _build_block(block_id, buffer)
            block_id = block_id + 1
            buffer = []
            buffered_bytes = 0
    if buffer:
        yield _build_block(block_id, buffer)


def _build_block(
    block_id: int, parts: list[tuple[pa.Array, np.ndarray, pa.DictionaryArray]]
) -> pa.RecordBatch:
    """Merge text chunks into one block row. Frequent words get low slots, whose zero high bytes compress well."""
    merged = pa.concat_arrays(
        [words.dictionary for _, _, words in parts]
    ).dictionary_encode()
    word_counts = np.concatenate([np.bincount(words.indices) for _, _, words in parts])
    frequency_order = np.argsort(
        -np.bincount(merged.indices, word_counts), kind="stable"
    )
    slot_lookup = np.argsort(frequency_order).astype("<u4")[merged.indices]

    chunks, start = [], 0
    for rows, offsets, words in parts:
        byte_planes = slot_lookup[start:][words.indices].view(np.uint8).reshape(-1, 4).T
        compressed_slots = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
        columns = [
            _to_single_list(rows),
            _to_single_list(offsets),
            pa.array([compressed_slots]),
        ]
        chunks.append(pa.StructArray.from_arrays(columns, ["rows", "offsets", "slots"]))
        start += len(words.dictionary)
    return pa.record_batch(
        {
            "block": [block_id],
            "n_words": [len(frequency_order)],
            "words": _to_single_list(merged.dictionary.take(frequency_order)),
            "chunks": _to_single_list(pa.concat_arrays(chunks)),
        }
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, decoded: bool
) -> Iterator[pa.RecordBatch]:
    id_dtype = id_type(vocabulary)
    for batch in batches:
        for chunks, lexicon in zip(*batch.columns):
            entries = lexicon.values if lexicon.is_valid else pa.array([], pa.binary())
            entry_slots = to_bytes(pc.binary_slice(entries, 0, 4))[0].view(">u4")
            ids_by_slot = pc.binary_replace_slice(entries, 0, 4, b"").take(
                np.argsort(entry_slots)
            )
            for chunk in chunks:
                offsets = chunk["offsets"].values.to_numpy()
                byte_planes = pa.decompress(
                    chunk["slots"].as_buffer(), 4 * offsets[-1], "zstd"
                )
                slots = (
                    np.frombuffer(byte_planes, np.uint8)
                    .reshape(4, -1)
                    .T.ravel()
                    .view("<u4")
                )
                data, byte_offsets = to_bytes(ids_by_slot.take(slots))
                ids = to_lists(
                    data.view(id_dtype).astype(np.int32),
                    byte_offsets[offsets] // id_dtype.itemsize,
                )
                texts = (
                    _decode(ids, vocabulary)
                    if decoded
                    else pa.nulls(len(ids), pa.string())
                )
                yield pa.record_batch(
                    {"ids": ids, "text": texts, "row": chunk["rows"].values}
                )


def _to_single_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return to_lists(values, np.array([0, len(values)]))
