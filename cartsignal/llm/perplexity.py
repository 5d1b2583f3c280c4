"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1998) over UTF-8 bytes.

Byte n-grams work for any script and bound group sizes during estimation: an n-gram has at most 256 extensions. Each
n-gram's bytes are packed into an integer. The model has two entry types, both keyed by hash:

    p(byte | context) = share(context + byte) + backoff(context) * p(byte | shorter context)
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.batches import (
    iter_chunk_slices,
    coalesce_batches,
    to_bytes,
    to_lists,
)
from cartsignal.llm.frames import columns_except, stage
from cartsignal.llm.language import UNDETERMINED

# Padding for both ends of a text. This byte never occurs in valid UTF-8.
_PAD = b"\xff"
_UNIFORM_PROBABILITY = 1 / 256
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SHARE, _BACKOFF = 0, 1

# Each task pre-aggregates counts over this much text before the shuffle, even if the session's batches are smaller.
_COUNT_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model. ``entries`` is the full table, with columns ``hash``, ``weight`` and ``count``.

    ``head`` broadcasts the most frequent entries as parallel arrays of sorted hashes and their weights.
    ``has_tail`` is true if any entries did not fit in the broadcast.
    """

    order: int
    entries: DataFrame
    head: Broadcast
    has_tail: bool


def language_key() -> Column:
    """Return ``lang`` with nulls mapped to ``UNDETERMINED``, which is treated as a separate language."""
    return F.coalesce("lang", F.lit(UNDETERMINED))


def fit_ngram_model(
    docs_df: DataFrame,
    order: int = 5,
    min_count: int = 2,
    max_broadcast_entries: int = 2_000_000,
) -> NgramModel:
    """Count n-grams over the full ``text`` of every row and fit one model per ``lang``.

    N-grams seen fewer than ``min_count`` times are pruned and their mass goes to shorter contexts, so gibberish does
    not score well just by being in the training corpus. At most ``max_broadcast_entries`` entries (16 bytes each) are
    broadcast. The rest are looked up with joins, so this limit does not affect scores.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must be from 2 to 7")
    texts_df = docs_df.select(language_key().alias("lang"), "text")
    partial_counts_df = texts_df.mapInArrow(
        lambda batches: _count(batches, order), "lang string, gram long, count long"
    )
    counts_df = stage(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
        "ngram-counts",
    )
    entries_df = stage(
        _estimate_model_entries(
            stage(_count_all_orders(counts_df, order), "ngram-orders"), min_count
        ),
        "ngram-model",
    )

    count_bucket = F.floor(F.log2("count"))
    histogram = sorted(entries_df.groupBy(count_bucket).count().collect(), reverse=True)
    n_head_buckets = int(
        np.searchsorted(
            np.cumsum([size for _, size in histogram]),
            max_broadcast_entries,
            side="right",
        )
    )
    head_df = entries_df.filter(
        count_bucket.isin([bucket for bucket, _ in histogram[:n_head_buckets]])
    ).select("hash", "weight")
    hashes, weights = (
        column.to_numpy() for column in head_df.toArrow().sort_by("hash").columns
    )
    head_broadcast = docs_df.sparkSession.sparkContext.broadcast((hashes, weights))
    return NgramModel(
        order, entries_df, head_broadcast, has_tail=n_head_buckets < len(histogram)
    )


def score_perplexity(docs_df: DataFrame, model: NgramModel) -> DataFrame:
    """Replace ``text`` with its total ``bits`` and per-byte ``perplexity`` under the model for its ``lang``.

    Null or empty texts get 0 bits and null perplexity. Languages missing from the model get perplexity 256.
    Duplicate rows are preserved, and existing ``bits`` and ``perplexity`` columns are overwritten.
    """
    order = model.order
    head = model.head
    has_tail = model.has_tail

    @F.arrow_udf("bits double, symbols long, deferred array<long>")
    def score_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return _score_texts(
            texts, seeds.to_numpy(), _SortedHashes(*head.value), order, has_tail
        )

    row = F.struct(*columns_except(docs_df, "text", "bits", "perplexity")).alias("row")
    scored_df = docs_df.select(
        row,
        language_key().alias("lang"),
        score_batch("text", F.xxhash64(language_key())).alias("fit"),
    )
    scored_df = stage(
        scored_df.withColumn("row_id", F.monotonically_increasing_id()), "perplexities"
    )
    bits = F.col("fit.bits")
    if has_tail:
        scored_df = scored_df.join(
            _score_deferred_ngrams(scored_df, model), "row_id", "left"
        )
        bits += F.coalesce("deferred_bits", F.lit(0.0))
    perplexity = F.pow(2.0, F.try_divide(bits, "fit.symbols"))
    return scored_df.select("row.*", bits.alias("bits"), perplexity.alias("perplexity"))


def _count_all_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Derive counts for every order. For lower orders, ``adjusted`` is the number of distinct preceding bytes."""
    modulus = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * F.col("n"))
    suffixes_df = counts_df.withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(order)))
    ).withColumns(
        {
            "gram": F.col("gram") % modulus,
            "before": F.call_function("div", F.col("gram"), modulus) % 256,
        }
    )
    ngrams_df = suffixes_df.groupBy("lang", "n", "gram").agg(
        F.sum("count").alias("count"), F.count_distinct("before").alias("adjusted")
    )
    return ngrams_df.withColumn(
        "adjusted",
        F.when(F.col("n") == order, F.col("count")).otherwise(F.col("adjusted")),
    )


def _estimate_discounts(ngrams_df: DataFrame) -> DataFrame:
    """Estimate discounts for adjusted counts 1, 2 and 3+, falling back to defaults if sparse data makes them invalid."""
    count_of_counts = {k: F.count_if(F.col("adjusted") == k) for k in range(1, 5)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = F.array(
        *(
            k
            - (k + 1) * ratio * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
            for k in range(1, 4)
        )
    )
    is_valid = (count_of_counts[4] > 0) & F.forall(
        estimates, lambda discount: discount > 0
    )
    discounts = F.when(is_valid, estimates).otherwise(F.lit(list(_FALLBACK_DISCOUNTS)))
    return stage(
        ngrams_df.groupBy("lang", "n").agg(discounts.alias("discounts")),
        "ngram-discounts",
    )


def _estimate_model_entries(ngrams_df: DataFrame, min_count: int) -> DataFrame:
    context = F.shiftright("gram", 8)
    context_window = Window.partitionBy("lang", "n", "context")
    discounted_count = F.col("adjusted") - F.element_at(
        "discounts", F.least("adjusted", F.lit(3)).cast("int")
    )
    shares_df = (
        ngrams_df.join(_estimate_discounts(ngrams_df), ["lang", "n"])
        .withColumn("context", context)
        .withColumn("share", discounted_count / F.sum("adjusted").over(context_window))
        .filter(F.col("count") >= min_count)
    )

    def build_entry(
        entry_type: int, ngram_col: str, weight: Column, count: Column
    ) -> Column:
        key = _hash_ngram(entry_type, F.col("n"), F.col(ngram_col))
        return F.struct(key.alias("hash"), weight.alias("weight"), count.alias("count"))

    share_entries = F.collect_list(
        build_entry(_SHARE, "gram", F.col("share"), F.col("count"))
    )
    backoff_entry = build_entry(_BACKOFF, "context", 1 - F.sum("share"), F.sum("count"))
    contexts_df = shares_df.groupBy("lang", "n", "context").agg(
        F.array_append(share_entries, backoff_entry).alias("entries")
    )
    return contexts_df.select(F.inline("entries"))


def _hash_ngram(entry_type: int, n: Column, ngram: Column) -> Column:
    return F.xxhash64(
        "lang", F.shiftleft((2 * n + entry_type).cast("long"), 56) + ngram
    )


def _score_deferred_ngrams(scored_df: DataFrame, model: NgramModel) -> DataFrame:
    """Sum, per row, the bits of n-grams that are too rare to be in the broadcast arrays."""
    occurrences_df = scored_df.select(
        "row_id", "lang", F.explode("fit.deferred").alias("gram")
    )
    probabilities_df = _with_probabilities(
        stage(occurrences_df.select("lang", "gram").distinct(), "rare-ngrams"),
        model,
        model.order,
    )
    return (
        occurrences_df.join(probabilities_df, ["lang", "gram"])
        .groupBy("row_id")
        .agg(F.sum(-F.log2("p")).alias("deferred_bits"))
    )


def _with_probabilities(ngrams_df: DataFrame, model: NgramModel, n: int) -> DataFrame:
    """Add probability ``p`` to distinct n-grams. Joining one order at a time limits skew to 256 rows per join key."""
    if n == 0:
        return ngrams_df.withColumn("p", F.lit(_UNIFORM_PROBABILITY))
    ngrams_df = ngrams_df.withColumn("suffix", F.col("gram") % 256 ** (n - 1))
    lower_order_df = _with_probabilities(
        ngrams_df.select("lang", F.col("suffix").alias("gram")).distinct(), model, n - 1
    )
    ngrams_df = ngrams_df.join(
        lower_order_df.withColumnRenamed("gram", "suffix"), ["lang", "suffix"]
    )
    for weight_col, entry_type, key in (
        ("share", _SHARE, F.col("gram")),
        ("backoff", _BACKOFF, F.shiftright("gram", 8)),
    ):
        weights_df = model.entries.select("hash", F.col("weight").alias(weight_col))
        ngrams_df = ngrams_df.withColumn(
            "hash", _hash_ngram(entry_type, F.lit(n), key)
        ).join(weights_df, "hash", "left")
    p = F.coalesce("share", F.lit(0.0)) + F.coalesce("backoff", F.lit(1.0)) * F.col("p")
    return ngrams_df.select("lang", "gram", p.alias("p"))


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the padded texts, and the text boundary offsets."""
    data, offsets = to_bytes(texts, _PAD * (order - 1))
    byte_windows = np.ndarray(len(data), ">i8", _PAD * 7 + data.tobytes(), strides=(1,))
    return byte_windows & (256**order - 1), offsets


def _chunk_by_language(
    texts: pa.Array, languages: np.ndarray
) -> Iterator[tuple[object, list[np.ndarray]]]:
    """Yield each language with the indices of its non-empty rows, split into chunks."""
    is_non_empty = pc.binary_length(texts).fill_null(0).to_numpy() > 0
    for lang in np.unique(languages[is_non_empty]):
        row_indices = np.flatnonzero(is_non_empty & (languages == lang))
        yield lang, [
            row_indices[chunk] for chunk in iter_chunk_slices(texts.take(row_indices))
        ]


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _COUNT_BATCH_BYTES):
        texts = batch["text"]
        for lang, chunks in _chunk_by_language(
            texts, batch["lang"].to_numpy(zero_copy_only=False)
        ):
            chunk_counts = pa.concat_arrays(
                [
                    pc.value_counts(_extract_ngrams(texts.take(row_indices), order)[0])
                    for row_indices in chunks
                ]
            )
            ngrams = chunk_counts.field("values").dictionary_encode()
            counts = np.bincount(ngrams.indices, chunk_counts.field("counts")).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "gram": ngrams.dictionary,
                    "count": counts,
                }
            )


class _SortedHashes:
    """Binary-search lookup table over the model's broadcast entries."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        self.hashes, self.weights = hashes, weights

    def get(
        self,
        seed: np.int64,
        entry_type: int,
        n: int,
        ngrams: np.ndarray,
        default: float,
    ) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(ngrams), default)
        encoded = pc.dictionary_encode(ngrams)
        keys = _xxhash64(
            encoded.dictionary.to_numpy() + ((2 * n + entry_type) << 56), seed
        )
        positions = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(
            self.hashes[positions] == keys, self.weights[positions], default
        )[encoded.indices]


def _score_texts(
    texts: pa.Array, seeds: np.ndarray, head: _SortedHashes, order: int, has_tail: bool
) -> pa.StructArray:
    bits = np.zeros(len(texts))
    symbol_counts = np.zeros(len(texts), np.int64)
    deferred = [pa.array([[]], pa.list_(pa.int64()))]
    deferred_indices = np.zeros(len(texts), np.int64)
    for seed, chunks in _chunk_by_language(texts, seeds):
        for row_indices in chunks:
            ngrams, offsets = _extract_ngrams(texts.take(row_indices), order)
            encoded = pc.dictionary_encode(ngrams)
            distinct_ngrams = encoded.dictionary.to_numpy()
            inverse_indices = encoded.indices.to_numpy()
            p = _UNIFORM_PROBABILITY
            for n in range(1, order + 1):
                suffix = distinct_ngrams % 256**n
                share = head.get(seed, _SHARE, n, suffix, 0.0)
                p = share + head.get(seed, _BACKOFF, n, suffix >> 8, 1.0) * p
            # If an n-gram is in the head, so are its suffixes and contexts, since they are at least as frequent.
            is_rare = (share == 0) & has_tail
            bits[row_indices] = np.add.reduceat(
                np.where(is_rare, 0, -np.log2(p))[inverse_indices], offsets[:-1]
            )
            symbol_counts[row_indices] = np.diff(offsets)
            if has_tail:
                deferred_indices[row_indices] = sum(map(len, deferred)) + np.arange(
                    len(row_indices)
                )
                rare_positions = np.flatnonzero(is_rare[inverse_indices])
                deferred.append(
                    to_lists(
                        ngrams[rare_positions], np.searchsorted(rare_positions, offsets)
                    )
                )
    columns = [
        pa.array(bits),
        pa.array(symbol_counts),
        pa.concat_arrays(deferred).take(deferred_indices),
    ]
    return pa.StructArray.from_arrays(columns, ["bits", "symbols", "deferred"])


# The five primes of the XXH64 hash function.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def _xxhash64(values: np.ndarray, seed: np.int64) -> np.ndarray:
    """Reproduce Spark's ``xxhash64`` for long values, where ``seed`` is the hash of the preceding columns."""
    lane = values.view(np.uint64) * _P2
    state = (lane << 31 | lane >> 33) * _P1 ^ np.uint64(
        (int(seed) + int(_P5) + 8) % 2**64
    )
    state = (state << 27 | state >> 37) * _P1 + _P4
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return (state ^ state >> 32).view(np.int64)
