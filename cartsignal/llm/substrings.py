"""Passage-level deduplication using anchors sampled with a difference cover.

A difference cover is a set of residues such that any two positions can be shifted onto the cover by a common
offset smaller than the period. Identical windows therefore contain identical *anchors*: shorter word n-grams that
start on the cover. Only anchors are compared across the corpus. Each repeated anchor is then expanded to the
windows that contain it, which are grouped by hash. Occurrences are never compared pairwise.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.batches import (
    Words,
    iter_chunk_slices,
    range_coverage_mask,
    group_sums,
    group_member_indices,
    count_occurrences,
    split_text_batches,
    to_lists,
)
from cartsignal.llm.frames import deduplicate_by_doc_id, columns_except, stage
from cartsignal.sources.frames import as_struct

# Perfect difference sets (Singer, 1938), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would often match by chance, which hurts performance but not correctness.
_MIN_ANCHOR_WORDS = 8

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then start position, and are detected on the original input. Windows are
    compared by 128-bit hash, without normalisation. Whitespace between retained words is preserved.
    Adds ``n_words`` (input word count), ``n_removed`` and ``removed_spans`` (half-open ranges of word positions),
    replacing any existing columns with those names.

    A null text stays null and has no words. Texts shorter than the window are unchanged. Rows with a null ``doc_id``
    are dropped, and the rest are deduplicated by ``doc_id``, keeping the maximum ``text``.
    """
    if window < 1:
        raise ValueError("window must be positive")
    docs = deduplicate_by_doc_id(docs)
    texts = docs.select("doc_id", "text")
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period <= max(window - _MIN_ANCHOR_WORDS + 1, 1)
    )
    anchor_size = window - period + 1
    anchors = stage(
        _find_repeated_anchors(_with_long_ids(texts), anchor_size, period),
        "repeat-positions",
    )
    # Both joins read identical columns within one plan, so Spark reuses a single shuffle of the texts.
    duplicates = _find_duplicate_windows(
        _with_long_ids(texts.join(anchors, "doc_id")), anchor_size, window
    )
    marked_df = texts.join(duplicates, "doc_id", "left")

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_passages(texts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows(texts[rows], positions[rows], window)
                for rows in iter_chunk_slices(texts)
            ]
        )

    passthrough_cols = columns_except(docs, *as_struct(_RESULT_SCHEMA).names)
    row = F.struct(*passthrough_cols).alias("row")
    df = (
        marked_df.join(docs.select("doc_id", row), "doc_id")
        if len(passthrough_cols) > 1
        else marked_df.select("*", row)
    )
    return df.select("row.*", F.inline(F.array(remove_passages("text", "positions"))))


def _with_long_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("doc_id", F.col("doc_id").cast("long"))


def _find_repeated_anchors(
    texts: DataFrame, anchor_size: int, period: int
) -> DataFrame:
    """Return each document's ``positions`` of anchors that occur more than once in the corpus."""
    cover_mask = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            words = Words(chunk["text"])
            text_idx, position = words.windows(anchor_size)
            is_anchor = cover_mask[position % period]
            text_idx = text_idx[is_anchor]
            position = position[is_anchor]
            hashes = words.hash_windows(text_idx, position, anchor_size)
            ranks, counts = count_occurrences(hashes)
            # A negative (bitwise-inverted) position flags an anchor that is duplicated within the chunk.
            yield _places(
                chunk,
                text_idx,
                np.where(counts > 1, ~position, position),
                settled=ranks > 0,
                key=hashes,
            )

    anchors = texts.mapInArrow(hash_anchors, "doc_id long, key long, position int")
    # Sorting by the key alone would make Spark use its radix sort, which reserves more memory per row.
    key_window = Window.partitionBy("key").orderBy("doc_id")
    has_duplicates = (
        F.count("*").over(
            key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        > 1
    )
    repeated = anchors.withColumn("elsewhere", has_duplicates).filter(
        "position < 0 OR elsewhere"
    )
    return _collect_positions_by_document(
        repeated.withColumn(
            "position", F.greatest("position", F.bitwise_not("position"))
        )
    )


def _find_duplicate_windows(
    texts_with_anchors: DataFrame, anchor_size: int, window: int
) -> DataFrame:
    """Return each document's ``positions`` of windows that occur earlier, pruned to a subset with the same coverage."""

    def expand_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches):
            chunk = chunk.sort_by("doc_id")
            words = Words(chunk["text"])
            starts = _to_global_word_indices(words, chunk["positions"])
            has_anchor = range_coverage_mask(
                len(words.starts),
                np.maximum(starts + anchor_size - window, 0),
                starts + 1,
            )
            text_idx, position = words.windows(window)
            is_candidate = has_anchor[words.offsets[text_idx] + position]
            text_idx, position = text_idx[is_candidate], position[is_candidate]
            high, low = (
                words.hash_windows(text_idx, position, window, seed) for seed in (1, 2)
            )
            is_duplicate = count_occurrences(high, low)[0] > 0
            occurrences = _places(
                chunk,
                text_idx,
                position,
                is_duplicate,
                key=high,
                low=pa.array(low, mask=is_duplicate),
            )
            yield occurrences.filter(
                ~_redundant_window_mask(
                    words.offsets[text_idx] + position, is_duplicate, window
                )
            )

    windows = texts_with_anchors.mapInArrow(
        expand_anchors, "doc_id long, key long, low long, position int"
    )
    rank = F.row_number().over(
        Window.partitionBy("key", "low").orderBy("doc_id", "position")
    )
    return _collect_positions_by_document(
        windows.withColumn("rank", rank).filter("low IS NULL OR rank > 1")
    )


def _places(
    chunk: pa.RecordBatch,
    text_idx: np.ndarray,
    position: np.ndarray,
    settled: np.ndarray,
    key: np.ndarray,
    **extra_cols: pa.Array,
) -> pa.RecordBatch:
    """Build one row per occurrence, keyed by its hash ``key``. ``settled`` flags those already seen in the chunk.

    Only the first occurrence in each chunk needs to be compared across chunks. Known duplicates are keyed by
    ``doc_id`` instead, which avoids skew from frequent passages and, unlike a hash, compresses well.
    """
    ids = chunk["doc_id"].take(text_idx)
    # Rows compress best when the columns that change on every row are adjacent.
    columns = {
        "doc_id": ids,
        "key": pc.if_else(settled, ids, key),
        **extra_cols,
        "position": position.astype(np.int32),
    }
    return pa.record_batch(columns)


def _redundant_window_mask(
    starts: np.ndarray, settled: np.ndarray, window: int
) -> np.ndarray:
    """Flag redundant windows in each run of known duplicates; the first, last and every ``window``-th cover the run."""
    is_interior = np.zeros(len(starts), bool)
    is_interior[1:-1] = (
        settled[:-2] & settled[1:-1] & settled[2:] & (starts[2:] - starts[:-2] == 2)
    )
    return is_interior & (starts % window != 0)


def _collect_positions_by_document(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("doc_id").agg(
        F.collect_list("position").alias("positions")
    )


def _to_global_word_indices(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text word positions to indices into the flattened words of all texts."""
    counts = pc.list_value_length(positions).fill_null(0).to_numpy()
    return np.repeat(words.offsets[:-1], counts) + positions.flatten().to_numpy()


def _remove_windows(
    texts: pa.Array, positions: pa.ListArray, window: int
) -> pa.StructArray:
    words = Words(texts)
    window_starts = _to_global_word_indices(words, positions)
    is_removed = range_coverage_mask(
        len(words.starts), window_starts, window_starts + window
    )
    text_idx, position = group_member_indices(words.counts)
    first = np.flatnonzero(is_removed & ((position == 0) | ~np.roll(is_removed, 1)))
    last = np.flatnonzero(
        is_removed & ((np.roll(position, -1) == 0) | ~np.roll(is_removed, -1))
    )
    span_text_idx = text_idx[first]
    spans = pa.StructArray.from_arrays(
        [position[first], position[last] + 1], ["start", "end"]
    )

    # Remove each passage along with its trailing whitespace.
    text_start = words.text_bounds[span_text_idx]
    starts = words.starts[first] - text_start
    ends = np.append(words.starts, len(words.data))[last + 1] - text_start
    span_offsets = np.searchsorted(span_text_idx, np.arange(len(texts) + 1))
    cleaned = texts.cast(pa.binary()).to_pylist()
    for row in np.unique(span_text_idx).tolist():
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        cleaned[row] = b"".join(
            cleaned[row][a:b]
            for a, b in zip([0, *ends[row_spans]], [*starts[row_spans], None])
        )

    columns = {
        "text": pa.array(cleaned, pa.binary()).view(pa.string()),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(group_sums(is_removed, words.offsets)),
        "removed_spans": to_lists(spans, span_offsets),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
