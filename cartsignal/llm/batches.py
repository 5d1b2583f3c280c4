"""Vectorised helpers for the Arrow batches of text that a task works on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole rows with about ``size`` bytes of text, which bound the memory of the work on them."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *cuts.tolist(), len(texts)])
        if end > start
    )


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut into chunks by the size of their ``text``."""
    return (
        batch[rows] for batch in batches for rows in iter_chunk_slices(batch["text"])
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, with small batches joined until they hold ``size`` bytes."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.nbytes
        if held >= size:
            yield _concat_batches(waiting)
            waiting, held = [], 0
    if waiting:
        yield _concat_batches(waiting)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches(batches) if len(batches) > 1 else batches[0]


def release_memory_after(results: Iterator) -> Iterator:
    """Pass on a task's results, then hand back the memory that its idle worker would otherwise keep."""
    yield from results
    pa.default_memory_pool().release_unused()
    # This pool trims the C heap, where NumPy's freed arrays lie.
    pa.system_memory_pool().release_unused()


def to_bytes(values: pa.Array, suffix: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """All values end to end, each followed by ``suffix``, and the offsets between them. Null counts as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    if suffix:
        values = pc.binary_join_element_wise(values, suffix, b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_member_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of consecutive groups, its group and its position within the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - sizes_to_offsets(sizes)[group]


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sums between consecutive offsets. Empty groups give 0, and hashes wrap around."""
    running = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=running[1:])
    return np.diff(running[offsets])


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def count_occurrences(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element, how many earlier ones have the same keys, and how many have them in all."""
    earlier = np.zeros(len(keys[0]), np.int32)
    total = np.ones(len(keys[0]), np.int32)
    # Most elements are unique. A hash table finds the others, and only those are sorted.
    codes = pc.dictionary_encode(keys[0]).indices.to_numpy()
    suspects = np.flatnonzero(np.bincount(codes)[codes] > 1)
    order = suspects[np.lexsort([key[suspects] for key in keys])]
    changes = (
        np.flatnonzero(np.any([np.diff(key[order]) != 0 for key in keys], axis=0)) + 1
    )
    sizes = np.diff(changes, prepend=0, append=len(order))
    group, earlier[order] = group_member_indices(sizes)
    total[order] = sizes[group]
    return earlier, total


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one scrambling of unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class Words:
    """The words of some texts, numbered across all of them. A word is a run of anything but ASCII white space."""

    def __init__(self, texts: pa.Array):
        # The padding separates the texts, and lets the last word be read eight bytes at a time.
        self.data, self.text_bounds = to_bytes(texts, b" " * 8)
        self.inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.offsets)
        self._hashes = None

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the position within it of every run of ``length`` words."""
        return group_member_indices(np.maximum(self.counts - length + 1, 0))

    def hash_windows(
        self, text: np.ndarray, position: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """64-bit hashes of the given runs of words. A run that reaches past its text ends with the text."""
        if self._hashes is None:
            self._hashes = self._hash_words()
        padded = np.insert(self._hashes, np.repeat(self.offsets[1:], length), 0)
        first = self.offsets[text] + text * length + position
        factors = splitmix64_mix(
            np.arange(1, length + 1, dtype=np.uint64) + np.uint64(seed << 32)
        ) | np.uint64(1)
        total = np.zeros(len(first), np.uint64)
        for step, factor in enumerate(factors):
            total += padded[step:][first] * factor
        return splitmix64_mix(total).view(np.int64)

    def _hash_words(self) -> np.ndarray:
        sizes = self.ends - self.starts
        limbs = (sizes + 7) // 8
        word, nth = group_member_indices(limbs)
        filled = np.minimum(sizes[word] - 8 * nth, 8)
        eight_bytes_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = eight_bytes_at[self.starts[word] + 8 * nth] << (
            64 - 8 * filled
        ).astype(np.uint64)
        return group_sums(
            splitmix64_mix(
                splitmix64_mix(values) + (8 * nth + filled).astype(np.uint64)
            ),
            sizes_to_offsets(limbs),
        )
