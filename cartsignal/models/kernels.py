"""NumPy kernels that run on each partition during model scoring and training."""

import operator
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reserved for missing values. The bins for non-missing values start after it.
MISSING_BIN = 0

# A stored model: its base score, and per tree the (feature, threshold, missing left, leaf value) of each node.
Model = tuple[float, list[dict[int, tuple]]]

# A split is (feature index, last value bin that goes left, whether missing goes left). A tree under construction
# is a list of levels with one split per node, or None where a node routes all its rows to the left child.
Split = tuple[int, int, bool]
Levels = list[list[Split | None]]

# The next level of a tree, and the gradient and Hessian sums (2 x children) of its child nodes.
SplitChoice = tuple[list[Split | None], np.ndarray]

# A block of cells (aggregated examples with the same bins): bins (features x cells), positive counts,
# example counts, margins and a validation flag.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bool]


def probability(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margins))


def as_arrays(
    names: Sequence[str], columns: Sequence[pa.Array]
) -> dict[str, np.ndarray]:
    """Convert Arrow double columns to NumPy arrays keyed by name. Nulls become NaN."""
    return {
        name: column.to_numpy(zero_copy_only=False)
        for name, column in zip(names, columns)
    }


def margin_terms(
    model: Model, features: Mapping[str, np.ndarray], n_rows: int
) -> Iterator[np.ndarray]:
    """Yield the additive terms of each row's margin: the base score, then its leaf value in each tree."""
    base_score, trees = model
    yield np.full(n_rows, base_score)
    for tree in trees:
        leaves: list[float] = []
        leaf_indices = _leaf_positions(tree, 1, features, leaves)
        yield np.take(leaves, leaf_indices)


def summed_log_loss(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray, clip: float
) -> float:
    """Compute the total log loss, with probabilities clipped to ``[clip, 1 - clip]``."""
    scores = np.clip(probability(margins), clip, 1 - clip)
    return -float(np.sum(positives * np.log(scores) + negatives * np.log(1 - scores)))


def to_blocks(cells: np.ndarray, base_score: float) -> Iterable[Block]:
    """Split a cell matrix into training and validation blocks.

    Its rows are the validation flag, the positive count, the example count and then one row of bins per feature.
    """
    for is_validation in (False, True):
        part = cells[:, cells[0] == is_validation]
        if part.size:
            bins = np.ascontiguousarray(part[3:], dtype=np.uint8)
            yield bins, part[1].astype(float), part[2].astype(float), np.full(
                part.shape[1], base_score
            ), is_validation


def add_trees(block: Block, trees: Sequence[tuple[Levels, np.ndarray]]) -> Block:
    """Return the block with the leaf values of completed trees added to its margins."""
    bins, positives, counts, margins, is_validation = block
    for levels, leaves in trees:
        margins = margins + leaves[_route_to_nodes(bins, levels)]
    return bins, positives, counts, margins, is_validation


def summarise(
    blocks: Iterable[Block], growing: Sequence[Levels], value_bins: int, clip: float
) -> list:
    """Return the validation loss, then each growing tree's gradient and Hessian sums by feature, node and bin."""
    sums = [0.0] * (1 + len(growing))
    for bins, positives, counts, margins, is_validation in blocks:
        if is_validation:
            sums[0] += summed_log_loss(margins, positives, counts - positives, clip)
            continue
        scores = probability(margins)
        grad_hess = (counts * scores - positives, counts * scores * (1 - scores))
        for i, levels in enumerate(growing, start=1):
            n_nodes, n_bins = 1 << len(levels), value_bins + 1
            flat_indices = _route_to_nodes(bins, levels).astype(np.intp) * n_bins + bins
            histograms = [
                [np.bincount(idx, weight, n_nodes * n_bins) for idx in flat_indices]
                for weight in grad_hess
            ]
            sums[i] += np.reshape(histograms, (2, len(bins), n_nodes, n_bins))
    return sums


def add_summaries(
    number: int, numbered: Iterable[tuple[int, list]]
) -> Iterator[tuple[int, list]]:
    """Sum indexed summaries and yield the total keyed by ``number``. Summing in index order keeps fits reproducible."""
    summaries = [summary for _, summary in sorted(numbered, key=lambda pair: pair[0])]
    if summaries:
        yield number, [reduce(operator.add, terms) for terms in zip(*summaries)]


def best_splits(
    sums: np.ndarray, l2_penalty: float, min_leaf_weight: int
) -> SplitChoice:
    """Find each node's highest-gain split from a tree's gradient and Hessian sums by feature, node and bin."""
    # Axes: gradient or Hessian, node, feature, missing value direction, last bin that goes left.
    sums = sums.swapaxes(1, 2)[..., np.newaxis, :]
    non_missing = sums[..., MISSING_BIN + 1 :].cumsum(axis=-1)
    left = np.concatenate(
        [non_missing, non_missing + sums[..., [MISSING_BIN]]], axis=-2
    )
    parent = sums.sum(axis=-1, keepdims=True)
    right = parent - left

    def compute_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + l2_penalty)

    def compute_weight(stats: np.ndarray) -> np.ndarray:
        # One example adds at most 1 to the gradient and 1/4 to the Hessian.
        return np.maximum(np.abs(stats[0]), 4 * stats[1])

    is_valid = (
        np.minimum(compute_weight(left), compute_weight(right)) >= min_leaf_weight
    )
    gains = np.where(
        is_valid, compute_score(left) + compute_score(right) - compute_score(parent), 0
    )
    splits, child_sums = [], []
    for node, node_gains in enumerate(gains):
        feature, missing_left, split_bin = best_index = np.unravel_index(
            node_gains.argmax(), node_gains.shape
        )
        if node_gains[best_index] > 0:
            splits.append((int(feature), int(split_bin), bool(missing_left)))
            child_sums += [
                stats[(slice(None), node, *best_index)] for stats in (left, right)
            ]
        else:
            splits.append(None)
            child_sums += [parent[:, node, 0, 0, 0], np.zeros(2)]
    return splits, np.transpose(child_sums)


def _leaf_positions(
    tree: dict[int, tuple],
    number: int,
    features: Mapping[str, np.ndarray],
    leaves: list[float],
):
    """Append the leaf values under node ``number`` to ``leaves`` and return each row's index into that list."""
    feature, threshold, missing_left, leaf_value = tree[number]
    if feature is None:
        leaves.append(leaf_value)
        return np.min_scalar_type(len(tree)).type(len(leaves) - 1)
    left, right = (
        _leaf_positions(tree, child, features, leaves)
        for child in (2 * number, 2 * number + 1)
    )
    # Any comparison with NaN is false. Arithmetic on small integers selects the child without branching.
    goes_right = (
        features[feature] > threshold
        if missing_left
        else ~(features[feature] <= threshold)
    )
    return left + (right - left) * goes_right


def _route_to_nodes(bins: np.ndarray, levels: Levels) -> np.ndarray:
    """Return the left-to-right index of the node that each cell reaches after the last level of splits."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(1 << len(levels)))
    for level in levels:
        goes_right = np.zeros(len(nodes), bool)
        for node, split in enumerate(level):
            if split:
                feature, split_bin, missing_left = split
                above = bins[feature] > split_bin + 1
                goes_right |= (nodes == node) & (
                    above if missing_left else above | (bins[feature] == MISSING_BIN)
                )
        nodes = 2 * nodes + goes_right
    return nodes
