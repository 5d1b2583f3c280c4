"""Gradient-boosted trees with early stopping, trained by distributed histogram aggregation.

MLlib's implementation supports neither early stopping patience nor missing values, and makes one pass per tree level.
This one bins the inputs and aggregates identical examples into weighted cells, which saves work with few inputs.
It then makes one pass per boosting round. Histograms are summed and searched on the executors, so only the best
splits are collected to the driver. Splits and leaves follow the second-order rule of Chen and Guestrin (2016).

One pass per round is enough because tree growth is pipelined, with each tree one level behind the previous one.
Upper splits are therefore chosen a few rounds early, while leaf values always use current gradients.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from cartsignal.functions.numbers import finite_or_null
from cartsignal.functions.sketches import MAX_SKETCHES_TO_MERGE
from cartsignal.models import kernels
from cartsignal.models.ensemble import Node, TreeEnsemble, feature_value, indicator_name
from cartsignal.operators.metrics import PROBABILITY_EPSILON
from cartsignal.sources.frames import column_named

_THRESHOLD_RANK_ERROR = 0.001
_ROUNDS_PER_CACHED_MARGINS = 16
_SUMMARIES_PER_REDUCER = 64

# A full Newton step towards a rare class overshoots by orders of magnitude and saturates scores at 0 or 1.
_MAX_STEP = 5.0


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Each example contributes at most 1 towards ``min_leaf_weight``, and less as its prediction grows more confident.
    Numeric inputs are discretised into at most ``value_bins`` bins. For categorical inputs, the ``value_bins`` most
    frequent values are one-hot encoded, and all remaining values form one additional category.
    """

    n_estimators: int = 200
    learning_rate: float = 0.1
    patience: int = 10
    max_depth: int = 4
    l2_penalty: float = 1.0
    min_leaf_weight: int = 20
    value_bins: int = 64

    def __post_init__(self):
        for name, value in vars(self).items():
            if not value > 0:
                raise ValueError(f"{name} must be positive, not {value}")
        if not 2 <= self.value_bins <= 255:
            raise ValueError(f"value_bins must be from 2 to 255, not {self.value_bins}")


DEFAULT_SETTINGS = BoostingSettings()
SCHEDULED_SETTINGS = BoostingSettings(n_estimators=250, learning_rate=0.05)


@dataclass(frozen=True)
class FitResult:
    """A model truncated to its best round, with the validation loss of every completed round."""

    model: TreeEnsemble
    inputs: Sequence[str]
    settings: BoostingSettings
    validation_losses: Sequence[float]

    @property
    def best_round(self) -> int:
        return len(self.model.trees)

    @property
    def validation_log_loss(self) -> float:
        return self.validation_losses[self.best_round - 1]


class BinnedExamples:
    """Examples with a 0/1 ``target`` and an ``is_validation`` flag, binned and cached for reuse across fits."""

    def __init__(
        self,
        examples: DataFrame,
        inputs: Sequence[str],
        value_bins: int = DEFAULT_SETTINGS.value_bins,
    ):
        self.inputs = list(inputs)
        self._value_bins = value_bins
        is_train = ~F.col("is_validation")
        self._features = [
            feature
            for name in inputs
            for feature in _derive_feature_names(
                examples.filter(is_train), name, value_bins
            )
        ]
        self._values = [f"value_{index}" for index in range(len(self._features))]
        examples = examples.select(
            "is_validation",
            "target",
            *[feature_value(examples, f) for f in self._features],
        )
        examples = examples.toDF("is_validation", "target", *self._values)
        ranks = [step / value_bins for step in range(1, value_bins)]
        summary = examples.coalesce(MAX_SKETCHES_TO_MERGE).agg(
            F.count_if(is_train),
            F.count_if(~is_train),
            F.count_if(is_train & (F.col("target") == 1)),
            *[
                F.percentile_approx(
                    F.when(is_train, finite_or_null(name)),
                    ranks,
                    round(1 / _THRESHOLD_RANK_ERROR),
                )
                for name in self._values
            ],
        )
        self.n_fit, self.n_validation, n_positives, *quantiles = summary.first()
        if not (self.n_fit and self.n_validation):
            raise ValueError(
                f"too few examples: {self.n_fit} to fit on and {self.n_validation} to validate on"
            )
        self._thresholds = [sorted(set(values or [0.0])) for values in quantiles]
        self._base_score = math.log(
            (n_positives + 0.5) / (self.n_fit - n_positives + 0.5)
        )
        self._blocks = self._cell_blocks(examples).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> "BinnedExamples":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def fit(
        self, run_id: str, settings: BoostingSettings = DEFAULT_SETTINGS
    ) -> FitResult:
        """Train until the validation loss has not improved for ``patience`` rounds, then truncate to the best round."""
        if settings.value_bins != self._value_bins:
            raise ValueError(
                f"the examples were cut into {self._value_bins} bins, not {settings.value_bins}"
            )
        finished: list[tuple[kernels.Levels, np.ndarray]] = []
        growing: list[kernels.Levels] = []
        losses: list[float] = []
        with _Margins(self._blocks) as margins:
            while True:
                if len(finished) + len(growing) < settings.n_estimators:
                    growing.append([])
                loss, split_choices = margins.loss_and_splits(
                    finished, growing, settings
                )
                if finished:
                    losses.append(loss / self.n_validation)
                    best_round = int(np.argmin(losses)) + 1
                    if not growing or len(losses) - best_round >= settings.patience:
                        break
                leaf_values = [
                    _deepen(levels, choice, settings)
                    for levels, choice in zip(growing, split_choices)
                ]
                if len(growing[0]) == settings.max_depth:
                    finished.append((growing.pop(0), leaf_values[0]))
        trees = [self._as_nodes(*tree) for tree in finished[:best_round]]
        return FitResult(
            TreeEnsemble(run_id, self._base_score, trees), self.inputs, settings, losses
        )

    def _cell_blocks(self, examples: DataFrame):
        value_cols = self._values
        bin_cols = [f"bin_of_{value_col}" for value_col in self._values]
        # Bucketizer's upper bounds are exclusive, but values equal to a split threshold must go left.
        edges = [
            [-math.inf, *(math.nextafter(t, math.inf) for t in bounds), math.inf]
            for bounds in self._thresholds
        ]
        bucketizer = Bucketizer(
            splitsArray=edges,
            inputCols=value_cols,
            outputCols=bin_cols,
            handleInvalid="keep",
        )
        nan_filled_cols = {
            value_col: F.coalesce(value_col, F.lit(math.nan))
            for value_col in value_cols
        }
        cells = (
            bucketizer.transform(examples.withColumns(nan_filled_cols))
            .groupBy(
                "is_validation",
                *[
                    F.when(F.isnan(value_col), kernels.MISSING_BIN)
                    .otherwise(F.col(bin_col) + 1)
                    .cast("short")
                    .alias(bin_col)
                    for value_col, bin_col in zip(value_cols, bin_cols)
                ],
            )
            .agg(F.sum("target").alias("positives"), F.count("*").alias("examples"))
            .select("is_validation", "positives", "examples", *bin_cols)
        )
        n_columns = len(cells.columns)
        to_blocks = partial(kernels.to_blocks, base_score=self._base_score)

        def serialise_batches(batches):
            for batch in batches:
                matrix = np.array(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                    np.int64,
                )
                yield pa.record_batch({"matrix": [matrix.tobytes()]})

        # Use an RDD of arrays to avoid query planning and conversion overhead in every round.
        return cells.mapInArrow(serialise_batches, "matrix binary").rdd.flatMap(
            lambda row: to_blocks(
                np.frombuffer(row.matrix, np.int64).reshape(n_columns, -1)
            )
        )

    def _as_nodes(
        self, levels: kernels.Levels, leaf_values: np.ndarray
    ) -> dict[int, Node]:
        def build_subtree(depth: int, position: int, node_id: int) -> dict[int, Node]:
            if depth == len(levels):
                return {node_id: Node(leaf_value=float(leaf_values[position]))}
            if levels[depth][position] is None:
                return build_subtree(depth + 1, 2 * position, node_id)
            feature_idx, split_bin, missing_left = levels[depth][position]
            thresholds = self._thresholds[feature_idx]
            threshold = (
                thresholds[split_bin] if split_bin < len(thresholds) else math.inf
            )
            return (
                {node_id: Node(self._features[feature_idx], threshold, missing_left)}
                | build_subtree(depth + 1, 2 * position, 2 * node_id)
                | build_subtree(depth + 1, 2 * position + 1, 2 * node_id + 1)
            )

        return build_subtree(0, 0, 1)


def _derive_feature_names(
    examples: DataFrame, name: str, max_categories: int
) -> list[str]:
    """Return the name of a numeric, boolean or timestamp column, or else indicator names for its top categories."""
    if isinstance(
        examples.schema[name].dataType, NumericType | BooleanType | TimestampType
    ):
        return [name]
    value_counts = (
        examples.groupBy(column_named(name).cast("string").alias("value"))
        .count()
        .dropna()
    )
    top_values = [
        row.value
        for row in value_counts.orderBy(F.desc("count"), "value").take(max_categories)
    ]
    return [indicator_name(name, value) for value in top_values or [""]]


class _Margins:
    """Cell blocks with the cumulative margins of finished trees. Lost partitions are recomputed from lineage."""

    def __init__(self, blocks):
        self._start = self._cached = blocks
        self._cached_trees = 0

    def __enter__(self) -> "_Margins":
        return self

    def __exit__(self, *_) -> None:
        self._release(self._cached)

    def loss_and_splits(
        self, finished: list, growing: list, settings: BoostingSettings
    ) -> tuple[float, list[kernels.SplitChoice]]:
        """Return the total validation loss after the finished trees, and the next splits for each growing tree."""
        previous_cache = self._cached
        pending_trees = finished[self._cached_trees :]
        blocks = previous_cache.map(partial(kernels.add_trees, trees=pending_trees))
        if len(pending_trees) >= _ROUNDS_PER_CACHED_MARGINS:
            self._cached, self._cached_trees = blocks.persist(
                StorageLevel.MEMORY_AND_DISK
            ), len(finished)
        summarise = partial(
            kernels.summarise,
            growing=growing,
            value_bins=settings.value_bins,
            clip=PROBABILITY_EPSILON,
        )
        find_splits = partial(
            kernels.best_splits,
            l2_penalty=settings.l2_penalty,
            min_leaf_weight=settings.min_leaf_weight,
        )
        total = _sum_partition_summaries(
            blocks.mapPartitionsWithIndex(
                lambda index, partition: [(index, summarise(partition))]
            )
        )
        (result,) = total.map(
            lambda summary: (summary[0], [find_splits(hist) for hist in summary[1:]])
        ).collect()
        if self._cached is not previous_cache:
            self._release(previous_cache)
        return result

    def _release(self, blocks) -> None:
        if blocks is not self._start:
            blocks.unpersist()


def _sum_partition_summaries(summaries):
    """Sum per-partition summaries, keyed by partition index, into a single-element RDD.

    ``treeReduce`` would collect its last level of summaries to the driver, which adds up to gigabytes over a fit.
    """
    n_partitions = summaries.getNumPartitions()
    fan_in = _SUMMARIES_PER_REDUCER
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / fan_in)
        repartitioned = summaries.partitionBy(
            n_partitions, lambda index: index // fan_in
        )
        summaries = repartitioned.mapPartitionsWithIndex(kernels.add_summaries)
    return summaries.values()


def _deepen(
    levels: kernels.Levels, choice: kernels.SplitChoice, settings: BoostingSettings
) -> np.ndarray:
    """Append the chosen level of splits to the tree in place, and return the resulting leaf values."""
    level, (gradients, hessians) = choice
    levels.append(level)
    newton_steps = -gradients / (hessians + settings.l2_penalty)
    return settings.learning_rate * newton_steps.clip(-_MAX_STEP, _MAX_STEP)
