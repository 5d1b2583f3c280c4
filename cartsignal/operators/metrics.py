"""Model evaluation metrics for labelled predictions: log loss and ROC AUC.

All metrics expect a ``score`` column and a binary ``label`` column, and are grouped by ``by``.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.numbers import is_binary, is_finite
from cartsignal.functions.times import utc_date
from cartsignal.schemas import DEFAULT_MODEL_VERSION, DEFAULT_VARIANT

# Slices used for model validation, and the minimum ratio of each slice's AUC to the overall AUC.
DEVICE_SLICES = {
    "mobile_users": "device_type_mobile = 1",
    "desktop_users": "device_type_desktop = 1",
}
MIN_SLICE_AUC_RATIO = 0.95

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

PROBABILITY_EPSILON = 1e-15

Slices = Mapping[str, str | Column]

_SCORE_BINS = 1024


def normalise_prediction_log(prediction_log: DataFrame) -> DataFrame:
    """Add the UTC ``log_date`` and fill null model versions and variant names with their defaults."""
    filled = prediction_log.fillna(
        {"model_version": DEFAULT_MODEL_VERSION, "variant_name": DEFAULT_VARIANT}
    )
    return filled.withColumn("log_date", utc_date("logged_at"))


def get_labelled_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return served predictions with a finite propensity and a known outcome, renamed to ``score`` and ``label``."""
    labelled = normalise_prediction_log(prediction_log).filter(
        is_binary("converted") & is_finite("propensity")
    )
    return labelled.withColumnsRenamed({"propensity": "score", "converted": "label"})


def log_loss(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean log loss (natural log), mean score and mean label. Scores are clipped to keep the loss finite."""
    clipped_score = F.least(
        F.greatest("score", F.lit(PROBABILITY_EPSILON)), F.lit(1 - PROBABILITY_EPSILON)
    )
    likelihood = F.when(F.col("label") == 1, clipped_score).otherwise(1 - clipped_score)
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(-F.log(likelihood)).alias("log_loss"),
        F.avg("score").alias("mean_propensity"),
        F.avg("label").alias("conversion_rate"),
    )


def class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    ]


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half.

    Returns ``n_positive``, ``n_negative`` and ``auc``, which is null unless both classes are present.
    """
    return auc_from_counts(predictions.groupBy(*by, "score").agg(*class_counts()), by)


def auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute :func:`roc_auc` from the class counts of each distinct score.

    Scores are shuffled once into sorted, equal-sized range partitions. Pairs are counted within each Arrow batch
    and then across batches, so no task sorts all scores of a group. A window would require another shuffle.
    """
    sum_cols = ["n_positive", "n_negative", "_ordered_pairs"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positives, negatives, tied_pairs = (
                batch[name].to_numpy().astype(float) for name in sum_cols
            )
            negatives_below = np.cumsum(negatives) - negatives
            table = (
                pa.table(batch)
                .drop_columns(sum_cols[2])
                .append_column(sum_cols[2], [tied_pairs + positives * negatives_below])
            )
            groups = table.append_column("_below", [negatives_below]).group_by(
                list(by), use_threads=False
            )
            aggregated = groups.aggregate(
                [
                    ("_place", "min"),
                    *((name, "sum") for name in sum_cols),
                    ("_below", "min"),
                ]
            )
            yield from aggregated.rename_columns(
                [*by, "_place", *sum_cols, "_below"]
            ).to_batches()

    sorted_counts = (
        _with_tied_pairs(counts)
        .repartitionByRange(*by, "score")
        .sortWithinPartitions(*by, "score")
    )
    sorted_counts = sorted_counts.select(
        *by, F.monotonically_increasing_id().alias("_place"), *sum_cols
    )
    blocks = sorted_counts.mapInArrow(
        aggregate_batches,
        sorted_counts.withColumn("_below", F.lit(0.0)).schema.toNullable(),
    )
    # Negatives before a group's first row in a batch belong to other groups, so subtract those pairs.
    blocks = blocks.withColumn(
        "_ordered_pairs",
        F.col("_ordered_pairs") - F.col("n_positive") * F.col("_below"),
    )
    return _with_auc(_merge_sorted_blocks(blocks, by, "_place"))


def binned_roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate :func:`roc_auc` cheaply by binning scores in [0, 1]. Scores under 0.001 apart may count as ties."""
    bins = predictions.groupBy(
        *by, F.floor(F.col("score") * _SCORE_BINS).alias("_bin")
    ).agg(*class_counts())
    return _with_auc(_merge_sorted_blocks(_with_tied_pairs(bins), by, "_bin"))


def slice_membership(slices: Slices) -> Column:
    """Build ``in_slices``, an array with one membership flag per slice. Conditions may be SQL strings or Columns."""
    conditions = [
        F.expr(condition) if isinstance(condition, str) else condition
        for condition in slices.values()
    ]
    return (
        F.array(*[condition.eqNullSafe(True) for condition in conditions])
        .cast("array<boolean>")
        .alias("in_slices")
    )


def sliced_auc(
    predictions: DataFrame,
    by: Sequence[str] = (),
    slices: Slices = DEVICE_SLICES,
    min_ratio: float = MIN_SLICE_AUC_RATIO,
) -> DataFrame:
    """Compute AUC per slice. A slice fails below ``min_ratio`` of overall AUC and is skipped if it lacks a class."""
    counts = predictions.groupBy(*by, "score", slice_membership(slices)).agg(
        *class_counts()
    )
    summary = summarise_slices(counts, by, list(slices))
    return summary.select(
        *by, "overall_auc", F.inline(evaluate_slices(list(slices), min_ratio))
    ).select(*by, "slice_name", "n", "slice_auc", "overall_auc", "status")


def summarise_slices(
    counts: DataFrame, by: Sequence[str], slice_names: Sequence[str]
) -> DataFrame:
    """Compute the row count and AUC, overall and per slice, from class counts grouped by score and ``in_slices``."""
    # A null slice index represents all rows.
    slice_indices = F.array_compact(
        F.array(
            *[
                F.when(F.col("in_slices")[index], index)
                for index in range(len(slice_names))
            ]
        )
    )
    slice_counts = (
        counts.withColumn(
            "_slice",
            F.explode(
                F.array_append(
                    slice_indices.cast("array<int>"), F.lit(None).cast("int")
                )
            ),
        )
        .groupBy(*by, "_slice", "score")
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
        )
    )
    metrics = F.struct((F.col("n_positive") + F.col("n_negative")).alias("n"), "auc")
    overall_metrics = F.max(F.when(F.col("_slice").isNull(), metrics))
    return (
        auc_from_counts(slice_counts, [*by, "_slice"])
        .groupBy(*by)
        .agg(
            overall_metrics["n"].alias("n_overall"),
            overall_metrics["auc"].alias("overall_auc"),
            *[
                F.max(F.when(F.col("_slice") == index, metrics)).alias(
                    f"_slice_{index}"
                )
                for index in range(len(slice_names))
            ],
        )
    )


def evaluate_slices(
    slice_names: Sequence[str], min_ratio: float = MIN_SLICE_AUC_RATIO
) -> Column:
    """Build an array of ``(slice_name, n, slice_auc, status)`` structs from :func:`summarise_slices` output."""

    def evaluate_slice(index: int, name: str) -> Column:
        auc = F.col(f"_slice_{index}.auc")
        status = (
            F.when(auc.isNull(), SKIPPED)
            .when(auc < min_ratio * F.col("overall_auc"), FAILED)
            .otherwise(PASSED)
        )
        return F.struct(
            F.lit(name).alias("slice_name"),
            F.zeroifnull(f"_slice_{index}.n").alias("n"),
            auc.alias("slice_auc"),
            status.alias("status"),
        )

    results = F.array(
        *[evaluate_slice(index, name) for index, name in enumerate(slice_names)]
    )
    return results.cast(
        "array<struct<slice_name string, n bigint, slice_auc double, status string>>"
    )


def _with_tied_pairs(counts: DataFrame) -> DataFrame:
    # Use doubles because the pair count overflows a bigint at a few billion rows.
    return counts.withColumn(
        "_ordered_pairs", F.col("n_positive") / 2 * F.col("n_negative")
    )


def _merge_sorted_blocks(
    blocks: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge per-block class and pair counts. Every score in a block must exceed all scores in preceding blocks."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.withColumn(
            "_negatives_below",
            F.zeroifnull(F.sum("n_negative").over(preceding_window)).cast("double"),
        )
        .groupBy(*by)
        .agg(
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_negative").alias("n_negative"),
            F.sum(
                F.col("_ordered_pairs")
                + F.col("n_positive") * F.col("_negatives_below")
            ).alias("_ordered_pairs"),
        )
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return totals.withColumn("auc", F.try_divide("_ordered_pairs", n_pairs)).drop(
        "_ordered_pairs"
    )
