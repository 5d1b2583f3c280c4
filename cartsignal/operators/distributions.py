"""Distribution distance metrics between a baseline table and each group of a current table.

Both tables are first aggregated to a count per distinct value. The baseline's counts are shuffled once, not once
per group.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartsignal.functions.numbers import finite_or_null
from cartsignal.functions.sketches import MAX_SKETCHES_TO_MERGE
from cartsignal.operators import step_functions
from cartsignal.operators.skew import SLICE_COL, BusyKeys
from cartsignal.sources.frames import as_struct, create_small_df
from cartsignal.sources.scratch import materialize

# These settings bound the error of each estimated CDF at 1/1000 + 1/2000.
_SKETCH_QUANTILES = 500
_SKETCH_ACCURACY = 2000


def category_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as ``n`` per group, ``column_name`` and ``value`` (cast to string). Null is its own category."""
    return _sum_counts(
        _observations(df, {name: F.col(name).cast("string") for name in columns}, by)
    )


def compare_categories(
    baseline_counts: DataFrame, current_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute sample sizes, ``chi_square`` and ``js_distance`` per group and column from :func:`category_counts`."""
    # Wrap the group columns in a struct to make the join key null-safe.
    current = current_counts.select(
        F.struct(*by, "column_name").alias("group"), "column_name", "value", "n"
    )
    n_non_null = F.sum(F.when(F.isnotnull("value"), F.col("n")).otherwise(0))
    baseline_sizes = baseline_counts.groupBy("column_name").agg(
        F.sum("n").alias("baseline_rows"),
        n_non_null.alias("n_baseline"),
        F.count("value").alias("baseline_values"),
    )
    current_sizes = current.groupBy("group").agg(
        F.sum("n").alias("n_rows"), n_non_null.alias("n_current")
    )

    baseline_count = F.when(F.isnotnull("value"), F.zeroifnull("baseline_n"))
    p = F.try_divide(baseline_count, "n_baseline")
    q = F.try_divide("n", "n_current")
    divergence = sum(
        F.when(prob == 0, 0.0).otherwise(prob * F.log(2 * prob / (p + q)))
        for prob in (p, q)
    )
    chi_square = (
        (p - q) ** 2
        * F.col("n_baseline")
        * F.try_divide("n_current", baseline_count + F.col("n"))
    )
    # Baseline-only values contribute in proportion to their probability, so only their total mass is needed.
    unmatched_mass = F.try_divide(
        F.col("n_baseline") - F.sum(baseline_count), "n_baseline"
    )
    return (
        current.join(
            baseline_counts.withColumnRenamed("n", "baseline_n"),
            ["column_name", "value"],
            "left",
        )
        .join(baseline_sizes, "column_name")
        .join(current_sizes, "group")
        .groupBy(*current_sizes.columns, *baseline_sizes.drop("column_name").columns)
        .agg(
            (F.col("baseline_values") + F.count_if(baseline_count == 0)).alias(
                "n_categories"
            ),
            (F.sum(chi_square) + unmatched_mass * F.col("n_current")).alias(
                "chi_square"
            ),
            F.sqrt(F.abs(F.sum(divergence) + unmatched_mass * math.log(2)) / 2).alias(
                "js_distance"
            ),
        )
        .select("group.*", "*")
        .drop("group", "baseline_values")
    )


def compare_numbers(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ``ks_statistic`` and ``wasserstein`` distance over finite values, per group and column.

    The result also includes the baseline standard deviation (``spread``) and, for low-cardinality columns,
    the metrics of :func:`compare_categories`. High-cardinality columns are range-partitioned by value into
    slices, each of which is compared in a single task.
    """
    group_keys = [*by, "column_name"]
    sample_keys = [*group_keys, "is_baseline"]
    values = {name: finite_or_null(name) for name in columns}
    observations = _observations(current, values, by).withColumn(
        "is_baseline", F.lit(False)
    )
    observations = observations.unionByName(
        _observations(baseline, values).withColumn("is_baseline", F.lit(True)),
        allowMissingColumns=True,
    )
    counts = materialize(_sum_counts(observations), "value-counts")

    # Map values monotonically to a bigint. The log scale distinguishes values of any magnitude.
    position = (F.signum("value") * F.log1p(F.abs("value")) * 2.0**53).cast("long")
    hot_keys = BusyKeys.measure(counts, "column_name", position)
    if hot_keys:
        steps = hot_keys.with_slices(
            counts.withColumn("position", position), "position"
        ).select(*counts.columns, SLICE_COL)
        steps = steps.unionByName(
            _slice_header_rows(steps, sample_keys), allowMissingColumns=True
        )
    else:
        steps = counts.withColumn(SLICE_COL, F.lit(0))

    summary_schema = as_struct(step_functions.SUMMARY_SCHEMA)
    slice_summaries = steps.groupBy("column_name", SLICE_COL).applyInArrow(
        lambda table: step_functions.compare_with_baseline(table, group_keys),
        StructType([*counts.select(*group_keys).schema, *summary_schema]),
    )
    return (
        slice_summaries.groupBy(*group_keys)
        .agg(
            *[
                (F.max if name == "ks_statistic" else F.sum)(name).alias(name)
                for name in summary_schema.names
            ]
        )
        .withColumns(
            {
                "js_distance": F.sqrt(F.abs("divergence")),
                "spread": F.sqrt(F.try_divide("squared_deviations", "n_baseline")),
            }
        )
        .drop("divergence", "squared_deviations")
    )


def estimate_ks(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance to within 0.01 in one pass that shuffles only quantile sketches."""
    ranks = F.lit((np.arange(_SKETCH_QUANTILES) + 0.5) / _SKETCH_QUANTILES)

    def compute_quantiles(
        df: DataFrame, sample_name: str, group_keys: Sequence[str]
    ) -> DataFrame:
        summaries = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(finite_or_null(name)).alias(f"n_{sample_name}"),
                F.percentile_approx(
                    finite_or_null(name), ranks, _SKETCH_ACCURACY
                ).alias(sample_name),
            )
            for name in columns
        ]
        summary_df = (
            df.coalesce(MAX_SKETCHES_TO_MERGE)
            .groupBy(*group_keys)
            .agg(F.array(*summaries).alias("all"))
        )
        return summary_df.select(*group_keys, F.inline_outer("all"))

    def build_cdf_steps(sample_name: str, sign: int) -> Column:
        return F.transform(
            sample_name,
            lambda value: F.struct(value.alias("value"), F.lit(sign).alias("step")),
        )

    def build_state(value: Column, gap: Column, max_gap: Column) -> Column:
        return F.struct(value.alias("at"), gap.alias("gap"), max_gap.alias("widest"))

    # Evaluate the CDF gap only when the value changes, after all ties at the previous value are accumulated.
    max_cdf_gap = F.aggregate(
        F.sort_array(
            F.concat(build_cdf_steps("baseline", 1), build_cdf_steps("current", -1))
        ),
        build_state(F.lit(None).cast("double"), F.lit(0), F.lit(0)),
        lambda acc, x: build_state(
            x["value"],
            acc["gap"] + x["step"],
            F.greatest(
                acc["widest"], F.when(x["value"] > acc["at"], F.abs(acc["gap"]))
            ),
        ),
    )["widest"]
    return (
        compute_quantiles(current, "current", by)
        .join(compute_quantiles(baseline, "baseline", ()), "column_name")
        .select(
            *by,
            "column_name",
            "n_baseline",
            "n_current",
            (max_cdf_gap / _SKETCH_QUANTILES).alias("ks_estimate"),
        )
    )


def _observations(
    df: DataFrame, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    observations = (
        df.select(*by, *[value.alias(name) for name, value in values.items()])
        .unpivot(list(by), list(values), "column_name", "value")
        .withColumn("n", F.lit(1))
    )
    if by:
        return observations
    # Add zero-count rows so that every column is reported even if the input is empty.
    zero_rows = [{"column_name": name, "n": 0} for name in values]
    return observations.union(
        create_small_df(
            df.sparkSession, zero_rows, observations.schema.toNullable()
        ).coalesce(1)
    )


def _sum_counts(observations: DataFrame) -> DataFrame:
    return observations.groupBy(*observations.drop("n").columns).agg(
        F.sum("n").alias("n")
    )


def _slice_header_rows(steps: DataFrame, sample_keys: Sequence[str]) -> DataFrame:
    """Build a header row (no ``value``) per sample and slice with the cross-slice statistics that slice needs."""
    column_window = Window.partitionBy("column_name")
    sample_window = Window.partitionBy(*sample_keys)
    running_window = sample_window.orderBy(SLICE_COL)
    later_slices_window = column_window.orderBy(F.desc(SLICE_COL)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    # Each non-empty slice of a sample also emits headers for the empty slices that follow it.
    # The first non-empty slice additionally covers any leading empty slices.
    first_slice = F.when(F.row_number().over(running_window) == 1, 0).otherwise(
        F.col(SLICE_COL)
    )
    last_slice = F.coalesce(
        F.lead(SLICE_COL).over(running_window) - 1, F.max(SLICE_COL).over(column_window)
    )
    header_slice = F.col("opened")
    return (
        steps.groupBy(*sample_keys, SLICE_COL)
        .agg(
            F.sum(F.when(F.isnotnull("value"), F.col("n")).otherwise(0)).alias("n"),
            F.sum(F.col("n") * F.col("value")).alias("total"),
            F.min("value").alias("low"),
        )
        .repartition("column_name")
        .withColumns(
            {
                "through": F.sum("n").over(running_window),
                "size": F.sum("n").over(sample_window),
                "total": F.sum("total").over(sample_window),
                "next_low": F.min("low").over(later_slices_window),
                "opened": F.sequence(first_slice, last_slice),
            }
        )
        .withColumn("opened", F.explode(header_slice))
        .select(
            *sample_keys,
            header_slice.alias(SLICE_COL),
            F.lit(0).alias("n"),
            (
                F.col("through")
                - F.when(header_slice > F.col(SLICE_COL), 0).otherwise(F.col("n"))
            ).alias("below"),
            "size",
            F.try_divide("total", "size").alias("mean"),
            F.when(header_slice == F.col(SLICE_COL), F.col("next_low")).alias(
                "next_low"
            ),
        )
    )
