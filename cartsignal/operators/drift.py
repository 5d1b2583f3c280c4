"""Drift detection between production data and a model's training baseline.

Significance tests are oversensitive on large samples, so large baselines use a distance and small ones a p-value.
Missing values are excluded, and a column is skipped if either dataset has no values for it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartsignal.functions import significance
from cartsignal.functions.numbers import is_binary
from cartsignal.operators.distributions import (
    category_counts,
    compare_categories,
    compare_numbers,
)
from cartsignal.schemas import MONITORED_FEATURES

OUTCOME_COLUMNS = ("propensity", "converted")

_MIN_STDDEV = 0.001


@dataclass(frozen=True)
class DriftRules:
    large_baseline_rows: int = 1000
    distance: float = 0.1
    alpha: float = significance.SIGNIFICANCE_LEVEL
    discrete_values: int = 5
    drifted_share: float = 0.5

    def by_distance(self) -> Column:
        return F.col("baseline_rows") > self.large_baseline_rows

    def drifted(self, distance: Column, p_value: Column) -> Column:
        return F.when(self.by_distance(), distance >= self.distance).otherwise(
            p_value < self.alpha
        )


DEFAULT_RULES = DriftRules()


def as_baseline(examples: DataFrame) -> DataFrame:
    """Return the training rows of an example table, with the label renamed to match the prediction log."""
    if "subset" in examples.columns:
        examples = examples.filter(F.col("subset") == "train")
    return examples.withColumnRenamed("target", "converted")


def numeric_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov test and Wasserstein distance (in baseline standard deviations) per column."""
    return _numeric_tests(baseline, current, columns, by).select(
        *by,
        "column_name",
        "n_baseline",
        "n_current",
        "ks_statistic",
        "ks_p_value",
        "wasserstein",
        "normalised_distance",
        rules.drifted(F.col("normalised_distance"), F.col("ks_p_value")).alias(
            "drifted"
        ),
    )


def categorical_drift(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute Pearson's chi-square test of homogeneity and the Jensen-Shannon distance per column."""
    return _categorical_tests(baseline, current, columns, by).select(
        *by,
        "column_name",
        "n_baseline",
        "n_current",
        "n_categories",
        "chi_square",
        "p_value",
        "js_distance",
        rules.drifted(F.col("js_distance"), F.col("p_value")).alias("drifted"),
    )


def target_drift(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str] = (),
    label_col: str = "converted",
    score_col: str = "propensity",
) -> DataFrame:
    """Run a pooled two-proportion z-test on the label and compute distances between the score distributions."""
    label_counts = F.struct(
        F.count_if(is_binary(label_col)).alias("n"),
        F.count_if(F.col(label_col) == 1).alias("positives"),
    )
    baseline_counts = F.col("before")
    current_counts = F.col("now")
    baseline_rate, current_rate = (
        F.try_divide(counts["positives"], counts["n"])
        for counts in (baseline_counts, current_counts)
    )
    pooled_rate = F.try_divide(
        baseline_counts["positives"] + current_counts["positives"],
        baseline_counts["n"] + current_counts["n"],
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * sum(
            F.try_divide(F.lit(1), counts["n"])
            for counts in (baseline_counts, current_counts)
        )
    )
    z = F.try_divide(current_rate - baseline_rate, F.sqrt(variance))
    return (
        compare_numbers(baseline, current, [score_col], by)
        .unionByName(
            current.groupBy(*by).agg(label_counts.alias("now")),
            allowMissingColumns=True,
        )
        .groupBy(*by)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("now", "ks_statistic", "wasserstein")
            ]
        )
        .withColumn("before", baseline.agg(label_counts).scalar())
        .select(
            *by,
            baseline_rate.alias("baseline_rate"),
            current_rate.alias("current_rate"),
            z.alias("z_statistic"),
            significance.normal_p_value(z).alias("p_value"),
            F.col("ks_statistic").alias(f"{score_col}_ks"),
            F.col("wasserstein").alias(f"{score_col}_wasserstein"),
        )
    )


def dataset_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = MONITORED_FEATURES,
    outcomes: Sequence[str] = OUTCOME_COLUMNS,
    by: Sequence[str] = (),
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per group with a ``dataset_drift`` flag and per-column test results in ``columns``.

    Only columns present in both tables are compared, using a method chosen by type, cardinality and baseline size.
    The flag is based on the share of drifted features; ``outcomes`` are tested but do not count towards it.
    """
    common_cols = [
        name
        for name in (*features, *outcomes)
        if name in baseline.columns and name in current.columns
    ]
    if not set(common_cols) & set(features):
        raise ValueError(
            f"the baseline and the current table share none of {', '.join(features)}"
        )
    numeric_cols = [
        name
        for name in common_cols
        if all(
            isinstance(df.schema[name].dataType, NumericType)
            for df in (baseline, current)
        )
    ]
    categorical_cols = [name for name in common_cols if name not in numeric_cols]

    categorical_result = (
        F.when(rules.by_distance(), _build_test_result("jensen_shannon", "js_distance"))
        .when(F.col("n_categories") <= 2, _build_test_result("z", "p_value"))
        .otherwise(_build_test_result("chi_square", "p_value"))
    )
    numeric_result = (
        F.when(F.col("n_categories") <= rules.discrete_values, categorical_result)
        .when(
            rules.by_distance(),
            _build_test_result("wasserstein", "normalised_distance"),
        )
        .otherwise(_build_test_result("ks", "ks_p_value"))
    )
    test_results = [
        run_tests(baseline, current, columns, by).select(
            *by,
            "n_rows",
            "column_name",
            F.when(result["score"].isNotNull(), result["method"]).alias("method"),
            result["score"].alias("score"),
            rules.drifted(result["score"], result["score"]).alias("drifted"),
        )
        for run_tests, columns, result in (
            (_numeric_tests, numeric_cols, numeric_result),
            (_categorical_tests, categorical_cols, categorical_result),
        )
        if columns
    ]

    feature_drifted = F.when(F.col("column_name").isin(*features), F.col("drifted"))
    n_tested = F.count(feature_drifted)
    n_drifted = F.count_if(feature_drifted)
    return (
        reduce(DataFrame.union, test_results)
        .groupBy(*by)
        .agg(
            F.max("n_rows").alias("n_rows"),
            n_tested.cast("int").alias("n_tested"),
            n_drifted.cast("int").alias("n_drifted"),
            F.array_join(
                F.sort_array(
                    F.collect_list(F.when(feature_drifted, F.col("column_name")))
                ),
                ",",
            ).alias("drifted_features"),
            ((n_drifted > 0) & (n_drifted >= rules.drifted_share * n_tested)).alias(
                "dataset_drift"
            ),
            F.sort_array(
                F.collect_list(F.struct("column_name", "method", "score", "drifted"))
            ).alias("columns"),
        )
    )


def _build_test_result(method: str, score_col: str) -> Column:
    return F.struct(F.lit(method).alias("method"), F.col(score_col).alias("score"))


def _numeric_tests(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    effective_size = F.try_divide(
        "n_baseline", F.col("n_baseline") + F.col("n_current")
    ) * F.col("n_current")
    return _with_chi_square_p_value(
        compare_numbers(baseline, current, columns, by)
    ).withColumns(
        {
            "ks_p_value": significance.kolmogorov_p_value(
                F.col("ks_statistic") * F.sqrt(effective_size)
            ),
            "normalised_distance": F.col("wasserstein")
            / F.greatest("spread", F.lit(_MIN_STDDEV)),
        }
    )


def _categorical_tests(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return _with_chi_square_p_value(
        compare_categories(
            category_counts(baseline, columns),
            category_counts(current, columns, by),
            by,
        )
    )


def _with_chi_square_p_value(stats: DataFrame) -> DataFrame:
    return stats.withColumn(
        "p_value",
        significance.chi_square_p_value(F.col("chi_square"), F.col("n_categories") - 1),
    )
