"""Champion/challenger A/B tests: variant assignment, conversion attribution and significance testing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.hashing import hash_fraction
from cartsignal.functions.numbers import is_binary
from cartsignal.functions.significance import SIGNIFICANCE_LEVEL, student_t_p_value
from cartsignal.functions.times import utc_date
from cartsignal.operators.ingestion import filter_events
from cartsignal.schemas import CHALLENGER, CHAMPION, PURCHASE

_ARMS = (CHAMPION, CHALLENGER)
_ARM_TOTALS = [f"{arm}_{metric}" for arm in _ARMS for metric in ("n", "conversions")]


def assign_variant(
    key_col: str, challenger_weight: float | Column = 0, salt: str = "variant"
) -> Column:
    """Assign a variant by hashing the key, routing ``challenger_weight`` percent of keys to the challenger.

    Increasing the weight only moves keys from the champion to the challenger.
    """
    if not isinstance(challenger_weight, Column) and not 0 <= challenger_weight <= 100:
        raise ValueError(
            f"the challenger weight must be a percentage, not {challenger_weight}"
        )
    return F.when(
        hash_fraction(key_col, salt) * 100 < challenger_weight, CHALLENGER
    ).otherwise(CHAMPION)


def experiment_results(prediction_log: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per exposed user with their first variant and whether they purchased after that exposure."""
    first_exposure = F.min(F.struct("logged_at", "prediction_id", "variant_name"))
    exposures = (
        prediction_log.filter(F.col("variant_name").isin(*_ARMS))
        .groupBy("user_id")
        .agg(
            first_exposure["variant_name"].alias("variant_name"),
            first_exposure["logged_at"].alias("exposed_at"),
            (F.min("variant_name") != F.max("variant_name")).alias("saw_both"),
        )
    )
    last_purchases = (
        filter_events(events, PURCHASE)
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("last_purchase_at"))
    )
    converted = F.when(F.col("last_purchase_at") > F.col("exposed_at"), 1).otherwise(0)
    return exposures.join(last_purchases, "user_id", "left").select(
        *exposures.columns, converted.alias("converted")
    )


def compare_arms(
    results: DataFrame, by: Sequence[str] = (), alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute conversion rates, relative lift, Welch's t-test and the winning arm, grouped by ``by``.

    Rows with other variants or an unknown outcome are ignored. Users are not deduplicated.
    """
    return _with_welch_test(results.groupBy(*by).agg(*_arm_totals()), by, alpha)


def compare_arms_by_day(
    results: DataFrame, by: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute :func:`compare_arms` cumulatively through each UTC date, with no sequential testing correction."""
    daily_totals = (
        results.filter(F.col("variant_name").isin(*_ARMS) & is_binary("converted"))
        .groupBy(*by, utc_date("exposed_at").alias("through_date"))
        .agg(*_arm_totals())
    )
    cumulative_window = Window.partitionBy(*by).orderBy("through_date")
    cumulative_totals = daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _ARM_TOTALS}
    )
    return _with_welch_test(cumulative_totals, [*by, "through_date"], alpha)


def _arm_totals() -> list[Column]:
    return [
        F.count_if((F.col("variant_name") == arm) & condition).alias(f"{arm}_{metric}")
        for arm in _ARMS
        for metric, condition in (
            ("n", is_binary("converted")),
            ("conversions", F.col("converted") == 1),
        )
    ]


def _with_welch_test(totals: DataFrame, by: Sequence[str], alpha: float) -> DataFrame:
    sample_size = {arm: F.col(f"{arm}_n") for arm in _ARMS}
    rate = {arm: F.try_divide(f"{arm}_conversions", sample_size[arm]) for arm in _ARMS}
    # For binary outcomes, the sample variance divided by n simplifies to p * (1 - p) / (n - 1).
    rate_variance = {
        arm: F.try_divide(rate[arm] * (1 - rate[arm]), sample_size[arm] - 1)
        for arm in _ARMS
    }
    rate_diff = rate[CHALLENGER] - rate[CHAMPION]
    variance = sum(rate_variance.values())
    degrees_of_freedom = F.try_divide(
        variance**2,
        sum(
            F.try_divide(rate_variance[arm] ** 2, sample_size[arm] - 1) for arm in _ARMS
        ),
    )
    leading_arm = F.when(F.col("t_statistic") > 0, CHALLENGER).otherwise(CHAMPION)
    return (
        totals.select(
            *by,
            *sample_size.values(),
            *[rate[arm].alias(f"{arm}_rate") for arm in _ARMS],
            F.try_divide(rate_diff, rate[CHAMPION]).alias("lift"),
            F.try_divide(rate_diff, F.sqrt(variance)).alias("t_statistic"),
            degrees_of_freedom.alias("degrees_of_freedom"),
        )
        .withColumn(
            "p_value",
            student_t_p_value(F.col("t_statistic"), F.col("degrees_of_freedom")),
        )
        .withColumn("significant", (F.col("p_value") < alpha).eqNullSafe(True))
        .withColumn("winner", F.when(F.col("significant"), leading_arm))
    )
