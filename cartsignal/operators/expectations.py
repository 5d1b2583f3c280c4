"""Data quality rules and validation suites for the feature and training tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.verdicts import Verdict


@dataclass(frozen=True)
class ForbiddenCondition:
    """Require that no row matches a SQL condition. Rows where the condition evaluates to null pass."""

    name: str
    condition: str

    def failures(self) -> Column:
        return F.count_if(F.expr(self.condition))


@dataclass(frozen=True)
class MinRowCount:
    """Require a minimum number of rows to match a SQL condition. The failure count is the shortfall."""

    name: str
    rows: int
    condition: str = "true"

    def failures(self) -> Column:
        return F.greatest(self.rows - F.count_if(F.expr(self.condition)), F.lit(0))


@dataclass(frozen=True)
class UniqueKey:
    """Require a unique key. Every row with a duplicate key fails; keys that contain a null are ignored."""

    name: str
    key: tuple[str, ...]


Rule = ForbiddenCondition | MinRowCount | UniqueKey

_ORDER_VALUE_VALID = ForbiddenCondition(
    "order_value_valid",
    "avg_order_value_90d < 0 OR avg_order_value_90d >= double('inf')",
)
_TARGET_NOT_NULL = ForbiddenCondition("target_not_null", "target IS NULL")
_TARGET_BINARY = ForbiddenCondition("target_binary", "target NOT IN (0, 1)")

USER_SNAPSHOT_RULES = (
    ForbiddenCondition("user_id_not_null", "user_id IS NULL"),
    UniqueKey("user_id_unique", ("user_id",)),
    ForbiddenCondition(
        "purchase_count_positive",
        "lifetime_purchase_count IS NULL OR lifetime_purchase_count < 1",
    ),
    ForbiddenCondition(
        "days_not_negative",
        "days_since_last_purchase IS NULL OR days_since_last_purchase < 0",
    ),
)

USER_FEATURE_RULES = (*USER_SNAPSHOT_RULES, _ORDER_VALUE_VALID)

MODEL_EXAMPLE_RULES = (
    UniqueKey("example_id_unique", ("example_id",)),
    _TARGET_NOT_NULL,
    _TARGET_BINARY,
    ForbiddenCondition(
        "counts_not_negative",
        """least(lifetime_purchase_count, days_since_last_purchase, session_duration_seconds,
                 distinct_products_viewed_count, add_to_cart_count) < 0""",
    ),
    _ORDER_VALUE_VALID,
    ForbiddenCondition(
        "device_flags_valid",
        """device_type_mobile NOT IN (0, 1) OR device_type_desktop NOT IN (0, 1)
           OR (device_type_mobile = 1 AND device_type_desktop = 1)""",
    ),
)

LABELLED_REQUEST_RULES = (
    UniqueKey("request_id_unique", ("request_id",)),
    _TARGET_NOT_NULL,
    _TARGET_BINARY,
)

TRAINABLE_RULES = (
    _TARGET_NOT_NULL,
    _TARGET_BINARY,
    MinRowCount("has_positives", 1, "target = 1"),
    MinRowCount("has_negatives", 1, "target = 0"),
)


def check_expectations(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> Verdict:
    """Count the violations of each rule, grouped by ``by``.

    The report has ``rule_name``, ``n_rows``, ``n_failed`` and ``passed``. Rules are evaluated in a single pass,
    except that each uniqueness rule needs a separate shuffle of its key columns.
    """
    if not rules:
        raise ValueError("the rule suite is empty")
    condition_rules = [rule for rule in rules if not isinstance(rule, UniqueKey)]
    reports = [
        _count_duplicates(df, rule, by) for rule in rules if isinstance(rule, UniqueKey)
    ]
    if condition_rules:
        reports.append(_count_failures(df, condition_rules, by))
    report = reduce(DataFrame.unionByName, reports).select(
        *by, "rule_name", "n_rows", "n_failed", (F.col("n_failed") == 0).alias("passed")
    )
    return Verdict("the data breaks its rules", report, ~F.col("passed"))


def _count_failures(
    df: DataFrame, rules: Sequence[ForbiddenCondition | MinRowCount], by: Sequence[str]
) -> DataFrame:
    results = [
        F.struct(F.lit(rule.name).alias("rule_name"), rule.failures().alias("n_failed"))
        for rule in rules
    ]
    totals = df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.array(*results).alias("_results")
    )
    return totals.select(*by, "n_rows", F.inline_outer("_results"))


def _count_duplicates(df: DataFrame, rule: UniqueKey, by: Sequence[str]) -> DataFrame:
    rows_per_key = F.col("_copies")
    is_duplicate = F.least(
        rows_per_key > 1, *[F.col(name).isNotNull() for name in rule.key]
    )
    return (
        df.groupBy(*dict.fromkeys([*by, *rule.key]))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*by)
        .agg(
            F.lit(rule.name).alias("rule_name"),
            F.zeroifnull(F.sum(rows_per_key)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(is_duplicate, rows_per_key))).alias("n_failed"),
        )
    )
