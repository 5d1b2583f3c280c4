"""Per-user purchase features: frequency, order value, recency and preferred category.

Every feature is derived from mergeable totals, so partial aggregation reduces a high-volume user to a few
rows before the shuffle, and totals can be stored and updated incrementally. Events are not deduplicated.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.times import (
    DAY,
    MICROSECOND,
    as_utc,
    floor_div,
    timestamp_literal,
    to_micros,
    utc_date,
    utc_midnight,
)
from cartsignal.operators.ingestion import filter_events
from cartsignal.operators.skew import BusyKeys
from cartsignal.operators.timeline import RunningAggregate, with_running_aggregates
from cartsignal.schemas import PURCHASE

ORDER_VALUE_WINDOW = timedelta(days=90)

PURCHASE_FEATURES = (
    "lifetime_purchase_count",
    "avg_order_value_90d",
    "days_since_last_purchase",
)

# Maps each total used by the features to the aggregate function that merges it.
_TOTAL_AGGREGATES = {
    "purchases": F.sum,
    "priced": F.sum,
    "spent": F.sum,
    "last_purchase_on": F.max,
}


def purchase_features(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the three purchase features for each user with a purchase at or before ``as_of``."""
    totals = _aggregate_totals(_totals_as_of(events, as_of), "user_id")
    return totals.select("user_id", *_features(utc_date(timestamp_literal(as_of))))


def user_features(events: DataFrame, catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the purchase features and the most purchased category, with its supporting counts.

    Ties resolve to the category that sorts first. Products without a known category count as purchases only.
    """
    totals = _aggregate_totals(
        _with_category(_totals_as_of(events, as_of), catalog), "user_id", "category"
    )
    return _roll_up_categories(totals, ["user_id"], utc_date(timestamp_literal(as_of)))


def purchase_totals_with_validity(
    events: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return per-purchase totals with the range of midnight snapshots they are valid for.

    A purchase is included in every snapshot from ``counts_from`` onward, and its price through ``priced_until``.
    """
    totals = _per_purchase_totals(events)
    if catalog is not None:
        totals = _with_category(totals, catalog)
    purchase_date = F.col("last_purchase_on")
    return totals.withColumns(
        {
            "counts_from": F.when(
                F.col("event_timestamp") > utc_midnight(purchase_date),
                purchase_date + 1,
            ).otherwise(purchase_date),
            "priced_until": purchase_date + ORDER_VALUE_WINDOW.days,
        }
    ).drop("product_id", "event_timestamp")


def compact_totals(
    totals: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Merge totals that have the same validity within the date range. Without ``end_date``, none are filtered out."""
    priced_until = F.greatest("priced_until", F.lit(start_date - DAY))
    if end_date is not None:
        totals = totals.filter(F.col("counts_from") <= end_date)
        priced_until = F.least(priced_until, F.lit(end_date))
    totals = totals.withColumns(
        {
            "counts_from": F.greatest("counts_from", F.lit(start_date)),
            "priced_until": priced_until,
        }
    )
    return _aggregate_totals(
        totals, *[name for name in totals.columns if name not in _TOTAL_AGGREGATES]
    )


def build_daily_snapshots(
    totals: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build feature snapshots at each UTC midnight in a date range, from totals compacted for that range.

    The preferred category is included if the totals were built with a catalog.
    """
    snapshot_date = F.col("snapshot_date")
    daily_totals = (
        totals.filter(F.col("counts_from") <= end_date)
        # Compaction leaves only a few rows per user, category and day, so dates can be exploded after the shuffle.
        .repartition("user_id").withColumn(
            "snapshot_date", F.explode(F.sequence("counts_from", F.lit(end_date)))
        )
    )
    daily_totals = _mask_prices_outside_window(
        daily_totals, snapshot_date <= F.col("priced_until")
    )
    group_cols = ["user_id", "snapshot_date"]
    if "category" in totals.columns:
        snapshots = _roll_up_categories(
            _aggregate_totals(daily_totals, *group_cols, "category"),
            group_cols,
            snapshot_date,
        )
    else:
        snapshots = _aggregate_totals(daily_totals, *group_cols).select(
            *group_cols, *_features(snapshot_date)
        )
    return snapshots.withColumn("event_timestamp", utc_midnight(snapshot_date))


def purchase_total_changes(events: DataFrame, skewed_keys: BusyKeys) -> DataFrame:
    """Compute each user's totals at every ``changed_at``, when a purchase enters or exits the order value window.

    Prices are never subtracted, because one very large price would cause precision loss in all later means.
    Instead, time is split into window-length blocks, so each window is a prefix of one block plus a suffix
    of the previous one.
    """
    window_micros = to_micros(ORDER_VALUE_WINDOW + MICROSECOND)
    change_time = F.col("_at")
    is_entry = F.col("_enters")
    changes = (
        _per_purchase_totals(events)
        .withColumn("_enters", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn(
            "_at",
            F.unix_micros("event_timestamp")
            + F.when(is_entry, 0).otherwise(window_micros),
        )
        .withColumn("_block", floor_div(change_time, window_micros))
    )
    aggregates = {
        name: RunningAggregate(_TOTAL_AGGREGATES[name], F.when(is_entry, F.col(name)))
        for name in ("purchases", "last_purchase_on")
    }
    for name in ("priced", "spent"):
        aggregates[f"{name}_entered"] = RunningAggregate(
            F.sum, F.when(is_entry, F.col(name)), within=("_block",)
        )
        aggregates[f"{name}_yet_to_leave"] = RunningAggregate(
            F.sum,
            F.when(~is_entry, F.col(name)),
            backward=True,
            strict=True,
            within=("_block",),
        )
    return with_running_aggregates(
        changes, skewed_keys, change_time, aggregates
    ).select(
        "user_id",
        F.timestamp_micros(change_time).alias("changed_at"),
        "purchases",
        "last_purchase_on",
        *[
            (
                F.zeroifnull(f"{name}_entered") + F.zeroifnull(f"{name}_yet_to_leave")
            ).alias(name)
            for name in ("priced", "spent")
        ],
    )


def with_purchase_features(df: DataFrame, totals_col: str, time_col: str) -> DataFrame:
    """Replace the ``totals_col`` struct with the purchase features derived from it as of each row's timestamp."""
    passthrough_cols = df.drop(totals_col).columns
    return df.select(*passthrough_cols, f"{totals_col}.*").select(
        *passthrough_cols, *_features(utc_date(time_col))
    )


def _per_purchase_totals(events: DataFrame) -> DataFrame:
    return (
        filter_events(events, PURCHASE)
        .filter(F.col("user_id").isNotNull())
        .select(
            "user_id",
            "product_id",
            "event_timestamp",
            F.lit(1).cast("long").alias("purchases"),
            F.col("price").isNotNull().cast("long").alias("priced"),
            F.col("price").alias("spent"),
            utc_date("event_timestamp").alias("last_purchase_on"),
        )
    )


def _totals_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    totals = _per_purchase_totals(events).filter(
        F.col("event_timestamp") <= timestamp_literal(as_of)
    )
    return _mask_prices_outside_window(
        totals,
        F.col("event_timestamp")
        >= timestamp_literal(as_utc(as_of) - ORDER_VALUE_WINDOW),
    )


def _mask_prices_outside_window(totals: DataFrame, in_window: Column) -> DataFrame:
    return totals.withColumns(
        {name: F.when(in_window, F.col(name)) for name in ("priced", "spent")}
    )


def _with_category(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    # No join hint: Spark broadcasts the catalog if it is small enough, and otherwise splits skewed partitions.
    return totals.join(catalog.select("product_id", "category"), "product_id", "left")


def _aggregate_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    return totals.groupBy(*group_cols).agg(*_total_agg_exprs())


def _total_agg_exprs() -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in _TOTAL_AGGREGATES.items()]


def _features(as_of_date: Column) -> list[Column]:
    return [
        F.col("purchases").alias("lifetime_purchase_count"),
        F.try_divide("spent", "priced").alias("avg_order_value_90d"),
        F.datediff(as_of_date, "last_purchase_on")
        .cast("long")
        .alias("days_since_last_purchase"),
    ]


def _roll_up_categories(
    totals: DataFrame, group_cols: list[str], as_of_date: Column
) -> DataFrame:
    category_purchases = F.when(F.col("category").isNotNull(), F.col("purchases"))
    sort_key = F.when(
        category_purchases.isNotNull(), F.struct(-category_purchases, "category")
    )
    return (
        totals.groupBy(*group_cols)
        .agg(
            *_total_agg_exprs(),
            F.min(sort_key)["category"].alias("preferred_product_category"),
            F.zeroifnull(F.max(category_purchases)).alias("preferred_purchases"),
            F.zeroifnull(F.sum(category_purchases)).alias("categorised_purchases"),
        )
        .select(
            *group_cols,
            *_features(as_of_date),
            "preferred_product_category",
            "preferred_purchases",
            "categorised_purchases",
        )
    )
