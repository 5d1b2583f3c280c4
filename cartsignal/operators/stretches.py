"""Split sessions into session windows at inactivity gaps, merging events that arrive in any order.

A window is stored as a summary row plus one row per distinct product, so even an unbounded session is distributed
across tasks. Product rows are stored under the window's state partition (``home``), which encodes its start period
and whether it has lasted longer than one period. They are rewritten only when that partition changes, not each time
the window is extended, and products of long windows are stored separately from those of old, short windows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.times import (
    to_micros,
    micros_between,
    period_number,
    whole_seconds_between,
)
from cartsignal.operators.salting import (
    SALT_MASK_COL,
    salted_join_totals,
    aggregate_with_salt_mask,
)
from cartsignal.operators.session_features import cart_events, viewed_product

INACTIVITY_GAP = timedelta(hours=24)

SUMMARY_SCHEMA = f"""
    session_id string, started_at timestamp, ended_at timestamp, products bigint, carts bigint,
    {SALT_MASK_COL} bigint"""
PRODUCT_SCHEMA = "session_id string, product_id string, home string"


def preaggregate_events(
    events: DataFrame, inactivity_gap: timedelta = INACTIVITY_GAP
) -> DataFrame:
    """Aggregate events by session, product and period. No gap within a period can exceed ``inactivity_gap``."""
    state_partition = F.concat(
        F.lit("new"), period_number("event_timestamp", inactivity_gap)
    )
    return events.groupBy(
        "session_id",
        viewed_product().alias("product_id"),
        state_partition.alias("home"),
    ).agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        cart_events().alias("carts"),
    )


def merge_spans(
    summaries: DataFrame,
    preaggregated: DataFrame,
    inactivity_gap: timedelta = INACTIVITY_GAP,
) -> DataFrame:
    """Return new time spans and the existing windows they merge with, each with its merged window in ``stretch``.

    A session has one span per period or window, never per event. A gap of exactly ``inactivity_gap`` does not
    start a new window.
    """
    agg_exprs = (
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("carts").alias("carts"),
    )
    new_spans = aggregate_with_salt_mask(
        preaggregated, ["session_id", "home"], "product_id", *agg_exprs
    ).withColumn("is_new", F.lit(True))
    existing_spans = summaries.withColumns(
        {
            "home": _state_partition("started_at", "ended_at", inactivity_gap),
            "is_new": F.lit(False),
        }
    )

    ordered_window = Window.partitionBy("session_id").orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_window_start = F.coalesce(
        micros_between(previous_end, "started_at") > to_micros(inactivity_gap),
        F.lit(True),
    )
    merged_window = Window.partitionBy("session_id", "start")
    merged_summary = F.struct(
        F.col("start").alias("started_at"),
        F.col("end").alias("ended_at"),
        _state_partition("start", "end", inactivity_gap).alias("home"),
        F.col("all_carts").alias("carts"),
        F.col("all_salts").alias(SALT_MASK_COL),
    )
    return (
        new_spans.union(existing_spans.select(*new_spans.columns))
        .withColumn("opens", is_window_start)
        .withColumn(
            "start",
            F.max(F.when(F.col("opens"), F.col("started_at"))).over(ordered_window),
        )
        .withColumns(
            {
                "end": F.max("ended_at").over(merged_window),
                "all_carts": F.sum("carts").over(merged_window),
                "all_salts": F.bit_or(SALT_MASK_COL).over(merged_window),
                "touched": F.bool_or("is_new").over(merged_window),
            }
        )
        .filter("touched")
        .select(*new_spans.columns, "opens", merged_summary.alias("stretch"))
    )


def distinct_products(spans: DataFrame, span_products: DataFrame) -> DataFrame:
    """Deduplicate products within each merged window. ``is_filed`` marks those already in its state partition."""
    partition_mapping = spans.select(
        "session_id", "home", SALT_MASK_COL, F.col("stretch.home").alias("new_home")
    )
    return (
        salted_join_totals(
            span_products, partition_mapping, ["session_id", "home"], "product_id"
        )
        .groupBy("session_id", "product_id", "new_home")
        .agg(F.bool_or(F.col("home") == F.col("new_home")).alias("is_filed"))
        .withColumnRenamed("new_home", "home")
    )


def summarise_session_windows(spans: DataFrame, products: DataFrame) -> DataFrame:
    """Return one summary row per merged session window."""
    product_counts = products.groupBy("session_id", "home").agg(
        F.count("*").alias("products")
    )
    summaries = (
        spans.filter("opens")
        .select("session_id", "stretch.*")
        .join(product_counts, ["session_id", "home"], "left")
    )
    return summaries.drop("home").fillna({"products": 0})


def session_window_features(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        "session_id",
        "started_at",
        "ended_at",
        whole_seconds_between("started_at", "ended_at").alias(
            "session_duration_seconds"
        ),
        F.col("products").alias("distinct_products_viewed_count"),
        F.col("carts").alias("add_to_cart_count"),
    )


def _state_partition(start_col: str, end_col: str, inactivity_gap: timedelta) -> Column:
    # Two windows of a session cannot start in the same period, so (session_id, home) uniquely identifies a window.
    duration_label = F.when(
        micros_between(start_col, end_col) > to_micros(inactivity_gap), "long"
    ).otherwise("short")
    return F.concat(duration_label, period_number(start_col, inactivity_gap))
