"""Session duration, distinct product count and add-to-cart count, with no inactivity timeout.

Products are counted over all event types. They are deduplicated by a shuffle on session and product, so
a session's product set is never collected in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.times import whole_seconds_between
from cartsignal.operators.skew import BusyKeys
from cartsignal.operators.timeline import (
    RunningAggregate,
    detect_timeline_skew,
    with_running_aggregates,
)
from cartsignal.schemas import ADD_TO_CART
from cartsignal.views import SESSION_VIEW


def viewed_product() -> Column:
    """Return the event's product ID, treating an empty string as null."""
    return F.nullif("product_id", F.lit(""))


def cart_events() -> Column:
    return F.count_if(F.col("event_type") == ADD_TO_CART)


def session_features(events: DataFrame) -> DataFrame:
    """Compute one feature row per session, timestamped with its latest event."""
    # Using ``count_distinct`` would shuffle the timestamps and cart count twice with every product of a session.
    products = (
        events.filter(viewed_product().isNotNull())
        .select("session_id", "product_id")
        .distinct()
    )
    combined = events.select("session_id", "event_timestamp", "event_type").unionByName(
        products, allowMissingColumns=True
    )
    start_time = F.min("event_timestamp")
    end_time = F.max("event_timestamp")
    return combined.groupBy("session_id").agg(
        whole_seconds_between(start_time, end_time).alias("session_duration_seconds"),
        F.count("product_id").alias("distinct_products_viewed_count"),
        cart_events().alias("add_to_cart_count"),
        end_time.alias("event_timestamp"),
    )


def session_feature_history(events: DataFrame) -> DataFrame:
    """Compute cumulative, point-in-time features for each session at each of its event timestamps."""
    grouped_events = events.groupBy("session_id", "event_timestamp").agg(
        cart_events().alias("carts")
    )
    skewed_keys = detect_timeline_skew("session_id", (events, "event_timestamp"))
    return with_session_features(grouped_events, events, skewed_keys).select(
        "session_id", *SESSION_VIEW.features, "event_timestamp"
    )


def with_session_features(
    grouped_events: DataFrame,
    events: DataFrame,
    skewed_keys: BusyKeys,
    **extra_aggregates: RunningAggregate
) -> DataFrame:
    """Add running session features and any extra aggregates to ``grouped_events`` in a single pass.

    ``grouped_events`` must be grouped by at least session and timestamp, with the add-to-cart count in ``carts``.
    ``skewed_keys`` holds the skewed session IDs in ``events``.
    """
    # Each product increments the distinct count once, at its first occurrence in the session.
    first_occurrences = (
        events.filter(viewed_product().isNotNull())
        .groupBy("session_id", "product_id")
        .agg(F.min("event_timestamp").alias("event_timestamp"))
        .select("session_id", "event_timestamp", F.lit(1).alias("_new_product"))
    )
    aggregated = with_running_aggregates(
        grouped_events.withColumn("_new_product", F.lit(0)).unionByName(
            first_occurrences, allowMissingColumns=True
        ),
        skewed_keys,
        F.unix_micros("event_timestamp"),
        {
            "session_started_at": RunningAggregate(F.min, F.col("event_timestamp")),
            "distinct_products_viewed_count": RunningAggregate(
                F.sum, F.col("_new_product")
            ),
            "add_to_cart_count": RunningAggregate(F.sum, F.col("carts")),
            **extra_aggregates,
        },
    )
    return (
        aggregated.filter(F.col("_new_product") == 0)
        .withColumn(
            "session_duration_seconds",
            whole_seconds_between("session_started_at", "event_timestamp"),
        )
        .drop("_new_product")
    )
