"""Build labels and training examples directly from the clickstream, without data leakage."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.operators.ingestion import filter_events
from cartsignal.operators.session_features import cart_events, with_session_features
from cartsignal.operators.skew import BusyKeys
from cartsignal.operators.timeline import (
    RunningAggregate,
    detect_timeline_skew_by_key,
    asof_join,
    detect_timeline_skew,
)
from cartsignal.operators.user_features import (
    purchase_total_changes,
    with_purchase_features,
)
from cartsignal.schemas import BEHAVIOUR_FEATURES, PURCHASE


def with_next_purchase(
    df: DataFrame,
    time_col: str,
    purchases: DataFrame,
    output_col: str,
    horizon: timedelta | None = None,
    busy: BusyKeys | None = None,
) -> DataFrame:
    """Add the timestamp of the first purchase in the row's session strictly after ``time_col``, within the horizon."""
    joined = asof_join(
        df,
        time_col,
        purchases.select("session_id", "event_timestamp"),
        "event_timestamp",
        "session_id",
        output_col,
        tolerance=horizon,
        forward=True,
        strict=True,
        busy=busy,
    )
    return joined.withColumn(output_col, F.col(output_col)["event_timestamp"])


def label_events(events: DataFrame) -> DataFrame:
    """Return non-purchase events, with ``target`` set to 1 if a purchase follows in the same session."""
    browsing_events = events.filter(F.col("event_type") != PURCHASE)
    purchases = filter_events(events, PURCHASE)
    skewed_sessions = detect_timeline_skew("session_id", (events, "event_timestamp"))
    labelled = with_next_purchase(
        browsing_events,
        "event_timestamp",
        purchases,
        "next_purchase_at",
        busy=skewed_sessions,
    )
    return labelled.withColumn(
        "target", F.col("next_purchase_at").isNotNull().cast("int")
    )


def build_training_examples(events: DataFrame) -> DataFrame:
    """Build one example per known user, session and browsing timestamp, with point-in-time features.

    Future events are used only to compute ``target``. ``session_started_at`` is included for time-based splits.
    """
    skewed_keys = detect_timeline_skew_by_key(
        (events, ["session_id", "user_id"], "event_timestamp")
    )
    is_purchase = F.col("event_type") == PURCHASE
    events_by_timestamp = events.groupBy(
        "session_id",
        "event_timestamp",
        F.when(~is_purchase, F.col("user_id")).alias("user_id"),
    ).agg(cart_events().alias("carts"), F.bool_or(is_purchase).alias("bought"))
    last_purchase = RunningAggregate(
        F.max, F.when(F.col("bought"), F.col("event_timestamp")), backward=True
    )
    examples = (
        with_session_features(
            events_by_timestamp,
            events,
            skewed_keys["session_id"],
            last_purchase_at=last_purchase,
        )
        .filter(F.col("user_id").isNotNull())
        .withColumn(
            "target",
            F.when(F.col("last_purchase_at") > F.col("event_timestamp"), 1).otherwise(
                0
            ),
        )
    )

    skewed_users = skewed_keys["user_id"].without_null()
    changes = purchase_total_changes(events, skewed_users)
    examples = asof_join(
        examples,
        "event_timestamp",
        changes,
        "changed_at",
        "user_id",
        "totals",
        busy=skewed_users,
    )
    return with_purchase_features(examples, "totals", "event_timestamp").select(
        "user_id",
        "session_id",
        "event_timestamp",
        *BEHAVIOUR_FEATURES,
        "target",
        "session_started_at"
    )
