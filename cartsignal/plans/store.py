"""Queries on the feature histories and the online tables."""

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.times import timestamp_literal
from cartsignal.jobs import store
from cartsignal.operators import retrieval
from cartsignal.plans.folder import RUN_TIME, feature_views, load, location
from cartsignal.sources.scratch import new_scratch_path
from cartsignal.sources.stores import read_history
from cartsignal.views import USER_VIEW

MATERIALIZATION_ENDS = (
    datetime(2025, 4, 27, tzinfo=timezone.utc),
    datetime(2025, 5, 26, tzinfo=timezone.utc),
    datetime(2025, 6, 16, tzinfo=timezone.utc),
)
COMPACTION_CUTOFF = datetime(2025, 6, 1, tzinfo=timezone.utc)
SERVED_FEATURES = (
    "user:lifetime_purchase_count",
    "user:avg_order_value_90d",
    "session:add_to_cart_count",
)


def materialize_user_features(
    spark: SparkSession, data_dir: str, ends: Sequence[datetime] = MATERIALIZATION_ENDS
) -> DataFrame:
    """Return a snapshot of the online user table after each incremental materialization."""
    user_view, _ = feature_views(spark, data_dir)
    snapshots = [
        store.materialize_view(spark, user_view, end).select(
            timestamp_literal(end).alias("run_end"), "*"
        )
        for end in ends
    ]
    return reduce(DataFrame.union, snapshots)


def check_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data quality rule per run of the user feature job."""
    return store.check_feature_runs(
        spark, location(data_dir, "user_feature_log")
    ).report


def publish_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the user feature runs that pass validation and return the published history."""
    work_dir = new_scratch_path(spark, "publishing")
    return store.publish_feature_runs(
        spark,
        location(data_dir, "user_feature_log"),
        f"{work_dir}/snapshots",
        f"{work_dir}/held_back",
    )


def compact_user_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = COMPACTION_CUTOFF
) -> DataFrame:
    """Return the user feature history without duplicate, superseded or expired rows."""
    user_view, _ = feature_views(spark, data_dir)
    return store.compact_history(
        spark, user_view, new_scratch_path(spark, "compacted-history"), cutoff
    )


def point_in_time_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the user features as of its event timestamp."""
    events = load(spark, data_dir, "silver_events").select(
        "event_id", "user_id", "event_timestamp"
    )
    joined = retrieval.point_in_time_join(
        events,
        "event_timestamp",
        {USER_VIEW: load(spark, data_dir, "user_feature_log")},
    )
    return joined.select(
        *events.columns,
        F.col("user_timestamp").alias("feature_timestamp"),
        *USER_VIEW.features,
    )


def lookup_online_features(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = SERVED_FEATURES,
    as_of: datetime = RUN_TIME,
) -> DataFrame:
    """Look up the named online features for each request at time ``as_of``."""
    requests = load(spark, data_dir, "prediction_requests").select(
        "request_id", "user_id", "session_id"
    )
    enriched = retrieval.lookup_features(
        requests, _load_histories(spark, data_dir), names, as_of
    )
    flag_cols = [name for name in enriched.columns if name.endswith("_found")]
    return enriched.select(
        "request_id", *flag_cols, *[name.partition(":")[2] for name in names]
    )


def feature_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with fresh, expired or missing features per day and feature view."""
    requests = load(spark, data_dir, "prediction_requests")
    return retrieval.feature_coverage(
        requests, "request_timestamp", _load_histories(spark, data_dir)
    )


def _load_histories(spark: SparkSession, data_dir: str) -> retrieval.ViewTables:
    return {view: read_history(spark, view) for view in feature_views(spark, data_dir)}
