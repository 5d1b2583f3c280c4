"""Batch and streaming queries for session features."""

from pyspark.sql import DataFrame, SparkSession

from cartsignal.jobs import features
from cartsignal.operators.session_features import session_features
from cartsignal.plans.folder import load, location
from cartsignal.sources.scratch import new_scratch_path
from cartsignal.sources.tables import read_table
from cartsignal.streaming import sessions
from cartsignal.views import SESSION_VIEW

_FEATURES_AND_TIME = (*SESSION_VIEW.features, "event_timestamp")


def session_features_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration, distinct product count and add-to-cart count for each session."""
    return session_features(load(spark, data_dir, "silver_events"))


def session_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the session history with cumulative features at each of a session's event timestamps."""
    output_path = new_scratch_path(spark, "session-history")
    return features.backfill_session_history(
        spark, location(data_dir, "silver_events"), output_path
    ).rows.drop("batch_id")


def session_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the processed stream and return the online session table."""
    work_dir = new_scratch_path(spark, "session-tracking")
    source_path = location(data_dir, "processed_records")
    sessions.track_sessions(
        spark,
        source_path,
        f"{work_dir}/online",
        f"{work_dir}/history",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return sessions.read_online_sessions(spark, f"{work_dir}/online").select(
        "session_id", *_FEATURES_AND_TIME, "entity_key"
    )


def raw_to_online_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw stream through ingestion and session tracking, and return the online session table."""
    work_dir = new_scratch_path(spark, "raw-to-online")
    sessions.track_sessions_from_raw(
        spark,
        source=location(data_dir, "raw_records"),
        published=f"{work_dir}/published",
        online=f"{work_dir}/online",
        history=f"{work_dir}/history",
        checkpoint=f"{work_dir}/checkpoint",
    )[-1].awaitTermination()
    return sessions.read_online_sessions(spark, f"{work_dir}/online").select(
        "session_id", *_FEATURES_AND_TIME
    )


def expired_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final features of each session window that has been inactive for over 24 hours."""
    work_dir = new_scratch_path(spark, "session-expiry")
    source_path = location(data_dir, "silver_events")
    sessions.expire_sessions(
        spark, source_path, f"{work_dir}/expired", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{work_dir}/expired")


def append_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a deduplicated stream of feature updates to the offline history and return the table."""
    work_dir = new_scratch_path(spark, "session-history")
    source_path = location(data_dir, "session_feature_log")
    sessions.append_updates(
        spark, source_path, f"{work_dir}/history", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{work_dir}/history").select(
        "session_id", "batch_id", *_FEATURES_AND_TIME, "event_date"
    )


def upsert_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of feature updates (last write wins) and return the online session table."""
    work_dir = new_scratch_path(spark, "online-sessions")
    source_path = location(data_dir, "session_feature_log")
    sessions.upsert_updates(
        spark, source_path, f"{work_dir}/online", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return sessions.read_online_sessions(spark, f"{work_dir}/online").select(
        "session_id", "entity_key", *_FEATURES_AND_TIME, "batch_id"
    )
