"""Helpers for locating and loading the shop's tables in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cartsignal.schemas import TABLE_SCHEMAS
from cartsignal.sources.scratch import new_scratch_path
from cartsignal.sources.tables import read_table
from cartsignal.views import SESSION_VIEW, USER_VIEW, FeatureView

# Default reference time ("now") and served model for the queries.
RUN_TIME = datetime(2025, 6, 29, tzinfo=timezone.utc)
MODEL_NAME = "storefront"


def location(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, location(data_dir, table_name), TABLE_SCHEMAS[table_name])


def feature_views(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureView, FeatureView]:
    """Return the user and session views over the feature logs, with new scratch paths for their online tables."""
    return (
        USER_VIEW.stored_at(
            location(data_dir, "user_feature_log"),
            new_scratch_path(spark, "online-users"),
        ),
        SESSION_VIEW.stored_at(
            location(data_dir, "session_feature_log"),
            new_scratch_path(spark, "online-sessions"),
        ),
    )
