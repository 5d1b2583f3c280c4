"""Queries for the user features."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.jobs import features, store
from cartsignal.operators import user_features
from cartsignal.plans.folder import RUN_TIME, feature_views, load, location
from cartsignal.sources.scratch import new_scratch_path

INCREMENTAL_RUNS = (date(2025, 6, 27), date(2025, 6, 28), date(2025, 6, 29))


def user_purchase_features(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Compute purchase recency, frequency and monetary (RFM) features per user."""
    return user_features.purchase_features(
        load(spark, data_dir, "silver_events"), as_of
    )


def preferred_product_category(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return each buyer's most purchased category, with purchase counts for it and across all categories."""
    users = user_features.user_features(
        load(spark, data_dir, "silver_events"),
        load(spark, data_dir, "product_catalog"),
        as_of,
    )
    return users.select(
        "user_id",
        "preferred_product_category",
        "preferred_purchases",
        "categorised_purchases",
    )


def daily_user_features(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the online user table from history, run the daily job once and return the updated table."""
    user_view, _ = feature_views(spark, data_dir)
    store.load_online_table(spark, user_view)
    return features.run_daily_user_features(
        spark,
        events=location(data_dir, "silver_events"),
        catalog=location(data_dir, "product_catalog"),
        snapshots=new_scratch_path(spark, "user-snapshots"),
        online=user_view.online,
        run_time=run_time,
    )


def user_features_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 6, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Backfill point-in-time user feature snapshots as of each midnight in a date range."""
    return features.backfill_user_features(
        spark,
        events=location(data_dir, "silver_events"),
        catalog=location(data_dir, "product_catalog"),
        snapshots=new_scratch_path(spark, "user-snapshots"),
        first_day=first_day,
        last_day=last_day,
        conform=False,
    )


def user_features_incremental(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = INCREMENTAL_RUNS
) -> DataFrame:
    """Build consecutive daily snapshots incrementally from stored aggregates and newly arrived events."""
    work_dir = new_scratch_path(spark, "incremental-user-features")
    events = location(data_dir, "silver_events")
    snapshots = [
        features.update_user_features(
            spark, events, f"{work_dir}/state", f"{work_dir}/snapshots", d
        )
        for d in run_dates
    ]
    return reduce(DataFrame.union, snapshots).select(
        F.col("event_timestamp").alias("run_time"),
        "user_id",
        *user_features.PURCHASE_FEATURES,
    )
