"""Queries that monitor production data for drift, traffic volume and event lateness."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.times import DAY
from cartsignal.jobs import monitoring
from cartsignal.operators import drift, profiles
from cartsignal.operators.distributions import estimate_ks
from cartsignal.operators.metrics import normalise_prediction_log
from cartsignal.plans.folder import RUN_TIME, load, location
from cartsignal.plans.serving import build_serving_log
from cartsignal.schemas import BEHAVIOUR_FEATURES, CATEGORICAL_FEATURES
from cartsignal.sources.scratch import new_scratch_path
from cartsignal.sources.tables import read_table
from cartsignal.streaming import monitors

LOG_CUTOFFS = (RUN_TIME, RUN_TIME + DAY)


def daily_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-column drift report, with a flag indicating whether retraining is needed."""
    baseline_path = location(data_dir, "model_examples")
    production_path = location(data_dir, "inference_log")
    return monitoring.check_drift(
        spark,
        baseline_path,
        production_path,
        new_scratch_path(spark, "drift-reports"),
        RUN_TIME.date(),
    ).report.drop("n_rows")


def monitor_new_serving_logs(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = LOG_CUTOFFS
) -> DataFrame:
    """Split the serving log at the timestamps in ``cuts`` and return a daily drift report for each interval."""
    log_path = build_serving_log(spark, data_dir)
    reports_path = new_scratch_path(spark, "drift-reports")
    baseline_path = location(data_dir, "model_examples")
    for day_offset, (since, before) in enumerate(pairwise([None, *cuts, None])):
        run_date = RUN_TIME.date() + day_offset * DAY
        monitoring.check_drift(
            spark,
            baseline_path,
            log_path,
            reports_path,
            run_date,
            since=since,
            before=before,
        )
    return read_table(spark, reports_path).select(
        (F.datediff("run_date", F.lit(RUN_TIME.date())) + 1).alias("run_number"),
        *("column_name", "n_rows", "method", "score", "drifted", "dataset_drift"),
    )


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Kolmogorov-Smirnov and Wasserstein statistics for each numeric feature."""
    return drift.numeric_drift(
        *_load_baseline_and_current(spark, data_dir), BEHAVIOUR_FEATURES
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chi-square test and Jensen-Shannon distance for each categorical feature."""
    return drift.categorical_drift(
        *_load_baseline_and_current(spark, data_dir), CATEGORICAL_FEATURES
    )


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model version's conversion rate and scores with the training baseline."""
    return drift.target_drift(
        *_load_baseline_and_current(spark, data_dir), by=["model_version"]
    )


def drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate dataset drift per log date to show when it began and how many features it affected."""
    return drift.dataset_drift(
        *_load_baseline_and_current(spark, data_dir), outcomes=(), by=["log_date"]
    ).drop("columns")


def approx_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily Kolmogorov-Smirnov distance for the numeric features and the propensity score."""
    return estimate_ks(
        *_load_baseline_and_current(spark, data_dir),
        [*BEHAVIOUR_FEATURES, "propensity"],
        by=["log_date"],
    )


def drift_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the prediction log as a stream and return the daily categorical drift metrics."""
    work_dir = new_scratch_path(spark, "drift-monitor")
    source_path = location(data_dir, "inference_log")
    baseline_path = location(data_dir, "model_examples")
    monitors.monitor_drift(
        spark,
        source_path,
        baseline_path,
        f"{work_dir}/figures",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return read_table(spark, f"{work_dir}/figures")


def approx_daily_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users and sessions per day for sizing the online tables."""
    return profiles.estimate_active_entities(load(spark, data_dir, "silver_events"))


def event_lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily event lateness percentiles for choosing watermark delays."""
    return profiles.event_lateness(load(spark, data_dir, "silver_events"))


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return drift.as_baseline(
        load(spark, data_dir, "model_examples")
    ), normalise_prediction_log(load(spark, data_dir, "inference_log"))
