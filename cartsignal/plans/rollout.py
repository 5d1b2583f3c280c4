"""Queries for experiments and canary releases."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.jobs import rollout
from cartsignal.operators import canary, experiments
from cartsignal.plans.folder import load, location
from cartsignal.sources.scratch import new_scratch_path
from cartsignal.sources.tables import read_table
from cartsignal.streaming import monitors

BAKE_END = datetime(2025, 6, 30, 11, 30, tzinfo=timezone.utc)


def assign_variants(
    spark: SparkSession, data_dir: str, weights: Sequence[int] = (0, 10, 50)
) -> DataFrame:
    """Assign a variant to each requesting user at each challenger weight."""
    return (
        load(spark, data_dir, "prediction_requests")
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("n_requests"))
        .select(
            "user_id",
            F.explode(F.lit(list(weights))).alias("challenger_weight"),
            "n_requests",
        )
        .withColumn(
            "variant_name",
            experiments.assign_variant("user_id", F.col("challenger_weight")),
        )
    )


def build_experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exposed user's variant and whether they converted after exposure."""
    predictions_path = location(data_dir, "inference_log")
    events_path = location(data_dir, "silver_events")
    return rollout.build_experiment_results(
        spark, predictions_path, events_path, new_scratch_path(spark, "experiment")
    ).rows


def ab_test_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates, lift, Welch's t-test results and the winner for each experiment."""
    return rollout.analyse_experiments(spark, location(data_dir, "experiment_results"))


def ab_test_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's cumulative lift and significance by day."""
    daily_results = experiments.compare_arms_by_day(
        load(spark, data_dir, "experiment_results"), ["experiment_id"]
    )
    return daily_results.drop(
        "champion_rate", "challenger_rate", "degrees_of_freedom", "winner"
    )


def canary_analysis(
    spark: SparkSession, data_dir: str, end: datetime = BAKE_END
) -> DataFrame:
    """Check each endpoint's challenger against its health thresholds at the end of the bake period."""
    return rollout.check_canary(
        spark, location(data_dir, "endpoint_metrics"), end
    ).report


def variant_metric_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each endpoint metric by variant and minute."""
    return canary.metric_buckets(load(spark, data_dir, "endpoint_metrics"))


def canary_whole_bake_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each challenger over full 15-minute bake periods and count the minutes that breached a threshold."""
    return canary.evaluate_bake_periods(load(spark, data_dir, "endpoint_metrics"))


def canary_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the endpoint metrics as a stream and return the per-minute canary health checks."""
    work_dir = new_scratch_path(spark, "canary-monitor")
    source_path = location(data_dir, "endpoint_metrics")
    monitors.monitor_canary(
        spark, source_path, f"{work_dir}/verdicts", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{work_dir}/verdicts")


def variant_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per endpoint and variant, since averages mask slow requests."""
    return canary.latency_percentiles(load(spark, data_dir, "endpoint_metrics"))
