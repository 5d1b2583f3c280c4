"""Streaming jobs that incrementally update drift metrics and canary results."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartsignal import schemas
from cartsignal.functions.times import HOUR, period_number, utc_date
from cartsignal.operators import canary, drift
from cartsignal.operators.distributions import category_counts, compare_categories
from cartsignal.sources.frames import cached
from cartsignal.sources.scratch import materialize
from cartsignal.sources.stores import get_partition_values, upsert
from cartsignal.sources.streams import (
    Source,
    for_each_batch,
    format_interval,
    read_stream,
)
from cartsignal.sources.tables import MicroBatch, VersionedTable, read_table

_CATEGORY_COUNTS_SCHEMA = "log_date date, column_name string, value string, n bigint"
_DRIFT_METRICS_SCHEMA = "log_date date, column_name string, n_current bigint, js_distance double, drifted boolean"

_CANARY_RESULTS_SCHEMA = """
    endpoint_name string, window_end timestamp, champion_latency double, challenger_latency double,
    challenger_errors double, has_data boolean, healthy boolean, _hour bigint"""


def monitor_drift(
    spark: SparkSession,
    source: Source,
    baseline: str,
    output: str,
    checkpoint: str,
    columns: Sequence[str] = schemas.CATEGORICAL_FEATURES,
    threshold: float = drift.DEFAULT_RULES.distance,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Track the daily Jensen-Shannon distance of categorical columns from the training baseline.

    Each batch adds its category counts to the running totals and recomputes only the affected dates, however old.
    """
    baseline_counts_df = materialize(
        category_counts(drift.as_baseline(read_table(spark, baseline)), columns),
        "baseline",
    )
    totals_table = VersionedTable(
        spark, f"{checkpoint}/tally", _CATEGORY_COUNTS_SCHEMA, partition_by="log_date"
    )
    metrics_table = VersionedTable(
        spark, output, _DRIFT_METRICS_SCHEMA, partition_by="log_date"
    ).declare()

    def compute_drift_metrics(counts_df: DataFrame) -> DataFrame:
        has_drifted = (F.col("js_distance") >= threshold).alias("drifted")
        comparison_df = compare_categories(baseline_counts_df, counts_df, ["log_date"])
        return comparison_df.select(
            "log_date", "column_name", "n_current", "js_distance", has_drifted
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        counts_df = category_counts(batch_df, columns, ["log_date"])
        _update_totals_and_report(
            counts_df,
            ["column_name", "value"],
            batch,
            totals_table,
            metrics_table,
            compute_drift_metrics,
        )

    log_df = read_stream(spark, source, schemas.INFERENCE_LOG_SCHEMA).select(
        utc_date("logged_at").alias("log_date"), *columns
    )
    return for_each_batch(log_df, process_batch, checkpoint, every)


def monitor_canary(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    bake: timedelta = canary.BAKE_PERIOD,
    lateness: timedelta | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Evaluate each endpoint's canary health over a trailing ``bake`` window that slides by one minute.

    By default late data is never dropped: each batch is added to a table of running totals. With ``lateness``,
    open windows are kept in Spark's state store instead, and measurements behind the watermark are dropped.
    """
    metrics_df = read_stream(spark, source, schemas.ENDPOINT_METRICS_SCHEMA)
    key_columns = ["endpoint_name", "window_end"]
    totals_table = VersionedTable(
        spark,
        f"{checkpoint}/tally",
        f"{canary.WINDOW_TOTALS_SCHEMA}, _hour bigint",
        partition_by="_hour",
    )
    results_table = VersionedTable(
        spark, output, _CANARY_RESULTS_SCHEMA, partition_by="_hour"
    ).declare()
    hour = period_number("window_end", HOUR)

    def evaluate_windows(totals_df: DataFrame) -> DataFrame:
        return canary.evaluate_trailing_windows(totals_df).withColumn("_hour", hour)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        totals_df = canary.trailing_totals(batch_df, bake).withColumn("_hour", hour)
        _update_totals_and_report(
            totals_df, key_columns, batch, totals_table, results_table, evaluate_windows
        )

    def upsert_results(totals_df: DataFrame, _: MicroBatch) -> None:
        # Write even on a retry, because the state store only commits once its output has been consumed.
        upsert(results_table, evaluate_windows(totals_df), key_columns)

    if lateness is None:
        return for_each_batch(metrics_df, process_batch, checkpoint, every)
    updated_windows_df = canary.trailing_totals(
        metrics_df.withWatermark("ts", format_interval(lateness)), bake
    )
    return for_each_batch(
        updated_windows_df, upsert_results, checkpoint, every, output_mode="update"
    )


def _update_totals_and_report(
    batch_totals_df: DataFrame,
    key_columns: Sequence[str],
    batch: MicroBatch,
    totals_table: VersionedTable,
    output: VersionedTable,
    build_report: Callable[[DataFrame], DataFrame],
) -> None:
    """Add a batch's totals to the running totals and recompute the affected output partitions.

    The totals table commits last, so retries are idempotent: they start from the same totals and write the same rows.
    """
    if totals_table.has_applied(batch):
        return
    key_columns = [totals_table.partition_by, *key_columns]
    with cached(batch_totals_df):
        existing_df = totals_table.read(
            get_partition_values(batch_totals_df, totals_table.partition_by)
        )
        sums = [
            F.sum(name).alias(name)
            for name in batch_totals_df.drop(*key_columns).columns
        ]
        staged = totals_table.stage(
            batch_totals_df.unionByName(existing_df).groupBy(*key_columns).agg(*sums)
        )
    output.commit(output.stage(build_report(staged.read())))
    totals_table.commit(staged, batch=batch)
