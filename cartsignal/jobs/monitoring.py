"""Batch jobs that monitor training data quality and production drift."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.times import MICROSECOND, as_utc, timestamp_literal
from cartsignal.models.inputs import TRAIN, filter_subset
from cartsignal.operators import drift
from cartsignal.operators.expectations import (
    MODEL_EXAMPLE_RULES,
    Rule,
    check_expectations,
)
from cartsignal.operators.profiles import profile_columns
from cartsignal.schemas import MODEL_INPUTS, MONITORED_FEATURES
from cartsignal.sources.frames import filter_time_range
from cartsignal.sources.stores import publish
from cartsignal.sources.tables import Published, VersionedTable, read_dated, read_table
from cartsignal.verdicts import Verdict


def check_examples(
    spark: SparkSession, examples: str, rules: Sequence[Rule] = MODEL_EXAMPLE_RULES
) -> Verdict:
    """Validate the training and test examples before fitting a model."""
    return check_expectations(read_table(spark, examples), rules, ["subset"])


def profile_training_data(
    spark: SparkSession,
    examples: str,
    output: str,
    columns: Sequence[str] = (*MODEL_INPUTS, "propensity", "target"),
) -> Published:
    """Write a profile of each numeric training column: counts, range, mean, quantiles and cardinality."""
    return publish(
        profile_columns(filter_subset(read_table(spark, examples), TRAIN), columns),
        output,
    )


def check_drift(
    spark: SparkSession,
    baseline: str,
    production: str,
    reports: str,
    run_date: date,
    features: Sequence[str] = MONITORED_FEATURES,
    rules: drift.DriftRules = drift.DEFAULT_RULES,
    since: datetime | None = None,
    before: datetime | None = None,
) -> Verdict:
    """Compare production logs with the training baseline and write the drift report to the run date's partition.

    ``since`` (inclusive) and ``before`` (exclusive) optionally filter the logs by ``logged_at``. A failed check
    signals that the model should be retrained. Errors are raised and never reported as drift.
    """
    bounds = since and timestamp_literal(since), before and timestamp_literal(
        as_utc(before) - MICROSECOND
    )
    production_df = filter_time_range(
        read_dated(spark, production), "logged_at", *bounds
    )
    drift_df = drift.dataset_drift(
        drift.as_baseline(read_table(spark, baseline)),
        production_df,
        features,
        rules=rules,
    )
    report_table = VersionedTable(spark, reports, partition_by="run_date")
    report_df = drift_df.select(
        F.inline("columns"),
        "dataset_drift",
        "n_rows",
        F.lit(run_date).alias("run_date"),
    )
    report_table.commit(
        report_table.stage(report_df, cluster=False), replace_partitions=[run_date]
    )
    return Verdict(
        "production data has drifted, so the model should be retrained",
        report_table.read([run_date]).drop("run_date"),
        F.col("dataset_drift") & F.col("drifted"),
    )
