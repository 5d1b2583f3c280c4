"""Batch jobs that maintain the feature history tables and the online tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsignal.functions.times import as_utc, utc_date
from cartsignal.operators import retrieval
from cartsignal.operators.expectations import (
    USER_FEATURE_RULES,
    Rule,
    check_expectations,
)
from cartsignal.sources.scratch import materialize
from cartsignal.sources.stores import OnlineTable, distinct_dates, read_history
from cartsignal.sources.tables import VersionedTable, read_table
from cartsignal.verdicts import Verdict
from cartsignal.views import USER_VIEW, FeatureView

# Composite key that identifies the rows written by one run of the user feature job.
_RUN_KEY_COLUMNS = ["event_timestamp", "created_timestamp"]


def load_online_table(spark: SparkSession, view: FeatureView) -> None:
    """Overwrite a view's online table with the latest history row for each entity, regardless of age."""
    history_df = read_history(spark, view).filter(F.col(view.entity).isNotNull())
    OnlineTable(spark, view.location("online"), view).overwrite(history_df)


def materialize_view(
    spark: SparkSession, view: FeatureView, end: datetime
) -> DataFrame:
    """Upsert each entity's latest history row since the previous run into the online table.

    The previous run's end time is stored in the table metadata. The first run looks back by the view's TTL.
    """
    table = OnlineTable(spark, view.location("online"), view)
    end = as_utc(end)
    previous_end = table.notes.get("materialized_until")
    start = datetime.fromisoformat(previous_end) if previous_end else end - view.ttl
    if start <= end:
        updates_df = retrieval.history_between(
            read_history(spark, view), view, start, end
        )
        table.upsert(updates_df, notes={"materialized_until": end.isoformat()})
    return table.read()


def check_feature_runs(
    spark: SparkSession, history: str, rules: Sequence[Rule] = USER_FEATURE_RULES
) -> Verdict:
    """Count the violations of each rule in every run of the user feature job."""
    result = check_expectations(
        read_table(spark, history, USER_VIEW.schema), rules, _RUN_KEY_COLUMNS
    )
    report_df = result.report.withColumn(
        "run_passed", F.bool_and("passed").over(Window.partitionBy(*_RUN_KEY_COLUMNS))
    )
    return Verdict("a feature run breaks its rules", report_df, result.is_finding)


def publish_feature_runs(
    spark: SparkSession,
    runs: str,
    snapshots: str,
    held_back: str,
    rules: Sequence[Rule] = USER_FEATURE_RULES,
) -> DataFrame:
    """Publish user feature runs that pass all rules, partitioned by date, and quarantine failed runs in full.

    Quarantined rows go to ``held_back`` with their run's ``broken_rules``. Runs already in a target table are skipped.
    """
    staged_df = materialize(read_table(spark, runs, USER_VIEW.schema), "staged-runs")
    broken_rules = F.sort_array(
        F.collect_list(F.when(~F.col("passed"), F.col("rule_name")))
    )
    outcomes_df = (
        check_expectations(staged_df, rules, _RUN_KEY_COLUMNS)
        .report.groupBy(*_RUN_KEY_COLUMNS)
        .agg(broken_rules.alias("broken_rules"))
    )
    outcomes_df = materialize(
        outcomes_df.withColumn("snapshot_date", utc_date("event_timestamp")),
        "run-outcomes",
    )
    passed = F.size("broken_rules") == 0

    def append_new_runs(path: str, runs_df: DataFrame) -> VersionedTable:
        table = VersionedTable(spark, path, partition_by="snapshot_date")
        if table.partitions:
            existing_runs_df = (
                table.read(distinct_dates(runs_df, "snapshot_date"))
                .select(*_RUN_KEY_COLUMNS)
                .distinct()
            )
            runs_df = materialize(
                runs_df.join(existing_runs_df, _RUN_KEY_COLUMNS, "left_anti"),
                "new-runs",
            )
        output_df = staged_df.join(runs_df, _RUN_KEY_COLUMNS).select(
            *staged_df.columns, *runs_df.drop(*_RUN_KEY_COLUMNS).columns
        )
        if table.partitions:
            output_df = output_df.unionByName(
                table.read(distinct_dates(runs_df, "snapshot_date"))
            )
        table.commit(table.stage(output_df))
        return table

    append_new_runs(held_back, outcomes_df.filter(~passed))
    return append_new_runs(
        snapshots, outcomes_df.filter(passed).drop("broken_rules")
    ).read()


def compact_history(
    spark: SparkSession, view: FeatureView, output: str, cutoff: datetime
) -> DataFrame:
    """Compact a history table into a few large files, dropping rows that no lookup at or after ``cutoff`` can return.

    ``output`` may be the history itself if that is a versioned table: it stays readable during compaction, and
    any date partitioning is preserved.
    """
    output_table = VersionedTable.as_stored(spark, output)
    retained_df = retrieval.compact_history(read_history(spark, view), view, cutoff)
    if output_table.partition_by:
        output_table.overwrite(
            retained_df.withColumn(
                output_table.partition_by, utc_date("event_timestamp")
            )
        )
    else:
        output_table.overwrite(retained_df.hint("rebalance"))
    return output_table.read()
