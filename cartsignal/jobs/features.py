"""Batch jobs that compute features and training tables."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.functions.numbers import is_binary
from cartsignal.functions.times import (
    MICROSECOND,
    as_utc,
    dates_between,
    timestamp_literal,
    utc_date,
)
from cartsignal.models.inputs import filter_labelled
from cartsignal.operators import expectations, retrieval, user_features
from cartsignal.operators.labels import build_training_examples
from cartsignal.operators.session_features import session_feature_history
from cartsignal.sources.frames import filter_time_range
from cartsignal.sources.stores import OnlineTable, publish, read_history
from cartsignal.sources.tables import Published, VersionedTable, read_dated, read_table
from cartsignal.views import USER_VIEW, FeatureView


def run_daily_user_features(
    spark: SparkSession,
    events: str,
    catalog: str,
    snapshots: str,
    online: str,
    run_time: datetime,
    rules: Sequence[expectations.Rule] = expectations.USER_SNAPSHOT_RULES,
) -> DataFrame:
    """Compute and validate daily user features, publish the snapshot and upsert it into the online table.

    If validation fails, ``CheckFailed`` is raised and neither table is modified.
    """
    features_df = user_features.user_features(
        read_table(spark, events, schemas.SILVER_EVENTS_SCHEMA),
        read_table(spark, catalog, schemas.PRODUCT_CATALOG_SCHEMA),
        run_time,
    )
    run_date = as_utc(run_time).date()
    history_table = _snapshot_table(spark, snapshots)
    snapshot_df = retrieval.conform_to_view(features_df, USER_VIEW, run_time)
    staged_write = history_table.stage(
        snapshot_df.withColumn("snapshot_date", F.lit(run_date)), cluster=False
    )
    staged_df = staged_write.read().drop("snapshot_date")
    expectations.check_expectations(staged_df, rules).enforce()
    history_table.commit(staged_write, replace_partitions=[run_date])

    online_table = OnlineTable(spark, online, USER_VIEW)
    online_table.upsert(staged_df)
    return online_table.read()


def backfill_user_features(
    spark: SparkSession,
    events: str,
    catalog: str,
    snapshots: str,
    first_day: date,
    last_day: date,
    conform: bool = True,
) -> DataFrame:
    """Backfill midnight snapshots for a date range in a single pass, leaving other partitions unchanged.

    With ``conform``, snapshots match the user view's schema, so they can repair the daily job's table.
    Otherwise, the mean order value keeps its double precision.
    """
    if first_day > last_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    totals_df = user_features.purchase_totals_with_validity(
        read_table(spark, events, schemas.SILVER_EVENTS_SCHEMA),
        read_table(spark, catalog, schemas.PRODUCT_CATALOG_SCHEMA),
    )
    snapshots_df = user_features.build_daily_snapshots(
        user_features.compact_totals(totals_df, first_day, last_day),
        first_day,
        last_day,
    )
    if conform:
        snapshots_df = retrieval.conform_to_view(
            snapshots_df, USER_VIEW, datetime.now(timezone.utc)
        )
    else:
        snapshots_df = snapshots_df.select(
            "user_id", "event_timestamp", *USER_VIEW.features
        )
    snapshot_dates = dates_between(first_day, last_day)
    history_table = _snapshot_table(spark, snapshots)
    history_table.overwrite_partitions(
        snapshots_df.withColumn("snapshot_date", utc_date("event_timestamp")),
        snapshot_dates,
    )
    return history_table.read(snapshot_dates).drop("snapshot_date")


def update_user_features(
    spark: SparkSession,
    events: str,
    state: str,
    snapshots: str,
    run_date: date,
    catalog: str | None = None,
    online: str | None = None,
) -> DataFrame:
    """Incrementally update user features as of midnight UTC from stored totals and newly arrived events.

    The state has one row per user and recent purchase date; older purchases are compacted to one row per user.
    If ``catalog`` is passed on every run, snapshots match the user view's schema, so they can extend the daily
    job's table and be upserted into its ``online`` table. Without a catalog, they contain only purchase features.
    """
    if online and not catalog:
        raise ValueError(
            "the online table needs the preferred category, and so a catalog"
        )
    state_table = VersionedTable(spark, state)
    history_table = _snapshot_table(spark, snapshots)
    last_run_date = (
        date.fromisoformat(state_table.notes["run_date"])
        if state_table.version
        else None
    )
    if last_run_date is None or last_run_date < run_date:
        start_time = last_run_date and timestamp_literal(
            as_utc(last_run_date) + MICROSECOND
        )
        events_df = read_dated(spark, events, schemas.SILVER_EVENTS_SCHEMA)
        events_df = filter_time_range(
            events_df, "server_timestamp", start_time, timestamp_literal(run_date)
        )
        totals_df = user_features.purchase_totals_with_validity(
            events_df,
            catalog and read_table(spark, catalog, schemas.PRODUCT_CATALOG_SCHEMA),
        )
        if last_run_date:
            totals_df = totals_df.unionByName(state_table.read())
        staged_state = state_table.stage(
            user_features.compact_totals(totals_df, run_date)
        )
        snapshot_df = user_features.build_daily_snapshots(
            staged_state.read(), run_date, run_date
        )
        if catalog:
            snapshot_df = retrieval.conform_to_view(
                snapshot_df, USER_VIEW, run_date
            ).withColumn("snapshot_date", F.lit(run_date))
        # Commit the state last so that an interrupted run can be retried safely.
        history_table.commit(
            history_table.stage(snapshot_df, cluster=False),
            replace_partitions=[run_date],
        )
        if online:
            OnlineTable(spark, online, USER_VIEW).upsert(history_table.read([run_date]))
        state_table.commit(
            staged_state, replace_all=True, notes={"run_date": run_date.isoformat()}
        )
    elif run_date < last_run_date and str(run_date) not in history_table.partitions:
        raise ValueError(
            f"the stored totals are already at {last_run_date}; backfill {run_date} instead"
        )
    return history_table.read([run_date]).drop("snapshot_date")


def backfill_session_history(
    spark: SparkSession, events: str, output: str
) -> Published:
    """Backfill the offline session history with each session's cumulative features at every event timestamp.

    Rows get a batch ID lower than that of any streaming update, so the table can be used as a session history.
    """
    history_df = session_feature_history(
        read_table(spark, events, schemas.SILVER_EVENTS_SCHEMA)
    )
    return publish(history_df.withColumn("batch_id", F.lit(-1).cast("long")), output)


def build_training_set(
    spark: SparkSession,
    labels: str,
    views: Sequence[FeatureView],
    output: str,
    rules: Sequence[expectations.Rule] = expectations.LABELLED_REQUEST_RULES,
) -> Published:
    """Join labelled requests to point-in-time features and publish the result if it passes validation.

    Requests whose label is not 0 or 1 are dropped and counted in the ``unlabelled_requests`` metadata entry.
    """
    requests_df = read_table(spark, labels, schemas.PREDICTION_REQUESTS_SCHEMA)
    metadata = {
        "unlabelled_requests": requests_df.filter(
            ~is_binary("target").eqNullSafe(True)
        ).count()
    }
    histories = {view: read_history(spark, view) for view in views}
    joined_df = retrieval.point_in_time_join(
        filter_labelled(requests_df), "request_timestamp", histories
    )
    examples_df = retrieval.with_device_flags(joined_df).select(
        "request_id",
        "user_id",
        "session_id",
        "request_timestamp",
        *[name for view in views for name in view.features],
        *schemas.DEVICE_FLAGS,
        "target",
    )

    def validate(staged_df: DataFrame) -> None:
        expectations.check_expectations(staged_df, rules).enforce()

    return publish(examples_df, output, validate if rules else None, metadata)


def build_training_set_from_events(
    spark: SparkSession, events: str, output: str
) -> Published:
    """Write a leakage-free training table directly from the clickstream, for use when no feature history exists."""
    return publish(
        build_training_examples(
            read_table(spark, events, schemas.SILVER_EVENTS_SCHEMA)
        ),
        output,
    )


def _snapshot_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition_by="snapshot_date")
