"""Streaming jobs that compute session features and write them to online and offline tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartsignal.functions.times import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_number,
)
from cartsignal.operators.ingestion import parse_complete_events
from cartsignal.operators.latest import latest_per_key
from cartsignal.operators.retrieval import entity_key
from cartsignal.operators.stretches import INACTIVITY_GAP
from cartsignal.schemas import (
    PROCESSED_RECORDS_SCHEMA,
    SESSION_FEATURE_LOG_SCHEMA,
    SILVER_EVENTS_SCHEMA,
)
from cartsignal.sources.frames import cached
from cartsignal.sources.stores import OnlineTable, insert_if_absent
from cartsignal.sources.streams import (
    StartPosition,
    Source,
    register_query_start,
    for_each_batch,
    read_stream,
)
from cartsignal.sources.tables import (
    AppendedTable,
    MicroBatch,
    VersionedTable,
    read_table,
)
from cartsignal.streaming.ingestion import ingest_events, read_published_stream
from cartsignal.streaming.session_state import SessionState
from cartsignal.views import SESSION_VIEW

_EXPIRED_SESSIONS_SCHEMA = """
    session_id string, started_at timestamp, ended_at timestamp, session_duration_seconds bigint,
    distinct_products_viewed_count bigint, add_to_cart_count bigint, _last_day bigint"""

_LATE_EVENTS_SCHEMA = """
    session_id string, event_timestamp timestamp, event_type string, product_id string, arrival_timestamp timestamp"""


def track_sessions(
    spark: SparkSession,
    source: Source,
    online: str,
    history: str,
    checkpoint: str,
    idle_limit: timedelta = INACTIVITY_GAP,
    every: timedelta | None = None,
    start_at: StartPosition = "earliest",
) -> StreamingQuery:
    """Maintain each session's latest features in an online table and append every update to a history table.

    A gap longer than ``idle_limit`` starts a new session window. The online table always matches in-order
    processing, however late an event arrives. It may be pre-populated: a session's first update overwrites its
    seeded row. ``start_at`` applies only to the query's first run.
    """
    state = SessionState(spark, f"{checkpoint}/sessions", idle_limit)
    online_table = OnlineTable(spark, online, SESSION_VIEW).declare()
    history_table = _declare_history_table(spark, history)

    def process_batch(records: DataFrame, batch: MicroBatch) -> None:
        if state.take_in(_parse_session_events(records), batch):
            with cached(_get_session_updates(state, batch)) as updates:
                online_table.take_over(updates, batch)
                history_table.append(updates, batch)

    records = read_stream(spark, source, PROCESSED_RECORDS_SCHEMA)
    register_query_start(records, checkpoint, start_at)
    return for_each_batch(records, process_batch, checkpoint, every)


def track_sessions_from_raw(
    spark: SparkSession,
    source: Source,
    published: str,
    online: str,
    history: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Chain the ingestion and session tracking queries, with tracking consuming the ingestion output."""
    ingestion_query = ingest_events(
        spark, source, published, f"{checkpoint}/ingestion", every
    )
    if every is None:
        ingestion_query.awaitTermination()
    events = read_published_stream(spark, published)
    return [
        ingestion_query,
        track_sessions(
            spark, events, online, history, f"{checkpoint}/tracking", every=every
        ),
    ]


def read_online_sessions(spark: SparkSession, online: str) -> DataFrame:
    """Read an online session table and add the ``entity_key`` column."""
    return read_table(spark, online).withColumn("entity_key", entity_key(SESSION_VIEW))


def feed_session_updates(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    lateness: timedelta = HOUR,
    idle_limit: timedelta = INACTIVITY_GAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append one cumulative feature row per updated session and micro-batch to ``<output>/updates``.

    Events arriving more than ``lateness`` after their event time go to ``<output>/late`` and are not aggregated.
    Lateness is evaluated per row, so it is independent of batch size and other clients' clocks. Excluding these
    events means the feed never revises much older results.
    """
    state = SessionState(spark, f"{checkpoint}/sessions", idle_limit)
    updates_table = _declare_history_table(spark, f"{output}/updates")
    late_events_table = AppendedTable(
        spark, f"{output}/late", _LATE_EVENTS_SCHEMA
    ).declare()
    is_late = (
        micros_between("event_timestamp", "arrival_timestamp") > to_micros(lateness)
    ).eqNullSafe(True)

    def process_batch(records: DataFrame, batch: MicroBatch) -> None:
        with cached(_parse_session_events(records)) as events:
            late_events_table.append(events.filter(is_late), batch)
            if state.take_in(events.filter(~is_late), batch):
                updates_table.append(_get_session_updates(state, batch), batch)

    return for_each_batch(
        read_stream(spark, source, PROCESSED_RECORDS_SCHEMA),
        process_batch,
        checkpoint,
        every,
    )


def expire_sessions(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    idle_limit: timedelta = INACTIVITY_GAP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Write the final features of each session window once it has been inactive for longer than ``idle_limit``.

    Inactivity is measured against the maximum event time across all sessions. If a late event reopens a window,
    its row is retracted until it expires again.
    """
    state = SessionState(spark, f"{checkpoint}/sessions", idle_limit)
    expired_table = VersionedTable(
        spark, output, _EXPIRED_SESSIONS_SCHEMA, partition_by="_last_day"
    ).declare()

    def process_batch(events: DataFrame, batch: MicroBatch) -> None:
        state.take_in(events, batch, then=write_expired)

    def write_expired(rewritten: DataFrame, batch: MicroBatch) -> None:
        if expired_table.has_applied(batch):
            return
        cutoff = state.latest_event - to_micros(idle_limit)
        start_day, end_day = (
            micros // to_micros(DAY)
            for micros in (expired_table.notes.get("horizon", cutoff), cutoff)
        )
        affected_days = {
            day for day in state.last_days() if start_day <= day
        } | state.last_days(changed_only=True)
        candidates = state.ending_on(
            {day for day in affected_days if day <= end_day}, rewritten
        )
        expired = candidates.filter(F.unix_micros("ended_at") < cutoff)
        staged = expired_table.stage(
            expired.withColumn("_last_day", period_number("ended_at", DAY)),
            cluster=False,
        )
        expired_table.commit(
            staged,
            replace_partitions=affected_days,
            batch=batch,
            notes={"horizon": cutoff},
        )

    events = read_stream(spark, source, SILVER_EVENTS_SCHEMA)
    return for_each_batch(
        events.select("session_id", "event_timestamp", "event_type", "product_id"),
        process_batch,
        checkpoint,
        every,
    )


def append_updates(
    spark: SparkSession,
    source: Source,
    history: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append a stream of session feature updates to the offline history, deduplicating replayed updates."""
    history_table = _declare_history_table(spark, history)

    def append_batch(updates: DataFrame, batch: MicroBatch) -> None:
        dedup_keys = ["session_id", "batch_id"]
        insert_if_absent(
            history_table, updates.dropDuplicates(dedup_keys), dedup_keys, batch
        )

    return for_each_batch(
        read_stream(spark, source, SESSION_FEATURE_LOG_SCHEMA),
        append_batch,
        checkpoint,
        every,
    )


def upsert_updates(
    spark: SparkSession,
    source: Source,
    online: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert a stream of session feature updates into the online table, keeping the highest batch id per session."""
    updates = read_stream(spark, source, SESSION_FEATURE_LOG_SCHEMA)
    return for_each_batch(
        updates,
        OnlineTable(spark, online, SESSION_VIEW).declare().upsert,
        checkpoint,
        every,
    )


def _declare_history_table(spark: SparkSession, path: str) -> AppendedTable:
    return AppendedTable(
        spark, path, SESSION_FEATURE_LOG_SCHEMA, ["event_date"]
    ).declare()


def _parse_session_events(records: DataFrame) -> DataFrame:
    required = ["session_id", "event_timestamp"]
    optional = ["event_type", "product_id"]
    return parse_complete_events(
        records, required, optional, envelope=["arrival_timestamp"]
    )


def _get_session_updates(state: SessionState, batch: MicroBatch) -> DataFrame:
    """Return one session view row per session updated by the batch, taken from its latest updated window."""
    updated_windows = state.touched_by(batch).select(
        "session_id",
        *SESSION_VIEW.features,
        F.col("ended_at").alias("event_timestamp"),
        F.lit(batch.batch_id).cast("long").alias("batch_id"),
    )
    return latest_per_key(updated_windows, ["session_id"], ["event_timestamp"])
