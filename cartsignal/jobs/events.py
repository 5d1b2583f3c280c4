"""Batch jobs that move events between the archive, the streams and the validated event table."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.functions.times import as_utc, format_utc, timestamp_literal, utc_date
from cartsignal.operators import ingestion
from cartsignal.sources.archive import read_archived_hours
from cartsignal.sources.frames import as_struct, filter_time_range
from cartsignal.sources.scratch import materialize
from cartsignal.sources.stores import insert_if_absent, publish, upsert
from cartsignal.sources.tables import (
    AppendedTable,
    MicroBatch,
    Published,
    VersionedTable,
    read_dated,
    read_table,
)

_EVENT_KEY_COLUMNS = ("event_id", "session_id", "event_timestamp")
_EXPORT_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "product_id",
    "price",
    "event_timestamp",
)


def quarantine_rejects(spark: SparkSession, records: str, output: str) -> DataFrame:
    """Write raw records rejected by ingestion to the dead-letter table, partitioned by reject reason."""
    quarantine_table = VersionedTable(spark, output, partition_by="reject_reason")
    quarantine_table.overwrite(
        ingestion.get_rejected_records(
            read_table(spark, records, schemas.RAW_RECORDS_SCHEMA)
        )
    )
    return quarantine_table.read()


def replay_archive(
    spark: SparkSession,
    archive: str,
    output: str,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> DataFrame:
    """Revalidate archived records and write the valid events, overwriting only the replayed hourly partitions."""
    events_df = ingestion.get_valid_events(
        read_archived_hours(spark, archive, first_hour, last_hour)
    ).select(
        "sequence_number",
        "archive_hour",
        *ingestion.RAW_EVENT_FIELDS,
        format_utc("archive_hour", "yyyy-MM-dd'T'HH").alias("hour"),
    )

    def is_in_replay_range(partition: str) -> bool:
        hour = as_utc(datetime.fromisoformat(partition))
        return as_utc(first_hour or hour) <= hour <= as_utc(last_hour or hour)

    output_table = VersionedTable(spark, output, partition_by="hour")
    output_table.overwrite_partitions(
        events_df, filter(is_in_replay_range, output_table.partitions)
    )
    return output_table.read().drop("hour")


def republish_events(spark: SparkSession, events: str, stream: str) -> None:
    """Republish stored events to a processed stream so that its consumers can rebuild their state."""
    events_df = read_table(spark, events, schemas.SILVER_EVENTS_SCHEMA)
    if not events_df.isEmpty():
        ingestion.to_records(events_df).write.mode("append").parquet(stream)


def load_events(spark: SparkSession, events: str, table: str) -> None:
    """Initialize the validated event table, partitioned by event and arrival date, from existing Parquet files."""
    event_table = _event_table(spark, table)
    if not event_table.is_unwritten:
        raise FileExistsError(
            f"{table} already holds events; add to them with merge_events"
        )
    event_table.append(read_table(spark, events, schemas.SILVER_EVENTS_SCHEMA))


def merge_events(
    spark: SparkSession, records: str, table: str, quarantine: str
) -> DataFrame:
    """Insert processed events that are not yet in the event table, and return the inserted rows.

    Records are deduplicated by event key, keeping the one with the earliest server timestamp. Invalid
    records are upserted into the quarantine table.
    """
    fields = as_struct(schemas.SILVER_EVENTS_SCHEMA).names
    is_valid = ingestion.all_not_null(
        [*_EVENT_KEY_COLUMNS, "event_type", "server_timestamp"]
    )
    records_df = read_table(spark, records, schemas.PROCESSED_RECORDS_SCHEMA)
    parsed_df = ingestion.parse_events(records_df, fields).withColumn(
        "data", F.when(~is_valid, F.col("data"))
    )
    parsed_df = materialize(parsed_df, "parsed-events")
    invalid_df = parsed_df.filter(~is_valid).select(
        *records_df.columns, utc_date("arrival_timestamp").alias("_arrived_on")
    )
    upsert(
        VersionedTable(spark, quarantine, partition_by="_arrived_on"),
        invalid_df,
        records_df.columns,
    )

    order_cols = dict.fromkeys(
        [
            "server_timestamp",
            "sequence_number",
            *[name for name in fields if name not in _EVENT_KEY_COLUMNS],
        ]
    )
    earliest_df = (
        parsed_df.filter(is_valid)
        .groupBy(*_EVENT_KEY_COLUMNS)
        .agg(F.min(F.struct(*order_cols)).alias("first"))
    )
    deduplicated_df = earliest_df.select(*_EVENT_KEY_COLUMNS, "first.*").select(*fields)
    event_table = _event_table(spark, table)
    batch = MicroBatch(str(uuid.uuid4()), 0)
    insert_if_absent(event_table, deduplicated_df, _EVENT_KEY_COLUMNS, batch)
    return event_table.rows_of(batch).select(*fields)


def export_events(
    spark: SparkSession,
    events: str,
    output: str,
    event_type: str = schemas.PURCHASE,
    since: datetime | None = None,
) -> Published:
    """Export events of one type to Parquet for downstream jobs, optionally starting from a given timestamp."""
    events_df = read_dated(spark, events, schemas.SILVER_EVENTS_SCHEMA)
    recent_df = filter_time_range(
        events_df, "event_timestamp", since and timestamp_literal(since), None
    )
    return publish(
        ingestion.filter_events(recent_df, event_type).select(*_EXPORT_COLUMNS), output
    )


def _event_table(spark: SparkSession, path: str) -> AppendedTable:
    return AppendedTable(
        spark, path, schemas.SILVER_EVENTS_SCHEMA, ["event_date", "arrival_date"]
    ).declare()
