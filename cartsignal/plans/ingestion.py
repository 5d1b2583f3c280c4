"""Queries for ingesting raw records into the validated event table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.jobs import events as event_jobs
from cartsignal.operators import ingestion
from cartsignal.plans.folder import load, location
from cartsignal.sources import files
from cartsignal.sources.archive import read_archive
from cartsignal.sources.frames import create_small_df
from cartsignal.sources.scratch import new_scratch_path
from cartsignal.sources.tables import read_table
from cartsignal.streaming import ingestion as streams

EXPORT_SINCE = datetime(2025, 3, 31, tzinfo=timezone.utc)


def ingest_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return the accepted events, parsed from the published stream."""
    work_dir = new_scratch_path(spark, "ingestion")
    streams.ingest_events(
        spark,
        location(data_dir, "raw_records"),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    fields = [*ingestion.RAW_EVENT_FIELDS, "processing_id", "server_timestamp"]
    published = ingestion.parse_events(
        streams.read_published_records(spark, f"{work_dir}/output"), fields
    )
    return published.select("sequence_number", "partition_key", *fields)


def archive_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw stream and return each archived record with its partition directory."""
    return read_archive(spark, _build_archive(spark, data_dir)).select(
        "sequence_number", "folder", "arrival_timestamp", "data"
    )


def replay_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full archive through validation and return the recovered events."""
    return event_jobs.replay_archive(
        spark,
        _build_archive(spark, data_dir),
        new_scratch_path(spark, "recovered-events"),
    )


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter table of rejected raw records and their rejection reasons."""
    rejects = event_jobs.quarantine_rejects(
        spark, location(data_dir, "raw_records"), new_scratch_path(spark, "quarantine")
    )
    return rejects.select(
        "sequence_number", "arrival_timestamp", "reject_reason", "data"
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected records per arrival hour to monitor ingestion health."""
    return ingestion.count_hourly_outcomes(load(spark, data_dir, "raw_records"))


def parse_processed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each processed record into flat, typed columns."""
    parsed = ingestion.parse_events(load(spark, data_dir, "processed_records"))
    return parsed.select(
        "sequence_number", "is_parsed", *ingestion.PROCESSED_EVENT_FIELDS
    )


def republish_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish silver events as stream records and return each payload with its parsed fields."""
    stream_path = new_scratch_path(spark, "republished")
    event_jobs.republish_events(spark, location(data_dir, "silver_events"), stream_path)
    if files.exists(spark, stream_path):
        records = read_table(spark, stream_path, schemas.PROCESSED_RECORDS_SCHEMA)
    else:
        records = create_small_df(spark, [], schemas.PROCESSED_RECORDS_SCHEMA)
    fields = [
        "event_id",
        "event_type",
        "user_id",
        "product_id",
        "event_timestamp",
        "server_timestamp",
    ]
    payload = F.col("data").cast("string").alias("payload")
    return ingestion.parse_events(records, fields).select(
        "partition_key", payload, *fields
    )


def deduplicate_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events from the processed stream."""
    work_dir = new_scratch_path(spark, "deduplication")
    source_path = location(data_dir, "processed_records")
    streams.deduplicate_events(
        spark, source_path, f"{work_dir}/events", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return read_table(spark, f"{work_dir}/events").drop("event_date")


def merge_into_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge processed records into a copy of the event table and return it with inserted rows flagged."""
    work_dir = new_scratch_path(spark, "event-merge")
    target = f"{work_dir}/events"
    event_jobs.load_events(spark, location(data_dir, "silver_events"), target)
    existing = read_table(spark, target, schemas.SILVER_EVENTS_SCHEMA)
    inserted = event_jobs.merge_events(
        spark, location(data_dir, "processed_records"), target, f"{work_dir}/quarantine"
    )
    return existing.withColumn("inserted", F.lit(False)).unionByName(
        inserted.withColumn("inserted", F.lit(True))
    )


def export_recent_purchases(
    spark: SparkSession, data_dir: str, since: datetime = EXPORT_SINCE
) -> DataFrame:
    """Export purchases at or after ``since`` for downstream jobs and return the exported rows."""
    output_path = new_scratch_path(spark, "purchases")
    return event_jobs.export_events(
        spark, location(data_dir, "silver_events"), output_path, schemas.PURCHASE, since
    ).rows


def _build_archive(spark: SparkSession, data_dir: str) -> str:
    work_dir = new_scratch_path(spark, "archiving")
    streams.archive_records(
        spark,
        location(data_dir, "raw_records"),
        f"{work_dir}/archive",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return f"{work_dir}/archive"
