"""Streaming jobs that ingest, archive and consume raw records, and deduplicate processed events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartsignal.functions.payloads import to_json_bytes
from cartsignal.operators import ingestion
from cartsignal.schemas import PROCESSED_RECORDS_SCHEMA, RAW_RECORDS_SCHEMA
from cartsignal.sources.archive import archive_batch
from cartsignal.sources.stores import insert_if_absent
from cartsignal.sources.streams import (
    StartPosition,
    Source,
    register_query_start,
    for_each_batch,
    read_stream,
    read_stream_repartitioned,
    start,
)
from cartsignal.sources.tables import AppendedTable, MicroBatch

INGESTION_METRICS_NAME = "ingestion"

_DISTINCT_EVENTS_SCHEMA = """
    event_id string, session_id string, event_timestamp timestamp, event_type string,
    user_id string, product_id string, price double"""

_ARCHIVE_FILE_SIZE = "128m"

_PUBLISHED = "published"
_QUARANTINE = "quarantine"
_INGESTION_OUTPUT_SCHEMA = (
    f"{PROCESSED_RECORDS_SCHEMA}, reject_reason string, channel string"
)


def ingest_events(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Validate and enrich raw records, publishing valid ones keyed by session and quarantining the rest.

    A single file sink writes both ``channel=published`` and ``channel=quarantine``, so each record is
    parsed once and each batch commits atomically. Per-batch ``accepted`` and ``rejected`` counts are reported
    in the query progress as observed metrics named ``ingestion``.
    """
    events_df = ingestion.enrich_events(
        ingestion.validate_records(
            read_stream_repartitioned(spark, source, RAW_RECORDS_SCHEMA)
        )
    )
    is_valid = F.col("reject_reason").isNull()
    payload = to_json_bytes(
        [
            *ingestion.RAW_EVENT_FIELDS,
            "event_timestamp",
            "processing_id",
            "server_timestamp",
        ]
    )
    records_df = events_df.observe(
        INGESTION_METRICS_NAME,
        F.count_if(is_valid).alias("accepted"),
        F.count_if(~is_valid).alias("rejected"),
    ).select(
        "sequence_number",
        F.when(is_valid, F.col("session_id"))
        .otherwise(F.col("partition_key"))
        .alias("partition_key"),
        "arrival_timestamp",
        F.when(is_valid, payload).otherwise(F.col("data").cast("binary")).alias("data"),
        "reject_reason",
        F.when(is_valid, _PUBLISHED).otherwise(_QUARANTINE).alias("channel"),
    )
    return start(
        records_df.writeStream.format("parquet")
        .partitionBy("channel")
        .option("path", output),
        checkpoint,
        every,
    )


def read_published_stream(spark: SparkSession, output: str) -> DataFrame:
    """Read the records published by :func:`ingest_events` as a stream for downstream jobs."""
    return _filter_channel(
        read_stream(spark, output, _INGESTION_OUTPUT_SCHEMA), _PUBLISHED
    ).drop("reject_reason")


def read_published_records(spark: SparkSession, output: str) -> DataFrame:
    return _filter_channel(
        spark.read.schema(_INGESTION_OUTPUT_SCHEMA).parquet(output), _PUBLISHED
    ).drop("reject_reason")


def read_quarantined_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw records rejected by :func:`ingest_events`, each with its ``reject_reason``."""
    records_df = _filter_channel(
        spark.read.schema(_INGESTION_OUTPUT_SCHEMA).parquet(output), _QUARANTINE
    )
    return records_df.withColumn("data", F.col("data").cast("string"))


def archive_records(
    spark: SparkSession,
    source: Source,
    archive: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Archive all raw records as gzip files partitioned by hour, with undecodable records under a separate prefix."""

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Each batch writes one file per hour unless it exceeds this size. This only affects the query's cloned session.
        batch_df.sparkSession.conf.set(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", _ARCHIVE_FILE_SIZE
        )
        archive_batch(batch_df, archive, batch)

    return for_each_batch(
        read_stream(spark, source, RAW_RECORDS_SCHEMA), write_batch, checkpoint, every
    )


def consume_records(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    start_at: StartPosition = "latest",
    every: timedelta | None = None,
) -> StreamingQuery:
    """Copy raw records to a table, tagged with the consumer's run number.

    ``start_at`` only applies to the first run. Later runs resume from the checkpoint.
    """
    records_df = read_stream(spark, source, RAW_RECORDS_SCHEMA)
    run_number = register_query_start(records_df, checkpoint, start_at)
    output_table = AppendedTable(
        spark, output, f"{RAW_RECORDS_SCHEMA}, run_number int"
    ).declare()
    return for_each_batch(
        records_df.withColumn("run_number", F.lit(run_number)),
        output_table.append,
        checkpoint,
        every,
    )


def deduplicate_events(
    spark: SparkSession,
    source: Source,
    output: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append events from the processed stream to a table, dropping duplicates caused by retries.

    Events are deduplicated against the output table, so there is no streaming state to grow or expire.
    """
    output_table = AppendedTable(
        spark, output, _DISTINCT_EVENTS_SCHEMA, ["event_date"]
    ).declare()

    def insert_new_events(batch_df: DataFrame, batch: MicroBatch) -> None:
        events_df = ingestion.parse_complete_events(
            batch_df,
            required=["event_id", "session_id", "event_timestamp", "event_type"],
            optional=["user_id", "product_id", "price"],
        )
        insert_if_absent(output_table, events_df.distinct(), events_df.columns, batch)

    return for_each_batch(
        read_stream(spark, source, PROCESSED_RECORDS_SCHEMA),
        insert_new_events,
        checkpoint,
        every,
    )


def _filter_channel(records_df: DataFrame, channel: str) -> DataFrame:
    return records_df.filter(F.col("channel") == channel).drop("channel")
