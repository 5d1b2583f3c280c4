"""Helpers for reading streaming sources and starting streaming queries."""

from collections.abc import Callable
from datetime import timedelta
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartsignal.sources import files
from cartsignal.sources.frames import repartition_if_small
from cartsignal.sources.tables import (
    AppendedTable,
    MicroBatch,
    VersionedTable,
    read_table,
)

Source = str | DataFrame
StartPosition = Literal["earliest", "latest"]

_BATCH_BYTES_PER_CORE = 1 << 30

# By default Spark ignores files over a week older than the newest one, which would skip restored or backfilled files.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession,
    source: Source,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a directory or a single file as a stream.

    Files are read regardless of age, and large backlogs are processed in micro-batches sized to the cluster. Any
    append-only table can be a source. A DataFrame is returned unchanged, so every job can also read from a message
    broker or another connector.
    """
    if isinstance(source, DataFrame):
        return source
    if files.is_file(spark, source):
        # The file source requires a directory or a glob pattern.
        parent, separator, filename = source.rpartition("/")
        source = f"{parent}{separator}{{{filename}}}"
    elif AppendedTable.as_stored(spark, source):
        # Skip partition discovery: the partition columns are redundant, and there may be no partitions yet.
        options["recursiveFileLookup"] = "true"
    elif VersionedTable(spark, source).version:
        raise ValueError(
            f"the rows of {source} get replaced, so it cannot be followed as a stream"
        )
    options.setdefault("maxFileAge", _MAX_FILE_AGE)
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            str(_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(**options)
        .load(source)
    )


def read_stream_repartitioned(
    spark: SparkSession, source: Source, schema: str
) -> DataFrame:
    """Like :func:`read_stream`, but repartition a single small file across all cores for expensive per-row work."""
    stream_df = read_stream(spark, source, schema)
    if isinstance(source, str) and files.is_file(spark, source):
        return repartition_if_small(
            stream_df, sized_like=read_table(spark, source, schema)
        )
    return stream_df


def register_query_start(
    stream_df: DataFrame, checkpoint: str, start_at: StartPosition
) -> int:
    """Record a query start and return its run number. ``start_at`` sets the starting offset on the first run only."""
    if start_at not in get_args(StartPosition):
        raise ValueError(f"start_at must be earliest or latest, not {start_at!r}")
    spark = stream_df.sparkSession
    run_number = 1 + sum(
        name.isdigit() for name in files.children(spark, f"{checkpoint}/starts")
    )
    if run_number == 1 and start_at == "latest":
        # No-op batches advance the checkpoint past the backlog without reading the data.
        for_each_batch(
            stream_df, lambda batch_df, batch: None, checkpoint, None
        ).awaitTermination()
    files.create_text_atomic(spark, f"{checkpoint}/starts/{run_number}", "")
    return run_number


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or with ``availableNow`` if no interval is given."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=format_interval(trigger_interval)).start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint: str,
    trigger_interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` for every micro-batch. After a failure, the same micro-batch is replayed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Let AQE choose the partition count of cached results. This only affects the query's cloned session.
        session = batch_df.sparkSession
        session.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, MicroBatch(query_id, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(writer, checkpoint, trigger_interval)
