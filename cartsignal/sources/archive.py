"""The raw archive: gzipped JSON Lines partitioned by UTC arrival hour.

::

    <archive>/raw-events/year=YYYY/month=MM/day=DD/hour=HH/*.json.gz
    <archive>/raw-events-errors/year=YYYY/month=MM/day=DD/hour=HH/<error type>/*.json.gz
"""

import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.payloads import LOSSLESS_JSON, decode_base64
from cartsignal.functions.times import (
    HOUR,
    as_utc,
    dates_between,
    from_epoch_micros,
    timestamp_literal,
    period_start,
)
from cartsignal.operators.ingestion import BAD_ENCODING
from cartsignal.schemas import RAW_RECORDS_SCHEMA
from cartsignal.sources import files
from cartsignal.sources.frames import cluster_for_write, create_small_df
from cartsignal.sources.tables import MicroBatch

# Archive path prefixes and the partition layout under them.
EVENTS_PREFIX = "raw-events"
ERRORS_PREFIX = "raw-events-errors"
_DAY_PARTITION_FORMAT = "year=%Y/month=%m/day=%d"
_HOUR_PARTITION_FORMAT = f"{_DAY_PARTITION_FORMAT}/hour=%H"

_CONCURRENT_MOVES = 16


def archive_batch(records: DataFrame, archive_dir: str, batch: MicroBatch) -> None:
    """Idempotently append a micro-batch of raw records to the archive.

    Files are written to a staging directory and then moved into place. A commit marker records the attempt
    that completed the write, so a retry only moves that attempt's remaining files.
    """
    spark = records.sparkSession
    staging_dir = f"{archive_dir}/_staging/{batch.query_id}/{batch.batch_id}"
    marker_path = f"{staging_dir}/written"
    if not files.exists(spark, marker_path):
        attempt_id = uuid.uuid4().hex
        error_type = F.when(decode_base64(F.col("data")).isNull(), BAD_ENCODING)
        keyed_records = records.withColumn(
            "lot",
            F.concat_ws(
                "/", F.unix_micros(period_start("arrival_timestamp", HOUR)), error_type
            ),
        )
        writer = (
            cluster_for_write(keyed_records, "lot")
            .write.partitionBy("lot")
            .options(**LOSSLESS_JSON)
        )
        writer.json(f"{staging_dir}/{attempt_id}", compression="gzip")
        files.create_text_atomic(spark, marker_path, attempt_id)

    attempt_dir = f"{staging_dir}/{files.read_text(spark, marker_path)}"

    def move_partition(partition: str) -> None:
        target_dir = _partition_path(
            *unquote(partition.removeprefix("lot=")).split("/")
        )
        for name in files.children(spark, f"{attempt_dir}/{partition}"):
            # Object stores rename by copying, so the target may already exist after an interrupted move.
            with suppress(FileExistsError):
                files.move(
                    spark,
                    f"{attempt_dir}/{partition}/{name}",
                    f"{archive_dir}/{target_dir}/{name}",
                )

    with ThreadPoolExecutor(_CONCURRENT_MOVES) as pool:
        list(
            pool.map(
                move_partition,
                [
                    name
                    for name in files.children(spark, attempt_dir)
                    if name.startswith("lot=")
                ],
            )
        )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all archived records, including errors, adding each one's ``folder`` relative to the archive root."""
    roots = _filter_existing_paths(
        spark, [f"{archive_dir}/{prefix}" for prefix in (EVENTS_PREFIX, ERRORS_PREFIX)]
    )
    if not roots:
        return create_small_df(spark, [], f"{RAW_RECORDS_SCHEMA}, folder string")
    folder = F.regexp_extract(
        "_metadata.file_path", rf".*/((?:{EVENTS_PREFIX}|{ERRORS_PREFIX})/year=.*)/", 1
    )
    return (
        _reader(spark, RAW_RECORDS_SCHEMA)
        .json(roots, recursiveFileLookup=True)
        .withColumn("folder", folder)
    )


def read_archived_hours(
    spark: SparkSession,
    archive_dir: str,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> DataFrame:
    """Read the decodable records in an inclusive hour range, adding the partition hour as ``archive_hour``."""
    root = f"{archive_dir}/{EVENTS_PREFIX}"
    paths = [root]
    if first_hour and last_hour:
        days = dates_between(as_utc(first_hour).date(), as_utc(last_hour).date())
        paths = [f"{root}/{day:{_DAY_PARTITION_FORMAT}}" for day in days]
    paths = _filter_existing_paths(spark, paths)
    if not paths:
        return create_small_df(
            spark, [], f"{RAW_RECORDS_SCHEMA}, archive_hour timestamp"
        )
    partition_cols = ("year", "month", "day", "hour")
    records = (
        _reader(
            spark,
            ", ".join(
                [RAW_RECORDS_SCHEMA, *[f"{name} int" for name in partition_cols]]
            ),
        )
        .option("basePath", root)
        .json(paths)
        .withColumn(
            "archive_hour",
            F.make_timestamp(*partition_cols, F.lit(0), F.lit(0), F.lit("UTC")),
        )
        .drop(*partition_cols)
    )
    if first_hour:
        records = records.filter(F.col("archive_hour") >= timestamp_literal(first_hour))
    if last_hour:
        records = records.filter(F.col("archive_hour") <= timestamp_literal(last_hour))
    return records


def _partition_path(hour_micros: str, error_type: str | None = None) -> str:
    hour = from_epoch_micros(int(hour_micros)).strftime(_HOUR_PARTITION_FORMAT)
    return (
        f"{ERRORS_PREFIX}/{hour}/{error_type}"
        if error_type
        else f"{EVENTS_PREFIX}/{hour}"
    )


def _reader(spark: SparkSession, schema: str) -> DataFrameReader:
    return spark.read.schema(schema).options(**LOSSLESS_JSON, mode="FAILFAST")


def _filter_existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    return [path for path in paths if files.exists(spark, path)]
