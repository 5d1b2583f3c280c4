"""Tests for the raw and processed stream jobs. The malformed payloads are synthetic."""

import json
import os
import time
import uuid
from itertools import count
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from cartsignal import schemas
from cartsignal.jobs import events as event_jobs
from cartsignal.operators.ingestion import RAW_EVENT_FIELDS, parse_events
from cartsignal.plans import ingestion as queries
from cartsignal.plans.folder import load
from cartsignal.plans.ingestion_sql import VALID_EVENTS_BY_HOUR
from cartsignal.sources import files
from cartsignal.sources.archive import read_archive
from cartsignal.sources.tables import read_table
from cartsignal.streaming import ingestion
from tests.support import (
    START_TIME,
    assert_matches_sql,
    at,
    append_parquet_file,
    collect_dicts,
    make_event,
    frame,
    processed_record,
    make_raw_event,
    make_raw_record,
    collect_sorted_tuples,
)


def run_ingestion_stream(spark, work_dir, records):
    if records:
        append_parquet_file(f"{work_dir}/raw", schemas.RAW_RECORDS_SCHEMA, records)
    query = ingestion.ingest_events(
        spark, f"{work_dir}/raw", f"{work_dir}/output", f"{work_dir}/checkpoint"
    )
    query.awaitTermination()
    return tuple(query.lastProgress.observedMetrics[ingestion.INGESTION_METRICS_NAME])


def run_archive_stream(spark, work_dir, records):
    if records:
        append_parquet_file(f"{work_dir}/raw", schemas.RAW_RECORDS_SCHEMA, records)
    ingestion.archive_records(
        spark, f"{work_dir}/raw", f"{work_dir}/archive", f"{work_dir}/checkpoint"
    ).awaitTermination()


def test_ingestion_reports_counts_and_publishes_only_valid_events(spark, work):
    assert run_ingestion_stream(
        spark, work, [make_raw_record(1, {"event_id": "e"})]
    ) == (0, 1)
    assert not Path(work, "output/channel=published").exists()
    assert run_ingestion_stream(
        spark,
        work,
        [
            make_raw_record(2, make_raw_event()),
            make_raw_record(3, make_raw_event()),
            (4, "k", START_TIME, "ü"),
        ],
    ) == (2, 1)
    assert collect_sorted_tuples(
        ingestion.read_published_records(spark, f"{work}/output"),
        "sequence_number",
        "partition_key",
    ) == [(2, "s"), (3, "s")]
    assert collect_sorted_tuples(
        ingestion.read_quarantined_records(spark, f"{work}/output")
    ) == [
        (*make_raw_record(1, {"event_id": "e"}), "missing_field"),
        (4, "k", START_TIME, "ü", "bad_encoding"),
    ]


def test_failed_write_fails_batch_and_retry_publishes_exactly_once(spark, work):
    blocking_file = Path(work, "output/channel=published")
    blocking_file.parent.mkdir()
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        run_ingestion_stream(spark, work, [make_raw_record(1, make_raw_event())])
    blocking_file.unlink()
    assert run_ingestion_stream(spark, work, []) == (1, 0)
    assert ingestion.read_published_records(spark, f"{work}/output").count() == 1


def test_streaming_ingestion_matches_sql_validation_rules(spark, data_root):
    published_df = queries.ingest_event_stream(spark, f"{data_root}/sf0.01")
    columns = ["sequence_number", *RAW_EVENT_FIELDS]
    assert_matches_sql(
        published_df.select(*columns),
        f"{data_root}/sf0.01",
        f"SELECT {', '.join(columns)} FROM ({VALID_EVENTS_BY_HOUR})",
    )
    rows = collect_dicts(published_df)
    assert len({uuid.UUID(row["processing_id"]) for row in rows}) == len(rows)
    assert all(
        row["server_timestamp"] and row["partition_key"] == row["session_id"]
        for row in rows
    )


def test_retry_completes_partial_archive_batch_without_duplicates(spark, work):
    original_move, move_counter = files.move, count()

    def move_until_failure(spark, source, target):
        if source.endswith(".gz") and next(move_counter) == 1:
            raise OSError("the storage is unreachable")
        original_move(spark, source, target)

    records = [
        make_raw_record(1, "two\nlines"),
        make_raw_record(2, "", at(hours=1, microseconds=1)),
        (3, "k", START_TIME, "not\nbase64"),
    ]
    with mock.patch.object(files, "move", move_until_failure), pytest.raises(
        StreamingQueryException
    ):
        run_archive_stream(spark, work, records)
    run_archive_stream(spark, work, [])
    assert collect_sorted_tuples(read_archive(spark, f"{work}/archive")) == [
        (*records[0], "raw-events/year=2025/month=03/day=01/hour=00"),
        (*records[1], "raw-events/year=2025/month=03/day=01/hour=01"),
        (
            *records[2],
            "raw-events-errors/year=2025/month=03/day=01/hour=00/bad_encoding",
        ),
    ]


def test_replaying_an_hour_overwrites_only_that_hour(spark, work):
    run_archive_stream(
        spark,
        work,
        [make_raw_record(hour, make_raw_event(), at(hours=hour)) for hour in (0, 1)],
    )
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") != "128m"
    event_jobs.replay_archive(spark, f"{work}/archive", f"{work}/recovered")
    run_archive_stream(
        spark,
        work,
        [
            make_raw_record(10 + hour, make_raw_event(), at(hours=hour))
            for hour in (0, 1)
        ],
    )
    recovered_df = event_jobs.replay_archive(
        spark, f"{work}/archive", f"{work}/recovered", at(hours=1), at(hours=1)
    )
    assert collect_sorted_tuples(recovered_df, "sequence_number", "archive_hour") == [
        (0, START_TIME),
        (1, at(hours=1)),
        (11, at(hours=1)),
    ]


@pytest.mark.parametrize(
    ("start_at", "backlog"), [("latest", []), ("earliest", [(1, 1)])]
)
def test_consumer_skips_backlog_only_on_first_start(spark, work, start_at, backlog):
    for sequence_number in (1, 2, 3):
        stream_path = append_parquet_file(
            f"{work}/raw",
            schemas.RAW_RECORDS_SCHEMA,
            [make_raw_record(sequence_number, "")],
        )
        ingestion.consume_records(
            spark, stream_path, f"{work}/consumed", f"{work}/checkpoint", start_at
        ).awaitTermination()
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/consumed"), "sequence_number", "run_number"
    ) == [*backlog, (2, 2), (3, 3)]


def test_deduplicates_across_restarts_regardless_of_lateness(spark, work):
    original = make_event(processing_id="first try")
    retry = original | {
        "processing_id": "retry",
        "event_timestamp": "2025-03-01T02:00:00+02:00",
    }
    for events in (
        [original, original],
        [make_event(time=at(days=400))],
        [retry, make_event(price=1.0), make_event(session=None)],
    ):
        stream_path = append_parquet_file(
            f"{work}/stream",
            schemas.PROCESSED_RECORDS_SCHEMA,
            map(processed_record, events),
        )
        ingestion.deduplicate_events(
            spark, stream_path, f"{work}/events", f"{work}/checkpoint"
        ).awaitTermination()
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/events"), "event_timestamp", "price"
    ) == [(START_TIME, None), (START_TIME, 1.0), (at(days=400), None)]


def test_restored_file_is_consumed_regardless_of_age(spark, work):
    for index, age_in_days in enumerate([0, 8]):
        stream_path = append_parquet_file(
            f"{work}/stream",
            schemas.PROCESSED_RECORDS_SCHEMA,
            [processed_record(make_event(f"s{index}"))],
        )
        os.utime(
            f"{stream_path}/{index:04d}.parquet",
            (time.time() - age_in_days * 86_400,) * 2,
        )
        ingestion.deduplicate_events(
            spark, stream_path, f"{work}/events", f"{work}/checkpoint"
        ).awaitTermination()
    assert collect_sorted_tuples(read_table(spark, f"{work}/events"), "session_id") == [
        ("s0",),
        ("s1",),
    ]


def test_parse_events_accepts_iso_8601_basic_format(spark):
    timestamps = [
        "20250301T000000Z",
        "20250301T0200+0200",
        "20250301T000000,0",
        "2025-03-01T00:00",
    ]
    records_df = frame(
        spark,
        schemas.PROCESSED_RECORDS_SCHEMA,
        [processed_record({"event_timestamp": timestamp}) for timestamp in timestamps],
    )
    assert collect_sorted_tuples(parse_events(records_df), "event_timestamp") == [
        (START_TIME,)
    ] * len(timestamps)


def test_extreme_timestamps_do_not_fail_streams(spark, work):
    for sequence_number, timestamp in enumerate(
        ["0001-01-01T00:00:00+02:00", "9999-12-31T23:00:00-02:00"] * 2
    ):
        run_ingestion_stream(
            spark,
            work,
            [
                make_raw_record(
                    sequence_number, make_raw_event(client_timestamp=timestamp)
                )
            ],
        )
        published_stream = ingestion.read_published_stream(spark, f"{work}/output")
        ingestion.deduplicate_events(
            spark, published_stream, f"{work}/events", f"{work}/deduplication"
        ).awaitTermination()
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/events").selectExpr("year(event_date)")
    ) == [(0,), (10_000,)]


def test_merge_inserts_first_record_of_each_new_event_once(spark, work):
    event_jobs.load_events(
        spark,
        append_parquet_file(
            f"{work}/stored", schemas.SILVER_EVENTS_SCHEMA, [make_event("held")] * 2
        ),
        f"{work}/events",
    )
    incoming_events = [
        make_event("held", product="ignored"),
        make_event("new", product="arrived later", server_timestamp=at(seconds=1)),
        make_event("new", product="first"),
        make_event("new", product="a higher sequence number"),
        make_event("unusable", server_timestamp=None),
    ]
    records_path = append_parquet_file(
        f"{work}/records",
        schemas.PROCESSED_RECORDS_SCHEMA,
        map(processed_record, incoming_events, count()),
    )
    for expected_inserts in ([("first",)], []):
        assert (
            collect_sorted_tuples(
                event_jobs.merge_events(
                    spark, records_path, f"{work}/events", f"{work}/quarantine"
                ),
                "product_id",
            )
            == expected_inserts
        )
    assert collect_sorted_tuples(read_table(spark, f"{work}/events"), "session_id") == [
        ("held",),
        ("held",),
        ("new",),
    ]
    assert collect_sorted_tuples(read_table(spark, f"{work}/quarantine")) == [
        processed_record(incoming_events[4], 4)
    ]


def test_republished_payloads_match_stored_rows(spark, data_root):
    stored_df = load(spark, f"{data_root}/sf0.01", "silver_events")
    republished_df = queries.republish_silver_events(spark, f"{data_root}/sf0.01")
    assert {
        tuple(json.loads(payload))
        for (payload,) in collect_sorted_tuples(republished_df, "payload")
    } == {tuple(stored_df.columns)}
    assert collect_sorted_tuples(
        parse_events(republished_df.selectExpr("payload AS data")), *stored_df.columns
    ) == collect_sorted_tuples(stored_df)
    assert collect_sorted_tuples(
        republished_df.drop("payload")
    ) == collect_sorted_tuples(stored_df, "session_id", *republished_df.columns[2:])


def test_republishing_empty_input_writes_no_output(spark, work):
    event_jobs.republish_events(
        spark,
        append_parquet_file(f"{work}/events", schemas.SILVER_EVENTS_SCHEMA, []),
        f"{work}/stream",
    )
    assert not Path(work, "stream").exists()
