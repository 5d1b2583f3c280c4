import random
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from cartsignal import schemas
from cartsignal.functions.times import DAY
from cartsignal.jobs.events import load_events
from cartsignal.jobs.store import load_online_table
from cartsignal.sources.tables import VersionedTable, read_table
from cartsignal.streaming import sessions
from cartsignal.streaming.ingestion import read_quarantined_records
from cartsignal.streaming.session_state import SessionState
from cartsignal.views import SESSION_VIEW
from tests.support import (
    START_TIME,
    at,
    append_parquet_file,
    make_event,
    failing_commit,
    compute_expected_features,
    sort_rows,
    processed_record,
    make_raw_event,
    make_raw_record,
    sessionize_events,
    collect_sorted_tuples,
)

ONLINE_COLUMNS = ("session_id", *SESSION_VIEW.features, "event_timestamp")


def compute_expected_online_features(events) -> list[tuple]:
    latest_windows = {
        window[0]["session_id"]: window for window in sessionize_events(events)
    }
    return sort_rows(
        (session_id, *compute_expected_features(rows), rows[-1]["event_timestamp"])
        for session_id, rows in latest_windows.items()
    )


def batches(disorder_hours: int, num_batches=4) -> list[list[dict]]:
    """Generate event batches with gaps at and near the idle timeout, up to `disorder_hours` hours out of order."""
    rng = random.Random(disorder_hours)
    events = [
        make_event(
            session=f"s{rng.randrange(40)}",
            time=at(hours=12 * rng.randrange(20), microseconds=rng.choice([0, 0, 1])),
            kind=rng.choice(["page_view", "add_to_cart"]),
            product=rng.choice([None, "", *"abcdef"]),
        )
        for _ in range(400)
    ]
    events.sort(
        key=lambda row: row["event_timestamp"]
        + timedelta(hours=rng.uniform(0, disorder_hours))
    )
    batch_size = len(events) // num_batches
    return [
        events[start : start + batch_size]
        for start in range(0, len(events), batch_size)
    ]


def run_session_tracking(spark, work_dir, events):
    if events:
        append_parquet_file(
            f"{work_dir}/stream",
            schemas.PROCESSED_RECORDS_SCHEMA,
            map(processed_record, events),
        )
    sessions.track_sessions(
        spark,
        f"{work_dir}/stream",
        f"{work_dir}/online",
        f"{work_dir}/history",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return collect_sorted_tuples(
        sessions.read_online_sessions(spark, f"{work_dir}/online"), *ONLINE_COLUMNS
    )


def run_session_expiration(spark, work_dir, events):
    if events is not None:
        append_parquet_file(f"{work_dir}/stream", schemas.SILVER_EVENTS_SCHEMA, events)
    sessions.expire_sessions(
        spark, f"{work_dir}/stream", f"{work_dir}/expired", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return collect_sorted_tuples(read_table(spark, f"{work_dir}/expired"))


@pytest.mark.parametrize("disorder_hours", [30, 10_000])
def test_online_table_is_independent_of_arrival_order(spark, work, disorder_hours):
    seen_events, expected_updates = [], []
    for batch_id, batch in enumerate(batches(disorder_hours)):
        seen_events += batch
        expected_updates += {(row["session_id"], batch_id) for row in batch}
        assert run_session_tracking(
            spark, work, batch
        ) == compute_expected_online_features(seen_events)
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/history"), "session_id", "batch_id"
    ) == sort_rows(expected_updates)


@pytest.mark.parametrize(("disorder_hours", "count"), [(30, 4), (10_000, 10)])
def test_session_windows_expire_once_and_are_updated_by_late_events(
    spark, work, disorder_hours, count
):
    seen_events = []
    for batch in batches(disorder_hours, count):
        seen_events += batch
        stream_path = append_parquet_file(
            f"{work}/stream", schemas.SILVER_EVENTS_SCHEMA, batch
        )
        sessions.expire_sessions(
            spark, stream_path, f"{work}/expired", f"{work}/checkpoint"
        ).awaitTermination()
        expiry_cutoff = max(row["event_timestamp"] for row in seen_events) - DAY
        expected_windows = sort_rows(
            (
                rows[0]["session_id"],
                rows[0]["event_timestamp"],
                rows[-1]["event_timestamp"],
                *compute_expected_features(rows),
            )
            for rows in sessionize_events(seen_events)
        )
        assert collect_sorted_tuples(read_table(spark, f"{work}/expired")) == [
            row for row in expected_windows if row[2] < expiry_cutoff
        ]
        state = SessionState(spark, f"{work}/checkpoint/sessions")
        assert (
            collect_sorted_tuples(state.ending_on(state.last_days()))
            == expected_windows
        )


def test_expiry_does_not_scan_summaries_written_by_current_batch(
    spark, work, monkeypatch
):
    scanned, original_scan = [], VersionedTable.scan

    def scan_spy(table, schema, by_write):
        if table.path.endswith("/stretches"):
            scanned.extend(name for names in by_write.values() for name in names)
        return original_scan(table, schema, by_write)

    monkeypatch.setattr(VersionedTable, "scan", scan_spy)
    closed_session = ("closed", START_TIME, START_TIME, 0, 1, 0)
    assert run_session_expiration(
        spark, work, [make_event("closed", product="a"), make_event("idle", at(days=2))]
    ) == [closed_session]
    assert scanned == []
    assert run_session_expiration(spark, work, [make_event("open", at(days=9))]) == [
        closed_session,
        ("idle", at(days=2), at(days=2), 0, 0, 0),
    ]
    assert len(scanned) == 1


def test_expiry_retains_edge_case_rows_across_empty_and_replayed_batches(spark, work):
    events = [
        make_event(kind="add_to_cart", product=product)
        for product in (None, "", " ", "a", "a")
    ]
    events += [make_event(None, product="a"), make_event("open", at(days=2))]
    assert run_session_expiration(spark, work, []) == []
    with failing_commit(f"{work}/expired"), pytest.raises(StreamingQueryException):
        run_session_expiration(spark, work, events)
    assert run_session_expiration(spark, work, None) == [
        (None, START_TIME, START_TIME, 0, 0, 0),
        ("s", START_TIME, START_TIME, 0, 2, 5),
    ]


def test_batch_prunes_day_partitions_and_writes_only_new_products(spark, work):
    closed_events = [
        make_event(f"day {day}", at(days=day), product="a") for day in (0, 5, 10)
    ]
    long_session_events = [
        make_event("endless", at(days=day), product=f"p{day}") for day in range(21)
    ]
    run_session_tracking(spark, work, closed_events + long_session_events)

    # Deliberately corrupt these files so the batch fails if it reads any of them.
    state_dir = Path(work, "checkpoint/sessions")
    first_day = int(START_TIME.timestamp()) // 86_400
    for day in (first_day, first_day + 10):
        for partition_dir in (f"days={day}_{day}", f"home=short{day}"):
            (file,) = state_dir.rglob(f"{partition_dir}/*.parquet")
            file.write_bytes(b"unreadable")

    on_time_event = make_event("endless", at(days=21), product="new")
    late_event = make_event("day 5", at(days=5, hours=1), product="b")
    assert run_session_tracking(
        spark, work, [on_time_event, late_event]
    ) == compute_expected_online_features(
        [*closed_events, *long_session_events, on_time_event, late_event]
    )
    assert len(pd.read_parquet(state_dir / f"products/home=long{first_day}")) == 22


def test_tracking_updates_seeded_table_from_latest_offset(spark, work):
    seed_rows = [
        (session_id, 9, 9, 9, at(days=9), 99) for session_id in ("s", "seeded")
    ]
    view = SESSION_VIEW.stored_at(
        append_parquet_file(f"{work}/seeds", SESSION_VIEW.schema, seed_rows),
        f"{work}/online",
    )
    load_online_table(spark, view)
    for session_id in ("in the backlog", "s"):
        stream_path = append_parquet_file(
            f"{work}/stream",
            schemas.PROCESSED_RECORDS_SCHEMA,
            [processed_record(make_event(session_id))],
        )
        paths = stream_path, view.online, f"{work}/history", f"{work}/checkpoint"
        sessions.track_sessions(spark, *paths, start_at="latest").awaitTermination()
    assert collect_sorted_tuples(read_table(spark, view.online), *ONLINE_COLUMNS) == [
        ("s", 0, 0, 0, START_TIME),
        seed_rows[1][:-1],
    ]
    assert list(pd.read_parquet(f"{work}/history").session_id) == ["s"]


def test_event_table_can_be_streamed_like_plain_parquet(spark, work):
    events = [make_event("closed", product="a"), make_event("open", at(days=2))]
    load_events(
        spark,
        append_parquet_file(f"{work}/plain", schemas.SILVER_EVENTS_SCHEMA, events),
        f"{work}/events",
    )
    sessions.expire_sessions(
        spark, f"{work}/events", f"{work}/expired", f"{work}/checkpoint"
    ).awaitTermination()
    assert collect_sorted_tuples(read_table(spark, f"{work}/expired")) == [
        ("closed", START_TIME, START_TIME, 0, 1, 0)
    ]
    with pytest.raises(ValueError, match="cannot be followed as a stream"):
        sessions.expire_sessions(
            spark, f"{work}/expired", f"{work}/other", f"{work}/other-checkpoint"
        )


def test_late_event_merges_expired_and_open_session_windows(spark, work):
    assert run_session_tracking(
        spark,
        work,
        [
            make_event(kind="add_to_cart", product="a"),
            make_event(time=at(hours=48), product="b"),
        ],
    ) == [("s", 0, 1, 0, at(hours=48))]
    assert run_session_tracking(
        spark, work, [make_event(time=at(hours=24), product="b")]
    ) == [("s", 48 * 3600, 2, 1, at(hours=48))]
    assert run_session_tracking(
        spark, work, [make_event(time=at(hours=72), product="a")]
    ) == [("s", 72 * 3600, 2, 1, at(hours=72))]


@pytest.mark.parametrize("table", ["history", "checkpoint/sessions"])
def test_retry_after_partial_failure_does_not_double_count(spark, work, table):
    run_session_tracking(spark, work, [make_event(kind="add_to_cart")])
    with failing_commit(f"{work}/{table}"), pytest.raises(StreamingQueryException):
        run_session_tracking(
            spark, work, [make_event(time=at(seconds=5), kind="add_to_cart")]
        )
    assert run_session_tracking(spark, work, []) == [("s", 5, 0, 2, at(seconds=5))]
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/history"), "add_to_cart_count"
    ) == [(1,), (2,)]


def test_pipeline_from_raw_records_runs_continuously_and_resumes(spark, work):
    def append_raw_record(sequence_number, payload):
        return append_parquet_file(
            f"{work}/raw",
            schemas.RAW_RECORDS_SCHEMA,
            [make_raw_record(sequence_number, payload)],
        )

    paths = [
        f"{work}/{name}" for name in ("published", "online", "history", "checkpoint")
    ]
    queries = sessions.track_sessions_from_raw(
        spark, append_raw_record(1, "{}"), *paths, every=timedelta(0)
    )
    try:
        queries[0].processAllAvailable()
        append_raw_record(2, make_raw_event(event_type="add_to_cart", product_id="a"))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_tuples(
        sessions.read_online_sessions(spark, f"{work}/online"), *ONLINE_COLUMNS
    ) == [("s", 0, 1, 1, START_TIME)]

    sessions.track_sessions_from_raw(
        spark, append_raw_record(3, make_raw_event(product_id=7)), *paths
    )[-1].awaitTermination()
    assert collect_sorted_tuples(
        sessions.read_online_sessions(spark, f"{work}/online"), *ONLINE_COLUMNS
    ) == [("s", 0, 2, 1, START_TIME)]
    assert collect_sorted_tuples(
        read_quarantined_records(spark, f"{work}/published"), "sequence_number"
    ) == [(1,)]


def test_updates_are_appended_once_and_upsert_keeps_highest_batch_id(spark, work):
    first_update = ("s", 9, 9, 9, at(days=1), 5)
    stale_update = ("s", 8, 8, 8, at(days=2), 4)
    null_update = ("s", None, 1, 1, START_TIME, 6)
    for updates in (
        [first_update, first_update],
        [null_update],
        [stale_update, first_update],
    ):
        stream_path = append_parquet_file(
            f"{work}/stream", SESSION_VIEW.schema, updates
        )
        sessions.append_updates(
            spark, stream_path, f"{work}/history", f"{work}/appending"
        ).awaitTermination()
        sessions.upsert_updates(
            spark, stream_path, f"{work}/online", f"{work}/upserting"
        ).awaitTermination()
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/history", SESSION_VIEW.schema)
    ) == sort_rows([first_update, stale_update, null_update])
    assert collect_sorted_tuples(
        sessions.read_online_sessions(spark, f"{work}/online")
    ) == [(*null_update, "session_id:s")]


def test_update_feed_is_cumulative_within_allowed_lateness(spark, work):
    events_by_arrival = {
        START_TIME: [
            make_event(product="a"),
            make_event(product=""),
            make_event("idle"),
            make_event("fast clock", at(days=365)),
        ],
        at(hours=24, minutes=30): [
            make_event(time=at(hours=24, minutes=30), kind="add_to_cart", product="b")
        ],
        at(hours=25): [
            make_event(time=at(hours=24), product="a"),
            make_event("too late", at(hours=24, microseconds=-1)),
        ],
        at(hours=49): [make_event(time=at(hours=48, minutes=30, seconds=1))],
    }
    for arrival, events in events_by_arrival.items():
        records = [processed_record(event, arrival=arrival) for event in events]
        stream_path = append_parquet_file(
            f"{work}/stream", schemas.PROCESSED_RECORDS_SCHEMA, records
        )
        sessions.feed_session_updates(
            spark, stream_path, f"{work}/feed", f"{work}/checkpoint"
        ).awaitTermination()
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/feed/updates"),
        "event_timestamp",
        "session_id",
        *SESSION_VIEW.features,
    ) == [
        (START_TIME, "idle", 0, 0, 0),
        (START_TIME, "s", 0, 1, 0),
        (at(hours=24, minutes=30), "s", 0, 1, 1),
        (at(hours=24, minutes=30), "s", 88_200, 2, 1),
        (at(hours=48, minutes=30, seconds=1), "s", 0, 0, 0),
        (at(days=365), "fast clock", 0, 0, 0),
    ]
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/feed/late"), "session_id"
    ) == [("too late",)]
    sessions.append_updates(
        spark, f"{work}/feed/updates", f"{work}/history", f"{work}/appending"
    ).awaitTermination()
    assert spark.read.parquet(f"{work}/history").count() == 6
