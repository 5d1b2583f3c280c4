from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.functions.times import timestamp_literal
from cartsignal.jobs.events import export_events, load_events
from cartsignal.sources import files
from cartsignal.sources.frames import filter_time_range
from cartsignal.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    new_scratch_path,
)
from cartsignal.sources.stores import OnlineTable, upsert
from cartsignal.sources.tables import (
    AppendedTable,
    MicroBatch,
    VersionedTable,
    current_folder,
    read_dated,
    read_table,
)
from cartsignal.views import SESSION_VIEW
from tests.support import (
    START_TIME,
    at,
    append_parquet_file,
    make_event,
    failing_commit,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)

SCHEMA = "name string, rank int, note string"


def test_read_table_supports_files_directories_and_both_table_types(spark, work):
    rows = [("a", 1, None)]
    parquet_dir = append_parquet_file(f"{work}/plain", SCHEMA, rows)
    VersionedTable(spark, f"{work}/versioned", partition_by="rank").overwrite(
        frame(spark, SCHEMA, rows)
    )
    AppendedTable(spark, f"{work}/appended", SCHEMA).declare().append(
        frame(spark, SCHEMA, rows)
    )
    for path in (
        parquet_dir,
        f"{parquet_dir}/0000.parquet",
        f"{work}/versioned",
        f"{work}/appended",
    ):
        assert collect_sorted_tuples(read_table(spark, path)) == rows
        assert collect_sorted_tuples(
            read_table(spark, path, "name string, absent int")
        ) == [("a", None)]


def test_staged_and_failed_writes_are_not_visible(spark, work):
    table = VersionedTable(spark, work)
    table.overwrite(frame(spark, SCHEMA, [("old", 1, None)]))
    table.stage(frame(spark, SCHEMA, [("draft", 2, None)]))
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(
            spark.range(9).select(
                F.when(F.col("id") == 8, F.raise_error("disk on fire")).otherwise("x")
            )
        )
    assert collect_sorted_tuples(read_table(spark, work)) == [("old", 1, None)]
    assert list(pd.read_parquet(current_folder(spark, work)).name) == ["old"]


def test_first_staged_write_is_not_read_as_plain_parquet(spark, work):
    VersionedTable(spark, work).stage(frame(spark, SCHEMA, [("draft", 2, None)]))
    assert collect_sorted_tuples(read_table(spark, work, SCHEMA)) == []


def test_table_creation_fails_if_path_contains_other_data(spark, work):
    append_parquet_file(work, SCHEMA, [("plain", 1, None)])
    for table in (
        VersionedTable(spark, work, SCHEMA),
        AppendedTable(spark, work, SCHEMA),
    ):
        with pytest.raises(FileExistsError):
            table.declare()
    assert collect_sorted_tuples(read_table(spark, work)) == [("plain", 1, None)]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, work):
    table = VersionedTable(spark, work)
    table.overwrite(frame(spark, SCHEMA, [("a", 1, None)]))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("rank", F.col("rank") + 1))
    assert collect_sorted_tuples(snapshot_df) == [("a", 1, None)]
    assert collect_sorted_tuples(table.read()) == [("a", 2, None)]


def test_overwrites_only_specified_partitions(spark, work):
    table = VersionedTable(spark, work, partition_by="name")
    table.overwrite(
        frame(
            spark, SCHEMA, [("007", 1, None), ("a/b: [c]*", 1, None), ("gone", 1, None)]
        )
    )
    table.overwrite_partitions(
        frame(spark, SCHEMA, [("a/b: [c]*", 2, None)]), ["a/b: [c]*", "gone"]
    )
    assert collect_sorted_tuples(table.read()) == [
        ("007", 1, None),
        ("a/b: [c]*", 2, None),
    ]
    assert collect_sorted_tuples(table.read(["007", "unheard of"])) == [
        ("007", 1, None)
    ]


def test_upsert_keeps_entire_latest_row_per_key_and_breaks_ties_by_last_write(
    spark, work
):
    table = VersionedTable(spark, work, SCHEMA)
    for rows in (
        [("kept", 5, "x"), ("kept", 4, "y"), ("tied", 1, "z"), ("raised", 1, "x")],
        [("kept", 3, "z"), ("tied", 1, "a"), ("raised", 2, None)],
    ):
        upsert(table, frame(spark, SCHEMA, rows), ["name"], ["rank"])
    assert collect_sorted_tuples(read_table(spark, work)) == [
        ("kept", 5, "x"),
        ("raised", 2, None),
        ("tied", 1, "a"),
    ]


def test_parquet_readers_see_only_committed_batches_exactly_once(spark, work):
    table = AppendedTable(spark, work, SCHEMA).declare()
    for batch in (
        MicroBatch("first", 0),
        MicroBatch("first", 0),
        MicroBatch("second", 0),
    ):
        table.append(frame(spark, SCHEMA, [(batch.query_id, 1, None)]), batch)
    with failing_commit(work), pytest.raises(OSError):
        table.append(frame(spark, SCHEMA, [("failed", 1, None)]))
    assert collect_sorted_tuples(spark.read.parquet(work), "name") == [
        ("first",),
        ("second",),
    ]
    assert sorted(pd.read_parquet(work).name) == ["first", "second"]


def test_schema_change_requires_full_overwrite(spark, work):
    table = VersionedTable(spark, f"{work}/versioned", partition_by="name")
    widened_schema = SCHEMA.replace("int", "double")
    table.overwrite(frame(spark, SCHEMA, [("a", 1, None)]))
    with pytest.raises(ValueError, match="laid out"):
        table.overwrite_partitions(frame(spark, widened_schema, [("b", 2, None)]), [])
    table.overwrite(frame(spark, widened_schema, [("b", 2, None)]))
    assert collect_sorted_tuples(table.read()) == [("b", 2, None)]
    AppendedTable(spark, f"{work}/appended", SCHEMA).declare()
    with pytest.raises(ValueError, match="laid out"):
        AppendedTable(spark, f"{work}/appended", widened_schema).declare()


def test_unwritten_table_is_empty_if_schema_is_known(spark, work):
    assert collect_sorted_tuples(VersionedTable(spark, work, SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, work).read()


def test_single_key_upsert_or_lookup_accesses_one_bucket(spark, work):
    table = OnlineTable(spark, work, SESSION_VIEW)
    table.overwrite(
        frame(
            spark,
            SESSION_VIEW.schema,
            [(f"s{n}", 0, 0, 0, START_TIME, 1) for n in range(100)],
        )
    )
    files_before = set(table.read().inputFiles())
    update_df = frame(spark, SESSION_VIEW.schema, [("s7", 0, 0, 5, START_TIME, 2)])
    table.upsert(update_df)
    files_after = set(table.read().inputFiles())
    assert len(files_before) == len(files_after) == 8
    assert (
        list(files_after - files_before)
        == table.read(for_entities_of=update_df).inputFiles()
    )
    assert collect_sorted_tuples(table.read().groupBy("add_to_cart_count").count()) == [
        (0, 99),
        (5, 1),
    ]


def test_time_filters_prune_event_partitions_and_export_is_plain_parquet(spark, work):
    events = [make_event(f"day {day}", at(days=day), "purchase") for day in range(3)]
    load_events(
        spark,
        append_parquet_file(f"{work}/plain", schemas.SILVER_EVENTS_SCHEMA, events),
        f"{work}/events",
    )
    events_df = read_dated(spark, f"{work}/events", schemas.SILVER_EVENTS_SCHEMA)
    events_df = filter_time_range(
        events_df, "server_timestamp", timestamp_literal(at(days=1)), None
    )
    assert "PartitionFilters: [isnotnull(arrival_date" in get_physical_plan(events_df)

    # Deliberately corrupt this file so that reading the first day's partition fails.
    (file,) = Path(work).glob(f"events/*/event_date={START_TIME.date()}/*/*.parquet")
    file.write_bytes(b"unreadable")
    for day, expected_sessions in ((1, ["day 1", "day 2"]), (2, ["day 2"])):
        export = export_events(
            spark, f"{work}/events", f"{work}/export", since=at(days=day)
        )
        assert sorted(pd.read_parquet(export.folder).session_id) == expected_sessions
    assert collect_sorted_tuples(
        spark.read.parquet(export.folder)
    ) == collect_sorted_tuples(export.rows)


def test_scratch_paths_are_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_cleanup_removes_only_files_written_by_the_computation(spark):
    input_df = materialize(spark.range(3), "given")
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(input_df.where("id > 0"), "step"))
        return intermediate_dfs[0].where("id < 2")

    assert collect_sorted_tuples(materialize_and_clean_up(compute, "result")) == [(1,)]
    assert input_df.count() == 3 and not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
