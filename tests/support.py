"""Helpers for building small test inputs and comparing results regardless of row order."""

import base64
import json
import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from cartsignal.sources.frames import as_struct, create_small_df
from cartsignal.sources.tables import AppendedTable, VersionedTable

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(**offset) -> datetime:
    return START_TIME + timedelta(**offset)


def frame(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from tuples in schema order, or from dicts that may omit columns."""
    return create_small_df(spark, _as_dicts(schema, rows), schema)


def append_parquet_file(directory, schema, rows) -> str:
    """Append one Parquet file to a table or streaming source directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        _as_dicts(schema, rows), to_arrow_schema(as_struct(schema))
    )
    filename = f"{len(list(Path(directory).iterdir())):04d}.parquet"
    pq.write_table(table, f"{directory}/.{filename}")
    Path(directory, f".{filename}").rename(Path(directory, filename))
    return str(directory)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps as timezone-aware datetimes."""
    return sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def make_event(
    session="s",
    time=START_TIME,
    kind="page_view",
    product=None,
    user=None,
    price=None,
    **overrides,
) -> dict:
    return {
        "event_id": "e",
        "event_type": kind,
        "user_id": user,
        "session_id": session,
        "product_id": product,
        "price": price,
        "event_timestamp": time,
        "server_timestamp": time,
    } | overrides


def compute_expected_features(events) -> tuple[int, int, int]:
    """Return the duration in seconds, distinct product count and add-to-cart count for the events."""
    timestamps = [row["event_timestamp"] for row in events]
    return (
        (max(timestamps) - min(timestamps)) // timedelta(seconds=1),
        len({row["product_id"] for row in events} - {None, ""}),
        sum(row["event_type"] == "add_to_cart" for row in events),
    )


def sessionize_events(events) -> list[list[dict]]:
    """Group events by session in event-time order, splitting on inactivity gaps longer than one day."""
    segments_by_session = defaultdict(list)
    for row in sorted(events, key=lambda row: row["event_timestamp"]):
        segments = segments_by_session[row["session_id"]]
        if not segments or row["event_timestamp"] - segments[-1][-1][
            "event_timestamp"
        ] > timedelta(days=1):
            segments.append([])
        segments[-1].append(row)
    return [
        segment for segments in segments_by_session.values() for segment in segments
    ]


def compute_expected_auc(scored_rows) -> float | None:
    """Compute AUC from (score, label) rows as the fraction of correctly ranked positive-negative pairs; ties count half."""
    scores, labels = np.array(list(scored_rows)).T
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not (len(positives) and len(negatives)):
        return None
    return float(
        np.mean([np.mean(np.sign(score - negatives) + 1) / 2 for score in positives])
    )


def compute_expected_cdf_distances(sample_a, sample_b) -> tuple[float, float]:
    """Return the Kolmogorov-Smirnov statistic and Wasserstein distance between two samples' empirical CDFs."""
    points = np.union1d(sample_a, sample_b)
    cdf_a, cdf_b = (
        np.searchsorted(np.sort(values), points, "right") / len(values)
        for values in (sample_a, sample_b)
    )
    cdf_diffs = np.abs(cdf_a - cdf_b)
    return float(cdf_diffs.max()), float(cdf_diffs[:-1] @ np.diff(points))


def make_raw_record(number, body, arrival=START_TIME) -> tuple:
    if isinstance(body, dict):
        body = json.dumps(body)
    encoded_body = base64.b64encode(
        body.encode() if isinstance(body, str) else body
    ).decode()
    return number, f"request-{number}", arrival, encoded_body


def make_raw_event(**overrides) -> dict:
    valid_event = {
        "event_id": "e",
        "event_type": "page_view",
        "session_id": "s",
        "client_timestamp": START_TIME.isoformat(),
    }
    return valid_event | overrides


def processed_record(fields: dict, number=0, arrival=START_TIME) -> tuple:
    return (
        number,
        fields.get("session_id"),
        arrival,
        json.dumps(fields, default=datetime.isoformat).encode(),
    )


@contextmanager
def failing_commit(path: str):
    """Make commits fail for all tables at or under `path`, simulating a job crash at commit time."""

    def patch_commit(kind):
        original_commit = kind.commit

        def commit_or_fail(table, *args, **kwargs):
            if table.path.startswith(path):
                raise OSError("the storage is unreachable")
            original_commit(table, *args, **kwargs)

        return mock.patch.object(kind, "commit", commit_or_fail)

    with patch_commit(AppendedTable), patch_commit(VersionedTable):
        yield


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert result_df.columns == expected.column_names
    assert_same_rows(
        collect_sorted_tuples(result_df), [row.values() for row in expected.to_pylist()]
    )


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[tuple[list[str], int]]:
    """Execute the DataFrame and return the column names and requested Spark metric for each shuffle written."""

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield list(node.schema().fieldNames()), node.metrics().apply(metric).value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        for child_index in range(node.children().size()):
            yield from walk_plan(node.children().apply(child_index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def _as_dicts(schema, rows) -> list[dict]:
    column_names = as_struct(schema).names
    return [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]


def _sort_key(row: tuple) -> list:
    # Compare floats last so that rounding error cannot reorder rows that differ in other columns.
    non_float_key = [
        (0,) if value is None else (1,) if isinstance(value, float) else (1, value)
        for value in row
    ]
    return [
        non_float_key,
        [
            (math.isnan(value), 0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ],
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return (
            math.isnan(wanted)
            if math.isnan(got)
            else math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
        )
    return got == wanted
