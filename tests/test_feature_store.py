import math
import random

import pytest

from cartsignal import schemas
from cartsignal.jobs import features, store
from cartsignal.operators import retrieval
from cartsignal.operators.expectations import (
    MinRowCount,
    ForbiddenCondition,
    UniqueKey,
    check_expectations,
)
from cartsignal.sources.tables import read_table
from cartsignal.verdicts import CheckFailed
from cartsignal.views import SESSION_VIEW, USER_VIEW
from tests.support import (
    START_TIME,
    at,
    append_parquet_file,
    failing_commit,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)


def make_user_row(user_id, purchase_count, event_time, created=None, order_value=None):
    return (
        user_id,
        purchase_count,
        order_value,
        0,
        None,
        event_time,
        created or event_time,
    )


def test_point_in_time_join_matches_from_event_time_through_ttl(spark):
    timestamps = [
        at(microseconds=-1),
        START_TIME,
        at(days=90),
        at(days=90, microseconds=1),
    ]
    spine = frame(
        spark, "user_id string, asked timestamp", [("u", ts) for ts in timestamps]
    )
    joined = retrieval.point_in_time_join(
        spine,
        "asked",
        {
            USER_VIEW: frame(
                spark, USER_VIEW.schema, [make_user_row("u", 1, START_TIME)]
            )
        },
    )
    assert collect_sorted_tuples(joined, "asked", "lifetime_purchase_count") == list(
        zip(timestamps, [None, 1, 1, None])
    )


def test_retrieval_returns_entire_latest_row_and_never_matches_null_keys(spark):
    history = [
        make_user_row("u", 1, at(days=-7), order_value=5.0),
        make_user_row("u", 3, START_TIME, order_value=6.0),
        *[make_user_row("u", 2, START_TIME, created=at(days=40))] * 2,
        make_user_row(None, 9, START_TIME),
    ]
    spine = frame(
        spark,
        "user_id string, asked timestamp",
        [("u", START_TIME), ("U", START_TIME), (None, START_TIME)],
    )
    tables = {USER_VIEW: frame(spark, USER_VIEW.schema, history)}
    for result in (
        retrieval.point_in_time_join(spine, "asked", tables),
        retrieval.lookup_features(spine, tables, as_of=START_TIME),
    ):
        assert collect_sorted_tuples(
            result, "user_id", "lifetime_purchase_count", "avg_order_value_90d"
        ) == [
            (None, None, None),
            ("U", None, None),
            ("u", 2, None),
        ]


def test_small_lookup_prefilters_large_online_table_with_broadcast_semi_join(spark):
    online_features = spark.range(5_000_000).selectExpr(
        "string(id) AS user_id", "id AS lifetime_purchase_count"
    )
    requests = frame(spark, "user_id string", [("7",), ("7",), ("unknown",)])
    result = retrieval.lookup_features(
        requests, {USER_VIEW: online_features}, ["user:lifetime_purchase_count"]
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(result)
    assert collect_sorted_tuples(result) == [
        ("7", True, 7),
        ("7", True, 7),
        ("unknown", False, None),
    ]


@pytest.mark.parametrize(
    ("name", "complaint"),
    [("basket:size", "unknown view"), ("user:height", "unknown feature")],
)
def test_lookup_rejects_unknown_feature_names(spark, name, complaint):
    with pytest.raises(ValueError, match=complaint):
        retrieval.lookup_features(
            frame(spark, "user_id string", []),
            {USER_VIEW: frame(spark, USER_VIEW.schema, [])},
            [name],
        )


def test_materialization_resumes_after_failed_commit(spark, work):
    rows = [
        make_user_row("expired", 1, at(days=-91)),
        make_user_row("idle", 1, at(days=-90)),
        make_user_row("u", 1, START_TIME),
        make_user_row("u", 2, at(days=7)),
    ]
    view = USER_VIEW.stored_at(
        append_parquet_file(f"{work}/history", USER_VIEW.schema, rows), f"{work}/online"
    )

    def materialize(end_time):
        return collect_sorted_tuples(
            store.materialize_view(spark, view, end_time),
            "user_id",
            "lifetime_purchase_count",
        )

    assert materialize(START_TIME) == [("idle", 1), ("u", 1)]
    with failing_commit(f"{work}/online"), pytest.raises(OSError):
        materialize(at(days=200))
    assert read_table(spark, f"{work}/online").count() == 2
    assert (
        materialize(at(days=200))
        == materialize(at(days=200))
        == materialize(START_TIME)
        == [("idle", 1), ("u", 2)]
    )


def test_publish_quarantines_entire_invalid_run_and_is_idempotent(spark, work):
    valid_rows = [
        make_user_row("u", 1, START_TIME),
        make_user_row("u", 2, START_TIME, created=at(days=1)),
    ]
    invalid_rows = [
        make_user_row(user_id, 1, START_TIME, at(days=2), value)
        for user_id, value in [("u", math.nan), ("v", 1.0), ("v", 1.0)]
    ]
    runs_path = append_parquet_file(
        f"{work}/runs", USER_VIEW.schema, valid_rows + invalid_rows
    )
    for _ in range(2):
        published = store.publish_feature_runs(
            spark, runs_path, f"{work}/snapshots", f"{work}/held_back"
        )
        assert collect_sorted_tuples(published) == [
            (*row, START_TIME.date()) for row in valid_rows
        ]
        assert (
            collect_sorted_tuples(
                read_table(spark, f"{work}/held_back"), "broken_rules"
            )
            == [(["order_value_valid", "user_id_unique"],)] * 3
        )


def test_compaction_preserves_lookups_at_or_after_cutoff(spark, work):
    rng = random.Random(3)
    keys = {
        (f"u{rng.randrange(25)}", 30 * rng.randrange(-5, 3), rng.randrange(3))
        for _ in range(150)
    }
    rows = [
        make_user_row(user_id, i, at(days=day), at(days=day + delay))
        for i, (user_id, day, delay) in enumerate(sorted(keys))
    ]
    history_path = append_parquet_file(f"{work}/history", USER_VIEW.schema, rows * 2)
    compacted = store.compact_history(
        spark, USER_VIEW.stored_at(history_path), f"{work}/compacted", START_TIME
    )
    spine = frame(
        spark,
        "user_id string, asked timestamp",
        [(f"u{i}", at(days=day)) for i in range(25) for day in range(0, 160, 15)],
    )
    before, after = (
        collect_sorted_tuples(
            retrieval.point_in_time_join(spine, "asked", {USER_VIEW: table})
        )
        for table in (read_table(spark, history_path), compacted)
    )
    assert before == after and compacted.count() < len(rows)
    recompacted = store.compact_history(
        spark, USER_VIEW.stored_at(f"{work}/compacted"), f"{work}/compacted", START_TIME
    )
    assert collect_sorted_tuples(recompacted) == collect_sorted_tuples(compacted)


def test_invalid_training_set_does_not_overwrite_previous_output(spark, work):
    request = (1, "u", None, "Mobile", START_TIME, 1)
    job_args = (
        append_parquet_file(
            f"{work}/labels",
            schemas.PREDICTION_REQUESTS_SCHEMA,
            [request, (2, "u", "s", None, START_TIME, None)],
        ),
        [
            USER_VIEW.stored_at(
                append_parquet_file(
                    f"{work}/users",
                    USER_VIEW.schema,
                    [make_user_row("u", 4, START_TIME)],
                )
            ),
            SESSION_VIEW.stored_at(
                append_parquet_file(f"{work}/sessions", SESSION_VIEW.schema, [])
            ),
        ],
        f"{work}/training",
    )
    assert features.build_training_set(spark, *job_args).notes == {
        "unlabelled_requests": 1
    }
    append_parquet_file(f"{work}/labels", schemas.PREDICTION_REQUESTS_SCHEMA, [request])
    with pytest.raises(CheckFailed, match="request_id_unique"):
        features.build_training_set(spark, *job_args)
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/training"),
        "request_id",
        "lifetime_purchase_count",
        "device_type_mobile",
    ) == [(1, 4, 0)]


def test_expectations_report_violation_counts(spark):
    rules = [
        ForbiddenCondition("positive", "x <= 0"),
        UniqueKey("unique", ("x",)),
        MinRowCount("enough", 7),
    ]
    df = frame(spark, "x int", [(None,), (None,), (0,), (3,), (3,)])
    assert collect_sorted_tuples(check_expectations(df, rules).report) == [
        ("enough", 5, 2, False),
        ("positive", 5, 1, False),
        ("unique", 5, 2, False),
    ]
    assert collect_sorted_tuples(check_expectations(df.limit(0), rules).report) == [
        ("enough", 0, 7, False),
        ("positive", 0, 0, True),
        ("unique", 0, 0, True),
    ]
