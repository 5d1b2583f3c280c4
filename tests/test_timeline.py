import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cartsignal.operators.skew import SALT_COL, SLICE_COL, BusyKeys, detect_skewed_keys
from cartsignal.operators.timeline import (
    RunningAggregate,
    asof_join,
    with_running_aggregates,
)
from tests.support import at, frame, sort_rows, get_physical_plan, collect_sorted_tuples


def generate_skewed_rows(seed, num_rows=900):
    """Generate (id, key, position) rows with a hot key, a repeated position, many null keys and some rare keys."""
    rng = random.Random(seed)
    row_factories = [
        lambda: ("busy", rng.randrange(-300, 300)),
        lambda: ("busy", 17),
        lambda: (None, rng.randrange(-300, 300)),
        lambda: (f"quiet-{rng.randrange(40)}", rng.randrange(-300, 300)),
    ]
    return [(row_id, *rng.choice(row_factories)()) for row_id in range(num_rows)]


def test_slicing_and_salting_limit_rows_per_task_for_skewed_key(spark, as_if_large):
    as_if_large(1000)
    position = F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id"))
    key = F.when(F.col("id") % 3 == 0, "busy").otherwise(F.col("id").cast("string"))
    df = spark.range(90_000, numPartitions=16).select(
        key.alias("key"), position.alias("position")
    )
    skewed_keys = BusyKeys.measure(df, "key", F.col("position"))
    assert list(skewed_keys.cuts) == ["busy"]
    assert (
        skewed_keys.with_slices(df, "position")
        .groupBy("key", SLICE_COL, SALT_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2000
    )


def test_skew_detection_scans_input_once_for_multiple_keys(spark, as_if_large):
    as_if_large(500)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    requests_df = spark.range(6000, numPartitions=2).mapInArrow(
        count_rows_read, "id long"
    )
    requests_df = requests_df.selectExpr(
        "id",
        "IF(id % 3 = 0, NULL, string(id)) AS name",
        "IF(id % 2 = 0, -1, id) AS visit",
    )
    history_df = spark.range(3000).selectExpr("id", "'terminal' AS name")
    skewed_keys = detect_skewed_keys(
        (requests_df, ["name", "visit"], F.col("id")),
        (history_df, ["name"], F.col("id")),
    )
    assert rows_read.value == 6000
    assert set(skewed_keys["name"].cuts) == {None, "terminal"}
    assert set(skewed_keys["name"].without_null().cuts) == {"terminal"}
    assert set(skewed_keys["visit"].cuts) == {-1}


@pytest.mark.parametrize("rows_per_slice", [25, 1_000_000])
def test_running_aggregates_match_brute_force(spark, as_if_large, rows_per_slice):
    as_if_large(rows_per_slice)
    rows = generate_skewed_rows(seed=1)
    df = frame(spark, "id bigint, key string, position bigint", rows).withColumn(
        "era", F.floor(F.col("position") / 100)
    )
    value = F.col("id")
    aggregates = {
        "through": RunningAggregate(F.sum, value),
        "before": RunningAggregate(F.max, value, strict=True),
        "onwards": RunningAggregate(F.min, value, backward=True),
        "rest_of_era": RunningAggregate(
            F.sum, value, backward=True, strict=True, within=("era",)
        ),
    }
    result_df = with_running_aggregates(
        df,
        BusyKeys.measure(df, "key", F.col("position")),
        F.col("position"),
        aggregates,
    )

    def aggregate_range(agg_func, key, low, high):
        values = [
            row_id
            for row_id, row_key, position in rows
            if row_key == key and low <= position <= high
        ]
        return agg_func(values) if values else None

    assert collect_sorted_tuples(result_df, "id", *aggregates) == [
        (
            row_id,
            aggregate_range(sum, key, -999, position),
            aggregate_range(max, key, -999, position - 1),
            aggregate_range(min, key, position, 999),
            aggregate_range(sum, key, position + 1, position // 100 * 100 + 99),
        )
        for row_id, key, position in rows
    ]


@pytest.mark.parametrize("rows_per_slice", [25, 1_000_000])
@pytest.mark.parametrize(("forward", "strict"), [(False, False), (True, True)])
def test_asof_join_matches_brute_force(
    spark, as_if_large, rows_per_slice, forward, strict
):
    as_if_large(rows_per_slice)
    spine, history = (
        [(n, key, at(microseconds=p)) for n, key, p in generate_skewed_rows(seed, 500)]
        for seed in (2, 3)
    )
    spine += [(500, "busy", None), (501, "stranger", at())]
    tolerance = timedelta(microseconds=40)
    joined_df = asof_join(
        frame(spark, "id bigint, key string, asked timestamp", spine),
        "asked",
        frame(
            spark, "revision bigint, key string, held timestamp", history + history[:50]
        ),
        "held",
        "key",
        "match",
        tolerance=tolerance,
        forward=forward,
        strict=strict,
        tie_breakers=["revision"],
    )

    def find_expected_revision(key, request_time):
        if key is None or request_time is None:
            return None
        min_gap = timedelta(microseconds=int(strict))
        candidates = [
            (row_time, revision)
            for revision, row_key, row_time in history
            if row_key == key
            and min_gap
            <= (row_time - request_time if forward else request_time - row_time)
            <= tolerance
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    assert collect_sorted_tuples(joined_df, "id", "match.revision") == [
        (row_id, find_expected_revision(key, request_time))
        for row_id, key, request_time in spine
    ]


def test_asof_join_on_skewed_key_shuffles_once(spark, as_if_large):
    as_if_large(100)
    df = spark.range(1000).selectExpr("id % 2 AS key", "timestamp_micros(id) AS time")
    plan = get_physical_plan(asof_join(df, "time", df, "time", "key", "match"))
    main_branch = plan.partition("BroadcastExchange")[0]
    assert (
        SLICE_COL in main_branch and main_branch.count("Exchange hashpartitioning") == 1
    )
    assert "NestedLoop" not in plan and "SinglePartition" not in plan


def test_salted_join_does_not_drop_or_duplicate_rows(spark, as_if_large):
    as_if_large(25)
    rows = generate_skewed_rows(seed=4)
    df = frame(spark, "id bigint, key string, position bigint", rows)
    lookup = {"busy": 1, "quiet-3": 2}
    skewed_keys = BusyKeys.measure(df, "key", F.lit(0))
    assert {key for key, _ in Counter(key for _, key, _ in rows).most_common(2)} <= set(
        skewed_keys.cuts
    )
    joined_df = skewed_keys.left_join(
        df, frame(spark, "key string, value int", [*lookup.items(), (None, 3)])
    )
    assert collect_sorted_tuples(joined_df, "id", "value") == sort_rows(
        (row_id, lookup.get(key)) for row_id, key, _ in rows
    )
