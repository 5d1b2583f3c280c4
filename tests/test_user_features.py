import math
import random
from datetime import date, timedelta

import pytest

from cartsignal import schemas
from cartsignal.jobs import features, store
from cartsignal.operators.expectations import ForbiddenCondition
from cartsignal.operators.user_features import (
    PURCHASE_FEATURES,
    purchase_features,
    user_features,
)
from cartsignal.plans.users import user_purchase_features
from cartsignal.sources.tables import read_table
from cartsignal.verdicts import CheckFailed
from cartsignal.views import USER_VIEW
from tests.support import (
    START_TIME,
    assert_same_rows,
    at,
    append_parquet_file,
    make_event,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)

CATALOG = [("a", "apples", 1.0), ("b", "Bread", 1.0), ("n", None, 1.0)]


def make_purchase_event(user_id, event_time, price=None, product=None, **overrides):
    return make_event(
        kind="purchase",
        user=user_id,
        time=event_time,
        price=price,
        product=product,
        **overrides,
    )


def collect_purchase_features(spark, events, as_of=START_TIME):
    return collect_sorted_tuples(
        purchase_features(frame(spark, schemas.SILVER_EVENTS_SCHEMA, events), as_of)
    )


def test_computes_purchase_count_mean_price_and_recency(spark):
    events = [
        make_purchase_event("ann", at(days=-1), 10.0),
        make_event(user="ann"),
        make_purchase_event("bo", START_TIME, 20.0),
        make_purchase_event("bo", at(days=-100), 30.0),
    ]
    assert collect_purchase_features(spark, events) == [
        ("ann", 1, 10.0, 1),
        ("bo", 2, 20.0, 0),
    ]


def test_price_window_is_inclusive_at_microsecond_precision(spark):
    events = [
        make_purchase_event("u", at(days=-90), 8.0),
        make_purchase_event("u", at(days=-90, microseconds=-1), 99.0),
    ]
    events += [
        make_purchase_event("u", at(days=-5), 0.0),
        make_purchase_event("u", at(days=-5)),
    ]
    assert collect_purchase_features(spark, events) == [("u", 4, 4.0, 5)]


def test_recency_counts_date_boundaries(spark):
    assert collect_purchase_features(
        spark, [make_purchase_event("u", at(minutes=-1))], as_of=at(minutes=1)
    ) == [("u", 1, None, 1)]


def test_excludes_anonymous_non_purchase_and_future_events(spark):
    assert (
        collect_purchase_features(
            spark,
            [
                make_purchase_event(None, START_TIME),
                make_event(user="u"),
                make_purchase_event("v", at(microseconds=1)),
            ],
        )
        == []
    )


def test_top_category_breaks_ties_by_byte_order_and_ignores_unknown_products(spark):
    events = [
        make_purchase_event("u", START_TIME, product=product)
        for product in ["a", "b", "a", "b", "n", "n", "n", "?", None]
    ]
    events.append(make_purchase_event("v", START_TIME, product="n"))
    features_df = user_features(
        frame(spark, schemas.SILVER_EVENTS_SCHEMA, events),
        frame(spark, schemas.PRODUCT_CATALOG_SCHEMA, CATALOG),
        START_TIME,
    )
    assert collect_sorted_tuples(features_df.drop(*PURCHASE_FEATURES)) == [
        ("u", "Bread", 2, 4),
        ("v", None, 0, 0),
    ]


def test_purchase_features_push_down_filters_and_shuffle_once(
    spark, data_root, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(user_purchase_features(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == 1
    assert (
        "EqualTo(event_type,purchase)" in plan
        and "LessThanOrEqual(event_timestamp" in plan
    )
    assert "session_id" not in plan and "product_id" not in plan


def test_daily_job_overwrites_only_run_date_and_does_not_publish_invalid_data(
    spark, work
):
    events_path = append_parquet_file(
        f"{work}/events",
        schemas.SILVER_EVENTS_SCHEMA,
        [
            make_purchase_event("u", at(days=-1), 4.0),
            make_purchase_event("ahead", START_TIME),
        ],
    )
    catalog_path = append_parquet_file(
        f"{work}/catalog", schemas.PRODUCT_CATALOG_SCHEMA, CATALOG
    )
    existing_rows = [
        (user_id, 9, None, 9, None, timestamp, timestamp)
        for user_id, timestamp in [("idle", at(days=-300)), ("ahead", at(days=30))]
    ]
    log_path = append_parquet_file(f"{work}/log", USER_VIEW.schema, existing_rows)
    store.load_online_table(spark, USER_VIEW.stored_at(log_path, f"{work}/online"))

    def run_daily_job(run_time, **options):
        features.run_daily_user_features(
            spark,
            events_path,
            catalog_path,
            f"{work}/snapshots",
            f"{work}/online",
            run_time,
            **options,
        )

    run_daily_job(START_TIME)
    run_daily_job(at(days=1))
    append_parquet_file(
        events_path,
        schemas.SILVER_EVENTS_SCHEMA,
        [make_purchase_event("u", at(days=-2), 4.0)],
    )
    run_daily_job(at(days=1))
    with pytest.raises(CheckFailed, match="nobody_buys_twice"):
        run_daily_job(
            at(days=2),
            rules=[
                ForbiddenCondition("nobody_buys_twice", "lifetime_purchase_count > 1")
            ],
        )

    snapshots_df = read_table(spark, f"{work}/snapshots").filter("user_id = 'u'")
    assert collect_sorted_tuples(
        snapshots_df, "event_timestamp", "lifetime_purchase_count"
    ) == [(START_TIME, 1), (at(days=1), 2)]
    online_df = read_table(spark, f"{work}/online")
    assert collect_sorted_tuples(online_df, "user_id", "lifetime_purchase_count") == [
        ("ahead", 9),
        ("idle", 9),
        ("u", 2),
    ]


@pytest.fixture
def scattered_purchases(work):
    """Write and return purchases at or near midnight around the window boundaries, some late or future-dated."""
    rng = random.Random(5)
    events = []
    for _ in range(300):
        event_time = at(
            days=rng.choice([-200, -91, -90, -89, -88, -1, 0, 1, 2, 9]),
            microseconds=rng.choice([-1, 0, 1]),
        )
        arrival_time = event_time + timedelta(days=rng.choice([0, 0, 1, -2, 92]))
        price = rng.choice([None, 0.0, 5.5, 70.25, 70.25, 1e18, math.inf])
        events.append(
            make_purchase_event(
                f"u{rng.randrange(50)}",
                event_time,
                price,
                rng.choice("abn?"),
                server_timestamp=arrival_time,
            )
        )
    append_parquet_file(f"{work}/events", schemas.SILVER_EVENTS_SCHEMA, events)
    return events


def test_backfill_matches_daily_runs_and_preserves_other_dates(
    spark, work, scattered_purchases
):
    paths = (
        f"{work}/events",
        append_parquet_file(f"{work}/catalog", schemas.PRODUCT_CATALOG_SCHEMA, CATALOG),
        f"{work}/snapshots",
    )
    features.backfill_user_features(
        spark, *paths, date(2025, 3, 1), date(2025, 3, 2), conform=False
    )
    features.backfill_user_features(
        spark, *paths, date(2025, 3, 2), date(2025, 3, 4), conform=False
    )
    events_df, catalog_df, snapshots_df = (read_table(spark, path) for path in paths)
    expected = [
        (at(days=day), *row)
        for day in range(4)
        for row in collect_sorted_tuples(
            user_features(events_df, catalog_df, at(days=day)),
            "user_id",
            *USER_VIEW.features,
        )
    ]
    assert_same_rows(
        collect_sorted_tuples(
            snapshots_df, "event_timestamp", "user_id", *USER_VIEW.features
        ),
        expected,
    )


def test_daily_job_backfill_and_compaction_share_history_table(spark, work):
    history_path = f"{work}/snapshots"
    events_path = append_parquet_file(
        f"{work}/events",
        schemas.SILVER_EVENTS_SCHEMA,
        [make_purchase_event("u", at(days=-9), 4.0)],
    )
    paths = (
        events_path,
        append_parquet_file(f"{work}/catalog", schemas.PRODUCT_CATALOG_SCHEMA, CATALOG),
        history_path,
    )
    features.backfill_user_features(
        spark, *paths, at(days=-3).date(), START_TIME.date()
    )
    store.compact_history(
        spark, USER_VIEW.stored_at(history_path), history_path, cutoff=at(days=-1)
    )
    features.run_daily_user_features(spark, *paths, f"{work}/online", START_TIME)
    assert collect_sorted_tuples(
        read_table(spark, history_path, USER_VIEW.schema), *PURCHASE_FEATURES
    ) == [(1, 4.0, 8), (1, 4.0, 9)]


def test_incremental_run_updates_tables_written_by_daily_job(spark, work):
    events_path = append_parquet_file(
        f"{work}/events",
        schemas.SILVER_EVENTS_SCHEMA,
        [make_purchase_event("u", at(hours=h), 4.0) for h in (-1, 1)],
    )
    catalog_path = append_parquet_file(
        f"{work}/catalog", schemas.PRODUCT_CATALOG_SCHEMA, CATALOG
    )
    snapshots_path = f"{work}/snapshots"
    online_path = f"{work}/online"
    features.run_daily_user_features(
        spark, events_path, catalog_path, snapshots_path, online_path, START_TIME
    )
    features.update_user_features(
        spark,
        events_path,
        f"{work}/state",
        snapshots_path,
        at(days=1).date(),
        catalog_path,
        online_path,
    )
    columns = "event_timestamp", "lifetime_purchase_count"
    assert collect_sorted_tuples(read_table(spark, snapshots_path), *columns) == [
        (START_TIME, 1),
        (at(days=1), 2),
    ]
    assert collect_sorted_tuples(read_table(spark, online_path), *columns) == [
        (at(days=1), 2)
    ]


def test_incremental_runs_need_only_new_events_and_do_not_double_count(
    spark, work, scattered_purchases
):
    previous_run_time = at(days=-999)
    for run_index, day in enumerate([0, 1, 1, 3, 1]):
        run_time = at(days=day)
        arrived_events = [
            row for row in scattered_purchases if row["server_timestamp"] <= run_time
        ]
        recent_events = [
            row
            for row in arrived_events
            if row["server_timestamp"] > previous_run_time - timedelta(days=1)
        ]
        events_path = append_parquet_file(
            f"{work}/arrivals-{run_index}", schemas.SILVER_EVENTS_SCHEMA, recent_events
        )
        snapshot_df = features.update_user_features(
            spark, events_path, f"{work}/state", f"{work}/snapshots", run_time.date()
        )
        assert_same_rows(
            collect_sorted_tuples(snapshot_df, "user_id", *PURCHASE_FEATURES),
            collect_purchase_features(spark, arrived_events, run_time),
        )
        previous_run_time = run_time
    with pytest.raises(ValueError, match="backfill"):
        features.update_user_features(
            spark, events_path, f"{work}/state", f"{work}/snapshots", at(days=2).date()
        )
