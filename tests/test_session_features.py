import random

import pytest

from cartsignal import schemas
from cartsignal.functions.times import DAY
from cartsignal.operators.labels import build_training_examples, label_events
from cartsignal.operators.session_features import (
    session_feature_history,
    session_features,
)
from tests.support import (
    START_TIME,
    assert_same_rows,
    at,
    make_event,
    compute_expected_features,
    frame,
    sort_rows,
    collect_shuffle_metrics,
    collect_sorted_tuples,
)


@pytest.fixture
def clickstream():
    """Return events skewed to one user and session, with tied timestamps and purchases exactly one price window apart."""
    rng = random.Random(7)
    events = [
        make_event(
            session=rng.choice(["endless", f"s{rng.randrange(40)}"]),
            user=rng.choice(["terminal", "terminal", None, f"u{rng.randrange(15)}"]),
            time=at(
                days=10 * rng.randrange(30),
                microseconds=rng.choice([0, 0, 1, 1_999_999]),
            ),
            kind=rng.choice(schemas.EVENT_TYPES),
            product=rng.choice(
                [None, "", " ", f"p{rng.randrange(90)}", f"p{rng.randrange(90)}"]
            ),
            price=rng.choice([None, 0.0, 0.01, 19.99]),
        )
        for _ in range(700)
    ]
    return [
        *events,
        *events[:30],
        *[events[0]] * 200,
        make_event("endless", START_TIME, "purchase", user="terminal", price=1e30),
    ]


def test_counts_distinct_non_empty_products_across_event_types(spark):
    events = [make_event(product=product) for product in (None, "", "a", "a")]
    events += [
        make_event(
            time=at(hours=26, milliseconds=999), kind="add_to_cart", product="b"
        ),
        make_event("lone", product=" "),
    ]
    assert collect_sorted_tuples(
        session_features(frame(spark, schemas.SILVER_EVENTS_SCHEMA, events))
    ) == [
        ("lone", 0, 1, 0, START_TIME),
        ("s", 93_600, 2, 1, at(hours=26, milliseconds=999)),
    ]


def test_product_shuffle_excludes_timestamps_and_counts(spark, clickstream):
    features_df = session_features(
        frame(spark, schemas.SILVER_EVENTS_SCHEMA, clickstream)
    )
    columns, _ = max(
        collect_shuffle_metrics(features_df), key=lambda shuffle: shuffle[1]
    )
    assert columns == ["session_id", "product_id"]


def test_features_match_brute_force_with_skew_and_duplicates(spark, clickstream):
    events_by_session = {
        e["session_id"]: [
            other for other in clickstream if other["session_id"] == e["session_id"]
        ]
        for e in clickstream
    }
    assert collect_sorted_tuples(
        session_features(frame(spark, schemas.SILVER_EVENTS_SCHEMA, clickstream))
    ) == sort_rows(
        (
            session_id,
            *compute_expected_features(rows),
            max(e["event_timestamp"] for e in rows),
        )
        for session_id, rows in events_by_session.items()
    )


def test_retains_sessions_missing_id_timestamp_or_product(spark):
    events = [
        make_event(None, product="a"),
        make_event(None, at(seconds=3), "add_to_cart", "b"),
    ] * 2
    events += [
        make_event("no time", None, None, "a"),
        make_event("no product", product=""),
    ]
    assert collect_sorted_tuples(
        session_features(frame(spark, schemas.SILVER_EVENTS_SCHEMA, events))
    ) == [
        (None, 3, 2, 2, at(seconds=3)),
        ("no product", 0, 0, 0, START_TIME),
        ("no time", None, 1, 0, None),
    ]
    assert (
        collect_sorted_tuples(
            session_features(frame(spark, schemas.SILVER_EVENTS_SCHEMA, []))
        )
        == []
    )


def test_positive_label_requires_strictly_later_purchase_in_same_session(spark):
    events = [make_event(time=at(seconds=second)) for second in (0, 0, 5, 9)] + [
        make_event("other")
    ]
    events += [
        make_event(time=at(seconds=second), kind="purchase") for second in (5, 5, 9)
    ]
    assert collect_sorted_tuples(
        label_events(frame(spark, schemas.SILVER_EVENTS_SCHEMA, events)),
        "session_id",
        "next_purchase_at",
        "target",
    ) == [
        ("other", None, 0),
        ("s", None, 0),
        ("s", at(seconds=5), 1),
        ("s", at(seconds=5), 1),
        ("s", at(seconds=9), 1),
    ]


@pytest.mark.parametrize("rows_per_slice", [30, 1_000_000])
def test_feature_history_matches_brute_force(
    spark, as_if_large, clickstream, rows_per_slice
):
    as_if_large(rows_per_slice)
    assert collect_sorted_tuples(
        session_feature_history(frame(spark, schemas.SILVER_EVENTS_SCHEMA, clickstream))
    ) == sort_rows(
        (
            session_id,
            *compute_expected_features(
                [
                    e
                    for e in clickstream
                    if e["session_id"] == session_id and e["event_timestamp"] <= as_of
                ]
            ),
            as_of,
        )
        for session_id, as_of in {
            (e["session_id"], e["event_timestamp"]) for e in clickstream
        }
    )


@pytest.mark.parametrize("rows_per_slice", [30, 1_000_000])
def test_training_examples_match_brute_force(
    spark, as_if_large, clickstream, rows_per_slice
):
    as_if_large(rows_per_slice)
    purchases = [e for e in clickstream if e["event_type"] == "purchase"]

    def build_expected_example(user_id, session_id, as_of):
        user_purchases = [
            e
            for e in purchases
            if e["user_id"] == user_id and e["event_timestamp"] <= as_of
        ]
        prices = [
            e["price"]
            for e in user_purchases
            if e["price"] is not None and e["event_timestamp"] >= as_of - 90 * DAY
        ]
        session_events = [
            e
            for e in clickstream
            if e["session_id"] == session_id and e["event_timestamp"] <= as_of
        ]
        return (
            user_id,
            session_id,
            as_of,
            len(user_purchases) or None,
            sum(prices) / len(prices) if prices else None,
            min(
                (
                    (as_of.date() - e["event_timestamp"].date()).days
                    for e in user_purchases
                ),
                default=None,
            ),
            *compute_expected_features(session_events),
            int(
                any(
                    e["session_id"] == session_id and e["event_timestamp"] > as_of
                    for e in purchases
                )
            ),
        )

    example_keys = {
        (e["user_id"], e["session_id"], e["event_timestamp"])
        for e in clickstream
        if e["event_type"] != "purchase"
    }
    examples_df = build_training_examples(
        frame(spark, schemas.SILVER_EVENTS_SCHEMA, clickstream)
    ).drop("session_started_at")
    assert_same_rows(
        collect_sorted_tuples(examples_df),
        [build_expected_example(*key) for key in example_keys if key[0] is not None],
    )
