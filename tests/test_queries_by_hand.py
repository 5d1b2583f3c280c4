"""Test query edge cases on small inputs against hand-computed results."""

import math
from datetime import timedelta

import pytest

from cartsignal import schemas
from cartsignal.plans import evaluation, ingestion, monitoring, rollout, store, training
from tests.support import (
    START_TIME,
    assert_same_rows,
    at,
    append_parquet_file,
    make_event,
    make_raw_event,
    make_raw_record,
    collect_sorted_tuples,
)
from tests.test_models import make_decision_stump, version

TODAY = START_TIME.date()
TOMORROW = at(days=1).date()
ONE_MICROSECOND = timedelta(microseconds=1)
LATENCY = "ModelLatency"
ERRORS = "Invocation5XXErrors"


@pytest.fixture
def check(spark, work):
    def assert_query_result(query, expected, **tables):
        for name, rows in tables.items():
            append_parquet_file(
                f"{work}/{name}.parquet", schemas.TABLE_SCHEMAS[name], rows
            )
        assert_same_rows(collect_sorted_tuples(query(spark, work)), expected)

    return assert_query_result


def test_first_exposure_assigns_variant_and_only_later_purchases_convert(check):
    exposures = [
        (2, "both", "champion"),
        (1, "both", "challenger"),
        (3, "early", "champion"),
        (4, "no", "Champion"),
    ]
    check(
        rollout.build_experiment_results,
        [
            ("both", "challenger", START_TIME, True, 1),
            ("early", "champion", START_TIME, False, 0),
        ],
        inference_log=[
            {
                "prediction_id": prediction_id,
                "logged_at": START_TIME,
                "user_id": user_id,
                "variant_name": variant,
                "converted": 1,
            }
            for prediction_id, user_id, variant in exposures
        ],
        silver_events=[
            make_event("s", START_TIME + ONE_MICROSECOND, "purchase", user="both"),
            make_event("s", START_TIME, "purchase", user="early"),
        ],
    )


def test_daily_ab_test_results_are_cumulative(check):
    outcomes = [
        ("champion", 1, 0),
        ("champion", None, 0),
        ("champion", 0, 1),
        *[("challenger", 1, 1)] * 2,
    ]
    # Means 0.5 and 1 with variances 0.5 and 0 give t = 1 on one degree of freedom.
    check(
        rollout.ab_test_by_day,
        [
            ("e", TODAY, 1, 0, None, None, None, False),
            ("e", TOMORROW, 2, 2, 1.0, 1.0, 0.5, False),
        ],
        experiment_results=[
            ("e", None, variant, converted, at(days=day))
            for variant, converted, day in outcomes
        ],
    )


def test_canary_health_aggregates_metrics_over_entire_bake_period(check):
    samples = [
        *[("champion", LATENCY, minute, 100.0) for minute in (0, 14)],
        ("challenger", LATENCY, 0, 120.0),
        ("challenger", LATENCY, 14, 90.0),
        ("challenger", ERRORS, 0, 0.0),
        ("challenger", ERRORS, 15, 1.0),
        ("challenger", LATENCY, 30, math.nan),
    ]
    check(
        rollout.canary_whole_bake_periods,
        [
            ("e", START_TIME, 100.0, 105.0, 0.0, 1, "healthy"),
            ("e", at(minutes=15), None, None, 1.0, 1, "unhealthy"),
            ("e", at(minutes=30), None, None, None, 0, "no_data"),
        ],
        endpoint_metrics=[
            ("e", variant, metric, at(minutes=minute), value)
            for variant, metric, minute, value in samples
        ],
    )


def test_minute_buckets_are_start_inclusive_and_drop_non_finite_values(check):
    samples = [
        (START_TIME, 1.0),
        (START_TIME, 1.0),
        (at(minutes=1) - ONE_MICROSECOND, 4.0),
        (at(minutes=1), 7.0),
        (at(minutes=2), math.inf),
    ]
    check(
        rollout.variant_metric_buckets,
        [
            ("e", "v", "m", START_TIME, 3, 2.0, False),
            ("e", "v", "m", at(minutes=1), 1, 7.0, True),
        ],
        endpoint_metrics=[("e", "v", "m", *sample) for sample in samples],
    )


def test_features_are_fresh_at_ttl_boundary(check):
    requests = [
        ("u", "s", at(days=2)),
        (None, "s", at(days=2) + ONE_MICROSECOND),
        ("U", "unknown", at(days=2)),
    ]
    check(
        store.feature_coverage_by_day,
        [
            (at(days=2).date(), "session", 1, 1, 1, 172_800.0),
            (at(days=2).date(), "user", 0, 0, 3, None),
        ],
        prediction_requests=[
            (i, user_id, session_id, None, ts, None)
            for i, (user_id, session_id, ts) in enumerate(requests)
        ],
        user_feature_log=[
            {
                "user_id": "u",
                "event_timestamp": at(days=3),
                "created_timestamp": START_TIME,
            }
        ],
        session_feature_log=[
            {"session_id": "s", "event_timestamp": START_TIME, "batch_id": 1}
        ]
        * 2,
    )


def test_candidate_is_compared_with_latest_production_model_on_labelled_traffic(check):
    check(
        evaluation.head_to_head_promotion,
        [("better", "blind", 3, 0.75, 0.5, True), ("alone", None, 3, 0.25, -1.0, True)],
        model_versions=[
            version(make_decision_stump("former"), 1, "Production"),
            version(
                make_decision_stump("blind", "session_uuid"),
                2,
                "Production",
                test_auc=0.99,
            ),
            version(make_decision_stump("better"), 3, "Candidate"),
            version(
                make_decision_stump("alone", step=-1.0), 1, "Candidate", name="Shop"
            ),
        ],
        inference_log=[
            {
                "prediction_id": i,
                "add_to_cart_count": cart_count,
                "converted": converted,
            }
            for i, (cart_count, converted) in enumerate(
                [(2, 1), (0, 1), (0, 0), (2, None)]
            )
        ],
    )


def test_missing_features_are_zero_filled_and_flagged(check):
    example = {
        "example_id": 1,
        "avg_order_value_90d": math.nan,
        "session_duration_seconds": -5,
        "add_to_cart_count": 0,
    }
    check(
        training.model_matrix,
        [
            (
                1,
                [0.0, 0.0, 0.0, -5.0, 0.0, 0.0, 0.0, 0.0],
                [True, True, True, False, True, False, True, True],
                None,
            )
        ],
        model_examples=[example],
    )


def test_ingestion_outcome_rates_are_computed_per_hour(check):
    arrivals = [(make_raw_event(), START_TIME)] * 3 + [
        ("[]", at(hours=1) - ONE_MICROSECOND),
        (make_raw_event(event_type="wave"), at(hours=1)),
    ]
    check(
        ingestion.ingest_counts,
        [
            (START_TIME, "accepted", 3, 0.75),
            (START_TIME, "not_object", 1, 0.25),
            (at(hours=1), "bad_event_type", 1, 1.0),
        ],
        raw_records=[
            make_raw_record(i, *arrival) for i, arrival in enumerate(arrivals)
        ],
    )


def test_invariance_check_flags_only_scores_changed_by_id_perturbation(check):
    examples = [(1, "test", 1), (2, "test", None), (3, "test", 7), (4, "train", 1)]
    check(
        evaluation.invariance_violations,
        [("leaky", 1, 0.5, 0.8), ("leaky", 2, 0.5, 0.8)],
        model_versions=[
            version(
                make_decision_stump("leaky", "session_uuid", math.log(4)), 1, "Archived"
            ),
            version(make_decision_stump("sound"), 2, "Candidate"),
        ],
        model_examples=[
            dict(zip(("example_id", "subset", "session_uuid"), example))
            for example in examples
        ],
    )


def test_cart_increment_changes_score_only_when_crossing_split_threshold(check):
    check(
        evaluation.directional_check,
        [("m", 1, 2, 0, 0, 0.3, True), ("m", 2, 0, 1, 0, 0.0, False)],
        model_versions=[
            version(make_decision_stump("m", step=math.log(4)), 1, "Candidate"),
            version(make_decision_stump("p"), 2, "Production"),
        ],
        model_examples=[
            {"example_id": i, "subset": "test", "add_to_cart_count": cart_count}
            for i, cart_count in enumerate([None, 0, 1, 1, 2])
        ],
    )


def test_purchase_export_includes_lower_bound_and_keeps_duplicates(check):
    since = ingestion.EXPORT_SINCE
    check(
        ingestion.export_recent_purchases,
        [("e", None, "s", None, None, since)] * 2,
        silver_events=[
            make_event("s", ts, "purchase")
            for ts in (since, since, since - ONE_MICROSECOND)
        ]
        + [make_event("s", since)],
    )


def test_daily_drift_is_flagged_when_half_of_tested_features_drift(check):
    def make_rows(base_cart_count, **extra_columns):
        return [
            {
                "add_to_cart_count": base_cart_count + i % 2,
                "device_type_mobile": i % 2,
                **extra_columns,
            }
            for i in range(40)
        ]

    check(
        monitoring.drift_by_day,
        [(TODAY, 40, 2, 0, "", False), (TOMORROW, 40, 2, 1, "add_to_cart_count", True)],
        model_examples=make_rows(0, subset="train") + make_rows(5, subset="test"),
        inference_log=make_rows(0, logged_at=at(days=1) - ONE_MICROSECOND)
        + make_rows(5, logged_at=at(days=1)),
    )
