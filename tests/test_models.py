"""Tests for scoring with stored models, promotion gates and model serving."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.jobs import promotion, rollout
from cartsignal.jobs.events import load_events
from cartsignal.models import gates, registry
from cartsignal.models.curves import apply_early_stopping
from cartsignal.models.ensemble import Node, TreeEnsemble, with_score
from cartsignal.models.runs import RunStore
from cartsignal.models.serving import score_with_split
from cartsignal.sources.stores import OnlineTable
from cartsignal.sources.tables import read_table
from cartsignal.streaming import serving
from cartsignal.views import SESSION_VIEW, USER_VIEW
from tests.support import (
    START_TIME,
    assert_same_rows,
    at,
    append_parquet_file,
    make_event,
    failing_commit,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)

EXAMPLES = [
    {
        "example_id": i,
        "subset": "test",
        "session_uuid": i,
        "add_to_cart_count": cart_count,
        "target": int(cart_count > 1),
    }
    | {"device_type_mobile": 1, "device_type_desktop": 0}
    for i, cart_count in enumerate([0, 1, 2, 3])
]


def make_decision_stump(
    run_id, feature="add_to_cart_count", step=1.0, missing_left=True
) -> TreeEnsemble:
    """Build a single-split model that scores 0.5 for feature values <= 1 and adds ``step`` to the margin above 1."""
    return TreeEnsemble(
        run_id,
        0.0,
        [
            {
                1: Node(feature, 1.0, missing_left),
                2: Node(leaf_value=0.0),
                3: Node(leaf_value=step),
            }
        ],
    )


def version(model, version_number, stage, name="shop", test_auc=None) -> dict:
    return model.to_row() | {
        "model_name": name,
        "version": version_number,
        "stage": stage,
        "test_auc": test_auc,
    }


@pytest.mark.parametrize(("missing_left", "missing_score"), [(True, 0.5), (False, 0.8)])
def test_split_routes_threshold_left_and_missing_values_in_default_direction(
    spark, missing_left, missing_score
):
    model = make_decision_stump("m", "x", math.log(4), missing_left)
    df = frame(
        spark,
        "id int, x double",
        enumerate([1.0, math.nextafter(1, 2), None, math.nan]),
    )
    assert_same_rows(
        collect_sorted_tuples(with_score(df, model), "id", "score"),
        enumerate([0.5, 0.8, missing_score, missing_score]),
    )
    assert with_score(df.drop("x"), model).first()["score"] == pytest.approx(
        missing_score
    )


def test_large_ensemble_is_scored_in_arrow_batches_without_shuffle(spark):
    model = TreeEnsemble(
        "long", -1.0, make_decision_stump("", "id", 0.001).trees * 1000
    )
    scored = with_score(spark.range(2, 3), model)
    assert get_physical_plan(scored).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(scored)
    assert scored.first()["score"] == pytest.approx(0.5)


def test_promotion_requires_auc_gain_above_margin(spark):
    aucs = frame(
        spark,
        "new double, old double",
        [(0.804, 0.8), (0.81, 0.8), (0.1, -1.0), (None, -1.0)],
    )
    decisions = aucs.select(
        *gates.promotion_verdict(F.col("new"), F.col("old"))
    ).collect()
    assert [row.is_better for row in decisions] == [False, True, True, False]


def test_model_checks_detect_leaky_and_inverted_models(spark):
    models = [
        make_decision_stump("sound"),
        make_decision_stump("leaky", "session_uuid"),
        make_decision_stump("inverted", step=-1.0),
    ]
    examples = frame(spark, schemas.MODEL_EXAMPLES_SCHEMA, EXAMPLES)
    assert collect_sorted_tuples(
        gates.check_models(examples, models), "run_id", "checks.status", "model_passed"
    ) == [
        ("inverted", ["passed", "skipped", "passed", "failed"], False),
        ("leaky", ["passed", "skipped", "failed", "failed"], False),
        ("sound", ["passed", "skipped", "passed", "passed"], True),
    ]
    insufficient_examples = examples.filter("add_to_cart_count = 0").drop(
        "session_uuid"
    )
    assert collect_sorted_tuples(
        gates.check_models(insufficient_examples, models[1:2]),
        "checks.status",
        "model_passed",
    ) == [(["skipped"] * 4, True)]


def test_highest_accepted_version_is_staged(spark, work):
    model_versions = [
        version(make_decision_stump("live"), 1, "Production", test_auc=0.7),
        version(make_decision_stump("staged"), 2, "Staging"),
        version(make_decision_stump("good"), 3, "Candidate"),
        version(make_decision_stump("good and newer"), 4, "Candidate"),
        version(make_decision_stump("leaky", "session_uuid"), 5, "Candidate"),
        version(make_decision_stump("worse", step=-1.0), 6, "Candidate"),
        version(make_decision_stump("unrelated"), 4, "Staging", name="outlet"),
    ]
    models_path = append_parquet_file(
        f"{work}/models", schemas.MODEL_VERSIONS_SCHEMA, model_versions
    )
    examples_path = append_parquet_file(
        f"{work}/examples", schemas.MODEL_EXAMPLES_SCHEMA, EXAMPLES
    )
    result = promotion.accept_and_stage(
        spark, models_path, examples_path, f"{work}/verdicts", f"{work}/staged"
    )
    assert collect_sorted_tuples(result.drop("model_name", "version")) == [
        ("good", True, True, True, "Archived"),
        ("good and newer", True, True, True, "Staging"),
        ("leaky", True, False, False, "Candidate"),
        ("live", None, None, None, "Production"),
        ("staged", None, None, None, "Archived"),
        ("unrelated", None, None, None, "Staging"),
        ("worse", False, None, False, "Candidate"),
    ]
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/staged"), "run_id", "stage"
    ) == collect_sorted_tuples(result, "run_id", "new_stage")

    promotion.evaluate_models(
        spark,
        models_path,
        examples_path,
        f"{work}/runs",
        run_ids=["good", "worse"],
        model_name="shop",
    )
    assert collect_sorted_tuples(RunStore(spark, f"{work}/runs").metrics.read()) == [
        ("good", "test_auc", 1.0),
        ("worse", "test_auc", 0.0),
    ]
    with pytest.raises(ValueError, match="mistyped"):
        registry.select_candidates(read_table(spark, models_path), ["good", "mistyped"])


def test_early_stopping_ignores_ties_and_rounds_after_patience_is_exhausted(spark):
    losses = [
        ("m", round_number, loss)
        for round_number, loss in enumerate([0.7, 0.5, 0.5, 0.6, 0.1], start=1)
    ]
    loss_curve = apply_early_stopping(
        frame(spark, "run_id string, round_number int, log_loss double", losses),
        patience=2,
    )
    assert collect_sorted_tuples(loss_curve, "round_number", "is_best") == [
        (1, False),
        (2, True),
        (3, False),
        (4, False),
    ]


def test_traffic_split_falls_back_to_champion(spark):
    def get_served_variants(*models_and_weight):
        return collect_sorted_tuples(
            score_with_split(spark.range(200), "id", *models_and_weight)
            .select("variant_name", "run_id")
            .distinct()
        )

    assert get_served_variants(
        make_decision_stump("a"), make_decision_stump("b"), 10
    ) == [("challenger", "b"), ("champion", "a")]
    assert (
        get_served_variants(make_decision_stump("a"), make_decision_stump("b"))
        == get_served_variants(make_decision_stump("a"), None, 10)
        == [("champion", "a")]
    )
    assert get_served_variants(None, make_decision_stump("b"), 10) == []


def test_serving_picks_up_new_features_and_models_and_responds_exactly_once(
    spark, work
):
    def append_requests(*requests):
        return append_parquet_file(
            f"{work}/requests",
            schemas.PREDICTION_REQUESTS_SCHEMA,
            [(*request, None, START_TIME, None) for request in requests],
        )

    models_path = append_parquet_file(
        f"{work}/models",
        schemas.MODEL_VERSIONS_SCHEMA,
        [version(make_decision_stump("first", step=math.log(4)), 1, "Production")],
    )
    views = [
        USER_VIEW.stored_at(online=f"{work}/users"),
        SESSION_VIEW.stored_at(online=f"{work}/sessions"),
    ]
    serving_args = views, f"{work}/output", f"{work}/checkpoint"
    append_parquet_file(f"{work}/users", USER_VIEW.schema, [])
    sessions_table = OnlineTable(spark, f"{work}/sessions", SESSION_VIEW).declare()
    query = serving.serve_requests(
        spark,
        append_requests((1, "u", "s"), (2, None, "s")),
        models_path,
        "shop",
        *serving_args,
        every=timedelta(0),
    )
    try:
        query.processAllAvailable()
        sessions_table.upsert(
            frame(spark, SESSION_VIEW.schema, [("s", 0, 0, 2, START_TIME, 1)])
        )
        append_requests((3, "u", "s"))
        query.processAllAvailable()
    finally:
        query.stop()
    append_parquet_file(
        models_path,
        schemas.MODEL_VERSIONS_SCHEMA,
        [version(make_decision_stump("second", step=math.log(9)), 2, "Production")],
    )
    serving.serve_requests(
        spark, append_requests((4, "u", "s")), models_path, "shop", *serving_args
    ).awaitTermination()
    assert_same_rows(
        collect_sorted_tuples(
            read_table(spark, f"{work}/output/responses"), "request_id", "propensity"
        ),
        [(1, 0.5), (3, 0.8), (4, 0.9)],
    )
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/output/set_aside"), "request_id", "reason"
    ) == [(2, "missing_id")]


def test_served_predictions_are_labelled_from_events_and_reported_per_variant(
    spark, work
):
    model_versions = [
        version(make_decision_stump("old"), 1, "Production"),
        version(make_decision_stump("new", step=math.log(4)), 2, "Staging"),
    ]
    online_path = append_parquet_file(
        f"{work}/sessions", SESSION_VIEW.schema, [("buyer", 0, 0, 2, START_TIME, 1)]
    )
    purchases = [
        make_event("buyer", at(hours=24), "purchase"),
        make_event("browser", START_TIME, "purchase"),
    ]
    load_events(
        spark,
        append_parquet_file(f"{work}/plain", schemas.SILVER_EVENTS_SCHEMA, purchases),
        f"{work}/events",
    )
    inputs = (
        append_parquet_file(
            f"{work}/models", schemas.MODEL_VERSIONS_SCHEMA, model_versions
        ),
        "shop",
        [SESSION_VIEW.stored_at(online=online_path)],
    )
    for request_id, session_id in enumerate(["buyer", "browser"]):
        requests_path = append_parquet_file(
            f"{work}/requests",
            schemas.PREDICTION_REQUESTS_SCHEMA,
            [(request_id, "u", session_id, None, START_TIME, 1)],
        )
        outputs = f"{work}/output", f"{work}/checkpoint"
        report = rollout.serve_and_monitor(
            spark,
            requests_path,
            *inputs,
            f"{work}/events",
            *outputs,
            challenger_weight=100,
        )
    assert_same_rows(
        collect_sorted_tuples(report.rows),
        [("challenger", 2, -math.log(0.8 * 0.5) / 2, 0.65, 0.5, 1.0)],
    )

    source_paths = f"{work}/output/responses", f"{work}/events"
    serving.match_outcomes(
        spark, *source_paths, f"{work}/outcomes", f"{work}/matching"
    ).awaitTermination()
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/outcomes"), "prediction_id", "purchased"
    ) == [(0, 1), (1, 0)]


def test_scoring_handles_large_number_of_models(spark):
    model_versions = [
        version(make_decision_stump(f"m{i}"), i, "Archived") for i in range(1001)
    ]
    models = registry.load_models(
        frame(spark, schemas.MODEL_VERSIONS_SCHEMA, model_versions)
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    gates.scores_by_model(spark.range(1, numPartitions=1), models, [])
                )
            )
        )
        == 1001
    )


def test_score_backfill_overwrites_only_scores_from_same_model(spark, work):
    inputs = (
        append_parquet_file(
            f"{work}/requests",
            schemas.PREDICTION_REQUESTS_SCHEMA,
            [(1, None, None, None, START_TIME, None)],
        ),
        [
            SESSION_VIEW.stored_at(
                append_parquet_file(f"{work}/sessions", SESSION_VIEW.schema, [])
            )
        ],
    )
    for version_number, (run_id, stage) in enumerate(
        [
            ("none yet", "Staging"),
            ("a", "Production"),
            ("b", "Production"),
            ("c", "Staging"),
        ]
    ):
        models_path = append_parquet_file(
            f"{work}/models",
            schemas.MODEL_VERSIONS_SCHEMA,
            [version(make_decision_stump(run_id), version_number, stage)],
        )
        rollout.backfill_scores(spark, *inputs, models_path, "shop", f"{work}/scores")
    assert collect_sorted_tuples(read_table(spark, f"{work}/scores")) == [
        (1, "a", 0.5),
        (1, "b", 0.5),
    ]


def test_outcome_matching_is_independent_of_arrival_order(spark, work):
    rng = random.Random(17)

    def sample_session_times():
        return [
            (
                f"s{rng.randrange(12)}",
                at(hours=12 * rng.randrange(12), microseconds=rng.randrange(2)),
            )
            for _ in range(25)
        ]

    def run_outcome_matching():
        serving.match_outcomes(
            spark,
            f"{work}/log",
            f"{work}/events",
            f"{work}/outcomes",
            f"{work}/checkpoint",
        ).awaitTermination()

    predictions, purchases = [], []
    for batch_index in range(3):
        new_predictions, new_purchases = (
            list(enumerate(sample_session_times(), start=len(predictions))),
            sample_session_times(),
        )
        log_rows = [
            {
                "prediction_id": prediction_id,
                "session_id": session_id,
                "logged_at": logged_at,
            }
            for prediction_id, (session_id, logged_at) in new_predictions
            + predictions[:5]
        ]
        append_parquet_file(f"{work}/log", schemas.INFERENCE_LOG_SCHEMA, log_rows)
        append_parquet_file(
            f"{work}/events",
            schemas.SILVER_EVENTS_SCHEMA,
            [make_event(*purchase, "purchase") for purchase in new_purchases]
            + [make_event("s1", at(hours=1))],
        )
        predictions, purchases = (
            predictions + new_predictions,
            purchases + new_purchases,
        )
        if batch_index == 1:
            with failing_commit(f"{work}/outcomes"), pytest.raises(
                StreamingQueryException
            ):
                run_outcome_matching()
        run_outcome_matching()
        assert collect_sorted_tuples(
            read_table(spark, f"{work}/outcomes"), "prediction_id", "first_purchase_at"
        ) == [
            (
                prediction_id,
                min(
                    (
                        ts
                        for sid, ts in purchases
                        if sid == session_id
                        and logged_at < ts <= logged_at + timedelta(hours=24)
                    ),
                    default=None,
                ),
            )
            for prediction_id, (session_id, logged_at) in predictions
        ]
