import math
import pickle
import random
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.errors import AnalysisException

from cartsignal import schemas
from cartsignal.jobs import promotion, training
from cartsignal.models import boosting
from cartsignal.models.boosting import BinnedExamples, BoostingSettings
from cartsignal.models.curves import loss_by_round
from cartsignal.models.ensemble import TreeEnsemble, with_score
from cartsignal.models.inputs import with_validation_flag
from cartsignal.models.runs import RunStore
from cartsignal.sources.tables import read_table
from cartsignal.verdicts import CheckFailed
from cartsignal.views import SESSION_VIEW, USER_VIEW
from tests.support import (
    START_TIME,
    at,
    compute_expected_auc,
    append_parquet_file,
    frame,
    collect_sorted_tuples,
)

FAST_BOOSTING_SETTINGS = BoostingSettings(n_estimators=5)


def fit(examples_df, feature_cols, settings):
    with BinnedExamples(
        with_validation_flag(examples_df, "id"), feature_cols
    ) as binned:
        return binned.fit("run", settings)


@pytest.fixture
def collected_bytes(monkeypatch, configure):
    """Disable AQE coalescing to keep multiple partitions, and record the pickled size of each RDD.collect result."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes, original_collect = [], RDD.collect

    def collect_and_measure(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_and_measure)
    return sizes


def test_validation_split_is_independent_of_row_order_and_partitioning(spark):
    splits = [
        collect_sorted_tuples(
            with_validation_flag(spark.range(5000).repartition(num_partitions), "id")
        )
        for num_partitions in (1, 7)
    ]
    assert splits[0] == splits[1]
    assert sum(is_validation for _, is_validation in splits[0]) == pytest.approx(
        1000, abs=1.6 * math.sqrt(5000)
    )


def test_model_fits_separable_data_and_round_trips_through_run_store(spark, work):
    examples_df = frame(
        spark,
        "id int, x double, target int",
        [(n, n // 10 / 10, int(n >= 50)) for n in range(100)],
    )
    fit_result = fit(examples_df, ["x"], BoostingSettings(n_estimators=20))
    assert (
        compute_expected_auc(
            collect_sorted_tuples(
                with_score(examples_df, fit_result.model), "score", "target"
            )
        )
        == 1
    )
    RunStore(spark, work).save(fit_result)
    assert RunStore(spark, work).load("run") == fit_result


def test_model_learns_missing_values_and_feature_interactions(spark):
    values = [None, math.nan, -math.inf, 1.0, 2.0, math.inf]
    rows = [
        (n, values[n % 6], n // 6 % 3, None, int((n % 6 < 2) != (n // 6 % 3 == 0)))
        for n in range(1800)
    ]
    examples_df = frame(
        spark, "id int, x double, y int, always_null double, target int", rows
    )
    scored_df = with_score(
        examples_df,
        fit(
            examples_df, ["always_null", "x", "y"], BoostingSettings(n_estimators=15)
        ).model,
    )
    assert all(
        (score > 0.5) == target
        for score, target in collect_sorted_tuples(scored_df, "score", "target")
    )


def test_class_imbalance_does_not_saturate_scores(spark):
    examples_df = spark.range(200_000).selectExpr(
        "id", "int(id % 2000 = 0) AS x", "int(id % 2000 = 0) AS target"
    )
    model = fit(examples_df, ["x"], BoostingSettings(n_estimators=30)).model
    (low,), (high,) = collect_sorted_tuples(
        with_score(examples_df.select("x").distinct(), model), "score"
    )
    assert 0 < low < 0.5 < high < 1


def test_early_stopping_respects_patience_and_losses_match_stored_trees(
    spark, as_if_large
):
    as_if_large(10)
    rng = random.Random(19)
    rows = [
        (n, x := rng.random(), rng.random(), int(rng.random() < x)) for n in range(3000)
    ]
    examples_df = frame(spark, "id int, x double, noise double, target int", rows)
    fit_result = fit(examples_df, ["x", "noise"], BoostingSettings())
    assert (
        fit_result.best_round
        == np.argmin(fit_result.validation_losses) + 1
        == len(fit_result.validation_losses) - 10
    )
    recomputed_losses_df = loss_by_round(
        with_validation_flag(examples_df, "id").where("is_validation"),
        [fit_result.model],
    )
    assert [
        loss for _, _, loss in collect_sorted_tuples(recomputed_losses_df)
    ] == pytest.approx(fit_result.validation_losses[: fit_result.best_round], rel=1e-9)


def test_cache_eviction_during_training_does_not_change_result(spark):
    examples_df = spark.range(600).selectExpr(
        "id", "id % 7 AS x", "int(id % 7 > id % 5) AS target"
    )
    settings = BoostingSettings(n_estimators=20, patience=20)
    original_deepen = boosting._deepen

    def evict_cache_and_deepen(*args):
        for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            rdd.unpersist(True)
        return original_deepen(*args)

    with mock.patch.object(boosting, "_deepen", evict_cache_and_deepen):
        result_with_eviction = fit(examples_df, ["x"], settings)
    assert result_with_eviction == fit(examples_df, ["x"], settings)


def test_compare_settings_collects_splits_instead_of_histograms(
    spark, work, collected_bytes
):
    rows = [
        {
            "example_id": n,
            "subset": "train",
            "add_to_cart_count": n % 40,
            "target": int(n % 40 > 19),
        }
        for n in range(400)
    ]
    examples_path = append_parquet_file(
        f"{work}/examples", schemas.MODEL_EXAMPLES_SCHEMA, rows
    )
    comparison_df = training.compare_settings(
        spark,
        examples_path,
        f"{work}/runs",
        [FAST_BOOSTING_SETTINGS, BoostingSettings(4, 0.05)],
    )
    assert collect_sorted_tuples(
        comparison_df, "best_round", "validation_auc", "chosen"
    ) == [(4, 1.0, False), (5, 1.0, True)]
    assert max(collected_bytes) < 2000


@pytest.mark.parametrize(("per_reducer", "total"), [(64, 2.0), (2, 1.0)])
def test_summaries_are_summed_in_partition_order_at_any_reduce_depth(
    spark, per_reducer, total
):
    # Adding 1 to 1e17 is lost to floating-point rounding, so the total loss reveals the summation order.
    summaries = [
        (n, [term, np.array([1, n])])
        for n, term in enumerate([1e17, 1.0, -1e17, 1.0, 1.0])
    ]
    with mock.patch.object(boosting, "_SUMMARIES_PER_REDUCER", per_reducer):
        ((loss, sums),) = boosting._sum_partition_summaries(
            spark.sparkContext.parallelize(summaries, 5)
        ).collect()
    assert (loss, list(sums)) == (total, [5, 10])


def test_retraining_is_skipped_without_drift_or_on_error(spark, work):
    rows = [
        {
            "prediction_id": n,
            "logged_at": at(days=n - 30),
            "add_to_cart_count": n % 3,
            "converted": n % 2,
        }
        for n in range(32)
    ]
    log_path = append_parquet_file(f"{work}/log", schemas.INFERENCE_LOG_SCHEMA, rows)
    recent_df = training.retrain_on_drift(
        spark, log_path, log_path, f"{work}/reports", f"{work}/runs", START_TIME
    )
    assert collect_sorted_tuples(recent_df) == [
        (30, 0, False, None),
        (31, 1, False, None),
    ]
    with pytest.raises(AnalysisException):
        training.retrain_on_drift(
            spark,
            f"{work}/nowhere",
            log_path,
            f"{work}/reports",
            f"{work}/runs",
            START_TIME,
        )
    assert RunStore(spark, f"{work}/runs").models.version == 0


def test_drift_triggered_run_records_trigger_reason(spark, work):
    def write_inference_log(name, base_cart_count):
        rows = [
            {
                "prediction_id": n,
                "logged_at": at(days=-1),
                "add_to_cart_count": base_cart_count + n % 2,
                "converted": n % 2,
            }
            for n in range(200)
        ]
        return append_parquet_file(f"{work}/{name}", schemas.INFERENCE_LOG_SCHEMA, rows)

    training.retrain_on_drift(
        spark,
        write_inference_log("before", 0),
        write_inference_log("after", 5),
        f"{work}/reports",
        f"{work}/runs",
        START_TIME,
        FAST_BOOSTING_SETTINGS,
    )
    assert collect_sorted_tuples(
        RunStore(spark, f"{work}/runs").models.read(), "trigger_reason"
    ) == [("data_drift",)]


def test_trains_on_plain_feature_table_and_promotes_candidate_to_staging(spark, work):
    pd.DataFrame(
        {"feature1": [1, 2, 3], "feature2": [0.5, None, 0.1], "target": [0, 1, 0]}
    ).to_parquet(f"{work}/table")
    scored_df = training.train_model(
        spark, f"{work}/table", f"{work}/runs", n_estimators=2, run_id="run"
    )
    assert collect_sorted_tuples(scored_df, "feature1", "feature2", "target") == [
        (1, 0.5, 0),
        (2, None, 1),
        (3, 0.1, 0),
    ]
    for stage in ("Candidate", "Staging"):
        assert (
            promotion.register_model(
                spark, f"{work}/runs", "run", f"{work}/models", "shop", stage
            )
            == 1
        )
        assert collect_sorted_tuples(
            read_table(spark, f"{work}/models"), "version", "stage"
        ) == [(1, stage)]
    with pytest.raises(ValueError, match="lacks the column.s. target"):
        training.train_model(
            spark,
            append_parquet_file(f"{work}/unlabelled", "x int", [(1,)]),
            f"{work}/runs",
        )


def test_string_features_are_unordered_case_sensitive_categories(spark, work):
    rows = [
        (colour, int(colour in ("red", "blue")))
        for colour in ("red", "Red", "green", "blue", None)
    ] * 100
    table_path = append_parquet_file(
        f"{work}/table", "`item.colour` string, target int", rows
    )
    scored_rows = collect_sorted_tuples(
        training.train_model(spark, table_path, f"{work}/runs", n_estimators=8),
        "role",
        "score",
        "target",
    )
    assert len(scored_rows) == 500 and all(
        (score > 0.5) == target for _, score, target in scored_rows
    )
    assert 75 <= sum(role == "validation" for role, _, _ in scored_rows) <= 125


def test_many_categories_do_not_increase_collected_bytes(spark, work, collected_bytes):
    table_path = append_parquet_file(
        f"{work}/table",
        "shelf string, target int",
        [(f"s{n % 20}", int(n % 20 < 2)) for n in range(2000)],
    )
    scored_df = training.train_model(spark, table_path, f"{work}/runs", n_estimators=5)
    assert (
        compute_expected_auc(collect_sorted_tuples(scored_df, "score", "target")) == 1
    )
    assert max(collected_bytes) < 2000


@pytest.fixture
def weekly(spark, work):
    """Return a runner for the weekly job. In the "sound" label set, sessions with two or more cart events convert."""
    cart_counts = [n % 4 for n in range(200)]
    examples = [
        {
            "example_id": n,
            "subset": "test",
            "add_to_cart_count": c,
            "target": int(c > 1),
        }
        for n, c in enumerate(cart_counts)
    ]
    model_versions = [
        TreeEnsemble(stage, 0.0, []).to_row()
        | {"model_name": "shop", "version": version, "stage": stage, "test_auc": 0.7}
        for version, stage in enumerate(["Production", "Staging"], start=1)
    ]
    promotion.load_model_table(
        spark,
        append_parquet_file(
            f"{work}/stored", schemas.MODEL_VERSIONS_SCHEMA, model_versions
        ),
        f"{work}/models",
    )
    sessions = [(f"s{n}", 0, 0, c, START_TIME, 0) for n, c in enumerate(cart_counts)]
    inputs = (
        [
            USER_VIEW.stored_at(
                append_parquet_file(f"{work}/users", USER_VIEW.schema, [])
            ),
            SESSION_VIEW.stored_at(
                append_parquet_file(f"{work}/sessions", SESSION_VIEW.schema, sessions)
            ),
        ],
        append_parquet_file(
            f"{work}/examples", schemas.MODEL_EXAMPLES_SCHEMA, examples
        ),
    )
    label_paths = {
        label_set: append_parquet_file(
            f"{work}/{label_set}",
            schemas.PREDICTION_REQUESTS_SCHEMA,
            [
                (n, None, f"s{n}", None, START_TIME, int(c > threshold))
                for n, c in enumerate(cart_counts)
            ],
        )
        for label_set, threshold in (("sound", 1), ("nobody_buys", 9))
    }
    return lambda label_set: training.retrain_weekly(
        spark,
        label_paths[label_set],
        *inputs,
        f"{work}/models",
        "shop",
        f"{work}/runs",
        START_TIME.date(),
        FAST_BOOSTING_SETTINGS,
    )


def test_weekly_job_stages_better_model_idempotently(spark, work, weekly):
    assert collect_sorted_tuples(weekly("sound")) == [
        (200, 200, 1.0, 0.7, True, True, 3)
    ]
    with mock.patch.object(
        BinnedExamples, "fit", side_effect=AssertionError("fitted again")
    ):
        assert collect_sorted_tuples(weekly("sound")) == [
            (200, 200, 1.0, 0.7, True, True, 3)
        ]
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/models"), "version", "stage"
    ) == [(1, "Production"), (2, "Archived"), (3, "Staging")]


def test_weekly_job_collects_splits_instead_of_histograms(weekly, collected_bytes):
    assert collect_sorted_tuples(weekly("sound")) == [
        (200, 200, 1.0, 0.7, True, True, 3)
    ]
    assert max(collected_bytes) < 2000


def test_weekly_job_fails_before_training_on_invalid_data(spark, work, weekly):
    with pytest.raises(CheckFailed, match="has_positives"):
        weekly("nobody_buys")
    assert RunStore(spark, f"{work}/runs").models.version == 0
