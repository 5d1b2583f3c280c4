"""Model quality tests for the training queries, evaluated on held-out data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartsignal.plans import training as queries
from cartsignal.plans.folder import load
from tests.support import compute_expected_auc, collect_dicts, collect_sorted_tuples

SCALE_FACTORS = {
    queries.train_propensity_model: "sf0.01",
    queries.compare_training_settings: "sf0.01",
    queries.train_on_feature_table: "sf0.01",
    queries.train_from_events: "sf0.1",
    queries.retrain_on_drift: "sf0.1",
    queries.weekly_model_retraining: "sf0.1",
}


@pytest.fixture(scope="module")
def results(spark, data_root):
    """Yield a future per training query. Queries run concurrently because each leaves most cores idle."""
    with ThreadPoolExecutor(len(SCALE_FACTORS)) as pool:
        yield {
            query: pool.submit(query, spark, f"{data_root}/{scale_factor}")
            for query, scale_factor in SCALE_FACTORS.items()
        }


def test_trained_model_beats_cart_count_baseline_on_test_set(spark, data_root, results):
    data_dir = f"{data_root}/sf0.01"
    cart_counts = load(spark, data_dir, "model_examples").select(
        "example_id", F.zeroifnull("add_to_cart_count").alias("carts")
    )
    scored = (
        results[queries.train_propensity_model]
        .result()
        .join(cart_counts, "example_id")
        .toPandas()
    )
    test, validation = (scored[scored.role == role] for role in ("test", "validation"))
    assert compute_expected_auc(zip(test.score, test.target)) > compute_expected_auc(
        zip(test.carts, test.target)
    )
    assert scored.score.between(0, 1, inclusive="neither").all()
    expected_loss = -np.log(
        np.where(validation.target, validation.score, 1 - validation.score)
    ).mean()
    assert list(scored.validation_log_loss.unique()) == [
        pytest.approx(expected_loss, rel=1e-9)
    ]


def test_feature_table_model_meets_auc_threshold_on_validation_set(results):
    scored = results[queries.train_on_feature_table].result().toPandas()
    validation = scored[scored.role == "validation"]
    assert 0.15 < len(validation) / len(scored) < 0.25 and set(scored.n_inputs) == {9}
    assert compute_expected_auc(zip(validation.score, validation.target)) > 0.68
    expected_loss = -np.log(
        np.where(validation.target, validation.score, 1 - validation.score)
    ).mean()
    assert list(scored.validation_log_loss.unique()) == [
        pytest.approx(expected_loss, rel=1e-9)
    ]


def test_selects_hyperparameters_with_lowest_validation_loss(results):
    better, worse = collect_dicts(
        results[queries.compare_training_settings]
        .result()
        .orderBy("validation_log_loss")
    )
    assert better["chosen"] and not worse["chosen"]
    assert all(
        row["validation_auc"] > 0.68 and row["validation_log_loss"] < 0.54
        for row in (better, worse)
    )


def test_clickstream_model_meets_auc_threshold_on_unseen_sessions(results):
    assert (
        compute_expected_auc(
            collect_sorted_tuples(
                results[queries.train_from_events].result(), "score", "target"
            )
        )
        > 0.66
    )


def test_model_retrained_on_drift_meets_auc_threshold_on_later_traffic(results):
    assert (
        compute_expected_auc(
            collect_sorted_tuples(
                results[queries.retrain_on_drift].result(), "new_score", "converted"
            )
        )
        > 0.72
    )


def test_weekly_model_meets_auc_threshold_on_test_set(results):
    (summary,) = collect_dicts(results[queries.weekly_model_retraining].result())
    assert summary["new_model_auc"] > 0.65
    assert summary["is_better"] == (
        summary["new_model_auc"] > summary["prod_model_auc"] + 0.005
    )
    assert (summary["tests_passed"] is not None) == summary["is_better"]
