"""Queries that evaluate stored models and served predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.numbers import is_binary
from cartsignal.jobs import promotion
from cartsignal.models import curves, gates, registry
from cartsignal.models.ensemble import TreeEnsemble
from cartsignal.models.inputs import TEST, filter_labelled, filter_subset
from cartsignal.operators import metrics
from cartsignal.plans.folder import load, location
from cartsignal.sources.scratch import new_scratch_path


def evaluate_candidate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate's test AUC exceeds the production model's stored AUC."""
    models_path = location(data_dir, "model_versions")
    examples_path = location(data_dir, "model_examples")
    return promotion.evaluate_models(
        spark, models_path, examples_path, new_scratch_path(spark, "runs")
    )


def advanced_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the slice, invariance and directional checks on every candidate."""
    return promotion.check_models(
        spark,
        location(data_dir, "model_versions"),
        location(data_dir, "model_examples"),
    ).report


def accept_and_stage_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored model with its validation gate results and resulting stage."""
    scratch_dir = new_scratch_path(spark, "acceptance")
    models_path = location(data_dir, "model_versions")
    examples_path = location(data_dir, "model_examples")
    return promotion.accept_and_stage(
        spark,
        models_path,
        examples_path,
        f"{scratch_dir}/verdicts",
        f"{scratch_dir}/models",
    )


def head_to_head_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's AUC with its production model's on the same labelled traffic."""
    versions = load(spark, data_dir, "model_versions")
    traffic = load(spark, data_dir, "inference_log").filter(is_binary("converted"))
    return gates.compare_auc_on_same_rows(
        registry.select_candidates(versions), versions, traffic, "converted"
    )


def validation_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's held-out loss per boosting round, until early stopping triggers."""
    return curves.apply_early_stopping(
        curves.loss_by_round(
            filter_labelled(_load_test_examples(spark, data_dir)),
            _load_candidate_models(spark, data_dir),
        )
    )


def invariance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored model, find the test examples whose score depends on an irrelevant ID."""
    models = registry.load_models(load(spark, data_dir, "model_versions"))
    return gates.invariance_violations(
        _load_test_examples(spark, data_dir), models, "example_id"
    )


def directional_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how one extra add-to-cart event changes each candidate's scores, grouped by cart count."""
    return gates.directional_effects(
        _load_test_examples(spark, data_dir), _load_candidate_models(spark, data_dir)
    )


def live_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of served predictions per day and model version."""
    return metrics.log_loss(
        _load_labelled_predictions(spark, data_dir), ["log_date", "model_version"]
    )


def live_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of served predictions per model version."""
    return metrics.roc_auc(
        _load_labelled_predictions(spark, data_dir), ["model_version"]
    )


def live_sliced_auc(
    spark: SparkSession, data_dir: str, slices: metrics.Slices = metrics.DEVICE_SLICES
) -> DataFrame:
    """Check whether each served model version's AUC is substantially lower on a traffic slice than overall."""
    return metrics.sliced_auc(
        _load_labelled_predictions(spark, data_dir), ["model_version"], slices
    )


def approx_daily_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost binned approximation of the AUC per day and variant."""
    valid_predictions = _load_labelled_predictions(spark, data_dir).filter(
        F.col("score").between(0, 1)
    )
    return metrics.binned_roc_auc(valid_predictions, ["log_date", "variant_name"])


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_labelled_predictions(load(spark, data_dir, "inference_log"))


def _load_test_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_subset(load(spark, data_dir, "model_examples"), TEST)


def _load_candidate_models(spark: SparkSession, data_dir: str) -> list[TreeEnsemble]:
    return registry.load_models(
        registry.select_candidates(load(spark, data_dir, "model_versions"))
    )
