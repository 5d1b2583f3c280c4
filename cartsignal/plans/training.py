"""Queries that prepare training data and fit models."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.jobs import features, monitoring, promotion, training
from cartsignal.models import inputs
from cartsignal.models.runs import RunStore, new_run_id
from cartsignal.operators.labels import label_events
from cartsignal.plans.folder import MODEL_NAME, RUN_TIME, feature_views, load, location
from cartsignal.schemas import FEATURE_COLUMNS_DDL
from cartsignal.sources.frames import as_struct
from cartsignal.sources.scratch import new_scratch_path
from cartsignal.sources.stores import publish

HOLDOUT_START = datetime(2025, 6, 1, tzinfo=timezone.utc)


def label_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each non-purchase event by whether a purchase follows in the same session."""
    labelled = label_events(load(spark, data_dir, "silver_events"))
    return labelled.select(
        "event_id",
        "session_id",
        "user_id",
        "event_timestamp",
        "next_purchase_at",
        "target",
    )


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled requests to the user and session features as of request time."""
    return features.build_training_set(
        spark,
        labels=location(data_dir, "prediction_requests"),
        views=feature_views(spark, data_dir),
        output=new_scratch_path(spark, "training-set"),
    ).rows


def training_set_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training examples from the clickstream alone, without data leakage."""
    output_path = new_scratch_path(spark, "training-set")
    published = features.build_training_set_from_events(
        spark, location(data_dir, "silver_events"), output_path
    )
    return published.rows.drop("session_started_at")


def check_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data quality rule in the training and test sets."""
    return monitoring.check_examples(spark, location(data_dir, "model_examples")).report


def training_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the baseline profile of the numeric training columns."""
    return monitoring.profile_training_data(
        spark, location(data_dir, "model_examples"), new_scratch_path(spark, "profile")
    ).rows


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each example to a fixed-order feature array with missing-value flags and a label."""
    return inputs.model_matrix(load(spark, data_dir, "model_examples"), ["example_id"])


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training examples with a deterministic 20% sample flagged for validation."""
    examples = inputs.filter_subset(
        load(spark, data_dir, "model_examples"), inputs.TRAIN
    )
    return inputs.with_validation_flag(examples, "example_id").select(
        "example_id", "target", "is_validation"
    )


def train_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then score every labelled example."""
    scored = training.train_model(
        spark, location(data_dir, "model_examples"), new_scratch_path(spark, "runs")
    )
    return scored.drop("run_id")


def train_on_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a table with only feature and target columns, and return its scored examples."""
    work_dir = new_scratch_path(spark, "feature-table")
    run_id = new_run_id()
    examples = inputs.filter_subset(
        load(spark, data_dir, "model_examples"), inputs.TRAIN
    )
    table = publish(
        examples.select(*as_struct(FEATURE_COLUMNS_DDL).names, "target"),
        f"{work_dir}/table",
    )
    scored = training.train_model(
        spark, table.folder, f"{work_dir}/runs", run_id=run_id
    )
    n_inputs = F.lit(
        len(RunStore(spark, f"{work_dir}/runs").load(run_id).inputs)
    ).alias("n_inputs")
    return scored.select(
        *table.rows.columns, n_inputs, "role", "score", "validation_log_loss"
    )


def compare_training_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default and scheduled hyperparameters on the same validation split."""
    results = training.compare_settings(
        spark, location(data_dir, "model_examples"), new_scratch_path(spark, "runs")
    )
    return results.drop("run_id")


def weekly_model_retraining(
    spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Run the weekly retraining job against a copy of the model table and return the outcome."""
    work_dir = new_scratch_path(spark, "weekly-retraining")
    promotion.load_model_table(
        spark, location(data_dir, "model_versions"), f"{work_dir}/models"
    )
    return training.retrain_weekly(
        spark,
        labels=location(data_dir, "prediction_requests"),
        views=feature_views(spark, data_dir),
        examples=location(data_dir, "model_examples"),
        models=f"{work_dir}/models",
        model_name=model_name,
        runs=f"{work_dir}/runs",
        run_date=RUN_TIME.date(),
    )


def retrain_on_drift(
    spark: SparkSession, data_dir: str, holdout_from: datetime = RUN_TIME
) -> DataFrame:
    """Return recent labelled predictions, rescored by a new model if drift triggers retraining."""
    work_dir = new_scratch_path(spark, "drift-retraining")
    return training.retrain_on_drift(
        spark,
        baseline=location(data_dir, "model_examples"),
        production=location(data_dir, "inference_log"),
        reports=f"{work_dir}/reports",
        runs=f"{work_dir}/runs",
        holdout_from=holdout_from,
    )


def train_from_events(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on earlier sessions and score the holdout examples from recent sessions."""
    return training.train_from_events(
        spark,
        location(data_dir, "silver_events"),
        new_scratch_path(spark, "runs"),
        holdout_from,
    )
