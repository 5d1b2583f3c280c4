"""Batch jobs that train purchase models. Each job saves its models in the given ``runs`` directory."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.functions.numbers import is_binary
from cartsignal.functions.times import as_utc, timestamp_literal
from cartsignal.jobs import features, monitoring, promotion
from cartsignal.models import gates, registry
from cartsignal.models.boosting import (
    DEFAULT_SETTINGS,
    SCHEDULED_SETTINGS,
    BinnedExamples,
    BoostingSettings,
    FitResult,
)
from cartsignal.models.ensemble import with_score
from cartsignal.models.inputs import (
    TEST,
    TRAIN,
    filter_labelled,
    filter_subset,
    with_random_validation_flag,
    with_validation_flag,
)
from cartsignal.models.runs import RunStore, new_run_id
from cartsignal.operators.expectations import (
    LABELLED_REQUEST_RULES,
    TRAINABLE_RULES,
    check_expectations,
)
from cartsignal.operators.metrics import roc_auc
from cartsignal.sources.frames import column_named, require_columns, create_small_df
from cartsignal.sources.scratch import materialize
from cartsignal.sources.stores import publish
from cartsignal.sources.tables import VersionedTable, read_table
from cartsignal.views import FeatureView

_ADDED_COLUMNS = {
    "is_validation",
    "role",
    "score",
    "best_round",
    "validation_log_loss",
    "run_id",
}

_WEEKLY_SUMMARY_SCHEMA = """
    n_examples bigint, n_test bigint, new_model_auc double, prod_model_auc double, is_better boolean,
    tests_passed boolean, staged_version bigint"""

_TUNING_METRICS_SCHEMA = """
    run_id string, n_estimators int, learning_rate double, n_examples bigint, n_validation bigint,
    best_round int, validation_log_loss double, chosen boolean"""


def train_model(
    spark: SparkSession,
    examples: str,
    runs: str,
    n_estimators: int = DEFAULT_SETTINGS.n_estimators,
    learning_rate: float = DEFAULT_SETTINGS.learning_rate,
    inputs: Sequence[str] | None = None,
    key: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Train and save a model, and return every labelled example with its split (``role``) and the saved model's score.

    If the table has a ``key`` column (``example_id`` by default), it is split by that key and ``inputs`` defaults to
    the eight ``schemas.MODEL_INPUTS``. Otherwise it is split randomly, ``inputs`` defaults to all columns except
    ``subset`` and ``target``, and the output has the inputs in place of the key. String inputs are unordered categories.
    """
    examples_df = read_table(spark, examples)
    key_columns = (
        [key] if key else [name for name in examples_df.columns if name == "example_id"]
    )
    if inputs is None:
        inputs = (
            schemas.MODEL_INPUTS
            if key_columns
            else examples_df.drop("subset", "target").columns
        )
    if not inputs or _ADDED_COLUMNS & set(inputs):
        raise ValueError(
            f"a model needs inputs, and none may be named {', '.join(sorted(_ADDED_COLUMNS))}"
        )
    examples_df = filter_labelled(
        require_columns(examples_df, [*key_columns, *inputs, "target"], examples)
    )
    if "subset" not in examples_df.columns:
        examples_df = examples_df.withColumn("subset", F.lit(TRAIN))
    examples_df = examples_df.filter(F.col("subset").isin(TRAIN, TEST))
    examples_df = (
        with_validation_flag(examples_df, *key_columns)
        if key_columns
        else with_random_validation_flag(examples_df)
    )
    settings = BoostingSettings(n_estimators, learning_rate)
    fit = _fit_and_save(
        filter_subset(examples_df, TRAIN),
        inputs,
        settings,
        RunStore(spark, runs),
        run_id,
    )
    role = (
        F.when(F.col("subset") == TEST, TEST)
        .when(F.col("is_validation"), "validation")
        .otherwise("fit")
    )
    return with_score(examples_df, fit.model).select(
        *map(column_named, key_columns or fit.inputs),
        role.alias("role"),
        "target",
        "score",
        F.lit(fit.best_round).alias("best_round"),
        F.lit(fit.validation_log_loss).alias("validation_log_loss"),
        F.lit(fit.model.run_id).alias("run_id"),
    )


def compare_settings(
    spark: SparkSession,
    examples: str,
    runs: str,
    settings: Sequence[BoostingSettings] = (DEFAULT_SETTINGS, SCHEDULED_SETTINGS),
) -> DataFrame:
    """Train one model per hyperparameter set in parallel on the same split, and flag the lowest validation loss."""
    train_df = with_validation_flag(
        filter_labelled(filter_subset(read_table(spark, examples), TRAIN)), "example_id"
    )
    binned = BinnedExamples(train_df, schemas.MODEL_INPUTS, settings[0].value_bins)
    with binned, ThreadPoolExecutor(len(settings)) as pool:
        fit_model = inheritable_thread_target(spark)(
            lambda params: binned.fit(new_run_id(), params)
        )
        fits = list(pool.map(fit_model, settings))
    best_fit = min(
        fits, key=lambda fit: (fit.validation_log_loss, fit.settings.n_estimators)
    )
    metrics = [
        {
            "run_id": fit.model.run_id,
            **vars(fit.settings),
            "n_examples": binned.n_fit + binned.n_validation,
            "n_validation": binned.n_validation,
            "best_round": fit.best_round,
            "validation_log_loss": fit.validation_log_loss,
            "chosen": fit is best_fit,
        }
        for fit in fits
    ]
    auc_df = gates.auc_by_model(
        train_df.filter("is_validation"), "target", [fit.model for fit in fits]
    )
    report_df = create_small_df(spark, metrics, _TUNING_METRICS_SCHEMA).join(
        auc_df.select("run_id", F.col("auc").alias("validation_auc")), "run_id"
    )
    report_df = materialize(report_df, "compared-settings")
    store = RunStore(spark, runs)
    store.save(*fits)
    store.record(
        report_df.select("run_id", "validation_log_loss", "validation_auc", "chosen")
    )
    return report_df.select(*report_df.drop("chosen").columns, "chosen")


def retrain_weekly(
    spark: SparkSession,
    labels: str,
    views: Sequence[FeatureView],
    examples: str,
    models: str,
    model_name: str,
    runs: str,
    run_date: date,
    settings: BoostingSettings = SCHEDULED_SETTINGS,
) -> DataFrame:
    """Build and validate the training set, train a model, and stage it if it beats production and passes the checks.

    ``models`` must be a versioned table, since an accepted model is added to it. The run ID is derived from
    the model name and date, so a rerun reuses the trained model and does not stage a duplicate version.
    """
    run_id = f"{model_name}-weekly-{run_date}"
    store = RunStore(spark, runs)
    versions_df = VersionedTable(spark, models).read()
    rules = tuple(dict.fromkeys([*LABELLED_REQUEST_RULES, *TRAINABLE_RULES]))
    train_df = features.build_training_set(
        spark, labels, views, f"{runs}/{run_id}/training_set", rules
    ).rows
    fit = store.load(run_id) or _fit_and_save(
        with_validation_flag(train_df, "request_id"),
        schemas.MODEL_INPUTS,
        settings,
        store,
        run_id,
        "schedule",
    )

    test_df = promotion.held_out(spark, examples)
    scores_df = with_score(test_df, fit.model).select(
        "example_id", F.col("target").alias("label"), "score"
    )
    prod_auc_df = (
        registry.get_production_versions(versions_df)
        .filter(F.col("model_name") == model_name)
        .select("prod_test_auc")
    )
    summary = (
        roc_auc(publish(scores_df, f"{runs}/{run_id}/test_scores").rows)
        .select(
            F.zeroifnull(F.col("n_positive") + F.col("n_negative")).alias("n_test"),
            F.col("auc").alias("new_model_auc"),
            *gates.promotion_verdict(
                F.col("auc"),
                F.coalesce(prod_auc_df.scalar(), F.lit(gates.NO_INCUMBENT_AUC)),
            ),
        )
        .first()
        .asDict()
    )
    test_auc = summary["new_model_auc"]
    store.record(
        create_small_df(
            spark,
            [{"run_id": run_id, "test_auc": test_auc}],
            "run_id string, test_auc double",
        )
    )

    if summary["is_better"]:
        summary["tests_passed"] = gates.check_models(test_df, [fit.model]).first()[
            "model_passed"
        ]
        registration = promotion.find_registration(versions_df, run_id)
        if (
            summary["tests_passed"]
            and registration
            and registration.stage != registry.CANDIDATE
        ):
            summary["staged_version"] = registration.version
        elif summary["tests_passed"]:
            summary["staged_version"] = promotion.register_model(
                spark, runs, run_id, models, model_name, registry.STAGING
            )
    return create_small_df(
        spark, [summary | {"n_examples": train_df.count()}], _WEEKLY_SUMMARY_SCHEMA
    )


def retrain_on_drift(
    spark: SparkSession,
    baseline: str,
    production: str,
    reports: str,
    runs: str,
    holdout_from: datetime,
    settings: BoostingSettings = SCHEDULED_SETTINGS,
) -> DataFrame:
    """Check for drift and, only if it is detected, retrain on the labelled predictions before ``holdout_from``.

    Returns the labelled predictions in the holdout period, with the new model's score if one was trained.
    """
    drift_check = monitoring.check_drift(
        spark, baseline, production, reports, as_utc(holdout_from).date()
    )
    labelled_df = (
        read_table(spark, production, schemas.INFERENCE_LOG_SCHEMA)
        .filter(is_binary("converted"))
        .select("prediction_id", "logged_at", *schemas.MODEL_INPUTS, "converted")
        .distinct()
    )
    is_holdout = F.col("logged_at") >= timestamp_literal(holdout_from)
    holdout_df = labelled_df.filter(is_holdout).withColumn(
        "new_score", F.lit(None).cast("double")
    )
    retrained = False
    if not drift_check.passed:
        train_df = materialize(
            labelled_df.filter(~is_holdout).withColumnRenamed("converted", "target"),
            "labelled-traffic",
        )
        retrained = check_expectations(train_df, TRAINABLE_RULES).passed
        if retrained:
            split_df = with_validation_flag(train_df, "prediction_id")
            fit = _fit_and_save(
                split_df,
                schemas.MODEL_INPUTS,
                settings,
                RunStore(spark, runs),
                trigger_reason="data_drift",
            )
            holdout_df = with_score(holdout_df, fit.model, "new_score")
    return holdout_df.select(
        "prediction_id", "converted", F.lit(retrained).alias("retrained"), "new_score"
    )


def train_from_events(
    spark: SparkSession,
    events: str,
    runs: str,
    holdout_from: datetime,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save a model from clickstream events, and score sessions starting at or after ``holdout_from``."""
    run_id = new_run_id()
    examples_df = features.build_training_set_from_events(
        spark, events, f"{runs}/{run_id}/training_set"
    ).rows
    is_holdout = F.col("session_started_at") >= timestamp_literal(holdout_from)
    # Split by session to avoid leakage into validation, because the examples of one session share their outcome.
    train_df = with_validation_flag(examples_df.filter(~is_holdout), "session_id")
    check_expectations(train_df, TRAINABLE_RULES).enforce()
    fit = _fit_and_save(
        train_df, schemas.BEHAVIOUR_FEATURES, settings, RunStore(spark, runs), run_id
    )
    scored_df = with_score(examples_df.filter(is_holdout), fit.model)
    return scored_df.select(
        "user_id", "session_id", "event_timestamp", "target", "score"
    )


def _fit_and_save(
    examples: DataFrame,
    inputs: Sequence[str],
    settings: BoostingSettings,
    store: RunStore,
    run_id: str | None = None,
    trigger_reason: str = "manual",
) -> FitResult:
    """Fit, save and reload a model, so that subsequent scoring exercises the persisted copy."""
    run_id = run_id or new_run_id()
    with BinnedExamples(examples, inputs, settings.value_bins) as binned:
        store.save(binned.fit(run_id, settings), trigger_reason=trigger_reason)
    return store.load(run_id)
