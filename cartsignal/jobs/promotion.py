"""Batch jobs that register, evaluate and promote models."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartsignal.models import gates, registry
from cartsignal.models.inputs import TEST, filter_labelled, filter_subset
from cartsignal.models.runs import RunStore
from cartsignal.operators.metrics import FAILED
from cartsignal.schemas import MODEL_VERSIONS_SCHEMA
from cartsignal.sources.frames import as_struct, create_small_df
from cartsignal.sources.scratch import materialize
from cartsignal.sources.tables import VersionedTable, read_table
from cartsignal.verdicts import Verdict


def load_model_table(spark: SparkSession, models: str, output: str) -> None:
    """Copy stored models from plain Parquet into a versioned table that later jobs can add to."""
    VersionedTable(spark, output).overwrite(
        read_table(spark, models, MODEL_VERSIONS_SCHEMA)
    )


def evaluate_models(
    spark: SparkSession,
    models: str,
    examples: str,
    runs: str,
    run_ids: Sequence[str] | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Compute each candidate's test AUC, log it under its run ID and compare it with the production model's."""
    versions_df = read_table(spark, models, MODEL_VERSIONS_SCHEMA)
    candidates_df = registry.select_candidates(versions_df, run_ids, model_name)
    results_df = materialize(
        gates.compare_to_stored_auc(
            candidates_df, versions_df, held_out(spark, examples)
        ),
        "evaluation",
    )
    RunStore(spark, runs).record(
        results_df.select("run_id", F.col("new_model_auc").alias("test_auc"))
    )
    return results_df


def check_models(
    spark: SparkSession,
    models: str,
    examples: str,
    run_ids: Sequence[str] | None = None,
    checks: gates.ModelChecks = gates.DEFAULT_CHECKS,
) -> Verdict:
    """Run the slice, invariance and directional checks that a candidate must pass before promotion."""
    candidates = registry.load_models(
        registry.select_candidates(
            read_table(spark, models, MODEL_VERSIONS_SCHEMA), run_ids
        )
    )
    results_df = gates.check_models(held_out(spark, examples), candidates, checks)
    report_df = results_df.select("run_id", F.inline_outer("checks"), "model_passed")
    return Verdict("a model fails its checks", report_df, F.col("status") == FAILED)


def accept_and_stage(
    spark: SparkSession, models: str, examples: str, verdicts: str, output: str
) -> DataFrame:
    """Run all promotion gates on each candidate, then write the results and the model table with updated stages."""
    versions_df = read_table(spark, models, MODEL_VERSIONS_SCHEMA)
    results_table = VersionedTable(spark, verdicts)
    results_table.overwrite(
        gates.evaluate_promotion_gates(
            registry.select_candidates(versions_df),
            versions_df,
            held_out(spark, examples),
        )
    )
    updated_df = registry.with_new_stage(
        versions_df.join(results_table.read(), "run_id", "left")
    )
    # Store the measured AUC because it is the baseline for the next candidate.
    _write_stages(
        updated_df.withColumn("test_auc", F.coalesce("new_model_auc", "test_auc")),
        output,
    )
    return updated_df.select(
        "run_id",
        "model_name",
        "version",
        "is_better",
        "tests_passed",
        "accepted",
        "new_stage",
    )


def register_model(
    spark: SparkSession,
    runs: str,
    run_id: str,
    models: str,
    model_name: str,
    stage: Literal["Candidate", "Staging"] = registry.CANDIDATE,
) -> int:
    """Register a run's model as the next version under the given model name, and return the version number.

    Promoting to staging archives the previously staged version. Registration is idempotent: an already registered
    run keeps its version and moves to staging if requested. Moving a production run to staging raises ``ValueError``.
    """
    versions_df = VersionedTable(spark, models, MODEL_VERSIONS_SCHEMA).read()
    if existing := find_registration(versions_df, run_id):
        if stage == registry.STAGING != existing.stage:
            if existing.stage == registry.PRODUCTION:
                raise ValueError(
                    f"the run {run_id} is in production, as version {existing.version}"
                )
            _write_stages(
                registry.with_new_stage(
                    versions_df.withColumn("accepted", F.col("run_id") == run_id)
                ),
                models,
            )
        return existing.version
    latest_version = (
        versions_df.filter(F.col("model_name") == model_name)
        .agg(F.max("version"))
        .first()[0]
    )
    run_store = RunStore(spark, runs)
    fit_result = run_store.load(run_id)
    if fit_result is None:
        raise ValueError(f"{runs} holds no run {run_id}")
    row = fit_result.model.to_row() | {
        "model_name": model_name,
        "version": (latest_version or 0) + 1,
        "stage": stage,
        "test_auc": run_store.metric(run_id, "test_auc"),
        "accepted": stage == registry.STAGING,
    }
    new_version_df = create_small_df(
        spark, [row], f"{MODEL_VERSIONS_SCHEMA}, accepted boolean"
    )
    _write_stages(
        registry.with_new_stage(
            versions_df.unionByName(new_version_df, allowMissingColumns=True)
        ),
        models,
    )
    return row["version"]


def find_registration(versions_df: DataFrame, run_id: str) -> Row | None:
    """Return the ``version`` and ``stage`` of a run's model, or ``None`` if it is not registered."""
    return (
        versions_df.filter(F.col("run_id") == run_id).select("version", "stage").first()
    )


def held_out(spark: SparkSession, examples: str) -> DataFrame:
    """Load the labelled test examples from the given path."""
    return filter_labelled(filter_subset(read_table(spark, examples), TEST))


def _write_stages(updated_df: DataFrame, output: str) -> None:
    versions_df = updated_df.withColumn("stage", F.col("new_stage")).select(
        *as_struct(MODEL_VERSIONS_SCHEMA).names
    )
    VersionedTable(updated_df.sparkSession, output).overwrite(versions_df)
