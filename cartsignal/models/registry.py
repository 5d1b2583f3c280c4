"""Model registry: version lookups and stage transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.models.ensemble import TreeEnsemble
from cartsignal.operators.latest import latest_per_key

CANDIDATE = "Candidate"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"


def load_models(versions: DataFrame) -> list[TreeEnsemble]:
    """Collect the given models to the driver. The result scales with the number of training runs, not data size."""
    return [
        TreeEnsemble.from_row(row)
        for row in versions.select("run_id", "base_score", "nodes").collect()
    ]


def load_serving_model(
    versions: DataFrame, model_name: str, stage: str = PRODUCTION
) -> TreeEnsemble | None:
    """Load the latest version of a model in the given stage, or return None if there is none."""
    stage_versions = versions.filter(
        (F.col("model_name") == model_name) & (F.col("stage") == stage)
    )
    row = stage_versions.orderBy(F.desc("version")).first()
    return TreeEnsemble.from_row(row) if row else None


def select_candidates(
    versions: DataFrame,
    run_ids: Sequence[str] | None = None,
    model_name: str | None = None,
) -> DataFrame:
    """Select versions by run id, or all candidates by default, optionally filtered by model name."""
    if model_name is not None:
        versions = versions.filter(F.col("model_name") == model_name)
    if run_ids is None:
        return versions.filter(F.col("stage") == CANDIDATE)
    selected = versions.filter(F.col("run_id").isin(*run_ids))
    missing_ids = set(run_ids) - {
        row.run_id for row in selected.select("run_id").take(len(run_ids))
    }
    if missing_ids:
        raise ValueError(
            f"no stored model has the run id(s) {', '.join(sorted(missing_ids))}"
        )
    return selected


def get_production_versions(versions: DataFrame) -> DataFrame:
    """Return the ``prod_run_id`` and ``prod_test_auc`` of each model's latest production version."""
    prod_versions = versions.filter(F.col("stage") == PRODUCTION).select(
        "model_name",
        "version",
        F.col("run_id").alias("prod_run_id"),
        F.col("test_auc").alias("prod_test_auc"),
    )
    return latest_per_key(prod_versions, ["model_name"], ["version"]).drop("version")


def with_production_version(candidates: DataFrame, versions: DataFrame) -> DataFrame:
    return candidates.select("run_id", "model_name").join(
        get_production_versions(versions), "model_name", "left"
    )


def with_new_stage(versions: DataFrame) -> DataFrame:
    """Add ``new_stage`` based on each version's ``accepted`` flag.

    If a model has accepted versions, the latest is promoted to staging. Its other accepted versions and
    any previously staged version are archived. Production versions are left unchanged.
    """
    is_accepted = F.col("accepted").eqNullSafe(True)
    latest_accepted = F.max(F.when(is_accepted, F.col("version"))).over(
        Window.partitionBy("model_name")
    )
    return versions.withColumn(
        "new_stage",
        F.when(F.col("version") == latest_accepted, STAGING)
        .when(
            latest_accepted.isNotNull() & (is_accepted | (F.col("stage") == STAGING)),
            ARCHIVED,
        )
        .otherwise(F.col("stage")),
    )
