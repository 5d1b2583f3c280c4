"""Training run tracking: stores each model with its features, hyperparameters and evaluation metrics."""

import uuid
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.models.boosting import BoostingSettings, FitResult
from cartsignal.models.ensemble import TreeEnsemble
from cartsignal.schemas import TREE_NODES_TYPE
from cartsignal.sources.frames import create_small_df
from cartsignal.sources.stores import upsert
from cartsignal.sources.tables import VersionedTable

_MODELS_SCHEMA = f"""
    run_id string, trigger_reason string, inputs array<string>, n_estimators int, learning_rate double,
    patience int, max_depth int, l2_penalty double, min_leaf_weight int, value_bins int, best_round int,
    validation_log_loss double, validation_losses array<double>, base_score double, nodes {TREE_NODES_TYPE}"""

_METRICS_SCHEMA = "run_id string, metric string, value double"


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex[:12]}"


class RunStore:
    """Reads and writes the ``models`` and ``metrics`` tables under one path, both keyed by run id."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.models = VersionedTable(
            spark, f"{path}/models", _MODELS_SCHEMA, partition_by="run_id"
        )
        self.metrics = VersionedTable(spark, f"{path}/metrics", _METRICS_SCHEMA)

    def save(self, *fits: FitResult, trigger_reason: str = "manual") -> None:
        rows = [
            {
                **fit.model.to_row(),
                **asdict(fit.settings),
                "trigger_reason": trigger_reason,
                "inputs": list(fit.inputs),
                "best_round": fit.best_round,
                "validation_log_loss": fit.validation_log_loss,
                "validation_losses": list(fit.validation_losses),
            }
            for fit in fits
        ]
        self.models.commit(
            self.models.stage(
                create_small_df(self._spark, rows, _MODELS_SCHEMA), cluster=False
            )
        )

    def load(self, run_id: str) -> FitResult | None:
        row = self.models.read([run_id]).first()
        if row is None:
            return None
        settings = BoostingSettings(
            **{field.name: row[field.name] for field in fields(BoostingSettings)}
        )
        return FitResult(
            TreeEnsemble.from_row(row),
            row["inputs"],
            settings,
            row["validation_losses"],
        )

    def metric(self, run_id: str, name: str) -> float | None:
        row = (
            self.metrics.read()
            .filter((F.col("run_id") == run_id) & (F.col("metric") == name))
            .first()
        )
        return row["value"] if row else None

    def record(self, metrics_df: DataFrame) -> None:
        """Upsert every column except ``run_id`` as a metric of that run."""
        metric_names = metrics_df.drop("run_id").columns
        cast_df = metrics_df.withColumns(
            {name: F.col(name).cast("double") for name in metric_names}
        )
        upsert(
            self.metrics,
            cast_df.unpivot("run_id", metric_names, "metric", "value"),
            ["run_id", "metric"],
        )
