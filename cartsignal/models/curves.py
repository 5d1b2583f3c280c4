"""Per-round loss curves and simulated early stopping for stored models."""

from collections.abc import Sequence
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.models import kernels
from cartsignal.models.boosting import DEFAULT_SETTINGS
from cartsignal.models.ensemble import TreeEnsemble, input_columns
from cartsignal.operators.metrics import PROBABILITY_EPSILON

# Floating-point summation order can make otherwise equal losses differ by this much.
_LOSS_TOLERANCE = 1e-14


def loss_by_round(examples: DataFrame, models: Sequence[TreeEnsemble]) -> DataFrame:
    """Compute the ``log_loss`` of each model's first ``round_number`` trees on labelled examples."""
    inputs = input_columns(examples, models)
    feature_names = list(inputs)
    task_models = {model.run_id: model.for_tasks() for model in models}

    def sum_losses(batches):
        for batch in batches:
            target = batch.column(0).to_numpy()
            values = kernels.as_arrays(feature_names, batch.columns[1:])
            for run_id, model in task_models.items():
                round_margins = islice(
                    accumulate(kernels.margin_terms(model, values, len(batch))), 1, None
                )
                losses = [
                    kernels.summed_log_loss(z, target, 1 - target, PROBABILITY_EPSILON)
                    for z in round_margins
                ]
                yield pa.record_batch(
                    {
                        "run_id": [run_id],
                        "n": [len(batch)],
                        "losses": pa.array([losses], pa.list_(pa.float64())),
                    }
                )

    return (
        examples.select("target", *inputs.values())
        .mapInArrow(sum_losses, "run_id string, n bigint, losses array<double>")
        .select("run_id", "n", F.posexplode("losses").alias("position", "loss"))
        .groupBy("run_id", (F.col("position") + 1).alias("round_number"))
        .agg((F.sum("loss") / F.sum("n")).alias("log_loss"))
    )


def apply_early_stopping(
    curves: DataFrame, patience: int = DEFAULT_SETTINGS.patience
) -> DataFrame:
    """Truncate each curve after ``patience`` rounds without improvement, and flag its best round as ``is_best``."""
    run_window = Window.partitionBy("run_id")
    cumulative_window = run_window.orderBy("round_number")
    round_number = F.col("round_number")
    best_round = F.col("best_so_far")
    prev_min_loss = F.min("log_loss").over(
        cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        curves.withColumn(
            "improved",
            F.coalesce(
                F.col("log_loss") < prev_min_loss - _LOSS_TOLERANCE, F.lit(True)
            ),
        )
        .withColumn(
            "best_so_far",
            F.max(F.when(F.col("improved"), round_number)).over(cumulative_window),
        )
        .withColumn(
            "stop",
            F.min(F.when(round_number - best_round >= patience, round_number)).over(
                run_window
            ),
        )
        .filter(round_number <= F.coalesce("stop", round_number))
        .select(
            *curves.columns,
            (round_number == F.max(best_round).over(run_window)).alias("is_best")
        )
    )
