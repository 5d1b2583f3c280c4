"""Batch jobs for model rollout: scoring, experiments and canary checks."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.functions.significance import SIGNIFICANCE_LEVEL
from cartsignal.functions.times import MINUTE, timestamp_literal, utc_date
from cartsignal.models.registry import load_serving_model
from cartsignal.models.serving import score_point_in_time
from cartsignal.operators import canary, experiments, metrics
from cartsignal.operators.ingestion import filter_events
from cartsignal.operators.labels import with_next_purchase
from cartsignal.sources.frames import filter_time_range, require_columns
from cartsignal.sources.stores import publish, read_history
from cartsignal.sources.streams import Source
from cartsignal.sources.tables import Published, VersionedTable, read_dated, read_table
from cartsignal.streaming.serving import OUTCOME_HORIZON, serve_requests
from cartsignal.verdicts import Verdict
from cartsignal.views import FeatureView


def backfill_scores(
    spark: SparkSession,
    requests: str,
    views: Sequence[FeatureView],
    models: str,
    model_name: str,
    output: str,
) -> DataFrame:
    """Score past requests with the production model and point-in-time features, overwriting that model's scores."""
    model = load_serving_model(
        read_table(spark, models, schemas.MODEL_VERSIONS_SCHEMA), model_name
    )
    histories = {view: read_history(spark, view) for view in views}
    scored_df = score_point_in_time(
        read_table(spark, requests, schemas.PREDICTION_REQUESTS_SCHEMA),
        histories,
        model,
    )
    scores_table = VersionedTable(spark, output, partition_by="run_id")
    run_ids = [model.run_id] if model else []
    scores_table.commit(
        scores_table.stage(
            scored_df.select("request_id", "run_id", "propensity"), cluster=False
        ),
        replace_partitions=run_ids,
    )
    return scores_table.read(run_ids)


def serve_and_monitor(
    spark: SparkSession,
    source: Source,
    models: str,
    model_name: str,
    views: Sequence[FeatureView],
    events: str,
    output: str,
    checkpoint: str,
    challenger_weight: float = 0,
) -> Published:
    """Serve pending requests with a traffic split, label the predictions from purchases and report variant quality.

    Writes ``responses``, ``set_aside``, ``labelled`` and ``quality`` under ``output``. Rerunning with the same
    checkpoint serves only new requests and refreshes the labels and the report.
    """
    traffic_split = {
        "variant_name": schemas.CHAMPION,
        "challenger_weight": challenger_weight,
    }
    serve_requests(
        spark, source, models, model_name, views, output, checkpoint, **traffic_split
    ).awaitTermination()
    label_predictions(spark, f"{output}/responses", events, f"{output}/labelled")
    return report_variant_quality(spark, f"{output}/labelled", f"{output}/quality")


def label_predictions(
    spark: SparkSession,
    predictions: str,
    events: str,
    output: str,
    since: date | None = None,
    horizon: timedelta = OUTCOME_HORIZON,
) -> None:
    """Copy a prediction log, marking rows ``converted`` if a purchase followed in the session within the horizon.

    With ``since``, only predictions on or after that UTC date are relabelled; earlier partitions are unchanged.
    """
    start_time = since and timestamp_literal(since)
    predictions_df = read_dated(
        spark, predictions, f"{schemas.INFERENCE_LOG_SCHEMA}, run_id string"
    )
    predictions_df = filter_time_range(predictions_df, "logged_at", start_time, None)
    events_df = filter_time_range(
        read_dated(spark, events, schemas.SILVER_EVENTS_SCHEMA),
        "event_timestamp",
        start_time,
        None,
    )
    joined_df = with_next_purchase(
        predictions_df,
        "logged_at",
        filter_events(events_df, schemas.PURCHASE),
        "purchased_at",
        horizon,
    )
    derived_cols = {
        "converted": F.col("purchased_at").isNotNull().cast("int"),
        "log_date": utc_date("logged_at"),
    }
    labelled_table = VersionedTable(spark, output, partition_by="log_date")
    labelled_table.commit(
        labelled_table.stage(joined_df.withColumns(derived_cols).drop("purchased_at")),
        replace_all=since is None,
    )


def report_variant_quality(
    spark: SparkSession, predictions: str, output: str
) -> Published:
    """Write each variant's conversion rate, log loss and AUC, computed over labelled predictions."""
    labelled_df = metrics.get_labelled_predictions(
        read_table(spark, predictions, schemas.INFERENCE_LOG_SCHEMA)
    )
    by = ["variant_name"]
    return publish(
        metrics.log_loss(labelled_df, by).join(
            metrics.roc_auc(labelled_df, by).select(*by, "auc"), by
        ),
        output,
    )


def build_experiment_results(
    spark: SparkSession, predictions: str, events: str, output: str
) -> Published:
    """Write each exposed user's first variant and whether they converted after exposure."""
    predictions_df = read_table(spark, predictions, schemas.INFERENCE_LOG_SCHEMA)
    return publish(
        experiments.experiment_results(
            predictions_df, read_table(spark, events, schemas.SILVER_EVENTS_SCHEMA)
        ),
        output,
    )


def analyse_experiments(
    spark: SparkSession,
    results: str,
    by: Sequence[str] = ("experiment_id",),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compare champion and challenger conversion rates per experiment; leave ``by`` empty for a single experiment."""
    results_df = require_columns(
        read_table(spark, results),
        [*by, "user_id", "variant_name", "converted"],
        results,
    )
    return experiments.compare_arms(results_df, by, alpha)


def check_canary(
    spark: SparkSession,
    metrics: str,
    end: datetime,
    endpoints: Sequence[str] | None = None,
    bake_minutes: int = canary.BAKE_PERIOD // MINUTE,
) -> Verdict:
    """Check that each endpoint's challenger stayed within its latency and error thresholds during the bake period."""
    report_df = canary.evaluate_canary_gate(
        read_table(spark, metrics, schemas.ENDPOINT_METRICS_SCHEMA),
        end,
        bake_minutes * MINUTE,
        endpoints,
    )
    return Verdict("a challenger is unhealthy", report_df, ~F.col("healthy"))
