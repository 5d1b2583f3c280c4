"""Queries that score requests and track prediction outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.jobs import rollout, store
from cartsignal.models import registry
from cartsignal.models.serving import score_with_split
from cartsignal.plans.folder import MODEL_NAME, feature_views, load, location
from cartsignal.schemas import MODEL_INPUTS
from cartsignal.sources.scratch import new_scratch_path
from cartsignal.sources.tables import read_table
from cartsignal.streaming import serving
from cartsignal.views import FeatureView


def build_serving_log(
    spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME
) -> str:
    """Score the requests in ``data_dir`` with the production model and return the response log path."""
    work_dir = new_scratch_path(spark, "serving")
    serving.serve_requests(
        spark,
        source=location(data_dir, "prediction_requests"),
        models=location(data_dir, "model_versions"),
        model_name=model_name,
        views=_materialize_views(spark, data_dir),
        output=f"{work_dir}/output",
        checkpoint=f"{work_dir}/checkpoint",
    ).awaitTermination()
    return f"{work_dir}/output/responses"


def serve_request_stream(
    spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Score each complete request with the production model, using the current online features."""
    responses = read_table(spark, build_serving_log(spark, data_dir, model_name))
    return responses.select(
        "request_id",
        "user_id",
        "session_id",
        "propensity",
        "model_version",
        "variant_name",
    )


def serve_and_monitor_variants(
    spark: SparkSession,
    data_dir: str,
    model_name: str = MODEL_NAME,
    challenger_weight: float = 10,
) -> DataFrame:
    """Serve requests under a traffic split, label them from purchases and join per-variant quality metrics."""
    work_dir = new_scratch_path(spark, "split-serving")
    quality_report = rollout.serve_and_monitor(
        spark,
        source=location(data_dir, "prediction_requests"),
        models=location(data_dir, "model_versions"),
        model_name=model_name,
        views=_materialize_views(spark, data_dir),
        events=location(data_dir, "silver_events"),
        output=f"{work_dir}/output",
        checkpoint=f"{work_dir}/checkpoint",
        challenger_weight=challenger_weight,
    )
    # Safe to broadcast: the report has one champion row and at most one challenger row.
    return (
        read_table(spark, f"{work_dir}/output/labelled")
        .join(F.broadcast(quality_report.rows), "variant_name")
        .select(
            *(
                "prediction_id",
                "logged_at",
                "user_id",
                "session_id",
                "variant_name",
                "run_id",
                "propensity",
                "converted",
            ),
            *(
                F.col(metric).alias(f"variant_{metric}")
                for metric in ("conversion_rate", "auc", "log_loss")
            ),
        )
    )


def backfill_request_scores(
    spark: SparkSession, data_dir: str, model_name: str = MODEL_NAME
) -> DataFrame:
    """Score historical requests with the production model, using point-in-time features."""
    return rollout.backfill_scores(
        spark,
        requests=location(data_dir, "prediction_requests"),
        views=feature_views(spark, data_dir),
        models=location(data_dir, "model_versions"),
        model_name=model_name,
        output=new_scratch_path(spark, "scores"),
    )


def score_with_traffic_split(
    spark: SparkSession,
    data_dir: str,
    model_name: str = MODEL_NAME,
    challenger_weight: float = 10,
) -> DataFrame:
    """Replay the logged requests, routing a percentage of them to the staging model."""
    versions = load(spark, data_dir, "model_versions")
    champion = registry.load_serving_model(versions, model_name, registry.PRODUCTION)
    challenger = registry.load_serving_model(versions, model_name, registry.STAGING)
    requests = (
        load(spark, data_dir, "inference_log")
        .select("prediction_id", *MODEL_INPUTS)
        .distinct()
    )
    scored = score_with_split(
        requests, "prediction_id", champion, challenger, challenger_weight
    )
    return scored.select("prediction_id", "variant_name", "run_id", "propensity")


def prediction_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each served prediction by whether its session had a purchase in the next 24 hours."""
    work_dir = new_scratch_path(spark, "outcomes")
    predictions_path = location(data_dir, "inference_log")
    events_path = location(data_dir, "silver_events")
    serving.match_outcomes(
        spark,
        predictions_path,
        events_path,
        f"{work_dir}/outcomes",
        f"{work_dir}/checkpoint",
    ).awaitTermination()
    return read_table(spark, f"{work_dir}/outcomes").drop("log_date")


def _materialize_views(spark: SparkSession, data_dir: str) -> tuple[FeatureView, ...]:
    views = feature_views(spark, data_dir)
    for view in views:
        store.load_online_table(spark, view)
    return views
