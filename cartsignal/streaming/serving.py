"""Streaming jobs that score prediction requests and label predictions with their outcomes."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartsignal import schemas
from cartsignal.functions.times import DAY, utc_date
from cartsignal.models.registry import PRODUCTION, STAGING, load_serving_model
from cartsignal.models.serving import score_with_split
from cartsignal.operators.ingestion import all_not_null, filter_events
from cartsignal.operators.labels import with_next_purchase
from cartsignal.operators.retrieval import lookup_features, with_device_flags
from cartsignal.sources.frames import prefilter_by_join_keys
from cartsignal.sources.stores import (
    OnlineTable,
    distinct_dates,
    read_event_dates,
    upsert,
)
from cartsignal.sources.streams import Source, for_each_batch, read_stream
from cartsignal.sources.tables import (
    AppendedTable,
    MicroBatch,
    VersionedTable,
    read_table,
)
from cartsignal.views import FeatureView

_RESPONSES_SCHEMA = f"""
    request_id bigint, user_id string, session_id string, propensity double, model_version string,
    variant_name string, run_id string, user_found boolean, session_found boolean, {schemas.FEATURE_COLUMNS_DDL},
    prediction_id bigint, logged_at timestamp"""

OUTCOME_HORIZON = timedelta(hours=24)

_PREDICTION_COLUMNS = ("prediction_id", "session_id", "logged_at")
_PURCHASES_SCHEMA = "session_id string, event_timestamp timestamp"
_OUTCOMES_SCHEMA = """
    prediction_id bigint, session_id string, logged_at timestamp, first_purchase_at timestamp,
    purchased int, log_date date"""


def serve_requests(
    spark: SparkSession,
    source: Source,
    models: str,
    model_name: str,
    views: Sequence[FeatureView],
    output: str,
    checkpoint: str,
    stage: str = PRODUCTION,
    model_version: str = schemas.DEFAULT_MODEL_VERSION,
    variant_name: str = schemas.DEFAULT_VARIANT,
    challenger_weight: float = 0,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Score each request once, writing results to ``<output>/responses`` and rejects to ``<output>/set_aside``.

    Each batch reloads the online tables and the model registry to pick up commits from other jobs, including
    newly promoted models. Only the buckets containing the batch's entity keys are read.
    With ``challenger_weight``, that percentage of requests is routed to the staging model, and the variants
    are named champion and challenger. Responses record the model and features used, and serve as the
    prediction log for the monitoring jobs.
    """
    responses_table = AppendedTable(
        spark, f"{output}/responses", _RESPONSES_SCHEMA, ["log_date"]
    ).declare()
    rejects_table = AppendedTable(
        spark,
        f"{output}/set_aside",
        f"{schemas.PREDICTION_REQUESTS_SCHEMA}, reason string",
    ).declare()
    has_required_ids = all_not_null(["user_id", "session_id"])
    metadata_columns = {
        "prediction_id": F.col("request_id"),
        "logged_at": F.col("request_timestamp"),
        "model_version": F.lit(model_version),
        "variant_name": (
            F.col("variant_name") if challenger_weight else F.lit(variant_name)
        ),
    }

    def score_batch(requests_df: DataFrame, batch: MicroBatch) -> None:
        versions_df = read_table(spark, models, schemas.MODEL_VERSIONS_SCHEMA)
        model = load_serving_model(versions_df, model_name, stage)
        challenger = (
            load_serving_model(versions_df, model_name, STAGING)
            if challenger_weight
            else None
        )
        reject_reason = F.when(~has_required_ids, "missing_id").when(
            F.lit(model is None), "no_model"
        )
        rejects_table.append(
            requests_df.withColumn("reason", reject_reason).filter(
                reject_reason.isNotNull()
            ),
            batch,
        )
        requests_df = requests_df.filter(has_required_ids)
        online_features = {
            view: _read_online_features(spark, view, requests_df) for view in views
        }
        features_df = with_device_flags(lookup_features(requests_df, online_features))
        scored_df = score_with_split(
            features_df, "request_id", model, challenger, challenger_weight
        )
        responses_table.append(scored_df.withColumns(metadata_columns), batch)

    return for_each_batch(
        read_stream(spark, source, schemas.PREDICTION_REQUESTS_SCHEMA),
        score_batch,
        checkpoint,
        every,
    )


def match_outcomes(
    spark: SparkSession,
    predictions: Source,
    events: Source,
    output: str,
    checkpoint: str,
    horizon: timedelta = OUTCOME_HORIZON,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Label each served prediction with the next purchase in the same session within ``horizon``.

    Predictions are written immediately and updated if a purchase arrives later, so either stream can be
    arbitrarily late. A stream-stream join would require a watermark and would match every prediction with
    every purchase in a high-volume session. Each batch reads only the date partitions it can affect.
    """
    outcomes_table = VersionedTable(
        spark, output, _OUTCOMES_SCHEMA, partition_by="log_date"
    ).declare()
    purchases_table = AppendedTable(
        spark, f"{checkpoint}/purchases", _PURCHASES_SCHEMA, ["event_date"]
    ).declare()
    horizon_days = math.ceil(horizon / DAY)

    def label_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_prediction = F.col("prediction_id").isNotNull()
        new_purchases_df = (
            batch_df.filter(~is_prediction)
            .select("session_id", "event_timestamp")
            .distinct()
        )
        purchases_table.append(new_purchases_df, batch)

        to_label_df = batch_df.filter(is_prediction).select(*_PREDICTION_COLUMNS)
        purchase_dates = distinct_dates(
            to_label_df, utc_date("logged_at"), after=horizon_days
        )
        if outcomes_table.partitions:
            event_date = utc_date("event_timestamp")
            existing_df = outcomes_table.read(
                distinct_dates(new_purchases_df, event_date, before=horizon_days)
            )
            to_label_df = to_label_df.unionByName(
                prefilter_by_join_keys(
                    existing_df, new_purchases_df, "session_id"
                ).select(*_PREDICTION_COLUMNS)
            )
            purchase_dates |= distinct_dates(
                new_purchases_df, event_date, before=horizon_days, after=horizon_days
            )

        candidates_df = read_event_dates(purchases_table, purchase_dates)
        labelled_df = with_next_purchase(
            to_label_df.distinct(),
            "logged_at",
            candidates_df,
            "first_purchase_at",
            horizon,
        )
        outcome_columns = {
            "purchased": F.col("first_purchase_at").isNotNull().cast("int"),
            "log_date": utc_date("logged_at"),
        }
        upsert(
            outcomes_table,
            labelled_df.withColumns(outcome_columns),
            ["prediction_id"],
            batch=batch,
        )

    predictions_df = read_stream(
        spark, predictions, schemas.INFERENCE_LOG_SCHEMA
    ).select(*_PREDICTION_COLUMNS)
    purchases_df = filter_events(
        read_stream(spark, events, schemas.SILVER_EVENTS_SCHEMA), schemas.PURCHASE
    )
    combined_df = predictions_df.unionByName(
        purchases_df.select("session_id", "event_timestamp"), allowMissingColumns=True
    )
    return for_each_batch(combined_df, label_batch, checkpoint, every)


def _read_online_features(
    spark: SparkSession, view: FeatureView, requests_df: DataFrame
) -> DataFrame:
    """Read only the online table buckets needed for the requests. External plain Parquet is read in full."""
    path = view.location("online")
    if "buckets" in VersionedTable(spark, path).notes:
        return OnlineTable(spark, path, view).read(for_entities_of=requests_df)
    return read_table(spark, path, view.schema)
