"""Propensity scoring for prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.models.ensemble import TreeEnsemble, scores, with_score
from cartsignal.operators import retrieval
from cartsignal.operators.experiments import assign_variant
from cartsignal.schemas import CHALLENGER, CHAMPION


def with_propensity(df: DataFrame, model: TreeEnsemble | None) -> DataFrame:
    """Add the model's ``run_id`` and its score as ``propensity``. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return df.limit(0).withColumns(
            {
                "run_id": F.lit(None).cast("string"),
                "propensity": F.lit(None).cast("double"),
            }
        )
    return with_score(df.withColumn("run_id", F.lit(model.run_id)), model, "propensity")


def score_point_in_time(
    requests: DataFrame, histories: retrieval.ViewTables, model: TreeEnsemble | None
) -> DataFrame:
    """Score requests using feature values as of each request's timestamp."""
    features_df = retrieval.point_in_time_join(requests, "request_timestamp", histories)
    return with_propensity(retrieval.with_device_flags(features_df), model)


def score_with_split(
    df: DataFrame,
    key: str,
    champion: TreeEnsemble | None,
    challenger: TreeEnsemble | None = None,
    challenger_weight: float = 0,
) -> DataFrame:
    """Route a percentage of the keys to the challenger, if any, and score each row with its assigned model."""
    if champion is None or challenger is None or challenger_weight == 0:
        return with_propensity(df.withColumn("variant_name", F.lit(CHAMPION)), champion)
    model_index = (F.col("variant_name") == CHALLENGER).cast("int")
    return df.withColumn(
        "variant_name", assign_variant(key, challenger_weight)
    ).withColumns(
        {
            "run_id": F.lit([champion.run_id, challenger.run_id])[model_index],
            "propensity": scores(df, [champion, challenger])[model_index],
        }
    )
