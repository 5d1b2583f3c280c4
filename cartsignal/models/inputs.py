"""Training data preparation: filtering, validation splits and feature assembly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.hashing import hash_fraction
from cartsignal.functions.numbers import is_binary, nan_to_null
from cartsignal.schemas import MODEL_INPUTS
from cartsignal.sources.scratch import materialize

TRAIN, TEST = "train", "test"


def filter_subset(examples: DataFrame, name: str) -> DataFrame:
    """Filter examples to the named subset. Return all rows if there is no ``subset`` column."""
    return (
        examples.filter(F.col("subset") == name)
        if "subset" in examples.columns
        else examples
    )


def filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.filter(is_binary("target"))


def with_validation_flag(
    examples: DataFrame, key: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``is_validation`` using a deterministic, unstratified hash split on ``key``."""
    return examples.withColumn(
        "is_validation", hash_fraction(key, f"validation-{seed}") < fraction
    )


def with_random_validation_flag(
    examples: DataFrame, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``is_validation`` to rows without a key using a random split.

    Duplicate rows are assigned independently, and each split gets at least one row. The random values are
    materialized so that a task retry cannot move a row to the other split.
    """
    random_df = materialize(
        examples.withColumn("_draw", F.rand(seed)), "validation-draws"
    )
    lowest, highest = random_df.agg(F.min("_draw"), F.max("_draw")).first()
    draw = F.col("_draw")
    return random_df.withColumn(
        "is_validation", ((draw < fraction) | (draw == lowest)) & (draw != highest)
    ).drop("_draw")


def model_matrix(
    examples: DataFrame,
    keep_columns: Sequence[str],
    features: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Assemble a dense ``features`` array with missing values imputed as 0, an ``is_missing`` mask and ``label``."""
    values = [nan_to_null(F.col(name)) for name in features]
    return examples.select(
        *keep_columns,
        F.array(*map(F.zeroifnull, values)).alias("features"),
        F.array(*[value.isNull() for value in values]).alias("is_missing"),
        F.col("target").alias("label"),
    )
