"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, preserving all its values, including nulls.

    Uses an aggregate instead of a window so that each task shuffles only one candidate row for a skewed key.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_newest")
    )
    return latest.select(*key_cols, "_newest.*").select(*df.columns)
