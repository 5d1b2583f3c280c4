"""Salted joins between rows and their per-key aggregates, for join keys that may be skewed.

Rows are salted by hashing another column. Each aggregate row stores a bitmask of the salts used by its key and is
replicated only for those salts, so a hot key is spread across many tasks and a rare key adds no replication overhead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.sources.frames import array_literal

SALT_MASK_COL = "_salts"

_NUM_SALTS = 64


def aggregate_with_salt_mask(
    df: DataFrame, key: str | list[str], salt_source_col: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate per key, adding ``SALT_MASK_COL`` for :func:`salted_join_totals`. Masks merge with ``bit_or``."""
    salt_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_source_col))
    )
    return df.groupBy(key).agg(*agg_exprs, salt_mask.alias(SALT_MASK_COL))


def salted_join_totals(
    df: DataFrame, totals: DataFrame, key: str | list[str], salt_source_col: str
) -> DataFrame:
    """Inner join rows to their per-key totals on the key and salt. Unmatched rows are dropped."""
    set_bits_by_byte = array_literal(
        [[bit for bit in range(8) if byte >> bit & 1] for byte in range(256)],
        "array<array<int>>",
    )
    mask_byte = F.call_function(
        "shiftright", F.col(SALT_MASK_COL), F.col("_lowest")
    ).bitwiseAND(255)
    replicated_totals = (
        totals.withColumn(
            "_lowest", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1), F.lit(8)))
        )
        .withColumn("_bit", F.explode(set_bits_by_byte[mask_byte]))
        .withColumn("_salt", F.col("_lowest") + F.col("_bit"))
        .drop(SALT_MASK_COL, "_lowest", "_bit")
    )
    join_keys = [key] if isinstance(key, str) else key
    return (
        df.withColumn("_salt", _salt(salt_source_col))
        .join(replicated_totals, [*join_keys, "_salt"])
        .drop("_salt")
    )


def with_totals(
    df: DataFrame, key: str | list[str], salt_source_col: str, *agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to each row, like a window but without shuffling all rows of a key to one task."""
    return salted_join_totals(
        df,
        aggregate_with_salt_mask(df, key, salt_source_col, *agg_exprs),
        key,
        salt_source_col,
    )


def _salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_NUM_SALTS)).cast("int")
