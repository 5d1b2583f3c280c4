"""Detect skewed keys and distribute their rows across tasks.

A shared terminal or a crawler can account for a third of a table. Aggregations handle this through partial
aggregation before the shuffle, but windows and joins send all rows of a key to one task. Sampling determines
which keys to split and where. It affects only partitioning: results are the same for any sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.sources.frames import estimate_size_bytes, create_small_df

ROWS_PER_SLICE_CONF = "spark.cartsignal.rowsPerSlice"

SLICE_COL = "_slice"
IS_HOT_COL = "_crowded"
SALT_COL = "_lane"

_DEFAULT_ROWS_PER_SLICE = 125_000
_SAMPLES_PER_SLICE = 20

# The slice size increases if a table would need more slices than this. That bounds the sample, the split
# points and everything broadcast here, regardless of table size.
_MAX_SLICES = 100_000

# Used to estimate the row count from the input size without counting. Deliberately overestimates the count.
_MIN_BYTES_PER_ROW = 4


@dataclass(frozen=True)
class BusyKeys:
    """Skewed values of a key column, each with the split points that divide its rows into equal-sized slices."""

    key: str
    cuts: dict[object, list[int]]

    @classmethod
    def measure(cls, df: DataFrame, key: str, position: Column) -> "BusyKeys":
        """Detect skewed keys by sampling a bigint position, usually a timestamp. Null is treated as a regular key."""
        return detect_skewed_keys((df, [key], position))[key]

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def without_null(self) -> "BusyKeys":
        """Return a copy without the null key, for inputs whose null keys have been filtered out."""
        return BusyKeys(
            self.key,
            {value: splits for value, splits in self.cuts.items() if value is not None},
        )

    def only_busy(self, df: DataFrame) -> DataFrame:
        return (
            self._attach(df, dict.fromkeys(self.cuts, True), "boolean")
            .filter("_attached")
            .drop("_attached")
        )

    def with_slices(self, df: DataFrame, position_col: str) -> DataFrame:
        """Add ``SLICE_COL``, ``IS_HOT_COL`` and ``SALT_COL``.

        The slice index increases with position and is 0 for non-skewed keys. Duplicate rows cannot be split
        by position, so a position with enough rows to fill a slice gets its own hot slice, which is salted.
        """
        boundaries = self._edges()
        df = self._attach(df, boundaries, "array<bigint>").withColumn(
            SLICE_COL, F.lit(0)
        )
        # Unroll the binary search so that it stays in generated code.
        for bit in reversed(range(max(map(len, boundaries.values())).bit_length())):
            candidate_slice = F.col(SLICE_COL) + (1 << bit)
            boundary_reached = F.get("_attached", candidate_slice - 1) <= F.col(
                position_col
            )
            df = df.withColumn(
                SLICE_COL,
                F.when(boundary_reached, candidate_slice).otherwise(F.col(SLICE_COL)),
            )
        slice_width = F.get("_attached", F.col(SLICE_COL)) - F.get(
            "_attached", F.col(SLICE_COL) - 1
        )
        df = df.withColumn(IS_HOT_COL, slice_width.eqNullSafe(1)).drop("_attached")
        has_hot_slices = any(
            len(set(splits)) < len(splits) for splits in self.cuts.values()
        )
        # The salt blocks predicate pushdown, so only add it when needed.
        return df.withColumn(
            SALT_COL,
            F.when(F.col(IS_HOT_COL), _retry_safe_salt() if has_hot_slices else 0),
        )

    def all_slices(self, reference_df: DataFrame) -> DataFrame:
        """Return one row per slice of each skewed key."""
        last_slices = {
            value: len(boundaries) for value, boundaries in self._edges().items()
        }
        return self._frame(reference_df, last_slices, "int").select(
            F.col("_busy_key").alias(self.key),
            F.explode(F.sequence(F.lit(0), "_attached")).alias(SLICE_COL),
        )

    def left_join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left join to a lookup with one row per key, salting skewed keys and replicating their lookup row per salt."""
        if not self:
            return df.join(lookup, self.key, "left")
        salt_counts = {value: len(splits) + 1 for value, splits in self.cuts.items()}
        num_salts = F.coalesce("_attached", F.lit(1))
        df = self._attach(df, salt_counts, "int").withColumn(
            SALT_COL, _retry_safe_salt() % num_salts
        )
        lookup = self._attach(lookup, salt_counts, "int").withColumn(
            SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            df.drop("_attached")
            .join(lookup.drop("_attached"), [self.key, SALT_COL], "left")
            .drop(SALT_COL)
        )

    def _edges(self) -> dict[object, list[int]]:
        return {
            value: sorted(
                {
                    *splits,
                    *(
                        split + 1
                        for split, next_split in zip(splits, splits[1:])
                        if split == next_split
                    ),
                }
            )
            for value, splits in self.cuts.items()
        }

    def _frame(
        self, reference_df: DataFrame, values_by_key: dict, value_type: str
    ) -> DataFrame:
        return create_small_df(
            reference_df.sparkSession,
            [
                {"_busy_key": key, "_attached": value}
                for key, value in values_by_key.items()
            ],
            f"_busy_key {reference_df.schema[self.key].dataType.simpleString()}, _attached {value_type}",
        )

    def _attach(self, df: DataFrame, values_by_key: dict, value_type: str) -> DataFrame:
        lookup = F.broadcast(self._frame(df, values_by_key, value_type))
        return df.join(
            lookup, F.col(self.key).eqNullSafe(F.col("_busy_key")), "left"
        ).drop("_busy_key")


def detect_skewed_keys(
    *inputs: tuple[DataFrame, Sequence[str], Column]
) -> dict[str, BusyKeys]:
    """Detect skewed values in several key columns with one sampling pass over each input.

    Each input is ``(df, key_cols, position)``. Skew in a key column is measured across all inputs that list it.
    """
    splits_by_column = {key: {} for _, key_cols, _ in inputs for key in key_cols}
    combined, *other_dfs = [
        df.select(
            *key_cols,
            position.alias("_position"),
            F.lit(list(key_cols)).alias("_names"),
        )
        for df, key_cols, position in inputs
    ]
    for other_df in other_dfs:
        combined = combined.unionByName(other_df, allowMissingColumns=True)
    total_rows = (
        sum(estimate_size_bytes(df) for df, _, _ in inputs) // _MIN_BYTES_PER_ROW
    )
    configured_slice_size = combined.sparkSession.conf.get(
        ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE)
    )
    if total_rows > _MAX_SLICES * int(configured_slice_size):
        # Spark can greatly overestimate the size of a join, which would make the slices far too large.
        total_rows = combined.count()
    rows_per_slice = max(
        int(configured_slice_size), math.ceil(total_rows / _MAX_SLICES)
    )
    if splits_by_column and total_rows > 2 * rows_per_slice:
        # A key's sample holds about _MAX_SLICES * _SAMPLES_PER_SLICE positions at most, so one task can sort it.
        step = min(_SAMPLES_PER_SLICE, rows_per_slice)
        skewed_keys_df = (
            combined.sample(step / rows_per_slice, seed=0)
            .withColumn("_name", F.explode("_names"))
            .groupBy(
                "_name",
                *[
                    F.when(F.col("_name") == key, F.col(key)).alias(key)
                    for key in splits_by_column
                ],
            )
            .agg(F.sort_array(F.collect_list("_position")).alias("_positions"))
            .filter(F.size("_positions") > step)
            .withColumn(
                "_positions",
                F.filter(
                    "_positions", lambda _, index: (index > 0) & (index % step == 0)
                ),
            )
        )
        for row in skewed_keys_df.collect():
            key = row["_name"]
            splits_by_column[key][row[key]] = row["_positions"]
    return {
        key: BusyKeys(key, splits_by_value)
        for key, splits_by_value in splits_by_column.items()
    }


def _retry_safe_salt() -> Column:
    # Unlike a random number, a row's input partition ID is stable across task retries.
    return F.spark_partition_id()
