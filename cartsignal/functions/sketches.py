"""Fixed-size, mergeable sketches for approximate reporting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take 8 kB and give a standard error below 1%.
_REGISTER_BITS = 14
_QUANTILE_ACCURACY = 2000

# A single task merges each group's sketches, so large inputs are capped at this many partitions.
MAX_SKETCHES_TO_MERGE = 8192


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because Spark's sketch does not support doubles and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def percentiles(value: Column | str, percents: Sequence[int]) -> Column:
    """Compute approximate percentiles as a struct with fields such as ``p05``. Rank error is at most 0.05%."""
    quantiles = F.percentile_approx(
        value, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return F.struct(
        *[
            quantiles[index].alias(f"p{percent:02d}")
            for index, percent in enumerate(percents)
        ]
    )
