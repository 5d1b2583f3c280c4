"""Utilities for creating, validating, filtering and partitioning DataFrames."""

import json
import math
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartsignal.functions.times import utc_date

_BROADCAST_THRESHOLD_BYTES = 10 << 20

# Spark uses only one or two tasks below this size. Use one per _BYTES_PER_TASK instead, up to defaultParallelism.
_SMALL_INPUT_BYTES = 32 << 20
_BYTES_PER_TASK = 32 << 10


def as_struct(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it starts no Python worker and has known size statistics."""
    struct = as_struct(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def require_columns(
    rows: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return the DataFrame unchanged, or raise a ``ValueError`` listing the missing columns."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(
            f"{dataset_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(rows.columns)}"
        )
    return rows


def array_literal(values: Sequence, data_type: str) -> Column:
    """Encode a long list as a single literal. ``lit`` would need one expression and one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def column_named(name: str) -> Column:
    """Reference a top-level column, escaping any special characters in its name."""
    return F.col(f"`{name.replace('`', '``')}`")


def date_hint_column(time_col: str) -> str:
    """Return the name of the date partition column that ``tables.read_dated`` exposes for a timestamp column."""
    return f"_date_of_{time_col}"


def filter_time_range(
    rows: DataFrame, time_col: str, start: Column | None, end: Column | None
) -> DataFrame:
    """Filter by optional, inclusive time bounds. Date hint columns are used for partition pruning, then dropped."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            rows = rows.where(compare(F.col(time_col), bound))
            if date_hint_column(time_col) in rows.columns:
                rows = rows.where(
                    compare(F.col(date_hint_column(time_col)), utc_date(bound))
                )
    return rows.drop(
        *[name for name in rows.columns if name.startswith(date_hint_column(""))]
    )


def repartition_if_small(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input before expensive per-row work. Streams need ``sized_like`` for a size estimate."""
    num_partitions = _small_input_partition_count(
        rows if sized_like is None else sized_like
    )
    return rows.repartition(num_partitions) if num_partitions > 1 else rows


def cluster_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by the partition column to avoid writing many small files or oversized ones."""
    # Rebalancing a small input would leave a single task writing every partition directory sequentially.
    num_partitions = _small_input_partition_count(rows)
    return (
        rows.repartition(num_partitions, partition_col)
        if num_partitions
        else rows.hint("rebalance", partition_col)
    )


def prefilter_by_join_keys(
    large_df: DataFrame, rows: DataFrame, join_key: str
) -> DataFrame:
    """Prefilter the large side with a broadcast semi join when ``rows`` is small, to avoid shuffling all of it."""
    if (
        estimate_size_bytes(rows)
        < _BROADCAST_THRESHOLD_BYTES
        < estimate_size_bytes(large_df)
    ):
        return large_df.join(
            F.broadcast(rows.select(join_key).distinct()), join_key, "left_semi"
        )
    return large_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is kept, so it can be recomputed after executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _small_input_partition_count(rows: DataFrame) -> int:
    size_bytes = estimate_size_bytes(rows)
    if size_bytes >= _SMALL_INPUT_BYTES:
        return 0
    return min(
        1 + size_bytes // _BYTES_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(rows: DataFrame) -> int | float:
    """Return the optimizer's size estimate, based on file sizes or cache statistics, without running a job."""
    return (
        math.inf
        if rows.isStreaming
        else int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
