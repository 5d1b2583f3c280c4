"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cartsignal.llm.batches import iter_chunk_slices, release_memory_after
from cartsignal.sources.frames import as_struct, column_named
from cartsignal.sources.scratch import materialize

MAX_BROADCAST_ROWS = 2_000_000

BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_MEASURE_BYTES = 512 << 10
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Takes a chunk of texts and returns a mapping from output field name to column values.
Measure = Callable[[pa.Array], Mapping]


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def configure_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a size is already configured.

    Spark's default suits short rows. A batch of documents takes tens of MB, and is held twice off-heap by the
    executor and once more by the Python worker.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return docs


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``. Otherwise Spark uses a shuffle join."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive). Handles special characters in column names."""
    excluded = {name.lower() for name in names}
    return [column_named(name) for name in df.columns if name.lower() not in excluded]


def measure_chunks(
    measure: Measure, texts: pa.Array, result_type: pa.StructType
) -> pa.StructArray:
    """Apply a measure to a batch of texts, chunk by chunk."""
    results = [pa.array([], result_type)]
    for chunk_slice in iter_chunk_slices(texts, _MEASURE_BYTES):
        values = measure(texts[chunk_slice])
        columns = [pa.array(values[field.name], field.type) for field in result_type]
        results.append(pa.StructArray.from_arrays(columns, fields=list(result_type)))
    return pa.concat_arrays(results)


def with_measures(
    docs: DataFrame, measure_factory: Callable[[], Measure], schema: str
) -> DataFrame:
    """Add or replace columns computed from ``text``. ``measure_factory`` is called once per task."""
    spark_schema = as_struct(schema)
    arrow_type = to_arrow_type(spark_schema)

    @F.arrow_udf(spark_schema)
    def measure_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = measure_factory()
        return release_memory_after(
            measure_chunks(measure, texts, arrow_type) for texts in batches
        )

    # Unlike a projection, a generator is not inlined into downstream filters, so the UDF runs once per row.
    return docs.select(
        *columns_except(docs, *spark_schema.names),
        F.inline(F.array(measure_udf("text"))),
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the lexicographically greatest ``text`` for each id."""
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    return (
        docs.groupBy("doc_id")
        .agg(F.max_by(F.struct(*columns_except(docs)), F.struct("text")).alias("row"))
        .select("row.*")
    )
