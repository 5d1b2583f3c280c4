import pyarrow as pa
from pyspark.sql import functions as F

from cartsignal.llm.batches import coalesce_batches
from cartsignal.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    configure_arrow_batch_size,
)

TEXT_BYTES = 100_000


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    @F.arrow_udf("long")
    def batch_size_udf(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    docs = spark.range(200, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), TEXT_BYTES, "x").alias("text")
    )
    docs = configure_arrow_batch_size(docs)
    for sizes_df in (
        docs.mapInArrow(measure_batch_sizes, "size long"),
        docs.select(batch_size_udf("text").alias("size")),
    ):
        assert sizes_df.agg(F.max("size")).first()[0] < BATCH_BYTES + 2 * TEXT_BYTES


def test_preserves_user_configured_batch_size(spark, configure):
    configure(BATCH_BYTES_SETTING, "32m")
    configure_arrow_batch_size(spark.range(1))
    assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_coalesce_batches_preserves_rows_and_order():
    batches = [pa.record_batch({"number": [number]}) for number in range(5)]
    coalesced = coalesce_batches(iter(batches), 2 * batches[0].nbytes)
    assert [batch["number"].to_pylist() for batch in coalesced] == [[0, 1], [2, 3], [4]]
    assert list(coalesce_batches(iter([]), 1)) == []
