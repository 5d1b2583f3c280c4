"""Table write patterns: atomic overwrite, upsert by key, and deduplicated append."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.times import utc_date
from cartsignal.operators.latest import latest_per_key
from cartsignal.sources.frames import (
    as_struct,
    cached,
    cluster_for_write,
    prefilter_by_join_keys,
)
from cartsignal.sources.tables import (
    AppendedTable,
    MicroBatch,
    Published,
    VersionedTable,
    read_dated,
)
from cartsignal.views import FeatureView

ONLINE_BUCKETS_CONF = "spark.cartsignal.onlineBuckets"


def read_history(spark: SparkSession, view: FeatureView) -> DataFrame:
    return read_dated(spark, view.location("history"), view.schema)


def publish(
    df: DataFrame,
    path: str,
    validate: Callable[[DataFrame], None] | None = None,
    notes: Mapping | None = None,
) -> Published:
    """Atomically overwrite a table with a single plain Parquet directory.

    If the write or ``validate`` fails, the previous version remains current.
    """
    table = VersionedTable(df.sparkSession, path)
    staged = table.stage(df)
    staged_df = staged.read()
    if validate:
        validate(staged_df)
    table.commit(staged, replace_all=True, notes=notes)
    return Published(table.folder, staged_df, table.notes)


def upsert(
    table: VersionedTable,
    updates_df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str | Column] = (),
    batch: MicroBatch | None = None,
    notes: Mapping | None = None,
) -> None:
    """Upsert rows, keeping the one with the highest ``order_by`` value per key. Ties go to the latest write.

    The key must determine the partition. Only partitions present in ``updates_df`` are read and rewritten,
    sorted by key. Replayed micro-batches are skipped.
    """

    def with_rank(df: DataFrame, is_new: bool) -> DataFrame:
        return df.withColumn(
            "_rank", F.struct(*order_by, F.lit(is_new).alias("is_new"))
        )

    def deduplicate_and_commit(candidates_df: DataFrame) -> None:
        latest_df = latest_per_key(candidates_df, key_columns, ["_rank"]).drop("_rank")
        if table.partition_by:
            latest_df = cluster_for_write(
                latest_df, table.partition_by
            ).sortWithinPartitions(table.partition_by, *key_columns)
        table.commit(table.stage(latest_df, cluster=False), batch=batch, notes=notes)

    if table.has_applied(batch):
        return
    if not table.partitions:
        deduplicate_and_commit(with_rank(updates_df, True))
        return
    with cached(updates_df):
        existing_df = table.read(
            get_partition_values(updates_df, table.partition_by)
            if table.partition_by
            else None
        )
        deduplicate_and_commit(
            with_rank(existing_df, False).unionByName(with_rank(updates_df, True))
        )


def get_partition_values(df: DataFrame, partition_column: Column | str) -> set[str]:
    """Return the distinct values of a partition column as strings, the form tables use to identify partitions."""
    return {
        row[0]
        for row in df.select(partition_column)
        .toDF("value")
        .distinct()
        .selectExpr("string(value)")
        .collect()
    }


def distinct_dates(
    df: DataFrame, date_column: Column | str, before: int = 0, after: int = 0
) -> set[str]:
    """Return the dates in ``df``, each padded by ``before`` and ``after`` days, as partition values.

    There is at most one value per calendar day, so the result is safe to collect.
    """
    dates_df = df.select(date_column).toDF("day").distinct()
    padded_df = dates_df.select(
        F.explode(
            F.sequence(F.date_sub("day", before), F.date_add("day", after))
        ).alias("day")
    )
    return {row[0] for row in padded_df.select(F.col("day").cast("string")).collect()}


def read_event_dates(table: AppendedTable, dates: set[str]) -> DataFrame:
    return table.read().filter(F.col("event_date").cast("string").isin(sorted(dates)))


def insert_if_absent(
    table: AppendedTable, df: DataFrame, key_columns: Sequence[str], batch: MicroBatch
) -> None:
    """Append rows whose key is not already in a table partitioned by event date.

    Keys must be unique within ``df`` and must determine the event date. Duplicates are then detected no matter
    how late they arrive, while only the date partitions of the incoming rows are scanned.
    """
    if table.is_unwritten:
        table.append(df, batch)
        return
    with cached(df.withColumn("_identity", F.struct(*key_columns))) as incoming_df:
        existing_df = read_event_dates(
            table, distinct_dates(incoming_df, utc_date("event_timestamp"))
        )
        existing_keys_df = prefilter_by_join_keys(
            existing_df.select(F.struct(*key_columns).alias("_identity")),
            incoming_df,
            "_identity",
        ).distinct()
        table.append(
            incoming_df.join(existing_keys_df, "_identity", "left_anti"), batch
        )


class OnlineTable:
    """Online store for a feature view, holding the current row per entity, hash-bucketed by entity key.

    Lookups and updates only access the buckets of the entities involved. The bucket count is fixed at table creation
    from ``spark.cartsignal.onlineBuckets``, defaulting to the number of shuffle partitions. All writers share this
    layout, but each applies its own conflict resolution rule.
    """

    def __init__(self, spark: SparkSession, path: str, view: FeatureView):
        self._view = view
        self._columns = as_struct(view.schema).names
        self._table = VersionedTable(
            spark,
            path,
            f"{view.schema}, _owner string, _bucket int",
            partition_by="_bucket",
        )
        configured_buckets = spark.conf.get(
            ONLINE_BUCKETS_CONF, spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._layout = {
            "buckets": self._table.notes.get("buckets", int(configured_buckets))
        }
        self._bucket = F.pmod(
            F.xxhash64(view.entity), F.lit(self._layout["buckets"])
        ).cast("int")

    @property
    def notes(self) -> Mapping:
        return self._table.notes

    def declare(self) -> "OnlineTable":
        self._table.declare(self._layout)
        return self

    def read(self, for_entities_of: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the buckets that the entities in ``for_entities_of`` hash to."""
        buckets = (
            None
            if for_entities_of is None
            else get_partition_values(for_entities_of, self._bucket)
        )
        return self._table.read(buckets).select(*self._columns)

    def overwrite(self, df: DataFrame) -> None:
        entity = self._view.entity
        latest_df = self._laid_out(
            latest_per_key(df.select(*self._columns), [entity], self._view.online_order)
        )
        sorted_df = cluster_for_write(latest_df, "_bucket").sortWithinPartitions(
            "_bucket", entity
        )
        self._table.commit(
            self._table.stage(sorted_df, cluster=False),
            replace_all=True,
            notes=self._layout,
        )

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Upsert rows, keeping the latest per entity according to the view's ``online_order``."""
        notes = self._layout | dict(notes or {})
        upsert(
            self._table,
            self._laid_out(df),
            [self._view.entity],
            self._view.online_order,
            batch,
            notes,
        )

    def take_over(self, df: DataFrame, batch: MicroBatch) -> None:
        """Upsert a streaming query's rows, giving them precedence over rows from other writers.

        Among rows from the same query, the one with the latest ``event_timestamp`` is kept.
        """
        order_by = [
            F.col("_owner").eqNullSafe(batch.query_id).alias("is_own"),
            "event_timestamp",
        ]
        upsert(
            self._table,
            self._laid_out(df, batch.query_id),
            [self._view.entity],
            order_by,
            batch,
            self._layout,
        )

    def _laid_out(self, df: DataFrame, owner: str | None = None) -> DataFrame:
        return df.select(
            *self._columns,
            F.lit(owner).cast("string").alias("_owner"),
            self._bucket.alias("_bucket"),
        )
