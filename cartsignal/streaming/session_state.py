"""Session state that handles arbitrarily late events without loading a whole session into one task.

Spark's state store needs a watermark to evict a key, and then drops events older than that watermark. This module
instead stores session window summaries in a table partitioned by each window's start and end day. A batch reads only
the partitions within the inactivity gap of its events. Inactive windows therefore leave the working set without a
timer or cleanup job: they are never read or written again, unless a late event is close enough to merge with them.
"""

from collections.abc import Callable, Iterable
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.times import DAY, to_micros, period_number
from cartsignal.operators import stretches
from cartsignal.sources import files
from cartsignal.sources.frames import (
    cached,
    cluster_for_write,
    prefilter_by_join_keys,
    create_small_df,
)
from cartsignal.sources.tables import MicroBatch, VersionedTable

# Callback that receives the summaries of all partitions rewritten by a batch.
AfterCommit = Callable[[DataFrame, MicroBatch], None]


class SessionState:
    """Session windows for all sessions, stored alongside the query's checkpoint. Days are UTC epoch days."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        idle_limit: timedelta = stretches.INACTIVITY_GAP,
    ):
        self._spark = spark
        schema = f"{stretches.SUMMARY_SCHEMA}, batch_id bigint, days string"
        self._summaries = VersionedTable(
            spark, f"{path}/stretches", schema, partition_by="days"
        )
        self._products = f"{path}/products"
        self._idle_limit = idle_limit

    @property
    def latest_event(self) -> int:
        """The maximum event time processed so far, in microseconds."""
        return self._summaries.notes["latest_event"]

    def last_days(self, changed_only: bool = False) -> set[int]:
        """Return the end days of all windows, or only the days where the last batch added or removed a window."""
        partitions = (
            self._summaries.notes["changed"]
            if changed_only
            else self._summaries.partitions
        )
        return {_parse_day_range(name)[1] for name in partitions}

    def ending_on(
        self, days: set[int], rewritten: DataFrame | None = None
    ) -> DataFrame:
        """Return the features of the session windows that end on the given days.

        If ``rewritten`` supplies the summaries rewritten by the last batch, only the other partitions are read.
        """
        partitions = {
            name
            for name in self._summaries.partitions
            if _parse_day_range(name)[1] in days
        }
        if rewritten is None:
            return stretches.session_window_features(self._summaries.read(partitions))
        changed = set(self._summaries.notes["changed"])
        updated = rewritten.filter(~F.col("days").isin(sorted(changed - partitions)))
        return stretches.session_window_features(
            updated.unionByName(self._summaries.read(partitions - changed))
        )

    def touched_by(self, last_batch: MicroBatch) -> DataFrame:
        """Return the features of the session windows that received an event in the last batch."""
        changed = self._summaries.read(self._summaries.notes["changed"])
        return stretches.session_window_features(
            changed.filter(F.col("batch_id") == last_batch.batch_id)
        )

    def take_in(
        self, events: DataFrame, batch: MicroBatch, then: AfterCommit | None = None
    ) -> bool:
        """Merge a micro-batch into the state idempotently and return whether it contained any events.

        For a non-empty batch, ``then`` runs on every call. Its summaries come from the cache, or the table on replay.
        """
        if self._summaries.has_applied(batch):
            if then:
                then(self._summaries.read(self._summaries.notes["changed"]), batch)
            return True
        with cached(
            stretches.preaggregate_events(events, self._idle_limit)
        ) as partial_aggs:
            bounds = F.unix_micros(F.min("started_at")), F.unix_micros(
                F.max("ended_at")
            )
            time_ranges = [
                row[1:]
                for row in partial_aggs.groupBy(period_number("started_at", DAY))
                .agg(*bounds)
                .collect()
            ]
            if time_ranges:
                existing = prefilter_by_join_keys(
                    self._summaries.read(self._in_reach(time_ranges)),
                    partial_aggs,
                    "session_id",
                )
                with cached(
                    stretches.merge_spans(existing, partial_aggs, self._idle_limit)
                ) as spans:
                    self._merge(
                        partial_aggs,
                        spans,
                        max(end for _, end in time_ranges),
                        batch,
                        then,
                    )
        return bool(time_ranges)

    def _in_reach(self, time_ranges: list[tuple[int, int]]) -> list[str]:
        """Return the partitions whose session windows could merge with events in the given time ranges."""
        gap_micros = to_micros(self._idle_limit)
        day_micros = to_micros(DAY)
        day_ranges = [
            ((start - gap_micros) // day_micros, (end + gap_micros) // day_micros)
            for start, end in time_ranges
        ]
        bounds = {name: _parse_day_range(name) for name in self._summaries.partitions}
        return [
            name
            for name, (start, end) in bounds.items()
            if any(lo <= end and start <= hi for lo, hi in day_ranges)
        ]

    def _merge(
        self,
        partial_aggs: DataFrame,
        spans: DataFrame,
        max_event_time: int,
        batch: MicroBatch,
        then: AfterCommit | None,
    ) -> None:
        is_existing = ~F.col("is_new")
        product_partitions, source_partitions, target_partitions = spans.agg(
            F.collect_set(F.when(is_existing, F.col("home"))),
            F.collect_set(
                F.when(is_existing, _day_range_key("started_at", "ended_at"))
            ),
            F.collect_set(_day_range_key("stretch.started_at", "stretch.ended_at")),
        ).first()
        changed = sorted({*source_partitions, *target_partitions})
        max_event_time = max(
            max_event_time, self._summaries.notes.get("latest_event", max_event_time)
        )
        metadata = {"changed": changed, "latest_event": max_event_time}

        stored = prefilter_by_join_keys(
            self._products_at(product_partitions), partial_aggs, "session_id"
        )
        product_rows = (
            partial_aggs.select(*stored.columns)
            .filter(F.col("product_id").isNotNull())
            .union(stored)
        )
        with cached(stretches.distinct_products(spans, product_rows)) as products:
            # Products are deduplicated, so rows left by a failed attempt do not affect the result.
            new_products = cluster_for_write(
                products.filter("NOT is_filed").drop("is_filed"), "home"
            )
            new_products.write.mode("append").partitionBy("home").parquet(
                self._products
            )
            updated = stretches.summarise_session_windows(spans, products).withColumns(
                {
                    "batch_id": F.lit(batch.batch_id).cast("long"),
                    "days": _day_range_key("started_at", "ended_at"),
                }
            )
            unchanged = self._summaries.read(changed).join(
                spans.filter(is_existing), ["session_id", "started_at"], "anti"
            )
            rewritten = _cluster_by_end_day(updated.unionByName(unchanged))
            with cached(rewritten) if then else nullcontext():
                staged = self._summaries.stage(rewritten, cluster=False)
                self._summaries.commit(
                    staged, replace_partitions=changed, batch=batch, notes=metadata
                )
                if then:
                    then(rewritten, batch)

    def _products_at(self, partitions: Iterable[str]) -> DataFrame:
        paths = [
            path
            for name in partitions
            if files.exists(self._spark, path := f"{self._products}/home={name}")
        ]
        if not paths:
            return create_small_df(self._spark, [], stretches.PRODUCT_SCHEMA)
        return (
            self._spark.read.schema(stretches.PRODUCT_SCHEMA)
            .option("basePath", self._products)
            .parquet(*paths)
        )


def _cluster_by_end_day(summaries: DataFrame) -> DataFrame:
    """Cluster rows by end day, which suits both the state table and a table partitioned by end day alone."""
    return cluster_for_write(
        summaries.withColumn("last_day", period_number("ended_at", DAY)), "last_day"
    ).drop("last_day")


def _day_range_key(start_col: str, end_col: str) -> Column:
    return F.concat_ws("_", period_number(start_col, DAY), period_number(end_col, DAY))


def _parse_day_range(partition_key: str) -> tuple[int, int]:
    start_day, end_day = partition_key.split("_")
    return int(start_day), int(end_day)
