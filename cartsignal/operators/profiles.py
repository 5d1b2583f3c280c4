"""Single-pass statistics for capacity planning and tuning: column profiles, active entities and event lateness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.numbers import finite_or_null
from cartsignal.functions.sketches import (
    MAX_SKETCHES_TO_MERGE,
    distinct_sketch,
    percentiles,
)
from cartsignal.functions.times import HOUR, seconds_between, utc_date
from cartsignal.views import SESSION_VIEW, USER_VIEW, FeatureView


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column: exact counts, range and mean; approximate quantiles and distinct count."""

    def build_profile(name: str) -> Column:
        value = finite_or_null(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            percentiles(value, (5, 50, 95)).alias("quantiles"),
            F.hll_sketch_estimate(distinct_sketch(value)).alias("n_distinct"),
        )

    aggregated = df.coalesce(MAX_SKETCHES_TO_MERGE).agg(
        F.array(*map(build_profile, columns)).alias("profiles")
    )
    profiles = aggregated.select(F.inline_outer("profiles"))
    return profiles.select(
        *profiles.drop("quantiles", "n_distinct").columns, "quantiles.*", "n_distinct"
    )


def estimate_active_entities(
    events: DataFrame, views: Sequence[FeatureView] = (USER_VIEW, SESSION_VIEW)
) -> DataFrame:
    """Estimate the number of distinct entities with an event within each view's TTL, per UTC date.

    Events are pre-aggregated to one HLL sketch per date and view; only sketches are merged over the trailing window.
    """
    events = events.coalesce(MAX_SKETCHES_TO_MERGE)
    daily_sketches = events.groupBy(utc_date("event_timestamp").alias("seen_on")).agg(
        F.count("*").alias("n_events"),
        *[distinct_sketch(F.col(view.entity)).alias(view.name) for view in views],
    )
    age_days = F.col("age")
    return (
        daily_sketches.withColumn(
            "age",
            F.explode(
                F.sequence(F.lit(0), F.lit(max(view.ttl.days for view in views) - 1))
            ),
        )
        .groupBy(F.date_add("seen_on", age_days).alias("event_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("n_events"))).alias("n_events"),
            *[
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(age_days < view.ttl.days, F.col(view.name)))
                ).alias(f"{view.name}s_{view.ttl.days}d")
                for view in views
            ],
        )
        .filter(F.col("n_events").isNotNull())
    )


def event_lateness(events: DataFrame) -> DataFrame:
    """Summarise event arrival delay in seconds per UTC arrival date. A fast client clock can make it negative."""
    delay = seconds_between("event_timestamp", "server_timestamp")
    return (
        events.coalesce(MAX_SKETCHES_TO_MERGE)
        .groupBy(utc_date("server_timestamp").alias("arrival_date"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(delay < 0).alias("n_early"),
            F.count_if(delay > HOUR.total_seconds()).alias("n_over_hour"),
            percentiles(delay, (50, 95, 99)).alias("delay"),
        )
        .select("arrival_date", "n", "n_early", "n_over_hour", "delay.*")
    )
