"""Canary health checks per endpoint: the challenger's error rate and its latency relative to the champion."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.numbers import finite_or_null, is_finite
from cartsignal.functions.sketches import MAX_SKETCHES_TO_MERGE, percentiles
from cartsignal.functions.times import MINUTE, as_utc, timestamp_literal, period_start
from cartsignal.schemas import CHALLENGER, CHAMPION
from cartsignal.sources.frames import create_small_df

BAKE_PERIOD = timedelta(minutes=15)

# Metric names as the endpoints report them.
LATENCY_METRIC = "ModelLatency"
ERRORS_METRIC = "Invocation5XXErrors"

_SERIES_KEY_COLUMNS = ("endpoint_name", "variant_name", "metric_name")
_CANARY_METRICS = {
    "champion_latency": (CHAMPION, LATENCY_METRIC),
    "challenger_latency": (CHALLENGER, LATENCY_METRIC),
    "challenger_errors": (CHALLENGER, ERRORS_METRIC),
}

WINDOW_TOTALS_SCHEMA = ", ".join(
    [
        "endpoint_name string",
        "window_end timestamp",
        *(f"{name}_sum double, {name}_n bigint" for name in _CANARY_METRICS),
    ]
)


@dataclass(frozen=True)
class CanaryLimits:
    """Inclusive upper limits on the challenger-to-champion latency ratio and the challenger's error rate."""

    latency_factor: float = 1.10
    error_rate: float = 0.01

    def broken(self) -> Column:
        """Return whether a row's metrics exceed a limit. Null metrics never count as a breach."""
        latency_exceeded = F.col("challenger_latency") > self.latency_factor * F.col(
            "champion_latency"
        )
        return (
            latency_exceeded | (F.col("challenger_errors") > self.error_rate)
        ).eqNullSafe(True)


DEFAULT_LIMITS = CanaryLimits()


def metric_buckets(metrics: DataFrame) -> DataFrame:
    """Average each series' finite values in one-minute buckets and flag its latest bucket with ``is_latest``."""
    buckets = (
        metrics.filter(is_finite("metric_value"))
        .groupBy(*_SERIES_KEY_COLUMNS, period_start("ts", MINUTE).alias("bucket_start"))
        .agg(F.count("*").alias("n"), F.avg("metric_value").alias("mean_value"))
    )
    latest_bucket = F.max("bucket_start").over(Window.partitionBy(*_SERIES_KEY_COLUMNS))
    return buckets.withColumn("is_latest", F.col("bucket_start") == latest_bucket)


def evaluate_canary_gate(
    metrics: DataFrame,
    end: datetime,
    bake_period: timedelta = BAKE_PERIOD,
    endpoints: Sequence[str] | None = None,
    limits: CanaryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Evaluate endpoint health using the latest minute of each series in the bake period before ``end``.

    All endpoints are evaluated by default. Missing metrics are filled with 0, so a challenger that reports
    nothing is ``healthy``; check ``has_data`` to detect this case.
    """
    if endpoints is None:
        endpoint_names = metrics.select("endpoint_name")
    else:
        endpoint_names = create_small_df(
            metrics.sparkSession,
            [{"endpoint_name": name} for name in endpoints],
            "endpoint_name string",
        )
        metrics = metrics.filter(F.col("endpoint_name").isin(*endpoints))
    period_metrics = metrics.filter(
        (F.col("ts") >= timestamp_literal(as_utc(end) - bake_period))
        & (F.col("ts") < timestamp_literal(end))
    )
    latest_metrics = (
        metric_buckets(period_metrics)
        .filter("is_latest")
        .unionByName(endpoint_names, allowMissingColumns=True)
        .groupBy("endpoint_name")
        .agg(
            *[
                F.max(_value_for_metric(name, F.col("mean_value"))).alias(name)
                for name in _CANARY_METRICS
            ]
        )
    )
    return _with_health(latest_metrics, limits).select(
        "endpoint_name", *_CANARY_METRICS, "healthy", "has_data"
    )


def evaluate_bake_periods(
    metrics: DataFrame,
    bake_period: timedelta = BAKE_PERIOD,
    limits: CanaryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Evaluate each endpoint over tumbling windows of one bake period, counting the minutes that exceeded a limit."""
    periods = (
        _with_means(_minute_totals(metrics))
        .groupBy(
            "endpoint_name", period_start("minute", bake_period).alias("period_start")
        )
        .agg(
            *_rollup_aggregates(),
            F.count_if(limits.broken()).cast("int").alias("bad_minutes"),
        )
    )
    status = (
        F.when(limits.broken(), "unhealthy")
        .when(_has_data(), "healthy")
        .otherwise("no_data")
    )
    return _with_means(periods).select(
        "endpoint_name",
        "period_start",
        *_CANARY_METRICS,
        "bad_minutes",
        status.alias("status"),
    )


def trailing_totals(
    metrics: DataFrame, bake_period: timedelta = BAKE_PERIOD
) -> DataFrame:
    """Compute each metric's sum and count per endpoint over bake-period windows that slide by one minute."""
    sliding_window = partial(
        F.window,
        windowDuration=f"{bake_period // MINUTE} minutes",
        slideDuration="1 minute",
    )
    if metrics.isStreaming:
        # Streaming queries in update mode support only one aggregation.
        windows = metrics.groupBy("endpoint_name", sliding_window("ts")).agg(
            *_metric_aggregates()
        )
    else:
        windows = (
            _minute_totals(metrics)
            .groupBy("endpoint_name", sliding_window("minute"))
            .agg(*_rollup_aggregates())
        )
    return windows.withColumn("window_end", F.col("window.end")).drop("window")


def evaluate_trailing_windows(
    totals: DataFrame, limits: CanaryLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate endpoint health for each window from :func:`trailing_totals`."""
    health_df = _with_health(_with_means(totals), limits)
    return health_df.select(
        "endpoint_name", "window_end", *_CANARY_METRICS, "has_data", "healthy"
    )


def latency_percentiles(metrics: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency per endpoint and variant, with the exact count and maximum."""
    return (
        metrics.filter(
            (F.col("metric_name") == LATENCY_METRIC) & is_finite("metric_value")
        )
        .coalesce(MAX_SKETCHES_TO_MERGE)
        .groupBy("endpoint_name", "variant_name")
        .agg(
            F.count("*").alias("n"),
            F.max("metric_value").alias("max_latency"),
            percentiles("metric_value", (50, 95, 99)).alias("latency"),
        )
        .select("endpoint_name", "variant_name", "n", "max_latency", "latency.*")
    )


def _value_for_metric(name: str, value: Column) -> Column:
    variant, metric = _CANARY_METRICS[name]
    return F.when(
        (F.col("variant_name") == variant) & (F.col("metric_name") == metric), value
    )


def _metric_aggregates() -> list[Column]:
    return [
        agg_func(_value_for_metric(name, finite_or_null("metric_value"))).alias(
            f"{name}_{suffix}"
        )
        for name in _CANARY_METRICS
        for suffix, agg_func in (("sum", F.sum), ("n", F.count))
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum(f"{name}_{suffix}").alias(f"{name}_{suffix}")
        for name in _CANARY_METRICS
        for suffix in ("sum", "n")
    ]


def _minute_totals(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy(
        "endpoint_name", period_start("ts", MINUTE).alias("minute")
    ).agg(*_metric_aggregates())


def _with_means(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: F.try_divide(f"{name}_sum", f"{name}_n") for name in _CANARY_METRICS}
    )


def _has_data() -> Column:
    return F.least(*[F.col(name).isNotNull() for name in _CANARY_METRICS])


def _with_health(metrics: DataFrame, limits: CanaryLimits) -> DataFrame:
    filled = metrics.withColumn("has_data", _has_data()).fillna(
        0.0, list(_CANARY_METRICS)
    )
    return filled.withColumn("healthy", ~limits.broken())
