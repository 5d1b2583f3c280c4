import math

import pytest
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.functions.times import HOUR
from cartsignal.jobs.rollout import analyse_experiments
from cartsignal.operators import canary, experiments
from cartsignal.sources.tables import read_table
from cartsignal.streaming.monitors import monitor_canary
from tests.support import (
    START_TIME,
    at,
    append_parquet_file,
    frame,
    collect_sorted_tuples,
)

RESULTS_SCHEMA = "variant_name string, converted int"


def run_variant_comparison(spark, champion, challenger):
    """Compare the champion and challenger variants, each given as (conversions, users)."""
    rows = [
        (variant, int(user < conversions))
        for variant, (conversions, users) in {
            "champion": champion,
            "challenger": challenger,
        }.items()
        for user in range(users)
    ]
    return experiments.compare_arms(
        frame(
            spark,
            RESULTS_SCHEMA,
            [*rows, ("Champion", 1), ("champion", None), (None, 1)],
        )
    ).first()


def make_metric_rows(
    endpoint, timestamp, champion_latency, challenger_latency, challenger_errors
):
    return [
        (endpoint, "champion", canary.LATENCY_METRIC, timestamp, champion_latency),
        (endpoint, "challenger", canary.LATENCY_METRIC, timestamp, challenger_latency),
        (endpoint, "challenger", canary.ERRORS_METRIC, timestamp, challenger_errors),
    ]


def test_welch_t_test_matches_known_values_and_is_symmetric(spark):
    row = run_variant_comparison(spark, (10, 100), (25, 100))
    swapped = run_variant_comparison(spark, (25, 100), (10, 100))
    assert (
        row.lift,
        row.t_statistic,
        row.degrees_of_freedom,
        row.p_value,
    ) == pytest.approx((1.5, 2.833201, 176.243173, 0.005146), abs=1e-6)
    assert (row.winner, swapped.winner, swapped.p_value) == (
        "challenger",
        "champion",
        row.p_value,
    )


@pytest.mark.parametrize("arms", [((0, 5), (5, 5)), ((1, 1), (2, 5)), ((0, 0), (2, 5))])
def test_t_test_is_skipped_for_zero_variance_or_insufficient_samples(spark, arms):
    row = run_variant_comparison(spark, *arms)
    assert (
        row.t_statistic,
        row.degrees_of_freedom,
        row.p_value,
        row.significant,
        row.winner,
    ) == (None, None, None, False, None)


def test_rejects_results_missing_required_column(spark, work):
    with pytest.raises(ValueError, match="lacks the column.*converted"):
        analyse_experiments(
            spark, append_parquet_file(work, "user_id string, variant_name string", [])
        )


def test_increasing_weight_only_reassigns_keys_to_challenger(spark):
    challenger_flags = [
        (experiments.assign_variant("id", weight) == "challenger").cast("int")
        for weight in (0, 10, 50, 100)
    ]
    shares = dict(
        spark.range(20_000)
        .groupBy(F.concat(*challenger_flags))
        .agg(F.count("*") / 20_000)
        .collect()
    )
    assert shares == pytest.approx({"0111": 0.1, "0011": 0.4, "0001": 0.5}, abs=0.012)


def test_canary_uses_latest_minute_and_inclusive_thresholds(spark):
    last_minute = at(minutes=14)
    rows = [
        *make_metric_rows("on the limit", last_minute, 100, 110, 0.01),
        *make_metric_rows("slow", START_TIME, 100, 111, 0),
        *make_metric_rows("slow", last_minute, math.nan, None, math.inf),
        *make_metric_rows("faulty", last_minute, 100, 100, 0.02),
        *make_metric_rows("recovered", START_TIME, 100, 900, 1),
        *make_metric_rows("recovered", last_minute, 100, 100, 0),
        *make_metric_rows("silent", at(minutes=15), 100, 900, 1),
    ]
    metrics_df = frame(spark, schemas.ENDPOINT_METRICS_SCHEMA, rows)
    assert collect_sorted_tuples(
        canary.evaluate_canary_gate(metrics_df, at(minutes=15)),
        "endpoint_name",
        "healthy",
        "has_data",
    ) == [
        ("faulty", False, True),
        ("on the limit", True, True),
        ("recovered", True, True),
        ("silent", True, False),
        ("slow", False, True),
    ]
    selected_df = canary.evaluate_canary_gate(
        metrics_df, at(minutes=15), endpoints=["slow", "unheard of"]
    )
    assert collect_sorted_tuples(selected_df, "endpoint_name", "has_data") == [
        ("slow", True),
        ("unheard of", False),
    ]


@pytest.mark.parametrize(("lateness", "latency"), [(None, 150.0), (HOUR, 100.0)])
def test_late_metric_updates_canary_result_unless_lateness_is_bounded(
    spark, work, lateness, latency
):
    for rows in (
        make_metric_rows("web", START_TIME, 100, 100, 0),
        make_metric_rows("web", at(hours=5), 1, 1, 0),
        make_metric_rows("web", START_TIME, 100, 200, 0),
    ):
        stream_path = append_parquet_file(
            f"{work}/metrics", schemas.ENDPOINT_METRICS_SCHEMA, rows
        )
        monitor_canary(
            spark,
            stream_path,
            f"{work}/verdicts",
            f"{work}/checkpoint",
            lateness=lateness,
        ).awaitTermination()
    results = collect_sorted_tuples(
        read_table(spark, f"{work}/verdicts"), "window_end", "challenger_latency"
    )
    assert results[:15] == [(at(minutes=minute), latency) for minute in range(1, 16)]
    assert len(results) == 30
