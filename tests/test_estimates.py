"""Test that approximate queries match the exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from cartsignal import schemas
from cartsignal.functions.times import DAY
from cartsignal.operators.profiles import estimate_active_entities, profile_columns
from cartsignal.plans import evaluation, monitoring, rollout, training
from tests.support import (
    collect_dicts,
    compute_expected_cdf_distances,
    make_event,
    frame,
    collect_sorted_tuples,
)


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def table(data_dir, name) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def filter_finite(values: pd.Series) -> np.ndarray:
    return values[np.isfinite(values)].to_numpy(float)


def assert_quantiles(row, values, *percentiles):
    for percentile in percentiles:
        estimate = row[f"p{percentile:02d}"]
        assert estimate in values
        assert (
            np.mean(values < estimate) - 0.005
            <= percentile / 100
            <= np.mean(values <= estimate) + 0.005
        )


def test_daily_auc(spark, data_dir):
    log_df = table(data_dir, "inference_log").query(
        "converted in (0, 1) and 0 <= propensity <= 1"
    )
    groups = dict(
        list(
            log_df.groupby(
                [log_df.logged_at.dt.date, log_df.variant_name.fillna("unknown")]
            )
        )
    )
    for row in collect_dicts(evaluation.approx_daily_auc(spark, data_dir)):
        group_df = groups.pop((row["log_date"], row["variant_name"]))
        score_diffs = np.subtract.outer(
            *(
                group_df.propensity[group_df.converted == label].to_numpy()
                for label in (1, 0)
            )
        )
        assert (row["n_positive"], row["n_negative"]) == score_diffs.shape
        if score_diffs.size:
            assert (
                np.mean(score_diffs > 0.001)
                <= row["auc"]
                <= np.mean(score_diffs >= -0.001)
            )
        else:
            assert row["auc"] is None
    assert not groups


def test_daily_numeric_drift(spark, data_dir):
    baseline_df = table(data_dir, "model_examples").query("subset == 'train'")
    log_df = table(data_dir, "inference_log")
    rows = collect_dicts(monitoring.approx_numeric_drift(spark, data_dir))
    assert len(rows) == 7 * log_df.logged_at.dt.date.nunique()
    for row in rows:
        baseline_values, current_values = (
            filter_finite(df[row["column_name"]])
            for df in (baseline_df, log_df[log_df.logged_at.dt.date == row["log_date"]])
        )
        assert (row["n_baseline"], row["n_current"]) == (
            len(baseline_values),
            len(current_values),
        )
        assert row["ks_estimate"] == (
            pytest.approx(
                compute_expected_cdf_distances(baseline_values, current_values)[0],
                abs=0.01,
            )
            if len(current_values)
            else None
        )


def test_training_profile(spark, data_dir):
    examples_df = table(data_dir, "model_examples").query("subset == 'train'")
    rows = collect_dicts(training.training_data_profile(spark, data_dir))
    assert [row["column_name"] for row in rows] == [
        *schemas.MODEL_INPUTS,
        "propensity",
        "target",
    ]
    for row in rows:
        values = filter_finite(examples_df[row["column_name"]])
        assert (row["n"], row["n_missing"]) == (
            len(values),
            len(examples_df) - len(values),
        )
        assert (row["min_value"], row["max_value"], row["mean_value"]) == pytest.approx(
            (values.min(), values.max(), values.mean())
        )
        assert row["n_distinct"] == pytest.approx(len(set(values)), rel=0.05)
        assert_quantiles(row, values, 5, 50, 95)


def test_column_without_finite_values_has_empty_profile(spark):
    profile_df = profile_columns(
        frame(spark, "x double", [(None,), (np.nan,), (-np.inf,)]), ["x"]
    )
    assert collect_sorted_tuples(profile_df) == [("x", 0, 3, *[None] * 6, 0)]


def test_active_entities(spark, data_dir):
    events_df = table(data_dir, "silver_events")
    event_dates = events_df.event_timestamp.dt.date
    rows = collect_dicts(monitoring.approx_daily_entities(spark, data_dir))
    assert {
        row["event_date"]: row["n_events"] for row in rows
    } == event_dates.value_counts().to_dict()
    for row in rows:
        for column_name, ids, window_days in (
            ("users_90d", events_df.user_id, 90),
            ("sessions_2d", events_df.session_id, 2),
        ):
            exact_count = ids[
                event_dates.between(
                    row["event_date"] - (window_days - 1) * DAY, row["event_date"]
                )
            ].nunique()
            assert row[column_name] == pytest.approx(exact_count, rel=0.05)


def test_active_entities_counts_empty_ids_and_ignores_null_ids(spark):
    events_df = frame(spark, schemas.SILVER_EVENTS_SCHEMA, [make_event(session="")])
    assert collect_sorted_tuples(
        estimate_active_entities(events_df), "users_90d", "sessions_2d"
    ) == [(0, 1)]


def test_latency_percentiles(spark, data_dir):
    metrics_df = (
        table(data_dir, "endpoint_metrics")
        .query("metric_name == 'ModelLatency'")
        .dropna()
    )
    groups = dict(
        list(metrics_df.groupby(["endpoint_name", "variant_name"]).metric_value)
    )
    for row in collect_dicts(rollout.variant_latency_percentiles(spark, data_dir)):
        values = filter_finite(groups.pop((row["endpoint_name"], row["variant_name"])))
        assert (row["n"], row["max_latency"]) == (len(values), values.max())
        assert_quantiles(row, values, 50, 95, 99)
    assert not groups


def test_lateness_percentiles(spark, data_dir):
    events_df = table(data_dir, "silver_events")
    delay_seconds = (
        (events_df.server_timestamp - events_df.event_timestamp)
        // pd.Timedelta(microseconds=1)
        / 1e6
    )
    groups = dict(list(delay_seconds.groupby(events_df.server_timestamp.dt.date)))
    for row in collect_dicts(monitoring.event_lateness_percentiles(spark, data_dir)):
        values = filter_finite(groups.pop(row["arrival_date"]))
        assert (row["n"], row["n_early"], row["n_over_hour"]) == (
            len(values),
            sum(values < 0),
            sum(values > 3600),
        )
        assert_quantiles(row, values, 50, 95, 99)
    assert not groups
