import math
import random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from cartsignal import schemas
from cartsignal.jobs.monitoring import check_drift
from cartsignal.operators import drift
from cartsignal.operators.distributions import compare_numbers, estimate_ks
from cartsignal.sources.tables import read_table
from cartsignal.streaming.monitors import monitor_drift
from tests.support import (
    START_TIME,
    assert_same_rows,
    at,
    append_parquet_file,
    compute_expected_cdf_distances,
    failing_commit,
    frame,
    collect_sorted_tuples,
)


def column(spark, values, schema="x double"):
    return frame(spark, schema, [(value,) for value in values])


def test_numeric_drift_matches_known_values(spark):
    row = drift.numeric_drift(
        column(spark, range(1, 7)),
        column(spark, [*range(3, 9), None, math.nan, math.inf]),
        ["x"],
    ).first()
    assert (row.n_current, row.drifted) == (6, False)
    assert (
        row.ks_statistic,
        row.wasserstein,
        row.normalised_distance,
    ) == pytest.approx((1 / 3, 2, 1.171080))


def test_categorical_drift_matches_known_values(spark):
    baseline_df, current_df = (
        column(spark, "a" * a + "b" * b + "c" * c, "x string")
        for a, b, c in [(50, 30, 20), (30, 30, 40)]
    )
    row = drift.categorical_drift(baseline_df, current_df, ["x"]).first()
    assert (row.chi_square, row.p_value, row.js_distance) == pytest.approx(
        (11.666667, 0.002928, 0.172115), abs=1e-6
    )
    assert row.drifted


@pytest.mark.parametrize(
    ("baseline", "current", "expected"),
    [
        ("aa", "bbb", (2, 3, 2, 5.0, 0.025347318677, math.sqrt(math.log(2)), True)),
        ("aa", "a", (2, 1, 1, 0.0, 1.0, 0.0, False)),
        ("ab", [None], (2, 0, 2, None, None, None, None)),
        ("", "a", (0, 1, 1, None, None, None, None)),
        ("", "", (0, 0, 0, None, None, None, None)),
    ],
)
def test_categorical_drift_handles_disjoint_single_and_missing_categories(
    spark, baseline, current, expected
):
    input_dfs = (column(spark, values, "x string") for values in (baseline, current))
    assert_same_rows(
        collect_sorted_tuples(drift.categorical_drift(*input_dfs, ["x"])),
        [("x", *expected)],
    )


def test_target_drift_matches_known_values(spark):
    baseline_df, current_df = (
        frame(
            spark,
            "converted int, propensity double",
            [(int(i < n_positive), None) for i in range(100)],
        )
        for n_positive in (10, 25)
    )
    row = drift.target_drift(baseline_df, current_df).first()
    assert (row.z_statistic, row.p_value) == pytest.approx(
        (2.791453, 0.005247), abs=1e-6
    )
    assert row.propensity_ks is None


def test_distances_across_many_ranges_match_brute_force(spark, as_if_large):
    as_if_large(10)
    rng = random.Random(13)
    baseline = [round(rng.gauss(0, 3), 1) for _ in range(2000)]
    groups = {
        "itself": baseline,
        "alike": [rng.gauss(0, 3) for _ in range(60)],
        "wider": [float(round(rng.gauss(0, 9))) for _ in range(200)],
        "outliers": [-1e6, 0.0, 1e9],
        "one value": [0.3],
        "below": [-99.0, -98.0],
        None: [99.0],
    }
    input_dfs = column(spark, baseline), frame(
        spark,
        "name string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    exact = collect_sorted_tuples(
        compare_numbers(*input_dfs, ["x"], ["name"]),
        "name",
        "ks_statistic",
        "wasserstein",
    )
    assert_same_rows(
        exact,
        [
            (name, *compute_expected_cdf_distances(baseline, values))
            for name, values in groups.items()
        ],
    )
    assert ("itself", 0.0, 0.0) in exact
    estimated = collect_sorted_tuples(
        estimate_ks(*input_dfs, ["x"], ["name"]), "name", "ks_estimate"
    )
    assert [row[1] for row in estimated] == pytest.approx(
        [row[1] for row in exact], abs=0.01
    )


@pytest.mark.parametrize(
    ("rows", "methods"),
    [
        (1000, ["ks", "chi_square", "z", "chi_square"]),
        (1001, ["wasserstein", *["jensen_shannon"] * 3]),
    ],
)
def test_selects_drift_method_by_baseline_size_and_cardinality(spark, rows, methods):
    baseline_df = spark.range(rows).selectExpr(
        "id % 6 AS a",
        "id % 5 AS b",
        "id % 2 AS c",
        "string(id % 9) AS d",
        "id AS e",
        "id AS f",
    )
    current_df = baseline_df.withColumns(
        {"a": F.lit(0), "b": F.lit(0), "e": F.lit(None).cast("long")}
    ).drop("f")
    row = drift.dataset_drift(baseline_df, current_df, features="abcdef").first()
    assert [column_result.method for column_result in row["columns"]] == [
        *methods,
        None,
    ]
    assert (row.n_tested, row.drifted_features, row.dataset_drift) == (4, "a,b", True)


def test_check_drift_uses_half_open_time_range_and_reports_on_empty_input(spark, work):
    schema = "add_to_cart_count bigint, preferred_product_category string, logged_at timestamp"
    log_path = append_parquet_file(f"{work}/log", schema, [(1, "toys", START_TIME)] * 3)
    for bounds, n_rows, method in (
        ({"since": START_TIME}, 3, "z"),
        ({"before": START_TIME}, 0, None),
    ):
        report_df = check_drift(
            spark, log_path, log_path, f"{work}/reports", START_TIME.date(), **bounds
        ).report
        assert (
            collect_sorted_tuples(report_df, "n_rows", "method", "dataset_drift")
            == [(n_rows, method, False)] * 2
        )


def test_check_drift_flags_drift_writes_reports_by_date_and_propagates_errors(
    spark, work
):
    schema = "add_to_cart_count bigint, propensity double"
    baseline_path = append_parquet_file(
        f"{work}/baseline", schema, [(n % 3, 0.1) for n in range(60)]
    )
    for day, shift, should_pass in [(0, 5, False), (1, 5, False), (1, 0, True)]:
        production_path = append_parquet_file(
            f"{work}/production-{day}-{shift}",
            schema,
            [(n % 3 + shift, 0.9) for n in range(60)],
        )
        assert (
            check_drift(
                spark,
                baseline_path,
                production_path,
                f"{work}/reports",
                at(days=day).date(),
            ).passed
            == should_pass
        )
    assert collect_sorted_tuples(
        read_table(spark, f"{work}/reports")
        .select("run_date", "dataset_drift")
        .distinct()
    ) == [
        (START_TIME.date(), True),
        (at(days=1).date(), False),
    ]
    with pytest.raises(AnalysisException):
        check_drift(
            spark,
            baseline_path,
            f"{work}/nowhere",
            f"{work}/reports",
            START_TIME.date(),
        )


def test_drift_monitor_counts_late_rows_exactly_once_by_log_date(spark, work):
    def run_monitor(*rows):
        if rows:
            append_parquet_file(
                f"{work}/log",
                schemas.INFERENCE_LOG_SCHEMA,
                [
                    {"logged_at": logged_at, "device_type_mobile": is_mobile}
                    for logged_at, is_mobile in rows
                ],
            )
        monitor_drift(
            spark,
            f"{work}/log",
            baseline_path,
            f"{work}/figures",
            f"{work}/checkpoint",
            ["device_type_mobile"],
        ).awaitTermination()
        return collect_sorted_tuples(
            read_table(spark, f"{work}/figures"), "log_date", "n_current", "drifted"
        )

    baseline_path = append_parquet_file(
        f"{work}/baseline", "device_type_mobile int", [(0,), (1,)]
    )
    assert run_monitor((START_TIME, 1), (at(days=9), None)) == [
        (START_TIME.date(), 1, True),
        (at(days=9).date(), 0, None),
    ]
    with failing_commit(f"{work}/checkpoint/tally"), pytest.raises(
        StreamingQueryException
    ):
        run_monitor((START_TIME, 0))
    assert run_monitor() == [
        (START_TIME.date(), 2, False),
        (at(days=9).date(), 0, None),
    ]
