import math
import random

import pytest

from cartsignal.operators import metrics
from tests.support import (
    assert_same_rows,
    compute_expected_auc,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)

SCORED_SCHEMA = "score double, label int"


def test_log_loss_and_auc_match_known_values(spark):
    scored = frame(
        spark, SCORED_SCHEMA, [(0.1, 0), (0.4, 0), (0.4, 1), (0.35, 1), (0.8, 1)]
    )
    assert metrics.log_loss(scored).first()["log_loss"] == pytest.approx(
        0.561089, abs=1e-6
    )
    assert collect_sorted_tuples(metrics.roc_auc(scored)) == [(3, 2, 0.75)]


def test_log_loss_is_ln_2_at_chance_and_clips_extreme_scores(spark):
    assert metrics.log_loss(frame(spark, SCORED_SCHEMA, [(0.5, 0), (0.5, 1)])).first()[
        "log_loss"
    ] == pytest.approx(math.log(2))
    assert metrics.log_loss(frame(spark, SCORED_SCHEMA, [(0.0, 1)])).first()[
        "log_loss"
    ] == pytest.approx(-math.log(1e-15))


def test_range_partitioned_auc_matches_pairwise_reference(spark, as_if_large):
    as_if_large(10)
    rng = random.Random(11)
    groups = {
        "tied": [(round(rng.random(), 1), rng.randint(0, 1)) for _ in range(300)],
        "narrow": [(0.5 + rng.random() * 1e-12, rng.randint(0, 1)) for _ in range(300)],
        None: [(rng.gauss(0, 1e9), rng.randint(0, 1)) for _ in range(300)],
        "constant": [(0.0, 0), (-0.0, 1)],
        "one class": [(0.2, 1), (0.3, 1)],
    }
    scored = frame(
        spark,
        f"name string, {SCORED_SCHEMA}",
        [(name, *row) for name, rows in groups.items() for row in rows],
    )
    assert_same_rows(
        collect_sorted_tuples(metrics.roc_auc(scored, ["name"]), "name", "auc"),
        [(name, compute_expected_auc(rows)) for name, rows in groups.items()],
    )


def test_auc_shuffles_distinct_scores_once_after_aggregation(spark):
    plan = get_physical_plan(
        metrics.roc_auc(
            frame(spark, f"name string, {SCORED_SCHEMA}", [("a", 0.5, 1)] * 9), ["name"]
        )
    )
    assert (plan.count("Exchange"), plan.count("Exchange rangepartitioning")) == (3, 1)


def test_auc_pair_counts_beyond_bigint_range_do_not_overflow(spark):
    counts = frame(
        spark,
        "score double, n_positive bigint, n_negative bigint",
        [(0.1, 0, 10**12), (0.9, 10**12, 10**12)],
    )
    assert metrics.auc_from_counts(counts, []).first()["auc"] == 0.75


def test_sliced_auc_handles_overlapping_failed_and_skipped_slices(spark):
    rows = [(0.9, 1, "a"), (0.1, 0, "a"), (0.4, 1, "b"), (0.6, 0, "b"), (0.0, 0, None)]
    slices = {
        "a": "kind = 'a'",
        "b": "kind = 'b'",
        "all": "true",
        "unnamed": "kind IS NULL",
        "none": "false",
    }
    assert collect_sorted_tuples(
        metrics.sliced_auc(
            frame(spark, f"{SCORED_SCHEMA}, kind string", rows), slices=slices
        ),
        "slice_name",
        "n",
        "status",
    ) == [
        ("a", 2, "passed"),
        ("all", 5, "passed"),
        ("b", 2, "failed"),
        ("none", 0, "skipped"),
        ("unnamed", 1, "skipped"),
    ]
