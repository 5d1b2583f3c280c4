"""Properties of the vectorised arithmetic that runs inside tasks, against the plainest way to compute it."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartsignal.models import kernels
from cartsignal.operators.step_functions import compare_with_baseline
from tests.support import compute_expected_cdf_distances

NUMBERS = st.integers(-3, 3).map(float)
INPUTS = NUMBERS | st.sampled_from([math.nan, math.inf, -math.inf])
TREES = st.recursive(
    NUMBERS,
    lambda below: st.tuples(
        st.sampled_from("xy"), NUMBERS, st.booleans(), below, below
    ),
)
SAMPLES = st.lists(NUMBERS | st.floats(1e-9, 1e12), min_size=1, max_size=30)

deterministic_settings = settings(deadline=None, derandomize=True)


def flatten_tree(tree, number=1) -> dict:
    if isinstance(tree, float):
        return {number: (None, None, None, tree)}
    *split, left, right = tree
    return (
        {number: (*split, None)}
        | flatten_tree(left, 2 * number)
        | flatten_tree(right, 2 * number + 1)
    )


def evaluate_tree(tree, row: dict) -> float:
    while not isinstance(tree, float):
        feature, threshold, missing_left, left, right = tree
        goes_left = (
            missing_left if math.isnan(row[feature]) else row[feature] <= threshold
        )
        tree = left if goes_left else right
    return tree


@deterministic_settings
@given(
    st.lists(TREES, max_size=3),
    st.lists(st.fixed_dictionaries({"x": INPUTS, "y": INPUTS}), min_size=1),
)
def test_scoring_a_batch_equals_walking_each_tree_for_each_row(trees, rows):
    inputs = {name: np.array([row[name] for row in rows]) for name in "xy"}
    margins = sum(
        kernels.margin_terms(
            (0.5, [flatten_tree(tree) for tree in trees]), inputs, len(rows)
        )
    )
    assert margins.tolist() == [
        0.5 + sum(evaluate_tree(tree, row) for tree in trees) for row in rows
    ]


@deterministic_settings
@given(SAMPLES, SAMPLES)
def test_distances_are_exact_and_symmetric(one, other):
    def compare(baseline, current):
        counts = [
            {"column_name": "x", "is_baseline": is_baseline, "value": value, "n": n}
            for is_baseline, values in ((True, baseline), (False, current))
            for value, n in Counter([*values, None]).items()
        ]
        (row,) = compare_with_baseline(
            pa.Table.from_pylist(counts), ["column_name"]
        ).to_pylist()
        return (
            row["ks_statistic"],
            row["wasserstein"],
            row["chi_square"],
            row["divergence"],
        )

    assert compare(one, other)[:2] == pytest.approx(
        compute_expected_cdf_distances(one, other)
    )
    assert compare(one, other) == pytest.approx(compare(other, one))
    assert compare(one, one) == (0, 0, 0, 0)
