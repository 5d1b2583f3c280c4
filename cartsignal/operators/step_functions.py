"""NumPy routines that compare empirical distributions over one task's slice of the value range."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNT_COLUMNS = ("baseline_rows", "n_rows", "n_baseline", "n_current", "n_categories")
_STATISTIC_COLUMNS = (
    "squared_deviations",
    "ks_statistic",
    "wasserstein",
    "chi_square",
    "divergence",
)
SUMMARY_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in _STATISTIC_COLUMNS),
    ]
)

# Full-sample statistics passed to each slice. Absent when the column is not sliced.
_CONTEXT_FIELDS = ("below", "size", "mean")


class _Sample(NamedTuple):
    values: np.ndarray
    counts: np.ndarray
    rows: int
    below: int
    size: int
    mean: float

    def counts_at(self, points: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(points, self.values), self.counts, len(points)
        )


def compare_with_baseline(
    value_counts: pa.Table, group_cols: Sequence[str]
) -> pa.Table:
    """Compute each group's partial statistics for this slice from the counts ``n`` per sample and ``value``."""
    context_fields = [
        name for name in _CONTEXT_FIELDS if name in value_counts.column_names
    ]
    samples = value_counts.group_by(
        [*group_cols, "is_baseline"], use_threads=False
    ).aggregate(
        [("value", "list"), ("n", "list"), *((name, "max") for name in context_fields)]
    )
    low, high = pc.min_max(value_counts["value"]).as_py().values()
    if (
        context_fields
        and (next_low := pc.max(value_counts["next_low"]).as_py()) is not None
    ):
        high = next_low

    baseline = _extract_sample(
        samples.filter(pc.field("is_baseline")), 0, context_fields
    )
    groups = samples.filter(~pc.field("is_baseline"))
    partial_stats = [
        _compare_samples(
            baseline, _extract_sample(groups, index, context_fields), low, high
        )
        for index in range(len(groups))
    ]
    result = groups.select(group_cols)
    for name in (*_COUNT_COLUMNS, *_STATISTIC_COLUMNS):
        dtype = pa.int64() if name in _COUNT_COLUMNS else pa.float64()
        result = result.append_column(
            name, pa.array([stats.get(name) for stats in partial_stats], dtype)
        )
    return result


def _extract_sample(
    samples: pa.Table, index: int, context_fields: Sequence[str]
) -> _Sample:
    values, counts = (
        samples[name][index].values.to_numpy(zero_copy_only=False)
        for name in ("value_list", "n_list")
    )
    is_valid = ~np.isnan(values)
    size = counts[is_valid].sum()
    mean = np.nansum(values * counts) / max(size, 1)
    local_sample = _Sample(
        values[is_valid], counts[is_valid], counts.sum(), 0, size, mean
    )
    return local_sample._replace(
        **{name: samples[f"{name}_max"][index].as_py() for name in context_fields}
    )


def _compare_samples(
    baseline: _Sample, current: _Sample, low: float | None, high: float | None
) -> dict:
    points = np.union1d(baseline.values, current.values)
    sizes = {
        "baseline_rows": baseline.rows,
        "n_rows": current.rows,
        "n_baseline": baseline.counts.sum(),
        "n_current": current.counts.sum(),
        "n_categories": len(points),
    }
    if not baseline.size or not current.size or low is None:
        return sizes

    baseline_counts = baseline.counts_at(points)
    current_counts = current.counts_at(points)
    p = baseline_counts / baseline.size
    q = current_counts / current.size
    cdf_diffs = np.abs(
        np.append(baseline.below, baseline_counts).cumsum() / baseline.size
        - np.append(current.below, current_counts).cumsum() / current.size
    )
    return sizes | {
        "squared_deviations": np.sum(baseline_counts * (points - baseline.mean) ** 2),
        "ks_statistic": cdf_diffs.max(),
        "wasserstein": np.sum(cdf_diffs * np.diff(points, prepend=low, append=high)),
        "chi_square": np.sum((p - q) ** 2 / (baseline_counts + current_counts))
        * baseline.size
        * current.size,
        "divergence": sum(
            np.sum(pmf[pmf > 0] * np.log(2 * pmf[pmf > 0] / (p + q)[pmf > 0]))
            for pmf in (p, q)
        )
        / 2,
    }
