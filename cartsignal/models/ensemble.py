"""Representation and scoring of the boosted-tree classifiers stored in the model table.

Scoring uses a vectorised Arrow UDF. Expressing trees as SQL conditions is several times slower, because
they branch unpredictably on every row and take seconds to plan and compile.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartsignal.models import kernels
from cartsignal.sources.frames import column_named

_INDICATOR_SEPARATOR = " == "


class Node(NamedTuple):
    """A split node if ``feature`` is set, otherwise a leaf. The children of node n are 2n (left) and 2n + 1 (right)."""

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeEnsemble:
    """A classifier that scores a row as the sigmoid of the sum of ``base_score`` and its leaf value in each tree.

    Values at or below a split's threshold go left. Nulls, NaNs and missing columns follow ``missing_left``.
    A feature is a numeric column or a one-hot indicator for a categorical value (see :func:`indicator_name`).
    """

    run_id: str
    base_score: float
    trees: Sequence[Mapping[int, Node]]

    @classmethod
    def from_row(cls, row: Row) -> "TreeEnsemble":
        trees: dict[int, dict[int, Node]] = {}
        for node in row["nodes"]:
            trees.setdefault(node["tree"], {})[node["node"]] = Node(
                *(node[name] for name in Node._fields)
            )
        return cls(
            row["run_id"],
            row["base_score"],
            [trees[tree_id] for tree_id in sorted(trees)],
        )

    def to_row(self) -> dict:
        nodes = [
            {"tree": tree_id, "node": node_id, **node._asdict()}
            for tree_id, tree in enumerate(self.trees, start=1)
            for node_id, node in sorted(tree.items())
        ]
        return {"run_id": self.run_id, "base_score": self.base_score, "nodes": nodes}

    def for_tasks(self) -> kernels.Model:
        return self.base_score, [
            {node_id: tuple(node) for node_id, node in tree.items()}
            for tree in self.trees
        ]

    @property
    def features(self) -> set[str]:
        return {node.feature for tree in self.trees for node in tree.values()} - {None}


def with_score(
    df: DataFrame, model: TreeEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add the model's score as a column, without a shuffle. Supports streaming DataFrames."""
    return df.withColumn(output_col, scores(df, [model])[0])


def scores(
    df: DataFrame,
    models: Sequence[TreeEnsemble],
    overrides: Mapping[str, Column] | None = None,
) -> Column:
    """Return an array column with one score per model, optionally replacing input features with ``overrides``."""
    inputs = input_columns(df, models, overrides)
    feature_names = list(inputs)
    task_models = [model.for_tasks() for model in models]

    # The first argument is a dummy column that provides the batch size even if the models have no inputs.
    @F.arrow_udf("array<double>")
    def score_trees(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        values = kernels.as_arrays(feature_names, columns[1:])
        margins = np.array(
            [sum(kernels.margin_terms(model, values, n_rows)) for model in task_models]
        )
        offsets = np.arange(n_rows + 1, dtype=np.int32) * len(task_models)
        return pa.ListArray.from_arrays(offsets, kernels.probability(margins).T.ravel())

    return score_trees(F.lit(True), *inputs.values())


def input_columns(
    df: DataFrame,
    models: Sequence[TreeEnsemble],
    overrides: Mapping[str, Column] | None = None,
) -> dict[str, Column]:
    """Map each feature used by the models to a double column, which is null if ``df`` lacks the source column."""
    features = sorted({feature for model in models for feature in model.features})
    feature_cols = {name: feature_value(df, name) for name in features} | dict(
        overrides or {}
    )
    return {name: feature_cols[name].cast("double") for name in features}


def indicator_name(column: str, value: str) -> str:
    """Return the name of the one-hot feature that is 1 where ``column`` equals ``value`` and 0 for other values."""
    return f"{column}{_INDICATOR_SEPARATOR}{value}"


def feature_value(df: DataFrame, feature: str) -> Column:
    column, is_indicator, value = feature.partition(_INDICATOR_SEPARATOR)
    if feature in df.columns:
        return column_named(feature).cast("double")
    if is_indicator and column in df.columns:
        return (column_named(column).cast("string") == value).cast("double")
    return F.lit(None).cast("double")
