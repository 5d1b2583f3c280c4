"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.frames import stage
from cartsignal.operators.salting import with_totals


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column undirected edge list to its component's smallest node, ``root``."""
    edges_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges_df = stage(edges_df.distinct(), "component-edges")
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(stage(_large_star(edges_df), "component-edges"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.union(edges_df.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node that has a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes_df.filter("least < node AND degree > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_totals(
        _symmetrize_edges(edges_df),
        "node",
        "neighbour",
        F.min("neighbour").alias("least"),
    )
    return (
        neighbours_df.filter("neighbour > node")
        .select("neighbour", F.least("node", "least"))
        .toDF("node", "root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours_df = with_totals(edges_df, "node", "root", F.min("root").alias("least"))
    return (
        neighbours_df.select(F.explode(F.array("node", "root")), "least")
        .toDF("node", "root")
        .filter("node != root")
    )
