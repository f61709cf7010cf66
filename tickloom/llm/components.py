"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import Materializer, with_group_aggregates


def connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest id in its connected component.

    The smallest id itself gets no row. ``pairs`` has two id columns; duplicates, self-loops and
    nulls are ignored. The large-star and small-star steps of Kiveris et al. (2014) shorten all
    paths until only stars remain, which takes a logarithmic number of iterations. Each iteration is
    materialized to avoid recomputation.
    """
    src, dst = pairs.columns
    edges = materialize(
        pairs.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .filter("high > low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    not_converged = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", least=F.min("neighbour")
    )
    return edges_with_min.filter("neighbour > node").select(
        F.col("neighbour").alias("high"), F.least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(edges, "high", "low", least=F.min("low"))
    new_edges = edges_with_min.select(F.explode(F.array("high", "low")), "least").toDF(
        "high", "low"
    )
    return new_edges.filter("high > low").distinct()
