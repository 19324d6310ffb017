"""Compute the connected components of an edge list by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tabflow.llm.corpus import materialize
from tabflow.workspace import create_local_dataframe


def connected_components(
    edges: DataFrame, prior_roots: DataFrame | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``edges`` has the id columns ``node`` and ``other``. Pass an earlier result as ``prior_roots`` to update it with
    the new edges. Each iteration links every node to its smallest neighbor and contracts the resulting trees to their
    roots. Every two iterations at least halve the number of nodes with edges, and no task has to hold a component.
    """
    roots = (
        create_local_dataframe(edges.sparkSession, [], "node long, root long")
        if prior_roots is None
        else prior_roots
    )
    edges = _contract_edges(edges, roots)
    while not edges.isEmpty():
        new_roots = _compress_paths(
            materialize(edges.groupBy("node").agg(F.min("other").alias("root")))
        )
        roots = materialize(
            replace_with_root(roots, "root", new_roots).unionByName(new_roots)
        )
        edges = _contract_edges(edges, new_roots)
    return roots


def replace_with_root(table: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their roots."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        table.join(lookup, column, "left")
        .withColumn(column, coalesce("_root", column))
        .select(table.columns)
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the distinct edges between different roots, directed from the larger id to the smaller."""
    edges = replace_with_root(
        replace_with_root(edges, "node", roots), "other", roots
    ).filter("node != other")
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return materialize(edges.select(endpoints).distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node in a forest to its root using pointer jumping. Each iteration halves the depth."""
    while not parents.join(
        parents.select(col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        parents = materialize(replace_with_root(parents, "root", parents))
    return parents
