"""Connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from salesmill.plans.lookup import Lookup
from salesmill.plans.scratch import materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the bigint edge list ``(a, b)``, ignoring self-loops.

    Uses randomized contraction until no edges remain: each iteration relabels every node to itself or a neighbour,
    whichever comes first in a new pseudo-random order. This removes a constant fraction of the nodes, so even a
    long chain converges in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The first iteration uses the minimum ID instead, so giving likely hubs the lowest
    IDs contracts their star subgraphs immediately.
    """
    mappings = []
    edges, metrics = _distinct_edges(edges)
    while metrics["edges"] or not mappings:
        endpoints = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
        neighbours = endpoints.select(
            "node", explode(array("a", "b")).alias("neighbour")
        )
        priority = (
            xxhash64("neighbour", lit(len(mappings))) if mappings else col("neighbour")
        )
        mapping = Lookup(
            neighbours.groupBy("node").agg(
                min_by("neighbour", priority).alias("component")
            ),
            "node",
        )
        mappings.append(mapping)
        edges, metrics = _distinct_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    labels = (
        mappings[0]
        .table.withColumnRenamed("node", "member")
        .withColumnRenamed("component", "label")
    )
    for mapping in mappings[1:]:
        labels = _relabel_nodes(labels, "label", mapping)
    return labels.select(col("member").alias("node"), col("label").alias("component"))


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    undirected = edges.where(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_measured(undirected.distinct(), edges=count("*"))


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    joined = mapping.join(df.withColumnRenamed(column, "node"), "left")
    return joined.withColumn(column, coalesce("component", "node")).drop(
        "node", "component"
    )
