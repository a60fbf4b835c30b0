"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import StagedTable


def connected_components(edges: DataFrame) -> StagedTable:
    """Gives every node of ``edges`` (``a``, ``b``: long) the component it belongs to.

    Every round merges each node into its smallest neighbour, if that is
    smaller, and keeps only the edges between different merged nodes; it ends
    when none is left. Aggregations and joins carry single rows, so a node with
    very many neighbours is never gathered in one place.

    Returns ``node``, ``component`` (one of the component's nodes). Repeated
    edges and an empty table are fine; loops and edges with a null end are left
    out, and so are nodes that have no other edge.
    """
    one_way = edges.select("a", "b").where("a != b")
    links = StagedTable(one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = StagedTable(links.rows.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct(), "labels")
    while not links.rows.isEmpty():
        merged = StagedTable(links.rows.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "merged")
        moved = links.rows.join(merged.rows, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        moved = moved.join(merged.rows, F.col("b") == F.col("old")).select("a", F.col("new").alias("b")).where("a != b")
        relabelled = labels.rows.join(merged.rows, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
        done = links, labels, merged
        links, labels = StagedTable(moved.distinct(), "links"), StagedTable(relabelled, "labels")
        for table in done:
            table.drop()
    links.drop()
    return labels
