"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns node and component.

    ``links`` has the columns a and b, both of the same orderable type; a
    component is named after its smallest node.  Each round points every
    larger neighbour of a node, then every smaller one, at the smallest node
    around it, until all nodes of a component point at its smallest.  The
    minimum per node is aggregated before it is joined to the links, so a node
    with very many links isn't gathered in one task.  Nodes without a link to
    another node aren't returned.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        links = (
            near.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(near.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = _state(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
