"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carequal.llm.tables import saved


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge with ``least``: the smallest neighbour of its ``u``, or ``u`` itself."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node with a link.

    ``links`` has two columns of ids, in any order and with repeats; links with a null or to the
    node itself are ignored.  Every pass hangs nodes under smaller neighbours; minima are combined
    before each shuffle, so a node may have any number of links.  No links give no rows.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, before = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_least(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        edges = saved(small.where("u != v").distinct(), "links")
