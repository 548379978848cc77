"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.materialize import materialize

#: Links that a round writes to one file at least.
FILE_LINKS = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named after its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The number of edges never grows, and a node with very many neighbours is
    reduced on the map side first.  A round writes as many files as its links
    need, however many partitions a shuffle has.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    before = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct(F.col("to").alias("node"), F.col("low").alias("to")), F.struct("node", F.col("low").alias("to")))).alias("e"))
        links = small.select("e.*").filter("node <> to").distinct()
        if before:
            links = links.coalesce(1 + before[0] // FILE_LINKS)
        links = materialize(links, "links", columnar=False)
        state = links.agg(F.count("*"), F.sum(F.hash("node", "to").cast("long"))).first()
        if state == before:
            break
        before = state
    named = links.select("node", F.col("to").alias("component"))
    return named.union(links.select("to", "to").distinct())
