"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes with the smallest node they reach: ``node, root``.

    ``links`` has two columns of type long.  Nodes without a link to another node,
    and roots themselves, are left out.  Every round links each node's larger
    neighbours, and then its smaller ones, to the smallest of them, until only stars
    remain; the number of rounds grows with the logarithm of the longest path.
    Minima are combined before they are shuffled, so a node with very many links is
    no burden to one task.  Each round ends in a written table.
    """
    a, b = links.columns
    stars = staged(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).union(least)
        stars = staged(small.where("node != root").distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return stars
        state = now
