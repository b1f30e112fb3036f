"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its component, named by the smallest node in it.

    ``links`` has two columns of node ids, in any direction and with repeats;
    links with a null end or from a node to itself are ignored.  Returns
    ``node`` and ``component`` for every node that is not its component's
    smallest.  Each pass points all neighbours of a node at its smallest
    neighbour and then follows that pointer once more, so the number of passes
    grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    )
    links, seen = stored(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.withColumnRenamed("root", "component")
        seen = state
        best = links.groupBy("node").agg(F.min("root").alias("best"))
        stars = (
            links.join(best, "node")
            .select(F.explode(F.array(F.struct("node", "best"), F.struct(F.col("root").alias("node"), "best"))).alias("s"))
            .select("s.node", F.col("s.best").alias("root"))
            .where("node > root")
            .distinct()
        )
        onward = best.select(F.col("node").alias("root"), F.col("best").alias("next"))
        links = stored(
            stars.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")).distinct()
        )
