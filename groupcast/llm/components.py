"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupcast.session import checkpoint_root


#: The neighbours above one node are dealt over so many tasks.
SLICES = 16


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it is connected to: ``node``, ``root``.

    ``links`` has two integer columns, ``a`` and ``b``.  In every round, the
    neighbours that a node has below itself are linked to the smallest of them,
    and the node is linked to what that one is linked to.  The rounds end when
    every node has one link, to a root.  The nodes linked to one root, which can
    be very many, look up its own link in several slices.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        # A neighbour that is not the lowest joins the lowest.
        moved = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"), F.lit(True).alias("moved"))
        inner = lowest.join(lowest.select(F.col("low").alias("a")).distinct(), "a")
        above = inner.select(F.col("a").alias("low"), F.col("low").alias("lower"), F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
        raised = lowest.withColumn("slice", F.pmod(F.xxhash64("a"), F.lit(SLICES)).cast("int")).join(above, ["low", "slice"], "left").select("a", F.coalesce("lower", "low").alias("b"), F.col("lower").isNotNull().alias("moved"))
        links = raised.union(moved).groupBy("a", "b").agg(F.max("moved").alias("moved")).checkpoint()
        if not links.agg(F.max("moved")).first()[0]:
            break
    links = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return links.union(links.select("root", "root").distinct())
