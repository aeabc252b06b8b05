"""Connected components of a link table, for groups of matching documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.textblocks import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root that hangs on nothing."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    open_ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return open_ends.where("up > 1 or up = 1 and down = 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has two id columns.  Returns (``node``, ``root``) for every id that is
    not its own root.  Every pass hangs each node's larger neighbours, then its
    smaller ones, onto the smallest one it knows, which shortens all paths at once;
    a pass costs one aggregate and one join on the link table.  Links are written
    to the session's shared folder after each pass.
    """
    left, right = links.columns
    edges = stored(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where("u > v").distinct())
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        edges = stored(joined.select("v", "m").union(joined.select(F.col("u").alias("v"), "m"))
                       .where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
