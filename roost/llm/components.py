"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.llm.tables import stored


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on the smallest of its neighbours and itself."""
    both_ways = links.union(links.select(F.col("smaller").alias("node"), F.col("node").alias("smaller")))
    least = both_ways.groupBy("node").agg(F.least(F.min("smaller"), F.first("node")).alias("least"))
    # A link is seen from its smaller end here, where ``smaller`` names the larger one.
    turned = links.select(F.col("smaller").alias("node"), F.col("node").alias("larger"))
    return turned.join(least, "node").select(F.col("larger").alias("node"), F.col("least").alias("smaller"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("node").agg(F.min("smaller").alias("least"))
    # The link to the smallest neighbour is the node's own; each other one moves its smaller end.
    moved = F.when(F.col("smaller") > F.col("least"), F.col("smaller")).otherwise(F.col("node"))
    return links.join(least, "node").select(moved.alias("node"), F.col("least").alias("smaller")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other, on which nothing but nodes without links of their own hang."""
    ends = links.select("node", F.lit(1).alias("hangs")).union(links.select("smaller", F.lit(0)))
    ends = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count(F.lit(1)).alias("links"))
    return not ends.agg(F.max((F.col("hangs") > 0) & (F.col("links") > 1))).first()[0]


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    Returns ``node`` and ``smaller`` (the label) for all nodes but the labels
    themselves.  Links are contracted in turns over larger and over smaller
    neighbours until they form stars, in about log(nodes) rounds.  Each turn's links
    are written to the shared work folder, so plans stay short and no turn is computed
    twice: the driver keeps records of every task, however few rows it has.
    """
    links = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("smaller"))
    links = stored(links.where("node > smaller").distinct(), "links")
    while not _are_stars(links):
        links = stored(_hang_larger(links), "links")
        links = stored(_hang_smaller(links), "links")
    return links
