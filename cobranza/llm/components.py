"""Connected components of a large link table, on Spark.

The smallest node of each component spreads by alternating two steps on the
link table: every node links its larger neighbours to the smallest node it
knows, then its smaller ones.  Links only ever move towards smaller nodes, so
hubs turn into stars around the smallest node after about log(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobranza.session import checkpoint_root


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each node's larger (or smaller) neighbours to the smallest node that it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if larger else links
    smallest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = seen.where("b > a") if larger else seen
    moved = moved.join(smallest, "a").select(F.col("b").alias("v"), "m")
    if not larger:
        moved = moved.union(smallest.select(F.col("a").alias("v"), "m"))
    return moved.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node.

    ``links`` has two columns of the same ordered type; their names, order,
    repeats, self-links and nulls do not matter.  Nodes without a link to
    another node are not listed.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    # Every link runs from its larger to its smaller node.
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        total = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state or not total[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = total
        current = _towards_smallest(_towards_smallest(current, larger=True), larger=False).checkpoint()
