"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are numbered within their tree (say, their source).  The number, written in
digits of base ``RUN``, says where a row hangs: rows that differ in the last
digit only are siblings.  Grouping the digit columns away one after another
nests sibling structs into their parent, so a block of ``RUN ** LEVELS`` rows
becomes one row with a small tree inside; opening that tree again from the top
yields the proofs of its rows.  Blocks are the leaves of the next tier, so no
row ever holds more than a block.  What joins there are is one row per block,
to hand down the path above it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobranza.operators.ranking import attach, global_row_number
from cobranza.session import checkpoint_root

# Siblings whose digests make up their parent's, and levels of the tree within a block.
RUN, LEVELS = 3, 5
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as byte length, colon and text; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a proof."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a proof in one string, from the leaf's level up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _has_level(level: int) -> Column:
    """Whether a tree of ``n`` leaves still has several nodes at this level, to be merged into the next."""
    return F.col("n") > F.lit(RUN**level)


def _numbered(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``at``, a row's place in its ``tree`` from 0, and ``n``, the tree's number of rows."""
    placed = global_row_number(rows, [F.col("tree"), *order], "place")
    trees = placed.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    return attach(placed, trees, ["tree"]).select("tree", "n", (F.col("place") - F.col("first")).alias("at"), "digest", "item")


def _rolled_up(nodes: DataFrame, tier: int) -> DataFrame:
    """One row per block of nodes: ``tree``, ``n``, ``block`` and ``node``, whose ``run`` nests all nodes below."""
    digits = [F.expr(f"(at div {RUN**k}) % {RUN}").alias(f"digit{k}") for k in range(LEVELS)]
    block = F.expr(f"at div {RUN**LEVELS}").alias("block")
    rows = nodes.select("tree", "n", block, *digits, F.struct("digest", "item").alias("node")).repartition("tree", "block")
    for k in range(LEVELS):
        left = ["tree", "n", "block", *(f"digit{j}" for j in range(k + 1, LEVELS))]
        rows = rows.groupBy(*left).agg(F.sort_array(F.collect_list(F.struct(f"digit{k}", "node"))).alias("run"))
        joined = F.array_join("run.node.digest", "")
        digest = F.when(_has_level(tier * LEVELS + k), F.sha2(joined, 256)).otherwise(joined)
        rows = rows.select(*left, F.struct(digest.alias("digest"), F.col("run.node").alias("run")).alias("node"))
    return rows


def _risen(nodes: DataFrame) -> list[DataFrame]:
    """All tiers of blocks, from the leaves to the one block of each tree that holds its root."""
    most, tiers = nodes.agg(F.max("n")).first()[0] or 0, []
    while not tiers or RUN ** (len(tiers) * LEVELS) < most:
        tiers.append(_rolled_up(nodes, len(tiers)).checkpoint())
        nodes = tiers[-1].select("tree", "n", F.col("block").alias("at"), "node.digest", F.col("block").alias("item"))
    return tiers


def _children(level: int) -> Callable[[Column], Column]:
    """What opens a node of the level above: its run, each with its path."""

    def opened(parent: Column) -> Column:
        run, path = parent["node"]["run"], parent["path"]
        digests = run["digest"]

        def child(node: Column, at: Column) -> Column:
            before, after = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(RUN))
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            return F.struct(node.alias("node"), F.when(_has_level(level), F.concat(F.array(step), path)).otherwise(path).alias("path"))

        return F.transform(run, child)

    return opened


def _opened(blocks: DataFrame, tier: int, above: DataFrame) -> DataFrame:
    """Every node of the blocks: ``tree``, ``item``, ``digest``, its ``path`` to the top, and the ``top`` of ``above``."""
    nodes = F.array(F.struct(F.col("node"), F.array().cast(PATH).alias("path")))
    for k in reversed(range(LEVELS)):
        nodes = F.flatten(F.transform(nodes, _children(tier * LEVELS + k)))
    found = blocks.join(above, ["tree", "block"]).select("tree", "top", "above", F.explode(nodes).alias("found"))
    return found.select("tree", "found.node.item", "found.node.digest", F.concat("found.path", "above").alias("path"), "top")


def _proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    for tier in reversed(range(len(tiers))):
        opened = _opened(tiers[tier], tier, above)
        above = opened.select("tree", F.col("item").alias("block"), F.col("path").alias("above"), "top") if tier else opened
    return above


def prove(rows: DataFrame, tree: str, order: str, leaf: str) -> DataFrame:
    """``row`` (all columns but the leaf), ``leaf``, ``subroot``, ``root`` and ``path`` of every row.

    Rows with the same value of column ``tree`` hang in one tree, sorted by
    column ``order`` (null first) and then by their digest in column ``leaf``,
    so repeated rows are leaves of their own and any order of the input gives
    the same root.  A null tree is a tree of its own and comes first.  Trees
    are in turn the leaves of the tree under ``root``.  ``path`` lists the
    digests before and after a node in its run, from the leaf up; see
    ``folded``.  An empty table has no proofs.
    """
    checkpoint_root(rows.sparkSession)
    kept = [F.col(f"`{c}`") for c in rows.columns if c != leaf]
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit(""))
    leaves = rows.select(named.alias("tree"), F.col(f"`{leaf}`").alias("digest"), F.struct(*kept).alias("item")).checkpoint()
    tiers = _risen(_numbered(leaves, [F.col("item").getField(order).asc_nulls_first(), F.col("digest")]))

    subroots = tiers[-1].select(F.lit("").alias("tree"), "node.digest", F.col("tree").alias("item"))
    over = _risen(_numbered(subroots, [F.col("item")]))
    start = over[-1].select("tree", "block", F.array().cast(PATH).alias("above"), F.col("node.digest").alias("top"))
    trees = _proofs(over, start).select(
        F.col("item").alias("tree"), F.lit(0).cast("bigint").alias("block"), F.col("path").alias("above"),
        F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"),
    )
    return _proofs(tiers, trees).select(F.col("item").alias("row"), F.col("digest").alias("leaf"), "top.subroot", "top.root", "path")
