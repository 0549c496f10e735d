"""How far the attributes of a new portfolio have moved from those of the old one.

Both portfolios are reduced to counts per column and value once; cut-offs,
groups and the stability index come from those counts, for all columns together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobranza.operators.ranking import running_total

PARTS = 10
# Stands for a share of 0, whose logarithm doesn't exist.
LEAST_SHARE = 0.0001


def _value_counts(old: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``column_name``, ``value``, ``old`` and ``new`` (rows with that value)."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns]))
    both = old.select(F.lit(0).alias("is_new"), pairs).unionByName(new.select(F.lit(1).alias("is_new"), pairs))
    return both.groupBy("column_name", "value").agg(F.count_if(F.col("is_new") == 0).alias("old"), F.count_if(F.col("is_new") == 1).alias("new"))


def cut_offs(counts: DataFrame) -> DataFrame:
    """``column_name`` and ``cuts``: cut-off *k* is the smallest old value with *k* tenths of the old ones at or below it."""
    known = counts.where("value is not null and old > 0")
    sums = running_total(known, ["column_name"], "value", {"upto": "old"})
    # One row per column: a bounded broadcast.
    totals = known.groupBy("column_name").agg(F.sum("old").alias("n"))
    reached = sums.join(F.broadcast(totals), "column_name")
    cut = lambda k: F.min(F.when(F.col("upto") * PARTS >= F.col("n") * k, F.col("value")))
    return reached.groupBy("column_name").agg(F.array(*[cut(k) for k in range(1, PARTS)]).alias("cuts"))


def _stability(groups: DataFrame) -> DataFrame:
    """Index per column from the old and new rows of its groups."""
    totals = groups.groupBy("column_name").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))

    def share(part: str, whole: str) -> Column:
        found = F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
        return F.when(found == 0, F.lit(LEAST_SHARE)).otherwise(found)

    a, b = share("old", "all_old"), share("new", "all_new")
    return groups.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.sum((b - a) * F.log(b / a)).alias("psi"),
        F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).cast("bigint").alias("unseen_rows"),
    )


def stability_index(old: DataFrame, new: DataFrame) -> DataFrame:
    """``column_name``, ``psi`` and ``unseen_rows`` for every text and number column of ``new``.

    Text is grouped by value, numbers by the tenths of the old values, and
    nulls are a group of their own.  ``unseen_rows`` are new rows in groups
    that no old row is in.
    """
    text = [f.name for f in new.schema.fields if isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in new.schema.fields if isinstance(f.dataType, T.NumericType)]
    counts = _value_counts(old, new, numbers, "double")
    cut = counts.join(F.broadcast(cut_offs(counts)), "column_name", "left")
    below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda c: c < F.col("value")))
    tenth = F.when(F.col("value").isNotNull(), below.cast("string"))
    tenths = cut.groupBy("column_name", tenth.alias("value")).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return _stability(tenths.unionByName(_value_counts(old, new, text, "string")))
