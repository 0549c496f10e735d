"""Order statistics that stay distributed: row numbers, exact quantiles, AUC.

Spark's built-in answers either run in one task (a window without
``partitionBy``) or hold every distinct value of a group in one buffer
(``percentile``).  These operators keep the exact answer while bounding what
any single task sees:

* ``global_row_number`` -- a range-partitioned sort plus per-partition
  offsets; the offset table has one row per partition.
* ``exact_quantiles`` -- bracket each quantile with ``percentile_approx``,
  count the rows below the bracket, and resolve the exact order statistics
  from the few distinct values inside it.  A bracket that misses falls back
  to the group's full range, so the answer is always exact.
* ``exact_auc`` -- counts per distinct score, prefix sums in two levels
  (coarse score buckets, then distinct scores inside a bucket).
* ``binned_auc`` -- the same on scores rounded to a fixed grid; each group has
  at most ``bins + 1`` distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobranza.session import checkpoint_root

# Accuracy handed to percentile_approx when bracketing exact quantiles; the
# bracket spans 3 / ACCURACY of the group's rows on each side of the target.
BRACKET_ACCURACY = 10_000
BRACKET_MARGIN = 3.0 / BRACKET_ACCURACY

# Coarse score buckets for the two-level AUC prefix sums.
AUC_BUCKETS = 4096


# Statistics rows up to which they are broadcast to the table that they describe.
BROADCAST_ROWS = 100_000
# Parts that a key's rows are dealt into when there are more statistics than that.
SALTS = 32


def attach(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of a large table with a few statistics rows per key.

    The keys may be as few as one, so the table is never shuffled by them
    alone: the statistics are counted and broadcast if there are few, else
    repeated for every part of a key's rows.
    """
    checkpoint_root(df.sparkSession)
    stats = stats.checkpoint(eager=True)
    if stats.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(stats), keys)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(SALTS)))
    salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint")))
    return salted.join(stats.withColumn("_salt", salts), [*keys, "_salt"]).drop("_salt")


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Ties get distinct consecutive numbers in an unspecified order.

    The sorted rows are written to the checkpoint folder once: counts and
    numbers must come from the same partitions, and a second sort could cut
    the range elsewhere.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: a bounded broadcast.
    out = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        name,
        (F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33) + F.lit(1)).cast("bigint"),
    )
    return out.drop("_pid", "_mid", "_offset")


def running_total(df: DataFrame, groups: list[str], order: str, sums: dict[str, str]) -> DataFrame:
    """Add each of ``sums`` (new name: column), summed over the group's rows up to this one in ``order``.

    The sorted rows are cut into ranges, which are summed one by one, so a
    group with most of the rows is still shared by many tasks.  Group and
    order columns must be unique together and the groups not null.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*groups, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    ranges = ordered.groupBy("_pid", *groups).agg(*[F.sum(c).alias(f"_in_{name}") for name, c in sums.items()])
    # At most one row per range and group.
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.select("_pid", *groups, *[F.coalesce(F.sum(f"_in_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums])
    within = Window.partitionBy("_pid", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ordered.withColumns({n: F.sum(c).over(within) for n, c in sums.items()}).join(before, ["_pid", *groups])
    return summed.withColumns({n: F.col(n) + F.col(f"_before_{n}") for n in sums}).drop("_pid", *[f"_before_{n}" for n in sums])


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group, exactly.

    Returns one row per group with ``n`` (non-null values) and one column
    ``q<i>`` per requested quantile (position q * (n - 1), counting from 0).
    Groups without values are absent.
    """
    if not groups:
        out = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, qs)
        return out.drop("_all")
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    lo_p = [max(0.0, q - BRACKET_MARGIN) for q in qs]
    hi_p = [min(1.0, q + BRACKET_MARGIN) for q in qs]
    stats = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", lo_p, BRACKET_ACCURACY).alias("_los"),
        F.percentile_approx("_v", hi_p, BRACKET_ACCURACY).alias("_his"),
    )
    q_values = F.array(*[F.lit(float(q)) for q in qs])
    stats = stats.withColumn("_qi", F.explode(F.sequence(F.lit(0), F.lit(len(qs) - 1)))).select(
        *groups, "_n", "_min", "_max", "_qi",
        F.element_at(q_values, F.col("_qi") + 1).alias("_q"),
        F.element_at("_los", F.col("_qi") + 1).alias("_lo"),
        F.element_at("_his", F.col("_qi") + 1).alias("_hi"),
    )
    stats = stats.withColumn("_pos", F.col("_q") * (F.col("_n") - 1)).withColumn(
        "_k", F.floor("_pos").cast("bigint")
    )
    # Check each bracket holds the ranks k and k + 1 (0-based); else widen.
    joined = attach(vals, stats, groups)
    check = joined.groupBy(*groups, "_qi").agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto"),
    )
    stats = stats.join(check, [*groups, "_qi"]).withColumn(
        "_ok", (F.col("_below") <= F.col("_k")) & (F.col("_upto") >= F.least(F.col("_k") + 2, F.col("_n")))
    )
    stats = stats.select(
        *groups, "_qi", "_n", "_pos", "_k",
        F.when(F.col("_ok"), F.col("_lo")).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_ok"), F.col("_hi")).otherwise(F.col("_max")).alias("_hi"),
        F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    inside = (
        attach(vals, stats, groups)
        .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*groups, "_qi", "_v", "_k", "_pos", "_below")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*groups, "_qi").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.col("_below") + F.sum("_c").over(w))
    picked = inside.groupBy(*groups, "_qi", "_k", "_pos").agg(
        F.min(F.when(F.col("_cum") > F.col("_k"), F.col("_v"))).alias("_a"),
        F.min(F.when(F.col("_cum") > F.col("_k") + 1, F.col("_v"))).alias("_b"),
    )
    picked = picked.withColumn(
        "_val",
        F.col("_a") + (F.coalesce(F.col("_b"), F.col("_a")) - F.col("_a")) * (F.col("_pos") - F.col("_k")),
    )
    wide = picked.groupBy(*groups).pivot("_qi", list(range(len(qs)))).agg(F.first("_val"))
    counts = stats.select(*groups, "_n").dropDuplicates(groups)
    out = counts.join(wide, groups).withColumnRenamed("_n", "n")
    return out.select(*groups, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(qs))])


def _prefix_auc(counts: DataFrame, groups: list[str], key: str) -> DataFrame:
    """AUC per group from per-key (``_pos``, ``_neg``) counts, keys ordered by ``key``."""
    w = Window.partitionBy(*groups).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    scored = counts.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    return _auc_from_prefix(scored, groups)


def _auc_from_prefix(scored: DataFrame, groups: list[str]) -> DataFrame:
    agg = scored.groupBy(*groups).agg(
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_u"),
    )
    return agg.withColumn(
        "auc",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ),
    ).drop("_u")


def score_counts(df: DataFrame, groups: list[str], score: str | Column, label: str) -> DataFrame:
    s = F.col(score) if isinstance(score, str) else score
    return df.groupBy(*groups, s.cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )


def exact_auc(df: DataFrame, groups: list[str], score: str | Column, label: str) -> DataFrame:
    """Exact ROC AUC per group; ties count one half.

    Rows need a non-null score and a 0/1 label.  Output: groups, positives,
    negatives, auc (null when a class is missing).
    """
    if not groups:
        return exact_auc(df.withColumn("_all", F.lit(0)), ["_all"], score, label).drop("_all")
    return auc_from_counts(score_counts(df, groups, score, label), groups)


def auc_from_counts(counts: DataFrame, groups: list[str]) -> DataFrame:
    """The same from the class counts of every score, see ``score_counts``."""
    counts = counts.withColumn(
        "_b", F.floor(F.least(F.greatest(F.col("_s"), F.lit(0.0)), F.lit(1.0)) * AUC_BUCKETS).cast("int")
    )
    per_bucket = counts.groupBy(*groups, "_b").agg(F.sum("_neg").alias("_bneg"))
    wb = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bneg").over(wb), F.lit(0))).drop("_bneg")
    wi = Window.partitionBy(*groups, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    scored = counts.join(offsets, [*groups, "_b"]).withColumn(
        "_neg_below", F.col("_off") + F.coalesce(F.sum("_neg").over(wi), F.lit(0))
    )
    return _auc_from_prefix(scored, groups)


def binned_auc(df: DataFrame, groups: list[str], score: str, label: str, bins: int = 10_000) -> DataFrame:
    """AUC per group with scores rounded to a grid of ``bins`` steps on [0, 1].

    Exact when scores already lie on that grid; otherwise the error is bounded
    by the share of pairs falling into the same bin.
    """
    binned = F.round(F.col(score).cast("double") * bins).cast("int")
    counts = score_counts(df, groups, binned, label)
    return _prefix_auc(counts, groups, "_s")
