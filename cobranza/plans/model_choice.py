"""Which model version ranks better, and which features say the same."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobranza.operators.profile import numeric_columns
from cobranza.operators.ranking import attach, running_total
from cobranza.plans import features as FE
from cobranza.plans.monitoring import KEY, latest_state
from cobranza.plans.panel_queries import TRAIN_END
from cobranza.session import checkpoint_root, run_folder
from cobranza.sources.curate import LOADED_AT, PERIOD
from cobranza.sources.panel import PANEL_SCHEMA, labeled_scores, read_raw_panel, read_scores
from cobranza.sources.sinks import written

# --- two model versions on the same debtors ------------------------------------------

PAIR = ["modelo_a", "modelo_b"]
# Two-sided 95% of the normal distribution.
CERTAIN = 1.96


def paired_scores(scores: DataFrame) -> DataFrame:
    """``modelo_a``, ``modelo_b``, ``pago``, both scores ``a`` and ``b``, and the number ``n`` of debtor-months with these.

    Debtor-months count that each of the two versions has scored exactly once, with the same label.
    """
    score = F.first(F.struct("modelo", "pago", F.col("probabilidad_pago").alias("p"))).alias("score")
    once = labeled_scores(scores).groupBy(*KEY, "modelo").agg(F.count(F.lit(1)).alias("rows"), score).where("rows = 1")
    # One entry per model version.
    versions = once.groupBy(*KEY).agg(F.sort_array(F.collect_list("score")).alias("scores")).where(F.size("scores") > 1)
    versions = versions.select("scores", F.posexplode("scores").alias("at", "x"))
    later = F.slice("scores", F.col("at") + 2, F.size("scores"))
    both = versions.select("x", F.explode(later).alias("y")).where("x.pago = y.pago")
    return both.groupBy(
        F.col("x.modelo").alias("modelo_a"), F.col("y.modelo").alias("modelo_b"), F.col("x.pago").alias("pago"),
        F.col("x.p").alias("a"), F.col("y.p").alias("b"),
    ).agg(F.count(F.lit(1)).alias("n"))


def compare_versions(scores: DataFrame) -> DataFrame:
    """AUC of every two versions on the debtors that both have scored, and whether chance explains the difference.

    Every payer has a share of non-payers that score below it, and every
    non-payer a share of payers above it.  How these shares differ between the
    versions gives the standard error (DeLong's method for paired scores).
    """
    checkpoint_root(scores.sparkSession)
    pairs = paired_scores(scores).checkpoint()
    sizes = pairs.groupBy(*PAIR).agg(*[F.sum(F.when(F.col("pago") == k, F.col("n")).otherwise(0)).alias(c) for k, c in ((1, "payers"), (0, "non_payers"))])
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("score")) for s in ("a", "b")]))
    counts = pairs.select(*PAIR, "pago", "n", sides).groupBy(*PAIR, "side", "score").agg(
        F.sum(F.when(F.col("pago") == 1, F.col("n")).otherwise(0)).alias("paid"), F.sum(F.when(F.col("pago") == 0, F.col("n")).otherwise(0)).alias("unpaid")
    )
    ranks = running_total(counts, [*PAIR, "side"], "score", {"paid_upto": "paid", "unpaid_upto": "unpaid"}).join(F.broadcast(sizes), PAIR)
    ranks = ranks.select(
        *PAIR, "side", "score",
        F.try_divide(F.col("unpaid_upto") - F.col("unpaid") / 2, "non_payers").alias("below"),
        F.try_divide(F.col("payers") - F.col("paid_upto") + F.col("paid") / 2, "payers").alias("above"),
    ).checkpoint()
    for side in ("a", "b"):
        own = ranks.where(F.col("side") == side).select(*PAIR, F.col("score").alias(side), F.struct("below", "above").alias(f"rank_{side}"))
        pairs = attach(pairs, own, [*PAIR, side])
    share = lambda side: F.when(F.col("pago") == 1, F.col(f"rank_{side}.below")).otherwise(F.col(f"rank_{side}.above"))
    d, n = F.col("share_a") - F.col("share_b"), F.col("n")
    moments = pairs.select("*", share("a").alias("share_a"), share("b").alias("share_b")).groupBy(*PAIR, "pago").agg(
        F.sum("n").alias("rows"), *[F.sum(F.col(f"share_{s}") * n).alias(f"sum_{s}") for s in ("a", "b")],
        F.sum(d * n).alias("sum_d"), F.sum(d * d * n).alias("squares"),
    )
    spread = F.greatest(F.col("squares") - F.col("sum_d") * F.col("sum_d") / F.col("rows"), F.lit(0.0))
    # The variance of the mean; null for a single row.
    moments = moments.withColumn("error", F.try_divide(spread, (F.col("rows") - 1) * F.col("rows")))
    of = lambda label, c: F.max(F.when(F.col("pago") == label, F.col(c)))
    out = moments.groupBy(*PAIR).agg(
        F.coalesce(of(1, "rows"), F.lit(0)).alias("payers"), F.coalesce(of(0, "rows"), F.lit(0)).alias("non_payers"),
        *[(of(1, f"sum_{s}") / of(1, "rows")).alias(f"auc_{s}") for s in ("a", "b")],
        F.sqrt(of(1, "error") + of(0, "error")).alias("error_estandar"),
    ).withColumn("diferencia", F.col("auc_a") - F.col("auc_b"))
    certain = (F.abs("diferencia") > CERTAIN * F.col("error_estandar")).cast("int")
    return out.select(*PAIR, "payers", "non_payers", "auc_a", "auc_b", "diferencia", "error_estandar", certain.alias("distinguible"))


def champion_challenger_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one exported model version really ranks debtors better than another."""
    return compare_versions(read_scores(spark, folder))


# --- features that say the same --------------------------------------------------------

LABEL = "pago"
SAME = 0.9
TIE = 1e-9
# Share of a column's variance below which the rows of a pair count as constant.
CONSTANT = 1e-12


def pairwise_correlations(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Pearson correlations of all columns at once, each over the rows where both are known; NaN if undefined.

    Tasks multiply their rows as matrices and send one row per pair, whatever the number of rows.
    """
    values = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols])
    scale = values.agg(*[F.struct(F.avg(c), F.stddev_pop(c), F.min(c) == F.max(c)).alias(c) for c in cols]).first()
    centre = np.array([s[0] or 0.0 for s in scale])
    width = np.array([s[1] if s[1] and not s[2] else np.inf for s in scale])
    first, second = np.triu_indices(len(cols))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((6, len(first)))
        for batch in batches:
            x = (batch.to_numpy(np.float64, na_value=np.nan) - centre) / width
            known = ~np.isnan(x)
            x, known = np.where(known, x, 0.0), known.astype(np.float64)
            products = [known.T @ known, x.T @ known, known.T @ x, (x * x).T @ known, known.T @ (x * x), x.T @ x]
            sums += np.stack([p[first, second] for p in products])
        yield pd.DataFrame({"pair": np.arange(len(first)), **{f"s{k}": s for k, s in enumerate(sums)}})

    parts = values.mapInPandas(run, "pair int, " + ", ".join(f"s{k} double" for k in range(6)))
    total = parts.groupBy("pair").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(6)]).toPandas().sort_values("pair")
    r = np.full((len(cols), len(cols)), np.nan)
    if len(total):
        n, x, y, xx, yy, xy = total.drop(columns="pair").to_numpy().T
        n = np.maximum(n, 1)
        vx, vy = xx / n - (x / n) ** 2, yy / n - (y / n) ** 2
        varies = (vx > CONSTANT) & (vy > CONSTANT)
        found = np.full(len(n), np.nan)
        found[varies] = (xy / n - x * y / n**2)[varies] / np.sqrt(vx[varies] * vy[varies])
        r[first, second] = r[second, first] = found
    return r


def choose_features(cols: list[str], r: np.ndarray, r_label: np.ndarray) -> list[tuple[str, str, float | None, int]]:
    """``variable``, ``grupo``, ``r_pago`` and ``conservar`` of every column, from their correlations.

    Of each group of linked columns, the one that tells most about the label stays.
    """
    group = {c: c for c in cols}
    for i, k in combinations(range(len(cols)), 2):
        if abs(r[i, k]) >= SAME:
            a, b = sorted((group[cols[i]], group[cols[k]]))
            group = {c: a if g == b else g for c, g in group.items()}
    strength = {c: -1.0 if np.isnan(v) else abs(v) for c, v in zip(cols, r_label)}
    best = {g: max(strength[c] for c in cols if group[c] == g) for g in group.values()}
    keep = {g: min(c for c in cols if group[c] == g and strength[c] > best[g] - TIE) for g in best}
    return [(c, group[c], None if np.isnan(v) else float(v), int(keep[group[c]] == c)) for c, v in zip(cols, r_label)]


def reduce_features(raw: DataFrame, out: str) -> DataFrame:
    """Write ``features``, the feature table without the columns that repeat others, and return the choice.

    The choice is learned from the training months alone.
    """
    others = [c for c in PANEL_SCHEMA.names if c not in (*KEY, LOADED_AT)]
    panel = latest_state(raw.withColumn("loaded", F.col(LOADED_AT)), [*others, "loaded"]).withColumnRenamed("loaded", LOADED_AT)
    table = written(FE.build_features(panel), os.path.join(out, "all_features"))
    cols = numeric_columns(table, exclude=["identificacion", LABEL, "mes_int"])
    r = pairwise_correlations(table.where(F.col("mes_int") <= TRAIN_END), [*cols, LABEL])
    choice = choose_features(cols, r[:-1, :-1], r[-1, :-1])
    written(table.drop(*[c for c, _, _, kept in choice if not kept]), os.path.join(out, "features"), [PERIOD])
    return raw.sparkSession.createDataFrame(choice, "variable string, grupo string, r_pago double, conservar int")


def redundant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of features that say the same, and the most telling one of each."""
    return reduce_features(read_raw_panel(spark, folder), run_folder(spark, "redundant"))
