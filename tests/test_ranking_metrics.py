"""Exact quantiles, AUC and classification metrics against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cobranza.operators import ranking
from cobranza.operators.ranking import binned_auc, exact_auc, exact_quantiles, global_row_number

# The ten (score, label) pairs worked by hand in the evaluation notes.
SCORES = [(0.92, 1), (0.81, 0), (0.81, 1), (0.62, 0), (0.47, 1), (0.33, 0), (0.33, 0), (0.22, 0), (0.12, 0), (0.03, 0)]


@pytest.fixture(scope="module")
def ten(spark):
    return spark.createDataFrame([("m", s, y) for s, y in SCORES], "modelo string, s double, pago int")


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_auc_example(ten):
    r = exact_auc(ten, ["modelo"], "s", "pago").first()
    assert (r.positives, r.negatives) == (3, 7)
    assert r.auc == pytest.approx(18.5 / 21)
    assert binned_auc(ten, ["modelo"], "s", "pago").first().auc == pytest.approx(18.5 / 21)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 20), st.integers(0, 1)), min_size=1, max_size=60))
def test_auc_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(g, s / 20.0, y) for g, s, y in rows], "g string, s double, y int")
    got = {r.g: r.auc for r in exact_auc(df, ["g"], "s", "y").collect()}
    for g in got:
        expected = brute_auc([(s / 20.0, y) for gg, s, y in rows if gg == g])
        assert (got[g] is None and expected is None) or got[g] == pytest.approx(expected)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=80), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]))
def test_quantile_matches_numpy(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    got = exact_quantiles(df, [], "v", [q]).first()
    assert got.n == len(values)
    assert got.q0 == pytest.approx(float(np.quantile(values, q)))


def test_quantile_large_group_uses_bracket(spark):
    rng = random.Random(5)
    vals = [rng.random() for _ in range(30000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = exact_quantiles(df, [], "v", [0.25, 0.9]).first()
    assert got.q0 == pytest.approx(float(np.quantile(vals, 0.25)), abs=0)
    assert got.q1 == pytest.approx(float(np.quantile(vals, 0.9)), rel=1e-12)


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    rows = global_row_number(df, [F.col("k").asc()], "rn").collect()
    assert sorted(r.rn for r in rows) == list(range(1, 5001))
    assert all(r.rn == r.k + 1 for r in rows)


def test_row_numbers_lose_nothing_over_many_partitions(spark, tmp_path):
    n = 1_000_000
    rows = spark.range(0, n, 1, 12).select(
        F.xxhash64("id").alias("score"), "id", F.concat(F.lit("debtor "), F.col("id")).alias("name"), (F.col("id") % 7).alias("part")
    )
    path = str(tmp_path / "ranked")
    global_row_number(rows, [F.col("score").desc()], "rank").write.parquet(path)
    ranked = spark.read.parquet(path)
    assert ranked.columns == ["score", "id", "name", "part", "rank"]
    found = ranked.agg(F.count("id"), F.countDistinct("id"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (n, n, n, 1, n)
    ends = ranked.select("rank", (F.floor((F.col("rank") - 1) / 1000)).alias("block"), "score").groupBy("block").agg(
        F.min("score").alias("low"), F.max("score").alias("high")
    ).orderBy("block").collect()
    assert all(a["low"] > b["high"] for a, b in zip(ends, ends[1:]))


def test_attach_gives_the_same_rows_when_statistics_are_too_many_to_broadcast(spark, monkeypatch):
    rows = spark.range(1000).select("id", (F.col("id") % 3).alias("k"))
    stats = spark.createDataFrame([(0, 10.0), (1, 20.0)], "k long, cutoff double")
    few = sorted(map(tuple, ranking.attach(rows, stats, ["k"]).collect()))
    monkeypatch.setattr(ranking, "BROADCAST_ROWS", 0)
    assert sorted(map(tuple, ranking.attach(rows, stats, ["k"]).collect())) == few
    assert len(few) == 667
