"""Version comparison and redundant features against plain Python.  All rows are made up for the tests."""

import datetime as dt
import math
import random
from statistics import variance

import numpy as np
import pandas as pd

from cobranza.plans import model_choice as M
from cobranza.sources.panel import SCORES_SCHEMA


def score_rows(spark, rows):
    day, at = dt.date(2025, 1, 1), dt.datetime(2025, 2, 1)
    return spark.createDataFrame([(i, day, pago, p, None, model, at) for i, model, pago, p in rows], SCORES_SCHEMA)


def test_versions_compared_pair_by_pair(spark):
    rng = random.Random(3)
    rows, both = [], []
    for i in range(200):
        pago, a = int(rng.random() < 0.3), round(rng.random(), 1)
        b = round(min(1.0, max(0.0, a + rng.gauss(0.2 * pago, 0.2))), 1)
        rows += [(i, "x", pago, a), (i, "y", pago, b)]
        both.append((pago, a, b))
    # None of these counts: scored twice, labels that differ, no label, one version only.
    rows += [(900, "x", 1, 0.1), (900, "x", 1, 0.2), (900, "y", 1, 0.3), (901, "x", 1, 0.1), (901, "y", 0, 0.1), (902, "x", None, 0.1), (902, "y", 1, 0.1), (903, "x", 1, 0.1)]
    wins = lambda p, q: (p > q) + (p == q) / 2
    paid, unpaid = ([r for r in both if r[0] == k] for k in (1, 0))
    mean = lambda v: sum(v) / len(v)
    share = {k: ([mean([wins(r[k], q[k]) for q in unpaid]) for r in paid], [mean([wins(q[k], r[k]) for q in paid]) for r in unpaid]) for k in (1, 2)}
    d, e = ([a - b for a, b in zip(share[1][k], share[2][k])] for k in (0, 1))
    error = math.sqrt(variance(d) / len(paid) + variance(e) / len(unpaid))
    (r,) = M.compare_versions(score_rows(spark, rows + rows[:5])).collect()
    assert (r.modelo_a, r.modelo_b, r.payers, r.non_payers) == ("x", "y", len(paid), len(unpaid))
    assert np.allclose([r.auc_a, r.auc_b, r.diferencia, r.error_estandar], [mean(share[1][0]), mean(share[2][0]), mean(d), error])
    assert r.distinguible == int(abs(mean(d)) > 1.96 * error)


def test_versions_without_a_class_or_a_partner(spark):
    (r,) = M.compare_versions(score_rows(spark, [(1, "x", 1, 0.5), (1, "y", 1, 0.5)])).collect()
    assert (r.payers, r.non_payers, r.auc_a, r.error_estandar, r.distinguible) == (1, 0, None, None, None)
    assert M.compare_versions(score_rows(spark, [(1, "x", 1, 0.5), (2, "y", 1, 0.5)])).count() == 0


def test_correlations_of_known_pairs(spark):
    rng = np.random.default_rng(4)
    table = pd.DataFrame({"a": rng.normal(1e9, 1, 300), "b": rng.normal(size=300), "same": 5.0, "none": np.nan})
    table["c"] = -3 * table["a"] + rng.normal(size=300)
    table.loc[rng.random(300) < 0.3, ["b", "c"]] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in table.to_numpy()]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in table)).repartition(5)
    assert np.allclose(M.pairwise_correlations(df, list(table)), table.corr().to_numpy(), atol=1e-6, equal_nan=True)


def test_one_column_of_each_group_stays():
    cols, r = ["d", "b", "c", "a", "e"], np.eye(5)
    r[0, 1] = r[1, 0] = -0.95
    r[1, 2] = r[2, 1] = 0.9
    found = M.choose_features(cols, r, np.array([0.3, -0.5, 0.5 + 1e-12, np.nan, 0.0]))
    assert found == [("d", "b", 0.3, 0), ("b", "b", -0.5, 1), ("c", "b", 0.5 + 1e-12, 0), ("a", "a", None, 1), ("e", "e", 0.0, 1)]


def test_feature_table_is_reduced_to_the_kept_columns(spark, small, tmp_path):
    choice = M.reduce_features(M.read_raw_panel(spark, small), str(tmp_path)).collect()
    kept = {r.variable for r in choice if r.conservar}
    assert len(kept) == len({r.grupo for r in choice}) < len(choice)
    columns = set(spark.read.parquet(str(tmp_path / "features")).columns)
    assert kept <= columns and not columns & {r.variable for r in choice if not r.conservar}
