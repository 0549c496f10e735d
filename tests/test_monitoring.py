"""Monitoring jobs against plain Python on small rows.  All rows are made up for the tests."""

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from cobranza.operators.drift import stability_index
from cobranza.operators.ranking import running_total
from cobranza.plans import monitoring as M
from cobranza.plans import panel_queries as PQ
from cobranza.sources.panel import SCORES_SCHEMA, read_scores
from test_known_history import panel


def test_running_total_equals_a_loop(spark):
    rng = random.Random(1)
    rows = [(g, v, rng.randint(1, 5)) for g, n in (("a", 500), ("b", 3)) for v in range(n)]
    found = running_total(spark.createDataFrame(rows, "g string, v int, n int").repartition(7), ["g"], "v", {"upto": "n"}).collect()
    assert len(found) == len(rows)
    assert all(r.upto == sum(n for g, v, n in rows if g == r.g and v <= r.v) for r in found)


def plain_index(old, new):
    known = sorted(v for v in old if v is not None)
    if known and isinstance(known[0], str):
        group = lambda v: v
    else:
        cuts = [next(v for i, v in enumerate(known) if 10 * sum(w <= v for w in known) >= k * len(known)) for k in range(1, 10)] if known else []
        group = lambda v: None if v is None else sum(c < v for c in cuts)
    a, b = Counter(map(group, old)), Counter(map(group, new))
    share = lambda c, g, n: c[g] / len(n) or 0.0001
    psi = sum((share(b, g, new) - share(a, g, old)) * math.log(share(b, g, new) / share(a, g, old)) for g in a | b)
    return psi, sum(n for g, n in b.items() if not a[g])


def test_stability_index_equals_plain_python(spark):
    rng = random.Random(2)
    make = lambda n, shift: [(rng.choice("xyz" if shift else "wxy"), rng.choice([None, 1, 1, 2, rng.randint(0, 50) + shift]), None if rng.random() < 0.1 else rng.gauss(shift, 1), None) for _ in range(n)]
    old, new, kind = make(300, 0), make(80, 2), "t string, i int, d double, none double"
    found = {r.column_name: (r.psi, r.unseen_rows) for r in stability_index(spark.createDataFrame(old, kind), spark.createDataFrame(new, kind)).collect()}
    assert set(found) == {"t", "i", "d", "none"}
    for k, name in enumerate(["t", "i", "d", "none"]):
        psi, unseen = plain_index([r[k] for r in old], [r[k] for r in new])
        assert math.isclose(found[name][0], psi, abs_tol=1e-9) and found[name][1] == unseen


def test_stage_moves(spark):
    rows = [
        (1, "2025-01", 1, 0, 1.0, 0), (1, "2025-02", 1, 0, 1.0, 20), (1, "2025-02", 1, 0, 1.0, 40), (1, "2025-04", 1, 0, 1.0, 100),
        (2, "2025-01", 1, 0, 1.0, None), (2, "2025-02", 1, 0, 1.0, 0), (3, "2025-01", 1, 0, 1.0, 0),
    ]
    found = {(r.mes.month, r.desde, r.hasta): (r.deudores, r.proporcion) for r in M.stage_moves(panel(spark, rows)).collect()}
    assert found == {
        (1, "al_dia", "mora_grave"): (1, 0.5), (1, "al_dia", "fuera"): (1, 0.5), (1, "sin_info", "al_dia"): (1, 1.0),
        (2, "mora_grave", "fuera"): (1, 1.0), (2, "al_dia", "fuera"): (1, 1.0),
    }


def test_transitions_add_up_to_the_panel(spark, small):
    moves = M.arrears_transitions(spark, small).groupBy("mes").agg(F.sum("deudores").alias("n")).collect()
    sizes = {r.mes: r["count"] for r in PQ.ingest_panel(spark, small).groupBy("mes").count().collect()}
    del sizes[max(sizes)]
    assert {r.mes: r.n for r in moves} == sizes


def test_settled_scores(spark, small):
    day = dt.date(2025, 1, 1)
    at = dt.datetime(2025, 2, 1)
    raw = panel(spark, [(1, "2025-01", 1, 0, 1.0, 0), (1, "2025-01", 9, 1, 1.0, 0), (2, "2025-1", 1, 0, 1.0, 0)])
    scores = [(i, day, pago, 0.5, 1, "m", at) for i, pago in [(1, 0), (1, 0), (1, None), (2, 0), (3, 1), (9999999999, None)]]
    found = M.settled(spark.createDataFrame(scores, SCORES_SCHEMA), raw).collect()
    assert sorted((r.identificacion, r.estado, r.pago_vigente) for r in found) == [
        (1, "completado", 1), (1, "corregido", 1), (2, "igual", 0), (3, "sin_panel", 1), (9999999999, "sin_panel", None),
    ]
    assert M.settle_scores(spark, small).count() == read_scores(spark, small).distinct().count()


def test_drift_of_the_new_month_covers_all_attributes(spark, small):
    rows = M.new_month_drift(spark, small).collect()
    assert len(rows) == 15 and all(r.psi >= 0 for r in rows)
    assert M.point_in_time_history(spark, small).count() == PQ.ingest_panel(spark, small).count()
