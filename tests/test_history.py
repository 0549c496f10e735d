"""History windows on a hand-worked panel, and the no-look-ahead law."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cobranza.operators import history as H
from cobranza.plans import features as FE

# Made-up debtor rows for the test (month gaps, a null balance, one payment).
ROWS = [
    (1, dt.date(2025, 5, 1), 100.0, 10, 0),
    (1, dt.date(2025, 6, 1), 200.0, 20, 0),
    (1, dt.date(2025, 8, 1), None, 30, 1),
    (1, dt.date(2025, 9, 1), 400.0, 5, 0),
    (1, dt.date(2025, 11, 1), 300.0, 1, 0),
    (2, dt.date(2025, 10, 1), 0.0, 0, 1),
]


def _panel(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "identificacion long, mes date, saldo_capital double, dias_mora long, pago int")
    return df.withColumn("contacto_total", F.lit(1))


def _hist(spark, rows=ROWS):
    return {(r.identificacion, r.mes): r for r in H.add_history(_panel(spark, rows)).collect()}


def test_hand_worked_history(spark):
    h = _hist(spark)
    d = [r[1] for r in ROWS]
    first, second, third, fourth, fifth = (h[(1, x)] for x in d[:5])
    assert [first.saldo_capital_lag1, second.saldo_capital_lag1, third.saldo_capital_lag1,
            fourth.saldo_capital_lag1, fifth.saldo_capital_lag1] == [None, 100.0, 200.0, None, 400.0]
    assert [first.saldo_avg_3m, second.saldo_avg_3m, third.saldo_avg_3m, fourth.saldo_avg_3m,
            fifth.saldo_avg_3m] == [None, 100.0, 150.0, 150.0, 300.0]
    assert [first.cambio_saldo, second.cambio_saldo, third.cambio_saldo, fourth.cambio_saldo,
            fifth.cambio_saldo] == [None, 100.0, None, None, -100.0]
    assert [r.total_pagos_historicos for r in (first, second, third, fourth, fifth)] == [0, 0, 0, 1, 1]
    assert [r.meses_en_cartera for r in (first, second, third, fourth, fifth)] == [1, 2, 3, 4, 5]
    assert fourth.ratio_pagos_exitosos == pytest.approx(1 / 3.001)
    assert fifth.ratio_pagos_exitosos == pytest.approx(1 / 4.001)
    assert [r.meses_sin_pagar_consecutivos for r in (first, second, third, fourth, fifth)] == [1, 2, 3, 0, 1]
    new = h[(2, dt.date(2025, 10, 1))]
    assert (new.meses_en_cartera, new.es_cliente_nuevo, new.meses_sin_pagar_consecutivos) == (1, 1, 1)


def test_streak_example(spark):
    rows = [(7, dt.date(2025, m, 1), 1.0, 1, y) for m, y in zip(range(1, 6), [0, 0, 1, 0, 0])]
    h = _hist(spark, rows)
    assert [h[(7, dt.date(2025, m, 1))].meses_sin_pagar_consecutivos for m in range(1, 6)] == [1, 2, 3, 0, 1]


def test_fill_history_only_generated_columns(spark):
    df = H.add_history(_panel(spark)).withColumn("flag", F.lit(None).cast("double"))
    out = H.fill_history(df).where("identificacion = 2").first()
    assert out.pago_lag1 == 0.0 and out.saldo_avg_3m == 0.0
    assert out.cambio_saldo is None  # deltas use unfilled lags
    assert out.flag is None  # a column named like a feature is not touched


def test_later_rows_never_change_earlier_features(spark):
    full = _hist(spark)
    cut = _hist(spark, [r for r in ROWS if r[1] <= dt.date(2025, 8, 1)])
    for key, row in cut.items():
        assert row == full[key]


def test_own_label_never_enters_history(spark):
    flipped = [(i, m, s, d, 1 - y) if m == dt.date(2025, 8, 1) else (i, m, s, d, y) for i, m, s, d, y in ROWS]
    a, b = _hist(spark), _hist(spark, flipped)
    key = (1, dt.date(2025, 8, 1))
    skip = {"pago"}
    assert {k: v for k, v in a[key].asDict().items() if k not in skip} == {
        k: v for k, v in b[key].asDict().items() if k not in skip}


def test_new_month_equals_features_of_appended_rows(spark, small):
    from cobranza.plans.panel_queries import curated_panel
    from cobranza.sources.panel import read_raw_new_month

    panel = curated_panel(spark, small)
    new = FE.curate_new_month(read_raw_new_month(spark, small))
    got = FE.new_month_features(panel, new)
    both = panel.unionByName(new.withColumn("pago", F.lit(None).cast("int")))
    expected = FE.build_features(both).join(new.select("identificacion", "mes"), ["identificacion", "mes"])
    cols = got.columns
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in expected.select(*cols).collect())
    assert a == b and len(a) > 0
