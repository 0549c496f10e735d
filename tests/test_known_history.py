"""History as known at load time, on hand-worked resends and against the feature table.  All rows are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cobranza.operators.known_history import point_in_time_history
from cobranza.plans import features as FE
from cobranza.sources.curate import curate
from cobranza.sources.panel import PANEL_SCHEMA


def panel(spark, rows):
    """(debtor, month, load day, pago, balance, arrears) as rows of the panel."""
    fill = {f.name: None for f in PANEL_SCHEMA.fields} | {"contacto_mes_actual": 1, "contacto_mes_anterior": 0, "contacto_ultimos_6meses": 1}
    full = [
        fill | {"identificacion": i, "mes": m, "fecha_carga": dt.datetime(2025, 1, 1) + dt.timedelta(days=d), "pago": p, "saldo_capital": s, "dias_mora": a}
        for i, m, d, p, s, a in rows
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in PANEL_SCHEMA.fields) for r in full], PANEL_SCHEMA)


LOADS = [
    (1, "2025-01", 1, 0, 100.0, 10),
    (1, "2025-02", 32, 1, 80.0, 0),
    (1, "2025-01", 40, 1, 90.0, 5),    # January is corrected after February has arrived
    (1, "2025-04", 100, 0, 60.0, 7),
    (1, "2025-03", 120, 1, 70.0, None),  # March arrives after April
    (1, "2025-05", 130, 0, float("nan"), 9),
    (9999999999, "2025-01", 1, 1, 1.0, 1), (1, "sin mes", 1, 1, 1.0, 1),
]


def test_resends_and_late_months(spark):
    rows = {r.mes.month: r for r in point_in_time_history(panel(spark, LOADS + LOADS[:3])).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    seen = {m: (r.pago_lag1, r.pago_lag2, r.saldo_capital_lag1, r.meses_en_cartera, r.total_pagos_historicos, r.meses_sin_pagar_consecutivos) for m, r in rows.items()}
    assert seen == {
        1: (0, 0, 0, 1, 0, 1),
        2: (0, 0, 100, 2, 0, 2),    # the first version of January
        3: (1, 1, 80, 3, 2, 0),      # both, January corrected
        4: (1, 1, 80, 3, 2, 0),      # March isn't known yet
        5: (0, 1, 60, 5, 3, 1),
    }
    assert rows[5].saldo_avg_3m == 70.0 and rows[5].mora_avg_3m == 3.5 and rows[1].es_cliente_nuevo == 1


def test_later_loads_change_nothing(spark):
    before = {r.mes: r for r in point_in_time_history(panel(spark, LOADS[:4])).collect()}
    after = {r.mes: r for r in point_in_time_history(panel(spark, LOADS)).collect()}
    assert all(after[m] == r for m, r in before.items())


def test_loads_in_order_give_the_feature_table(spark):
    rng = random.Random(5)
    rows = [
        (i, f"2025-{m:02d}", 31 * m, rng.randint(0, 1), rng.choice([None, 0.0, float(rng.randint(1, 9))]), rng.choice([None, rng.randint(0, 90)]))
        for i in range(30) for m in range(1, 13) if rng.random() < 0.8
    ]
    raw = panel(spark, rows)
    known = point_in_time_history(raw).drop("conocida_en")
    expected = FE.build_features(curate(raw)).select(known.columns)
    assert known.dtypes == expected.dtypes
    close = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert close(known) == close(expected)
    assert point_in_time_history(raw.where(F.lit(False))).count() == 0
