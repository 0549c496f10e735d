"""Portfolio tables against SQL, and the laws that they keep.  All rows made here are invented."""

import os

import pytest
from pyspark.sql import functions as F

from cobranza.plans import portfolio as P
from test_known_history import panel
from test_reference_sql import _rows, duckdb_tables

QUERIES = {
    P.balance_roll_forward: P.BALANCE_ROLL_FORWARD_SQL,
    P.first_payment_curves: P.FIRST_PAYMENT_CURVES_SQL,
    P.shareable_panel: P.SHAREABLE_PANEL_SQL,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_portfolio_tables_match_sql(spark, data_dir, query, tables):
    folder = os.path.join(data_dir, tables)
    expected = duckdb_tables(folder).execute(QUERIES[query])
    found = query(spark, folder)
    assert found.columns == [c[0] for c in expected.description]
    # Sums of balances depend on their order in the last digits.
    digits = lambda rows: [tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in rows]
    assert _rows(digits(found.collect())) == _rows(digits(expected.fetchall()))


def test_balances_add_up_and_carry_over(spark):
    rows = [(1, "2025-01", 1, 0, 100.0, 0), (1, "2025-02", 1, 0, 70.0, 0), (2, "2025-02", 1, 0, 5.0, 0), (2, "2025-04", 1, 0, None, 0)]
    found = {r.mes.month: tuple(r)[2:] for r in P.roll_forward(panel(spark, rows)).collect()}
    assert found == {1: (0, 100, 0, 0, 0, 100), 2: (100, 5, 0, 0, 30, 75), 3: (75, 0, 75, 0, 0, 0), 4: (0, 0, 0, 0, 0, 0)}


def test_debtors_who_leave_unpaid_count_until_then(spark):
    rows = [(1, "2025-01", 1, 1, 1.0, 0), (2, "2025-02", 1, 0, 1.0, 0), (3, "2025-01", 1, 0, 1.0, 0), (3, "2025-03", 1, 1, 1.0, 0)]
    found = [(r.meses, r.en_riesgo, r.pagan, round(r.proporcion_pagada, 6)) for r in P.payment_curves(panel(spark, rows)).orderBy("meses").collect()]
    assert found == [(0, 3, 1, round(1 / 3, 6)), (2, 1, 1, 1.0)]


def test_no_shared_group_is_small(spark, small):
    groups = P.shareable_panel(spark, small, secret="another").groupBy(P.TRAITS).agg(F.count_distinct("seudonimo").alias("n"))
    assert groups.agg(F.min("n")).first()[0] >= P.SMALLEST_GROUP


def test_empty_panel(spark):
    empty = panel(spark, [(1, "2025-01", 1, 0, 1.0, 0)]).limit(0)
    assert [P.roll_forward(empty).count(), P.payment_curves(empty).count(), P.anonymous_panel(empty, "x").count()] == [0, 0, 0]
