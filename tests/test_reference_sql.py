"""Every query with reference SQL returns exactly what DuckDB computes from it."""

import datetime as dt
import math
import os

import duckdb
import pytest

from cobranza.plans import panel_queries as PQ
from cobranza.plans import profile_queries as PR
from cobranza.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    name: getattr(mod, name)
    for mod in (PQ, PR,)
    for name in REFERENCE_SQL
    if getattr(getattr(mod, name, None), "__module__", None) == mod.__name__
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def duckdb_tables(folder):
    """A DuckDB connection with the tables of a folder as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["cartera_mes", "cartera_a_calificar", "predicciones"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, small, name):
    expected = duckdb_tables(small).execute(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in QUERIES[name](spark, small).collect()]
    assert _rows(got) == _rows(expected)
