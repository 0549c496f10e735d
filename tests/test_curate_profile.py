"""Curation laws and profiling on hand-made and odd tables."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from cobranza.plans import model_queries as MQ
from cobranza.plans import panel_queries as PQ
from cobranza.plans import profile_queries as PR
from cobranza.sources import curate as CU
from cobranza.sources.panel import PANEL_SCHEMA, SchemaMismatch, check_schema, read_raw_panel
from pyspark.sql import types as T


def test_schema_check_rejects_missing_and_retyped():
    bad = T.StructType([f if f.name != "pago" else T.StructField("pago", T.StringType()) for f in PANEL_SCHEMA.fields
                        if f.name != "banco"])
    with pytest.raises(SchemaMismatch, match="banco.*|.*pago"):
        check_schema(bad, PANEL_SCHEMA, "t")


def test_curation_is_idempotent_under_repeats_and_reordering(spark, small):
    raw = read_raw_panel(spark, small)
    once = sorted(tuple(r) for r in CU.curate(raw).collect())
    doubled = raw.unionByName(raw).orderBy(F.rand(7)).repartition(5)
    again = sorted(tuple(r) for r in CU.curate(doubled).collect())
    assert once == again
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))


def test_latest_load_wins_and_quarantine(spark):
    # Made-up loads for the test: a resend, an exact repeat, a bad month and the placeholder id.
    base = [None] * 17
    rows = []
    for ident, mes, pago, ts in [
        (1, "2025-09", 0, "2025-10-01 00:00:00"),
        (1, "2025-9", 1, "2025-10-05 00:00:00"),
        (1, "2025-9", 1, "2025-10-05 00:00:00"),
        (2, "2025-13", 0, "2025-10-01 00:00:00"),
        (9999999999, "2025-09", 0, "2025-10-01 00:00:00"),
    ]:
        r = [ident, mes] + base
        r[17] = pago
        r[18] = dt.datetime.fromisoformat(ts)
        rows.append(tuple(r))
    raw = spark.createDataFrame(rows, PANEL_SCHEMA)
    cur = CU.curate(raw).collect()
    assert [(r.identificacion, r.mes, r.pago) for r in cur] == [(1, dt.date(2025, 9, 1), 1)]
    reasons = sorted(r.reason for r in CU.quarantined(raw).collect())
    assert reasons == ["bad_month", "placeholder_id"]


def test_queries_survive_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    for q in [PQ.ingest_panel, PQ.build_features, PQ.new_month_features, PR.describe_numeric,
              PR.describe_categorical, PR.data_quality_by_load, PR.correlation_matrix]:
        assert q(spark, odd).count() >= 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_rows_before_the_exchange(spark, small):
    plan = _plan(PQ.ingest_panel(spark, small))
    # A partial window-group limit sits below the only exchange.
    assert plan.count("Exchange hashpartitioning") == 1
    below = plan[plan.index("Exchange hashpartitioning"):]
    assert "WindowGroupLimit" in below and "Partial" in below
    assert "PushedFilters: [IsNotNull(identificacion), Not(EqualTo(identificacion,9999999999))" in plan


def test_feature_table_shuffles_twice_at_most(spark, small):
    plan = _plan(PQ.build_features(spark, small))
    assert plan.count("Exchange hashpartitioning") == 2


def test_hot_key_copies_collapse(spark, small):
    raw = read_raw_panel(spark, small)
    one = raw.where("identificacion <> 9999999999").limit(1)
    # 5000 made-up copies of one loaded row: a hot group of copies.
    copies = one.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_n")
    hot = raw.unionByName(copies)
    assert CU.curate(hot).count() == CU.curate(raw).count()


def test_repeats_by_load_without_shuffling_whole_rows(spark, small, tmp_path):
    one = read_raw_panel(spark, small).limit(1)
    # Made-up loads: a row twice, and two rows that differ in which column is null.
    other = [one.withColumns({a: F.lit(None).cast("int"), b: F.lit(1)}) for a, b in (("pago_mes_anterior", "sin_pago_previo"), ("sin_pago_previo", "pago_mes_anterior"))]
    one.union(one).union(other[0]).union(other[1]).write.parquet(str(tmp_path / "cartera_mes.parquet"))
    found = PR.data_quality_by_load(spark, str(tmp_path))
    assert [(r["rows"], r.repeats) for r in found.collect()] == [(4, 1)]
    plan = _plan(PR.data_quality_by_load(spark, small))
    assert "departamento" not in plan[:plan.rindex("Exchange")]


def test_columns_are_aligned_on_stored_rows(spark, small):
    assert "Window" not in _plan(MQ.align_columns(spark, small))
