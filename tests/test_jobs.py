"""Written outputs: partitioned tables, replace-on-rerun, ranked CSV, the full job."""

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cobranza.plans import jobs as J
from cobranza.plans import model_queries as MQ
from cobranza.plans import panel_queries as PQ


def test_ingest_rerun_replaces_output(spark, small):
    out = tempfile.mkdtemp(prefix="ingest-")
    J.run_ingest(spark, small, out)
    J.run_ingest(spark, small, out)
    curated = spark.read.parquet(os.path.join(out, "curated"))
    assert curated.count() == PQ.ingest_panel(spark, small).count()
    assert os.path.isdir(os.path.join(out, "curated", "mes=2025-10-01"))
    reasons = {r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).select("reason").distinct().collect()}
    assert reasons <= {"bad_month", "placeholder_id"} and reasons


def test_features_written_by_month(spark, small):
    out = tempfile.mkdtemp(prefix="features-")
    J.run_features(spark, small, out)
    written = spark.read.parquet(os.path.join(out, "features"))
    assert written.count() == PQ.build_features(spark, small).count()


def test_propensity_job_outputs_and_invariants(spark, small):
    out = tempfile.mkdtemp(prefix="job-")
    fit = MQ.run_propensity_job(spark, small, out)
    scores = spark.read.option("header", True).option("inferSchema", True).csv(os.path.join(out, "scores"))
    assert scores.count() == fit.prepared.split("test").count()
    bad = scores.where((F.col("probabilidad_pago") < 0) | (F.col("probabilidad_pago") > 1)).count()
    assert bad == 0
    imp = spark.read.parquet(os.path.join(out, "feature_importance")).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))
    curve = MQ.early_stopping(spark, small).collect()
    assert sum(r.best for r in curve) == 1
    best = max(curve, key=lambda r: (r.validation_auc, -r["round"]))
    assert best.best == 1
    counts = {(r.stage, r.pago): r.rows for r in spark.read.parquet(os.path.join(out, "class_counts")).collect()}
    assert counts[("after", 1)] == max(counts[("before", 1)], int(0.3 * counts[("before", 0)]))
    test = MQ.propensity_end_to_end(spark, small)
    cut = test.approxQuantile("probabilidad_pago", [0.9], 0.0)
    assert test.where("prediccion = 1").count() >= 1 and cut
    comparison = {r.model: r for r in MQ.model_comparison(spark, small).collect()}
    assert comparison["boosted"].used == 1 and comparison["logistic"].used == 0


def test_score_new_month_ranks_every_curated_row(spark, small):
    from cobranza.plans import features as FE
    from cobranza.sources.panel import read_raw_new_month

    ranked = MQ.score_new_month(spark, small).collect()
    curated = FE.curate_new_month(read_raw_new_month(spark, small)).count()
    assert len(ranked) == curated
    assert sorted(r["rank"] for r in ranked) == list(range(1, curated + 1))
    ordered = sorted(ranked, key=lambda r: r["rank"])
    keys = [(-r.probabilidad_pago, r.identificacion) for r in ordered]
    assert keys == sorted(keys)
    assert all(0.0 <= r.probabilidad_pago <= 1.0 for r in ranked)
