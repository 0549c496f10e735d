"""Calibration, call plan, decision report, backtest and encoded columns.  Made-up rows, and quality bars on the sample tables."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cobranza.functions.columns import plain_name
from cobranza.operators import encode as E
from cobranza.operators.ranking import exact_auc
from cobranza.plans import model_queries as MQ
from test_known_history import panel


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_plain_names(spark):
    names = ["Nariño", " bogotá d.c.\t", " META", "", " ", None, "SAN ANDRÉS", "Ürümqi-ß"]
    found = spark.createDataFrame([(k, n) for k, n in enumerate(names)], "k int, n string").select(plain_name("n").alias("n")).collect()
    assert [r.n for r in found] == ["NARINO", "BOGOTA D.C.", "META", "sin_info", "sin_info", "sin_info", "SAN ANDRES", "URUMQI-SS"]


def test_boosted_model_ranks_payers_of_the_validation_month(spark, sample):
    auc = exact_auc(MQ.train_boosted(spark, sample), [], "probabilidad_pago", "pago").first().auc
    assert auc >= 0.65


def test_decision_report(spark):
    rng = random.Random(2)
    make = lambda n: [(k, int(rng.random() < 0.3), round(rng.random(), 2)) for k in range(n)]
    kind = "identificacion long, pago int, probabilidad_pago double"
    validation, test = make(200), make(151)
    report = lambda rows: MQ.decision_report(spark.createDataFrame(validation, kind), spark.createDataFrame(rows, kind), tempfile.mkdtemp(prefix="decisions-"), 0.9)
    found = {r.regla: r for r in report(test).collect()}
    assert set(found) == {"tuned", "top_decile"}

    def f1(cut):
        tp = sum(y for _, y, p in validation if p >= cut)
        return 2 * tp / (sum(p >= cut for _, _, p in validation) + sum(y for _, y, _ in validation))

    assert found["tuned"].umbral == max([0.1 + 0.05 * i for i in range(16)], key=lambda t: (f1(t), -t))
    for r in found.values():
        called = [y for _, y, p in test if p >= r.umbral]
        assert (r.rows, r.tp, r.fp, r.tp + r.fn) == (151, sum(called), len(called) - sum(called), sum(y for _, y, _ in test))
        assert r.base_rate == pytest.approx((r.tp + r.fn) / r.rows) and r.lift == pytest.approx(r.precision / r.base_rate)
    flipped = {r.regla: r.umbral for r in report([(k, 1 - y, p) for k, y, p in test]).collect()}
    assert flipped == {k: r.umbral for k, r in found.items()}


def test_encoded_columns_by_hand(spark):
    rows = [(i, f"2025-0{m}", 1, i % 2, 100.0, 5) for i in range(4) for m in (8, 9)] + [(5, "2025-10", 1, 0, 7.0, 0), (6, "2025-11", 1, 0, 8.0, 0)]
    ages = F.when(F.col("identificacion") == 0, "18-25").when(F.col("identificacion") == 1, "26-35").otherwise("36-45")
    folder = tempfile.mkdtemp(prefix="panel-")
    panel(spark, rows).withColumn("rango_edad_probable", ages).withColumn("genero", F.lit("M")).write.parquet(f"{folder}/cartera_mes.parquet")
    columns = MQ.align_columns(spark, folder).collect()
    names = {s: [r.column_name for r in sorted(columns, key=lambda r: r.position) if r.split == s] for s in ("train", "validation", "test")}
    assert names["train"] == names["validation"] == names["test"]
    # The validation row's one level is the first of its split, so encoding it alone gives neither column.
    filled = {(r.split, r.column_name) for r in columns if r.filled}
    ages = ["rango_edad_probable_26-35", "rango_edad_probable_36-45"]
    assert filled == {(s, c) for s in ("validation", "test") for c in ages}
    matrix = {(r.identificacion, r.mes.month): dict(zip(names["train"], r.features)) for r in MQ.feature_matrix(spark, folder).collect()}
    assert len(matrix) == 10 and matrix[1, 9][ages[0]] == 1 and matrix[0, 9][ages[0]] == 0 and matrix[6, 11][ages[1]] == 1
    assert (matrix[1, 9]["pago_lag1"], matrix[1, 9]["saldo_capital"], matrix[1, 9]["dias_mora"], matrix[5, 10]["pago_lag1"]) == (1, 100, 5, 0)
    assert not {"identificacion", "mes", "pago", "fecha_carga"} & set(names["train"])


def test_too_many_levels_are_refused(spark, monkeypatch):
    monkeypatch.setattr(E, "MOST_LEVELS", 3)
    rows = spark.createDataFrame([(str(k), "a") for k in range(5)], "x string, y string")
    assert E.observed_levels(rows, ["y"]) == {"y": ["a"]}
    with pytest.raises(ValueError, match="column x has more than 3 levels"):
        E.observed_levels(rows, ["x", "y"])
