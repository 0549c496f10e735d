"""Model stages: scaling, weights, rounds, the boosted prefix property, leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F


def _toy(spark, n=400, seed=3):
    # Made-up rows for the test: two informative features and noise.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, c = rng.random(), rng.random(), rng.random()
        y = 1 if a + 0.5 * b + 0.3 * rng.random() > 1.1 else 0
        rows.append((i, y, [a, b, c]))
    return spark.createDataFrame(rows, "identificacion long, pago int, features array<double>")


def test_target_encoding_example(spark):
    from cobranza.operators import encode as E

    # Made-up training rows: value A has 10 payers in 20 rows, B 10 in 80.
    rows = [("A", 1 if i < 10 else 0) for i in range(20)] + [("B", 1 if i < 10 else 0) for i in range(80)]
    train = spark.createDataFrame(rows, "banco string, pago int")
    enc = E.fit_target_encoder(train, ["banco"])
    assert enc.prior == pytest.approx(0.2)
    probe = spark.createDataFrame([("A",), ("B",), ("C",)], "banco string")
    got = {r.banco_raw: r.banco for r in enc.transform(probe.withColumn("banco_raw", F.col("banco"))).collect()}
    assert got["A"] == pytest.approx(0.35, abs=1e-6)
    assert got["B"] == pytest.approx(0.125185, abs=1e-6)
    assert got["C"] == pytest.approx(0.2)


def test_one_hot_uses_train_levels(spark):
    from cobranza.operators import encode as E

    train = spark.createDataFrame([("F", "26-35"), ("M", "36-45"), ("sin_info", None)],
                                  "genero string, rango_edad_probable string")
    enc = E.fit_one_hot(train)
    assert enc.levels["genero"] == ["M", "sin_info"]
    assert enc.levels["saldo_capital_rango"] == ["medio", "alto", "muy_alto"]
    test = spark.createDataFrame([("M", None, None, None, None)],
                                 "genero string, rango_edad_probable string, saldo_capital_rango string, "
                                 "dias_mora_categoria string, antiguedad_deuda_rango string")
    row = enc.transform(test).first()
    assert row.genero_M == 1 and row.genero_sin_info == 0
    assert row["rango_edad_probable_36-45"] == 0  # null is all zeros
