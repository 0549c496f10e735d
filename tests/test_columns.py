"""Row-level rules on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from cobranza.functions import columns as C


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_normalize_name():
    assert C.normalize_name(" Saldo Capital ") == "saldo_capital"
    assert C.normalize_name(C.normalize_name(" Saldo Capital ")) == "saldo_capital"


def test_parse_month(spark):
    got = _one(spark, ["2025-09", "2025-9", "2025-13", "x", "202509", "2024/07", "", " 2025-09", None], C.parse_month)
    assert got == [dt.date(2025, 9, 1), dt.date(2025, 9, 1)] + [None] * 7


def test_normalize_gender(spark):
    got = _one(spark, [" h ", "Masculino", "M", "mujer", "x", None, "\tF", "Femenino ", "NO REPORTA", "", "m "],
               C.normalize_gender)
    assert got == ["M", "M", "M", "F", "sin_info", "sin_info", "F", "F", "sin_info", "sin_info", "M"]


def test_debt_age(spark):
    def age(c):
        return C.days_until(dt.date(2025, 12, 1), C.parse_debt_date(c))

    got = _one(spark, ["2025-11-01", "2025-12-05", "x", None, "31/10/2025", "00/00/0000", "2025-02-30", "SIN FECHA"], age)
    assert got == [30, 0, None, None, 31, None, None, None]


def test_smoothed_ratio(spark):
    df = spark.createDataFrame([(30, 0.0), (30, -1.0), (None, 5.0)], "m long, s double")
    got = [r.o for r in df.select(C.smoothed_ratio("m", "s").alias("o")).collect()]
    assert got == [30.0, None, None]


def test_recent_payment(spark):
    df = spark.createDataFrame([(1, 1), (0, 0), (0, 1), (None, None)], "a int, b int")
    assert [r.o for r in df.select(C.recent_payment("a", "b").alias("o")).collect()] == [1, 1, 0, 0]


def test_bins(spark):
    assert _one(spark, [0.0, 500000.0, 500001.0, 10000001.0, None, -1.0], C.bin_balance, "double") == [
        None, "bajo", "medio", "muy_alto", None, None]
    assert _one(spark, [-1, 0, 30, 31, 91, None], C.bin_arrears, "long") == [
        None, "al_dia", "mora_leve", "mora_grave", "critico", None]
    assert _one(spark, [0, 30, 31, 1500, 1501, None], C.bin_debt_age, "int") == [
        "0-30d", "0-30d", "31-90d", "2-4a", "4a+", None]


def test_period_keys(spark):
    d = [dt.date(2025, 9, 1), dt.date(2025, 11, 1)]
    assert _one(spark, d, C.period_int, "date") == [202509, 202511]
    assert _one(spark, d, C.period_str, "date") == ["202509", "202511"]
    assert _one(spark, d, C.quarter, "date") == [3, 4]
    assert _one(spark, d, lambda c: C.month_flag(c, C.HIGH_SEASON_MONTHS), "date") == [1, 0]
