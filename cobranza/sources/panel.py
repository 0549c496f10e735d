"""Schemas of the portfolio tables and validated reads.

A read checks the stored schema against the declared one before any row is
scanned, so a load with a missing or retyped column fails at once instead of
deep inside a job.  Reads are plain parquet scans: Catalyst prunes columns and
pushes filters into them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("identificacion", T.LongType()),
        T.StructField("mes", T.StringType()),
        T.StructField("tipo_documento", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("rango_edad_probable", T.StringType()),
        T.StructField("departamento", T.StringType()),
        T.StructField("banco", T.StringType()),
        T.StructField("saldo_capital", T.DoubleType()),
        T.StructField("dias_mora", T.LongType()),
        T.StructField("antiguedad_deuda", T.StringType()),
        T.StructField("meses_desde_ultimo_pago", T.DoubleType()),
        T.StructField("pago_mes_anterior", T.IntegerType()),
        T.StructField("sin_pago_previo", T.IntegerType()),
        T.StructField("contacto_mes_actual", T.IntegerType()),
        T.StructField("contacto_mes_anterior", T.IntegerType()),
        T.StructField("contacto_ultimos_6meses", T.IntegerType()),
        T.StructField("duracion_llamadas_ultimos_6meses", T.DoubleType()),
        T.StructField("pago", T.IntegerType()),
        T.StructField("fecha_carga", T.TimestampType()),
    ]
)

# The month to score has the same columns without the label.
NEW_MONTH_SCHEMA = T.StructType([f for f in PANEL_SCHEMA.fields if f.name != "pago"])

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("identificacion", T.LongType()),
        T.StructField("mes", T.DateType()),
        T.StructField("pago", T.IntegerType()),
        T.StructField("probabilidad_pago", T.DoubleType()),
        T.StructField("prediccion", T.IntegerType()),
        T.StructField("modelo", T.StringType()),
        T.StructField("fecha_score", T.TimestampType()),
    ]
)

PANEL_TABLE = "cartera_mes"
NEW_MONTH_TABLE = "cartera_a_calificar"
SCORES_TABLE = "predicciones"


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, expected: T.StructType, what: str) -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_checked(spark: SparkSession, path: str, expected: T.StructType) -> DataFrame:
    """Read a parquet table after checking its footer schema.

    Only the declared columns are selected, in declared order; extra stored
    columns are ignored.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, expected, path)
    return df.select(*[f.name for f in expected.fields])


def read_raw_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The labeled panel exactly as loaded (repeats, NaN and dirt included)."""
    return read_checked(spark, table_path(folder, PANEL_TABLE), PANEL_SCHEMA)


def read_raw_new_month(spark: SparkSession, folder: str) -> DataFrame:
    """The unlabeled month to score, exactly as loaded."""
    return read_checked(spark, table_path(folder, NEW_MONTH_TABLE), NEW_MONTH_SCHEMA)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exported scores of earlier model versions, exactly as loaded."""
    return read_checked(spark, table_path(folder, SCORES_TABLE), SCORES_SCHEMA)


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Exported scores with exact repeated rows counted once."""
    return scores.dropDuplicates()


def labeled_scores(scores: DataFrame) -> DataFrame:
    """Distinct exported scores that have both a realised label and a score."""
    return distinct_scores(scores).where(
        F.col("pago").isNotNull() & F.col("probabilidad_pago").isNotNull()
    )
