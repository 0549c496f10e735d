"""Named profiling queries over the raw panel, as loaded.

These describe the table before any cleaning: shape, missing values,
repeats, distributions, outliers, correlations and label rates.  Each one is
a fixed number of aggregation passes whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobranza.functions.columns import PLACEHOLDER_ID, parse_month, utc_date
from cobranza.operators import profile as P
from cobranza.sources.curate import curate
from cobranza.sources.panel import read_raw_panel

LABEL = "pago"
ENTITY = "identificacion"

# 0/1 indicators and call duration: excluded from the outlier fences.
FLAG_LIKE = [
    "pago_mes_anterior", "sin_pago_previo", "contacto_mes_actual", "contacto_mes_anterior",
    "contacto_ultimos_6meses", "duracion_llamadas_ultimos_6meses", "pago",
]

# Text columns whose every value appears in the frequency report.
FULL_VALUE_COUNTS = ["genero"]


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and each column's type of the raw panel."""
    return P.table_shape(read_raw_panel(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NaN included) per column, most first."""
    return P.null_counts(read_raw_panel(spark, folder))


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows minus distinct values per column, most first."""
    return P.duplicate_counts(read_raw_panel(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric column."""
    raw = read_raw_panel(spark, folder)
    return P.describe_numeric(raw, P.numeric_columns(raw))


def describe_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count, distinct count and commonest value of each text column."""
    raw = read_raw_panel(spark, folder)
    return P.describe_categorical(raw, P.text_columns(raw))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The eight commonest values of each text column (every gender spelling)."""
    raw = read_raw_panel(spark, folder)
    return P.value_counts(raw, P.text_columns(raw), 8, FULL_VALUE_COUNTS).select(
        "column_name", "value", "n", "rank"
    )


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile fences and values outside them for each continuous numeric column."""
    raw = read_raw_panel(spark, folder)
    return P.iqr_outliers(raw, P.numeric_columns(raw, FLAG_LIKE))


def rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, payers and payment rate per parsed month, every loaded row counted."""
    raw = read_raw_panel(spark, folder)
    return (
        raw.select(parse_month("mes").alias("mes"), LABEL)
        .where(F.col("mes").isNotNull())
        .groupBy("mes")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("bigint").alias("payers"))
        .withColumn("payment_rate", F.col("payers") / F.col("rows"))
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    raw = read_raw_panel(spark, folder)
    return P.correlation_pairs(raw, P.numeric_columns(raw, [ENTITY]))


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric column's correlation with the label, strongest first."""
    raw = read_raw_panel(spark, folder)
    return P.target_correlation(raw, P.numeric_columns(raw, [ENTITY, LABEL]), LABEL)


def rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and payment rate per value of every text column, best first."""
    raw = read_raw_panel(spark, folder)
    return P.rate_by_category(raw, P.text_columns(raw), LABEL).select(
        "column_name", "value", "rows", "payment_rate", "rank"
    )


def preview(spark: SparkSession, folder: str, head: int = 10, tail: int = 5) -> DataFrame:
    """First and last curated rows in (debtor, month) order.

    Each side is a top-k (``TakeOrderedAndProject``): every task keeps only
    its own first k rows before they are merged.
    """
    cols = [ENTITY, "mes", "saldo_capital", "dias_mora", LABEL]
    cur = curate(read_raw_panel(spark, folder)).select(*cols)
    first = cur.orderBy(F.col(ENTITY).asc(), F.col("mes").asc()).limit(head)
    last = cur.orderBy(F.col(ENTITY).desc(), F.col("mes").desc()).limit(tail)
    w_first = Window.orderBy(F.col(ENTITY).asc(), F.col("mes").asc())
    w_last = Window.orderBy(F.col(ENTITY).desc(), F.col("mes").desc())
    return first.select(F.lit("head").alias("part"), F.row_number().over(w_first).alias("position"), *cols).unionByName(
        last.select(F.lit("tail").alias("part"), F.row_number().over(w_last).alias("position"), *cols)
    )


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count, min and max; approximate quartiles and distinct counts."""
    raw = read_raw_panel(spark, folder)
    return P.approx_describe_numeric(raw, P.numeric_columns(raw))


def approx_distinct_debtors(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Rows and approximate distinct debtors per month, plus all months (null mes).

    HyperLogLog++ sketches merge map-side, so the estimate needs one pass and
    a shuffle of one sketch per month per task.
    """
    raw = read_raw_panel(spark, folder)
    months = raw.select(parse_month("mes").alias("mes"), ENTITY).where(F.col("mes").isNotNull())
    return (
        months.rollup("mes")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(ENTITY, rsd).alias("debtors"),
        )
        .select("mes", "rows", "debtors")
    )


def data_quality_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per load date: rows, unreadable months, placeholder ids, late rows, repeats.

    Repeated rows are found by two hashes of the whole row, 128 bits together,
    so that the rows themselves needn't be kept in memory or shuffled.
    """
    raw = read_raw_panel(spark, folder)
    load_date = utc_date("fecha_carga")
    month = parse_month("mes")
    late = month.isNotNull() & (F.datediff(load_date, F.last_day(month)) > 31)
    # Hashes pass over nulls, so which columns are null is hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in raw.columns])
    rows = raw.select(
        load_date.alias("load_date"), month.isNull().alias("bad_month"), (F.col(ENTITY) == F.lit(PLACEHOLDER_ID)).alias("placeholder"),
        late.alias("late"), *[F.xxhash64(F.lit(k), nulls, *raw.columns).alias(f"_h{k}") for k in (1, 2)],
    )
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    count = lambda flag: F.sum(F.when(F.col(flag), copies).otherwise(0)).cast("bigint").alias(flag)
    return distinct_rows.groupBy("load_date").agg(
        F.sum(copies).cast("bigint").alias("rows"), count("bad_month"), count("placeholder"), count("late"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("repeats"),
    )
