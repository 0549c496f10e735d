"""Named queries over the labeled panel: curation, cleaning and features.

Each public function takes ``(spark, folder)`` -- the folder holding the
portfolio tables -- and returns a DataFrame.  They all read the raw table and
derive everything with Spark, so their work grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobranza.functions import columns as C
from cobranza.operators import history as H
from cobranza.plans import features as FE
from cobranza.sources import curate as CU
from cobranza.sources.panel import read_raw_new_month, read_raw_panel

KEY = ["identificacion", "mes"]

# Month cut-offs (yyyyMM) of the temporal split.
TRAIN_END = 202509
VAL_END = 202510


def curated_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The curated panel of the labeled loads under ``folder``."""
    return CU.curate(read_raw_panel(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of the curated panel under ``folder``."""
    return FE.build_features(curated_panel(spark, folder))


# --- curation -------------------------------------------------------------


def ingest_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Curated panel: one current row per debtor and month, month as a date."""
    return curated_panel(spark, folder)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows kept out of the curated panel, with their reason."""
    return CU.quarantined(read_raw_panel(spark, folder))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Stored column names and their lower-case snake-case form.

    Returns no rows when two names collide after normalising.
    """
    stored = spark.read.parquet(f"{folder}/cartera_mes.parquet").columns
    rows = [(i + 1, name, C.normalize_name(name)) for i, name in enumerate(stored)]
    if len({r[2] for r in rows}) != len(rows):
        rows = []
    return spark.createDataFrame(rows, "position int, original_name string, normalized_name string")


def parse_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw month text, its parsed month and its row count."""
    raw = read_raw_panel(spark, folder)
    return (
        raw.groupBy(F.col("mes").alias("mes_raw"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("mes_raw", C.parse_month("mes_raw").alias("mes"), "n_rows")
    )


def order_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows with their 1-based position in (debtor, month) order.

    The position comes from a range-partitioned sort plus per-partition
    offsets, so no single task ever holds the whole panel.
    """
    from cobranza.operators.ranking import global_row_number

    cur = curated_panel(spark, folder).select(*KEY)
    return global_row_number(cur, [F.col("identificacion").asc(), F.col("mes").asc_nulls_last()], "orden")


def normalize_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw gender text, its code (M, F or sin_info) and its row count."""
    raw = read_raw_panel(spark, folder)
    return (
        raw.groupBy(F.col("genero").alias("genero_raw"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("genero_raw", C.normalize_gender("genero_raw").alias("genero"), "n_rows")
    )


def debt_age_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw debt start text, the date it denotes and its age in days at the as-of date."""
    raw = read_raw_panel(spark, folder)
    distinct = raw.select(F.col("antiguedad_deuda").alias("antiguedad_deuda_raw")).distinct()
    parsed = C.parse_debt_date("antiguedad_deuda_raw")
    return distinct.select(
        "antiguedad_deuda_raw",
        parsed.alias("antiguedad_deuda_fecha"),
        C.days_until(FE.DEFAULT_AS_OF, parsed).alias("antiguedad_deuda_dias"),
    )


def fill_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows with missing text attributes set to sin_info; other text kept exactly."""
    cur = curated_panel(spark, folder)
    return cur.select(*KEY, *[C.fill_unknown(c).alias(c) for c in FE.FILLED_TEXT_COLUMNS])


def missing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flags for an unknown months-since-payment and an unknown or unreadable debt start date."""
    cur = curated_panel(spark, folder)
    return cur.select(
        *KEY,
        C.is_null_flag("meses_desde_ultimo_pago").alias("sin_historial_pago"),
        C.parse_debt_date("antiguedad_deuda").isNull().cast("int").alias("sin_antiguedad_conocida"),
    )


def fill_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Months since the last payment, with -1 where it is unknown."""
    cur = curated_panel(spark, folder)
    return cur.select(
        *KEY, F.coalesce(F.col("meses_desde_ultimo_pago"), F.lit(-1.0)).alias("meses_desde_ultimo_pago")
    )


FLAG_COLUMNS = [
    "pago_mes_anterior", "sin_pago_previo", "contacto_mes_actual", "contacto_mes_anterior",
    "contacto_ultimos_6meses", "pago",
]


def cast_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The 0/1 indicators as tinyint; out-of-range values become null."""
    cur = curated_panel(spark, folder)
    return cur.select(*KEY, *[F.col(c).try_cast(T.ByteType()).alias(c) for c in FLAG_COLUMNS])


def column_kind(dtype: T.DataType) -> str | None:
    """text, datetime or numeric for a Spark type; None for anything else."""
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "datetime"
    if isinstance(dtype, T.NumericType):
        return "numeric"
    return None


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of each curated column: text, datetime or numeric."""
    schema = curated_panel(spark, folder).schema
    rows = [(f.name, column_kind(f.dataType)) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, kind string")


# --- row features -----------------------------------------------------------


def _row_feature_query(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    return FE.row_features(curated_panel(spark, folder)).select(*KEY, *cols)


def smoothed_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Days in arrears over balance + 1, null instead of infinite."""
    return _row_feature_query(spark, folder, ["ratio_mora_saldo"])


def contact_total(spark: SparkSession, folder: str) -> DataFrame:
    """The three contact indicators added up; null if any is null."""
    return _row_feature_query(spark, folder, ["contacto_total"])


def recent_payment(spark: SparkSession, folder: str) -> DataFrame:
    """1 if the debtor paid last month or has an earlier payment."""
    return _row_feature_query(spark, folder, ["pago_reciente"])


def balance_x_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Balance times days in arrears."""
    return _row_feature_query(spark, folder, ["saldo_x_mora"])


def bin_balance(spark: SparkSession, folder: str) -> DataFrame:
    """The balance band of each curated row."""
    return _row_feature_query(spark, folder, ["saldo_capital_rango"])


def bin_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """The collection stage of each curated row."""
    return _row_feature_query(spark, folder, ["dias_mora_categoria"])


def bin_debt_age(spark: SparkSession, folder: str) -> DataFrame:
    """The debt-age band of each curated row."""
    return _row_feature_query(spark, folder, ["antiguedad_deuda_rango"])


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Month of year and quarter of each curated row."""
    return _row_feature_query(spark, folder, ["mes_numero", "trimestre"])


def season_flags(spark: SparkSession, folder: str) -> DataFrame:
    """High-collection-month and year-end flags of each curated row."""
    return _row_feature_query(spark, folder, ["es_mes_alto", "es_fin_anio"])


def period_key(spark: SparkSession, folder: str) -> DataFrame:
    """The yyyyMM key of each curated row, as number and text."""
    return _row_feature_query(spark, folder, ["mes_int", "mes_str"])


# --- history ------------------------------------------------------------------


def _history(spark: SparkSession, folder: str) -> DataFrame:
    """Unfilled history features of the curated panel."""
    return H.add_history(FE.row_features(curated_panel(spark, folder)))


def history_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Label, balance and arrears one to three rows back, and last row's contact total."""
    return _history(spark, folder).select(*KEY, *H.LAG_COLUMNS)


def trailing_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean balance and arrears over the previous three rows."""
    return _history(spark, folder).select(*KEY, *H.TRAILING_COLUMNS)


def prior_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments in all earlier rows of the debtor."""
    return _history(spark, folder).select(*KEY, "total_pagos_historicos")


def arrears_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Change in balance and arrears since the previous row, and whether arrears fell."""
    return _history(spark, folder).select(*KEY, "cambio_saldo", "cambio_mora", "mejora_mora")


def tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Position of the row among its debtor's rows, and whether it is the first."""
    return _history(spark, folder).select(*KEY, "meses_en_cartera", "es_cliente_nuevo")


def prior_success_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed share of earlier rows with a payment."""
    return _history(spark, folder).select(*KEY, "ratio_pagos_exitosos")


def nonpayment_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Current run of rows whose previous label was not a payment."""
    return _history(spark, folder).select(*KEY, "meses_sin_pagar_consecutivos")


def fill_history(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve lag and trailing-mean columns with missing history as 0."""
    return H.fill_history(_history(spark, folder)).select(*KEY, *H.FILLED_HISTORY_COLUMNS)


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model's feature table: one row per curated debtor-month."""
    return feature_table(spark, folder)


def new_month_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the month to score, continuing each debtor's labeled history."""
    new = FE.curate_new_month(read_raw_new_month(spark, folder))
    return FE.new_month_features(curated_panel(spark, folder), new)


# --- split -------------------------------------------------------------------


def split_label(period: "F.Column", train_end: int = TRAIN_END, val_end: int = VAL_END) -> "F.Column":
    """train, validation or test for a yyyyMM period."""
    return (
        F.when(period <= F.lit(train_end), F.lit("train"))
        .when(period <= F.lit(val_end), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """The split of each curated row by its month."""
    cur = curated_panel(spark, folder)
    return cur.select(*KEY, split_label(C.period_int("mes")).alias("split"))


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, payers and payment rate of each split."""
    cur = curated_panel(spark, folder)
    return (
        cur.groupBy(split_label(C.period_int("mes")).alias("split"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("pago").cast("bigint").alias("payers"))
        .withColumn("payment_rate", F.col("payers") / F.col("rows"))
    )


def streak_payment_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rate by non-payment streak (6+ grouped) in the test months."""
    hist = _history(spark, folder)
    test = hist.where(F.col("mes_int") > F.lit(VAL_END))
    return (
        test.groupBy(F.least(F.col("meses_sin_pagar_consecutivos"), F.lit(6)).alias("streak"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("pago").cast("bigint").alias("payers"))
        .withColumn("payment_rate", F.col("payers") / F.col("rows"))
    )


def contact_effect_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rate of contacted and not contacted debtor-months per arrears stage.

    Groups the curated panel by the arrears stage (bin_arrears) and the
    this-month contact flag; null stages and null flags form their own groups.
    The gap between the two rates within a stage is what a call campaign buys.
    """
    df = FE.row_features(curated_panel(spark, folder))
    return (
        df.groupBy("dias_mora_categoria", F.col("contacto_mes_actual").alias("contactado"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("pago").cast("bigint").alias("payers"))
        .withColumn("payment_rate", F.col("payers") / F.col("rows"))
    )
