"""Monthly monitoring jobs: drift of the new month, moves between collection stages, scores against current labels.

Every job writes its tables and returns the main one.  The functions of
``(spark, folder)`` run a job into a new folder of their own.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobranza.functions import columns as C
from cobranza.operators.drift import stability_index
from cobranza.operators.known_history import point_in_time_history as known_history
from cobranza.operators.ranking import exact_auc
from cobranza.plans.features import DEFAULT_AS_OF
from cobranza.session import run_folder
from cobranza.sources.curate import ENTITY, LOADED_AT, PERIOD, usable
from cobranza.sources.panel import distinct_scores, read_raw_new_month, read_raw_panel, read_scores
from cobranza.sources.sinks import written

KEY = [ENTITY, PERIOD]
# Last month that the new portfolio is compared with.
OLD_END = _dt.date(2025, 9, 1)
# Stage of a debtor without a row in the next month.
LEFT = "fuera"
NO_PANEL, COMPLETED, CORRECTED, SAME = "sin_panel", "completado", "corregido", "igual"


def latest_state(raw: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the latest load per debtor and month; of tied rows the one with the highest values, null lowest."""
    state = F.max(F.struct(LOADED_AT, *columns)).alias("state")
    return usable(raw).groupBy(*KEY).agg(state).select(*KEY, *[F.col("state")[c].alias(c) for c in columns])


# --- history as known when a row arrived ---------------------------------------


def write_point_in_time_history(raw: DataFrame, out: str) -> DataFrame:
    return written(known_history(raw), os.path.join(out, "known_history"), [PERIOD])


def point_in_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's history features as they were known when it arrived, free of later loads."""
    return write_point_in_time_history(read_raw_panel(spark, folder), run_folder(spark, "known-history"))


# --- drift ----------------------------------------------------------------------


def latest_loads(raw: DataFrame) -> DataFrame:
    """The attributes of every row with the latest load of its debtor and month; equal rows count once."""
    rows = usable(raw).dropDuplicates()
    last = Window.partitionBy(*KEY).orderBy(F.col(LOADED_AT).desc_nulls_last())
    rows = rows.withColumn("_place", F.rank().over(last)).where("_place = 1")
    age = C.days_until(DEFAULT_AS_OF, C.parse_debt_date("antiguedad_deuda"))
    return rows.withColumn("antiguedad_deuda", age).drop(*KEY, LOADED_AT, "_place")


def new_month_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stability index of every attribute of the month to score against the months that the model learns from."""
    old = read_raw_panel(spark, folder).where(C.parse_month(PERIOD) <= F.lit(OLD_END))
    return stability_index(latest_loads(old), latest_loads(read_raw_new_month(spark, folder)))


# --- moves between collection stages ------------------------------------------------


def stage_moves(raw: DataFrame) -> DataFrame:
    """Debtors by month, stage, and stage in the next calendar month, for every month but the last."""
    stage = F.coalesce(C.bin_arrears("dias_mora"), F.lit(C.UNKNOWN))
    rows = latest_state(raw, ["dias_mora"]).select(*KEY, stage.alias("desde"))
    following = Window.partitionBy(ENTITY).orderBy(PERIOD)
    stays = F.lead(PERIOD).over(following) == F.add_months(PERIOD, 1)
    moves = rows.withColumn("hasta", F.when(stays, F.lead("desde").over(following)).otherwise(F.lit(LEFT)))
    counts = moves.groupBy(PERIOD, "desde", "hasta").agg(F.count(F.lit(1)).alias("deudores"))
    # A few rows per month from here on: the last month is found among them.
    counts = counts.withColumn("_last", F.max(PERIOD).over(Window.partitionBy(F.lit(0))))
    whole = F.sum("deudores").over(Window.partitionBy(PERIOD, "desde"))
    return counts.where(F.col(PERIOD) < F.col("_last")).select(
        PERIOD, "desde", "hasta", "deudores", (F.col("deudores") / whole).alias("proporcion")
    )


def arrears_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, how many debtors move from each collection stage to which other."""
    return stage_moves(read_raw_panel(spark, folder))


# --- scores against current labels ---------------------------------------------------


def settled(scores: DataFrame, raw: DataFrame) -> DataFrame:
    """Every distinct exported score with the label that the panel has now, and how the two labels compare."""
    rows = distinct_scores(scores).withColumnRenamed("pago", "pago_exportado")
    current = latest_state(raw, ["pago"]).withColumn("_found", F.lit(True))
    # Unidentified debtors are never in the panel and share one id, so they stay out of the join.
    known = rows.where(F.col(ENTITY) != C.PLACEHOLDER_ID).join(current, KEY, "left")
    rest = rows.where(F.col(ENTITY) == C.PLACEHOLDER_ID).withColumns({"pago": F.lit(None).cast("int"), "_found": F.lit(None).cast("boolean")})
    state = (
        F.when(F.col("_found").isNull(), NO_PANEL).when(F.col("pago_exportado").isNull(), COMPLETED)
        .when(F.col("pago_exportado") != F.col("pago"), CORRECTED).otherwise(SAME)
    )
    label = F.when(F.col("_found").isNull(), F.col("pago_exportado")).otherwise(F.col("pago"))
    return known.unionByName(rest).select(
        *KEY, "modelo", "fecha_score", "probabilidad_pago", "prediccion", "pago_exportado", label.alias("pago_vigente"), state.alias("estado")
    )


def write_settled_scores(scores: DataFrame, raw: DataFrame, out: str) -> DataFrame:
    """Write ``settled_scores``, and ``auc`` of each model version on the exported and on the current labels."""
    rows = written(settled(scores, raw), os.path.join(out, "settled_scores"))
    labels = F.inline(F.array(*[F.struct(F.lit(c).alias("etiqueta"), F.col(c).alias("pago")) for c in ("pago_exportado", "pago_vigente")]))
    labeled = rows.select("modelo", "probabilidad_pago", labels).where("pago is not null and probabilidad_pago is not null")
    written(exact_auc(labeled, ["modelo", "etiqueta"], "probabilidad_pago", "pago"), os.path.join(out, "auc"))
    return rows


def settle_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exported scores with payment labels that arrived or were corrected since."""
    return write_settled_scores(read_scores(spark, folder), read_raw_panel(spark, folder), run_folder(spark, "settled-scores"))
