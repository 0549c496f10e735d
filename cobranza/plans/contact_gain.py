"""Whose payment depends most on being called.

Contacted debtors differ from others beforehand, so their payment rates can't
simply be compared.  A logistic model of payment on the debtor's state, the
contact, and how the contact works on different debtors separates the two.
It is fitted on real rows only, so its probabilities are on the scale of real
payment rates.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobranza.operators.ranking import global_row_number
from cobranza.plans import features as FE
from cobranza.session import run_folder
from cobranza.sources.curate import ENTITY, PERIOD, curate
from cobranza.sources.panel import read_raw_new_month, read_raw_panel
from cobranza.sources.sinks import written

CONTACT = "contacto_mes_actual"
# What is known before the call.  Amounts and durations are skewed and enter by their logarithm.
AMOUNTS = ["saldo_capital", "dias_mora", "duracion_llamadas_ultimos_6meses", "antiguedad_deuda_dias", "meses_desde_ultimo_pago", "mora_avg_3m"]
STATES = [
    "pago_mes_anterior", "sin_pago_previo", "contacto_mes_anterior", "contacto_ultimos_6meses", "sin_historial_pago", "sin_antiguedad_conocida",
    "pago_reciente", "contacto_total_lag1", "ratio_pagos_exitosos", "meses_en_cartera", "es_cliente_nuevo", "mejora_mora", "es_mes_alto", "es_fin_anio",
]
# On which the effect of a call may depend.
MODERATORS = ["dias_mora", "pago_reciente", "contacto_ultimos_6meses"]
# Slight, so that columns that say the same don't get large opposite weights.
PENALTY = 1e-4


def _terms(contact: Column) -> list[Column]:
    """The model's inputs for a debtor that is contacted (1) or not (0); unknown values count as 0."""
    known = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in AMOUNTS + STATES}
    known |= {c: F.log1p(F.greatest(known[c], F.lit(0.0))) for c in AMOUNTS}
    contact = contact.cast("double")
    return [*known.values(), contact, *[contact * known[c] for c in MODERATORS]]


def contact_gains(raw: DataFrame, raw_new: DataFrame) -> DataFrame:
    """Payment probability of every new debtor with and without a call, ranked by the difference."""
    out = run_folder(raw.sparkSession, "contact-gain")
    # Fitting and scoring both take several passes over these.
    panel = written(curate(raw), os.path.join(out, "panel"))
    rows = FE.build_features(panel).where(F.col(CONTACT).isNotNull() & F.col("pago").isNotNull())
    rows = rows.select(F.col("pago").cast("double").alias("label"), array_to_vector(F.array(*_terms(F.col(CONTACT)))).alias("features"))
    model = LogisticRegression(regParam=PENALTY, maxIter=200).fit(rows)

    def probability(contact: int) -> Column:
        total = F.lit(float(model.intercept))
        for weight, term in zip(model.coefficients, _terms(F.lit(contact))):
            total = total + F.lit(float(weight)) * term
        return 1 / (1 + F.exp(-total))

    # Whether the new debtors have been called already must not matter, not even for which of two loads counts.
    new = FE.new_month_full_features(panel, curate(raw_new.withColumn(CONTACT, F.lit(0))))
    gains = new.select(ENTITY, PERIOD, probability(1).alias("pago_con_contacto"), probability(0).alias("pago_sin_contacto"))
    gains = written(gains.withColumn("efecto", F.col("pago_con_contacto") - F.col("pago_sin_contacto")), os.path.join(out, "gains"))
    return global_row_number(gains, [F.desc("efecto"), F.asc(ENTITY), F.asc(PERIOD)], "orden")


def contact_gain_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The new month's debtors in the order in which a call changes their payment most."""
    gains = contact_gains(read_raw_panel(spark, folder), read_raw_new_month(spark, folder))
    return written(gains, os.path.join(run_folder(spark, "contact-gain"), "calls"))
