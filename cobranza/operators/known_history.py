"""History features as they were known when a row arrived.

Loads are late or corrected, so the latest state of a debtor's earlier months
is not what a model could have seen.  This keeps every load of every month:
a month is a list of versions, oldest first, and a row looks up in each earlier
month the last version that had been loaded by then.  A debtor has one list per
calendar month, so what a window collects stays small however long the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobranza.operators.history import CONTACT_TOTAL, ENTITY, LABEL, LAG_DEPTH, LAG_SOURCES, PERIOD
from cobranza.sources.curate import LOADED_AT, usable

# What history features need of a month; of rows loaded at the same time the highest counts, in this order.
STATE = [LABEL, "saldo_capital", "dias_mora", CONTACT_TOTAL]


def month_versions(raw: DataFrame) -> DataFrame:
    """One row per debtor and month with its ``versions`` (load time and state), oldest first."""
    contacts = F.col("contacto_mes_actual") + F.col("contacto_mes_anterior") + F.col("contacto_ultimos_6meses")
    rows = usable(raw).withColumn(CONTACT_TOTAL, contacts.cast("int"))
    # Summed up before the exchange: repeats of a row, however many, stay in their tasks.
    loads = rows.groupBy(ENTITY, PERIOD, LOADED_AT).agg(F.max(F.struct(*STATE)).alias("state"))
    # By debtor, so that the months and the windows over them share one exchange.
    loads = loads.repartition(ENTITY)
    return loads.groupBy(ENTITY, PERIOD).agg(F.sort_array(F.collect_list(F.struct(LOADED_AT, "state"))).alias("versions"))


def _mean(values: Column) -> Column:
    found = F.array_compact(values)
    total = F.aggregate(found, F.lit(0.0), lambda a, x: a + x.cast("double"))
    return F.coalesce(F.try_divide(total, F.size(found)), F.lit(0.0))


def point_in_time_history(raw: DataFrame) -> DataFrame:
    """One row per debtor and month: ``conocida_en``, when it was first loaded, and its history as known then.

    Months first loaded later are absent from the history, and later
    corrections of earlier months don't enter it.  Lags and means without a
    value are 0.  Repeated rows change nothing.
    """
    earlier = Window.partitionBy(ENTITY).orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    rows = month_versions(raw).select(
        ENTITY, PERIOD, F.array_min(F.col("versions")[LOADED_AT]).alias("conocida_en"),
        F.collect_list("versions").over(earlier).alias("earlier"),
    )

    def known_version(versions: Column) -> Column:
        loaded = F.filter(versions, lambda v: v[LOADED_AT] <= F.col("conocida_en"))
        return F.try_element_at(loaded, F.lit(-1))["state"]

    rows = rows.withColumn("known", F.array_compact(F.transform("earlier", known_version)))
    known, n = F.col("known"), F.size("known")
    lag = lambda c, k: F.coalesce(F.get(known, n - k)[c].cast("double"), F.lit(0.0))
    recent = F.slice(known, F.greatest(n - 2, F.lit(1)), F.lit(3))
    paid = F.aggregate(known, F.lit(0).cast("bigint"), lambda a, m: a + F.coalesce(m[LABEL], F.lit(0)))
    last_paid = F.array_max(F.transform(known, lambda m, at: F.when(m[LABEL] != 0, at + 1)))
    return rows.select(
        ENTITY, PERIOD, "conocida_en",
        *[lag(c, k).alias(f"{c}_lag{k}") for c in LAG_SOURCES for k in range(1, LAG_DEPTH + 1)],
        lag(CONTACT_TOTAL, 1).alias(f"{CONTACT_TOTAL}_lag1"),
        _mean(recent["saldo_capital"]).alias("saldo_avg_3m"),
        _mean(recent["dias_mora"]).alias("mora_avg_3m"),
        paid.alias("total_pagos_historicos"),
        (n + 1).alias("meses_en_cartera"),
        (n == 0).cast("int").alias("es_cliente_nuevo"),
        (paid.cast("double") / (n.cast("double") + F.lit(0.001))).alias("ratio_pagos_exitosos"),
        F.coalesce(n - last_paid, n + 1).alias("meses_sin_pagar_consecutivos"),
    )
