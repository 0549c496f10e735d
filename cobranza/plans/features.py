"""The model's feature table, built from the curated panel.

``row_features`` holds every feature computed from a row alone;
``build_features`` adds the debtor history and the calendar keys.  On top
of the curated panel the whole table is one narrow projection, one exchange
by debtor and one sort: see :mod:`cobranza.operators.history`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobranza.functions import columns as C
from cobranza.operators import history as H
from cobranza.sources.curate import curate

# Day at which debt age is measured.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)

# Text attributes filled with the explicit unknown category.
FILLED_TEXT_COLUMNS = ["tipo_documento", "rango_edad_probable", "departamento", "banco"]

FEATURE_COLUMNS = [
    "identificacion", "mes", "tipo_documento", "genero", "rango_edad_probable", "departamento",
    "banco", "saldo_capital", "dias_mora", "meses_desde_ultimo_pago", "pago_mes_anterior",
    "sin_pago_previo", "contacto_mes_actual", "contacto_mes_anterior", "contacto_ultimos_6meses",
    "duracion_llamadas_ultimos_6meses", "pago", "fecha_carga", "antiguedad_deuda_dias",
    "sin_historial_pago", "sin_antiguedad_conocida", "ratio_mora_saldo", "contacto_total",
    "pago_reciente", "saldo_x_mora", "saldo_capital_rango", "dias_mora_categoria",
    "antiguedad_deuda_rango", "pago_lag1", "pago_lag2", "pago_lag3", "saldo_capital_lag1",
    "saldo_capital_lag2", "saldo_capital_lag3", "dias_mora_lag1", "dias_mora_lag2",
    "dias_mora_lag3", "contacto_total_lag1", "saldo_avg_3m", "mora_avg_3m",
    "total_pagos_historicos", "cambio_saldo", "cambio_mora", "mejora_mora", "meses_en_cartera",
    "es_cliente_nuevo", "ratio_pagos_exitosos", "meses_sin_pagar_consecutivos", "mes_numero",
    "trimestre", "es_mes_alto", "es_fin_anio", "mes_int", "mes_str",
]


def row_features(panel: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaning and features that need only the row itself.

    Missing flags are taken before the sentinel fill; the raw debt date is
    replaced by its age in days and dropped.
    """
    debt_date = C.parse_debt_date("antiguedad_deuda")
    df = panel.withColumns(
        {
            "antiguedad_deuda_dias": C.days_until(as_of, debt_date),
            "sin_historial_pago": C.is_null_flag("meses_desde_ultimo_pago"),
            "sin_antiguedad_conocida": debt_date.isNull().cast("int"),
            "genero": C.normalize_gender("genero"),
            **{c: C.fill_unknown(c) for c in FILLED_TEXT_COLUMNS},
            "ratio_mora_saldo": C.smoothed_ratio("dias_mora", "saldo_capital"),
            "contacto_total": (
                F.col("contacto_mes_actual") + F.col("contacto_mes_anterior") + F.col("contacto_ultimos_6meses")
            ).cast("int"),
            "pago_reciente": C.recent_payment("pago_mes_anterior", "sin_pago_previo"),
            "saldo_x_mora": (F.col("saldo_capital") * F.col("dias_mora").cast("double")),
            "saldo_capital_rango": C.bin_balance("saldo_capital"),
            "dias_mora_categoria": C.bin_arrears("dias_mora"),
            "mes_numero": C.month_number("mes"),
            "trimestre": C.quarter("mes"),
            "es_mes_alto": C.month_flag("mes", C.HIGH_SEASON_MONTHS),
            "es_fin_anio": C.month_flag("mes", C.YEAR_END_MONTHS),
            "mes_int": C.period_int("mes"),
            "mes_str": C.period_str("mes"),
        }
    )
    return df.withColumns(
        {
            "antiguedad_deuda_rango": C.bin_debt_age("antiguedad_deuda_dias"),
            "meses_desde_ultimo_pago": F.coalesce(F.col("meses_desde_ultimo_pago"), F.lit(-1.0)),
        }
    ).drop("antiguedad_deuda")


def build_features(curated: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Feature table of a curated panel: one row per curated row.

    History is computed over all months before any split or month filter.
    """
    df = H.add_history(row_features(curated, as_of))
    return H.fill_history(df).select(*FEATURE_COLUMNS)


def curate_new_month(raw_new: DataFrame) -> DataFrame:
    """Curate the month to score exactly like the labeled panel."""
    return curate(raw_new)


NEW_MONTH_COLUMNS = [
    "identificacion", "mes", "pago_lag1", "pago_lag2", "pago_lag3", "saldo_capital_lag1",
    "dias_mora_lag1", "contacto_total_lag1", "saldo_avg_3m", "mora_avg_3m",
    "total_pagos_historicos", "cambio_saldo", "cambio_mora", "meses_en_cartera",
    "es_cliente_nuevo", "ratio_pagos_exitosos", "meses_sin_pagar_consecutivos",
    "ratio_mora_saldo", "contacto_total", "saldo_capital_rango", "dias_mora_categoria",
    "antiguedad_deuda_rango", "mes_int",
]


def new_month_full_features(
    curated_panel: DataFrame, curated_new: DataFrame, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Feature rows of the new month, each continuing its debtor's labeled history.

    The labeled rows of debtors absent from the new month cannot influence any
    new row, so a left-semi join drops them first.  The semi join and the
    history windows are both partitioned by debtor, so they share its exchange.
    New rows sort after the debtor's labeled rows of the same month, as if
    appended at the end.  New rows carry a null label, which only the current
    row's own label column sees.
    """
    new_rows = curated_new.withColumn("pago", F.lit(None).cast("int")).withColumn("_is_new", F.lit(1))
    new_keys = curated_new.select("identificacion").distinct()
    history = curated_panel.select(*curated_new.columns, "pago").withColumn("_is_new", F.lit(0))
    # The semi join's output is partitioned by debtor, which the history
    # windows reuse.
    both = history.unionByName(new_rows).join(new_keys, "identificacion", "left_semi")
    df = H.add_history(row_features(both, as_of), order=["mes", "_is_new"])
    df = H.fill_history(df)
    return df.where(F.col("_is_new") == 1).drop("_is_new")


def new_month_features(
    curated_panel: DataFrame, curated_new: DataFrame, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    return new_month_full_features(curated_panel, curated_new, as_of).select(*NEW_MONTH_COLUMNS)
