"""Per-debtor history features, as window functions over the debtor's rows.

All windows share one specification -- partitioned by debtor, ordered by
month -- so Spark plans a single exchange and a single sort for all of them.
Frames count rows, not calendar months: "one row back" is the debtor's
previous row however many months lie between.  Only earlier rows ever enter a
row's history, so appending later rows never changes earlier features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTITY = "identificacion"
PERIOD = "mes"
LABEL = "pago"

LAG_SOURCES = ["pago", "saldo_capital", "dias_mora"]
LAG_DEPTH = 3
CONTACT_TOTAL = "contacto_total"

LAG_COLUMNS = [f"{c}_lag{k}" for c in LAG_SOURCES for k in range(1, LAG_DEPTH + 1)] + [
    f"{CONTACT_TOTAL}_lag1"
]
TRAILING_COLUMNS = ["saldo_avg_3m", "mora_avg_3m"]
FILLED_HISTORY_COLUMNS = LAG_COLUMNS + TRAILING_COLUMNS


def debtor_window(order: list[str | Column] | None = None) -> Window:
    """Rows of a debtor in month order; rows without a month sort last."""
    order = order if order is not None else [PERIOD]
    cols = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]
    return Window.partitionBy(ENTITY).orderBy(*cols)


def lag_columns(w: Window) -> dict[str, Column]:
    """Label, balance and arrears 1-3 rows back, and last row's contact total."""
    out = {}
    for c in LAG_SOURCES:
        for k in range(1, LAG_DEPTH + 1):
            out[f"{c}_lag{k}"] = F.lag(c, k).over(w).cast("double")
    out[f"{CONTACT_TOTAL}_lag1"] = F.lag(CONTACT_TOTAL, 1).over(w).cast("double")
    return out


def trailing_mean_columns(w: Window) -> dict[str, Column]:
    """Mean of the non-null values in the up-to-three previous rows."""
    frame = w.rowsBetween(-3, -1)
    return {
        "saldo_avg_3m": F.avg("saldo_capital").over(frame),
        "mora_avg_3m": F.avg("dias_mora").over(frame),
    }


def prior_payment_column(w: Window) -> Column:
    """Payments in all earlier rows; 0 on the first row."""
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(LABEL).over(frame), F.lit(0)).cast("bigint")


def delta_columns(w: Window) -> dict[str, Column]:
    """Change in balance and arrears since the previous row (unfilled lags)."""
    return {
        "cambio_saldo": (F.col("saldo_capital") - F.lag("saldo_capital", 1).over(w)).cast("double"),
        "cambio_mora": (F.col("dias_mora") - F.lag("dias_mora", 1).over(w)).cast("bigint"),
    }


def add_history(df: DataFrame, order: list[str | Column] | None = None) -> DataFrame:
    """Add every history feature to a panel that has ``contacto_total``.

    Produces the ten lags, two trailing means (both still unfilled), the prior
    payment total, deltas and improvement flag, tenure, the smoothed prior
    success ratio and the current non-payment streak.
    """
    w = debtor_window(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = {
        **lag_columns(w),
        **trailing_mean_columns(w),
        **delta_columns(w),
        "total_pagos_historicos": prior_payment_column(w),
        "meses_en_cartera": F.row_number().over(w).cast("int"),
        "_prev_pago": F.coalesce(F.lag(LABEL, 1).over(w), F.lit(0)),
    }
    df = df.withColumns(first)
    # The streak restarts after every row whose previous label was a payment:
    # it is the distance to the last such row (or to the start).
    last_reset = F.max(F.when(F.col("_prev_pago") != 0, F.col("meses_en_cartera"))).over(running)
    df = df.withColumns(
        {
            "mejora_mora": F.when(F.col("cambio_mora") < 0, F.lit(1)).otherwise(F.lit(0)),
            "es_cliente_nuevo": F.when(F.col("meses_en_cartera") == 1, F.lit(1)).otherwise(F.lit(0)),
            "ratio_pagos_exitosos": (
                F.col("total_pagos_historicos").cast("double")
                / (F.col("meses_en_cartera").cast("double") - F.lit(1.0) + F.lit(0.001))
            ),
            "meses_sin_pagar_consecutivos": (
                F.col("meses_en_cartera") - F.coalesce(last_reset, F.lit(0))
            ).cast("int"),
        }
    )
    return df.drop("_prev_pago")


def fill_history(df: DataFrame) -> DataFrame:
    """Zero-fill exactly the lag and trailing-mean columns, nothing else."""
    return df.fillna(0.0, subset=FILLED_HISTORY_COLUMNS)
