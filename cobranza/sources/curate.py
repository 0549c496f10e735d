"""Curation of the raw monthly loads into one current row per debtor and month.

Rows whose month cannot be read, or that carry the placeholder id of
unidentified debtors, are quarantined with a reason.  Of the rest, the row
with the latest ``fecha_carga`` wins per (debtor, month); exact repeats
collapse.  Ties between distinct rows loaded at the same instant are broken by
the remaining columns, so the result does not depend on input order.

Plan shape: the quarantine filter on the id is pushed into the parquet scan.
The latest-row pick is a window over (debtor, month) with ``row_number() = 1``,
which Spark plans with a partial ``WindowGroupLimit`` before the exchange:
each task keeps one row per key before anything is shuffled, so even a key
whose copies hold a third of the table sends at most one row per task.  The
history windows of the feature table then shuffle the de-duplicated panel
once more, by debtor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobranza.functions.columns import PLACEHOLDER_ID, nan_to_null, parse_month
from cobranza.sources.panel import double_columns

ENTITY = "identificacion"
PERIOD = "mes"
LOADED_AT = "fecha_carga"

BAD_MONTH = "bad_month"
PLACEHOLDER = "placeholder_id"


def quarantine_reason(raw: DataFrame) -> "F.Column":
    """Why a raw row cannot enter the curated panel, or null if it can."""
    return (
        F.when(parse_month(PERIOD).isNull(), F.lit(BAD_MONTH))
        .when(F.col(ENTITY) == F.lit(PLACEHOLDER_ID), F.lit(PLACEHOLDER))
    )


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw rows left out of the curated panel, with ``reason``."""
    return raw.withColumn("reason", quarantine_reason(raw)).where(F.col("reason").isNotNull())


def latest_per_key(df: DataFrame, keys: list[str], order_desc: list[str]) -> DataFrame:
    """Keep the first row per ``keys`` when ordered by ``order_desc`` descending.

    Remaining columns break ties, so the pick is deterministic.
    """
    tie_break = [c for c in df.columns if c not in keys and c not in order_desc]
    w = Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_last() for c in order_desc],
        *[F.col(c).asc_nulls_first() for c in tie_break],
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def usable(raw: DataFrame) -> DataFrame:
    """Every raw row that is not quarantined, all loads included: month as a date, NaN as null."""
    valid = raw.where(F.col(ENTITY) != F.lit(PLACEHOLDER_ID)).withColumn(PERIOD, parse_month(PERIOD))
    valid = valid.where(F.col(PERIOD).isNotNull())
    return valid.withColumns({c: nan_to_null(c) for c in double_columns(valid)})


def curate(raw: DataFrame) -> DataFrame:
    """The curated panel: valid rows, month as a date, NaN as null, latest load per key."""
    return latest_per_key(usable(raw), [ENTITY, PERIOD], [LOADED_AT])
