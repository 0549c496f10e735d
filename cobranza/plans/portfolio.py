"""The portfolio as others see it: balances by creditor, first payments by entry quarter, and a panel that may be shared.

Every job takes the raw panel, keeps one state per debtor and month, and
reduces that to its table.  The statements beside the jobs are DuckDB SQL for
the same results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobranza.functions import columns as C
from cobranza.operators.ranking import attach
from cobranza.plans.monitoring import latest_state
from cobranza.plans.reference_sql import ARREARS_BAND, BALANCE_BAND, BLANKS, GENDER, VALID_CTE
from cobranza.session import run_folder
from cobranza.sources.curate import ENTITY, PERIOD
from cobranza.sources.panel import read_raw_panel
from cobranza.sources.sinks import written

# --- balances by creditor -----------------------------------------------------------

FLOWS = ["saldo_inicial", "entradas", "salidas", "aumentos", "disminuciones", "saldo_final"]


def roll_forward(raw: DataFrame) -> DataFrame:
    """How each creditor's balance of one month became that of the next.

    A debtor that moves to another creditor leaves the one and arrives at the
    other.  Unknown balances count as 0.
    """
    balance = F.coalesce(C.nan_to_null("saldo_capital"), F.lit(0.0))
    rows = latest_state(raw.withColumns({"saldo_capital": balance, "banco": C.plain_name("banco")}), ["saldo_capital", "banco"])
    months = Window.partitionBy(ENTITY).orderBy(PERIOD)

    def stays(beside, step: int):
        """Whether the debtor's row before or after this one is the adjacent month with the same creditor."""
        same = (beside(PERIOD).over(months) == F.add_months(PERIOD, step)) & (beside("banco").over(months) == F.col("banco"))
        return F.coalesce(same, F.lit(False))

    rows = rows.select("*", stays(F.lag, -1).alias("was"), stays(F.lead, 1).alias("will"), F.lag("saldo_capital").over(months).alias("before"))
    amount, rise = F.col("saldo_capital"), F.col("saldo_capital") - F.col("before")
    none = F.lit(0.0)

    def part(month, **flows):
        return F.struct(month.alias(PERIOD), *[flows.get(f, none).alias(f) for f in FLOWS])

    # A row closes its own month and opens the next one.
    closing = part(
        F.col(PERIOD), saldo_final=amount, entradas=F.when(F.col("was"), none).otherwise(amount),
        aumentos=F.when(F.col("was"), F.greatest(rise, none)).otherwise(none),
        disminuciones=F.when(F.col("was"), F.greatest(-rise, none)).otherwise(none),
    )
    opening = part(F.add_months(PERIOD, 1), saldo_inicial=amount, salidas=F.when(F.col("will"), none).otherwise(amount))
    parts = rows.select("banco", F.posexplode(F.array(closing, opening)).alias("opens", "part")).select("banco", "opens", "part.*")
    closed = F.max(F.when(F.col("opens") == 0, F.col(PERIOD))).alias("closed")
    sums = parts.groupBy(PERIOD, "banco").agg(*[F.sum(f).alias(f) for f in FLOWS], closed)
    # A row per month and creditor from here on: the last month is found among them.
    sums = sums.withColumn("last", F.max("closed").over(Window.partitionBy(F.lit(0))))
    return sums.where(F.col(PERIOD) <= F.col("last")).select(PERIOD, "banco", *FLOWS)


def balance_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Each creditor's balances month by month: arrivals, departures, rises and falls."""
    return roll_forward(read_raw_panel(spark, folder))


_PLAIN = "coalesce(nullif(strip_accents(upper(trim({c}, " + BLANKS + "))), ''), 'sin_info')"

BALANCE_ROLL_FORWARD_SQL = f"""
WITH {VALID_CTE},
named AS (SELECT identificacion, mes, fecha_carga, coalesce(saldo_capital, 0) AS saldo, {_PLAIN.format(c='banco')} AS banco FROM valid),
state AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY identificacion, mes ORDER BY fecha_carga DESC, saldo DESC, banco DESC) = 1),
old AS (SELECT identificacion, banco, saldo, CAST(mes + INTERVAL 1 MONTH AS DATE) AS mes FROM state WHERE mes < (SELECT max(mes) FROM state)),
both_months AS (
  SELECT coalesce(n.mes, o.mes) AS mes, coalesce(n.banco, o.banco) AS banco, o.saldo AS a, n.saldo AS b
  FROM state n FULL JOIN old o ON n.identificacion = o.identificacion AND n.mes = o.mes AND n.banco = o.banco)
SELECT mes, banco, coalesce(sum(a), 0) AS saldo_inicial, coalesce(sum(b) FILTER (WHERE a IS NULL), 0) AS entradas,
  coalesce(sum(a) FILTER (WHERE b IS NULL), 0) AS salidas, coalesce(sum(b - a) FILTER (WHERE b > a), 0) AS aumentos,
  coalesce(sum(a - b) FILTER (WHERE b < a), 0) AS disminuciones, coalesce(sum(b), 0) AS saldo_final
FROM both_months GROUP BY mes, banco"""

# --- first payments by entry quarter --------------------------------------------------


def payment_curves(raw: DataFrame) -> DataFrame:
    """Share of each entry quarter's debtors that has paid after so many months.

    Debtors that leave unpaid count until they leave (the Kaplan-Meier estimate).
    """
    first_paid = F.min(F.when(F.col("pago") == 1, F.col(PERIOD))).alias("paid")
    debtors = latest_state(raw, ["pago"]).groupBy(ENTITY).agg(F.min(PERIOD).alias("entry"), F.max(PERIOD).alias("last"), first_paid)
    months = F.months_between(F.coalesce("paid", "last"), "entry").cast("int")
    ends = debtors.groupBy(F.trunc("entry", "quarter").alias("cohorte"), months.alias("meses")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("paid").alias("pagan")
    )
    # A quarter has at most one row per month of the panel.
    cohort = Window.partitionBy("cohorte")
    ends = ends.withColumn("en_riesgo", F.sum("ended").over(cohort.orderBy(F.desc("meses"))))
    unpaid = F.product(1 - F.col("pagan") / F.col("en_riesgo")).over(cohort.orderBy("meses"))
    return ends.select("cohorte", "meses", "en_riesgo", "pagan", (1 - unpaid).alias("proporcion_pagada"))


def first_payment_curves(spark: SparkSession, folder: str) -> DataFrame:
    """When debtors first pay, by the quarter in which they entered the portfolio."""
    return payment_curves(read_raw_panel(spark, folder))


FIRST_PAYMENT_CURVES_SQL = f"""
WITH {VALID_CTE},
state AS (SELECT identificacion, mes, pago FROM valid QUALIFY row_number() OVER (PARTITION BY identificacion, mes ORDER BY fecha_carga DESC, pago DESC) = 1),
debtor AS (SELECT min(mes) AS entry, max(mes) AS last, min(mes) FILTER (WHERE pago = 1) AS paid FROM state GROUP BY identificacion),
ended AS (SELECT CAST(date_trunc('quarter', entry) AS DATE) AS cohorte, CAST(date_diff('month', entry, coalesce(paid, last)) AS INTEGER) AS meses, paid FROM debtor),
rows AS (SELECT cohorte, meses, count(*) AS n, count(paid) AS pagan FROM ended GROUP BY cohorte, meses),
risk AS (SELECT a.cohorte, a.meses, CAST(sum(b.n) AS BIGINT) AS en_riesgo, any_value(a.pagan) AS pagan
  FROM rows a JOIN rows b ON a.cohorte = b.cohorte AND b.meses >= a.meses GROUP BY a.cohorte, a.meses)
SELECT a.cohorte, a.meses, any_value(a.en_riesgo) AS en_riesgo, any_value(a.pagan) AS pagan, 1 - product(1 - b.pagan / b.en_riesgo) AS proporcion_pagada
FROM risk a JOIN risk b ON a.cohorte = b.cohorte AND b.meses <= a.meses GROUP BY a.cohorte, a.meses"""

# --- a panel for outside analysts ---------------------------------------------------------

SMALLEST_GROUP = 10
HIDDEN = "*"
# What could single out a debtor, in the order in which it is hidden.
HIDDEN_IN_TURN = ["departamento", "rango_edad_probable", "genero"]
TRAITS = [PERIOD, "genero", "rango_edad_probable", "departamento"]
SHARED = ["genero", "rango_edad_probable", "departamento", "saldo_capital_rango", "dias_mora_categoria", "pago"]


def shared_traits(rows: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Every combination of ``TRAITS`` with what of it may be shown (``shown_`` columns).

    A trait is hidden where a group would have fewer than ``smallest`` rows;
    combinations that stay too small even so are left out.
    """
    groups = rows.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"))
    groups = groups.select("*", *[F.col(t).alias(f"shown_{t}") for t in TRAITS])
    size = F.sum("n").over(Window.partitionBy(*[f"shown_{t}" for t in TRAITS]))
    for trait in HIDDEN_IN_TURN:
        shown = f"shown_{trait}"
        groups = groups.withColumn("size", size).withColumn(shown, F.when(F.col("size") < smallest, F.lit(HIDDEN)).otherwise(F.col(shown)))
    return groups.withColumn("size", size).where(F.col("size") >= smallest).drop("n", "size", f"shown_{PERIOD}")


def anonymous_panel(raw: DataFrame, secret: str, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """The panel without ids, in bands, every debtor among at least ``smallest`` alike in each month.

    ``secret`` keeps others from finding a debtor's pseudonym by trying all ids.
    """
    traits = {
        "genero": C.normalize_gender("genero"), "rango_edad_probable": C.fill_unknown("rango_edad_probable"),
        "departamento": C.plain_name("departamento"), "saldo_capital_rango": C.bin_balance(C.nan_to_null("saldo_capital")),
        "dias_mora_categoria": C.bin_arrears("dias_mora"),
    }
    rows = latest_state(raw.withColumns(traits), SHARED)
    shown = attach(rows, shared_traits(rows, smallest), TRAITS)
    alias = F.sha2(F.concat(F.lit(secret), F.col(ENTITY).cast("string")), 256)
    return shown.select(
        alias.alias("seudonimo"), PERIOD, *[F.col(f"shown_{c}").alias(c) if c in TRAITS else F.col(c) for c in SHARED]
    )


def shareable_panel(spark: SparkSession, folder: str, secret: str = "prueba") -> DataFrame:
    """Write and return the panel for outside analysts.  Set a ``secret`` of your own before you hand it out."""
    rows = anonymous_panel(read_raw_panel(spark, folder), secret)
    return written(rows, os.path.join(run_folder(spark, "shareable"), "panel"), [PERIOD])


def _hide(trait: str, source: str, target: str) -> str:
    group = "count(*) OVER (PARTITION BY mes, genero, rango_edad_probable, departamento)"
    return f"{target} AS (SELECT * REPLACE (CASE WHEN {group} < {SMALLEST_GROUP} THEN '*' ELSE {trait} END AS {trait}) FROM {source})"


SHAREABLE_PANEL_SQL = f"""
WITH {VALID_CTE},
banded AS (SELECT sha256('prueba' || identificacion) AS seudonimo, mes, fecha_carga, {GENDER.format(c='genero')} AS genero,
  coalesce(rango_edad_probable, 'sin_info') AS rango_edad_probable, {_PLAIN.format(c='departamento')} AS departamento,
  {BALANCE_BAND} AS saldo_capital_rango, {ARREARS_BAND} AS dias_mora_categoria, pago FROM valid),
state AS (SELECT * EXCLUDE (fecha_carga) FROM banded QUALIFY row_number() OVER (PARTITION BY seudonimo, mes
  ORDER BY fecha_carga DESC, {', '.join(c + ' DESC NULLS LAST' for c in SHARED)}) = 1),
{_hide('departamento', 'state', 'places')}, {_hide('rango_edad_probable', 'places', 'ages')}, {_hide('genero', 'ages', 'genders')}
SELECT * FROM genders QUALIFY count(*) OVER (PARTITION BY mes, genero, rango_edad_probable, departamento) >= {SMALLEST_GROUP}"""
