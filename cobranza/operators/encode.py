"""Category encoders fitted on training rows and applied to every split.

* One-hot: one 0/1 column ``<column>_<level>`` per level except the first.
  Text columns take their levels from the training rows in sorted order;
  binned columns use their declared band order.  A null or unseen value is
  all zeros.
* Target encoding: a value's payment rate blended with the training prior
  by ``s = 1 / (1 + exp(-(n - min_samples) / smoothing))``; unseen values get
  the prior.  The per-value statistics are counted and, if they are few,
  broadcast, so that rows are not shuffled by values that many of them share.

Only level lists and the prior reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobranza.functions import columns as C
from cobranza.operators.ranking import BROADCAST_ROWS
from cobranza.session import checkpoint_root

# Columns encoded as dummies, with the declared level order of binned ones.
ONE_HOT_TEXT = ["genero", "rango_edad_probable"]
ONE_HOT_BINNED = {
    "saldo_capital_rango": C.band_labels(C.BALANCE_BANDS),
    "dias_mora_categoria": C.band_labels(C.ARREARS_BANDS),
    "antiguedad_deuda_rango": C.band_labels(C.DEBT_AGE_BANDS),
}
# Columns replaced by their smoothed payment rate.
TARGET_ENCODED = ["departamento", "banco", "tipo_documento"]
MIN_SAMPLES = 20
SMOOTHING = 10.0
# Levels that a text column may have to be encoded as dummy columns.
MOST_LEVELS = 200


def dummy_name(column: str, level: str) -> str:
    return f"{column}_{level}"


@dataclass
class OneHotEncoder:
    """Dummy columns kept per source column, in order."""

    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [dummy_name(c, lv) for c, lvs in self.levels.items() for lv in lvs]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                dummy_name(c, lv): F.col(c).eqNullSafe(F.lit(lv)).cast("int")
                for c, lvs in self.levels.items()
                for lv in lvs
            }
        )


def observed_levels(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column (one pass for all).

    Raises ValueError for a column of more than ``MOST_LEVELS`` values, which
    would become as many dummy columns.
    """
    longf = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns]))
    ).where(F.col("v").isNotNull()).distinct()
    found: dict[str, list[str]] = {c: [] for c in columns}
    for row in longf.limit(MOST_LEVELS * len(columns) + 1).collect():
        found[row["c"]].append(row["v"])
    for c, vs in found.items():
        if len(vs) > MOST_LEVELS:
            raise ValueError(f"column {c} has more than {MOST_LEVELS} levels; use target encoding for it")
    return {c: sorted(vs) for c, vs in found.items()}


def fit_one_hot(train: DataFrame, text_columns: list[str] = ONE_HOT_TEXT,
                binned: dict[str, list[str]] = ONE_HOT_BINNED) -> OneHotEncoder:
    text_levels = observed_levels(train, text_columns)
    levels = {c: lvs[1:] for c, lvs in text_levels.items()}
    levels.update({c: lvs[1:] for c, lvs in binned.items()})
    return OneHotEncoder(levels)


@dataclass
class TargetEncoder:
    prior: float
    stats: dict[str, DataFrame]
    min_samples: float = MIN_SAMPLES
    smoothing: float = SMOOTHING

    def transform(self, df: DataFrame) -> DataFrame:
        for c, table in self.stats.items():
            df = df.join(table, on=df[c].eqNullSafe(table["_value"]), how="left")
            df = df.withColumn(c, F.coalesce(F.col("_enc"), F.lit(self.prior))).drop("_value", "_enc")
        return df


def fit_target_encoder(train: DataFrame, columns: list[str] = TARGET_ENCODED, label: str = "pago",
                       min_samples: float = MIN_SAMPLES, smoothing: float = SMOOTHING) -> TargetEncoder:
    checkpoint_root(train.sparkSession)
    prior = train.agg(F.avg(label)).first()[0]
    prior = float(prior) if prior is not None else 0.0
    stats = {}
    for c in columns:
        agg = train.groupBy(F.col(c).alias("_value")).agg(
            F.count(F.lit(1)).alias("_n"), F.avg(label).alias("_m")
        )
        s = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("_n") - F.lit(min_samples)) / F.lit(smoothing)))
        table = agg.select("_value", (s * F.col("_m") + (F.lit(1.0) - s) * F.lit(prior)).alias("_enc")).checkpoint()
        stats[c] = F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
    return TargetEncoder(prior, stats, min_samples, smoothing)
