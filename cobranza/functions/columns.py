"""Column expressions for the collections panel.

Every function returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation and never leaves the JVM.  They are
the row-level rules of cleaning and feature engineering; the windowed history
lives in :mod:`cobranza.operators.history`.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Debtor id used by the loads for unidentified debtors.
PLACEHOLDER_ID = 9999999999

# Category written where a text attribute is missing.
UNKNOWN = "sin_info"

# Raw gender spellings, after trimming and upper-casing, and their code.
MALE_SPELLINGS = ["HOMBRE", "H", "MASCULINO", "M"]
FEMALE_SPELLINGS = ["MUJER", "FEMENINO", "F"]

# Month text: four-digit year, hyphen, month 1-12 with one or two digits.
MONTH_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"

# Debt start dates: ISO year-month-day, or day-first with slashes.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# Balance bands, closed on the right: (lower, upper, label); None is unbounded.
BALANCE_BANDS = [
    (0, 500_000, "bajo"),
    (500_000, 2_000_000, "medio"),
    (2_000_000, 10_000_000, "alto"),
    (10_000_000, None, "muy_alto"),
]

# Arrears stages, closed on the right.
ARREARS_BANDS = [
    (-1, 0, "al_dia"),
    (0, 30, "mora_leve"),
    (30, 90, "mora_grave"),
    (90, None, "critico"),
]

# Debt-age bands in days, closed on the right; the first band also holds 0.
DEBT_AGE_BANDS = [
    (0, 30, "0-30d"),
    (30, 90, "31-90d"),
    (90, 180, "91-180d"),
    (180, 365, "181-365d"),
    (365, 730, "1-2a"),
    (730, 1500, "2-4a"),
    (1500, None, "4a+"),
]

# High-collection months and year-end months.
HIGH_SEASON_MONTHS = [8, 9, 10]
YEAR_END_MONTHS = [11, 12]

# White space removed around gender text: space, tab, no-break space and
# the other ASCII blanks.
_OUTER_BLANKS = r"^[\s\x{00A0}]+|[\s\x{00A0}]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other doubles pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def parse_month(c: str | Column) -> Column:
    """First day of the month written as ``yyyy-M`` or ``yyyy-MM``; else null."""
    c = _col(c)
    return F.when(
        c.rlike(MONTH_PATTERN),
        F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-M-dd"),
    ).cast("date")


def normalize_gender(c: str | Column) -> Column:
    """Map raw gender text to ``M``, ``F`` or ``sin_info``."""
    cleaned = F.upper(F.regexp_replace(_col(c), _OUTER_BLANKS, ""))
    return (
        F.when(cleaned.isin(MALE_SPELLINGS), F.lit("M"))
        .when(cleaned.isin(FEMALE_SPELLINGS), F.lit("F"))
        .otherwise(F.lit(UNKNOWN))
    )


def parse_debt_date(c: str | Column) -> Column:
    """Date of a debt start written as ``yyyy-MM-dd`` or ``dd/MM/yyyy``.

    Only real calendar dates parse; anything else is null.
    """
    c = _col(c)
    return (
        F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))
        .cast("date")
    )


def days_until(as_of: _dt.date | str, start: Column) -> Column:
    """Whole days from ``start`` to ``as_of``; future starts give 0, null stays null."""
    as_of_lit = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))
    days = F.datediff(as_of_lit, start)
    return F.when(days < 0, F.lit(0)).otherwise(days).cast("int")


def _plain_letters() -> tuple[str, str]:
    """Capital letters with diacritics and, in the same order, without; then the combining marks, which have no counterpart."""
    letters = {chr(k): unicodedata.normalize("NFD", chr(k))[0] for k in range(0xC0, 0x1F00)}
    changed = {c: plain for c, plain in letters.items() if c != plain and c.isupper() and plain.isascii()}
    marks = "".join(map(chr, range(0x300, 0x370)))
    return "".join(changed) + marks, "".join(changed.values())


def plain_name(c: str | Column) -> Column:
    """Text in capitals without outer white space and diacritics, so that spellings of a name agree; ``sin_info`` if none."""
    name = F.translate(F.upper(F.regexp_replace(_col(c), _OUTER_BLANKS, "")), *_plain_letters())
    return F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN))


def fill_unknown(c: str | Column) -> Column:
    """Null text becomes ``sin_info``; any other text is kept exactly."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def is_null_flag(c: str | Column) -> Column:
    return _col(c).isNull().cast("int")


def smoothed_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / (denominator + 1); null instead of failing on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double") + F.lit(1.0))


def recent_payment(paid_last_month: str | Column, no_prior_payment: str | Column) -> Column:
    """1 if the debtor paid last month or has an earlier payment, else 0."""
    return F.when(
        (_col(paid_last_month) == 1) | (_col(no_prior_payment) == 0), F.lit(1)
    ).otherwise(F.lit(0))


def band(c: str | Column, bands, include_lowest: bool = False) -> Column:
    """Label of the right-closed band holding ``c``; null outside every band."""
    c = _col(c)
    expr = None
    for i, (lo, hi, label) in enumerate(bands):
        lower_ok = (c >= F.lit(lo)) if (include_lowest and i == 0) else (c > F.lit(lo))
        cond = lower_ok if hi is None else (lower_ok & (c <= F.lit(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_labels(bands) -> list[str]:
    return [label for _, _, label in bands]


def bin_balance(c: str | Column) -> Column:
    return band(c, BALANCE_BANDS)


def bin_arrears(c: str | Column) -> Column:
    return band(c, ARREARS_BANDS)


def bin_debt_age(c: str | Column) -> Column:
    return band(c, DEBT_AGE_BANDS, include_lowest=True)


def month_number(c: str | Column) -> Column:
    return F.month(_col(c)).cast("int")


def quarter(c: str | Column) -> Column:
    return F.quarter(_col(c)).cast("int")


def month_flag(c: str | Column, months: list[int]) -> Column:
    return F.when(F.month(_col(c)).isin(months), F.lit(1)).otherwise(F.lit(0))


def period_int(c: str | Column) -> Column:
    """yyyyMM as an integer, e.g. 202509."""
    c = _col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def period_str(c: str | Column) -> Column:
    """yyyyMM as text, e.g. "202509"."""
    return F.date_format(_col(c), "yyyyMM")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def zero_if_null_div(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def normalize_name(name: str) -> str:
    """Column name trimmed, lower-cased, inner spaces as underscores."""
    return name.strip().lower().replace(" ", "_")


def normalize_names(names: list[str]) -> list[str]:
    """Normalised names; raises ValueError when two of them collide."""
    out = [normalize_name(n) for n in names]
    if len(set(out)) != len(out):
        raise ValueError("column names collide after normalising")
    return out
