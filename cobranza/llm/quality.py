"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bit *k* is set when rule *k* fails, so a policy -- a
named, versioned set of rules -- is a bit mask applied later without reading a
text again, and an ablation is an aggregation over the stored integers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than ASCII white space.
SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Up to so many distinct repeated windows, a scan of the list is cheaper than sorting all windows with their places.
FEW_REPEATS = 64


def rules() -> dict[str, Column]:
    """Name of each rule and the condition under which a document fails it.

    A rule's place in this table is its bit in the ledger: append new rules at
    the end and never reorder.  Conditions read the measurements and the text.
    """
    c = F.col
    return {
        "few_words": c("n_words") < 50,
        "repeated_windows": 100 * c("n_repeat_words") > 50 * c("n_words"),
        "many_symbols": 10 * c("n_symbols") > c("n_words"),
        "repeated_lines": (c("n_dup_lines") > 3) & (100 * c("n_dup_lines") > 30 * c("n_lines")),
        "word_length": (c("word_chars") < 2 * c("n_words")) | (c("word_chars") > 15 * c("n_words")),
        "all_capitals": (c("text") == F.upper("text")) & (c("text") != F.lower("text")),
    }


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document is kept if it fails none."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        order = list(rules())
        return sum(1 << order.index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
WEB_TEXT = Policy(
    "web_text",
    1,
    ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "word_length", "all_capitals"),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice.

    Windows are compared by their 64-bit hash.  Each repeated window adds the
    words that the repeated window before it has not covered, three at most.
    """
    in_text = lambda array: F.slice(array, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    windows = lambda w: in_text(F.transform(w, lambda h, i: F.xxhash64(h, F.get(w, i + 1), F.get(w, i + 2))))
    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    repeated = lambda hs: _let(
        F.sort_array(hs),
        lambda ordered: F.array_distinct(F.filter(ordered, lambda h, i: h == F.coalesce(F.get(ordered, i - 1), F.bitwise_not(h)))),
    )
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
    covered = lambda starts: F.aggregate(
        starts,
        start,
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(at - acc["last"], F.lit(3))).alias("n")),
        lambda acc: acc["n"],
    )
    count = lambda hs, again: (
        F.when(F.size(again) == 0, F.lit(0).cast("bigint"))
        .when(F.size(again) <= FEW_REPEATS, covered(_starts_by_lookup(hs, again)))
        .otherwise(covered(_starts_by_sort(hs)))
    )
    return _let(hashes, lambda hs: _let(repeated(hs), lambda again: count(hs, again)))


def _starts_by_lookup(hashes: Column, again: Column) -> Column:
    """Places of the hashes that are in the short list ``again``, ascending."""
    places = F.transform(hashes, lambda h, i: F.when(F.array_contains(again, h), i).otherwise(F.lit(-1)))
    return F.filter(places, lambda i: i >= 0)


def _starts_by_sort(hashes: Column) -> Column:
    """Places of the hashes that occur twice or more, ascending; for texts with many of them."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    same = lambda x, y: x["h"].eqNullSafe(y["h"])
    hits = _let(
        ordered,
        lambda o: F.filter(o, lambda x, i: same(x, F.get(o, i - 1)) | same(x, F.get(o, i + 1))),
    )
    return F.sort_array(F.transform(hits, lambda x: x["at"]))


def measure(docs: DataFrame) -> DataFrame:
    """``doc`` (the whole input row), its ``text`` and the measurements.

    * ``n_words``, ``word_chars``: words and the code points in them
    * ``n_symbols``: characters of ``SYMBOLS``
    * ``n_lines``, ``n_dup_lines``: lines with a word; those equal to an
      earlier line of the text
    * ``n_repeat_words``: words in three-word windows found twice or more

    A null text counts as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = lambda array: F.size(array).cast("bigint")
    trimmed = F.trim(F.col("text"), F.lit(SPACES))
    no_words = F.array().cast("array<string>")
    return (
        docs.select(F.struct("*").alias("doc"), text.alias("text"))
        .withColumns(
            {
                "_words": F.when(trimmed == "", no_words).otherwise(F.split(trimmed, SPACE_PATTERN)),
                "_lines": F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(SPACES)) != ""),
            }
        )
        .select(
            "doc",
            "text",
            size(F.col("_words")).alias("n_words"),
            F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
            F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("bigint").alias("n_symbols"),
            size(F.col("_lines")).alias("n_lines"),
            (size(F.col("_lines")) - size(F.array_distinct("_lines"))).alias("n_dup_lines"),
            _repeated_words(F.col("_words")).alias("n_repeat_words"),
        )
    )


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc``, the measurements and ``failures``.

    ``doc`` is the input row as a struct, so no column of the input can clash
    with the ledger's.  Bit *k* of ``failures`` is set when rule *k* fails.
    Repeated rows stay repeated; an empty table gives an empty ledger.
    """
    bits = [F.when(fails, F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint") for k, fails in enumerate(rules().values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs).withColumn("failures", total).drop("text")


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does, from the stored bits alone.

    Per rule: ``failed`` documents, those that it ``rejects_alone`` (the
    documents that come back if it is dropped), and ``kept_without`` it.
    """
    order = list(rules())
    patterns = (
        ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("bits"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    table = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << order.index(r)).cast("bigint").alias("bit")) for r in policy.rules])
    has = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("bits") == F.col("r.bit")
    return (
        patterns.select("bits", "n", F.explode(table).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(has, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("rejects_alone"),
            F.sum(F.when(alone | (F.col("bits") == 0), F.col("n")).otherwise(0)).alias("kept_without"),
        )
    )
