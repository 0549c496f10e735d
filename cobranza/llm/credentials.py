"""Secrets in texts, and credentials whose parts stand apart.

Some secrets show by themselves: an assigned password, an access key id, a long
hexadecimal string.  Other parts are too common to report alone: a random
token, a login name, a web address.  Those are weak candidates.  An interval
join brings together the parts of one section of a text that lie within reach
of each other, and a weak candidate is reported only if the parts that make it
usable are among them.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobranza.session import checkpoint_root

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak candidates: an assigned login name, a token that mixes capitals, small letters and digits, and an address.
LOGIN = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""", re.ASCII | re.IGNORECASE)
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ADDRESS = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]{4,}")
SECTION = re.compile(r"\n[ \t\r]*\n")

# Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "login", "token", "address"]
# What each kind is a part of a credential as, and which parts a weak candidate needs beside it.
PARTS = {"assign": "secret", "hex": "secret", "token": "secret", "access": "identity", "login": "identity", "address": "endpoint"}
NEEDED = {"login": ["secret"], "token": ["identity"], "address": ["identity", "secret"]}
# Code points that may lie between the parts of one credential.
REACH = 200

SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
WEAK = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("section", pa.int32())])
SPANS = "array<struct<start:int,kind:int,end:int>>"

Span = tuple[int, int, int]


def plain_secrets(text: str) -> list[Span]:
    """Start, kind and end of the secrets that show by themselves, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _is_random(token: str) -> bool:
    return any(map(str.isdigit, token)) and any(map(str.isupper, token)) and any(map(str.islower, token))


def parts(text: str, plain: list[Span]) -> list[tuple[int, int, int, int]]:
    """All parts with their section, if the text has a weak one; weak candidates that overlap a plain secret are left out."""
    weak = [(m.start(), 3, m.end()) for m in LOGIN.finditer(text)]
    weak += [(m.start(), 4, m.end()) for m in TOKEN.finditer(text) if _is_random(m[0])]
    weak += [(m.start(), 5, m.end()) for m in ADDRESS.finditer(text)] if "://" in text else []
    # Spans of one kind don't overlap, so the nearest of each kind decide.
    for kind in range(3):
        own = [s for s in plain if s[1] == kind]
        starts = [s[0] for s in own]
        weak = [w for w in weak if not (k := bisect(starts, w[2] - 1)) or own[k - 1][2] <= w[0]]
    if not weak or len(weak) + len(plain) < 2:
        return []
    breaks = [m.start() for m in SECTION.finditer(text)]
    return [(*s, bisect(breaks, s[0])) for s in sorted(plain + weak)]


def _scanned(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (hash of id and text), the plain secrets as ``spans``, and ``parts`` to be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, linked = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                spans.append(plain_secrets(text))
                linked.append(parts(text, spans[-1]))
            named = lambda rows, kind: pa.array([[dict(zip(kind.names, s)) for s in row] for row in rows], pa.list_(kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), named(spans, SPAN), named(linked, WEAK)], ["doc_id", "row", "spans", "parts"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    kind = f"doc_id {id_type}, row bigint, spans {SPANS}, parts array<struct<start:int,kind:int,end:int,section:int>>"
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(run, kind)


def _cells(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(F.floor(start / REACH), F.floor(end / REACH)))


def _linked(scanned: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` and ``more``: the weak candidates that have what they need within reach.

    Texts are cut into cells of ``REACH`` code points.  Spans of a kind don't
    overlap, so a cell holds few parts, however many a text has.
    """
    part = scanned.where(F.size("parts") > 0).select("doc_id", "row", F.explode("parts").alias("part")).distinct()
    part = part.select("doc_id", "row", "part.*")
    role = F.get(F.array(*[F.lit(PARTS[k]) for k in KINDS]), F.col("kind"))
    weak = part.where(F.col("kind") >= KINDS.index("login"))
    weak = weak.select("*", _cells(F.greatest(F.col("start") - REACH, F.lit(0)), F.col("end") + REACH).alias("cell"))
    near = part.select("doc_id", "row", "section", F.col("start").alias("from"), F.col("end").alias("to"), role.alias("role"), _cells(F.col("start"), F.col("end")).alias("cell"))
    a, b = weak.alias("a"), near.alias("b")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))
    for c in ("row", "section", "cell"):
        same &= F.col(f"a.{c}") == F.col(f"b.{c}")
    within = (F.col("b.from") - F.col("a.end") <= REACH) & (F.col("a.start") - F.col("b.to") <= REACH)
    pairs = a.join(b, same & within).groupBy("a.doc_id", "a.row", "a.start", "a.kind", "a.end").agg(F.collect_set("b.role").alias("roles"))
    needed = F.get(F.array(*[F.array(*map(F.lit, NEEDED.get(k, []))).cast("array<string>") for k in KINDS]), F.col("kind"))
    complete = pairs.where(F.size(F.array_except(needed, "roles")) == 0)
    return complete.groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end; code points, end exclusive) of every row.

    ``kind`` is a place in ``KINDS``.  Spans are sorted by start and kind.  A
    null or empty text has none.  Rows that repeat an id and its text get the
    same spans.
    """
    checkpoint_root(docs.sparkSession)
    scanned = _scanned(docs).checkpoint()
    more = _linked(scanned).withColumnsRenamed({"doc_id": "id", "row": "same"})
    joined = scanned.join(more, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("same")), "left")
    return joined.select("doc_id", F.sort_array(F.concat("spans", F.coalesce("more", F.array().cast(SPANS)))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
