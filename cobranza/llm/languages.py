"""Language of texts, word by word.

Scripts narrow a word's candidate languages.  Among those, its letter triples
score it with frequencies learned from labelled documents.  A Viterbi pass over
the words, which charges for every change of language, labels the spans of a
mixed text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Runs of letters; longer ones, as in scripts without spaces, are scored in stretches.
WORD_LETTERS = 16
# Signs such as fractions and circled or Roman numbers, which patterns take for word characters.
NUMBERS = "".join(c for c in map(chr, range(0x10000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
WORDS = re.compile(r"[^\W\d_%s]{1,%d}" % (NUMBERS, WORD_LETTERS)).findall
# Patterns look up characters of the basic plane in a table, but compare others one by one; those are sorted out beforehand.
BEYOND_BASIC = re.compile("[\U00010000-\U0010FFFF]")
# First code points of the stretches that belong to one script or a few related ones.
SCRIPTS = [
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Devanagari
    0x0980,  # scripts of South and South-East Asia
    0x10A0,  # Georgian
    0x1100,  # Hangul letters
    0x1200,  # Ethiopic and others
    0x1E00,  # more Latin
    0x1F00,  # more Greek
    0x3040,  # Kana
    0x3100,  # others
    0x3400,  # Han
    0xAC00,  # Hangul syllables
    0xD7B0,  # others
]
# Letter triples are counted in so many slots, which bounds the model's size per language.
SLOTS = 1 << 15
# A language uses a script if at least this share of its words is written in it.
SCRIPT_SHARE = 0.01
# What a change of language costs, in nats.
SWITCH_COST = 12.0
OTHER_SCRIPT = -100.0


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case, in stretches of up to ``WORD_LETTERS``."""
    return WORDS(BEYOND_BASIC.sub(lambda sign: sign[0] if sign[0].isalpha() else " ", text.lower()))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the letter triples of each word (-1: none) and the number of its script."""
    width = WORD_LETTERS + 4
    marked = np.array([f" {w} " for w in words], f"<U{width}").view(np.uint32).reshape(-1, width).astype(np.uint64)
    a, b, c = marked[:, :-2], marked[:, 1:-1], marked[:, 2:]
    mixed = (a * np.uint64(0x9E3779B1) + b * np.uint64(0x85EBCA77) + c * np.uint64(0xC2B2AE3D)) * np.uint64(0x27D4EB2F)
    slots = np.where(c > 0, (mixed >> np.uint64(20)) % np.uint64(SLOTS), 0).astype(np.int64)
    slots[c == 0] = -1
    return slots, np.searchsorted(SCRIPTS, marked[:, 1], side="right") - 1


@dataclass(frozen=True)
class Model:
    """Learned languages, log frequencies of triples (a row per slot) and which scripts each uses."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def score(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        slots, script = _features(words)
        total = np.zeros((len(words), len(self.languages)), np.float32)
        for column in slots.T:
            total += self.triples[column]  # the last row, at -1, is zero
        uses = self.scripts[script]
        return np.where(uses | ~uses.any(axis=1, keepdims=True), total, total + OTHER_SCRIPT).astype(np.float32)


def learn(labelled: DataFrame) -> Model:
    """Learn from all rows with a non-null ``lang``.

    What reaches the Spark driver is a count per language, script and slot.
    Without labelled rows the model has no languages and labels no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SLOTS + len(SCRIPTS), np.int64))
        for batch in batches:
            seen: dict[str, Counter[str]] = defaultdict(Counter)
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[language].update(words_of(text))
            for language, counts in seen.items():
                if counts:
                    slots, script = _features(list(counts))
                    n = np.fromiter(counts.values(), np.int64, len(counts))
                    hit = slots >= 0
                    weights = np.broadcast_to(n[:, None], slots.shape)[hit]
                    totals[language][:SLOTS] += np.bincount(slots[hit], weights, SLOTS).astype(np.int64)
                    totals[language][SLOTS:] += np.bincount(script, n, len(SCRIPTS)).astype(np.int64)
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "slot", "n"])

    texts = labelled.where("text is not null and lang is not null").select("text", "lang")
    rows = texts.mapInArrow(run, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((SLOTS + len(SCRIPTS), len(languages)))
    counts[rows["slot"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    triples, scripts = counts[:SLOTS] + 0.5, counts[SLOTS:]
    logs = np.vstack([np.log(triples / triples.sum(axis=0)), np.zeros(len(languages))])
    return Model(languages, logs.astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1))


def viterbi(scores: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Best language of every word of several texts at once.

    ``words`` holds the texts' words one text after the other, as rows of
    ``scores``; ``lengths`` is the number of words per text, longest first.
    """
    starts = np.cumsum(lengths) - lengths
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    switched = np.zeros((len(words), scores.shape[1]), bool)
    best = np.zeros(len(words), np.int16)
    for t, k in enumerate(active):
        at, now = starts[:k] + t, total[:k]
        if t:
            change = now.max(axis=1, keepdims=True) - SWITCH_COST
            switched[at] = change > now
            now = np.maximum(now, change) - change  # kept near zero on long texts
        now = now + scores[words[at]]
        total[:k], best[at] = now, now.argmax(axis=1)
    labels = best.copy()
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        labels[at - 1] = np.where(switched[at, labels[at]], best[at - 1], labels[at])
    return labels


def label_spans(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``spans``: language, first word, words and letters of each span, in text order.

    Words are runs of letters.  A null text, or one without letters, has no spans.
    """
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("n_letters", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers: defaultdict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            texts = [np.fromiter(map(numbers.__getitem__, words_of(t or "")), np.int32) for t in batch.column(1).to_pylist()]
            order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
            lengths = np.array([len(texts[k]) for k in order])
            spans: list[list[dict]] = [[] for _ in texts]
            if numbers and model.languages:
                words = np.concatenate([texts[k] for k in order])
                labels = viterbi(model.score(list(numbers)), words, lengths)
                letters = np.concatenate([[0], np.cumsum(np.fromiter(map(len, numbers), np.int64)[words])])
                for k, end, n in zip(order, np.cumsum(lengths), lengths):
                    if n:
                        start = end - n
                        edges = [start, *(start + 1 + np.flatnonzero(np.diff(labels[start:end]))), end]
                        spans[k] = [
                            {"lang": model.languages[labels[a]], "first_word": a - start, "n_words": b - a, "n_letters": letters[b] - letters[a]}
                            for a, b in zip(edges, edges[1:])
                        ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, spans array<struct<lang:string,first_word:bigint,n_words:bigint,n_letters:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def main_language(labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` (the language of most letters) and ``score`` (its share of them).

    Ties go to the language that comes first by name.  Without spans the
    language is ``und`` and the score 0.
    """
    spans = F.col("spans")
    languages = F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["lang"])))
    letters = lambda which: F.aggregate(which, F.lit(0).cast("bigint"), lambda n, s: n + s["n_letters"])
    shares = F.transform(languages, lambda l: F.struct((-letters(F.filter(spans, lambda s: s["lang"] == l))).alias("n"), l.alias("lang")))
    top = F.array_min(shares)
    return labelled.select("doc_id", top.alias("top"), letters(spans).alias("n")).select(
        "doc_id",
        F.coalesce("top.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(-F.col("top.n") / F.col("n"), F.lit(0.0)).alias("score"),
    )
