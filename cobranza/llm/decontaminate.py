"""Benchmark items found in documents, with a budget of edits.

An item with at most *k* edits still holds one of its *k + 1* pieces unchanged.
An automaton finds all pieces in one pass over a text; around each hit, Myers'
bit-parallel distance tells whether the whole item is there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# Edits allowed per character of an item.
ERROR_SHARE = 0.05
# Item characters that one pass over the documents searches for; a larger benchmark takes several passes.
BLOCK_CHARS = 4_000_000
SPACES = re.compile(r"[\W_]+")


def normalised(text: str) -> str:
    """Lower case, with one space for whatever is no letter or digit, at both ends too."""
    return SPACES.sub(" ", f" {text.lower()} ")


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a part of ``text``, and where that part ends (Myers)."""
    places: dict[str, int] = defaultdict(int)
    for k, c in enumerate(pattern):
        places[c] |= 1 << k
    whole, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = whole, 0, len(pattern)
    best = (score, 0)
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(horizontal | up), up & horizontal
        score += bool(more & last) - bool(less & last)
        more, less = more << 1, less << 1
        up, down = (less | ~(vertical | more)) & whole, more & vertical & whole
        best = min(best, (score, end))
    return best


class Finder:
    """Searches texts for a set of items at once."""

    def __init__(self, items: list[tuple[object, str]], error_share: float) -> None:
        import ahocorasick

        by_text: dict[str, list[object]] = defaultdict(list)
        for item_id, text in items:
            if (norm := normalised(text)) != " ":
                by_text[norm].append(item_id)
        self.items = list(by_text.items())
        self.budgets = [int(error_share * len(text)) for text, _ in self.items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, ((text, _), budget) in enumerate(zip(self.items, self.budgets)):
            edges = [len(text) * n // (budget + 1) for n in range(budget + 2)]
            for start, end in zip(edges, edges[1:]):
                pieces[text[start:end]].append((k, end))
        self.automaton = ahocorasick.Automaton()
        for piece, where in pieces.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[object, int]]:
        """Id and number of edits of every item that the text holds."""
        text = normalised(text)
        starts: dict[int, set[int]] = defaultdict(set)
        for end, where in self.automaton.iter(text) if self.items else ():
            for k, offset in where:
                starts[k].add(end + 1 - offset)
        for k, found in starts.items():
            (item, ids), budget = self.items[k], self.budgets[k]
            best = 0 if any(s >= 0 and text.startswith(item, s) for s in found) else budget + 1
            reach = -1
            for start in sorted(found) if best else ():
                # One window serves all starts within the budget of each other.
                if start > reach:
                    reach = start + budget
                    window = text[max(0, start - budget) : reach + len(item) + budget]
                    best = min(best, best_match(item, window)[0])
            if best <= budget:
                yield from ((item_id, best) for item_id in ids)


def find_items(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every benchmark item found in a document.

    Texts are compared in lower case without punctuation.  Null texts and items
    without a letter or digit match nothing; repeated rows give repeated rows.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    doc_type, item_type = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    id_type = to_arrow_type(item_type)
    found = None
    for n in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == n).collect()]

        def run(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            finder = Finder(block, error_share)
            for batch in batches:
                rows = [(k, *hit) for k, t in enumerate(batch.column(1).to_pylist()) if t for hit in finder.find(t)]
                at, ids, edits = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(ids, id_type), pa.array(edits, pa.int64())],
                    ["doc_id", "item_id", "edits"],
                )

        schema = f"doc_id {doc_type}, item_id {item_type.simpleString()}, edits bigint"
        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found
