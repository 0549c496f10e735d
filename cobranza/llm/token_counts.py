"""Token counts without token ids.

A byte-level vocabulary never merges across pre-tokens, so a text has as many
tokens as its pre-tokens have pieces together.  Each distinct pre-token is
given to the tokenizer once per Python worker; a document's count is the sum
over its pre-token frequencies.  No ids are kept and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

# Pre-tokens kept per Python worker before it starts afresh (about 120 MB).
MEMO_PRE_TOKENS = 1_000_000
# Texts whose new pre-tokens are counted together.
TEXTS_AT_ONCE = 500

# Unicode's white space, ASCII's punctuation, and letters that every version of Unicode has.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MARKS = r"!-/:-@\[-`{-~"
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f"
# A pre-token is a word up to white space or punctuation, or another run of
# characters, each with the one space before it; or the rest of a run of white
# space.  The tokenizer may cut these further, but never joins two of them.
PRE_TOKENS = re.compile(
    f" ?[{LETTERS}]++(?![^{WHITE}{MARKS}])| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]"
).findall


class PieceCounts:
    """Pieces per pre-token for one vocabulary file."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        # Added tokens are found in a text before anything else and stand alone.
        added = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.around_added = re.compile(f"({'|'.join(added)})").split if added else lambda text: [text]
        self.memo: dict[str, int] = {}

    def count(self, texts: list[str]) -> Iterator[int]:
        """Tokens of each text."""
        memo = self.memo
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part: list[Counter[str]] = []
            for text in texts[start : start + TEXTS_AT_ONCE]:
                part.append(frequencies := Counter())
                for section in self.around_added(text):
                    frequencies.update(PRE_TOKENS(section))
            distinct = set().union(*part)
            if new := list(distinct.difference(memo)):
                if len(memo) + len(new) > MEMO_PRE_TOKENS:
                    memo.clear()
                    new = list(distinct)
                memo.update(zip(new, map(len, self.library.encode_batch_fast(new, add_special_tokens=False))))
            for frequencies in part:
                yield sum(n * memo[p] for p, n in frequencies.items())


@lru_cache(maxsize=2)
def piece_counts(vocabulary: str) -> PieceCounts:
    """The worker's counter for a vocabulary file, loaded once."""
    return PieceCounts(vocabulary)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Counts are those of the tokenizers library without begin or end tokens; a
    special token's string inside a text counts as that token.  A null text
    has no bytes and no tokens.  The vocabulary file must be readable on every
    executor.
    """
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counts(path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            sizes = pa.array([len(t.encode("utf-8")) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(counter.count(texts), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
