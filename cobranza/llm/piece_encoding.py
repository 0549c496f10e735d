"""SentencePiece encoding by merging, and decoding, in Arrow batches.

Merge-type vocabularies build a text's pieces bottom-up: of all adjacent
symbol pairs that form a piece, the one with the best score (leftmost among
equals) is merged, until none is left.  ``Merger`` keeps those pairs in an
agenda ordered by score.  No piece mixes letters with other characters or has
a space mark inside, so no merge crosses the end of a word: texts are cut there
and each distinct word is merged once per Python worker.  The sentencepiece library, which also
decodes, checks every newly merged word.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE_MARK = "▁"
# A word is a run of letters or a run of other characters, with the space marks before it.
OTHER = "\\d_²³¹¼½¾"
WORDS = re.compile(f"{SPACE_MARK}*(?:[^\\W{OTHER}]+|(?:[^\\w{SPACE_MARK}]|[{OTHER}])+)|{SPACE_MARK}+").findall
# Words are merged together in two groups, by length in characters; longer ones one by one.
SHORT_WORD, LONG_WORD = 12, 40
# Texts whose new words are merged together.
TEXTS_AT_ONCE = 1000
# Words kept per Python worker before it starts afresh (about 200 MB).
MEMO_WORDS = 1_000_000


class Merger:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [lib.id_to_piece(i) for i in range(lib.get_piece_size())]
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(len(pieces))]
        self.ids = {p: i for i, (p, out) in enumerate(zip(pieces, special)) if not out}
        self.costs = {p: -lib.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(WORDS(p) == [p] for p in self.ids):
            raise ValueError("the vocabulary has pieces that span the words of this encoder")
        self.characters = {p for p in self.ids if len(p) == 1}
        self.letters = np.full(0x110000, -1, np.int32)
        self.letters[[ord(p) for p in self.characters]] = [self.ids[p] for p in self.characters]
        splits = [(self.ids.get(p[:k]), self.ids.get(p[k:]), i) for p, i in self.ids.items() for k in range(1, len(p))]
        known = sorted((a << 32 | b, i) for a, b, i in splits if a is not None and b is not None)
        self.pairs, self.joined = (np.array(x) for x in zip(*known))
        # The cost of each piece; the last entry is that of -1, no piece.
        self.cost = np.array([-lib.get_score(i) for i in range(len(pieces))] + [np.inf])
        self.memo: dict[str, bytes] = {}
        # Words whose pieces the library forms in another way.
        self.corrected = 0

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the piece that two adjacent symbols form, or -1."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pairs).clip(max=len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (right >= 0), self.joined[at], -1)

    def merge_words(self, words: list[str], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` characters, all of which are pieces.

        The agenda is a matrix: a row per word, a column per adjacent pair, and
        in it the cost of merging the pair.  Each round merges every word's
        cheapest pair, the leftmost among equals.
        """
        letters = np.array(words, f"<U{width}").view(np.uint32).reshape(-1, width)
        symbols = self.letters[letters]
        joined = self._join(symbols[:, :-1], symbols[:, 1:])
        out = np.full_like(symbols, -1)
        rows, columns = np.arange(len(words)), np.arange(width)
        while True:
            cost = self.cost[joined]
            at = cost.argmin(axis=1)
            live = cost[np.arange(len(at)), at] < np.inf
            out[rows[~live], : symbols.shape[1]] = symbols[~live]
            if not live.any():
                break
            rows, symbols, joined, at = rows[live], symbols[live], joined[live], at[live]
            each, last = np.arange(len(at)), symbols.shape[1] - 1
            symbols[each, at] = joined[each, at]
            # What stands right of the merged pair moves one place to the left.
            symbols = np.take_along_axis(symbols, columns[:last] + (columns[:last] > at[:, None]), axis=1)
            if last == 1:
                joined = np.full((len(at), 1), -1)
                continue
            joined = np.take_along_axis(joined, columns[: last - 1] + (columns[: last - 1] >= at[:, None]), axis=1)
            for left in (at - 1, at):
                ok = (left >= 0) & (left < last - 1)
                r, c = each[ok], left[ok]
                joined[r, c] = self._join(symbols[r, c], symbols[r, c + 1])
        ids, sizes = out.astype("<u4").tobytes(), (out >= 0).sum(axis=1).tolist()
        return [ids[4 * k * width : 4 * (k * width + n)] for k, n in enumerate(sizes)]

    def merge_word(self, word: str) -> bytes:
        """Ids of any one word: the agenda is a heap, whose work grows almost in proportion to the length."""
        costs, symbols, end = self.costs, list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(costs[p], i, i + 1, p) for i in range(end - 1) if (p := word[i : i + 2]) in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if symbols[left] + symbols[right] != joined or after[left] != right:
                continue  # one side has been merged with another symbol since
            symbols[left], symbols[right] = joined, ""
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < end and (pair := symbols[a] + symbols[b]) in costs:
                    heapq.heappush(agenda, (costs[pair], a, b, pair))
        out: list[int] = []
        for symbol in filter(None, symbols):
            piece = self.ids.get(symbol)
            out.extend([piece] if piece is not None else [self.bytes[b] for b in symbol.encode("utf-8")])
        return np.array(out, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Merge new words and compare each with the library's encoding of it, which counts if they differ."""
        groups: dict[int, list[str]] = {0: [], SHORT_WORD: [], LONG_WORD: []}
        for word in words:
            plain = len(word) <= LONG_WORD and self.characters.issuperset(word)
            groups[(SHORT_WORD if len(word) <= SHORT_WORD else LONG_WORD) if plain else 0].append(word)
        learnt = {w: self.merge_word(w) for w in groups.pop(0)}
        for width, group in groups.items():
            if group:
                learnt.update(zip(group, self.merge_words(group, width)))
        # The library puts a space mark before every text.  A word that starts with one is
        # given without it; any other word follows a line break, whose pieces are taken off.
        apart = len(self.library.encode("\n"))
        texts = [w[1:] if w[0] == SPACE_MARK else "\n" + w for w in learnt]
        for (word, ids), expected in zip(learnt.items(), self.library.encode(texts, num_threads=1)):
            expected = expected if word[0] == SPACE_MARK else expected[apart:]
            if ids != struct.pack(f"<{len(expected)}I", *expected) and word != SPACE_MARK:
                learnt[word] = struct.pack(f"<{len(expected)}I", *expected)
                self.corrected += 1
        self.memo.update(learnt)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text, with begin and end ids."""
        begin, end = (struct.pack("<I", i) for i in (self.library.bos_id(), self.library.eos_id()))
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            part = [WORDS(SPACE_MARK + t.replace(" ", SPACE_MARK)) if t else [] for t in texts[start : start + TEXTS_AT_ONCE]]
            distinct = set(chain.from_iterable(part))
            if new := distinct.difference(self.memo):
                if len(self.memo) + len(new) > MEMO_WORDS:
                    self.memo.clear()
                    new = distinct
                self._learn(new)
            for words in part:
                yield begin + b"".join(map(self.memo.__getitem__, words)) + end

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def merger(model_file: str) -> Merger:
    """The worker's encoder for a vocabulary file, loaded once."""
    return Merger(model_file)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (binary: little-endian 32-bit, begin and end ids included), ``n_tokens`` and ``decoded``.

    One row per input row.  A null text is encoded as an empty one: begin and
    end ids only.  The vocabulary file must be readable on every executor.
    """
    path = model_file or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = merger(path)
        for batch in batches:
            ids = list(m.encode([t or "" for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(ids, pa.binary()),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array([m.decode(i) for i in ids], pa.string()),
                ],
                ["doc_id", "ids", "n_tokens", "decoded"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids binary, n_tokens bigint, decoded string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
