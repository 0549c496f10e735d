"""SimHash near-duplicates, compared bit-sliced.

Fingerprints within a few differing bits of each other are linked.  Equal
fingerprints are folded into one row first.  Two fingerprints that differ in at
most ``r`` bits agree in one of ``r + 1`` stretches of bits, and in the rest
again in one of ``r + 1`` stretches: rows that share such a pair of stretches
meet in one bucket.  Buckets are compared vertically: one word holds the same
bit of 64 fingerprints, so an exclusive-or with a shifted copy gives 64
differences at once; carry-save counters add them up plane by plane, and words
whose distances all exceed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobranza.llm.components import connected_components
from cobranza.session import checkpoint_root

BITS = 64
# Shingles whose bits are counted at once, to bound memory on very long texts.
HASHES_AT_ONCE = 1 << 16
# Fingerprints of one bucket that a task compares at once; a larger bucket is cut into tiles.
TILE = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text; zero without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else iter([b" ".join(words)])
    total, ones = max(1, len(words) - shingle + 1), np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((xxh64_intdigest(s, 42) for _, s in zip(range(n), shingles)), "<u8", n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every row; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def _stretches(start: int, length: int, parts: int) -> list[tuple[int, int]]:
    edges = [start + length * k // parts for k in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(start: int, length: int) -> Column:
    """Bits of the fingerprint from ``start``, which wraps around after the last."""
    f = F.col("fingerprint")
    start %= BITS
    turned = F.shiftrightunsigned(f, start).bitwiseOR(F.shiftleft(f, BITS - start)) if start else f
    return turned.bitwiseAND(F.lit((1 << length) - 1))


def buckets(distinct: DataFrame, radius: int) -> DataFrame:
    """One row per fingerprint and pair of stretches: ``bucket`` and ``fingerprint``."""
    keys = []
    for a, length in _stretches(0, BITS, radius + 1):
        for b, rest in _stretches(a + length, BITS - length, radius + 1):
            keys.append(F.xxhash64(F.lit(len(keys)), _bits(a, length), _bits(b, rest)))
    return distinct.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint")


def _tiles(distinct: DataFrame, radius: int) -> DataFrame:
    """Rows of all buckets with two fingerprints or more, as ``tile`` and ``fingerprint``.

    A bucket of more than ``TILE`` rows is dealt into parts, and every two
    parts meet in a tile of their own, so no task gets the bucket whole.
    """
    rows = buckets(distinct, radius)
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TILE)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    met = F.when(parts == 1, F.array(F.lit(0).cast("bigint"))).otherwise(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    return rows.join(sizes, "bucket").select("bucket", "fingerprint", own.alias("own"), F.explode(met).alias("met")).select(
        F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met")).alias("tile"), "fingerprint"
    )


def _exceeds(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits whose vertical counter is above the radius."""
    above, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above


def close_pairs(tiles: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of one tile within the radius; ``tiles`` is sorted."""
    n = len(prints)
    words = -(-n // BITS)
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, (words + 1) * 8), np.uint8)
    planes[:, : -(-n // 8)] = np.packbits(bits, axis=0, bitorder="little").T
    planes = planes.view("<u8")
    for shift in range(1, n):
        same = tiles[shift:] == tiles[:-shift]
        if not same.any():
            return
        packed = np.zeros(words * 8, np.uint8)
        packed[: -(-len(same) // 8)] = np.packbits(same, bitorder="little")
        mask = packed.view("<u8")
        at = np.flatnonzero(mask)
        mask = mask[at]
        counter = [np.zeros(len(at), np.uint64) for _ in range((radius + 1).bit_length())]
        over = np.zeros(len(at), np.uint64)
        skip, turn = divmod(shift, BITS)
        for k in range(BITS):
            far = np.minimum(at + skip, words)
            other = planes[k, far] >> np.uint64(turn)
            if turn:
                other |= planes[k, np.minimum(far + 1, words)] << np.uint64(BITS - turn)
            carry = planes[k, at] ^ other
            for c in counter:
                carry, c[:] = c & carry, c ^ carry
            over |= carry
            if k % 8 == 7:
                live = mask & ~over & ~_exceeds(counter, radius)
                keep = live != 0
                if not keep.all():  # every distance in these words exceeds the radius
                    at, mask, over, counter = at[keep], live[keep], over[keep], [c[keep] for c in counter]
                    if not len(at):
                        break
                else:
                    mask = live
        if len(at):
            hits = np.unpackbits(mask.astype("<u8").view(np.uint8).reshape(len(at), 8), axis=1, bitorder="little")
            word, bit = np.nonzero(hits)
            left = at[word] * BITS + bit
            yield left, left + shift


def _spanning_links(tiles: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all close pairs connect, one per row at most."""
    label = np.arange(len(prints))
    for a, b in close_pairs(tiles, prints, radius):
        while True:
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(label, high[apart], low[apart])
            while (label != label[label]).any():
                label = label[label]
    linked = label != np.arange(len(prints))
    return prints[linked], prints[label[linked]]


def links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in at most ``radius`` bits.

    Every such pair is connected by the links, directly or through others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            tiles = np.concatenate([tiles, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            done = np.searchsorted(tiles, tiles[-1])  # the last tile may go on in the next batch
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _spanning_links(tiles[:done], prints[:done], radius))), ["a", "b"])
                tiles, prints = tiles[done:], prints[done:]
        if len(tiles):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _spanning_links(tiles, prints, radius))), ["a", "b"])

    dealt = _tiles(distinct, radius).repartition("tile").sortWithinPartitions("tile")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to, its own
    included (null only where all of them are).  Texts without words have
    fingerprint zero and are linked like any others.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = connected_components(links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    roots = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    members = labelled.join(roots, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")
