"""Merkle proofs against a plain recursive version.  All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cobranza.llm import manifest

SCHEMA = "doc_id bigint, source string, text string, tree string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes):
    """Root, and for every node the digests before and after it on each level."""
    paths, groups = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        merged, joined = [], []
        for k in range(0, len(nodes), 3):
            run = nodes[k : k + 3]
            for i in range(len(run)):
                for leaf_at in groups[k + i]:
                    paths[leaf_at].append(("".join(run[:i]), "".join(run[i + 1 :])))
            merged.append(digest("".join(run)))
            joined.append([x for g in groups[k : k + 3] for x in g])
        nodes, groups = merged, joined
    return nodes[0], paths


def expected(rows):
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(((r[0] is not None, r[0] or 0), leaf(*r[:3])) for r in by_source[s]) for s in names}
    found = {s: root_of([d for _, d in trees[s]]) for s in names}
    root, above = root_of([found[s][0] for s in names])
    return sorted(
        (d, found[s][0], root, tuple(path + above[k]))
        for k, s in enumerate(names) for (_, d), path in zip(trees[s], found[s][1])
    )


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # small blocks, so that several tiers are needed
    rng = random.Random(levels)
    sizes = {None: 1, "": 3, "a": 4, "é": 28, "b": 9, "Z": 10}
    rows = [(k, s, rng.choice([None, "", "x\ny", "ñ" * 50]), "clash") for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [rows[-1], (None, "a", "no id", None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_digest(*map(F.col, ["doc_id", "source", "text"])))
    proofs = manifest.prove(docs, "source", "doc_id", "leaf")
    found = proofs.withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == expected(rows)
    assert all(r.again == r.root for r in found)
    assert {r["row"].tree for r in found} == {"clash", None}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, "s", "a\nb", None) for k in range(7)], SCHEMA)
    digests = [manifest.leaf_digest(F.col("doc_id"), text) for text in (F.col("text"), F.replace("text", F.lit("\n"), F.lit("")))]
    rows = docs.select("doc_id", "source", digests[0].alias("leaf"), digests[1].alias("changed"))
    proofs = manifest.prove(rows, "source", "doc_id", "leaf")
    assert proofs.where(manifest.folded(F.col("row.changed"), F.col("path")) == F.col("root")).count() == 0
    assert proofs.where(manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 7


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([("x", 1, "d" * 64)], "source string, doc_id int, leaf string")
    row = manifest.prove(one, "source", "doc_id", "leaf").first()
    assert row.root == row.subroot == row.leaf == "d" * 64 and row.path == []
    assert manifest.prove(one.limit(0), "source", "doc_id", "leaf").count() == 0
