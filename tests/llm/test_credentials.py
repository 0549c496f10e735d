"""Secret search.  All credentials and texts here are made up for the tests."""

import random

from pyspark.sql import functions as F

from cobranza.llm import credentials as C

SCHEMA = "doc_id bigint, text string, spans int"
TOKEN = "aB3" + "xY7z" * 9
KEY_ID = "AKIA" + "Q2" * 8


def spans(spark, texts):
    rows = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r.found for r in C.find_secrets(rows).select("doc_id", C.listed(F.col("spans")).alias("found")).collect()}


def test_secrets_that_show_by_themselves(spark):
    texts = [
        'ñ Token = "abc.12"', "password: short", "passwd:ab secret=abcdef", KEY_ID + " AKIA123", "0f" * 12 + " " + "0f" * 11 + "0",
        "API_KEY='" + "0f" * 12 + "'", None, "", "ſecret=abcdef", "token=token=abcdef",
    ]
    found = spans(spark, texts)
    assert found == {
        0: "assign:2:17", 1: "", 2: "assign:10:23", 3: "access:0:20", 4: "hex:0:24", 5: "assign:0:33,hex:9:33",
        6: "", 7: "", 8: "", 9: "assign:0:18",
    }


def test_weak_parts_need_their_complement(spark):
    login, far = "login: maria", " word" * 60
    texts = [
        TOKEN, login, f"{login} {TOKEN}", f"{login}{far} {TOKEN}", f"{login}\n\n{TOKEN}", f"{login}\n{TOKEN} https://api.example.org/v1",
        f"https://api.example.org/v1 {TOKEN}", f"{KEY_ID} {TOKEN}", f"{login} password=abcdef",
    ]
    kinds = {k: [s.split(":")[0] for s in v.split(",") if s] for k, v in spans(spark, texts).items()}
    assert kinds == {
        0: [], 1: [], 2: ["login", "token"], 3: [], 4: [], 5: ["login", "token", "address"], 6: [], 7: ["access", "token"], 8: ["login", "assign"],
    }


def test_links_equal_all_pairs(spark):
    rng = random.Random(4)
    pieces = ["login: maria", TOKEN, "https://api.example.org", KEY_ID, "password=abcdef", "0f" * 150, "\n\n", " word" * 20, " word" * 7]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(80)]
    found = spans(spark, texts)
    for k, text in enumerate(texts):
        plain = C.plain_secrets(text)
        parts = C.parts(text, plain)
        near = lambda p: {C.PARTS[C.KINDS[q[1]]] for q in parts if q[3] == p[3] and q[0] - p[2] <= C.REACH and p[0] - q[2] <= C.REACH}
        weak = [p[:3] for p in parts if p[1] > 2 and set(C.NEEDED[C.KINDS[p[1]]]) <= near(p)]
        assert found[k] == ",".join(f"{C.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(plain + weak))


def test_repeated_rows_and_no_rows(spark):
    rows = [(None, f"login: maria {TOKEN}", 1)] * 3 + [(1, f"login: maria {TOKEN} " * 2000, 1)]
    found = C.find_secrets(spark.createDataFrame(rows, SCHEMA)).select("doc_id", F.size("spans").alias("n")).collect()
    assert sorted((r.doc_id or 0, r.n) for r in found) == [(0, 2)] * 3 + [(1, 4000)]
    assert C.find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
