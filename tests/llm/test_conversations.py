"""Conversation repair against a search over all edits.  All turns are made up for the tests, faults included."""

import heapq
import itertools
import random
import re

from pyspark.sql import functions as F

from cobranza.llm import conversations as C

SCHEMA = "conv_id bigint, turn int, role string, text string, cost string"
LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(signature):
    """Cost and edits of the cheapest repair, by trying scripts in order of cost and then of letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(signature) and LEGAL.fullmatch(roles):
            return cost, audit
        if not re.fullmatch(r"s?(ua)*u?", roles) or audit.endswith("III"):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(signature):
            letter = signature[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if letter != "x":
                cut = 5 * letter.isupper()
                heapq.heappush(heap, (cost + cut, audit + "K", at + 1, roles + letter.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + cut + 1, audit + "R", at + 1, roles + role))


def test_plans_equal_a_search(spark):
    rng = random.Random(3)
    signatures = ["".join(s) for n in range(3) for s in itertools.product("suaoxSUAO", repeat=n)]
    signatures += ["".join(rng.choices("suaoxSUA", k=rng.randint(3, 7))) for _ in range(250)]
    rows = C.plans(spark.createDataFrame([(s,) for s in signatures], "signature string")).collect()
    assert len(rows) == len(set(signatures))
    for r in rows:
        assert (r.cost, r.audit) == cheapest(r.signature), r.signature
        roles = "".join((step.role or r.signature[step.at])[0].lower() for step in r.plan)
        assert LEGAL.fullmatch(roles)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "c"), (1, 1, "user", "Hi!", "c"), (1, 4, "assistant", "Hello.", None),
        (2, 0, "user", "Why?", None), (2, 0, "user", "Why?", None), (2, 2, "user", "So.", None), (2, None, "tool", " \n", None),
        (3, None, None, None, None), (4, 1, "user", "cut off", None), (4, 2, "assistant", "Yes. \n", None),
        (None, 1, "assistant", "No id.", None), (None, 2, "", "No role.", None),
    ]
    found = {r.conv_id: r for r in C.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    faults = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in found.items()}
    assert faults == {
        1: (2, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 0, 3, 5, "DKDR"), 3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 1, 0, 4, "DD"), None: (0, 0, 0, 0, 1, 2, "RR"),
    }
    assert [tuple(t) for t in found[2].repaired] == [("user", "Why?"), ("assistant", "So.")]
    assert [t.role for t in found[None].repaired] == ["user", "assistant"] and found[3].repaired == []


def test_long_repeated_and_missing_conversations(spark):
    turns = [(k, t, "user" if t % 2 == 0 else "assistant", f"{t}.", None) for k in range(3) for t in range(3000)]
    found = C.repair(spark.createDataFrame(turns, SCHEMA)).collect()
    assert [(r.cost, r.audit, len(r.repaired)) for r in found] == [(0, "K" * 3000, 3000)] * 3
    twice = spark.createDataFrame([(1, 0, "user", "A?", None), (1, 1, "assistant", "B.", None)] * 2, SCHEMA)
    assert C.repair(twice).select("duplicate", "audit").first() == (2, "KDKD")
    assert C.repair(twice.limit(0)).select(F.count("*")).first()[0] == 0
