"""Cheapest repair of damaged conversations.

A conversation must be an optional system turn and then pairs of a user and an
assistant turn.  What a repair costs depends on each turn's role and fault
only, so a conversation is reduced to a signature of one letter per turn, and
each different signature is repaired once.  Signatures are sorted by their
ends: turns that several of them end with are then nodes of one automaton, and
the cheapest way on from a node is worked out once for every state of the
grammar, not once per conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobranza.session import checkpoint_root

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Added to every edit that leaves a truncated turn in place.
TRUNCATED_COST = 5
# Letter of a turn that has to go, and of a role that the grammar doesn't know.
UNUSABLE, OTHER = "x", "o"

# States of the grammar: at the start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The role that an inserted or changed turn gets in each state, and where it leads.
WRITTEN = ["user", "user", "assistant", "user"]
AFTER = [USER, USER, ASSISTANT, USER]
NEVER = (float("inf"), "")

Choices = list[tuple[float, str]]


def _with_inserts(choices: Choices) -> Choices:
    """The choices of a node once turns may be inserted before it; of equal costs the first letter wins.

    Two inserts in a row lead from a user or an assistant turn back to it, so one is enough there.
    """
    found = list(choices)
    for state in (USER, ASSISTANT):
        found[state] = min(choices[state], (choices[AFTER[state]][0] + COST[INSERT], INSERT))
    for state in (START, SYSTEM):
        found[state] = min(choices[state], (found[USER][0] + COST[INSERT], INSERT))
    return found


END = _with_inserts([(0, ""), NEVER, NEVER, (0, "")])


def node(letter: str, rest: Choices) -> Choices:
    """Cost and first edit of the cheapest repair from each state, given those of the turns that follow."""
    choices = []
    for state in range(4):
        options = [(rest[state][0] + COST[DELETE], DELETE)]
        if letter != UNUSABLE:
            cut = TRUNCATED_COST if letter.isupper() else 0
            options.append((rest[AFTER[state]][0] + COST[REROLE] + cut, REROLE))
            if (state, letter.lower()) in KEPT:
                options.append((rest[KEPT[state, letter.lower()]][0] + cut, KEEP))
        choices.append(min(options))
    return _with_inserts(choices)


def follow(signature: str, nodes: list[Choices]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost and edits of a signature, and the turns that result: place of the old turn and new role, if any.

    ``nodes`` has the choices after the last turn, before it, and so on.
    """
    state, at, audit, turns = START, 0, [], []
    while edit := nodes[len(signature) - at][state][1]:
        audit.append(edit)
        if edit == KEEP:
            turns.append((at, None))
            state = KEPT[state, signature[at].lower()]
        elif edit != DELETE:
            turns.append((None if edit == INSERT else at, WRITTEN[state]))
            state = AFTER[state]
        at += edit != INSERT
    return int(nodes[-1][START][0]), "".join(audit), turns


PLAN = pa.schema([
    ("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
    ("plan", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))),
])


def plans(signatures: DataFrame) -> DataFrame:
    """``signature``, ``cost``, ``audit`` (letters of the edits) and ``plan`` of every different signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, nodes = "", [END]
        for batch in batches:
            rows = []
            for ending in batch.column(0).to_pylist():
                shared = len(commonprefix([last, ending]))
                del nodes[shared + 1 :]
                for letter in ending[shared:]:
                    nodes.append(node(letter, nodes[-1]))
                last, signature = ending, ending[::-1]
                cost, audit, turns = follow(signature, nodes)
                rows.append((signature, cost, audit, [{"at": at, "role": role} for at, role in turns]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PLAN)], schema=PLAN)

    endings = signatures.select(F.reverse("signature").alias("ending")).distinct()
    kind = "signature string, cost bigint, audit string, plan array<struct<at:int,role:string>>"
    return endings.repartitionByRange("ending").sortWithinPartitions("ending").mapInArrow(run, kind)


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise(OTHER)


def _turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: its sorted ``turns``, each with its fault and its letter of the signature."""
    rows = rows.select("conv_id", "turn", "role", "text").repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ended = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    fault = (
        F.when(ended == "", "blank").when(F.col("seen") > 1, "duplicate")
        .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    )
    letter = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(
        F.col("fault") == "truncated", F.upper(_initial(F.col("role")))
    ).otherwise(_initial(F.col("role")))
    judged = rows.withColumn("seen", F.row_number().over(same)).withColumn("fault", fault).withColumn("letter", letter)
    # Repeats come after the turn that they repeat, also where both have the same number.
    turn = F.struct("turn", "role", "text", "seen", "fault", "letter")
    return judged.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def repair(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation (columns ``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first
    and the last; the numbers of ``blank``, ``duplicate`` and ``truncated``
    turns, each turn counting with its first fault; ``illegal``, the neighbours
    whose roles may not follow each other; ``cost`` and ``audit`` of the
    cheapest edits, the first in alphabetical order among equals; and the
    ``repaired`` turns (role and text).

    Turns are sorted by number, null first, then by role and text.  A null
    text is blank, and a null, empty or unknown role never fits.  A repeated
    row is a duplicate turn.  Rows with a null ``conv_id`` are one
    conversation.  A conversation is handled by one task, like a document.
    """
    checkpoint_root(conversations.sparkSession)
    found = _turns(conversations).withColumn("signature", F.array_join("turns.letter", "")).checkpoint()
    joined = found.join(plans(found.select("signature")), "signature")

    count = lambda fault: F.size(F.filter("turns.fault", lambda f: f == fault)).cast("bigint")
    numbers = F.array_compact("turns.turn")
    gaps = F.array_max(numbers).cast("bigint") - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    initials = F.transform("turns.role", lambda role: F.coalesce(_initial(role), F.lit(OTHER)))
    pairs = F.zip_with(initials, F.slice(initials, F.lit(2), F.size("turns")), lambda a, b: F.concat(a, b))

    def written(step: Column) -> Column:
        old = F.get("turns", step["at"])
        return F.struct(F.coalesce(step["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return joined.select(
        "conv_id",
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *[count(f).alias(f) for f in ("blank", "duplicate", "truncated")],
        # The last turn has no neighbour: its pair is null.
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        "cost",
        "audit",
        F.transform("plan", written).alias("repaired"),
    )
