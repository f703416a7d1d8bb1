"""Conversation repair: the cheapest edits that turn damaged chats into alternating turns.

A conversation is reduced to its signature, one letter per turn for its role and
fault. Signatures are sorted from their ends, so that conversations with the
same ending follow each other and share the automaton nodes of that ending.
Each node holds, for every state of the role grammar, the cost to go and the
first edit of the best audit from there on; the rest of the audit belongs to
the node that the edit leads to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.session import scratch_root

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
LEGAL = ("su", "ua", "au")
BLANKS = r"\x20\x09-\x0D"
# Grammar states: before any turn, after the system turn, after a user turn, after an assistant turn.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
WANTED = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
DONE = (0, 3)
# A signature letter is the role's initial, in capitals if the turn is truncated; other roles and turns that must go:
OTHER, GONE = "o", "x"


class Node(NamedTuple):
    """For each grammar state: cost of the best audit of the turns from here on, and its first edit ("" at the end)."""

    cost: tuple[int, ...]
    edit: tuple[str, ...]


def _settle(options: list[dict[str, int]]) -> Node:
    """Add insertions, which lead to another state of the same node; equal costs go to the first edit in ASCII order."""
    cost = [min(o.values(), default=1 << 60) for o in options]
    for _ in STEPS:
        cost = [min(c, INSERT_COST + cost[STEPS[s][WANTED[s]]]) for s, c in enumerate(cost)]
    for state, option in enumerate(options):
        option[INSERT] = INSERT_COST + cost[STEPS[state][WANTED[state]]]
    return Node(tuple(cost), tuple(min(e for e in o if o[e] == c) for o, c in zip(options, cost)))


END = _settle([{"": 0} if state in DONE else {} for state in range(len(STEPS))])


@lru_cache(maxsize=1 << 14)
def _before(letter: str, cost: tuple[int, ...]) -> Node:
    options = []
    for state, steps in enumerate(STEPS):
        option = {DELETE: DELETE_COST + cost[state]}
        if letter != GONE:
            extra = TRUNCATED_COST if letter.isupper() else 0
            option[REROLE] = REROLE_COST + extra + cost[steps[WANTED[state]]]
            if letter.lower() in steps:
                option[KEEP] = extra + cost[steps[letter.lower()]]
        options.append(option)
    return _settle(options)


def node_before(letter: str, after: Node) -> Node:
    """The node of a turn followed by what ``after`` stands for. Nodes with the same cost differences have the same edits."""
    least = min(after.cost)
    node = _before(letter, tuple(c - least for c in after.cost))
    return Node(tuple(c + least for c in node.cost), node.edit)


def read_audit(letters: str, nodes: list[Node]) -> str:
    """The best audit of a signature; ``letters`` and ``nodes`` are counted from its end."""
    state, at, audit = 0, len(letters), []
    while edit := nodes[at].edit[state]:
        audit.append(edit)
        if edit in (INSERT, REROLE):
            state = STEPS[state][WANTED[state]]
        elif edit == KEEP:
            state = STEPS[state][letters[at - 1].lower()]
        at -= edit != INSERT
    return "".join(audit)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of sorted, reversed signatures; only what differs from the signature before is worked out."""
    nodes, last, audit = [END], "", read_audit("", [END])
    for batch in batches:
        costs, audits = [], []
        for letters in batch.column("letters").to_pylist():
            if letters != last:
                del nodes[len(commonprefix([letters, last])) + 1 :]
                for letter in letters[len(nodes) - 1 :]:
                    nodes.append(node_before(letter, nodes[-1]))
                last, audit = letters, read_audit(letters, nodes)
            costs.append(nodes[-1].cost[0])
            audits.append(audit)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=["row", "cost", "audit"])


def _turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with plain names; null roles and texts are one space."""
    filled = lambda c: F.coalesce(turns[c], F.lit(" "))
    return turns.select(turns[conv].alias("conv"), turns[turn].alias("turn"), filled(role).alias("role"),
                        filled(text).alias("text"), F.md5(filled(text)).alias("digest"))


def audit_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """One row per conversation: ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost`` and ``audit``.

    Turns are taken in order of ``turn``, nulls first, ties by role and then by
    the text's digest. The first fault of a turn counts: blank, duplicate (an
    earlier turn has the same role and text) or truncated (the last visible
    character ends no sentence). ``illegal`` counts neighbours whose roles may not
    follow each other, ``gaps`` the numbers missing between the turns.

    ``audit`` has one letter per edit, in order: Keep, Rerole, Delete, Insert. It
    is the cheapest that leaves an optional system turn and then user and
    assistant turns in pairs, or nothing. Blank and duplicate turns are always
    deleted, and truncated turns that stay add to the cost.

    Null roles and texts count as one space, and all turns with a null
    conversation id are one conversation. Texts are not shuffled: a conversation
    is gathered as some bytes per turn.
    """
    scratch_root(turns.sparkSession)
    kind = turns.schema[conv].dataType.simpleString()
    blank = ~F.col("text").rlike(f"[^{BLANKS}]")
    closed = F.col("text").rlike(rf"[.!?][{BLANKS}]*\z")
    rows = _turns(turns, conv, turn, role, text).select(
        "conv", "turn", "role", "digest", blank.alias("blank"), (~blank & ~closed).alias("truncated"))
    again = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    rows = rows.withColumn("duplicate", ~F.col("blank") & again).withColumn("truncated", F.col("truncated") & ~F.col("duplicate"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = F.when(F.col("blank") | F.col("duplicate"), GONE).when(F.col("truncated"), F.upper(initial)).otherwise(initial)
    count = lambda c: F.sum(F.col(c).cast("long")).alias(c)
    grouped = rows.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", initial.alias("initial"), letter.alias("letter")))).alias("turns"),
        (F.max("turn") - F.min("turn") + 1).alias("span"), *(count(c) for c in ("blank", "duplicate", "truncated")))
    initials = F.transform("turns", lambda t: t["initial"])
    pairs = F.zip_with(initials, F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))
    numbers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["turn"]), lambda t: t.isNotNull()))
    signed = grouped.select(
        F.struct("conv", F.coalesce(F.col("span") - F.size(numbers), F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
                 F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin(*LEGAL))).cast("long").alias("illegal")).alias("row"),
        F.reverse(F.array_join(F.transform("turns", lambda t: t["letter"]), "")).alias("letters")).checkpoint()
    solved = (signed.repartitionByRange("letters", "row.conv").sortWithinPartitions("letters")
              .mapInArrow(_solve, f"row struct<conv:{kind},gaps:long,blank:long,duplicate:long,truncated:long,illegal:long>, cost long, audit string"))
    return solved.select("row.*", "cost", "audit").withColumnRenamed("conv", conv)


def repair_conversations(turns: DataFrame, audits: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The turns that remain after the edits of ``audits``: ``conv``, ``position`` from 0, ``edit``, ``role`` and ``text``.

    Inserted turns have an empty text. The turns of a conversation follow each
    other in order within one partition, and are edited as they stream by.
    """
    kind = turns.schema[conv].dataType.simpleString()
    rows = _turns(turns, conv, turn, role, text).select("conv", F.lit(1).alias("part"), "turn", "role", "text", "digest")
    heads = audits.select(F.col(conv).alias("conv"), F.lit(0).alias("part"), F.col("audit").alias("text"))
    together = (rows.unionByName(heads, allowMissingColumns=True).repartition("conv")
                .sortWithinPartitions("conv", "part", "turn", "role", "digest"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, audit, at, state, position = None, "", 0, 0, 0
        for batch in batches:
            out: list[tuple] = []

            def insert() -> None:
                nonlocal at, state, position
                while audit[at : at + 1] == INSERT:
                    out.append((key, position, INSERT, ROLES[WANTED[state]], ""))
                    at, state, position = at + 1, STEPS[state][WANTED[state]], position + 1

            columns = (batch.column(c).to_pylist() for c in ("conv", "part", "role", "text"))
            for conversation, part, said_by, said in zip(*columns):
                if part == 0:
                    key, audit, at, state, position = conversation, said, 0, 0, 0
                else:
                    choice = audit[at]
                    at += 1
                    if choice != DELETE:
                        initial = said_by[:1] if choice == KEEP else WANTED[state]
                        said_by = said_by if choice == KEEP else ROLES[initial]
                        out.append((key, position, choice, said_by, said))
                        state, position = STEPS[state][initial], position + 1
                insert()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)], names=names)

    names = ["conv", "position", "edit", "role", "text"]
    types = [turns.select(conv).limit(0).toArrow().schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
    return together.mapInArrow(edit, f"conv {kind}, position long, edit string, role string, text string").withColumnRenamed("conv", conv)

