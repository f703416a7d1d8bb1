"""Conversation repair against all edit sequences of short chats, which are made up for the tests."""

import hashlib
import random
import re
from itertools import product

import pytest

from starling.llm.dialogue import audit_conversations, repair_conversations
from starling.llm.queries import conversation_repairs

TURNS = "conv_id long, turn long, role string, text string"


def repairs(turns, room=2):
    """Cost, audit and turns of every way to edit ``turns`` with at most ``room`` insertions in a row."""
    seen, options = set(), []
    for role, text in turns:
        blank = not text.strip(" \t\n\v\f\r")
        gone = blank or (role, text) in seen
        seen.add((role, text))
        cut = 0 if gone else int(text.rstrip(" \t\n\v\f\r")[-1] not in ".!?")
        keep = [] if gone else [(cut, "K", (role, text)), (2 + cut, "R", ("user", text)), (2 + cut, "R", ("assistant", text))]
        options.append([(3, "D", None), *keep])
    inserted = [tuple((2, "I", (r, "")) for r in roles) for n in range(room + 1) for roles in product(("user", "assistant"), repeat=n)]
    slots = [inserted]
    for option in options:
        slots += [[(o,) for o in option], inserted]
    for parts in product(*slots):
        edits = [e for part in parts for e in part]
        kept = [e[2] for e in edits if e[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            yield sum(e[0] for e in edits), "".join(e[1] for e in edits), kept


def test_audits_equal_the_best_of_all_edit_sequences(spark):
    draw = random.Random(5)
    chats = {}
    for conv in range(60):
        size = draw.randint(1, 3)
        chats[conv] = [(draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(["Hi.", "Yes!", "and", " \n", "So?\n"])) for _ in range(size)]
    rows = [(c, i, r, t) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*chats, 99]], "conv_id long")
    found = {r.conv_id: r for r in conversation_repairs(turns, ids).collect()}
    assert set(found) == {*chats, 99}
    for conv, turns in chats.items():
        cost, audit, kept = min(repairs(turns), key=lambda r: r[:2])
        text = "\n".join(f"{r}:{t}" for r, t in kept)
        got = found[conv]
        assert (got.cost, got.audit, got.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        initials = [r[:1] for r, _ in turns]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    empty = found[99]
    assert (empty.cost, empty.audit, empty.gaps, empty.repaired_sha256) == (0, "", 0, hashlib.sha256(b"").hexdigest())


def test_faults_and_gaps(spark):
    turns = spark.createDataFrame([
        (1, 7, "assistant", "Fine."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "assistant", None), (1, 5, "user", "And the"),
        (None, None, "user", "A."), (None, None, None, None)], TURNS).selectExpr("*", "'x' as conv", "1 as letters", "2 as part")
    found = {r.conv_id: r for r in audit_conversations(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 1)
    assert (one.audit, one.cost) == ("KDDDK", 9)
    assert (found[None].gaps, found[None].blank) == (0, 1)
    rows = repair_conversations(turns, audit_conversations(turns)).where("conv_id = 1").orderBy("position").collect()
    assert [(r.position, r.edit, r.role, r.text) for r in rows] == [(0, "K", "user", "Hello?"), (1, "K", "assistant", "Fine.")]


@pytest.mark.parametrize("size", [0, 3000])
def test_empty_and_long_conversations(spark, size):
    turns = spark.createDataFrame([(1, i, "au"[i % 2].replace("a", "assistant").replace("u", "user"), f"{i}.") for i in range(size)], TURNS)
    found = audit_conversations(turns).collect()
    assert [(r.cost, r.audit) for r in found] == ([(4, "I" + "K" * size + "I")] if size else [])
    assert repair_conversations(turns, audit_conversations(turns)).count() == (size + 2 if size else 0)
