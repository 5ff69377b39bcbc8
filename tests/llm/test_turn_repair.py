"""Repair of conversations: the cheapest of all edits, also across blocks of turns.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tabflow.llm import turn_repair
from tabflow.llm.turn_repair import SYMBOLS, Grammar, find_faults, number_turns, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """The best of all edits of a few ``(letter, fault)``, found by trying each."""
    ways = []
    for before, letter, fault in [(x, *t) for t in turns for x in [("", "u", "a", "ua")]] + [(("", "a", "ua"), None, None)]:
        own = [("", "", 0)]
        if letter:
            late = fault == "truncated"
            own = [("D", "", 3)]
            if fault in (None, "truncated"):
                own += [("K", letter, late), ("R", "u", 2 + late), ("R", "a", 2 + late)]
        ways.append([("I" * len(x) + e, x + r, 2 * len(x) + c) for x in before for e, r, c in own])
    found = []
    for way in product(*ways):
        if LEGAL.fullmatch("".join(r for _, r, _ in way)):
            found.append((sum(c for _, _, c in way), "".join(e for e, _, _ in way)))
    return min(found)


def made_up(rng, n):
    texts = ["Yes.", "No!", "Why?", "cut off", " ", "", None, "Fine. \n", "Well.."]
    return [(turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts))
            for turn in sorted(rng.choices([None, *range(9)], k=n), key=lambda t: (t is not None, t))]


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    rows = [(c, *t) for c in range(120) for t in made_up(rng, rng.randint(1, 3))]
    return rows + [(None, 0, "user", "No id."), (None, 1, "assistant", "None.")]


def expected_faults(rows):
    """Letters and faults of one conversation's ``(turn, role, text)``."""
    seen, found = set(), []
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or " ", r[2] or " ") if r[0] is not None
                     else (False, 0, r[1] or " ", r[2] if r[2] is not None else " "))
    for _, role, text in ordered:
        role, text = role or " ", " " if text is None else text
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
        found.append((role[0] if role[0] in "sua" else "o", fault, role, text))
    return found


def rebuilt(turns, audit):
    """The repaired conversation that the edits give."""
    out, turn = [], iter(turns)
    for edit in audit:
        following = "assistant" if out and out[-1][0] == "user" else "user"
        if edit == "I":
            out.append((following, ""))
            continue
        _, _, role, text = next(turn)
        if edit != "D":
            out.append((following if edit == "R" else role, text))
    return out


@pytest.mark.parametrize("block, fan", [(1024, 64), (1, 2)])
def test_edits_are_the_cheapest(spark, monkeypatch, conversations, block, fan):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    monkeypatch.setattr(turn_repair, "FAN", fan)
    turns = spark.createDataFrame(conversations, "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(turns.withColumn("place", F.lit("clash")).repartition(3))
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.place, r.part)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == {r[0] for r in conversations}
    for conv, r in found.items():
        rows = [row[1:] for row in conversations if row[0] == conv]
        marked = expected_faults(rows)
        assert (r.cost, r.audit) == cheapest([m[:2] for m in marked]), marked
        for name in ("blank", "duplicate", "truncated"):
            assert r[name] == sum(m[1] == name for m in marked)
        letters = [m[0] for m in marked]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
        known = {t for t, _, _ in rows if t is not None}
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert texts.get(conv, []) == rebuilt(marked, r.audit)


def test_blocks_of_a_long_conversation_agree_with_a_single_one(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(1, k, rng.choice(["user", "assistant", "system"]), rng.choice([f"Turn {k}.", "cut", f"cut {k}"]))
            for k in range(700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = repair_conversations(turns)[0].collect()
    monkeypatch.setattr(turn_repair, "BLOCK", 16)
    monkeypatch.setattr(turn_repair, "FAN", 4)
    assert repair_conversations(turns)[0].collect() == whole


def test_rules_are_shared():
    rng = random.Random(3)
    letters = "".join(SYMBOLS.values())
    texts = sorted({"".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(60)} | {"ua" * 500})
    grammar = Grammar(texts)

    def expanded(c):
        return "".join(map(expanded, grammar.parts[c])) if c in grammar.parts else c

    assert ["".join(map(expanded, c)) for c in grammar.compressed] == texts
    assert len(grammar.compressed[texts.index("ua" * 500)]) < 12
    pairs = [a + b for text in grammar.compressed for a, b in zip(text, text[1:])]
    assert max(map(pairs.count, pairs)) <= 2  # a repeat may only overlap itself


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert find_faults(number_turns(empty)).count() == 0
    assert [df.count() for df in repair_conversations(empty)] == [0, 0]


def test_repair_with_default_partitions(spark, default_partitions):
    turns = spark.createDataFrame(  # made up for the test
        [(1, 0, "user", "Why?"), (1, 1, "assistant", "So."), (2, 0, "user", "Who?"), (2, 1, "user", " ")],
        "conv_id long, turn long, role string, text string")
    report = {r.conv_id: (r.blank, r.cost, r.audit) for r in repair_conversations(turns)[0].collect()}
    assert report == {1: (0, 0, "KK"), 2: (1, 5, "KDI")}
