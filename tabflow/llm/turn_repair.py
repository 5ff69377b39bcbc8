"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  Turns may be kept, given another role, deleted or
inserted, and the cheapest edits are wanted.

Each turn becomes a symbol for its role and fault.  The edits that lead past a
symbol, from one state of the conversation to another, form a min-plus matrix of
costs.  Conversations repeat the same runs of symbols, so the symbols are
compressed by a Re-Pair grammar: each rule stands for two neighbours, and its matrix
is made once from theirs, together with a rope of the edits.  All conversations that
contain the rule use it.

Long conversations are cut into blocks of turns.  Matrices of blocks are joined in
groups, groups of groups and so on, and the states at their borders are then found
from the top down, so no task reads a whole conversation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tabflow.operators.relational import number_within
from tabflow.session import materialize

BLOCK = 1024  # turns whose edits are found at a time
FAN = 64  # blocks, or groups of them, joined at a time

DELETE, REROLE, INSERT, CUT_OFF = 3, 2, 2, 1  # costs of edits, and of keeping a turn that is cut off
START, SYSTEM, USER, ASSISTANT = STATES = range(4)  # what the repaired conversation ends in so far
NEVER = 1 << 40
#: Cheapest insertions that lead from a state to others.
INSERTED = {START: {START: 0, USER: 1, ASSISTANT: 2}, SYSTEM: {SYSTEM: 0, USER: 1, ASSISTANT: 2},
            USER: {USER: 0, ASSISTANT: 1}, ASSISTANT: {ASSISTANT: 0, USER: 1}}
#: Insertions that a conversation needs at its end.
CLOSING = [0, 2, 1, 0]
#: Symbols of turns: system, user, assistant and others; whole, cut off, and to be deleted.
SYMBOLS = {"whole": "suao", "cut": "SUAO", "deleted": "d"}
SPACES = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
#: First letters of roles that may follow on one another.
LEGAL = ("su", "ua", "au")


class Matrix(NamedTuple):
    """Cheapest edits from each state (row) to each state (column), as 16 values by row.

    ``order`` ranks the edits of one row by their text.  ``rope`` holds the edits of
    a single turn, or the state between the two parts.
    """

    cost: list[int]
    order: list[int]
    rope: list


def _ranked(keys: list) -> list[int]:
    """Ranks of the values within each row of four."""
    found = []
    for s in STATES:
        row = keys[4 * s:4 * s + 4]
        known = sorted({k for k in row if k is not None})
        found += [known.index(k) if k is not None else 0 for k in row]
    return found


def turn_matrix(symbol: str) -> Matrix:
    """Edits of a single turn: insertions before it, then one of keep, rerole and delete."""
    best: list[tuple[int, str] | None] = [None] * 16
    extra = CUT_OFF if symbol in SYMBOLS["cut"] else 0
    for s in STATES:
        for m, k in INSERTED[s].items():
            following = ASSISTANT if m == USER else USER
            ways = [(DELETE, "D", m)]
            if symbol != SYMBOLS["deleted"]:
                ways.append((REROLE + extra, "R", following))
                role = "suao".index(symbol.lower())
                if role + 1 == following or (role == 0 and m == START):
                    ways.append((extra, "K", role + 1))
            for cost, edit, t in ways:
                way = (k * INSERT + cost, "I" * k + edit)
                best[4 * s + t] = min(best[4 * s + t] or way, way)
    return Matrix([b[0] if b else NEVER for b in best], _ranked([b and b[1] for b in best]), [b and b[1] for b in best])


def joined(a: Matrix, b: Matrix) -> Matrix:
    """Edits of two neighbouring parts.  Of equally cheap ones those first in code point order count.

    No edits of a part start with all those of another way from the same state that
    costs the same, so comparing the first part that differs decides.
    """
    cost, keys, rope = [], [], []
    for s in range(0, 16, 4):
        for t in STATES:
            total, first, m = min((a.cost[s + m] + b.cost[4 * m + t], a.order[s + m], m) for m in STATES)
            cost.append(min(total, NEVER))
            keys.append((first, b.order[4 * m + t]) if total < NEVER else None)
            rope.append(m)
    return Matrix(cost, _ranked(keys), rope)


class Grammar:
    """A Re-Pair grammar of strings of symbols, with a matrix for each symbol and rule."""

    def __init__(self, texts: Sequence[str]):
        self.matrices = {c: turn_matrix(c) for kind in SYMBOLS.values() for c in kind}
        self.parts: dict[str, tuple[str, str]] = {}
        self._spelled: dict[tuple[str, int], str] = {}
        together = "\n".join(texts)
        while True:
            pairs = Counter(zip(together, together[1:]))
            taken: set[str] = {"\n"}
            for (a, b), n in pairs.most_common():
                if n < 2:
                    break
                if a not in taken and b not in taken:  # rules of one turn don't touch one another
                    taken |= {a, b}
                    together = together.replace(a + b, self.rule(a, b))
            if len(taken) == 1:
                break
        self.compressed = together.split("\n")

    def rule(self, a: str, b: str) -> str:
        """A new symbol that stands for ``a`` and then ``b``."""
        name = chr(0xF0000 + len(self.parts))
        self.parts[name] = (a, b)
        self.matrices[name] = joined(self.matrices[a], self.matrices[b])
        return name

    def spell(self, symbol: str, cell: int) -> str:
        """The edits of a symbol from state ``cell // 4`` to state ``cell % 4``."""
        if symbol not in self.parts:
            return self.matrices[symbol].rope[cell]
        found = self._spelled.get((symbol, cell))
        if found is None:
            (a, b), m = self.parts[symbol], self.matrices[symbol].rope[cell]
            found = self.spell(a, cell // 4 * 4 + m) + self.spell(b, 4 * m + cell % 4)
            self._spelled[symbol, cell] = found
        return found

    def edits(self, compressed: str) -> tuple[Matrix, list[str | None]]:
        """The matrix of a compressed string, and the edits of each of its cells."""
        steps = [self.matrices[compressed[0]]]
        for symbol in compressed[1:]:
            steps.append(joined(steps[-1], self.matrices[symbol]))
        spelled: list[str | None] = []
        for cell in range(16):
            parts, t = [], cell % 4
            if steps[-1].cost[cell] < NEVER:
                for symbol, step in zip(compressed[:0:-1], steps[:0:-1]):
                    m = step.rope[cell // 4 * 4 + t]
                    parts.append(self.spell(symbol, 4 * m + t))
                    t = m
                parts.append(self.spell(compressed[0], cell // 4 * 4 + t))
            spelled.append("".join(reversed(parts)) if parts else None)
        return steps[-1], spelled


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matrix and edits of each block, and its illegal neighbours; equal blocks of a batch are solved once."""
    for batch in batches:
        texts = sorted(set(batch["symbols"]))
        if not texts:
            continue
        grammar = Grammar(texts)
        solved = dict(zip(texts, map(grammar.edits, grammar.compressed)))
        found = [solved[text] for text in batch["symbols"]]
        illegal = [sum(pair not in LEGAL for pair in map("".join, zip(r, r[1:]))) for r in batch["roles"]]
        yield batch[["conv", "at", "symbols"]].assign(
            first=batch["roles"].str[0], last=batch["roles"].str[-1], illegal=illegal,
            cost=[m.cost for m, _ in found], order=[m.order for m, _ in found], edits=[e for _, e in found])


def _join_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("at")
    whole = reduce(joined, (Matrix(list(c), list(o), []) for c, o in zip(group["cost"], group["order"])))
    return pd.DataFrame({"conv": [key[0]], "at": [key[1]], "cost": [whole.cost], "order": [whole.order]})


def _split_group(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("at")
    steps: list[Matrix] = []
    for cost, order in zip(group["cost"], group["order"]):
        own = Matrix(list(cost), list(order), [])
        steps.append(joined(steps[-1], own) if steps else own)
    start, end = int(group["start"].iloc[0]), int(group["end"].iloc[0])
    states = [end]
    for step in steps[:0:-1]:
        states.append(step.rope[4 * start + states[-1]])
    states = [start, *reversed(states)]
    return pd.DataFrame({"conv": group["conv"], "at": group["at"], "start": states[:-1], "end": states[1:]})


def _with_border_states(blocks: DataFrame) -> DataFrame:
    """Add ``start`` and ``end``: the states before and after each block on the cheapest way."""
    ends = F.array(*[F.struct((F.get("cost", F.lit(t)) + INSERT * CLOSING[t]).alias("cost"),
                              F.get("order", F.lit(t)).alias("order"), F.lit(t).alias("end")) for t in STATES])
    whole = {"start": F.lit(START), "end": F.array_min(ends)["end"]}
    most = blocks.agg(F.max("at")).first()[0] or 0
    if not most:
        return blocks.withColumns(whole)
    levels = [blocks.select("conv", "at", "cost", "order")]
    while most:
        levels.append(materialize(levels[-1].groupBy("conv", F.floor(F.col("at") / FAN)).applyInPandas(
            _join_group, "conv string, at long, cost array<long>, order array<int>")))
        most //= FAN
    states = levels.pop().withColumns(whole)
    while levels:
        above = states.select("conv", F.col("at").alias("above"), "start", "end")
        children = levels.pop().withColumn("above", F.floor(F.col("at") / FAN)).join(above, ["conv", "above"])
        states = children.groupBy("conv", "above").applyInPandas(
            _split_group, "conv string, at long, start int, end int")
    return blocks.join(states, ["conv", "at"])


@F.pandas_udf(ArrayType(StringType()))
def _new_roles(symbols: pd.Series, edits: pd.Series, start: pd.Series) -> pd.Series:
    """For each turn of a block, letters of the roles inserted before it, and then of its own.

    The turn's own letter is ``K`` if it stays as it is and ``D`` if it goes.
    """

    def roles(turns: str, text: str, state: int) -> list[str]:
        found, before, turn = [], "", iter(turns)
        for edit in text:
            symbol = "" if edit == "I" else next(turn)
            if edit != "D":
                kept_system = edit == "K" and symbol in "sS"
                state = SYSTEM if kept_system else ASSISTANT if state == USER else USER
            letter = edit if edit in "KD" else "ua"[state - USER]
            if edit == "I":
                before += letter
            else:
                found.append(before + letter)
                before = ""
        return found

    return pd.Series([roles(*row) for row in zip(symbols, edits, start)], dtype=object)


def number_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Number the turns of each conversation: ``(conv, conv_id, place, turn, role, text)``.

    ``conv`` is a key that is never NULL.  Turns go by number, NULL first, and those of
    the same number by role and text; a NULL role or text counts as one space.
    """
    column = {name: F.col(f"`{given}`") for name, given in
              (("conv_id", conv_id), ("turn", turn), ("role", role), ("text", text))}
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), column["conv_id"].cast("string")), F.lit("")).alias("conv"),
        column["conv_id"].alias("conv_id"), column["turn"].alias("turn"),
        F.coalesce(column["role"], F.lit(" ")).alias("role"), F.coalesce(column["text"], F.lit(" ")).alias("text"))
    return number_within(rows, "conv", [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "place", dtype="bigint")


def find_faults(numbered: DataFrame) -> DataFrame:
    """Name the faults of numbered turns: ``(conv, conv_id, place, turn, role, fault)``.

    ``fault`` is the first that applies: ``blank`` (white space only), ``duplicate`` (an
    earlier turn has the same role and text), ``truncated`` (no full stop, exclamation
    or question mark at its end), else NULL.  Texts are compared by their digests and
    don't move.
    """
    rows = numbered.select("conv", "conv_id", "place", "turn", "role", F.sha2("text", 256).alias("digest"),
                           F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1)).alias("mark"))
    earliest = rows.groupBy("conv", "role", "digest").agg(F.min("place").alias("earliest"))
    fault = (F.when(F.col("mark") == "", "blank").when(F.col("place") > F.col("earliest"), "duplicate")
             .when(~F.col("mark").isin(".", "!", "?"), "truncated"))
    return rows.join(earliest, ["conv", "role", "digest"]).select(
        "conv", "conv_id", "place", "turn", "role", fault.alias("fault"))


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repair every conversation by its cheapest edits; gives a report and the repaired turns.

    Blank and duplicate turns must go (3 each).  Others can stay (1 if cut off), also
    with another role (2 more), or go (3), and empty turns can be inserted (2).

    The report has a row for each conversation: ``(conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit)``, with the numbers missing between the first and
    the last turn, the turns with each fault (see :func:`find_faults`), the neighbours
    whose roles don't follow on one another, and the edits in order: K(eep), R(erole),
    D(elete), I(nsert).  Of equally cheap edits the first in code point order count.

    The repaired turns are ``(conv_id, place, part, role, text)``, in the order of
    ``place`` and ``part``.  An empty table gives no rows; repeated rows are duplicates,
    and other columns play no part.
    """
    numbered = number_turns(turns, conv_id, turn, role, text)
    rows = materialize(find_faults(numbered))
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (F.when(F.col("fault").isNull(), letter).when(F.col("fault") == "truncated", F.upper(letter))
              .otherwise(SYMBOLS["deleted"]))
    listed = F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"), letter.alias("letter"))))
    blocks = rows.groupBy("conv", F.floor(F.col("place") / BLOCK).alias("at")).agg(listed.alias("turns")).select(
        "conv", "at", F.array_join("turns.symbol", "").alias("symbols"), F.array_join("turns.letter", "").alias("roles"))
    solved = materialize(blocks.mapInPandas(
        _solve, "conv string, at long, symbols string, first string, last string, illegal long, "
        "cost array<long>, order array<int>, edits array<string>"))
    cell = 4 * F.col("start") + F.col("end")
    chosen = _with_border_states(solved).select(
        "conv", "at", "symbols", "first", "last", "illegal", "start", "end", F.get("cost", cell).alias("cost"),
        F.get("edits", cell).alias("edits"))

    before = F.lag("last").over(Window.partitionBy("conv").orderBy("at"))
    at_border = (F.concat(before, "first").isin(*LEGAL) == F.lit(False)).cast("long")
    closing = F.get(F.array(*map(F.lit, CLOSING)), F.max_by("end", "at"))
    found = chosen.withColumn("border", F.coalesce(at_border, F.lit(0))).groupBy("conv").agg(
        F.sum(F.col("illegal") + F.col("border")).alias("illegal"), (F.sum("cost") + INSERT * closing).alias("cost"),
        F.concat(F.array_join(F.array_sort(F.collect_list(F.struct("at", "edits")))["edits"], ""),
                 F.repeat(F.lit("I"), closing)).alias("audit"))
    by_turn = rows.groupBy("conv", "turn").agg(
        F.first("conv_id").alias("conv_id"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS])
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    report = by_turn.groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"), F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(name).alias(name) for name in FAULTS]).join(found, "conv").drop("conv")

    roles = chosen.select("conv", F.posexplode(_new_roles("symbols", "edits", "start")).alias("k", "letters"),
                          (F.col("at") * BLOCK + F.col("k")).alias("place")).drop("k")
    name = {"u": "user", "a": "assistant"}
    parts = F.transform(F.split("letters", ""), lambda x, k: F.struct(
        k.alias("part"), x.alias("letter"), F.when(x == "u", name["u"]).when(x == "a", name["a"]).otherwise(F.col("role"))
        .alias("role"), F.when(k == F.length("letters") - 1, F.col("text")).otherwise("").alias("text")))
    edited = numbered.join(roles, ["conv", "place"]).select("conv_id", "place", F.inline(parts)).where("letter != 'D'")
    added = F.when(F.endswith("audit", F.lit("II")), F.array(F.lit("user"), F.lit("assistant"))).otherwise(
        F.array(F.lit("assistant")))
    closed = report.where(F.endswith("audit", F.lit("I"))).select(
        "conv_id", F.length(F.translate("audit", "I", "")).cast("long").alias("place"),
        F.posexplode(added).alias("part", "role"), F.lit("").alias("text"))
    return report, edited.drop("letter").unionByName(closed)
