"""Repair of conversations whose turns were lost, emptied, cut or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  The cheapest edits that lead there are found by
iterative-deepening A*: a depth-first search tries the edits in ASCII order of
their initials (Delete, Insert, Keep, Rerole) under a bound on the cost, and
the bound rises until a path is accepted.  The first accepted path is the
cheapest and, among equals, the least in ASCII order.  A table remembers what
failed searches have proved about each state.

Conversations stream through the tasks turn by turn.  The search needs a few
bytes for each turn; texts are read again, in order, when edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.line_dedup import BLANKS

DELETE, RELABEL, INSERT, TRUNCATED = 2, 1, 5, 5

# What stands before a turn: nothing, a system turn, a user turn, a pair.
NOTHING, SYSTEM, USER, PAIR = range(4)
# Where a user or assistant turn leads, whichever comes next.
NEXT = (USER, USER, PAIR, USER)
ROLE = ("user", "user", "assistant", "user")

# The last turns are searched first, then this many more at a time.  Each search
# starts from what earlier ones have proved about the turns behind it, so that
# the time of a long conversation grows in proportion to its length.
STRIDE = 16

PLAN = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _moves(turns: list[tuple[str, bool, bool]], at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a turn, or at the end, in ASCII order: initial, cost, turns
    consumed, new state."""
    turn = turns[at] if at < len(turns) else None
    if turn:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, NEXT[state]
    if turn and not turn[1]:
        initial, _, cut = turn
        more = TRUNCATED if cut else 0
        if initial == "s" and state == NOTHING:
            yield "K", more, 1, SYSTEM
        elif initial and initial == ROLE[state][0]:
            yield "K", more, 1, NEXT[state]
        yield "R", RELABEL + more, 1, NEXT[state]


@dataclass(slots=True)
class Step:
    """A state on the current path: the edits left to try, the cost left, the
    cost of the edit being tried and the least cost beyond what is left."""

    turn: int
    state: int
    moves: Iterator[tuple[str, int, int, int]]
    left: int
    trying: int = 0
    beyond: int = 1 << 60


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost of a repair, and the initials of its edits.

    A turn is its role's initial, whether it has to go and whether it is
    truncated.
    """
    n = len(turns)
    # By turn and state: a cost that no repair of what follows can stay below.
    proved = [0] * (4 * n) + [0, 2 * INSERT, INSERT, 0]

    def search(i: int, state: int, known: int = n + 1) -> str | None:
        """Depth first within the cost proved so far; a failure raises it.  What
        is proved about the turn ``known`` is exact, so the path may end there."""
        path: list[str] = []
        stack = [Step(i, state, _moves(turns, i, state), proved[4 * i + state])]
        while stack:
            at = stack[-1]
            if at.turn == known or at.turn == n and at.state in (NOTHING, PAIR):
                return "".join(path)
            for initial, cost, taken, after in at.moves:
                needed = cost + proved[4 * (at.turn + taken) + after]
                if needed <= at.left:
                    path.append(initial)
                    at.trying = cost
                    stack.append(Step(at.turn + taken, after, _moves(turns, at.turn + taken, after), at.left - cost))
                    break
                at.beyond = min(at.beyond, needed)
            else:
                least = proved[4 * at.turn + at.state] = max(proved[4 * at.turn + at.state], at.beyond)
                stack.pop()
                if stack:
                    path.pop()
                    stack[-1].beyond = min(stack[-1].beyond, stack[-1].trying + least)
        return None

    for start in range((n - 1) // STRIDE * STRIDE, -1, -STRIDE):
        known = min(start + STRIDE, n)
        for i in range(known - 1, start - 1, -1):
            initial, gone, cut = turns[i]
            least = DELETE if gone or cut else 0 if initial in ("s", "u", "a") else RELABEL
            proved[4 * i : 4 * i + 4] = [least + min(proved[4 * i + 4 : 4 * i + 8])] * 4
        for state in (NOTHING, SYSTEM, USER, PAIR) if start else ():
            while search(start, state, known) is None:
                pass
    while (audit := search(0, NOTHING)) is None:
        pass
    return proved[NOTHING], audit


def _in_order(turns: DataFrame, key: str, *first: str) -> DataFrame:
    """Each conversation whole, in one task and in order."""
    order = [key, *first, F.col("turn").asc_nulls_first(), "role", "h", "g"]
    return turns.repartition(key).sortWithinPartitions(*order)


def _conversations(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row[key])


def _batches(rows: Iterator[dict], kinds: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``size`` characters of text."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 100 + len(row.get("text") or "") + len(row.get("audit") or "")
        if weight >= size:
            yield pa.RecordBatch.from_pylist(held, kinds)
            held, weight = [], 0
    yield pa.RecordBatch.from_pylist(held, kinds)


def _prepared(turns: DataFrame, key: str) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(" "))
    role = F.coalesce(F.col("role"), F.lit(" "))
    return turns.select(
        F.col(key), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), role, text).alias("g"),
    )


def _ends_open(text: Column) -> Column:
    return ~F.right(text, F.lit(1)).isin(".", "!", "?")


def plan_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``; further columns are
    left out.  A null role or text counts as one space.  Turns follow their
    number, null first; equal numbers follow role, then a hash of the text.

    ``gaps`` counts missing numbers between the least and the greatest.  A turn
    is ``blank`` without any character but white space, else ``duplicate`` if an
    earlier one has the same role and text, else ``truncated`` if its last
    character is not ``.``, ``!`` or ``?``.  ``illegal`` counts neighbours that
    are not system-user, user-assistant or assistant-user.  ``audit`` has one
    initial for each edit: Delete (2; blank and duplicate turns have to go),
    Insert an empty turn (5), Keep (0), Rerole (1); a truncated turn that stays
    costs 5 more.
    """
    bare = F.rtrim(F.col("text"), F.lit(BLANKS))
    rows = _prepared(turns, key).select(
        key, "turn", F.substring("role", 1, 1).alias("initial"), "role", "h", "g",
        (bare == "").alias("blank"), _ends_open(bare).alias("open"),
    )
    id_kind = turns.schema[key].dataType.simpleString()

    def plan(key_value: object, turns_of: Iterator[dict]) -> dict:
        seen: set[tuple[int, int]] = set()
        kinds, low, high, numbers = [], None, None, 0
        blank = duplicate = truncated = illegal = 0
        last = None
        for row in turns_of:
            t = row["turn"]
            if t is not None:
                low = t if low is None else low
                numbers += t != high
                high = t
            same = (row["h"], row["g"]) in seen
            seen.add((row["h"], row["g"]))
            cut = not (row["blank"] or same) and row["open"]
            blank += row["blank"]
            duplicate += same and not row["blank"]
            truncated += cut
            illegal += last is not None and last + row["initial"] not in ("su", "ua", "au")
            last = row["initial"]
            kinds.append((last, row["blank"] or same, cut))
        cost, audit = cheapest_edits(kinds)
        gaps = 0 if low is None else high - low + 1 - numbers
        return {key: key_value, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "cost": cost, "audit": audit}

    def work(batches):
        first = next(batches, None)
        if first is not None:
            kinds = pa.schema([first.schema.field(key), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
            every = (b for part in ([first], batches) for b in part)
            yield from _batches((plan(*c) for c in _conversations(every, key)), kinds)

    return _in_order(rows, key).mapInArrow(work, f"`{key}` {id_kind}, {PLAN}")


def apply_repairs(turns: DataFrame, plans: DataFrame, key: str = "conv_id") -> DataFrame:
    """The repaired turns: ``key``, ``place`` from 0, ``edit``, ``role``, ``text``.

    ``plans`` comes from :func:`plan_repairs` on the same turns.  Each task
    holds whole conversations in order.
    """
    rows = _prepared(turns, key).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(plans.select(key, "audit"), allowMissingColumns=True)
    id_kind = turns.schema[key].dataType.simpleString()

    def repaired(key_value: object, found: Iterator[dict]) -> Iterator[dict]:
        state, place = NOTHING, 0
        for edit in next(found)["audit"]:
            row = {"role": ROLE[state], "text": ""} if edit == "I" else next(found)
            if edit == "D":
                continue
            role = row["role"] if edit == "K" else ROLE[state]
            state = SYSTEM if state == NOTHING and role[:1] == "s" else NEXT[state]
            yield {key: key_value, "place": place, "edit": edit, "role": role, "text": row["text"]}
            place += 1

    def work(batches):
        first = next(batches, None)
        if first is not None:
            kinds = pa.schema([first.schema.field(key), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
            every = (b for part in ([first], batches) for b in part)
            yield from _batches((row for c in _conversations(every, key) for row in repaired(*c)), kinds)

    # The plan comes first: only its row has an audit.
    ordered = _in_order(both.withColumn("later", F.col("audit").isNull()), key, "later")
    return ordered.select(key, "role", "text", "audit").mapInArrow(work, f"`{key}` {id_kind}, place long, edit string, role string, text string")


def digest_turns(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    Reads the turns in the order in which :func:`apply_repairs` returns them,
    without holding a conversation in memory.
    """
    id_kind = repaired.schema[key].dataType.simpleString()

    def digest(key_value: object, turns: Iterator[dict]) -> dict:
        found = hashlib.sha256()
        for row in turns:
            found.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
        return {key: key_value, "repaired_sha256": found.hexdigest()}

    def work(batches):
        first = next(batches, None)
        if first is not None:
            kinds = pa.schema([first.schema.field(key), ("repaired_sha256", pa.string())])
            every = (b for part in ([first], batches) for b in part)
            yield from _batches((digest(*c) for c in _conversations(every, key)), kinds)

    return repaired.mapInArrow(work, f"`{key}` {id_kind}, repaired_sha256 string")
