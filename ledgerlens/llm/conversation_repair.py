"""Cheapest repair of damaged conversations, found on a lattice of edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Every row is kept (free), given another role,
deleted, or preceded by an inserted turn without text. The edits form a lattice:
one node for each row and each role that may come next. Two heaps search it from
both ends; once they meet, all crossings that cost as much are finished, and of
the cheapest repairs the one whose letters come first in the alphabet is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
START, USER_NEXT, ASSISTANT_NEXT, PAIRED = range(4)  # what the turns so far allow next
_AFTER = {START: {"s": USER_NEXT, "u": ASSISTANT_NEXT}, USER_NEXT: {"u": ASSISTANT_NEXT},
          ASSISTANT_NEXT: {"a": PAIRED}, PAIRED: {"u": ASSISTANT_NEXT}}
_ROLES = {"u": "user", "a": "assistant"}
_WORD, _END = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"
_PLANS = ("conv_id long, min_turn long, max_turn long, turns long, blank long, duplicate long, truncated long, "
          "illegal long, cost long, audit string, "
          "edits array<struct<edit: string, position: long, role: string>>")


def _edits(mark: str) -> list[list[tuple[str, int, int, bool]]]:
    """For each state: (letter, cost, next state, whether the row is used up) of the edits before a row.

    `mark` is the initial of the row's role, in upper case if its text is
    truncated, '-' if the row must go, and empty after the last row.
    """
    found = []
    for state, after in _AFTER.items():
        own = [("I", INSERT, after[role], False) for role in "ua" if role in after]
        if mark:
            own.append(("D", DELETE, state, True))
        if mark and mark != "-":
            more = TRUNCATED * mark.isupper()
            own += [("R", REROLE + more, after[role], True) for role in "ua" if role in after]
            own += [("K", more, after[role], True) for role in after if role == mark.lower()]
        found.append(sorted(own))
    return found


_FORWARD = {mark: _edits(mark) for mark in ["", "-", *"suaxSUAX"]}
_BACKWARD = {mark: [[(cost, state, used) for state in range(4) for _, cost, after, used in edits[state] if after == to]
                    for to in range(4)] for mark, edits in _FORWARD.items()}


def cheapest(marks: str) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation, given one mark for each row."""
    goal, rows = 4 * len(marks), [*marks, ""]
    ahead: dict[int, int] = {}
    back: dict[int, int] = {}
    front, rear = [(0, START)], [(0, goal + START), (0, goal + PAIRED)]
    near, far, best = {START: 0}, {goal + START: 0, goal + PAIRED: 0}, float("inf")
    while front and rear and front[0][0] + rear[0][0] <= best:
        if front[0][0] <= rear[0][0]:
            cost, node = heappop(front)
            if node in ahead:
                continue
            ahead[node] = cost
            best = min(best, cost + far.get(node, best))
            row, state = divmod(node, 4)
            for _, more, after, used in _FORWARD[rows[row]][state]:
                to = 4 * (row + used) + after
                if cost + more < near.get(to, best + 1):
                    near[to] = cost + more
                    heappush(front, (cost + more, to))
        else:
            cost, node = heappop(rear)
            if node in back:
                continue
            back[node] = cost
            best = min(best, cost + near.get(node, best))
            row, state = divmod(node, 4)
            for used in (False, True):
                if used > row:
                    continue
                for more, before, uses in _BACKWARD[rows[row - used]][state]:
                    to = 4 * (row - used) + before
                    if uses == used and cost + more < far.get(to, best + 1):
                        far[to] = cost + more
                        heappush(rear, (cost + more, to))
    return int(best), _first_in_order(rows, near, far, ahead, int(best))


def _first_in_order(rows: list[str], near: dict[int, int], far: dict[int, int], ahead: dict[int, int],
                    best: int) -> str:
    """Least letters among all cheapest ways through the crossings of both searches."""
    useful = {node for node, cost in near.items() if cost + far.get(node, best + 1) == best}
    for node in sorted(ahead, key=lambda n: (n >> 2, ahead[n]), reverse=True):  # edits lead to later rows or higher costs
        if node not in useful:
            row, state = divmod(node, 4)
            if any(4 * (row + used) + after in useful and near[4 * (row + used) + after] == ahead[node] + more
                   for _, more, after, used in _FORWARD[rows[row]][state]):
                useful.add(node)
    letters, node, cost, goal = [], START, 0, 4 * (len(rows) - 1)
    while not (node >= goal and cost == best and node - goal in (START, PAIRED)):
        row, state = divmod(node, 4)
        for letter, more, after, used in _FORWARD[rows[row]][state]:
            to = 4 * (row + used) + after
            if cost + more + far.get(to, best + 1) == best or (to in useful and near[to] == cost + more):
                letters.append(letter)
                node, cost = to, cost + more
                break
    return "".join(letters)


@lru_cache(100_000)
def _cheapest_short(marks: str) -> tuple[int, str]:
    return cheapest(marks)


def _replay(marks: str, audit: str) -> list[dict]:
    """The edits one by one, with the row that each uses and the role that it gives."""
    state, row, out = START, 0, []
    for letter in audit:
        role = None
        if letter != "D":
            initial = marks[row].lower() if letter == "K" else "u" if "u" in _AFTER[state] else "a"
            state, role = _AFTER[state][initial], None if letter == "K" else _ROLES[initial]
        out.append({"edit": letter, "position": None if letter == "I" else row, "role": role})
        row += letter != "I"
    return out


def _ordered(rows: DataFrame) -> DataFrame:
    """Rows with their position in the conversation and a mark of what is wrong with them."""
    blank = ~F.col("text").rlike(_WORD)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    fault = (F.when(blank, "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("text").rlike(_END), "truncated").otherwise(""))
    return (rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
            .repartition("conv_id").withColumn("fault", fault)
            .withColumn("position", F.row_number().over(order).cast("long") - 1))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of rows with the same conversation; keeps a letter or two of each row."""
    schema = pa.schema([(n, pa.int64()) for n in ("conv_id", "min_turn", "max_turn", "turns", "blank", "duplicate",
                                                  "truncated", "illegal", "cost")] +
                       [("audit", pa.string()), ("edits", pa.list_(pa.struct(
                           [("edit", pa.string()), ("position", pa.int64()), ("role", pa.string())])))])
    now, last, faults, initials, marks = None, None, {}, [], []
    least = most = None
    turns = 0

    def finish() -> dict:
        known = "".join(marks)
        cost, audit = _cheapest_short(known) if len(known) <= 64 else cheapest(known)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        return {"conv_id": now[0], "min_turn": least, "max_turn": most, "turns": turns, "illegal": illegal,
                "cost": cost, "audit": audit, "edits": _replay(known, audit),
                **{k: faults.get(k, 0) for k in ("blank", "duplicate", "truncated")}}

    for batch in batches:
        out = []
        for conv, turn, initial, fault in zip(*(batch.column(c).to_pylist()
                                                for c in ("conv_id", "turn", "initial", "fault"))):
            if now != (conv,):
                if now:
                    out.append(finish())
                now, last, faults, initials, marks = (conv,), None, {}, [], []
                least = most = None
                turns = 0
            if turn is not None and turn != last:  # turns come in order
                least, most, last, turns = turn if least is None else least, turn, turn, turns + 1
            faults[fault] = faults.get(fault, 0) + 1
            initials.append(initial)
            mark = initial if initial in ("s", "u", "a") else "x"
            marks.append("-" if fault in ("blank", "duplicate") else mark.upper() if fault else mark)
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
    if now:
        yield pa.RecordBatch.from_pylist([finish()], schema=schema)


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cost, letters and list of the cheapest edits.

    `rows` has conv_id, turn, role and text; other columns are ignored. Rows
    are taken by turn, null turns first, ties by role and text. A null role or
    text counts as one space, a null conv_id as an id of its own. Rows that
    repeat role and text of an earlier one are duplicates. No rows give no plans.
    `gaps` counts turn numbers missing between the first and the last. A task
    holds a few bytes for each row of a conversation, as its audit does, never
    the texts.
    """
    marked = (_ordered(rows).select("conv_id", "position", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
              .repartition("conv_id").sortWithinPartitions("conv_id", "position"))
    gaps = F.coalesce(F.col("max_turn") - F.col("min_turn") + 1 - F.col("turns"), F.lit(0))
    return marked.mapInArrow(_plan, _PLANS).select(
        "conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits")


def repair(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, step, edit, turn, role, text.

    Rows keep their texts; inserted ones have an empty text and no turn.
    """
    steps = plans.select(F.col("conv_id").alias("_conv"), F.posexplode("edits").alias("step", "_edit"))
    steps = steps.where("_edit.edit <> 'D'").select("_conv", "step", F.col("_edit.position").alias("_at"),
                                                    "_edit.edit", F.col("_edit.role").alias("_role"))
    found = steps.join(_ordered(rows), F.col("_conv").eqNullSafe(F.col("conv_id"))
                       & (F.col("_at") == F.col("position")), "left")
    return found.select(F.col("_conv").alias("conv_id"), "step", "edit", "turn",
                        F.coalesce("_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, sums = None, sha256()
    for batch in batches:
        ids, found = [], []
        for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if now == (conv,):
                sums.update(b"\n")
            else:
                if now:
                    ids.append(now[0])
                    found.append(sums.hexdigest())
                now, sums = (conv,), sha256()
            sums.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())],
                                         ["conv_id", "sha256"])
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([now[0]], pa.int64()), pa.array([sums.hexdigest()])],
                                         ["conv_id", "sha256"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines `role:text`, read one after another: conv_id, sha256."""
    line: Column = F.concat("role", F.lit(":"), "text")
    return (repaired.select("conv_id", "step", line.alias("line")).repartition("conv_id")
            .sortWithinPartitions("conv_id", "step").mapInArrow(_digest, "conv_id long, sha256 string"))
