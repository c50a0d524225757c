"""Repair conversations whose roles are out of order, with the cheapest edits.

A whole conversation is empty or a system turn that may be missing, then a user turn and an answer,
again and again.  Each turn is kept (K), given the other role (R) or deleted (D), and turns may be
inserted (I).  Iterative-deepening A* finds the edits: a depth-first search that tries them in
alphabetical order, under a bound on the cost that rises until a way to the end fits.  A table keeps
what each state that failed is known to cost at least, so that no search repeats another's work.

Turns go through Spark in order, as a stream: a task holds a few bytes for each turn of one
conversation, and its texts one batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, NEW_ROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1
#: States are the last role: none yet, system, user, assistant.  Each has one role that can always follow.
STATES, FOLLOWS = " sua", (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
#: Initials of neighbours that fit; ``$`` is the end.
FITTING = {" s", " u", " $", "su", "ua", "au", "a$"}
NEVER = 1 << 60
#: Characters that don't make a text.
BLANKS = " \t\n\v\f\r"
#: Turns that one search looks at.
STRETCH = 64


def search(turns: str, start: int, tolls: list[int], last: bool) -> tuple[int, str, int]:
    """Cost, edits and end state of the cheapest way through these turns, the first in alphabetical order.

    A turn is its role's initial, a capital if the text is unfinished, or ``x`` if it must go.
    ``tolls`` is what each end state costs from there on; turns can be inserted at the end of the ``last`` stretch only.
    """
    end, goal = len(turns), 4 * (len(turns) + 1)
    # At least: what must go, what is unfinished, and 1 for each pair of neighbours that doesn't fit, since
    # an edit costs as much as the pairs that it can mend.
    low, behind, known = [0] * (goal + 1), "$" if last else "", min(tolls)
    for i in range(end, -1, -1):
        if i < end and turns[i] == "x":
            known += DELETE
        elif i < end:
            turn = turns[i].lower()
            known += (turns[i] != turn) + (bool(behind) and turn + behind not in FITTING)
            behind = turn
        for state in range(4):
            low[4 * i + state] = known + (bool(behind) and STATES[state] + behind not in FITTING)

    def moves(node: int) -> Iterator[tuple[str, int, int]]:
        """Edit, cost and next node, in alphabetical order."""
        i, state = divmod(node, 4)
        if i == end:
            yield "", tolls[state], goal
        turn = turns[i] if i < end else "x"
        if i < end:
            yield "D", DELETE, node + 4
        if i < end or last:
            yield "I", INSERT, 4 * i + FOLLOWS[state]
        if turn != "x":
            role, extra = turn.lower(), UNFINISHED * turn.isupper()
            if STATES[state] + role in FITTING:
                yield "K", KEEP + extra, 4 * i + 4 + STATES.index(role)
            yield "R", NEW_ROLE + extra, 4 * i + 4 + FOLLOWS[state]

    while True:
        # Each level: node, cost left under the bound, moves to try, the least that the failed ones need.
        levels, edits = [[start, low[start], moves(start), NEVER]], []
        while levels:
            level = levels[-1]
            node, left, rest, _ = level
            for edit, cost, then in rest:
                need = cost + low[then]
                if need > left:
                    level[3] = min(level[3], need)
                    continue
                edits.append(edit)
                if then == goal:
                    return low[start], "".join(edits), node % 4
                levels.append([then, left - cost, moves(then), NEVER])
                break
            else:
                low[node] = max(low[node], level[3])
                levels.pop()
                if levels:
                    edits.pop()
                    above = levels[-1]
                    above[3] = min(above[3], above[1] - left + low[node])


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits for a whole conversation of any length.

    Long ones are searched in stretches, from the last to the second, to learn what each state costs from
    there on; then from the first, knowing that.
    """
    parts = [turns[i : i + STRETCH] for i in range(0, len(turns), STRETCH)] or [""]
    tolls = [[0, NEVER, NEVER, 0]]
    for k in range(len(parts) - 1, 0, -1):
        tolls.append([search(parts[k], state, tolls[-1], k == len(parts) - 1)[0] for state in range(4)])
    total, state, edits = None, 0, []
    for k, part in enumerate(parts):
        cost, own, state = search(part, state, tolls[-1 - k], k == len(parts) - 1)
        total = cost if total is None else total
        edits.append(own)
    return total, "".join(edits)


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """All turns of a conversation together, by ``turn``, nulls first; equal ones by a hash of role and text."""
    order = ["conv_id", *first, F.asc_nulls_first("turn"), "key"]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def with_key(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.md5(role), text))).alias("key"),
    )


def rows(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, size).columns), strict=True)


def gathered(found: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of rows, closed at 1000 rows or about a million characters."""
    held, size = [], 0
    for row in found:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 1000 or size > 1_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIRS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
REPAIRED = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()), ("so_far", pa.string())]
)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A turn's first
    fault counts: its text is null or ``blank``, it is a ``duplicate`` of an earlier turn's role and text,
    or it is ``truncated``, without ``.``, ``!`` or ``?`` at its end.  ``gaps`` are missing turn numbers,
    ``illegal`` neighbours whose roles don't follow one another.  ``audit`` has a letter for each edit.
    Turns without a number come first; rows without ``conv_id`` are one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[tuple]:
            for conv_id, own in groupby(rows(batches), key=lambda row: row[0]):
                codes, seen, numbers, illegal, before = [], set(), [], 0, ""
                count = {"blank": 0, "duplicate": 0, "truncated": 0}
                for _, turn, key, initial, ending in own:
                    fault = "blank" if not ending else "duplicate" if key in seen else "truncated" if ending not in ".!?" else None
                    seen.add(key)
                    if fault:
                        count[fault] += 1
                    role = initial if initial and initial in "sua" else "o"
                    codes.append("x" if fault in ("blank", "duplicate") else role.upper() if fault else role)
                    illegal += bool(before) and before + role not in ("su", "ua", "au")
                    before = role
                    if turn is not None and (not numbers or numbers[-1] != turn):
                        numbers.append(turn)
                gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
                yield conv_id, gaps, *count.values(), illegal, *cheapest_edits("".join(codes))

        yield from gathered(plans(), REPAIRS)

    ending = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    small = with_key(turns).select(
        "conv_id", "turn", "key", F.left("role", F.lit(1)).alias("initial"), ending.alias("ending")
    )
    return in_order(small).mapInArrow(run, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation after its edits.

    Returns ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text`` and ``so_far``, the SHA-256 of all
    lines ``role:text`` up to this one, joined by line feeds: conversations that begin alike share it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv_id, own in groupby(rows(batches), key=lambda row: row[0]):
                state, place, so_far = 0, 0, hashlib.sha256()
                for edit in next(own)[-1]:  # the plan comes before the turns
                    role, text = next(own)[3:5] if edit != "I" else ("", "")
                    if edit == "D":
                        continue
                    state = STATES.index(role[0]) if edit == "K" else FOLLOWS[state]
                    role = role if edit == "K" else ROLES[state]
                    so_far.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                    yield conv_id, place, edit, role, text, so_far.hexdigest()
                    place += 1

        yield from gathered(repaired(), REPAIRED)

    both = with_key(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = in_order(both.withColumn("is_turn", F.col("audit").isNull()), "is_turn")
    return ordered.select("conv_id", "turn", "key", "role", "text", "audit").mapInArrow(
        run, "conv_id long, place long, edit string, role string, text string, so_far string"
    )
