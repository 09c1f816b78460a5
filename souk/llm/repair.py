"""Least-cost repair of a conversation's structure by Hirschberg's divide and conquer.

A repaired conversation is empty or an optional system turn followed by pairs of a user and an assistant
turn. While rows are read, four states tell what the result so far ends in. The cost of reaching each
state from the front and of finishing from each state at the back meet in the middle of a conversation.
The cheapest state there splits the problem into two halves, so that no table of all rows and states is kept.

Of equally cheap repairs, the one whose edits come first in ASCII order counts. Two beginnings of a
repair that end in different states always differ before either is over, so that beside its cost each
state only needs its rank among the four.

Rows are sorted over all tasks, and a long conversation may lie in many of them. Each task says what its
first and last conversation cost between every two states; the same rule then chooses the states where
tasks meet, and each task repairs its own part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from souk.sources.storage import checkpoint_dir

EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after a kept turn, by the state before it and the turn's role initial.
ACCEPTED = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after a turn that is inserted or given another role.
EXPECTED = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns missing at the end of a conversation that ends in each state.
MISSING = [0, 2, 1, 0]

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

WHITE = " \t\n\x0b\x0c\r"


class Reach(NamedTuple):
    """Per state, what reaching it costs and the place of its edits among those of all states."""

    costs: tuple[float, ...]
    ranks: tuple[int, ...]


@lru_cache
def steps(kind: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The best (cost, edits) of one row from state to state, with the turns inserted before it.

    ``kind`` is the role's initial, then ``-`` where the row must go or ``~`` where it is truncated.
    """
    initial, fault = kind[:-1], kind[-1]
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in STATES:
        state = start
        for inserted in range(3):
            options = [(state, DELETE, "D")]
            if fault != "-":
                extra = TRUNCATED if fault == "~" else 0
                options.append((EXPECTED[state], REROLE + extra, "R"))
                if (state, initial) in ACCEPTED:
                    options.append((ACCEPTED[state, initial], extra, "K"))
            for end, cost, edit in options:
                option = cost + inserted * INSERT, "I" * inserted + edit
                found[start, end] = min(found.get((start, end), option), option)
            state = EXPECTED[state]
    return found


def _reach(options: list[tuple[int, float, tuple]]) -> Reach:
    """The best of the (state, cost, order) ``options`` for each state."""
    best = {s: min(((c, o) for t, c, o in options if t == s), default=(inf, ())) for s in STATES}
    order = sorted(o for c, o in best.values() if c < inf)
    return Reach(tuple(best[s][0] for s in STATES), tuple(order.index(best[s][1]) if best[s][0] < inf else 4 for s in STATES))


def at(state: int) -> Reach:
    return Reach(tuple(0 if s == state else inf for s in STATES), (0,) * 4)


@lru_cache(1 << 16)
def _after(reach: Reach, kind: str) -> tuple[Reach, float]:
    """The reach after one more row, less its least cost, which comes apart so that few reaches occur."""
    found = _reach([
        (end, reach.costs[start] + cost, (reach.ranks[start], edits))
        for (start, end), (cost, edits) in steps(kind).items() if reach.costs[start] < inf
    ])
    least = min(found.costs)
    return Reach(tuple(c - least for c in found.costs), found.ranks), least


@lru_cache(1 << 16)
def _before(costs: tuple[float, ...], kind: str) -> tuple[float, ...]:
    """The cost of finishing from each state before a row, less the least, from that after it."""
    found = [min(cost + costs[end] for (start, end), (cost, _) in steps(kind).items() if start == s) for s in STATES]
    return tuple(c - min(found) for c in found)


def forward(kinds: list[str], first: int, last: int, start: int) -> Reach:
    """What reaching each state costs after the rows from ``first`` to before ``last``."""
    reach, total = at(start), 0.0
    for i in range(first, last):
        reach, least = _after(reach, kinds[i])
        total += least
    return Reach(tuple(c + total for c in reach.costs), reach.ranks)


def crossing(reach: Reach, rest: tuple[float, ...] | list[float]) -> int:
    """The state where the cheapest whole repair crosses; of equally cheap ones, the one with the least edits."""
    return min(STATES, key=lambda s: (reach.costs[s] + rest[s], reach.ranks[s]))


def edits_between(kinds: list[str], start: int, goal: int) -> list[str]:
    """The edits of every row, each with the inserts before it, that lead from ``start`` to ``goal``."""
    found: list[str] = []
    parts = [(0, len(kinds), start, goal)] if kinds else []
    while parts:
        first, last, start, goal = parts.pop()
        if last - first == 1:
            found.append(steps(kinds[first])[start, goal][1])
            continue
        middle = (first + last) // 2
        rest = at(goal).costs
        for i in reversed(range(middle, last)):
            rest = _before(rest, kinds[i])
        state = crossing(forward(kinds, first, middle, start), rest)
        parts += [(middle, last, state, goal), (first, middle, start, state)]
    return found


def goals(pieces: list[list[Reach]]) -> list[int]:
    """The states in which the consecutive ``pieces`` of a conversation end, each given by its reach from every state."""
    rests = [tuple(float(INSERT * n) for n in MISSING)]
    for piece in reversed(pieces[1:]):
        rests.append(tuple(min(c + r for c, r in zip(piece[s].costs, rests[-1])) for s in STATES))
    reach, found = at(EMPTY), []
    for piece, rest in zip(pieces, reversed(rests)):
        reach = _reach([
            (end, reach.costs[s] + piece[s].costs[end], (reach.ranks[s], piece[s].ranks[end]))
            for s in STATES for end in STATES if reach.costs[s] + piece[s].costs[end] < inf
        ])
        found.append(crossing(reach, rest))
    return found


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each conversation of a sorted partition, one conversation after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids, first = batch.column("conv_id").to_pylist(), 0
        for _, same in groupby(range(len(ids)), ids.__getitem__):
            last = first + sum(1 for _ in same)
            if held and held[0].column("conv_id")[0].as_py() != ids[first]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, last - first))
            first = last
    if held:
        yield pa.Table.from_batches(held)


def _ordered_turns(df: DataFrame) -> DataFrame:
    """Different rows in order with their faults; all copies of a row but the first are one row of ``copies``."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = df.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = F.sha2(F.concat_ws("\0", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"), 256)
    rows = rows.withColumn("said", said).withColumn("when", F.struct(F.col("turn").isNotNull().alias("known"), "turn"))
    again = rows.groupBy("said").agg(F.min("when").alias("first"), F.count("*").alias("turns")).where("turns > 1")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.col("when") > F.col("first"), "duplicate").when(~last.isin(*".!?"), "truncated")
    )
    copy = lambda copies, fault: F.struct(copies.alias("copies"), fault.alias("fault"))
    more = F.when(last == "", "blank").otherwise("duplicate")
    both = F.array(copy(F.lit(1).cast("long"), fault), copy(F.col("copies") - 1, more))
    faulty = rows.join(again.select("said", "first"), "said", "left").withColumn("both", F.filter(both, lambda x: x["copies"] > 0))
    turns = faulty.select("conv_id", "turn", "role", "text", "said", F.posexplode("both").alias("copy", "found"))
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), "said", "copy"]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    return turns.select("conv_id", "turn", "role", "text", "found.*", F.spark_partition_id().alias("part"))


def _kinds(rows: pa.Table) -> list[str]:
    marks = {"blank": "-", "duplicate": "-", "truncated": "~", None: "+"}
    return [role[:1] + marks[fault] for role, fault in zip(rows["role"].to_pylist(), rows["fault"].to_pylist())]


def repair_conversations(df: DataFrame) -> DataFrame:
    """(conv_id, place, turn, edit, copies, fault, old_role, role, text): every turn of the repaired conversations, and what went.

    ``df`` has conv_id, turn, role and text; turns come in the order of ``turn``, NULL first, and those that
    share it in the order of their role, then of their text's first 100 characters. ``fault`` is ``blank`` (no visible character), else
    ``duplicate`` (role and text as of an earlier turn), else ``truncated`` (no . ! or ? at the end), else NULL.

    ``edit`` is K (kept), R (other role), D (deleted) or I (inserted, with an empty text). Blank and duplicate
    turns are deleted. Costs are 1 for R, 2 for D, 5 for I and 5 more for a truncated turn that stays. Deleted
    turns have no ``role``, inserted ones no ``turn`` or ``old_role``. Copies of a turn that go together are
    one row with their number in ``copies``. ``place`` orders the rows.

    A NULL role or text counts as one space; rows without an id form a conversation. Other columns are left out.
    """
    checkpoint_dir(df.sparkSession)
    turns = _ordered_turns(df).checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and the last conversation of a part, with their reach from every state."""
        first = last = None
        for rows in _conversations(batches):
            last = rows.select(["conv_id", "part", "role", "fault"])
            first = first or last
        for rows in [] if last is None else [first] if first is last else [first, last]:
            kinds = _kinds(rows)
            reach = [forward(kinds, 0, len(kinds), s) for s in STATES]
            yield pa.RecordBatch.from_pydict({
                "part": rows["part"][:1].combine_chunks(), "conv_id": rows["conv_id"][:1].combine_chunks(),
                "costs": [[c for r in reach for c in r.costs]], "ranks": [[n for r in reach for n in r.ranks]],
            })

    # At most two rows for each task.
    found = turns.mapInArrow(ends, "part int, conv_id long, costs array<double>, ranks array<long>").collect()
    pieces: dict[int | None, dict[int, list[Reach]]] = {}
    for r in sorted(found, key=lambda r: r.part):
        reach = [Reach(tuple(r.costs[s * 4 : s * 4 + 4]), tuple(r.ranks[s * 4 : s * 4 + 4])) for s in STATES]
        pieces.setdefault(r.conv_id, {})[r.part] = reach
    between = {}
    for conversation, parts in pieces.items():
        states = [EMPTY, *goals(list(parts.values()))]
        for part, start, goal in zip(parts, states, states[1:]):
            between[conversation, part] = start, goal, MISSING[goal] if part == max(parts) else 0

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for rows in _conversations(batches):
            kinds = _kinds(rows)
            conversation, part = rows["conv_id"][0].as_py(), rows["part"][0].as_py()
            if (conversation, part) in between:
                state, goal, missing = between[conversation, part]
            else:
                state, goal = EMPTY, goals([[forward(kinds, 0, len(kinds), s) for s in STATES]])[0]
                missing = MISSING[goal]
            edits, source, roles = [], [], []
            for i, own in enumerate([*edits_between(kinds, state, goal), "I" * missing]):
                for edit in own:
                    if edit == "K":
                        state = ACCEPTED[state, kinds[i][:-1]]
                    elif edit != "D":
                        state = EXPECTED[state]
                    edits.append(edit)
                    source.append(None if edit == "I" else i)
                    roles.append(ROLES[state] if edit in "IR" else None)
            taken = rows.combine_chunks().take(pa.array(source, pa.int64()))
            kept = pa.array([e == "K" for e in edits])
            is_new = pa.array([e == "I" for e in edits])
            old = taken["role"].combine_chunks()
            out = {
                "conv_id": pa.array([conversation] * len(edits), pa.int64()),
                "place": pa.array([(part << 40) + place + i for i in range(len(edits))], pa.int64()),
                "turn": taken["turn"],
                "edit": pa.array(edits, pa.string()),
                "copies": taken["copies"].fill_null(1),
                "fault": taken["fault"],
                "old_role": old,
                "role": pc.if_else(kept, old, pa.array(roles, pa.string())),
                "text": pc.if_else(is_new, "", taken["text"]),
            }
            place += len(edits)
            yield from pa.table(out).to_batches(max_chunksize=10_000)

    schema = "conv_id long, place long, turn long, edit string, copies long, fault string, old_role string, role string, text string"
    return turns.mapInArrow(repair, schema)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
DIGESTS = T.StructType(
    [T.StructField(c, T.LongType()) for c in ["conv_id", *COUNTS]]
    + [T.StructField(c, T.StringType()) for c in ("audit", "repaired_sha256")]
)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted partition, of which only a batch is held at a time."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    for conversation, own in groupby(rows(), lambda r: r["conv_id"]):
        count = dict.fromkeys(COUNTS, 0)
        audit, sha, parts = [], hashlib.sha256(), 0
        before = turn = None
        for r in own:
            edit, copies = r["edit"], r["copies"]
            audit.append(edit * copies)
            count["cost"] += copies * {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "D":
                sha.update(("\n" * (parts > 0) + f"{r['role']}:{r['text']}").encode())
                parts += 1
                count["cost"] += TRUNCATED * (r["fault"] == "truncated")
            if edit == "I":
                continue
            if r["fault"]:
                count[r["fault"]] += copies
            initial = r["old_role"][:1]
            count["illegal"] += copies - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
            before = initial
            if r["turn"] is not None:
                count["gaps"] += 0 if turn in (None, r["turn"]) else r["turn"] - turn - 1
                turn = r["turn"]
        row = {"conv_id": conversation, **count, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()}
        yield pa.RecordBatch.from_pylist([row], to_arrow_schema(DIGESTS))


def repair_digests(df: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: faults, cost, edits and a digest of the repaired turns of ``df``.

    ``gaps`` counts the whole numbers missing between the first and the last turn, ``illegal`` the neighbours whose
    roles can't follow each other. A conversation without rows has zeros and no edits.
    """
    repaired = repair_conversations(df).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = repaired.mapInArrow(_digest, DIGESTS).withColumnRenamed("conv_id", "own")
    joined = conversations.select(F.col("conv_id").cast("long")).distinct().join(found, F.col("conv_id").eqNullSafe(F.col("own")), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS]
    return joined.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
