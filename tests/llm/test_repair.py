"""Conversation repair against all repairs of short conversations."""

import hashlib
import random
import sys
from functools import lru_cache

import pytest

from souk.llm import repair

WHITE = " \t\n\x0b\x0c\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _brute(rows):
    """Counts, least cost, edits and repaired turns of (turn, role, text) rows in order, by trying all edits."""
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.strip(WHITE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}

    @lru_cache(None)
    def best(i, state, inserted):
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        ways = [(5, "I", i, r, "") for r in ("user", "assistant")] if inserted < 2 else []
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, kept = best(i + 1, state, 0)
            options.append((cost + 2, "D" + edits, kept))
            if faults[i] in ("", "truncated"):
                more = 5 if faults[i] else 0
                ways += [(more, "K", i + 1, role, text)] + [(more + 1, "R", i + 1, r, text) for r in ("user", "assistant")]
        for cost, edit, after, role, text in ways:
            state_after = NEXT.get((state, role[:1]))
            if state_after:
                rest = best(after, state_after, inserted + 1 if edit == "I" else 0)
                options.append((cost + rest[0], edit + rest[1], (f"{role}:{text}", *rest[2])))
        return min(options, default=(10**9, "", ()))

    cost, edits, kept = best(0, "", 0)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        cost, edits, hashlib.sha256("\n".join(kept).encode()).hexdigest(),
    )


def _conversations():
    """Made-up turns with wrong roles, gaps, copies, blanks and cut texts; one conversation is long."""
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " "]
    texts = ["Yes.", "No!", "Why?", "cut", " \t", "", "End. \n", "é。"]
    made = {}
    for conversation in range(400):
        size = 300 if conversation == 7 else rng.randrange(1, 9)
        turns = sorted(rng.sample(range(size * 2), size))
        rows = [(t, rng.choice(roles), f"{rng.choice(texts)}" if rng.random() < 0.6 else f"Number {t}.") for t in turns]
        if conversation % 5 == 0:
            rows[0] = (None, *rows[0][1:])
        made[conversation] = [r for r in rows for _ in range(rng.choice([1, 1, 1, 2, 3]))]
    return made


@pytest.mark.parametrize("parts", [1, 40])
def test_repairs_match_brute_force(spark, parts):
    sys.setrecursionlimit(10_000)
    made = _conversations()
    rows = [(c, *r, "extra") for c, own in made.items() for r in own]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string").repartition(5)
    ids = spark.range(401).withColumnRenamed("id", "conv_id")
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = {r.conv_id: tuple(r)[1:] for r in repair.repair_digests(df, ids).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {c: _brute(tuple(own)) for c, own in {**made, 400: []}.items()}


def test_odd_rows(spark):
    rows = [(None, 1, None, "No role."), (None, None, "user", None), (3, 2**40, "user", "Hello."), (3, 0, "system", "Be brief.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair.repair_digests(df, df).collect()}
    assert (got[None].audit, got[None].blank, got[None].illegal) == ("DD", 1, 1)
    assert (got[3].audit, got[3].gaps, got[3].cost) == ("RR", 2**40 - 1, 2)
    turns = repair.repair_conversations(df.where("conv_id = 3")).orderBy("place").select("edit", "old_role", "role", "text").collect()
    assert [tuple(t) for t in turns] == [
        ("R", "system", "user", "Be brief."), ("R", "user", "assistant", "Hello."),
    ]
    assert repair.repair_digests(df.limit(0), df.limit(0)).count() == 0
