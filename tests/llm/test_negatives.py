"""Hard negatives against brute force."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from souk.llm import negatives


def _rows():
    """Made-up vectors: ties, copies, zeros, short ones and rows that take no part."""
    rng = random.Random(4)
    rows = [(i, [round(rng.gauss(0, 0.2), 1) for _ in range(6)], rng.randrange(3), "extra") for i in range(400)]
    rows += [(400 + i, rows[i % 7][1], i % 3, "extra") for i in range(60)]
    rows += [(460, [0.0] * 6, 0, None), (461, [0.5], 1, None), (462, [], 1, None), (463, [3e38, 1.0], 2, None)]
    rows += [(464, None, 1, None), (465, [0.1, None], 1, None), (466, [math.nan], 1, None), (467, [-math.inf], 1, None)]
    return rows + [(468, [0.1] * 6, None, None), (None, [0.1] * 6, 1, None), (5, [9.0] * 6, 2, "again"), (5, [9.0] * 6, 2, "again")]


def _brute(rows, every):
    kept = {}
    for i, vector, label, _ in rows:
        if None in (i, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [max(-negatives.LARGEST, min(negatives.LARGEST, math.floor(256 * x))) for x in vector]
        kept[i] = min(kept.get(i, (label, whole)), (label, whole))
    found = set()
    for a, (label, vector) in kept.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in kept.items() if i != a)
        others = [(-s, i) for s, i in scored if kept[i][0] != label]
        for best, p in [(-s, i) for s, i in scored if kept[i][0] == label][:5]:
            hard = [(s, i) for s, i in others if 50 * best <= 100 * s <= 95 * best][:3]
            found |= {(a, p, rank, i, best, s) for rank, (s, i) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("components", [1 << 18, 300])
def test_negatives_match_brute_force(spark, monkeypatch, components):
    monkeypatch.setattr(negatives, "CANDIDATE_COMPONENTS", components)
    monkeypatch.setattr(negatives, "ANCHOR_COMPONENTS", components)
    monkeypatch.setattr(negatives, "FIRST_DEPTH", 4)
    rows = _rows()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, vector string")
    got = [tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _brute(rows, 10)


def test_reading_ends_before_the_lists_do():
    """A few vectors that stand out are found without scoring the rest."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(-20, 20, (5000, 4))
    vectors[:3] = 1000
    table = pa.table({"vec_id": np.arange(5000), "label": np.zeros(5000, np.int64), "vector": pa.array(vectors.tolist())})
    lists = negatives.SortedLists(table, 4)
    read = np.zeros(5000, bool)

    class Counted(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                read[at] = True
            return np.asarray(self)[at]

    lists.vectors = lists.vectors.view(Counted)
    (scores, rows), = lists.best(np.ones(4), np.ones(5000, bool), np.array([-1e9]), np.array([1e9]), 3)
    assert rows.tolist() == [0, 1, 2] and scores.tolist() == [4000] * 3
    assert read.sum() < 500


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(df, F.lit(True)).count() == 0
