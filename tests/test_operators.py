import random

import numpy as np
import pytest

from souk.operators import quantiles as Q
from souk.operators.keys import assign_surrogate_keys


def _rows():
    rng = random.Random(7)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(500)]  # many repeats
    rows += [("b", rng.gauss(0, 1)) for _ in range(301)]
    rows += [("c", 5.0)]  # a single value
    rows += [("d", None), ("d", 2.0), ("d", None), ("d", 4.0)]  # NULLs are skipped
    rows += [("e", None)]  # no value at all: no row
    return rows


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffle"])
def join_threshold(spark, request):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, request.param)
    yield
    spark.conf.set(setting, before)


def test_exact_quantiles_match_brute_force(spark, join_threshold):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r.g: r for r in Q.exact_quantiles(df, ["g"], "v", {"q25": 0.25, "q50": 0.5, "q90": 0.9}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        for name, p in [("q25", 0.25), ("q50", 0.5), ("q90", 0.9)]:
            assert got[g][name] == pytest.approx(float(np.percentile(values, p * 100)), rel=1e-12, abs=1e-12), (g, name)


def test_surrogate_keys_are_unique_stable_and_extend(spark):
    ids = spark.createDataFrame([(f"id{i:04d}",) for i in range(300)] + [(None,), ("id0001",)], "nk string")
    first = assign_surrogate_keys(ids.repartition(5), "nk", "sk", buckets=16)
    again = assign_surrogate_keys(ids.repartition(3), "nk", "sk", buckets=16)
    a = {r.nk: r.sk for r in first.collect()}
    assert len(a) == 300 and sorted(a.values()) == list(range(1, 301))
    assert a == {r.nk: r.sk for r in again.collect()}
    more = spark.createDataFrame([(f"id{i:04d}",) for i in range(250, 400)], "nk string")
    extended = {r.nk: r.sk for r in assign_surrogate_keys(more, "nk", "sk", existing=first, buckets=16).collect()}
    assert {k: extended[k] for k in a} == a
    assert sorted(v for k, v in extended.items() if k not in a) == list(range(301, 401))
