"""Order-insensitive comparison of Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(spark_df):
    return [tuple(norm(x) for x in r) for r in spark_df.collect()]


def assert_matches_sql(spark_df, con, sql, ordered=False):
    got = rows_of(spark_df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)


def explain_text(df, mode="formatted"):
    """The plan text that ``DataFrame.explain`` prints."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
