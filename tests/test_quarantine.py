from datetime import datetime

from pyspark.sql import functions as F

from souk.functions.times import parse_ts
from souk.plans import quarantine as Q
from souk.sources import storage
from souk.sources.tables import read_tables


def test_retried_rows_equal_one_load_of_everything(spark, odd_dir, tmp_path):
    t = read_tables(spark, odd_dir)
    early = t["shop_orders"].where(parse_ts("order_purchase_timestamp") < F.lit(datetime(2023, 7, 1)).cast("timestamp_ntz"))
    steps, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    Q.load_order_rows(spark, {**t, "shop_orders": early}, steps)
    Q.load_order_rows(spark, t, whole)
    held = {n: storage.read_current(spark, steps, f"{n}_quarantine").count() for n in Q.CHECKS}
    report = Q.retry_quarantined_rows(spark, t, steps).collect()
    for name in Q.CHECKS:
        assert sum(r.quarantined for r in report if r.table_name == name) == held[name]
        assert sum(r.loaded for r in report if r.table_name == name) > 0
        for table in (name, f"{name}_quarantine"):
            got, want = (storage.read_current(spark, root, table) for root in (steps, whole))
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), table
    assert all(r.loaded <= r.quarantined for r in report)
    assert not [r for r in Q.retry_quarantined_rows(spark, t, steps).collect() if r.loaded]
