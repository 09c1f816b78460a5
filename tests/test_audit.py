from datetime import datetime, timezone

from pyspark.sql import functions as F

from souk.plans import audit as U
from souk.plans import refresh as R
from souk.plans.changes import merge_order_changes
from souk.sources.tables import read_tables

AS_OF = datetime(2023, 7, 15, tzinfo=timezone.utc)


def test_differences_are_counted_by_key(spark):
    schema = "k string, v int, updated_at int"
    old = spark.createDataFrame([("a", 1, 1), ("b", 2, 1), (None, 3, 1), ("gone", 4, 1)], schema)
    new = spark.createDataFrame([("a", 1, 2), ("b", None, 2), (None, 3, 2), ("new", 5, 2)], schema)
    found = U.compare_versions(old, new, ["k"]).first()
    assert (found.documents, found.missing, found.outdated) == (4, 1, 1)
    assert U.compare_versions(old.limit(0), new, ["k"]).first().asDict() == {
        "documents": 0, "missing": 4, "outdated": 0, "total_bytes": 0}


def test_audit_of_old_and_fresh_versions(spark, small_dir, tmp_path):
    t, root = read_tables(spark, small_dir), str(tmp_path)
    few = t["shop_orders"].where(F.col("order_purchase_timestamp") < "2023-07-15")
    R.publish_datasets(spark, {**t, "shop_orders": few}, AS_OF, root)
    found = {r.dataset: r for r in U.audit_published_data(spark, small_dir, root).collect()}
    assert set(found) == {*R.VIEW_KEYS, *R.COLLECTIONS}
    assert found["order_timeline"].documents == few.count()
    assert found["order_timeline"].missing == t["shop_orders"].count() - few.count()
    assert all(r.latest_update == datetime(2023, 7, 15) and r.total_bytes > 0 for r in found.values())
    t["shop_orders"] = merge_order_changes(t["shop_orders"], t["order_changes"]).drop("updated_at")
    R.publish_datasets(spark, t, AS_OF, root)
    again = U.audit_published_data(spark, small_dir, root).collect()
    assert [(r.missing, r.outdated) for r in again] == [(0, 0)] * 10
