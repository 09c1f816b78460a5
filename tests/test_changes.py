from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from souk.operators.keys import assign_surrogate_keys
from souk.plans import changes as CH
from souk.sources import storage
from tests.compare import assert_matches_sql

AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)


def test_apply_order_changes(spark, data_dir, duck):
    out = CH.apply_order_changes(spark, data_dir, AS_OF)
    assert_matches_sql(out.drop("updated_at"), duck, CH.APPLY_ORDER_CHANGES_SQL)
    touched = duck.execute(
        "SELECT COUNT(DISTINCT order_id) FROM order_changes WHERE order_id IN (SELECT order_id FROM shop_orders)"
    ).fetchone()[0]
    assert out.where(F.col("updated_at").isNotNull()).count() == touched
    again = CH.apply_order_changes(spark, data_dir, AS_OF)
    assert sorted(again.collect()) == sorted(out.collect())


def test_apply_order_changes_on_odd_rows(spark, odd_dir, duck_odd):
    assert_matches_sql(CH.apply_order_changes(spark, odd_dir, AS_OF).drop("updated_at"), duck_odd,
                       CH.APPLY_ORDER_CHANGES_SQL)


@pytest.mark.parametrize("query,sql", [
    (CH.delete_orders_cascade, CH.DELETE_ORDERS_CASCADE_SQL),
    (CH.delete_customers_restricted, CH.DELETE_CUSTOMERS_RESTRICTED_SQL),
    (CH.delete_listings_restricted, CH.DELETE_LISTINGS_RESTRICTED_SQL),
], ids=["cascade", "restrict", "restrict_listings"])
def test_deletes(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_cascade_leaves_no_child_of_deleted_order(spark, odd_dir):
    CH.delete_orders_cascade(spark, odd_dir)
    root = CH.changed_root(spark)
    orders = storage.read_current(spark, root, "shop_orders")
    assert orders.where(F.col("order_status") == "canceled").count() == 0
    from souk.sources.tables import read_table

    canceled = read_table(spark, odd_dir, "shop_orders").where(F.col("order_status") == "canceled").select("order_id")
    for child in ["order_items", "order_payments", "order_reviews"]:
        assert storage.read_current(spark, root, child).join(canceled, "order_id").count() == 0


def test_set_null_and_rekey(spark, data_dir, duck):
    out = CH.delete_category_set_null(spark, data_dir, AS_OF)
    assert_matches_sql(out.drop("updated_at"), duck, CH.DELETE_CATEGORY_SET_NULL_SQL)
    assert out.where(F.col("updated_at").isNull()).count() == 0
    moved = CH.rekey_sellers_cascade(spark, data_dir, AS_OF)
    assert_matches_sql(moved.drop("updated_at"), duck, CH.REKEY_SELLERS_CASCADE_SQL)
    items = storage.read_current(spark, CH.changed_root(spark), "order_items")
    old = moved.select(F.col("old_seller_id").alias("seller_id")).distinct()
    assert items.join(old, "seller_id").count() == 0


def test_surrogate_keys_stable_and_extending(spark, data_dir):
    from souk.sources.tables import read_table

    customers = read_table(spark, data_dir, "customers")
    a = assign_surrogate_keys(customers, "customer_id", "customer_sk", buckets=16)
    b = assign_surrogate_keys(customers.repartition(7).orderBy(F.rand(3)), "customer_id", "customer_sk", buckets=16)
    pairs_a, pairs_b = sorted(a.collect()), sorted(b.collect())
    assert pairs_a == pairs_b
    sks = [r.customer_sk for r in pairs_a]
    assert len(set(sks)) == len(sks) == customers.select("customer_id").distinct().count()
    assert min(sks) >= 1
    half = a.where(F.col("customer_id") < "8")
    extended = assign_surrogate_keys(customers, "customer_id", "customer_sk", existing=half, buckets=16)
    got = {r.customer_id: r.customer_sk for r in extended.collect()}
    top = max(r.customer_sk for r in half.collect())
    for r in half.collect():
        assert got[r.customer_id] == r.customer_sk
    assert all(v > top for k, v in got.items() if k >= "8")
    assert len(set(got.values())) == len(got)


def test_assign_customer_keys_rerun_same(spark, data_dir):
    first = sorted(CH.assign_customer_keys(spark, data_dir).collect())
    second = sorted(CH.assign_customer_keys(spark, data_dir).collect())
    assert first == second


def test_deleted_listings_leave_no_item_alone(spark, data_dir):
    from souk.sources.tables import read_table

    outcome = CH.delete_listings_restricted(spark, data_dir)
    root = CH.changed_root(spark)
    items = read_table(spark, data_dir, "order_items")
    for name, key in [("products", "product_id"), ("sellers", "seller_id")]:
        left = storage.read_current(spark, root, name)
        before = read_table(spark, data_dir, name)
        referred = items.join(before, key, "left_semi")
        assert referred.join(left, key, "left_anti").count() == 0
        assert left.count() == outcome.where((F.col("table_name") == name) & (F.col("outcome") == "blocked")).count()


def test_loaded_customers_have_the_assigned_keys(spark, odd_dir):
    from souk.plans.load import load_marketplace_model

    load_marketplace_model(spark, odd_dir, AS_OF)
    assigned = CH.assign_customer_keys(spark, odd_dir)
    loaded = storage.read_current(spark, storage.storage_root(spark), "customers").select("customer_id", "customer_sk")
    assert loaded.count() > 0
    assert loaded.join(assigned, ["customer_id", "customer_sk"], "left_anti").count() == 0


def test_changes_keep_the_loaded_model(spark, small_dir):
    """Deleting orders and re-keying one after the other leaves both in place, with keys and audit times."""
    from souk.plans.load import load_marketplace_model

    load_marketplace_model(spark, small_dir, datetime(2024, 1, 1, tzinfo=timezone.utc))
    root = storage.storage_root(spark)
    before = storage.read_current(spark, root, "order_items")
    CH.delete_orders_cascade(spark, small_dir)
    assert storage.read_current(spark, root, "order_items").count() == before.count()
    CH.change_model(spark, lambda t: CH.without_orders(t, "canceled"))
    CH.change_model(spark, lambda t: CH.with_prefix(t, "s1-", AS_OF)[0])
    after = {n: storage.read_current(spark, root, n) for n in ("shop_orders", "order_items")}
    assert after["shop_orders"].where("order_status = 'canceled' OR NOT order_id LIKE 's1-%'").count() == 0
    assert after["order_items"].join(after["shop_orders"], ["order_id", "order_sk"], "left_anti").count() == 0
    kept = after["order_items"].select("order_item_sk", "created_at", F.substring("order_id", 4, 99).alias("order_id"))
    assert kept.exceptAll(before.select(kept.columns)).count() == 0
    assert after["order_items"].where(F.col("updated_at") == F.lit(AS_OF)).count() == after["order_items"].count() > 0


@pytest.mark.parametrize("query,sql", [
    (CH.rekey_model_cascade, CH.REKEY_MODEL_CASCADE_SQL),
    (CH.order_status_history, CH.ORDER_STATUS_HISTORY_SQL),
], ids=["rekey", "history"])
def test_rekey_and_history(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_rekey_leaves_as_many_orphans(spark, odd_dir):
    from souk import model
    from souk.sources.tables import read_tables

    t = read_tables(spark, odd_dir, list(model.NATURAL_KEYS))
    changed, _ = CH.with_prefix(t, "s1-", AS_OF)
    for r in model.RELATIONS:
        orphans = [
            x[r.child].where(F.col(r.column).isNotNull())
            .join(x[r.parent].select(F.col(r.parent_column).alias(r.column)), r.column, "left_anti").count()
            for x in (t, changed)
        ]
        assert orphans[0] == orphans[1], r.name
    assert all(changed[n].count() == t[n].count() for n in t)
