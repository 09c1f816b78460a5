from datetime import datetime, timezone

from pyspark.sql import functions as F
from souk.plans import load as LD
from souk.plans import refresh as RF
from souk.sources import storage
from souk.sources.tables import MODEL_TABLES, read_tables

AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def test_load_accounts_for_every_row(spark, odd_dir):
    report = {r.table_name: r for r in LD.load_marketplace_model(spark, odd_dir, AS_OF).collect()}
    assert len(report) == len(MODEL_TABLES)
    for name, r in report.items():
        if name != "geolocation_clean":
            assert r.accepted + r.rejected == r.input_rows, name
    assert report["order_items"].rejected > 0
    root = storage.storage_root(spark)
    items = storage.read_current(spark, root, "order_items")
    orders = storage.read_current(spark, root, "shop_orders")
    # Every loaded item resolves to a loaded order, and surrogate keys are unique.
    assert items.join(orders.select("order_sk"), "order_sk", "left_anti").count() == 0
    assert items.select("order_item_sk").distinct().count() == items.count()
    assert items.where(F.col("created_at").isNull() | F.col("updated_at").isNull()).count() == 0
    products = storage.read_current(spark, root, "products")
    assert products.where(F.col("product_category_name").isNotNull() & F.col("category_sk").isNull()).count() > 0


def test_keys_survive_a_reload(spark, odd_dir):
    root = storage.storage_root(spark)
    LD.load_marketplace_model(spark, odd_dir, AS_OF)
    first = {r.customer_id: r.customer_sk for r in storage.read_current(spark, root, "customers").collect()}
    LD.load_marketplace_model(spark, odd_dir, AS_OF)
    second = {r.customer_id: r.customer_sk for r in storage.read_current(spark, root, "customers").collect()}
    assert first == second


def test_load_starts_over_after_another_load(spark, small_dir, tmp_path, monkeypatch):
    root, commit = str(tmp_path), storage.Update.commit
    t = read_tables(spark, small_dir, MODEL_TABLES)
    others = {**t, "customers": t["customers"].where("customer_state = 'SP'")}
    first = {}

    def overtaken(update):
        monkeypatch.setattr(storage.Update, "commit", commit)
        rows = LD.load_model(spark, others, AS_OF, root)["customers"].collect()
        first.update({r.customer_id: r.customer_sk for r in rows})
        commit(update)

    monkeypatch.setattr(storage.Update, "commit", overtaken)
    loaded = LD.load_model(spark, t, AS_OF, root)["customers"]
    keys = {r.customer_id: r.customer_sk for r in loaded.collect()}
    assert first and first.items() < keys.items()
    assert len(set(keys.values())) == len(keys)


def test_load_ends_while_others_keep_loading(spark, small_dir, tmp_path, monkeypatch):
    root, commit = str(tmp_path), storage.Update.commit
    t = read_tables(spark, small_dir, MODEL_TABLES)
    first = LD.load_model(spark, t, AS_OF, root)["customers"]

    def overtaken(update):
        keys = storage.read_current(spark, root, "keys_customers")
        storage.publish(spark, keys, "keys_customers", root=root)
        commit(update)

    monkeypatch.setattr(storage.Update, "commit", overtaken)
    again = LD.load_model(spark, t, AS_OF, root)["customers"]
    assert again.count() == first.count() > 0 and again.exceptAll(first).isEmpty()


def test_refresh_cycle_is_idempotent(spark, small_dir):
    first = RF.full_refresh_cycle(spark, small_dir, AS_OF)
    rows = {(r.step, r.name, r.detail): r.rows for r in first.collect()}
    assert ("refresh_view", "sales_by_category_monthly", None) in rows
    second = {(r.step, r.name, r.detail): r.rows for r in RF.full_refresh_cycle(spark, small_dir, AS_OF).collect()}
    for name in RF.COLLECTIONS:
        actions = {d for (s, n, d) in second if s == "sync" and n == name}
        assert actions <= {"unchanged", "kept", "duplicate", "invalid"}, (name, actions)
        assert second[("collection", name, None)] == rows[("collection", name, None)]
