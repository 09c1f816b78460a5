"""Changes to the model: merging the order change feed, deletes with referential
actions, re-keying with cascade, and stable surrogate keys.

Parquet files are immutable, so every change writes new versions of the
touched tables and makes them current in one commit; a job that stops before
its commit changes nothing, and rerunning it produces the same rows.

Each change is a function from tables to tables. The jobs apply it to the raw
tables and keep the results apart under :func:`changed_root`, so that they never
replace the loaded model. :func:`change_model` applies it to that model, whose
surrogate keys and audit times stay.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk import model
from souk.operators.keys import KEY_TEXT, assign_surrogate_keys, key_table
from souk.operators.tagging import Reference, attach_found
from souk.plans.documents import run_time
from souk.plans.layout import consolidate_geolocation
from souk.sources import storage
from souk.sources.tables import read_tables

MILESTONE_TEXTS = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]


def changed_root(spark: SparkSession) -> str:
    """Where the changed versions of the raw tables are kept."""
    return f"{storage.storage_root(spark)}/changed"


def change_model(
    spark: SparkSession, change: Callable[[dict[str, DataFrame]], dict[str, DataFrame]], root: str | None = None
) -> dict[str, DataFrame]:
    """Apply ``change`` to the tables of the loaded model and make its results current together.

    ``change`` gets the loaded tables by name and returns those that it changes. Nothing is committed if
    another job has replaced one of these meanwhile.
    """
    update = storage.Update(spark, root)
    tables = {name: update.current(name) for name in model.NATURAL_KEYS}
    missing = [name for name, table in tables.items() if table is None]
    if missing:
        raise ValueError(f"no model is loaded: {', '.join(missing)} missing")
    written = {name: update.write(name, df) for name, df in change(tables).items()}
    update.commit()
    return written


def _touched(df: DataFrame, changed: F.Column, as_of: datetime | None) -> F.Column:
    """``as_of`` as update time of changed rows; the others keep theirs, if the table has any."""
    before = F.col("updated_at") if "updated_at" in df.columns else F.lit(None)
    return F.when(changed, _ts(as_of)).otherwise(before).alias("updated_at")


def _ts(as_of: datetime | None) -> F.Column:
    return F.lit(run_time(as_of)).cast("timestamp")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning change per order: greatest changed_at, ties by greatest change_id.

    Redelivered copies share their change_id and are identical, so they never
    change the winner or the count of distinct changes. The pick is a
    struct maximum, which aggregates partially before the shuffle.
    """
    best = F.max(F.struct("changed_at", "change_id", "order_status", *MILESTONE_TEXTS))
    return changes.groupBy("order_id").agg(
        best.alias("w"), F.count_distinct("change_id").alias("changes")
    ).select("order_id", "w.*", "changes")


def merge_order_changes(orders: DataFrame, changes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Orders with the latest change applied; touched orders get ``as_of`` as updated_at."""
    win = latest_changes(changes).select(
        "order_id",
        F.col("order_status").alias("_status"),
        *[F.col(c).alias(f"_{c}") for c in MILESTONE_TEXTS],
        F.lit(True).alias("_hit"),
    )
    merged = orders.join(win, "order_id", "left")
    out = []
    for c in orders.columns:
        if c == "order_status":
            out.append(F.when(F.col("_hit"), F.col("_status")).otherwise(F.col(c)).alias(c))
        elif c in MILESTONE_TEXTS:
            out.append(F.coalesce(F.col(f"_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out.append(F.when(F.col("_hit"), _ts(as_of)).alias("updated_at"))
    return merged.select(*out)


def apply_order_changes(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Merge the status change feed into the orders table and publish the new orders version.

    Changes for unknown orders are quarantined. The merge is a pure function
    of the orders and the feed, so a rerun after a stop applies each change once.
    """
    t = read_tables(spark, base_path, ["shop_orders", "order_changes"])
    changes = t["order_changes"].dropDuplicates(["change_id"])
    known = t["shop_orders"].select("order_id")
    merged = merge_order_changes(t["shop_orders"], changes.join(known, "order_id", "left_semi"), as_of)
    written = storage.publish_together(
        spark,
        {"orders": merged, "order_changes_quarantine": changes.join(known, "order_id", "left_anti")},
    )
    return written["orders"].select("order_id", "order_status", *MILESTONE_TEXTS, "updated_at")


def with_standard_places(t: dict[str, DataFrame], places: DataFrame, as_of: datetime | None = None) -> dict[str, DataFrame]:
    """Customers and sellers with the city and state that ``places`` has for their zip prefix.

    Changed rows get ``as_of`` as their update time. Rows without a prefix, or with an unknown one, stay.
    """
    moved = {}
    for name, side in [("customers", "customer"), ("sellers", "seller")]:
        place = places.select(
            F.col("geolocation_zip_code_prefix").alias(f"{side}_zip_code_prefix"), F.lit(True).alias("_known"),
            F.col("geolocation_city").alias("_city"), F.col("geolocation_state").alias("_state"),
        )
        rows = t[name].join(place, f"{side}_zip_code_prefix", "left")
        city, state, known = F.col(f"{side}_city"), F.col(f"{side}_state"), F.coalesce("_known", F.lit(False))
        changed = known & ~(city.eqNullSafe(F.col("_city")) & state.eqNullSafe(F.col("_state")))
        new = {f"{side}_city": F.when(known, F.col("_city")).otherwise(city), f"{side}_state": F.when(known, F.col("_state")).otherwise(state)}
        kept = [new[c].alias(c) if c in new else F.col(c) for c in t[name].columns if c != "updated_at"]
        moved[name] = rows.select(*kept, _touched(t[name], changed, as_of))
    return moved


def standardize_locations(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Correct city and state of customers and sellers to the place of their zip prefix; report the changed rows.

    A prefix has one place, the one that most of its distinct samples name.
    """
    t = read_tables(spark, base_path, ["customers", "sellers", "geolocation"])
    moved = with_standard_places(t, consolidate_geolocation(t["geolocation"]), as_of)
    written = storage.publish_together(spark, moved, changed_root(spark))
    reports = []
    for name, side in [("customers", "customer"), ("sellers", "seller")]:
        key, place = f"{side}_id", [f"{side}_city", f"{side}_state"]
        old = t[name].select(key, *[F.col(c).alias(f"old_{c}") for c in place])
        reports.append(written[name].where(F.col("updated_at").isNotNull()).join(old, key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("id"),
            F.col(f"old_{side}_city").alias("old_city"), F.col(f"old_{side}_state").alias("old_state"),
            F.col(f"{side}_city").alias("new_city"), F.col(f"{side}_state").alias("new_state"), "updated_at",
        ))
    return reports[0].unionByName(reports[1])


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")


def without_orders(t: dict[str, DataFrame], status: str) -> dict[str, DataFrame]:
    """Orders without those in ``status``, and their items, payments and reviews without those of these orders."""
    is_doomed = F.col("order_status") == F.lit(status)
    doomed = t["shop_orders"].where(is_doomed).select("order_id").distinct()
    kept = {"shop_orders": t["shop_orders"].where(~F.coalesce(is_doomed, F.lit(False)))}
    for child in ["order_items", "order_payments", "order_reviews"]:
        kept[child] = t[child].join(doomed, "order_id", "left_anti").select(t[child].columns)
    return kept


def delete_orders_cascade(spark: SparkSession, base_path: str, status: str = "canceled") -> DataFrame:
    """Delete orders with ``status`` and every item, payment and review of them; report row counts."""
    names = ["shop_orders", "order_items", "order_payments", "order_reviews"]
    t = read_tables(spark, base_path, names)
    written = storage.publish_together(spark, without_orders(t, status), changed_root(spark))
    before = [_count(t[n], n) for n in names]
    after = [_count(written[n], n).withColumnRenamed("rows", "rows_after") for n in names]
    b = before[0]
    for df in before[1:]:
        b = b.unionByName(df)
    a = after[0]
    for df in after[1:]:
        a = a.unionByName(df)
    return b.join(a, "table_name").select(
        "table_name", F.col("rows").alias("rows_before"), (F.col("rows") - F.col("rows_after")).alias("rows_deleted"),
        "rows_after",
    )


def delete_customers_restricted(spark: SparkSession, base_path: str) -> DataFrame:
    """Delete customers with a NULL or non-two-letter state unless they have orders."""
    t = read_tables(spark, base_path, ["customers", "shop_orders"])
    customers = t["customers"]
    requested = customers.where(F.col("customer_state").isNull() | (F.length("customer_state") != 2)).select("customer_id")
    with_orders = t["shop_orders"].select("customer_id").distinct().withColumn("_blocked", F.lit(True))
    decided = requested.join(with_orders, "customer_id", "left").select(
        "customer_id", F.when(F.col("_blocked"), "blocked").otherwise("deleted").alias("outcome")
    )
    deleted = decided.where(F.col("outcome") == "deleted").select("customer_id")
    storage.publish(spark, customers.join(deleted, "customer_id", "left_anti"), "customers", root=changed_root(spark))
    return decided


def delete_listings_restricted(spark: SparkSession, base_path: str) -> DataFrame:
    """Delete all products and sellers that never sold; those that order items refer to are blocked.

    Items are counted per ID before the join, so a seller with very many items brings one row to it.
    """
    t = read_tables(spark, base_path, ["products", "sellers", "order_items"])
    reports, kept = [], {}
    for name, key in [("products", "product_id"), ("sellers", "seller_id")]:
        sold = t["order_items"].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("items"))
        kept[name] = t[name].join(sold, key, "left_semi").select(t[name].columns)
        reports.append(t[name].join(sold, key, "left").select(
            F.lit(name).alias("table_name"), F.col(key).alias("id"),
            F.when(F.col("items").isNull(), "deleted").otherwise("blocked").alias("outcome"),
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        ))
    storage.publish_together(spark, kept, changed_root(spark))
    return reports[0].unionByName(reports[1])


def delete_category_set_null(
    spark: SparkSession, base_path: str, as_of: datetime | None = None, prefix: str = "b"
) -> DataFrame:
    """Delete categories whose name starts with ``prefix``; clear their products' category reference."""
    t = read_tables(spark, base_path, ["category_translation", "products"])
    cats = t["category_translation"]
    gone = cats.where(F.col("product_category_name").startswith(prefix)).select("product_category_name").distinct()
    remaining = cats.join(gone, "product_category_name", "left_anti")
    hit = gone.withColumn("_gone", F.lit(True))
    live = remaining.select(F.col("product_category_name"), F.lit(True).alias("_live")).distinct()
    products = (
        t["products"].join(hit, "product_category_name", "left").join(live, "product_category_name", "left")
        .select(
            *t["products"].columns,
            F.when(F.col("_live"), F.col("product_category_name")).alias("category_ref"),
            F.when(F.col("_gone"), _ts(as_of)).alias("updated_at"),
        )
    )
    written = storage.publish_together(spark, {"category_translation": remaining, "products": products}, changed_root(spark))
    return written["products"].where(F.col("updated_at").isNotNull()).select(
        "product_id", "product_category_name", "category_ref", "updated_at"
    )


def rekey_sellers_cascade(
    spark: SparkSession, base_path: str, as_of: datetime | None = None, state: str = "RJ", new_prefix: str = "rj-"
) -> DataFrame:
    """Give sellers in ``state`` new IDs and carry them to every order item that refers to them."""
    t = read_tables(spark, base_path, ["sellers", "order_items"])
    mapping = (
        t["sellers"].where(F.col("seller_state") == F.lit(state))
        .select(F.col("seller_id").alias("old_seller_id"), F.concat(F.lit(new_prefix), "seller_id").alias("new_seller_id"))
        .distinct()
    )
    sellers = t["sellers"].join(mapping, F.col("seller_id") == F.col("old_seller_id"), "left").select(
        F.coalesce("new_seller_id", "seller_id").alias("seller_id"),
        *[c for c in t["sellers"].columns if c != "seller_id"],
        F.when(F.col("new_seller_id").isNotNull(), _ts(as_of)).alias("updated_at"),
    )
    moved = t["order_items"].join(mapping, F.col("seller_id") == F.col("old_seller_id"), "left")
    items = moved.select(
        *[F.coalesce("new_seller_id", "seller_id").alias("seller_id") if c == "seller_id" else F.col(c)
          for c in t["order_items"].columns],
        F.when(F.col("new_seller_id").isNotNull(), _ts(as_of)).alias("updated_at"),
    )
    storage.publish_together(spark, {"sellers": sellers, "order_items": items}, changed_root(spark))
    return moved.where(F.col("old_seller_id").isNotNull()).select(
        "order_id", "order_item_id", "old_seller_id", "new_seller_id", _ts(as_of).alias("updated_at")
    )


def with_prefix(
    t: dict[str, DataFrame], prefix: str, as_of: datetime | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """All tables with ``prefix`` before every ID, and the child rows that changed for each relation and old ID.

    Every relation of the model is followed. A child that refers to no parent keeps its value. Of each
    parent only the distinct IDs meet the children.
    """
    changed, reports = {}, []
    for name in model.NATURAL_KEYS:
        df = t[name]
        own = {r.parent_column for r in model.RELATIONS if r.parent == name}
        hit = {c: F.col(c).isNotNull() for c in own}
        for r in (r for r in model.RELATIONS if r.child == name):
            ref = Reference(r.column, t[r.parent], r.parent_column, r.name)
            df = attach_found(df, ref)
            hit[r.column] = F.coalesce(F.col(ref.flag), F.lit(False))
        moved = {c: F.when(is_hit, F.concat(F.lit(prefix), c)).otherwise(F.col(c)).alias(c) for c, is_hit in hit.items()}
        for r in (r for r in model.RELATIONS if r.child == name):
            reports.append(df.where(hit[r.column]).groupBy(F.col(r.column).alias("old_id")).agg(
                F.count(F.lit(1)).alias("child_rows")
            ).select(F.lit(f"{name}.{r.column}").alias("relation"), "old_id", F.concat(F.lit(prefix), "old_id").alias("new_id"), "child_rows"))
        columns = [moved.get(c, F.col(c)) for c in t[name].columns if c != "updated_at"]
        changed[name] = df.select(*columns, _touched(t[name], reduce(or_, hit.values()), as_of))
    return changed, reduce(DataFrame.unionByName, reports)


def rekey_model_cascade(
    spark: SparkSession, base_path: str, as_of: datetime | None = None, prefix: str = "s1-"
) -> DataFrame:
    """Put a shop's prefix before every ID of the eight tables, so that two shops' data can be merged without clashes."""
    changed, report = with_prefix(read_tables(spark, base_path, list(model.NATURAL_KEYS)), prefix, as_of)
    storage.publish_together(spark, changed, changed_root(spark))
    return report


def order_status_history(spark: SparkSession, base_path: str) -> DataFrame:
    """The change feed as one row for each time that an order spent in a status, with its start and end.

    Copies of a change count once, and of an order's changes at one moment the last. Neighbouring
    changes to the same status are one interval.
    """
    changes = read_tables(spark, base_path, ["order_changes"])["order_changes"]
    moments = changes.groupBy("order_id", "changed_at").agg(F.max(F.struct("change_id", "order_status")).alias("last"))
    in_order = Window.partitionBy("order_id").orderBy("changed_at")
    status = F.col("last.order_status")
    starts = moments.withColumn("repeats", F.lag(status).over(in_order).eqNullSafe(status) & F.lag(F.lit(1)).over(in_order).isNotNull())
    history = starts.where(~F.col("repeats")).select(
        "order_id", status.alias("order_status"), F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_order).alias("valid_to"),
    )
    return storage.publish(spark, history, "order_status_history", key=["order_id", "valid_from"])


def assign_customer_keys(spark: SparkSession, base_path: str) -> DataFrame:
    """Stable surrogate keys for every customer ID, extending the key table that the model load uses too."""
    customers = read_tables(spark, base_path, ["customers"])["customers"].select(F.col("customer_id").alias(KEY_TEXT))
    root = storage.storage_root(spark)
    name = key_table("customers")
    keys = assign_surrogate_keys(customers, KEY_TEXT, "customer_sk", storage.read_current(spark, root, name))
    written = storage.publish(spark, keys, name, key=[KEY_TEXT], root=root)
    return written.join(customers, KEY_TEXT, "left_semi").withColumnRenamed(KEY_TEXT, "customer_id")


# Reference SQL (DuckDB dialect); time stamps set by a run are checked separately.
APPLY_ORDER_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes),
w AS (SELECT order_id, arg_max(struct_pack(s := order_status, a := order_approved_at,
                                           k := order_delivered_carrier_date, d := order_delivered_customer_date),
                               (changed_at, change_id)) AS x
      FROM c GROUP BY 1)
SELECT o.order_id, CASE WHEN w.order_id IS NOT NULL THEN w.x.s ELSE o.order_status END AS order_status,
       COALESCE(w.x.a, o.order_approved_at) AS order_approved_at,
       COALESCE(w.x.k, o.order_delivered_carrier_date) AS order_delivered_carrier_date,
       COALESCE(w.x.d, o.order_delivered_customer_date) AS order_delivered_customer_date
FROM shop_orders o LEFT JOIN w ON w.order_id = o.order_id
"""

DELETE_ORDERS_CASCADE_SQL = """
WITH d AS (SELECT order_id FROM shop_orders WHERE order_status = 'canceled')
SELECT 'shop_orders' AS table_name, COUNT(*) AS rows_before,
       COUNT(*) FILTER (WHERE order_status = 'canceled') AS rows_deleted,
       COUNT(*) - COUNT(*) FILTER (WHERE order_status = 'canceled') AS rows_after FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)),
       COUNT(*) - COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)) FROM order_items
UNION ALL SELECT 'order_payments', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)),
       COUNT(*) - COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)) FROM order_payments
UNION ALL SELECT 'order_reviews', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)),
       COUNT(*) - COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM d)) FROM order_reviews
"""

DELETE_CUSTOMERS_RESTRICTED_SQL = """
SELECT customer_id,
       CASE WHEN EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
            THEN 'blocked' ELSE 'deleted' END AS outcome
FROM customers c WHERE customer_state IS NULL OR length(customer_state) <> 2
"""

DELETE_LISTINGS_RESTRICTED_SQL = """
SELECT 'products' AS table_name, p.product_id AS id, CASE WHEN n.items > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       COALESCE(n.items, 0) AS items
FROM products p LEFT JOIN (SELECT product_id, COUNT(*) AS items FROM order_items GROUP BY 1) n USING (product_id)
UNION ALL
SELECT 'sellers', s.seller_id, CASE WHEN n.items > 0 THEN 'blocked' ELSE 'deleted' END, COALESCE(n.items, 0)
FROM sellers s LEFT JOIN (SELECT seller_id, COUNT(*) AS items FROM order_items GROUP BY 1) n USING (seller_id)
"""

DELETE_CATEGORY_SET_NULL_SQL = """
SELECT p.product_id, p.product_category_name, NULL::VARCHAR AS category_ref
FROM products p
WHERE p.product_category_name IN (SELECT product_category_name FROM category_translation
                                  WHERE starts_with(product_category_name, 'b'))
"""

REKEY_SELLERS_CASCADE_SQL = """
SELECT i.order_id, i.order_item_id, i.seller_id AS old_seller_id, 'rj-' || i.seller_id AS new_seller_id
FROM order_items i WHERE i.seller_id IN (SELECT seller_id FROM sellers WHERE seller_state = 'RJ')
"""

REKEY_MODEL_CASCADE_SQL = " UNION ALL ".join(
    f"SELECT '{r.child}.{r.column}' AS relation, {r.column} AS old_id, 's1-' || {r.column} AS new_id, COUNT(*) AS child_rows "
    f"FROM {r.child} WHERE {r.column} IN (SELECT {r.parent_column} FROM {r.parent}) GROUP BY {r.column}"
    for r in model.RELATIONS
)

ORDER_STATUS_HISTORY_SQL = """
WITH m AS (SELECT order_id, changed_at, arg_max(order_status, change_id) AS s FROM order_changes GROUP BY 1, 2),
p AS (SELECT *, lag(s) OVER w AS before, row_number() OVER w AS n FROM m WINDOW w AS (PARTITION BY order_id ORDER BY changed_at))
SELECT order_id, s AS order_status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to
FROM p WHERE n = 1 OR s IS DISTINCT FROM before
"""

STANDARDIZE_LOCATIONS_SQL = """
WITH pairs AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state, geolocation_city AS city, count(*) AS n
               FROM (SELECT DISTINCT * FROM geolocation) GROUP BY ALL),
places AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY zip ORDER BY n DESC, state, city) = 1),
rows AS (SELECT 'customers' AS table_name, customer_id AS id, customer_zip_code_prefix AS zip, customer_city AS old_city,
                customer_state AS old_state FROM customers
         UNION ALL SELECT 'sellers', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers)
SELECT table_name, id, old_city, old_state, city AS new_city, state AS new_state FROM rows JOIN places USING (zip)
WHERE old_city IS DISTINCT FROM city OR old_state IS DISTINCT FROM state
"""
