"""Loading the raw files into the validated relational model.

Parents load before children. Every table is conformed (typed, defaults
filled, rows tagged with the rules they break); accepted rows receive stable
surrogate keys, their references are resolved to the parents' keys, and
audit times are set. A child whose parent row was rejected is rejected too,
except that a product whose category is unknown keeps a NULL category key.
Geolocation is consolidated to one row per zip prefix. All tables and their
quarantines are published in one commit, so a load is visible whole or not
at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import model
from souk.functions.rules import reasons
from souk.operators.keys import KEY_TEXT, assign_surrogate_keys, key_table
from souk.operators.profile import composite_key
from souk.plans import conform as C
from souk.plans.documents import run_time
from souk.plans.layout import consolidate_geolocation
from souk.sources import exports, storage
from souk.sources.tables import MODEL_TABLES, read_tables

SURROGATE = {
    "category_translation": "category_sk",
    "customers": "customer_sk",
    "sellers": "seller_sk",
    "products": "product_sk",
    "shop_orders": "order_sk",
    "order_items": "order_item_sk",
    "order_payments": "payment_sk",
    "order_reviews": "review_sk",
}
#: How often a load is tried while other loads are committed before it.
LOADS = 5


def _tag_simple(df: DataFrame, table: str, extra: list[tuple[str, F.Column]] = ()) -> DataFrame:
    checks = [(f"missing:{c}", F.col(c).isNull()) for c in model.REQUIRED[table]] + list(extra)
    return df.withColumn("reject_reasons", reasons(checks))


def _with_keys(update: storage.Update, table: str, accepted: DataFrame) -> DataFrame:
    """Attach the table's stable surrogate key to accepted rows, extending the persisted key table by new ones.

    The extended key table becomes current in the same commit as the loaded table, and only if no
    other job has extended it meanwhile, so that no assigned key is lost. Where all rows have keys
    already, the key table stays as it is, and other loads may go on extending it.
    """
    nk = composite_key([F.col(c) for c in model.NATURAL_KEYS[table]])
    accepted = accepted.withColumn(KEY_TEXT, nk)
    name = key_table(table)
    keys = update.current(name)
    if keys is None or not accepted.where(nk.isNotNull()).join(keys, KEY_TEXT, "left_anti").isEmpty():
        keys = update.write(name, assign_surrogate_keys(accepted, KEY_TEXT, SURROGATE[table], keys))
    return accepted.join(keys, KEY_TEXT).drop(KEY_TEXT)


def _resolve(child: DataFrame, fk: str, parent: DataFrame, parent_key: str, sk: str, reject: bool) -> DataFrame:
    """Replace ``fk`` by the parent's surrogate key; tag unresolved non-null references when ``reject``."""
    lookup = parent.select(F.col(parent_key).alias(fk), F.col(sk).alias(f"{fk}_sk"))
    out = child.join(lookup, fk, "left")
    if reject:
        unresolved = F.col(fk).isNotNull() & F.col(f"{fk}_sk").isNull()
        out = out.withColumn(
            "reject_reasons",
            F.when(unresolved & ~F.exists("reject_reasons", lambda r: r == F.lit(f"orphan:{fk}")),
                   F.array_sort(F.array_union("reject_reasons", F.array(F.lit(f"rejected_parent:{fk}")))))
            .otherwise(F.col("reject_reasons")),
        )
    return out


def merge_loaded(loaded: DataFrame, delivered: DataFrame, key: str, stamp: Column, absent: Sequence[str] = ()) -> DataFrame:
    """``loaded`` with the ``delivered`` rows in place of those of the same ``key``, and with the new ones.

    Rows that differ from the loaded ones get ``stamp`` as their update time, new ones also as their
    creation time. Columns in ``absent`` were not delivered: known rows keep their values. Of delivered
    rows that share a key, the least counts.
    """
    columns = delivered.columns
    fresh = delivered.groupBy(key).agg(F.min(F.struct(*[c for c in columns if c != key])).alias("new"))
    old = loaded.select(F.col(key), F.struct(*loaded.columns).alias("old"))
    value = {c: F.col(key) if c == key else F.col(f"new.{c}") for c in columns}
    for c in absent:
        value[c] = F.when(F.col("old").isNull(), value[c]).otherwise(F.col(f"old.{c}"))
    same = reduce(and_, [value[c].eqNullSafe(F.col(f"old.{c}")) for c in columns])
    is_new, is_known = F.col("old").isNull(), F.col("new").isNull() | same
    return old.join(fresh, key, "full").select(
        *[F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(value[c]).alias(c) for c in columns],
        F.when(is_new, stamp).otherwise(F.col("old.created_at")).alias("created_at"),
        F.when(is_known & ~is_new, F.col("old.updated_at")).otherwise(stamp).alias("updated_at"),
    )


def load_model(
    spark: SparkSession,
    t: dict[str, DataFrame],
    as_of: datetime | None = None,
    root: str | None = None,
    merge: bool = False,
    absent: Sequence[str] = (),
    update: storage.Update | None = None,
) -> dict[str, DataFrame]:
    """Load the nine tables as :func:`load_once` does, and again if another load was committed meanwhile.

    Two loads at the same time would give one key to different rows, so the one that ends last starts
    over from the keys and rows of the other.
    """
    update = update or storage.Update(spark, root)
    as_of = run_time(as_of)
    written = dict(update.written)
    for _ in range(LOADS - 1):
        try:
            return load_once(spark, t, as_of, update, merge, absent)
        except storage.StaleVersionError:
            update.read.clear()
            update.written = dict(written)
    return load_once(spark, t, as_of, update, merge, absent)


def load_once(
    spark: SparkSession, t: dict[str, DataFrame], as_of: datetime, update: storage.Update, merge: bool, absent: Sequence[str]
) -> dict[str, DataFrame]:
    """Conform, key and resolve the nine tables; commit the loaded tables and their quarantines together.

    Tables load parents first. Each table's tagged and resolved rows are staged once, so its
    loaded rows, its quarantine and its keys come from one computation, and children resolve against
    the parents' written files instead of recomputing them.

    With ``merge``, the rows join the model already loaded: they may refer to loaded parents, replace
    rows of the same natural key as :func:`merge_loaded` says, and add to the quarantine. Without it,
    they are the whole model. ``update`` may hold more tables to commit in the same step.
    """
    stamp = F.lit(as_of).cast("timestamp")
    loaded: dict[str, DataFrame] = {}
    known = dict(t)
    if merge:
        for parent, key in {(r.parent, r.parent_column) for r in model.RELATIONS}:
            current = update.current(parent)
            if current is not None:
                known[parent] = t[parent].select(key).unionByName(current.select(key))

    def finish(name: str, df: DataFrame) -> None:
        staged = storage.staged(df)
        rejected = staged.where(F.size("reject_reasons") > 0)
        table = _with_keys(update, name, staged.where(F.size("reject_reasons") == 0)).drop("reject_reasons")
        before = update.current(name) if merge else None
        if before is None:
            table = table.withColumn("created_at", stamp).withColumn("updated_at", stamp)
        else:
            table = merge_loaded(before, table, SURROGATE[name], stamp, [c for c in absent if c in table.columns])
            rejected = rejected.unionByName(update.current(f"{name}_quarantine")).distinct()
        update.write(f"{name}_quarantine", rejected)
        loaded[name] = update.write(name, table)

    def tagged(name: str, tag) -> DataFrame:
        """The delivered rows of ``name``, judged against all known parents."""
        return tag({**known, name: t[name]})

    finish("category_translation", _tag_simple(t["category_translation"], "category_translation"))
    finish("customers", C.tag_customers(t))
    finish("sellers", _tag_simple(t["sellers"], "sellers", [
        ("length:seller_state", F.col("seller_state").isNotNull() & (F.length("seller_state") != 2))]))
    products = t["products"].select(
        *t["products"].columns[:-2],
        F.coalesce("specifications", F.lit("{}")).alias("specifications"),
        F.coalesce("photo_urls", F.array().cast("array<string>")).alias("photo_urls"),
    ).join(tagged("products", C.tag_products).select("product_id", "reject_reasons"), "product_id")
    products = _resolve(products, "product_category_name", loaded["category_translation"],
                        "product_category_name", "category_sk", reject=False)
    finish("products", products.withColumnRenamed("product_category_name_sk", "category_sk"))
    orders = _resolve(tagged("shop_orders", C.tag_shop_orders), "customer_id", loaded["customers"],
                      "customer_id", "customer_sk", True)
    finish("shop_orders", orders.withColumnRenamed("customer_id_sk", "customer_sk"))
    items = tagged("order_items", C.tag_order_items)
    for fk, parent, sk in [("order_id", "shop_orders", "order_sk"), ("product_id", "products", "product_sk"),
                           ("seller_id", "sellers", "seller_sk")]:
        items = _resolve(items, fk, loaded[parent], fk, sk, True).withColumnRenamed(f"{fk}_sk", sk)
    finish("order_items", items)
    for name, tag in [("order_payments", C.tag_order_payments), ("order_reviews", C.tag_order_reviews)]:
        child = _resolve(tagged(name, tag), "order_id", loaded["shop_orders"], "order_id", "order_sk", True)
        finish(name, child.withColumnRenamed("order_id_sk", "order_sk"))
    places = consolidate_geolocation(t["geolocation"])
    before = update.current("geolocation_clean") if merge else None
    if before is None:
        places = places.withColumn("created_at", stamp).withColumn("updated_at", stamp)
    else:
        places = merge_loaded(before, places, "geolocation_zip_code_prefix", stamp)
    update.write("geolocation_clean", places)
    update.commit()
    return {name: spark.read.parquet(storage.version_path(update.root, name, v)) for name, v in update.written.items()}


def load_marketplace_model(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Load the nine raw tables into the keyed model and report accepted and rejected rows per table."""
    t = read_tables(spark, base_path, MODEL_TABLES)
    written = load_model(spark, t, as_of)
    parts = []
    for name in MODEL_TABLES:
        target = "geolocation_clean" if name == "geolocation" else name
        accepted = written[target].agg(F.count(F.lit(1)).alias("accepted"))
        rejected = (written[f"{name}_quarantine"].agg(F.count(F.lit(1)).alias("rejected"))
                    if f"{name}_quarantine" in written else spark.range(1).select(F.lit(0).cast("bigint").alias("rejected")))
        rows = t[name].agg(F.count(F.lit(1)).alias("input_rows"))
        parts.append(rows.withColumn("_one", F.lit(1))
                     .join(accepted.withColumn("_one", F.lit(1)), "_one")
                     .join(rejected.withColumn("_one", F.lit(1)), "_one")
                     .select(F.lit(target).alias("table_name"), "input_rows", "accepted", "rejected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_deliveries(spark: SparkSession, base_path: str, update: storage.Update) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The records of the exports under ``base_path`` with their bad columns, and the rows that they bring to each table.

    A record whose numbers don't convert brings no row; it stays in the records with its reasons. Business
    times that don't parse are left to the rules of the load.
    """
    files = spark.read.parquet(f"{base_path}/csv_exports.parquet")
    records = exports.csv_records(files).withColumn("bad_columns", exports.bad_columns())
    is_time = lambda column: reduce(or_, [column.endswith(e) for e in exports.TIME_ENDINGS])
    rejected = F.exists("bad_columns", lambda c: ~is_time(c))
    # Written by table, so that each table's load reads its own records only.
    written = update.write("csv_records", records.withColumn("rejected", rejected), ["table_name"])
    # A load reads its rows several times; they are converted once.
    return written, {n: storage.staged(exports.delivered_rows(written.where(~F.col("rejected")), n)) for n in MODEL_TABLES}


def load_from_csv(spark: SparkSession, base_path: str, as_of: datetime | None = None, root: str | None = None) -> DataFrame:
    """Load the model from delivered CSV exports; return every record with the columns that fail to convert."""
    update = storage.Update(spark, root)
    records, rows = csv_deliveries(spark, base_path, update)
    load_model(spark, rows, as_of, update=update)
    return records.select("table_name", "fields", "bad_columns")


def merge_csv_delivery(spark: SparkSession, base_path: str, as_of: datetime | None = None, root: str | None = None) -> DataFrame:
    """Merge delivered CSV exports into the model already loaded; return what became of each table's rows.

    New rows are inserted, and known ones whose values differ are updated; both get ``as_of`` as their
    update time. Columns that exports lack keep their loaded values. One row for each table: its rows
    inserted, updated and left as they were, and the delivered records rejected for numbers that don't
    convert. Rows rejected by the rules of the load join the quarantine.
    """
    as_of = run_time(as_of)
    stamp = F.lit(as_of).cast("timestamp")
    update = storage.Update(spark, root)
    records, rows = csv_deliveries(spark, base_path, update)
    written = load_model(spark, rows, as_of, merge=True, absent=exports.UNDELIVERED, update=update)
    unread = records.where("rejected").groupBy("table_name").agg(F.count("*").alias("unconverted"))
    counts = []
    for name in MODEL_TABLES:
        is_new, is_changed = F.col("created_at") == stamp, F.col("updated_at") == stamp
        counts.append(written["geolocation_clean" if name == "geolocation" else name].agg(
            F.count_if(is_new).alias("inserted"), F.count_if(is_changed & ~is_new).alias("updated"),
            F.count_if(~is_changed).alias("unchanged"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts).join(unread, "table_name", "left").fillna(0)
