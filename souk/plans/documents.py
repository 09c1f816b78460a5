"""Read-oriented document collections built from the relational tables.

* product catalog: category, dimensions, specifications, photos, sales and reviews;
* customer profiles: location, orders, payments, reviews and segment;
* seller performance: location, monthly metrics in month order and reviews;
* geo analytics: sales, customer and seller counts per state and city;
* review documents: comment, dates, customer and the order's products;
* order timeline: totals and milestones in time order.

Documents are nested structs and arrays. Every builder aggregates children
to one row per parent key before it joins, so each document is assembled by
key-partitioned joins and no array grows beyond one parent's children.
Publishing validates each document, quarantines failures with the rule
names, writes the collection as a new version keyed by its source ID, and
exports it as JSON lines that keep NULL fields.
"""

from __future__ import annotations

from datetime import datetime, timezone

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.json import json_kind
from souk.functions.times import parse_ts
from souk.operators.validation import validation_errors
from souk.plans import views
from souk.plans.common import (
    MONEY,
    json_kind_sql,
    parsed_time_sql,
    payments_by_order,
    purchased_orders,
    ratio,
    reviews_by_order,
)
from souk.sources import storage
from souk.sources.tables import read_tables

# Validators of the collections: required fields and their types.
CATALOG_VALIDATOR = {
    "required": ["product_id", "updated_at"],
    "properties": {
        "product_id": {"bsonType": "string"},
        "category": {"bsonType": ["object", "null"], "properties": {
            "name": {"bsonType": ["string", "null"]}, "translated_name": {"bsonType": ["string", "null"]}}},
        "dimensions": {"bsonType": ["object", "null"], "properties": {
            k: {"bsonType": ["int", "long", "double", "null"]} for k in ("weight_g", "length_cm", "height_cm", "width_cm")}},
        "specifications": {"bsonType": ["string", "null"]},
        "photos": {"bsonType": ["array", "null"], "items": {"bsonType": "string"}},
        "sales_metrics": {"bsonType": ["object", "null"]},
        "review_summary": {"bsonType": ["object", "null"]},
        "updated_at": {"bsonType": "date"},
    },
}

PROFILE_VALIDATOR = {
    "required": ["customer_id", "updated_at"],
    "properties": {
        "customer_id": {"bsonType": "string"},
        "customer_unique_id": {"bsonType": ["string", "null"]},
        "location": {"bsonType": ["object"], "properties": {"state": {"bsonType": ["string", "null"]}}},
        "order_metrics": {"bsonType": ["object", "null"]},
        "payment_summary": {"bsonType": ["object", "null"],
                            "properties": {"total_payment_value": {"bsonType": ["decimal", "double", "null"]}}},
        "review_summary": {"bsonType": ["object", "null"]},
        "segment": {"bsonType": ["string", "null"]},
        "updated_at": {"bsonType": "date"},
    },
}

SELLER_VALIDATOR = {
    "required": ["seller_id", "updated_at"],
    "properties": {
        "seller_id": {"bsonType": "string"},
        "location": {"bsonType": ["object"], "properties": {"state": {"bsonType": ["string", "null"]}}},
        "monthly_metrics": {"bsonType": "array", "items": {"bsonType": "object"}},
        "review_summary": {"bsonType": ["object", "null"]},
        "updated_at": {"bsonType": "date"},
    },
}

GEO_VALIDATOR = {
    "required": ["geo_key", "updated_at"],
    "properties": {
        "geo_key": {"bsonType": "string"},
        "state": {"bsonType": ["string", "null"]},
        "city": {"bsonType": ["string", "null"]},
        "sales_metrics": {"bsonType": ["object", "null"]},
        "customer_metrics": {"bsonType": ["object", "null"]},
        "seller_metrics": {"bsonType": ["object", "null"]},
        "updated_at": {"bsonType": "date"},
    },
}

REVIEW_VALIDATOR = {
    "required": ["review_id", "order_id", "review_score", "updated_at"],
    "properties": {
        "review_id": {"bsonType": "string"},
        "order_id": {"bsonType": "string"},
        "review_score": {"bsonType": "int", "minimum": 1, "maximum": 5},
        "product_context": {"bsonType": "array", "items": {"bsonType": "object"}},
        "customer_context": {"bsonType": ["object", "null"]},
        "comment": {"bsonType": ["object", "null"]},
        "dates": {"bsonType": ["object", "null"]},
        "updated_at": {"bsonType": "date"},
    },
}

TIMELINE_VALIDATOR = {
    "required": ["order_id", "updated_at"],
    "properties": {"order_id": {"bsonType": "string"}, "updated_at": {"bsonType": "date"}},
}


def run_time(as_of: datetime | None) -> datetime:
    """The run's ``as_of`` instant as an aware UTC datetime; now when not given. Naive means UTC."""
    if as_of is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)


def _stamp(df: DataFrame, as_of: datetime | None) -> DataFrame:
    return df.withColumn("updated_at", F.lit(run_time(as_of)).cast("timestamp"))


def _zero(c: str, type_: str = "bigint") -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(type_)


# ---------------------------------------------------------------- product catalog
CATALOG_INPUTS = ["products", "category_translation", "order_items", "shop_orders", "order_reviews"]


def product_catalog(t: dict[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """One document per product whose specifications are NULL or a JSON object."""
    order_ids = t["shop_orders"].select("order_id").distinct()
    per_order = (
        t["order_items"]
        .where(F.col("product_id").isNotNull())
        .join(order_ids, "order_id", "left_semi")
        .groupBy("product_id", "order_id")
        .agg(F.sum("price").alias("price_sum"))
        .join(reviews_by_order(t["order_reviews"]), "order_id", "left")
    )
    per_product = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("price_sum").alias("revenue"),
        F.sum("review_rows").alias("review_count"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
    )
    products = t["products"].where(
        F.col("specifications").isNull() | (json_kind("specifications") == "object")
    )
    docs = (
        products.join(t["category_translation"], "product_category_name", "left")
        .join(per_product, "product_id", "left")
        .select(
            "product_id",
            F.struct(
                F.col("product_category_name").alias("name"),
                F.coalesce("product_category_name_english", F.lit("uncategorized")).alias("translated_name"),
            ).alias("category"),
            F.struct(
                F.col("product_weight_g").alias("weight_g"),
                F.col("product_length_cm").alias("length_cm"),
                F.col("product_height_cm").alias("height_cm"),
                F.col("product_width_cm").alias("width_cm"),
            ).alias("dimensions"),
            F.coalesce("specifications", F.lit("{}")).alias("specifications"),
            F.coalesce("photo_urls", F.array().cast("array<string>")).alias("photos"),
            F.struct(_zero("total_orders").alias("total_orders"), _zero("revenue", MONEY).alias("total_revenue")).alias(
                "sales_metrics"
            ),
            F.struct(
                ratio(F.col("score_sum"), F.col("score_n")).alias("avg_score"),
                _zero("review_count").alias("review_count"),
            ).alias("review_summary"),
        )
    )
    return _stamp(docs, as_of)


# ---------------------------------------------------------------- customer profiles
PROFILE_INPUTS = ["customers", "shop_orders", "order_payments", "order_reviews"]


def customer_profiles(t: dict[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """One profile per customer, from the customer segment view (source fan-out kept)."""
    seg = views.customer_segments(t, fanout=True, with_review_count=True)
    docs = (
        t["customers"]
        .select("customer_id", "customer_zip_code_prefix", "customer_city")
        .join(seg, "customer_id")
        .select(
            "customer_id",
            "customer_unique_id",
            F.struct(
                F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                F.col("customer_city").alias("city"),
                F.col("customer_state").alias("state"),
            ).alias("location"),
            F.struct("orders_count", "first_order_at", "last_order_at").alias("order_metrics"),
            F.struct("total_payment_value").alias("payment_summary"),
            F.struct(F.col("avg_review_score").alias("avg_score"), "review_count").alias("review_summary"),
            F.col("customer_segment").alias("segment"),
        )
    )
    return _stamp(docs, as_of)


# ---------------------------------------------------------------- seller performance
SELLER_INPUTS = ["sellers", "order_items", "shop_orders", "order_reviews"]


def seller_documents(t: dict[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """One document per seller with its monthly metrics in month order and a review summary."""
    monthly = (
        views.seller_performance_monthly(t, fanout=True)
        .groupBy("seller_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("sales_month", "orders_count", "items_count", "gross_sales", "avg_review_score")
                )
            ).alias("monthly_metrics")
        )
    )
    reviews = (
        t["order_items"]
        .where(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id")
        .distinct()
        .join(reviews_by_order(t["order_reviews"]), "order_id")
        .groupBy("seller_id")
        .agg(F.sum("review_rows").alias("review_count"), ratio(F.sum("score_sum"), F.sum("score_n")).alias("avg_score"))
    )
    empty = F.array().cast(
        "array<struct<sales_month:date,orders_count:bigint,items_count:bigint,gross_sales:decimal(22,2),avg_review_score:double>>"
    )
    docs = (
        t["sellers"]
        .join(monthly, "seller_id", "left")
        .join(reviews, "seller_id", "left")
        .select(
            "seller_id",
            F.struct(
                F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                F.col("seller_city").alias("city"),
                F.col("seller_state").alias("state"),
            ).alias("location"),
            F.coalesce("monthly_metrics", empty).alias("monthly_metrics"),
            F.struct("avg_score", _zero("review_count").alias("review_count")).alias("review_summary"),
        )
    )
    return _stamp(docs, as_of)


# ---------------------------------------------------------------- geo analytics
GEO_INPUTS = ["customers", "sellers", "geolocation", "shop_orders", "order_payments"]


def geo_key(state: F.Column, city: F.Column) -> F.Column:
    """``state:city`` with ``~`` standing for a NULL part."""
    return F.concat(F.coalesce(state, F.lit("~")), F.lit(":"), F.coalesce(city, F.lit("~")))


def geo_analytics(t: dict[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """One document per (state, city) pair seen in customers, sellers or geolocation."""
    customers = t["customers"].select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city"), "customer_id")
    orders = purchased_orders(t["shop_orders"]).join(payments_by_order(t["order_payments"]), "order_id", "left")
    sales = (
        customers.join(orders, "customer_id")
        .groupBy("state", "city")
        .agg(F.count("order_id").alias("orders_count"), F.sum("pay_total").alias("paid"))
    )
    cust = customers.groupBy("state", "city").agg(F.count(F.lit(1)).alias("customers_count"))
    sell = (
        t["sellers"]
        .groupBy(F.col("seller_state").alias("state"), F.col("seller_city").alias("city"))
        .agg(F.count(F.lit(1)).alias("sellers_count"))
    )
    geo = t["geolocation"].select(F.col("geolocation_state").alias("state"), F.col("geolocation_city").alias("city")).distinct()
    filler = {"orders_count": None, "paid": None, "customers_count": None, "sellers_count": None}

    def widen(df: DataFrame) -> DataFrame:
        cols = [F.col(c) if c in df.columns else F.lit(None).cast("decimal(22,2)" if c == "paid" else "bigint").alias(c)
                for c in filler]
        return df.select("state", "city", *cols)

    pairs = (
        widen(sales).unionByName(widen(cust)).unionByName(widen(sell)).unionByName(widen(geo))
        .groupBy("state", "city")
        .agg(*[F.max(c).alias(c) for c in filler])
    )
    docs = pairs.select(
        geo_key(F.col("state"), F.col("city")).alias("geo_key"),
        "state",
        "city",
        F.struct(_zero("orders_count").alias("orders_count"), _zero("paid", MONEY).alias("total_payment_value")).alias(
            "sales_metrics"
        ),
        F.struct(_zero("customers_count").alias("customers_count")).alias("customer_metrics"),
        F.struct(_zero("sellers_count").alias("sellers_count")).alias("seller_metrics"),
    )
    return _stamp(docs, as_of)


# ---------------------------------------------------------------- review documents
REVIEW_INPUTS = ["order_reviews", "shop_orders", "order_items", "products", "category_translation", "customers"]


def review_candidates(t: dict[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Every review row as a document, with ``errors``: the rules it breaks (empty when valid).

    A review is valid when its order exists, its score is 1 to 5 and no differing
    row shares its (review_id, order_id).
    """
    reviews = t["order_reviews"]
    variants = (
        reviews.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull())
        .distinct()
        .groupBy("review_id", "order_id")
        .agg(F.count(F.lit(1)).alias("_variants"))
    )
    products = (
        t["products"]
        .join(t["category_translation"], "product_category_name", "left")
        .select("product_id", F.coalesce("product_category_name_english", "product_category_name").alias("category"))
    )
    context = (
        t["order_items"]
        .where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .join(products, "product_id", "left")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list(F.struct("product_id", "category"))).alias("product_context"))
    )
    orders = (
        t["shop_orders"]
        .select("order_id", "customer_id")
        .join(t["customers"].select("customer_id", "customer_city", "customer_state"), "customer_id", "left")
        .withColumn("_order_found", F.lit(True))
    )
    docs = (
        reviews.join(variants, ["review_id", "order_id"], "left")
        .join(orders, "order_id", "left")
        .join(context, "order_id", "left")
        .select(
            "review_id",
            "order_id",
            "review_score",
            F.coalesce("product_context", F.array().cast("array<struct<product_id:string,category:string>>")).alias(
                "product_context"
            ),
            F.when(
                F.col("_order_found"),
                F.struct(
                    "customer_id", F.col("customer_city").alias("city"), F.col("customer_state").alias("state")
                ),
            ).alias("customer_context"),
            F.struct(
                F.col("review_comment_title").alias("title"), F.col("review_comment_message").alias("message")
            ).alias("comment"),
            F.struct(
                parse_ts("review_creation_date").alias("created_at"),
                parse_ts("review_answer_timestamp").alias("answered_at"),
            ).alias("dates"),
            F.coalesce(F.col("_order_found"), F.lit(False)).alias("_order_found"),
            (F.col("_variants") > 1).alias("_dup"),
        )
    )
    docs = _stamp(docs, as_of)
    rules = validation_errors(docs.drop("_order_found", "_dup").schema, REVIEW_VALIDATOR)
    extra = F.array_compact(
        F.array(
            F.when(~F.col("_order_found"), F.lit("orphan:order_id")),
            F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_key")),
        )
    )
    return docs.withColumn("errors", F.array_sort(F.array_distinct(F.concat(rules, extra)))).drop("_order_found", "_dup")


def review_documents(t: dict[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Valid review documents: one per review row and order."""
    return review_candidates(t, as_of).where(F.size("errors") == 0).drop("errors")


# ---------------------------------------------------------------- order timeline
TIMELINE_INPUTS = ["shop_orders", "order_items", "order_payments"]
MILESTONES = [
    ("purchased", "order_purchase_timestamp"),
    ("approved", "order_approved_at"),
    ("handed_to_carrier", "order_delivered_carrier_date"),
    ("delivered", "order_delivered_customer_date"),
]


def order_timeline(t: dict[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """One summary per order: item and payment totals and its milestones in time order."""
    items = t["order_items"].groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.sum("price").alias("items_total"),
        F.sum("freight_value").alias("freight_total"),
    )
    stamped = F.array(
        *[F.struct(parse_ts(c).alias("at"), F.lit(i).alias("seq"), F.lit(e).alias("event")) for i, (e, c) in enumerate(MILESTONES)]
    )
    milestones = F.transform(
        F.array_sort(F.filter(stamped, lambda m: m["at"].isNotNull())),
        lambda m: F.struct(m["event"].alias("event"), m["at"].alias("at")),
    )
    docs = (
        t["shop_orders"]
        .join(items, "order_id", "left")
        .join(payments_by_order(t["order_payments"]), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            _zero("items_count").alias("items_count"),
            _zero("items_total", MONEY).alias("items_total"),
            _zero("freight_total", MONEY).alias("freight_total"),
            _zero("pay_total", MONEY).alias("payments_total"),
            milestones.alias("milestones"),
            parse_ts("order_estimated_delivery_date").alias("estimated_delivery_at"),
            "lifecycle",
        )
    )
    return _stamp(docs, as_of)


# ---------------------------------------------------------------- publishing
def publish_collection(
    spark: SparkSession, docs: DataFrame, name: str, key: list[str], validator: dict, export: bool = False
) -> DataFrame:
    """Validate, quarantine failures, write the collection as a new version and return it.

    Documents failing the validator go to ``<name>_rejected`` with their rule
    names. With ``export`` the published collection is also written as JSON
    lines with NULL fields kept.
    """
    checked = docs.withColumn("_errors", validation_errors(docs.schema, validator))
    root = storage.storage_root(spark)
    staged_version = storage.write_version(checked, root, f"{name}_staged")
    staged = spark.read.parquet(storage.version_path(root, f"{name}_staged", staged_version))
    rejected = staged.where(F.size("_errors") > 0).withColumnRenamed("_errors", "errors")
    published = storage.publish(spark, staged.where(F.size("_errors") == 0).drop("_errors"), name, key=key, root=root)
    storage.publish(spark, rejected, f"{name}_rejected", root=root)
    if export:
        export_json(published, f"{root}/exports/{name}/version={storage.new_version()}")
    return published


#: Times in exports keep their microseconds.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def export_json(docs: DataFrame, path: str) -> None:
    """Write documents as gzipped JSON lines, keeping NULL fields; JSON text columns stay text."""
    docs.write.mode("errorifexists").options(ignoreNullFields="false", compression="gzip", **JSON_TIMES).json(path)


class ExportError(RuntimeError):
    """An export doesn't read back equal to its collection."""


def differences(docs: DataFrame, again: DataFrame) -> DataFrame:
    """Digests of the documents that the two do not hold equally often. Only digests are shuffled."""

    def digests(df: DataFrame, count: int) -> DataFrame:
        text = F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false", **JSON_TIMES})
        return df.select(F.unhex(F.sha2(text, 256)).alias("digest"), F.lit(count).alias("n"))

    return digests(docs, 1).unionAll(digests(again, -1)).groupBy("digest").agg(F.sum("n").alias("n")).where("n != 0")


def export_collections(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Publish the six document collections, export each as JSON lines and return the lines with their keys.

    Every export is read back with its collection's types and compared with it, document for document. A
    difference fails the job.
    """
    root, parts = storage.storage_root(spark), []
    for name, (publish, key) in EXPORTED.items():
        docs = publish(spark, base_path, as_of)
        path = f"{root}/exports/{name}/version={storage.new_version()}"
        export_json(docs, path)
        again = spark.read.schema(docs.schema).options(**JSON_TIMES).json(path)
        if not differences(docs, again).isEmpty():
            raise ExportError(f"{name} reads back differently from {path}")
        types = ", ".join(f"{k} string" for k in key)
        parts.append(spark.read.text(path).select(
            F.lit(name).alias("collection"), F.concat_ws(":", *[F.from_json("value", types)[k] for k in key]).alias("document_key"), F.col("value").alias("document"),
        ))
    return reduce(DataFrame.unionByName, parts)


def publish_product_catalog(
    spark: SparkSession, base_path: str, as_of: datetime | None = None, export: bool = True
) -> DataFrame:
    """Build, validate and publish the product catalog, exported as JSON lines unless the caller does that."""
    docs = product_catalog(read_tables(spark, base_path, CATALOG_INPUTS), as_of)
    return publish_collection(spark, docs, "product_catalog", ["product_id"], CATALOG_VALIDATOR, export)


def publish_customer_profiles(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Build, validate and publish the customer profiles."""
    docs = customer_profiles(read_tables(spark, base_path, PROFILE_INPUTS), as_of)
    return publish_collection(spark, docs, "customer_profiles", ["customer_id"], PROFILE_VALIDATOR)


def publish_seller_performance(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Build, validate and publish the seller performance documents."""
    docs = seller_documents(read_tables(spark, base_path, SELLER_INPUTS), as_of)
    return publish_collection(spark, docs, "seller_performance", ["seller_id"], SELLER_VALIDATOR)


def publish_geo_analytics(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Build, validate and publish the geo analytics documents."""
    docs = geo_analytics(read_tables(spark, base_path, GEO_INPUTS), as_of)
    return publish_collection(spark, docs, "geo_analytics", ["geo_key"], GEO_VALIDATOR)


def publish_review_documents(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Build review documents, quarantine invalid reviews with rule names, publish the rest."""
    candidates = review_candidates(read_tables(spark, base_path, REVIEW_INPUTS), as_of)
    root = storage.storage_root(spark)
    version = storage.write_version(candidates, root, "review_documents_staged")
    staged = spark.read.parquet(storage.version_path(root, "review_documents_staged", version))
    storage.publish(spark, staged.where(F.size("errors") > 0), "review_documents_rejected", root=root)
    return storage.publish(
        spark, staged.where(F.size("errors") == 0).drop("errors"), "review_documents", key=["review_id", "order_id"], root=root
    )


def publish_order_timeline(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Build and publish the order timeline documents."""
    docs = order_timeline(read_tables(spark, base_path, TIMELINE_INPUTS), as_of)
    return publish_collection(spark, docs, "order_timeline", ["order_id"], TIMELINE_VALIDATOR)


#: The publishing job and the key of each exported collection.
EXPORTED = {
    "product_catalog": (partial(publish_product_catalog, export=False), ["product_id"]),
    "customer_profiles": (publish_customer_profiles, ["customer_id"]),
    "seller_performance": (publish_seller_performance, ["seller_id"]),
    "geo_analytics": (publish_geo_analytics, ["geo_key"]),
    "review_documents": (publish_review_documents, ["review_id", "order_id"]),
    "order_timeline": (publish_order_timeline, ["order_id"]),
}


# Reference SQL (DuckDB dialect) for the document bodies, without updated_at.
_P = parsed_time_sql("order_purchase_timestamp")

PRODUCT_CATALOG_SQL = f"""
WITH v AS (SELECT i.product_id, i.order_id, SUM(i.price) AS price_sum FROM order_items i
           WHERE i.product_id IS NOT NULL AND i.order_id IN (SELECT order_id FROM shop_orders) GROUP BY 1, 2),
s AS (SELECT product_id, COUNT(*) AS total_orders, SUM(price_sum) AS revenue FROM v GROUP BY 1),
r AS (SELECT v.product_id, COUNT(*) AS review_count, AVG(r.review_score) AS avg_score
      FROM v JOIN order_reviews r ON r.order_id = v.order_id GROUP BY 1)
SELECT p.product_id,
       struct_pack(name := p.product_category_name,
                   translated_name := COALESCE(ct.product_category_name_english, 'uncategorized')) AS category,
       struct_pack(weight_g := p.product_weight_g, length_cm := p.product_length_cm,
                   height_cm := p.product_height_cm, width_cm := p.product_width_cm) AS dimensions,
       COALESCE(p.specifications, '{{}}') AS specifications,
       COALESCE(p.photo_urls, []::VARCHAR[]) AS photos,
       struct_pack(total_orders := COALESCE(s.total_orders, 0),
                   total_revenue := CAST(COALESCE(s.revenue, 0) AS DECIMAL(22,2))) AS sales_metrics,
       struct_pack(avg_score := r.avg_score, review_count := COALESCE(r.review_count, 0)) AS review_summary
FROM products p
LEFT JOIN category_translation ct ON ct.product_category_name = p.product_category_name
LEFT JOIN s ON s.product_id = p.product_id
LEFT JOIN r ON r.product_id = p.product_id
WHERE p.specifications IS NULL OR {json_kind_sql('p.specifications')} = 'object'
"""

CUSTOMER_PROFILES_SQL = f"""
WITH ov AS (SELECT order_id, customer_id, {_P} AS purchased_at FROM shop_orders),
o AS (SELECT * FROM ov WHERE purchased_at IS NOT NULL),
rc AS (SELECT o.customer_id, COUNT(*) AS review_count FROM o JOIN order_reviews r ON r.order_id = o.order_id GROUP BY 1),
g AS (
  SELECT c.customer_id, COUNT(DISTINCT o.order_id) AS orders_count,
         CAST(COALESCE(SUM(p.payment_value), 0) AS DECIMAL(22,2)) AS total_payment_value,
         MIN(o.purchased_at) AS first_order_at, MAX(o.purchased_at) AS last_order_at,
         AVG(r.review_score) AS avg_score
  FROM customers c LEFT JOIN o ON o.customer_id = c.customer_id
  LEFT JOIN order_payments p ON p.order_id = o.order_id
  LEFT JOIN order_reviews r ON r.order_id = o.order_id
  GROUP BY c.customer_id)
SELECT c.customer_id, c.customer_unique_id,
       struct_pack(zip_code_prefix := c.customer_zip_code_prefix, city := c.customer_city,
                   state := c.customer_state) AS location,
       struct_pack(orders_count := g.orders_count, first_order_at := g.first_order_at,
                   last_order_at := g.last_order_at) AS order_metrics,
       struct_pack(total_payment_value := g.total_payment_value) AS payment_summary,
       struct_pack(avg_score := g.avg_score, review_count := COALESCE(rc.review_count, 0)) AS review_summary,
       CASE WHEN g.total_payment_value >= 1000 THEN 'high_value'
            WHEN g.orders_count >= 3 THEN 'repeat_customer' ELSE 'standard' END AS segment
FROM customers c JOIN g USING (customer_id) LEFT JOIN rc USING (customer_id)
"""

SELLER_DOCUMENTS_SQL = f"""
WITH ov AS (SELECT order_id, {_P} AS purchased_at FROM shop_orders),
m AS (
  SELECT CAST(date_trunc('month', ov.purchased_at) AS DATE) AS sales_month, i.seller_id,
         COUNT(DISTINCT i.order_id) AS orders_count, COUNT(*) AS items_count,
         CAST(SUM(i.price) AS DECIMAL(22,2)) AS gross_sales, AVG(r.review_score) AS avg_review_score
  FROM order_items i JOIN ov ON ov.order_id = i.order_id
  LEFT JOIN order_reviews r ON r.order_id = i.order_id
  WHERE ov.purchased_at IS NOT NULL AND i.seller_id IS NOT NULL
  GROUP BY 1, 2),
ml AS (SELECT seller_id, list(struct_pack(sales_month := sales_month, orders_count := orders_count,
                                          items_count := items_count, gross_sales := gross_sales,
                                          avg_review_score := avg_review_score) ORDER BY sales_month) AS mm
       FROM m GROUP BY 1),
so AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL),
rv AS (SELECT so.seller_id, COUNT(*) AS review_count, AVG(r.review_score) AS avg_score
       FROM so JOIN order_reviews r ON r.order_id = so.order_id GROUP BY 1)
SELECT s.seller_id,
       struct_pack(zip_code_prefix := s.seller_zip_code_prefix, city := s.seller_city, state := s.seller_state) AS location,
       COALESCE(ml.mm, []) AS monthly_metrics,
       struct_pack(avg_score := rv.avg_score, review_count := COALESCE(rv.review_count, 0)) AS review_summary
FROM sellers s LEFT JOIN ml USING (seller_id) LEFT JOIN rv USING (seller_id)
"""

GEO_ANALYTICS_SQL = f"""
WITH pairs AS (
  SELECT customer_state AS state, customer_city AS city FROM customers
  UNION SELECT seller_state, seller_city FROM sellers
  UNION SELECT geolocation_state, geolocation_city FROM geolocation),
ov AS (SELECT order_id, customer_id, {_P} AS purchased_at FROM shop_orders),
pay AS (SELECT order_id, SUM(payment_value) AS v FROM order_payments GROUP BY 1),
sales AS (SELECT c.customer_state AS state, c.customer_city AS city, COUNT(DISTINCT ov.order_id) AS n,
                 SUM(pay.v) AS paid
          FROM customers c JOIN ov ON ov.customer_id = c.customer_id AND ov.purchased_at IS NOT NULL
          LEFT JOIN pay ON pay.order_id = ov.order_id GROUP BY 1, 2),
cc AS (SELECT customer_state AS state, customer_city AS city, COUNT(*) AS n FROM customers GROUP BY 1, 2),
sc AS (SELECT seller_state AS state, seller_city AS city, COUNT(*) AS n FROM sellers GROUP BY 1, 2)
SELECT COALESCE(p.state, '~') || ':' || COALESCE(p.city, '~') AS geo_key, p.state, p.city,
       struct_pack(orders_count := COALESCE(sales.n, 0),
                   total_payment_value := CAST(COALESCE(sales.paid, 0) AS DECIMAL(22,2))) AS sales_metrics,
       struct_pack(customers_count := COALESCE(cc.n, 0)) AS customer_metrics,
       struct_pack(sellers_count := COALESCE(sc.n, 0)) AS seller_metrics
FROM pairs p
LEFT JOIN sales ON sales.state IS NOT DISTINCT FROM p.state AND sales.city IS NOT DISTINCT FROM p.city
LEFT JOIN cc ON cc.state IS NOT DISTINCT FROM p.state AND cc.city IS NOT DISTINCT FROM p.city
LEFT JOIN sc ON sc.state IS NOT DISTINCT FROM p.state AND sc.city IS NOT DISTINCT FROM p.city
"""

REVIEW_DOCUMENTS_SQL = f"""
WITH bad AS (SELECT review_id, order_id FROM (SELECT DISTINCT * FROM order_reviews)
             GROUP BY 1, 2 HAVING COUNT(*) > 1),
pc AS (SELECT x.order_id,
              list(struct_pack(product_id := x.product_id,
                               category := COALESCE(ct.product_category_name_english, p.product_category_name))
                   ORDER BY x.product_id) AS ctx
       FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL) x
       LEFT JOIN products p ON p.product_id = x.product_id
       LEFT JOIN category_translation ct ON ct.product_category_name = p.product_category_name
       GROUP BY 1)
SELECT r.review_id, r.order_id, r.review_score,
       COALESCE(pc.ctx, []) AS product_context,
       struct_pack(customer_id := o.customer_id, city := c.customer_city, state := c.customer_state) AS customer_context,
       struct_pack(title := r.review_comment_title, message := r.review_comment_message) AS comment,
       struct_pack(created_at := {parsed_time_sql('r.review_creation_date')},
                   answered_at := {parsed_time_sql('r.review_answer_timestamp')}) AS dates
FROM order_reviews r
JOIN shop_orders o ON o.order_id = r.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN pc ON pc.order_id = r.order_id
WHERE r.review_score BETWEEN 1 AND 5
  AND NOT EXISTS (SELECT 1 FROM bad WHERE bad.review_id = r.review_id AND bad.order_id = r.order_id)
"""

ORDER_TIMELINE_SQL = f"""
WITH it AS (SELECT order_id, COUNT(*) AS n, SUM(price) AS total, SUM(freight_value) AS freight
            FROM order_items GROUP BY 1),
pay AS (SELECT order_id, SUM(payment_value) AS v FROM order_payments GROUP BY 1),
ms AS (
  SELECT order_id, list(struct_pack(event := event, "at" := ts) ORDER BY ts, seq) AS milestones
  FROM (SELECT order_id, 'purchased' AS event, {_P} AS ts, 0 AS seq FROM shop_orders
        UNION ALL SELECT order_id, 'approved', {parsed_time_sql('order_approved_at')}, 1 FROM shop_orders
        UNION ALL SELECT order_id, 'handed_to_carrier', {parsed_time_sql('order_delivered_carrier_date')}, 2 FROM shop_orders
        UNION ALL SELECT order_id, 'delivered', {parsed_time_sql('order_delivered_customer_date')}, 3 FROM shop_orders)
  WHERE ts IS NOT NULL GROUP BY 1)
SELECT o.order_id, o.customer_id, o.order_status, COALESCE(it.n, 0) AS items_count,
       CAST(COALESCE(it.total, 0) AS DECIMAL(22,2)) AS items_total,
       CAST(COALESCE(it.freight, 0) AS DECIMAL(22,2)) AS freight_total,
       CAST(COALESCE(pay.v, 0) AS DECIMAL(22,2)) AS payments_total,
       COALESCE(ms.milestones, []) AS milestones,
       {parsed_time_sql('o.order_estimated_delivery_date')} AS estimated_delivery_at,
       o.lifecycle
FROM shop_orders o LEFT JOIN it USING (order_id) LEFT JOIN pay USING (order_id) LEFT JOIN ms USING (order_id)
"""
