"""Order, customer and delivery marts and the wide analysis table.

Monthly order counts, customers, sellers and orders per state, delivery
status, lead time and punctuality per month, month-over-month growth, the
wide order table used by the normal-form audits, and the single-order lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.times import month_label, month_start, parse_ts
from souk.operators.quantiles import exact_quantiles
from souk.plans.common import parsed_time_sql, ratio
from souk.sources.tables import read_table, read_tables

WIDE_INPUTS = ["shop_orders", "customers", "order_items", "products", "sellers", "order_payments", "order_reviews"]


def orders_by_month(spark: SparkSession, base_path: str) -> DataFrame:
    """Orders per purchase month ``yyyy-MM``, oldest first; unparsable times form the group 'NaT'."""
    orders = read_table(spark, base_path, "shop_orders")
    month = F.coalesce(month_label(parse_ts("order_purchase_timestamp")), F.lit("NaT"))
    return (
        orders.groupBy(month.alias("purchase_month"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy("purchase_month")
    )


def _count_by(df: DataFrame, col: str, out: str) -> DataFrame:
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy(F.col(out).desc(), F.col(col).asc())
    )


def customers_by_state(spark: SparkSession, base_path: str) -> DataFrame:
    """Customers per state exactly as written, largest first; NULL states dropped."""
    return _count_by(read_table(spark, base_path, "customers"), "customer_state", "total_customers")


def sellers_by_state(spark: SparkSession, base_path: str) -> DataFrame:
    """Sellers per state exactly as written, largest first; NULL states dropped."""
    return _count_by(read_table(spark, base_path, "sellers"), "seller_state", "total_sellers")


def orders_by_customer_state(spark: SparkSession, base_path: str) -> DataFrame:
    """Orders per customer state after a left join to customers, largest first."""
    t = read_tables(spark, base_path, ["shop_orders", "customers"])
    joined = t["shop_orders"].select("customer_id").join(
        t["customers"].select("customer_id", "customer_state"), "customer_id", "left"
    )
    return _count_by(joined, "customer_state", "total_orders")


def _delivery_times(spark: SparkSession, base_path: str) -> DataFrame:
    orders = read_table(spark, base_path, "shop_orders")
    return orders.select(
        parse_ts("order_purchase_timestamp").alias("purchased_at"),
        parse_ts("order_delivered_customer_date").alias("delivered_at"),
        parse_ts("order_estimated_delivery_date").alias("estimated_at"),
    ).where(F.col("purchased_at").isNotNull())


def delivery_status_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Delivered (customer delivery time parses) against other orders per purchase month."""
    o = _delivery_times(spark, base_path)
    delivered = F.count_if(F.col("delivered_at").isNotNull())
    return o.groupBy(month_start("purchased_at").alias("sales_month")).agg(
        delivered.alias("delivered"), (F.count(F.lit(1)) - delivered).alias("undelivered")
    )


def delivery_lead_time(spark: SparkSession, base_path: str) -> DataFrame:
    """Mean, exact median and maximum days from purchase to delivery per purchase month."""
    o = _delivery_times(spark, base_path).where(F.col("delivered_at").isNotNull())
    days = o.select(
        month_start("purchased_at").alias("sales_month"),
        (F.expr("timestampdiff(SECOND, purchased_at, delivered_at)").cast("double") / 86400.0).alias("days"),
    )
    stats = days.groupBy("sales_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
    median = exact_quantiles(days, ["sales_month"], "days", {"median_days": 0.5}).drop("n")
    return stats.join(median, "sales_month").select(
        "sales_month", "delivered_orders", "mean_days", "median_days", "max_days"
    )


def delivery_on_time_rate(spark: SparkSession, base_path: str) -> DataFrame:
    """Share of orders delivered on or before the estimated calendar date, per purchase month."""
    o = _delivery_times(spark, base_path).where(
        F.col("delivered_at").isNotNull() & F.col("estimated_at").isNotNull()
    )
    on_time = F.count_if(F.col("delivered_at").cast("date") <= F.col("estimated_at").cast("date"))
    return (
        o.groupBy(month_start("purchased_at").alias("sales_month"))
        .agg(F.count(F.lit(1)).alias("with_both"), on_time.alias("on_time"))
        .withColumn("on_time_rate", ratio(F.col("on_time"), F.col("with_both")))
    )


def monthly_growth(spark: SparkSession, base_path: str) -> DataFrame:
    """Orders and items per purchase month with the change from the previous calendar month."""
    t = read_tables(spark, base_path, ["shop_orders", "order_items"])
    items = t["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    orders = t["shop_orders"].select(
        "order_id", month_start(parse_ts("order_purchase_timestamp")).alias("sales_month")
    ).where(F.col("sales_month").isNotNull())
    months = (
        orders.join(items, "order_id", "left")
        .groupBy("sales_month")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.coalesce(F.sum("n_items"), F.lit(0)).cast("bigint").alias("items_count"),
        )
    )
    prev = months.select(
        F.add_months("sales_month", 1).alias("sales_month"),
        F.col("orders_count").alias("prev_orders_count"),
        F.col("items_count").alias("prev_items_count"),
    )
    return months.join(prev, "sales_month", "left").select(
        "sales_month",
        "orders_count",
        "items_count",
        "prev_orders_count",
        "prev_items_count",
        (F.col("orders_count") - F.col("prev_orders_count")).alias("orders_change"),
        (F.col("items_count") - F.col("prev_items_count")).alias("items_change"),
    )


def wide_orders(t: dict[str, DataFrame]) -> DataFrame:
    """Every order with its customer, items, products, sellers, payments and reviews (left joins).

    Items are enriched with products and sellers first, so the three child
    joins that follow all key on order_id and share one hash partitioning.
    Each order yields max(1, items) x max(1, payments) x max(1, reviews) rows.
    """
    items = (
        t["order_items"]
        .join(t["products"], "product_id", "left")
        .join(t["sellers"], "seller_id", "left")
    )
    orders = t["shop_orders"].join(t["customers"], "customer_id", "left")
    return (
        orders.join(items, "order_id", "left")
        .join(t["order_payments"], "order_id", "left")
        .join(t["order_reviews"], "order_id", "left")
    )


WIDE_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    "lifecycle", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm", "specifications",
    "photo_urls", "seller_zip_code_prefix", "seller_city", "seller_state", "payment_sequential",
    "payment_type", "payment_installments", "payment_value", "review_id", "review_score",
    "review_comment_title", "review_comment_message", "review_creation_date", "review_answer_timestamp",
]


def orders_full(spark: SparkSession, base_path: str) -> DataFrame:
    """The wide analysis table with raw values and source IDs."""
    return wide_orders(read_tables(spark, base_path, WIDE_INPUTS)).select(*WIDE_COLUMNS)


def wide_orders_translated(t: dict[str, DataFrame]) -> DataFrame:
    """The wide table plus the English category name of each item's product."""
    return wide_orders(t).join(t["category_translation"], "product_category_name", "left")


def orders_full_translated(spark: SparkSession, base_path: str) -> DataFrame:
    """Keys and category names of the wide table with the English category name attached."""
    t = read_tables(spark, base_path, WIDE_INPUTS + ["category_translation"])
    return wide_orders_translated(t).select(
        "order_id", "order_item_id", "product_id", "product_category_name",
        "product_category_name_english", "payment_sequential", "review_id",
    )


def order_detail(spark: SparkSession, base_path: str, order_id: str | None = None) -> DataFrame:
    """One order with its customer (inner), items, products, sellers and payments (left).

    Without ``order_id`` the smallest order ID of the table is looked up.
    The ID predicate reaches the order, item and payment scans.
    """
    t = read_tables(spark, base_path, ["shop_orders", "customers", "order_items", "products", "sellers", "order_payments"])
    orders = t["shop_orders"]
    if order_id is None:
        wanted = orders.agg(F.min("order_id").alias("order_id"))
        orders = orders.join(wanted, "order_id")
    else:
        orders = orders.where(F.col("order_id") == F.lit(order_id))
    items = t["order_items"].select(
        "order_id", "order_item_id", F.col("product_id").alias("item_product_id"),
        F.col("seller_id").alias("item_seller_id"), "price", "freight_value",
    )
    products = t["products"].select(F.col("product_id"))
    sellers = t["sellers"].select(F.col("seller_id"))
    return (
        orders.join(t["customers"].select("customer_id", "customer_state"), "customer_id")
        .join(items, "order_id", "left")
        .join(products, F.col("item_product_id") == F.col("product_id"), "left")
        .join(sellers, F.col("item_seller_id") == F.col("seller_id"), "left")
        .join(t["order_payments"].select("order_id", "payment_type", "payment_value"), "order_id", "left")
        .select(
            "order_id", "order_status",
            parse_ts("order_purchase_timestamp").alias("order_purchase_timestamp"),
            "customer_id", "customer_state", "order_item_id", "product_id", "seller_id",
            "price", "freight_value", "payment_type", "payment_value",
        )
    )


def seller_shipping_punctuality(spark: SparkSession, base_path: str) -> DataFrame:
    """Items shipped per seller and purchase month, and how many reached the carrier after their shipping limit.

    Items whose limit, purchase or carrier time doesn't parse are left out.
    """
    t = read_tables(spark, base_path, ["order_items", "shop_orders", "sellers"])
    orders = t["shop_orders"].select(
        "order_id", month_start(parse_ts("order_purchase_timestamp")).alias("sales_month"),
        parse_ts("order_delivered_carrier_date").alias("shipped_at"),
    ).where(F.col("sales_month").isNotNull() & F.col("shipped_at").isNotNull())
    items = t["order_items"].select("order_id", "seller_id", parse_ts("shipping_limit_date").alias("due_at"))
    known = items.where(F.col("due_at").isNotNull()).join(t["sellers"], "seller_id", "left_semi")
    counted = known.join(orders, "order_id").groupBy("seller_id", "sales_month").agg(
        F.count(F.lit(1)).alias("items_shipped"), F.count_if(F.col("shipped_at") > F.col("due_at")).alias("late_items")
    )
    return counted.withColumn("late_rate", ratio(F.col("late_items"), F.col("items_shipped")))


def complaint_words(spark: SparkSession, base_path: str) -> DataFrame:
    """Words of bad reviews (score 1 or 2) per product category, with how much they mark them.

    ``lift`` is the share of bad reviews among the category's reviews with the word, over that share among
    all its reviews. A review counts once in each category that its order has items of.
    """
    t = read_tables(spark, base_path, ["order_reviews", "order_items", "products"])
    products = t["products"].select("product_id", "product_category_name").distinct()
    categories = t["order_items"].select("order_id", "product_id").join(products, "product_id").select(
        "order_id", "product_category_name").distinct()
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    reviews = t["order_reviews"].where(F.col("review_score").between(1, 5)).select(
        "order_id", (F.col("review_score") <= 2).alias("bad"),
        F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), F.lit(0))).alias("words"),
    )
    # The word NULL stands for the category's reviews as a whole.
    words = F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word")
    counts = reviews.join(categories, "order_id").select("product_category_name", "bad", words).groupBy(
        "product_category_name", "word").agg(F.count_if("bad").alias("bad_reviews"), F.count(F.lit(1)).alias("reviews"))
    counts = counts.where(F.col("bad_reviews") > 0)
    overall = counts.where(F.col("word").isNull()).select(
        F.col("product_category_name").alias("category"), ratio(F.col("bad_reviews"), F.col("reviews")).alias("bad_share"))
    found = counts.where(F.col("word").isNotNull()).join(overall, F.col("product_category_name").eqNullSafe(F.col("category")))
    lift = ratio(F.col("bad_reviews"), F.col("reviews")) / F.col("bad_share")
    return found.select("product_category_name", "word", "bad_reviews", "reviews", lift.alias("lift"))


# Reference SQL (DuckDB dialect) for the marts.
_TS = r"""CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
       THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"""


def _ts(c: str) -> str:
    return _TS.format(c=c)


ORDERS_BY_MONTH_SQL = f"""
SELECT COALESCE(strftime({_ts('order_purchase_timestamp')}, '%Y-%m'), 'NaT') AS purchase_month,
       COUNT(*) AS total_orders
FROM shop_orders GROUP BY 1 ORDER BY 1
"""

CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, COUNT(*) AS total_customers FROM customers
WHERE customer_state IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

SELLERS_BY_STATE_SQL = """
SELECT seller_state, COUNT(*) AS total_sellers FROM sellers
WHERE seller_state IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

ORDERS_BY_CUSTOMER_STATE_SQL = """
SELECT c.customer_state, COUNT(*) AS total_orders
FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE c.customer_state IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

_DELIVERY = f"""
SELECT {_ts('order_purchase_timestamp')} AS p, {_ts('order_delivered_customer_date')} AS d,
       {_ts('order_estimated_delivery_date')} AS e
FROM shop_orders"""

DELIVERY_STATUS_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', p) AS DATE) AS sales_month,
       COUNT(d) AS delivered, COUNT(*) - COUNT(d) AS undelivered
FROM ({_DELIVERY}) WHERE p IS NOT NULL GROUP BY 1
"""

DELIVERY_LEAD_TIME_SQL = f"""
WITH x AS (SELECT CAST(date_trunc('month', p) AS DATE) AS sales_month,
                  CAST(epoch(d) - epoch(p) AS DOUBLE) / 86400.0 AS days
           FROM ({_DELIVERY}) WHERE p IS NOT NULL AND d IS NOT NULL)
SELECT sales_month, COUNT(*) AS delivered_orders, AVG(days) AS mean_days,
       quantile_cont(days, 0.5) AS median_days, MAX(days) AS max_days
FROM x GROUP BY 1
"""

DELIVERY_ON_TIME_RATE_SQL = f"""
SELECT CAST(date_trunc('month', p) AS DATE) AS sales_month, COUNT(*) AS with_both,
       COUNT(*) FILTER (WHERE CAST(d AS DATE) <= CAST(e AS DATE)) AS on_time,
       COUNT(*) FILTER (WHERE CAST(d AS DATE) <= CAST(e AS DATE)) / COUNT(*) AS on_time_rate
FROM ({_DELIVERY}) WHERE p IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL GROUP BY 1
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', {_ts('o.order_purchase_timestamp')}) AS DATE) AS sales_month,
         COUNT(DISTINCT o.order_id) AS orders_count, COUNT(i.order_id) AS items_count
  FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.order_id
  WHERE {_ts('o.order_purchase_timestamp')} IS NOT NULL GROUP BY 1)
SELECT m.sales_month, m.orders_count, m.items_count, p.orders_count AS prev_orders_count,
       p.items_count AS prev_items_count, m.orders_count - p.orders_count AS orders_change,
       m.items_count - p.items_count AS items_change
FROM m LEFT JOIN m p ON p.sales_month = CAST(m.sales_month - INTERVAL 1 MONTH AS DATE)
"""

ORDERS_FULL_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.lifecycle, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm, p.specifications,
       p.photo_urls, s.seller_zip_code_prefix, s.seller_city, s.seller_state, pay.payment_sequential,
       pay.payment_type, pay.payment_installments, pay.payment_value, r.review_id, r.review_score,
       r.review_comment_title, r.review_comment_message, r.review_creation_date, r.review_answer_timestamp
FROM shop_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN order_payments pay ON pay.order_id = o.order_id
LEFT JOIN order_reviews r ON r.order_id = o.order_id
"""

ORDERS_FULL_TRANSLATED_SQL = """
SELECT o.order_id, i.order_item_id, i.product_id, p.product_category_name,
       ct.product_category_name_english, pay.payment_sequential, r.review_id
FROM shop_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN order_payments pay ON pay.order_id = o.order_id
LEFT JOIN order_reviews r ON r.order_id = o.order_id
LEFT JOIN category_translation ct ON ct.product_category_name = p.product_category_name
"""

ORDER_DETAIL_SQL = f"""
SELECT o.order_id, o.order_status, {_ts('o.order_purchase_timestamp')} AS order_purchase_timestamp,
       c.customer_id, c.customer_state, i.order_item_id, p.product_id, s.seller_id, i.price,
       i.freight_value, pay.payment_type, pay.payment_value
FROM shop_orders o
JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN order_payments pay ON pay.order_id = o.order_id
WHERE o.order_id = (SELECT MIN(order_id) FROM shop_orders)
"""

SELLER_SHIPPING_PUNCTUALITY_SQL = f"""
SELECT seller_id, CAST(date_trunc('month', {parsed_time_sql('order_purchase_timestamp')}) AS DATE) AS sales_month,
       count(*) AS items_shipped, count(*) FILTER (WHERE shipped > due) AS late_items,
       count(*) FILTER (WHERE shipped > due) / count(*) AS late_rate
FROM (SELECT *, {parsed_time_sql('shipping_limit_date')} AS due FROM order_items)
JOIN (SELECT *, {parsed_time_sql('order_delivered_carrier_date')} AS shipped FROM shop_orders) USING (order_id)
WHERE seller_id IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
  AND due IS NOT NULL AND shipped IS NOT NULL AND {parsed_time_sql('order_purchase_timestamp')} IS NOT NULL
GROUP BY 1, 2
"""

COMPLAINT_WORDS_SQL = r"""
WITH c AS (SELECT DISTINCT order_id, product_category_name FROM order_items JOIN products USING (product_id)),
r AS (SELECT product_category_name, review_score <= 2 AS bad,
             list_distinct(regexp_extract_all(lower(concat_ws(' ', review_comment_title, review_comment_message)), '[\p{L}\p{M}]+')) AS words
      FROM order_reviews JOIN c USING (order_id) WHERE review_score BETWEEN 1 AND 5),
s AS (SELECT product_category_name AS category, count(*) FILTER (WHERE bad) / count(*) AS share FROM r GROUP BY 1),
w AS (SELECT product_category_name, word, count(*) FILTER (WHERE bad) AS bad_reviews, count(*) AS reviews
      FROM (SELECT product_category_name, bad, unnest(words) AS word FROM r) GROUP BY 1, 2)
SELECT product_category_name, word, bad_reviews, reviews, bad_reviews / reviews / share AS lift
FROM w JOIN s ON category IS NOT DISTINCT FROM product_category_name WHERE bad_reviews > 0
"""
