"""The four dashboard views and their refresh jobs.

* sales by category and month: orders, items, sales and freight;
* customer segments: spend, frequency, recency, review score and segment;
* seller performance by month: orders, items, sales and review score;
* geographic sales: orders and payments per customer state, city and month.

Two of the source definitions join independent children side by side, so
an order's payments repeat per review row and a seller's items repeat per
review row. By default those totals are reproduced as defined (``fanout=True``),
but computed from per-order aggregates with the repetition applied as a
multiplier, so no job materializes the cross product. ``fanout=False`` counts
every payment, item and review once.

Refreshing a view writes a new snapshot version, checks the view key on the
written files and only then switches readers to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.times import month_start
from souk.plans.common import (
    MONEY,
    at_least_one,
    payments_by_order,
    purchased_orders,
    ratio,
    reviews_by_order,
)
from souk.operators.ranking import global_position
from souk.sources import storage
from souk.sources.tables import read_tables

SALES_KEY = ["sales_month", "category_name"]
SEGMENTS_KEY = ["customer_id"]
SELLER_KEY = ["sales_month", "seller_id"]
GEO_KEY = ["customer_state", "customer_city", "sales_month"]


def sales_by_category_monthly(t: dict[str, DataFrame]) -> DataFrame:
    """Orders, item rows, sales and freight per purchase month and English category name."""
    orders = purchased_orders(t["shop_orders"]).select(
        "order_id", month_start("purchased_at").alias("sales_month")
    )
    category = (
        t["products"]
        .select("product_id", "product_category_name")
        .join(t["category_translation"], "product_category_name", "left")
        .select("product_id", "product_category_name_english")
    )
    items = t["order_items"].select("order_id", "product_id", "price", "freight_value")
    rows = items.join(orders, "order_id").join(category, "product_id", "left")
    return (
        rows.groupBy(
            "sales_month",
            F.coalesce("product_category_name_english", F.lit("unknown")).alias("category_name"),
        )
        .agg(
            F.count_distinct("order_id").alias("orders_count"),
            F.count(F.lit(1)).alias("items_count"),
            F.sum("price").cast(MONEY).alias("gross_sales"),
            F.sum("freight_value").cast(MONEY).alias("freight_total"),
            F.sum(F.col("price") + F.col("freight_value")).cast("decimal(23,2)").alias("total_value"),
        )
    )


def _orders_with_children(t: dict[str, DataFrame]) -> DataFrame:
    """One row per order with a parsed purchase time and its payment and review aggregates."""
    return (
        purchased_orders(t["shop_orders"])
        .join(payments_by_order(t["order_payments"]), "order_id", "left")
        .join(reviews_by_order(t["order_reviews"]), "order_id", "left")
    )


def _segment(total: str, orders: str) -> F.Column:
    return (
        F.when(F.col(total) >= F.lit(1000).cast("decimal(22,2)"), "high_value")
        .when(F.col(orders) >= 3, "repeat_customer")
        .otherwise("standard")
    )


def customer_segments(t: dict[str, DataFrame], fanout: bool = True, with_review_count: bool = False) -> DataFrame:
    """One row per customer: orders, payment total, first and last order, mean score, segment.

    With ``fanout`` an order's payments count once per review row and its
    scores once per payment row, as in the source view definition. With
    ``with_review_count`` a ``review_count`` column adds the review rows of the
    customer's orders, each counted once.
    """
    o = _orders_with_children(t)
    if fanout:
        pay = F.col("pay_total") * at_least_one("review_rows")
        score_sum = F.col("score_sum") * at_least_one("pay_rows")
        score_n = F.col("score_n") * at_least_one("pay_rows")
    else:
        pay, score_sum, score_n = F.col("pay_total"), F.col("score_sum"), F.col("score_n")
    per_customer = o.groupBy("customer_id").agg(
        F.count("order_id").alias("orders_count"),
        F.sum(pay).alias("paid"),
        F.min("purchased_at").alias("first_order_at"),
        F.max("purchased_at").alias("last_order_at"),
        F.sum(score_sum).alias("score_sum"),
        F.sum(score_n).alias("score_n"),
        F.sum("review_rows").alias("review_rows"),
    )
    extra = [F.coalesce("review_rows", F.lit(0)).cast("bigint").alias("review_count")] if with_review_count else []
    return (
        t["customers"]
        .select("customer_id", "customer_unique_id", "customer_state")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            "customer_unique_id",
            "customer_state",
            F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
            F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY).alias("total_payment_value"),
            "first_order_at",
            "last_order_at",
            ratio(F.col("score_sum"), F.col("score_n")).alias("avg_review_score"),
            *extra,
        )
        .withColumn("customer_segment", _segment("total_payment_value", "orders_count"))
    )


def seller_performance_monthly(t: dict[str, DataFrame], fanout: bool = True) -> DataFrame:
    """Orders, item rows, sales and mean review score per purchase month and seller.

    With ``fanout`` each item counts once per review row of its order, as in
    the source view definition. Items are reduced to one row per (order,
    seller) and then to one per (month, seller) before sellers are joined, so
    a seller with very many items brings a few rows to that join.
    """
    orders = purchased_orders(t["shop_orders"]).select(
        "order_id", month_start("purchased_at").alias("sales_month")
    )
    per_order_seller = (
        t["order_items"]
        .where(F.col("seller_id").isNotNull())
        .join(orders, "order_id")
        .groupBy("order_id", "seller_id", "sales_month")
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("price_sum"))
        .join(reviews_by_order(t["order_reviews"]), "order_id", "left")
    )
    if fanout:
        items = F.col("n_items") * at_least_one("review_rows")
        sales = F.col("price_sum") * at_least_one("review_rows")
        score_sum = F.col("n_items") * F.col("score_sum")
        score_n = F.col("n_items") * F.col("score_n")
    else:
        items, sales = F.col("n_items"), F.col("price_sum")
        score_sum, score_n = F.col("score_sum"), F.col("score_n")
    per_month = per_order_seller.groupBy("sales_month", "seller_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum(items).cast("bigint").alias("items_count"),
        F.sum(sales).alias("gross_sales"),
        F.sum(score_sum).alias("score_sum"),
        F.sum(score_n).alias("score_n"),
    )
    # Sellers listed more than once with one state repeat their items, as a join of the rows would.
    sellers = t["sellers"].groupBy("seller_id", "seller_state").agg(F.count(F.lit(1)).alias("listed"))
    return per_month.join(sellers, "seller_id").select(
        "sales_month", "seller_id", "seller_state", "orders_count",
        (F.col("items_count") * F.col("listed")).alias("items_count"),
        (F.col("gross_sales") * F.col("listed")).cast(MONEY).alias("gross_sales"),
        ratio(F.col("score_sum"), F.col("score_n")).alias("avg_review_score"),
    )


def geo_sales_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Orders and payment totals per customer state, city and purchase month; NULL is a group."""
    orders = purchased_orders(t["shop_orders"]).join(payments_by_order(t["order_payments"]), "order_id", "left")
    customers = t["customers"].select("customer_id", "customer_state", "customer_city")
    return (
        customers.join(orders, "customer_id")
        .groupBy("customer_state", "customer_city", month_start("purchased_at").alias("sales_month"))
        .agg(
            F.count("order_id").alias("orders_count"),
            F.coalesce(F.sum("pay_total"), F.lit(0)).cast(MONEY).alias("total_payment_value"),
        )
    )


def _tables(spark: SparkSession, base_path: str, names: list[str]) -> dict[str, DataFrame]:
    return read_tables(spark, base_path, names)


SALES_INPUTS = ["shop_orders", "order_items", "products", "category_translation"]
SEGMENT_INPUTS = ["customers", "shop_orders", "order_payments", "order_reviews"]
SELLER_INPUTS = ["sellers", "order_items", "shop_orders", "order_reviews"]
GEO_INPUTS = ["customers", "shop_orders", "order_payments"]


def refresh_sales_by_category_monthly(spark: SparkSession, base_path: str) -> DataFrame:
    """Recompute the monthly sales-by-category view and publish it as a new snapshot."""
    view = sales_by_category_monthly(_tables(spark, base_path, SALES_INPUTS))
    return storage.publish(spark, view, "sales_by_category_monthly", key=SALES_KEY)


def refresh_customer_segments(spark: SparkSession, base_path: str) -> DataFrame:
    """Recompute the customer segment view (source fan-out kept) and publish a new snapshot."""
    view = customer_segments(_tables(spark, base_path, SEGMENT_INPUTS), fanout=True)
    return storage.publish(spark, view, "customer_segments", key=SEGMENTS_KEY)


def refresh_seller_performance_monthly(spark: SparkSession, base_path: str) -> DataFrame:
    """Recompute the monthly seller view (per-review repetition kept) and publish a new snapshot."""
    view = seller_performance_monthly(_tables(spark, base_path, SELLER_INPUTS), fanout=True)
    return storage.publish(spark, view, "seller_performance_monthly", key=SELLER_KEY)


def refresh_geo_sales_summary(spark: SparkSession, base_path: str) -> DataFrame:
    """Recompute the geographic sales view and publish a new snapshot; NULL key parts compare equal."""
    view = geo_sales_summary(_tables(spark, base_path, GEO_INPUTS))
    return storage.publish(spark, view, "geo_sales_summary", key=GEO_KEY, null_safe_key=True)


def customer_segments_no_fanout(spark: SparkSession, base_path: str) -> DataFrame:
    """The customer segment view with each payment and review counted once per order."""
    return customer_segments(_tables(spark, base_path, SEGMENT_INPUTS), fanout=False).drop(
        "customer_unique_id", "customer_state"
    )


def seller_performance_no_fanout(spark: SparkSession, base_path: str) -> DataFrame:
    """The monthly seller view with each item and review counted once."""
    return seller_performance_monthly(_tables(spark, base_path, SELLER_INPUTS), fanout=False)


def _numbered(df: DataFrame, *order: F.Column) -> DataFrame:
    """Number rows from 1 in the given total order.

    The sort is a distributed range sort; positions come from per-partition
    counts, so no single task holds the whole view.
    """
    return global_position(df, list(order), "position")


def sales_dashboard(spark: SparkSession, base_path: str) -> DataFrame:
    """The sales view numbered newest month first, biggest sales first, then category name."""
    view = sales_by_category_monthly(_tables(spark, base_path, SALES_INPUTS))
    out = _numbered(view, F.col("sales_month").desc(), F.col("gross_sales").desc(), F.col("category_name").asc())
    return out.select("position", *view.columns)


def segments_dashboard(spark: SparkSession, base_path: str) -> DataFrame:
    """The customer segment view numbered by total payment value, highest first."""
    view = customer_segments(_tables(spark, base_path, SEGMENT_INPUTS), fanout=True)
    out = _numbered(view, F.col("total_payment_value").desc(), F.col("customer_id").asc())
    return out.select("position", *view.columns)



# Reference SQL (DuckDB dialect, tables registered under their names) stating what
# each view returns, written from the literal joins so the tests can check the
# fan-out multipliers used above.
_PURCHASED = r"""
  CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END"""

SALES_BY_CATEGORY_MONTHLY_SQL = f"""
WITH o AS (SELECT order_id, {_PURCHASED} AS purchased_at FROM shop_orders)
SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS sales_month,
       COALESCE(ct.product_category_name_english, 'unknown') AS category_name,
       COUNT(DISTINCT i.order_id) AS orders_count,
       COUNT(*) AS items_count,
       CAST(SUM(i.price) AS DECIMAL(22,2)) AS gross_sales,
       CAST(SUM(i.freight_value) AS DECIMAL(22,2)) AS freight_total,
       CAST(SUM(i.price + i.freight_value) AS DECIMAL(23,2)) AS total_value
FROM o JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation ct ON ct.product_category_name = p.product_category_name
WHERE o.purchased_at IS NOT NULL
GROUP BY 1, 2
"""

SALES_DASHBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sales_month DESC, gross_sales DESC, category_name) AS INTEGER) AS position, *
FROM ({SALES_BY_CATEGORY_MONTHLY_SQL})
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH ov AS (SELECT order_id, customer_id, {_PURCHASED} AS purchased_at FROM shop_orders),
g AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_state,
         COUNT(DISTINCT ov.order_id) AS orders_count,
         CAST(COALESCE(SUM(p.payment_value), 0) AS DECIMAL(22,2)) AS total_payment_value,
         MIN(ov.purchased_at) AS first_order_at, MAX(ov.purchased_at) AS last_order_at,
         AVG(r.review_score) AS avg_review_score
  FROM customers c
  LEFT JOIN ov ON ov.customer_id = c.customer_id AND ov.purchased_at IS NOT NULL
  LEFT JOIN order_payments p ON p.order_id = ov.order_id
  LEFT JOIN order_reviews r ON r.order_id = ov.order_id
  GROUP BY c.customer_id, c.customer_unique_id, c.customer_state)
SELECT *, CASE WHEN total_payment_value >= 1000 THEN 'high_value'
               WHEN orders_count >= 3 THEN 'repeat_customer' ELSE 'standard' END AS customer_segment
FROM g
"""

SEGMENTS_DASHBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_payment_value DESC, customer_id) AS INTEGER) AS position, *
FROM ({CUSTOMER_SEGMENTS_SQL})
"""

CUSTOMER_SEGMENTS_NO_FANOUT_SQL = f"""
WITH ov AS (SELECT order_id, customer_id, {_PURCHASED} AS purchased_at FROM shop_orders),
o AS (SELECT * FROM ov WHERE purchased_at IS NOT NULL),
pay AS (SELECT o.customer_id, SUM(p.payment_value) AS paid
        FROM o JOIN order_payments p ON p.order_id = o.order_id GROUP BY 1),
rev AS (SELECT o.customer_id, AVG(r.review_score) AS score
        FROM o JOIN order_reviews r ON r.order_id = o.order_id GROUP BY 1),
ord AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n, MIN(purchased_at) AS f, MAX(purchased_at) AS l
        FROM o GROUP BY 1),
g AS (
  SELECT c.customer_id, COALESCE(ord.n, 0) AS orders_count,
         CAST(COALESCE(pay.paid, 0) AS DECIMAL(22,2)) AS total_payment_value,
         ord.f AS first_order_at, ord.l AS last_order_at, rev.score AS avg_review_score
  FROM customers c LEFT JOIN ord USING (customer_id) LEFT JOIN pay USING (customer_id)
  LEFT JOIN rev USING (customer_id))
SELECT *, CASE WHEN total_payment_value >= 1000 THEN 'high_value'
               WHEN orders_count >= 3 THEN 'repeat_customer' ELSE 'standard' END AS customer_segment
FROM g
"""

SELLER_PERFORMANCE_MONTHLY_SQL = f"""
WITH ov AS (SELECT order_id, {_PURCHASED} AS purchased_at FROM shop_orders)
SELECT CAST(date_trunc('month', ov.purchased_at) AS DATE) AS sales_month,
       s.seller_id, s.seller_state,
       COUNT(DISTINCT i.order_id) AS orders_count,
       COUNT(*) AS items_count,
       CAST(SUM(i.price) AS DECIMAL(22,2)) AS gross_sales,
       AVG(r.review_score) AS avg_review_score
FROM sellers s
JOIN order_items i ON i.seller_id = s.seller_id
JOIN ov ON ov.order_id = i.order_id
LEFT JOIN order_reviews r ON r.order_id = i.order_id
WHERE ov.purchased_at IS NOT NULL
GROUP BY 1, 2, 3
"""

SELLER_PERFORMANCE_NO_FANOUT_SQL = f"""
WITH ov AS (SELECT order_id, {_PURCHASED} AS purchased_at FROM shop_orders),
base AS (
  SELECT CAST(date_trunc('month', ov.purchased_at) AS DATE) AS sales_month,
         s.seller_id, s.seller_state, i.order_id, i.price
  FROM sellers s JOIN order_items i ON i.seller_id = s.seller_id
  JOIN ov ON ov.order_id = i.order_id
  WHERE ov.purchased_at IS NOT NULL),
g AS (SELECT sales_month, seller_id, seller_state, COUNT(DISTINCT order_id) AS orders_count,
             COUNT(*) AS items_count, CAST(SUM(price) AS DECIMAL(22,2)) AS gross_sales
      FROM base GROUP BY 1, 2, 3),
ro AS (SELECT DISTINCT sales_month, seller_id, order_id FROM base),
rs AS (SELECT ro.sales_month, ro.seller_id, AVG(r.review_score) AS avg_review_score
       FROM ro JOIN order_reviews r ON r.order_id = ro.order_id GROUP BY 1, 2)
SELECT g.*, rs.avg_review_score FROM g LEFT JOIN rs USING (sales_month, seller_id)
"""

GEO_SALES_SUMMARY_SQL = f"""
WITH ov AS (SELECT order_id, customer_id, {_PURCHASED} AS purchased_at FROM shop_orders)
SELECT c.customer_state, c.customer_city,
       CAST(date_trunc('month', ov.purchased_at) AS DATE) AS sales_month,
       COUNT(DISTINCT ov.order_id) AS orders_count,
       CAST(COALESCE(SUM(p.payment_value), 0) AS DECIMAL(22,2)) AS total_payment_value
FROM customers c JOIN ov ON ov.customer_id = c.customer_id
LEFT JOIN order_payments p ON p.order_id = ov.order_id
WHERE ov.purchased_at IS NOT NULL
GROUP BY 1, 2, 3
"""
