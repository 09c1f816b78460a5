"""What buyers do over time. A buyer is a person, who may have several customer IDs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.functions.times import month_start, parse_ts
from souk.operators.ranking import level_bounds, level_of
from souk.plans.common import MONEY, parsed_time_sql, payments_by_order
from souk.sources import storage
from souk.sources.tables import read_tables


def purchases(t: dict[str, DataFrame]) -> DataFrame:
    """Each buyer's orders whose purchase time parses: customer_unique_id, order_id and purchased_at."""
    people = t["customers"].select("customer_id", "customer_unique_id").distinct()
    orders = t["shop_orders"].select("customer_id", "order_id", parse_ts("order_purchase_timestamp").alias("purchased_at"))
    bought = orders.where(F.col("purchased_at").isNotNull()).join(people, "customer_id")
    return bought.groupBy("customer_unique_id", "order_id").agg(F.max("purchased_at").alias("purchased_at"))


def repeat_purchase_cohorts(spark: SparkSession, base_path: str) -> DataFrame:
    """Buyers by the month of their first purchase, and how many of them bought in each month since."""
    bought = purchases(read_tables(spark, base_path, ["customers", "shop_orders"]))
    months = bought.select("customer_unique_id", month_start("purchased_at").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    counts = months.withColumn("cohort_month", first).groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


def buyer_rfm_scores(spark: SparkSession, base_path: str, as_of: date = date(2024, 1, 1)) -> DataFrame:
    """Every buyer's recency, number of orders and spend, each with a score from 1 to 5 among all buyers.

    The score is 1 plus the whole part of five times the share of buyers who do worse, so equal values get
    equal scores.
    """
    t = read_tables(spark, base_path, ["customers", "shop_orders", "order_payments"])
    storage.checkpoint_dir(spark)
    buyers = purchases(t).join(payments_by_order(t["order_payments"]), "order_id", "left").groupBy("customer_unique_id").agg(
        F.date_diff(F.lit(as_of), F.max("purchased_at").cast("date")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders_count"),
        F.coalesce(F.sum("pay_total"), F.lit(0)).cast(MONEY).alias("total_paid"),
    ).withColumn("freshness", -F.col("recency_days")).checkpoint()
    scores = {"recency_score": "freshness", "frequency_score": "orders_count", "spend_score": "total_paid"}
    bounds = level_bounds(buyers, list(scores.values()), 5)
    return buyers.select(
        "customer_unique_id", "recency_days", "orders_count", "total_paid",
        *[level_of(measure, bounds[measure]).alias(score) for score, measure in scores.items()],
    )


# Reference SQL (DuckDB dialect).
PURCHASES_SQL = f"""
SELECT customer_unique_id, order_id, max({parsed_time_sql('order_purchase_timestamp')}) AS purchased_at
FROM shop_orders JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) USING (customer_id)
WHERE {parsed_time_sql('order_purchase_timestamp')} IS NOT NULL GROUP BY 1, 2
"""

REPEAT_PURCHASE_COHORTS_SQL = f"""
WITH months AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month FROM ({PURCHASES_SQL})),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM months)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS buyers,
       (SELECT count(*) FROM cohorts f WHERE f.month = f.cohort_month AND f.cohort_month = c.cohort_month) AS cohort_size
FROM cohorts c GROUP BY 1, 2
"""

BUYER_RFM_SCORES_SQL = f"""
WITH paid AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1),
buyers AS (SELECT customer_unique_id, CAST(date_diff('day', CAST(max(purchased_at) AS DATE), DATE '2024-01-01') AS INTEGER) AS recency_days,
                  count(*) AS orders_count, CAST(coalesce(sum(paid), 0) AS DECIMAL(22,2)) AS total_paid
           FROM ({PURCHASES_SQL}) LEFT JOIN paid USING (order_id) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers
"""
