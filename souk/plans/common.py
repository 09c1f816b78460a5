"""Building blocks shared by the views and documents.

Items, payments and reviews are three independent children of an order.
Joining two of them side by side multiplies rows, so the jobs aggregate each
child to one row per order first and carry the counts needed to reproduce a
fan-out exactly where a definition asks for it. That keeps every join one
row per order on the order side, whatever the number of children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.times import parse_ts

MONEY = "decimal(22,2)"


def purchased_orders(orders: DataFrame, *extra: str) -> DataFrame:
    """Orders whose purchase time parses: order_id, customer_id, purchased_at and ``extra`` columns."""
    return orders.select(
        "order_id",
        "customer_id",
        parse_ts("order_purchase_timestamp").alias("purchased_at"),
        *extra,
    ).where(F.col("purchased_at").isNotNull())


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Per order: payment rows and their value total."""
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("pay_rows"), F.sum("payment_value").alias("pay_total"))
    )


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, and the sum and count of their non-null scores."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.sum(F.col("review_score").cast("bigint")).alias("score_sum"),
            F.count("review_score").alias("score_n"),
        )
    )


def at_least_one(c: str) -> F.Column:
    """A child count as a join multiplier: a missing child still yields one joined row."""
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1))


def ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def parsed_time_sql(c: str) -> str:
    """DuckDB counterpart of :func:`souk.functions.times.parse_ts`, for reference SQL."""
    return (
        rf"(CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        rf"THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END)"
    )


def json_kind_sql(c: str) -> str:
    """DuckDB counterpart of :func:`souk.functions.json.json_kind`, for reference SQL."""
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN NOT json_valid({c}) THEN 'invalid' "
        f"ELSE CASE json_type({c}::JSON) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' "
        f"WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' "
        f"ELSE 'number' END END)"
    )


def reasons_sql(pairs: list[tuple[str, str]]) -> str:
    """DuckDB list of rule names whose SQL condition is true, sorted and distinct."""
    items = ", ".join(f"CASE WHEN COALESCE({cond}, FALSE) THEN '{name}' END" for name, cond in pairs)
    return f"list_sort(list_distinct(list_filter([{items}], lambda x: x IS NOT NULL)))"
