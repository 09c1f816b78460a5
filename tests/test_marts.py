import pytest

from souk.plans import marts
from tests.compare import assert_matches_sql, explain_text

CASES = [
    (marts.orders_by_month, marts.ORDERS_BY_MONTH_SQL, True),
    (marts.customers_by_state, marts.CUSTOMERS_BY_STATE_SQL, True),
    (marts.sellers_by_state, marts.SELLERS_BY_STATE_SQL, True),
    (marts.orders_by_customer_state, marts.ORDERS_BY_CUSTOMER_STATE_SQL, True),
    (marts.delivery_status_counts, marts.DELIVERY_STATUS_COUNTS_SQL, False),
    (marts.delivery_lead_time, marts.DELIVERY_LEAD_TIME_SQL, False),
    (marts.delivery_on_time_rate, marts.DELIVERY_ON_TIME_RATE_SQL, False),
    (marts.monthly_growth, marts.MONTHLY_GROWTH_SQL, False),
    (marts.orders_full, marts.ORDERS_FULL_SQL, False),
    (marts.orders_full_translated, marts.ORDERS_FULL_TRANSLATED_SQL, False),
    (marts.order_detail, marts.ORDER_DETAIL_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_reference(spark, data_dir, duck, query, sql, ordered):
    assert_matches_sql(query(spark, data_dir), duck, sql, ordered=ordered)


def test_order_detail_by_id_pushes_filter(spark, data_dir):
    df = marts.order_detail(spark, data_dir, order_id="no-such-order")
    assert df.count() == 0
    plan = explain_text(df)
    # The ID predicate reaches the order, item and payment scans.
    assert plan.count("EqualTo(order_id,no-such-order)") >= 3


def test_wide_row_count_law(spark, data_dir):
    from pyspark.sql import functions as F
    from souk.sources.tables import read_tables

    t = read_tables(spark, data_dir, marts.WIDE_INPUTS)
    def per(name):
        return t[name].groupBy("order_id").agg(F.count(F.lit(1)).alias(name))
    expected = (
        t["shop_orders"].select("order_id")
        .join(per("order_items"), "order_id", "left")
        .join(per("order_payments"), "order_id", "left")
        .join(per("order_reviews"), "order_id", "left")
        .select(F.sum(F.greatest(F.coalesce("order_items", F.lit(0)), F.lit(1))
                      * F.greatest(F.coalesce("order_payments", F.lit(0)), F.lit(1))
                      * F.greatest(F.coalesce("order_reviews", F.lit(0)), F.lit(1)))).first()[0]
    )
    assert marts.orders_full(spark, data_dir).count() == expected
