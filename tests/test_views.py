from souk.plans import views
from tests.compare import assert_matches_sql


def test_sales_by_category_monthly(spark, data_dir, duck):
    df = views.refresh_sales_by_category_monthly(spark, data_dir)
    assert_matches_sql(df, duck, views.SALES_BY_CATEGORY_MONTHLY_SQL)


def test_sales_dashboard_positions(spark, data_dir, duck):
    df = views.sales_dashboard(spark, data_dir).orderBy("position")
    assert_matches_sql(df, duck, views.SALES_DASHBOARD_SQL + " ORDER BY position", ordered=True)


def test_customer_segments_keep_fanout(spark, data_dir, duck):
    df = views.refresh_customer_segments(spark, data_dir)
    assert_matches_sql(df, duck, views.CUSTOMER_SEGMENTS_SQL)


def test_segments_dashboard(spark, data_dir, duck):
    df = views.segments_dashboard(spark, data_dir).orderBy("position")
    assert_matches_sql(df, duck, views.SEGMENTS_DASHBOARD_SQL + " ORDER BY position", ordered=True)


def test_customer_segments_no_fanout(spark, data_dir, duck):
    df = views.customer_segments_no_fanout(spark, data_dir)
    assert_matches_sql(df, duck, views.CUSTOMER_SEGMENTS_NO_FANOUT_SQL)


def test_seller_performance(spark, data_dir, duck):
    df = views.refresh_seller_performance_monthly(spark, data_dir)
    assert_matches_sql(df, duck, views.SELLER_PERFORMANCE_MONTHLY_SQL)


def test_seller_performance_no_fanout(spark, data_dir, duck):
    df = views.seller_performance_no_fanout(spark, data_dir)
    assert_matches_sql(df, duck, views.SELLER_PERFORMANCE_NO_FANOUT_SQL)


def test_geo_sales_summary(spark, data_dir, duck):
    df = views.refresh_geo_sales_summary(spark, data_dir)
    assert_matches_sql(df, duck, views.GEO_SALES_SUMMARY_SQL)
