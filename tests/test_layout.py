from datetime import datetime

import pytest
from pyspark.sql import functions as F

from souk.functions.times import parse_ts
from souk.plans import layout as L
from souk.sources import storage
from souk.sources.tables import read_table
from tests.compare import assert_matches_sql, explain_text

CASES = [
    (L.clean_geolocation, L.CLEAN_GEOLOCATION_SQL),
    (L.clean_geolocation_by_city, L.CLEAN_GEOLOCATION_BY_CITY_SQL),
    (L.attach_geolocation, L.ATTACH_GEOLOCATION_SQL),
    (L.write_orders_by_month, L.WRITE_ORDERS_BY_MONTH_SQL),
    (L.label_hot_cold_orders, L.LABEL_HOT_COLD_ORDERS_SQL),
    (L.write_items_clustered, L.WRITE_ITEMS_CLUSTERED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layout_matches_reference(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES[:3], ids=["geo", "geo_city", "attach"])
def test_geolocation_on_odd_rows(spark, odd_dir, duck_odd, query, sql):
    assert_matches_sql(query(spark, odd_dir), duck_odd, sql)


def test_rounded_mean_half_up(spark):
    df = spark.createDataFrame([(15, 10), (-15, 10), (14, 10), (-25, 10)], "s long, c long")
    got = [r.v for r in df.select(L.rounded_mean("s", "c", 0, "decimal(10,0)").alias("v")).collect()]
    assert [int(v) for v in got] == [2, -2, 1, -3]


def test_period_partitions_prune(spark, data_dir, tmp_path):
    path = str(tmp_path / "orders_by_month")
    counts = L.write_orders_by_month(spark, data_dir, path=path)
    assert counts.agg(F.sum("orders")).first()[0] == spark.read.parquet(f"{data_dir}/shop_orders.parquet").count()
    df = L.read_orders_in_period(spark, path, datetime(2022, 3, 1), datetime(2022, 5, 1))
    plan = explain_text(df)
    assert "PartitionFilters: [period" in plan and "2022-03,2022-04" in plan
    # Rewriting the same periods replaces them in place.
    again = L.write_orders_by_month(spark, data_dir, path=path)
    assert sorted(again.collect()) == sorted(counts.collect())


def test_products_sharded(spark, data_dir):
    out = L.write_products_sharded(spark, data_dir)
    assert out.count() == spark.read.parquet(f"{data_dir}/products.parquet").count()
    assert out.where((F.col("bucket") < 0) | (F.col("bucket") > 15)).count() == 0
    again = L.write_products_sharded(spark, data_dir)
    assert sorted(again.collect()) == sorted(out.collect())
    sizes = [r["count"] for r in out.groupBy("bucket").count().collect()]
    assert max(sizes) < 3 * (sum(sizes) / 16)


def test_sellers_sharded(spark, odd_dir):
    from souk.plans.documents import seller_documents
    from souk.sources import storage
    from souk.sources.tables import read_tables

    t = read_tables(spark, odd_dir)
    out = L.write_sellers_sharded(spark, odd_dir)
    assert sorted(map(str, out.select("seller_id", "shard_state").collect())) == sorted(
        map(str, t["sellers"].select("seller_id", F.col("seller_state").alias("shard_state")).collect()))
    assert out.where(~F.col("bucket").between(0, 15)).isEmpty()
    docs = seller_documents(t).drop("updated_at")
    stored = storage.read_current(spark, storage.storage_root(spark), "sellers_sharded").select(docs.columns)
    assert stored.exceptAll(docs).isEmpty() and docs.exceptAll(stored).isEmpty()


def test_hot_month_is_written_by_several_tasks(spark, tmp_path):
    # Orders made up for the test: every one purchased in the same month.
    from souk.sources.tables import schema_of

    rows = [
        (f"o{i:05d}", f"c{i:05d}", "delivered", f"2022-01-{1 + i % 28:02d} 10:00:00", None, None, None, None, None)
        for i in range(4000)
    ]
    raw = tmp_path / "raw"
    spark.createDataFrame(rows, schema_of("shop_orders")).repartition(4).write.parquet(str(raw / "shop_orders.parquet"))
    out = tmp_path / "by_month"
    # AQE would merge these small range partitions into one; large ones it keeps apart.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        report = L.write_orders_by_month(spark, str(raw), path=str(out))
    finally:
        spark.conf.set(key, before)
    assert [(r.period, r.orders) for r in report.collect()] == [("2022-01", 4000)]
    files = [p for p in (out / "period=2022-01").iterdir() if p.name.endswith(".parquet")]
    assert len(files) > 1
    assert spark.read.parquet(str(out)).count() == 4000


def test_shipping_routes(spark, odd_dir, duck_odd):
    # Mean coordinates are exact here and floating point in the SQL, which moves points by centimetres.
    routes = L.shipping_routes(spark, odd_dir).withColumn("avg_distance_km", F.round("avg_distance_km", 2))
    rounded = f"SELECT * REPLACE (round(avg_distance_km, 2) AS avg_distance_km) FROM ({L.SHIPPING_ROUTES_SQL})"
    assert_matches_sql(routes, duck_odd, rounded)
    sellers = storage.read_current(spark, storage.storage_root(spark), "sellers_located")
    assert sellers.count() == read_table(spark, odd_dir, "sellers").count()


def test_a_period_reads_only_its_months(spark, data_dir):
    got = L.orders_in_month_partitions(spark, data_dir)
    at = parse_ts("order_purchase_timestamp")
    want = read_table(spark, data_dir, "shop_orders").where((at >= "2022-11-15") & (at < "2023-01-01"))
    assert sorted(r.order_id for r in got.collect()) == sorted(r.order_id for r in want.collect())
    files = storage.read_current(spark, storage.storage_root(spark), "month_partition_files").collect()
    assert {f.file_path.split("period=")[1][:7] for f in files} == {"2022-11", "2022-12"}
