"""Delivered CSV exports against the tables that they were made from."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from souk.plans.load import load_from_csv, load_model, merge_csv_delivery
from souk.sources import exports, storage
from souk.sources.tables import MODEL_TABLES, read_table, read_tables

FIRST, LATER = (datetime(2024, m, 1, tzinfo=timezone.utc) for m in (4, 5))

#: A made-up export with every oddity that the format allows, and one number that doesn't convert.
FILE = (
    "\ufeffreview_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
    'r1,o1,5,"","Good, ""really"" good\nyes\n",2023-01-01 00:00:00,\n'
    'r2,o1,5.0,NA,"NA",2023-13-01 00:00:00,NULL\n'
    'r2,o1,R$ 10, x ," \x1d0\x1e\x1f ",NaT,\n'
    'r2,o1,R$ 10, x ," \x1d0\x1e\x1f ",NaT,\n'
)


def test_records_keep_their_text(spark):
    files = spark.createDataFrame([(1, "order_reviews", FILE), (2, "sellers", ""), (3, "sellers", None)], "file_id long, table_name string, content string")
    got = [(list(r.fields), r.bad) for r in exports.csv_records(files).withColumn("bad", exports.bad_columns()).collect()]
    odd = (["r2", "o1", "R$ 10", " x ", " \x1d0\x1e\x1f ", "NaT", None], ["review_creation_date", "review_score"])
    assert got == [
        (["r1", "o1", "5", "", 'Good, "really" good\nyes\n', "2023-01-01 00:00:00", None], []),
        (["r2", "o1", "5.0", None, "NA", "2023-13-01 00:00:00", None], ["review_creation_date"]),
        odd, odd,
    ]


def test_records_equal_the_tables(spark, data_dir):
    records = exports.csv_records(spark.read.parquet(f"{data_dir}/csv_exports.parquet")).withColumn("bad", exports.bad_columns())
    read = records.where(~F.exists("bad", lambda c: ~c.rlike("(_at|_date|_timestamp)$"))).checkpoint()
    for name in MODEL_TABLES:
        want = read_table(spark, data_dir, name).drop(*exports.UNDELIVERED)
        got = exports.delivered_rows(read, name).drop(*exports.UNDELIVERED)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0, name
    # The records that no table has all hold one number that doesn't convert.
    assert records.count() - read.count() > 0


def _rows(spark, root, name, *without):
    table = storage.read_current(spark, root, name)
    return table.select(sorted(c for c in table.columns if not c.endswith("_sk") and c not in ("created_at", "updated_at", *without)))


def test_csv_and_parquet_load_the_same_model_and_merging_completes_it(spark, small_dir, tmp_path):
    t = read_tables(spark, small_dir, MODEL_TABLES)
    # Specifications and photos are not delivered, and their defaults break no rule.
    t["products"] = t["products"].withColumn("specifications", F.lit(None).cast("string")).withColumn("photo_urls", F.lit(None).cast("array<string>"))
    t["shop_orders"] = t["shop_orders"].withColumn("lifecycle", F.lit(None).cast("string"))
    whole, csv, merged = (str(tmp_path / n) for n in ("whole", "csv", "merged"))
    load_model(spark, t, FIRST, whole)
    report = load_from_csv(spark, small_dir, FIRST, csv)
    assert report.where("size(bad_columns) > 0").count() > 0

    part = dict(t, shop_orders=t["shop_orders"].where("order_purchase_timestamp < '2023-01-01'"))
    part["sellers"] = t["sellers"].withColumn("seller_city", F.lit("elsewhere"))
    load_model(spark, part, FIRST, merged)
    before = storage.read_current(spark, merged, "shop_orders").select("order_id", "order_sk", "created_at", "updated_at")
    counts = {r.table_name: r for r in merge_csv_delivery(spark, small_dir, LATER, merged).collect()}
    assert counts["shop_orders"].inserted > 0 and counts["order_items"].inserted > 0
    assert counts["sellers"].updated == storage.read_current(spark, merged, "sellers").count()
    after = storage.read_current(spark, merged, "shop_orders")
    assert before.exceptAll(after.select(before.columns)).count() == 0
    for name in MODEL_TABLES[:-1]:
        want = _rows(spark, whole, name).distinct()
        for root in (csv, merged):
            got = _rows(spark, root, name).distinct()
            assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0, (name, root)

    again = merge_csv_delivery(spark, small_dir, datetime(2024, 6, 1, tzinfo=timezone.utc), merged).collect()
    assert all(r.inserted == r.updated == 0 for r in again)
