import shutil

from souk.streaming import changes as ST
from tests.compare import assert_matches_sql


def test_current_status_stream(spark, data_dir, duck):
    assert_matches_sql(ST.stream_order_status(spark, data_dir), duck, ST.STREAM_ORDER_STATUS_SQL)


def test_daily_counts_stream(spark, data_dir, duck):
    assert_matches_sql(ST.stream_daily_status_counts(spark, data_dir), duck, ST.STREAM_DAILY_STATUS_COUNTS_SQL)
    settled = f"""SELECT *, FALSE AS correction FROM ({ST.STREAM_DAILY_STATUS_COUNTS_SQL})
                  WHERE change_date + 10 < (SELECT max(CAST(changed_at AS DATE)) FROM order_changes)"""
    assert_matches_sql(ST.final_daily_counts(spark, data_dir), duck, settled)


def test_days_are_final_once_and_corrected_when_late_changes_arrive(spark, tmp_path):
    from datetime import date

    from souk.sources import storage

    # Counts made up for the test.
    root, day = str(tmp_path), lambda n: date(2023, 5, n)
    sink = ST.append_final_counts(spark, root, "d")
    batch = lambda *rows: spark.createDataFrame(list(rows), "change_date date, order_status string, changes bigint")
    batches = [
        batch((day(1), "shipped", 2), (day(5), "shipped", 1)),
        batch((day(12), "shipped", 4), (day(5), "shipped", 3)),
        batch((day(16), None, 1), (day(1), "shipped", 3)),
    ]
    for number, rows in [*enumerate(batches), (2, batches[2])]:
        sink(rows, number)
    versions = storage.committed_versions(spark, root, "d_final_log")
    logs = [spark.read.parquet(storage.version_path(root, "d_final_log", v)).drop("_batch").collect() for v in versions]
    assert [sorted(tuple(r) for r in log) for log in logs] == [
        [], [(day(1), "shipped", 2, False)], [(day(1), "shipped", 3, True), (day(5), "shipped", 3, False)], []]


def test_stream_resumes_without_double_counting(spark, data_dir, duck, tmp_path):
    """Feed the changes in two drops; the second run resumes from the checkpoint."""
    from pyspark.sql import functions as F

    feed = tmp_path / "feed"
    changes = spark.read.parquet(f"{data_dir}/order_changes.parquet")
    # The feed arrives in received_at order: split it there, and redeliver copies of the first drop.
    cut = changes.orderBy("received_at").select("received_at").collect()[changes.count() // 2][0]
    first = changes.where(F.col("received_at") <= F.lit(cut))
    second = changes.where(F.col("received_at") > F.lit(cut)).unionByName(first.orderBy("change_id").limit(50))
    first.write.parquet(str(feed / "part1"))
    root = str(tmp_path / "ckpt")
    before = spark.conf.get("souk.storage.root")
    spark.conf.set("souk.storage.root", str(tmp_path / "out"))
    try:
        stream = ST.current_status_stream(
            spark.readStream.schema(ST.schema_of("order_changes")).option("recursiveFileLookup", "true").parquet(str(feed)))
        q = (stream.writeStream.outputMode("update").foreachBatch(ST.append_batches(spark, str(tmp_path / "out"), "s"))
             .option("checkpointLocation", root).trigger(availableNow=True).start())
        q.awaitTermination()
        second.write.parquet(str(feed / "part2"))
        q = (stream.writeStream.outputMode("update").foreachBatch(ST.append_batches(spark, str(tmp_path / "out"), "s"))
             .option("checkpointLocation", root).trigger(availableNow=True).start())
        q.awaitTermination()
        from souk.sources import storage

        result = ST.latest_by_key(spark, str(tmp_path / "out"), "s", ["order_id"])
        assert_matches_sql(result, duck, ST.STREAM_ORDER_STATUS_SQL)
    finally:
        spark.conf.set("souk.storage.root", before)
        shutil.rmtree(feed, ignore_errors=True)


def test_replayed_batch_changes_nothing(spark, data_dir, tmp_path):
    """A batch written again under the same id, as after a failure, leaves the result as it was."""
    from pyspark.sql import functions as F

    root = str(tmp_path / "out")
    changes = spark.read.parquet(f"{data_dir}/order_changes.parquet")
    first = changes.groupBy("order_id").agg(F.max("change_id").alias("change_id"))
    second = first.where(F.col("order_id") < "8").withColumn("change_id", F.col("change_id") + 1)
    append = ST.append_batches(spark, root, "t")
    append(first, 0)
    append(second, 1)
    before = sorted(ST.latest_by_key(spark, root, "t", ["order_id"]).collect())
    append(second, 1)
    after = sorted(ST.latest_by_key(spark, root, "t", ["order_id"]).collect())
    assert before == after
    want = {r.order_id: r.change_id + (1 if r.order_id < "8" else 0) for r in first.collect()}
    assert {r.order_id: r.change_id for r in after} == want


def test_feed_of_part_files_grows(spark, data_dir, duck, tmp_path):
    """A feed folder read twice gives every change, also those delivered long after later ones."""
    from pyspark.sql import functions as F

    changes = spark.read.parquet(f"{data_dir}/order_changes.parquet")
    feed = f"{tmp_path}/order_changes.parquet"
    late = F.pmod(F.xxhash64("change_id"), F.lit(3)) == 0
    changes.where(~late).repartition(3).write.parquet(feed)
    ST.stream_order_status(spark, str(tmp_path))
    ST.stream_daily_status_counts(spark, str(tmp_path))
    changes.where(late).write.mode("append").parquet(feed)
    assert_matches_sql(ST.stream_order_status(spark, str(tmp_path)), duck, ST.STREAM_ORDER_STATUS_SQL)
    assert_matches_sql(ST.stream_daily_status_counts(spark, str(tmp_path)), duck, ST.STREAM_DAILY_STATUS_COUNTS_SQL)
