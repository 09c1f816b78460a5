"""Structured Streaming over the order status change feed.

The feed is read incrementally with its declared schema. Redelivered copies
(same change_id, identical row) are dropped. A change counts however late it
arrives, so the stream keeps the ids it has seen. In update mode each
micro-batch carries the full new value of every key it changed; ``foreachBatch``
appends those rows, tagged with the batch id, as one committed version of a
batch log, so a batch costs its own size and never rewrites the result. The
result is the row of each key's latest batch. A batch replayed after a
failure carries the same id and the same rows, so it changes nothing.

Readers who need settled figures take the final daily counts: a day is emitted
once no change of it can be on its way any more, and emitted again, marked as a
correction, should one arrive even later.

Beside each log, under the output root, lies the query's checkpoint, which lets
a run in another session resume where the last one stopped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources import storage
from souk.sources.tables import schema_of, table_path

#: Changes arrive at most this many days after they happened, as a rule.
LATENESS_DAYS = 10
DAILY_KEY = ["change_date", "order_status"]


def read_change_feed(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path``, one file or a folder of part files, as a stream."""
    reader = spark.readStream.schema(schema_of("order_changes"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern, the path may name a single file; a plain stream path must be a folder.
    return reader.parquet(re.sub(r"\.(\w+)$", r"[.]\1", path))


def _run_id(name: str, source: str) -> str:
    return f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def append_batches(spark: SparkSession, root: str, name: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch, tagged ``_batch``, to the log of ``name``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        log = f"{name}_log"
        storage.commit(spark, root, {log: storage.write_version(rows, root, log)})

    return apply


def latest_by_key(spark: SparkSession, root: str, name: str, key: list[str]) -> DataFrame | None:
    """Each key's row from the latest batch in the log of ``name``; None before the first batch."""
    versions = storage.committed_versions(spark, root, f"{name}_log")
    if not versions:
        return None
    log = spark.read.parquet(*[storage.version_path(root, f"{name}_log", v) for v in versions])
    values = [c for c in log.columns if c not in key and c != "_batch"]
    return log.groupBy(*key).agg(F.max_by(F.struct(*values), "_batch").alias("_v")).select(*key, "_v.*")


def append_final_counts(spark: SparkSession, root: str, name: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that also emits the daily counts that have become final.

    They are appended to the log of ``<name>_final``: each day once, when changes of a day more than
    ``LATENESS_DAYS`` later have arrived, and again with ``correction`` set if its count changes after
    that. What was emitted before decides what is new, so a replayed batch emits nothing twice. Both
    sides hold one row for each day and status.
    """
    append = append_batches(spark, root, name)
    emit = append_batches(spark, root, f"{name}_final")

    def apply(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        counts = latest_by_key(spark, root, name, DAILY_KEY)
        newest = counts.agg(F.max("change_date")).first()[0]
        final = counts.where(F.date_add("change_date", LATENESS_DAYS) < F.lit(newest))
        emitted = latest_by_key(spark, root, f"{name}_final", DAILY_KEY)
        if emitted is None:
            emit(final.withColumn("correction", F.lit(False)), batch_id)
            return
        before = emitted.select(*[F.col(k).alias(f"emitted_{k}") for k in DAILY_KEY], F.col("changes").alias("emitted"))
        same_key = [F.col(k).eqNullSafe(F.col(f"emitted_{k}")) for k in DAILY_KEY]
        new = final.join(before, same_key, "left").where(~F.col("changes").eqNullSafe(F.col("emitted")))
        emit(new.select(*final.columns, F.col("emitted").isNotNull().alias("correction")), batch_id)

    return apply


def final_daily_counts(spark: SparkSession, base_path: str) -> DataFrame | None:
    """The daily counts emitted as final by the stream over the feed of ``base_path``, with their corrections applied."""
    run = _run_id("daily_status_counts", table_path(base_path, "order_changes"))
    return latest_by_key(spark, storage.storage_root(spark), f"{run}_final", DAILY_KEY)


def _run(stream: DataFrame, spark: SparkSession, name: str, source: str, key: list[str], sink=append_batches) -> DataFrame:
    root = storage.storage_root(spark)
    run = _run_id(name, source)
    checkpoint = f"{root}/_streams/{run}"
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink(spark, root, run))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = latest_by_key(spark, root, run, key)
    if current is None:
        raise RuntimeError(f"stream {name} produced no table")
    return current


def current_status_stream(changes: DataFrame) -> DataFrame:
    """Streaming current status per order: the change with the greatest (changed_at, change_id)."""
    return changes.dropDuplicates(["change_id"]).groupBy("order_id").agg(
        F.max(F.struct("changed_at", "change_id", "order_status")).alias("w"),
        F.count(F.lit(1)).alias("changes"),
    ).select("order_id", "w.order_status", "w.changed_at", "w.change_id", "changes")


def daily_counts_stream(changes: DataFrame) -> DataFrame:
    """Streaming count of distinct changes per event day and status."""
    distinct = changes.dropDuplicates(["change_id"])
    return distinct.groupBy(F.to_date("changed_at").alias("change_date"), "order_status").agg(
        F.count(F.lit(1)).alias("changes")
    )


def stream_order_status(spark: SparkSession, base_path: str) -> DataFrame:
    """Run the current-status stream over the feed of ``base_path`` and return the keyed table."""
    source = table_path(base_path, "order_changes")
    feed = read_change_feed(spark, source)
    return _run(current_status_stream(feed), spark, "order_status", source, ["order_id"])


def stream_daily_status_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Run the daily status-count stream over the feed of ``base_path`` and return the keyed table."""
    source = table_path(base_path, "order_changes")
    feed = read_change_feed(spark, source)
    return _run(daily_counts_stream(feed), spark, "daily_status_counts", source, DAILY_KEY, append_final_counts)


# Reference SQL (DuckDB dialect) for the final tables.
STREAM_ORDER_STATUS_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_changes)
SELECT order_id, arg_max(order_status, (changed_at, change_id)) AS order_status,
       MAX(changed_at) AS changed_at, arg_max(change_id, (changed_at, change_id)) AS change_id,
       COUNT(*) AS changes
FROM c GROUP BY 1
"""

STREAM_DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(changed_at AS DATE) AS change_date, order_status, COUNT(DISTINCT change_id) AS changes
FROM order_changes GROUP BY 1, 2
"""
