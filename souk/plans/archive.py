"""Moving cold orders, with all that belongs to them, from the live tables into a monthly archive.

The archive grows by one version for each run, partitioned by purchase month; earlier versions are
never written again. The new archive version and the new live tables become current in one commit, after
a check that together they hold the rows that were live before. A run that stops earlier moves nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions.times import month_label, parse_ts
from souk.plans.common import parsed_time_sql
from souk.sources import storage
from souk.sources.tables import read_tables

ARCHIVED = ["shop_orders", "order_items", "order_payments", "order_reviews"]


class ArchiveError(RuntimeError):
    """The archive and the live tables don't hold the rows that they should; nothing is moved."""


def first_hot_month(as_of: datetime, hot_months: int) -> str:
    """The first of the ``hot_months`` calendar months that end with the month of ``as_of``, as yyyy-MM."""
    months = as_of.year * 12 + as_of.month - hot_months
    return f"{months // 12:04d}-{months % 12 + 1:02d}"


def archived_rows(spark: SparkSession, root: str, name: str, live: DataFrame) -> DataFrame:
    """All archived rows of a table, with the ``period`` that they are stored under."""
    paths = [storage.version_path(root, f"{name}_archive", v) for v in storage.committed_versions(spark, root, f"{name}_archive")]
    schema = live.select("*", F.lit("").alias("period")).schema
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p) for p in paths])


def _fingerprint(df: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for the same rows in any order."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def move_cold_orders(spark: SparkSession, t: dict[str, DataFrame], first_hot: str, root: str) -> dict[str, DataFrame]:
    """Archive the orders purchased before the month ``first_hot`` and return the live tables.

    The live tables are those under ``root``, or ``t`` before the first run. The rows of an order ID move
    together, by its latest purchase. Orders whose purchase time doesn't parse stay, and so do rows of
    unknown orders. Orders without an ID are judged one by one.
    """
    storage.checkpoint_dir(spark)
    update = storage.Update(spark, root)
    live = {name: update.current(name) for name in ARCHIVED}
    live = {name: t[name] if df is None else df for name, df in live.items()}
    month = month_label(parse_ts("order_purchase_timestamp"))
    cold = live["shop_orders"].where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max(month).alias("period"))
    cold = cold.where(F.col("period") < first_hot).checkpoint()
    kept = {}
    for name, rows in live.items():
        period = F.col("period")
        if name == "shop_orders":
            period = F.coalesce(period, F.when(F.col("order_id").isNull() & (month < first_hot), month))
        placed = rows.join(cold, "order_id", "left").select(*rows.columns, period.alias("period"))
        moved = placed.where(F.col("period").isNotNull()).repartitionByRange("period", "order_id")
        archive = f"{name}_archive"
        update.written[archive] = storage.write_version(moved, root, archive, ["period"])
        kept[name] = update.write(name, placed.where(F.col("period").isNull()).drop("period"))
        stored = spark.read.schema(placed.schema).parquet(storage.version_path(root, archive, update.written[archive]))
        if _fingerprint(rows) != _fingerprint(stored.select(rows.columns).unionByName(kept[name])):
            raise ArchiveError(f"{name}: the archive and the live table differ from the table before")
    update.commit()
    return kept


def archive_cold_orders(
    spark: SparkSession,
    base_path: str,
    as_of: datetime = datetime(2023, 12, 31),
    hot_months: int = 3,
    root: str | None = None,
) -> DataFrame:
    """Archive all orders older than the last ``hot_months`` months and count each table's rows by where they are.

    One row for each table and purchase month in the archive, and one with the period ``live`` for the rows
    that stay. ``root`` holds the archive and the live tables; a later run there continues from them. By
    default a new one is started from the raw tables.
    """
    root = root or f"{storage.storage_root(spark)}/archived-{uuid.uuid4().hex}"
    live = move_cold_orders(spark, read_tables(spark, base_path, ARCHIVED), first_hot_month(as_of, hot_months), root)
    placed = [
        part.select(F.lit(name).alias("table_name"), "period")
        for name, rows in live.items()
        for part in (archived_rows(spark, root, name, rows), rows.select(F.lit("live").alias("period")))
    ]
    return reduce(DataFrame.unionByName, placed).groupBy("table_name", "period").agg(F.count(F.lit(1)).alias("rows"))


# Reference SQL (DuckDB dialect) for the default parameters.
ARCHIVE_COLD_ORDERS_SQL = f"""
WITH cold AS (SELECT order_id, max(strftime({parsed_time_sql('order_purchase_timestamp')}, '%Y-%m')) AS period
              FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING period < '2023-10')
{" UNION ALL ".join(
    f"SELECT '{n}' AS table_name, coalesce(period, 'live') AS period, count(*) AS rows FROM {n} LEFT JOIN cold USING (order_id) GROUP BY 1, 2"
    for n in ARCHIVED)}
"""
