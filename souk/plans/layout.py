"""Physical layout jobs: geolocation consolidation, time partitions, clustering and sharding.

These jobs decide how data sits in files so that later reads skip work:
orders partitioned by purchase period (partition pruning), items range
clustered and sorted by order and product (min/max statistics and bloom
filters let key and range filters skip files), products distributed by
category plus a hash bucket of the product ID, so a large category is spread
over many buckets instead of one hot shard.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from souk.functions.times import month_label, parse_ts
from souk.plans.common import parsed_time_sql
from souk.plans.documents import SELLER_INPUTS, seller_documents
from souk.sources import storage
from souk.sources.tables import read_table, read_tables

COORD = "decimal(10,7)"

#: Purchase times within these have partitions of their own.
BOUNDS = datetime(2021, 1, 1), datetime(2024, 1, 1)


def rounded_mean(unscaled_sum: str, count: str, scale: int, type_: str) -> F.Column:
    """sum / count rounded half up (away from zero) to ``scale`` decimals, in exact integer arithmetic.

    ``unscaled_sum`` names an integer column holding the sum of the values
    times 10^scale; ``count`` names the number of values.
    """
    q = F.expr(f"(abs(cast({unscaled_sum} as decimal(38,0))) * 2 + {count}) div ({count} * 2)")
    signed = (F.signum(unscaled_sum).cast("bigint") * q).cast("decimal(20,0)")
    return (signed / F.lit(10 ** scale).cast("decimal(20,0)")).cast(type_)


def _unscaled(c: str, scale: int = 7) -> F.Column:
    """The value times 10^scale as a whole decimal; sums of it cannot overflow at any row count."""
    return (F.col(c) * F.lit(10 ** scale)).cast("decimal(20,0)")


def consolidate_geolocation(geo: DataFrame, by_city: bool = False) -> DataFrame:
    """Drop exact duplicate samples, then one location per zip prefix (or prefix, city and state).

    Per prefix the (state, city) pair carried by the most distinct samples wins,
    ties by state then city. Samples are first aggregated per (prefix, state,
    city), so the hot prefix is reduced map-side before any shuffle by prefix.
    """
    distinct = geo.distinct()
    triples = distinct.groupBy("geolocation_zip_code_prefix", "geolocation_state", "geolocation_city").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(_unscaled("geolocation_lat")).alias("_lat"),
        F.sum(_unscaled("geolocation_lng")).alias("_lng"),
    )
    if by_city:
        return triples.select(
            "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state",
            rounded_mean("_lat", "samples", 7, COORD).alias("geolocation_lat"),
            rounded_mean("_lng", "samples", 7, COORD).alias("geolocation_lng"),
            "samples",
        )
    rank = F.struct((-F.col("samples")).alias("neg"), F.col("geolocation_state").alias("s"), F.col("geolocation_city").alias("c"))
    pick = F.min_by(F.struct("geolocation_state", "geolocation_city"), rank)
    return (
        triples.groupBy("geolocation_zip_code_prefix")
        .agg(F.sum("samples").alias("samples"), F.sum("_lat").alias("_lat"), F.sum("_lng").alias("_lng"), pick.alias("p"))
        .select(
            "geolocation_zip_code_prefix",
            rounded_mean("_lat", "samples", 7, COORD).alias("geolocation_lat"),
            rounded_mean("_lng", "samples", 7, COORD).alias("geolocation_lng"),
            F.col("p.geolocation_city").alias("geolocation_city"),
            F.col("p.geolocation_state").alias("geolocation_state"),
            F.col("samples").cast("bigint").alias("samples"),
        )
    )


def clean_geolocation(spark: SparkSession, base_path: str) -> DataFrame:
    """Consolidate samples to one location per zip prefix and publish the clean geolocation table."""
    clean = consolidate_geolocation(read_table(spark, base_path, "geolocation"))
    return storage.publish(spark, clean, "geolocation_clean", key=["geolocation_zip_code_prefix"])


def clean_geolocation_by_city(spark: SparkSession, base_path: str) -> DataFrame:
    """Consolidate distinct samples per zip prefix, city and state."""
    return consolidate_geolocation(read_table(spark, base_path, "geolocation"), by_city=True)


def attach_geolocation(spark: SparkSession, base_path: str) -> DataFrame:
    """Every customer with the consolidated coordinates of its zip prefix; row count unchanged."""
    t = read_tables(spark, base_path, ["customers", "geolocation"])
    clean = consolidate_geolocation(t["geolocation"]).select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )
    return t["customers"].select("customer_id", "customer_zip_code_prefix").join(clean, "customer_zip_code_prefix", "left").select(
        "customer_id", "customer_zip_code_prefix", "lat", "lng"
    )


def _places(t: dict[str, DataFrame], table: str, prefix: str) -> DataFrame:
    """Every row of ``table`` with the consolidated coordinates of its zip prefix, NULL where there are no samples."""
    geo = consolidate_geolocation(t["geolocation"]).select(
        F.col("geolocation_zip_code_prefix").alias(f"{prefix}_zip_code_prefix"), "geolocation_lat", "geolocation_lng"
    )
    return t[table].join(geo, f"{prefix}_zip_code_prefix", "left").select(*t[table].columns, "geolocation_lat", "geolocation_lng")


def distance_km(lat_a: F.Column, lng_a: F.Column, lat_b: F.Column, lng_b: F.Column) -> F.Column:
    """Great-circle distance between two points in degrees, on a sphere of radius 6371 km."""
    a, b = F.radians(lat_a.cast("double")), F.radians(lat_b.cast("double"))
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians((lng_b - lng_a).cast("double")) / 2), 2)
    # Rounding can take opposite points past 1.
    return 2 * 6371 * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def shipping_routes(spark: SparkSession, base_path: str) -> DataFrame:
    """Items, mean distance, freight and delivery days for each pair of a seller's and a customer's state.

    The sellers are also written with their coordinates. Coordinates are consolidated to one point for
    each zip prefix before any join, so that its samples never multiply items.
    """
    t = read_tables(spark, base_path, ["order_items", "shop_orders", "customers", "sellers", "geolocation"])
    sellers = storage.publish(spark, _places(t, "sellers", "seller"), "sellers_located")
    point = lambda side: F.struct(F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng")).alias(side)
    days = (F.unix_micros(parse_ts("order_delivered_customer_date").cast("timestamp"))
            - F.unix_micros(parse_ts("order_purchase_timestamp").cast("timestamp"))) / 86_400_000_000
    orders = t["shop_orders"].select("order_id", "customer_id", days.alias("days"))
    shipped = (
        t["order_items"].select("order_id", "seller_id", "freight_value")
        .join(orders, "order_id")
        .join(_places(t, "customers", "customer").select("customer_id", "customer_state", point("to")), "customer_id")
        .join(sellers.select("seller_id", "seller_state", point("from")), "seller_id")
    )
    distance = distance_km(F.col("from.lat"), F.col("from.lng"), F.col("to.lat"), F.col("to.lng"))
    return shipped.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.avg(distance).alias("avg_distance_km"),
        F.avg(F.col("freight_value").cast("double")).alias("avg_freight"), F.avg("days").alias("avg_delivery_days"),
    )


def period_of(ts: F.Column, grain: str, start: datetime, end: datetime) -> F.Column:
    """'yyyy-MM' (month) or 'yyyy' (year) for times in [start, end); 'default' otherwise."""
    label = month_label(ts) if grain == "month" else F.date_format(ts, "yyyy")
    inside = (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    return F.when(F.coalesce(inside, F.lit(False)), label).otherwise(F.lit("default"))


def write_orders_by_month(
    spark: SparkSession,
    base_path: str,
    grain: str = "month",
    bounds: tuple[datetime, datetime] = BOUNDS,
    path: str | None = None,
) -> DataFrame:
    """Write orders into purchase-period partitions and report rows per written partition.

    Dynamic partition overwrite replaces only the periods this input carries.
    Rows are range-partitioned on (period, order_id): a period's rows stay in
    a few adjacent tasks, so each period gets few files, while a period too
    big for one task (a peak month, or the default partition) is split over
    several.
    """
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    orders = read_table(spark, base_path, "shop_orders")
    period = period_of(parse_ts("order_purchase_timestamp"), grain, *bounds)
    target = path or f"{storage.storage_root(spark)}/orders_by_{grain}"
    staged = orders.withColumn("period", period)
    (
        staged.repartitionByRange("period", "order_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(target)
    )
    periods = [r.period for r in staged.select("period").distinct().collect()]
    written = spark.read.parquet(target).where(F.col("period").isin(periods))
    # One row per written period (bounded by the grain and bounds), taken now so the
    # report stays valid after later rewrites replace these files.
    report = written.groupBy("period").agg(F.count(F.lit(1)).alias("orders")).collect()
    return spark.createDataFrame([tuple(r) for r in report], "period string, orders bigint")


def periods_between(start: datetime, end: datetime, bounds: tuple[datetime, datetime] = BOUNDS) -> list[str]:
    """The monthly partitions that can hold purchases in [start, end)."""
    periods = ["default"] if start < bounds[0] or end > bounds[1] else []
    y, m = start.year, start.month
    while datetime(y, m, 1) < end:
        periods.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return periods


def _purchased_between(start: datetime, end: datetime) -> F.Column:
    ts = parse_ts("order_purchase_timestamp")
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def read_orders_in_period(spark: SparkSession, path: str, start: datetime, end: datetime) -> DataFrame:
    """Orders of a month-partitioned layout purchased in [start, end); only the covering partitions are read."""
    stored = spark.read.parquet(path)
    return stored.where(F.col("period").isin(periods_between(start, end))).where(_purchased_between(start, end))


def orders_in_month_partitions(
    spark: SparkSession,
    base_path: str,
    start: datetime = datetime(2022, 11, 15),
    end: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Write the orders into monthly partitions and read those purchased in [start, end) from them.

    The files that the scan takes rows from are published as ``month_partition_files``. One outside the
    period's months fails the job, since then the partitions would not narrow the scan.
    """
    root = storage.storage_root(spark)
    path = storage.version_path(root, "orders_in_months", storage.new_version())
    write_orders_by_month(spark, base_path, path=path)
    periods, scan = periods_between(start, end), Observation("scan")
    stored = spark.read.parquet(path).where(F.col("period").isin(periods)).withColumn("file_path", F.col("_metadata.file_path"))
    scanned = stored.observe(scan, F.collect_set("file_path").alias("files"))
    found = scanned.where(_purchased_between(start, end)).select(
        "order_id", "customer_id", "order_status", parse_ts("order_purchase_timestamp").alias("order_purchase_timestamp"), "period"
    )
    found = storage.publish(spark, found, "orders_of_period", root=root)
    # A few files for each month of the period.
    files = scan.get["files"]
    outside = [f for f in files if not any(f"/period={p}/" in f for p in periods)]
    if outside:
        raise RuntimeError(f"read outside the period: {', '.join(outside)}")
    storage.publish(spark, spark.createDataFrame([(f,) for f in files], "file_path string"), "month_partition_files", root=root)
    return found


def label_hot_cold_orders(
    spark: SparkSession, base_path: str, as_of: datetime = datetime(2023, 12, 31), hot_months: int = 3
) -> DataFrame:
    """'hot' for orders of the last ``hot_months`` calendar months up to ``as_of`` (or later), else 'cold'."""
    orders = read_table(spark, base_path, "shop_orders")
    month = F.trunc(parse_ts("order_purchase_timestamp").cast("date"), "month")
    first_hot = F.add_months(F.trunc(F.lit(as_of.date()), "month"), -(hot_months - 1))
    temperature = F.when(month.isNull(), "unknown").when(month >= first_hot, "hot").otherwise("cold")
    return orders.select("order_id", F.date_format(month, "yyyy-MM").alias("period"), temperature.alias("temperature"))


def write_items_clustered(spark: SparkSession, base_path: str, files: int | None = None) -> DataFrame:
    """Write order items range-clustered and sorted by (order_id, product_id); return the table read back.

    Each file covers a narrow order_id range, Parquet keeps min/max statistics
    per row group and a bloom filter on order_id, so equality and range
    filters on the key read few files.
    """
    items = read_table(spark, base_path, "order_items")
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = storage.storage_root(spark)
    version = storage.new_version()
    path = storage.version_path(root, "order_items_clustered", version)
    (
        items.repartitionByRange(n, "order_id", "product_id")
        .sortWithinPartitions("order_id", "product_id")
        .write.mode("errorifexists")
        .option("parquet.bloom.filter.enabled#order_id", "true")
        .parquet(path)
    )
    storage.commit(spark, root, {"order_items_clustered": version})
    return spark.read.parquet(path)


def write_products_sharded(spark: SparkSession, base_path: str, n_buckets: int = 16) -> DataFrame:
    """Write products partitioned by category and a hash bucket of the product ID.

    Rows are dealt to tasks by ranges, so that several tasks share a large category.
    """
    products = read_table(spark, base_path, "products")
    sharded = products.withColumn(
        "shard_category", F.coalesce("product_category_name", F.lit("uncategorized"))
    ).withColumn("bucket", F.pmod(F.xxhash64("product_id"), F.lit(n_buckets)).cast("int"))
    written = storage.publish(
        spark, sharded.repartitionByRange("shard_category", "bucket", "product_id"), "products_sharded",
        partition_by=["shard_category", "bucket"],
    )
    return written.select("product_id", "shard_category", "bucket")


def write_sellers_sharded(spark: SparkSession, base_path: str, n_buckets: int = 16, as_of: datetime | None = None) -> DataFrame:
    """Write the seller performance documents partitioned by state and a hash bucket of the seller ID.

    The state of each document stays in it as it is; the folders of the shards don't tell NULL from an empty text.
    """
    docs = seller_documents(read_tables(spark, base_path, SELLER_INPUTS), as_of)
    sharded = docs.withColumn("shard_state", F.col("location.state")).withColumn(
        "bucket", F.pmod(F.xxhash64("seller_id"), F.lit(n_buckets)).cast("int"))
    written = storage.publish(
        spark, sharded.repartitionByRange("shard_state", "bucket", "seller_id"), "sellers_sharded", partition_by=["shard_state", "bucket"]
    )
    return written.select("seller_id", F.col("location.state").alias("shard_state"), "bucket")


# Reference SQL (DuckDB dialect).
def _rounded_sql(col: str, n: str = "COUNT(*)") -> str:
    s = f"SUM(CAST({col} * 10000000 AS HUGEINT))"
    return f"CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) AS DECIMAL(38,0)) / 10000000 AS DECIMAL(10,7))"


CLEAN_GEOLOCATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM geolocation),
t AS (SELECT geolocation_zip_code_prefix AS z, geolocation_state AS s, geolocation_city AS c, COUNT(*) AS n
      FROM d GROUP BY 1, 2, 3),
best AS (SELECT z, arg_min(struct_pack(s := s, c := c), (-n, s, c)) AS b FROM t GROUP BY 1)
SELECT d.geolocation_zip_code_prefix, {_rounded_sql('d.geolocation_lat')} AS geolocation_lat,
       {_rounded_sql('d.geolocation_lng')} AS geolocation_lng,
       any_value(best.b.c) AS geolocation_city, any_value(best.b.s) AS geolocation_state, COUNT(*) AS samples
FROM d JOIN best ON best.z = d.geolocation_zip_code_prefix
GROUP BY 1
"""

CLEAN_GEOLOCATION_BY_CITY_SQL = f"""
SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state,
       {_rounded_sql('geolocation_lat')} AS geolocation_lat, {_rounded_sql('geolocation_lng')} AS geolocation_lng,
       COUNT(*) AS samples
FROM (SELECT DISTINCT * FROM geolocation) GROUP BY 1, 2, 3
"""

ATTACH_GEOLOCATION_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix AS z, {_rounded_sql('geolocation_lat')} AS lat,
                  {_rounded_sql('geolocation_lng')} AS lng
           FROM (SELECT DISTINCT * FROM geolocation) GROUP BY 1)
SELECT c.customer_id, c.customer_zip_code_prefix, g.lat, g.lng
FROM customers c LEFT JOIN g ON g.z = c.customer_zip_code_prefix
"""

_PURCHASE = r"""(CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END)"""

WRITE_ORDERS_BY_MONTH_SQL = f"""
SELECT CASE WHEN {_PURCHASE} >= TIMESTAMP '2021-01-01' AND {_PURCHASE} < TIMESTAMP '2024-01-01'
            THEN strftime({_PURCHASE}, '%Y-%m') ELSE 'default' END AS period,
       COUNT(*) AS orders
FROM shop_orders GROUP BY 1
"""

LABEL_HOT_COLD_ORDERS_SQL = f"""
SELECT order_id, strftime({_PURCHASE}, '%Y-%m') AS period,
       CASE WHEN {_PURCHASE} IS NULL THEN 'unknown'
            WHEN {_PURCHASE} >= TIMESTAMP '2023-10-01' THEN 'hot' ELSE 'cold' END AS temperature
FROM shop_orders
"""

WRITE_ITEMS_CLUSTERED_SQL = "SELECT * FROM order_items"

SHIPPING_ROUTES_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix AS z, round(avg(geolocation_lat), 7) AS lat, round(avg(geolocation_lng), 7) AS lng
           FROM (SELECT DISTINCT * FROM geolocation) GROUP BY 1)
SELECT seller_state, customer_state, COUNT(*) AS items,
       AVG(2 * 6371 * asin(sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)))) AS avg_distance_km,
       AVG(freight_value) AS avg_freight,
       AVG(epoch({parsed_time_sql('order_delivered_customer_date')} - {parsed_time_sql('order_purchase_timestamp')}) / 86400)
           AS avg_delivery_days
FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id) JOIN sellers USING (seller_id)
LEFT JOIN g a ON a.z = seller_zip_code_prefix LEFT JOIN g b ON b.z = customer_zip_code_prefix
GROUP BY 1, 2
"""
