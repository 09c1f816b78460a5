"""Audit of what is really published: its size, its age, and how it differs from the source tables.

Size and age come from the published versions and their commit records, never from a rebuild. The
source is built once more only to compare with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans.changes import merge_order_changes
from souk.plans.documents import JSON_TIMES
from souk.plans.refresh import COLLECTIONS, VIEW_KEYS, build_datasets
from souk.sources import storage
from souk.sources.tables import ALL_TABLES, read_tables


def compare_versions(published: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """One row: published documents, missing keys, outdated documents, and the published rows' bytes as JSON.

    A document is outdated if the source has its key, but with other values in any field but
    ``updated_at``. NULL equals NULL, also in keys. Rows are shuffled once, by key, as short digests.
    """

    def digests(df: DataFrame, is_published: bool) -> DataFrame:
        payload = F.to_json(F.struct(*[c for c in source.columns if c != "updated_at"]), JSON_TIMES)
        size = F.octet_length(F.to_json(F.struct(*source.columns), JSON_TIMES)) if is_published else F.lit(0)
        return df.select(
            *key, F.sha2(payload, 256).alias("digest"), F.lit(is_published).alias("published"), size.cast("bigint").alias("bytes")
        )

    rows = digests(published, True).unionByName(digests(source, False)).repartition(*key)
    variants = rows.groupBy(*key, "digest").agg(
        F.count_if("published").alias("published"), F.count_if(~F.col("published")).alias("built"), F.sum("bytes").alias("bytes")
    )
    keys = variants.groupBy(*key).agg(
        F.sum("published").alias("published"), F.sum("built").alias("built"), F.sum("bytes").alias("bytes"),
        F.sum(F.when(F.col("built") == 0, F.col("published")).otherwise(0)).alias("differing"),
    )
    return keys.agg(
        F.coalesce(F.sum("published"), F.lit(0)).alias("documents"),
        F.count_if(F.col("published") == 0).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("built") > 0, F.col("differing"))), F.lit(0)).alias("outdated"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
    )


def audit_published_data(spark: SparkSession, base_path: str, root: str | None = None) -> DataFrame:
    """Compare every published view and collection with the raw tables after the order change feed.

    One row for each: its documents, the keys that it lacks, the documents that are outdated, when it was
    published and its size. One that was never published has no documents and no time. Nothing published
    is changed.
    """
    root = root or storage.storage_root(spark)
    storage.checkpoint_dir(spark)
    t = read_tables(spark, base_path, ALL_TABLES)
    # Most datasets read the orders, some of them several times; the feed is applied once.
    t["shop_orders"] = merge_order_changes(t["shop_orders"], t["order_changes"]).drop("updated_at").checkpoint()
    parts = []
    for name, source in build_datasets(t).items():
        published = storage.read_current(spark, root, name)
        if published is None:
            published = spark.createDataFrame([], source.schema)
        found = compare_versions(published, source, {**VIEW_KEYS, **COLLECTIONS}[name][1])
        at = F.lit(storage.published_at(spark, root, name)).cast("timestamp")
        parts.append(found.select(
            F.lit(name).alias("dataset"), "documents", "missing", "outdated", at.alias("latest_update"), "total_bytes"
        ))
    return reduce(DataFrame.unionByName, parts)
