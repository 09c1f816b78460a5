"""Stable 64-bit surrogate keys without a single-task global numbering.

New natural keys are spread over a fixed number of hash buckets. Each bucket
numbers its IDs in ID order, and a bucket's offset is the count of new IDs
in lower buckets; the bucket counts form a table of at most ``buckets`` rows.
The result depends only on the set of IDs, never on how the input is
partitioned or ordered, so a rerun returns the same pairs. Keys already
assigned are kept and new ones start above their maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Column of a persisted key table that holds the natural key as text.
KEY_TEXT = "_nk"


def key_table(table: str) -> str:
    """Name of the one persisted key table of ``table``."""
    return f"keys_{table}"


def assign_surrogate_keys(
    ids: DataFrame,
    natural_key: str,
    sk: str,
    existing: DataFrame | None = None,
    buckets: int = 4096,
) -> DataFrame:
    """(natural_key, sk) for every distinct non-null ID of ``ids`` plus every pair of ``existing``."""
    distinct_ids = ids.where(F.col(natural_key).isNotNull()).select(natural_key).distinct()
    if existing is not None:
        fresh = distinct_ids.join(existing.select(natural_key), natural_key, "left_anti")
        base = existing.agg(F.coalesce(F.max(sk), F.lit(0)).alias("_base"))
    else:
        fresh = distinct_ids
        base = fresh.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("_base"))
    bucketed = fresh.withColumn("_bucket", F.pmod(F.xxhash64(natural_key), F.lit(buckets)).cast("int"))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most ``buckets`` rows: the running total over them runs in one small task.
    offsets = counts.withColumn("_one", F.lit(1)).join(F.broadcast(base.withColumn("_one", F.lit(1))), "_one").select(
        "_bucket",
        (F.col("_base") + F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(natural_key)
    keyed = bucketed.join(F.broadcast(offsets), "_bucket").select(
        natural_key, (F.col("_offset") + F.row_number().over(within)).cast("bigint").alias(sk)
    )
    if existing is None:
        return keyed
    return existing.select(natural_key, sk).unionByName(keyed)
