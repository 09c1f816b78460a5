"""Exact quantiles with linear interpolation, computed without a single-task merge.

Spark's exact ``percentile`` merges every distinct value of a group into one
task. Here values are first counted per (group, value), which bounds the rows
by distinct values and pre-aggregates repeats map-side. The counts are range
sorted across many partitions and checkpointed; each (partition, group) is
summed, the small table of those sums gives every partition its starting
rank, and a row covers ranks [start, start + count). Quantile ``p`` of ``n``
values sits at rank ``p * (n - 1)`` counting from 0, interpolated between the
two nearest ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.sources.storage import checkpoint_dir


def exact_quantiles(
    df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """One row per group with non-null values: ``n`` and one double column per name in ``probs``."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*g, v.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ordered = counts.repartitionByRange(*g, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    # Ranks before each (partition, group): one row per partition and group, a bounded table.
    part_sums = ordered.groupBy("_pid", *g).agg(F.sum("_w").alias("_part_w"))
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = part_sums.select(
        "_pid", *g, F.coalesce(F.sum("_part_w").over(before), F.lit(0)).alias("_start"),
        F.sum("_part_w").over(Window.partitionBy(*g)).alias("n"),
    )
    within = Window.partitionBy("_pid", *g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        ordered.join(starts, ["_pid", *g])
        .withColumn("_hi", F.col("_start") + F.sum("_w").over(within))
        .withColumn("_lo", F.col("_hi") - F.col("_w"))
    )
    picks = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        frac = pos - lo_rank
        hit_lo = (F.col("_lo") <= lo_rank) & (lo_rank < F.col("_hi"))
        hit_hi = (F.col("_lo") <= hi_rank) & (hi_rank < F.col("_hi"))
        picks.append(F.max(F.when(hit_lo, F.col("_v"))).alias(f"_{name}_lo"))
        picks.append(F.max(F.when(hit_hi, F.col("_v"))).alias(f"_{name}_hi"))
        picks.append(F.max(F.when(hit_lo, frac)).alias(f"_{name}_f"))
    agg = ranked.groupBy(*g).agg(F.max("n").alias("n"), *picks)
    out = [F.col(c) for c in g] + [F.col("n")]
    for name in probs:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo + f * (hi - lo)).alias(name))
    return agg.select(*out)
