"""Generic profiling operators that work on any DataFrame.

Each operator reads its table once per pass and returns a small report.
Wide reports are built by turning columns into rows (one struct per column,
exploded) so that a single aggregation serves every column of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def melt(df: DataFrame, table: str, columns: list[str], value: Column | None = None) -> DataFrame:
    """(table_name, column_name, value) rows, one per input row and listed column."""
    cast = (lambda c: F.col(c).cast("double")) if value is None else (lambda c: F.col(c))
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                               cast(c).alias("value")) for c in columns])
        ).alias("m")
    ).select("m.*")


def column_types(df: DataFrame, table: str) -> list[tuple[str, str, str]]:
    return [(table, f.name, f.dataType.simpleString()) for f in df.schema.fields]


def non_null_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, non_null) for every column, one scan."""
    return melt(
        df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]), table, df.columns, value=F.lit(1)
    ).withColumnRenamed("value", "non_null")


def describe_numeric(melted: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per (table_name, column_name)."""
    stats = melted.groupBy("table_name", "column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(melted, ["table_name", "column_name"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return stats.join(q.drop("n"), ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max",
    )


def describe_text(melted: DataFrame) -> DataFrame:
    """count, distinct values, most frequent value (ties: smallest) and its frequency."""
    per_value = (
        melted.where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", rank).alias("top"),
        F.max("n").alias("freq"),
    )


def group_counts(df: DataFrame, column: str | Column) -> DataFrame:
    """(value, count) per value of ``column``, NULL a group of its own."""
    c = F.col(column) if isinstance(column, str) else column
    return df.groupBy(c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))


def shares(counts: DataFrame) -> DataFrame:
    """Add ``share``: count over the total of all groups.

    The total is a global aggregate, so it is exactly one row; it is attached
    through a broadcast equi-join on a constant.
    """
    total = counts.agg(F.sum("count").alias("_total")).withColumn("_one", F.lit(1))
    return counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "value", "count", (F.col("count") / F.col("_total")).alias("share")
    )


def concentration(counts: DataFrame) -> DataFrame:
    """groups, total rows, HHI = sum of squared shares, and the top value with its share.

    The top value is the most frequent, ties by the smallest non-null value;
    NULL only when it alone is the most frequent.
    """
    n = F.col("count").cast("double")
    rank = F.struct((-F.col("count")).alias("neg"), F.col("value").isNull().alias("null_last"), F.col("value").alias("v"))
    return counts.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("count").cast("bigint").alias("total"),
        (F.sum(n * n) / F.pow(F.sum(n), 2)).alias("hhi"),
        F.min_by("value", rank).alias("top_value"),
        (F.max("count") / F.sum("count")).alias("top_share"),
    )


def dependency_violations(pairs: DataFrame) -> DataFrame:
    """Audit functional dependencies from (determinant, dependent, det_key, dep_value) rows.

    ``det_key`` is NULL when any determinant part is NULL. Per (determinant,
    dependent): keys, the distinct determinant values, and violating_keys,
    those carrying two or more distinct non-null dependent values.
    """
    per_key = (
        pairs.where(F.col("det_key").isNotNull())
        .groupBy("determinant", "dependent", "det_key")
        .agg(F.count_distinct("dep_value").alias("n"))
    )
    return per_key.groupBy("determinant", "dependent").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("n") > 1).alias("violating_keys")
    )


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Exact text form of a value for comparisons: arrays and structs as JSON."""
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.when(c.isNotNull(), F.to_json(c))
    return c.cast("string")


def composite_key(parts: list[Column]) -> Column:
    """One text key for several parts; NULL when any part is NULL."""
    if len(parts) == 1:
        return parts[0].cast("string")
    any_null = F.greatest(*[p.isNull() for p in parts])
    return F.when(~any_null, F.to_json(F.array(*[p.cast("string") for p in parts])))
