"""Set-based constraint checks over whole tables.

Each check scans its table once and returns counts or offending rows instead
of aborting on the first bad row, so a load can report and quarantine.
Reference checks pre-aggregate the child column to one row per distinct
value before the join, so a hot value (one seller carrying a tenth of all
items) is collapsed map-side and never dominates a shuffle partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.json import json_kind


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, violations): NULL rows per column, one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                               F.col(c).alias("violations")) for c in columns])
        ).alias("r")
    ).select("r.*")


def rule_violations(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """(table_name, rule_name, violations): rows whose rule is false; NULL passes."""
    agg = df.agg(*[F.count_if(~F.coalesce(cond, F.lit(True))).alias(f"_{i}") for i, (_, cond) in enumerate(rules)])
    return agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule_name"),
                               F.col(f"_{i}").alias("violations")) for i, (name, _) in enumerate(rules)])
        ).alias("r")
    ).select("r.*")


def duplicate_key_counts(df: DataFrame, key: list[str]) -> DataFrame:
    """One row: keys carried by two or more rows (NULL parts never collide) and surplus rows."""
    scoped = df
    for k in key:
        scoped = scoped.where(F.col(k).isNotNull())
    per_key = scoped.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.count_if(F.col("n") > 1).alias("duplicated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` with their row counts (pre-aggregated map-side)."""
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def parent_values(parent: DataFrame, column: str) -> DataFrame:
    return parent.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()


def orphan_row_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows whose non-null reference matches no parent value."""
    missing = value_counts(child, column).join(parent_values(parent, parent_column), "value", "left_anti")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def found_flags(child_values: DataFrame, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Distinct child values with ``flag`` true when the parent has the value, false otherwise."""
    hits = parent_values(parent, parent_column).withColumn(flag, F.lit(True))
    return child_values.join(hits, "value", "left").select(
        "value", F.coalesce(F.col(flag), F.lit(False)).alias(flag)
    )


def json_shape_rows(df: DataFrame, id_col: str, column: str, allowed: tuple[str, ...]) -> DataFrame:
    """Rows whose JSON text is present but of a kind outside ``allowed``: (row_id, found)."""
    kind = json_kind(column)
    return df.select(F.col(id_col).alias("row_id"), kind.alias("found")).where(
        F.col("found").isNotNull() & ~F.col("found").isin(*allowed)
    )


def length_violations(df: DataFrame, column: str, length: int) -> Column:
    return F.col(column).isNotNull() & (F.length(column) != length)
