"""Profiling the raw files as delivered: types, counts, NULLs, duplicates,
key cardinality, orphan values, descriptive statistics, normal-form audits
and the skew of candidate partition keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk import model
from souk.functions.json import json_kind
from souk.operators import profile as P
from souk.operators.constraints import parent_values, union_all, value_counts
from souk.plans.common import json_kind_sql
from souk.sources import storage
from souk.sources.tables import ALL_TABLES, MODEL_TABLES, read_tables, table_path

KEY_COLUMNS: list[tuple[str, str]] = [
    ("customers", "customer_id"),
    ("customers", "customer_unique_id"),
    ("sellers", "seller_id"),
    ("products", "product_id"),
    ("shop_orders", "order_id"),
    ("order_items", "order_id"),
    ("order_payments", "order_id"),
    ("order_reviews", "review_id"),
    ("order_reviews", "order_id"),
    ("geolocation", "geolocation_zip_code_prefix"),
    ("order_changes", "change_id"),
]


def column_counts(t: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, non_null) for every column: one scan per table."""
    parts = []
    for name in ALL_TABLES:
        df = t[name]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])
        parts.append(
            agg.select(
                F.col("_rows"),
                F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in df.columns])).alias("m"),
            ).select(F.lit(name).alias("table_name"), "m.column_name", F.col("_rows").alias("rows"), "m.non_null")
        )
    return union_all(parts)


def _column_types(spark: SparkSession, t: dict[str, DataFrame]) -> DataFrame:
    return spark.createDataFrame(
        [row for name in ALL_TABLES for row in P.column_types(t[name], name)],
        "table_name string, column_name string, data_type string",
    )


def _column_profile_of(spark: SparkSession, t: dict[str, DataFrame], counts: DataFrame) -> DataFrame:
    return _column_types(spark, t).join(counts, ["table_name", "column_name"]).select(
        "table_name", "column_name", "data_type", F.col("non_null").cast("bigint").alias("non_null")
    )


def _table_summary_of(spark: SparkSession, t: dict[str, DataFrame], counts: DataFrame) -> DataFrame:
    listed = spark.createDataFrame(
        [(name, len(t[name].columns), ", ".join(t[name].columns)) for name in ALL_TABLES],
        "table_name string, columns int, column_list string",
    )
    rows = counts.groupBy("table_name").agg(F.max("rows").alias("rows"))
    return listed.join(rows, "table_name").select("table_name", "rows", "columns", "column_list")


def _null_profile_of(counts: DataFrame) -> DataFrame:
    nulls = counts.select("table_name", "column_name", (F.col("rows") - F.col("non_null")).alias("null_count"), "rows")
    return nulls.where(F.col("null_count") > 0).select(
        "table_name", "column_name", "null_count",
        _half_even_percent(F.col("null_count"), F.col("rows")).alias("null_percent"),
    ).orderBy(F.col("null_percent").desc(), "table_name", "column_name")


def stored_tables(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """The ten tables with the columns and types that their files hold, whatever the model declares."""
    return {name: spark.read.parquet(table_path(base_path, name)) for name in ALL_TABLES}


def column_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Stored type and non-null count of every column of the ten tables."""
    t = stored_tables(spark, base_path)
    return _column_profile_of(spark, t, column_counts(t))


def table_summary(spark: SparkSession, base_path: str) -> DataFrame:
    """Row count, column count and stored column list of the ten tables."""
    t = stored_tables(spark, base_path)
    return union_all(
        [
            t[name].agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows",
                F.lit(len(t[name].columns)).cast("int").alias("columns"),
                F.lit(", ".join(t[name].columns)).alias("column_list"),
            )
            for name in ALL_TABLES
        ]
    )


def _melted(t: dict[str, DataFrame], pick, text: bool) -> DataFrame:
    parts = []
    for name in ALL_TABLES:
        cols = pick(t[name])
        if cols:
            parts.append(P.melt(t[name], name, cols, value=F.lit(1) if text else None))
    return union_all(parts)


def describe_numeric_columns(spark: SparkSession, base_path: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every integer or decimal column."""
    t = read_tables(spark, base_path, ALL_TABLES)
    return P.describe_numeric(_melted(t, P.numeric_columns, text=False))


def describe_text_columns(spark: SparkSession, base_path: str) -> DataFrame:
    """count, distinct values, most frequent value and its frequency of every text column."""
    t = read_tables(spark, base_path, ALL_TABLES)
    listed = spark.createDataFrame(
        [(name, c) for name in ALL_TABLES for c in P.text_columns(t[name])], "table_name string, column_name string"
    )
    stats = P.describe_text(_melted(t, P.text_columns, text=True))
    return listed.join(stats, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        "top",
        F.coalesce("freq", F.lit(0)).cast("bigint").alias("freq"),
    )


def _half_even_percent(n: F.Column, total: F.Column) -> F.Column:
    """100 * n / total rounded to 2 decimals, halves to even, in exact integer arithmetic."""
    scaled = n.cast("bigint") * 10000
    q = F.floor(scaled / total).cast("bigint")
    r = scaled - q * total
    up = (r * 2 > total) | ((r * 2 == total) & (q % 2 == 1))
    return ((q + F.when(up, 1).otherwise(0)).cast("decimal(20,0)") / 100).cast("decimal(5,2)")


def null_profile(spark: SparkSession, base_path: str) -> DataFrame:
    """Columns with NULLs: count and percent of rows, highest percent first."""
    return _null_profile_of(column_counts(read_tables(spark, base_path, ALL_TABLES)))


def duplicate_rows(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows minus distinct rows per table, comparing every column with NULL equal to NULL."""
    t = read_tables(spark, base_path, ALL_TABLES)
    return union_all(
        [
            t[name].groupBy(*t[name].columns).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
            .select(F.lit(name).alias("table_name"), "duplicate_rows")
            for name in ALL_TABLES
        ]
    )


def key_cardinality(spark: SparkSession, base_path: str) -> DataFrame:
    """Rows against distinct non-null values of the main ID columns."""
    names = list(dict.fromkeys(tn for tn, _ in KEY_COLUMNS))
    t = read_tables(spark, base_path, names)
    parts = []
    for name in names:
        cols = [c for tn, c in KEY_COLUMNS if tn == name]
        agg = t[name].agg(F.count(F.lit(1)).alias("rows"), *[F.count_distinct(c).alias(c) for c in cols])
        for c in cols:
            parts.append(agg.select(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "rows",
                F.col(c).alias("distinct_keys"), (F.col("rows") - F.col(c)).alias("difference"),
            ))
    return union_all(parts)


def orphan_values(spark: SparkSession, base_path: str) -> DataFrame:
    """Per relation: distinct child values, distinct parent values and child values without a parent."""
    t = read_tables(spark, base_path, MODEL_TABLES[:-1])
    parts = []
    for r in model.RELATIONS:
        child = value_counts(t[r.child], r.column).select("value", F.lit(True).alias("_c"))
        parent = parent_values(t[r.parent], r.parent_column).withColumn("_p", F.lit(True))
        both = child.join(parent, "value", "full")
        parts.append(both.agg(
            F.count_if(F.col("_c")).alias("source_values"),
            F.count_if(F.col("_p")).alias("target_values"),
            F.count_if(F.col("_c") & F.col("_p").isNull()).alias("missing_values"),
        ).select(F.lit(r.name).alias("relation"), "source_values", "target_values", "missing_values"))
    return union_all(parts)


# ------------------------------------------------------------ wide-table audits
# The audits look at distinct (determinant, dependent) value pairs of the wide
# analysis table. The wide table repeats an order's rows for every item,
# payment and review, but repetition never changes the set of distinct pairs,
# so each pair set is read from the component tables directly: order columns
# from orders, customer columns from orders joined to customers, item, product
# and seller columns from items whose order exists, payment and review columns
# from payments and reviews whose order exists. This gives the same sets
# without materializing the fan-out.

AUDIT_INPUTS = ["shop_orders", "customers", "order_items", "products", "sellers", "order_payments", "order_reviews"]


def _wide_parts(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    orders = t["shop_orders"]
    order_ids = orders.select("order_id").distinct()
    items = t["order_items"].join(order_ids, "order_id", "left_semi")
    return {
        "orders": orders,
        "customers": orders.select("order_id", "customer_id").join(t["customers"], "customer_id", "left"),
        "items": items,
        "products": items.select("product_id").where(F.col("product_id").isNotNull()).distinct().join(
            t["products"], "product_id", "left"),
        "sellers": items.select("seller_id").where(F.col("seller_id").isNotNull()).distinct().join(
            t["sellers"], "seller_id", "left"),
        "payments": t["order_payments"].join(order_ids, "order_id", "left_semi"),
        "reviews": t["order_reviews"].join(order_ids, "order_id", "left_semi"),
    }


def _pairs(df: DataFrame, determinant: list[str], dependents: list[str]) -> DataFrame:
    """Distinct (determinant, dependent, det_key, dep_value) rows of one source."""
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    key = P.composite_key([F.col(c) for c in determinant])
    det_name = ",".join(determinant)
    return df.select(
        F.explode(F.array(*[
            F.struct(F.lit(det_name).alias("determinant"), F.lit(d).alias("dependent"), key.alias("det_key"),
                     P.as_text(F.col(d), dtypes[d]).alias("dep_value"))
            for d in dependents
        ])).alias("p")
    ).select("p.*").distinct()


def dependency_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct non-null zip, city and state per customer and per seller in the wide table."""
    w = _wide_parts(read_tables(spark, base_path, AUDIT_INPUTS))

    def per(entity: str, df: DataFrame, id_col: str, prefix: str) -> DataFrame:
        return df.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("entity_id")).agg(
            F.count_distinct(f"{prefix}_zip_code_prefix").alias("zip_count"),
            F.count_distinct(f"{prefix}_city").alias("city_count"),
            F.count_distinct(f"{prefix}_state").alias("state_count"),
        ).select(F.lit(entity).alias("entity"), "entity_id", "zip_count", "city_count", "state_count")

    return per("customer", w["customers"], "customer_id", "customer").unionByName(
        per("seller", w["sellers"], "seller_id", "seller"))


# Columns of each source table in the wide table, with the key they must depend on.
PARTIAL_DEPENDENCIES: list[tuple[str, list[str], list[str]]] = [
    ("orders", ["order_id"], ["customer_id", "order_status", *model.ORDER_TIMES, "lifecycle"]),
    ("customers", ["customer_id"], ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]),
    ("items", ["order_id", "order_item_id"], ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]),
    ("products", ["product_id"], ["product_category_name", *model.PRODUCT_MEASURES, "specifications", "photo_urls"]),
    ("sellers", ["seller_id"], ["seller_zip_code_prefix", "seller_city", "seller_state"]),
    ("payments", ["order_id", "payment_sequential"], ["payment_type", "payment_installments", "payment_value"]),
    ("reviews", ["review_id"], ["order_id", "review_score", "review_comment_title", "review_comment_message",
                                "review_creation_date", "review_answer_timestamp"]),
]


def partial_dependency_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """Second normal form: does each column depend on the key of the table it comes from?"""
    w = _wide_parts(read_tables(spark, base_path, AUDIT_INPUTS))
    pairs = union_all([_pairs(w[src], det, deps) for src, det, deps in PARTIAL_DEPENDENCIES])
    return P.dependency_violations(pairs)


# The six chains A -> B -> C; both links of each are audited, each link once.
TRANSITIVE_LINKS: list[tuple[str, list[str], str]] = [
    ("products", ["product_id"], "product_category_name"),
    ("categories", ["product_category_name"], "product_category_name_english"),
    ("customers", ["customer_id"], "customer_zip_code_prefix"),
    ("customers", ["customer_zip_code_prefix"], "customer_city"),
    ("customers", ["customer_zip_code_prefix"], "customer_state"),
    ("sellers", ["seller_id"], "seller_zip_code_prefix"),
    ("sellers", ["seller_zip_code_prefix"], "seller_city"),
    ("sellers", ["seller_zip_code_prefix"], "seller_state"),
    ("orders", ["order_id"], "customer_id"),
    ("customers", ["customer_id"], "customer_city"),
    ("customers", ["customer_id"], "customer_state"),
    ("items", ["order_id", "order_item_id"], "product_id"),
    ("items", ["order_id", "order_item_id"], "seller_id"),
    ("sellers", ["seller_id"], "seller_city"),
    ("sellers", ["seller_id"], "seller_state"),
]


def transitive_dependency_audit(spark: SparkSession, base_path: str) -> DataFrame:
    """Third normal form: both links of six dependency chains in the translated wide table."""
    t = read_tables(spark, base_path, AUDIT_INPUTS + ["category_translation"])
    w = _wide_parts(t)
    w["categories"] = w["products"].select("product_category_name").join(
        t["category_translation"], "product_category_name", "left")
    pairs = union_all([_pairs(w[src], det, [dep]) for src, det, dep in TRANSITIVE_LINKS])
    return P.dependency_violations(pairs)


# ------------------------------------------------------------ skew
def _skew_subjects(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    # Items are counted per product before the join, so a best-seller brings one row to it.
    items = t["order_items"].groupBy("product_id").agg(F.count(F.lit(1)).alias("items"))
    by_category = (
        items.join(t["products"].select("product_id", "product_category_name"), "product_id", "left")
        .groupBy(F.col("product_category_name").alias("value"))
        .agg(F.sum("items").alias("count"))
    )
    return {
        "products_by_category": P.group_counts(t["products"], "product_category_name"),
        "items_by_category": by_category,
        "sellers_by_state": P.group_counts(t["sellers"], "seller_state"),
    }


def value_shares(spark: SparkSession, base_path: str) -> DataFrame:
    """Count and share per value for the three skew subjects, NULL included."""
    subjects = _skew_subjects(read_tables(spark, base_path, ["products", "order_items", "sellers"]))
    return union_all([P.shares(df).select(F.lit(s).alias("subject"), "value", "count", "share") for s, df in subjects.items()])


def concentration_hhi(spark: SparkSession, base_path: str) -> DataFrame:
    """Herfindahl-Hirschman index on a 0 to 1 scale for the three skew subjects."""
    subjects = _skew_subjects(read_tables(spark, base_path, ["products", "order_items", "sellers"]))
    return union_all([P.concentration(df).select(F.lit(s).alias("subject"), "groups", "total", "hhi")
                      for s, df in subjects.items()])


SKEW_CANDIDATES: list[tuple[str, str]] = [
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
    ("products", "product_category_name"),
    ("sellers", "seller_state"),
    ("customers", "customer_state"),
]


def partition_key_skew(spark: SparkSession, base_path: str) -> DataFrame:
    """Cardinality, largest share and concentration of candidate partition or shard keys."""
    t = read_tables(spark, base_path, ["order_items", "products", "sellers", "customers"])
    return union_all([
        P.concentration(P.group_counts(t[table], column)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("groups").alias("distinct_values"), "top_value", "top_share", "hhi")
        for table, column in SKEW_CANDIDATES
    ])


MONEY_COLUMNS = [("order_items", "price"), ("order_items", "freight_value"), ("order_payments", "payment_value")]


def approx_numeric_quartiles(spark: SparkSession, base_path: str, rank_error: float = 0.001) -> DataFrame:
    """Quartiles of the money columns within ``rank_error`` of the exact rank; count, min and max exact.

    Spark's quantile sketch merges per-partition summaries, so memory stays
    bounded whatever the row count.
    """
    t = read_tables(spark, base_path, ["order_items", "order_payments"])
    accuracy = int(round(1 / rank_error))
    parts = []
    for table, column in MONEY_COLUMNS:
        v = F.col(column).cast("double")
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        parts.append(t[table].agg(F.count(v).alias("count"), F.min(v).alias("min"), q.alias("q"), F.max(v).alias("max"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "count", "min",
                             F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max"))
    return union_all(parts)


PROFILE_REPORTS = {
    "table_summary": table_summary,
    "column_profile": column_profile,
    "null_profile": null_profile,
    "duplicate_rows": duplicate_rows,
    "key_cardinality": key_cardinality,
    "orphan_values": orphan_values,
    "describe_numeric_columns": describe_numeric_columns,
    "describe_text_columns": describe_text_columns,
}


def profile_raw_files(spark: SparkSession, base_path: str) -> DataFrame:
    """Write the raw-file profile as one report set and return its index: report name and rows.

    The per-column counts are taken in one scan per table and checkpointed;
    the table summary, column profile and NULL profile all derive from them.
    """
    storage.checkpoint_dir(spark)
    t = stored_tables(spark, base_path)
    counts = column_counts(t).checkpoint(eager=True)
    reports = {
        "profile_table_summary": _table_summary_of(spark, t, counts),
        "profile_column_profile": _column_profile_of(spark, t, counts),
        "profile_null_profile": _null_profile_of(counts),
    }
    for name, fn in PROFILE_REPORTS.items():
        if f"profile_{name}" not in reports:
            reports[f"profile_{name}"] = fn(spark, base_path)
    written = storage.publish_together(spark, reports)
    return reduce(
        lambda a, b: a.unionByName(b),
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows") for name, df in written.items()],
    )


# ------------------------------------------------------------ reference SQL (DuckDB dialect)
def _schema_cols(name: str):
    from souk.sources.tables import schema_of

    return [(f.name, f.dataType) for f in schema_of(name).fields]


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, P.NUMERIC_TYPES)


def _is_text(dtype) -> bool:
    from pyspark.sql import types as T

    return isinstance(dtype, T.StringType)


def specification_attributes(spark: SparkSession, base_path: str) -> DataFrame:
    """The top-level keys of product specifications for each category, with their value types and coverage.

    Only specifications that are a JSON object count, the empty one included. Coverage is the share of the
    category's counted products that have the key.
    """
    products = read_tables(spark, base_path, ["products"])["products"]
    specified = products.where(json_kind("specifications") == "object").select(
        "product_category_name",
        F.try_variant_get(F.try_parse_json("specifications"), "$", "map<string,variant>").alias("attributes"),
    )
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = {"ARRAY": "array", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "STRING": "string"}
    json_type = F.coalesce(F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[kind], F.lit("number"))
    totals = specified.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("total"))
    found = (
        specified.select("product_category_name", F.explode("attributes").alias("attribute", "value"))
        .groupBy("product_category_name", "attribute")
        .agg(F.count(F.lit(1)).alias("products"), F.array_sort(F.collect_set(json_type)).alias("value_types"))
    )
    totals = totals.withColumnRenamed("product_category_name", "category")
    return found.join(totals, F.col("category").eqNullSafe(F.col("product_category_name"))).select(
        "product_category_name", "attribute", "products", "value_types", (F.col("products") / F.col("total")).alias("coverage")
    )



COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{d.simpleString()}' AS data_type, COUNT({c}) AS non_null FROM {t}"
    for t in ALL_TABLES for c, d in _schema_cols(t)
)

TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows, {len(_schema_cols(t))}::INTEGER AS columns, "
    f"'{', '.join(c for c, _ in _schema_cols(t))}' AS column_list FROM {t}"
    for t in ALL_TABLES
)

DESCRIBE_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT({c}) AS count, AVG({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, MIN({c}::DOUBLE) AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, "
    f"quantile_cont({c}::DOUBLE, 0.5) AS q50, quantile_cont({c}::DOUBLE, 0.75) AS q75, MAX({c}::DOUBLE) AS max FROM {t}"
    for t in ALL_TABLES for c, d in _schema_cols(t) if _is_numeric(d)
)

DESCRIBE_TEXT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COALESCE(SUM(n), 0)::BIGINT AS count, COUNT(v) AS unique, "
    f"arg_min(v, (-n, v)) AS top, COALESCE(MAX(n), 0) AS freq "
    f"FROM (SELECT {c} AS v, COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY 1)"
    for t in ALL_TABLES for c, d in _schema_cols(t) if _is_text(d)
)

NULL_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CAST(round_even(CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DECIMAL(38,10)) * 100 / COUNT(*), 2) AS DECIMAL(5,2)) "
    f"AS null_percent FROM {t}"
    for t in ALL_TABLES for c, _ in _schema_cols(t)
) + "\n) WHERE null_count > 0 ORDER BY null_percent DESC, table_name, column_name"

DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS duplicate_rows"
    for t in ALL_TABLES
)

KEY_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, COUNT(DISTINCT {c}) AS distinct_keys, "
    f"COUNT(*) - COUNT(DISTINCT {c}) AS difference FROM {t}"
    for t, c in KEY_COLUMNS
)

ORPHAN_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS relation, (SELECT COUNT(DISTINCT {r.column}) FROM {r.child}) AS source_values, "
    f"(SELECT COUNT(DISTINCT {r.parent_column}) FROM {r.parent}) AS target_values, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT {r.column} AS v FROM {r.child} WHERE {r.column} IS NOT NULL) "
    f"WHERE v NOT IN (SELECT {r.parent_column} FROM {r.parent} WHERE {r.parent_column} IS NOT NULL)) AS missing_values"
    for r in model.RELATIONS
)


def _wide_sql() -> str:
    from souk.plans.marts import ORDERS_FULL_SQL

    return ORDERS_FULL_SQL


DEPENDENCY_COUNTS_SQL = f"""
WITH w AS ({_wide_sql()})
SELECT 'customer' AS entity, customer_id AS entity_id, COUNT(DISTINCT customer_zip_code_prefix) AS zip_count,
       COUNT(DISTINCT customer_city) AS city_count, COUNT(DISTINCT customer_state) AS state_count
FROM w WHERE customer_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'seller', seller_id, COUNT(DISTINCT seller_zip_code_prefix), COUNT(DISTINCT seller_city),
       COUNT(DISTINCT seller_state)
FROM w WHERE seller_id IS NOT NULL GROUP BY 2
"""


def _audit_sql(links: list[tuple[list[str], str]], wide: str) -> str:
    parts = []
    for det, dep in links:
        cols = ", ".join(det)
        not_null = " AND ".join(f"{c} IS NOT NULL" for c in det)
        parts.append(
            f"SELECT '{','.join(det)}' AS determinant, '{dep}' AS dependent, COUNT(*) AS keys, "
            f"COUNT(*) FILTER (WHERE n > 1) AS violating_keys "
            f"FROM (SELECT {cols}, COUNT(DISTINCT {dep}) AS n FROM w WHERE {not_null} GROUP BY {cols})"
        )
    return f"WITH w AS ({wide})\n" + "\nUNION ALL\n".join(parts)


PARTIAL_DEPENDENCY_AUDIT_SQL = _audit_sql(
    [(det, dep) for _, det, deps in PARTIAL_DEPENDENCIES for dep in deps], _wide_sql()
)

TRANSITIVE_DEPENDENCY_AUDIT_SQL = _audit_sql(
    [(det, dep) for _, det, dep in TRANSITIVE_LINKS],
    f"SELECT w0.*, ct.product_category_name_english FROM ({_wide_sql()}) w0 "
    f"LEFT JOIN category_translation ct ON ct.product_category_name = w0.product_category_name",
)

_SUBJECTS_SQL = """
WITH s AS (
  SELECT 'products_by_category' AS subject, product_category_name AS value, COUNT(*) AS count FROM products GROUP BY 2
  UNION ALL
  SELECT 'items_by_category', p.product_category_name, COUNT(*) FROM order_items i
  LEFT JOIN products p ON p.product_id = i.product_id GROUP BY 2
  UNION ALL
  SELECT 'sellers_by_state', seller_state, COUNT(*) FROM sellers GROUP BY 2)
"""

VALUE_SHARES_SQL = _SUBJECTS_SQL + """
SELECT subject, value, count, count / SUM(count) OVER (PARTITION BY subject) AS share FROM s
"""

CONCENTRATION_HHI_SQL = _SUBJECTS_SQL + """
SELECT subject, COUNT(*) AS groups, SUM(count)::BIGINT AS total,
       SUM(count::DOUBLE * count) / (SUM(count)::DOUBLE * SUM(count)) AS hhi
FROM s GROUP BY 1
"""

PARTITION_KEY_SKEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS distinct_values, "
    f"arg_min(v, (-n, v IS NULL, v)) AS top_value, MAX(n) / SUM(n) AS top_share, "
    f"SUM(n::DOUBLE * n) / (SUM(n)::DOUBLE * SUM(n)) AS hhi "
    f"FROM (SELECT {c}::VARCHAR AS v, COUNT(*) AS n FROM {t} GROUP BY 1)"
    for t, c in SKEW_CANDIDATES
)

SPECIFICATION_ATTRIBUTES_SQL = f"""
WITH s AS (SELECT product_category_name AS c, specifications::JSON AS j FROM products
           WHERE {json_kind_sql('specifications')} = 'object'),
n AS (SELECT c, COUNT(*) AS total FROM s GROUP BY 1),
k AS (SELECT c, attribute, json_type(json_extract(j, '$."' || attribute || '"')) AS t
      FROM (SELECT c, j, unnest(json_keys(j)) AS attribute FROM s))
SELECT k.c AS product_category_name, attribute, COUNT(*) AS products,
       list_sort(list(DISTINCT CASE t WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                                      WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' ELSE 'number' END)) AS value_types,
       COUNT(*) / ANY_VALUE(total) AS coverage
FROM k JOIN n ON n.c IS NOT DISTINCT FROM k.c GROUP BY 1, 2
"""
