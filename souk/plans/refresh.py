"""The periodic end-to-end refresh.

One run loads and validates the raw files, with the order change feed applied,
into the keyed model. From the loaded rows it recomputes the four dashboard
views as new snapshots, rebuilds every document collection and syncs it into
its published version, so that a rejected row counts nowhere. It returns a
report of what each step wrote. Each step commits on its own, so a rerun after a stop
redoes only work whose results are identical.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.sync import sync_documents
from souk.operators.validation import validation_errors
from souk.plans import documents as D
from souk.plans import views
from souk.plans.changes import merge_order_changes
from souk.plans.documents import run_time
from souk.plans.load import load_model
from souk.sources import storage
from souk.sources.tables import ALL_TABLES, MODEL_TABLES, read_tables, schema_of

VIEW_KEYS = {
    "sales_by_category_monthly": (views.sales_by_category_monthly, views.SALES_KEY, False),
    "customer_segments": (views.customer_segments, views.SEGMENTS_KEY, False),
    "seller_performance_monthly": (views.seller_performance_monthly, views.SELLER_KEY, False),
    "geo_sales_summary": (views.geo_sales_summary, views.GEO_KEY, True),
}

COLLECTIONS = {
    "product_catalog": (D.product_catalog, ["product_id"], D.CATALOG_VALIDATOR),
    "customer_profiles": (D.customer_profiles, ["customer_id"], D.PROFILE_VALIDATOR),
    "seller_performance": (D.seller_documents, ["seller_id"], D.SELLER_VALIDATOR),
    "geo_analytics": (D.geo_analytics, ["geo_key"], D.GEO_VALIDATOR),
    "review_documents": (D.review_documents, ["review_id", "order_id"], D.REVIEW_VALIDATOR),
    "order_timeline": (D.order_timeline, ["order_id"], D.TIMELINE_VALIDATOR),
}


def build_datasets(t: dict[str, DataFrame], as_of: datetime | None = None) -> dict[str, DataFrame]:
    """The four views and the valid documents of the six collections, built from tables in their raw form."""
    built = {name: build(t) for name, (build, _, _) in VIEW_KEYS.items()}
    for name, (build, _, validator) in COLLECTIONS.items():
        docs = build(t, as_of)
        built[name] = docs.where(F.size(validation_errors(docs.schema, validator)) == 0)
    return built


def publish_datasets(spark: SparkSession, t: dict[str, DataFrame], as_of: datetime | None = None, root: str | None = None) -> None:
    """Build all views and collections as of one time and publish them in one commit of that time."""
    as_of, root = run_time(as_of), root or storage.storage_root(spark)
    versions = {name: storage.write_version(df, root, name) for name, df in build_datasets(t, as_of).items()}
    storage.commit(spark, root, versions, as_of)


def as_delivered(loaded: dict[str, DataFrame], t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The loaded rows with the columns and types of the raw tables, which views and documents are built from.

    Geolocation samples stay as they are in ``t``, since the model holds one place for each zip prefix.
    """
    typed = {n: [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(n)] for n in MODEL_TABLES if n in loaded}
    return {**t, **{name: loaded[name].select(*columns) for name, columns in typed.items()}}


def _row_count(df: DataFrame, step: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(step).alias("step"), F.lit(name).alias("name"), F.lit(None).cast("string").alias("detail"), "rows"
    )


def full_refresh_cycle(spark: SparkSession, base_path: str, as_of: datetime | None = None) -> DataFrame:
    """Load, refresh the views, rebuild and sync the collections; report rows per step and outcome."""
    stamp = run_time(as_of)
    root = storage.storage_root(spark)
    t = read_tables(spark, base_path, ALL_TABLES)
    report: list[DataFrame] = []

    t["shop_orders"] = merge_order_changes(t["shop_orders"], t["order_changes"], stamp).drop("updated_at")
    loaded = load_model(spark, {n: t[n] for n in MODEL_TABLES}, stamp, root)
    t = as_delivered(loaded, t)
    report += [_row_count(df, "load", name) for name, df in loaded.items() if not name.startswith("keys_")]

    for name, (build, key, null_safe) in VIEW_KEYS.items():
        snapshot = storage.publish(spark, build(t), name, key=key, null_safe_key=null_safe, root=root)
        report.append(_row_count(snapshot, "refresh_view", name))

    for name, (build, key, validator) in COLLECTIONS.items():
        previous = storage.read_current(spark, root, name)
        fresh_version = storage.write_version(build(t, stamp), root, f"{name}_fresh")
        fresh = spark.read.parquet(storage.version_path(root, f"{name}_fresh", fresh_version))
        result = sync_documents(previous, fresh, key, validator, stamp)
        written = storage.publish_together(spark, {name: result.merged, f"{name}_sync_log": result.tagged})
        report.append(_row_count(written[name], "collection", name))
        report.append(
            written[f"{name}_sync_log"].groupBy("action").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("sync").alias("step"), F.lit(name).alias("name"), F.col("action").alias("detail"), "rows"
            )
        )
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out
