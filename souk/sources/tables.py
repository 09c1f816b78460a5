"""The raw marketplace tables as the loading job receives them.

Each table is one Parquet dataset named after the table under a base path.
Reads declare the expected schema, so a file with a drifting schema fails
fast instead of silently changing types downstream, and so Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared layout of every raw table, in stored column order.
RAW_SCHEMAS: dict[str, str] = {
    "category_translation": "product_category_name string, product_category_name_english string",
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    "products": (
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int, "
        "specifications string, photo_urls array<string>"
    ),
    "shop_orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string, lifecycle string"
    ),
    "order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date string, price decimal(12,2), freight_value decimal(12,2)"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value decimal(12,2)"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "geolocation": (
        "geolocation_zip_code_prefix int, geolocation_lat decimal(10,7), geolocation_lng decimal(10,7), "
        "geolocation_city string, geolocation_state string"
    ),
    "order_changes": (
        "change_id bigint, order_id string, order_status string, changed_at timestamp_ntz, "
        "received_at timestamp_ntz, order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string"
    ),
}

# The nine tables of the relational model, parents before children.
MODEL_TABLES = [
    "category_translation",
    "customers",
    "sellers",
    "products",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "geolocation",
]

# The model tables plus the order status change feed.
ALL_TABLES = MODEL_TABLES + ["order_changes"]


def _type_of(text: str) -> DataType:
    text = text.strip()
    simple = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "timestamp_ntz": TimestampNTZType()}
    if text in simple:
        return simple[text]
    found = re.fullmatch(r"decimal\((\d+),(\d+)\)", text)
    if found:
        return DecimalType(int(found.group(1)), int(found.group(2)))
    found = re.fullmatch(r"array<(.+)>", text)
    if found:
        return ArrayType(_type_of(found.group(1)))
    raise ValueError(f"unsupported column type {text!r}")


def schema_of(name: str) -> StructType:
    """The declared schema of a raw table (built without a running session)."""
    fields = []
    for part in re.split(r",\s*(?![^()<>]*[)>])", RAW_SCHEMAS[name]):
        col, type_text = part.strip().split(" ", 1)
        fields.append(StructField(col, _type_of(type_text), True))
    return StructType(fields)


def table_path(base_path: str, name: str) -> str:
    return f"{base_path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_path, name))


def read_tables(spark: SparkSession, base_path: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several raw tables into a dict keyed by table name."""
    return {n: read_table(spark, base_path, n) for n in (names or ALL_TABLES)}


def read_csv_tables(
    spark: SparkSession,
    base_path: str,
    files: dict[str, str],
    null_tokens: tuple[str, ...] = (),
) -> dict[str, DataFrame]:
    """Read headered CSV exports (one file per table) into DataFrames with the declared schemas.

    Quoted fields may hold line breaks and doubled quotes; a leading byte-order
    mark is ignored. Values listed in ``null_tokens`` read as NULL. Times stay
    text and are parsed by the conforming jobs. A multi-line CSV file is read by
    a single task, so large exports are best converted to Parquet once.
    """
    from pyspark.sql import functions as F

    out = {}
    for name, file_name in files.items():
        schema = schema_of(name)
        raw = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .csv(f"{base_path.rstrip('/')}/{file_name}")
        )
        # Header names may carry a byte-order mark on the first column.
        raw = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
        cols = []
        for field in schema.fields:
            c = F.col(field.name)
            if null_tokens:
                c = F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)
            if field.dataType.simpleString() == "array<string>":
                c = F.from_json(c, "array<string>")
            elif field.dataType.simpleString() in ("int", "bigint"):
                # Whole numbers written with a fraction ("3.0") go through decimal.
                as_dec = c.try_cast("decimal(38,10)")
                c = F.coalesce(
                    c.try_cast(field.dataType),
                    F.when(as_dec == F.floor(as_dec), as_dec.try_cast(field.dataType)),
                )
            elif field.dataType.simpleString() != "string":
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        out[name] = raw.select(*cols)
    return out
