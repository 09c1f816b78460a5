"""Declarative description of the relational model.

One spec drives loading, checking and changing the tables, as the schema
definition does for a database: required columns, value rules, natural
keys, references between tables with their delete actions, and JSON shape
rules.
"""

from __future__ import annotations

from dataclasses import dataclass

# Columns that must not be NULL, per raw table.
REQUIRED: dict[str, list[str]] = {
    "category_translation": ["product_category_name", "product_category_name_english"],
    "customers": ["customer_id", "customer_unique_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
    "order_items": ["order_id", "order_item_id", "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_score"],
    "geolocation": ["geolocation_zip_code_prefix"],
}

PRODUCT_MEASURES = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


@dataclass(frozen=True)
class ValueRule:
    table: str
    column: str
    low: int | None = 0
    high: int | None = None

    def sql(self) -> str:
        """The rule as a SQL predicate; a NULL value passes."""
        parts = []
        if self.low is not None:
            parts.append(f"{self.column} >= {self.low}")
        if self.high is not None:
            parts.append(f"{self.column} <= {self.high}")
        return " AND ".join(parts)


# The twelve value rules: non-negative measures, money and installments; scores 1 to 5.
VALUE_RULES: list[ValueRule] = (
    [ValueRule("products", c) for c in PRODUCT_MEASURES]
    + [
        ValueRule("order_items", "price"),
        ValueRule("order_items", "freight_value"),
        ValueRule("order_payments", "payment_installments"),
        ValueRule("order_payments", "payment_value"),
        ValueRule("order_reviews", "review_score", 1, 5),
    ]
)

# Natural key of every table that has one.
NATURAL_KEYS: dict[str, list[str]] = {
    "category_translation": ["product_category_name"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
}


@dataclass(frozen=True)
class Relation:
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "restrict" or "set_null"

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column} -> {self.parent}.{self.parent_column}"


# The seven references between tables and what deleting a parent does to children.
RELATIONS: list[Relation] = [
    Relation("products", "product_category_name", "category_translation", "product_category_name", "set_null"),
    Relation("shop_orders", "customer_id", "customers", "customer_id", "restrict"),
    Relation("order_items", "order_id", "shop_orders", "order_id", "cascade"),
    Relation("order_items", "product_id", "products", "product_id", "restrict"),
    Relation("order_items", "seller_id", "sellers", "seller_id", "restrict"),
    Relation("order_payments", "order_id", "shop_orders", "order_id", "cascade"),
    Relation("order_reviews", "order_id", "shop_orders", "order_id", "cascade"),
]

# JSON columns and the top-level kinds they may hold.
JSON_SHAPES: dict[tuple[str, str], tuple[str, ...]] = {
    ("products", "specifications"): ("object",),
    ("shop_orders", "lifecycle"): ("array", "object"),
}

# Two-letter state columns.
STATE_COLUMNS: dict[str, str] = {
    "customers": "customer_state",
    "sellers": "seller_state",
}

# The five business time columns of an order, as text.
ORDER_TIMES = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
