"""Declared schemas of the raw extracts and the clean tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(18, 2)


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers_raw": T.StructType(
        _text("customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code_prefix")
    ),
    "sellers_raw": T.StructType(_text("seller_id", "seller_city", "seller_state")),
    "products_raw": T.StructType(_text("product_id", "product_category_name", "product_weight_g")),
    "orders_raw": T.StructType(_text("order_id", "customer_id", "order_status", *TIME_COLUMNS)),
    "order_items_raw": T.StructType(
        [
            T.StructField("order_id", S, True),
            T.StructField("order_item_id", L, True),
            *_text("product_id", "seller_id", "price", "freight_value"),
        ]
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType(
        [
            *_text("customer_id", "customer_unique_id", "customer_city", "customer_state"),
            T.StructField("customer_zip_code_prefix", L, True),
        ]
    ),
    "sellers": T.StructType(_text("seller_id", "seller_city", "seller_state")),
    "products": T.StructType(
        [*_text("product_id", "product_category_name"), T.StructField("product_weight_g", D, True)]
    ),
    "orders": T.StructType(
        [*_text("order_id", "customer_id", "order_status"), *[T.StructField(c, TS, True) for c in TIME_COLUMNS]]
    ),
    "order_items": T.StructType(
        [
            T.StructField("id", L, True),
            T.StructField("order_id", S, True),
            T.StructField("order_item_id", L, True),
            *_text("product_id", "seller_id"),
            T.StructField("price", PRICE, True),
            T.StructField("freight_value", D, True),
        ]
    ),
}

# Which raw extract feeds each clean table.
RAW_OF_CLEAN = {
    "customers": "customers_raw",
    "sellers": "sellers_raw",
    "products": "products_raw",
    "orders": "orders_raw",
    "order_items": "order_items_raw",
}

# Order statuses a clean order may carry; matched exactly (case and spaces count).
VALID_STATUSES = ("delivered", "shipped", "processing", "canceled", "unavailable")
