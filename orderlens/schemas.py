"""Declared schemas, keys and status sets of the marketplace tables.

Raw tables are read with these schemas and never inferred, so a source that
drifts fails at the scan instead of silently changing a type downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

# The five order lifecycle timestamps, in lifecycle order, then the estimate.
PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"
ORDER_TIMESTAMPS = [PURCHASE, APPROVED, CARRIER, DELIVERED, ESTIMATE]
LIFECYCLE = [PURCHASE, APPROVED, CARRIER, DELIVERED]

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        *[(c, S) for c in ORDER_TIMESTAMPS],
    ),
    "order_items": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S),
    ),
    "products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "product_category_name_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "site_events": _struct(
        ("event_id", L), ("user_id", L), ("event_ts", TimestampNTZType()),
        ("event_type", S), ("session_id", S),
    ),
}

# The nine marketplace source tables a load copies into the raw area.
SOURCE_TABLES = [
    "shop_orders", "order_items", "order_payments", "order_reviews", "customers",
    "sellers", "products", "geolocation", "product_category_name_translation",
]

# The seven raw tables that staging reads.
STAGED_SOURCES = [
    "shop_orders", "order_items", "order_payments", "customers", "sellers", "products",
    "product_category_name_translation",
]

# Order statuses, split into the three sets the marts use.
OPEN_STATUSES = ["created", "approved", "invoiced", "processing", "shipped"]
DONE_STATUS = "delivered"
VOID_STATUSES = ["canceled", "unavailable"]
ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved"]
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]

# Declared grain of each staged table.
KEYS: dict[str, list[str]] = {
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "product_category_name_translation": ["product_category_name"],
}

BOOL = BooleanType()
