"""Staging: one typed view per raw table.

Each function casts and renames columns and drops rows without a key. None
joins, aggregates or removes repeated rows, so every staging step is a
narrow projection and filter that runs inside the scan stage with no shuffle.
The ``*_SQL`` constants state the same views in DuckDB SQL over tables named
as the raw tables; they serve as reference queries in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_timestamp, to_decimal2, to_whole_int
from orderlens.schemas import ORDER_TIMESTAMPS


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with the five lifecycle texts read as ``timestamp_ntz``; NULL ids dropped."""
    return orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Items with the hand-off deadline as a timestamp and money as decimals."""
    return items.where(F.col("order_id").isNotNull()).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        to_decimal2("price").alias("price"),
        to_decimal2("freight_value").alias("freight_value"),
    )


def stg_order_payments(payments: DataFrame) -> DataFrame:
    """Payments with the value as a two-place decimal; NULL order ids dropped."""
    return payments.where(F.col("order_id").isNotNull()).select(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        to_decimal2("payment_value").alias("payment_value"),
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    """Customers as they are; NULL customer ids dropped, nothing cast."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with the post code as unpadded text; NULL seller ids dropped."""
    return sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id",
        F.col("seller_zip_code_prefix").cast("string").alias("seller_zip_code_prefix"),
        "seller_city", "seller_state",
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Products with counts as integers and measures as decimals.

    The description-length column gets its correct spelling; the name-length
    column keeps the source's spelling, as downstream readers expect.
    """
    return products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_category_name",
        to_whole_int("product_name_lenght").alias("product_name_lenght"),
        to_whole_int("product_description_lenght").alias("product_description_length"),
        to_whole_int("product_photos_qty").alias("product_photos_qty"),
        *[to_decimal2(c).alias(c) for c in
          ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]],
    )


def stg_product_category_name_translation(translation: DataFrame) -> DataFrame:
    """The category lookup; rows without a category name dropped."""
    return translation.where(F.col("product_category_name").isNotNull()).select(
        "product_category_name", "product_category_name_english",
    )


def duck_timestamp(c: str) -> str:
    """DuckDB expression reading timestamp text as staging does (invalid text fails)."""
    formats = ", ".join(f"'%Y-%m-%d{sep}%H:%M{sec}'" for sep in (" ", "T")
                        for sec in (":%S", ":%S.%f", ""))
    return f"CAST(strptime(trim({c}), [{formats}]) AS TIMESTAMP)"


def _duck_ts(c: str) -> str:
    return f"{duck_timestamp(c)} AS {c}"


STG_ORDERS_SQL = (
    "SELECT order_id, customer_id, order_status, "
    + ", ".join(_duck_ts(c) for c in ORDER_TIMESTAMPS)
    + " FROM shop_orders WHERE order_id IS NOT NULL"
)

STG_ORDER_ITEMS_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, "
    + _duck_ts("shipping_limit_date")
    + ", CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value"
    " FROM order_items WHERE order_id IS NOT NULL"
)

STG_ORDER_PAYMENTS_SQL = (
    "SELECT order_id, payment_sequential, payment_type, payment_installments,"
    " CAST(payment_value AS DECIMAL(18,2)) AS payment_value"
    " FROM order_payments WHERE order_id IS NOT NULL"
)

STG_CUSTOMERS_SQL = (
    "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state"
    " FROM customers WHERE customer_id IS NOT NULL"
)

STG_SELLERS_SQL = (
    "SELECT seller_id, CAST(seller_zip_code_prefix AS VARCHAR) AS seller_zip_code_prefix,"
    " seller_city, seller_state FROM sellers WHERE seller_id IS NOT NULL"
)

STG_PRODUCTS_SQL = (
    "SELECT product_id, product_category_name,"
    " CAST(round_even(product_name_lenght, 0) AS INTEGER) AS product_name_lenght,"
    " CAST(round_even(product_description_lenght, 0) AS INTEGER) AS product_description_length,"
    " CAST(round_even(product_photos_qty, 0) AS INTEGER) AS product_photos_qty,"
    " CAST(product_weight_g AS DECIMAL(18,2)) AS product_weight_g,"
    " CAST(product_length_cm AS DECIMAL(18,2)) AS product_length_cm,"
    " CAST(product_height_cm AS DECIMAL(18,2)) AS product_height_cm,"
    " CAST(product_width_cm AS DECIMAL(18,2)) AS product_width_cm"
    " FROM products WHERE product_id IS NOT NULL"
)

STG_PRODUCT_CATEGORY_NAME_TRANSLATION_SQL = (
    "SELECT product_category_name, product_category_name_english"
    " FROM product_category_name_translation WHERE product_category_name IS NOT NULL"
)

# Staging views as a WITH prefix for the reference SQL of later models.
STAGING_CTES = {
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_order_payments": STG_ORDER_PAYMENTS_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_sellers": STG_SELLERS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_product_category_name_translation": STG_PRODUCT_CATEGORY_NAME_TRANSLATION_SQL,
}


def with_staging(*names: str) -> str:
    """``WITH`` clause defining the named staging views, for reference SQL."""
    return "WITH " + ", ".join(f"{n} AS ({STAGING_CTES[n]})" for n in names) + " "
