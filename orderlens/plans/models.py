"""The model graph: raw tables → staging views → marts.

``staged_models`` and ``mart_models`` return lazy DataFrames keyed by model
name; every mart reads staging directly, never another mart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import marts, staging
from orderlens.sources.tables import read_table

STAGING_MODELS = {
    "stg_orders": ("shop_orders", staging.stg_orders),
    "stg_order_items": ("order_items", staging.stg_order_items),
    "stg_order_payments": ("order_payments", staging.stg_order_payments),
    "stg_customers": ("customers", staging.stg_customers),
    "stg_sellers": ("sellers", staging.stg_sellers),
    "stg_products": ("products", staging.stg_products),
    "stg_product_category_name_translation": (
        "product_category_name_translation", staging.stg_product_category_name_translation),
}

# Which staging models each mart reads.
MART_INPUTS = {
    "fct_order_fulfillment": ["stg_orders"],
    "fct_seller_order_fulfillment": ["stg_order_items", "stg_orders"],
    "dim_customers": ["stg_customers"],
    "dim_sellers": ["stg_sellers"],
    "dim_products": ["stg_products", "stg_product_category_name_translation"],
    "daily_operations_metrics": ["stg_orders"],
    "daily_backlog_snapshot": ["stg_orders"],
}

# The raw columns each staging model reads, by raw table.
REQUIRED_COLUMNS = {
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    "price", "freight_value"],
    "order_payments": ["order_id", "payment_sequential", "payment_type", "payment_installments",
                       "payment_value"],
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
                  "customer_state"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "products": ["product_id", "product_category_name", "product_name_lenght",
                 "product_description_lenght", "product_photos_qty", "product_weight_g",
                 "product_length_cm", "product_height_cm", "product_width_cm"],
    "product_category_name_translation": ["product_category_name", "product_category_name_english"],
}


def raw_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


class StagedModels(Mapping):
    """The seven staging views, each planned on first use.

    Planning a view (and resolving its scan) takes time on the driver, and
    most reports read one or two views, so views are built when asked for.
    """

    def __init__(self, raw: Callable[[str], DataFrame]):
        self._raw = raw
        self._views: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._views:
            source, stage = STAGING_MODELS[name]
            self._views[name] = stage(self._raw(source))
        return self._views[name]

    def __iter__(self) -> Iterator[str]:
        return iter(STAGING_MODELS)

    def __len__(self) -> int:
        return len(STAGING_MODELS)


def staged_from(raw: Mapping[str, DataFrame]) -> StagedModels:
    """The seven staging views over raw tables given as DataFrames."""
    return StagedModels(lambda source: raw[source])


def staged_models(spark: SparkSession, root: str) -> StagedModels:
    """The seven staging views over the raw area ``root``."""
    return StagedModels(lambda source: read_table(spark, root, source))


def build_mart(name: str, stg: Mapping[str, DataFrame], as_of: str | dt.date | None = None) -> DataFrame:
    """One mart from the staging views."""
    if name == "fct_order_fulfillment":
        return marts.fct_order_fulfillment(stg["stg_orders"])
    if name == "fct_seller_order_fulfillment":
        return marts.fct_seller_order_fulfillment(stg["stg_order_items"], stg["stg_orders"])
    if name == "dim_customers":
        return marts.dim_customers(stg["stg_customers"])
    if name == "dim_sellers":
        return marts.dim_sellers(stg["stg_sellers"])
    if name == "dim_products":
        return marts.dim_products(stg["stg_products"], stg["stg_product_category_name_translation"])
    if name == "daily_operations_metrics":
        return marts.daily_operations_metrics(stg["stg_orders"])
    if name == "daily_backlog_snapshot":
        return marts.daily_backlog_snapshot(stg["stg_orders"], as_of)
    raise KeyError(name)


def mart_models(stg: Mapping[str, DataFrame], as_of: str | dt.date | None = None) -> dict[str, DataFrame]:
    """The seven marts, lazily."""
    return {name: build_mart(name, stg, as_of) for name in MART_INPUTS}
