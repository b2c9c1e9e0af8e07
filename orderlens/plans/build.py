"""The batch build: stage, test, build and store the seven marts.

Stored layout: one Parquet dataset per mart, ``<dest>/<model>.parquet``. The
facts and the daily table are partitioned by ``purchase_month`` (first day of
the purchase month) so that a refresh rewrites only the months that changed;
dimensions and the backlog snapshot are stored whole.
"""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlens.operators import quality
from orderlens.operators.marts import fct_seller_order_fulfillment
from orderlens.plans.models import MART_INPUTS, REQUIRED_COLUMNS, STAGING_MODELS, build_mart, staged_models
from orderlens.schemas import PURCHASE
from orderlens.sources.tables import clustered_by, overwrite, stored_tables, table_path

PARTITION_COLUMN = "purchase_month"
# Name of the stored table of data-test results of the last build.
TEST_RESULTS = "data_tests"
# Marts stored by purchase month, with their columns.
MONTHLY_MARTS = {
    "fct_order_fulfillment": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
        "fulfillment_days double, approval_to_carrier_days double, is_delivered_on_time int"),
    "fct_seller_order_fulfillment": (
        "order_id string, seller_id string, shipping_limit_date timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, is_seller_handoff_on_time int, seller_handoff_days double"),
    "daily_operations_metrics": (
        "order_day timestamp_ntz, purchased_orders bigint, shipped_day bigint, delivered_day bigint"),
}

_STATUS_SCHEMA = StructType([
    StructField("model", StringType(), False),
    StructField("status", StringType(), False),
    StructField("row_count", LongType(), True),
])


def month_of(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month")


def storable(name: str, stg: Mapping[str, DataFrame], as_of: str | dt.date | None,
             orders: DataFrame | None = None, items: DataFrame | None = None) -> DataFrame:
    """A mart with the partition column it is stored under.

    ``orders`` (staged) restricts the monthly marts to those orders, which is
    how a refresh recomputes only the changed months; ``items`` (staged) may
    narrow the items read for them the same way.
    """
    if name not in MONTHLY_MARTS:
        return build_mart(name, stg, as_of)
    overrides = {}
    if orders is not None:
        overrides["stg_orders"] = orders
    if items is not None:
        overrides["stg_order_items"] = items
    scoped = ChainMap(overrides, stg)
    mart = build_mart(name, scoped, as_of)
    if name == "fct_order_fulfillment":
        return mart.withColumn(PARTITION_COLUMN, month_of(PURCHASE))
    if name == "daily_operations_metrics":
        return mart.withColumn(PARTITION_COLUMN, month_of("order_day"))
    # The seller fact has no purchase time of its own: carry its order's month.
    ords = scoped["stg_orders"].withColumn(PARTITION_COLUMN, month_of(PURCHASE))
    return fct_seller_order_fulfillment(scoped["stg_order_items"], ords, carry=[PARTITION_COLUMN])


def write_mart(df: DataFrame, dest: str, name: str) -> None:
    """Store a whole mart, replacing an earlier copy."""
    if name in MONTHLY_MARTS:
        (overwrite(clustered_by(df, PARTITION_COLUMN))
         .option("partitionOverwriteMode", "static").partitionBy(PARTITION_COLUMN)
         .parquet(table_path(dest, name)))
    else:
        overwrite(df).parquet(table_path(dest, name))


def read_mart(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """A stored mart with the columns of its query (the storage partition column dropped)."""
    if name not in MONTHLY_MARTS:
        return spark.read.parquet(table_path(dest, name))
    # A monthly mart without rows has no files to take a schema from.
    schema = f"{MONTHLY_MARTS[name]}, {PARTITION_COLUMN} date"
    return spark.read.schema(schema).parquet(table_path(dest, name)).drop(PARTITION_COLUMN)


def write_all_marts(stg: Mapping[str, DataFrame], dest: str, as_of: str | dt.date | None) -> None:
    """Store all seven marts, ignoring test results."""
    for name in MART_INPUTS:
        write_mart(storable(name, stg, as_of), dest, name)


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    if not tables:
        return {}
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("model"), "n")
             for name, df in tables.items()]
    return {r.model: r.n for r in reduce(DataFrame.unionByName, parts).collect()}


def require_columns(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The seven raw tables that staging reads, as stored; raises when one lacks a column that staging reads."""
    tables = stored_tables(spark, raw_root, REQUIRED_COLUMNS)
    lacking = quality.check_required_columns(spark, tables, REQUIRED_COLUMNS)
    if names := [f"{r.table_name}.{r.column_name}" for r in lacking.collect()]:
        raise ValueError(f"raw tables lack required columns: {', '.join(names)}")
    return tables


def build_marts(spark: SparkSession, raw_root: str, dest: str,
                as_of: str | dt.date | None = None) -> DataFrame:
    """One batch build over the raw area ``raw_root`` into ``dest``.

    Raises when a raw table lacks a column that staging reads.
    Stages the seven raw tables, runs their data tests, then builds and stores
    each mart whose inputs passed; a mart reading a staging model with a
    failed test is skipped and not written, and its own tests are skipped too.
    The marts' own tests run once they are stored. Returns one row per model:
    ``model, status, row_count`` (NULL when skipped).
    """
    require_columns(spark, raw_root)
    stg = staged_models(spark, raw_root)
    staging_checks = [c for c in quality.DEFAULT_SUITE if c.model in STAGING_MODELS]
    results = quality.check_suite(stg, staging_checks).collect()
    failed = {r.model for r in results if not r.passed}
    built: list[str] = []
    for name, inputs in MART_INPUTS.items():
        if failed.intersection(inputs):
            continue
        write_mart(storable(name, stg, as_of), dest, name)
        built.append(name)
    stored = {name: read_mart(spark, dest, name) for name in built}
    mart_checks = [c for c in quality.DEFAULT_SUITE if c.model in stored]
    if mart_checks:
        results += quality.check_suite(stored, mart_checks).collect()
    # The test results are stored beside the marts as the build's record.
    spark.createDataFrame(results).write.mode("overwrite").parquet(table_path(dest, TEST_RESULTS))
    counts = _row_counts({**stg, **stored})
    rows = [(m, "built", counts[m]) for m in STAGING_MODELS]
    rows += [(m, "built", counts[m]) if m in stored else (m, "skipped", None) for m in MART_INPUTS]
    return spark.createDataFrame(rows, _STATUS_SCHEMA)


# Reference SQL (DuckDB) over tables named as the raw tables.

def mart_sql(as_of: str) -> dict[str, str]:
    from orderlens.operators import marts

    return {
        "fct_order_fulfillment": marts.FCT_ORDER_FULFILLMENT_SQL,
        "fct_seller_order_fulfillment": marts.FCT_SELLER_ORDER_FULFILLMENT_SQL,
        "dim_customers": marts.DIM_CUSTOMERS_SQL,
        "dim_sellers": marts.DIM_SELLERS_SQL,
        "dim_products": marts.DIM_PRODUCTS_SQL,
        "daily_operations_metrics": marts.DAILY_OPERATIONS_METRICS_SQL,
        "daily_backlog_snapshot": marts.daily_backlog_snapshot_sql(as_of),
    }


def build_marts_sql(as_of: str) -> str:
    """Model, status and row count of a build: a mart is skipped when a data
    test of a staging model it reads fails."""
    from orderlens.operators.quality import check_suite_sql
    from orderlens.operators.staging import STAGING_CTES

    parts = [f"SELECT '{m}' AS model, 'built' AS status, count(*) AS row_count FROM ({sql})"
             for m, sql in STAGING_CTES.items()]
    failed = f"(SELECT DISTINCT model FROM ({check_suite_sql()}) WHERE NOT passed)"
    for m, sql in mart_sql(as_of).items():
        inputs = ", ".join(f"'{i}'" for i in MART_INPUTS[m])
        blocked = f"EXISTS (SELECT 1 FROM {failed} f WHERE f.model IN ({inputs}))"
        parts.append(f"SELECT '{m}', CASE WHEN {blocked} THEN 'skipped' ELSE 'built' END, "
                     f"CASE WHEN {blocked} THEN NULL ELSE (SELECT count(*) FROM ({sql})) END")
    return " UNION ALL ".join(parts)
