"""The dashboard refresh: every tile computed from the stored marts in one
job, as one long table ``tile, subject, metric, value``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import metrics
from orderlens.plans.build import read_mart


# Tiles: name, the metric columns shown, and how the subject is written.
TILES = [
    ("operations_overview", ["purchased_orders", "shipped_day", "delivered_day"], "order_day", "%Y-%m-%d"),
    ("fulfillment_trend", ["delivered_orders", "avg_fulfillment_days"], "period", "%Y-%m"),
    ("on_time_delivery", ["delivered_orders", "on_time_orders", "on_time_rate"], None, None),
    ("seller_handoff", ["row_count", "seller_on_time_rate"], None, None),
    ("backlog", ["total_backlog", "at_risk_count"], None, None),
    ("customer_state_delays", ["delivered_orders", "late_orders", "late_rate", "avg_fulfillment_days"],
     "customer_state", None),
    ("seller_state_delays", ["handoffs", "late_handoffs", "late_rate", "avg_handoff_days"], "seller_state", None),
]


def _long(df: DataFrame, tile: str, subject, metric_cols: list[str]) -> DataFrame:
    values = df.select(subject.cast("string").alias("subject"),
                       *[F.col(c).cast("double").alias(c) for c in metric_cols])
    return values.unpivot(["subject"], metric_cols, "metric", "value").select(
        F.lit(tile).alias("tile"), "subject", "metric", "value")


def dashboard_refresh(spark: SparkSession, mart_root: str) -> DataFrame:
    """All dashboard tiles from the marts stored in ``mart_root``.

    The backlog tile shows the stored snapshot, taken at the batch date of the
    build that stored it. No raw table is read.
    """
    daily = read_mart(spark, mart_root, "daily_operations_metrics")
    fact = read_mart(spark, mart_root, "fct_order_fulfillment")
    seller_fact = read_mart(spark, mart_root, "fct_seller_order_fulfillment")
    backlog = read_mart(spark, mart_root, "daily_backlog_snapshot")
    customers = read_mart(spark, mart_root, "dim_customers")
    sellers = read_mart(spark, mart_root, "dim_sellers")
    frames = {
        "operations_overview": metrics.operations_overview(daily, 5),
        "fulfillment_trend": metrics.fulfillment_trend(fact, "month"),
        "on_time_delivery": metrics.on_time_delivery_rate(fact),
        "seller_handoff": metrics.seller_handoff_rate(seller_fact),
        "backlog": metrics.backlog_summary(backlog),
        "customer_state_delays": metrics.delays_by_customer_state(fact, customers),
        "seller_state_delays": metrics.delays_by_seller_state(seller_fact, sellers),
    }
    parts = []
    for tile, cols, subject, fmt in TILES:
        if subject is None:
            label = F.lit(None)
        elif fmt is None:
            label = F.col(subject)
        else:
            label = F.date_format(subject, fmt.replace("%Y", "yyyy").replace("%m", "MM").replace("%d", "dd"))
        parts.append(_long(frames[tile], tile, label, cols))
    return reduce(DataFrame.unionByName, parts)


def dashboard_refresh_sql(as_of: str) -> str:
    """Reference SQL (DuckDB) of the tiles of marts built from the raw tables at ``as_of``."""
    sources = {
        "operations_overview": metrics.OPERATIONS_OVERVIEW_SQL,
        "fulfillment_trend": metrics.fulfillment_trend_sql("month"),
        "on_time_delivery": metrics.ON_TIME_DELIVERY_RATE_SQL,
        "seller_handoff": metrics.SELLER_HANDOFF_RATE_SQL,
        "backlog": metrics.backlog_summary_sql(as_of),
        "customer_state_delays": metrics.DELAYS_BY_CUSTOMER_STATE_SQL,
        "seller_state_delays": metrics.DELAYS_BY_SELLER_STATE_SQL,
    }
    parts = []
    for tile, cols, subject, fmt in TILES:
        if subject is None:
            label = "CAST(NULL AS VARCHAR)"
        elif fmt is None:
            label = subject
        else:
            label = f"strftime({subject}, '{fmt}')"
        for c in cols:
            parts.append(f"SELECT '{tile}' AS tile, {label} AS subject, '{c}' AS metric, "
                         f"CAST({c} AS DOUBLE) AS value FROM ({sources[tile]})")
    return " UNION ALL ".join(parts)
