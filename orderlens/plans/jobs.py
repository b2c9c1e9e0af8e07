"""Ready-to-run jobs: each takes a session and the folder of raw tables and
returns the result of one report, mart, profile or check with the project's
default parameters.

Batch dates default to the extract of the marketplace data
(``EXTRACT_DATE``). Jobs that store tables write below the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (cities, insights, marts, metrics, profiling, quality, routes, sellers, sessions,
                                 timelines)
from orderlens.plans.models import REQUIRED_COLUMNS, build_mart, raw_tables, staged_models
from orderlens.schemas import (
    LIFECYCLE,
    ORDER_STATUSES,
    ORDER_TIMESTAMPS,
    PURCHASE,
    SOURCE_TABLES,
    STAGED_SOURCES,
)
from orderlens.sources.tables import read_table, stored_tables

# The day the marketplace extract was taken; the default batch date.
EXTRACT_DATE = "2023-10-01"
# The last whole day before the extract.
LAST_FULL_DAY = "2023-09-30"
# First day of the order history.
HISTORY_START = "2021-01-01"


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return staged_models(spark, root)["stg_orders"]


def _stg(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return staged_models(spark, root)


# Scans and sinks.

def scan_source(spark: SparkSession, root: str) -> DataFrame:
    """The raw order table, scanned with its declared schema."""
    from orderlens.sources.tables import scan_source as scan

    return scan(spark, root, "shop_orders")


def materialize_view(spark: SparkSession, root: str) -> DataFrame:
    """The staged orders named as the session view ``stg_orders`` and read through it."""
    from orderlens.sources.tables import materialize_view as name_view

    name_view(_orders(spark, root), "stg_orders")
    return spark.table("stg_orders")


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """The order fact stored in full below the shared work folder and read back."""
    from orderlens.sources import fresh_dir
    from orderlens.sources.tables import materialize_table as store

    return store(fct_order_fulfillment(spark, root), fresh_dir(spark, "fct_order_fulfillment"))


# Staging views.

def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders: lifecycle texts read as timestamps, rows without an id dropped."""
    return _stg(spark, root)["stg_orders"]


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Typed items: hand-off deadline as a timestamp, money as two-place decimals."""
    return _stg(spark, root)["stg_order_items"]


def stg_order_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments: value as a two-place decimal."""
    return _stg(spark, root)["stg_order_payments"]


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers without a NULL id, nothing cast."""
    return _stg(spark, root)["stg_customers"]


def stg_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with the post code as text."""
    return _stg(spark, root)["stg_sellers"]


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed products: counts as integers, measures as decimals."""
    return _stg(spark, root)["stg_products"]


def stg_product_category_name_translation(spark: SparkSession, root: str) -> DataFrame:
    """The category lookup without NULL names."""
    return _stg(spark, root)["stg_product_category_name_translation"]


# Marts.

def fct_order_fulfillment(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders with fulfillment days, approval-to-carrier days and the on-time flag."""
    return build_mart("fct_order_fulfillment", _stg(spark, root))


def fct_seller_order_fulfillment(spark: SparkSession, root: str) -> DataFrame:
    """One row per item that reached the carrier, with the seller's hand-off delay in days."""
    return build_mart("fct_seller_order_fulfillment", _stg(spark, root))


def fct_seller_order_fulfillment_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The seller fact with delays divided by 864000 seconds, as the original model did."""
    stg = _stg(spark, root)
    return marts.fct_seller_order_fulfillment(stg["stg_order_items"], stg["stg_orders"], legacy_scale=True)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: unique id, city and state per customer id."""
    return build_mart("dim_customers", _stg(spark, root))


def dim_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Seller dimension: city and state per seller."""
    return build_mart("dim_sellers", _stg(spark, root))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with the English category name, 'uncategorized' when unmatched."""
    return build_mart("dim_products", _stg(spark, root))


def daily_operations_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase day: orders placed, and how many have a carrier and a delivery time."""
    return build_mart("daily_operations_metrics", _stg(spark, root))


def daily_backlog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Open orders at the extract date, flagged when their estimate has passed."""
    return build_mart("daily_backlog_snapshot", _stg(spark, root), EXTRACT_DATE)


def seller_order_sla(spark: SparkSession, root: str) -> DataFrame:
    """Seller hand-off per order and seller against the earliest item deadline."""
    stg = _stg(spark, root)
    return marts.seller_order_sla(stg["stg_order_items"], stg["stg_orders"])


def daily_event_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Orders purchased, handed to the carrier and delivered on each calendar day."""
    return marts.daily_event_volumes(_orders(spark, root))


def approval_to_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Approval-to-carrier days for every non-void order with both times."""
    return marts.approval_to_carrier(_orders(spark, root))


def backlog_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Orders unfinished at the end of the last whole day, with their risk that day."""
    return marts.backlog_as_of(_orders(spark, root), LAST_FULL_DAY)


def backlog_history(spark: SparkSession, root: str) -> DataFrame:
    """Backlog and at-risk counts at the end of every day of the order history."""
    return marts.backlog_history(_orders(spark, root), HISTORY_START, LAST_FULL_DAY)


def order_payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows and total paid per order."""
    return marts.order_payment_totals(_stg(spark, root)["stg_order_payments"])


def orders_with_payments(spark: SparkSession, root: str) -> DataFrame:
    """Each order row with its payment count and total, without fan-out."""
    stg = _stg(spark, root)
    return marts.orders_with_payments(stg["stg_orders"], stg["stg_order_payments"])


def fulfillment_vs_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Per review score: reviews, mean fulfillment days and on-time rate."""
    return marts.fulfillment_vs_reviews(fct_order_fulfillment(spark, root),
                                        read_table(spark, root, "order_reviews"))


# Dashboard metrics.

def operations_overview(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: the latest five days of the daily operations table."""
    return metrics.operations_overview(daily_operations_metrics(spark, root), 5)


def fulfillment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders and mean fulfillment days per purchase month."""
    return metrics.fulfillment_trend(fct_order_fulfillment(spark, root), "month")


def on_time_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of delivered orders that arrived by their estimate."""
    return metrics.on_time_delivery_rate(fct_order_fulfillment(spark, root))


def seller_handoff_rate(spark: SparkSession, root: str) -> DataFrame:
    """Item-weighted share of hand-offs made by the deadline."""
    return metrics.seller_handoff_rate(fct_seller_order_fulfillment(spark, root))


def backlog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard tile: backlog size at the extract date and how much is at risk."""
    return metrics.backlog_summary(daily_backlog_snapshot(spark, root))


def delays_by_customer_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and late orders, late rate and mean fulfillment days per customer state."""
    stg = _stg(spark, root)
    return metrics.delays_by_customer_state(build_mart("fct_order_fulfillment", stg),
                                            build_mart("dim_customers", stg))


def delays_by_seller_state(spark: SparkSession, root: str) -> DataFrame:
    """Hand-offs, late hand-offs, late rate and mean delay per seller state."""
    stg = _stg(spark, root)
    return metrics.delays_by_seller_state(build_mart("fct_seller_order_fulfillment", stg),
                                          build_mart("dim_sellers", stg))


def customer_state_trend(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and late orders and mean fulfillment days per customer state and purchase month."""
    stg = _stg(spark, root)
    return metrics.customer_state_trend(build_mart("fct_order_fulfillment", stg), build_mart("dim_customers", stg))


def void_orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Orders and canceled or unavailable orders per customer state and purchase month."""
    stg = _stg(spark, root)
    return metrics.void_orders_by_state(stg["stg_orders"], stg["stg_customers"])


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows and value per payment type and purchase month."""
    stg = _stg(spark, root)
    return metrics.payment_mix_by_month(stg["stg_orders"], stg["stg_order_payments"])


def fulfillment_days_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of fulfillment days per customer state."""
    stg = _stg(spark, root)
    return metrics.fulfillment_days_percentiles(build_mart("fct_order_fulfillment", stg),
                                                build_mart("dim_customers", stg))


def delays_by_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and late items, late rate and mean fulfillment days per product category."""
    stg = _stg(spark, root)
    return metrics.delays_by_product_category(build_mart("fct_order_fulfillment", stg), stg["stg_order_items"],
                                              build_mart("dim_products", stg))


def seller_handoff_trend(spark: SparkSession, root: str) -> DataFrame:
    """Hand-offs, late hand-offs and mean delay per seller state and purchase month."""
    stg = _stg(spark, root)
    return metrics.seller_handoff_trend(stg["stg_order_items"], stg["stg_orders"], build_mart("dim_sellers", stg))


def seller_backlog_risk(spark: SparkSession, root: str) -> DataFrame:
    """Open and at-risk orders per seller at the extract date."""
    stg = _stg(spark, root)
    return metrics.seller_backlog_risk(build_mart("daily_backlog_snapshot", stg, EXTRACT_DATE),
                                       stg["stg_order_items"], build_mart("dim_sellers", stg))


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    """Late orders per purchase month: handed over late, delayed afterwards, or unknown."""
    stg = _stg(spark, root)
    return insights.late_delivery_causes(build_mart("fct_order_fulfillment", stg), stg["stg_order_items"])


def installments_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment installments per English product category."""
    stg = _stg(spark, root)
    return insights.installments_by_category(stg["stg_orders"], stg["stg_order_items"], stg["stg_order_payments"],
                                             build_mart("dim_products", stg))


# The click stream.

def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that get from a page view to the cart, the checkout and a purchase, per month."""
    return sessions.session_funnel(read_table(spark, root, "site_events"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users of each weekly cohort who come back in later weeks."""
    return sessions.user_retention(read_table(spark, root, "site_events"))


# Worked examples.

def orders_per_period(spark: SparkSession, root: str) -> DataFrame:
    """Orders placed per purchase month, oldest first."""
    return metrics.orders_per_period(_orders(spark, root), "month")


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users and events per day of the click stream."""
    return metrics.daily_active_users(read_table(spark, root, "site_events"))


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per day from a mergeable sketch."""
    return metrics.daily_active_users_approx(read_table(spark, root, "site_events"))


def daily_completed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and count of delivered orders per purchase day."""
    stg = _stg(spark, root)
    return metrics.daily_completed_revenue(stg["stg_orders"], stg["stg_order_payments"])


def customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with each order and its paid amount, customers without orders kept."""
    stg = _stg(spark, root)
    return metrics.customer_orders(stg["stg_customers"], stg["stg_orders"], stg["stg_order_payments"])


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw orders with exact repeated rows removed."""
    return metrics.drop_duplicate_rows(read_table(spark, root, "shop_orders"))


# Profiling of the raw tables.

def profile_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the raw orders."""
    return profiling.profile_row_count(read_table(spark, root, "shop_orders"))


def profile_grain(spark: SparkSession, root: str) -> DataFrame:
    """The ten most repeated order ids, to test the one-row-per-order grain."""
    return profiling.profile_grain(read_table(spark, root, "shop_orders"), ["order_id"], 10)


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every raw order column in one pass."""
    orders = read_table(spark, root, "shop_orders")
    return profiling.profile_nulls(orders, orders.columns)


def profile_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every order status, most frequent first."""
    return profiling.profile_distribution(read_table(spark, root, "shop_orders"), "order_status")


def profile_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """What joining orders to items would produce, without building the join."""
    return profiling.profile_join_fanout(read_table(spark, root, "shop_orders"),
                                         read_table(spark, root, "order_items"), "order_id")


def profile_rows_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The ten orders with the most payment rows."""
    return profiling.profile_rows_per_key(read_table(spark, root, "order_payments"), "order_id", 10,
                                          count_name="payment_rows")


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """NULL and negative payment values."""
    return profiling.profile_numeric(read_table(spark, root, "order_payments"), "payment_value")


def _profile_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    key, category, referencing = profiling.TABLE_PROFILES[table]
    df = read_table(spark, root, table)
    return profiling.profile_table(df, [key], df.columns, category, read_table(spark, root, referencing),
                                   referencing, key)


def profile_table(spark: SparkSession, root: str) -> DataFrame:
    """The five profiling steps for the raw orders, joined to their items."""
    return _profile_source(spark, root, "shop_orders")


def profile_customers(spark: SparkSession, root: str) -> DataFrame:
    """The five profiling steps for customers, joined to the orders that name them."""
    return _profile_source(spark, root, "customers")


def profile_products(spark: SparkSession, root: str) -> DataFrame:
    """The five profiling steps for products, joined to the items that sell them."""
    return _profile_source(spark, root, "products")


def profile_sellers(spark: SparkSession, root: str) -> DataFrame:
    """The five profiling steps for sellers, joined to the items they ship."""
    return _profile_source(spark, root, "sellers")


def profile_nulls_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Missing lifecycle times per order status."""
    return profiling.profile_nulls_by_group(read_table(spark, root, "shop_orders"), ["order_status"],
                                            ORDER_TIMESTAMPS)


def profile_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days without any purchase between the first and last purchase day."""
    return profiling.profile_date_gaps(_orders(spark, root), PURCHASE)


def profile_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the nine source tables."""
    return profiling.profile_source_tables(raw_tables(spark, root, SOURCE_TABLES))


def delays_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries by the distance between seller and customer."""
    stg = _stg(spark, root)
    return routes.delays_by_distance(build_mart("fct_order_fulfillment", stg), stg["stg_order_items"],
                                     read_table(spark, root, "customers"), read_table(spark, root, "sellers"),
                                     read_table(spark, root, "geolocation"))


def delivery_promise_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Days promised and days needed for deliveries between each two states."""
    stg = _stg(spark, root)
    return routes.delivery_promise_by_route(build_mart("fct_order_fulfillment", stg), stg["stg_order_items"],
                                            read_table(spark, root, "customers"), read_table(spark, root, "sellers"))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, punctual hand-offs and review score per seller."""
    stg = _stg(spark, root)
    return sellers.seller_scorecard(read_table(spark, root, "sellers"), stg["stg_order_items"], stg["stg_orders"],
                                    read_table(spark, root, "order_reviews"))


def standardize_cities(spark: SparkSession, root: str) -> DataFrame:
    """Every customer and seller with one spelling of their city."""
    return cities.standardize_cities(*(read_table(spark, root, name) for name in ("customers", "sellers", "geolocation")))


def order_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose order count is unusual for their weekday."""
    return timelines.order_volume_anomalies(_orders(spark, root))


# Checks.

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows without an order id."""
    return quality.check_not_null(read_table(spark, root, "shop_orders"), "order_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Order ids held by more than one staged row."""
    return quality.check_unique(_orders(spark, root), ["order_id"])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Order statuses outside the eight known ones, with their row counts."""
    return quality.check_accepted_values(_orders(spark, root), "order_status", ORDER_STATUSES)


def check_fulfillment_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders whose delivery precedes their purchase."""
    return quality.check_fulfillment_nonnegative(fct_order_fulfillment(spark, root))


def check_seller_handoff_bound(spark: SparkSession, root: str) -> DataFrame:
    """Sellers of hand-offs more than 365 days before their deadline."""
    return quality.check_seller_handoff_bound(fct_seller_order_fulfillment(spark, root), -365)


def check_row_count_parity(spark: SparkSession, root: str) -> DataFrame:
    """Raw and staged order row counts, and whether they agree."""
    return quality.check_row_count_parity(read_table(spark, root, "shop_orders"), _orders(spark, root))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns staging reads that a raw table lacks."""
    return quality.check_required_columns(spark, stored_tables(spark, root, REQUIRED_COLUMNS), REQUIRED_COLUMNS)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Items whose order id matches no order."""
    return quality.check_relationships(read_table(spark, root, "order_items"), "order_id",
                                       read_table(spark, root, "shop_orders"), "order_id")


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest purchase time, its age at the extract and whether it is within a day."""
    return quality.check_freshness(_orders(spark, root), PURCHASE, f"{EXTRACT_DATE} 00:00:00", 1.0)


def check_valid_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Order times not in the standard text form or earlier than the previous step."""
    return quality.check_valid_timestamps(read_table(spark, root, "shop_orders"), "order_id",
                                          LIFECYCLE, ["order_estimated_delivery_date"])


def check_delivered_reconciles(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders minus those without a delivery time against the order fact."""
    stg = _stg(spark, root)
    return quality.check_delivered_reconciles(stg["stg_orders"], build_mart("fct_order_fulfillment", stg))


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    """The 21 data tests over staging and the two facts, with failures per test."""
    stg = _stg(spark, root)
    models = dict(stg)
    models["fct_order_fulfillment"] = build_mart("fct_order_fulfillment", stg)
    models["fct_seller_order_fulfillment"] = build_mart("fct_seller_order_fulfillment", stg)
    return quality.check_suite(models)


# Jobs that store tables below the shared work folder.

def load_raw(spark: SparkSession, root: str) -> DataFrame:
    """Copy the nine source tables into a fresh raw area; rows loaded per table."""
    from orderlens.sources import fresh_dir
    from orderlens.sources.loading import load_raw as copy_tables

    return copy_tables(spark, root, fresh_dir(spark, "raw"), SOURCE_TABLES)


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """One batch build of the marts from the raw tables at ``root``."""
    from orderlens.plans.build import build_marts as build
    from orderlens.sources import fresh_dir

    return build(spark, root, fresh_dir(spark, "marts"), EXTRACT_DATE)


def quarantine_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Set aside the raw rows that break data tests and build all marts from the others; rows per table and reason."""
    from orderlens.plans.quarantine import quarantine_raw_rows as quarantine
    from orderlens.sources import fresh_dir

    return quarantine(spark, root, fresh_dir(spark, "quarantine"), EXTRACT_DATE)


def active_users_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Summarize every day of the click stream, then estimate weekly and monthly users from the summaries."""
    from orderlens.plans.active_users import active_users_by_period as users_by_period
    from orderlens.plans.active_users import summarize_days
    from orderlens.sources import fresh_dir

    table = fresh_dir(spark, "daily-users")
    summarize_days(read_table(spark, root, "site_events"), table)
    return users_by_period(spark, table)


# Orders purchased from this time on are scored; earlier ones are learned from.
RISK_CUTOFF = "2023-07-01 00:00:00"


def predict_late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Train and store a model of late deliveries, then score the orders purchased since the cutoff."""
    from orderlens.plans.late_risk import score_late_risk, train_late_risk
    from orderlens.sources import fresh_dir

    stg, model = _stg(spark, root), fresh_dir(spark, "late-risk")
    inputs = stg["stg_orders"], stg["stg_order_items"], stg["stg_customers"]
    train_late_risk(*inputs, RISK_CUTOFF, model)
    return score_late_risk(*inputs, RISK_CUTOFF, model)


def load_until(spark: SparkSession, root: str) -> DataFrame:
    """The raw tables cut at the last whole day before the extract."""
    from orderlens.plans.incremental import load_until as cut
    from orderlens.sources import fresh_dir

    return cut(spark, root, fresh_dir(spark, "cut"), LAST_FULL_DAY)


# The purchase days a day load covers by default: the last two months before the extract.
INCREMENT_FROM, INCREMENT_TO = "2023-08-01", LAST_FULL_DAY


def load_increment(spark: SparkSession, root: str) -> DataFrame:
    """Load the last two months of purchase days into a fresh day-partitioned area."""
    from orderlens.plans.incremental import load_increment as load_days
    from orderlens.sources import fresh_dir

    return load_days(spark, root, fresh_dir(spark, "days"), INCREMENT_FROM, INCREMENT_TO)


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export the reviews as CSV with a header and read them back with their schema."""
    from orderlens.sources import fresh_dir
    from orderlens.sources.loading import csv_roundtrip as roundtrip

    return roundtrip(read_table(spark, root, "order_reviews"), fresh_dir(spark, "csv"))


# Batch dates replayed by default: the last three days before the extract.
REPLAY_FROM, REPLAY_TO = "2023-09-28", LAST_FULL_DAY


def replay_batches(spark: SparkSession, root: str) -> DataFrame:
    """Replay the last three daily batches (the first one loads all earlier days)."""
    from orderlens.plans.incremental import replay_batches as replay
    from orderlens.sources import fresh_dir

    return replay(spark, root, fresh_dir(spark, "replay"), REPLAY_FROM, REPLAY_TO)
