"""Each query against its DuckDB reference SQL, on the smallest scale and on
the copy of the tables with NULLs, repeated rows and repeated keys."""

import pytest
from reference import duck
from helpers import bag, norm

from orderlens.operators import insights, marts, metrics, profiling, quality, sessions, staging
from orderlens.plans import build, incremental, jobs
from orderlens.plans.models import REQUIRED_COLUMNS
from orderlens.schemas import RAW_SCHEMAS, SOURCE_TABLES

CASES = {
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL),
    "stg_order_items": (jobs.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    "stg_order_payments": (jobs.stg_order_payments, staging.STG_ORDER_PAYMENTS_SQL),
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_sellers": (jobs.stg_sellers, staging.STG_SELLERS_SQL),
    "stg_products": (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    "stg_product_category_name_translation": (jobs.stg_product_category_name_translation,
                                              staging.STG_PRODUCT_CATEGORY_NAME_TRANSLATION_SQL),
    "fct_order_fulfillment": (jobs.fct_order_fulfillment, marts.FCT_ORDER_FULFILLMENT_SQL),
    "fct_seller_order_fulfillment": (jobs.fct_seller_order_fulfillment, marts.FCT_SELLER_ORDER_FULFILLMENT_SQL),
    "fct_seller_order_fulfillment_legacy": (jobs.fct_seller_order_fulfillment_legacy,
                                            marts.FCT_SELLER_ORDER_FULFILLMENT_LEGACY_SQL),
    "dim_customers": (jobs.dim_customers, marts.DIM_CUSTOMERS_SQL),
    "dim_sellers": (jobs.dim_sellers, marts.DIM_SELLERS_SQL),
    "dim_products": (jobs.dim_products, marts.DIM_PRODUCTS_SQL),
    "daily_operations_metrics": (jobs.daily_operations_metrics, marts.DAILY_OPERATIONS_METRICS_SQL),
    "daily_backlog_snapshot": (jobs.daily_backlog_snapshot, marts.daily_backlog_snapshot_sql(jobs.EXTRACT_DATE)),
    "seller_order_sla": (jobs.seller_order_sla, marts.SELLER_ORDER_SLA_SQL),
    "daily_event_volumes": (jobs.daily_event_volumes, marts.DAILY_EVENT_VOLUMES_SQL),
    "approval_to_carrier": (jobs.approval_to_carrier, marts.APPROVAL_TO_CARRIER_SQL),
    "backlog_as_of": (jobs.backlog_as_of, marts.backlog_as_of_sql(jobs.LAST_FULL_DAY)),
    "backlog_history": (jobs.backlog_history, marts.backlog_history_sql(jobs.HISTORY_START, jobs.LAST_FULL_DAY)),
    "order_payment_totals": (jobs.order_payment_totals, marts.ORDER_PAYMENT_TOTALS_SQL),
    "orders_with_payments": (jobs.orders_with_payments, marts.ORDERS_WITH_PAYMENTS_SQL),
    "fulfillment_vs_reviews": (jobs.fulfillment_vs_reviews, marts.FULFILLMENT_VS_REVIEWS_SQL),
    "operations_overview": (jobs.operations_overview, metrics.OPERATIONS_OVERVIEW_SQL),
    "fulfillment_trend": (jobs.fulfillment_trend, metrics.fulfillment_trend_sql("month")),
    "on_time_delivery_rate": (jobs.on_time_delivery_rate, metrics.ON_TIME_DELIVERY_RATE_SQL),
    "seller_handoff_rate": (jobs.seller_handoff_rate, metrics.SELLER_HANDOFF_RATE_SQL),
    "backlog_summary": (jobs.backlog_summary, metrics.backlog_summary_sql(jobs.EXTRACT_DATE)),
    "delays_by_customer_state": (jobs.delays_by_customer_state, metrics.DELAYS_BY_CUSTOMER_STATE_SQL),
    "delays_by_seller_state": (jobs.delays_by_seller_state, metrics.DELAYS_BY_SELLER_STATE_SQL),
    "orders_per_period": (jobs.orders_per_period, metrics.orders_per_period_sql("month")),
    "daily_active_users": (jobs.daily_active_users, metrics.DAILY_ACTIVE_USERS_SQL),
    "daily_completed_revenue": (jobs.daily_completed_revenue, metrics.DAILY_COMPLETED_REVENUE_SQL),
    "customer_orders": (jobs.customer_orders, metrics.CUSTOMER_ORDERS_SQL),
    "drop_duplicate_rows": (jobs.drop_duplicate_rows, metrics.DROP_DUPLICATE_ROWS_SQL),
    "profile_row_count": (jobs.profile_row_count, profiling.PROFILE_ROW_COUNT_SQL),
    "profile_grain": (jobs.profile_grain, profiling.PROFILE_GRAIN_SQL),
    "profile_nulls": (jobs.profile_nulls, profiling.PROFILE_NULLS_SQL),
    "profile_distribution": (jobs.profile_distribution, profiling.PROFILE_DISTRIBUTION_SQL),
    "profile_join_fanout": (jobs.profile_join_fanout, profiling.PROFILE_JOIN_FANOUT_SQL),
    "profile_rows_per_key": (jobs.profile_rows_per_key, profiling.PROFILE_ROWS_PER_KEY_SQL),
    "profile_numeric": (jobs.profile_numeric, profiling.PROFILE_NUMERIC_SQL),
    "profile_nulls_by_group": (jobs.profile_nulls_by_group, profiling.PROFILE_NULLS_BY_GROUP_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_accepted_values": (jobs.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    "check_row_count_parity": (jobs.check_row_count_parity, quality.CHECK_ROW_COUNT_PARITY_SQL),
    "check_relationships": (jobs.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    "check_valid_timestamps": (jobs.check_valid_timestamps, quality.CHECK_VALID_TIMESTAMPS_SQL),
    "check_fulfillment_nonnegative": (jobs.check_fulfillment_nonnegative, quality.CHECK_FULFILLMENT_NONNEGATIVE_SQL),
    "check_seller_handoff_bound": (jobs.check_seller_handoff_bound, quality.CHECK_SELLER_HANDOFF_BOUND_SQL),
    "check_delivered_reconciles": (jobs.check_delivered_reconciles, quality.CHECK_DELIVERED_RECONCILES_SQL),
    "check_freshness": (jobs.check_freshness, quality.check_freshness_sql(f"{jobs.EXTRACT_DATE} 00:00:00", 1.0)),
    "check_suite": (jobs.check_suite, quality.check_suite_sql()),
    "profile_date_gaps": (jobs.profile_date_gaps, profiling.profile_date_gaps_sql()),
    "profile_source_tables": (jobs.profile_source_tables, profiling.profile_source_tables_sql(
        {t: RAW_SCHEMAS[t].fieldNames() for t in SOURCE_TABLES})),
    "profile_table": (jobs.profile_table, profiling.profile_table_sql()),
    "profile_customers": (jobs.profile_customers, profiling.profile_table_sql(
        "customers", "customer_id", None, "customer_state", "shop_orders")),
    "profile_products": (jobs.profile_products, profiling.profile_table_sql(
        "products", "product_id", None, "product_category_name", "order_items")),
    "profile_sellers": (jobs.profile_sellers, profiling.profile_table_sql(
        "sellers", "seller_id", None, "seller_state", "order_items")),
    "load_raw": (jobs.load_raw, incremental.load_raw_sql(SOURCE_TABLES)),
    "load_until": (jobs.load_until, incremental.load_until_sql(jobs.LAST_FULL_DAY)),
    "load_increment": (jobs.load_increment, incremental.load_increment_sql(jobs.INCREMENT_FROM, jobs.INCREMENT_TO)),
    "scan_source": (jobs.scan_source, "SELECT * FROM shop_orders"),
    "materialize_view": (jobs.materialize_view, staging.STG_ORDERS_SQL),
    "materialize_table": (jobs.materialize_table, marts.FCT_ORDER_FULFILLMENT_SQL),
    "delays_by_product_category": (jobs.delays_by_product_category, metrics.DELAYS_BY_PRODUCT_CATEGORY_SQL),
    "check_required_columns": (jobs.check_required_columns, quality.check_required_columns_sql(REQUIRED_COLUMNS)),
    "build_marts": (jobs.build_marts, build.build_marts_sql(jobs.EXTRACT_DATE)),
    "seller_handoff_trend": (jobs.seller_handoff_trend, metrics.SELLER_HANDOFF_TREND_SQL),
    "customer_state_trend": (jobs.customer_state_trend, metrics.CUSTOMER_STATE_TREND_SQL),
    "void_orders_by_state": (jobs.void_orders_by_state, metrics.VOID_ORDERS_BY_STATE_SQL),
    "payment_mix_by_month": (jobs.payment_mix_by_month, metrics.PAYMENT_MIX_BY_MONTH_SQL),
    "late_delivery_causes": (jobs.late_delivery_causes, insights.LATE_DELIVERY_CAUSES_SQL),
    "installments_by_category": (jobs.installments_by_category, insights.INSTALLMENTS_BY_CATEGORY_SQL),
    "session_funnel": (jobs.session_funnel, sessions.SESSION_FUNNEL_SQL),
    "user_retention": (jobs.user_retention, sessions.USER_RETENTION_SQL),
    "seller_backlog_risk": (jobs.seller_backlog_risk, metrics.seller_backlog_risk_sql(jobs.EXTRACT_DATE)),
}

ORDERED = {"operations_overview", "profile_grain", "profile_distribution", "profile_rows_per_key",
           "orders_per_period"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = data_dir / folder
    got = job(spark, str(root)).collect()
    want = duck(root).execute(sql).fetchall()
    assert bag(got) == bag(want)
    if name in ORDERED:
        assert [tuple(norm(v) for v in r) for r in got] == [tuple(norm(v) for v in r) for r in want]


def test_replay_batches_matches_reference_sql(spark, data_dir):
    root = data_dir / "sf0.001"
    got = jobs.replay_batches(spark, str(root)).collect()
    want = duck(root).execute(incremental.replay_batches_sql(jobs.REPLAY_FROM, jobs.REPLAY_TO)).fetchall()
    assert bag(got) == bag(want)
