"""Dashboard metrics over the marts, and small worked examples over staged
tables and the click stream.

Means of durations are computed as a sum of whole microseconds divided once,
so they do not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import DAY_MICROS, micros_between, period_start, total_micros
from orderlens.operators.marts import (
    DAILY_OPERATIONS_METRICS_SQL,
    DIM_PRODUCTS_SQL,
    FCT_ORDER_FULFILLMENT_SQL,
    FCT_SELLER_ORDER_FULFILLMENT_SQL,
    daily_backlog_snapshot_sql,
    order_payment_totals,
)
from orderlens.operators.staging import with_staging
from orderlens.schemas import CARRIER, DELIVERED, DONE_STATUS, PURCHASE, VOID_STATUSES


def _mean_days(micros: Column) -> Column:
    return total_micros(micros).cast("double") / F.count(micros) / F.lit(DAY_MICROS)


def operations_overview(daily: DataFrame, n: int = 5) -> DataFrame:
    """The latest ``n`` days of the daily operations table, newest first
    (a NULL day first). A top-k the planner runs as one bounded sort per task."""
    return daily.orderBy(F.desc_nulls_first("order_day")).limit(n)


def fulfillment_trend(order_fact: DataFrame, unit: str = "month") -> DataFrame:
    """Delivered orders and mean fulfillment days per purchase day, week or month."""
    return order_fact.groupBy(period_start(PURCHASE, unit).alias("period")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        _mean_days(micros_between(PURCHASE, DELIVERED)).alias("avg_fulfillment_days"),
    )


def on_time_delivery_rate(order_fact: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Delivered orders, on-time orders and their share, overall or per group."""
    return order_fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_delivered_on_time") == 1).alias("on_time_orders"),
    ).withColumn("on_time_rate", F.try_divide(F.col("on_time_orders").cast("double"),
                                              F.col("delivered_orders").cast("double")))


def seller_handoff_rate(seller_fact: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Item-weighted share of hand-offs made by the deadline, rounded to three places.

    The rounding is exact integer arithmetic on the on-time count ``s`` and
    row count ``n`` (``(2000 s + n) div 2n`` thousandths, halves away from
    zero), so a share lying exactly half-way is never decided by the binary
    value of a double.
    """
    counts = seller_fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("is_seller_handoff_on_time").cast("long").alias("on_time"),
    )
    thousandths = F.expr("(2000 * on_time + row_count) div (2 * row_count)")
    return counts.select(*by, "row_count", F.when(F.col("row_count") > 0, thousandths / F.lit(1000.0))
                         .alias("seller_on_time_rate"))


def backlog_summary(backlog: DataFrame) -> DataFrame:
    """Backlog size and at-risk count; a NULL flag counts as not at risk."""
    return backlog.agg(
        F.count(F.lit(1)).alias("total_backlog"),
        F.sum(F.when(F.col("is_at_risk"), 1).otherwise(0)).cast("long").alias("at_risk_count"),
    )


def _fact_by_customer_state(order_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Order facts paired with their customer's state.

    ``customer_id`` is issued per order, so the customer table is as large as
    the order table and is never forced into a broadcast; both sides are pruned
    to the join columns and the planner (with AQE) picks the join.
    """
    extra = [c for c in ("period",) if c in order_fact.columns]
    fact = order_fact.select("customer_id", "is_delivered_on_time",
                             micros_between(PURCHASE, DELIVERED).alias("micros"), "fulfillment_days", *extra)
    return fact.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")


def delays_by_customer_state(order_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered and late orders, late rate and mean fulfillment days per customer state.

    The join output is aggregated per state with map-side partial aggregates,
    so a state holding a large share of orders adds one partial row per task.
    """
    return _fact_by_customer_state(order_fact, customers).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_delivered_on_time") == 0).alias("late_orders"),
        _mean_days(F.col("micros")).alias("avg_fulfillment_days"),
    ).select("customer_state", "delivered_orders", "late_orders",
             (F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"),
             "avg_fulfillment_days")


def customer_state_trend(order_fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered and late orders, late rate and mean fulfillment days per
    customer state and purchase month (midnight of its first day), to show
    whether regional delivery delays improve over time.

    The same pairing as :func:`delays_by_customer_state`, grouped by state and
    month with map-side partial aggregates.
    """
    pairs = _fact_by_customer_state(
        order_fact.withColumn("period", period_start(PURCHASE, "month")).select(
            "customer_id", "is_delivered_on_time", "fulfillment_days", "period",
            PURCHASE, DELIVERED), customers)
    return pairs.groupBy("customer_state", "period").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_delivered_on_time") == 0).alias("late_orders"),
        _mean_days(F.col("micros")).alias("avg_fulfillment_days"),
    ).select("customer_state", "period", "delivered_orders", "late_orders",
             (F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"), "avg_fulfillment_days")


def void_orders_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, canceled or unavailable orders and their share per customer state
    and purchase month: the demand the delivery metrics leave out.

    Staged order rows (repeats count) are paired with their customer's state;
    a NULL purchase forms a NULL month. Grouped with map-side partial
    aggregates, so a state with a large share of orders adds one partial row
    per task.
    """
    rows = orders.select("customer_id", "order_status", period_start(PURCHASE, "month").alias("period"))
    pairs = rows.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
    return pairs.groupBy("customer_state", "period").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status").isin(VOID_STATUSES)).alias("void_orders"),
    ).select("customer_state", "period", "orders", "void_orders",
             (F.col("void_orders") / F.col("orders")).alias("void_rate"))


def payment_mix_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows and total paid per payment type and purchase month of the
    order, to follow how customers pay as the shop grows.

    Payments are first reduced to one row per (order, type) with map-side
    partial aggregates, then meet each order's distinct purchase months, so
    neither many payments of one order nor repeated order rows fan out.
    """
    per_order = payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v"))
    months = orders.select("order_id", period_start(PURCHASE, "month").alias("period")).distinct()
    return per_order.join(months, "order_id", "inner").groupBy("payment_type", "period").agg(
        F.sum("n").cast("long").alias("payment_rows"),
        F.sum("v").cast("decimal(38,2)").alias("payment_value"),
    )


def fulfillment_days_percentiles(order_fact: DataFrame, customers: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of fulfillment days per customer state.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a state with a third of all orders never gathers its values
    in one task. The rank error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("fulfillment_days", [0.5, 0.9], accuracy)
    return _fact_by_customer_state(order_fact, customers).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("q"),
    ).select("customer_state", "delivered_orders",
             F.col("q")[0].alias("p50_fulfillment_days"), F.col("q")[1].alias("p90_fulfillment_days"))


def delays_by_seller_state(seller_fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Hand-offs, late hand-offs, late rate and mean delay in true days per seller state.

    The item fact is first reduced to one row per seller with map-side partial
    aggregates, so the marketplace's own store, which holds a large share of
    all items, never lands in one task; only per-seller totals meet the seller
    dimension.
    """
    per_seller = seller_fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_seller_handoff_on_time") == 0).alias("late"),
        total_micros(micros_between("shipping_limit_date", CARRIER)).alias("micros"),
        F.count(micros_between("shipping_limit_date", CARRIER)).alias("micros_n"),
    )
    joined = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    return joined.groupBy("seller_state").agg(
        F.sum("n").alias("handoffs"),
        F.sum("late").alias("late_handoffs"),
        (F.sum("micros").cast("double") / F.sum("micros_n") / F.lit(DAY_MICROS)).alias("avg_handoff_days"),
    ).select("seller_state", F.col("handoffs").cast("long").alias("handoffs"),
             F.col("late_handoffs").cast("long").alias("late_handoffs"),
             (F.col("late_handoffs") / F.col("handoffs")).alias("late_rate"), "avg_handoff_days")


def delays_by_product_category(order_fact: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered items, late items, late rate and mean fulfillment days per
    English product category (item-weighted: an order counts once per item).

    Items meet the order fact on ``order_id``, which is never hot; the result
    is then reduced to one row per product with map-side partial aggregates,
    so a best-selling product never lands in one task, and only per-product
    totals meet the product dimension.
    """
    fact = order_fact.select("order_id", "is_delivered_on_time",
                             micros_between(PURCHASE, DELIVERED).alias("micros"))
    per_product = items.select("order_id", "product_id").join(fact, "order_id", "inner").groupBy(
        "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_delivered_on_time") == 0).alias("late"),
        total_micros("micros").alias("micros"),
        F.count("micros").alias("micros_n"),
    )
    # A category listed twice in the lookup repeats its products; each counts once.
    named = products.groupBy("product_id").agg(
        F.min("product_category_name_english").alias("product_category_name_english"))
    joined = per_product.join(named, "product_id")
    return joined.groupBy("product_category_name_english").agg(
        F.sum("n").cast("long").alias("delivered_items"),
        F.sum("late").cast("long").alias("late_items"),
        (F.sum("micros").cast("double") / F.sum("micros_n") / F.lit(DAY_MICROS)).alias("avg_fulfillment_days"),
    ).select("product_category_name_english", "delivered_items", "late_items",
             (F.col("late_items") / F.col("delivered_items")).alias("late_rate"), "avg_fulfillment_days")


def seller_handoff_trend(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Hand-offs, late hand-offs, late rate and mean delay in true days per
    seller state and purchase month (first day of the month), to show whether
    regional hand-off delays improve over time.

    Items are paired with their orders as in the seller fact, carrying the
    order's purchase month, then reduced per (seller, month) with map-side
    partial aggregates before they meet the seller dimension.
    """
    from orderlens.operators.marts import fct_seller_order_fulfillment

    dated = orders.withColumn("period", F.trunc(F.col(PURCHASE).cast("date"), "month").cast("timestamp_ntz"))
    fact = fct_seller_order_fulfillment(items, dated, carry=["period"])
    micros = micros_between("shipping_limit_date", CARRIER)
    per_seller = fact.groupBy("seller_id", "period").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_seller_handoff_on_time") == 0).alias("late"),
        total_micros(micros).alias("micros"),
        F.count(micros).alias("micros_n"),
    )
    joined = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    return joined.groupBy("seller_state", "period").agg(
        F.sum("n").cast("long").alias("handoffs"),
        F.sum("late").cast("long").alias("late_handoffs"),
        (F.sum("micros").cast("double") / F.sum("micros_n") / F.lit(DAY_MICROS)).alias("avg_handoff_days"),
    ).select("seller_state", "period", "handoffs", "late_handoffs",
             (F.col("late_handoffs") / F.col("handoffs")).alias("late_rate"), "avg_handoff_days")


def seller_backlog_risk(backlog: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Open orders per seller at the snapshot's batch date and how many of them
    are past their delivery estimate; an order counts once per seller however
    many of its items or rows that seller has.

    The distinct counts are planned as a first aggregate keyed by (seller,
    order), so the marketplace's own store, with a large share of all items,
    is spread over many tasks; sellers missing from the dimension keep a
    NULL state.
    """
    open_items = items.select("order_id", "seller_id").join(
        backlog.select("order_id", "is_at_risk"), "order_id", "inner")
    per_seller = open_items.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("open_orders"),
        F.count_distinct(F.when(F.col("is_at_risk"), F.col("order_id"))).alias("at_risk_orders"),
    )
    return per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_state", "open_orders", "at_risk_orders")


def orders_per_period(orders: DataFrame, unit: str = "day", ts: str = PURCHASE) -> DataFrame:
    """Orders per day, week or month of ``ts``, oldest first, a NULL period last."""
    return (orders.groupBy(period_start(ts, unit).alias("period"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.asc_nulls_last("period")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct non-NULL users and all events per day of the click stream.

    Spark plans the distinct count as a two-level aggregate keyed first by
    (day, user), so a busy day is spread over many tasks.
    """
    return events.groupBy(F.col("event_ts").cast("date").alias("event_day")).agg(
        F.count_distinct("user_id").alias("daily_active_users"),
        F.count(F.lit(1)).alias("event_count"),
    )


def daily_active_users_approx(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct users per day; days and event counts stay exact.

    Each task builds a DataSketches HLL sketch per day (``2**lg_config_k``
    buckets, relative error about ``1.04 / sqrt(2**lg_config_k)``, 0.4% at the
    default) and the sketches are merged after the shuffle. Small days stay in
    the sketch's exact coupon mode, so they are counted without error.
    """
    return events.groupBy(F.col("event_ts").cast("date").alias("event_day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_daily_users"),
        F.count(F.lit(1)).alias("event_count"),
    )


def daily_completed_revenue(orders: DataFrame, payments: DataFrame,
                            completed_status: str = DONE_STATUS) -> DataFrame:
    """Per purchase day, revenue and count of completed orders.

    Payments are summed per order before they meet the orders, and repeated
    order rows collapse to one (order, day) each, so nothing fans out.
    """
    done = (orders.where((F.col("order_status") == completed_status) & F.col(PURCHASE).isNotNull())
            .select("order_id", F.col(PURCHASE).cast("date").alias("order_day")).dropDuplicates())
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("revenue"))
    return done.join(paid, "order_id", "left").groupBy("order_day").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("completed_revenue"),
        F.count(F.lit(1)).alias("completed_orders"),
    )


def customer_orders(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every customer with each of their orders and its paid amount; customers
    without orders are kept with NULL order and revenue.

    Stated as the inner pairs plus the customers with no order (an anti join
    against distinct customer ids), so adaptive execution can split a
    customer id shared by a large share of orders on either side of the inner
    join, and the anti join only ever sees one row per id.
    """
    totals = order_payment_totals(payments).select("order_id", F.col("payment_total").alias("revenue"))
    people = customers.select("customer_id", "customer_unique_id")
    ords = orders.select("customer_id", "order_id")
    paired = people.join(ords, "customer_id", "inner").join(totals, "order_id", "left")
    alone = people.join(ords.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id", "customer_unique_id", F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast(totals.schema["revenue"].dataType).alias("revenue"))
    return paired.select("customer_id", "customer_unique_id", "order_id", "revenue").unionByName(alone)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULL equals NULL. Repeats collapse map-side first."""
    return df.dropDuplicates()


# Reference SQL (DuckDB) over tables named as the raw tables.

_FACT = f"WITH fact AS ({FCT_ORDER_FULFILLMENT_SQL}) "
_SELLER_FACT = f"WITH sfact AS ({FCT_SELLER_ORDER_FULFILLMENT_SQL}) "

OPERATIONS_OVERVIEW_SQL = (f"WITH daily AS ({DAILY_OPERATIONS_METRICS_SQL}) "
                           "SELECT * FROM daily ORDER BY order_day DESC NULLS FIRST LIMIT 5")

DELAYS_BY_CUSTOMER_STATE_SQL = _FACT + ", dc AS (" + with_staging("stg_customers") + """
  SELECT customer_id, customer_state FROM stg_customers)
SELECT dc.customer_state, count(*) AS delivered_orders,
       CAST(count(*) FILTER (WHERE f.is_delivered_on_time = 0) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE f.is_delivered_on_time = 0) / count(*) AS late_rate,
       sum(epoch_us(f.order_delivered_customer_date) - epoch_us(f.order_purchase_timestamp)) / count(f.order_purchase_timestamp) / 86400e6 AS avg_fulfillment_days
FROM fact f JOIN dc ON f.customer_id = dc.customer_id
GROUP BY dc.customer_state
"""

CUSTOMER_STATE_TREND_SQL = _FACT + ", dc AS (" + with_staging("stg_customers") + """
  SELECT customer_id, customer_state FROM stg_customers)
SELECT dc.customer_state,
       CAST(date_trunc('month', CAST(f.order_purchase_timestamp AS DATE)) AS TIMESTAMP) AS period,
       count(*) AS delivered_orders,
       CAST(count(*) FILTER (WHERE f.is_delivered_on_time = 0) AS BIGINT) AS late_orders,
       count(*) FILTER (WHERE f.is_delivered_on_time = 0) / count(*) AS late_rate,
       sum(epoch_us(f.order_delivered_customer_date) - epoch_us(f.order_purchase_timestamp))
         / count(f.order_purchase_timestamp) / 86400e6 AS avg_fulfillment_days
FROM fact f JOIN dc ON f.customer_id = dc.customer_id
GROUP BY 1, 2
"""

VOID_ORDERS_BY_STATE_SQL = with_staging("stg_orders", "stg_customers") + """
SELECT c.customer_state,
       CAST(date_trunc('month', CAST(o.order_purchase_timestamp AS DATE)) AS TIMESTAMP) AS period,
       count(*) AS orders,
       CAST(count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS BIGINT) AS void_orders,
       count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) / count(*) AS void_rate
FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""

PAYMENT_MIX_BY_MONTH_SQL = with_staging("stg_orders", "stg_order_payments") + """
, m AS (SELECT DISTINCT order_id,
               CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS TIMESTAMP) AS period
        FROM stg_orders)
SELECT p.payment_type, m.period, count(*) AS payment_rows,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS payment_value
FROM stg_order_payments p JOIN m ON p.order_id = m.order_id
GROUP BY 1, 2
"""

DELAYS_BY_SELLER_STATE_SQL = _SELLER_FACT + ", ds AS (" + with_staging("stg_sellers") + """
  SELECT seller_id, seller_state FROM stg_sellers)
SELECT ds.seller_state, count(*) AS handoffs,
       CAST(count(*) FILTER (WHERE f.is_seller_handoff_on_time = 0) AS BIGINT) AS late_handoffs,
       count(*) FILTER (WHERE f.is_seller_handoff_on_time = 0) / count(*) AS late_rate,
       sum(epoch_us(f.order_delivered_carrier_date) - epoch_us(f.shipping_limit_date))
         / count(f.shipping_limit_date) / 86400e6 AS avg_handoff_days
FROM sfact f JOIN ds ON f.seller_id = ds.seller_id
GROUP BY ds.seller_state
"""

ON_TIME_DELIVERY_RATE_SQL = _FACT + """
SELECT count(*) AS delivered_orders,
       CAST(count(*) FILTER (WHERE is_delivered_on_time = 1) AS BIGINT) AS on_time_orders,
       CAST(count(*) FILTER (WHERE is_delivered_on_time = 1) AS DOUBLE) / nullif(count(*), 0) AS on_time_rate
FROM fact
"""

SELLER_HANDOFF_RATE_SQL = _SELLER_FACT + """
SELECT count(*) AS row_count,
       CAST((2000 * sum(is_seller_handoff_on_time) + count(*)) // (2 * count(*)) AS DOUBLE) / 1000e0
         AS seller_on_time_rate
FROM sfact
"""


DELAYS_BY_PRODUCT_CATEGORY_SQL = _FACT + ", dp AS (" + DIM_PRODUCTS_SQL + "), si AS (" + \
    with_staging("stg_order_items") + """ SELECT order_id, product_id FROM stg_order_items)
SELECT dp.product_category_name_english, count(*) AS delivered_items,
       CAST(count(*) FILTER (WHERE f.is_delivered_on_time = 0) AS BIGINT) AS late_items,
       count(*) FILTER (WHERE f.is_delivered_on_time = 0) / count(*) AS late_rate,
       sum(epoch_us(f.order_delivered_customer_date) - epoch_us(f.order_purchase_timestamp)) / count(f.order_purchase_timestamp) / 86400e6 AS avg_fulfillment_days
FROM si JOIN fact f ON si.order_id = f.order_id
JOIN (SELECT product_id, min(product_category_name_english) AS product_category_name_english
      FROM dp GROUP BY product_id) dp ON si.product_id = dp.product_id
GROUP BY dp.product_category_name_english
"""


SELLER_HANDOFF_TREND_SQL = with_staging("stg_orders", "stg_order_items", "stg_sellers") + """
, f AS (
  SELECT i.seller_id,
         CAST(date_trunc('month', CAST(o.order_purchase_timestamp AS DATE)) AS TIMESTAMP) AS period,
         CASE WHEN o.order_delivered_carrier_date <= i.shipping_limit_date THEN 1 ELSE 0 END AS on_time,
         epoch_us(o.order_delivered_carrier_date) - epoch_us(i.shipping_limit_date) AS micros
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  WHERE o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL)
SELECT s.seller_state, f.period, count(*) AS handoffs,
       CAST(count(*) FILTER (WHERE f.on_time = 0) AS BIGINT) AS late_handoffs,
       count(*) FILTER (WHERE f.on_time = 0) / count(*) AS late_rate,
       sum(f.micros) / count(f.micros) / 86400e6 AS avg_handoff_days
FROM f JOIN stg_sellers s ON f.seller_id = s.seller_id
GROUP BY s.seller_state, f.period
"""


def seller_backlog_risk_sql(as_of: str) -> str:
    return (f"WITH b AS ({daily_backlog_snapshot_sql(as_of)}), si AS (" + with_staging("stg_order_items")
            + " SELECT order_id, seller_id FROM stg_order_items), ds AS (" + with_staging("stg_sellers")
            + """ SELECT seller_id, seller_state FROM stg_sellers),
p AS (SELECT si.seller_id, count(DISTINCT si.order_id) AS open_orders,
             count(DISTINCT CASE WHEN b.is_at_risk THEN si.order_id END) AS at_risk_orders
      FROM si JOIN b ON si.order_id = b.order_id GROUP BY si.seller_id)
SELECT p.seller_id, ds.seller_state, p.open_orders, p.at_risk_orders
FROM p LEFT JOIN ds ON p.seller_id = ds.seller_id
""")


def backlog_summary_sql(as_of: str) -> str:
    return f"""WITH b AS ({daily_backlog_snapshot_sql(as_of)})
SELECT count(*) AS total_backlog, CAST(sum(CASE WHEN is_at_risk THEN 1 ELSE 0 END) AS BIGINT) AS at_risk_count
FROM b
"""


def fulfillment_trend_sql(unit: str) -> str:
    return _FACT + f"""
SELECT CAST(date_trunc('{unit}', CAST(order_purchase_timestamp AS DATE)) AS TIMESTAMP) AS period,
       count(*) AS delivered_orders,
       sum(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
         / count(order_purchase_timestamp) / 86400e6 AS avg_fulfillment_days
FROM fact GROUP BY 1
"""


def orders_per_period_sql(unit: str) -> str:
    return with_staging("stg_orders") + f"""
SELECT CAST(date_trunc('{unit}', CAST(order_purchase_timestamp AS DATE)) AS TIMESTAMP) AS period,
       count(*) AS order_count
FROM stg_orders GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(event_ts AS DATE) AS event_day, count(DISTINCT user_id) AS daily_active_users,
       count(*) AS event_count
FROM site_events GROUP BY 1
"""

DAILY_COMPLETED_REVENUE_SQL = with_staging("stg_orders", "stg_order_payments") + """
, done AS (SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS order_day FROM stg_orders
           WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL),
paid AS (SELECT order_id, sum(payment_value) AS revenue FROM stg_order_payments GROUP BY order_id)
SELECT d.order_day, CAST(sum(p.revenue) AS DECIMAL(38,2)) AS completed_revenue, count(*) AS completed_orders
FROM done d LEFT JOIN paid p ON d.order_id = p.order_id GROUP BY d.order_day
"""

CUSTOMER_ORDERS_SQL = with_staging("stg_customers", "stg_orders", "stg_order_payments") + """
, t AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS revenue
        FROM stg_order_payments GROUP BY order_id)
SELECT c.customer_id, c.customer_unique_id, o.order_id, t.revenue
FROM stg_customers c LEFT JOIN stg_orders o ON c.customer_id = o.customer_id
LEFT JOIN t ON o.order_id = t.order_id
"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM shop_orders"
