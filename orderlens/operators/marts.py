"""Marts: facts, dimensions and daily tables built from staged tables.

Inputs are staged DataFrames (see ``orderlens.operators.staging``). Every
function returns a lazy DataFrame. Durations are taken as whole microseconds of
wall-clock time, independent of the session time zone, and divided once, so
the same rows always give the same doubles whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import DAY_MICROS, days_between, flag, micros_between, rounded_days, total_micros
from orderlens.operators.staging import with_staging
from orderlens.schemas import (
    APPROVED,
    CARRIER,
    DELIVERED,
    DONE_STATUS,
    ESTIMATE,
    OPEN_STATUSES,
    PURCHASE,
    VOID_STATUSES,
)

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", PURCHASE, APPROVED, CARRIER,
                 DELIVERED, ESTIMATE]

# Seconds per day in the original seller model, ten times too many. Kept so
# its numbers can be reproduced next to the corrected ones.
LEGACY_HANDOFF_DAY_SECONDS = 864000.0


def as_date(value: str | dt.date | None) -> Column:
    """A caller's batch date as a date literal; today's date when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def _as_day(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _not_void(status: Column) -> Column:
    return status.isNotNull() & ~status.isin(VOID_STATUSES)


def fct_order_fulfillment(orders: DataFrame) -> DataFrame:
    """Delivered orders that have a delivery time, with their durations.

    ``fulfillment_days`` runs from purchase to delivery; ``approval_to_carrier_days``
    from approval to carrier hand-off, rounded to six places; the on-time flag
    compares whole timestamps, so a NULL estimate counts as late. A map-only
    filter and projection: no shuffle.
    """
    return orders.where((F.col("order_status") == DONE_STATUS) & F.col(DELIVERED).isNotNull()).select(
        *ORDER_COLUMNS,
        days_between(PURCHASE, DELIVERED).alias("fulfillment_days"),
        rounded_days(micros_between(APPROVED, CARRIER), 6).alias("approval_to_carrier_days"),
        flag(F.col(DELIVERED) <= F.col(ESTIMATE)).alias("is_delivered_on_time"),
    )


def fct_seller_order_fulfillment(items: DataFrame, orders: DataFrame,
                                 legacy_scale: bool = False, carry: list[str] = ()) -> DataFrame:
    """One row per item whose order reached the carrier, any status.

    Both sides are filtered and pruned to the join columns before the equi-join
    on ``order_id``, the only shuffle. ``order_id`` is never a hot key (an order
    has a bounded number of items), so the sort-merge join stays balanced even
    though one seller holds a large share of the items. ``legacy_scale``
    divides by 864000 seconds as the original model did. ``carry`` names extra
    order columns to keep (for storage partitioning).
    """
    day_seconds = LEGACY_HANDOFF_DAY_SECONDS if legacy_scale else 86400.0
    its = items.where(F.col("shipping_limit_date").isNotNull()).select(
        "order_id", "seller_id", "shipping_limit_date")
    ords = orders.where(F.col(CARRIER).isNotNull()).select("order_id", CARRIER, *carry)
    return its.join(ords, "order_id", "inner").select(
        "order_id", "seller_id", "shipping_limit_date", CARRIER,
        flag(F.col(CARRIER) <= F.col("shipping_limit_date")).alias("is_seller_handoff_on_time"),
        days_between("shipping_limit_date", CARRIER, day_seconds).alias("seller_handoff_days"),
        *carry,
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per staged customer; the post code is not carried."""
    return customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """One row per staged seller with city and state."""
    return sellers.select("seller_id", "seller_city", "seller_state")


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category name, ``'uncategorized'`` when unmatched."""
    lookup = translation.select("product_category_name", "product_category_name_english")
    p = products.alias("p")
    return p.join(lookup.alias("t"),
                  F.col("p.product_category_name") == F.col("t.product_category_name"), "left").select(
        F.col("p.product_id").alias("product_id"),
        F.col("p.product_category_name").alias("product_category_name"),
        F.coalesce(F.col("t.product_category_name_english"), F.lit("uncategorized"))
        .alias("product_category_name_english"),
        F.col("p.product_weight_g").alias("product_weight_g"),
    )


def daily_operations_metrics(orders: DataFrame) -> DataFrame:
    """Per purchase day: orders placed, and how many of them have a carrier and
    a delivery time (counted on the purchase day). NULL purchases form one group.

    A single aggregate with map-side partial counts, so a busy day costs one
    partial row per task before the shuffle.
    """
    return orders.groupBy(F.col(PURCHASE).cast("date").cast("timestamp_ntz").alias("order_day")).agg(
        F.count(PURCHASE).alias("purchased_orders"),
        F.count(CARRIER).alias("shipped_day"),
        F.count(DELIVERED).alias("delivered_day"),
    )


def daily_backlog_snapshot(orders: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Open orders at ``as_of``, at risk when midnight of that day is later than
    the estimate; NULL risk for a NULL estimate. Map-only."""
    midnight = as_date(as_of).cast("timestamp_ntz")
    return orders.where(F.col("order_status").isin(OPEN_STATUSES)).select(
        "order_id", "order_status", (midnight > F.col(ESTIMATE)).alias("is_at_risk"))


def seller_order_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Seller hand-off per order and seller, judged against the earliest item deadline.

    Both sides are shuffled once, on ``order_id``; the grouping on
    ``(order_id, seller_id)`` and the distinct item count reuse that
    partitioning, so no further exchange is planned. Min, max and distinct
    counts make repeated identical rows harmless.
    """
    its = items.where(F.col("shipping_limit_date").isNotNull()).select(
        "order_id", "seller_id", "order_item_id", "shipping_limit_date")
    ords = orders.where(_not_void(F.col("order_status")) & F.col(CARRIER).isNotNull()).select(
        "order_id", CARRIER)
    grouped = its.join(ords, "order_id", "inner").groupBy("order_id", "seller_id").agg(
        F.min("shipping_limit_date").alias("shipping_limit_date"),
        F.max(CARRIER).alias(CARRIER),
        F.count_distinct("order_item_id").alias("item_count"),
    )
    return grouped.select(
        "order_id", "seller_id", "shipping_limit_date", CARRIER,
        flag(F.col(CARRIER) <= F.col("shipping_limit_date")).alias("is_seller_handoff_on_time"),
        days_between("shipping_limit_date", CARRIER).alias("seller_handoff_days"),
        "item_count",
    )


def daily_event_volumes(orders: DataFrame) -> DataFrame:
    """Per calendar day, distinct orders purchased, handed to the carrier and
    delivered on that very day; canceled and unavailable orders left out.

    One scan unpivots the three times into (day, event, order); repeated rows
    collapse in a distinct that is partially aggregated on the map side.
    """
    st = F.col("order_status")
    kept = orders.where(st.isNull() | ~st.isin(VOID_STATUSES))
    events = kept.select("order_id", F.explode(F.array(
        F.struct(F.lit("purchased").alias("event"), F.col(PURCHASE).cast("date").alias("day")),
        F.struct(F.lit("shipped").alias("event"), F.col(CARRIER).cast("date").alias("day")),
        F.struct(F.lit("delivered").alias("event"), F.col(DELIVERED).cast("date").alias("day")),
    )).alias("e")).select("order_id", F.col("e.event").alias("event"), F.col("e.day").alias("event_day"))
    distinct = events.where(F.col("event_day").isNotNull()).dropDuplicates(["event_day", "event", "order_id"])
    return distinct.groupBy("event_day").agg(
        *[F.count_if(F.col("event") == e).alias(f"{e}_orders") for e in ("purchased", "shipped", "delivered")])


def approval_to_carrier(orders: DataFrame) -> DataFrame:
    """Approval-to-carrier days, unrounded, for every non-void order with both
    times; identical repeated order rows give one output row."""
    kept = orders.where(_not_void(F.col("order_status")) & F.col(APPROVED).isNotNull()
                        & F.col(CARRIER).isNotNull()).dropDuplicates()
    return kept.select("order_id", "order_status",
                       days_between(APPROVED, CARRIER).alias("approval_to_carrier_days"))


def _open_on(orders: DataFrame, day: Column) -> Column:
    status = F.col("order_status")
    return (F.col(PURCHASE).cast("date") <= day) & (
        status.isin(OPEN_STATUSES)
        | ((status == DONE_STATUS) & (F.col(DELIVERED).cast("date") > day)))


def backlog_as_of(orders: DataFrame, day: str | dt.date) -> DataFrame:
    """Orders unfinished at the end of ``day``, with their risk on that day.

    Orders keep no status history, so outcomes recorded later still decide
    membership. Identical repeated rows count once.
    """
    d = as_date(day)
    return orders.where(_open_on(orders, d)).dropDuplicates().select(
        "order_id",
        F.coalesce(d > F.col(ESTIMATE).cast("date"), F.lit(False)).alias("is_at_risk"))


def backlog_history(orders: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Backlog size and at-risk count at the end of every day from start to end.

    Each order becomes at most four dated +1/-1 events (opens, closes, becomes
    at risk, stops being at risk). Events are summed per day, with all events
    before ``start`` folded into ``start`` as the opening balance, and a
    running sum over one row per calendar day gives the totals. No order is
    ever replayed per day, so the cost grows with orders plus days, and the
    only unpartitioned step sees one row per day of the requested range.
    """
    first, last = _as_day(start), _as_day(end)
    if first > last:
        raise ValueError(f"start {first} is after end {last}")
    s, e = F.lit(first), F.lit(last)
    status = F.col("order_status")
    opens = F.col(PURCHASE).cast("date")
    closes = F.when(status == DONE_STATUS, F.col(DELIVERED).cast("date"))  # NULL: never closes
    kept = orders.where(
        opens.isNotNull()
        & (status.isin(OPEN_STATUSES) | ((status == DONE_STATUS) & F.col(DELIVERED).isNotNull()))
    ).dropDuplicates().where(closes.isNull() | (closes > opens))
    estimate_day = F.col(ESTIMATE).cast("date")
    risk_from = F.when(estimate_day.isNotNull(), F.greatest(opens, F.date_add(estimate_day, 1)))
    has_risk = risk_from.isNotNull() & (closes.isNull() | (risk_from < closes))
    events = kept.select(F.explode(F.array(
        F.struct(opens.alias("day"), F.lit(1).alias("n"), F.lit(0).alias("r")),
        F.struct(closes.alias("day"), F.lit(-1).alias("n"), F.lit(0).alias("r")),
        F.struct(F.when(has_risk, risk_from).alias("day"), F.lit(0).alias("n"), F.lit(1).alias("r")),
        F.struct(F.when(has_risk, closes).alias("day"), F.lit(0).alias("n"), F.lit(-1).alias("r")),
    )).alias("ev")).select("ev.*").where(F.col("day").isNotNull())
    deltas = (events.where(F.col("day") <= e)
              .select(F.greatest(F.col("day"), s).alias("snapshot_date"), "n", "r")
              .groupBy("snapshot_date").agg(F.sum("n").alias("dn"), F.sum("r").alias("dr")))
    spark = orders.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(s, e)).alias("snapshot_date"))
    w = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = calendar.join(deltas, "snapshot_date", "left")
    return daily.select(
        "snapshot_date",
        F.coalesce(F.sum(F.coalesce("dn", F.lit(0))).over(w), F.lit(0)).cast("long").alias("total_backlog"),
        F.coalesce(F.sum(F.coalesce("dr", F.lit(0))).over(w), F.lit(0)).cast("long").alias("at_risk_count"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: payment rows and the exact decimal total of non-NULL values."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment_value").alias("payment_total"),
    )


def orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order row with its payment count and total, without fan-out.

    Payments are aggregated to one row per order (with map-side partial sums)
    before the left join, so an order with many payments still gives one row.
    """
    totals = order_payment_totals(payments)
    return orders.join(totals, "order_id", "left").select(
        *ORDER_COLUMNS,
        F.coalesce("payment_rows", F.lit(0)).cast("long").alias("payment_rows"),
        "payment_total",
    )


def fulfillment_vs_reviews(order_fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per review score: reviewed deliveries, mean fulfillment days, on-time rate.

    Both sides are reduced before the join: the fact to one row per order with
    its counts and sums, the reviews to one row per (order, score). The join
    then multiplies counts instead of rows, which equals pairing every fact row
    with every review of its order.
    """
    micros = micros_between(PURCHASE, DELIVERED)
    fact = order_fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("f_rows"),
        F.count(micros).alias("f_days_n"),
        total_micros(micros).alias("f_micros"),
        F.sum("is_delivered_on_time").alias("f_on_time"),
    )
    revs = reviews.groupBy("order_id", "review_score").agg(F.count(F.lit(1)).alias("r_rows"))
    pairs = fact.join(revs, "order_id", "inner")
    return pairs.groupBy("review_score").agg(
        F.sum(F.col("f_rows") * F.col("r_rows")).alias("review_count"),
        (F.sum(F.col("f_micros") * F.col("r_rows")).cast("double") / F.sum(F.col("f_days_n") * F.col("r_rows"))
         / F.lit(DAY_MICROS)).alias("avg_fulfillment_days"),
        (F.sum(F.col("f_on_time") * F.col("r_rows")) / F.sum(F.col("f_rows") * F.col("r_rows")))
        .cast("double").alias("on_time_rate"),
    ).select("review_score", F.col("review_count").cast("long").alias("review_count"),
             "avg_fulfillment_days", "on_time_rate")


# Reference SQL (DuckDB) over tables named as the raw tables.

_DAYS = "(epoch_us({b}) - epoch_us({a})) / 86400e6"

FCT_ORDER_FULFILLMENT_SQL = with_staging("stg_orders") + f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       {_DAYS.format(a='order_purchase_timestamp', b='order_delivered_customer_date')} AS fulfillment_days,
       sign(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at))
         * ((2 * abs(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) + 86400) // 172800)
         / 1e6 AS approval_to_carrier_days,
       CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1 ELSE 0 END
         AS is_delivered_on_time
FROM stg_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
"""

_SELLER_FACT_SQL = with_staging("stg_orders", "stg_order_items") + """
SELECT i.order_id, i.seller_id, i.shipping_limit_date, o.order_delivered_carrier_date,
       CASE WHEN o.order_delivered_carrier_date <= i.shipping_limit_date THEN 1 ELSE 0 END
         AS is_seller_handoff_on_time,
       (epoch_us(o.order_delivered_carrier_date) - epoch_us(i.shipping_limit_date)) / {secs}e6
         AS seller_handoff_days
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
WHERE o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL
"""
FCT_SELLER_ORDER_FULFILLMENT_SQL = _SELLER_FACT_SQL.format(secs="86400")
FCT_SELLER_ORDER_FULFILLMENT_LEGACY_SQL = _SELLER_FACT_SQL.format(secs="864000")

DIM_CUSTOMERS_SQL = with_staging("stg_customers") + """
SELECT customer_id, customer_unique_id, customer_city, customer_state FROM stg_customers
"""

DIM_SELLERS_SQL = with_staging("stg_sellers") + "SELECT seller_id, seller_city, seller_state FROM stg_sellers"

DIM_PRODUCTS_SQL = with_staging("stg_products", "stg_product_category_name_translation") + """
SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, 'uncategorized') AS product_category_name_english,
       p.product_weight_g
FROM stg_products p
LEFT JOIN stg_product_category_name_translation t ON p.product_category_name = t.product_category_name
"""

DAILY_OPERATIONS_METRICS_SQL = with_staging("stg_orders") + """
SELECT CAST(CAST(order_purchase_timestamp AS DATE) AS TIMESTAMP) AS order_day,
       count(order_purchase_timestamp) AS purchased_orders,
       count(order_delivered_carrier_date) AS shipped_day,
       count(order_delivered_customer_date) AS delivered_day
FROM stg_orders GROUP BY 1
"""


def daily_backlog_snapshot_sql(as_of: str) -> str:
    return with_staging("stg_orders") + f"""
SELECT order_id, order_status,
       CAST(DATE '{as_of}' AS TIMESTAMP) > order_estimated_delivery_date AS is_at_risk
FROM stg_orders
WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
"""


SELLER_ORDER_SLA_SQL = with_staging("stg_orders", "stg_order_items") + """
, g AS (
  SELECT i.order_id, i.seller_id, min(i.shipping_limit_date) AS shipping_limit_date,
         max(o.order_delivered_carrier_date) AS order_delivered_carrier_date,
         count(DISTINCT i.order_item_id) AS item_count
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
    AND o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL
  GROUP BY 1, 2)
SELECT order_id, seller_id, shipping_limit_date, order_delivered_carrier_date,
       CASE WHEN order_delivered_carrier_date <= shipping_limit_date THEN 1 ELSE 0 END
         AS is_seller_handoff_on_time,
       (epoch_us(order_delivered_carrier_date) - epoch_us(shipping_limit_date)) / 86400e6
         AS seller_handoff_days,
       CAST(item_count AS BIGINT) AS item_count
FROM g
"""

DAILY_EVENT_VOLUMES_SQL = with_staging("stg_orders") + """
, kept AS (SELECT * FROM stg_orders
           WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')),
ev AS (
  SELECT DISTINCT order_id, 'p' AS e, CAST(order_purchase_timestamp AS DATE) AS d FROM kept
    WHERE order_purchase_timestamp IS NOT NULL
  UNION ALL SELECT DISTINCT order_id, 's', CAST(order_delivered_carrier_date AS DATE) FROM kept
    WHERE order_delivered_carrier_date IS NOT NULL
  UNION ALL SELECT DISTINCT order_id, 'd', CAST(order_delivered_customer_date AS DATE) FROM kept
    WHERE order_delivered_customer_date IS NOT NULL)
SELECT d AS event_day,
       CAST(count(*) FILTER (WHERE e = 'p') AS BIGINT) AS purchased_orders,
       CAST(count(*) FILTER (WHERE e = 's') AS BIGINT) AS shipped_orders,
       CAST(count(*) FILTER (WHERE e = 'd') AS BIGINT) AS delivered_orders
FROM ev GROUP BY d
"""

APPROVAL_TO_CARRIER_SQL = with_staging("stg_orders") + """
SELECT order_id, order_status,
       (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 86400e6
         AS approval_to_carrier_days
FROM (SELECT DISTINCT * FROM stg_orders
      WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
        AND order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL)
"""


def backlog_as_of_sql(day: str) -> str:
    return with_staging("stg_orders") + f"""
SELECT order_id, coalesce(DATE '{day}' > CAST(order_estimated_delivery_date AS DATE), false) AS is_at_risk
FROM (SELECT DISTINCT * FROM stg_orders
      WHERE CAST(order_purchase_timestamp AS DATE) <= DATE '{day}'
        AND (order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
             OR (order_status = 'delivered'
                 AND CAST(order_delivered_customer_date AS DATE) > DATE '{day}')))
"""


def backlog_history_sql(start: str, end: str) -> str:
    return with_staging("stg_orders") + f"""
, o AS (SELECT DISTINCT * FROM stg_orders WHERE order_purchase_timestamp IS NOT NULL
          AND (order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
               OR (order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL))),
days AS (SELECT CAST(d AS DATE) AS snapshot_date
         FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(d))
SELECT days.snapshot_date,
       CAST(count(o.order_id) AS BIGINT) AS total_backlog,
       CAST(count(CASE WHEN days.snapshot_date > CAST(o.order_estimated_delivery_date AS DATE)
                       THEN 1 END) AS BIGINT) AS at_risk_count
FROM days LEFT JOIN o
  ON CAST(o.order_purchase_timestamp AS DATE) <= days.snapshot_date
 AND (o.order_status <> 'delivered' OR CAST(o.order_delivered_customer_date AS DATE) > days.snapshot_date)
GROUP BY days.snapshot_date
"""


ORDER_PAYMENT_TOTALS_SQL = with_staging("stg_order_payments") + """
SELECT order_id, count(*) AS payment_rows, CAST(sum(payment_value) AS DECIMAL(28,2)) AS payment_total
FROM stg_order_payments GROUP BY order_id
"""

ORDERS_WITH_PAYMENTS_SQL = with_staging("stg_orders", "stg_order_payments") + """
, t AS (SELECT order_id, count(*) AS payment_rows, CAST(sum(payment_value) AS DECIMAL(28,2)) AS payment_total
        FROM stg_order_payments GROUP BY order_id)
SELECT o.*, CAST(coalesce(t.payment_rows, 0) AS BIGINT) AS payment_rows, t.payment_total
FROM stg_orders o LEFT JOIN t ON o.order_id = t.order_id
"""

FULFILLMENT_VS_REVIEWS_SQL = "WITH fact AS (" + FCT_ORDER_FULFILLMENT_SQL + """)
SELECT r.review_score, count(*) AS review_count,
       sum(epoch_us(f.order_delivered_customer_date) - epoch_us(f.order_purchase_timestamp)) / count(f.order_purchase_timestamp) / 86400e6 AS avg_fulfillment_days,
       avg(f.is_delivered_on_time) AS on_time_rate
FROM fact f JOIN order_reviews r ON f.order_id = r.order_id
GROUP BY r.review_score
"""
