"""Reports that look for reasons: why deliveries are late, what customers finance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import DAY_MICROS, micros_between, total_micros
from orderlens.operators.marts import DIM_PRODUCTS_SQL, FCT_ORDER_FULFILLMENT_SQL
from orderlens.operators.staging import with_staging
from orderlens.schemas import CARRIER, DELIVERED, ESTIMATE, PURCHASE, VOID_STATUSES


def late_delivery_causes(order_fact: DataFrame, items: DataFrame) -> DataFrame:
    """Late orders per purchase month and cause, their share of the month and mean days late.

    The cause is ``late_handoff`` when the carrier got the order after the
    earliest shipping deadline of its items, ``after_handoff`` when it was
    handed over in time, and ``unknown`` without a carrier time or a deadline.
    Repeated rows of the order fact count once.
    """
    late = order_fact.where("is_delivered_on_time = 0").distinct()
    deadlines = items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("deadline"))
    cause = (F.when(F.col(CARRIER).isNull() | F.col("deadline").isNull(), "unknown")
             .when(F.col(CARRIER) > F.col("deadline"), "late_handoff").otherwise("after_handoff"))
    micros = micros_between(ESTIMATE, DELIVERED)
    causes = late.join(deadlines, "order_id", "left").groupBy(
        F.trunc(F.col(PURCHASE).cast("date"), "month").alias("purchase_month"), cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("late_orders"),
        (total_micros(micros).cast("double") / F.count(micros) / F.lit(DAY_MICROS)).alias("avg_days_late"))
    of_month = F.sum("late_orders").over(Window.partitionBy("purchase_month"))
    return causes.select("purchase_month", "cause", "late_orders",
                         (F.col("late_orders") / of_month).alias("share_of_late"), "avg_days_late")


def installments_by_category(orders: DataFrame, items: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """Paid orders, payment rows and mean installments per English product category.

    An order belongs once to each category among its items; canceled and
    unavailable orders are left out. Payments are summed per order before they
    meet the categories, so many items or payments of one order never fan out.
    """
    category = "product_category_name_english"
    belongs = (items.select("order_id", "product_id")
               .join(products.select("product_id", category).distinct(), "product_id")
               .select("order_id", category).distinct())
    void = orders.where(F.col("order_status").isin(VOID_STATUSES)).select("order_id")
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("payment_installments").alias("installments"))
    return (paid.join(void, "order_id", "left_anti").join(belongs, "order_id").groupBy(category)
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("payment_rows"),
                 (F.sum("installments") / F.sum("n")).alias("avg_installments")))


LATE_DELIVERY_CAUSES_SQL = f"WITH fact AS ({FCT_ORDER_FULFILLMENT_SQL}), limits AS (" + \
    with_staging("stg_order_items") + """
  SELECT order_id, min(shipping_limit_date) AS deadline FROM stg_order_items GROUP BY order_id),
late AS (SELECT DISTINCT * FROM fact WHERE is_delivered_on_time = 0),
judged AS (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
                  CASE WHEN order_delivered_carrier_date IS NULL OR deadline IS NULL THEN 'unknown'
                       WHEN order_delivered_carrier_date > deadline THEN 'late_handoff'
                       ELSE 'after_handoff' END AS cause,
                  epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS micros
           FROM late LEFT JOIN limits ON late.order_id = limits.order_id)
SELECT purchase_month, cause, count(*) AS late_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS share_of_late,
       sum(micros) / count(micros) / 86400e6 AS avg_days_late
FROM judged GROUP BY purchase_month, cause
"""

INSTALLMENTS_BY_CATEGORY_SQL = f"WITH dp AS ({DIM_PRODUCTS_SQL}), staged AS (" + \
    with_staging("stg_order_items") + """ SELECT order_id, product_id FROM stg_order_items),
pay AS (""" + with_staging("stg_order_payments") + """ SELECT * FROM stg_order_payments),
void AS (""" + with_staging("stg_orders") + """
  SELECT order_id FROM stg_orders WHERE order_status IN ('canceled', 'unavailable') AND order_id IS NOT NULL),
belongs AS (SELECT DISTINCT order_id, product_category_name_english AS category
            FROM staged JOIN dp ON staged.product_id = dp.product_id)
SELECT category, count(DISTINCT pay.order_id) AS orders, count(*) AS payment_rows,
       sum(payment_installments) / count(*) AS avg_installments
FROM pay JOIN belongs ON pay.order_id = belongs.order_id
WHERE pay.order_id NOT IN (SELECT order_id FROM void)
GROUP BY category
"""
