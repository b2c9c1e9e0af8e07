"""Sellers side by side: orders, revenue, punctual hand-offs and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.marts import SELLER_ORDER_SLA_SQL, seller_order_sla
from orderlens.operators.staging import with_staging
from orderlens.schemas import VOID_STATUSES


def seller_scorecard(sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per row of ``sellers``: orders, item_revenue, handoffs, on_time_handoff_rate, avg_review_score.

    ``items`` and ``orders`` are staged. Items count once however often they
    are repeated, and only if their order was neither canceled nor
    unavailable. A review says nothing about which seller it means, so it
    counts only where one seller supplied the whole order; an item without a
    known seller makes an order shared too. Items, reviews and hand-offs are
    summed per order or seller before they meet, so a seller with a large share
    of the orders adds one partial row per task to each shuffle.
    """
    valid = orders.where(~F.col("order_status").isin(VOID_STATUSES)).select("order_id")
    counted = (items.select("order_id", "order_item_id", "seller_id", "price").distinct()
               .join(valid, "order_id", "left_semi"))
    per_order = counted.groupBy("order_id", "seller_id").agg(F.sum("price").alias("revenue"))
    sales = per_order.groupBy("seller_id").agg(F.count("*").alias("orders"), F.sum("revenue").alias("item_revenue"))

    # NULL sorts first within a struct, so an item without a seller differs from one with.
    first, last = (f(F.struct("seller_id"))["seller_id"] for f in (F.min, F.max))
    sole = (per_order.groupBy("order_id").agg(first.alias("seller_id"), last.alias("last"))
            .where(F.col("seller_id") == F.col("last")).drop("last"))
    scores = reviews.where("review_score is not null").groupBy("order_id").agg(F.sum("review_score").alias("total"), F.count("*").alias("n"))
    reviewed = sole.join(scores, "order_id").groupBy("seller_id").agg(
        (F.sum("total") / F.sum("n")).alias("avg_review_score"))

    handed = seller_order_sla(items, orders).groupBy("seller_id").agg(
        F.count("*").alias("handoffs"), F.avg("is_seller_handoff_on_time").alias("on_time_handoff_rate"))
    return (sellers.select("seller_id").join(sales, "seller_id", "left").join(handed, "seller_id", "left")
            .join(reviewed, "seller_id", "left")
            .select("seller_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("item_revenue", F.lit(0)).cast("decimal(28,2)").alias("item_revenue"),
                    F.coalesce("handoffs", F.lit(0)).cast("long").alias("handoffs"),
                    "on_time_handoff_rate", "avg_review_score"))


SELLER_SCORECARD_SQL = with_staging("stg_orders", "stg_order_items") + f"""
, c AS (SELECT DISTINCT order_id, order_item_id, seller_id, price FROM stg_order_items WHERE order_id IN (
    SELECT order_id FROM stg_orders WHERE order_status NOT IN ('canceled', 'unavailable'))),
sales AS (SELECT seller_id, count(DISTINCT order_id) AS orders, sum(price) AS revenue FROM c GROUP BY seller_id),
sole AS (SELECT order_id, min(seller_id) AS seller_id FROM c GROUP BY order_id
         HAVING count(DISTINCT coalesce(seller_id, '')) = 1),
rated AS (SELECT seller_id, sum(review_score) / count(review_score) AS score
          FROM sole JOIN order_reviews USING (order_id) GROUP BY seller_id),
sla AS (SELECT seller_id, count(*) AS n, sum(is_seller_handoff_on_time) / count(*) AS rate
        FROM ({SELLER_ORDER_SLA_SQL}) GROUP BY seller_id)
SELECT s.seller_id, coalesce(orders, 0) AS orders, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS item_revenue,
       coalesce(n, 0) AS handoffs, rate AS on_time_handoff_rate,
       CASE WHEN isfinite(score) THEN score END AS avg_review_score
FROM sellers s LEFT JOIN sales USING (seller_id) LEFT JOIN sla USING (seller_id) LEFT JOIN rated USING (seller_id)
"""
