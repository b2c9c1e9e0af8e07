"""Deliveries by route: late ones by distance, and the days that were promised and needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import DAY_MICROS, micros_between, total_micros
from orderlens.operators.marts import FCT_ORDER_FULFILLMENT_SQL
from orderlens.operators.staging import with_staging
from orderlens.schemas import DELIVERED, ESTIMATE, PURCHASE

EARTH_RADIUS_KM = 6371.0
BAND_KM = 250


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Kilometres between two points given in degrees, along the surface of a sphere."""
    (a, la), (b, lb) = ((F.radians(lat), F.radians(lng)) for lat, lng in ((lat_a, lng_a), (lat_b, lng_b)))
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((lb - la) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))  # Rounding may exceed 1; NULL stays NULL.


def post_code_locations(geolocation: DataFrame) -> DataFrame:
    """zip_code, lat, lng: the medians of a post code's distinct coordinate pairs, which outliers don't move."""
    points = geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip_code"), F.col("geolocation_lat").alias("lat"),
                                F.col("geolocation_lng").alias("lng")).distinct()
    return points.groupBy("zip_code").agg(F.median("lat").alias("lat"), F.median("lng").alias("lng"))


def delays_by_distance(order_fact: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame,
                       geolocation: DataFrame) -> DataFrame:
    """Shipments, late ones and mean fulfillment days per 250 km between seller and customer.

    A shipment is a delivered order with one of its sellers. The band is NULL
    where customer, seller or a post code's location is unknown. Customers and
    sellers get their locations before they meet the orders, so the post codes
    are joined to dimension rows and never to the shipments.
    """
    places = post_code_locations(geolocation)

    def located(people: DataFrame, key: str, zip_code: Column, side: str) -> DataFrame:
        one = people.groupBy(key).agg(F.min(zip_code).alias("zip_code"))
        return one.join(places, "zip_code", "left").select(
            key, F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))

    buyers = located(customers, "customer_id", F.col("customer_zip_code_prefix"), "to")
    padded = F.lpad(F.col("seller_zip_code_prefix").cast("string"), 5, "0")
    shipments = (order_fact.distinct().join(items.select("order_id", "seller_id").distinct(), "order_id")
                 .select("customer_id", "seller_id", "is_delivered_on_time", micros_between(PURCHASE, DELIVERED).alias("micros"))
                 .join(buyers, "customer_id", "left").join(located(sellers, "seller_id", padded, "from"), "seller_id", "left"))
    band = (F.floor(great_circle_km("from_lat", "from_lng", "to_lat", "to_lng") / BAND_KM) * BAND_KM).cast("int")
    late = F.count_if(F.col("is_delivered_on_time") == 0)
    return shipments.groupBy(band.alias("distance_from_km")).agg(
        F.count("*").alias("shipments"), late.alias("late_shipments"), (late / F.count("*")).alias("late_rate"),
        (total_micros("micros").cast("double") / F.count("micros") / DAY_MICROS).alias("avg_fulfillment_days"))


def delivery_promise_by_route(order_fact: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and customer state, the days promised and the whole days in which 95% of deliveries arrive.

    A delivery counts once for each state its items come from; an unknown
    seller or customer has the state NULL. Deliveries are first counted by
    route and day, so the running counts that give ``needed_days`` go over a
    few rows per route, however many orders it has.
    """
    states = [people.groupBy(f"{side}_id").agg(F.min(f"{side}_state").alias(f"{side}_state"))
              for people, side in ((customers, "customer"), (sellers, "seller"))]
    origins = (items.select("order_id", "seller_id").distinct().join(states[1], "seller_id", "left")
               .select("order_id", "seller_state").distinct())
    sent = (order_fact.where("fulfillment_days >= 0").distinct().join(origins, "order_id").join(states[0], "customer_id", "left")
            .withColumn("promised", micros_between(PURCHASE, ESTIMATE)))
    route = ("seller_state", "customer_state")
    days = sent.groupBy(*route, F.ceil("fulfillment_days").cast("int").alias("days")).agg(
        F.count("*").alias("n"), F.count("promised").alias("estimates"), total_micros("promised").alias("promised"),
        F.sum("is_delivered_on_time").alias("on_time"))
    so_far = F.sum("n").over(Window.partitionBy(*route).orderBy("days"))
    whole = F.sum("n").over(Window.partitionBy(*route))
    return days.withColumn("enough", 100 * so_far >= 95 * whole).groupBy(*route).agg(
        F.sum("n").alias("deliveries"),
        (F.sum("promised").cast("double") / F.nullif(F.sum("estimates"), F.lit(0)) / DAY_MICROS).alias("promised_days"),
        F.min(F.when(F.col("enough"), F.col("days"))).alias("needed_days"),
        (F.sum("on_time") / F.sum("n")).alias("on_time_rate"))


DELAYS_BY_DISTANCE_SQL = with_staging("stg_order_items") + f"""
, g AS (SELECT z, median(lat) AS lat, median(lng) AS lng FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng FROM geolocation) GROUP BY z),
f AS (SELECT DISTINCT * FROM ({FCT_ORDER_FULFILLMENT_SQL})),
i AS (SELECT DISTINCT order_id, seller_id FROM stg_order_items),
c AS (SELECT customer_id, min(customer_zip_code_prefix) AS z FROM customers GROUP BY customer_id),
s AS (SELECT seller_id, min(lpad(CAST(seller_zip_code_prefix AS VARCHAR), 5, '0')) AS z FROM sellers GROUP BY seller_id),
p AS (SELECT f.*, radians(a.lat) AS la, radians(a.lng) AS oa, radians(b.lat) AS lb, radians(b.lng) AS ob
      FROM f JOIN i USING (order_id) LEFT JOIN c ON f.customer_id = c.customer_id LEFT JOIN g a ON c.z = a.z
      LEFT JOIN s ON i.seller_id = s.seller_id LEFT JOIN g b ON s.z = b.z),
h AS (SELECT *, sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((ob - oa) / 2) ** 2 AS half FROM p),
d AS (SELECT *, CAST(floor(2 * {EARTH_RADIUS_KM} * asin(sqrt(CASE WHEN half > 1 THEN 1 ELSE half END)) / {BAND_KM})
        * {BAND_KM} AS INTEGER) AS km FROM h)
SELECT km AS distance_from_km, count(*) AS shipments,
       CAST(count(*) FILTER (WHERE is_delivered_on_time = 0) AS BIGINT) AS late_shipments,
       count(*) FILTER (WHERE is_delivered_on_time = 0) / count(*) AS late_rate,
       sum(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / count(order_purchase_timestamp) / 86400e6
         AS avg_fulfillment_days
FROM d GROUP BY km
"""

DELIVERY_PROMISE_BY_ROUTE_SQL = with_staging("stg_order_items") + f"""
, f AS (SELECT DISTINCT * FROM ({FCT_ORDER_FULFILLMENT_SQL}) WHERE fulfillment_days >= 0),
s AS (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY seller_id),
c AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY customer_id),
o AS (SELECT DISTINCT order_id, seller_state FROM stg_order_items LEFT JOIN s USING (seller_id)),
d AS (SELECT seller_state, customer_state, CAST(ceil(fulfillment_days) AS INTEGER) AS days, is_delivered_on_time AS on_time,
             epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp) AS promised,
             row_number() OVER (PARTITION BY seller_state, customer_state ORDER BY fulfillment_days) AS place,
             count(*) OVER (PARTITION BY seller_state, customer_state) AS n
      FROM f JOIN o USING (order_id) LEFT JOIN c USING (customer_id))
SELECT seller_state, customer_state, count(*) AS deliveries, sum(promised) / count(promised) / 86400e6 AS promised_days,
       min(days) FILTER (WHERE 100 * place >= 95 * n) AS needed_days, sum(on_time) / count(*) AS on_time_rate
FROM d GROUP BY seller_state, customer_state
"""
