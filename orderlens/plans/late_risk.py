"""The probability that a new order arrives late, learned from delivered orders.

The model sees only what is known at purchase: the time promised, the purchase
time, the customer's state and the items. It is stored, so later orders are
scored without training again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import days_between
from orderlens.operators.marts import fct_order_fulfillment
from orderlens.schemas import DELIVERED, ESTIMATE, PURCHASE, VOID_STATUSES

NUMBERS = ["no_promise", "promised_days", "promised_squared", "short_promise", "items", "sellers", "freight", "weekend", "no_items"]


def order_features(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """What is known of each order at purchase; missing values become zeros with a mark of their own.

    Items are summed up per order first, so the joins stay one to one.
    """
    baskets = items.groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("n_items"), F.count_distinct("seller_id").alias("n_sellers"),
        F.max("freight_value").cast("double").alias("freight_value"))
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    # Months to come are no further than a year: a wrong estimate must not outweigh everything else.
    days = days_between(PURCHASE, ESTIMATE)
    promised = F.when(days.isNotNull(), F.least(F.greatest(days, F.lit(0.0)), F.lit(365.0)) / 30)

    def known(value: Column) -> Column:
        return F.coalesce(value.cast("double"), F.lit(0.0))

    return orders.join(baskets, "order_id", "left").join(states, "customer_id", "left").select(
        *orders.columns, F.coalesce("customer_state", F.lit("unknown")).alias("state"),
        promised.isNull().cast("double").alias("no_promise"), known(promised).alias("promised_days"),
        known(promised * promised).alias("promised_squared"), known(1 / (promised + 0.2)).alias("short_promise"),
        F.log1p(known(F.col("n_items"))).alias("items"), F.log1p(known(F.col("n_sellers"))).alias("sellers"),
        F.log1p(F.greatest(known(F.col("freight_value")), F.lit(0.0))).alias("freight"),
        known((F.weekday(F.col(PURCHASE).cast("date")) >= 5)).alias("weekend"),
        F.col("n_items").isNull().cast("double").alias("no_items"))


def train_late_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, cutoff: str, path: str) -> None:
    """Learn from the staged orders purchased and delivered before ``cutoff`` and store the model at ``path``.

    Raises when there is no such order.
    """
    moment = F.lit(cutoff).cast("timestamp_ntz")
    past = fct_order_fulfillment(orders.where((F.col(PURCHASE) < moment) & (F.col(DELIVERED) < moment))).distinct()
    rows = order_features(past.select("order_id", "customer_id", PURCHASE, ESTIMATE, (1 - F.col("is_delivered_on_time")).alias("late")),
                          items, customers)
    if rows.isEmpty():
        raise ValueError(f"no order was delivered before {cutoff}, so there is nothing to learn from")
    steps = [StringIndexer(inputCol="state", outputCol="state_number", handleInvalid="keep"),
             OneHotEncoder(inputCol="state_number", outputCol="state_flags"),
             VectorAssembler(inputCols=[*NUMBERS, "state_flags"], outputCol="features"),
             LogisticRegression(labelCol="late", regParam=0.001, maxIter=40)]
    Pipeline(stages=steps).fit(rows).write().overwrite().save(path)


def score_late_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, since: str, path: str) -> DataFrame:
    """Score the orders purchased from ``since`` on with the model at ``path``: order_id, late_probability.

    Canceled and unavailable orders and those without a status are left out. Of
    several rows of an order, the one purchased first counts.
    """
    live = orders.where((F.col(PURCHASE) >= F.lit(since).cast("timestamp_ntz")) & ~F.col("order_status").isin(VOID_STATUSES))
    one = live.groupBy("order_id").agg(F.min(F.struct(PURCHASE, ESTIMATE, "customer_id")).alias("o")).select("order_id", "o.*")
    scored = PipelineModel.load(path).transform(order_features(one, items, customers))
    return scored.select("order_id", F.get(vector_to_array("probability"), F.lit(1)).alias("late_probability"))
