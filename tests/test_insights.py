"""Reports on sessions, lateness and installments against stated rows. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import insights, sessions
from orderlens.schemas import CARRIER, DELIVERED, ESTIMATE, PURCHASE

EVENTS = "event_id long, user_id long, event_ts timestamp_ntz, event_type string, session_id string"


def day(n, hour=0, month=5):
    return dt.datetime(2023, month, n, hour)


def test_funnel_follows_the_order_of_steps(spark):
    events = spark.createDataFrame([
        (1, 1, day(1, 1), " Page_View ", "a"), (2, 1, day(1, 1), "add_to_cart", "a"), (3, 1, day(1, 3), "checkout", "a"),
        (3, 1, day(1, 3), "checkout", "a"),  # sent again
        (4, 1, day(1, 2), "purchase", "a"),  # before the checkout
        (5, None, day(2, 1), "checkout", "b"), (6, None, day(2, 2), "page_view", "b"),
        (7, 2, day(3, 1, 6), "search", "c"),
    ], EVENTS)
    rows = {(r.session_month.month, r.step_number): tuple(r)[3:] for r in sessions.session_funnel(events).collect()}
    assert rows == {(5, 1): (2, 1.0, 1.0), (5, 2): (1, 0.5, 0.5), (5, 3): (1, 0.5, 1.0), (5, 4): (0, 0.0, 0.0),
                    **{(6, n): (0, None, None) for n in range(1, 5)}}


def test_retention_lists_weeks_without_visits(spark):
    # 1 May 2023 is a Monday.
    events = spark.createDataFrame([
        (1, 1, day(1), "x", "a"), (2, 1, day(7), "x", "a"), (3, 1, day(15), "x", "b"), (4, 2, day(3), "x", "c"),
        (5, 3, day(8), "x", "d"), (6, None, day(29), "x", "e")], EVENTS)
    rows = sorted((r.cohort_week.day, *tuple(r)[1:]) for r in sessions.user_retention(events).collect())
    assert rows == [(1, 0, 2, 2, 1.0), (1, 1, 2, 0, 0.0), (1, 2, 2, 1, 0.5), (8, 0, 1, 1, 1.0), (8, 1, 1, 0, 0.0)]
    assert sessions.user_retention(events.limit(0)).collect() == []


def test_causes_of_late_deliveries(spark):
    fact = spark.createDataFrame([
        ("late", day(1), day(5), day(12), day(10), 0), ("late", day(1), day(5), day(12), day(10), 0),
        ("punctual", day(1), day(3), day(14), day(10), 0), ("no items", day(1), day(3), day(11), None, 0),
        ("in time", day(1), day(3), day(4), day(10), 1),
    ], f"order_id string, {PURCHASE} timestamp_ntz, {CARRIER} timestamp_ntz, {DELIVERED} timestamp_ntz, "
       f"{ESTIMATE} timestamp_ntz, is_delivered_on_time int")
    items = spark.createDataFrame([("late", day(4)), ("late", day(6)), ("punctual", day(4)), ("punctual", None)],
                                  "order_id string, shipping_limit_date timestamp_ntz")
    rows = {r.cause: tuple(r)[2:] for r in insights.late_delivery_causes(fact, items).collect()}
    assert rows == {"late_handoff": (1, pytest.approx(1 / 3), 2.0), "after_handoff": (1, pytest.approx(1 / 3), 4.0),
                    "unknown": (1, pytest.approx(1 / 3), None)}


def test_installments_count_each_order_once_per_category(spark):
    orders = spark.createDataFrame([("1", "delivered"), ("2", "delivered"), ("2", "canceled"), ("3", None)],
                                   "order_id string, order_status string")
    items = spark.createDataFrame([("1", "p"), ("1", "p"), ("1", "q"), ("2", "p"), ("3", "r"), ("3", "gone"), (None, "p")],
                                  "order_id string, product_id string")
    payments = spark.createDataFrame([("1", 4), ("1", 0), ("2", 9), ("3", 3)], "order_id string, payment_installments int")
    products = spark.createDataFrame([("p", "toys"), ("p", "toys"), ("q", "toys"), ("r", "garden")],
                                     "product_id string, product_category_name_english string")
    rows = insights.installments_by_category(orders, items, payments, products).orderBy(F.col("orders"), F.col("payment_rows"))
    assert [tuple(r) for r in rows.collect()] == [("garden", 1, 1, 3.0), ("toys", 1, 2, 2.0)]
