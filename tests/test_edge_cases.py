"""Hand-made inputs with stated results: deadlines met exactly, NULLs,
repeated rows and empty input."""

import datetime as dt

import pytest
from fixtures import AS_OF, ORDERS, items_df, orders_df
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlens.operators import marts, metrics, staging
from orderlens.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def orders(spark):
    return staging.stg_orders(orders_df(spark))


def test_order_fact_values(orders):
    fact = {r.order_id: r for r in marts.fct_order_fulfillment(orders).collect()}
    assert set(fact) == {"o1", "o2", "o3", "o5"}
    assert (fact["o1"].fulfillment_days, fact["o1"].approval_to_carrier_days, fact["o1"].is_delivered_on_time) \
        == (3.5, 1.0, 1)
    assert (fact["o2"].fulfillment_days, fact["o2"].approval_to_carrier_days, fact["o2"].is_delivered_on_time) \
        == (3.5, None, 1)
    assert (fact["o3"].fulfillment_days, fact["o3"].approval_to_carrier_days, fact["o3"].is_delivered_on_time) \
        == (3.25, -0.5, 0)
    assert (fact["o5"].fulfillment_days, fact["o5"].is_delivered_on_time) == (-1.0, 0)


def test_backlog_snapshot_flags(orders):
    snap = {r.order_id: r.is_at_risk for r in marts.daily_backlog_snapshot(orders, AS_OF).collect()}
    assert snap == {"o6": True, "o7": False, "o8": None}
    summary = metrics.backlog_summary(marts.daily_backlog_snapshot(orders, AS_OF)).first()
    assert (summary.total_backlog, summary.at_risk_count) == (3, 1)


def test_backlog_summary_of_empty_input(spark, orders):
    empty = marts.daily_backlog_snapshot(orders.where(F.lit(False)), AS_OF)
    assert tuple(metrics.backlog_summary(empty).first()) == (0, None)


def test_daily_table_keeps_void_orders_and_null_day(orders):
    rows = {r.order_day: tuple(r)[1:] for r in marts.daily_operations_metrics(orders).collect()}
    assert rows[dt.datetime(2018, 1, 3)] == (4, 2, 1)  # o5, o6, o7 and the canceled o9
    assert rows[None] == (0, 0, 0)


def test_seller_fact_keeps_any_status_and_one_row_per_item(spark, orders):
    items = staging.stg_order_items(items_df(spark, [
        ("o9", 1, "p1", "s1", "2018-01-04 00:00:00", 10.0, 1.0),
        ("o9", 2, "p2", "s1", "2018-01-03 00:00:00", 10.0, 1.0),
        ("o6", 1, "p1", "s2", None, 5.0, 0.0),
        ("o7", 1, "p1", "s2", "2018-01-05 00:00:00", 5.0, 0.0),
    ]))
    fact = sorted((r.order_id, r.order_item_id if "order_item_id" in r else None, r.is_seller_handoff_on_time,
                   r.seller_handoff_days) for r in marts.fct_seller_order_fulfillment(items, orders).collect())
    assert [(f[0], f[2], f[3]) for f in fact] == [("o9", 0, 1.0), ("o9", 1, 0.0)]
    legacy = sorted(r.seller_handoff_days for r in
                    marts.fct_seller_order_fulfillment(items, orders, legacy_scale=True).collect())
    assert legacy == [0.0, 0.1]
    assert marts.seller_order_sla(items, orders).count() == 0  # o9 is canceled


def test_seller_order_sla_uses_earliest_deadline(spark, orders):
    items = staging.stg_order_items(items_df(spark, [
        ("o6", 1, "p1", "s1", "2018-01-05 00:00:00", 1.0, 0.0),
        ("o6", 2, "p2", "s1", "2018-01-03 00:00:00", 1.0, 0.0),
        ("o6", 2, "p2", "s1", "2018-01-03 00:00:00", 1.0, 0.0),
    ]))
    row = marts.seller_order_sla(items, orders).first()
    assert (row.item_count, row.is_seller_handoff_on_time, row.seller_handoff_days) == (2, 0, 1.0)


def test_staging_reads_other_spellings_and_rejects_junk(spark):
    rows = [("x", "c", "delivered", " 2018-01-02T03:04 ", None, None, None, "2018-01-09 00:00:00")]
    got = staging.stg_orders(spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])).first()
    assert got.order_purchase_timestamp == dt.datetime(2018, 1, 2, 3, 4)
    for junk in ["2018", "2018-02-30 00:00:00", "yesterday", ""]:
        bad = [("x", "c", "delivered", junk, None, None, None, None)]
        with pytest.raises(PySparkException):
            staging.stg_orders(spark.createDataFrame(bad, RAW_SCHEMAS["shop_orders"])).collect()


def test_staged_money_and_counts_round_as_documented(spark):
    products = spark.createDataFrame(
        [("p1", "a", 2.5, 3.5, 2.7, 0.125, None, 1.0, 2.0)], RAW_SCHEMAS["products"])
    p = staging.stg_products(products).first()
    assert (p.product_name_lenght, p.product_description_length, p.product_photos_qty) == (2, 4, 3)
    assert str(p.product_weight_g) == "0.13" and p.product_length_cm is None


def test_dim_products_uncategorized_and_repeated_lookup(spark):
    products = staging.stg_products(spark.createDataFrame(
        [("p1", "a", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("p2", None, None, None, None, 2.0, 1.0, 1.0, 1.0),
         ("p3", "b", 1.0, 1.0, 1.0, 3.0, 1.0, 1.0, 1.0)], RAW_SCHEMAS["products"]))
    lookup = staging.stg_product_category_name_translation(spark.createDataFrame(
        [("a", "A"), ("a", "A"), (None, "x")], RAW_SCHEMAS["product_category_name_translation"]))
    dim = sorted(tuple(r)[:3] for r in marts.dim_products(products, lookup).collect())
    assert dim == [("p1", "a", "A"), ("p1", "a", "A"), ("p2", None, "uncategorized"), ("p3", "b", "uncategorized")]


def test_backlog_history_agrees_with_backlog_as_of(orders):
    history = {r.snapshot_date: (r.total_backlog, r.at_risk_count)
               for r in marts.backlog_history(orders, "2017-12-30", "2018-01-12").collect()}
    assert len(history) == 14
    for day, counts in history.items():
        rows = marts.backlog_as_of(orders, day).collect()
        assert counts == (len(rows), sum(r.is_at_risk for r in rows)), day


def test_backlog_history_on_real_orders(spark, data_dir):
    from orderlens.plans.jobs import _orders

    orders = _orders(spark, str(data_dir / "odd"))
    history = {r.snapshot_date: (r.total_backlog, r.at_risk_count)
               for r in marts.backlog_history(orders, "2023-06-01", "2023-06-05").collect()}
    for day, counts in history.items():
        rows = marts.backlog_as_of(orders, day).collect()
        assert counts == (len(rows), sum(r.is_at_risk for r in rows)), day


def test_rates_and_periods(orders):
    fact = marts.fct_order_fulfillment(orders)
    rate = metrics.on_time_delivery_rate(fact).first()
    assert (rate.delivered_orders, rate.on_time_orders, rate.on_time_rate) == (4, 2, 0.5)
    empty = metrics.on_time_delivery_rate(fact.where(F.lit(False))).first()
    assert (empty.delivered_orders, empty.on_time_orders, empty.on_time_rate) == (0, 0, None)
    weeks = {r.period: r.order_count for r in metrics.orders_per_period(orders, "week").collect()}
    assert weeks == {dt.datetime(2018, 1, 1): 8, None: 1}
    assert sum(r.delivered_orders for r in metrics.fulfillment_trend(fact, "month").collect()) == 4


def test_event_volumes_count_each_order_once_per_event(spark):
    doubled = orders_df(spark, ORDERS + ORDERS[:2])
    vols = {r.event_day: tuple(r)[1:] for r in marts.daily_event_volumes(staging.stg_orders(doubled)).collect()}
    assert vols[dt.date(2018, 1, 1)] == (2, 0, 0)
    assert vols[dt.date(2018, 1, 3)] == (3, 3, 0)  # o5, o6, o7 purchased; o2, o3, o4 shipped; o9 left out


def test_durations_ignore_the_session_time_zone(spark):
    # Made-up order placed in the hour a New York clock skips for daylight saving.
    rows = [("z", "c", "delivered", "2018-03-11 01:30:00", "2018-03-11 01:30:00", "2018-03-11 02:30:00",
             "2018-03-11 02:30:00", "2018-03-12 00:00:00")]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/New_York", "Asia/Kolkata", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            fact = marts.fct_order_fulfillment(staging.stg_orders(
                spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]))).first()
            assert fact.fulfillment_days == 1 / 24 and fact.approval_to_carrier_days == round(1 / 24, 6), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_percentiles_within_one_percent_of_rank(spark, data_dir):
    from orderlens.plans import jobs

    root = str(data_dir / "sf0.01")
    got = {r.customer_state: r for r in jobs.fulfillment_days_percentiles(spark, root).collect()}
    stg = jobs._stg(spark, root)
    pairs = metrics._fact_by_customer_state(marts.fct_order_fulfillment(stg["stg_orders"]),
                                            marts.dim_customers(stg["stg_customers"]))
    groups = {}
    for r in pairs.select("customer_state", "fulfillment_days").collect():
        groups.setdefault(r.customer_state, []).append(r.fulfillment_days)
    for state, values in groups.items():
        ordered = sorted(v for v in values if v is not None)
        n = len(ordered)
        assert got[state].delivered_orders == len(values)
        for p, col in [(0.5, "p50_fulfillment_days"), (0.9, "p90_fulfillment_days")]:
            exact = next(i for i, v in enumerate(ordered) if (i + 1) >= p * n)
            ranks = [i for i, v in enumerate(ordered) if v == got[state][col]]
            assert ranks and min(abs(i - exact) for i in ranks) <= 0.01 * n, (state, p)


def test_approximate_daily_users_within_five_percent(spark, data_dir):
    from orderlens.plans import jobs

    root = str(data_dir / "sf0.1")
    exact = {r.event_day: r for r in jobs.daily_active_users(spark, root).collect()}
    approx = jobs.daily_active_users_approx(spark, root).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.event_day]
        assert r.event_count == e.event_count
        assert abs(r.approx_daily_users - e.daily_active_users) <= 0.05 * e.daily_active_users


def test_backlog_history_equals_brute_force_on_random_orders(spark):
    import random

    # Made-up orders with random statuses, times, NULLs and repeated rows.
    rng = random.Random(7)
    statuses = ["created", "approved", "invoiced", "processing", "shipped", "delivered", "canceled",
                "unavailable", "returned", None]
    base = dt.datetime(2018, 1, 1)

    def ts(days):
        return None if days is None else (base + dt.timedelta(days=days, hours=rng.randint(0, 23))).strftime(
            "%Y-%m-%d %H:%M:%S")

    rows = []
    for i in range(300):
        p = rng.choice([None] + list(range(0, 40)) * 5)
        d = None if p is None or rng.random() < 0.2 else p + rng.randint(-2, 15)
        e = None if rng.random() < 0.1 else (p or 0) + rng.randint(0, 20)
        rows.append((f"o{i}", "c", rng.choice(statuses), ts(p), None, None, ts(d), ts(e)))
    rows += rows[:30]
    orders = staging.stg_orders(spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]))
    got = {r.snapshot_date: (r.total_backlog, r.at_risk_count)
           for r in marts.backlog_history(orders, "2017-12-25", "2018-03-01").collect()}

    distinct = set(tuple(r) for r in orders.collect())
    day = dt.date(2017, 12, 25)
    while day <= dt.date(2018, 3, 1):
        total = risk = 0
        for r in distinct:
            status, purchase, delivered, estimate = r[2], r[3], r[6], r[7]
            if purchase is None or purchase.date() > day:
                continue
            if status in marts.OPEN_STATUSES or (status == "delivered" and delivered and delivered.date() > day):
                total += 1
                risk += int(estimate is not None and day > estimate.date())
        assert got[day] == (total, risk), day
        day += dt.timedelta(days=1)


def test_handoff_rate_rounds_exact_halves_away_from_zero(spark):
    # 649 of 2000 made-up hand-offs on time: exactly 0.3245, whose double lies just below the half.
    fact = spark.range(2000).select((F.col("id") < 649).cast("int").alias("is_seller_handoff_on_time"))
    row = metrics.seller_handoff_rate(fact).first()
    assert (row.row_count, row.seller_on_time_rate) == (2000, 0.325)
    empty = metrics.seller_handoff_rate(fact.where(F.lit(False))).first()
    assert (empty.row_count, empty.seller_on_time_rate) == (0, None)


def test_reversed_ranges_are_rejected(spark, orders):
    with pytest.raises(ValueError):
        marts.backlog_history(orders, "2018-01-10", "2018-01-01")
