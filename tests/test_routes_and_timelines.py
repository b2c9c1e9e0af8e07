"""Distances, past backlog, unusual days, daily user summaries and the late-order model.

All hand-made rows are made up for the tests."""

import datetime as dt
import math

import pytest
from fixtures import items_df, orders_df
from helpers import bag
from pyspark.sql import functions as F
from reference import duck

from orderlens.operators import routes, staging, timelines
from orderlens.operators.marts import fct_order_fulfillment
from orderlens.plans import active_users, jobs, late_risk
from orderlens.plans.models import staged_models
from orderlens.schemas import RAW_SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.delays_by_distance, routes.DELAYS_BY_DISTANCE_SQL),
                                      (jobs.order_volume_anomalies, timelines.ORDER_VOLUME_ANOMALIES_SQL)])
def test_reports_match_reference_sql(spark, data_dir, folder, job, sql):
    root = data_dir / folder
    assert bag(job(spark, str(root)).collect()) == bag(duck(root).execute(sql).fetchall())


def test_distances_made_by_hand(spark):
    # A quarter of the equator, and one degree along it; the median leaves out the post code's outlier.
    points = [("00001", 0.0, 0.0), ("00002", 0.0, 90.0), ("00003", 0.0, 1.0), ("00003", 0.0, 1.0), ("00003", 0.0, 1.0),
              ("00003", 0.0, 3.0), ("00003", 0.0, -1.0)]
    geolocation = spark.createDataFrame([(z, a, o, "x", "x") for z, a, o in points], RAW_SCHEMAS["geolocation"])
    customers = spark.createDataFrame([(f"c_{o}", o, z, "x", "x") for o, z in (("o1", "00002"), ("o2", "00003"), ("o3", "99999"))],
                                      RAW_SCHEMAS["customers"])
    sellers = spark.createDataFrame([("s1", 1, "x", "x"), ("s2", 2, "x", "x")], RAW_SCHEMAS["sellers"])
    day = "2018-01-03 00:00:00"
    items = items_df(spark, [(o, n, "p", s, day, 1.0, 1.0) for o, n, s in
                             (("o1", 1, "s1"), ("o1", 2, "s1"), ("o1", 3, "s2"), ("o2", 1, "s1"), ("o3", 1, "s1"))])
    fact = fct_order_fulfillment(staging.stg_orders(orders_df(spark)))
    found = {r.distance_from_km: (r.shipments, r.late_shipments, r.avg_fulfillment_days) for r in routes.delays_by_distance(
        fact, staging.stg_order_items(items), customers, sellers, geolocation).collect()}
    assert math.pi / 2 * routes.EARTH_RADIUS_KM // 250 * 250 == 10_000
    assert found == {10_000: (1, 0, 3.5), 0: (2, 0, 3.5 / 2 + 3.5 / 2), None: (1, 1, 3.25)}


def test_backlog_follows_each_status(spark):
    changes = [("a", "created", "2020-01-01 09:00:00", "2020-01-03 00:00:00"), ("a", "approved", "2020-01-02 09:00:00", "2020-01-03 00:00:00"),
               ("a", "delivered", "2020-01-06 00:00:00", "2020-01-03 00:00:00"), ("b", "shipped", "2019-12-01 00:00:00", None),
               ("b", "created", "2020-01-04 00:00:00", None), ("c", "created", "2020-01-05 01:00:00", "2019-12-30 00:00:00"),
               ("c", "canceled", "2020-01-05 02:00:00", "2019-12-30 00:00:00"), ("d", "created", "2020-01-06 00:00:00", "2020-01-01 00:00:00")]
    df = spark.createDataFrame(changes + changes[:3], "order_id string, order_status string, changed_at string, "
                               "order_estimated_delivery_date string")
    df = df.select("order_id", "order_status", *(F.col(c).cast("timestamp_ntz").alias(c) for c in df.columns[2:]))
    found = {(r.snapshot_date.day, r.order_status): (r.open_orders, r.at_risk_orders)
             for r in timelines.backlog_from_history(df, "2020-01-01", "2020-01-06").collect()}
    expected = {(day, status): (0, 0) for day in range(1, 7) for status in timelines.OPEN_STEPS}
    expected |= {(day, "shipped"): (1, 0) for day in range(1, 7)}
    expected |= {(1, "created"): (1, 0), (2, "approved"): (1, 0), (3, "approved"): (1, 0), (4, "approved"): (1, 1),
                 (5, "approved"): (1, 1), (6, "created"): (1, 1)}
    assert found == expected


def test_planted_gap_and_peak_stand_out(spark):
    first, rows = dt.datetime(2020, 1, 1), []
    for day in range(100):
        count = {80: 0, 90: 200}.get(day, 60 + day % 7 + day % 3)
        rows += [(f"{day}-{n}", first + dt.timedelta(days=day, minutes=n)) for n in range(count)] * 2
    orders = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz")
    days = timelines.order_volume_anomalies(orders).collect()
    assert {(r.order_day - first.date()).days: r.anomaly for r in days if r.anomaly} == {80: "gap", 90: "peak"}
    assert [r.expected_count is None for r in sorted(days)] == [n < 56 for n in range(100)]
    assert timelines.order_volume_anomalies(orders.limit(0)).count() == 0


def test_summaries_are_merged_by_day(spark, tmp_path):
    table, day = str(tmp_path / "days"), dt.datetime(2023, 5, 1)
    rows = [(n % 9000 if n % 10 else None, day + dt.timedelta(days=n % 40, seconds=n)) for n in range(60_000)]
    rows += [(None, dt.datetime(2022, 1, 5))]
    events = spark.createDataFrame(rows, "user_id long, event_ts timestamp_ntz")

    def check():
        exact = {}
        for user, at in rows:
            monday = at.date() - dt.timedelta(days=at.weekday())
            for key in (("week", monday), ("month", at.date().replace(day=1))):
                exact.setdefault(key, set()).update({user} - {None})
        found = {(r.period_type, r.period_start): r.approx_users for r in active_users.active_users_by_period(spark, table).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - len(users)) <= 0.05 * len(users) for k, users in exact.items())
        return found

    def files():
        return {str(f.parent.name): f.name for f in (tmp_path / "days").rglob("*.parquet")}

    active_users.summarize_days(events.where("user_id % 3 = 0 or user_id is null"), table)
    active_users.summarize_days(events, table)
    found, before = check(), files()
    active_users.summarize_days(events.where(F.col("event_ts") < F.lit(day + dt.timedelta(days=1))), table)
    assert check() == found
    changed = {name for name, file in files().items() if before[name] != file}
    assert changed == {"event_day=2023-05-01", "event_day=2022-01-05"}


def test_late_risk_ranks_orders_and_is_calibrated(spark, data_dir, tmp_path):
    stg = staged_models(spark, str(data_dir / "sf0.01"))
    inputs = stg["stg_orders"], stg["stg_order_items"], stg["stg_customers"]
    late_risk.train_late_risk(*inputs, jobs.RISK_CUTOFF, str(tmp_path / "model"))
    scores = late_risk.score_late_risk(*inputs, jobs.RISK_CUTOFF, str(tmp_path / "model"))
    known = fct_order_fulfillment(stg["stg_orders"]).where("order_estimated_delivery_date is not null").select(
        "order_id", "is_delivered_on_time").distinct()
    rows = scores.join(known, "order_id").collect()
    late, punctual = ([r.late_probability for r in rows if r.is_delivered_on_time == flag] for flag in (0, 1))
    ranked = sum((a > b) + (a == b) / 2 for a in late for b in punctual) / len(late) / len(punctual)
    assert ranked > 0.75 and abs(sum(late + punctual) - len(late)) < 0.1 * len(rows)
    everything = scores.collect()
    assert len({r.order_id for r in everything}) == len(everything)
    bare = inputs[0].limit(3).select("order_id", "order_status", *(F.lit(None).cast(t).alias(c) for c, t in inputs[0].dtypes[3:]),
                                     F.lit(None).cast("string").alias("customer_id"))
    bare = bare.withColumn("order_purchase_timestamp", F.lit("2023-08-01").cast("timestamp_ntz")).withColumn("order_status", F.lit("created"))
    assert all(0 <= r.late_probability <= 1 for r in late_risk.score_late_risk(
        bare, *inputs[1:], jobs.RISK_CUTOFF, str(tmp_path / "model")).collect())
    with pytest.raises(ValueError, match="nothing to learn"):
        late_risk.train_late_risk(*inputs, "1999-01-01", str(tmp_path / "none"))
