"""Quarantined rows, the status history and the event store. All rows are made up for the tests."""

import datetime as dt

import pytest
from fixtures import ORDERS
from helpers import bag
from pyspark.sql import functions as F
from reference import duck

from orderlens.plans import jobs, quarantine
from orderlens.plans.models import MART_INPUTS
from orderlens.plans.status_history import merge_extract, order_status_history, status_at
from orderlens.schemas import RAW_SCHEMAS, STAGED_SOURCES
from orderlens.sources.tables import list_tables
from orderlens.streaming.events import read_events, stream_site_events


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_lets_every_mart_be_built(spark, data_dir, tmp_path, folder):
    root = data_dir / folder
    counts = quarantine.quarantine_raw_rows(spark, str(root), str(tmp_path / "a"), jobs.EXTRACT_DATE).collect()
    assert bag(counts) == bag(duck(root).execute(quarantine.quarantine_sql()).fetchall())
    assert set(MART_INPUTS) <= set(list_tables(spark, str(tmp_path / "a/marts")))
    tests = spark.read.parquet(str(tmp_path / "a/marts/data_tests.parquet"))
    assert tests.where("model like 'stg%' and not passed").count() == 0
    for table in STAGED_SOURCES:
        raw, accepted, rejected = (spark.read.parquet(f"{where}/{table}.parquet") for where in
                                   (root, tmp_path / "a/accepted", tmp_path / "a/rejected"))
        assert bag(raw.collect()) == bag(accepted.union(rejected.drop("reason")).collect())
    again = quarantine.quarantine_raw_rows(spark, str(tmp_path / "a/accepted"), str(tmp_path / "b"), jobs.EXTRACT_DATE)
    assert {r.reason for r in again.collect()} == {"accepted"}


def test_first_reason_counts(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES_PER_CHUNK", 3)
    good = (*ORDERS[0][:1], "c", *ORDERS[0][1:])

    def order(order_id, **changes):
        return tuple(changes.get(c, v) for c, v in zip(RAW_SCHEMAS["shop_orders"].fieldNames(), (order_id, *good[1:]), strict=True))

    rows = [order("one"), order(None), order("two", order_status=None, order_approved_at="junk"),
            order("three", order_status="lost", order_approved_at="junk"), order("four", order_approved_at="2018-02-30 00:00:00"),
            order("five"), order("five", customer_id=None), order("five"), *[order("six")] * 8,
            order("seven"), order("seven", order_status="lost")]
    orders = spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"]).repartition(3)
    accepted, rejected = quarantine.split_rows(orders, quarantine.table_rules("shop_orders"))
    assert sorted(r.order_id for r in accepted.collect()) == ["one", "seven", "six"]
    assert sorted((str(r.order_id), r.reason) for r in rejected.collect()) == sorted(
        [("None", "missing_value"), ("two", "missing_value"), ("three", "bad_value"), ("four", "bad_timestamp"),
         ("seven", "bad_value"), *[("five", "conflicting_key")] * 3, *[("six", "repeated_row")] * 7])


@pytest.mark.parametrize("repeats", [0, 40])
def test_accepted_rows_stay_where_they_are(spark, tmp_path, capsys, repeats):
    rows = [(f"c{i}", "u", "1", "t", "s") for i in range(100)]
    rows += [("c0", "u", "1", "t", "s")] * repeats + [("c1", "other", None, "t", "s")] * repeats + [(None, "u", "1", "t", "s")]
    spark.createDataFrame(rows, RAW_SCHEMAS["customers"]).write.parquet(str(tmp_path / "customers"))
    accepted, rejected = quarantine.split_rows(spark.read.parquet(str(tmp_path / "customers")), quarantine.table_rules("customers"))
    accepted.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert {r.customer_id for r in accepted.collect()} == {f"c{i}" for i in range(100)} - ({"c1"} if repeats else set())
    reasons = {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert reasons == {"missing_value": 1} | ({"repeated_row": 40, "conflicting_key": 41} if repeats else {})


def test_missing_column_stops_before_writing(spark, data_dir, tmp_path):
    for table in STAGED_SOURCES:
        df = spark.read.parquet(str(data_dir / f"odd/{table}.parquet"))
        df.drop("seller_city").write.parquet(str(tmp_path / f"raw/{table}.parquet"))
    with pytest.raises(ValueError, match="sellers.seller_city"):
        quarantine.quarantine_raw_rows(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_status_history(spark, tmp_path):
    def extract(**statuses):
        return spark.createDataFrame(list(statuses.items()), "order_id string, order_status string")

    table, first, second, third = str(tmp_path / "history"), "2023-01-01", "2023-02-01", "2023-03-01"
    extracts = {first: extract(a="created", b=None), second: extract(a="created", b="approved", c="created"),
                third: extract(a="shipped", b=None)}
    for day, rows in extracts.items():
        merge_extract(rows, table, day)
    d1, d2, d3 = map(dt.date.fromisoformat, (first, second, third))
    want = bag([("a", "created", d1, d3), ("a", "shipped", d3, None), ("b", None, d1, d2), ("b", "approved", d2, d3),
                ("b", None, d3, None), ("c", "created", d2, None)])
    assert bag(order_status_history(spark, table).collect()) == want
    for day in (third, first, second):
        merge_extract(extracts[day], table, day)
        assert bag(order_status_history(spark, table).collect()) == want
    assert bag(status_at(spark, table, "2023-02-15").collect()) == bag([("a", "created"), ("b", "approved"), ("c", "created")])
    with pytest.raises(ValueError, match="too late"):
        merge_extract(extracts[first], table, "2023-01-15")


def test_events_are_stored_once(spark, data_dir, tmp_path):
    events = spark.read.schema(RAW_SCHEMAS["site_events"]).parquet(str(data_dir / "odd/site_events.parquet"))
    old = events.limit(5).withColumn("event_id", -F.col("event_id")).withColumn(
        "event_ts", F.expr("event_ts - interval 20 years"))
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    want = bag(events.union(old).dropDuplicates(["event_id"])
               .withColumn("event_day", F.col("event_ts").cast("date")).collect())
    for batch in (events.where("event_id % 3 = 0"), events, old.union(events.limit(50)), events):
        batch.repartition(2).write.mode("append").parquet(landing)
        stream_site_events(spark, landing, table, checkpoint, files_per_batch=1)
    assert bag(read_events(spark, table).collect()) == want
    stream_site_events(spark, landing, table, str(tmp_path / "new-checkpoint"))
    assert bag(read_events(spark, table).collect()) == want
