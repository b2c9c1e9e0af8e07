"""Every check is seen to fail on dirty input and to pass on clean input."""

import datetime as dt

from fixtures import items_df, orders_df
from pyspark.sql import functions as F

from orderlens.operators import marts, profiling, quality, staging
from orderlens.plans.models import REQUIRED_COLUMNS, staged_models
from orderlens.schemas import RAW_SCHEMAS


def test_row_checks_fail_on_dirty_rows(spark):
    raw = orders_df(spark)
    dirty = raw.unionByName(raw.limit(1)).unionByName(
        spark.createDataFrame([(None, "c", "Delivered", None, None, None, None, None)], raw.schema))
    assert quality.check_not_null(dirty, "order_id").count() == 1
    assert quality.check_not_null(raw, "order_id").count() == 0
    stg = staging.stg_orders(dirty)
    dup = quality.check_unique(stg, ["order_id"]).collect()
    assert [(r.order_id, r.n_records) for r in dup] == [("o1", 2)]
    assert quality.check_accepted_values(dirty, "order_status", ["delivered"]).count() == 5
    fact = marts.fct_order_fulfillment(stg)
    assert [r.order_id for r in quality.check_fulfillment_nonnegative(fact).collect()] == ["o5"]
    parity = quality.check_row_count_parity(dirty, stg).first()
    assert (parity.source_rows, parity.target_rows, parity.passed) == (11, 10, False)
    reconcile = quality.check_delivered_reconciles(stg, fact).first()
    assert (reconcile.staged_delivered, reconcile.missing_delivery_time, reconcile.fact_rows, reconcile.passed) \
        == (6, 1, 5, True)


def test_accepted_values_ignores_null_and_compares_exactly(spark):
    df = spark.createDataFrame([("a",), ("a ",), (None,), ("A",)], "v string")
    assert sorted(tuple(r) for r in quality.check_accepted_values(df, "v", ["a"]).collect()) == [("A", 1), ("a ", 1)]


def test_unique_ignores_null_keys_and_takes_composite_keys(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2), (1, 2), (2, 2)], "a int, b int")
    assert [tuple(r) for r in quality.check_unique(df, ["a", "b"]).collect()] == [(1, 2, 2)]


def test_seller_bound_and_relationships(spark):
    orders = staging.stg_orders(orders_df(spark))
    items = items_df(spark, [("o9", 1, "p", "s1", "2019-06-01 00:00:00", 1.0, 0.0),
                             ("zz", 1, "p", "s2", "2018-01-01 00:00:00", 1.0, 0.0),
                             (None, 1, "p", "s3", "2018-01-01 00:00:00", 1.0, 0.0)])
    fact = marts.fct_seller_order_fulfillment(staging.stg_order_items(items), orders)
    assert [r.seller_id for r in quality.check_seller_handoff_bound(fact, -365).collect()] == ["s1"]
    assert quality.check_seller_handoff_bound(fact, -1000).count() == 0
    orphans = quality.check_relationships(items, "order_id", orders_df(spark), "order_id").collect()
    assert [r.order_id for r in orphans] == ["zz"]


def test_freshness(spark):
    orders = staging.stg_orders(orders_df(spark))
    ok = quality.check_freshness(orders, "order_purchase_timestamp", "2018-01-04 00:00:00", 1).first()
    assert (ok.latest_ts, ok.age_days, ok.passed) == (dt.datetime(2018, 1, 3), 1.0, True)
    late = quality.check_freshness(orders, "order_purchase_timestamp", "2018-01-05 12:00:00", 1).first()
    assert (late.age_days, late.passed) == (2.5, False)
    empty = quality.check_freshness(orders.where(F.lit(False)), "order_purchase_timestamp",
                                    "2018-01-05 00:00:00", 1).first()
    assert tuple(empty) == (None, None, False)


def test_valid_timestamps_flags_form_and_order(spark):
    # Made-up raw rows: a 'T' spelling, a bare year, and a carrier time before approval.
    rows = [("a", "c", "x", "2018-01-02T00:00:00", "2018-01-01 00:00:00", None, "2018", "2018-01-09 00:00:00"),
            ("b", "c", "x", "2018-01-01 00:00:00", None, "2017-12-31 00:00:00", None, None)]
    got = sorted(tuple(r) for r in quality.check_valid_timestamps(
        spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])).collect())
    assert got == [("a", "order_delivered_customer_date", "bad_format"),
                   ("a", "order_purchase_timestamp", "bad_format"),
                   ("b", "order_delivered_carrier_date", "before_previous_step")]


def test_required_columns_and_tables(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.001")
    raw = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in REQUIRED_COLUMNS}
    assert quality.check_required_columns(spark, raw, REQUIRED_COLUMNS).count() == 0
    raw["sellers"] = raw["sellers"].drop("seller_state")
    assert [tuple(r) for r in quality.check_required_columns(spark, raw, REQUIRED_COLUMNS).collect()] \
        == [("sellers", "seller_state")]
    spark.range(1).write.parquet(str(tmp_path / "shop_orders.parquet"))
    missing = [r.table_name for r in quality.check_tables_exist(spark, str(tmp_path), ["shop_orders", "geolocation"])
               .collect()]
    assert missing == ["geolocation"]


def test_suite_reports_every_check_and_sees_failures(spark, data_dir):
    stg = staged_models(spark, str(data_dir / "odd"))
    models = dict(stg)
    models["fct_order_fulfillment"] = marts.fct_order_fulfillment(stg["stg_orders"])
    models["fct_seller_order_fulfillment"] = marts.fct_seller_order_fulfillment(
        stg["stg_order_items"], stg["stg_orders"])
    rows = {(r.model, r.check_name, r.column_name): r for r in quality.check_suite(models).collect()}
    assert len(rows) == 21
    assert not rows[("stg_orders", "unique", "order_id")].passed
    assert rows[("stg_orders", "accepted_values", "order_status")].failures == \
        quality.check_accepted_values(stg["stg_orders"], "order_status",
                                      list(quality.DEFAULT_SUITE[3].arg)).count()
    assert rows[("stg_orders", "not_null", "order_id")].passed


def test_join_fanout_equals_the_join(spark, data_dir):
    root = str(data_dir / "odd")
    a = spark.read.parquet(f"{root}/shop_orders.parquet")
    b = spark.read.parquet(f"{root}/order_items.parquet")
    fan = profiling.profile_join_fanout(a, b, "order_id").first()
    joined = a.join(b, "order_id")
    assert fan.total_rows_after_join == joined.count()
    assert fan.distinct_keys == joined.select("order_id").distinct().count()


def test_profile_table_parts_equal_their_queries(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir / 'odd'}/shop_orders.parquet")
    items = spark.read.parquet(f"{data_dir / 'odd'}/order_items.parquet")
    long = profiling.profile_table(orders, ["order_id"], orders.columns, "order_status", items, "order_items")
    rows = long.collect()
    dist = {r.subject: r.value for r in rows if r.metric == "distribution"}
    assert dist == {r.order_status: r.n for r in profiling.profile_distribution(orders, "order_status").collect()}
    assert [r.value for r in rows if r.metric == "row_count"] == [orders.count()]


def test_profile_source_tables_counts(spark, data_dir):
    df = spark.createDataFrame([(1.0, "a"), (-0.0, None), (0.0, "a"), (None, "A")], "x double, s string")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count)
           for r in profiling.profile_source_tables({"t": df}).collect()}
    assert got == {"x": (4, 1, 2), "s": (4, 1, 2)}


def test_date_gaps(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1),), (dt.datetime(2018, 1, 4),), (None,)], "ts timestamp_ntz")
    assert [r.missing_day for r in profiling.profile_date_gaps(df, "ts").orderBy("missing_day").collect()] == \
        [dt.date(2018, 1, 2), dt.date(2018, 1, 3)]
    one = spark.createDataFrame([(dt.datetime(2018, 1, 1),)], "ts timestamp_ntz")
    assert profiling.profile_date_gaps(one, "ts").count() == 0
