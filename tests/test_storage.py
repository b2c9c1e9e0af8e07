"""Loads, builds, refreshes, merges and streams: the stored results and the
laws they must keep (reruns change nothing, increments equal a full build,
stream equals batch)."""

import datetime as dt

import pytest
from helpers import bag
from pyspark.sql import functions as F

from orderlens.operators import marts
from orderlens.plans import build, incremental
from orderlens.plans.models import MART_INPUTS, raw_tables, staged_from, staged_models
from orderlens.schemas import RAW_SCHEMAS, SOURCE_TABLES, STAGED_SOURCES
from orderlens.sources import csv_roundtrip, load_raw, read_table
from orderlens.streaming import stream_daily_operations, stream_load_orders


def test_load_raw_copies_exactly_and_replaces(spark, data_dir, tmp_path):
    src = str(data_dir / "odd")
    dest = str(tmp_path / "raw")
    first = {r.table_name: r.row_count for r in load_raw(spark, src, dest).collect()}
    again = {r.table_name: r.row_count for r in load_raw(spark, src, dest).collect()}
    assert first == again and set(first) == set(SOURCE_TABLES)
    for t in ["shop_orders", "order_reviews"]:
        assert bag(read_table(spark, dest, t).collect()) == bag(read_table(spark, src, t).collect())


def test_csv_roundtrip_keeps_everything(spark, tmp_path):
    # Made-up review texts with delimiters, quotes, line breaks and blanks.
    rows = [("r1", "o1", 5, None, "a,b \"c\"\r\nd", "2018-01-01 00:00:00", ""),
            ("r2", "o2", None, "", "  lead and trail  ", None, "ção"),
            ("r3", None, 1, "\\\"", "\n", "x", "y")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    back = csv_roundtrip(df, str(tmp_path / "csv"))
    assert back.schema == df.schema
    assert bag(back.collect()) == bag(rows)


def _stored_days(spark, dest, name):
    schema = incremental._day_schema(name)
    return bag(spark.read.schema(schema).parquet(f"{dest}/{name}.parquet").collect())


def test_load_increment_is_idempotent_and_additive(spark, data_dir, tmp_path):
    src = str(data_dir / "odd")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    incremental.load_increment(spark, src, a, "2023-09-01", "2023-09-15")
    incremental.load_increment(spark, src, a, "2023-09-16", "2023-09-30")
    counts = incremental.load_increment(spark, src, b, "2023-09-01", "2023-09-30").collect()
    incremental.load_increment(spark, src, b, "2023-09-01", "2023-09-30")
    for name in incremental.DAY_TABLES:
        assert _stored_days(spark, a, name) == _stored_days(spark, b, name)
    orders = incremental._purchase_day(read_table(spark, src, "shop_orders"))
    want = orders.where(F.col("purchase_date").between(dt.date(2023, 9, 1), dt.date(2023, 9, 30)))
    assert sum(r.row_count for r in counts) == want.count()


def test_load_increment_clears_a_day_that_lost_its_orders(spark, data_dir, tmp_path):
    src = str(data_dir / "odd")
    dest = str(tmp_path / "days")
    incremental.load_increment(spark, src, dest, "2023-09-10", "2023-09-12")
    # A made-up later source in which 2023-09-11 has no orders.
    edited = tmp_path / "edited"
    orders = read_table(spark, src, "shop_orders")
    day = incremental._purchase_day(orders).where(F.col("purchase_date") == dt.date(2023, 9, 11))
    orders.join(day.select("order_id"), "order_id", "left_anti").write.parquet(str(edited / "shop_orders.parquet"))
    for t in ["order_items", "order_payments"]:
        read_table(spark, src, t).write.parquet(str(edited / f"{t}.parquet"))
    incremental.load_increment(spark, str(edited), dest, "2023-09-10", "2023-09-12")
    stored = spark.read.parquet(f"{dest}/shop_orders.parquet")
    days = {r.purchase_date for r in stored.select("purchase_date").distinct().collect()}
    assert days == {dt.date(2023, 9, 10), dt.date(2023, 9, 12)}
    assert not (tmp_path / "days" / "shop_orders.parquet" / "purchase_date=2023-09-11").exists()


def test_partitions_that_all_lost_their_rows_are_cleared(spark, tmp_path):
    path = str(tmp_path / "t")
    incremental.replace_partitions(spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "x string, p int"), path, "p", [1, 2, 3])
    stored = spark.read.schema("x string, p int").parquet(path)
    none = stored.where("p = 1").join(stored.where("p = 2").select("x"), "x").select("x", "p")
    incremental.replace_partitions(none, path, "p", [1, 2])
    assert bag(spark.read.schema("x string, p int").parquet(path).collect()) == [("c", 3)]
    assert sorted(f.name for f in (tmp_path / "t").iterdir() if f.is_dir()) == ["p=3"]


def test_load_until_never_shrinks(spark, data_dir, tmp_path):
    src = str(data_dir / "odd")
    early = {r.table_name: r.row_count for r in
             incremental.load_until(spark, src, str(tmp_path / "e"), "2022-06-30").collect()}
    late = {r.table_name: r.row_count for r in
            incremental.load_until(spark, src, str(tmp_path / "l"), "2023-06-30").collect()}
    assert len(early) == 8 and all(late[t] >= early[t] for t in early)
    assert late["shop_orders"] > early["shop_orders"]


def test_build_marts_skips_downstream_of_failed_tests(spark, data_dir, tmp_path):
    dest = str(tmp_path / "marts")
    status = {r.model: (r.status, r.row_count) for r in
              build.build_marts(spark, str(data_dir / "odd"), dest, "2023-10-01").collect()}
    assert len(status) == 14
    # The odd orders repeat ids and hold unknown statuses, so the order marts are skipped.
    for m in ["fct_order_fulfillment", "fct_seller_order_fulfillment", "daily_operations_metrics",
              "daily_backlog_snapshot"]:
        assert status[m] == ("skipped", None)
    stg = staged_models(spark, str(data_dir / "odd"))
    for m in ["dim_customers", "dim_sellers", "dim_products"]:
        assert status[m][0] == "built"
        assert bag(build.read_mart(spark, dest, m).collect()) == \
            bag(marts_of(stg)[m].collect())


def marts_of(stg):
    from orderlens.plans.models import mart_models

    return mart_models(stg, "2023-10-01")


def test_build_marts_builds_all_on_clean_input(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    clean = tmp_path / "clean"
    load_raw(spark, src, str(clean), verify=False)
    orders = read_table(spark, src, "shop_orders")
    (orders.where(F.col("order_status").isin(*marts.OPEN_STATUSES, "delivered", "canceled", "unavailable"))
     .dropDuplicates(["order_id"]).write.mode("overwrite").parquet(str(clean / "shop_orders_fixed.parquet")))
    spark.read.parquet(str(clean / "shop_orders_fixed.parquet")).write.mode("overwrite") \
        .parquet(str(clean / "shop_orders.parquet"))
    dest = str(tmp_path / "marts")
    status = {r.model: r for r in build.build_marts(spark, str(clean), dest, "2023-10-01").collect()}
    assert all(r.status == "built" for r in status.values())
    stg = staged_models(spark, str(clean))
    lazy = marts_of(stg)
    for m in MART_INPUTS:
        assert bag(build.read_mart(spark, dest, m).collect()) == bag(lazy[m].collect()), m


def test_refresh_equals_full_rebuild(spark, data_dir, tmp_path):
    src = str(data_dir / "odd")
    d, e = "2023-09-20", "2023-09-30"
    incremental.load_until(spark, src, str(tmp_path / "d"), d)
    incremental.load_until(spark, src, str(tmp_path / "e"), e)
    stored = str(tmp_path / "marts")
    build.write_all_marts(staged_models(spark, str(tmp_path / "d")), stored, "2023-10-01")
    changed = [dt.date(2023, 9, 21) + dt.timedelta(days=i) for i in range(10)]
    raw_e = raw_tables(spark, str(tmp_path / "e"), STAGED_SOURCES)
    first = {r.model: r.row_count for r in incremental.refresh_marts(raw_e, stored, changed, "2023-10-01").collect()}
    again = {r.model: r.row_count for r in incremental.refresh_marts(raw_e, stored, changed, "2023-10-01").collect()}
    stg_e = staged_models(spark, str(tmp_path / "e"))
    assert first == again
    full = marts_of(stg_e)
    for m in MART_INPUTS:
        assert bag(build.read_mart(spark, stored, m).collect()) == bag(full[m].collect()), m


def test_replay_searches_the_history_once_for_all_batches(spark, tmp_path, monkeypatch):
    # Made-up orders: "a" was placed on two days, and one row has no id.
    orders = [("a", "c1", "shipped", "2018-01-01 00:00:00"), ("a", "c1", "delivered", "2018-01-03 00:00:00"),
              ("b", "c2", "shipped", " 2018-01-02T10:00"), ("c", None, "created", "2018-01-03 00:00:00"),
              ("d", "c4", "created", "2018-01-04 00:00:00"), (None, "c5", "created", "2018-01-02 00:00:00"), ("e", "c6", "created", None)]
    later = "2018-01-05 00:00:00"
    rows = {"shop_orders": [(*r, None, later, later, None) for r in orders],
            "order_items": [(i, n, "p", "s", later, 1.0, 1.0) for n, i in enumerate(["a", "a", "b", "c", "d", "x", None])],
            "order_payments": [(i, 1, "voucher", 1, 1.0) for i in ("a", "b", "b", "d", None)],
            "customers": [(i, "u", "1", "t", "s") for i in ("c1", "c2", "c3", "c4", "c5", None)]}
    source, dest = str(tmp_path / "source"), str(tmp_path / "replay")
    for name in STAGED_SOURCES:
        spark.createDataFrame(rows.get(name, []), RAW_SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
    reads = []
    monkeypatch.setattr(incremental, "read_table", lambda s, root, name, *a: reads.append((root, name)) or read_table(s, root, name, *a))
    batches = incremental.replay_batches(spark, source, dest, "2018-01-02", "2018-01-04").collect()
    assert [(r.orders_loaded, r.total_backlog) for r in batches] == [(2, 2), (4, 3), (5, 4)]
    # Once for the days before the first batch, once for those of all batches.
    assert [reads.count((source, name)) for name in incremental.DAY_TABLES] == [2, 2, 2]
    full = marts_of(staged_from(incremental.cut_tables(raw_tables(spark, source, STAGED_SOURCES), "2018-01-04")))
    for m in MART_INPUTS:
        assert bag(build.read_mart(spark, f"{dest}/marts", m).collect()) == bag(full[m].collect()), m


def test_refresh_selects_the_changed_orders_once(spark, tmp_path):
    # Made-up orders of two months; the approval of the canceled one is unreadable, and no mart needs it.
    first, second = "2018-01-05 00:00:00", "2018-02-05 00:00:00"
    orders = [("a", "c1", "delivered", first, first, first, first, None), ("b", "c2", "delivered", second, second, second, second, None),
              ("b", "c2", "delivered", second, second, second, second, None), ("c", None, "canceled", second, "soon", None, None, None),
              (None, "c4", "created", second, None, None, None, None)]
    items = [(i, n, "p", "s", second, 1.0, 1.0) for n, i in enumerate(["a", "b", "b", "x", None])]
    raw = {n: spark.createDataFrame([], RAW_SCHEMAS[n]) for n in STAGED_SOURCES}
    raw["order_items"] = spark.createDataFrame(items, RAW_SCHEMAS["order_items"])
    stored, selected = str(tmp_path / "marts"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            selected.add(batch.num_rows)
            yield batch

    plain = spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"])
    build.write_all_marts(staged_from(raw | {"shop_orders": plain.where(F.col("order_id") == "a")}), stored, "2018-03-01")
    raw["shop_orders"] = plain.mapInArrow(counted, plain.schema)
    incremental.refresh_marts(raw, stored, ["2018-02-05"], "2018-03-01")
    # Once for the monthly marts and once for the backlog.
    assert selected.value == 2 * len(orders)
    full = marts_of(staged_from(raw | {"shop_orders": plain}))
    for m in MART_INPUTS:
        assert bag(build.read_mart(spark, stored, m).collect()) == bag(full[m].collect()), m


def _row_moves(df, capsys):
    """How often the plan moves rows between tasks by a key."""
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


@pytest.mark.parametrize("few", [0, 1000])
def test_cut_keeps_rows_of_kept_orders_and_moves_ids_only(spark, capsys, monkeypatch, few):
    monkeypatch.setattr(incremental, "FEW_IDS", few)
    orders = [("a", "c1", "shipped", "2018-01-01 00:00:00"), ("a", "c1", "shipped", "2018-01-01 00:00:00"),
              ("b", "c2", "shipped", "2018-01-03 00:00:00"), ("c", None, "created", None), (None, "c4", "created", "2018-01-01 00:00:00")]
    raw = {"shop_orders": spark.createDataFrame([(*r, None, None, None, None) for r in orders], RAW_SCHEMAS["shop_orders"]),
           "order_items": spark.createDataFrame([(i, n, "p", "s", None, 1.0, 1.0) for n, i in enumerate(["a", "a", "b", "c", "x", None])],
                                                RAW_SCHEMAS["order_items"]),
           "customers": spark.createDataFrame([(i, "u", "1", "t", "s") for i in ("c1", "c1", "c2", "c3", "c4", None)], RAW_SCHEMAS["customers"])}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = incremental.cut_tables(raw, "2018-01-02")
        moves = [_row_moves(cut[name], capsys) for name in ("order_items", "customers")]
        assert sorted(r.order_item_id for r in cut["order_items"].collect()) == [0, 1]
        assert [r.customer_id for r in cut["customers"].collect()] == ["c1", "c1"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert few == 0 or moves == [0, 0]


def test_items_of_several_days_count_once_and_move_once(spark, capsys):
    rows = [("a", 1, "2018-01-01"), ("a", 2, "2018-01-01"), ("a", 1, "2018-01-02"), ("b", 1, "2018-01-02")]
    items = spark.createDataFrame(rows, "order_id string, order_item_id int, day string").select(
        "order_id", "order_item_id", F.col("day").cast("date").alias("purchase_date"))
    first = incremental.once_per_order(items)
    assert sorted((r.order_id, r.order_item_id, r.purchase_date.day) for r in first.collect()) == [("a", 1, 1), ("a", 2, 1), ("b", 1, 2)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _row_moves(incremental.once_per_order(items), capsys) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_merge_latest(spark):
    schema = "order_id string, v string, seq long"
    stored = spark.createDataFrame([("a", "old", 1), ("b", "old", 2), ("b", "older", 0), ("c", "keep", 3)], schema)
    batch = spark.createDataFrame([("a", "new", 5), ("a", "newer", 7), ("d", "add", 6), (None, "bad", 8)], schema)
    merged, rejected = incremental.merge_latest(stored, batch, "order_id", "seq")
    assert sorted((r.order_id, r.v) for r in merged.collect()) == \
        [("a", "newer"), ("b", "old"), ("c", "keep"), ("d", "add")]
    assert [r.v for r in rejected.collect()] == ["bad"]
    again, _ = incremental.merge_latest(merged, batch, "order_id", "seq")
    assert bag(again.collect()) == bag(merged.collect())


def test_streams_equal_batch_across_restarts(spark, data_dir, tmp_path):
    orders = read_table(spark, str(data_dir / "odd"), "shop_orders")
    files = orders.withColumn("__file", F.abs(F.hash("order_id", "order_status")) % 4)
    landing, table, daily = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "d")
    for i in range(4):
        files.where(F.col("__file") == i).drop("__file").coalesce(1).write.mode("append").parquet(landing)
        stream_load_orders(spark, landing, table, str(tmp_path / "c1"))
        if i in (1, 3):
            stream_daily_operations(spark, landing, daily, str(tmp_path / "c2"))
    stream_load_orders(spark, landing, table, str(tmp_path / "c1"))
    assert bag(spark.read.schema(RAW_SCHEMAS["shop_orders"]).parquet(table).collect()) == bag(orders.collect())
    batch = marts.daily_operations_metrics(staged_models(spark, str(data_dir / "odd"))["stg_orders"])
    assert bag(spark.read.parquet(daily).collect()) == bag(batch.collect())


def test_purchase_text_range_keeps_every_spelling(spark):
    # Made-up purchase texts in every accepted spelling around the range edges.
    texts = ["2023-09-01 00:00:00", " 2023-09-01 00:00:00  ", "2023-09-30T23:59:59", "2023-09-30 23:59",
             "\t2023-09-15 10:00:00", "2023-08-31 23:59:59", "2023-10-01 00:00:00"]
    rows = [(f"o{i}", "c", "delivered", t, None, None, None, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])
    lo, hi = dt.date(2023, 9, 1), dt.date(2023, 9, 30)
    exact = {r.order_id for r in incremental._purchase_day(df).where(
        F.col("purchase_date").between(lo, hi)).collect()}
    kept = {r.order_id for r in df.where(incremental.purchase_text_range(lo, hi)).collect()}
    assert exact == {"o0", "o1", "o2", "o3", "o4"} and exact <= kept


def test_load_raw_from_csv_exports(spark, data_dir, tmp_path):
    from orderlens.sources.loading import write_csv

    src = str(data_dir / "odd")
    exports = tmp_path / "exports"
    for t in ["shop_orders", "order_reviews", "sellers"]:
        write_csv(read_table(spark, src, t), str(exports / f"{t}.csv"))
    dest = str(tmp_path / "raw")
    counts = {r.table_name: r.row_count for r in
              load_raw(spark, str(exports), dest, ["shop_orders", "order_reviews", "sellers"],
                       source_format="csv").collect()}
    for t in counts:
        assert bag(read_table(spark, dest, t).collect()) == bag(read_table(spark, src, t).collect())


def test_materialize_table_replaces_every_partition(spark, tmp_path):
    from orderlens.sources import materialize_table

    path = str(tmp_path / "t")
    materialize_table(spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string"), path, "p")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        stored = materialize_table(spark.createDataFrame([(3, "a")], "x int, p string"), path, "p")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert sorted(tuple(r) for r in stored.collect()) == [(3, "a")]
