"""Incremental loading and refresh.

``load_until`` cuts the raw tables at a batch date; ``load_increment`` loads
whole purchase days into a day-partitioned raw area; ``refresh_marts``
rewrites only the purchase months a batch touched; ``merge_latest`` upserts
order rows by key; ``replay_batches`` runs load and refresh day by day.
Every write replaces whole partitions or tables, so rerunning a step gives
the same stored result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from orderlens.functions import parse_timestamp
from orderlens.plans.build import (
    MONTHLY_MARTS,
    PARTITION_COLUMN,
    month_of,
    read_mart,
    storable,
    write_all_marts,
    write_mart,
)
from orderlens.operators.staging import stg_order_items, stg_orders
from orderlens.plans.models import MART_INPUTS, staged_from
from orderlens.schemas import PURCHASE, RAW_SCHEMAS
from orderlens.sources.tables import fresh_dir, overwrite, read_table, replace_partitions, table_path

DAY_COLUMN = "purchase_date"
# Tables a day load carries, all partitioned by their order's purchase day.
DAY_TABLES = ("shop_orders", "order_items", "order_payments")
# Tables a cut keeps whole.
LOOKUP_TABLES = ("sellers", "products", "product_category_name_translation")
# Up to this many ids or orders are sent to every task, so that the rows they are joined with stay where they are.
FEW_IDS = 1_000_000


def purchase_text_range(lo: dt.date | None, hi: dt.date) -> Column:
    """A filter on the raw purchase text that keeps at least every row purchased
    from ``lo`` to ``hi`` (inclusive), and that Parquet can apply to row-group
    statistics.

    Every accepted spelling starts with the ``YYYY-MM-DD`` date or with blanks,
    and blanks sort before digits, so comparing the text with date strings
    never drops a row of the range. The exact test on the parsed day follows.
    """
    text = F.col(PURCHASE)
    upper = text < F.lit((hi + dt.timedelta(days=1)).isoformat())
    in_range = upper if lo is None else (text >= F.lit(lo.isoformat())) & upper
    return in_range | (text < F.lit("0"))


def _purchase_day(orders: DataFrame) -> DataFrame:
    """Raw order rows with a non-NULL id and their purchase day."""
    return (orders.where(F.col("order_id").isNotNull())
            .withColumn(DAY_COLUMN, parse_timestamp(PURCHASE).cast("date"))
            .where(F.col(DAY_COLUMN).isNotNull()))


def _sent_if_few(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def _absent_ids(tables: list[DataFrame], key: str, kept: DataFrame) -> DataFrame:
    """The ids under ``key`` in ``tables`` that ``kept`` lacks, stored.

    Most rows follow a kept order. Finding the few ids that do not moves only
    ids between tasks, where a semi join would move whole rows.
    """
    spark = kept.sparkSession
    path = f"{fresh_dir(spark, 'absent')}/{key}"
    ids = reduce(DataFrame.union, [t.select(key) for t in tables]).where(F.col(key).isNotNull()).distinct()
    overwrite(ids.join(kept.select(key).distinct(), key, "left_anti")).parquet(path)
    return spark.read.schema(ids.schema).parquet(path)


def _without(rows: DataFrame, key: str, absent: DataFrame) -> DataFrame:
    """Rows with an id under ``key`` that is not among ``absent``."""
    return rows.where(F.col(key).isNotNull()).join(absent, key, "left_anti")


def cut_tables(raw: dict[str, DataFrame], batch_date: str | dt.date) -> dict[str, DataFrame]:
    """The raw tables as they stood at the end of ``batch_date``.

    Orders purchased before the following midnight are kept (NULL ids and
    purchases left out); items, payments and reviews follow their order id,
    customers their order's customer id; lookups pass whole.
    """
    last = _to_date(batch_date)
    orders = (_purchase_day(raw["shop_orders"].where(purchase_text_range(None, last)))
              .where(F.col(DAY_COLUMN) <= F.lit(last)).drop(DAY_COLUMN))
    out = {"shop_orders": orders}
    for key, names in (("order_id", ("order_items", "order_payments", "order_reviews")), ("customer_id", ("customers",))):
        if followers := {name: raw[name] for name in names if name in raw}:
            absent = _sent_if_few(_absent_ids(list(followers.values()), key, orders))
            out |= {name: _without(rows, key, absent) for name, rows in followers.items()}
    for name in LOOKUP_TABLES:
        if name in raw:
            out[name] = raw[name]
    return out


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def load_until(spark: SparkSession, source_root: str, dest: str, batch_date: str | dt.date) -> DataFrame:
    """Write the eight tables cut at ``batch_date`` to ``dest``; report rows per table."""
    names = ["shop_orders", "order_items", "order_payments", "customers", "order_reviews", *LOOKUP_TABLES]
    cut = cut_tables({n: read_table(spark, source_root, n) for n in names}, batch_date)
    for name, df in cut.items():
        overwrite(df).parquet(table_path(dest, name))
    return _counts({n: read_table(spark, dest, n) for n in cut})


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _to_date(v: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(v) if isinstance(v, str) else v


def _orders_of_days(spark: SparkSession, source_root: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """The raw orders purchased from ``lo`` to ``hi``, with their purchase day."""
    source = read_table(spark, source_root, "shop_orders").where(purchase_text_range(lo, hi))
    return _purchase_day(source).where(F.col(DAY_COLUMN).between(F.lit(lo), F.lit(hi)))


def load_increment(spark: SparkSession, source_root: str, dest: str,
                   from_date: str | dt.date, to_date: str | dt.date) -> DataFrame:
    """Load whole purchase days ``from_date..to_date`` into the day-partitioned area ``dest``.

    Every day in the range is replaced by exactly that day's order rows (and
    the items and payments of those orders); a day in range without orders is
    cleared; days outside the range are untouched. Items and payments are
    paired with their order's day by a join on ``order_id``. Returns
    ``purchase_date, row_count`` of the stored order rows per loaded day.
    """
    lo, hi = _to_date(from_date), _to_date(to_date)
    if lo > hi:
        raise ValueError(f"from_date {lo} is after to_date {hi}")
    orders = _orders_of_days(spark, source_root, lo, hi)
    calendar = _days(lo, hi)
    replace_partitions(orders, table_path(dest, "shop_orders"), DAY_COLUMN, calendar)
    stored = (spark.read.schema(_day_schema("shop_orders")).parquet(table_path(dest, "shop_orders"))
              .where(F.col(DAY_COLUMN).between(F.lit(lo), F.lit(hi))))
    days = _sent_if_few(stored.select("order_id", DAY_COLUMN).distinct())
    for name in ("order_items", "order_payments"):
        replace_partitions(read_table(spark, source_root, name).join(days, "order_id", "inner"),
                           table_path(dest, name), DAY_COLUMN, calendar)
    return stored.groupBy(DAY_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))


def _day_schema(name: str) -> StructType:
    return StructType(RAW_SCHEMAS[name].fields + [StructField(DAY_COLUMN, DateType())])


def read_day_area(spark: SparkSession, root: str, name: str, keep_day: bool = False) -> DataFrame:
    """A table of a day-partitioned raw area, with its raw columns (and the
    purchase day it is stored under when ``keep_day``)."""
    df = spark.read.schema(_day_schema(name)).parquet(table_path(root, name))
    return df if keep_day else df.drop(DAY_COLUMN)


def refresh_marts(raw: dict[str, DataFrame], dest: str, changed_days: list[str | dt.date],
                  as_of: str | dt.date | None) -> DataFrame:
    """Bring the stored marts in ``dest`` up to date with the raw tables ``raw``
    (the seven tables staging reads) after the purchase days ``changed_days``
    changed.

    The monthly marts are recomputed only for the months holding a changed
    day, from the orders purchased in those months, and those month partitions
    are replaced (a month left with no rows is cleared). The orders of those
    months are selected once for all monthly marts, with a text range Parquet
    can apply to row-group statistics before the exact month test; when they
    are few they are sent to the items, which then stay where they are. Raw
    items that carry their order's ``purchase_date`` (as a day-partitioned area
    stores them) are read for those months only, which prunes the other day
    partitions. Dimensions and the backlog snapshot, which do not follow
    purchase days, are rebuilt whole. Returns ``model, row_count`` of
    every stored mart.
    """
    stg = staged_from(raw)
    spark = raw["shop_orders"].sparkSession
    months = sorted({_to_date(d).replace(day=1) for d in changed_days})
    if months:
        month_end = (months[-1] + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
        # Kept as raw text, on disk: each mart reads only the times it needs.
        near = raw["shop_orders"].where(purchase_text_range(months[0], month_end)).persist(StorageLevel.DISK_ONLY)
        try:
            scoped = stg_orders(_sent_if_few(near)).where(month_of(PURCHASE).isin(months))
            items = None
            if DAY_COLUMN in raw["order_items"].columns:
                # Items stored under their order's purchase day: read only the changed months.
                items = stg_order_items(once_per_order(raw["order_items"].where(
                    F.col(DAY_COLUMN).between(F.lit(months[0]), F.lit(month_end)))))
            for name in MONTHLY_MARTS:
                replace_partitions(storable(name, stg, as_of, orders=scoped, items=items), table_path(dest, name),
                                   PARTITION_COLUMN, months)
        finally:
            near.unpersist()
    for name in MART_INPUTS:
        if name not in MONTHLY_MARTS:
            write_mart(storable(name, stg, as_of), dest, name)
    parts = [read_mart(spark, dest, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("model"), "row_count") for n in MART_INPUTS]
    return reduce(DataFrame.unionByName, parts)


def merge_latest(stored: DataFrame, batch: DataFrame, key: str, order_col: str) -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into ``stored`` by ``key``.

    For every non-NULL key the merged table holds one row: the batch's row when
    the batch has the key, else the stored row; within one side the row with
    the greatest ``order_col`` wins, found by one aggregate over the union.
    Returns ``(merged, rejected)``; rejected rows are those with a NULL key.
    """
    cols = stored.columns
    union = (stored.select(*cols, F.lit(0).alias("__side"))
             .unionByName(batch.select(*cols, F.lit(1).alias("__side"))))
    valid = union.where(F.col(key).isNotNull())
    merged = valid.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in cols if c != key]), F.struct("__side", order_col)).alias("__row")
    ).select(key, "__row.*").select(*cols)
    rejected = union.where(F.col(key).isNull()).drop("__side")
    return merged, rejected


def upsert_table(spark: SparkSession, stored_path: str, batch: DataFrame, dest: str, key: str,
                 order_col: str) -> DataFrame:
    """Merge ``batch`` into the table at ``stored_path`` and store the merged table
    at ``dest`` (``<dest>/merged``) and the rejected rows at ``<dest>/rejected``."""
    stored = spark.read.parquet(stored_path)
    merged, rejected = merge_latest(stored, batch, key, order_col)
    merged.write.mode("overwrite").parquet(f"{dest}/merged")
    rejected.write.mode("overwrite").parquet(f"{dest}/rejected")
    return spark.read.parquet(f"{dest}/merged")


def once_per_order(items: DataFrame) -> DataFrame:
    """Items stored under several purchase days of their order, from the first of those days only."""
    first = F.min(DAY_COLUMN).over(Window.partitionBy("order_id"))
    return items.withColumn("__first", first).where(F.col(DAY_COLUMN) == F.col("__first")).drop("__first")


def _raw_cut(spark: SparkSession, source_root: str, base: str, day_area: str,
             absent: DataFrame, few_absent: bool) -> dict[str, DataFrame]:
    """The raw tables staging reads: a base cut plus a day-partitioned area,
    the source's lookups and the customers of the loaded orders. ``absent``
    are the customers without an order in the base, which are sent to every
    task when they are few."""
    raw = {n: read_table(spark, base, n, _day_schema(n)).unionByName(read_day_area(spark, day_area, n, True))
           for n in DAY_TABLES}
    loaded = read_day_area(spark, day_area, "shop_orders").select("customer_id").distinct()
    still_absent = absent.join(loaded, "customer_id", "left_anti")
    raw["customers"] = _without(read_table(spark, source_root, "customers"), "customer_id",
                                F.broadcast(still_absent) if few_absent else still_absent)
    for n in LOOKUP_TABLES:
        raw[n] = read_table(spark, source_root, n)
    return raw


def _set_aside(spark: SparkSession, source_root: str, dest: str, lo: dt.date, hi: dt.date) -> None:
    """Store the source's orders of the days ``lo..hi`` with their items and
    payments as raw tables at ``dest``, every row once."""
    overwrite(_orders_of_days(spark, source_root, lo, hi).drop(DAY_COLUMN)).parquet(table_path(dest, "shop_orders"))
    ids = _sent_if_few(read_table(spark, dest, "shop_orders").select("order_id").distinct())
    for name in ("order_items", "order_payments"):
        overwrite(read_table(spark, source_root, name).join(ids, "order_id", "left_semi")).parquet(table_path(dest, name))


_REPLAY_SCHEMA = StructType([
    StructField("batch_date", DateType(), False), StructField("orders_loaded", LongType(), False),
    StructField("total_backlog", LongType(), False), StructField("at_risk_count", LongType(), False),
])


def replay_batches(spark: SparkSession, source_root: str, dest: str,
                   start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Replay daily batches from ``start`` to ``end``.

    Orders purchased before ``start`` are loaded once as a base cut
    (``<dest>/base``), and the rows of all batches are set aside once
    (``<dest>/incoming``), so that a batch does not search the whole history
    for its day. Each batch date is then loaded as one day partition of the
    day-partitioned raw area (``<dest>/raw``). The first batch builds the
    marts (``<dest>/marts``) in full, each later batch refreshes them for its
    day, with the backlog taken at the batch date. Returns per batch: orders
    loaded so far and the backlog the batch would show, both read from the
    stored marts rather than by scanning the loaded orders again.
    """
    lo, hi = _to_date(start), _to_date(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    base, incoming, raw_area, mart_area = f"{dest}/base", f"{dest}/incoming", f"{dest}/raw", f"{dest}/marts"
    orders = _purchase_day(cut_tables({"shop_orders": read_table(spark, source_root, "shop_orders")},
                                      lo - dt.timedelta(days=1))["shop_orders"])
    overwrite(orders).parquet(table_path(base, "shop_orders"))
    # As in the day partitions, items and payments are kept under each purchase day of their order.
    days = (read_table(spark, base, "shop_orders", _day_schema("shop_orders"))
            .select("order_id", DAY_COLUMN).distinct())
    for name in ("order_items", "order_payments"):
        rows = read_table(spark, source_root, name).join(days, "order_id", "inner")
        overwrite(rows.select(*RAW_SCHEMAS[name].fieldNames(), DAY_COLUMN)).parquet(table_path(base, name))
    absent = _absent_ids([read_table(spark, source_root, "customers")], "customer_id",
                         read_table(spark, base, "shop_orders"))
    few_absent = absent.count() <= FEW_IDS
    _set_aside(spark, source_root, incoming, lo, hi)
    rows = []
    for i, b in enumerate(_days(lo, hi)):
        load_increment(spark, incoming, raw_area, b, b)
        raw = _raw_cut(spark, source_root, base, raw_area, absent, few_absent)
        if i == 0:
            write_all_marts(staged_from(raw | {"order_items": once_per_order(raw["order_items"])}), mart_area, b)
        else:
            refresh_marts(raw, mart_area, [b], b)
        # Both figures come from the small stored marts: every order of a cut
        # has a purchase time, so the daily table's purchases count them all.
        backlog = (read_mart(spark, mart_area, "daily_backlog_snapshot")
                   .agg(F.count(F.lit(1)).alias("t"), F.count_if(F.col("is_at_risk")).alias("r")).first())
        loaded = read_mart(spark, mart_area, "daily_operations_metrics").agg(
            F.coalesce(F.sum("purchased_orders"), F.lit(0)).cast("long")).first()[0]
        rows.append((b, loaded, backlog.t, backlog.r))
    return spark.createDataFrame(rows, _REPLAY_SCHEMA)


# Reference SQL (DuckDB) over tables named as the raw tables.

def _purchase_day_sql() -> str:
    from orderlens.operators.staging import STG_ORDERS_SQL

    return f"SELECT *, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM ({STG_ORDERS_SQL})"


def load_raw_sql(tables: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in tables)


def load_until_sql(batch_date: str) -> str:
    kept = (f"SELECT * FROM ({_purchase_day_sql()}) WHERE purchase_date IS NOT NULL "
            f"AND purchase_date <= DATE '{batch_date}'")
    return f"""WITH k AS ({kept})
SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM k
UNION ALL SELECT 'order_items', count(*) FROM order_items WHERE order_id IN (SELECT order_id FROM k)
UNION ALL SELECT 'order_payments', count(*) FROM order_payments WHERE order_id IN (SELECT order_id FROM k)
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews WHERE order_id IN (SELECT order_id FROM k)
UNION ALL SELECT 'customers', count(*) FROM customers WHERE customer_id IN (SELECT customer_id FROM k)
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_category_name_translation', count(*) FROM product_category_name_translation
"""


def load_increment_sql(from_date: str, to_date: str) -> str:
    return f"""SELECT purchase_date, count(*) AS row_count FROM ({_purchase_day_sql()})
WHERE purchase_date BETWEEN DATE '{from_date}' AND DATE '{to_date}' GROUP BY purchase_date
"""


def replay_batches_sql(start: str, end: str) -> str:
    return f"""WITH o AS ({_purchase_day_sql()}),
b AS (SELECT CAST(g AS DATE) AS batch_date FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) t(g))
SELECT b.batch_date,
       count(o.order_id) AS orders_loaded,
       count(o.order_id) FILTER (WHERE o.order_status IN ('created', 'approved', 'invoiced', 'processing',
                                                          'shipped')) AS total_backlog,
       count(o.order_id) FILTER (WHERE o.order_status IN ('created', 'approved', 'invoiced', 'processing',
                                                          'shipped')
                                 AND CAST(b.batch_date AS TIMESTAMP) > o.order_estimated_delivery_date)
         AS at_risk_count
FROM b LEFT JOIN o ON o.purchase_date <= b.batch_date
GROUP BY b.batch_date
"""


def mart_counts_at_sql(batch_date: str, as_of: str) -> str:
    """Row counts of the seven marts built from the raw tables cut at ``batch_date``;
    the cut shadows the raw tables' names."""
    from orderlens.operators.staging import duck_timestamp
    from orderlens.plans.build import mart_sql

    orders = (f"SELECT * FROM main.shop_orders WHERE order_id IS NOT NULL AND "
              f"CAST({duck_timestamp('order_purchase_timestamp')} AS DATE) <= DATE '{batch_date}'")
    shadows = {
        "shop_orders": orders,
        "order_items": "SELECT * FROM main.order_items WHERE order_id IN (SELECT order_id FROM shop_orders)",
        "customers": "SELECT * FROM main.customers WHERE customer_id IN (SELECT customer_id FROM shop_orders)",
    }
    with_clause = "WITH " + ", ".join(f"{n} AS ({q})" for n, q in shadows.items())
    counts = " UNION ALL ".join(f"SELECT '{m}' AS model, (SELECT count(*) FROM ({q})) AS row_count"
                                for m, q in mart_sql(as_of).items())
    return f"{with_clause} {counts}"
