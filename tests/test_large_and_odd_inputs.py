"""Cases that once gave wrong results: very large groups, missing columns,
empty marts and repeated lookup rows. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import marts, metrics, quality
from orderlens.plans import build, jobs
from orderlens.schemas import CARRIER, DELIVERED, PURCHASE
from orderlens.sources import read_table

START = dt.datetime(2023, 1, 1)


def test_means_of_twelve_million_rows(spark):
    rows = spark.range(12_000_000).select(
        F.col("id").cast("string").alias("order_id"), F.lit("c").alias("customer_id"), F.lit("s").alias("seller_id"),
        F.lit(START).cast("timestamp_ntz").alias(PURCHASE), F.lit(1).alias("is_delivered_on_time"),
        F.lit(START + dt.timedelta(days=12)).cast("timestamp_ntz").alias(DELIVERED),
        F.lit(START).cast("timestamp_ntz").alias("shipping_limit_date"),
        F.lit(START + dt.timedelta(days=12)).cast("timestamp_ntz").alias(CARRIER),
        F.lit(1).alias("is_seller_handoff_on_time"))
    assert metrics.fulfillment_trend(rows).first().avg_fulfillment_days == 12
    sellers = spark.createDataFrame([("s", "AA")], "seller_id string, seller_state string")
    assert metrics.delays_by_seller_state(rows, sellers).first().avg_handoff_days == 12
    reviews = spark.createDataFrame([("one", 5)], "order_id string, review_score int")
    one_order = rows.withColumn("order_id", F.lit("one"))
    assert marts.fulfillment_vs_reviews(one_order, reviews).first().avg_fulfillment_days == 12


def copy_tables(spark, data_dir, dest, change):
    for name in ["shop_orders", "order_items", "order_payments", "customers", "sellers", "products",
                 "product_category_name_translation"]:
        change(name, read_table(spark, str(data_dir / "sf0.001"), name)).write.parquet(f"{dest}/{name}.parquet")
    return str(dest)


def test_missing_column_is_reported_and_stops_the_build(spark, data_dir, tmp_path):
    root = copy_tables(spark, data_dir, tmp_path / "raw",
                       lambda name, df: df.drop("seller_state") if name == "sellers" else df)
    assert [tuple(r) for r in jobs.check_required_columns(spark, root).collect()] == [("sellers", "seller_state")]
    with pytest.raises(ValueError, match="sellers.seller_state"):
        build.build_marts(spark, root, str(tmp_path / "marts"), "2023-10-01")


def test_build_stores_marts_without_rows(spark, data_dir, tmp_path):
    def undelivered(name, df):
        if name != "shop_orders":
            return df
        good = df.where("order_id is not null").dropDuplicates(["order_id"]).withColumn("order_status", F.lit("created"))
        return good.withColumns({DELIVERED: F.lit(None).cast("string"), CARRIER: F.lit(None).cast("string")})

    root = copy_tables(spark, data_dir, tmp_path / "raw", undelivered)
    rows = {r.model: r for r in build.build_marts(spark, root, str(tmp_path / "marts"), "2023-10-01").collect()}
    assert (rows["fct_order_fulfillment"].status, rows["fct_order_fulfillment"].row_count) == ("built", 0)


def test_items_of_a_category_listed_twice_count_once(spark):
    day = [START, START + dt.timedelta(days=2)]
    fact = spark.createDataFrame([("o", 1, *day)], f"order_id string, is_delivered_on_time int, {PURCHASE} timestamp_ntz, "
                                                   f"{DELIVERED} timestamp_ntz")
    items = spark.createDataFrame([("o", "p"), ("o", "p")], "order_id string, product_id string")
    products = spark.createDataFrame([("p", "toys"), ("p", "toys")], "product_id string, product_category_name_english string")
    assert metrics.delays_by_product_category(fact, items, products).first().delivered_items == 2


def test_unique_counts_nan_keys_and_ignores_null_ones(spark):
    rows = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,), (None,)], "k double")
    assert [r.n_records for r in quality.check_unique(rows, "k").collect()] == [2]


def test_a_trailing_line_break_is_not_a_standard_timestamp(spark):
    text = spark.createDataFrame([("2023-01-01 00:00:00\n",), ("2023-01-01 00:00:00",)], "t string")
    assert text.where(F.col("t").rlike(quality._STANDARD_TS)).count() == 1
