"""Physical plans: no Python UDFs anywhere, no shuffle where none is needed,
filters and column pruning reach the Parquet scan."""

import pytest

from orderlens.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stg_orders", "stg_order_items", "stg_products", "fct_order_fulfillment",
                                  "daily_backlog_snapshot", "fct_seller_order_fulfillment_legacy"])
def test_map_only_or_single_join(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    if name != "fct_seller_order_fulfillment_legacy":
        assert "Exchange" not in text


def test_no_python_in_any_report(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for name in ["delays_by_customer_state", "delays_by_seller_state", "backlog_history", "check_suite",
                 "profile_source_tables", "seller_order_sla", "daily_event_volumes", "fulfillment_vs_reviews"]:
        text = plan(getattr(jobs, name)(spark, root))
        assert "Python" not in text, name


def test_filters_and_pruning_reach_the_scan(spark, data_dir):
    text = plan(jobs.daily_backlog_snapshot(spark, str(data_dir / "sf0.001")))
    assert "In(order_status" in text.split("PushedFilters:")[1].split("\n")[0]
    daily = plan(jobs.daily_operations_metrics(spark, str(data_dir / "sf0.001")))
    assert "order_status" not in daily.split("ReadSchema:")[1].split("\n")[0]


def test_one_partition_value_is_written_by_several_tasks(spark, tmp_path):
    from pyspark.sql import functions as F

    from orderlens.sources.tables import materialize_table

    # What counts as a large partition is made small for the test.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        one_day = spark.range(0, 40_000, 1, 8).select(F.lit("2023-09-30").cast("date").alias("day"),
                                                      F.sha2(F.col("id").cast("string"), 256).alias("text"))
        materialize_table(one_day, str(tmp_path / "days"), "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "days" / "day=2023-09-30").glob("*.parquet"))) > 1


def test_hot_seller_is_reduced_before_any_shuffle(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from orderlens.operators import metrics

    # Made-up seller fact in which one seller holds a third of all item rows.
    n = 30_000
    base = dt.datetime(2023, 1, 1)
    fact = spark.range(n).select(
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("s"), (F.col("id") % 97).cast("string")))
        .alias("seller_id"),
        F.lit(base).cast("timestamp_ntz").alias("shipping_limit_date"),
        (F.lit(base).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id") % 50)).alias(
            "order_delivered_carrier_date"),
    ).withColumn("is_seller_handoff_on_time",
                 (F.col("order_delivered_carrier_date") <= F.col("shipping_limit_date")).cast("int"))
    sellers = spark.createDataFrame([("hot", "HS", "AA")] + [(f"s{i}", "c", "BB") for i in range(97)],
                                    "seller_id string, seller_city string, seller_state string")
    result = metrics.delays_by_seller_state(fact, sellers)
    got = {r.seller_state: (r.handoffs, r.late_handoffs) for r in result.collect()}
    want = {"AA": [0, 0], "BB": [0, 0]}
    for i in range(n):
        state = "AA" if i % 3 == 0 else "BB"
        want[state][0] += 1
        want[state][1] += int(i % 50 != 0)
    assert got == {k: tuple(v) for k, v in want.items()}
    text = result._jdf.queryExecution().executedPlan().toString()
    # The scan-side stage (printed last) ends in a partial count keyed by seller.
    scan_stage = text[text.rfind("Exchange"):]
    assert "partial_count" in scan_stage and "seller_id" in scan_stage
