"""Seller scorecards, promised delivery days, city names and the proof of copied tables.

All hand-made rows are made up for the tests."""

import pytest
from fixtures import items_df, orders_df
from helpers import bag
from pyspark.sql import functions as F
from reference import duck

from orderlens.operators import cities, routes, sellers, staging
from orderlens.operators.marts import fct_order_fulfillment
from orderlens.plans import jobs
from orderlens.schemas import RAW_SCHEMAS, SOURCE_TABLES
from orderlens.sources.tables import read_table
from orderlens.sources.verification import row_differences, verify_copy, verify_copy_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.seller_scorecard, sellers.SELLER_SCORECARD_SQL),
                                      (jobs.delivery_promise_by_route, routes.DELIVERY_PROMISE_BY_ROUTE_SQL),
                                      (jobs.standardize_cities, cities.STANDARDIZE_CITIES_SQL)])
def test_reports_match_reference_sql(spark, data_dir, folder, job, sql):
    root = data_dir / folder
    assert bag(job(spark, str(root)).collect()) == bag(duck(root).execute(sql).fetchall())


def test_city_spellings_made_by_hand(spark):
    found = [("São Paulo", "SP"), (" sao paulo , SP ", "SP"), ("SAO PAULO/sp", "SP"), ("são paulo", "SP"), ("São Paulo", "SP"),
             ("Sao Paulo", "MG"), ("sp", "SP"), (", SP", "SP"), (None, "SP"), ("Lima, SP", None), ("a, b, sp", "SP"), ("x,+.", "+.")]
    customers = spark.createDataFrame([(f"c{i}", "u", "1", city, state) for i, (city, state) in enumerate(found)],
                                      RAW_SCHEMAS["customers"])
    shops = spark.createDataFrame([("s", 1, "SÃO PAULO", "SP"), ("s", 1, "SÃO PAULO", "SP")], RAW_SCHEMAS["sellers"])
    places = spark.createDataFrame([], RAW_SCHEMAS["geolocation"])
    got = {r.party_id: r.city for r in cities.standardize_cities(customers, shops, places).collect()}
    want = ["são paulo"] * 5 + ["sao paulo", "sp", "", None, "lima, sp", "a, b", "x"]
    assert got == {f"c{i}": city for i, city in enumerate(want)} | {"s": "são paulo"}


def test_needed_days_cover_95_percent_of_deliveries(spark):
    times = [f"2018-01-{2 + (i > 18):02d} 00:00:00" for i in range(20)] + ["2018-01-09 00:00:01"]
    day = "2018-01-01 00:00:00"
    orders = orders_df(spark, [(f"o{i}", "delivered", day, day, day, end, "2018-01-05 00:00:00") for i, end in enumerate(times)])
    items = items_df(spark, [(f"o{i}", n, "p", s, day, 1.0, 1.0) for i in range(21) for n, s in enumerate(["s", "s", "t"][:3 if i < 20 else 2])])
    people = spark.createDataFrame([(f"c_o{i}", "c", "1", "x", "RJ") for i in range(21)], RAW_SCHEMAS["customers"])
    shops = spark.createDataFrame([("s", 1, "x", "SP")], RAW_SCHEMAS["sellers"])
    got = routes.delivery_promise_by_route(fct_order_fulfillment(staging.stg_orders(orders)), staging.stg_order_items(items),
                                           people, shops).collect()
    assert {r.seller_state: (r.deliveries, r.promised_days, r.needed_days, r.on_time_rate) for r in got} == {
        "SP": (21, 4.0, 2, 20 / 21), None: (20, 4.0, 1, 1.0)}


def test_copies_are_compared_row_by_row(spark, data_dir, tmp_path):
    root, copy = str(data_dir / "odd"), str(tmp_path / "copy")
    assert all(r.passed and r.source_rows == r.copy_rows
               for r in verify_copy(spark, root, root, str(tmp_path / "same"), SOURCE_TABLES).collect())
    names = ("customers", "order_items")
    for name in names:
        read_table(spark, root, name).distinct().write.parquet(f"{copy}/{name}.parquet")
    got = verify_copy(spark, root, copy, str(tmp_path / "out"), names)
    want = verify_copy_sql({name: f"SELECT DISTINCT * FROM {name}" for name in names})
    assert bag(got.collect()) == bag(duck(data_dir / "odd").execute(want).fetchall())
    back = {r.table_name: r for r in verify_copy(spark, copy, root, str(tmp_path / "back"), names).collect()}
    assert all((r.missing_rows, r.extra_rows) == (back[r.table_name].extra_rows, back[r.table_name].missing_rows) for r in got.collect())

    def table(*rows):
        return spark.createDataFrame(rows, "`a.b` string, n double")

    found = row_differences(table(("x", 0.0), ("x", 0.0), (None, None), ("y ", 1.0)), table(("x", -0.0), (None, None), ("y", 1.0)))
    assert bag(found.collect()) == bag([("x", 0.0, "missing", 1), ("y ", 1.0, "missing", 1), ("y", 1.0, "extra", 1)])
    assert found.where(F.col("_rows") < 1).count() == 0
