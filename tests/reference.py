"""The raw tables as DuckDB views, for comparing results with reference SQL."""

from pathlib import Path

import duckdb

RAW_TABLES = ["shop_orders", "order_items", "order_payments", "customers", "sellers", "products",
              "product_category_name_translation", "order_reviews", "geolocation", "site_events"]


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
