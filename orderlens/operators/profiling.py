"""Table profiling: row counts, grain checks, NULL counts, value frequencies,
join fan-out and calendar gaps. Every function works on any DataFrame.

Each profile is one aggregate (with map-side partial aggregation) or a
count per key, so a key that holds a third of all rows costs one partial row
per task, and nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def _key_order(keys: list[str], count_col: str) -> list:
    return [F.desc(count_col)] + [F.asc_nulls_first(k) for k in keys]


def profile_grain(df: DataFrame, keys: list[str] | str, k: int = 10) -> DataFrame:
    """The ``k`` most repeated key values (``n > 1``), ties by key, NULL first.

    An empty result proves the grain. NULL is a key value of its own.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return counts.orderBy(*_key_order(keys, "n")).limit(k)


def profile_nulls(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row with ``<col>_nulls`` for each chosen column, in one pass."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in cols])


def profile_distribution(df: DataFrame, col: str) -> DataFrame:
    """Every value of ``col`` with its row count ``n``, most frequent first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first(col)))


def profile_join_fanout(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct matched keys and the row count an inner join on ``key`` would give.

    Each side is reduced to one count per key first, then the counts are
    joined and multiplied, so the join itself is never built.
    """
    ca = a.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("na"))
    cb = b.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("nb"))
    return ca.join(cb, key, "inner").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.col("na") * F.col("nb")), F.lit(0)).cast("long").alias("total_rows_after_join"),
    )


def profile_rows_per_key(df: DataFrame, key: str, k: int = 10, count_name: str = "n") -> DataFrame:
    """The ``k`` keys with the most rows (no minimum), ties by key with NULL first."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(*_key_order([key], count_name)).limit(k)


def profile_numeric(df: DataFrame, col: str) -> DataFrame:
    """One row: ``null_values`` and ``negative_values`` of a numeric column."""
    c = F.col(col)
    return df.agg(F.count_if(c.isNull()).alias("null_values"), F.count_if(c < 0).alias("negative_values"))


def profile_nulls_by_group(df: DataFrame, by: list[str] | str, cols: list[str]) -> DataFrame:
    """Per group: ``row_count`` and ``<col>_nulls`` for each checked column."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in cols])


def profile_date_gaps(df: DataFrame, ts: str) -> DataFrame:
    """Days strictly between the first and last day of ``ts`` with no rows.

    The distinct days (one row per day, partially aggregated) are anti-joined
    against a calendar generated on the executors from their minimum and
    maximum; both sides grow with the number of days, not rows.
    """
    days = df.select(F.col(ts).cast("date").alias("day")).where(F.col("day").isNotNull()).distinct()
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # The first and last day always have rows, so the anti-join drops them.
    calendar = bounds.where(F.col("lo") < F.col("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("missing_day"))
    return calendar.join(days, calendar["missing_day"] == days["day"], "left_anti")


def profile_table(df: DataFrame, keys: list[str] | str, cols: list[str] | None, category: str,
                  join_table: DataFrame | None = None, join_name: str | None = None,
                  join_key: str | None = None, k: int = 10) -> DataFrame:
    """All five profiling steps for one table as long rows ``metric, subject, value``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = list(cols or df.columns)
    if len(keys) == 1:
        key_subject = F.col(keys[0]).cast("string")
    else:
        key_subject = F.to_json(F.struct(*keys))
    parts = [
        profile_row_count(df).select(F.lit("row_count").alias("metric"),
                                     F.lit(None).cast(StringType()).alias("subject"),
                                     F.col("row_count").alias("value")),
        profile_grain(df, keys, k).select(F.lit("repeated_key").alias("metric"),
                                          key_subject.alias("subject"), F.col("n").alias("value")),
        profile_nulls(df, cols).select(F.lit("nulls").alias("metric"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("subject"), F.col(f"{c}_nulls").alias("value")) for c in cols
        ])).alias("p")).select("metric", "p.subject", "p.value"),
        profile_distribution(df, category).select(F.lit("distribution").alias("metric"),
                                                  F.col(category).cast("string").alias("subject"),
                                                  F.col("n").alias("value")),
    ]
    if join_table is not None:
        key = join_key or keys[0]
        fan = profile_join_fanout(df, join_table, key)
        parts.append(fan.select(F.explode(F.array(
            F.struct(F.lit("join_distinct_keys").alias("metric"), F.col("distinct_keys").alias("value")),
            F.struct(F.lit("join_rows").alias("metric"), F.col("total_rows_after_join").alias("value")),
        )).alias("p")).select("p.metric", F.lit(join_name).cast(StringType()).alias("subject"), "p.value"))
    return reduce(DataFrame.unionByName, [p.select("metric", "subject", F.col("value").cast("long"))
                                          for p in parts])


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of one table: rows, NULLs and exact distinct non-NULL values.

    One aggregate per table; Spark expands it once per distinct column and
    shuffles on (column, value), so no single column's values meet in one task.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(cols)],
    )
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                 F.col(f"d{i}").alias("distinct_count")) for i, c in enumerate(cols)
    ])).alias("p"), F.col("__rows").alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "row_count",
        F.col("p.null_count").cast("long").alias("null_count"),
        F.col("p.distinct_count").cast("long").alias("distinct_count"))


def profile_source_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of every table: ``table_name, column_name, row_count,
    null_count, distinct_count``, in one job."""
    return reduce(DataFrame.unionByName, [profile_columns(df, name) for name, df in tables.items()])


# Reference SQL (DuckDB) over tables named as the raw tables.

PROFILE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM shop_orders"

PROFILE_GRAIN_SQL = """
SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id HAVING count(*) > 1
ORDER BY n DESC, order_id ASC NULLS FIRST LIMIT 10
"""

PROFILE_NULLS_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}_nulls" for c in [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
) + " FROM shop_orders"

PROFILE_DISTRIBUTION_SQL = """
SELECT order_status, count(*) AS n FROM shop_orders GROUP BY order_status
ORDER BY n DESC, order_status ASC NULLS FIRST
"""

PROFILE_JOIN_FANOUT_SQL = """
WITH a AS (SELECT order_id, count(*) AS na FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1),
     b AS (SELECT order_id, count(*) AS nb FROM order_items WHERE order_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS distinct_keys, CAST(coalesce(sum(na * nb), 0) AS BIGINT) AS total_rows_after_join
FROM a JOIN b USING (order_id)
"""

PROFILE_ROWS_PER_KEY_SQL = """
SELECT order_id, count(*) AS payment_rows FROM order_payments GROUP BY order_id
ORDER BY payment_rows DESC, order_id ASC NULLS FIRST LIMIT 10
"""

PROFILE_NUMERIC_SQL = """
SELECT CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE payment_value < 0) AS BIGINT) AS negative_values
FROM order_payments
"""

PROFILE_NULLS_BY_GROUP_SQL = "SELECT order_status, count(*) AS row_count, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}_nulls" for c in [
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"]
) + " FROM shop_orders GROUP BY order_status"


def profile_date_gaps_sql() -> str:
    from orderlens.operators.staging import with_staging

    return with_staging("stg_orders") + """
, d AS (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS day FROM stg_orders
        WHERE order_purchase_timestamp IS NOT NULL),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM d)
SELECT CAST(g.missing_day AS DATE) AS missing_day
FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(missing_day)
WHERE CAST(g.missing_day AS DATE) NOT IN (SELECT day FROM d)
"""


def profile_source_tables_sql(tables: dict[str, list[str]]) -> str:
    """Rows, NULLs and distinct values of every column of the given tables."""
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
             f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
             f"count(DISTINCT {c}) AS distinct_count FROM {t}"
             for t, cols in tables.items() for c in cols]
    return " UNION ALL ".join(parts)


def profile_table_sql(table: str = "shop_orders", key: str = "order_id", cols: list[str] | None = None,
                      category: str = "order_status", join_table: str = "order_items", k: int = 10) -> str:
    """Reference SQL of :func:`profile_table` for one table with a single key
    column joined to ``join_table`` on that key."""
    from orderlens.schemas import RAW_SCHEMAS

    cols = cols or RAW_SCHEMAS[table].fieldNames()
    nulls = " UNION ALL ".join(
        f"SELECT 'nulls', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {table}" for c in cols)
    fan = f"""(WITH a AS (SELECT {key}, count(*) AS na FROM {table} WHERE {key} IS NOT NULL GROUP BY 1),
     b AS (SELECT {key}, count(*) AS nb FROM {join_table} WHERE {key} IS NOT NULL GROUP BY 1)
     SELECT count(*) AS distinct_keys, CAST(coalesce(sum(na * nb), 0) AS BIGINT) AS total_rows_after_join
     FROM a JOIN b USING ({key}))"""
    grain = f"""(SELECT {key}, count(*) AS n FROM {table} GROUP BY {key} HAVING count(*) > 1
     ORDER BY n DESC, {key} ASC NULLS FIRST LIMIT {k})"""
    return f"""
SELECT 'row_count' AS metric, CAST(NULL AS VARCHAR) AS subject, count(*) AS value FROM {table}
UNION ALL SELECT 'repeated_key', CAST({key} AS VARCHAR), n FROM {grain}
UNION ALL {nulls}
UNION ALL SELECT 'distribution', CAST({category} AS VARCHAR), count(*) FROM {table} GROUP BY {category}
UNION ALL SELECT 'join_distinct_keys', '{join_table}', distinct_keys FROM {fan}
UNION ALL SELECT 'join_rows', '{join_table}', total_rows_after_join FROM {fan}
"""


# How each source table is profiled: its key, the column whose values are
# counted, and the table that references it through the key.
TABLE_PROFILES = {
    "shop_orders": ("order_id", "order_status", "order_items"),
    "customers": ("customer_id", "customer_state", "shop_orders"),
    "products": ("product_id", "product_category_name", "order_items"),
    "sellers": ("seller_id", "seller_state", "order_items"),
}
