"""Data-quality checks.

Row-level checks return their violating rows and pass when the result is
empty. Summary checks return one row with a ``passed`` column. ``check_suite``
runs the project's data tests over staging and the two facts and reports
failures per test.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.functions import DAY_MICROS, micros_between
from orderlens.schemas import (
    DONE_STATUS,
    ESTIMATE,
    LIFECYCLE,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    SOURCE_TABLES,
)
from orderlens.sources.tables import list_tables


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL, all columns unchanged."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Key values held by more than one row, with ``n_records``; NULL keys ignored."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    known = reduce(Column.__and__, (F.col(k).isNotNull() for k in keys))
    return (df.where(known).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Each non-NULL value outside ``values`` with ``n_records``; NULL passes."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(values)).groupBy(col).agg(
        F.count(F.lit(1)).alias("n_records"))


def check_lower_bound(df: DataFrame, col: str, bound: float, report: list[str]) -> DataFrame:
    """Rows whose ``col`` is below ``bound`` (NULL passes), as the ``report`` columns."""
    return df.where(F.col(col) < F.lit(bound)).select(*report)


def check_fulfillment_nonnegative(order_fact: DataFrame) -> DataFrame:
    """Order ids whose delivery precedes their purchase."""
    return check_lower_bound(order_fact, "fulfillment_days", 0, ["order_id"])


def check_seller_handoff_bound(seller_fact: DataFrame, bound: float = -365) -> DataFrame:
    """Seller ids of hand-offs earlier than ``bound`` days before the deadline."""
    return check_lower_bound(seller_fact, "seller_handoff_days", bound, ["seller_id"])


def _side_counts(a: DataFrame, b: DataFrame, name_a: str, name_b: str) -> DataFrame:
    """Row counts of two tables in one aggregate over their union (no cross join)."""
    ones = a.select(F.lit(1).alias("x"), F.lit(0).alias("y")).unionByName(
        b.select(F.lit(0).alias("x"), F.lit(1).alias("y")))
    return ones.agg(F.coalesce(F.sum("x"), F.lit(0)).cast("long").alias(name_a),
                    F.coalesce(F.sum("y"), F.lit(0)).cast("long").alias(name_b))


def check_row_count_parity(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: ``source_rows, target_rows, passed`` (content is not compared)."""
    return _side_counts(source, target, "source_rows", "target_rows").withColumn(
        "passed", F.col("source_rows") == F.col("target_rows"))


def check_tables_exist(spark: SparkSession, root: str, expected: list[str] | None = None) -> DataFrame:
    """Expected tables with no table of exactly that name in the area ``root``."""
    present = set(list_tables(spark, root))
    missing = [(n,) for n in (expected or SOURCE_TABLES) if n not in present]
    return spark.createDataFrame(missing, StructType([StructField("table_name", StringType(), False)]))


def check_required_columns(spark: SparkSession, tables: dict[str, DataFrame],
                           required: dict[str, list[str]]) -> DataFrame:
    """``table_name, column_name`` for each required column a table lacks."""
    missing = [(t, c) for t, cols in required.items() for c in cols
               if c not in set(tables[t].columns)]
    schema = StructType([StructField("table_name", StringType(), False),
                         StructField("column_name", StringType(), False)])
    return spark.createDataFrame(missing, schema)


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key; all child columns.

    A left anti join against the parent's distinct keys: repeated parent keys
    collapse in a map-side partial aggregate first, so a key repeated across a
    large share of the parent never piles up in one task of the join.
    """
    keys = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("__pk"), "left_anti")


def check_freshness(df: DataFrame, ts: str, as_of: str | dt.datetime, max_days: float) -> DataFrame:
    """One row: ``latest_ts``, its ``age_days`` at ``as_of`` and ``passed``."""
    text = as_of if isinstance(as_of, str) else as_of.isoformat(sep=" ")
    moment = F.lit(text).cast("timestamp_ntz")
    latest = df.agg(F.max(ts).alias("latest_ts"))
    age = micros_between(F.col("latest_ts"), moment) / F.lit(DAY_MICROS)
    return latest.select(F.col("latest_ts").cast("timestamp_ntz").alias("latest_ts"), age.alias("age_days")) \
        .withColumn("passed", F.coalesce(F.col("age_days") <= F.lit(float(max_days)), F.lit(False)))


# The standard text form of a timestamp.
_STANDARD_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def check_valid_timestamps(raw: DataFrame, key: str = "order_id", ordered: list[str] | None = None,
                           form_only: list[str] | None = None) -> DataFrame:
    """Raw timestamp texts not in the standard form, or earlier than the nearest
    preceding well-formed lifecycle step of the same row.

    Row-local expressions only: each row is checked on its own, with no shuffle.
    """
    ordered = list(ordered or LIFECYCLE)
    form_only = list(form_only if form_only is not None else [ESTIMATE])

    def well_formed(c: str) -> Column:
        text = F.col(c)
        return F.when(text.rlike(_STANDARD_TS), text.try_cast("timestamp_ntz"))

    wf = {c: well_formed(c) for c in ordered + form_only}
    flags = []
    for c in ordered + form_only:
        bad = F.col(c).isNotNull() & wf[c].isNull()
        flags.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("bad_format").alias("reason"))))
    for i, c in enumerate(ordered[1:], start=1):
        previous = F.coalesce(*[wf[p] for p in reversed(ordered[:i])]) if i > 1 else wf[ordered[0]]
        early = wf[c] < previous
        flags.append(F.when(early, F.struct(F.lit(c).alias("column_name"),
                                            F.lit("before_previous_step").alias("reason"))))
    return raw.select(key, F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("f")) \
        .select(key, "f.column_name", "f.reason")


def check_delivered_reconciles(orders: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Delivered rows minus those without a delivery time must equal fact rows."""
    delivered = F.col("order_status") == DONE_STATUS
    a = orders.select(F.when(delivered, 1).otherwise(0).alias("sd"),
                      F.when(delivered & F.col("order_delivered_customer_date").isNull(), 1)
                      .otherwise(0).alias("md"), F.lit(0).alias("fr"))
    b = order_fact.select(F.lit(0).alias("sd"), F.lit(0).alias("md"), F.lit(1).alias("fr"))
    sums = a.unionByName(b).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in
                                  [("sd", "staged_delivered"), ("md", "missing_delivery_time"),
                                   ("fr", "fact_rows")]])
    return sums.withColumn("passed", (F.col("staged_delivered") - F.col("missing_delivery_time"))
                           == F.col("fact_rows"))


@dataclass(frozen=True)
class Check:
    """One data test of a model: ``not_null``, ``unique``, ``accepted_values``,
    ``nonnegative`` (value >= 0) or ``bound`` (value >= ``arg``)."""

    model: str
    check_name: str
    column_name: str
    arg: object = None


# The project's 21 data tests.
DEFAULT_SUITE: list[Check] = [
    Check("stg_orders", "not_null", "order_id"),
    Check("stg_orders", "not_null", "order_status"),
    Check("stg_orders", "unique", "order_id"),
    Check("stg_orders", "accepted_values", "order_status", tuple(ORDER_STATUSES)),
    Check("stg_order_items", "not_null", "order_id"),
    Check("stg_customers", "not_null", "customer_id"),
    Check("stg_customers", "unique", "customer_id"),
    Check("stg_customers", "not_null", "customer_unique_id"),
    Check("stg_order_payments", "not_null", "order_id"),
    Check("stg_order_payments", "not_null", "payment_type"),
    Check("stg_order_payments", "accepted_values", "payment_type", tuple(PAYMENT_TYPES)),
    Check("stg_products", "not_null", "product_id"),
    Check("stg_products", "unique", "product_id"),
    Check("stg_sellers", "not_null", "seller_id"),
    Check("stg_sellers", "unique", "seller_id"),
    Check("fct_order_fulfillment", "not_null", "order_id"),
    Check("fct_order_fulfillment", "unique", "order_id"),
    Check("fct_order_fulfillment", "nonnegative", "fulfillment_days"),
    Check("fct_seller_order_fulfillment", "not_null", "order_id"),
    Check("fct_seller_order_fulfillment", "not_null", "seller_id"),
    Check("fct_seller_order_fulfillment", "bound", "seller_handoff_days", -365),
]

def _row_predicate(check: Check) -> Column:
    c = F.col(check.column_name)
    if check.check_name == "not_null":
        return c.isNull()
    if check.check_name == "nonnegative":
        return c < 0
    if check.check_name == "bound":
        return c < F.lit(float(check.arg))
    raise ValueError(check.check_name)


def _labelled(check: Check, failures: Column) -> list[Column]:
    return [F.lit(check.model).alias("model"), F.lit(check.check_name).alias("check_name"),
            F.lit(check.column_name).alias("column_name"), failures.cast("long").alias("failures")]


def check_suite(models: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """``model, check_name, column_name, failures, passed`` for every check.

    Row-level checks of one model share a single aggregate; each grouped check
    (unique, accepted values) is its own aggregate counting the groups the
    matching check query returns. All parts form one union, run as one job.
    """
    checks = list(DEFAULT_SUITE if checks is None else checks)
    parts: list[DataFrame] = []
    for model in dict.fromkeys(ch.model for ch in checks):
        df = models[model]
        mine = [ch for ch in checks if ch.model == model]
        row_checks = [ch for ch in mine if ch.check_name in ("not_null", "nonnegative", "bound")]
        if row_checks:
            wide = df.agg(*[F.count_if(_row_predicate(ch)).alias(f"c{i}") for i, ch in enumerate(row_checks)])
            parts.append(wide.select(F.explode(F.array(*[
                F.struct(*_labelled(ch, F.col(f"c{i}"))) for i, ch in enumerate(row_checks)
            ])).alias("r")).select("r.*"))
        for ch in mine:
            if ch.check_name == "unique":
                failing = check_unique(df, [ch.column_name])
            elif ch.check_name == "accepted_values":
                failing = check_accepted_values(df, ch.column_name, list(ch.arg))
            else:
                continue
            parts.append(failing.agg(F.count(F.lit(1)).alias("n")).select(*_labelled(ch, F.col("n"))))
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn("passed", F.col("failures") == 0)


# Reference SQL (DuckDB) over tables named as the raw tables.

CHECK_NOT_NULL_SQL = "SELECT * FROM shop_orders WHERE order_id IS NULL"

CHECK_RELATIONSHIPS_SQL = """
SELECT i.* FROM order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""


def _stg_orders_cte() -> str:
    from orderlens.operators.staging import with_staging

    return with_staging("stg_orders")


CHECK_UNIQUE_SQL = _stg_orders_cte() + """
SELECT order_id, count(*) AS n_records FROM stg_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = _stg_orders_cte() + """
SELECT order_status, count(*) AS n_records FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN
  ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
GROUP BY order_status
"""

CHECK_ROW_COUNT_PARITY_SQL = _stg_orders_cte() + """
SELECT (SELECT count(*) FROM shop_orders) AS source_rows, (SELECT count(*) FROM stg_orders) AS target_rows,
       (SELECT count(*) FROM shop_orders) = (SELECT count(*) FROM stg_orders) AS passed
"""

CHECK_VALID_TIMESTAMPS_SQL = """
WITH w AS (
  SELECT order_id,
    order_purchase_timestamp AS t1, order_approved_at AS t2, order_delivered_carrier_date AS t3,
    order_delivered_customer_date AS t4, order_estimated_delivery_date AS t5,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS w1,
    CASE WHEN regexp_full_match(order_approved_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS w2,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS w3,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS w4,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS w5
  FROM shop_orders)
SELECT order_id, 'order_purchase_timestamp' AS column_name, 'bad_format' AS reason FROM w WHERE t1 IS NOT NULL AND w1 IS NULL
UNION ALL SELECT order_id, 'order_approved_at', 'bad_format' FROM w WHERE t2 IS NOT NULL AND w2 IS NULL
UNION ALL SELECT order_id, 'order_delivered_carrier_date', 'bad_format' FROM w WHERE t3 IS NOT NULL AND w3 IS NULL
UNION ALL SELECT order_id, 'order_delivered_customer_date', 'bad_format' FROM w WHERE t4 IS NOT NULL AND w4 IS NULL
UNION ALL SELECT order_id, 'order_estimated_delivery_date', 'bad_format' FROM w WHERE t5 IS NOT NULL AND w5 IS NULL
UNION ALL SELECT order_id, 'order_approved_at', 'before_previous_step' FROM w WHERE w2 < w1
UNION ALL SELECT order_id, 'order_delivered_carrier_date', 'before_previous_step' FROM w WHERE w3 < coalesce(w2, w1)
UNION ALL SELECT order_id, 'order_delivered_customer_date', 'before_previous_step' FROM w
  WHERE w4 < coalesce(w3, w2, w1)
"""


def _fact_sql() -> str:
    from orderlens.operators.marts import FCT_ORDER_FULFILLMENT_SQL

    return FCT_ORDER_FULFILLMENT_SQL


def _seller_fact_sql() -> str:
    from orderlens.operators.marts import FCT_SELLER_ORDER_FULFILLMENT_SQL

    return FCT_SELLER_ORDER_FULFILLMENT_SQL


CHECK_FULFILLMENT_NONNEGATIVE_SQL = f"WITH fact AS ({_fact_sql()}) SELECT order_id FROM fact WHERE fulfillment_days < 0"

CHECK_SELLER_HANDOFF_BOUND_SQL = (f"WITH sfact AS ({_seller_fact_sql()}) "
                                  "SELECT seller_id FROM sfact WHERE seller_handoff_days < -365")

CHECK_DELIVERED_RECONCILES_SQL = _stg_orders_cte() + f""", fact AS ({_fact_sql()})
SELECT CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS staged_delivered,
       CAST(count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
            AS BIGINT) AS missing_delivery_time,
       (SELECT count(*) FROM fact) AS fact_rows,
       count(*) FILTER (WHERE order_status = 'delivered')
         - count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)
         = (SELECT count(*) FROM fact) AS passed
FROM stg_orders
"""


def check_freshness_sql(as_of: str, max_days: float) -> str:
    return _stg_orders_cte() + f"""
SELECT max(order_purchase_timestamp) AS latest_ts,
       (epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(order_purchase_timestamp))) / 86400e6 AS age_days,
       coalesce((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(order_purchase_timestamp))) / 86400e6
                <= {float(max_days)}, false) AS passed
FROM stg_orders
"""


def check_suite_sql() -> str:
    """The 21 data tests as one DuckDB statement over the raw tables."""
    from orderlens.operators.staging import STAGING_CTES

    ctes = {**STAGING_CTES, "fct_order_fulfillment": _fact_sql(),
            "fct_seller_order_fulfillment": _seller_fact_sql()}
    parts = []
    for ch in DEFAULT_SUITE:
        m, c = ch.model, ch.column_name
        if ch.check_name == "not_null":
            n = f"(SELECT count(*) FROM {m} WHERE {c} IS NULL)"
        elif ch.check_name == "unique":
            n = f"(SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
        elif ch.check_name == "accepted_values":
            values = ", ".join(f"'{v}'" for v in ch.arg)
            n = f"(SELECT count(DISTINCT {c}) FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))"
        elif ch.check_name == "nonnegative":
            n = f"(SELECT count(*) FROM {m} WHERE {c} < 0)"
        else:
            n = f"(SELECT count(*) FROM {m} WHERE {c} < {float(ch.arg)})"
        parts.append(f"SELECT '{m}' AS model, '{ch.check_name}' AS check_name, '{c}' AS column_name, "
                     f"CAST({n} AS BIGINT) AS failures, {n} = 0 AS passed")
    with_clause = "WITH " + ", ".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return with_clause + " " + " UNION ALL ".join(parts)


def check_required_columns_sql(required: dict[str, list[str]]) -> str:
    """Required columns missing from the catalog's column list of each table."""
    values = ", ".join(f"('{t}', '{c}')" for t, cols in required.items() for c in cols)
    return f"""WITH req(table_name, column_name) AS (VALUES {values})
SELECT r.table_name, r.column_name FROM req r
LEFT JOIN information_schema.columns c ON c.table_name = r.table_name AND c.column_name = r.column_name
WHERE c.column_name IS NULL
"""
