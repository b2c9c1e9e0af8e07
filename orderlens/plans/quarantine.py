"""Quarantine: keep the raw rows that break data tests out of the build.

One repeated order id or unknown status is enough to block every mart that
reads the orders. Here each raw row is either accepted or rejected with the
first reason that applies, and the marts are built from the accepted rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import unreadable_timestamp
from orderlens.operators.quality import DEFAULT_SUITE, Check
from orderlens.operators.staging import duck_timestamp
from orderlens.plans.build import build_marts, require_columns
from orderlens.plans.models import REQUIRED_COLUMNS, STAGING_MODELS
from orderlens.schemas import ORDER_TIMESTAMPS
from orderlens.sources.tables import fresh_dir, materialize_table, table_path

# The raw columns that staging reads as timestamps.
TIME_COLUMNS = {"shop_orders": ORDER_TIMESTAMPS, "order_items": ["shipping_limit_date"]}
# Identical rows are written again in chunks of this size, so that many copies of one row fill many tasks.
COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Rules:
    """What a raw table's rows must satisfy: filled columns, accepted values, readable times, and a unique key."""

    filled: list[str]
    accepted: dict[str, tuple]
    times: list[str]
    key: str | None

    def reason(self) -> Column:
        """The first reason against a row taken by itself; NULL when there is none."""
        def some(conditions: list[Column]) -> Column:
            return reduce(Column.__or__, conditions, F.lit(False))

        return (F.when(some([F.col(c).isNull() for c in self.filled]), "missing_value")
                .when(some([F.col(c).isNotNull() & ~F.col(c).isin(*v) for c, v in self.accepted.items()]), "bad_value")
                .when(some([unreadable_timestamp(c) for c in self.times]), "bad_timestamp"))


def table_rules(table: str, suite: list[Check] = DEFAULT_SUITE) -> Rules:
    """The rules of a raw table, taken from the data tests of its staging view."""
    tests = [t for t in suite if STAGING_MODELS.get(t.model, [None])[0] == table]
    keys = [t.column_name for t in tests if t.check_name == "unique"]
    return Rules([t.column_name for t in tests if t.check_name == "not_null"],
                 {t.column_name: t.arg for t in tests if t.check_name == "accepted_values"},
                 TIME_COLUMNS.get(table, []), keys[0] if keys else None)


def split_rows(rows: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """The accepted rows, and the rejected ones with a ``reason`` column added.

    Of identical rows one is accepted. If the rows of a key differ in any
    column none of them can be trusted, so all are rejected. Only keys and
    their counts are shuffled to find repeated keys; whole rows are compared
    for those keys alone. The repeated keys and their rows are stored: both
    results use them, and as Spark then knows their size, it sends a few keys
    to the other rows instead of moving those.
    """
    columns, judged = rows.columns, rows.withColumn("reason", rules.reason())
    good, bad = judged.where("reason is null").drop("reason"), judged.where("reason is not null")
    if rules.key is None:
        return good, bad
    work = fresh_dir(rows.sparkSession, "repeated")
    repeated = materialize_table(
        good.groupBy(rules.key).agg(F.count("*").alias("n_rows")).where("n_rows > 1").select(rules.key), f"{work}/keys")
    if repeated.isEmpty():
        return good, bad
    variants = materialize_table(
        good.join(repeated, rules.key, "left_semi").groupBy(*columns).agg(F.count("*").alias("n_rows")), f"{work}/rows")
    clashing = variants.groupBy(rules.key).agg(F.count("*").alias("n_variants")).where("n_variants > 1")
    variants = materialize_table(variants.join(clashing, rules.key, "left"), f"{work}/judged")
    alike = F.col("n_variants").isNull()
    accepted = good.join(repeated, rules.key, "left_anti").select(columns).unionByName(
        variants.where(alike).select(columns))
    extra = (variants.withColumn("reason", F.when(alike, "repeated_row").otherwise("conflicting_key"))
             .withColumn("left", F.when(alike, F.col("n_rows") - 1).otherwise(F.col("n_rows"))).where(F.col("left") > 0))
    return accepted, bad.unionByName(_repeat(extra, "left").select(*columns, "reason"))


def _repeat(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says."""
    size, start = F.lit(COPIES_PER_CHUNK), F.col("start")
    chunks = rows.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, size.cast("long"))))
    return (chunks.hint("rebalance")
            .withColumn("copy", F.explode(F.sequence(start, F.least(start + size, F.col(times)) - 1))))


def quarantine_raw_rows(spark: SparkSession, raw_root: str, dest: str,
                        as_of: str | dt.date | None = None) -> DataFrame:
    """Split the raw tables and build all marts from the accepted rows.

    Stores the accepted rows as a raw area below ``<dest>/accepted``, the
    rejected ones with their reason below ``<dest>/rejected``, and the marts
    below ``<dest>/marts``. Raises before anything is written when a raw table
    lacks a column that staging reads. Returns ``table_name, reason,
    row_count`` for every reason that occurs, ``accepted`` included.
    """
    counts = []
    for name, rows in require_columns(spark, raw_root).items():
        parts = dict(zip(("accepted", "rejected"), split_rows(rows, table_rules(name)), strict=True))
        for part, df in parts.items():
            df.write.mode("overwrite").parquet(table_path(f"{dest}/{part}", name))
        stored = {part: spark.read.schema(df.schema).parquet(table_path(f"{dest}/{part}", name)) for part, df in parts.items()}
        reasons = stored["accepted"].select(F.lit("accepted").alias("reason")).union(stored["rejected"].select("reason"))
        counts.append(reasons.groupBy("reason").agg(F.count("*").alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "reason", "row_count"))
    build_marts(spark, f"{dest}/accepted", f"{dest}/marts", as_of)
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB) over tables named as the raw tables.

def quarantine_sql() -> str:
    """Rows per table and reason."""
    parts = []
    for table in REQUIRED_COLUMNS:
        rules = table_rules(table)
        cases = [(" OR ".join(f"{c} IS NULL" for c in rules.filled), "missing_value"),
                 (" OR ".join(f"{c} NOT IN {v}" for c, v in rules.accepted.items()), "bad_value"),
                 (" OR ".join(f"({c} IS NOT NULL AND {duck_timestamp(c).replace('strptime', 'try_strptime')} IS NULL)"
                              for c in rules.times), "bad_timestamp")]
        reason = "".join(f" WHEN {test} THEN '{name}'" for test, name in cases if test)
        judged = f"(SELECT *, CASE WHEN false THEN ''{reason} END AS reason FROM {table})"
        if rules.key:
            variants = f"(SELECT * EXCLUDE reason, count(*) AS n FROM {judged} WHERE reason IS NULL GROUP BY ALL)"
            keyed = f"(SELECT n, count(*) OVER (PARTITION BY {rules.key}) AS v FROM {variants})"
            judged = (f"(SELECT reason, 1 AS n FROM {judged} WHERE reason IS NOT NULL "
                      f"UNION ALL SELECT 'conflicting_key', n FROM {keyed} WHERE v > 1 "
                      f"UNION ALL SELECT 'repeated_row', n - 1 FROM {keyed} WHERE v = 1 AND n > 1 "
                      f"UNION ALL SELECT 'accepted', 1 FROM {keyed} WHERE v = 1)")
        else:
            judged = f"(SELECT coalesce(reason, 'accepted') AS reason, 1 AS n FROM {judged})"
        parts.append(f"SELECT '{table}' AS table_name, reason, CAST(sum(n) AS BIGINT) AS row_count FROM {judged} GROUP BY reason")
    return " UNION ALL ".join(parts)
