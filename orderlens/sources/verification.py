"""Row-by-row proof that copied tables equal their sources."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import read_table, table_path


def row_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Distinct rows that one side holds more often: the source's columns, ``_side`` and ``_rows``.

    ``_side`` is 'missing' for rows the copy lacks and 'extra' for rows only it
    has, ``_rows`` how many of them. Text is compared exactly, numbers by value
    and NULL equals NULL. Both sides meet in one grouping that is counted
    within each task first, so a row repeated very often costs no more than
    others.
    """
    columns = [F.col(f"`{c}`") for c in source.columns]
    both = (source.withColumn("_balance", F.lit(1)).unionByName(copy.select(*columns).withColumn("_balance", F.lit(-1)))
            .groupBy(*columns).agg(F.sum("_balance").alias("_balance")))
    side = F.when(F.col("_balance") > 0, "missing").otherwise("extra")
    return both.where("_balance != 0").select("*", side.alias("_side"), F.abs("_balance").alias("_rows")).drop("_balance")


def verify_copy(spark: SparkSession, source_root: str, copy_root: str, dest: str, tables: Iterable[str]) -> DataFrame:
    """Compare each table below ``copy_root`` with its source; keep the rows that differ below ``dest``.

    Returns table_name, source_rows, copy_rows, missing_rows, extra_rows and
    passed. ``<dest>/<table>.parquet`` holds what ``row_differences`` finds; it
    is empty for a faithful copy.
    """
    sizes = []
    for name in tables:
        source, copy = (read_table(spark, root, name) for root in (source_root, copy_root))
        row_differences(source, copy).write.mode("overwrite").parquet(table_path(dest, name))
        stored = spark.read.parquet(table_path(dest, name))
        counts = {"source_rows": source.agg(F.count("*").alias("n")), "copy_rows": copy.agg(F.count("*").alias("n"))}
        counts |= {f"{side}_rows": stored.where(F.col("_side") == side).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n"))
                   for side in ("missing", "extra")}
        sizes += [n.select(F.lit(name).alias("table_name"), F.lit(measure).alias("measure"), "n")
                  for measure, n in counts.items()]
    measures = ("source_rows", "copy_rows", "missing_rows", "extra_rows")
    return (reduce(DataFrame.unionByName, sizes).groupBy("table_name")
            .agg(*(F.sum(F.when(F.col("measure") == m, F.col("n"))).alias(m) for m in measures))
            .withColumn("passed", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)))


def verify_copy_sql(copies: dict[str, str]) -> str:
    """Reference SQL; ``copies`` gives the query that reads each table's copy."""
    return " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, CAST(coalesce(sum(s), 0) AS BIGINT) AS source_rows, CAST(coalesce(sum(c), 0) AS BIGINT) AS copy_rows,
       CAST(coalesce(sum(greatest(s - c, 0)), 0) AS BIGINT) AS missing_rows,
       CAST(coalesce(sum(greatest(c - s, 0)), 0) AS BIGINT) AS extra_rows, coalesce(bool_and(s = c), true) AS passed
FROM (SELECT count(*) FILTER (side = 0) AS s, count(*) FILTER (side = 1) AS c
      FROM (SELECT t AS r, 0 AS side FROM {name} t UNION ALL SELECT t, 1 FROM ({copy}) t) GROUP BY r)""" for name, copy in copies.items())
