"""A history of order statuses, built from extracts that each show only the latest status.

The history is stored as versions, one partition per extract, holding only the
orders that are new in it or have changed. Merging an extract therefore writes
its own partition and no other, and the end of a version is the start of the
order's next one, worked out on reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import partition_values

VERSIONS = "order_id string, order_status string, valid_from date"


def _day(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def merge_extract(extract: DataFrame, table: str, day: str | dt.date) -> None:
    """Merge an extract of ``day`` (order_id, order_status; one row per order) into the history at ``table``.

    An order gets a new version when it is new or its status differs from its
    current version, NULL being a status like others. Orders missing from the
    extract keep their version. Merging an extract again replaces its
    partition by the same rows. Extracts must come in date order: a day before
    the latest merged one raises unless it was merged before.
    """
    spark, day = extract.sparkSession, _day(day)
    merged = [_day(v) for v in partition_values(spark, table, "valid_from")]
    if merged and day < max(merged) and day not in merged:
        raise ValueError(f"the extract of {max(merged)} is merged already, so that of {day} comes too late")
    changed = extract.select("order_id", "order_status").where("order_id is not null")
    if any(d < day for d in merged):
        latest = (_versions(spark, table).where(F.col("valid_from") < F.lit(day)).groupBy("order_id")
                  .agg(F.max(F.struct("valid_from", "order_status")).alias("latest")))
        changed = (changed.join(latest, "order_id", "left")
                   .where(F.col("latest").isNull() | ~F.col("order_status").eqNullSafe(F.col("latest.order_status")))
                   .drop("latest"))
    changed.write.mode("overwrite").parquet(f"{table}/valid_from={day}")


def _versions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(VERSIONS).parquet(table)


def order_status_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per version: order_id, order_status, valid_from, and valid_to, which is NULL for the current one."""
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return _versions(spark, table).withColumn("valid_to", following)


def status_at(spark: SparkSession, table: str, day: str | dt.date) -> DataFrame:
    """The status that each order had by the extracts up to ``day``: order_id, order_status."""
    known = _versions(spark, table).where(F.col("valid_from") <= F.lit(_day(day)))
    latest = known.groupBy("order_id").agg(F.max(F.struct("valid_from", "order_status")).alias("latest"))
    return latest.select("order_id", "latest.order_status")
