"""Weekly and monthly active users from daily summaries.

Each day's users are stored as a sketch of a few kilobytes. Sketches can be
merged, and merging one twice changes nothing, so weeks and months are put
together from them and new events never make old ones be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.tables import clustered_by, partition_values

SUMMARIES = "users binary, event_day date"
# Sketches of 2^14 registers are off by less than 1% in most cases.
REGISTERS_LOG2 = 14


def summarize_days(events: DataFrame, table: str) -> None:
    """Merge ``events`` (event_ts, user_id) into the summaries of their days at ``table``.

    Events may be new, late or sent again. A day without known users gets an
    empty summary.
    """
    spark = events.sparkSession
    fresh = (events.where("event_ts is not null").groupBy(F.col("event_ts").cast("date").alias("event_day"))
             .agg(F.hll_sketch_agg("user_id", F.lit(REGISTERS_LOG2)).alias("users")).select("users", "event_day"))
    if partition_values(spark, table, "event_day"):
        days = events.select(F.col("event_ts").cast("date").alias("event_day")).distinct()
        stored = _summaries(spark, table).join(days, "event_day", "left_semi").select("users", "event_day")
        fresh = fresh.union(stored).groupBy("event_day").agg(F.hll_union_agg("users").alias("users"))
    (clustered_by(fresh, "event_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_day").parquet(table))


def _summaries(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(table)


def active_users_by_period(spark: SparkSession, table: str) -> DataFrame:
    """Users per week (from Monday) and month, estimated from the stored summaries: period_type, period_start, approx_users."""
    periods = F.explode(F.array(*(F.struct(F.lit(unit).alias("period_type"), F.trunc("event_day", unit).alias("period_start"))
                                  for unit in ("week", "month"))))
    return (_summaries(spark, table).select("users", periods.alias("p")).groupBy("p.period_type", "p.period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_users")))
