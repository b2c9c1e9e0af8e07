"""Streaming over click events, which are sent again at times and may arrive late by any amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from orderlens.schemas import RAW_SCHEMAS
from orderlens.sources.tables import clustered_by, partition_values

EVENTS = StructType([*RAW_SCHEMAS["site_events"], StructField("event_day", DateType())])


def add_new_events(batch: DataFrame, table: str) -> None:
    """Add to ``table`` the events of ``batch`` whose event_id it does not hold yet.

    The table is stored by event day. Copies of an event have the same time,
    so only the ids of the days in the batch are read, whatever the age of the
    table. Events without an id can't be told apart and are left out.
    """
    spark = batch.sparkSession
    events = batch.where("event_id is not null").withColumn("event_day", F.col("event_ts").cast("date"))
    events = events.dropDuplicates(["event_id"]).persist()
    try:
        days = [row.event_day for row in events.select("event_day").distinct().collect()]
        if partition_values(spark, table, "event_day"):
            stored = read_events(spark, table).where(F.col("event_day").isin(days) | F.col("event_day").isNull())
            new = events.join(stored.select("event_id"), "event_id", "left_anti")
        else:
            new = events
        clustered_by(new, "event_day").write.mode("append").partitionBy("event_day").parquet(table)
    finally:
        events.unpersist()


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The stored events."""
    return spark.read.schema(EVENTS).parquet(table)


def stream_site_events(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Store every event of the files landing in ``landing`` exactly once in ``table``.

    Streaming state would have to hold every id ever seen to drop copies of
    any age; the stored table does that instead. The checkpoint records which
    files were read. A batch that is run again after a failure finds what it
    had stored before and adds the rest.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["site_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(landing).writeStream.foreachBatch(lambda batch, _: add_new_events(batch, table))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
