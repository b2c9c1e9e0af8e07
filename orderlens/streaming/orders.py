"""Streaming over order files as they land in a folder.

Both jobs keep their progress in a checkpoint folder, so a stopped job
restarts where it left off: every landed file is read exactly once. They run
with ``trigger(availableNow=True)``, which processes what has landed and then
stops; run them on a schedule or switch to a processing-time trigger to keep
them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.marts import daily_operations_metrics
from orderlens.operators.staging import stg_orders
from orderlens.schemas import RAW_SCHEMAS


def _order_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def stream_load_orders(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Append the rows of each order file landing in ``landing`` to the raw
    order table at ``table``, unchanged and with the declared raw schema.

    The file sink records committed batches beside the table, and the
    checkpoint records which files were read, so no file is loaded twice or
    skipped across restarts.
    """
    query = (_order_stream(spark, landing, files_per_batch).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(table))
    query.awaitTermination()


def stream_daily_operations(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            files_per_batch: int | None = None) -> None:
    """Keep the daily operations table at ``table`` current from order files
    landing in ``landing``.

    Orders are staged as in the batch view and counted per purchase day in
    streaming state (one row per day, so no watermark is needed and late
    orders update their own day). Every micro-batch replaces the stored table
    with the complete result; a batch that is re-run after a failure writes
    the same rows again.
    """
    daily = daily_operations_metrics(stg_orders(_order_stream(spark, landing, files_per_batch)))

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (daily.writeStream.outputMode("complete").foreachBatch(replace_table)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
