"""Reading and writing tables of a table area (a folder with one Parquet
dataset per table, ``<root>/<name>.parquet``)."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan one table of an area with its declared schema (never inferred).

    Tables without a declared schema are read with the schema stored in the files.
    """
    declared = schema if schema is not None else RAW_SCHEMAS.get(name)
    reader = spark.read if declared is None else spark.read.schema(declared)
    return reader.parquet(table_path(root, name))


def stored_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Tables with the columns their files have, whatever the declared schemas say."""
    return {name: spark.read.parquet(table_path(root, name)) for name in names}


def scan_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Resolve one declared raw table by name."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"{name!r} is not a declared source table")
    return read_table(spark, root, name)


def overwrite(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces an earlier copy. Most of a table is ids in hexadecimal digits, which zstd halves."""
    return df.write.mode("overwrite").option("compression", "zstd")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query that is evaluated again on each read (a session view)."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Store a result in full, replacing any earlier copy (every partition, even
    when the session overwrites partitions dynamically), and return the stored table."""
    if partition_by is None:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    (clustered_by(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_by).parquet(path))
    stored = [f for f in df.schema if f.name != partition_by] + [df.schema[partition_by]]
    return df.sparkSession.read.schema(StructType(stored)).parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store intermediate or result tables put them below it, so every
    executor sees them and they outlive a lost executor. Only a local session
    without the setting gets a folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A local session has one machine, so a local folder is shared by all tasks.
        configured = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder, one per run."""
    return f"{work_dir(spark)}/orderlens/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Hand rows to Python in batches of about ``size`` while the block runs.

    By default a batch of long texts or arrays may take 64 MB. Each running
    task holds it several times: as columns and as a message in the executor,
    and again as columns and objects in Python.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables present in an area (folders or files named ``<name>.parquet``)."""
    return sorted(name[: -len(".parquet")] for name, _ in _fs_listing(spark, root)
                  if name.endswith(".parquet") and not name.startswith(("_", ".")))


def clustered_by(df: DataFrame, column: str) -> DataFrame:
    """Bring the rows of a storage partition together before a partitioned write.

    The input is read once. Adaptive execution then joins small partitions and
    splits large ones, so a busy day is still written by several tasks.
    """
    return df.hint("rebalance", column)


def _fs_listing(spark: SparkSession, root: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly below ``root``; empty when absent."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return [(st.getPath().getName(), st.isDirectory()) for st in fs.listStatus(path)]


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values (as text) of the ``column=value`` partition folders of a table."""
    prefix = f"{column}="
    return [name[len(prefix):] for name, is_dir in _fs_listing(spark, path)
            if is_dir and name.startswith(prefix)]


def replace_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions ``column = v`` of the table at ``path`` for every
    ``v`` in ``values`` with the rows of ``df`` (which must hold only those values).

    Partitions that receive rows are replaced by a dynamic partition overwrite,
    leaving all others untouched. A listed partition that receives no rows is
    emptied with a static ``INSERT OVERWRITE`` of that one partition through a
    short-lived catalog entry for the table, so it ends with no partition.
    """
    spark = df.sparkSession
    existing = set(partition_values(spark, path, column))
    stale = [v for v in values if str(v) in existing]
    rows, seen = clustered_by(df, column), Observation()
    if stale:
        # Noted while the rows are written, so that they are neither kept nor computed again to see which values they hold.
        rows = rows.observe(seen, F.collect_set(column).alias("values"))
    overwrite(rows).option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    present = {str(v) for v in seen.get["values"]} if stale else set()
    empty = [v for v in stale if str(v) not in present]
    if not empty:
        return
    name = f"orderlens_partitions_{uuid.uuid4().hex[:12]}"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                          for f in df.schema.fields if f.name != column)
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for v in empty:
            literal = f"DATE '{v.isoformat()}'" if hasattr(v, "isoformat") else repr(v)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {literal}) "
                      f"SELECT {data_cols} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
