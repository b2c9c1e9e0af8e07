"""Copying source tables into the raw area, and CSV export and import."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from orderlens.schemas import RAW_SCHEMAS, SOURCE_TABLES
from orderlens.sources.tables import read_table, table_path


def _counts(spark: SparkSession, tables: dict[str, DataFrame], label: str = "row_count") -> DataFrame:
    """One row per table with its row count, computed in a single job."""
    parts = [df.agg(F.count(F.lit(1)).alias(label)).select(F.lit(name).alias("table_name"), label)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def read_source(spark: SparkSession, source_root: str, name: str, source_format: str = "parquet") -> DataFrame:
    """One source table with its declared schema: ``<root>/<name>.parquet``, or
    ``<root>/<name>.csv`` (files with a header) for CSV exports."""
    if source_format == "parquet":
        return read_table(spark, source_root, name)
    if source_format == "csv":
        return read_csv(spark, f"{source_root.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name])
    raise ValueError(f"unsupported source format {source_format!r}")


def load_raw(spark: SparkSession, source_root: str, dest: str,
             tables: list[str] | None = None, verify: bool = True, source_format: str = "parquet") -> DataFrame:
    """Copy source tables unchanged into the raw area ``dest``.

    Each table is read with its declared schema (from Parquet, or from CSV
    exports with a header) and written under the same name as Parquet,
    replacing an earlier copy (a rerun never appends). Values are not trimmed,
    cast, de-duplicated or filtered. With ``verify`` the load then checks that
    every table exists and that row counts match the source, and raises
    otherwise. Returns ``table_name, row_count`` of the stored tables.
    """
    names = list(tables or SOURCE_TABLES)
    for name in names:
        read_source(spark, source_root, name, source_format).write.mode("overwrite").parquet(
            table_path(dest, name))
    stored = {name: read_table(spark, dest, name) for name in names}
    result = _counts(spark, stored)
    if verify:
        from orderlens.operators.quality import check_row_count_parity, check_tables_exist

        missing = [r.table_name for r in check_tables_exist(spark, dest, names).collect()]
        if missing:
            raise RuntimeError(f"raw tables missing after load: {missing}")
        parity = reduce(DataFrame.unionByName, [
            check_row_count_parity(read_source(spark, source_root, n, source_format), stored[n])
            .select(F.lit(n).alias("table_name"), "source_rows", "target_rows", "passed")
            for n in names])
        failed = parity.where(~F.col("passed")).collect()
        if failed:
            raise RuntimeError(f"row counts differ after load: {failed}")
    return result


# Options that make a CSV export lossless: quotes doubled, blanks kept,
# NULL written as an unquoted empty field and an empty text as a quoted one.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV files with a header row, replacing an earlier export."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


# The parser reports a quoted empty field as this text, so that it stays
# apart from an unquoted empty field (NULL); it becomes '' again on read.
_EMPTY_TEXT = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header using a declared schema; NULL and '' stay apart."""
    df = spark.read.schema(schema).options(**_CSV_READ).option("emptyValue", _EMPTY_TEXT).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and read it back with its own schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
