"""File and table sinks: text lines, CSV, gzip-compressed JSON lines, managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wordmill.sources.json_schema import read_json_lines
from wordmill.sources.tables import CSV_OPTIONS, CSV_WRITE_OPTIONS

# Timestamps are written with microseconds so they read back unchanged.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_text_lines(lines: DataFrame, path: str) -> None:
    """One ``value`` string per line, LF-terminated."""
    lines.write.mode("error").option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines split at LF only, so a CR inside a line is kept."""
    return spark.read.option("lineSep", "\n").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; quoting and escaping survive multi-line text, nothing is trimmed."""
    df.write.mode("error").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def write_gzip_json(df: DataFrame, path: str) -> None:
    """JSON lines, every data file gzip-compressed."""
    df.write.mode("error").options(**JSON_OPTIONS).option("compression", "gzip").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines as typed rows; without a schema it is inferred from all lines, and lines that are no object are left out."""
    if schema is None:
        return read_json_lines(read_text_lines(spark, path))
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)


def table_append(df: DataFrame, name: str, path: str) -> None:
    """Append to an external Parquet table without erasing it.

    The table is registered over its folder before the first append, because appending
    through ``saveAsTable`` to a table the catalog does not know replaces the folder."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.limit(0).write.mode("append").parquet(path)
        spark.catalog.createTable(name, path=path, source="parquet")
    df.write.mode("append").insertInto(name)


def table_overwrite(df: DataFrame, name: str) -> None:
    """Replace a managed table's content."""
    df.write.mode("overwrite").saveAsTable(name)


def table_insert(df: DataFrame, name: str) -> None:
    """Insert rows into an existing table by column position."""
    df.write.insertInto(name)
