"""Jobs over payload columns: lines, JSON objects, CSV lines and gzip bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.payloads import csv_parsed, gunzip_text, json_object_fields
from wordmill.functions.text import nonempty_lines
from wordmill.sources.json_schema import infer_fields
from wordmill.sources.tables import read_table


def payloads(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "payloads")
    return df.where(F.col("kind") == kind) if kind else df


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = payloads(spark, data_dir, "lines")
    out = df.select("payload_id", F.posexplode(nonempty_lines(F.col("payload"))).alias("line_no", "line"))
    return out.select("payload_id", F.col("line_no").cast("int"), "line")


def json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    df = payloads(spark, data_dir, "json").select("payload_id", json_object_fields(F.col("payload")).alias("fields"))
    return df.withColumn("malformed", F.col("fields").isNull())


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types of the mail export's lines and of the JSON payloads: (source, field, type, filled)."""
    lines = read_table(spark, data_dir, "mail_export").select(F.lit("mail_export").alias("table"), F.col("line").alias("text"))
    texts = payloads(spark, data_dir, "json").select(F.lit("payloads").alias("table"), F.col("payload").alias("text"))
    return infer_fields(lines.union(texts), "text", F.col("table"))


def csv_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    df = payloads(spark, data_dir, "csv")
    return df.select("payload_id", csv_parsed(F.col("payload")).alias("parsed")).select("payload_id", "parsed.*")


def gunzip_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    df = payloads(spark, data_dir).where(F.col("packed").isNotNull()).select("payload_id", "packed")
    text = gunzip_text(F.col("packed"))
    return df.select("payload_id", text.alias("text")).withColumn("corrupt", F.col("text").isNull())


# DuckDB SQL over the payloads table stating what explode_lines returns.
EXPLODE_LINES_SQL = """
WITH p AS (
  SELECT payload_id, list_filter(regexp_split_to_array(payload, '[\\n\\r\\f]'), lambda x: x <> '') AS lines
  FROM payloads WHERE kind = 'lines' AND payload IS NOT NULL)
SELECT payload_id, CAST(unnest(generate_series(0, len(lines) - 1)) AS INTEGER) AS line_no, unnest(lines) AS line
FROM p
"""
