"""Hourly traffic labels, in batch and as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.session import table_path, work_path
from wordmill.sources.tables import read_table

MEASURES = ["Users", "PagesViews", "Bounces", "Clicks"]


def label_hours(df: DataFrame) -> DataFrame:
    """Per eventId = Date concatenated with H (as written): label = 1 when any transaction
    happened, and the sums of the other measures. Works on a batch or a streaming frame."""
    return df.groupBy(F.concat("Date", "H").alias("eventId")).agg(
        F.when(F.sum("Trans") > 0, 1).otherwise(0).alias("label"),
        *[F.sum(m).cast("long").alias(m) for m in MEASURES])


def hourly_traffic_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_hours(read_table(spark, data_dir, "hourly_traffic"))


def hourly_traffic_label_stream(spark: SparkSession, data_dir: str, out_path: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """The same labels over the table read as a stream: a stateful aggregation in complete
    mode with its own checkpoint; every micro-batch replaces the output folder's snapshot
    for its batch, and the result is the last snapshot."""
    from wordmill.streaming.runner import run_complete_to_folder
    from wordmill.sources.topic import stream_glob

    schema = read_table(spark, data_dir, "hourly_traffic").schema
    stream = spark.readStream.schema(schema).parquet(stream_glob(table_path(data_dir, "hourly_traffic")))
    out_path = out_path or work_path(spark, "hourly-labels")
    return run_complete_to_folder(label_hours(stream), "hourly_traffic_label", out_path,
                                  checkpoint or out_path + "-checkpoint")


# DuckDB SQL over the hourly_traffic table stating what hourly_traffic_label returns.
HOURLY_TRAFFIC_LABEL_SQL = """
SELECT "Date" || "H" AS eventId,
       CASE WHEN sum(Trans) > 0 THEN 1 ELSE 0 END AS label,
       CAST(sum(Users) AS BIGINT) AS Users,
       CAST(sum(PagesViews) AS BIGINT) AS PagesViews,
       CAST(sum(Bounces) AS BIGINT) AS Bounces,
       CAST(sum(Clicks) AS BIGINT) AS Clicks
FROM hourly_traffic
GROUP BY "Date" || "H"
"""
