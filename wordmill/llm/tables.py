"""Shared table helpers of the training-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.session import ship_package, table_path, work_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table; the package is shipped so that Python workers can import it."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read instead of a recomputation, and
    several later steps share one computation.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
