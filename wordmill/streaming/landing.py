"""Exactly-once landing of topic records into a Parquet table partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordmill.sources.topic import RECORD_KEYS


def land_batch(spark: SparkSession, batch: DataFrame, path: str, partition_col: str = "event_date") -> tuple[int, int]:
    """Append the records of a micro-batch that the table does not hold yet.

    Records are deduplicated within the batch and anti-joined with the stored keys of the
    same partitions only (partition pruning on ``partition_col`` and row-group skipping on
    the offset range), so a replayed batch or a re-exported record lands nothing new.

    Returns how many rows the batch held and how many of them the table gained."""
    bounds = batch.agg(F.count("*").alias("rows"), F.collect_set(partition_col).alias("p"), F.min("offset").alias("lo")).first()
    fresh = batch.dropDuplicates(RECORD_KEYS)
    try:
        stored = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            stored = None
        else:
            raise
    if stored is not None:
        if not bounds["p"]:
            return bounds["rows"], 0
        keys = stored.where(F.col(partition_col).isin(list(bounds["p"])) & (F.col("offset") >= bounds["lo"])) \
            .select(*RECORD_KEYS)
        fresh = fresh.join(keys, RECORD_KEYS, "left_anti")
    landed = Observation()
    fresh.observe(landed, F.count("*").alias("rows")).write.mode("append").partitionBy(partition_col).parquet(path)
    return bounds["rows"], landed.get["rows"]

