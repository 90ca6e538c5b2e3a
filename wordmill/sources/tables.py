"""Readers for the text tables: tweets, drop files, topic records, model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.session import table_path

# Columns of a tweets export; every column is a string, as in the CSV export.
TWEET_COLUMNS = ["Tweet_Id", "Tweet_text", "user_name", "created_at", "lang", "retweet_count", "label"]
TWEETS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TWEET_COLUMNS])

# Spark's schema of a message-topic record.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Options that make CSV text survive a round trip: quoted multi-line cells, doubled-quote
# escaping and no trimming. Null is written as an unquoted empty cell and empty text as "".
# On reading, an unquoted empty cell becomes the null marker below (so it reads as null)
# while a quoted empty cell stays empty text; the marker itself never occurs in text.
_CSV_COMMON = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**_CSV_COMMON, "nullValue": "", "emptyValue": '""'}
CSV_OPTIONS = {**_CSV_COMMON, "nullValue": "\u0000\u0001null", "emptyValue": ""}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_csv_strings(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header; every column a string unless a schema is declared."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def work_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy per-row work: the session's shuffle partitions, at least
    the default parallelism. Set explicitly so adaptive execution does not merge a small
    but expensive input into one task."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def dedupe(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, where rows equal in the key are identical copies.

    Hash-partitions on the key (one shuffle, sized by ``work_partitions``) and drops copies
    inside each partition; the annotation work that follows runs on those partitions.
    """
    return df.repartition(work_partitions(df.sparkSession), *keys).dropDuplicates(keys)


def distinct_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text)`` with one row per id: repeats of an id are identical copies."""
    return dedupe(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), ["id"])


def tweet_texts(tweets: DataFrame) -> DataFrame:
    """One ``(id, text)`` row per distinct Tweet_Id."""
    return distinct_texts(tweets.where(F.col("Tweet_Id").isNotNull()), "Tweet_Id", "Tweet_text")


def text_projection(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text)`` from any table: the central shape every annotation job starts from."""
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def sql_over_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Run ``sql`` against ``df`` registered as the temporary view ``view`` (batch or stream)."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
