"""Message-topic records, in batch or as a stream.

A topic is read either from a Kafka cluster (``kafka`` format, Spark's Kafka schema) or
from Parquet files holding records of that same schema, which is how topics are exported,
replayed and tested offline. Either way the result has the columns ``key, value, topic,
partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import decode_utf8
from wordmill.sources.tables import TOPIC_SCHEMA, dedupe

RECORD_KEYS = ["topic", "partition", "offset"]


@dataclass
class TopicSource:
    """Where topic records come from.

    ``path`` is a Parquet folder, file or glob of exported records; otherwise
    ``servers`` and ``topics`` name a Kafka cluster and its topics. ``options`` are passed
    to the Kafka reader (security, limits per trigger, ...).
    """

    path: str | None = None
    servers: str | None = None
    topics: list[str] = field(default_factory=list)
    starting_offsets: str = "earliest"
    max_files_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _kafka(self, reader):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.servers) \
            .option("subscribe", ",".join(self.topics)).option("startingOffsets", self.starting_offsets)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())

    def read(self, spark: SparkSession) -> DataFrame:
        """All records from the earliest offset (batch)."""
        if self.path is None:
            return self._kafka(spark.read)
        df = spark.read.schema(TOPIC_SCHEMA).parquet(self.path)
        return df.where(F.col("topic").isin(self.topics)) if self.topics else df

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The records as an unbounded stream; a checkpoint records how far it has read."""
        if self.path is None:
            return self._kafka(spark.readStream)
        reader = spark.readStream.schema(TOPIC_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        df = reader.parquet(stream_glob(self.path))
        return df.where(F.col("topic").isin(self.topics)) if self.topics else df


def stream_glob(path: str) -> str:
    """``path`` as a pattern that matches it alone: the file stream source takes a single file only
    through a pattern, and a folder either way. So no file system needs to be asked which it is."""
    path = path.rstrip("/")
    return path if path.endswith(("]", "*", "}")) else f"{path[:-1]}[{path[-1]}]"


def record_id(df: DataFrame) -> DataFrame:
    """Add ``id`` = topic:partition:offset, stable across runs, partitionings and restarts."""
    return df.withColumn("id", F.concat_ws(":", "topic", F.col("partition").cast("string"), F.col("offset").cast("string")))


def random_record_id(df: DataFrame, seed: int, size: int = 64899) -> DataFrame:
    """Add ``random_id`` in [0, size): a seeded random number per record, not unique."""
    return df.withColumn("random_id", F.floor(F.rand(seed) * size).cast("long"))


def decoded(df: DataFrame) -> DataFrame:
    """Add ``text``: the value as UTF-8 with invalid sequences replaced; null stays null."""
    return df.withColumn("text", decode_utf8(F.col("value")))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated records are identical copies."""
    return dedupe(df, RECORD_KEYS)


def topic_texts(df: DataFrame) -> DataFrame:
    """Distinct records with ``id`` and decoded ``text``."""
    return decoded(record_id(distinct_records(df)))
