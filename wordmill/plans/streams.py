"""The streaming jobs over the given tables, each run over the input available now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.names import name_table
from wordmill.session import table_path, work_path
from wordmill.sources.tables import read_table
from wordmill.sources.topic import TopicSource
from wordmill.streaming import jobs

REVIEWS = "reviews.raw"
POSTS = "posts.raw"


def topic(data_dir: str, topics: list[str] | None = None) -> TopicSource:
    return TopicSource(path=table_path(data_dir, "topic_records"), topics=topics or [])


def stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_sentiment(spark, topic(data_dir, [REVIEWS]), read_table(spark, data_dir, "lexicon"),
                                 work_path(spark, "stream-sentiment"))


def stream_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_entities(spark, topic(data_dir, [POSTS]), read_table(spark, data_dir, "gazetteer"),
                                work_path(spark, "stream-entities"))


def link_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every name in the topic stream to an entity of the catalogue: of namesakes the most used, then the smallest id."""
    entry = F.struct((-F.col("uses")).alias("rank"), "entity_id", "type")
    path = work_path(spark, "link-entities")
    name_table(read_table(spark, data_dir, "entity_names"), "name", entry).write.parquet(path + "/names")
    links = jobs.stream_name_links(spark, topic(data_dir), spark.read.parquet(path + "/names"), path)
    return links.select("id", "mention_idx", "mention", "entry.entity_id", "entry.type")


def stream_timed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_timed_append(spark, topic(data_dir), work_path(spark, "stream-timed-append"))


def topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.topic_landing(spark, topic(data_dir), work_path(spark, "topic-landing"))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_word_count(spark, topic(data_dir), work_path(spark, "stream-word-count"))


def stream_sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stream_sentiment_by_hour(spark, topic(data_dir, [REVIEWS]), read_table(spark, data_dir, "lexicon"),
                                         work_path(spark, "stream-sentiment-hourly"))
