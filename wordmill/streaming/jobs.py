"""The streaming jobs: topic sentiment and entities, the enriched post store, timed
appends, running word counts, hourly sentiment, exactly-once landing and trained scoring.

Each job reads its input as a stream, applies the same annotation stages as the batch jobs
(they keep one row per record and never shuffle), and writes through ``foreachBatch`` into
an idempotent sink with its own checkpoint. The functions return the sink's content after
the input available now has been processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.functions.text import is_blank
from wordmill.operators.annotation import DocumentAssembler, Finisher, SentenceDetector, Tokenizer
from wordmill.operators.entities import EntityChunker, EntityTaggerModel
from wordmill.operators.names import link_names
from wordmill.operators.sentiment import LexiconSentimentModel
from wordmill.sinks.keyed_store import KeyedStore
from wordmill.sources.tables import dedupe, work_partitions
from wordmill.sources.topic import RECORD_KEYS, TopicSource, decoded, record_id
from wordmill.streaming import runner
from wordmill.streaming.landing import land_batch

POSTS_SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("text", T.StringType())])


def _base() -> list:
    return [DocumentAssembler(), SentenceDetector(), Tokenizer()]


def _topic_texts(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Decoded records with ids, hash-partitioned on the record identity.

    A topic partition holds every record of its message keys, so one hot key makes one
    task do a large share of the annotation work; spreading records by (topic, partition,
    offset) balances the CPU-heavy stages whatever the key distribution."""
    spread = source.read_stream(spark).repartition(work_partitions(spark), *RECORD_KEYS)
    return decoded(record_id(spread))


def stream_sentiment(spark: SparkSession, source: TopicSource, lexicon: DataFrame, out_path: str,
                     show: bool = True) -> DataFrame:
    """Sentence sentiment labels per record: (id, text, result), upserted by id."""
    chain = PipelineModel(_base() + [LexiconSentimentModel.from_lexicon(lexicon)])
    scored = chain.transform(_topic_texts(spark, source)).select("id", "text", F.col("sentiment.result").alias("result"))
    store = KeyedStore(spark, out_path + "/store", ["id"])
    sinks = [store.upsert] + ([runner.show_batch()] if show else [])
    runner.run(scored, "stream_sentiment", out_path + "/checkpoint", runner.fan_out(*sinks))
    return store.read().select("id", "text", "result")


def stream_entities(spark: SparkSession, source: TopicSource, gazetteer: DataFrame, out_path: str,
                    show: bool = True) -> DataFrame:
    """Entities per record: (id, text, result = entity texts, entity_types), upserted by id."""
    chain = PipelineModel(_base() + [EntityTaggerModel.from_gazetteer(gazetteer), EntityChunker()])
    found = chain.transform(_topic_texts(spark, source)).select(
        "id", "text", F.col("entities.result").alias("result"),
        F.transform("entities", lambda e: e["metadata"]["entity"]).alias("entity_types"))
    store = KeyedStore(spark, out_path + "/store", ["id"])
    sinks = [store.upsert] + ([runner.show_batch()] if show else [])
    runner.run(found, "stream_entities", out_path + "/checkpoint", runner.fan_out(*sinks))
    return store.read().select("id", "text", "result", "entity_types")


def stream_name_links(spark: SparkSession, source: TopicSource, table: DataFrame, out_path: str) -> DataFrame:
    """Names of a catalogue in each record: (id, mention_idx, mention, entry). ``table`` comes from ``name_table``."""
    base = PipelineModel(_base())

    def link(batch: DataFrame, batch_id: int) -> None:
        texts = base.transform(dedupe(batch, ["id"]))
        runner.batch_folders(out_path + "/links")(link_names(texts, "id", table), batch_id)

    texts = decoded(record_id(source.read_stream(spark))).select("id", "text")
    runner.run(texts, "stream_name_links", out_path + "/checkpoint", link)
    links = spark.read.parquet(out_path + "/links")
    return links.dropDuplicates(["id", "mention_idx"]).drop("batch")  # a record may come again in a later batch


def enrich_chain(lexicon: DataFrame, gazetteer: DataFrame) -> PipelineModel:
    """Sentences and tokens once, then sentence sentiment and entities, then finished arrays."""
    return PipelineModel(_base() + [
        LexiconSentimentModel.from_lexicon(lexicon),
        EntityTaggerModel.from_gazetteer(gazetteer), EntityChunker(),
        Finisher(inputCols=["sentiment", "entities"]),
    ])


def stream_enrich_store(spark: SparkSession, drop_folder: str, lexicon: DataFrame, gazetteer: DataFrame,
                        out_path: str, bytes_per_trigger: int = 1 << 30, show: bool = True) -> DataFrame:
    """Stream CSV drop files (header id,text; quoted multi-line cells) into the post store.

    Each micro-batch is computed once, persisted, upserted by id into the keyed store,
    shown, and released. Rows without an id go to a quarantine folder. Within and across
    batches the row from the file that landed last wins (file modification time). A
    micro-batch takes files by their bytes, as each has a fixed cost and drop files are small."""
    from wordmill.sources.tables import CSV_OPTIONS

    stream = spark.readStream.schema(POSTS_SCHEMA).options(**CSV_OPTIONS) \
        .option("maxBytesPerTrigger", str(bytes_per_trigger)).csv(drop_folder)
    stream = stream.select("id", "text", F.col("_metadata.file_modification_time").alias("landed"),
                           F.col("_metadata.file_name").alias("file")).repartition(work_partitions(spark), "id")
    enriched = enrich_chain(lexicon, gazetteer).transform(stream).select(
        "id", "text", "finished_sentiment", "finished_entities", "landed", "file")
    store = KeyedStore(spark, out_path + "/store", ["id"], ["landed", "file"])

    def store_rows(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(~is_blank(F.col("id")))
        ranked = valid.groupBy("id").agg(F.max(F.struct("landed", "file", "text", "finished_sentiment",
                                                        "finished_entities")).alias("r"))
        store.upsert(ranked.select("id", "r.*"), batch_id)

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.where(is_blank(F.col("id"))).select("id", "text", "file") \
            .write.mode("overwrite").parquet(f"{out_path}/quarantine/batch={batch_id}")

    sinks = [store_rows, quarantine] + ([runner.show_batch()] if show else [])
    runner.run(enriched, "stream_enrich_store", out_path + "/checkpoint", runner.fan_out(*sinks))
    return store.read().select("id", "text", "finished_sentiment", "finished_entities")


def stream_timed_append(spark: SparkSession, source: TopicSource, out_path: str,
                        interval: str = "5 seconds") -> DataFrame:
    """A named append-mode query firing every ``interval`` that lands decoded records
    (id, topic, partition, offset, timestamp, text) in a folder, each record once."""
    rows = _topic_texts(spark, source).select(
        "id", "topic", "partition", "offset", "timestamp", "text",
        F.to_date(F.col("timestamp")).alias("event_date"))
    folder = out_path + "/records"
    runner.run(rows, "stream_timed_append", out_path + "/checkpoint",
               lambda batch, _id: land_batch(spark, batch, folder), output_mode="append", processing_time=interval)
    return spark.read.parquet(folder).select("id", "topic", "partition", "offset", "timestamp", "text")


def topic_landing(spark: SparkSession, source: TopicSource, out_path: str,
                  on_landed: Callable[[int, int], None] | None = None) -> DataFrame:
    """Land the topic stream exactly once in a Parquet table partitioned by event_date.

    ``on_landed`` is told how many rows each micro-batch received and landed, once they are written
    and before the batch is recorded as done."""
    rows = source.read_stream(spark).withColumn("event_date", F.to_date(F.col("timestamp")))
    table = out_path + "/table"

    def land(batch: DataFrame, batch_id: int) -> None:
        counts = land_batch(spark, batch, table)
        if on_landed:
            on_landed(*counts)

    runner.run(rows, "topic_landing", out_path + "/checkpoint", land, output_mode="append")
    return spark.read.parquet(table).select("topic", "partition", "offset", "key", "value", "timestamp",
                                            "timestampType", "event_date")


def stream_word_count(spark: SparkSession, source: TopicSource, out_path: str) -> DataFrame:
    """Running counts of lower-cased tokens per topic: a stateful aggregation in update
    mode; each batch's changed counts are upserted by (topic, word).

    Repeated records are dropped by a streaming deduplication on the record key."""
    texts = _topic_texts(spark, source).dropDuplicates(RECORD_KEYS)
    tokens = PipelineModel(_base()).transform(texts)
    words = tokens.select("topic", F.explode("token.result").alias("t")).select("topic", F.lower("t").alias("word"))
    counts = words.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("count"))
    store = KeyedStore(spark, out_path + "/store", ["topic", "word"], ["count"])
    runner.run(counts, "stream_word_count", out_path + "/checkpoint", store.upsert, output_mode="update")
    return store.read().select("topic", "word", "count")


def label_counts(labels):
    """One (sentiment, sentences) struct per distinct label of a record."""
    return F.transform(F.array_distinct(labels), lambda l: F.struct(
        l.alias("sentiment"), F.size(F.filter(labels, lambda x: x == l)).cast("long").alias("sentences")))


def stream_sentiment_by_hour(spark: SparkSession, source: TopicSource, lexicon: DataFrame, out_path: str) -> DataFrame:
    """Sentences and records per (hour of record time, sentiment label): a stateful
    aggregation over one-hour event-time windows in update mode. No watermark is set, so a
    late record still counts in its own hour; repeated records are dropped first."""
    chain = PipelineModel(_base() + [LexiconSentimentModel.from_lexicon(lexicon)])
    texts = _topic_texts(spark, source).dropDuplicates(RECORD_KEYS)
    scored = chain.transform(texts).select("timestamp", F.explode(label_counts(F.col("sentiment.result"))).alias("c"))
    hourly = scored.groupBy(F.window("timestamp", "1 hour").alias("w"), F.col("c.sentiment").alias("sentiment")) \
        .agg(F.sum("c.sentences").alias("sentences"), F.count(F.lit(1)).alias("records"))
    hourly = hourly.select(F.col("w.start").alias("hour"), "sentiment", "sentences", "records")
    store = KeyedStore(spark, out_path + "/store", ["hour", "sentiment"], ["records", "sentences"])
    runner.run(hourly, "stream_sentiment_by_hour", out_path + "/checkpoint", store.upsert, output_mode="update")
    return store.read().select("hour", "sentiment", "sentences", "records")


def stream_scores(spark: SparkSession, source: TopicSource, model_path: str, out_path: str) -> DataFrame:
    """Score a topic stream with a saved classifier chain loaded by path: (id, prediction),
    null for null or blank text."""
    model = PipelineModel.load(model_path)
    texts = _topic_texts(spark, source).select("id", "text")
    scored = model.transform(texts).select(
        "id", F.when(is_blank(F.col("text")), F.lit(None)).otherwise(F.col("predicted_label")).alias("prediction"))
    store = KeyedStore(spark, out_path + "/store", ["id"])
    runner.run(scored, "stream_trained_sentiment", out_path + "/checkpoint", store.upsert)
    return store.read().select("id", "prediction")
