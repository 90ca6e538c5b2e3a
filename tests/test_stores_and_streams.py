"""Keyed store idempotence, landing, and streams: a restart reads only new input and the
final state equals the batch result."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from wordmill.sinks.keyed_store import KeyedStore
from wordmill.sources.tables import TOPIC_SCHEMA
from wordmill.sources.topic import TopicSource
from wordmill.streaming import jobs


def test_keyed_store_upserts_and_ignores_replays(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/s"
    store = KeyedStore(spark, path, ["id"], ["at"])
    first = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "id string, at int, v string")
    store.upsert(first, 0)
    store.upsert(first, 0)
    store.upsert(spark.createDataFrame([("a", 2, "z")], "id string, at int, v string"), 1)
    assert sorted((r.id, r.v) for r in store.read().collect()) == [("a", "z"), ("b", "y")]
    assert spark.read.parquet(path).count() == 3


def records(rows):
    return pd.DataFrame(rows, columns=TOPIC_SCHEMA.fieldNames())


def test_stream_word_count_restarts_and_equals_batch(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    out = tempfile.mkdtemp(prefix="out-")
    ts = pd.Timestamp("2026-02-01 10:00:00")
    # Records made up for the test; the second file repeats one record exactly.
    part1 = [(b"k", "Big cat. big dog".encode(), "t", 0, 0, ts, 0), (None, None, "t", 0, 1, ts, 0)]
    part2 = [(b"k", "Big cat. big dog".encode(), "t", 0, 0, ts, 0), (b"k", "cat CAT".encode(), "t", 1, 5, ts, 0)]
    spark.createDataFrame(records(part1), TOPIC_SCHEMA).write.parquet(os.path.join(folder, "a"))
    source = TopicSource(path=os.path.join(folder, "*"))
    first = jobs.stream_word_count(spark, source, out)
    assert {(r.word, r["count"]) for r in first.collect()} == {("big", 2), ("cat", 1), (".", 1), ("dog", 1)}
    spark.createDataFrame(records(part2), TOPIC_SCHEMA).write.parquet(os.path.join(folder, "b"))
    second = jobs.stream_word_count(spark, source, out)
    assert {(r.word, r["count"]) for r in second.collect()} == {("big", 2), ("cat", 3), (".", 1), ("dog", 1)}


def test_topic_landing_is_exactly_once(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    out = tempfile.mkdtemp(prefix="land-")
    ts = pd.Timestamp("2026-02-01 10:00:00")
    rows = [(b"k", b"x", "t", 0, i, ts, 0) for i in range(3)]
    spark.createDataFrame(records(rows), TOPIC_SCHEMA).write.parquet(os.path.join(folder, "a"))
    source = TopicSource(path=os.path.join(folder, "*"))
    jobs.topic_landing(spark, source, out)
    spark.createDataFrame(records(rows[:2] + [(b"k", b"\xff", "t", 0, 9, ts, 0)]), TOPIC_SCHEMA) \
        .write.parquet(os.path.join(folder, "b"))
    landed = jobs.topic_landing(spark, source, out)
    assert landed.count() == 4
    assert landed.select("topic", "partition", "offset").distinct().count() == 4
    assert landed.where(F.col("offset") == 9).first().value == b"\xff"


def test_hourly_labels_stream_equals_batch(spark, sf001):
    from wordmill.plans import traffic

    out = tempfile.mkdtemp(prefix="hourly-")
    streamed = traffic.hourly_traffic_label_stream(spark, sf001, out + "/o", out + "/c")
    assert sorted(streamed.collect()) == sorted(traffic.hourly_traffic_label(spark, sf001).collect())


def test_keyed_store_keeps_latest_row_within_a_batch(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/s"
    store = KeyedStore(spark, path, ["id"], ["at"])
    rows = spark.createDataFrame([("a", 2, "new"), ("a", 1, "old"), ("b", 1, "y")], "id string, at int, v string")
    store.upsert(rows.repartition(3), 0)
    assert sorted((r.id, r.v) for r in store.read().collect()) == [("a", "new"), ("b", "y")]


def test_many_small_drop_files_make_one_batch(spark):
    folder, out = tempfile.mkdtemp(prefix="drops-"), tempfile.mkdtemp(prefix="posts-")
    for i in range(40):
        # Posts made up for the test; each file has one of its own and one that all files have.
        with open(f"{folder}/drop-{i:02d}.csv", "w") as f:
            f.write(f'id,text\np{i},Good day\nshared,"text {i}"\n')
        os.utime(f"{folder}/drop-{i:02d}.csv", (1_700_000_000 + i, 1_700_000_000 + i))
    lexicon = spark.createDataFrame([("good", 1)], "word string, polarity int")
    gazetteer = spark.createDataFrame([("Port Lunda", "LOC")], "phrase string, type string")
    stored = {r.id: r.text for r in jobs.stream_enrich_store(spark, folder, lexicon, gazetteer, out, show=False).collect()}
    assert stored == {f"p{i}": "Good day" for i in range(40)} | {"shared": "text 39"}
    assert len(os.listdir(out + "/quarantine")) == 1
