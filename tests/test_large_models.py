"""Models of any size: applied by joins they give what they give inside the row. All texts are made up for the tests."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wordmill.functions.segment import find_tokens
from wordmill.operators.annotation import DocumentAssembler, SentenceDetector, Tokenizer
from wordmill.operators.names import link_names, name_table
from wordmill.plans import streams


def _tables(spark, folder):
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("gazetteer", "tagged_corpus", "dictionary", "entity_names")}


def _links(sentences, names):
    """Longest names from the left in each sentence, one token after the other."""
    found = []
    for sentence in sentences:
        spans = find_tokens([sentence], [0])
        words, i = [t[2] for t in spans], 0
        while i < len(words):
            size = next((k for k in range(len(words) - i, 0, -1) if tuple(words[i : i + k]) in names), 0)
            if size:
                found.append((sentence[spans[i][0] : spans[i + size - 1][1] + 1], names[tuple(words[i : i + size])]))
            i += size or 1
    return found


def test_names_equal_a_plain_scan(spark):
    rows = [("New York", 1), ("New York City", 2), ("York", 3), ("City of New York", 4), ("A.B. Ltd.", 5), ("York", 0), ("of", 9), ("", 7), (None, 8)]
    names = {}
    for name, entry in rows:
        words = tuple(t[2] for t in find_tokens([name or ""], [0]))
        if words:
            names[words] = min(entry, names.get(words, entry))
    sentences = ["New York  City of New York.", "new York, New\tYork", "A.B. Ltd", "A.B. Ltd. of York York", "New New York Cit"]
    texts = PipelineModel([DocumentAssembler(), SentenceDetector(), Tokenizer()]).transform(
        spark.createDataFrame([(str(i), s) for i, s in enumerate(sentences)] + [("all", "\n".join(sentences)), ("none", None), ("blank", " ")], "id string, text string"))
    got = link_names(texts, "id", name_table(spark.createDataFrame(rows, "name string, n int"), "name", F.col("n"))).orderBy("id", "mention_idx").collect()
    of_text = lambda i: [(r.mention, r.entry) for r in got if r.id == i]
    split = {s: [x.result for r in texts.where(F.col("id") == str(i)).collect() for x in r.sentence] for i, s in enumerate(sentences)}
    for i, s in enumerate(sentences):
        assert of_text(str(i)) == _links(split[s], names), s
    assert of_text("all") == [x for s in sentences for x in _links(split[s], names)] and {r.id for r in got} <= {*map(str, range(5)), "all"}


def test_names_of_the_topic_stream(spark, sf0001):
    got = streams.link_entities(spark, sf0001).toPandas()
    assert len(got) and got.mention.notna().all() and not got.duplicated(["id", "mention_idx"]).any()
    names = _tables(spark, sf0001)["entity_names"].toPandas()
    assert set(got.mention) & set(names.name)
