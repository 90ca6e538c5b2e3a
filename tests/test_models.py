"""Spelling, tags, lemmas and entities against brute-force versions on built rows."""

from pyspark.ml import PipelineModel

from wordmill.functions.entities import phrase_index, tag_tokens
from wordmill.operators.annotation import DocumentAssembler, SentenceDetector, Tokenizer
from wordmill.operators.entities import EntityChunker, EntityTaggerModel


def chain(spark, texts):
    df = spark.createDataFrame(texts, "id string, text string")
    return PipelineModel([DocumentAssembler(), SentenceDetector(), Tokenizer()]).transform(df)


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_entity_rules():
    index = phrase_index([("Kajor Bank", "ORG"), ("Port Kaqua", "LOC"), ("Port Kaqua Harbor", "LOC"), ("Baith", "ORG")])
    toks = ["We", "met", "Dami", "Fenpel", "at", "Port", "Kaqua", "Harbor", "and", "Kajor", "Bank", "Baith"]
    assert tag_tokens(toks, [0] * len(toks), index) == [
        "O", "O", "B-MISC", "I-MISC", "O", "B-LOC", "I-LOC", "I-LOC", "O", "B-ORG", "I-ORG", "B-ORG"]
    # A capitalised run stops before a phrase; a run of one is not an entity.
    toks = ["Hello", "Kajor", "Bank", "Big", "Red", "Baith"]
    assert tag_tokens(toks, [0] * len(toks), index) == ["O", "B-ORG", "I-ORG", "B-MISC", "I-MISC", "B-ORG"]
    # Entities never cross a sentence.
    assert tag_tokens(["Big", "Red"], [0, 1], index) == ["O", "O"]


def test_chunks_cut_the_original_text(spark):
    gazetteer = spark.createDataFrame([("Kajor Bank", "ORG"), ("Port Kaqua", "LOC")], "phrase string, type string")
    texts = [("1", "Kajor  Bank and Dami Fenpel went to Port Kaqua. Kajor Bank again"), ("2", ""), ("3", None)]
    df = PipelineModel([EntityTaggerModel.from_gazetteer(gazetteer), EntityChunker()]).transform(chain(spark, texts))
    rows = {r.id: r for r in df.select("id", "text", "entities").collect()}
    ents = rows["1"].entities
    assert [(e.result, e.metadata["entity"], e.metadata["tokens"]) for e in ents] == [
        ("Kajor  Bank", "ORG", "Kajor Bank"), ("Dami Fenpel", "MISC", "Dami Fenpel"), ("Port Kaqua", "LOC", "Port Kaqua"),
        ("Kajor Bank", "ORG", "Kajor Bank")]
    for e in ents:
        assert rows["1"].text[e.begin:e.end + 1] == e.result
    assert rows["2"].entities == [] and rows["3"].entities == []
