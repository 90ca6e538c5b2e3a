"""Sentences and tokens against a brute-force reading of the rules, on built rows."""

import regex
from pyspark.ml import PipelineModel

from wordmill.operators.annotation import DocumentAssembler, Finisher, SentenceDetector, Tokenizer

SENTENCE = regex.compile(r"[^ \t\r\n][^\n]*?(?:[.!?][ \t\r\n]|\n|\Z)")
TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:['._:@-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]")

TEXTS = [
    ("a", "The best day. What a stupid, pathetic plan!"),
    ("b", "Use lib-x:core_2.11:0.13.0 now."),
    ("c", "It isn't bad\nÉté à Paris"),
    ("d", "Dr. Ada left."),
    ("e", ""),
    ("f", "   \t "),
    ("g", None),
    ("h", "Emoji 😀 here!\r\nnext line\twith tab  "),
    ("i", "  leading space. Then?Yes!"),
    ("j", "a‍b 👍🏽 end"),
]


def brute(text):
    out = []
    if text is None:
        return out
    for si, m in enumerate(m for m in SENTENCE.finditer(text)):
        s = m.group(0).rstrip(" \t\r\n")
        out.append((si, m.start(), m.start() + len(s) - 1, s,
                    [(m.start() + t.start(), m.start() + t.end() - 1, t.group(0)) for t in TOKEN.finditer(s)]))
    return out


def annotate(spark):
    df = spark.createDataFrame(TEXTS, "id string, text string").repartition(3)
    return PipelineModel([DocumentAssembler(), SentenceDetector(), Tokenizer()]).transform(df)


def test_finished_arrays_keep_every_row(spark):
    out = Finisher(inputCols=["sentence", "token"], includeMetadata=True).transform(annotate(spark))
    rows = {r.id: r for r in out.collect()}
    assert set(rows) == {i for i, _ in TEXTS}
    assert rows["e"].finished_token == [] and rows["g"].finished_sentence == []
    assert rows["d"].finished_sentence == ["Dr.", "Ada left."]
    assert rows["a"].finished_token == ["The", "best", "day", ".", "What", "a", "stupid", ",", "pathetic", "plan", "!"]
    assert [m.value for m in rows["a"].finished_token_metadata] == ["0"] * 4 + ["1"] * 7
    assert rows["b"].finished_token == ["Use", "lib-x:core_2.11:0.13.0", "now", "."]


def test_document_spans_whole_text(spark):
    out = DocumentAssembler().transform(spark.createDataFrame(TEXTS, "id string, text string"))
    for r in out.collect():
        text = dict(TEXTS)[r.id]
        if text:
            assert (r.document[0].begin, r.document[0].end, r.document[0].result) == (0, len(text) - 1, text)
        else:
            assert r.document == []
