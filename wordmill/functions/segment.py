"""Sentence and token segmentation with code-point offsets.

Spark's regular-expression functions return matched strings but not their positions, and
the annotation model needs zero-based inclusive code-point offsets into the original text.
These two Arrow-batched functions run ``regex.finditer`` over a batch of rows; Python
string indices are code points, so the offsets need no conversion. Everything after them
(exploding, lookups, scoring, finishing) is built-in Spark.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T

from wordmill.functions.patterns import SENTENCE_PATTERN, SENTENCE_TRIM, TOKEN_PATTERN
from wordmill.functions.slices import sliced_udf

SPAN = T.StructType(
    [
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("result", T.StringType()),
    ]
)
SPANS = T.ArrayType(SPAN)

TOKEN_SPAN = T.StructType(
    [
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("sentence", T.IntegerType()),
    ]
)
TOKEN_SPANS = T.ArrayType(TOKEN_SPAN)

_compiled: dict[str, regex.Pattern] = {}


def _pattern(pattern: str) -> regex.Pattern:
    compiled = _compiled.get(pattern)
    if compiled is None:
        compiled = regex.compile(pattern)
        _compiled[pattern] = compiled
    return compiled


def find_sentences(text: str | None, pattern: str = SENTENCE_PATTERN) -> list[tuple[int, int, str]]:
    """Sentences of one text as (begin, end, sentence); offsets are inclusive code points."""
    if text is None:
        return []
    out = []
    for match in _pattern(pattern).finditer(text):
        sentence = match.group(0).rstrip(SENTENCE_TRIM)
        if sentence:
            begin = match.start()
            out.append((begin, begin + len(sentence) - 1, sentence))
    return out


def find_tokens(
    sentences: list[str], begins: list[int], pattern: str = TOKEN_PATTERN
) -> list[tuple[int, int, str, int]]:
    """Tokens of a row's sentences as (begin, end, token, sentence index)."""
    compiled = _pattern(pattern)
    out = []
    for index, (sentence, base) in enumerate(zip(sentences, begins)):
        if sentence is None:
            continue
        for match in compiled.finditer(sentence):
            start = base + match.start()
            out.append((start, base + match.end() - 1, match.group(0), index))
    return out


def sentence_spans(text: Column, pattern: str = SENTENCE_PATTERN) -> Column:
    """``array<struct<begin, end, result>>`` of the sentences of ``text``; empty for null."""
    _ship()

    @sliced_udf(SPANS)
    def _sentences(texts: pd.Series) -> list:
        return [find_sentences(t, pattern) for t in texts]

    return _sentences(text)


def token_spans(sentences: Column, begins: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """``array<struct<begin, end, result, sentence>>`` of the tokens of a row's sentences.

    ``sentences`` is the array of sentence strings and ``begins`` their start offsets in the
    original text, so token offsets are offsets into the original text.
    """
    _ship()

    @sliced_udf(TOKEN_SPANS)
    def _tokens(sentence_lists: pd.Series, begin_lists: pd.Series) -> list:
        rows = []
        for sents, begs in zip(sentence_lists, begin_lists):
            if sents is None or begs is None:
                rows.append([])
                continue
            rows.append(find_tokens(list(sents), [int(x) for x in begs], pattern))
        return rows

    return _tokens(sentences, begins)


def _ship() -> None:
    """Make this package importable by the Python workers that run the UDF."""
    from wordmill.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
