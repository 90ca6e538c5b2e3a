"""Gazetteer and capitalisation entity tagging of token sequences.

Within a sentence, scanning from the left: the longest run of tokens equal, case-sensitively,
to a gazetteer phrase's tokens takes that phrase's type; otherwise a maximal run of two or
more tokens that start with an upper-case letter, stopping before a token where a phrase
matches, is ``MISC``. Scanning resumes after an entity. Tags are IOB2.

The scan is sequential with look-ahead, which Spark's array functions cannot express without
quadratic copying, so it runs as an Arrow-batched function over a row's token strings; the
gazetteer travels with the UDF only after its size has been checked.
"""

from __future__ import annotations

from collections.abc import Callable
from unicodedata import category

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T

from wordmill.functions.segment import find_tokens
from wordmill.functions.slices import sliced_udf


def phrase_index(rows: list[tuple[str, str]]) -> dict[tuple[str, ...], str]:
    """Map each phrase's token tuple to its type; the first phrase in sorted order wins a clash."""
    index: dict[tuple[str, ...], str] = {}
    for phrase, kind in sorted(rows):
        key = tuple(t for _, _, t, _ in find_tokens([phrase], [0]))
        if key and key not in index:
            index[key] = kind
    return index


def _starts_upper(token: str) -> bool:
    return bool(token) and category(token[0]) == "Lu"


def tag_sentence(tokens: list[str], phrase_at: Callable[[int], tuple[int, str] | None]) -> list[str]:
    """IOB2 tags for the tokens of one sentence; ``phrase_at`` gives size and type of the longest phrase at a token."""
    n = len(tokens)
    tags = ["O"] * n
    i = 0
    while i < n:
        hit = phrase_at(i)
        if hit is not None:
            k, kind = hit
            tags[i] = f"B-{kind}"
            for j in range(i + 1, i + k):
                tags[j] = f"I-{kind}"
            i += k
            continue
        if _starts_upper(tokens[i]):
            j = i + 1
            while j < n and _starts_upper(tokens[j]) and phrase_at(j) is None:
                j += 1
            if j - i >= 2:
                tags[i] = "B-MISC"
                for m in range(i + 1, j):
                    tags[m] = "I-MISC"
                i = j
                continue
        i += 1
    return tags


def tag_tokens(tokens: list[str], sentence_ids: list[int], index: dict[tuple[str, ...], str]) -> list[str]:
    """IOB2 tags for a row's tokens; entities never cross a sentence."""
    longest = max((len(k) for k in index), default=0)

    def phrase_in(sentence: list[str]):
        def phrase_at(i: int) -> tuple[int, str] | None:
            for k in range(min(longest, len(sentence) - i), 0, -1):
                kind = index.get(tuple(sentence[i:i + k]))
                if kind is not None:
                    return k, kind
            return None

        return phrase_at

    out: list[str] = []
    start = 0
    n = len(tokens)
    while start < n:
        stop = start
        while stop < n and sentence_ids[stop] == sentence_ids[start]:
            stop += 1
        out.extend(tag_sentence(tokens[start:stop], phrase_in(tokens[start:stop])))
        start = stop
    return out


def entity_tags(tokens: Column, sentence_ids: Column, index: dict[tuple[str, ...], str]) -> Column:
    """``array<string>`` of IOB2 tags aligned with ``tokens``."""
    _ship()

    @sliced_udf(T.ArrayType(T.StringType()))
    def _tags(token_lists: pd.Series, sentence_lists: pd.Series) -> list:
        return [
            [] if toks is None else tag_tokens(list(toks), [int(s) for s in sids], index)
            for toks, sids in zip(token_lists, sentence_lists)
        ]

    return _tags(tokens, sentence_ids)


def entity_tags_from_phrases(tokens: Column, sentence_ids: Column, phrases: Column) -> Column:
    """The same tags from the phrases that begin in a row: ``array<struct<sentence,start,size,entry>>``, or null."""
    _ship()

    @sliced_udf(T.ArrayType(T.StringType()))
    def _tags(token_lists: pd.Series, sentence_lists: pd.Series, phrase_lists: pd.Series) -> list:
        rows = []
        for words, sentences, found in zip(token_lists, sentence_lists, phrase_lists, strict=True):
            known = {(p["sentence"], p["start"]): (p["size"], p["entry"]) for p in found} if found is not None else {}
            tags: list[str] = []
            start = 0
            while words is not None and start < len(words):
                stop = start
                while stop < len(words) and sentences[stop] == sentences[start]:
                    stop += 1
                tags += tag_sentence(list(words[start:stop]), lambda i, s=int(sentences[start]): known.get((s, i)))
                start = stop
            rows.append(tags)
        return rows

    return _tags(tokens, sentence_ids, phrases)


def _ship() -> None:
    """Make this package importable by the Python workers that run the UDF."""
    from wordmill.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
