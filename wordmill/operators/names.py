"""Names of a catalogue of any size, found in texts by joins.

The catalogue is a table with a row for each name, cut into tokens. A filter of all names and their
beginnings, whose size does not depend on the catalogue, goes through the tokens of a text as through
a trie. Only the runs of tokens that it takes for names are joined with the catalogue, which decides.
So what is shuffled grows with the mentions, not with the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.columns import evaluated_once
from wordmill.functions.slices import sliced_udf
from wordmill.operators.annotation import DocumentAssembler, Tokenizer, with_nested_tokens
from wordmill.operators.models import join_model
from wordmill.session import ship_package

FILTER_BITS = 1 << 25
_BITMAP_BITS = 1 << 15  # of one value of Spark's bitmap_construct_agg


def name_table(names: DataFrame, name_col: str, entry: Column) -> DataFrame:
    """``(first, words, entry)`` for each different name; of several rows with it, the smallest ``entry`` counts."""
    tokens = Tokenizer(inputCol="document").transform(DocumentAssembler(inputCol="__name").transform(names.select(F.col(name_col).alias("__name"), entry.alias("entry"))))
    words = tokens.select(F.col("token.result").alias("words"), "entry").where(F.size("words") > 0)
    return words.groupBy("words").agg(F.min("entry").alias("entry")).select(F.get("words", 0).alias("first"), "words", "entry")


def _possible_names(table: DataFrame) -> Callable[[Column], Column]:
    """``array<struct<start, size>>``: runs in an array of tokens that may be names; errs only by naming others too.

    The filter holds the tokens of each beginning of a name, a line feed after each, and those of each whole name with
    one more; no token has a line feed."""
    beginnings = F.transform(F.sequence(F.lit(1), F.size("words")), lambda n: F.array_join(F.slice("words", F.lit(1), n), "\n"))
    marks = F.concat(beginnings, F.array(F.concat(F.array_join("words", "\n"), F.lit("\n"))))
    place = F.crc32(F.concat("mark", F.lit("\n")).cast("binary")) % FILTER_BITS
    bitmaps = table.select(F.explode(marks).alias("mark")).select(F.floor(place / _BITMAP_BITS).alias("block"), (place % _BITMAP_BITS).alias("bit")) \
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    held = bytearray(FILTER_BITS // 8)
    for row in bitmaps:
        at = row["block"] * _BITMAP_BITS // 8
        held[at : at + len(row["bits"])] = row["bits"]
    held = bytes(held)

    def known(mark: int) -> int:
        place = mark % FILTER_BITS
        return held[place >> 3] >> (place & 7) & 1

    def runs(words: list[bytes]) -> list[tuple[int, int]]:
        found = []
        for start in range(len(words)):
            mark = 0
            for stop in range(start, len(words)):
                mark = zlib.crc32(words[stop], mark)
                if not known(mark):
                    break
                if known(zlib.crc32(b"\n", mark)):
                    found.append((start, stop - start + 1))
        return found

    @sliced_udf("array<struct<start:int,size:int>>")
    def possible(tokens: pd.Series) -> list:
        return [runs([word.encode() + b"\n" for word in words]) for words in tokens]

    return possible


def _mentions(texts: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``(key, sentence, start, size, mention, entry)``: every name at every token where it begins."""
    ship_package(texts.sparkSession)
    possible = _possible_names(table)
    nested = with_nested_tokens(texts.select(key, "sentence", "token"), out="__nested").select(key, F.explode("__nested").alias("n"))
    found = nested.withColumn("runs", possible(F.col("n.tokens.result"))).where(F.size("runs") > 0).select(key, "n", F.explode("runs").alias("run"))
    first, last = F.get("n.tokens", F.col("run.start")), F.get("n.tokens", F.col("run.start") + F.col("run.size") - 1)
    tried = found.select(
        key, F.col("n.sentence_idx").alias("sentence"), "run.start", "run.size",
        F.slice("n.tokens.result", F.col("run.start") + 1, F.col("run.size")).alias("words"),
        F.substring("n.sentence.result", first["begin"] - F.col("n.sentence.begin") + 1, last["end"] - first["begin"] + 1).alias("mention"))
    return join_model(tried, table.select("words", "entry"), "words", "inner").drop("words")


def find_names(texts: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``(key, sentence, start, size, mention, entry)``: the longest name at each token where one begins.

    ``texts`` has sentence and token annotations and unique keys; ``table`` comes from ``name_table``.
    Names do not cross sentences. ``mention`` is the original text from the first to the last token.
    """
    best = _mentions(texts, key, table).groupBy(key, "sentence", "start").agg(F.max_by(F.struct("size", "mention", "entry"), "size").alias("best"))
    return best.select(key, "sentence", "start", "best.*")


def link_names(texts: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """``(key, mention_idx, mention, entry)``: names from the left, the longest at a token, each beginning after the one before."""

    @sliced_udf("array<boolean>")
    def kept(sentences: pd.Series, starts: pd.Series, sizes: pd.Series) -> list:
        def one(places: zip) -> list[bool]:
            found, end = [], (-1, 0)
            for sentence, start, size in places:
                found.append(bool(sentence > end[0] or start >= end[1]))
                end = (sentence, start + size) if found[-1] else end
            return found

        return [one(zip(*row, strict=True)) for row in zip(sentences, starts, sizes, strict=True)]

    # Of the names at one token the longest comes first, and the others begin before its end.
    mention = F.struct("sentence", "start", (-F.col("size")).alias("order"), "size", "mention", "entry")
    every = _mentions(texts, key, table).groupBy(key).agg(F.array_sort(F.collect_list(mention)).alias("m"))
    chosen = every.withColumn("kept", kept(F.col("m.sentence"), F.col("m.start"), F.col("m.size")))
    links = F.filter("m", lambda m, i: F.get("kept", i))
    return chosen.select(key, F.posexplode(links).alias("mention_idx", "m")).select(key, F.col("mention_idx").cast("int"), "m.mention", "m.entry")
