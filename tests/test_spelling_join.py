"""Spelling correction by joins, against a plain comparison with every dictionary word."""

import random
from wordmill.plans import tweets


def one_edit(a, b):
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_a_large_dictionary_is_used_whole(spark, sf0001):
    dictionary = {r.word: r.freq for r in spark.read.parquet(f"{sf0001}/dictionary.parquet").collect()}
    assert len(dictionary) > 100_000
    rows = tweets.correct_spelling_by_join(spark, sf0001).collect()
    assert len(rows) == len({(r.id, r.sentence_idx, r.token_idx) for r in rows}) == tweets.tokenize(spark, sf0001).count()
    changed = {(r.token, r.checked) for r in rows if r.checked != r.token}
    assert changed
    for token, checked in changed:
        near = [(-freq, word) for word, freq in dictionary.items() if abs(len(word) - len(token)) < 2 and one_edit(token.lower(), word)]
        assert token.lower() not in dictionary and checked == min(near)[1]
