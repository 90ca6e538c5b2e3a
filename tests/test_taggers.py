"""Trained taggers, and entities counted against gold ones. Small corpora are made up for the tests."""

import itertools
import random
from collections import Counter

import numpy as np
from wordmill.operators.entities import EntityTaggerModel
from wordmill.plans import training, tweets


def _corpus(spark, rows):
    return spark.createDataFrame([(s, i, w, t) for s, (words, tags) in enumerate(rows) for i, (w, t) in enumerate(zip(words, tags))],
                                 "sentence_id long, position int, word string, pos string")


def _spans(tags):
    """Entities of IOB2 tags, one tag after the other."""
    found, at = [], None
    for i, tag in enumerate([*tags, "O"]):
        if at is not None and tag != f"I-{at[1]}":
            found.append((at[1], at[0], i - 1))
            at = None
        if tag != "O" and at is None:
            at = (i, tag[2:])
    return found


def test_models_are_exchanged_in_one_job(spark, sf001):
    scores = training.entity_model_comparison(spark, sf001).toPandas().set_index(["model", "type"])
    assert (scores[["gold", "predicted", "correct"]] >= 0).all(axis=None)
    trained = scores.loc["trained"]
    assert trained.correct.sum() >= 0.75 * trained.gold.sum() and scores.loc["gazetteer"].predicted["MISC"] > 0
    corpus = spark.createDataFrame([(1, 0, "Elel", "O")], "sentence_id long, position int, word string, ner string")
    nothing = EntityTaggerModel.from_gazetteer(spark.createDataFrame([], "phrase string, type string"))
    assert training.compare_entity_models(corpus, {"none": nothing}).collect() == []


def test_part_of_speech_tagger_beats_the_most_frequent_tag(spark, sf001):
    got = training.train_pos_tagger(spark, sf001).toPandas()
    assert (got.gold == got.predicted).mean() > 0.95 and (got.gold == got.predicted).sum() > (got.gold == got.frequent).sum()
    assert got.predicted.notna().all() and not got.duplicated(["sentence_id", "position"]).any()


def test_explain_with_trained_taggers(spark, sf0001):
    got, plain = (job(spark, sf0001).toPandas() for job in (tweets.model_variants, tweets.tweet_explain))
    keys = ["id", "sentence_idx", "token_idx"]
    assert set(map(tuple, got[keys].values)) == set(map(tuple, plain[keys].values)) and len(got) == len(plain)
    both = got.merge(plain, on=keys)
    assert (both.lemma_x == both.lemma_y).all() and (both.pos_x != both.pos_y).any() and (got.pos[got.token == "."] == ".").mean() > 0.8
    assert got.pos.notna().all() and got.tag.notna().all()
