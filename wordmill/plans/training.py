"""Training jobs: the tweet sentiment classifier (and its streaming scorer) and the
entity tagger learned from the tagged corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import is_blank
from wordmill.operators import classify
from wordmill.operators.entities import EntityTaggerModel
from wordmill.operators.lookups import frequent_tags
from wordmill.operators.models import TableModel
from wordmill.operators.tagger import SequenceTaggerModel, entity_spans, repair_iob, score_spans, tag_sentences
from wordmill.session import table_path, work_path
from wordmill.sources.tables import read_table, tweet_texts
from wordmill.sources.topic import TopicSource
from wordmill.streaming import jobs


def labelled_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets with a label and non-blank text; held out = ids ending in 7."""
    tweets = read_table(spark, data_dir, "tweets").where(F.col("Tweet_Id").isNotNull())
    per_id = tweets.groupBy(F.col("Tweet_Id").alias("id")).agg(F.first("Tweet_text").alias("text"), F.first("label").alias("label"))
    return per_id.where(F.col("label").isNotNull() & ~is_blank(F.col("text"))) \
        .withColumn("held_out", F.col("id").endswith("7"))


def fit_sentiment_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> tuple[PipelineModel, str]:
    """Fit on the labelled tweets not held out, save the scoring chain; returns it and its path."""
    train = labelled_tweets(spark, data_dir).where(~F.col("held_out"))
    thresholds = classify.balanced_thresholds(train)
    model = classify.with_label_strings(classify.sentiment_classifier(thresholds=thresholds).fit(train))
    path = model_path or work_path(spark, "sentiment-classifier")
    scorer = classify.scoring_chain(model)
    scorer.write().overwrite().save(path)
    return scorer, path


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    scorer, path = fit_sentiment_classifier(spark, data_dir)
    held = labelled_tweets(spark, data_dir).where(F.col("held_out"))
    loaded = PipelineModel.load(path)
    return loaded.transform(held).select("id", "label", F.col("predicted_label").alias("prediction"))


def stream_trained_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train once on the tweets, save, and score the reviews topic stream with the loaded model."""
    _scorer, path = fit_sentiment_classifier(spark, data_dir)
    source = TopicSource(path=table_path(data_dir, "topic_records"), topics=["reviews.raw"])
    return jobs.stream_scores(spark, source, path, work_path(spark, "stream-trained-sentiment"))


def held_out(corpus: DataFrame) -> DataFrame:
    """The sentences that no tagger is trained on."""
    return corpus.where(F.col("sentence_id") % 10 == 3)


def _training(corpus: DataFrame) -> DataFrame:
    return corpus.where(F.col("sentence_id") % 10 != 3)


def train_pos_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger that sees the sentence around a word, save it, and tag the held-out reports with the saved copy.

    ``frequent`` is the tag that the word has most often, for comparison.
    """
    corpus = read_table(spark, data_dir, "tagged_reports").dropDuplicates(["sentence_id", "position"])
    path = work_path(spark, "pos-tagger")
    SequenceTaggerModel.fit_corpus(_training(corpus), "pos", outputCol="pos", annotatorType="pos").write().save(path)
    tagged = tag_sentences(held_out(corpus), SequenceTaggerModel.load(path)).withColumnRenamed("tag", "predicted")
    frequent = frequent_tags(held_out(corpus), _training(corpus)).select("sentence_id", "position", F.col("pos").alias("gold"), "frequent")
    return tagged.join(frequent, ["sentence_id", "position"]).select("sentence_id", "position", "word", "gold", "frequent", "predicted")


def compare_entity_models(corpus: DataFrame, models: dict[str, TableModel]) -> DataFrame:
    """Run one entity job with each model and count its entities against those of the ``ner`` tags, by type."""
    gold = entity_spans(corpus, "ner")
    scores = [score_spans(entity_spans(tag_sentences(corpus, model), "tag"), gold).select(F.lit(name).alias("model"), "*") for name, model in models.items()]
    return reduce(DataFrame.union, scores)


def entity_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer and the trained tagger on the held-out sentences of the tagged corpus."""
    corpus = read_table(spark, data_dir, "tagged_corpus").dropDuplicates(["sentence_id", "position"])
    return compare_entity_models(held_out(corpus), {
        "gazetteer": EntityTaggerModel.from_gazetteer(read_table(spark, data_dir, "gazetteer")),
        "trained": SequenceTaggerModel.fit_corpus(_training(corpus), "ner")})


def train_entity_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tagger on the sentences that are not held out and tag the others from their words alone."""
    corpus = read_table(spark, data_dir, "tagged_corpus").select("sentence_id", "position", "word", "ner").dropDuplicates(["sentence_id", "position"])
    tagged = tag_sentences(held_out(corpus), SequenceTaggerModel.fit_corpus(_training(corpus), "ner"))
    fixed = repair_iob(tagged, "sentence_id", "position", "tag", "predicted")
    gold = held_out(corpus).select("sentence_id", "position", F.col("ner").alias("gold"))
    return fixed.join(gold, ["sentence_id", "position"]).select("sentence_id", "position", "word", "gold", "predicted")
