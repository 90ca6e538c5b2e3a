"""Lexicon sentiment: one label per sentence from the polarity of its tokens.

score = (tokens whose lower case is a +1 lexicon word) - (tokens whose lower case is a -1
lexicon word), each occurrence counted; the label is ``positive`` above zero, ``negative``
below and ``neutral`` at zero. The lexicon is a model table ``(word, polarity)`` applied as
a literal map after a size check, so scoring stays inside the row and runs on streams.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.operators.annotation import annotation, empty_annotations, with_nested_tokens
from wordmill.operators.models import TableModel, literal_map


def sentiment_label(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def polarity_sum(tokens: Column, lexicon: Column) -> Column:
    """Sum of lexicon polarities over an array of token annotations, by lower-cased token."""
    return F.aggregate(
        tokens, F.lit(0),
        lambda acc, t: acc + F.coalesce(F.try_element_at(lexicon, F.lower(t["result"])), F.lit(0)),
    )


class LexiconSentimentModel(TableModel):
    """``(sentence, token) -> sentiment``: one annotation per sentence.

    The annotation spans its sentence; ``result`` is the label and metadata holds
    ``sentence`` (the index) and ``score``. The model table is ``(word, polarity)``.
    """

    sentenceCol = Param(Params._dummy(), "sentenceCol", "sentence annotations", typeConverter=TypeConverters.toString)
    tokenCol = Param(Params._dummy(), "tokenCol", "token annotations", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, sentenceCol: str = "sentence", tokenCol: str = "token", outputCol: str = "sentiment"):
        super().__init__()
        self._setDefault(sentenceCol="sentence", tokenCol="token", outputCol="sentiment")
        self._set(**self._input_kwargs)

    @classmethod
    def from_lexicon(cls, lexicon: DataFrame, **kwargs) -> "LexiconSentimentModel":
        table = lexicon.select(F.col("word").cast("string"), F.col("polarity").cast("int")) \
            .where(F.col("word").isNotNull() & F.col("polarity").isNotNull())
        return cls(**kwargs).with_table(table)

    def lexicon_map(self) -> Column:
        pairs = {r["word"]: int(r["polarity"]) for r in self.inline_rows()}
        return literal_map(sorted(pairs.items()), "string", "int")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lexicon = self.lexicon_map()
        nested = "__sentiment_nested"
        df = with_nested_tokens(dataset, self.getOrDefault("sentenceCol"), self.getOrDefault("tokenCol"), nested)

        scored = "__sentiment_scored"
        df = df.withColumn(scored, F.transform(
            F.col(nested),
            lambda n: F.struct(n["sentence_idx"].alias("i"), n["sentence"].alias("s"),
                               polarity_sum(n["tokens"], lexicon).alias("score"))))

        def one(n: Column) -> Column:
            return annotation(
                "sentiment", n["s"]["begin"], n["s"]["end"], sentiment_label(n["score"]),
                F.create_map(F.lit("sentence"), n["i"].cast("string"), F.lit("score"), n["score"].cast("string")),
            )

        out = F.coalesce(F.transform(F.col(scored), one), empty_annotations())
        return df.withColumn(self.getOrDefault("outputCol"), out).drop(nested, scored)
