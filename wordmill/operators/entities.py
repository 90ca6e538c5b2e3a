"""Named entities: a gazetteer tagger and the chunker that turns IOB2 tags into spans."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.columns import evaluated_once
from wordmill.functions.entities import entity_tags, entity_tags_from_phrases, phrase_index
from wordmill.operators.annotation import annotation, empty_annotations
from wordmill.operators.models import TableModel, numbered_rows
from wordmill.operators.names import find_names, name_table


class EntityTaggerModel(TableModel):
    """``(token) -> ner``: one IOB2 tag annotation per token.

    The model table is the gazetteer ``(phrase, type)``; phrases match case-sensitively on
    their tokens, the longest first, and capitalised runs of two or more tokens are MISC.
    """

    inputCol = Param(Params._dummy(), "inputCol", "token annotations", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "token", outputCol: str = "ner"):
        super().__init__()
        self._setDefault(inputCol="token", outputCol="ner")
        self._set(**self._input_kwargs)

    @classmethod
    def from_gazetteer(cls, gazetteer: DataFrame, **kwargs) -> "EntityTaggerModel":
        table = gazetteer.select(F.col("phrase").cast("string"), F.col("type").cast("string")) \
            .where(F.col("phrase").isNotNull() & F.col("type").isNotNull())
        return cls(**kwargs).with_table(table)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tok = F.col(self.getOrDefault("inputCol"))
        tags_col = "__ner_tags"
        words, sentences = tok.getField("result"), F.transform(tok, lambda t: t["metadata"]["sentence"].cast("int"))
        if self.is_large():
            rows = numbered_rows(dataset)
            table = name_table(self.model_table, "phrase", F.struct("phrase", "type"))
            found = find_names(rows.withColumn("token", tok), "__row", table)
            phrase = F.struct("sentence", "start", "size", F.col("entry.type").alias("entry"))
            df = rows.join(found.groupBy("__row").agg(F.collect_list(phrase).alias("__phrases")), "__row", "left")
            df = df.withColumn(tags_col, entity_tags_from_phrases(words, sentences, F.col("__phrases"))).drop("__row", "__phrases")
        else:
            index = phrase_index([(r["phrase"], r["type"]) for r in self.inline_rows()])
            df = dataset.withColumn(tags_col, entity_tags(words, sentences, index))
        ner = F.zip_with(tok, F.col(tags_col), lambda t, tag: annotation(
            "named_entity", t["begin"], t["end"], tag,
            F.create_map(F.lit("sentence"), t["metadata"]["sentence"], F.lit("word"), t["result"])))
        return df.withColumn(self.getOrDefault("outputCol"), F.coalesce(ner, empty_annotations())).drop(tags_col)


class EntityChunker(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """``(document, ner) -> entities``: merge IOB2-tagged token runs into typed spans.

    A span starts at a ``B-`` tag or at an ``I-`` tag that continues nothing, extends over
    the following ``I-`` tags of the same type in the same sentence, and its text is cut
    from the original document from its first to its last token. Metadata holds
    ``entity`` (the type), ``sentence``, ``chunk`` (the span's index in the row) and
    ``tokens`` (its tokens joined by single spaces).
    Built-in array functions only; no Python.
    """

    documentCol = Param(Params._dummy(), "documentCol", "document annotations", typeConverter=TypeConverters.toString)
    nerCol = Param(Params._dummy(), "nerCol", "IOB2 tag annotations", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, documentCol: str = "document", nerCol: str = "ner", outputCol: str = "entities"):
        super().__init__()
        self._setDefault(documentCol="document", nerCol="ner", outputCol="entities")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.get(F.col(self.getOrDefault("documentCol")), 0)["result"]
        tags, starts, ends = "__chunk_ner", "__chunk_starts", "__chunk_ends"
        df = dataset.withColumn(tags, evaluated_once(F.col(self.getOrDefault("nerCol"))))
        ner = F.col(tags)
        n = F.size(ner)
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

        def tag(k: Column) -> Column:
            return F.get(ner, k)["result"]

        def kind(k: Column) -> Column:
            return F.substring(tag(k), 3, 1 << 20)

        def continues(k: Column) -> Column:
            """Token k continues the span of token k - 1."""
            return F.coalesce(
                (k > 0) & (k < n) & tag(k).startswith("I-") & (tag(k - 1) != "O") & (kind(k - 1) == kind(k))
                & (F.get(ner, k - 1)["metadata"]["sentence"] == F.get(ner, k)["metadata"]["sentence"]),
                F.lit(False))

        # Spans are contiguous and disjoint, so the i-th start pairs with the i-th end.
        df = df.withColumn(starts, evaluated_once(F.filter(idx, lambda k: (tag(k) != "O") & ~continues(k))))
        df = df.withColumn(ends, evaluated_once(F.filter(idx, lambda k: (tag(k) != "O") & ~continues(k + 1))))

        def span(s: Column, e: Column) -> Column:
            first_tok, last_tok = F.get(ner, s), F.get(ner, e)
            begin, end = first_tok["begin"], last_tok["end"]
            name = F.array_join(F.transform(F.slice(ner, s + 1, e - s + 1), lambda a: a["metadata"]["word"]), " ")
            return F.struct(begin.alias("b"), end.alias("e"), kind(s).alias("t"),
                            first_tok["metadata"]["sentence"].alias("s"), name.alias("name"))

        spans = F.zip_with(F.col(starts), F.col(ends), span)
        out = F.transform(spans, lambda x, c: annotation(
            "chunk", x["b"], x["e"], F.substring(text, x["b"] + 1, x["e"] - x["b"] + 1),
            F.create_map(F.lit("entity"), x["t"], F.lit("sentence"), x["s"], F.lit("chunk"), c.cast("string"),
                         F.lit("tokens"), x["name"])))
        return df.withColumn(self.getOrDefault("outputCol"), F.coalesce(out, empty_annotations())).drop(tags, starts, ends)
