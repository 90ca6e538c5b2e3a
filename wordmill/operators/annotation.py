"""The annotation record and the basic annotation stages.

An annotation column is ``array<struct<annotatorType, begin, end, result, metadata,
embeddings>>``: one record per span, with zero-based inclusive code-point offsets into the
original text. Every stage is a ``pyspark.ml`` transformer, keeps one output row per input
row and adds one column, so stages compose into a ``Pipeline`` that runs unchanged on a
batch or a streaming DataFrame and never shuffles.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.functions.columns import evaluated_once
from wordmill.functions.patterns import SENTENCE_PATTERN, TOKEN_PATTERN
from wordmill.functions.segment import sentence_spans, token_spans

ANNOTATION = T.StructType(
    [
        T.StructField("annotatorType", T.StringType()),
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("embeddings", T.ArrayType(T.FloatType())),
    ]
)
ANNOTATIONS = T.ArrayType(ANNOTATION)



def annotation(kind: str, begin: Column, end: Column, result: Column, metadata: Column | None = None,
               embeddings: Column | None = None) -> Column:
    """One annotation record."""
    return F.struct(
        F.lit(kind).alias("annotatorType"),
        begin.cast("int").alias("begin"),
        end.cast("int").alias("end"),
        result.cast("string").alias("result"),
        (metadata if metadata is not None else F.create_map().cast("map<string,string>")).alias("metadata"),
        (embeddings if embeddings is not None else F.lit(None).cast("array<float>")).alias("embeddings"),
    )


def empty_annotations() -> Column:
    return F.array().cast(ANNOTATIONS)


class _Stage(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """A one-input, one-output annotation stage."""

    def setInputCol(self, value: str):
        return self._set(inputCol=value)

    def setOutputCol(self, value: str):
        return self._set(outputCol=value)


class DocumentAssembler(_Stage):
    """``text -> document``: one annotation spanning the whole text, which is not changed.

    Null or empty text gives an empty array; blank text is a document of its spaces.
    """

    @keyword_only
    def __init__(self, *, inputCol: str = "text", outputCol: str = "document"):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="document")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.col(self.getInputCol())
        doc = F.array(
            annotation("document", F.lit(0), F.char_length(text) - 1, text,
                       F.create_map(F.lit("sentence"), F.lit("0")))
        )
        valid = text.isNotNull() & (F.char_length(text) > 0)
        return dataset.withColumn(self.getOutputCol(), F.when(valid, doc).otherwise(empty_annotations()))


class SentenceDetector(_Stage):
    """``document -> sentence``: the matches of a sentence pattern, trimmed, with offsets.

    Each sentence carries its index under metadata key ``sentence``.
    """

    pattern = Param(Params._dummy(), "pattern", "sentence pattern", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "document", outputCol: str = "sentence", pattern: str = SENTENCE_PATTERN):
        super().__init__()
        self._setDefault(inputCol="document", outputCol="sentence", pattern=SENTENCE_PATTERN)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.get(F.col(self.getInputCol()), 0).getField("result")
        spans = sentence_spans(text, self.getOrDefault("pattern"))
        sentences = F.transform(
            spans,
            lambda s, i: annotation("document", s["begin"], s["end"], s["result"],
                                    F.create_map(F.lit("sentence"), i.cast("string"))),
        )
        return dataset.withColumn(self.getOutputCol(), F.coalesce(sentences, empty_annotations()))


class Tokenizer(_Stage):
    """``sentence -> token``: the matches of a token pattern inside each sentence.

    Offsets are into the original text; metadata key ``sentence`` holds the sentence index.
    """

    pattern = Param(Params._dummy(), "pattern", "token pattern", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "sentence", outputCol: str = "token", pattern: str = TOKEN_PATTERN):
        super().__init__()
        self._setDefault(inputCol="sentence", outputCol="token", pattern=TOKEN_PATTERN)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sent = F.col(self.getInputCol())
        spans = token_spans(sent.getField("result"), sent.getField("begin"), self.getOrDefault("pattern"))
        tokens = F.transform(
            spans,
            lambda t: annotation("token", t["begin"], t["end"], t["result"],
                                 F.create_map(F.lit("sentence"), t["sentence"].cast("string"))),
        )
        return dataset.withColumn(self.getOutputCol(), F.coalesce(tokens, empty_annotations()))


class Finisher(Transformer, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """``annotation columns -> finished_<name>`` plain string arrays.

    With ``includeMetadata`` each column also gets ``finished_<name>_metadata``: one
    ``array<struct<key, value>>`` entry list per annotation, flattened in annotation order.
    With ``cleanAnnotations`` the annotation columns are dropped.
    """

    includeMetadata = Param(Params._dummy(), "includeMetadata", "also emit metadata", typeConverter=TypeConverters.toBoolean)
    cleanAnnotations = Param(Params._dummy(), "cleanAnnotations", "drop the inputs", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None,
                 includeMetadata: bool = False, cleanAnnotations: bool = True):
        super().__init__()
        self._setDefault(includeMetadata=False, cleanAnnotations=True)
        self._set(**self._input_kwargs)

    def _output_names(self) -> list[str]:
        if self.isSet("outputCols"):
            return self.getOutputCols()
        return [f"finished_{c}" for c in self.getInputCols()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {}
        for name, out in zip(self.getInputCols(), self._output_names()):
            col = F.col(name)
            columns[out] = F.coalesce(col.getField("result"), F.array().cast("array<string>"))
            if self.getOrDefault("includeMetadata"):
                columns[f"{out}_metadata"] = F.coalesce(
                    F.flatten(F.transform(col, lambda a: F.map_entries(a["metadata"]))),
                    F.array().cast("array<struct<key:string,value:string>>"),
                )
        out_df = dataset.withColumns(columns)
        if self.getOrDefault("cleanAnnotations"):
            out_df = out_df.drop(*[c for c in self.getInputCols() if c not in columns])
        return out_df


def with_nested_tokens(df: DataFrame, sentence: str = "sentence", token: str = "token",
                       out: str = "nested", aligned: list[str] | None = None) -> DataFrame:
    """Add ``out``: the row's token annotations grouped under their sentences.

    ``out`` is ``array<struct<sentence_idx, sentence, tokens, <aligned>...>>``, one entry per
    sentence that has tokens, in order. Columns named in ``aligned`` hold one annotation per
    token (corrections, lemmas, tags ...) and are sliced the same way as the tokens.

    Tokens are in sentence order, so each sentence's tokens are one slice. The first and last
    token index of every sentence come from two linear ``filter`` passes over the token
    positions (a position where the sentence index changes), and are zipped with each other,
    so the whole grouping is linear in the number of tokens.
    """
    aligned = aligned or []
    tok, first, last = "__nest_token", "__nest_first", "__nest_last"
    df = df.withColumn(tok, evaluated_once(F.col(token)))
    df = df.withColumn("__nest_sentence", evaluated_once(F.col(sentence)))
    for a in aligned:
        df = df.withColumn(f"__nest_{a}", evaluated_once(F.col(a)))
    n = F.size(F.col(tok))
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def sid(k: Column) -> Column:
        return F.get(F.col(tok), k)["metadata"]["sentence"]

    df = df.withColumn(first, evaluated_once(F.filter(idx, lambda k: (k == 0) | (sid(k) != sid(k - 1)))))
    df = df.withColumn(last, evaluated_once(F.filter(idx, lambda k: (k == n - 1) | (sid(k) != sid(k + 1)))))

    def one(f: Column, l: Column) -> Column:
        i = sid(f).cast("int")
        fields = [i.alias("sentence_idx"), F.get(F.col("__nest_sentence"), i).alias("sentence"),
                  F.slice(F.col(tok), f + 1, l - f + 1).alias("tokens")]
        fields += [F.slice(F.col(f"__nest_{a}"), f + 1, l - f + 1).alias(a) for a in aligned]
        return F.struct(*fields)

    nested = F.zip_with(F.col(first), F.col(last), one)
    return df.withColumn(out, nested).drop(tok, first, last, "__nest_sentence", *[f"__nest_{a}" for a in aligned])
