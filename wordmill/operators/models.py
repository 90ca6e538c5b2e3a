"""Stages backed by a model table, and size-checked use of model tables.

A fitted stage keeps its model as a DataFrame (a lexicon, a dictionary, a vector table, a
tag table). Saving writes the stage's params as JSON and the table as Parquet beside it;
loading reads both back, so a saved ``PipelineModel`` carries its model tables.

Two ways apply a model table to text:

* inline: a table of at most ``maxInlineRows`` rows is collected once and travels with the
  plan, so applying it stays inside the row, needs no shuffle and also works on a stream. The
  row count is checked before anything is collected.
* join: for a larger table, the different tokens of the texts are joined with it and the
  answers with the texts. Both ways give the same rows. Streams do this batch by batch: see
  ``streaming.runner.transformed``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.slices import sliced_udf
from wordmill.session import ensure_checkpoint_dir

# Largest model table inlined into a plan as a literal map.
MAX_INLINE_ROWS = 100_000
# Largest model table broadcast to every task in a join.
BROADCAST_ROWS = 2_000_000


class ModelTooLarge(ValueError):
    """A model table exceeds the bound for inlining."""


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect ``df``, which must hold at most ``limit`` rows.

    At most ``limit + 1`` rows ever reach the driver: the extra row proves the bound is
    exceeded, and the check and the fetch are one job."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ModelTooLarge(f"{what} has more than {limit} rows, the inline bound; use the join form")
    return rows


def literal_map(pairs: list[tuple], key_type: str, value_type: str) -> Column:
    """A literal ``map<key_type, value_type>`` from a bounded list of pairs with unique keys.

    Tuple values fill a struct value type field by field."""
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    keys = F.lit([k for k, _ in pairs]).cast(f"array<{key_type}>")
    first = pairs[0][1]
    if isinstance(first, tuple):
        fields = [F.lit([v[i] for _, v in pairs]) for i in range(len(first))]
        values = F.arrays_zip(*fields).cast(f"array<{value_type}>")
    else:
        values = F.lit([v for _, v in pairs]).cast(f"array<{value_type}>")
    return F.map_from_arrays(keys, values)


def join_model(left: DataFrame, model: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a model table, broadcasting it only when its row count is below the bound."""
    small = model.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    side = F.broadcast(model) if small else model
    return left.join(side, on=on, how=how)


def numbered_rows(dataset: DataFrame) -> DataFrame:
    """``dataset`` with a number for each row, written once so that the numbers stay."""
    if dataset.isStreaming:
        raise ModelTooLarge("a model of this size is applied to the micro-batches of a stream, not to the stream itself")
    ensure_checkpoint_dir(dataset.sparkSession)
    return dataset.withColumn("__row", F.monotonically_increasing_id()).checkpoint()


def answers_by_join(dataset: DataFrame, tokens: str, answers: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Add ``out``: for each element of the array ``tokens`` its answer, or null.

    ``answers`` gets the different elements as a column ``word`` and returns ``(word, answer)``; each
    is looked up once, however often it occurs."""
    rows = numbered_rows(dataset.withColumn("__tokens", F.expr(tokens)))
    places = rows.select("__row", F.posexplode("__tokens").alias("place", "word"))
    found = places.join(answers(places.select("word").where("word is not null").distinct()), "word").where("answer is not null")
    of_row = found.groupBy("__row").agg(F.map_from_entries(F.collect_list(F.struct("place", "answer"))).alias("__of_row"))
    joined = rows.join(of_row, "__row", "left")
    # One pass over the answers in order, not a search for each token.
    entries = F.array_sort(F.map_entries("__of_row"))
    return joined.withColumn(out, _spread(F.size("__tokens"), entries["key"], entries["value"])).drop("__row", "__tokens", "__of_row")


def _spread(size: Column, places: Column, values: Column) -> Column:
    """An array of ``size`` strings with ``values`` at ``places`` and nulls elsewhere."""

    @sliced_udf("array<string>")
    def spread(sizes: pd.Series, at: pd.Series, found: pd.Series) -> list:
        rows = []
        for n, where, what in zip(sizes, at, found, strict=True):
            row = [None] * max(0, int(n) if n == n and n is not None else 0)
            for i, value in zip(where, what, strict=True) if where is not None else ():
                row[i] = value
            rows.append(row)
        return rows

    return spread(size, places, values)


class _TableWriter(MLWriter):
    def __init__(self, instance: "TableModel"):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.model_table.write.mode("overwrite").parquet(path.rstrip("/") + "/data")


class _TableReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        instance = self.cls()
        instance._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(instance, metadata)
        instance.model_table = self.sparkSession.read.parquet(path.rstrip("/") + "/data")
        return instance


class TableModel(Model, MLReadable, MLWritable):
    """A fitted stage whose model is a table, saved as Parquet beside the stage's params."""

    maxInlineRows = Param(Params._dummy(), "maxInlineRows", "largest model table inlined in the plan",
                          typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(maxInlineRows=MAX_INLINE_ROWS)
        self.model_table: DataFrame | None = None
        self._inline_cache = None

    def with_table(self, table: DataFrame):
        self.model_table = table
        self._inline_cache = None
        return self

    def inline_rows(self) -> list:
        """The model table's rows, collected once after the size check."""
        if self._inline_cache is None:
            self._inline_cache = bounded_rows(self.model_table, self.getOrDefault("maxInlineRows"),
                                              type(self).__name__)
        return self._inline_cache

    def is_large(self) -> bool:
        """Whether the model table has too many rows to travel with the plan."""
        try:
            self.inline_rows()
        except ModelTooLarge:
            return True
        return False

    def copy(self, extra=None):
        that = super().copy(extra)
        that.model_table = self.model_table
        that._inline_cache = self._inline_cache
        return that

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession
