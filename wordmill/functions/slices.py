"""Python functions over columns that hold few rows as Python objects at a time.

Spark hands a Python function up to 10,000 rows at once. As Python objects, the tokens of so many
texts take many times the memory of the texts, in each running task. Here a function gets its rows in
slices of bounded size, and each slice's results leave as Arrow data before the next one begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 1 << 18


def slices(columns: tuple[pa.Array, ...]) -> Iterator[tuple[pa.Array, ...]]:
    """The rows in order, in parts of at most ``SLICE_BYTES`` or one row."""
    rows = len(columns[0])
    if rows < 2 or sum(c.nbytes for c in columns) <= SLICE_BYTES:
        yield columns
        return
    half = rows // 2
    yield from slices(tuple(c.slice(0, half) for c in columns))
    yield from slices(tuple(c.slice(half) for c in columns))


def sliced_udf(returns: T.DataType | str) -> Callable[[Callable[..., list]], Callable]:
    """Makes a column function of one that takes a pandas series for each column and returns a list, a value for each row.

    It is non-deterministic for the optimizer, which so evaluates it once, in its own projection,
    instead of inlining it into later expressions or higher-order function lambdas."""
    kind = T.DataType.fromDDL(returns) if isinstance(returns, str) else returns

    def made(function: Callable[..., list]) -> Callable:
        def results(columns: tuple[pa.Array, ...]) -> Iterator[pa.Array]:
            for part in slices(columns):
                series: list[pd.Series] = [c.to_pandas() for c in part]
                yield pa.array(function(*series), to_arrow_type(kind))

        def of_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                yield from results((column,))

        def of_many(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for columns in batches:
                yield from results(columns)

        one = function.__code__.co_argcount == 1
        return F.arrow_udf(of_one if one else of_many, kind).asNondeterministic()

    return made
