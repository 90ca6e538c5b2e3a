"""Column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(column: Column) -> Column:
    """``column``, computed once per row in its own projection.

    Spark's optimizer collapses adjacent projections by copying a column's expression into
    each later use, including into the body of higher-order functions (``transform``,
    ``filter`` ...), where it is then re-evaluated for every array element: reading one
    element of a derived array inside a lambda becomes linear, and a loop over it
    quadratic. A projection holding a non-deterministic expression is never collapsed, so
    wrapping the definition in this no-op condition keeps the
    column materialised once per row. (A comparison with ``rand`` would not do: the optimizer
    folds ``rand() < 2`` to true; a partition id compared with zero it cannot fold,
    and unlike a row id it is allowed on streams.)
    """
    return F.when(F.spark_partition_id() >= F.lit(0), column)
