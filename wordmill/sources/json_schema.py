"""JSON texts without a declared schema: find their fields and types, then read them by these.

What a value is, is a set of facts: which kinds occur at which place inside a field. Sets of facts
merge by union, so the inferred types do not depend on the order or partitioning of the texts.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.session import ship_package

ELEMENT = None  # in a path, stands for every element of an array; names are strings
_MOST_FACTS = 100_000  # facts a task holds before it passes them on
_SCALARS = {"string": T.StringType(), "boolean": T.BooleanType(), "bigint": T.LongType(), "double": T.DoubleType()}


def _whole(digits: str) -> int | float:
    """Whole numbers beyond 64 bits count as double."""
    return 0 if len(digits) < 19 or (len(digits) <= 20 and -(2**63) <= int(digits) < 2**63) else 0.0


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def json_object(text: str | None) -> dict | None:
    """A text as a JSON object whose numbers only keep their kind; None if it is none."""
    try:
        found = json.loads(text or "", parse_int=_whole, parse_float=lambda _: 0.0, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def facts(value: object) -> Iterator[tuple[tuple[str | None, ...], str]]:
    """``(path, kind)`` of a value and of all that it holds; nothing for null."""
    waiting = [((), value)]
    while waiting:
        path, one = waiting.pop()
        if isinstance(one, dict):
            yield path, "struct"
            for name, inner in one.items():
                yield (*path, name), "null"  # the name counts, whatever its value
                waiting.append(((*path, name), inner))
        elif isinstance(one, list):
            yield path, "array"
            waiting += [((*path, ELEMENT), inner) for inner in one]
        elif one is not None:
            yield path, {str: "string", bool: "boolean", int: "bigint", float: "double"}[type(one)]


def data_type(found: Iterator[tuple[tuple[str | None, ...], str]]) -> T.DataType:
    """The type that fits every value with these facts.

    Whole numbers and others give double, any other mixture string. What is always null and the
    element of arrays that are always empty are strings. Names are in code-point order.
    """
    tree: dict = {"kinds": set(), "inner": {}}
    for path, kind in found:
        node = tree
        for step in path:
            node = node["inner"].setdefault(step, {"kinds": set(), "inner": {}})
        node["kinds"].add(kind)

    def typed(node: dict) -> T.DataType:
        kinds = node["kinds"] - {"null"}
        if kinds == {"struct"}:
            return T.StructType([T.StructField(name, typed(node["inner"][name])) for name in sorted(n for n in node["inner"] if n is not ELEMENT)])
        if kinds == {"array"}:
            return T.ArrayType(typed(node["inner"].get(ELEMENT, {"kinds": set(), "inner": {}})))
        return _SCALARS["double" if kinds == {"bigint", "double"} else min(kinds) if len(kinds) == 1 else "string"]

    return typed(tree)


def _type_name(kind: T.DataType) -> str:
    if isinstance(kind, T.StructType):
        return f"struct<{','.join(f'{f.name}:{_type_name(f.dataType)}' for f in kind)}>"
    return f"array<{_type_name(kind.elementType)}>" if isinstance(kind, T.ArrayType) else kind.simpleString()


def _facts_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def table() -> pa.RecordBatch:
        sources, fields, paths, kinds = zip(*counts, strict=True) if counts else ((),) * 4
        # Half a surrogate pair is no character; in a name it becomes a question mark.
        clean = lambda name: name if name is None else name.encode(errors="replace").decode()
        return pa.RecordBatch.from_arrays(
            [pa.array(sources, pa.string()), pa.array(map(clean, fields), pa.string()), pa.array([[clean(n) for n in p] for p in paths], pa.list_(pa.string())),
             pa.array(kinds, pa.string()), pa.array(counts.values(), pa.int64())], names=["source", "field", "path", "kind", "n"])

    for batch in batches:
        for source, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for field, value in (json_object((text.as_py() or b"").decode(errors="replace")) or {}).items():
                counts[source, field, (), "null"] += 0
                counts.update((source, field, *fact) for fact in set(facts(value)))
            if len(counts) > _MOST_FACTS:
                yield table()
                counts.clear()
    yield table()


def _field_facts(texts: DataFrame, text_col: str, source: F.Column) -> DataFrame:
    ship_package(texts.sparkSession)
    found = texts.select(source.cast("string").alias("source"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        _facts_of_texts, "source string, field string, path array<string>, kind string, n long")
    facts_of_field = found.groupBy("source", "field", "path", "kind").agg(F.sum("n").alias("n"))
    return facts_of_field.groupBy("source", "field").agg(
        F.collect_list(F.struct("path", "kind")).alias("facts"), F.sum(F.when(F.size("path") == 0, F.col("n")).otherwise(0)).alias("filled"))


def infer_fields(texts: DataFrame, text_col: str, source: F.Column | None = None) -> DataFrame:
    """``(source, field, type, filled)`` for each top-level field of the texts that are JSON objects.

    ``filled`` counts the objects where the field is present and not null; ``type`` fits all its
    values, as ``data_type`` says. Fields are told apart exactly and by ``source``, if given. Texts
    that are null or not a JSON object are passed over; of a name that an object repeats, the last
    value counts. An object without fields has type ``struct<>``.
    """

    @F.pandas_udf("string")
    def named(found: pd.Series) -> pd.Series:
        return pd.Series([_type_name(data_type((tuple(f["path"]), f["kind"]) for f in one)) for one in found], dtype=object)

    every = _field_facts(texts, text_col, F.lit(None) if source is None else source)
    return every.select("source", "field", named("facts").alias("type"), "filled")


def infer_schema(texts: DataFrame, text_col: str) -> T.StructType:
    """The schema of the JSON objects in a column, fields in code-point order. Its size, not that of the
    texts, is what reaches the driver."""
    rows = _field_facts(texts, text_col, F.lit(None)).collect()
    return T.StructType([T.StructField(r["field"], data_type((tuple(f["path"]), f["kind"]) for f in r["facts"])) for r in sorted(rows, key=lambda r: r["field"])])


def read_json_lines(lines: DataFrame, text_col: str = "value", schema: T.StructType | None = None) -> DataFrame:
    """The JSON objects of a text column as typed rows; lines that are none are left out.

    Without a schema, it is inferred from all lines first.
    """
    ship_package(lines.sparkSession)
    schema = schema or infer_schema(lines, text_col)

    @F.pandas_udf("boolean")
    def is_object(texts: pd.Series) -> pd.Series:
        return pd.Series([json_object(t) is not None for t in texts], dtype=bool)

    return lines.where(is_object(F.col(text_col))).select(F.from_json(text_col, schema).alias("found")).select("found.*")
