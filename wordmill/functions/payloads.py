"""Payload columns: lines, JSON objects, CSV lines and gzip bytes."""

from __future__ import annotations

import gzip
import json
import zlib

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def split_csv(line: str | None) -> tuple[list[str] | None, bool]:
    """Cells of a line and whether it is malformed, in one pass from cell to cell."""
    if not line:
        return (None if line is None else []), False
    cells, at = [], 0
    while True:
        if line.startswith('"', at):
            end = line.find('"', at + 1)
            while end >= 0 and line.startswith('"', end + 1):
                end = line.find('"', end + 2)
            if end < 0 or end + 1 < len(line) and line[end + 1] != ",":
                return None, True
            cells.append(line[at + 1 : end].replace('""', '"'))
            end += 1
        else:
            end = line.find(",", at)
            end = len(line) if end < 0 else end
            cells.append(line[at:end])
        if end == len(line):
            return cells, False
        at = end + 1


def csv_parsed(line: Column) -> Column:
    """Struct of a comma-separated line: its ``cells`` and whether it is ``malformed``.

    A cell starting with a double quote ends at a quote not followed by another, and each
    doubled quote inside stands for one; commas inside are kept. Cells are not trimmed, a
    trailing comma gives a trailing empty cell and an empty line has no cells. A null line has
    null cells; so has a malformed one, with an unclosed quote or text after a closing quote.
    """
    _ship()

    @F.pandas_udf(T.StructType([T.StructField("cells", T.ArrayType(T.StringType())), T.StructField("malformed", T.BooleanType())]))
    def _split(lines: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([split_csv(x) for x in lines], columns=["cells", "malformed"])

    return _split(line)


class _Number(float):
    """A JSON number that remembers how it was written."""

    def __new__(cls, text: str):
        number = super().__new__(cls, float(text))
        number.text = text
        return number


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


class _Object(list):
    """A JSON object as its (key, value) pairs in written order."""


def _compact(value) -> str:
    """Compact JSON text of a parsed value; numbers as written, keys in their order."""
    if isinstance(value, _Number):
        return value.text
    if isinstance(value, bool):
        return "true" if value else "false"
    if value is None:
        return "null"
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if not isinstance(value, _Object):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v) for k, v in value) + "}"


def object_fields(payload: str | None) -> dict[str, str | None] | None:
    """Top-level (key, value text) pairs of one JSON object; [] for blank, None if not an object."""
    if payload is None or not payload.strip():
        return {}
    try:
        parsed = json.loads(payload, parse_float=_Number, parse_int=_Number, parse_constant=_no_constant, object_pairs_hook=_Object)
        if not isinstance(parsed, _Object):
            return None
        fields: dict[str, str | None] = {}
        for key, value in parsed:
            fields[key] = value if isinstance(value, str) else (None if value is None else _compact(value))
        "".join(x for field in fields.items() for x in field if x).encode()  # half a surrogate pair is no text
    except (ValueError, RecursionError):
        return None
    return fields


def json_object_fields(payload: Column) -> Column:
    """Top-level fields of a JSON object as ``map<string,string>``.

    String values lose their quotes, JSON null becomes null, numbers and booleans are kept as
    written, nested objects and arrays become compact JSON text with keys in their order.
    Null or blank payloads give an empty map; anything that is not one JSON object gives
    null. (Spark's JSON reader re-formats numbers, so this small parser runs as an Arrow UDF.)
    """
    _ship()

    @F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
    def _fields(values: pd.Series) -> pd.Series:
        return pd.Series([object_fields(v) for v in values])

    return _fields(payload)


def gunzip(data: bytes | None) -> str | None:
    """Decompress one complete gzip stream and decode it as UTF-8; None when not valid gzip."""
    if not data:
        return None
    try:
        raw = gzip.decompress(bytes(data))
    except (OSError, EOFError, zlib.error):
        return None
    return raw.decode("utf-8", "replace")


def gunzip_text(packed: Column) -> Column:
    """Text of a gzip-compressed binary column; null where the bytes are not valid gzip."""
    _ship()

    @F.pandas_udf(T.StringType())
    def _gunzip(values: pd.Series) -> pd.Series:
        return values.map(gunzip)

    return _gunzip(packed)


def _ship() -> None:
    """Make this package importable by the Python workers that run the UDF."""
    from wordmill.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
