"""Arguments of tool calls: read as JSON, checked against a JSON schema and written canonically."""

from __future__ import annotations

import json
import re
from collections.abc import Hashable, Iterator

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
# Keywords that say nothing about which values are valid.
_REMARKS = frozenset("$schema $id $anchor $comment $defs definitions title description default deprecated examples format readOnly writeOnly".split())
_KNOWN = _REMARKS | frozenset(
    "$ref type enum const allOf anyOf oneOf not properties patternProperties additionalProperties required minProperties maxProperties "
    "items prefixItems minItems maxItems uniqueItems minLength maxLength pattern minimum maximum exclusiveMinimum exclusiveMaximum multipleOf".split())


class SchemaError(ValueError):
    """The schema itself cannot be used."""


def _is(value: object, kind: object) -> bool:
    if not isinstance(kind, str) or kind not in _TYPES:
        raise SchemaError(f"no type {kind!r}")
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def _identity(value: object) -> Hashable:
    """Equal for equal JSON values: true is not 1, but 1.0 is."""
    if isinstance(value, dict):
        return "object", frozenset((k, _identity(v)) for k, v in value.items())
    if isinstance(value, list):
        return "array", tuple(map(_identity, value))
    return isinstance(value, bool), value


def _target(root: object, ref: object) -> object:
    if not isinstance(ref, str) or not ref.startswith("#"):
        raise SchemaError(f"cannot follow {ref!r}")
    found = root
    for step in ref[1:].split("/")[1:]:
        step = step.replace("~1", "/").replace("~0", "~")
        if not isinstance(found, dict) or step not in found:
            raise SchemaError(f"cannot follow {ref!r}")
        found = found[step]
    return found


def schema_errors(value: object, schema: object, at: str = "$", root: object = None) -> Iterator[str]:
    """What in ``value`` breaks a JSON schema, each with its place.

    Raises ``SchemaError`` for what is not a schema or holds a keyword not known here, and other
    errors where a keyword has a value of a wrong kind.
    """
    root = schema if root is None else root
    if isinstance(schema, bool):
        if not schema:
            yield f"{at}: not allowed"
        return
    if not isinstance(schema, dict):
        raise SchemaError("neither an object nor true or false")
    if unknown := sorted(schema.keys() - _KNOWN):
        raise SchemaError(f"unknown keyword {unknown[0]}")
    broken = lambda part: any(True for _ in schema_errors(value, part, at, root))

    if "$ref" in schema:
        yield from schema_errors(value, _target(root, schema["$ref"]), at, root)
    kinds = schema.get("type", [])
    kinds = kinds if isinstance(kinds, list) else [kinds]
    if kinds and not any([_is(value, k) for k in kinds]):
        yield f"{at}: not {' or '.join(kinds)}"
        return
    allowed = schema.get("enum", []) + ([schema["const"]] if "const" in schema else [])
    if ("enum" in schema or "const" in schema) and _identity(value) not in map(_identity, allowed):
        yield f"{at}: not one of the allowed values"
    for part in schema.get("allOf", []):
        yield from schema_errors(value, part, at, root)
    if "anyOf" in schema and all([broken(part) for part in schema["anyOf"]]):
        yield f"{at}: fits none of the choices"
    if "oneOf" in schema and sum(not broken(part) for part in schema["oneOf"]) != 1:
        yield f"{at}: does not fit exactly one of the choices"
    if "not" in schema and not broken(schema["not"]):
        yield f"{at}: fits what is ruled out"

    if isinstance(value, dict):
        yield from _object_errors(value, schema, at, root)
    elif isinstance(value, list):
        first = schema.get("prefixItems", [])
        for i, item in enumerate(value):
            yield from schema_errors(item, first[i] if i < len(first) else schema.get("items", True), f"{at}[{i}]", root)
        if schema.get("uniqueItems") and len(set(map(_identity, value))) < len(value):
            yield f"{at}: repeats an item"
    elif isinstance(value, str):
        if "pattern" in schema and not re.search(schema["pattern"], value):
            yield f"{at}: does not match the pattern"
    elif isinstance(value, (int, float)) and not isinstance(value, bool):
        if (value < schema.get("minimum", value) or value > schema.get("maximum", value)
                or "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"]
                or "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"]):
            yield f"{at}: out of bounds"
        if "multipleOf" in schema and value % schema["multipleOf"]:
            yield f"{at}: not a multiple of {schema['multipleOf']}"
    for kind, name in ((dict, "Properties"), (list, "Items"), (str, "Length")):
        if isinstance(value, kind) and not schema.get(f"min{name}", 0) <= len(value) <= schema.get(f"max{name}", len(value)):
            yield f"{at}: too short or too long"


def _object_errors(value: dict, schema: dict, at: str, root: object) -> Iterator[str]:
    yield from (f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value)
    named, patterns, rest = schema.get("properties", {}), schema.get("patternProperties", {}), schema.get("additionalProperties", True)
    for k in sorted(value):
        parts = ([named[k]] if k in named else []) + [part for pattern, part in patterns.items() if re.search(pattern, k)]
        if not parts and rest is False:
            yield f"{at}.{k}: unknown"
        for part in parts or [rest] * (rest is not False):
            yield from schema_errors(value[k], part, f"{at}.{k}", root)


def _storable(text: str) -> str:
    """Write half surrogate pairs, which no UTF-8 text can hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def canonical_json(value: object) -> str:
    """JSON with sorted keys, no spare white space and characters as they are."""
    return _storable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def check_arguments(call_id: str | None, name: str | None, arguments: str | None, result: str | None, schema: str | None) -> tuple[str, list[str]]:
    """The canonical record of a call and what is wrong with its arguments or with their schema.

    Arguments that are not JSON stay as text.
    """
    record = {"arguments": arguments, "id": call_id, "name": name, "result": result}
    try:
        value = json.loads(arguments or "{}")
        line = canonical_json(record | {"arguments": value})
    except (ValueError, RecursionError):
        return canonical_json(record), ["arguments are not JSON"]
    if name is None or schema is None:
        return line, [] if name is None else ["no such tool"]
    try:
        return line, [_storable(e) for e in schema_errors(value, json.loads(schema))]
    except SchemaError as e:
        return line, [_storable(f"schema: {e}")]
    except (ValueError, TypeError, AttributeError, LookupError, ArithmeticError, RecursionError, re.error):
        return line, ["schema: not usable"]
