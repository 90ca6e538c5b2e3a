"""Tool calls with repeated and missing ids, and checks of their arguments. All calls are made up for the tests."""

import json
import random

import pytest

from wordmill.llm.json_check import check_arguments
from wordmill.llm.tool_calls import link_tool_calls

CALLS = "conv_id long, turn long, call_id string, after string, name string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string"
SCHEMAS = "name string, schema string"


def _plain(calls, results):
    """``(call_id, turn, depth, status, result)`` of one conversation, call by call."""
    uses = {}
    for _, turn, call, after, *_ in sorted(calls, key=lambda c: c[1]):
        uses.setdefault(call, []).append((turn, after))
    use_at = lambda call, turn: max(sum(t <= turn for t, _ in uses[call]), 1) - 1
    taken, found = {}, []
    for _, turn, call, content in sorted(results, key=lambda r: (r[2] not in uses or r[1] < uses[r[2]][0][0], r[1])):
        at = (call, use_at(call, turn) if call in uses else 0)
        if at in taken:
            found.append((call, turn, None, "repeated", content))
        else:
            taken[at] = (turn, content)

    def depth(call, use):
        steps, seen = 0, set()
        while (call, use) not in seen:
            seen.add((call, use))
            turn, after = uses[call][use]
            if after not in uses:
                return steps + 0
            call, use = after, max(use - 1, 0) if after == call else use_at(after, turn)
            steps += 1
        return None

    for call, used in uses.items():
        for use, (turn, _) in enumerate(used):
            deep, answer = depth(call, use), taken.pop((call, use), None)
            status = "cyclic" if deep is None else "linked" if answer else "unanswered"
            found.append((call, turn, deep, status, answer and answer[1]))
    return found + [(call, turn, None, "orphan", content) for (call, _), (turn, content) in taken.items()]


def test_linking_equals_plain_python(spark):
    rng = random.Random(3)
    calls, results, wanted = [], [], []
    for conv in range(60):
        turns = rng.sample(range(40), 16)
        asked = [(conv, t, rng.choice("abcde"), rng.choice([None, *"abcdex"]), "f", "{}") for t in turns[:9]]
        given = [(conv, t, rng.choice("abcdey"), f"r{t}") for t in turns[9:]]
        calls, results = calls + asked, results + given
        wanted += [(conv, *row) for row in _plain(asked, given)]
    got = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame([("f", "{}")], SCHEMAS))
    found = [(r.conv_id, r.call_id, r.turn, r.depth, r.status, json.loads(r.record)["result"]) for r in got.collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_rows_without_ids_and_equal_rows(spark):
    calls = [(1, 1, None, None, "f", "{}"), (None, 1, "a", None, "f", "{}"), (1, None, "b", None, "f", None), (1, None, "b", None, "f", None)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((calls, CALLS), ([(1, 2, None, "r"), (1, 3, "b", None)], RESULTS), ([], SCHEMAS))]
    got = link_tool_calls(*tables).collect()
    assert sorted((str(r.conv_id), str(r.call_id), r.status, r.copies) for r in got) == [
        ("1", "None", "unnamed", 1), ("1", "None", "unnamed", 1), ("1", "b", "linked", 2), ("None", "a", "unnamed", 1)]
    assert link_tool_calls(*(t.limit(0) for t in tables)).collect() == []


@pytest.mark.parametrize(("schema", "arguments", "errors"), [
    ({"properties": {"a": True, "b": False}}, {"a": 1, "b": 1}, ["$.b: not allowed"]),
    ({"properties": {"a": {"type": "text"}}}, {"a": 1}, ["schema: no type 'text'"]),
    ([], {}, ["schema: neither an object nor true or false"]),
    ({"if": {}}, {}, ["schema: unknown keyword if"]),
    ({"$ref": "#"}, {}, ["schema: not usable"]),
    ({"required": 5}, {}, ["schema: not usable"]),
    ({"properties": {"a": {"$ref": "#/$defs/n"}}, "$defs": {"n": {"type": "integer"}}}, {"a": "x"}, ["$.a: not integer"]),
    ({"properties": {"a": {"anyOf": [{"type": "null"}, {"type": "string", "maxLength": 2}]}}}, {"a": "abc"}, ["$.a: fits none of the choices"]),
    ({"properties": {"a": {"oneOf": [{"type": "integer"}, {"minimum": 3}]}}}, {"a": 4}, ["$.a: does not fit exactly one of the choices"]),
    ({"properties": {"a": {"pattern": "^x", "minLength": 3}}}, {"a": "ab"}, ["$.a: does not match the pattern", "$.a: too short or too long"]),
    ({"properties": {"a": {"enum": [1]}, "b": {"const": 1}}}, {"a": True, "b": 1.0}, ["$.a: not one of the allowed values"]),
    ({"properties": {"a": {"items": {"type": "integer"}, "uniqueItems": True}}}, {"a": [1, 2.0, 1]}, ["$.a: repeats an item"]),
    ({"additionalProperties": {"type": "string"}, "patternProperties": {"^n": {"multipleOf": 2}}}, {"n1": 3, "z": 1},
     ["$.n1: not a multiple of 2", "$.z: not string"]),
])
def test_schema_keywords(schema, arguments, errors):
    assert check_arguments("c", "f", json.dumps(arguments), None, json.dumps(schema))[1] == errors


def test_arguments_that_no_text_can_hold():
    line, errors = check_arguments("c", "f", '{"\\ud800": "é\\ud83d\\ude00"}', None, '{"additionalProperties": false}')
    assert line.encode() and json.loads(line)["arguments"] == {"\ud800": "é😀"} and errors == ["$.\\ud800: unknown"]
    assert check_arguments("c", "f", "[" * 100_000, None, None)[1] == check_arguments("c", "f", "NaN", None, None)[1] == ["arguments are not JSON"]
