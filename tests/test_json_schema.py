"""Schema inference on JSON texts, and strict reading of mail lines. All texts are made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F

from wordmill.plans import payloads
from wordmill.session import work_path
from wordmill.sinks import files
from wordmill.sources import json_schema, mail

OBJECTS = [
    '{"a": 1, "b": [], "c": {"y": 1, "X": null}, "d": null, "ID": true, "m": [1, {"k": 2}], "n": [[1], [2.5]]}',
    ' \t{"a": 2.5, "b": [], "c": {"y": "t", "é": [null]}, "id": false, "big": 123456789012345678901234567890, "n": []}',
    '{"a": null, "e": {}, "s": 1, "max": 9223372036854775807, "t": {"u": {"v": 1e3}}}', '{"s": [1], "a": 1, "a": 7}', "{}",
]
OTHERS = [None, "", "[1]", "1", '"x"', '{"z": 1} x', "{'z': 1}", '{"z": NaN}', '{"z": 1', '{"z": 01}', '{"z": 1}{"z": 2}', "plain", '{"z":' + "[" * 100_000]
WANT = {"a": ("double", 3), "b": ("array<string>", 2), "c": ("struct<X:string,y:string,é:array<string>>", 2), "d": ("string", 0), "ID": ("boolean", 1),
        "id": ("boolean", 1), "m": ("array<string>", 1), "n": ("array<array<double>>", 2), "big": ("double", 1), "e": ("struct<>", 1), "s": ("string", 2),
        "max": ("bigint", 1), "t": ("struct<u:struct<v:double>>", 1)}


@pytest.mark.parametrize("parts", [1, 4])
def test_types_do_not_depend_on_the_order(spark, parts):
    texts = OBJECTS + OTHERS
    random.Random(parts).shuffle(texts)
    table = spark.createDataFrame([(t,) for t in texts], "t string").repartition(parts)
    got = json_schema.infer_fields(table, "t").collect()
    assert {r.field: (r.type, r.filled) for r in got} == WANT and len(got) == len(WANT)
    assert json_schema.infer_fields(table.where("false"), "t").collect() == []


def test_lines_are_read_by_their_inferred_schema(spark):
    rows = [{"n": 1, "s": "a", "l": [1, 2]}, {"n": 2.5, "o": {"x": True}}, {"s": None, "l": []}]
    path = work_path(spark, "json")
    files.write_text_lines(spark.createDataFrame([(json.dumps(r),) for r in rows] + [("no json",)], "value string"), path)
    got = sorted((r.asDict(True) for r in files.read_json(spark, path).collect()), key=str)
    assert got == sorted(({"l": r.get("l"), "n": r.get("n"), "o": r.get("o"), "s": r.get("s")} for r in rows), key=str)


def test_fields_of_the_tables(spark, sf001):
    got = {(r.source, r.field): (r.type, r.filled) for r in payloads.json_schema_inference(spark, sf001).collect()}
    lines = [json_schema.json_object(r.line) for r in spark.read.parquet(f"{sf001}/mail_export.parquet").collect()]
    for name in mail.MAIL_COLUMNS:
        assert got["mail_export", name][1] == sum(1 for o in lines if o and o.get(name) is not None)
    assert got["mail_export", "labelIds"][0] == "array<string>" and got["mail_export", "sizeEstimate"][0] == "bigint"


def test_mail_lines_are_strictly_json_objects(spark):
    good = {'\t{"id":"m3"} ': "m3", '{"id":"m4","sizeEstimate":"12","labelIds":"X","historyId":5}': "m4", '{"id":"a","id":"b"}': "b", '{"id":7,"x":{"y":[1]}}': "7",
            '{"id":"m5","labelIds":["a",null,3],"sizeEstimate":{"k":1}}': "m5", "{}": None}
    bad = ['{"id":"m1"} trailing', "{'id':'m2'}", '{"id":NaN}', "[1]", '"x"', '{"id":"m6"}{"id":"m7"}', '{"id":"m6"},{"id":"m7"}', "{id:1}", '{"id":01}', '{"a":1,}', "[{}]", '{"id":"x"', "}"]
    table = spark.createDataFrame([("f", i, t) for i, t in enumerate([*good, *bad])], "export_file string, line_no int, line string")
    got = {r.line: r for r in mail.parse_lines(table).collect()}
    assert {t: got[t].id for t in good} == good and all(got[t]._corrupt_record is None for t in good)
    assert [t for t in bad if got[t]._corrupt_record != t or got[t].id is not None] == []
    four, five = (next(r for r in got.values() if r.id == i) for i in ("m4", "m5"))
    assert (four.sizeEstimate, four.labelIds, four.historyId) == (12, None, "5") and (five.sizeEstimate, five.labelIds) == (None, ["a", None, "3"])


def test_ties_go_to_the_later_export_also_across_landings(spark):
    line = lambda text: '{"id": "m", "historyId": "5", "snippet": "%s"}' % text
    table, apart = work_path(spark, "mail"), work_path(spark, "apart")
    for n, (file, text) in enumerate([("e2", "second"), ("e1", "first"), ("e3", "third"), ("e3", "third")]):
        mail.land_export(spark, spark.createDataFrame([(file, 1, line(text))], "export_file string, line_no int, line string"), table, apart, str(n))
        assert mail.read_mail_table(spark, table).first().snippet == ("third" if n > 1 else "second")
    assert spark.read.parquet(table).where(F.col("id").isNotNull()).count() == 2
