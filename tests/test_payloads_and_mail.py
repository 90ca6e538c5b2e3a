"""Payload parsing and mailbox decoding on built rows."""

import base64
import gzip

from pyspark.sql import functions as F

from wordmill.functions.payloads import csv_parsed, gunzip_text, json_object_fields
from wordmill.sources import mail


def test_csv_cells(spark):
    cases = [
        (None, None, False), ("", [], False), ('a,"b,c",d', ["a", "b,c", "d"], False),
        ('a,"b""c",d', ["a", 'b"c', "d"], False), ("a,,c", ["a", "", "c"], False), ("a,b,", ["a", "b", ""], False),
        ('"a"x,b', None, True), ('"a,b', None, True), ('"a""b', None, True), (" a , b", [" a ", " b"], False),
        (",a,b", ["", "a", "b"], False), ('"a"\n', None, True), (",", ["", ""], False), ('""', [""], False), ('"a""",b', ['a"', "b"], False),
        ('"' + "x," * 50_000 + '"', ["x," * 50_000], False), (",".join("c" * 20_000), ["c"] * 20_000, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "line string")
    got = df.select(csv_parsed(F.col("line")).alias("p")).select("p.*").collect()
    assert [(r.cells, r.malformed) for r in got] == [(c[1], c[2]) for c in cases]


def test_json_fields(spark):
    cases = ['{"a": 1, "b": {"c": [1, 2]}, "s": "x y", "n": null, "t": true, "f": 1.50}', "", "  ", None, "{x", "[1]", '"s"',
             '{"a": NaN}', '{"a": "\\ud800"}', '{"a":' + "[" * 100_000]
    df = spark.createDataFrame([(c,) for c in cases], "p string")
    got = [r.m for r in df.select(json_object_fields(F.col("p")).alias("m")).collect()]
    assert got[0] == {"a": "1", "b": '{"c":[1,2]}', "s": "x y", "n": None, "t": "true", "f": "1.50"}
    assert got[1] == {} and got[2] == {} and got[3] == {}
    assert got[4] is None and got[5] is None and got[6] is None
    assert got[7:] == [None, None, None]


def test_gunzip(spark):
    good = gzip.compress("héllo\nworld".encode("utf-8"))
    df = spark.createDataFrame([(good,), (good[:-4],), (b"not gzip",), (b"",)], "b binary")
    assert [r.t for r in df.select(gunzip_text(F.col("b")).alias("t")).collect()] == ["héllo\nworld", None, None, None]


def test_mail_lines_and_raw(spark):
    # Messages and addresses made up for the test.
    raw = "From: \"Ann Lee\" <Ann.Lee@Example.COM>\r\nSubject: Hi there\r\nDate: Mon, 02 Feb 2026 10:00:00 +0000\r\n\r\nBody?\r\nline"
    enc = base64.urlsafe_b64encode(raw.encode("utf-8")).decode("ascii").rstrip("=")
    lines = [
        ("f1", 1, '{"id": "m1", "historyId": "5", "raw": "%s", "labelIds": ["UNREAD"]}' % enc),
        ("f1", 2, '{"historyId": "7", "id": "m1", "labelIds": ["INBOX"], "raw": "%s"}' % enc),
        ("f1", 3, "just a sentence"), ("f1", 4, "   "), ("f1", 5, '{"id": "m2", "historyId": "1"'),
        ("f2", 1, '{"historyId": "3", "snippet": "no id"}'), ("f2", 2, '["m3"]'),
    ]
    df = spark.createDataFrame(lines, "export_file string, line_no int, line string")
    parsed = mail.parse_lines(df)
    assert parsed.count() == 6
    corrupt = {r.line_no for r in parsed.where(F.col("_corrupt_record").isNotNull()).collect() if r.export_file == "f1"}
    assert corrupt == {3, 5}
    latest = mail.latest_messages(parsed).collect()
    assert len(latest) == 1 and latest[0].historyId == "7" and latest[0].sender == "ann.lee@example.com"
    decoded = mail.decode_raw(mail.latest_messages(parsed)).collect()[0]
    assert (decoded.display_name, decoded.subject, decoded.body) == ("Ann Lee", "Hi there", "Body?\r\nline")


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    from pyspark.sql import types as T

    from wordmill.sinks import files

    values = ["", " ", '"', '""', "a\r\nb", None, " x ", "a,b", 'say "hi"', "\\", 'a\\"b', '"q"', "x\r", "\n"]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("t", T.StringType())])
    path = str(tmp_path / "csv")
    files.write_csv(spark.createDataFrame(list(enumerate(values)), schema), path)
    back = {r.i: r.t for r in files.read_csv(spark, path, schema).collect()}
    assert [back[i] for i in range(len(values))] == values


def test_mail_header_runs_to_the_line_end(spark):
    # Message made up for the test.
    raw = "From: a@example.com\r\nSubject:\t two\nparts \r\nDate: x\r\n\r\nb"
    enc = base64.urlsafe_b64encode(raw.encode()).decode()
    df = spark.createDataFrame([("m1", enc), ("m2", "!"), ("m3", None)], "id string, raw string")
    got = {r.id: (r.sender, r.subject, r.date, r.body) for r in mail.decode_raw(df).collect()}
    assert got == {"m1": ("a@example.com", "two\nparts", "x", "b"), "m2": (None,) * 4, "m3": (None,) * 4}


def test_line_without_id_keeps_its_text(spark):
    line = '{"historyId": "x3", "snippet": "no id"}'
    parsed = mail.parse_lines(spark.createDataFrame([("f", 1, line)], "export_file string, line_no int, line string"))
    assert [r.line for r in mail.quarantined(parsed).collect()] == [line]
