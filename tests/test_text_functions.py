"""Word splitting, lengths, line splitting and decoding on built rows."""

from pyspark.sql import functions as F

from wordmill.functions.text import decode_utf8, nonempty_lines, split_space_words, utf16_length


def test_split_space_words_like_java(spark):
    lines = ["a b", " a  b ", "", "   ", "a\tb", "x  ", None]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.w for r in df.select(split_space_words(F.col("line")).alias("w")).collect()]
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], ["a\tb"], ["x"], None]


def test_lengths_in_code_points_and_utf16(spark):
    df = spark.createDataFrame([("a😀",), ("",), (None,), ("é\r",)], "t string")
    got = [(r.n, r.u) for r in df.select(F.char_length("t").alias("n"), utf16_length(F.col("t")).alias("u")).collect()]
    assert got == [(2, 3), (0, 0), (None, None), (2, 2)]


def test_nonempty_lines_drop_empty_pieces_only(spark):
    df = spark.createDataFrame([("a\r\n\nb\fc\n",), ("  \n x",)], "t string")
    got = [r.l for r in df.select(nonempty_lines(F.col("t")).alias("l")).collect()]
    assert got == [["a", "b", "c"], ["  ", " x"]]


def test_decode_replaces_invalid_utf8(spark):
    # Byte strings made up for the test, including invalid UTF-8 sequences.
    values = [b"ok", b"ab\xff", b"\xe2\x82", b"\xf0\x9f\x98\x80", None]
    df = spark.createDataFrame([(v,) for v in values], "v binary")
    got = [r.t for r in df.select(decode_utf8(F.col("v")).alias("t")).collect()]
    assert got == [v.decode("utf-8", "replace") if v is not None else None for v in values]
