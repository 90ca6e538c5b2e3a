"""Python column functions hold few rows at a time, whatever the size of a batch."""

from pyspark.sql import functions as F

from wordmill.functions import slices


def test_functions_get_bounded_slices_in_order(spark):
    @slices.sliced_udf("array<long>")
    def seen(texts):
        return [[sum(map(len, texts)), int(t[:6])] for t in texts]

    rows = spark.range(0, 5000, 1, 1).withColumn("text", F.concat(F.lpad(F.col("id").cast("string"), 6, "0"), F.repeat(F.lit("x"), 994)))
    found = rows.select("id", seen("text").alias("s")).collect()
    assert len(found) == 5000 and all(r.s[1] == r.id for r in found)
    assert max(r.s[0] for r in found) <= slices.SLICE_BYTES


def test_null_rows_and_several_columns(spark):
    @slices.sliced_udf("array<string>")
    def pairs(words, others):
        return [None if a is None or b is None else [*a, *b] for a, b in zip(words, others, strict=True)]

    rows = spark.createDataFrame([(1, ["a"], ["b", None]), (2, None, ["c"]), (3, [], [])], "id int, a array<string>, b array<string>")
    assert {r.id: r.p for r in rows.select("id", pairs("a", "b").alias("p")).collect()} == {1: ["a", "b", None], 2: None, 3: []}
