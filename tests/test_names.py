"""Only runs of tokens that are names reach the join with the catalogue."""

from pyspark.sql import functions as F

from wordmill.operators.names import _possible_names, name_table


def test_beginnings_of_names_are_not_joined(spark):
    names = spark.createDataFrame([("Port Lunda", 1), ("Port Lunda North", 2), ("Port", 3), ("Old Mill Lane", 4)], "name string, id int")
    table = name_table(names, "name", F.col("id"))
    texts = spark.createDataFrame([(["the", "Port", "Lunda", "North", "Old", "Mill", "Road"],), (["Old", "Mill"],), ([],)], "words array<string>")
    found = [[tuple(run) for run in r.runs] for r in texts.select(_possible_names(table)("words").alias("runs")).collect()]
    assert found == [[(1, 1), (1, 2), (1, 3)], [], []]
