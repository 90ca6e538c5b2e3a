"""Jobs over the CSV drop files and the tweets: word counts, lines and lengths, stacking,
validation, batch merge into the post store, and round trips through file and table sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.functions.text import is_blank, split_lines_lf, split_space_words, utf16_length
from wordmill.sinks import files
from wordmill.sinks.keyed_store import KeyedStore
from wordmill.session import work_path
from wordmill.sources.tables import read_table

DROPS_SCHEMA = T.StructType([T.StructField("drop_file", T.StringType()), T.StructField("id", T.StringType()),
                             T.StructField("text", T.StringType()), T.StructField("landed_at", T.TimestampType())])


def drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_drops")


def drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every non-null drop text, split at LF (a CR stays in its line)."""
    return drops(spark, data_dir).where(F.col("text").isNotNull()) \
        .select(F.explode(split_lines_lf(F.col("text"))).alias("line"))


def word_counts(lines: DataFrame) -> DataFrame:
    """``(word, count)`` of words split at single spaces; partial aggregation before the
    shuffle keeps a very common word from gathering its rows in one task."""
    words = lines.select(F.explode(split_space_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Count words and write one ``(word,count)`` text line per word; returns the lines
    read back and parsed (the count follows the last comma)."""
    out_path = out_path or work_path(spark, "word-count")
    counts = word_counts(drop_lines(spark, data_dir))
    files.write_text_lines(counts.select(F.format_string("(%s,%d)", "word", "count").alias("value")), out_path)
    back = files.read_text_lines(spark, out_path)
    line = r"(?s)^\((.*),(\d+)\)\z"
    parsed = F.regexp_extract("value", line, 1), F.regexp_extract("value", line, 2)
    return back.select(parsed[0].alias("word"), parsed[1].cast("long").alias("count"))


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_lines(spark, data_dir).distinct()


def total_length(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = drop_lines(spark, data_dir)
    return lines.agg(F.count(F.lit(1)).alias("lines"),
                     F.coalesce(F.sum(F.char_length("line")), F.lit(0)).cast("long").alias("code_points"),
                     F.coalesce(F.sum(utf16_length(F.col("line"))), F.lit(0)).cast("long").alias("utf16_units"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets and drop-file texts stacked by name, duplicates kept."""
    tweets = read_table(spark, data_dir, "tweets").select(
        F.lit("tweets").alias("source"), F.col("Tweet_Id").alias("id"), F.col("Tweet_text").alias("text"))
    posts = drops(spark, data_dir).select(F.lit("post_drops").alias("source"), "id", "text")
    return tweets.unionByName(posts)


def post_drop_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file: rows, missing ids and texts, ids repeated in the file, and ids already
    delivered by a file that landed earlier."""
    df = drops(spark, data_dir)
    per_file = df.groupBy("drop_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(is_blank(F.col("id")).cast("long")).alias("missing_id"),
        F.sum(is_blank(F.col("text")).cast("long")).alias("missing_text"),
        F.min("landed_at").alias("landed_at"))
    ids = df.where(~is_blank(F.col("id"))).groupBy("drop_file", "id").agg(F.count(F.lit(1)).alias("n"))
    ids = ids.join(per_file.select("drop_file", F.col("landed_at").alias("file_at")), "drop_file")
    first_seen = ids.groupBy("id").agg(F.min("file_at").alias("first_at"))
    flags = ids.join(first_seen, "id").groupBy("drop_file").agg(
        F.sum((F.col("n") > 1).cast("long")).alias("repeated_ids"),
        F.sum((F.col("first_at") < F.col("file_at")).cast("long")).alias("seen_before"))
    out = per_file.join(flags, "drop_file", "left")
    return out.select("drop_file", "rows", "missing_id", "missing_text",
                      F.coalesce("repeated_ids", F.lit(0)).alias("repeated_ids"),
                      F.coalesce("seen_before", F.lit(0)).alias("seen_before"), "landed_at")


MERGE_CUTOFF = "2026-03-15 00:00:00"


def post_store_merge(spark: SparkSession, data_dir: str, store_path: str | None = None,
                     cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Build the post store from the files landed before ``cutoff``, then merge the later
    files into it by id: the row from the file landed last wins. Merging the same files
    again changes nothing."""
    store = KeyedStore(spark, store_path or work_path(spark, "post-store"), ["id"], ["landed_at"])
    rows = drops(spark, data_dir).where(~is_blank(F.col("id"))).select("id", "text", "drop_file", "landed_at")
    before = F.col("landed_at") < F.to_timestamp(F.lit(cutoff))
    store.upsert(rows.where(before), 0)
    store.upsert(rows.where(~before), 1)
    return store.read().select("id", "text", "drop_file", "landed_at")


def gzip_sink(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    out_path = out_path or work_path(spark, "drops-json-gz")
    files.write_gzip_json(drops(spark, data_dir).select(*DROPS_SCHEMA.fieldNames()), out_path)
    return files.read_json(spark, out_path, DROPS_SCHEMA)


def table_overwrite(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Save all tweets as a managed table, then overwrite it with the English tweets."""
    name = name or f"tweets_{uuid.uuid4().hex[:12]}"
    tweets = read_table(spark, data_dir, "tweets")
    files.table_overwrite(tweets, name)
    files.table_overwrite(tweets.where(F.col("lang") == "en"), name)
    return spark.table(name)


def post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text a post had, with the time from which and until which it held.

    Delivering an unchanged text again starts no version; returning to an earlier text does. Of
    rows that landed at one moment the largest text counts. Rows without an id are ignored.
    """
    landings = drops(spark, data_dir).where(F.col("id").rlike(r"\S")).groupBy("id", "landed_at").agg(F.max("text").alias("text"))
    in_time = Window.partitionBy("id").orderBy("landed_at")
    changed = (F.row_number().over(in_time) == 1) | ~F.col("text").eqNullSafe(F.lag("text").over(in_time))
    return landings.withColumn("changed", changed).where("changed").select(
        "id", F.row_number().over(in_time).alias("version"), "text", F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_time).alias("valid_to"))


def table_insert(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Create an (id, text) table holding the tweets, then insert the drop rows by position."""
    name = name or f"posts_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} (id STRING, text STRING) USING parquet")
    files.table_insert(read_table(spark, data_dir, "tweets").select("Tweet_Id", "Tweet_text"), name)
    files.table_insert(drops(spark, data_dir).select("id", "text"), name)
    return spark.table(name)


# DuckDB SQL stating what some of these jobs return, over the tables as views.
UNION_ALL_SQL = """
SELECT 'tweets' AS source, Tweet_Id AS id, Tweet_text AS text FROM tweets
UNION ALL
SELECT 'post_drops' AS source, id, text FROM post_drops
"""

DISTINCT_LINES_SQL = """
SELECT DISTINCT unnest(string_split(text, chr(10))) AS line FROM post_drops WHERE text IS NOT NULL
"""

TABLE_OVERWRITE_SQL = """
SELECT * FROM tweets WHERE lang = 'en'
"""

TABLE_INSERT_SQL = """
SELECT Tweet_Id AS id, Tweet_text AS text FROM tweets
UNION ALL
SELECT id, text FROM post_drops
"""

GZIP_SINK_SQL = """
SELECT drop_file, id, text, timezone('UTC', landed_at) AS landed_at FROM post_drops
"""

POST_DROP_VALIDATION_SQL = """
WITH files AS (
  SELECT drop_file, count(*) AS rows,
         CAST(sum(CASE WHEN id IS NULL OR regexp_matches(id, '^\\s*$') THEN 1 ELSE 0 END) AS BIGINT) AS missing_id,
         CAST(sum(CASE WHEN text IS NULL OR regexp_matches(text, '^\\s*$') THEN 1 ELSE 0 END) AS BIGINT) AS missing_text,
         min(landed_at) AS landed_at
  FROM post_drops GROUP BY drop_file),
ids AS (
  SELECT p.drop_file, p.id, count(*) AS n, min(f.landed_at) AS file_at
  FROM post_drops p JOIN files f ON p.drop_file = f.drop_file
  WHERE p.id IS NOT NULL AND NOT regexp_matches(p.id, '^\\s*$')
  GROUP BY p.drop_file, p.id),
first_seen AS (SELECT id, min(file_at) AS first_at FROM ids GROUP BY id),
flags AS (
  SELECT i.drop_file,
         CAST(sum(CASE WHEN i.n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_ids,
         CAST(sum(CASE WHEN s.first_at < i.file_at THEN 1 ELSE 0 END) AS BIGINT) AS seen_before
  FROM ids i JOIN first_seen s ON i.id = s.id GROUP BY i.drop_file)
SELECT f.drop_file, f.rows, f.missing_id, f.missing_text,
       coalesce(g.repeated_ids, 0) AS repeated_ids, coalesce(g.seen_before, 0) AS seen_before,
       timezone('UTC', f.landed_at) AS landed_at
FROM files f LEFT JOIN flags g ON f.drop_file = g.drop_file
"""

# DuckDB SQL over post_drops stating what total_length returns: lines split at LF, lengths in
# code points and in UTF-16 units (one more unit for each character beyond U+FFFF).
TOTAL_LENGTH_SQL = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM post_drops WHERE text IS NOT NULL)
SELECT count(*) AS lines,
       CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS code_points,
       CAST(coalesce(sum(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))), 0) AS BIGINT)
         AS utf16_units
FROM lines
"""

# DuckDB SQL over post_drops stating what word_count returns (same word rule as split_words).
WORD_COUNT_SQL = r"""
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM post_drops WHERE text IS NOT NULL),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT word, count(*) AS count FROM w GROUP BY word
"""
