"""Mailbox jobs: ingest, corrupt-record parsing, raw decoding, search, lookup by id,
sender counts and the token chain over landed snippets."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.annotation import DocumentAssembler, Finisher, SentenceDetector, Tokenizer
from wordmill.session import work_path
from wordmill.sinks import files
from wordmill.sources import mail
from wordmill.sources.tables import read_table


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_export")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages an ingest lands: one per id, latest version, with sender."""
    return mail.latest_messages(mail.parse_lines(export_lines(spark, data_dir))).drop("export_file", "line_no")


def json_corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    df = mail.parse_lines(export_lines(spark, data_dir))
    return df.select("export_file", "line_no", *mail.MAIL_COLUMNS, mail.CORRUPT)


def mailbox_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Land the export into the Parquet mail table (append, newer versions only) and its
    quarantine table, then read the mail table back: one row per id."""
    table_path = table_path or work_path(spark, "mail-table")
    quarantine_path = quarantine_path or work_path(spark, "mail-quarantine")
    mail.land_export(spark, export_lines(spark, data_dir), table_path, quarantine_path, uuid.uuid4().hex)
    return mail.read_mail_table(spark, table_path)


def append_messages(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Append the newest export to an external table whose folder holds the earlier messages.

    Every message line is kept, older versions included. If all lines are of one export, its first
    message counts as the earlier one.
    """
    name, path = name or f"mail_{uuid.uuid4().hex[:12]}", work_path(spark, "mail-external")
    parsed = mail.parse_lines(export_lines(spark, data_dir)).where(F.col(mail.CORRUPT).isNull() & F.col("id").isNotNull())
    place = F.struct("export_file", "line_no")
    ends = parsed.agg(F.min(place).alias("first"), F.max("export_file").alias("newest"))
    marked = parsed.join(F.broadcast(ends)).withColumn("earlier", (F.col("export_file") < F.col("newest")) | (place == F.col("first")))
    marked.where("earlier").select(*mail.MAIL_COLUMNS).write.parquet(path)
    files.table_append(marked.where("not earlier").select(*mail.MAIL_COLUMNS), name, path)
    return spark.table(name)


def token_chain() -> Pipeline:
    return Pipeline(stages=[DocumentAssembler(), SentenceDetector(), Tokenizer(),
                            Finisher(inputCols=["sentence", "token"])])


def mailbox_tokens(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Land the export, reload the mail table through a glob over its part files, take
    (id, snippet as text), fit the token chain, save it, load it and apply the loaded copy."""
    table_path = table_path or work_path(spark, "mail-table")
    mail.land_export(spark, export_lines(spark, data_dir), table_path, table_path + "-quarantine", uuid.uuid4().hex)
    texts = mail.read_mail_table(spark, table_path).select("id", F.col("snippet").alias("text"))
    model_path = table_path + "-token-chain"
    token_chain().fit(texts).write().overwrite().save(model_path)
    out = PipelineModel.load(model_path).transform(texts)
    return out.select("id", "text", "finished_sentence", "finished_token")


def mail_raw_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return mail.decode_raw(messages(spark, data_dir))


def mailbox_search(spark: SparkSession, data_dir: str, address: str = "alerts@notify.belba.example",
                   unread: bool = True) -> DataFrame:
    """Ids of messages from ``address`` (case and surrounding space ignored), unread only
    when ``unread`` is set: the filter a 'from:<address> is:unread' search applies."""
    df = messages(spark, data_dir)
    cond = F.lower(F.trim(F.col("sender"))) == address.strip().lower()
    if unread:
        cond = cond & F.coalesce(F.array_contains("labelIds", "UNREAD"), F.lit(False))
    return df.where(cond).select("id", "threadId", "internalDate")


def messages_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full messages for a list of ids (here every thread id): a left semi join, so a
    repeated id in the list returns its message once."""
    df = messages(spark, data_dir)
    ids = df.select(F.col("threadId").alias("id")).where(F.col("id").isNotNull())
    return df.join(ids, "id", "left_semi").select(*mail.MAIL_COLUMNS, "sender")


def mailbox_sender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: messages, unread messages, distinct threads, first and last time.

    The distinct thread count is a two-level aggregate (sender, thread) then sender, so a
    hot sender is pre-aggregated map-side."""
    df = messages(spark, data_dir).withColumn(
        "ts", F.when(F.col("internalDate").rlike(r"^\d{1,14}$"), F.timestamp_millis(F.col("internalDate").cast("long"))))
    per_thread = df.groupBy("sender", "threadId").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum(F.coalesce(F.array_contains("labelIds", "UNREAD"), F.lit(False)).cast("long")).alias("u"),
        F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
    return per_thread.groupBy("sender").agg(
        F.sum("m").cast("long").alias("messages"), F.sum("u").cast("long").alias("unread"),
        F.count("threadId").alias("threads"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


# DuckDB SQL over mail_export stating what json_corrupt_records returns.
JSON_CORRUPT_RECORDS_SQL = r"""
WITH l AS (SELECT export_file, line_no, line,
                  json_valid(line) AND ltrim(line) LIKE '{%' AS ok
           FROM mail_export WHERE NOT regexp_matches(line, '^\s*$')),
good AS (SELECT export_file, line_no, line FROM l WHERE ok),
parsed AS (
  SELECT export_file, line_no,
         json_extract_string(line, '$.historyId') AS historyId,
         json_extract_string(line, '$.id') AS id,
         json_extract_string(line, '$.internalDate') AS internalDate,
         CAST(json_extract(line, '$.labelIds') AS VARCHAR[]) AS labelIds,
         json_extract_string(line, '$.raw') AS raw,
         CAST(json_extract(line, '$.sizeEstimate') AS INTEGER) AS sizeEstimate,
         json_extract_string(line, '$.snippet') AS snippet,
         json_extract_string(line, '$.threadId') AS threadId,
         CAST(NULL AS VARCHAR) AS _corrupt_record
  FROM good)
SELECT * FROM parsed
UNION ALL
SELECT export_file, line_no, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, line FROM l WHERE NOT ok
"""


# DuckDB SQL over mail_export stating what mailbox_search returns for its default address:
# the latest version of each message, its From address decoded from raw, unread only.
MAILBOX_SEARCH_SQL = r"""
WITH l AS (SELECT export_file, line_no, line FROM mail_export WHERE json_valid(line) AND ltrim(line) LIKE '{%'),
m AS (SELECT export_file, line_no,
             json_extract_string(line, '$.id') AS id,
             json_extract_string(line, '$.historyId') AS historyId,
             json_extract_string(line, '$.threadId') AS threadId,
             json_extract_string(line, '$.internalDate') AS internalDate,
             CAST(json_extract(line, '$.labelIds') AS VARCHAR[]) AS labelIds,
             json_extract_string(line, '$.raw') AS raw
      FROM l),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(TRY_CAST(historyId AS HUGEINT), -1) DESC,
                                         export_file DESC, line_no DESC) AS r
           FROM m WHERE id IS NOT NULL),
latest AS (SELECT * FROM ranked WHERE r = 1),
b AS (SELECT id, threadId, internalDate, labelIds,
             CASE WHEN raw IS NULL THEN NULL ELSE decode(from_base64(rpad(replace(replace(raw, '-', '+'), '_', '/'),
                  CAST(ceil(length(raw) / 4.0) * 4 AS INTEGER), '='))) END AS msg
      FROM latest),
h AS (SELECT *, split_part(msg, chr(13) || chr(10) || chr(13) || chr(10), 1) AS head FROM b),
f AS (SELECT *, trim(regexp_extract(head, '(?i)(?:^|\r\n)From:([^\r\n]*)', 1)) AS from_value FROM h)
SELECT id, threadId, internalDate FROM f
WHERE lower(trim(CASE WHEN regexp_matches(from_value, '<[^>]*>') THEN regexp_extract(from_value, '<([^>]*)>', 1)
                      ELSE from_value END)) = 'alerts@notify.belba.example'
  AND coalesce(list_contains(labelIds, 'UNREAD'), false)
"""


# DuckDB SQL over mail_export stating what messages_by_id returns: the latest version of every
# message whose id is some message's thread id, with its lower-cased From address.
MESSAGES_BY_ID_SQL = r"""
WITH l AS (SELECT export_file, line_no, line FROM mail_export WHERE json_valid(line) AND ltrim(line) LIKE '{%'),
m AS (SELECT export_file, line_no,
             json_extract_string(line, '$.historyId') AS historyId,
             json_extract_string(line, '$.id') AS id,
             json_extract_string(line, '$.internalDate') AS internalDate,
             CAST(json_extract(line, '$.labelIds') AS VARCHAR[]) AS labelIds,
             json_extract_string(line, '$.raw') AS raw,
             CAST(json_extract(line, '$.sizeEstimate') AS INTEGER) AS sizeEstimate,
             json_extract_string(line, '$.snippet') AS snippet,
             json_extract_string(line, '$.threadId') AS threadId
      FROM l),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(TRY_CAST(historyId AS HUGEINT), -1) DESC,
                                         export_file DESC, line_no DESC) AS r
           FROM m WHERE id IS NOT NULL),
latest AS (SELECT * FROM ranked WHERE r = 1),
b AS (SELECT *, CASE WHEN raw IS NULL THEN NULL ELSE decode(from_base64(rpad(replace(replace(raw, '-', '+'), '_', '/'),
                  CAST(ceil(length(raw) / 4.0) * 4 AS INTEGER), '='))) END AS msg
      FROM latest),
f AS (SELECT *, trim(regexp_extract(split_part(msg, chr(13) || chr(10) || chr(13) || chr(10), 1),
                                    '(?i)(?:^|\r\n)From:([^\r\n]*)', 1)) AS from_value,
             regexp_matches(split_part(msg, chr(13) || chr(10) || chr(13) || chr(10), 1), '(?i)(?:^|\r\n)From:') AS has_from
      FROM b)
SELECT historyId, id, internalDate, labelIds, raw, sizeEstimate, snippet, threadId,
       CASE WHEN NOT has_from OR has_from IS NULL THEN NULL
            ELSE lower(trim(CASE WHEN regexp_matches(from_value, '<[^>]*>') THEN regexp_extract(from_value, '<([^>]*)>', 1)
                                 ELSE from_value END)) END AS sender
FROM f WHERE id IN (SELECT threadId FROM latest WHERE threadId IS NOT NULL)
"""


# DuckDB SQL over mail_export stating what mail_raw_decode returns for the latest version of
# each message: sender, display name, subject, date and body of its raw field.
MAIL_RAW_DECODE_SQL = r"""
WITH l AS (SELECT export_file, line_no, line FROM mail_export WHERE json_valid(line) AND ltrim(line) LIKE '{%'),
m AS (SELECT export_file, line_no,
             json_extract_string(line, '$.historyId') AS historyId,
             json_extract_string(line, '$.id') AS id,
             json_extract_string(line, '$.internalDate') AS internalDate,
             CAST(json_extract(line, '$.labelIds') AS VARCHAR[]) AS labelIds,
             json_extract_string(line, '$.raw') AS raw,
             CAST(json_extract(line, '$.sizeEstimate') AS INTEGER) AS sizeEstimate,
             json_extract_string(line, '$.snippet') AS snippet,
             json_extract_string(line, '$.threadId') AS threadId
      FROM l),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce(TRY_CAST(historyId AS HUGEINT), -1) DESC,
                                         export_file DESC, line_no DESC) AS r
           FROM m WHERE id IS NOT NULL),
latest AS (SELECT * FROM ranked WHERE r = 1),
b AS (SELECT *, CASE WHEN raw IS NULL THEN NULL ELSE decode(from_base64(rpad(replace(replace(raw, '-', '+'), '_', '/'),
                  CAST(ceil(length(raw) / 4.0) * 4 AS INTEGER), '='))) END AS msg
      FROM latest),
f AS (SELECT *, string_split(split_part(msg, chr(13) || chr(10) || chr(13) || chr(10), 1), chr(13) || chr(10)) AS lines FROM b),
e AS (SELECT *, trim(substr(list_filter(lines, lambda x: lower(x) LIKE 'from:%')[1], 6), ' ' || chr(9)) AS from_value,
             len(list_filter(lines, lambda x: lower(x) LIKE 'from:%')) > 0 AS has_from FROM f),
g AS (SELECT *, split_part(msg, chr(13) || chr(10) || chr(13) || chr(10), 1) AS head,
             instr(msg, chr(13) || chr(10) || chr(13) || chr(10)) AS cut FROM e)
SELECT id,
       CASE WHEN has_from THEN lower(trim(CASE WHEN regexp_matches(from_value, '<[^>]*>')
            THEN regexp_extract(from_value, '<([^>]*)>', 1) ELSE from_value END)) END AS sender,
       CASE WHEN has_from AND regexp_matches(from_value, '<')
                 AND length(regexp_replace(trim(regexp_extract(from_value, '^([^<]*)<', 1)), '^"(.*)"$', '\1')) > 0
            THEN regexp_replace(trim(regexp_extract(from_value, '^([^<]*)<', 1)), '^"(.*)"$', '\1') END AS display_name,
       trim(substr(list_filter(lines, lambda x: lower(x) LIKE 'subject:%')[1], 9), ' ' || chr(9)) AS subject,
       trim(substr(list_filter(lines, lambda x: lower(x) LIKE 'date:%')[1], 6), ' ' || chr(9)) AS date,
       CASE WHEN cut > 0 THEN substring(msg, cut + 4) END AS body
FROM g
"""
