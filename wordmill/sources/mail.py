"""Mailbox exports: JSON message lines to a typed, deduplicated mail table.

Each export line should be one message object (``historyId, id, internalDate, labelIds,
raw, sizeEstimate, snippet, threadId``); ``raw`` is the whole RFC 822 message in URL-safe
base64. Parsing uses a declared schema matched by field name, so field order and missing
fields do not matter. Lines that are blank, not JSON objects, or lack an id are not
messages and are kept apart with their file and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.functions.columns import evaluated_once
from wordmill.functions.text import decode_utf8, is_blank

# The mail message fields, in the order of the mail table.
MAIL_FIELDS = [
    T.StructField("historyId", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("internalDate", T.StringType()),
    T.StructField("labelIds", T.ArrayType(T.StringType())),
    T.StructField("raw", T.StringType()),
    T.StructField("sizeEstimate", T.IntegerType()),
    T.StructField("snippet", T.StringType()),
    T.StructField("threadId", T.StringType()),
]
MAIL_SCHEMA = T.StructType(MAIL_FIELDS)
MAIL_COLUMNS = [f.name for f in MAIL_FIELDS]
CORRUPT = "_corrupt_record"
# Every value is first taken as text, which no JSON type fails; then it gets the type of its field.
_TEXTS = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in MAIL_COLUMNS]))
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse export lines into the mail fields plus ``line`` and ``_corrupt_record``.

    Blank lines give no row. A line that is a JSON object fills the fields by name and has a
    null ``_corrupt_record``; any other line (plain text, truncated JSON, an object with more text
    behind it, a JSON value that is not an object) has all fields null and ``_corrupt_record`` = the
    line as written. A value of another type than its field's is converted if it can be, else null.
    """
    keep = [c for c in lines.columns if c != line_col]
    df = lines.where(~is_blank(F.col(line_col)))
    # As the only element of an array, an object with anything behind it is not JSON.
    parsed = F.from_json(F.concat(F.lit("["), F.col(line_col), F.lit("]")), _TEXTS, _STRICT)
    df = df.withColumn("__p", evaluated_once(F.when(F.col(line_col).rlike(r"\A[ \t\r\n]*\{"), parsed)))
    first = F.get("__p", 0)
    ok = F.coalesce((F.size("__p") == 1) & first.isNotNull(), F.lit(False))

    def typed(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.ArrayType):
            return F.from_json(first[field.name], field.dataType)
        return first[field.name].try_cast(field.dataType)

    fields = [F.when(ok, typed(f)).alias(f.name) for f in MAIL_FIELDS]
    return df.select(*keep, F.col(line_col).alias("line"), *fields, F.when(~ok, F.col(line_col)).alias(CORRUPT))


def urlsafe_b64_text(raw: Column) -> Column:
    """URL-safe base64 (padding optional) decoded to UTF-8 text; invalid bytes replaced, null if
    it is not base64."""
    standard = F.translate(raw, "-_", "+/")
    bare = F.rtrim(standard, F.lit("="))
    padded = F.rpad(bare, F.ceil(F.length(bare) / 4).cast("int") * 4, F.lit("="))
    return decode_utf8(F.try_to_binary(padded, F.lit("base64")))


def header_block(message: Column) -> Column:
    """The header lines of a message: everything before the first empty line."""
    return F.substring_index(message, "\r\n\r\n", 1)


def body_of(message: Column) -> Column:
    """Everything after the first empty line; null when there is none."""
    pos = F.instr(message, "\r\n\r\n")
    return F.when(pos > 0, F.substring(message, pos + 4, 1 << 30))


def header_value(headers: Column, name: str) -> Column:
    """Trimmed value of the first header called ``name`` (case ignored); null if absent."""
    pattern = rf"(?is)(?:^|\r\n){name}:(.*?)(?:\r\n|\z)"
    found = F.regexp_extract(headers, pattern, 1)
    return F.when(headers.rlike(pattern), F.trim(found, F.lit(" \t")))


def address_of(from_value: Column) -> Column:
    """The address inside <> if present, else the whole value; trimmed and lower-cased."""
    inside = F.regexp_extract(from_value, r"<([^>]*)>", 1)
    return F.lower(F.trim(F.when(from_value.rlike(r"<[^>]*>"), inside).otherwise(from_value)))


def display_name_of(from_value: Column) -> Column:
    """The text before <, trimmed and without surrounding double quotes; null if empty."""
    before = F.trim(F.regexp_extract(from_value, r"^([^<]*)<", 1))
    unquoted = F.regexp_replace(before, r'^"(.*)"$', "$1")
    return F.when(from_value.rlike("<") & (F.length(unquoted) > 0), unquoted)


def sender_of(raw: Column) -> Column:
    """Lower-cased From address of a raw message; null without raw or From header."""
    return address_of(header_value(header_block(urlsafe_b64_text(raw)), "From"))


def latest_messages(parsed: DataFrame) -> DataFrame:
    """One row per message id: the version with the highest historyId as a number, ties to
    the later export file, then the later line. Adds ``sender``, ``export_file`` and ``line_no``.

    A hash aggregate on the id keeping the maximum of an ordering struct; partial
    aggregation runs before the shuffle, so repeated exports of a message shrink map-side.
    """
    messages = parsed.where(F.col(CORRUPT).isNull() & F.col("id").isNotNull())
    order = F.struct(F.col("historyId").try_cast("decimal(38,0)").alias("h"), F.col("export_file").alias("f"),
                     F.col("line_no").alias("l"), F.struct(*MAIL_COLUMNS).alias("m"))
    best = messages.groupBy("id").agg(F.max(order).alias("b"))
    out = best.select(*[F.col(f"b.m.{c}").alias(c) for c in MAIL_COLUMNS], F.col("b.f").alias("export_file"), F.col("b.l").alias("line_no"))
    return out.withColumn("sender", sender_of(F.col("raw")))


def _version(message: DataFrame) -> Column:
    """What orders the versions of a message: a later one is larger."""
    return F.struct(F.coalesce(message["historyId"].try_cast("decimal(38,0)"), F.lit(-1)).alias("h"), message["export_file"].alias("f"), message["line_no"].alias("l"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Lines that are not messages: not JSON objects, or without a non-null id."""
    return parsed.where(F.col(CORRUPT).isNotNull() | F.col("id").isNull()) \
        .select("export_file", "line_no", "line")


def blank_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.where(is_blank(F.col(line_col))).select("export_file", "line_no", F.col(line_col).alias("line"))


def decode_raw(messages: DataFrame) -> DataFrame:
    """Sender, display name, subject, date and body of each message's raw field."""
    text = urlsafe_b64_text(F.col("raw"))
    headers = header_block(text)
    from_value = header_value(headers, "From")
    return messages.select(
        "id",
        address_of(from_value).alias("sender"),
        display_name_of(from_value).alias("display_name"),
        header_value(headers, "Subject").alias("subject"),
        header_value(headers, "Date").alias("date"),
        body_of(text).alias("body"),
    )


def read_mail_table(spark: SparkSession, path: str) -> DataFrame:
    """The landed mail table read through a glob over its part files: latest row per id."""
    df = spark.read.schema(LANDED_SCHEMA).parquet(path.rstrip("/") + "/*.parquet")
    best = df.groupBy("id").agg(F.max(F.struct(_version(df), F.struct(*MAIL_COLUMNS, "sender").alias("m"))).alias("b"))
    return best.select(*[F.col(f"b.m.{c}").alias(c) for c in MAIL_COLUMNS + ["sender"]])


def _read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path.rstrip("/") + "/*.parquet")
    except Exception as err:  # an absent table reads as empty
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


LANDED_SCHEMA = T.StructType(MAIL_FIELDS + [T.StructField("sender", T.StringType()),
                                            T.StructField("export_file", T.StringType()),
                                            T.StructField("line_no", T.IntegerType()),
                                            T.StructField("landed_batch", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("export_file", T.StringType()),
                                  T.StructField("line_no", T.IntegerType()),
                                  T.StructField("line", T.StringType())])


def land_export(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str, batch: str) -> None:
    """Append an export's messages to the Parquet mail table without erasing earlier rows.

    Only versions newer than what the table holds for an id are appended (an anti-join on
    the id with the stored version), so landing the same export again adds nothing. Lines
    that are not messages are appended, once each, to the quarantine table.
    """
    parsed = parse_lines(lines)
    fresh = latest_messages(parsed).withColumn("landed_batch", F.lit(batch))
    landed = _read_if_exists(spark, table_path, LANDED_SCHEMA)
    stored = landed.select(F.col("id").alias("__id"), _version(landed).alias("__version"))
    newer = fresh.join(stored, (fresh["id"] == stored["__id"]) & (stored["__version"] >= _version(fresh)), "left_anti")
    newer.select(*LANDED_SCHEMA.fieldNames()).write.mode("append").parquet(table_path)
    bad = quarantined(parsed).unionByName(blank_lines(lines))
    seen = _read_if_exists(spark, quarantine_path, QUARANTINE_SCHEMA).select("export_file", "line_no")
    bad.join(seen, ["export_file", "line_no"], "left_anti").write.mode("append").parquet(quarantine_path)
