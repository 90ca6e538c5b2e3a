"""URL filters over time: block lists change, and a capture is judged by the lists of its day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 30  # width of the time buckets in which captures and entries meet


def url_host(url: Column) -> Column:
    """Lower-case host of a url, without a final dot; null where there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list_name, domain, valid_from, valid_to)`` from dated list entries.

    ``entries`` has ``list_name``, ``domain``, ``listed`` (whether the entry adds the domain or takes
    it off) and ``dated``. An entry holds until the next one of its list and domain; ``valid_to``
    is exclusive, and null while the entry still holds. Entries that hold for no time, repeat, or
    lack a value are left out; of two with one date, the one that adds wins.
    """
    known = (entries.select("list_name", F.lower("domain").alias("domain"), "listed", "dated").dropna()
             .groupBy("list_name", "domain", "dated").agg(F.max("listed").alias("listed")))
    following = Window.partitionBy("list_name", "domain").orderBy("dated")
    return (known.withColumn("valid_to", F.lead("dated").over(following)).where("listed")
            .select("list_name", "domain", F.col("dated").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture against the list entries active when it was fetched.

    Returns one row per input row: ``id_col``, ``url_col``, ``time_col``, ``blocked`` and ``lists``,
    the sorted names of the lists that held the url's host or a domain above it. A capture without
    a url, host or time is not blocked. Ids may be null or repeat; other columns are ignored.

    Each distinct host and time is looked up once. Captures meet the intervals under their domain
    and time bucket, so a host with many captures or a domain with a long history is spread out.
    """
    source = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"),
                             url_host(F.col(url_col)).alias("host"))
    bucket = lambda t: F.floor(F.unix_seconds(t.cast("timestamp")) / (86400 * PERIOD_DAYS))
    moments = source.where("host is not null and at is not null").select("host", "at").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = moments.select("host", "at", F.explode(above).alias("domain"), bucket(F.col("at")).alias("period"))

    last = captures.agg(F.max(F.col(time_col))).first()[0]
    if last is None:
        hits = moments.select("host", "at", F.array().cast("array<string>").alias("lists"))
    else:
        until = F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))
        spans = validity_intervals(entries).where(F.col("valid_from") <= F.lit(last)).select(
            "*", F.explode(F.sequence(bucket(F.col("valid_from")), bucket(until))).alias("period"))
        active = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
        hits = (asked.join(spans, ["domain", "period"]).where(active)
                .groupBy("host", "at").agg(F.array_sort(F.collect_set("list_name")).alias("lists")))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return source.join(hits, ["host", "at"], "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col), (F.size(lists) > 0).alias("blocked"), lists.alias("lists"))
