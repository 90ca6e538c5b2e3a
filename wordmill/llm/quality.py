"""Quality rules for documents and for the hosts they come from, in built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.columns import evaluated_once
from wordmill.llm.tables import materialise, read_table

WINDOW = 8  # words in a window that counts as repeated when it occurs again
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_SYMBOL_PERCENT = 10  # of a document's characters in words, for a host without failures
MAX_DUP_LINE_PERCENT = 50
MAX_HOST_RATE = 0.8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row and not at each use."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words stand in windows that occur at least twice in ``words``."""
    def paired(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda a: F.transform(a, lambda h, i: F.xxhash64(h, F.get(a, i + step))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):  # from one word to windows of two, four and eight
        hashes = paired(hashes, step)
    windows = F.when(F.size(words) >= WINDOW, F.slice(hashes, 1, F.size(words) - WINDOW + 1))

    def covered(places: Column) -> Column:
        step = lambda k: F.least(F.lit(WINDOW), F.get(places, k + 1) - F.get(places, k))
        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), F.lit(0), lambda total, k: total + step(k))

    def places(pairs: Column) -> Column:
        same = lambda k, other: F.get(pairs, k).h == F.get(pairs, other).h
        twice = F.filter(F.sequence(F.lit(0), F.size(pairs) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(twice, lambda k: F.get(pairs, k).i))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(_let(pairs, places), covered)).otherwise(0)

    return F.coalesce(_let(windows, count), F.lit(0))


def text_metrics(text: Column) -> Column:
    """Struct of a text's counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those that equal an earlier line) and ``n_repeat_words``.
    Words are separated by ASCII white space. Null and empty texts count 0 everywhere."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
                                              _repeated_words(w).alias("repeated")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return _let(F.struct(of_words.alias("w"), of_lines.alias("x")), lambda m: F.struct(
        m.w.n.cast("long").alias("n_words"), m.w.chars.cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        m.x.n.cast("long").alias("n_lines"), m.x.dup.cast("long").alias("n_dup_lines"),
        m.w.repeated.cast("long").alias("n_repeat_words")))


def _base_failed() -> Column:
    """Whether a document has too few words or too many in repeated windows, from its counts."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _cluttered(host_rate: Column) -> Column:
    """Whether a document holds too many symbols for its host or too many repeated lines, from its counts."""
    return ((100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * (1 - host_rate) * F.col("word_chars"))
            | (100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines")))


def host_failure_rates(checked: DataFrame) -> DataFrame:
    """``host`` and its failure ``rate`` from rows of ``(host, failed)``, shrunk towards the mean.

    The prior is a beta distribution fitted to all hosts by the method of moments, so a host
    with few documents stays near the mean until it has evidence of its own. Rows without a
    host are left out.
    """
    hosts = checked.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("x"))
    total = hosts.agg(F.count("*"), F.sum("n"), F.sum("x"), F.sum(F.col("x") * F.col("x") / F.col("n"))).first()
    count, n, x, squares = (float(v or 0) for v in total)
    mean = x / n if n else 0.0
    spread = mean * (1 - mean)
    between = max(squares / n - mean * mean - spread * count / n, 1e-6) if n else 1.0
    strength = max(spread / between - 1, 1.0)
    return hosts.select("host", ((F.col("x") + mean * strength) / (F.col("n") + strength)).alias("rate"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per input row: ``id_col``, the counts of ``text_metrics``, ``base_failed`` and ``kept``.

    ``base_failed`` says that a document has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEATED_PERCENT`` of them in repeated windows. ``kept`` are the others, unless more than
    ``MAX_DUP_LINE_PERCENT`` of their lines repeat an earlier one or they hold too many symbols.
    The limit for symbols is ``MAX_SYMBOL_PERCENT`` less the share of the host's documents that
    fail any of these rules, so a host with a quarter of failures has three quarters of the limit.
    A host with more than ``max_host_rate`` of failures loses all its documents. A null text has
    no words and fails; a document without a host is judged by itself only. Ids may be null or
    repeat; other columns are ignored.
    """
    measured = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                           evaluated_once(text_metrics(F.col(text_col))).alias("m")).select("id", "host", "m.*")
    checked = materialise(measured.withColumn("base_failed", _base_failed()), "quality")
    rates = host_failure_rates(checked.select("host", (F.col("base_failed") | _cluttered(F.lit(0.0))).alias("failed")))
    rate = F.coalesce("rate", F.lit(0.0))
    return checked.join(rates, "host", "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~_cluttered(rate) & (rate <= max_host_rate)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with all their columns.

    Each row is judged by itself and by its host, as in ``judge_documents``, and carries its
    counts until the verdict; only the rates of the hosts are joined to it.
    """
    counts = evaluated_once(text_metrics(F.col("text")))
    measured = docs.select(F.struct("*").alias("doc"), counts.alias("m")).select("doc", "m.*")
    checked = materialise(measured.withColumn("base_failed", _base_failed()), "quality")
    failed = F.col("base_failed") | _cluttered(F.lit(0.0))
    rates = materialise(host_failure_rates(checked.select(F.col("doc.source").alias("host"), failed.alias("failed"))), "host-rates")
    rate = F.coalesce("rate", F.lit(0.0))
    return (checked.join(rates, F.col("doc.source") == F.col("host"), "left")
            .where(~F.col("base_failed") & ~_cluttered(rate) & (rate <= MAX_HOST_RATE)).select("doc.*"))
