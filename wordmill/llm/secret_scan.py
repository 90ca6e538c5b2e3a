"""Secret scans: one automaton for all rules reads every text once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.llm.automata import compile_patterns, longest_match, match_starts
from wordmill.llm.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. The leftmost longest matches of ``pattern`` that do not overlap are
    taken; of these, a match is reported if what follows its ``prefix`` has ``least``
    characters. ``prefix`` is a Python pattern. ``rest`` is an optional group that belongs to the
    match where it follows ``pattern``."""

    kind: str
    pattern: str
    least: int = 1
    prefix: str = ""
    rest: str = ""


_NAME = "([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
BASE_RULES = (
    Rule("assign", _NAME + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6, r"""[^:=]*[:=]\x20*["']?"""),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}"),
)
# What follows the first line of a private key: all up to its last line or, where that is missing, header
# lines, runs of key characters and one shorter run, which may be the word after a key that is cut off.
_BETWEEN = r"""([\x00-\x20"'+,;>#*|]|\\[nrt])*"""
_KEY_REST = (r"((-{0,4}[^-])*-----END [A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----"
             rf"|({_BETWEEN}(Proc-Type|DEK-Info|Version|Comment|Charset|Hash): [^\n\\]*)*"
             rf"({_BETWEEN}[A-Za-z0-9+/=]{{16,}})*({_BETWEEN}[A-Za-z0-9+/=]{{1,15}})?)?")
# Public formats of tokens that services issue.
TOKEN_RULES = (
    Rule("github", "(gh[opsur]_[A-Za-z0-9]+|github_pat_[A-Za-z0-9_]+)", 40),
    Rule("gitlab", "glpat-[A-Za-z0-9_-]+", 26),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("npm", "npm_[A-Za-z0-9]+", 40),
    Rule("private_key", "-----BEGIN [A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----", rest=_KEY_REST),
    Rule("slack", "xox[abeprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", "[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    Rule("url_login", r"[a-z]+://[A-Za-z0-9._~-]+:[^\x00-\x20/@]+@", 3, r"[^:]*://[^:]*:"),
)


@cache
def compiled(rules: tuple[Rule, ...]):
    """The automaton of all rules together, one for each rule, and the prefixes."""
    return (compile_patterns([r.pattern for r in rules], backwards=True, anywhere=True),
            [compile_patterns([r.pattern + r.rest]) for r in rules],
            [re.compile(r.prefix.encode()) for r in rules])


def find_secrets(data: bytes, rules: tuple[Rule, ...], automata: tuple) -> list[tuple[int, int, int]]:
    """``(start, rule number, end)`` of every secret in a UTF-8 text, in bytes, by start and rule.

    ``automata`` is ``compiled(rules)``.
    """
    scanner, single, prefixes = automata
    free, found = [0] * len(rules), []
    for start, rule in reversed(match_starts(scanner, data)):
        if start < free[rule]:
            continue
        free[rule] = end = longest_match(single[rule], data, start)
        if end - prefixes[rule].match(data, start, end).end() >= rules[rule].least:
            found.append((start, rule, end))
    return sorted(found)


def _in_code_points(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans with offsets in code points: bytes that continue a character do not count."""
    at, count, places = 0, 0, {}
    for place in sorted({p for start, _, end in spans for p in (start, end)}):
        count += place - at - sum(0x80 <= b < 0xC0 for b in data[at:place]) if not data[at:place].isascii() else place - at
        at = place
        places[place] = count
    return [(places[start], rule, places[end]) for start, rule, end in spans]


def _scan(rules: tuple[Rule, ...]):
    kinds, automata = [r.kind for r in rules], compiled(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch.column(1):
                data = text.as_py() or b""
                spans.append([{"kind": kinds[r], "start": s, "end": e}
                              for s, r, e in _in_code_points(data, find_secrets(data, rules, automata))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])

    return run


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """One row per input row: ``id_col`` and ``spans``, an array of ``(kind, start, end)``.

    Offsets count code points, the end exclusive. Spans of one kind do not overlap; spans of
    different kinds may. They are ordered by start, then by the order of ``rules``. A null or
    empty text has no spans; ids may be null or repeat; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    schema = T.StructType([source.schema["id"], T.StructField("spans", T.ArrayType(span))])
    return source.mapInArrow(_scan(rules), schema).withColumnRenamed("id", id_col)


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    kinds = [r.kind for r in BASE_RULES]
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
        F.sha2(_joined(F.filter(spans, lambda s: s.kind.isin(kinds))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"))


def _masked(text: str | None, rules: tuple[Rule, ...], automata: tuple) -> str | None:
    data, done, parts = (text or "").encode(), 0, []
    for start, rule, end in find_secrets(data, rules, automata):
        if start >= done:
            parts += [data[done:start], f"[{rules[rule].kind}]".encode()]
        done = max(done, end)
    return b"".join([*parts, data[done:]]).decode() if parts else text


def mask_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by its kind in brackets; all rows stay.

    Overlapping secrets become one mark. Texts without secrets, nulls and all other columns are
    unchanged.
    """
    automata = compiled(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [_masked(text.as_py(), rules, automata) for text in batch.column(at)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
