"""License scans: ordered signature rules over whole texts, in built-in Spark functions.

A text is reduced to lower-case words. Signatures are regular expressions over those words; a
cheap test of the text and a keyword for each signature decide which of them run at all. Of the
places found, one that lies inside another of the same or a higher rank is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.columns import evaluated_once
from wordmill.llm.tables import read_table

# Licenses: label | keywords, of which every name holds one | names | version | words of the SPDX identifier | words of the web address.
# Names and versions are patterns over lower-case words joined by single spaces.
LICENSES = """
agpl-3.0 | affero;agpl | gnu affero general public license;affero general public license;gnu agpl;agpl | 3( 0)? | agpl 3 0( only| or later)? | gnu org licenses agpl( 3 0)?
gpl-1.0 | gpl;gnu | gnu general public license;gnu gpl;gpl | 1( 0)? | gpl 1 0( only| or later)? | gnu org licenses old licenses gpl 1 0
gpl-2.0 | gpl;gnu | gnu general public license;gnu gpl;gpl | 2( 0)? | gpl 2 0( only| or later)? | gnu org licenses (old licenses )?gpl 2 0
gpl-3.0 | gpl;gnu | gnu general public license;gnu gpl;gpl | 3( 0)? | gpl 3 0( only| or later)? | gnu org licenses gpl( 3 0)?
lgpl-2.1 | lesser;lgpl | gnu lesser general public license;gnu lgpl;lgpl | 2 1 | lgpl 2 1( only| or later)? | gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0 | lesser;lgpl | gnu lesser general public license;gnu lgpl;lgpl | 3( 0)? | lgpl 3 0( only| or later)? | gnu org licenses lgpl( 3 0)?
gfdl-1.3 | documentation;fdl | gnu free documentation license;gnu fdl;gnu gfdl;gfdl | 1 [123] | gfdl 1 [123]( only| or later)? | gnu org licenses fdl( 1 3)?
apache-1.1 | apache | apache software license;apache license | 1 1 | apache 1 1 | apache org licenses license 1 1
apache-2.0 | apache | apache software license;apache license | 2( 0)? | apache 2 0 | apache org licenses license 2 0
mit | mit;expat | mit license;expat license;mit x11 license | | mit | opensource org licenses? mit
mit-0 | attribution | mit no attribution license;mit no attribution | | mit 0 | opensource org licenses? mit 0
bsd-2-clause | bsd | simplified bsd license;freebsd license;(2|two) clause bsd license;bsd (2|two) clause license | | bsd 2 clause | opensource org licenses? bsd 2 clause
bsd-3-clause | bsd | (new|revised|modified) bsd license;(3|three) clause bsd license;bsd (3|three) clause license | | bsd 3 clause | opensource org licenses? bsd 3 clause
bsd-4-clause | bsd | original bsd license;(4|four) clause bsd license;bsd (4|four) clause license | | bsd 4 clause | spdx org licenses bsd 4 clause
0bsd | bsd | zero clause bsd license;bsd zero clause license | | 0bsd | opensource org licenses? 0bsd
isc | isc;consortium | isc license;internet systems consortium license | | isc | opensource org licenses? isc
mpl-1.1 | mozilla | mozilla public license | 1 1 | mpl 1 1 | mozilla org mpl( mpl)? 1 1
mpl-2.0 | mozilla | mozilla public license | 2( 0)? | mpl 2 0 | mozilla org (en us )?mpl 2 0
epl-1.0 | eclipse | eclipse public license | 1( 0)? | epl 1 0 | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse public license | 2( 0)? | epl 2 0 | eclipse org legal epl 2 0
eupl-1.2 | european | european union public licen[cs]e | 1 [12] | eupl 1 2 | joinup ec europa eu(?: [a-z]+){0,12} eupl
cddl-1.0 | distribution | common development and distribution license | 1( 0)? | cddl 1 0 | opensource org licenses? cddl 1 0
cpl-1.0 | common | common public license | 1( 0)? | cpl 1 0 | opensource org licenses? cpl 1 0
ms-pl | microsoft | microsoft public license | | ms pl | opensource org licenses? ms pl
ms-rl | microsoft | microsoft reciprocal license | | ms rl | opensource org licenses? ms rl
artistic-1.0 | artistic | artistic license;perl artistic license | 1( 0)? | artistic 1 0 | opensource org licenses? artistic 1 0
artistic-2.0 | artistic | artistic license | 2( 0)? | artistic 2 0 | opensource org licenses? artistic 2 0
bsl-1.0 | boost | boost software license | 1( 0)? | bsl 1 0 | boost org license 1 0
busl-1.1 | business | business source license | 1 1 | busl 1 1 | mariadb com bsl11
cc0-1.0 | cc0 | cc0 license;cc0 public domain dedication | 1( 0)? | cc0 1 0 | creativecommons org publicdomain zero 1 0
cc-by-2.0 | cc by;attribution | cc by;creative commons attribution | 2( 0)? | cc by 2 0 | creativecommons org licenses by 2 0
cc-by-3.0 | cc by;attribution | cc by;creative commons attribution | 3( 0)? | cc by 3 0 | creativecommons org licenses by 3 0
cc-by-4.0 | cc by;attribution | cc by;creative commons attribution | 4( 0)? | cc by 4 0 | creativecommons org licenses by 4 0
cc-by-sa-3.0 | by sa;attribution | cc by sa;creative commons attribution share ?alike | 3( 0)? | cc by sa 3 0 | creativecommons org licenses by sa 3 0
cc-by-sa-4.0 | by sa;attribution | cc by sa;creative commons attribution share ?alike | 4( 0)? | cc by sa 4 0 | creativecommons org licenses by sa 4 0
cc-by-nc-4.0 | by nc;attribution | cc by nc;creative commons attribution non ?commercial | 4( 0)? | cc by nc 4 0 | creativecommons org licenses by nc 4 0
cc-by-nd-4.0 | by nd;attribution | cc by nd;creative commons attribution no ?deriv(ative)?s | 4( 0)? | cc by nd 4 0 | creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0 | by nc;attribution | cc by nc sa;creative commons attribution non ?commercial share ?alike | 4( 0)? | cc by nc sa 4 0 | creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0 | by nc;attribution | cc by nc nd;creative commons attribution non ?commercial no ?deriv(ative)?s | 4( 0)? | cc by nc nd 4 0 | creativecommons org licenses by nc nd 4 0
odbl-1.0 | database | open database license | 1( 0)? | odbl 1 0 | opendatacommons org licenses odbl
odc-by-1.0 | commons | open data commons attribution license | 1( 0)? | odc by 1 0 | opendatacommons org licenses by
pddl-1.0 | commons | open data commons public domain dedication and license | 1( 0)? | pddl 1 0 | opendatacommons org licenses pddl
ofl-1.1 | font | sil open font license | 1 1 | ofl 1 1 | scripts sil org ofl
unlicense | unlicense | the unlicense;unlicense license | | unlicense | unlicense org
wtfpl | want | do what the fuck you want to public license | 2 | wtfpl | wtfpl net
zlib | zlib | zlib license;zlib libpng license | | zlib | opensource org licenses? zlib
postgresql | postgresql | postgresql license | | postgresql | opensource org licenses? postgresql
psf-2.0 | python | python software foundation license | 2( 0)? | (psf|python) 2 0 | docs python org( 3)? license
php-3.01 | php | php license | 3 01 | php 3 01 | php net license 3 01
openssl | openssl | openssl license | | openssl | openssl org source license
ncsa | ncsa | university of illinois ncsa open source license | | ncsa | opensource org licenses? ncsa
upl-1.0 | universal | universal permissive license | 1( 0)? | upl 1 0 | opensource org licenses? upl
elastic-2.0 | elastic | elastic license | 2( 0)? | elastic 2 0 | elastic co licensing elastic license
sspl-1.0 | side | server side public license | 1( 0)? | sspl 1 0 | mongodb com licensing server side public license
"""

# Sentences of license notices that need not name the license: label | keyword | pattern.
# Of notices that begin alike the longest counts, so a further condition makes another license.
NOTICES = """
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms
bsd-3-clause | redistribution and use | redistribution and use in source and binary forms(?: (?!advertising )[^ ]+){1,200}? endorse or promote products
bsd-4-clause | redistribution and use | redistribution and use in source and binary forms(?: [^ ]+){1,120}? all advertising materials mentioning features(?: [^ ]+){1,120}? endorse or promote products
apache-1.1 | apache software foundation | redistribution and use in source and binary forms(?: [^ ]+){1,200}? apache software foundation must not be used to endorse or promote products derived
openssl | openssl project | redistribution and use in source and binary forms(?: [^ ]+){1,200}? openssl project must not be used to endorse or promote products derived
mit | permission is hereby granted | permission is hereby granted free of charge
mit-0 | permission is hereby granted | permission is hereby granted free of charge to any person(?: [^ ]+){1,60}? furnished to do so(?! subject)
ncsa | permission is hereby granted | permission is hereby granted free of charge to any person(?: [^ ]+){1,30}? to deal with the software
bsl-1.0 | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy
0bsd | with or without fee | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
isc | with or without fee | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that
postgresql | without a written agreement | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
apache-2.0 | required by applicable law | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
eupl-1.2 | required by applicable law | unless required by applicable law or agreed to in writing software distributed under the licence is distributed on an as is basis
gpl-1.0 | free software foundation | gnu general public license as published by the free software foundation (?:either )?version 1
gpl-2.0 | free software foundation | gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0 | free software foundation | gnu general public license as published by the free software foundation (?:either )?version 3
lgpl-2.1 | free software foundation | gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3.0 | free software foundation | gnu lesser general public license as published by the free software foundation (?:either )?version 3
agpl-3.0 | free software foundation | gnu affero general public license as published by the free software foundation (?:either )?version 3
zlib | alter it and redistribute | permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
unlicense | unencumbered software | this is free and unencumbered software released into the public domain
"""

# Phrases that are always reported, whatever else is found, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

_APART = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # between words: ASCII but letters and digits
# Words of which every phrase and signature holds one.
_MENTIONS = ["license", "licence", "licensed", "licenses", "spdx", "gnu", "agpl", "cc", "cc0", "commons", "attribution",
             "unlicense", "creativecommons", "eclipse", "joinup", "mariadb", "mozilla", "scripts", "wtfpl", "redistribution",
             "hereby", "redistribute", "unencumbered"]
# Names that are also written in one word with their version, as in gplv3.
_SHORT = ("agpl", "fdl", "gfdl", "gpl", "lgpl")
_MENTIONS += [name + version for name in _SHORT for version in ("", "1", "2", "3", "v1", "v2", "v3")]
_MARK = "\u0001"  # not a character of any word


@dataclass(frozen=True)
class Signature:
    """``rank`` 0 is the strongest evidence; ``score`` says how sure it is."""

    label: str
    keyword: str
    pattern: str
    rank: int
    score: float


def _signatures() -> list[Signature]:
    found = []
    for line in LICENSES.strip().split("\n"):
        label, keywords, names, version, spdx, address = (x.strip() for x in _fields(line))
        held: dict[str, list[str]] = {}
        for name in names.split(";"):
            held.setdefault(next(k for k in keywords.split(";") if k in name), []).append(name)
        found += [Signature(label, "spdx", f"spdx license identifier (?:{spdx})", 0, 1.0),
                  Signature(label, address.split(" ")[0], address, 0, 0.95)]
        for keyword, same in held.items():
            name = "|".join(same)
            if version:
                before = "|".join(n + (" ?" if n.split(" ")[-1] in _SHORT else " ") for n in same)
                found += [Signature(label, keyword, f"(?:{before})(?:v ?|version )?(?:{version})", 1, 0.9),
                          Signature(label, keyword, f"version (?:{version}) of the (?:{name})", 1, 0.9)]
            else:
                found += [Signature(label, keyword, f"(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?(?:{name})", 1, 0.9),
                          Signature(label, keyword, f"(?:{name})", 2, 0.6)]
    notices = (line.split(" | ") for line in NOTICES.strip().split("\n"))
    return found + [Signature(label, keyword, pattern, 1, 0.9) for label, keyword, pattern in notices]


def _fields(line: str) -> list[str]:
    """The fields of a line: a bar between spaces separates, another is part of a pattern."""
    return line.replace(" | | ", " |  | ").split(" | ")


SIGNATURES = _signatures()


def _places(words: Column, pattern: Column) -> Column:
    """``(start, end)`` in words of every match of ``pattern`` in space-separated ``words``."""
    whole = F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])"))
    marked = F.split(F.regexp_replace(words, whole, F.lit(_MARK + "$0")), " ")
    starts = F.filter(F.transform(marked, lambda w, i: F.when(w.startswith(_MARK), i)), lambda i: i.isNotNull())
    lengths = F.transform(F.regexp_extract_all(words, whole, F.lit(0)), lambda m: F.size(F.split(m, " ")))
    return F.when(F.regexp_like(words, whole), F.zip_with(starts, lengths, lambda s, n: F.struct(s.alias("start"), (s + n).alias("end"))))


def _detections(words: Column) -> Column:
    """Every match of the signatures whose keyword occurs, in the order in which they are resolved."""
    groups: dict[str, list[Signature]] = {}
    for s in SIGNATURES:
        groups.setdefault(s.keyword, []).append(s)
    literal = F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*[
        F.struct(F.lit(s.label).alias("label"), F.lit(s.pattern).alias("pattern"), F.lit(s.rank).alias("rank"),
                 F.lit(s.score).alias("score")) for s in rules]).alias("rules")) for k, rules in groups.items()])
    active = F.flatten(F.transform(F.filter(literal, lambda g: F.contains(words, g.keyword)), lambda g: g.rules))
    each = F.transform(active, lambda r: F.transform(
        F.coalesce(_places(words, r.pattern), F.array()), lambda p: F.struct(
            p.start.alias("start"), (-p.end).alias("back"), r["rank"].alias("rank"), r.label.alias("label"), r.score.alias("score"))))
    return F.sort_array(F.flatten(each))


def _resolved(detections: Column) -> Column:
    """Labels and best score of the detections that no earlier one of their rank or above contains."""
    start = F.struct(*[F.lit(-1).alias(f"reach{k}") for k in range(3)],
                     F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(state: Column, d: Column) -> Column:
        end = -d.back
        inside = (state.reach0 >= end) | ((d["rank"] >= 1) & (state.reach1 >= end)) | ((d["rank"] >= 2) & (state.reach2 >= end))
        reach = [F.when(d["rank"] == k, F.greatest(state[f"reach{k}"], end)).otherwise(state[f"reach{k}"]).alias(f"reach{k}")
                 for k in range(3)]
        return F.when(inside, state).otherwise(F.struct(
            *reach, F.array_union(state.labels, F.array(d.label)).alias("labels"), F.greatest(state.score, d.score).alias("score")))

    return F.aggregate(detections, start, step)


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the license phrases and signatures of its text.

    ``n_words`` counts words of ASCII letters, digits and all other characters beyond ASCII.
    ``phrases`` holds ``(start, end, label)``, in words, of each of ``PHRASES``; ``labels`` the
    distinct labels of the phrases and of the signatures left after resolving overlaps, sorted;
    ``score`` is that of the surest signature, 0.5 for phrases alone and 0 without any. A null or
    empty text has no words and no labels. Ids may be null or repeat; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = lambda t: F.array_remove(F.split(t, _APART), "")
    words = F.translate(F.array_join(split(F.col("text")), " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    first = F.transform(F.array(split(F.lower(text))), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.arrays_overlap(w, F.array(*map(F.lit, _MENTIONS))).alias("mentions")))[0]
    read = (docs.select(F.col(id_col).alias("id"), text.alias("text"), evaluated_once(first).alias("f"))
            .select("id", F.col("f.n").alias("n_words"), evaluated_once(F.when(F.col("f.mentions"), words)).alias("words")))
    phrases = F.flatten(F.array(*[F.transform(
        F.coalesce(_places(F.col("words"), F.lit(p)), F.array()),
        lambda x: F.struct(x.start.alias("start"), x.end.alias("end"), F.lit(label).alias("label"))) for p, label in PHRASES.items()]))
    found = read.select("id", "n_words", evaluated_once(F.when(F.col("words").isNotNull(), phrases)).alias("phrases"),
                        evaluated_once(F.when(F.col("words").isNotNull(), _resolved(_detections(F.col("words"))))).alias("s"))
    phrases = F.coalesce("phrases", F.array().cast("array<struct<start:int,end:int,label:string>>"))
    named = F.transform(phrases, lambda p: p.label)
    return found.select(
        F.col("id").alias(id_col), "n_words", phrases.alias("phrases"),
        F.sort_array(F.array_union(named, F.coalesce("s.labels", F.array().cast("array<string>")))).alias("labels"),
        F.greatest(F.coalesce("s.score", F.lit(0.0)), F.when(F.size(phrases) > 0, 0.5).otherwise(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases, labels and score of every document."""
    starts = F.transform("phrases", lambda p: p.start)
    return license_mentions(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(F.transform("phrases", lambda p: p.label))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
