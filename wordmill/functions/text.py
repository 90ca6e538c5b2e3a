"""Built-in column expressions for text: decoding, lengths, word and line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Binary to text as UTF-8, each invalid sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units (a character beyond U+FFFF counts 2), as Java counts it."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")


def is_blank(text: Column) -> Column:
    """Null, empty or only white space."""
    return text.isNull() | text.rlike(r"(?U)^\s*\z")


def split_space_words(line: Column) -> Column:
    """Words of a line split at single spaces, as Java's ``String.split(" ")`` gives them.

    Trailing spaces are removed first; leading and doubled spaces give empty words. An empty
    line gives one empty word and a line of only spaces gives none. Tabs, CR and
    punctuation stay inside words.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_lines_lf(text: Column) -> Column:
    """Lines of a text split at LF only; a CR stays in its line."""
    return F.split(text, "\n", -1)


def nonempty_lines(text: Column) -> Column:
    """Pieces of a text split at LF, CR and form feed, empty pieces dropped, not trimmed."""
    return F.filter(F.split(text, "[\n\r\f]", -1), lambda piece: piece != "")
