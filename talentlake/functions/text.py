"""String helpers that stay inside Spark's generated code (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space: space, tab, newline, vertical tab, form feed, carriage return.
WS = r"\s"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c) -> Column:
    """Remove outer white space of every kind (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def squeeze_ws(c) -> Column:
    """Outer white space removed and inner white-space runs collapsed to one space."""
    return ws_trim(F.regexp_replace(col_of(c), r"\s+", " "))


def is_blank(c) -> Column:
    """True when the value is null or only white space."""
    c = col_of(c)
    return c.isNull() | (ws_trim(c) == "")


def blank_to(c, value: str) -> Column:
    """Null or white-space-only text replaced by ``value``."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit(value)).otherwise(c)


def null_to(c, value) -> Column:
    return F.coalesce(col_of(c), F.lit(value))


def contains_literal(text, needle) -> Column:
    """Literal (non-regex, non-LIKE) containment; ``needle`` may be text or a column."""
    needle = F.lit(needle) if isinstance(needle, str) else needle
    return col_of(text).contains(needle)


def contains_ci(text, needle) -> Column:
    """Case-insensitive literal containment."""
    needle = F.lit(needle.lower()) if isinstance(needle, str) else F.lower(needle)
    return F.lower(col_of(text)).contains(needle)


def split_entries(c, lower: bool = False) -> Column:
    """Comma-separated list → array of trimmed, non-blank entries (order kept)."""
    parts = F.split(col_of(c), ",")
    parts = F.transform(parts, lambda p: ws_trim(p))
    if lower:
        parts = F.transform(parts, lambda p: F.lower(p))
    return F.filter(parts, lambda p: p != "")


def strip_tags(c) -> Column:
    """Remove every ``<...>`` tag."""
    return F.regexp_replace(col_of(c), r"<[^>]+>", "")


def occurrences(text, needle) -> Column:
    """Non-overlapping count of literal ``needle`` in ``text`` (as Python's ``str.count``)."""
    text = col_of(text)
    needle = F.lit(needle) if isinstance(needle, str) else needle
    return F.when(
        F.length(needle) > 0,
        ((F.length(text) - F.length(F.replace(text, needle, F.lit("")))) / F.length(needle)).cast("int"),
    )


def title_letter_runs(c) -> Column:
    """First letter of each run of letters upper-case, the rest lower-case (Python ``str.title``).

    Runs of letters are split on any non-letter; Spark's ``initcap`` only splits on spaces,
    so the text is split into alternating letter / non-letter pieces and each letter piece is
    capitalised.
    """
    pieces = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (a one-element array lambda).

    Higher-order lambdas re-evaluate outer expressions for every element; binding
    an expensive value (a split text, a lower-cased document) first keeps it to
    one evaluation per row.
    """
    return F.transform(F.array(value), body)[0]
