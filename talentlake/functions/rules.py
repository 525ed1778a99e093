"""Ordered rule tables compiled to one ``CASE WHEN`` expression.

A rule table is a list of ``(label, needles)`` pairs tried in order; the first
rule with a needle contained in the (lower-cased) text wins. Compiling the
whole table into a single expression keeps classification inside generated
code, with no join and no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from talentlake.functions.text import col_of

RuleTable = Sequence[tuple[str, Sequence[str]]]


def first_match(text, rules: RuleTable, default, lower: bool = True) -> Column:
    """Label of the first rule whose needle occurs in ``text`` (null text → ``default``).

    ``default`` is a literal value or a Column.
    """
    t = F.lower(col_of(text)) if lower else col_of(text)
    expr = None
    for label, needles in rules:
        cond = None
        for n in needles:
            c = t.contains(F.lit(n))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    if expr is None:
        return fallback
    return F.when(t.isNull(), fallback).otherwise(expr.otherwise(fallback))


def lookup(key, mapping: dict, default=None) -> Column:
    """Exact-match dictionary lookup as a literal map (small, fixed dimensions)."""
    if not mapping:
        return F.lit(default)
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    value = F.try_element_at(m, col_of(key))
    return value if default is None else F.coalesce(value, F.lit(default))


def lookup_by_sets(key: Column, mapping: dict, default, max_values: int = 100) -> Column:
    """``lookup`` in a dictionary of many keys but few different values: one hash-set test per value.

    A literal map is searched entry by entry, so each lookup there costs more as the dictionary grows.
    That is still the way for more than ``max_values`` values. ``key`` may be evaluated once per value.
    """
    keys_of: dict = {}
    for k, value in mapping.items():
        if value is not None and value != default:
            keys_of.setdefault(value, []).append(k)
    if len(keys_of) > max_values:
        return lookup(key, mapping, default)
    expr = None
    for value, keys in keys_of.items():
        expr = F.when(key.isin(keys), value) if expr is None else expr.when(key.isin(keys), value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def ordered_levels(text, levels: Sequence[tuple[str, int]], default: int) -> Column:
    """Level of the LAST keyword of ``levels`` contained in ``text`` (later entries win)."""
    t = col_of(text)
    expr = F.lit(default)
    for keyword, level in levels:
        expr = F.when(t.contains(F.lit(keyword)), F.lit(level)).otherwise(expr)
    return expr
