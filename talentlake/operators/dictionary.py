"""Match texts against a dictionary of phrases.

Two semantics are needed by the warehouse:

* substring: a key matches when lower(key) occurs anywhere in lower(text);
* whole word: the match must also sit on ASCII word boundaries (as regex ``\\b``).

The dictionary is a dimension (a skill taxonomy), bounded by ``max_keys`` and
checked before it is shipped to tasks. Small dictionaries are inlined as a
literal array and matched by a higher-order expression inside generated code.
Larger ones are matched with an Aho-Corasick automaton built once per Python
worker from a broadcast key list (cost linear in the text, not in the number of
keys). Beyond ``max_keys`` an exact distributed plan is used instead: every
text window whose length equals some key length is equi-joined to the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INLINE_LIMIT = 256
MAX_KEYS = 2_000_000

_WORD = "A-Za-z0-9_"
def _automaton_udf(keys: list[str], spark):
    """Vectorized UDF returning the keys found in each lower-case text.

    Everything it needs is defined inside, so executors can run it without
    importing this package; the automaton is built once per Arrow batch.
    """
    shipped = spark.sparkContext.broadcast(keys)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def matched(texts: pd.Series) -> pd.Series:
        import ahocorasick

        auto = ahocorasick.Automaton()
        blank = {k for k in shipped.value if not k}
        for k in shipped.value:
            if k:
                auto.add_word(k, k)
        auto.make_automaton()

        out = []
        for t in texts:
            if not isinstance(t, str):
                out.append([])
                continue
            out.append(sorted(blank | {v for _, v in auto.iter(t)}))
        return pd.Series(out)

    return matched


def collect_keys(keys: DataFrame, column: str, max_keys: int = MAX_KEYS) -> list[str] | None:
    """Distinct lower-case keys of a dimension, or None when it exceeds ``max_keys``."""
    rows = (
        keys.select(F.lower(F.col(column)).alias("k"))
        .where(F.col("k").isNotNull())
        .distinct()
        .limit(max_keys + 1)
        .collect()
    )
    if len(rows) > max_keys:
        return None
    return sorted(r.k for r in rows)


def contained_keys(text: Column, keys: Sequence[str], spark=None) -> Column:
    """Array of the (lower-case) keys that occur in lower(text); a blank key occurs in every text."""
    keys = sorted({k.lower() for k in keys if k is not None})
    if not keys:
        return F.array().cast("array<string>")
    if len(keys) <= INLINE_LIMIT or spark is None:
        lits = F.array(*[F.lit(k) for k in keys])
        bound = F.array(F.lower(F.coalesce(text, F.lit(""))))
        return F.transform(bound, lambda low: F.filter(lits, lambda k: low.contains(k)))[0]
    return _automaton_udf(keys, spark)(F.lower(F.coalesce(text, F.lit(""))))


def word_boundary_pattern(key: Column) -> Column:
    """Regex matching ``key`` literally with regex-``\\b`` semantics on both ends (ASCII words).

    The literal stands first and the bound before it is checked by looking back over it: a regex that
    begins with a look-behind tries that at each character of the text, a literal is searched for quickly.
    """
    first_is_word = F.substring(key, 1, 1).rlike(f"[{_WORD}]")
    last_is_word = F.substring(key, -1, 1).rlike(f"[{_WORD}]")
    quoted = F.concat(F.lit(r"\Q"), F.replace(key, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    before = F.when(first_is_word, F.lit(f"(?<![{_WORD}]")).otherwise(F.lit(f"(?<=[{_WORD}]"))
    after = F.when(last_is_word, F.lit(f"(?![{_WORD}])")).otherwise(F.lit(f"(?=[{_WORD}])"))
    return F.concat(quoted, before, quoted, F.lit(")"), after)


def match_substrings(df: DataFrame, text_col: str, keys: DataFrame, key_col: str, id_cols: Sequence[str],
                     spark=None, max_keys: int = MAX_KEYS, whole_words: bool = False) -> DataFrame:
    """(id_cols..., key) for every key of ``keys`` contained in the text (keys lower-cased).

    With ``whole_words`` a match must also sit on ASCII word boundaries. Uses
    the inline / automaton matcher while the key list fits ``max_keys``;
    otherwise an exact window equi-join.
    """
    spark = spark or df.sparkSession
    key_list = collect_keys(keys, key_col, max_keys)
    if key_list is not None:
        found = contained_keys(F.col(text_col), key_list, spark)
        if whole_words:
            pair = F.struct(F.lower(F.col(text_col)).alias("low"), found.alias("cand"))
            found = F.transform(F.array(pair), lambda x: F.filter(
                x["cand"], lambda k: F.regexp_like(x["low"], word_boundary_pattern(k))))[0]
        return df.select(*id_cols, F.explode(found).alias("key"))
    return _window_join(df, text_col, keys, key_col, id_cols, whole_words)


def _window_join(df: DataFrame, text_col: str, keys: DataFrame, key_col: str, id_cols: Sequence[str],
                 whole_words: bool) -> DataFrame:
    k = keys.select(F.lower(F.col(key_col)).alias("key")).where(F.col("key") != "").distinct()
    lengths = sorted(r.n for r in k.select(F.length("key").alias("n")).distinct().collect())
    texts = df.select(*id_cols, F.lower(F.col(text_col)).alias("_t")).where(F.col("_t").isNotNull())
    windows = (
        texts.select(*id_cols, "_t", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("n"))
        .where(F.length("_t") >= F.col("n"))
        .select(*id_cols, "_t", "n", F.explode(F.sequence(F.lit(1), F.length("_t") - F.col("n") + 1)).alias("p"))
        .select(*id_cols, "_t", F.substring(F.col("_t"), F.col("p"), F.col("n")).alias("key"))
    )
    joined = windows.join(k, "key")
    if whole_words:
        joined = joined.where(F.regexp_like(F.col("_t"), word_boundary_pattern(F.col("key"))))
    return joined.select(*id_cols, "key").distinct()
