"""URL filter: listed rules first, then a classifier over the words of the host and the path.

Host names run words together. A unigram model of the pages' own language splits them into their most
likely words (Viterbi), and multinomial naive Bayes weighs the words. Its examples are the URLs
themselves: those that name an unwanted topic outright stand for unwanted ones, so it learns which
other words go with them.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.tables import stored
from talentlake.tables import read_table

#: Words that name a topic unwanted in training data: gambling, pornography, medicine spam, advertising, piracy.
UNWANTED = (
    "ads", "adult", "bet", "bets", "betting", "bingo", "bitcoins", "casino", "cialis", "clickbait", "escort", "escorts",
    "gambling", "jackpot", "loans", "lottery", "nude", "nudes", "payday", "pharmacy", "pills", "poker", "porn", "porno",
    "roulette", "sex", "sexy", "slots", "spam", "torrent", "torrents", "viagra", "warez", "xxx",
)
#: (verdict, host and path): a rule holds for its host, all hosts below it and all paths that start alike.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Longest part of a host name that may run words together: the limit of the domain name system.
LABEL_CHARS = 63

NO_LETTERS = r"[^\p{L}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str | Column) -> Column:
    """The runs of letters, A-Z in lower case."""
    text = F.translate(F.col(text) if isinstance(text, str) else text, UPPER, LOWER)
    return F.filter(F.split(text, NO_LETTERS), lambda w: w != "")


def url_parts(url: str) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both empty without a URL or without ``://`` in it."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: str, path: str, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    found = verdict = F.lit(None).cast("string")
    for outcome, rule in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        site, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), F.col(host)).endswith(f".{site}") & F.col(path).startswith(slash + start)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, outcome).otherwise(verdict)
    return found, verdict


def word_counts(pages: DataFrame, names: DataFrame) -> DataFrame:
    """(word, n): how often each word stands by itself, in the pages' text, in paths and between hyphens in hosts."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", " ")
    part = F.explode(F.split("host", r"\.")).alias("part")
    parts = names.select("n", part).where(F.col("part").contains("-")).select("n", F.explode(words_of("part")).alias("word"))
    paths = names.select("n", F.explode(F.split("path_words", " ")).alias("word")).where("word != ''")
    texts = pages.select(F.lit(1).cast("long").alias("n"), F.explode(words_of(text)).alias("word"))
    return texts.unionByName(parts).unionByName(paths).groupBy("word").agg(F.sum("n").alias("n"))


def likely_words(piece: str, counts: dict[str, int], total: int) -> list[str]:
    """The split of ``piece`` with the highest product of word frequencies; unknown runs cost ten times more per letter."""
    best = [(0.0, 0)]
    for end in range(1, len(piece) + 1):
        choices = []
        for begin in range(end):
            n = counts.get(piece[begin:end], 0)
            cost = math.log(total) - math.log(n) if n else math.log(total) + (end - begin) * math.log(10)
            choices.append((best[begin][0] + cost, begin))
        best.append(min(choices))
    words, end = [], len(piece)
    while end:
        begin = best[end][1]
        words.append(piece[begin:end])
        end = begin
    return words[::-1]


def segmented(pieces: DataFrame, words: DataFrame) -> DataFrame:
    """(piece, words): every distinct piece split into its likely words.

    Only words that stand somewhere inside a piece are looked up, by a join, so neither the number
    of pieces nor that of known words has to fit anywhere. Longer pieces than a host can have stay whole.
    """
    total = max(words.agg(F.sum("n")).first()[0] or 0, 1)
    size = F.length("piece")
    short = pieces.where(size <= LABEL_CHARS)
    begins = short.select("piece", F.explode(F.sequence(F.lit(1), size)).alias("begin"))
    inside = begins.select("piece", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("begin") + 1),
                                                          lambda n: F.substring("piece", F.col("begin"), n))).alias("word"))
    known = inside.distinct().join(words, "word").groupBy("piece").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    @F.pandas_udf("array<string>")
    def split(pieces: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([likely_words(p, dict(k) if k is not None else {}, total) if len(p) <= LABEL_CHARS else [p]
                          for p, k in zip(pieces, known)], dtype=object)

    return pieces.join(known, "piece", "left").select("piece", split("piece", "known").alias("words"))


def word_weights(names: DataFrame, unwanted: tuple[str, ...]) -> tuple[DataFrame, float]:
    """(word, weight) and the prior: log odds that a URL is unwanted, by naive Bayes with one added count.

    ``names`` has ``words``, ``n`` and ``unwanted``. Each word of the list ``unwanted`` counts as one more
    example, so it has weight where few URLs hold it. Without URLs of both kinds all weights are 0.
    """
    def sums(of: DataFrame) -> DataFrame:
        return of.agg(*[F.coalesce(F.sum(F.when(F.col("unwanted") == bad, F.col("n"))), F.lit(0)).alias(c)
                        for c, bad in (("bad", True), ("good", False))])

    listed = names.sparkSession.createDataFrame([(1, True, w) for w in unwanted], "n long, unwanted boolean, word string")
    examples = names.select("n", "unwanted", F.explode("words").alias("word")).unionByName(listed)
    counts = stored(sums(examples.groupBy("word")), "url-words")
    urls = sums(names).first()
    whole = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("kinds")).first()
    if not urls.bad or not urls.good:
        return counts.select("word", F.lit(0.0).alias("weight")), -1.0
    shift = math.log((whole.good + whole.kinds) / (whole.bad + whole.kinds))
    return (counts.select("word", (F.log((F.col("bad") + 1) / (F.col("good") + 1)) + shift).alias("weight")),
            math.log(urls.bad / urls.good))


def url_verdicts(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, unwanted: tuple[str, ...] = UNWANTED,
                 key: str = "page_id") -> DataFrame:
    """(key, host, path, rule, verdict, score): whether to keep each page, by its URL.

    The longest rule that fits decides. Otherwise the URL is blocked where ``score``, the log odds that
    it is unwanted, is above 0. Every distinct pair of host and path words is judged once, so a host with
    most of the pages costs no more than another. URLs that are null or have no ``://`` have neither host
    nor path and are allowed; repeated rows are all judged. ``html`` may be null; other columns are not read.
    """
    host, path = url_parts("url")
    urls = pages.select(key, host.alias("host"), path.alias("path")).withColumn("path_words", F.array_join(words_of("path"), " "))
    names = stored(urls.groupBy("host", "path_words").agg(F.count("*").alias("n")), "url-names")
    hosts = names.select("host").distinct().select("host", F.posexplode(words_of("host")).alias("at", "piece"))
    hosts = stored(hosts, "host-pieces")
    split = stored(segmented(hosts.select("piece").distinct(), stored(word_counts(pages, names), "word-counts")), "host-words")
    host_words = hosts.join(split, "piece").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    words = F.concat(F.coalesce("host_words", F.array().cast("array<string>")),
                     F.filter(F.split("path_words", " "), lambda w: w != ""))
    names = names.join(host_words, "host", "left").select("host", "path_words", "n", words.alias("words"))
    names = stored(names.withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, unwanted)))), "named-urls")
    weights, prior = word_weights(names, unwanted)
    scores = (names.select("host", "path_words", F.explode("words").alias("word")).join(weights, "word")
              .groupBy("host", "path_words").agg((F.sum("weight") + prior).alias("score")))
    rule, verdict = rule_for("host", "path", rules)
    judged = F.when(F.col("score") > 0, "block").otherwise("allow")
    return urls.join(scores, ["host", "path_words"], "left").select(
        key, "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the rule that fits its URL and the verdict."""
    return url_verdicts(read_table(spark, data_dir, "pages", text_heavy=True))
