"""Personal data in texts: patterns propose spans, validators confirm them, nearby words adjust the score.

Everything is built from DataFrame functions. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.tables import documents

THRESHOLD = 0.5
CONTEXT_CHARS = 40


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """True where the digits pass the Luhn checksum."""
    reverse = F.split(F.reverse(digits(text)), "")
    values = F.transform(reverse, lambda d, i: d.cast("int") * (i % 2 + 1))
    total = F.aggregate(F.filter(values, lambda v: v.isNotNull()), F.lit(0),
                        lambda s, v: s + F.when(v > 9, v - 9).otherwise(v))
    return total % 10 == 0


def mod_97(text: Column) -> Column:
    """True where an account number, its first four characters moved to the end and letters read as 10-35, is 1 mod 97."""
    code = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(code, 5, 99), F.substring(code, 1, 4)), "")
    rest = F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), lambda r, c: F.when(
        c.rlike("[0-9]"), (r * 10 + c.cast("int")) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda text: F.length(digits(text)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    A confirmed match scores ``score``, and ``context_score`` more when ``context`` (a pattern,
    case ignored) occurs in the 40 characters before it. ``hint`` is a cheap test that every text
    with a match passes. Patterns repeat possessively, so no text can exhaust the stack.
    """

    name: str
    pattern: str
    hint: str
    confirms: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    context_score: float = 0.0


_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Kinds whose shape and checksum suffice. A match that starts inside a run could also start at
#: the run's head, so patterns look only there (or right behind the match before: ``\G``).
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda t: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda t: t.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]{2}|[0-9][ -][0-9]",
         lambda t: digit_count(12, 19)(t) & luhn(t)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", digit_count(9, 15)),
)

#: Kinds that need a checksum over letters, or words nearby, to stand out from ordinary text.
MORE_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z]{2}[0-9]{2}", mod_97),
    Kind("local_phone", r"(?<![0-9+.()-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", "[0-9]{3}[ .-][0-9]{4}",
         digit_count(10, 10), 0.3, r"phone|mobile|\bcall\b|\bcell\b|\bfax\b|\btel\b", 0.4),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         "-[0-9]{2}-", digit_count(9, 9), 0.3, r"\bssn\b|social security", 0.4),
)


def running_totals(values: Column, block: int = 256) -> Column:
    """Sum of the values before each element, in two levels so that long arrays stay cheap."""
    add = lambda total, v: total + v
    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int")), lambda b: F.aggregate(
        F.slice(values, b * block + 1, F.lit(block)), zero, add))
    bound = F.array(F.struct(values.alias("values"), blocks.alias("blocks")))
    return F.flatten(F.transform(bound, lambda x: F.transform(x["values"], lambda _, i: F.aggregate(
        F.slice(x["blocks"], F.lit(1), F.floor(i / block).cast("int")), zero, add) + F.aggregate(
        F.slice(x["values"], i - i % block + 1, i % block), zero, add))))


def found_spans(text: Column, kind: Kind) -> Column:
    """Array of (start, kind, end, score) of the matches that are confirmed and reach the threshold."""
    proposals = F.array(F.struct(text.alias("text"), F.split(text, kind.pattern, -1).alias("between"),
                                 F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found")))
    lengths = lambda p: F.zip_with(F.slice(p["between"], F.lit(1), F.size(p["found"])), p["found"],
                                   lambda a, b: (F.length(a) + F.length(b)).cast("long"))
    placed = F.flatten(F.transform(proposals, lambda p: F.transform(
        F.arrays_zip(running_totals(lengths(p)).alias("before"),
                     F.slice(p["between"], F.lit(1), F.size(p["found"])).alias("between"), p["found"].alias("found")),
        lambda m: F.struct((m["before"] + F.length(m["between"])).alias("start"), m["found"].alias("found"),
                           F.right(m["between"], F.lit(CONTEXT_CHARS)).alias("context")))))
    score = lambda m: (F.lit(kind.score) + F.when(m["context"].rlike(f"(?i){kind.context}"), kind.context_score)
                       .otherwise(0.0) if kind.context else F.lit(kind.score))
    spans = F.transform(F.filter(placed, lambda m: kind.confirms(m["found"]) & (score(m) >= THRESHOLD)),
                        lambda m: F.struct(m["start"].alias("start"), F.lit(kind.name).alias("kind"),
                                           (m["start"] + F.length(m["found"])).alias("end"), score(m).alias("score")))
    none = F.array().cast("array<struct<start:bigint,kind:string,end:bigint,score:double>>")
    return F.when(text.rlike(kind.hint), spans).otherwise(none)


def in_order(spans: Column, kinds: tuple[Kind, ...]) -> Column:
    """Spans by start, then by the order of ``kinds``."""
    ranks = F.create_map(*[F.lit(x) for i, k in enumerate(kinds) for x in (k.name, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], ranks[s["kind"]].alias("rank"), s["end"], s["kind"],
                                                  s["score"]))
    return F.sort_array(keyed)


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS, text: str = "text") -> DataFrame:
    """``docs`` with the array column ``personal_data`` of (start, rank, end, kind, score).

    Matches of one kind do not overlap; spans of different kinds may. A match that fails its
    validator is dropped without another try inside it. Null and empty texts have no spans. A
    column already named ``personal_data`` is replaced; all others stay as they are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("personal_data", in_order(F.concat(*[found_spans(whole, k) for k in kinds]), kinds))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans count as the first."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(spans, start, lambda a, s: F.when(s["start"] < a["at"], F.struct(
        F.greatest(a["at"], s["end"]).alias("at"), a["parts"].alias("parts"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(a["parts"], F.array(
                text.substr(a["at"].cast("int") + 1, (s["start"] - a["at"]).cast("int")),
                F.concat(F.lit("<"), s["kind"], F.lit(">")))).alias("parts"))))
    rest = F.transform(F.array(done), lambda a: F.concat(
        F.array_join(a["parts"], ""), text.substr(a["at"].cast("int") + 1, F.length(text))))[0]
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts of the base kinds, a digest of their spans, and all spans."""
    names = [k.name for k in BASE_KINDS]
    found = personal_data(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "personal_data")
    base = F.filter("personal_data", lambda s: s["kind"].isin(names))
    kinds = F.transform("personal_data", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, n)) for n in names]
    counts = [(F.size("personal_data") - left).cast("long").alias(f"n_{n}") for n, left in zip(names, counts)]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("personal_data")).alias("spans"))
