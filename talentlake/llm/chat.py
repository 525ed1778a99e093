"""Conversations formatted into training windows of bounded length, with a loss mask.

A turn is written as ``<|role|>``, a newline, its text, ``<|end|>`` and a newline. Control
strings inside roles and texts are escaped, so the written form can be read back exactly.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

END = "<|end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings: back-slashes double, then ``<|`` and ``|>`` get one in between."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("<|"), F.lit("<\\|")), F.lit("|>"), F.lit("|\\>"))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given: a single back-slash inside a mark can only be its own."""
    marks = F.replace(F.replace(text, F.lit("|\\>"), F.lit("|>")), F.lit("<\\|"), F.lit("<|"))
    return F.replace(marks, F.lit("\\\\"), F.lit("\\"))


def turn_tokens(text: Column) -> Column:
    """Length of a turn in tokens, estimated as a quarter of its UTF-8 bytes plus 4 for its marks."""
    return (F.octet_length(text) / 4).cast("long") + 4


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) into windows: (conv_id, window, text, loss, repeated, tokens).

    Prefix sums of turn tokens cut each conversation into spans of whole turns, one per half
    budget. Each later window repeats the opening system turn and the turns that began at most
    ``history`` tokens before its span. ``loss`` lists (start, length) of the assistant texts to
    learn, in code points of the window's text; repeated turns are masked, so each target counts
    once. ``repeated`` is the number of turns, from the front, that earlier windows also hold.

    A window exceeds ``budget`` only where its last turn and the system turn together are longer
    than a quarter of it, since turns stay whole. Turns are ordered by ``turn``, ties and nulls by role and text; repeated
    rows are turns of their own. Null roles and texts are empty. Rows with a null conv_id form
    one conversation. Other columns are not read.
    """
    stride = budget // 2
    if not 0 <= history <= budget // 4:
        raise ValueError("history must lie between 0 and a quarter of the budget")
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    whole = Window.partitionBy("conv_id")
    placed = (
        said.withColumn("n", turn_tokens(F.col("text")))
        .withColumn("place", F.row_number().over(order))
        .withColumn("begin", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n"))
        .withColumn("span", F.floor(F.col("begin") / stride))
        .withColumn("last_span", F.max("span").over(whole))
    )
    opening = (F.col("place") == 1) & (F.col("role") == "system")
    until = F.when(opening, F.col("last_span")).otherwise(
        F.least("last_span", F.floor((F.col("begin") + history) / stride)))
    shown = placed.withColumn("opening", opening).select("*", F.explode(F.sequence("span", until)).alias("window"))
    parts = F.sort_array(F.collect_list(F.struct(
        "place", "begin", "n", "opening", (F.col("span") < F.col("window")).alias("old"), "role", "text")))
    windows = (
        shown.groupBy("conv_id", "window")
        .agg(parts.alias("parts"), F.min(F.when(F.col("span") == F.col("window"), F.col("begin"))).alias("from"))
        .where(F.col("from").isNotNull())
        .withColumn("parts", F.filter("parts", lambda p: ~p["old"] | p["opening"]
                                      | (p["begin"] >= F.col("from") - history)))
    )
    written = F.transform("parts", lambda p: F.struct(
        F.concat(F.lit("<|"), escaped(p["role"]), F.lit("|>\n")).alias("head"), escaped(p["text"]).alias("body"),
        (~p["old"] & (p["role"] == "assistant")).alias("learn")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    loss = F.aggregate("written", start, lambda done, w: F.struct(
        (done["at"] + F.length(w["head"]) + F.length(w["body"]) + len(END)).alias("at"),
        F.when(w["learn"], F.concat(done["loss"], F.array(F.struct(
            (done["at"] + F.length(w["head"])).alias("start"), F.length(w["body"]).alias("length")))))
        .otherwise(done["loss"]).alias("loss")))
    return windows.withColumn("written", written).select(
        "conv_id", "window",
        F.array_join(F.transform("written", lambda w: F.concat(w["head"], w["body"], F.lit(END))), "").alias("text"),
        loss["loss"].alias("loss"),
        F.size(F.filter("parts", lambda p: p["old"])).alias("repeated"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["n"]).alias("tokens"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns written in a window's text."""
    written = F.split(text, r"<\|end\|>\n")
    return F.transform(F.slice(written, 1, F.size(written) - 1), lambda w: F.struct(
        unescaped(w.substr(F.lit(3), F.instr(w, "|>\n") - 3)).alias("role"),
        unescaped(w.substr(F.instr(w, "|>\n") + 3, F.length(w))).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back into conversations: turn count and digests of all turns and of all text to learn."""
    read = windows.withColumn("turns", read_turns(F.col("text"))).select(
        "conv_id", "window", F.length("text").cast("long").alias("chars"),
        F.array_join(F.transform(
            F.slice("turns", F.col("repeated") + 1, F.size("turns")),
            lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        (F.size("turns") - F.col("repeated")).cast("long").alias("n_turns"),
        F.array_join(F.transform("loss", lambda s: unescaped(F.col("text").substr(s["start"] + 1, s["length"]))),
                     "").alias("learn"))
    parts = F.sort_array(F.collect_list(F.struct("window", "turns", "learn")))
    joined = read.groupBy("conv_id").agg(parts.alias("parts"), F.sum("n_turns").alias("n_turns"),
                                         F.sum("chars").alias("formatted_chars"))
    learn = F.array_join("parts.learn", "")
    return joined.select("conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
                         F.length(learn).cast("long").alias("loss_chars"), F.sha2(learn, 256).alias("loss_sha256"),
                         "formatted_chars")
