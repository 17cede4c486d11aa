"""Conversations rebuilt from what messages quote.

A flat table of messages, as from a mailing list or a forum, often lacks reply
links, but replies quote what they answer, with one ">" per level. Quoted
passages are normalised, hashed and matched with the latest earlier message that
wrote them. Following these links gives conversations in reply order, each message
without its quotations. Everything is a built-in column function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concierge.llm.tables import written

#: Shorter lines ("Thanks!") count only where nothing longer gives a link.
LINE_LENGTH = 24
MARKS = r"^(?:[\x20\t]*>)+"
# Lines that announce a quotation, as mail programs write them.
ANNOUNCEMENT = r"(?i)^(on\b.*\bwrote|am\b.*\bschrieb.*|le\b.*\ba écrit|el\b.*\bescribió)\s*:\s*$"


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def parse_quotations(messages: DataFrame) -> DataFrame:
    """``message_id``, ``text`` (own lines only) and ``quoted``: an array of
    level (from 1) and text, one element per level."""
    marks = lambda line: F.regexp_extract(line, MARKS, 0)
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(marks(line), "[^>]", "")).alias("level"), F.regexp_replace(line, MARKS + r"\x20?", "").alias("line"),
    ))
    joined = lambda level: F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["line"]), "\n")
    levels = F.filter(F.array_distinct(F.transform("lines", lambda x: x["level"])), lambda level: level > 0)
    own = F.filter("lines", lambda x: (x["level"] == 0) & ~F.regexp_like(x["line"], F.lit(ANNOUNCEMENT)))
    return messages.select(F.col("message_id").cast("long").alias("message_id"), lines.alias("lines")).select(
        "message_id", F.trim(F.array_join(F.transform(own, lambda x: x["line"]), "\n")).alias("text"),
        F.transform(levels, lambda level: F.struct(level.alias("level"), joined(level).alias("text"))).alias("quoted"),
    )


def _lines(text: Column, least: int = 1) -> Column:
    """The different lines of a text with ``least`` characters or more."""
    return F.array_distinct(F.filter(F.transform(F.split(text, "\n"), _normal), lambda line: F.length(line) >= least))


def _passages(parsed: DataFrame) -> DataFrame:
    """``message_id``, ``level`` (0 for what the message itself says) and the
    hashes of each text and of its lines: alone, and as ``in_context`` together
    with what the text quotes in turn. ``short`` marks single short lines."""
    texts = F.concat(F.array(F.struct(F.lit(0).alias("level"), "text")), "quoted")
    below = lambda t: F.get(F.filter("texts", lambda other: other["level"] == t["level"] + 1), F.lit(0))["text"]
    each = (
        parsed.select("message_id", texts.alias("texts"))
        .select("message_id", F.explode(F.transform("texts", lambda t: F.struct(t["level"], t["text"], below(t).alias("below")))).alias("t"))
        .select("message_id", "t.level", _normal(F.col("t.text")).alias("text"), _lines(F.col("t.text")).alias("lines"),
                _normal(F.col("t.below")).alias("below"), _lines(F.col("t.below"), LINE_LENGTH).alias("lines_below"))
        .filter("text != ''")
    )

    def part(whole: bool, *of: Column | str) -> Column:
        short = F.lit(False) if whole else F.length(of[0]) < LINE_LENGTH
        return F.struct(F.xxhash64(*of).alias("passage"), short.alias("short"), F.lit(whole).alias("whole"), F.lit(len(of) > 1).alias("in_context"))

    alone = F.concat(F.array(part(True, "text")), F.transform("lines", lambda line: part(False, line)))
    in_context = F.concat(
        F.array(part(True, "text", "below")), F.transform("lines", lambda line: part(False, line, "below")),
        F.transform("lines_below", lambda line: part(True, "text", line)),
    )
    every = F.when(F.length("below") > 0, F.concat(alone, in_context)).otherwise(alone)
    return each.select("message_id", "level", F.explode(every).alias("p")).select("message_id", "level", "p.*")


def _with_original(passages: DataFrame) -> DataFrame:
    """Quoted passages with ``original``, the latest earlier message that wrote
    them.

    Writers and quotes of a passage are sorted together, so none are paired.
    Ranges of (passage, message_id) split a common passage over many tasks; what
    a range needs from those before it is one row."""
    marks = passages.withColumn("writer", F.when(F.col("level") == 0, F.col("message_id")))
    # The ranges are sampled anew each time the plan runs, so they are written.
    ranged = written(marks.repartitionByRange("passage", "message_id").withColumn("range", F.spark_partition_id()), "quoted-passages")
    ends = ranged.groupBy("range").agg(F.max(F.struct("passage", "writer")).alias("end")).select("range", "end.*")
    before = ends.select(
        F.lead("range").over(Window.orderBy("range")).alias("range"), "passage",
        F.max("writer").over(Window.partitionBy("passage").orderBy("range")).alias("before"),
    )
    # A message's own row sorts after its quotes: it does not answer itself.
    within = Window.partitionBy("passage", "range").orderBy("message_id", "writer").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("latest", F.max("writer").over(within)).filter("level > 0")
        .join(F.broadcast(before), ["passage", "range"], "left")
        .withColumn("original", F.coalesce("latest", "before")).filter("original is not null")
    )


def link_replies(parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``reply_to`` for messages that quote an earlier one:
    the nearest level that is found, a whole text before single lines, and short
    lines last. Of
    several messages with the same text, the one that also quotes the same is
    meant, else the latest."""
    found = _with_original(_passages(parsed.filter("message_id is not null")))
    rank = F.struct("short", "level", ~F.col("whole"), ~F.col("in_context"))
    return (
        found.groupBy("message_id", "original").agg(F.min(rank).alias("rank"), F.count("*").alias("n"))
        .groupBy("message_id").agg(F.min_by("original", F.struct("rank", -F.col("n"), -F.col("original"))).alias("reply_to"))
    )


def build_conversations(messages: DataFrame) -> DataFrame:
    """``message_id``, ``conversation_id`` (its first message), ``reply_to``,
    ``depth`` (replies from the first message on) and ``text`` without
    quotations. Ids rise in time, so a conversation sorted by message_id has
    every reply after what it answers.

    ``messages`` needs message_id and text; other columns are ignored. A
    message that quotes nothing known begins a conversation; a null text is
    empty, and texts may be of any length. A message without an id stays alone,
    with null ids. Repeated rows stay repeated."""
    parsed = written(parse_quotations(messages), "quotations")
    replies = written(link_replies(parsed), "reply-links")
    # Each step doubles how far up a message looks. Only those whose furthest
    # message so far is itself a reply (``up``) take part in the next one.
    answered = replies.select(F.col("message_id").alias("root"), F.lit(True).alias("up"))
    first = replies.withColumnRenamed("reply_to", "root").join(answered, "root", "left")
    steps = [written(first.select("message_id", "root", F.lit(1).alias("depth"), F.coalesce("up", F.lit(False)).alias("up")), "reply-roots")]
    while not (moving := steps[-1].filter("up")).isEmpty():
        known = reduce(DataFrame.unionByName, [*(s.filter("not up") for s in steps), moving])
        above = known.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("up").alias("still"))
        further = moving.drop("up").join(above, "root")
        steps.append(written(further.select("message_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
                                            F.col("still").alias("up")), "reply-roots"))
    up = reduce(DataFrame.unionByName, [s.filter("not up").drop("up") for s in steps])
    return parsed.join(up, "message_id", "left").join(replies, "message_id", "left").select(
        "message_id", F.coalesce("root", "message_id").alias("conversation_id"), "reply_to",
        F.coalesce("depth", F.lit(0)).alias("depth"), "text",
    )
