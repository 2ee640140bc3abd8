"""Conversations from messages that quote each other, in DataFrame operations alone.

A message's lines are told apart by their quote marks: its own text, what it quotes, and what
that quoted in turn. The message replied to is the earliest one whose own text is all of the
first quoted level and whose quotation is the second, or else, if nothing deeper is quoted, whose
own text is the first level. Where there is none, as in replies that quote only a part or several
messages, paragraphs are compared one by one. Following these
links to the first message, in steps that double each time, gives each conversation and each
message's place in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.llm.storage import discard, stored

MARKS = r"^(>*)[ \t]?"
#: A line that introduces a quotation one level deeper, such as "On Monday Kim wrote:" or "> Lee wrote:".
INTRODUCTION = r"(?im)^(>*+)[^\n]*\b(?:wrote|writes|schrieb|a écrit|escribió):[ \t]*\r?\n(?:>*+[ \t]*\r?\n)*(?=\1>)"


def unintroduced(text: Column) -> Column:
    """The text with quote marks written together and without the lines that introduce quotations."""
    return F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), r"(?m)(?:^|\G)[ \t]*>", ">"), INTRODUCTION, "$1\n")


def level(text: Column, depth: int) -> Column:
    """The lines under exactly ``depth`` quote marks, without the marks; each other line leaves an empty one."""
    return F.array_join(F.transform(F.split(text, "\r?\n"), lambda line: F.when(F.length(F.regexp_extract(line, MARKS, 1)) == depth, F.regexp_replace(line, MARKS, "")).otherwise("")), "\n")


def passage_key(text: Column) -> Column:
    """A hash of a passage without regard to case and white space; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[\s ]+", " "))
    return F.when(plain != "", F.md5(plain))


def own_text(text: Column) -> Column:
    """The lines without quote marks."""
    return F.regexp_replace(F.array_join(F.filter(F.split(text, "\r?\n"), lambda line: ~line.startswith(">")), "\n"), r"^\s+|\s+$", "")


def paragraph_keys(text: Column) -> Column:
    """Hashes of the different paragraphs of a passage, without regard to case and white space."""
    plain = F.transform(F.split(F.lower(text), r"\n\s*\n"), lambda p: F.trim(F.regexp_replace(p, r"[\s\u00a0]+", " ")))
    return F.array_distinct(F.transform(F.filter(plain, lambda p: p != ""), lambda p: F.xxhash64(p)))


def marks(rows: DataFrame, said: str, quoted: str) -> DataFrame:
    """(id, context, part) for each paragraph in ``said`` and, as context, in ``quoted``."""
    return (rows.select("id", F.lit(False).alias("context"), F.explode(said).alias("part"))
            .unionByName(rows.select("id", F.lit(True).alias("context"), F.explode(quoted).alias("part"))).distinct())


def partly_quoted(rows: DataFrame, open_ids: DataFrame) -> DataFrame:
    """(id, reply_to) for those of ``open_ids`` (id, alike) that quote a paragraph of an earlier message.

    The paragraph that the fewest messages share, quoted or as context, tells which messages
    may be meant. Of these the one with the most paragraphs in common is answered, then the earliest.
    If nothing sets them apart, it is ``alike``, the earliest message whose whole text is quoted, if any.
    """
    quoted = stored(marks(rows.join(open_ids, "id", "left_semi"), "one_parts", "two_parts"), "quoted-parts")
    said = marks(rows.where("id is not null and own_key is not null"), "own_parts", "one_parts")
    said = stored(said.join(quoted.select("context", "part").distinct(), ["context", "part"], "left_semi"), "said-parts")
    sayers = said.groupBy("context", "part").agg(F.min("id").alias("since"), F.count("*").alias("sayers"))
    known = stored(quoted.join(sayers, ["context", "part"]).where("since < id"), "known-parts")
    rarest = known.groupBy("id").agg(F.min("sayers").alias("sayers"), F.count("*").alias("parts"), F.min(F.when(~F.col("context"), F.struct("sayers", "since")))["since"].alias("since")).where("since is not null")
    # a single known paragraph, however common, leaves nothing to compare: its earliest message is answered
    leads = known.drop("since").join(rarest.where("parts > 1").select("id", "sayers"), ["id", "sayers"]).select("id", "context", "part")
    pairs = leads.join(said.withColumnRenamed("id", "other"), ["context", "part"]).where("other < id").select("id", "other").distinct()
    common = (pairs.join(known.select("id", "context", "part"), "id").join(said.withColumnRenamed("id", "other"), ["other", "context", "part"])
              .groupBy("id", "other").agg(F.count("*").alias("common"), F.min("context").alias("only_context")).where("not only_context"))
    best = common.groupBy("id").agg(F.min(F.struct(-F.col("common"), "other"))["other"].alias("best"))
    return rarest.join(best, "id", "left").join(open_ids, "id").select("id", F.coalesce("best", "alike", "since").alias("reply_to"))


def conversations(messages: DataFrame, *, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(id, conversation_id, position, reply_to, text) for each message; text is without quotations.

    Ids must grow with time: a message answers only earlier ones. conversation_id is the
    first message's id, and position the number of replies that lead to a message, so a
    conversation reads in order of (position, id). A message that quotes nothing known, or
    has no text, begins a conversation of its own. Of messages with the same text and
    quotation the earliest is taken to be the one answered. Rows without an id and repeated
    ids are kept; of the latter, the smallest link counts for all. Other columns are ignored.
    """
    parts = messages.select(F.col(id_col).alias("id"), unintroduced(F.col(text_col)).alias("text"))
    parts = parts.select("id", own_text(F.col("text")).alias("own"), *(level(F.col("text"), n).alias(c) for n, c in enumerate(("zero", "one", "two"))))
    rows = stored(parts.select("id", "own", passage_key(F.col("own")).alias("own_key"), passage_key(F.col("one")).alias("one_key"), passage_key(F.col("two")).alias("two_key"),
                               *(paragraph_keys(F.col(c)).alias(f"{n}_parts") for c, n in (("zero", "own"), ("one", "one"), ("two", "two")))), "messages")
    said = rows.where("own_key is not null and id is not null")
    exact = said.groupBy(F.col("own_key").alias("one_key"), F.coalesce("one_key", F.lit("")).alias("before")).agg(F.min("id").alias("exact"))
    alike = said.groupBy(F.col("own_key").alias("one_key")).agg(F.min("id").alias("alike"))
    quoting = (rows.where("one_key is not null and id is not null").withColumn("before", F.coalesce("two_key", F.lit("")))
               .join(exact, ["one_key", "before"], "left").join(alike, "one_key", "left"))
    earlier = lambda c: F.when(F.col(c) < F.col("id"), F.col(c))
    whole = stored(quoting.groupBy("id").agg(F.min(F.coalesce(earlier("exact"), F.when(F.col("before") == "", earlier("alike")))).alias("reply_to"), F.min(earlier("alike")).alias("alike")), "whole-quotations")
    replies = whole.where("reply_to is not null").select("id", "reply_to").unionByName(partly_quoted(rows, whole.where("reply_to is null").select("id", "alike")))
    replies = stored(replies, "replies")

    steps = stored(replies.select("id", F.col("reply_to").alias("first"), F.lit(1).cast("long").alias("position")), "reply-steps")
    while True:
        ahead = steps.select(F.col("id").alias("first"), F.col("first").alias("next"), F.col("position").alias("more"))
        old, joined = steps, steps.join(ahead, "first", "left")
        if joined.where("next is not null").isEmpty():
            break
        steps = stored(joined.select("id", F.coalesce("next", "first").alias("first"), (F.col("position") + F.coalesce("more", F.lit(0))).alias("position")), "reply-steps")
        discard(old)
    out = rows.select("id", "own").join(replies.join(steps, "id"), "id", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("first", "id").alias("conversation_id"), F.coalesce("position", F.lit(0).cast("long")).alias("position"), "reply_to", F.col("own").alias("text"))
