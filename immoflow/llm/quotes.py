"""Reply-ordered conversations from messages that quote each other.

Quoted lines begin with ``>``, once for each level. Messages are cut into passages of one
level; passages, their paragraphs and their lines are normalised and hashed, and the hashes
of quotations are matched with those of words that messages wrote themselves. The message
quoted most directly is the parent; conversations follow from the parents, and their
messages keep only their own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immoflow.llm.common import stored

_MARKS = r"^(?:[ \t]*>)+"


def _depth(line: Column) -> Column:
    """Quote levels of a line: the ``>`` signs it begins with, blanks between them allowed."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", ""))


def plain_words(body: Column) -> Column:
    """The lower-case letters and digits of a passage."""
    return F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", "")


def normal_key(body: Column) -> Column:
    """Digest of a passage without regard to case, white space and punctuation; null if nothing is left."""
    plain = plain_words(body)
    return F.when(plain != "", F.sha2(plain, 256))


def split_messages(messages: DataFrame, message: str, text: str, thread: str | None) -> DataFrame:
    """message, thread, part (from 0), depth and body of every passage, in the order of the text.

    A passage is a run of neighbouring lines of one quote level, without their marks.
    """
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda x: F.struct(_depth(x).alias("depth"), F.regexp_replace(x, _MARKS + r" ?", "").alias("body")))
    starts = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: (i == 1) | (F.get("lines", i - 1)["depth"] != F.get("lines", i - 2)["depth"]))
    narrow = messages.select(F.col(message).alias("message"), (F.col(thread).cast("string") if thread else F.lit("")).alias("thread"), F.col(text).alias("text"))
    cut = narrow.withColumn("lines", lines).withColumn("starts", starts)
    runs = F.transform("starts", lambda a, i: F.struct(
        F.get("lines", a - 1)["depth"].alias("depth"),
        F.array_join(F.transform(F.slice("lines", a, F.coalesce(F.get("starts", i + 1), F.size("lines") + 1) - a), lambda x: x["body"]), "\n").alias("body")))
    return cut.select("message", F.coalesce("thread", F.lit("")).alias("thread"), F.posexplode(runs).alias("part", "run")).select("message", "thread", "part", "run.depth", "run.body")


def passage_keys(parts: DataFrame) -> DataFrame:
    """message, thread, depth, key, size and ``whole`` of every distinct passage, paragraph and line.

    ``whole`` tells that the key stands for a whole passage; ``size`` is its length without
    white space and punctuation.
    """
    pieces = F.array_distinct(F.concat(F.split("body", r"\n\s*\n"), F.split("body", "\n")))
    body = F.col("p.body")
    keyed = parts.select("message", "thread", "depth", F.explode(F.concat(
        F.array(F.struct("body", F.lit(True).alias("whole"))),
        F.when(F.contains("body", F.lit("\n")), F.transform(pieces, lambda x: F.struct(x.alias("body"), F.lit(False).alias("whole")))).otherwise(F.array()),
    )).alias("p")).select("message", "thread", "depth", normal_key(body).alias("key"), F.length(plain_words(body)).alias("size"), "p.whole")
    return keyed.where("key is not null").groupBy("message", "thread", "depth", "key", "size").agg(F.max("whole").alias("whole"))


def link_quotes(parts: DataFrame) -> DataFrame:
    """message -> parent: the earlier message whose own words it quotes.

    The outermost quote level with a known writer decides; deeper ones count where the levels
    above were written by nobody known. Within a level a whole passage that equals a whole
    passage comes first, and of several such messages the latest. Otherwise the longest
    paragraph or line that both sides share decides, so a quotation may be trimmed.

    Of several messages that wrote the same words the latest before the reply counts. Each
    reply finds its writer by one ordered pass over distinct writers and quoters, so a
    phrase that very many messages share is never paired up.
    """
    before = Window.partitionBy("thread", "key").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    own = F.col("depth") == 0
    found = (passage_keys(parts)
             .withColumn("equal", F.max(F.when(own & F.col("whole"), F.col("message"))).over(before))
             .withColumn("any", F.max(F.when(own, F.col("message"))).over(before))
             .where("depth > 0 and any is not null"))
    full = F.col("whole") & F.col("equal").isNotNull()
    rank = F.struct((-F.col("depth")).alias("level"), full.alias("full"), F.when(full, 0).otherwise(F.col("size")).alias("size"),
                    F.when(full, F.col("equal")).otherwise(F.col("any")).alias("parent"))
    return found.groupBy("message").agg(F.max(rank).alias("best")).select("message", "best.parent")


def conversations(messages: DataFrame, message: str = "message_id", text: str = "text", thread: str | None = None) -> DataFrame:
    """Every message with its conversation, parent, reply depth and text without quotes.

    ``message`` is a whole number that grows with time. With ``thread``, quotations are only
    linked within one thread. Sorting by conversation, depth and message gives reply order.
    A message that quotes nothing known starts its own conversation, which bears its number.
    Null and empty texts stay, with empty text; messages without a number are left out;
    rows that repeat a number are one message whose passages are put together.
    """
    parts = stored(split_messages(messages.where(F.col(message).isNotNull()), message, text, thread), "quote-passages")
    bare = F.regexp_replace("body", r"^\s+|\s+$", "")
    own = F.array_sort(F.collect_list(F.when((F.col("depth") == 0) & (bare != ""), F.struct("part", bare.alias("body")))))
    texts = parts.groupBy("message").agg(F.array_join(F.transform(own, lambda p: p["body"]), "\n").alias("text"))
    links = link_quotes(parts)
    # Follow parents twice as far in every round; messages that have reached their root stay out of later rounds.
    open_ = stored(texts.select("message").join(links, "message", "left").select(
        "message", "parent", F.coalesce("parent", "message").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth")), "quote-way")
    way = open_.where("depth = 0")
    open_ = open_.where("depth > 0")
    while not open_.isEmpty():
        up = way.where("depth > 0").unionByName(open_).select(F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        step = stored(open_.join(up, "root", "left").select("message", "parent", F.coalesce("next", "root").alias("root"), (
            F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "quote-way")
        way, open_ = way.unionByName(step.where("not moved").drop("moved")), step.where("moved").drop("moved")
    return way.join(texts, "message").select(F.col("root").alias("conversation_id"), "depth", F.col("message").alias("message_id"), F.col("parent").alias("parent_id"), "text")
