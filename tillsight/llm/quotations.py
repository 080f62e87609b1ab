"""Conversations rebuilt from messages that quote each other.

Mails and forum posts repeat what they answer behind ``>`` marks, one mark per
level. The quoted part of a message, with one mark taken off, is the message it
answers; a passage of it is a passage of that message. Both are hashed after
normalising white space and case and looked up among earlier messages, which
gives every reply its parent. Conversations then come out in reply order, each
message with its own words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.shared import written

#: Ranges of ids that searches and numberings over a frequent passage, or a
#: large conversation, are split into.
RANGES = 1024
#: Introductions of a quotation, which are neither own words nor quoted ones.
INTRODUCTION = r"(?i)^(on|am|le|el)\b.*(wrote|schrieb|écrit|escribió).*:$".replace("\\", "\\\\")  # for SQL text


def _parsed(text: str) -> str:
    """SQL for the lines of ``text`` as structs of ``level`` and normalised ``words``, empty ones left out."""
    marks = "regexp_extract(l, '^((?:\\\\s?>)*)', 1)"
    words = f"lower(trim(regexp_replace(substring(l, length({marks}) + 1), '\\\\s+', ' ')))"
    line = f"named_struct('level', length(replace(replace({marks}, ' ', ''), '\\t', '')), 'words', {words})"
    return f"filter(transform(split({text}, '\\\\r\\\\n|\\\\r|\\\\n'), l -> {line}), l -> l.words <> '' and not l.words rlike '{INTRODUCTION}')"


def _passages(level: int) -> str:
    """SQL for the runs of neighbouring lines at ``level``."""
    cut = f"array_join(transform(lines, l -> if(l.level = {level}, l.words, '\\u0001')), ' ')"
    return f"filter(transform(split({cut}, '\\u0001'), p -> trim(p)), p -> p <> '')"


def _whole(lines: str, off: int) -> str:
    """SQL for ``lines`` as one text, with ``off`` levels taken off."""
    return f"array_join(transform({lines}, l -> concat(repeat('>', l.level - {off}), l.words)), '\\n')"


def _range(id_: str, first: int, last: int) -> Column:
    return F.floor((F.col(id_).cast("double") - first) / max(1, (last - first) / RANGES)).cast("int")


def link_quotations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """The conversation and parent of every message, and its own words.

    ``messages`` has integer keys that grow with time. One row per message:
    ``key``, ``conversation_id`` (the key of its first message), ``parent_id``
    (null where nothing is quoted or what is quoted is in no earlier message),
    ``depth`` (replies from the first message), ``turn`` (place in the
    conversation, from 0; a message comes after what it answers) and ``text``
    without quotations. The whole quotation decides; failing that, the passages
    at its first level. Of several equal originals, the latest one before the
    reply is meant. A null text counts as empty; rows without a key are left
    out, and of rows that repeat a key the smallest text is taken.
    """
    rows = messages.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.where("id is not null").groupBy("id").agg(F.min("text").alias("text"))
    own = "array_join(filter(split(text, '\\\\r\\\\n|\\\\r|\\\\n'), l -> not l rlike '^\\\\s?>' and not trim(l) rlike '" + INTRODUCTION + "'), '\\n')"
    parsed = written(
        rows.withColumn("lines", F.expr(_parsed("text"))).select(
            "id", F.btrim(F.expr(own), F.lit(" \t\r\n")).alias("text"),
            F.expr(f"sha2({_whole('lines', 0)}, 256)").alias("message"),
            F.expr(f"if(exists(lines, l -> l.level > 0), sha2({_whole('filter(lines, l -> l.level > 0)', 1)}, 256), null)").alias("quotation"),
            F.expr(f"array_distinct(transform({_passages(0)}, p -> sha2(p, 256)))").alias("passages"),
            F.expr(f"array_distinct(transform({_passages(1)}, p -> sha2(p, 256)))").alias("quoted"),
        ), "quotations",
    )
    ends = parsed.agg(F.coalesce(F.min("id"), F.lit(0)), F.coalesce(F.max("id"), F.lit(0))).first()
    said = parsed.select("id", F.explode(F.concat(F.array("message"), "passages")).alias("hash"), F.lit(0).alias("asks"))
    asked = parsed.select("id", F.explode(F.filter(F.concat(F.array("quotation"), "quoted"), F.isnotnull)).alias("hash"), F.lit(1).alias("asks"))
    # A search looks back within its range of ids, then at the last match of earlier ranges.
    events = said.union(asked).distinct().withColumn("range", _range("id", *ends))
    seen = F.when(F.col("asks") == 0, F.col("id"))
    upto = Window.partitionBy("hash", "range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("hash", "range").agg(F.max(seen).alias("last")).select("hash", "range", F.max("last").over(earlier).alias("before"))
    answers = (
        events.withColumn("near", F.max(seen).over(upto)).where("asks = 1")
        .join(before, ["hash", "range"]).select("id", "hash", F.coalesce("near", "before").alias("parent")).where("parent is not null")
    )
    votes = answers.join(parsed.select("id", "quotation"), "id").groupBy("id", "parent").agg(
        F.max(F.coalesce(F.col("hash") == F.col("quotation"), F.lit(False))).alias("whole"), F.count("*").alias("passages")
    )
    parents = votes.groupBy("id").agg(F.max_by("parent", F.struct("whole", "passages", "parent")).alias("parent_id"))
    linked = written(parsed.select("id", "text").join(parents, "id", "left"), "quotations")
    placed = _roots(linked.select("id", "parent_id"))
    numbered = placed.withColumn("range", _range("id", *ends))
    inside = Window.partitionBy("root", "range").orderBy("id")
    sizes = numbered.groupBy("root", "range").count().select(
        "root", "range", F.coalesce(F.sum("count").over(Window.partitionBy("root").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("done")
    )
    turns = numbered.withColumn("at", F.row_number().over(inside) - 1).join(sizes, ["root", "range"])
    return linked.join(turns.select("id", "root", "depth", (F.col("done") + F.col("at")).alias("turn")), "id").select(
        F.col("id").alias(key), F.col("root").alias("conversation_id"), "parent_id", "depth", "turn", "text"
    )


def _roots(links: DataFrame) -> DataFrame:
    """The first message above each one and how far up it is; every round doubles the steps taken."""
    state = links.select("id", F.coalesce("parent_id", "id").alias("root"), F.when(F.isnull("parent_id"), 0).otherwise(1).cast("long").alias("depth"))
    while True:
        state = written(state, "quotations")
        up = state.where("depth > 0").select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        moved = state.join(up, "root", "left")
        if moved.where("higher is not null").isEmpty():
            return state
        state = moved.select("id", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
