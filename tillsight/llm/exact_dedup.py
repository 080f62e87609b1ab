"""Exact de-duplication that no frequent text can slow down.

Texts are equal when they are identical without ASCII white space. Copies are
combined in three stages: within each input partition (the partial aggregation
before the shuffle), within salted digest groups, and over the salts' winners.
Every stage groups by digest and full content, so texts with equal digests but
different content never merge, and a text with a third of all rows reaches the
last stage as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.shared import read

#: Ways in which the copies of one text are dealt out before they are combined.
SALTS = 32
#: ASCII white space, ignored in comparisons.
WHITE_SPACE = " \t\n\x0b\f\r"


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    out = F.coalesce(text.cast("string"), F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of equal texts that each row of ``docs`` belongs to.

    One row per row of ``docs``: ``key``, ``keep_id`` (the row that stays: of
    equal texts the one with the most characters, then the smallest key),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). Null
    and empty texts are equal; a row without a key stays only if no equal text
    has one. Rows that repeat both key and text are all marked as kept.
    """
    id_, length = F.col(key), F.length(F.coalesce(F.col(text).cast("string"), F.lit("")))
    rows = docs.select(id_.alias("id"), (-length).alias("size"), normalised(F.col(text)).alias("content"))
    rows = rows.select("*", F.sha2("content", 256).alias("digest"))
    salted = rows.groupBy("digest", "content", F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")).agg(
        F.min(F.struct("size", F.isnull("id").alias("nameless"), "id")).alias("best"), F.count("*").alias("n")
    )
    groups = salted.groupBy("digest", "content").agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
    # Content was compared above; two hashes and the digest now name its group.
    named = groups.select("digest", F.xxhash64("content").alias("mark"), F.col("best.id").alias("keep_id"), "group_size")
    members = rows.select("id", "digest", F.xxhash64("content").alias("mark"))
    return members.join(named, ["digest", "mark"]).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicates(read(spark, root, "documents"))
