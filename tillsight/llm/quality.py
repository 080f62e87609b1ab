"""Quality filter by perplexity under a language model of trusted text.

An interpolated modified Kneser-Ney model of pairs of words is counted over all
trusted texts of each language; words without a number of their own, and what
stands between words, are spelled by a model of letters. A text is kept if its
perplexity is no higher than that of nearly all trusted texts of its language.

Texts are told apart by their place in the table, so documents must come from a
stored table or other rows that keep their order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm import words
from tillsight.llm.letters import SCORED_BYTES, Grams, Tables, collected, count
from tillsight.llm.shared import read, with_computed, written

#: Share of the trusted texts of a language that its threshold keeps.
QUANTILE = 0.995
#: Name of the letters of all trusted text, for languages without any.
OTHER = ""
#: Column for the place of a document.
PLACE = "place in table"


@dataclass
class QualityModel:
    """Chances of words and letters for each language with trusted text, and the highest perplexity each keeps."""

    letters: Tables
    words: words.PairModel
    #: Pairs of words that are not looked up in place, in shards.
    rare: DataFrame | None
    thresholds: dict[str, float]
    #: The highest perplexity kept in other languages, where letters alone are known.
    spelled: float = float("inf")


def _perplexities(texts: DataFrame, model: QualityModel) -> DataFrame:
    """``place``, ``lang``, ``perplexity`` per byte and ``spelled``, the one by letters alone, of ``texts``; null for empty ones."""
    letters, pairs = model.letters, model.words

    def compute(column: pa.Array, langs: pa.Array) -> list[pa.Array]:
        grams = Grams(column, fold_case=False)
        own = pa.array([name if name in letters.counts else OTHER for name in langs.to_pylist()], pa.string()).dictionary_encode()
        sizes = np.diff(grams.starts)
        # Texts of one language are looked up together.
        numbers, logs = np.repeat(own.indices.to_numpy(), sizes), np.empty(len(grams.codes), np.float32)
        order = np.argsort(numbers, kind="stable")
        ends = np.searchsorted(numbers[order], np.arange(len(own.dictionary) + 1))
        for i, name in enumerate(own.dictionary.to_pylist()):
            mine = order[ends[i] : ends[i + 1]]
            logs[mine] = letters[name][grams.codes[mine]]
        spelled = grams.sums(logs)
        found = words.Words(column)
        of, numbered = pairs.pairs(found, langs)
        logs[found.bytes[(numbered & 0xFFFF > 0)[found.word]]] = 0
        sums = grams.sums(logs) + np.bincount(found.texts, pairs.logs(of, numbered), len(sizes))
        return [pa.array(sums), pa.array(spelled), pa.array(sizes)]

    fields = [T.StructField("sum", T.DoubleType()), T.StructField("letters", T.DoubleType()), T.StructField("size", T.LongType())]
    rows = with_computed(texts, F.col("text"), compute, fields, [F.col("lang")], limit=SCORED_BYTES, without=["text"])
    if model.rare is not None:
        rows = rows.join(words.joined_gains(texts, pairs, model.rare).hint("merge"), "place", "left")
    else:
        rows = rows.withColumn("gain", F.lit(0.0))
    total = F.col("sum") + F.coalesce("gain", F.lit(0.0))
    some = F.col("size") > 0
    return rows.select("place", "lang", *[F.when(some, F.exp(-x / F.col("size"))).alias(name) for name, x in (("perplexity", total), ("spelled", F.col("letters")))])


def with_perplexity(docs: DataFrame, model: QualityModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``perplexity`` per byte of each whole text; null for null and empty texts."""
    placed = docs.drop("perplexity").withColumn(PLACE, F.monotonically_increasing_id())
    texts = placed.select(F.col(PLACE).alias("place"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.col(lang).cast("string").alias("lang"))
    scored = _perplexities(texts, model).select(F.col("place").alias(PLACE), "perplexity")
    return placed.join(scored.hint("merge"), PLACE).drop(PLACE)


def _trusted(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``id``, ``text``, ``lang``) whose ``id`` is in ``keys``, with their ``place``.

    Only keys are shuffled. What comes back to the texts is one bit per document,
    in blocks of 64, which is small enough to broadcast at any size.
    """
    placed = docs.withColumn("place", F.monotonically_increasing_id())
    found = placed.select("id", "place").join(keys.hint("merge"), "id", "left_semi")
    blocks = found.groupBy(F.expr("place div 64").alias("block")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    rows = placed.select("place", "text", "lang", F.expr("place div 64").alias("block"))
    chosen = rows.join(F.broadcast(written(blocks, "trusted-blocks")), "block")
    return chosen.where("(shiftright(bits, cast(place % 64 as int)) & 1) = 1").select("place", "text", "lang")


def fit(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> QualityModel:
    """A model of the documents whose keys are in ``trusted``, all of them.

    Without trusted text, every perplexity is the same and everything is kept.
    """
    keys = trusted.select(F.col(key).alias("id")).where("id is not null").distinct()
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(OTHER)).alias("lang"))
    texts = _trusted(rows, keys)
    counts = written(count(texts, F.col("text"), F.col("lang"), fold_case=False), "quality-counts")
    languages = sorted(r[0] for r in counts.where(F.col("group") != OTHER).select("group").distinct().collect())
    everything = written(counts.groupBy("gram").agg(F.sum("n").alias("n")).select(F.lit(OTHER).alias("group"), "gram", "n"), "quality-counts")
    found = dict(zip(languages, collected(counts, languages))) | {OTHER: next(collected(everything, [OTHER]))}
    model = QualityModel(Tables(found, fold_case=False), *words.fit(texts, languages), {})
    highest = [F.percentile_approx(c, QUANTILE, 10_000) for c in ("perplexity", "spelled")]
    usual = [r for r in _perplexities(texts, model).groupBy("lang").agg(*highest).collect() if r[1] is not None]
    model.thresholds = {r[0]: r[1] for r in usual}
    model.spelled = max((r[2] for r in usual), default=model.spelled)
    return model


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``perplexity``, the ``threshold`` of its language and ``kept``.

    Empty texts, which hold nothing to learn from, are not kept; texts in a
    language without trusted text are held against all trusted text, and kept
    if there is none.
    """
    scored = with_perplexity(docs, model, text, lang)
    threshold = F.when(F.lit(False), F.lit(model.spelled))
    for name, bound in model.thresholds.items():
        threshold = threshold.when(F.col(lang) == name, F.lit(bound))
    threshold = threshold.otherwise(F.lit(model.thresholds.get(OTHER, model.spelled)))
    return scored.withColumns({"threshold": threshold, "kept": F.coalesce(F.col("perplexity") <= threshold, F.lit(False))})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity and decision for every document, with those labelled as good quality as trusted text."""
    docs = read(spark, root, "documents")
    model = fit(docs, read(spark, root, "labels").where("quality = 1"))
    return with_quality(docs.select("doc_id", "lang", "text"), model).select("doc_id", "lang", "perplexity", "threshold", "kept")
