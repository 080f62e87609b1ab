"""Language identification by Bayesian fusion of evidence.

What a text looks like is combined with what its page declares and where it
lies. Models of letters give the likelihood of the text in each language.
Grouped sums of the texts' own verdicts then tell how far a declaration can be
trusted and which languages a host publishes in; a host with few pages leans on
its address suffix, and a rare suffix on all pages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.letters import SCORED_BYTES, TOGETHER, Grams, count, models
from tillsight.llm.shared import read, text_bytes, with_computed, written

#: Neighbouring letters depend on each other, so their likelihoods count for less.
TEXT_WEIGHT = 0.25
#: Pages that the next wider group weighs as much as.
SMOOTHING = 5.0
#: A host, suffix or declaration on more than one in so many pages is frequent; there are fewer of them than this.
FREQUENT = 1000
#: Smallest probability with which a language is accepted.
ACCEPTED = 0.5


@dataclass
class LanguageModel:
    languages: list[str]
    chances: np.ndarray


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Letter models of all languages that ``docs`` are labelled with, counted over all their texts."""
    counts = written(count(docs.where(F.trim(lang) != ""), F.col(text), F.lower(F.trim(lang)), fold_case=True), "language-counts")
    languages = sorted(r[0] for r in counts.select("group").distinct().collect())
    return LanguageModel(languages, models(counts, languages, fold_case=True) if languages else np.zeros((1, 0), np.float32))


def with_likelihoods(docs: DataFrame, model: LanguageModel, text: Column, into: str = "likelihoods") -> DataFrame:
    """``docs`` with the log likelihood of each whole text in each language; null where it has no letter."""
    letters = np.zeros(256, bool)
    letters[[ord(c) for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = letters[0xC3:] = True

    parts = [model.chances[:, i : i + TOGETHER] for i in range(0, max(1, len(model.languages)), TOGETHER)]

    def compute(texts: pa.Array) -> list[pa.Array]:
        grams = Grams(texts, fold_case=True)
        sums = np.concatenate([grams.sums(some[grams.codes]) for some in parts], axis=1)
        some = grams.sums(letters[text_bytes(texts)[0]].astype(np.float64)) > 0
        lists = pa.FixedSizeListArray.from_arrays(pa.array(sums.reshape(-1)), max(1, sums.shape[1])).cast(pa.list_(pa.float64()))
        return [pc.if_else(pa.array(some), lists, pa.scalar(None, lists.type))]

    return with_computed(docs, text, compute, [T.StructField(into, T.ArrayType(T.DoubleType()))], limit=SCORED_BYTES)


def _softmax(logs: str) -> str:
    """SQL for the probabilities that go with an array of logs."""
    raised = f"transform({logs}, x -> exp(x - array_max({logs})))"
    return f"transform(array({raised}), e -> transform(e, x -> x / aggregate(e, 0D, (a, y) -> a + y)))[0]"


def _with_sums(rows: DataFrame, told: DataFrame, key: str, sums: Column, into: str, pages: int) -> DataFrame:
    """``rows`` with the ``sums`` over all ``told`` of the same ``key``; null where the key is.

    Sums of frequent keys are few enough to be broadcast, so their rows, and those
    without a key, are spread over all tasks by ``id``; only rare keys are shuffled together.
    """
    groups = told.where(F.col(key).isNotNull()).groupBy(key).agg(sums.alias(into), F.count("*").alias("n"))
    frequent = F.col("n") > pages / FREQUENT
    often = F.broadcast(groups.where(frequent).select(key, F.col(into).alias("often")))
    rare = groups.where(~frequent).select(key, into, F.lit(0).cast("long").alias("spread"))
    alone = F.col(key).isNull() | F.col("often").isNotNull()
    spread = rows.join(often, key, "left").withColumn("spread", F.when(alone, F.xxhash64("id")).otherwise(F.lit(0)))
    return spread.join(rare, [key, "spread"], "left").withColumn(into, F.coalesce("often", into)).drop("often", "spread")


def identify(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each of ``rows``.

    ``rows`` has ``id``, ``likelihoods`` (of :func:`with_likelihoods`), and the
    evidence ``declared``, ``suffix`` and ``host``, each null where unknown.
    Result: ``id``, ``language``, ``probability`` and ``accepted``. A text
    without letters has no language and is not accepted. No row's own verdict
    counts towards the prior of its host.
    """
    names = model.languages
    if not names:
        return rows.select("id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(False).alias("accepted"))
    n = len(names)
    told = written(
        rows.withColumn("logs", F.expr(f"transform(likelihoods, x -> x * {TEXT_WEIGHT})"))
        .select("id", "declared", "suffix", "host", "logs", F.expr(_softmax("logs")).alias("own")), "language-evidence",
    )
    sums = lambda: F.expr(f"array({', '.join(f'coalesce(sum(get(own, {i})), 0D)' for i in range(n))})")
    everywhere, pages = written(told.agg(sums().alias("all"), F.count("*").alias("n")), "language-evidence").first()
    total = sum(everywhere)
    overall = F.array(*[F.lit((x + 1) / (total + n)) for x in everywhere])
    grouped = told
    for key, into in (("host", "host_sums"), ("suffix", "suffix_sums"), ("declared", "claim_sums")):
        grouped = _with_sums(grouped, told, key, sums(), into, pages)
    lean = lambda sums, wider: (
        f"transform(array(coalesce({sums}, array_repeat(0D, {n}))), s -> zip_with(s, {wider}, (x, w) -> "
        f"(x + {SMOOTHING}D * w) / (aggregate(s, 0D, (a, y) -> a + y) + {SMOOTHING}D)))[0]"
    )
    others = "zip_with(host_sums, coalesce(own, array_repeat(0D, size(host_sums))), (s, o) -> greatest(s - o, 0D))"
    joined = (
        grouped.withColumn("overall", overall)
        .withColumn("at_suffix", F.expr(lean("suffix_sums", "overall")))
        .withColumn("at_host", F.expr(lean(others, "at_suffix")))
        .withColumn("everywhere", F.array(*[F.lit(float(x)) for x in everywhere]))
        # The chance that a page in each language makes this declaration.
        .withColumn("claim", F.expr(f"if(claim_sums is null, array_repeat(1D, {n}), zip_with(claim_sums, everywhere, (c, e) -> (c + 0.5D) / (e + 1D)))"))
        .withColumn("evidence", F.expr("zip_with(zip_with(logs, at_host, (l, h) -> l + ln(h)), claim, (l, c) -> l + ln(c))"))
        .withColumn("chances", F.expr(_softmax("evidence")))
    )
    best = F.array_max("chances")
    language = F.get(F.array(*[F.lit(x) for x in names]), (F.array_position("chances", best) - 1).cast("int"))
    return joined.select("id", language.alias("language"), best.alias("probability"), F.coalesce(best >= ACCEPTED, F.lit(False)).alias("accepted"))


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments and tags."""
    hidden = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>"
    return F.regexp_replace(html, hidden, " ")


def page_evidence(pages: DataFrame) -> DataFrame:
    """What each page tells: ``id``, its visible ``text``, the language it has ``declared``, its ``host`` and
    the ``suffix`` of that; null where a page (or its address) is null or does not say."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    claim = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    known = lambda c: F.when(c != "", c)
    return pages.select(
        F.col("page_id").alias("id"), visible_text(F.col("html")).alias("text"), known(claim).alias("declared"),
        known(host).alias("host"), known(F.regexp_extract(host, r"\.([^.]+)$", 1)).alias("suffix"),
    )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page: ``page_id``, ``language``, ``probability`` and ``accepted``.

    Letter models come from all documents with a language label.
    """
    model = fit(read(spark, root, "documents"))
    rows = with_likelihoods(page_evidence(read(spark, root, "pages")), model, F.col("text"))
    return identify(rows.drop("text"), model).withColumnRenamed("id", "page_id")
