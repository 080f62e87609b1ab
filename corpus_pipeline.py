"""From raw documents to training sequences.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last one returns the packed sequences. Stages
accept nulls in any column, further columns of any name, repeated rows and an
empty table. They tell rows apart by their place in the table, so a decision
holds for one row alone, whatever its ``doc_id``. A document without text has no
language and leaves at the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import exact_dedup, language_id, packing, quality, simhash
from tillsight.llm.shared import read, written


def _placed(docs: DataFrame) -> DataFrame:
    """The rows of a stored table as ``doc``, with their text, language and source, and their place as ``doc_id``."""
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("doc_id"))
    return rows.select("doc", "doc_id", *[F.col(f"doc.{c}").alias(c) for c in ("text", "lang", "source")])


def _without(placed: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents but those whose place is in ``rejected``; few rejections are broadcast, by their written size."""
    return placed.join(written(rejected.select("doc_id"), name), "doc_id", "left_anti").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language can be told, with the source as host and ``lang`` as its declaration."""
    model, placed = language_id.fit(docs), _placed(docs)
    declared = F.lower(F.trim("lang"))
    rows = placed.select(
        F.col("doc_id").alias("id"), "text", F.when(declared != "", declared).alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").cast("string").alias("host"),
    )
    told = language_id.identify(language_id.with_likelihoods(rows, model, F.col("text")).drop("text"), model)
    return _without(placed, told.where("not accepted").select(F.col("id").alias("doc_id")), "language-rejects")


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that read like those labelled as good quality."""
    model = quality.fit(docs, read(spark, root, "labels").where("quality = 1"))
    placed = _placed(docs)
    return _without(placed, quality.with_quality(placed.select("doc_id", "text", "lang"), model).where("not kept"), "quality-rejects")


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts, repeated rows included."""
    placed = _placed(docs)
    return _without(placed, exact_dedup.exact_duplicates(placed).where("not kept"), "exact-rejects")


def no_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    placed = _placed(docs)
    return _without(placed, simhash.simhash_duplicates(placed).where("doc_id <> component_id"), "near-rejects")


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_copies),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the folder ``root``, each written before the next one reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
