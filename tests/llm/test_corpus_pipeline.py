"""Each stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = "sun moon river stone bread cloud paper green seven winter garden silver".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def _text(seed, words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture()
def tables(spark, scratch):
    """Stores documents and labels, with columns that clash, and returns the documents and their folder."""

    def store(rows, trusted=range(100)):
        docs = spark.createDataFrame([(i, t, "en", f"s{n % 3}", None) for n, (i, t) in enumerate(rows)], COLUMNS)
        docs.withColumns({"text.x": F.lit(1), "doc": F.lit(2), "id": F.lit(3)}).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([(i, 1) for i in trusted], "doc_id long, quality int").write.mode("overwrite").parquet(f"{scratch}/labels.parquet")
        return spark.read.parquet(f"{scratch}/documents.parquet"), scratch

    return store


def _left(stage, spark, docs, root):
    kept = stage(spark, docs, root)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_a_decision_holds_for_one_row(spark, tables):
    good = [(i, _text(i)) for i in range(100)]
    junk = "%$#@! ^^&* ((~~ ||| }{}{ ==" * 5
    good += [(150, _text(150)), (None, _text(200))]  # not among the trusted ones, and sharing their ids with junk
    docs, root = tables(good + [(150, junk), (None, junk), (6, None), (7, "")])
    assert _left(pipeline.good_quality, spark, docs, root) == sorted(good, key=str)
    # The empty texts have no language; the junk has no letters.
    assert _left(pipeline.known_language, spark, docs, root) == sorted(good, key=str)


def test_quality_drops_words_in_unusual_order(spark, tables):
    # Made-up words that letters can't tell apart by what stands before or after them.
    cycle = ["aba", "aca", "ada", "afa", "aga", "aha", "aja"] * 9
    good = [(i, " ".join(cycle[i % 7 : i % 7 + 40])) for i in range(100)]
    docs, root = tables(good + [(100 + i, " ".join(cycle[i : i + 40][::-1])) for i in range(7)])
    assert _left(pipeline.good_quality, spark, docs, root) == sorted(good, key=str)


def test_one_of_each_group_of_copies_stays(spark, tables):
    first, near = _text(1, 300), _text(1, 300) + " sun"
    docs, root = tables([(1, first), (1, first), (2, first + " "), (None, first), (3, near), (4, _text(2, 300)), (4, _text(3, 300)), (5, None), (6, "")])
    exact = _left(pipeline.distinct_texts, spark, docs, root)
    assert len(exact) == 5 and {t for _, t in exact} - {None, ""} == {first + " ", near, _text(2, 300), _text(3, 300)}
    assert len(_left(pipeline.no_near_copies, spark, docs, root)) == 4


def test_very_long_and_no_documents(spark, tables):
    docs, root = tables([(1, _text(1, 50_000)), (2, _text(2))])
    for _, stage in pipeline.STAGES[2:4]:
        assert len(_left(stage, spark, docs, root)) == 2
    assert pipeline.training_sequences(spark, docs, root).count() > 0
    docs, root = tables([])
    assert [stage(spark, docs, root).count() for _, stage in pipeline.STAGES] == [0] * 5
