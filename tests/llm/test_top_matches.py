"""Exact search for the best matches against all scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from tillsight.llm import top_matches

SCHEMA = "vec_id long, embedding array<double>, extra string"


def _expected(rows, k):
    width = max(len(v) for _, v in rows)
    vectors = np.array([[math.floor(256 * x) for x in v] + [0] * (width - len(v)) for _, v in rows])
    out = []
    for i, (key, _) in enumerate(rows):
        if key % 5 == 0:
            scores = vectors @ vectors[i]
            best = sorted((-scores[j], other, j) for j, (other, _) in enumerate(rows) if j != i)[:k]
            out += [(key, rank + 1, other, -score) for rank, (score, other, _) in enumerate(best)]
    return sorted(out)


def _found(spark, rows, k):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    return sorted(tuple(r) for r in top_matches.top_matches(df, F.col("vec_id") % 5 == 0, k).collect())


def test_matches_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_matches, "PART", 60)  # groups in several parts
    monkeypatch.setattr(top_matches, "QUERIES", 20)  # queries in several blocks
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((6, 12))
    vectors = centres[pick.integers(0, 6, 400)] + 0.2 * pick.standard_normal((400, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]  # one vector many times: ties go to the smaller key
    rows += [(5000, rows[7][1]), (5000, rows[7][1]), (5001, [1.0, -2.0]), (5005, []), (5010, [0.0] * 12)]
    assert _found(spark, rows, 5) == _expected(rows, 5)


def test_unusable_rows_and_few_candidates(spark):
    good = [(0, [1.0, 2.0]), (1, [0.5, 0.5]), (5, [-1.0, 3.0])]
    bad = [(10, None), (15, [1.0, None]), (20, [float("nan"), 1.0]), (25, [float("inf"), 1.0]), (None, [1.0, 1.0]), (30, [1e300, 0.0])]
    assert _found(spark, good + bad, 5) == _expected(good, 5)
    assert _found(spark, good[:1], 5) == _found(spark, [], 5) == []
