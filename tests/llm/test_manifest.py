"""Digests and proofs of a table against a plain tree. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillsight.llm import manifest


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """The top of a tree over ``nodes``, and the digests beside the path of each."""
    paths, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, range(len(paths))):
            start = spots[i] - spots[i] % fanout
            path.append(("".join(nodes[start : spots[i]]), "".join(nodes[spots[i] + 1 : start + fanout])))
            spots[i] //= fanout
        nodes = [_digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3])
def test_every_row_is_proved(spark, fanout):
    rows = [(i, lang, f"text {i % 40}") for lang, n in [("en", 70), (None, 5), ("é", 1), ("", 2), ("de", 17)] for i in range(n)]
    rows += [(3, "en", "text 3")] * 30 + [(None, "de", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumns({"row": F.lit(1), "text.x": F.lit(2), "at": F.lit(3)})
    leaf = manifest.digest(manifest.field(F.col("doc_id")), manifest.field(F.col("text")))
    if fanout == 3:
        docs = docs.where("lang is not null")
        rows = [r for r in rows if r[1] is not None]
    got = manifest.with_proofs(docs, leaf, "lang", "doc_id", fanout).withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()

    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want, tops = [], []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((i is not None, i or 0, _digest(shown(i), shown(t))) for i, at, t in rows if at == lang)
        tops.append((lang, [x[-1] for x in own], *_tree([x[-1] for x in own], fanout)))
    root, above = _tree([top for _, _, top, _ in tops], fanout)
    for (lang, leaves, top, paths), beside in zip(tops, above):
        want += [(str(lang), own, top, root, path + beside) for own, path in zip(leaves, paths)]
    assert sorted((str(r.row.lang), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == sorted(want)
    assert all(r.folded == root for r in got)


def test_empty_table_and_single_row(spark):
    docs = spark.createDataFrame([(1, "en")], "doc_id long, lang string")
    leaf = manifest.digest(manifest.field(F.col("doc_id")))
    only = manifest.with_proofs(docs, leaf, "lang", "doc_id").first()
    assert only.leaf == only.subroot == only.root == _digest("1:1") and only.path == []
    assert manifest.with_proofs(docs.where("false"), leaf, "lang", "doc_id").count() == 0
