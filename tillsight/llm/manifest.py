"""A manifest of digests that proves any row of a table to be unchanged.

Rows are the leaves of a tree, in which every node is the digest of a run of
consecutive nodes below it. Each group of rows has a tree, and the tops of all
groups form one more. Whoever knows the root can check a row with the digests
beside its path, without any other row.

A tree is built from below: conditional aggregates spread the nodes under one
parent into columns, and joining these gives what the parent digests. A node's
siblings are the other columns, so paths come down again from the root by one
join per step. A step takes several levels at once, to save shuffles; no task
ever holds more than a parent's few columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.shared import read, written

#: Nodes under one parent, and levels that one shuffle builds.
FANOUT = 2
LEVELS = 4
PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hex digits."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that joined values can't be confused; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their number ``at`` (from 0) and the ``size`` of their group, which may be null.

    Rows are dealt by ranges, so even one huge group is sorted by many tasks;
    only the counts of each range are summed in a row.
    """
    sorted_rows = written(
        rows.repartitionByRange(F.col(group).asc_nulls_first(), *order)
        .sortWithinPartitions(F.col(group).asc_nulls_first(), *order)
        .withColumn("spot", F.monotonically_increasing_id()),
        "manifest",
    )
    # The upper bits of a spot are the number of its range.
    ranges = sorted_rows.groupBy(F.col(group).alias("own"), F.shiftright("spot", 33).alias("range")).agg(
        F.min("spot").alias("first"), F.count("*").alias("n")
    )
    before = Window.partitionBy("own").orderBy("range")
    ranges = ranges.select(
        "own", "range", (F.coalesce(F.sum("n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("own")).alias("size"),
    )
    here = F.col(group).eqNullSafe(F.col("own")) & (F.shiftright("spot", 33) == F.col("range"))
    return sorted_rows.join(ranges, here).withColumn("at", F.col("spot") + F.col("shift")).drop("own", "range", "shift", "spot")


def _joined(nodes: list[Column]) -> Column:
    return F.concat(F.lit(""), *[F.coalesce(n, F.lit("")) for n in nodes])


def _parents(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The nodes ``levels`` levels above ``nodes`` (``grp``, ``at``, ``size``, ``node``), one row each.

    Column ``c<level>_<slot>`` holds a node of a level below it, or null; that of
    the last level is the new node. Where a group has one node left, it stays
    unchanged. A column ``row`` of the nodes is spread as ``row_<slot>``.
    """
    width = fanout**levels
    own = F.col("at") % width
    of_slot = lambda name, i: F.first(F.when(own == i, F.col(name)), ignorenulls=True)
    spread = nodes.groupBy("grp", "size", F.floor(F.col("at") / width).alias("parent")).agg(
        *[of_slot("node", i).alias(f"c0_{i}") for i in range(width)],
        *[of_slot("row", i).alias(f"row_{i}") for i in range(width) if "row" in nodes.columns],
    )
    for level in range(levels):
        alone = F.col("size") <= fanout**level
        runs = [[F.col(f"c{level}_{i + j}") for j in range(fanout)] for i in range(0, fanout ** (levels - level), fanout)]
        spread = spread.withColumns(
            {f"c{level + 1}_{i}": F.when(alone | run[0].isNull(), run[0]).otherwise(digest(_joined(run))) for i, run in enumerate(runs)}
        )
    return spread


def _paths(parents: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The nodes under ``parents``, whose ``path`` is known, each with its own path."""
    leaves = "row_0" in parents.columns
    nodes = []
    for i in range(fanout**levels):
        steps = []
        for level in range(levels):
            own = i // fanout**level
            start = own - own % fanout
            beside = [[F.col(f"c{level}_{j}") for j in r] for r in (range(start, own), range(own + 1, start + fanout))]
            step = F.struct(_joined(beside[0]).alias("before"), _joined(beside[1]).alias("after"))
            steps.append(F.when(F.col("size") > fanout**level, step))
        path = F.concat(F.array_compact(F.array(*steps)), F.col("path"))
        held = [F.col(f"row_{i}").alias("row"), F.col(f"c0_{i}").alias("node")] if leaves else []
        number = F.col("parent") * fanout**levels + i
        nodes.append(F.when(F.col(f"c0_{i}").isNotNull(), F.struct(number.alias("at"), path.alias("path"), *held)))
    return parents.select("grp", "top", F.explode(F.array_compact(F.array(*nodes))).alias("n")).select("grp", "top", "n.*")


class Tree:
    """The trees over ``nodes`` (``grp``, ``at``, ``size``, ``node``, ``row``), one for each group.

    ``tops`` has the top node of each group: ``grp``, ``top``.
    """

    def __init__(self, nodes: DataFrame, fanout: int = FANOUT, levels: int = LEVELS):
        self.shape = fanout, levels
        self.steps: list[DataFrame] = []
        largest = nodes.agg(F.max("size")).first()[0] or 0
        while largest > 1 or not self.steps:
            self.steps.append(written(_parents(nodes, fanout, levels), "manifest"))
            above = F.ceil(F.col("size") / fanout**levels).alias("size")
            nodes = self.steps[-1].select("grp", F.col("parent").alias("at"), above, F.col(f"c{levels}_0").alias("node"))
            largest = -(-largest // fanout**levels)
        self.tops = nodes.select("grp", F.col("node").alias("top"))

    def paths(self, tops: DataFrame) -> DataFrame:
        """Every leaf with its ``path`` to the root, given those of the ``tops`` (``grp``, ``top``, ``path``)."""
        found = tops.withColumn("at", F.lit(0).cast("long"))
        for parents in reversed(self.steps):
            known = found.select(F.col("grp").alias("own"), "at", "top", "path")
            here = F.col("grp").eqNullSafe(F.col("own")) & (F.col("parent") == F.col("at"))
            found = _paths(parents.join(known, here), *self.shape)
        return found


def with_proofs(rows: DataFrame, leaf: Column, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """``rows`` as the column ``row``, with ``leaf``, ``subroot``, ``root`` and ``path``.

    Each group has its own tree over its leaves by ascending ``order``, and the
    tops of all groups (``subroot``), by group, form the tree of ``root``. Every
    ``fanout`` consecutive nodes make a parent, also a last run of fewer, until
    one node is left. ``path`` lists for each level the digests ``before`` and
    ``after`` the own one. Nulls come first, as a group of their own; rows of
    equal order go by their leaf. An empty table gives no rows.
    """
    leaves = written(
        rows.select(F.col(group).alias("grp"), F.col(order).alias("key"), leaf.alias("node"), F.struct("*").alias("row"))
        .withColumn("salt", F.monotonically_increasing_id()),
        "manifest",
    )
    # The salt orders repeated rows, so that any number of them can be dealt to several tasks.
    trees = Tree(numbered(leaves, "grp", ["key", "node", "salt"]).select("grp", "at", "size", "node", "row"), fanout)
    tops = trees.tops.select(F.lit(0).alias("grp"), F.col("grp").alias("key"), F.col("top").alias("node"), F.struct(F.col("grp").alias("of")).alias("row"))
    top = Tree(numbered(tops, "grp", ["key"]).select("grp", "at", "size", "node", "row"), fanout)
    start = top.tops.withColumn("path", F.array().cast(PATH))
    groups = top.paths(start).select(F.col("row.of").alias("grp"), F.struct(F.col("node").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    return trees.paths(written(groups, "manifest")).select("row", F.col("node").alias("leaf"), "top.subroot", "top.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents by language, and a trial of it with altered rows.

    One row per row of documents: ``doc_id``, its ``leaf``, the ``subroot`` of
    its language, the ``root``, and ``proof_sha256``, a digest of all digests
    beside its path. Rows whose id has a CRC-32 divisible by 7 are altered (one
    is added to ``n_chars``, unless null); ``folded_root`` is where the row as
    it then is leads to, and ``verified`` whether that is the root.
    """
    docs = read(spark, root, "documents")
    leaf = lambda n_chars: digest(*[field(c) for c in (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))])
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    rows = docs.select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(altered, leaf(F.col("n_chars").cast("long") + 1)).alias("altered")
    )
    proofs = with_proofs(rows, F.col("leaf"), "lang", "doc_id")
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    found = proofs.select(
        "row.doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"),
        folded(F.coalesce("row.altered", "leaf"), F.col("path")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
