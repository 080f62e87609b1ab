"""Near-duplicate vectors by a pigeonhole join of subspaces.

Unit vectors are rotated and split into blocks. If two lie within a distance,
their blocks share its square between them, so in at least one block they lie
within that block's even share. Each block is a range join on a coarse grid: a
vector is listed in every cell within half the block's distance, and a close
pair meets in the cell of its midpoint.

First only the coordinates of the block travel, at half precision, and each cell
is searched for vectors that have another one within the block's share. Few have.
Only these are then fetched in full, and their pairs checked exactly, in the first
block that brings them together, so every link counts once. Tasks hand on vectors,
sums and local components, never the pairs of a dense group.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.shared import connected_components, read, written

#: Cosine from which vectors are linked.
THRESHOLD = 0.98
#: Dimensions of a block, and how many of them the grid divides.
BLOCK = 8
GRID = 4
#: Side of a grid cell, in standard deviations of a coordinate.
SIDE = 2.4
#: Vectors of a crowded cell are searched, and then compared, in parts of about this many.
SEARCHED = 20_000
PART = 1000
#: So few vectors are compared with each other directly.
FEW = 128


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _blocks(size: int) -> list[slice]:
    count = max(1, size // BLOCK)
    cuts = np.linspace(0, size, count + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _cells(points: np.ndarray, side: float) -> np.ndarray:
    """One number for the grid cell of each point."""
    at = np.floor(points / side).astype(np.int64) + 512
    return (at << (10 * np.arange(at.shape[-1]))).sum(axis=-1)


def _listed(points: np.ndarray, reach: float, side: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and cells: each point in every cell that holds a point within ``reach``."""
    rows, cells = [], []
    for move in product((-1, 0, 1), repeat=points.shape[1]):
        moved = np.floor(points / side) + move
        gap = np.maximum(np.maximum(moved * side - points, points - (moved + 1) * side), 0)
        near = np.flatnonzero((gap**2).sum(axis=1) <= reach**2 * (1 + 1e-9))
        rows.append(near)
        cells.append(_cells((moved[near] + 0.5) * side, side))
    return np.concatenate(rows), np.concatenate(cells)


def _units(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors of ``size`` components at length 1; scaled first, as squares may leave the range of numbers."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _accompanied(points: np.ndarray, radius: float) -> np.ndarray:
    """Which points have another one within ``radius``.

    Space is halved, with a seam in which points belong to both halves, until
    few points are left or all lie close together.
    """
    # Points that share a cell of this diameter are close enough.
    tiny = np.floor(points * (np.sqrt(points.shape[1]) / radius)).astype(np.int64)
    _, at, count = np.unique(tiny, axis=0, return_inverse=True, return_counts=True)
    found = count[at.reshape(-1)] > 1
    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        asked = rows[~found[rows]]
        if len(asked) == 0 or len(rows) < 2:
            continue
        own = points[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        widest = (high - low).argmax()
        if len(rows) > FEW and high[widest] - low[widest] > 2 * radius:
            place, middle = own[:, widest], (low[widest] + high[widest]) / 2
            todo += [rows[place <= middle + radius / 2], rows[place >= middle - radius / 2]]
            continue
        squares = (own**2).sum(axis=1)
        for start in range(0, len(asked), 256):
            some = asked[start : start + 256]
            gaps = (points[some] ** 2).sum(axis=1)[:, None] + squares - 2 * points[some] @ own.T
            found[some] = (gaps <= radius**2 + 1e-9).sum(axis=1) > 1  # each is near itself
    return found


def _in_parts(places: DataFrame, cell: list[str], size: int) -> DataFrame:
    """``places`` with ``low`` and ``high``: in a cell of over twice ``size`` rows, every part meets every other one and itself."""
    crowded = written(
        places.groupBy(*cell).count().where(F.col("count") > 2 * size).select(*cell, F.ceil(F.col("count") / size).cast("int").alias("parts")), "vectors"
    )
    return (
        places.join(crowded, cell, "left")
        .withColumn("part", F.pmod(F.xxhash64("rep"), F.coalesce("parts", F.lit(1))).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("parts", "other")
    )


def _linked(units: np.ndarray, space: int, cell: int, part: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that are linked and belong to this block and cell."""
    size = units.shape[1]
    turned, blocks = units @ _rotation(size), _blocks(size)
    own, side = turned[:, blocks[space]], SIDE / np.sqrt(size)
    budget = 2 * (1 - threshold) / len(blocks) * (1 + 1e-9) + 1e-12
    found = [], []
    for at in range(0, len(units), 256):
        some = own[at : at + 256]
        gaps = (some**2).sum(axis=1)[:, None] + (own**2).sum(axis=1) - 2 * some @ own.T
        a, b = np.nonzero(gaps <= budget + 1e-9)
        a = a + at
        keep = (a < b) & ((part[a] != part[b]) | (part.min() == part.max()))
        a, b = a[keep], b[keep]
        for step in range(0, len(a), 20_000):
            x, y = a[step : step + 20_000], b[step : step + 20_000]
            apart = np.add.reduceat((turned[x] - turned[y]) ** 2, [s.start for s in blocks], axis=1) <= budget
            keep = apart.argmax(axis=1) == space
            keep &= apart[:, space] & (_cells((own[x, :GRID] + own[y, :GRID]) / 2, side) == cell)
            keep &= np.einsum("ij,ij->i", units[x], units[y]) >= threshold
            found[0].append(x[keep])
            found[1].append(y[keep])
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return join(found[0]), join(found[1])


def _components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``count`` rows is connected with."""
    label = np.arange(count)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``threshold`` or more.

    One row per row of ``vectors``: ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest key reachable, its own included) and
    ``kept`` (whether that is its own). A vector is linked with nothing if it or
    its label is null, if it is empty or zero, or if a component is null or not
    finite; vectors of different length are never linked. Equal vectors are
    compared once, whatever their number.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    usable = "id is not null and label is not null and exists(v, x -> x <> 0) and forall(v, x -> x is not null and abs(x) < double('infinity'))"
    good = rows.where(usable)
    distinct = written(good.groupBy("label", "v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "vectors")
    label_type = distinct.schema["label"].dataType.simpleString()

    def place(batches):
        for batch in batches:
            sizes = batch.column("v").value_lengths().to_numpy()
            for size in map(int, np.unique(sizes)):
                own = batch.filter(pa.array(sizes == size)).select(["label", "rep"])
                turned = _units(batch.column("v").filter(pa.array(sizes == size)), size) @ _rotation(size)
                blocks = _blocks(size)
                reach = np.sqrt(2 * (1 - threshold) / len(blocks)) / 2
                for space, block in enumerate(blocks):
                    at, cells = _listed(turned[:, block][:, :GRID], reach, SIDE / np.sqrt(size))
                    points = turned[at, block].astype(np.float16)
                    some, n = own.take(pa.array(at)), len(at)
                    yield pa.RecordBatch.from_arrays(
                        [some.column("label"), pa.array([size] * n, pa.int32()), pa.array([space] * n, pa.int32()), pa.array(cells),
                         some.column("rep"), pa.array([p.tobytes() for p in points], pa.binary())],
                        names=["label", "size", "space", "cell", "rep", "point"],
                    )

    cell = ["label", "size", "space", "cell"]
    listed = f"label {label_type}, size int, space int, cell long, rep long"

    def search(table: pa.Table) -> pa.Table:
        points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.float16).reshape(table.num_rows, -1).astype(np.float64)
        share = 2 * (1 - threshold) / len(_blocks(table.column("size")[0].as_py()))
        rounding = np.sqrt(points.shape[1]) * 2.0**-11
        return table.select([*cell, "rep"]).filter(pa.array(_accompanied(points, np.sqrt(share) + rounding)))

    places = distinct.mapInArrow(place, f"{listed}, point binary")
    near = _in_parts(places, cell, SEARCHED).groupBy(*cell, "low", "high").applyInArrow(search, listed)
    near = written(near.distinct(), "vectors")
    dealt = _in_parts(near, cell, PART).join(distinct.select("label", "rep", "copies", "v"), ["label", "rep"])

    def compare(table: pa.Table) -> pa.Table:
        first = {c: table.column(c)[0].as_py() for c in ("space", "cell", "size", "low", "high")}
        units = _units(table.column("v").combine_chunks(), first["size"])
        part = table.column("part").to_numpy()
        rep, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
        if first["low"] != first["high"] and part.min() == part.max():
            a = b = np.zeros(0, np.int64)
        else:
            a, b = _linked(units, first["space"], first["cell"], part, threshold)
        order = np.argsort(rep, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        root = rep[order[_components(len(rep), rank[a], rank[b])[rank]]]
        links = np.bincount(a, copies[b], len(rep)) + np.bincount(b, copies[a], len(rep))
        some = links > 0
        return pa.table({"rep": rep[some], "links": links[some].astype(np.int64), "root": root[some]})

    found = written(dealt.groupBy(*cell, "low", "high").applyInArrow(compare, "rep long, links long, root long"), "vectors")
    parts = connected_components(found, "rep", "root")
    known = (
        distinct.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(parts.withColumnRenamed("node", "rep"), "rep", "left")
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    linked = good.join(known, ["label", "v"]).select("id", "n_links", "component_id")
    alone = rows.where(f"not coalesce({usable}, false)").select("id", F.lit(0).cast("long"), F.col("id"))
    return linked.union(alone).select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links of all embeddings."""
    return near_vectors(read(spark, root, "embeddings"))
