"""Exact search for the vectors with the highest inner product, by elimination with pivots.

For three points, the distances to one of them differ by no more than the other
two lie apart. With the distances of all vectors to some pivots stored, the
largest such difference bounds the distance of a query and a candidate from
below, and with both lengths their inner product from above. Candidates are
evaluated in the order of these bounds until none that is left can enter the
result, so the result is exact.

Vectors are grouped by their nearest pivot, large groups in parts. Each query
first searches the part it lies in. The scores found there tell which other
groups may still hold a better match, by the range of distances of each group;
the query is sent to those alone.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.shared import read, written

#: Pivots besides the origin, and the rows that they are chosen from.
PIVOTS = 16
SAMPLE = 256
#: Rows of one part of a group, and queries that meet a part at once.
PART = 8000
QUERIES = 4000
#: Candidates evaluated between two looks at the bounds.
STEP = 64
#: Largest component: products of longer ones, summed over 2000 of them, would not fit a long.
LARGEST = 1 << 26
LOWEST = -(1 << 63)


def choose_pivots(rows: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """The origin and up to ``count`` rows, each as far as possible from those chosen before."""
    chosen = [np.zeros(rows.shape[1])]
    gap = np.full(len(rows), np.inf)
    for _ in range(min(count, len(rows))):
        gap = np.minimum(gap, ((rows - chosen[-1]) ** 2).sum(axis=1))
        chosen.append(rows[gap.argmax()])
    return np.stack(chosen)


def _bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Highest possible inner product of each query with each column of ``lows`` and ``highs``.

    ``queries`` are distances to the pivots, of which the first is the origin;
    a column holds the least and largest distances of a candidate or a group.
    Distances are stored as floats, so bounds allow for their rounding.
    """
    own = queries[..., None]
    lengths = own[..., 0, :] ** 2 + highs[0] ** 2
    gap = np.maximum(np.maximum(lows - own, own - highs).max(axis=-2) - 1e-6 * np.sqrt(lengths), 0)
    return np.floor((lengths - gap**2) / 2 + 1e-6 * lengths + 1e-6)


def best_matches(query: np.ndarray, near: np.ndarray, own: int, least: int, vectors: np.ndarray, distances: np.ndarray, rows: np.ndarray, k: int):
    """Positions and scores of the ``k`` best of ``vectors`` for one query, best first.

    The vectors are in the order in which ties are settled. The one whose row is
    ``own`` and those scoring under ``least`` are left out.
    """
    bounds = _bounds(near, distances, distances)
    open_ = np.flatnonzero((bounds >= least) & (rows != own))
    open_ = open_[np.argsort(-bounds[open_], kind="stable")]
    at, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for step in range(0, len(open_), STEP):
        some = open_[step : step + STEP]
        if len(at) == k and (scores[-1], -at[-1]) > (bounds[some[0]], -some[0]):
            break
        at = np.concatenate([at, some])
        scores = np.concatenate([scores, vectors[some].astype(np.int64) @ query])
        best = np.lexsort((at, -scores))[:k]
        at, scores = at[best], scores[best]
    kept = scores >= least
    return at[kept], scores[kept]


def top_matches(vectors: DataFrame, asked: Column, k: int = 5, scale: float = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``asked`` is true.

    Components are ``floor(scale * x)``, so scores are exact integers. Result:
    ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller
    key. Every row but the query's own is a candidate, also one that repeats its
    key. Rows take no part if their key or vector is null, or if a component is
    null, not finite or larger than 2**26 after scaling. A shorter vector counts
    as if zeros followed. Fewer than ``k`` candidates are all returned.
    """
    spark = vectors.sparkSession
    scaled = vectors.select(
        F.col(key).alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"),
        F.transform(F.col(vector).cast("array<double>"), lambda x: F.when(F.abs(x) < LARGEST / scale, F.floor(x * scale))).alias("v"),
    ).where("id is not null and forall(v, x -> x is not null)")
    width, queries, largest = scaled.agg(F.max(F.size("v")), F.count_if("asked"), F.max(F.array_max(F.transform("v", F.abs)))).first()
    width, kind = width or 1, np.dtype(np.int16 if (largest or 0) < 1 << 15 else np.int32)
    sample = [r.v + [0] * (width - len(r.v)) for r in scaled.orderBy(F.xxhash64("v"), "id").select("v").limit(SAMPLE).collect()]
    pivots = choose_pivots(np.array(sample, float).reshape(-1, width))

    def place(batches):
        for batch in batches:
            lists = batch.column("v")
            sizes = lists.value_lengths().to_numpy()
            full = np.zeros((len(sizes), width), kind)
            full[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
            apart = np.stack([np.sqrt(((full - p) ** 2).sum(axis=1)) for p in pivots], axis=1).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("asked"), pa.array(apart[:, 1:].argmin(axis=1), pa.int32()),
                 pa.array([v.tobytes() for v in full], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * len(pivots), pa.int32()), pa.array(apart.ravel()))],
                names=["id", "asked", "home", "v", "near"],
            )

    id_type = scaled.schema["id"].dataType.simpleString()
    placed = scaled.mapInArrow(place, f"id {id_type}, asked boolean, home int, v binary, near array<float>")
    table = written(placed.withColumn("row", F.monotonically_increasing_id()), "matches")
    # One row per pivot, so this may come to the driver.
    spans = [f(F.col("near")[i]) for f in (F.min, F.max) for i in range(len(pivots))]
    homes = table.groupBy("home").agg(F.count("*"), F.array(*spans)).collect()
    parts = {home: ceil(rows / PART) for home, rows, _ in homes}
    lows, highs = np.array([s for *_, s in homes], float).reshape(-1, 2, len(pivots)).transpose(1, 2, 0)
    numbers = np.array([home for home, *_ in homes], int)
    part_of = F.create_map(*[F.lit(x) for pair in (parts or {0: 1}).items() for x in pair])
    table = table.withColumn("part", F.pmod(F.xxhash64("row"), part_of[F.col("home")]).cast("int"))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        held = held.sort_by([("id", "ascending"), ("row", "ascending")])
        rows = held.column("row").to_numpy()
        matrix = np.frombuffer(b"".join(held.column("v").to_pylist()), kind).reshape(-1, width)
        near = np.array(held.column("near").to_pylist(), float).reshape(-1, len(pivots)).T.copy()
        found = []
        for own, v, apart, least in zip(*(asking.column(c).to_pylist() for c in ("row", "v", "near", "least"))):
            found.append(best_matches(np.frombuffer(v, kind).astype(np.int64), np.array(apart), own, least, matrix, near, rows, k))
        sizes = [len(at) for at, _ in found]
        at = pa.array(np.concatenate([np.zeros(0, np.int64), *(at for at, _ in found)]))
        back = pa.array(np.repeat(np.arange(len(found)), sizes))
        scores = pa.array(np.concatenate([np.zeros(0, np.int64), *(s for _, s in found)]))
        names = ["query_row", "query_id", "row", "id", "score"]
        return pa.table([asking.column("row").take(back), asking.column("id").take(back), held.column("row").take(at), held.column("id").take(at), scores], names=names)

    result = f"query_row long, query_id {id_type}, row long, id {id_type}, score long"

    def at_home(held: pa.Table) -> pa.Table:
        asking = held.filter(held.column("asked"))
        return search(asking.append_column("least", pa.array([LOWEST] * len(asking), pa.int64())), held)

    first = written(table.groupBy("home", "part").applyInArrow(at_home, result), "matches")
    # Each query goes to the groups that may hold a score as high as its last one so far.
    known = first.groupBy("query_row").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    asking = table.where("asked").join(known, F.col("row") == F.col("query_row"), "left").select(
        "row", "id", "v", "near", F.col("home").alias("own_home"), F.col("part").alias("own_part"), F.coalesce("least", F.lit(LOWEST)).alias("least")
    )

    def send(batches):
        for batch in batches:
            near = np.array(batch.column("near").to_pylist(), float).reshape(-1, len(pivots))
            at, home = np.nonzero(_bounds(near, lows, highs) >= batch.column("least").to_numpy()[:, None])
            yield batch.take(pa.array(at)).append_column("home", pa.array(numbers[home], pa.int32()))

    chunks = ceil(queries / QUERIES) or 1
    sent = (
        asking.mapInArrow(send, T.StructType([*asking.schema, T.StructField("home", T.IntegerType())]))
        .withColumn("part", F.explode(F.sequence(F.lit(0), part_of[F.col("home")] - 1)))
        .where("home <> own_home or part <> own_part")
        .withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks)).cast("int"))
    )
    held = table.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    place_of = ["home", "part", "chunk"]
    others = sent.groupBy(*place_of).cogroup(held.groupBy(*place_of)).applyInArrow(search, result)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    return (
        first.union(others)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def embedding_top_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return top_matches(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
