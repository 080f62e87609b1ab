"""Helpers that several text operators use: shared intermediates, connected
components and Python steps over bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.session import fresh_dir

#: Text bytes that one Python step works on at once; a longer text comes alone.
SLICE_BYTES = 8 << 20


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the text tables of the folder ``root``."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read of files that every
    executor sees, never a recomputation of earlier steps.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected graph: ``node``, ``component`` (its smallest node).

    Only nodes with an edge to another node appear; loops, repeated edges and
    edges with a null end are ignored. Alternating star contractions: every
    round hangs the neighbours of a node under the smallest of them, until all
    components are stars. Rounds grow with the logarithm of the longest chain,
    and each is a few joins and aggregations, so no component meets in one task.
    """
    x, y = F.col(a), F.col(b)
    links = written(
        edges.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct(), "components"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        before = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = written(small.union(least.select("u", "m")).distinct(), "components")


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces whose texts in ``column`` take ``limit`` bytes at most, or one row."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def with_computed(
    df: DataFrame,
    text: Column,
    compute: Callable[..., Sequence[pa.Array]],
    fields: Sequence[T.StructField],
    inputs: Sequence[Column] = (),
    limit: int = SLICE_BYTES,
    without: Sequence[str] = (),
) -> DataFrame:
    """``df`` with the columns ``fields``, computed from ``text`` and ``inputs``, and without those named in ``without``.

    ``compute`` gets Arrow arrays of texts (null counts as empty) and inputs
    and returns one array per field. A column of ``df`` named as a new one is
    replaced; all others pass through, whatever their names.
    """
    new = {name.lower() for name in (*without, *(f.name for f in fields))}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    packed = df.select(
        F.struct(*kept, F.lit(0).alias("__")).alias("row"),
        F.coalesce(text.cast("string"), F.lit("")).alias("text"),
        *[c.alias(f"in{i}") for i, c in enumerate(inputs)],
    )
    names = ["row", *(f"out{i}" for i in range(len(fields)))]
    schema = T.StructType([packed.schema["row"], *(T.StructField(n, f.dataType) for n, f in zip(names[1:], fields))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", limit):
                out = compute(*part.columns[1:])
                yield pa.RecordBatch.from_arrays([part.column(0), *out], names=names)

    done = packed.mapInArrow(run, schema)
    return done.select(
        *[F.col(f"row.`{c}`").alias(c) for c in df.columns if c.lower() not in new],
        *[F.col(n).alias(f.name) for n, f in zip(names[1:], fields)],
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and where each begins (and the last ends)."""
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])
