"""Near-duplicates by SimHash fingerprints.

A fingerprint has one bit per majority vote of the hashed word shingles of a
text. To find all fingerprints within a few bits of each other without
comparing all pairs, each is embedded as the bit counts of its segments: the
counts of two fingerprints differ by no more than the fingerprints do, summed
over the segments (their Manhattan distance). Points closer than the bit
distance share a grid point half way, so each fingerprint is listed at all
grid points within half the distance, one equi-join pairs those that meet, and
the bits decide.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.shared import connected_components, read, with_computed, written

#: Words per shingle and largest number of differing bits.
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Seed of the shingle hash.
SEED = 42


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text (unsigned).

    A-Z are lower-cased and words are runs without ASCII white space. A text
    with fewer words than a shingle has is one shingle; without words it is 0.
    """
    import xxhash

    found = text.lower().split()
    if not found:
        return 0
    joined, sizes = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends.tolist()[words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones, done = np.zeros(64, np.int64), 0
    while done < len(ends):  # in steps, so a very long text takes little memory
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[done : done + 65536], ends[done : done + 65536])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        done += 65536
    return int(np.packbits(ones * 2 > len(ends), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS, into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text, as a signed long."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [fingerprint(t, words) for t in texts.cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return with_computed(docs, F.col(text), compute, [T.StructField(into, T.LongType())])


def _grid(max_distance: int) -> tuple[int, int, int, list[int]]:
    """Bits per segment, bits per count in a packed point, bias of counts, and the packed offsets to list."""
    reach = -(-max_distance // 2)
    for segment in (4, 8, 16, 32, 64):
        width = (segment + 2 * reach).bit_length()
        if 64 // segment * width < 64:
            break
    offsets = {0}
    for steps in range(1, reach + 1):
        for at in combinations_with_replacement(range(64 // segment), steps):
            for signs in product((1, -1), repeat=steps):
                offsets.add(sum(s << (width * i) for i, s in zip(at, signs)))
    return segment, width, reach, sorted(offsets)


def near_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs ``a`` < ``b`` of the distinct longs in ``fingerprint`` that differ in 1 to ``max_distance`` bits."""
    segment, width, bias, offsets = _grid(max_distance)
    mask = (1 << segment) - 1 if segment < 64 else -1
    point = " + ".join(
        f"shiftleft(cast(bit_count(shiftrightunsigned(fingerprint, {i * segment}) & {mask}L) + {bias} as bigint), {i * width})"
        for i in range(64 // segment)
    )
    listed = prints.select("fingerprint", F.expr(point).alias("home"), F.explode(F.array(*[F.lit(o).cast("long") for o in offsets])).alias("offset"))
    listed = listed.select("fingerprint", "home", (F.col("home") + F.col("offset")).alias("point"))
    left = listed.select("point", F.col("fingerprint").alias("a"), F.col("home").alias("home_a"))
    right = listed.select("point", F.col("fingerprint").alias("b"), F.col("home").alias("home_b"))
    # Two fingerprints of one home meet at all its points; only the home itself counts.
    near = f"a < b and bit_count(a ^ b) <= {max_distance} and (home_a <> home_b or point = home_a)"
    # Spark takes the listing for as small as the fingerprints it comes from, and would broadcast it.
    return left.join(right.hint("merge"), "point").where(near).select("a", "b").distinct()


def simhash_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Groups of texts connected by links of ``max_distance`` differing fingerprint bits or fewer.

    One row per row of ``docs``: ``key``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id`` (the smallest key reachable, its own
    included). Null texts count as empty; all texts without words share the
    fingerprint 0. Copies share a fingerprint, so only distinct ones are joined.
    """
    prints = written(with_fingerprint(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), words=words).select("id", "fingerprint"), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints")
    parts = connected_components(near_fingerprints(distinct, max_distance))
    # All these tables grow with the texts, so none is broadcast.
    member = distinct.join(parts.hint("merge"), distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups over all documents."""
    return simhash_duplicates(read(spark, root, "documents"))
