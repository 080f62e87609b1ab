"""Best-fit packing of documents into training sequences with conflicts.

Documents go into bins of a fixed number of tokens, longest first, each into
the tightest bin that still has room and holds neither a document of the same
source nor a copy of it. Bins are kept in order of what is left in them and
carry bitmaps of their most frequent sources and duplicate clusters; each of the
others has a list of the bins that hold it. The search starts at the smallest
bin with room and goes on until one is compatible.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.exact_dedup import normalised
from tillsight.llm.segments import Encoded
from tillsight.llm.shared import read, with_computed, written
from tillsight.llm.token_store import tokenizer_definition

#: Tokens in a training sequence.
CAPACITY = 4096
#: Documents packed together, about; the more, the fuller the bins.
SHARD_ROWS = 20_000
#: Text bytes whose tokens are counted at once.
BLOCK_BYTES = 32 << 20


class Bins:
    """Open bins in ascending order of free tokens, with one bitmap of sources and one of clusters each."""

    def __init__(self, most: int):
        self.free, self.name = np.zeros(most, np.int64), np.zeros(most, np.int64)
        self.held = np.zeros((2, most), np.uint64)
        self.barred = np.zeros(most, bool)
        self.open = self.made = 0

    def place(self, size: int, marks: np.ndarray, holders: Sequence[list[int]], capacity: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin, or a new one: its name and the tokens already in it.

        ``holders`` are the names of the bins that hold its source, or its
        cluster, where that has no bit in ``marks``; the chosen one is added.
        """
        for names in holders:
            self.barred[names] = True
        at, step = int(np.searchsorted(self.free[: self.open], size)), 64
        while at < self.open:
            held = self.held[:, at : min(at + step, self.open)]
            fitting = ((held[0] & marks[0]) | (held[1] & marks[1])) == 0
            if holders:
                fitting &= ~self.barred[self.name[at : at + held.shape[1]]]
            fits = np.flatnonzero(fitting)
            if len(fits):
                at += int(fits[0])
                free, name, marks = int(self.free[at]), int(self.name[at]), self.held[:, at] | marks
                break
            at, step = at + held.shape[1], step * 2
        else:
            free, name, at = capacity, self.made, self.open
            self.made, self.open = self.made + 1, self.open + 1
        to = int(np.searchsorted(self.free[:at], free - size))
        for row in (self.free, self.name, *self.held):
            row[to + 1 : at + 1] = row[to:at].copy()
        self.free[to], self.name[to], self.held[:, to] = free - size, name, marks
        for names in holders:
            self.barred[names] = False
            names.append(name)
        return name, capacity - free


def _bits(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A bit for each of the 64 values that occur most, and a number from 0 for all others that occur more than once.

    Where a value has none, the bit is 0 and the number -1.
    """
    coded = values.combine_chunks().dictionary_encode()
    codes = coded.indices.fill_null(-1).to_numpy()
    times = np.bincount(codes[codes >= 0], minlength=len(coded.dictionary))
    bits, numbers = np.zeros(len(times) + 1, np.uint64), np.full(len(times) + 1, -1)
    order = np.argsort(-times, kind="stable")
    order = order[times[order] > 1]
    bits[order[:64]] = np.uint64(1) << np.arange(len(order[:64]), dtype=np.uint64)
    numbers[order[64:]] = np.arange(len(order[64:]))
    return bits[codes], numbers[codes]


def pack(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bins for ``docs``, which has ``id``, ``n_tokens``, ``source`` and ``cluster``.

    One row per piece: ``id``, ``piece`` (from 0), ``n_tokens``, ``bin`` and
    ``start`` (tokens before it in the bin). A document longer than a bin fills
    bins of its own and packs what remains, so no token is dropped; one without
    tokens (null, 0 or less) gets a piece of none. A null source or cluster
    conflicts with nothing. Shards are dealt by hash of the id, so a large source
    or cluster spreads evenly.
    """
    sized = written(docs.select("id", F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0)).cast("long").alias("n_tokens"), F.col("source").cast("string"), F.col("cluster").cast("string")), "packing")
    shards = max(1, -(-sized.count() // SHARD_ROWS))
    kind = docs.schema["id"].dataType.simpleString()

    def fill(table: pa.Table) -> pa.Table:
        sizes = table.column("n_tokens").to_numpy()
        full, rest = sizes // capacity, sizes % capacity
        bits, numbers = zip(_bits(table.column("source")), _bits(table.column("cluster")))
        marks, holders = np.stack(bits), defaultdict(list)
        bins = Bins(len(sizes) + 1)
        name, start = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for row in np.argsort(-rest, kind="stable"):
            if rest[row]:
                own = [holders[i, of[row]] for i, of in enumerate(numbers) if of[row] >= 0]
                name[row], start[row] = bins.place(int(rest[row]), marks[:, row], own, capacity)
        part = (rest > 0) | (full == 0)
        whole = np.repeat(np.arange(len(sizes)), full)
        order = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        rows = np.concatenate([whole, np.flatnonzero(part)])
        base = table.column("shard")[0].as_py() << 40
        return pa.table({
            "id": table.column("id").take(pa.array(rows)),
            "piece": np.concatenate([order, full[part]]),
            "n_tokens": np.concatenate([np.full(len(whole), capacity), rest[part]]),
            "bin": base + np.concatenate([bins.made + np.arange(len(whole)), name[part]]),
            "start": np.concatenate([np.zeros(len(whole), np.int64), start[part]]),
        })

    dealt = sized.withColumn("shard", F.pmod(F.xxhash64("id", "n_tokens"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(fill, f"id {kind}, piece long, n_tokens long, bin long, start long")


def with_token_count(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text, an end token included, in place of the text."""
    compute = lambda texts: [pa.array(Encoded(texts, tokenizer).counts + 1)]
    return with_computed(docs, F.col(text), compute, [T.StructField(into, T.LongType())], limit=BLOCK_BYTES, without=[text])


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` (with ``doc_id``, ``text`` and ``source``), equal texts never in one bin."""
    rows = docs.select(F.col("doc_id").alias("id"), "source", F.xxhash64(normalised(F.col("text"))).alias("cluster"), "text")
    counted = with_token_count(rows, tokenizer_definition(tokenizer_dir))
    return pack(counted).withColumnRenamed("id", "doc_id")


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of all documents."""
    return pack_documents(read(spark, root, "documents"))
