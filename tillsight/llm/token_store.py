"""Token files with keyed access.

Documents are tokenized in ascending order of their integer keys and their raw
ids written to shard files. A minimal perfect hash index maps every key to its
shard and offset, with a stored fingerprint that turns away unknown keys, so a
reader finds the ids of any document in constant time.

Files of a store, in one folder that all executors share:

* ``*.ids``: little-endian unsigned ids (two bytes each while the vocabulary
  fits, else four), documents one after another, each closed by the end id.
* ``*.mph``: one part of the index: bit levels of the hash, then fingerprint,
  shard, offset, length and global start of each slot (a NumPy archive).
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.segments import Encoded
from tillsight.llm.shared import read, slices, written
from tillsight.session import fresh_dir

#: Keys per part of the index, on average.
PART_KEYS = 200_000
#: Bits per remaining key in each level of the hash.
SPREAD = 2
#: Text bytes tokenized at once.
BLOCK_BYTES = 32 << 20


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of unsigned 64-bit keys (the splitmix64 finalizer)."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash of distinct unsigned 64-bit keys.

    Every level is a bit array; a key takes the first level where no other
    remaining key wants its bit, and its slot is the rank of that bit.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.ranks = np.concatenate([[0], np.cumsum(np.unpackbits(bits), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        sizes, levels = [], []
        while len(keys):
            size = max(64, SPREAD * len(keys))
            want = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(want, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[want]]
        return cls(np.array(sizes, np.int64), np.packbits(np.concatenate([*levels, np.zeros(0, bool)])))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that no level holds."""
        out, left, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            out[left[hit]] = self.ranks[at[hit]]
            left, base = left[~hit], base + int(size)
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _put(folder: str, name: str, data: bytes) -> None:
    store, path = _open(folder)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)


def _get(folder: str, name: str) -> bytes:
    store, path = _open(folder)
    with store.open_input_stream(f"{path}/{name}") as file:
        return file.read()


def write_tokens(
    docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, folder: str, shards: int | None = None, id_bytes: int = 2
) -> DataFrame:
    """Tokenize ``docs`` into shard files under ``folder``; returns where each document lies.

    ``tokenizer`` is a definition of the tokenizers library (JSON text).
    Result: ``key``, ``shard`` (file name), ``part`` (order of the shard),
    ``offset`` and ``n`` (in ids, with the end id), ``start`` (ids of all
    documents before it). A null text counts as empty and holds the end id
    alone. Rows without a key come first; the index can't reach them. Rows
    that repeat a key are all written. An empty table gives no files.

    The table is dealt out by ranges of the key, so shards are even and each
    is written by one task. File names hold the task attempt, and only names
    that a finished task reports are read: a repeated task leaves no mixed file.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = {2: np.dtype("<u2"), 4: np.dtype("<u4")}[id_bytes]
    store, path = _open(folder)
    store.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out, written_ids = TaskContext.get(), None, 0
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        try:
            for batch in batches:
                for block in slices(batch, "text", BLOCK_BYTES):
                    encoded = Encoded(block.column("text"), tokenizer)
                    counts = encoded.counts + 1
                    if out is None:
                        own, at = _open(folder)
                        out = own.open_output_stream(f"{at}/{name}")
                    step = 1000
                    for a in range(0, block.num_rows, step):
                        b = min(a + step, block.num_rows)
                        ends = np.cumsum(counts[a:b]) - 1
                        ids = np.full(ends[-1] + 1, end_id, kind)
                        inner = np.ones(len(ids), bool)
                        inner[ends] = False
                        ids[inner] = encoded.of(a, b)
                        out.write(ids.tobytes())
                    offsets = written_ids + np.cumsum(counts) - counts
                    written_ids += int(counts.sum())
                    rows = block.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [block.column("key"), pa.array([name] * rows), pa.array([task.partitionId()] * rows, pa.int32()),
                         pa.array(offsets, pa.int64()), pa.array(counts, pa.int64())],
                        names=["key", "shard", "part", "offset", "n"],
                    )
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    placed = written(
        rows.repartitionByRange(shards, "key")
        .sortWithinPartitions("key")
        .mapInArrow(run, "key long, shard string, part int, offset long, n long"),
        "token-places",
    )
    # One row per shard file: the window below runs over those few rows alone.
    sizes = placed.groupBy("part").agg(F.sum("n").alias("size")).selectExpr(
        "part", "coalesce(sum(size) over (order by part rows between unbounded preceding and 1 preceding), 0) as base"
    )
    return placed.join(sizes, "part").select("key", "shard", "part", "offset", "n", (F.col("base") + F.col("offset")).alias("start"))


def _part_of(parts: int):
    return F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")


def write_index(placed: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``placed`` (from :func:`write_tokens`) and return its parts: ``slice``, ``file``.

    Keys are hashed to parts of about ``PART_KEYS``, so each is built in the
    memory of one task. Of repeated keys the first row written is indexed.
    """
    parts = max(1, -(-placed.count() // PART_KEYS))

    def build(table: pa.Table) -> pa.Table:
        part = table.column("slice")[0].as_py()
        keys = table.column("key").to_numpy().astype(np.int64).view(np.uint64)
        _, first = np.unique(keys, return_index=True)
        keys = keys[first]
        table = table.take(pa.array(first))
        hashed = PerfectHash.of(keys)
        slot = hashed.slots(keys)
        order = np.argsort(slot)
        shards = table.column("shard").combine_chunks().dictionary_encode()
        file = io.BytesIO()
        np.savez(
            file, sizes=hashed.sizes, bits=hashed.bits, fingerprint=_fingerprints(keys)[order],
            shards=np.array(shards.dictionary.to_pylist(), "U"), shard=shards.indices.to_numpy()[order],
            **{n: table.column(n).to_numpy()[order] for n in ("offset", "n", "start")},
        )
        name = f"{part:06d}-{TaskContext.get().taskAttemptId()}.mph"
        _put(folder, name, file.getvalue())
        return pa.table({"slice": pa.array([part], pa.int32()), "file": [name]})

    rows = placed.where("key is not null").groupBy("key").agg(
        *[F.min_by(c, "start").alias(c) for c in ("shard", "offset", "n")], F.min("start").alias("start")
    )
    built = rows.withColumn("slice", _part_of(parts)).groupBy("slice").applyInArrow(build, "slice int, file string")
    return written(built, "token-index").withColumn("slices", F.lit(parts))


def look_up(keys: DataFrame, key: str, index: DataFrame, folder: str) -> DataFrame:
    """Where the documents with the given keys lie, by the index: ``key``, ``shard``, ``offset``, ``n``, ``start``.

    Keys that are null or in no document give no row; an unknown key passes the
    fingerprint once in four billion.
    """
    first = index.select("slices").first()
    parts = first[0] if first else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, data, hashed = None, {}, None
        for batch in batches:
            files = batch.column("file").to_pylist()
            cuts = [0, *(i for i in range(1, len(files)) if files[i] != files[i - 1]), len(files)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if files[a] != name:
                    name = files[a]
                    data = dict(np.load(io.BytesIO(_get(folder, name))))
                    hashed = PerfectHash(data["sizes"], data["bits"])
                keys = batch.column("key").slice(a, b - a).to_numpy().astype(np.int64).view(np.uint64)
                slot = hashed.slots(keys)
                known = (slot >= 0) & (data["fingerprint"][slot] == _fingerprints(keys))
                slot = slot[known]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[known].view(np.int64)), pa.array(data["shards"][data["shard"][slot]].astype(object), pa.string()),
                     *(pa.array(data[c][slot], pa.int64()) for c in ("offset", "n", "start"))],
                    names=["key", "shard", "offset", "n", "start"],
                )

    wanted = keys.select(F.col(key).cast("long").alias("key")).where("key is not null").withColumn("slice", _part_of(parts))
    return (
        wanted.join(index.select("slice", "file"), "slice")
        .select("file", "key")
        .repartition("file")
        .sortWithinPartitions("file")
        .mapInArrow(run, "key long, shard string, offset long, n long, start long")
    )


def read_tokens(places: DataFrame, folder: str, id_bytes: int = 2) -> DataFrame:
    """The ids of the documents at ``places``: ``key``, ``start``, ``token_ids``.

    ``token_ids`` is binary: little-endian unsigned 32-bit ids, end id included.
    Each shard file is read front to back by one task, which holds a few
    documents at a time.
    """
    kind = {2: np.dtype("<u2"), 4: np.dtype("<u4")}[id_bytes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        store, path = _open(folder)
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("key", "shard", "offset", "n", "start")]
            done, held = ([], [], []), 0
            for key, shard, offset, n, start in zip(*columns):
                if shard != name:
                    name, file = shard, store.open_input_file(f"{path}/{shard}")
                ids = np.frombuffer(file.read_at(n * id_bytes, offset * id_bytes), kind).astype("<u4").tobytes()
                for column, value in zip(done, (key, start, ids)):
                    column.append(value)
                held += len(ids)
                if held > BLOCK_BYTES // 4:
                    yield _rows(done)
                    done, held = ([], [], []), 0
            if done[0]:
                yield _rows(done)

    return (
        places.repartition("shard").sortWithinPartitions("shard", "offset")
        .select("key", "shard", "offset", "n", "start")
        .mapInArrow(run, "key long, start long, token_ids binary")
    )


def _rows(done: tuple[list, list, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(done[0], pa.int64()), pa.array(done[1], pa.int64()), pa.array(done[2], pa.binary())],
        names=["key", "start", "token_ids"],
    )


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The JSON text of a tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize all documents into a new token store and read every one back through its index.

    Per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers).
    """
    docs, folder = read(spark, root, "documents"), fresh_dir(spark, "token-store")
    placed = write_tokens(docs, "doc_id", "text", tokenizer_definition(tokenizer_dir), end_id=2, folder=folder)
    index = write_index(placed, folder)
    ids = read_tokens(look_up(docs, "doc_id", index, folder), folder)
    return ids.select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
