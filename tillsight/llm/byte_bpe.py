"""Byte-level BPE by a rank table, with Spark's higher-order functions.

Encoding merges, in each word, the neighbouring pieces whose concatenation has
the lowest rank until none is left. Texts repeat most words, so every batch of
texts is first reduced to its distinct segments; a fold over the bytes of their
words does the merges inside the JVM, against a rank map that is one constant
of the plan, and the texts are put together from the results. Nothing is
shuffled. Decoding concatenates the pieces of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.segments import ragged, segment
from tillsight.llm.shared import read, slices

#: The split pattern of the vocabulary: contractions, words, numbers, marks, white space.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The work of a fold grows with the square of a word's length, so segments of
#: more bytes are merged by the tiktoken library instead, with the same result.
FOLD_BYTES = 200
#: Text bytes whose distinct segments are encoded together.
BLOCK_BYTES = 32 << 20
#: Bits of a rank in the rank table; larger vocabularies are refused.
RANK_BITS = 20


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def _constant(spark: SparkSession, value: pa.Array) -> Column:
    """The one value of ``value`` as a constant, computed before the query runs.

    An array built from literals would be built anew in every lambda call.
    """
    return spark.createDataFrame(pa.table({"value": value})).scalar()


def _rank_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ids whose concatenation has a rank, as a table that one access reads.

    The pairs of each left id form a row of a sparse matrix. The rows are laid
    over each other, shifted so that no two entries meet: the entry of a pair
    is at ``shift[left] + right``. It holds left id and rank (``RANK_BITS``).
    """
    rows: dict[int, dict[int, int]] = {}
    for piece, rank in ranks.items():
        for cut in range(1, len(piece)):
            left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
            if left is not None and right is not None:
                rows.setdefault(left, {})[right] = rank
    ids = max(ranks.values()) + 1
    room = 8 * ids + 4 * sum(map(len, rows.values()))
    table, shift = np.full(room + ids, 1 << 62, np.int64), np.zeros(ids, np.int32)
    random = np.random.default_rng(0)
    for left, row in sorted(rows.items(), key=lambda r: -len(r[1])):
        right = np.fromiter(row, np.int64, len(row))
        at = int(random.integers(room))
        while (table[right + at] != 1 << 62).any():
            at = int(random.integers(room))
        shift[left] = at
        table[right + at] = (left << RANK_BITS) + np.fromiter(row.values(), np.int64, len(row))
    return table, shift


def _fold(word: str) -> str:
    """SQL for the ids of ``word`` (a string): bytes first, then merge by merge, the lowest rank first.

    Subtracting the left id from a table entry leaves the rank, or a number
    beyond all ranks where the entry is of another pair. Rank and position
    share one long, so the smallest is the leftmost merge of the lowest rank.
    """
    entry = f"get(ranks, get(shifts, x) + get(ids, i + 1)) - shiftleft(bigint(x), {RANK_BITS})"
    best = f"array_min(transform(ids, (x, i) -> shiftleft(({entry}) & {(1 << 52) - 1}L, 10) + i))"
    none = f"{1 << RANK_BITS + 10}L"
    merged = "transform(ids, (x, i) -> if(i = (b & 1023L), int(shiftright(b, 10)), if(i = (b & 1023L) + 1, null, x)))"
    step = f"transform(array({best}), b -> if(coalesce(b, {none}) >= {none}, ids, filter({merged}, x -> x is not null)))[0]"
    start = f"transform(split(decode(cast({word} as binary), 'ISO-8859-1'), ''), c -> get(first_ids, ascii(c)))"
    return f"transform(array({start}), s -> aggregate(slice(s, 2, size(s)), s, (ids, _) -> {step}))[0]"


def encode(docs: DataFrame, key: str, text: str, ranks: dict[bytes, int]) -> DataFrame:
    """The token ids of every text: ``key``, ``token_ids`` (array of int), one row per row of ``docs``.

    A null or empty text has no ids. ``ranks`` must hold every single byte.
    """
    if max(ranks.values()) >= 1 << RANK_BITS:
        raise ValueError(f"ranks must be below {1 << RANK_BITS}")
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, "text", BLOCK_BYTES):
                found, first = segment(block.column("text"))
                coded = found.dictionary_encode()
                one = lambda values, kind: pa.array([values], kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("key")),
                        one(first.astype("<i8").tobytes(), pa.binary()),
                        one(coded.indices.to_numpy().astype("<i4").tobytes(), pa.binary()),
                        pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary.cast(pa.string())),
                    ],
                    names=["keys", "first", "codes", "words"],
                )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys = batch.column("keys").slice(row, 1).flatten()
                first = np.frombuffer(batch.column("first")[row].as_py(), "<i8")
                codes = np.frombuffer(batch.column("codes")[row].as_py(), "<i4")
                encoded = batch.column("encoded").slice(row, 1).flatten()
                ids = encoded.flatten().to_numpy().astype(np.int32)
                sizes = encoded.value_lengths().fill_null(0).to_numpy().astype(np.int64)
                if encoded.null_count:
                    ids, sizes = _with_long(encoded, batch.column("long").slice(row, 1).flatten(), ids, sizes, ranks)
                starts = np.concatenate([[0], np.cumsum(sizes)])
                for a in range(0, len(keys), 1000):
                    b = min(a + 1000, len(keys))
                    own = codes[first[a] : first[b]]
                    upto = np.concatenate([[0], np.cumsum(sizes[own])])
                    lists = pa.ListArray.from_arrays(
                        pa.array(upto[first[a : b + 1] - first[a]].astype(np.int32)), pa.array(ragged(ids, starts, own))
                    )
                    yield pa.RecordBatch.from_arrays([keys.slice(a, b - a), lists], names=["key", "token_ids"])

    kind = key_type.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    blocks = rows.mapInArrow(pack, f"keys array<{kind}>, first binary, codes binary, words array<string>")
    table, shift = _rank_table(ranks)
    constants = {
        "ranks": pa.array([table], pa.list_(pa.int64())),
        "shifts": pa.array([shift], pa.list_(pa.int32())),
        "first_ids": pa.array([[ranks[bytes([b])] for b in range(256)]], pa.list_(pa.int32())),
    }
    pattern = PATTERN.replace("\\", "\\\\").replace("'", "\\'")
    ids = (
        f"transform(words, w -> if(octet_length(w) > {FOLD_BYTES}, null, "
        f"flatten(transform(regexp_extract_all(w, '{pattern}', 0), m -> {_fold('m')}))))"
    )
    done = (
        blocks.withColumns({name: _constant(spark, value) for name, value in constants.items()})
        .select("keys", "first", "codes", F.expr(ids).alias("encoded"), F.expr(f"filter(words, w -> octet_length(w) > {FOLD_BYTES})").alias("long"))
    )
    return done.mapInArrow(unpack, f"key {kind}, token_ids array<int>").withColumnRenamed("key", key)


def _with_long(encoded: pa.Array, long: pa.Array, ids: np.ndarray, sizes: np.ndarray, ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of the long segments where ``encoded`` has none."""
    import tiktoken

    library = tiktoken.Encoding("ranks", pat_str=PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    gaps = np.flatnonzero(encoded.is_null().to_numpy(zero_copy_only=False))
    own = [np.array(library.encode_ordinary(w), np.int32) for w in long.to_pylist()]
    at = np.concatenate([[0], np.cumsum(sizes)])[gaps]
    parts, done = [], 0
    for upto, new in zip(at, own):
        parts += [ids[done:upto], new]
        done = upto
    sizes = sizes.copy()
    sizes[gaps] = [len(x) for x in own]
    return np.concatenate([*parts, ids[done:]]), sizes


def decode(tokens: DataFrame, ids: str, ranks: dict[bytes, int], into: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its ``ids`` stand for, as binary column ``into``.

    Ids without a piece, and null ids, stand for nothing; null arrays decode to null.
    """
    pieces: list[str] = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("iso-8859-1")
    with_pieces = tokens.withColumn("__pieces", _constant(tokens.sparkSession, pa.array([pieces], pa.list_(pa.string()))))
    joined = F.expr(f"encode(array_join(transform(`{ids}`, i -> get(__pieces, i)), ''), 'ISO-8859-1')")
    return with_pieces.withColumn(into, joined).drop("__pieces")


def document_byte_bpe(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents by ranks and decode the ids again.

    Per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by spaces) and ``decoded_sha256`` (of the decoded bytes).
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encode(read(spark, root, "documents"), "doc_id", "text", ranks)
    return decode(tokens, "token_ids", ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
