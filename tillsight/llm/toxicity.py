"""Toxicity scores by compression distance.

Two zstandard dictionaries are built from labelled texts, one of ordinary words
and one of words that only toxic texts use. Each window of a text (a word with
its leading space) is compressed with both; the bytes that the toxic dictionary
saves over the ordinary one tell how close the window is to toxic text, spelling
variants and endings included. The gain that counts as a hit and the chance
that goes with a number of hits are calibrated on the labelled texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.segments import segment
from tillsight.llm.shared import read, with_computed

#: Labelled texts, ordinary and toxic, that a model is built from, about: a sample
#: by hash of the key if there are more.
SAMPLE_TEXTS = (12_000, 4000)
#: A word enters the toxic dictionary if it follows so many different words, and
#: so many per occurrence; words that only copies of a passage repeat do not.
CONTEXTS = 5
VARIETY = 0.2
#: Bytes of each dictionary.
DICTIONARY_BYTES = 7000
#: These bytes, which both dictionaries hold, follow every window: headers and the
#: compressor's least gain cancel out, and it looks for no match in the last bytes.
TAIL = b"{|}~^_`@#$%&*+=<>0123456789{|}~^"
#: Text bytes scored at once.
BLOCK_BYTES = 32 << 20

_WORD = re.compile(r"[^\W\d_]{4,}")
_SPAN = np.dtype([("offset", "<u8"), ("length", "<u8")])


@dataclass
class ToxicityModel:
    """``hit``: bytes saved that make a window a hit, one more count double; ``chances``: of 0, 1, ... hits."""

    toxic: bytes
    ordinary: bytes
    hit: int
    chances: list[float]


def _compressor(dictionary: bytes):
    import zstandard

    own = zstandard.ZstdCompressionDict(dictionary + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=0, write_checksum=0, write_dict_id=0)
    own.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=own, compression_params=how)


def _gains(words: Sequence[bytes], model: ToxicityModel) -> np.ndarray:
    """Bytes that the toxic dictionary saves on each window over the ordinary one."""
    import zstandard

    if not words:
        return np.zeros(0, np.int64)
    spans = np.empty(len(words), _SPAN)
    spans["length"] = [len(TAIL) + len(w) for w in words]
    spans["offset"] = np.cumsum(spans["length"]) - spans["length"]
    data = zstandard.BufferWithSegments(TAIL.join(words) + TAIL, spans.tobytes())
    sizes = []
    for dictionary in (model.ordinary, model.toxic):
        done = _compressor(dictionary).multi_compress_to_buffer(data, threads=1)
        sizes.append(np.fromiter((len(done[i]) for i in range(len(done))), np.int64, len(done)))
    return sizes[0] - sizes[1]


def _best(texts: pa.Array, model: ToxicityModel, least: Sequence[int]) -> np.ndarray:
    """For each text, how many different windows gain each of ``least`` bytes or more."""
    found, first = segment(pc.ascii_lower(texts))
    coded = found.dictionary_encode()
    words = [w.strip() for w in coded.dictionary.to_pylist()]
    windows = [i for i, w in enumerate(words) if len(w) > 3]
    gains = np.zeros(len(words), np.int64)
    gains[windows] = _gains([f" {words[i]} ".encode() for i in windows], model)
    codes, out = coded.indices.to_numpy(), np.zeros((len(texts), len(least)), np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    for column, bound in enumerate(least):
        hits = np.flatnonzero((gains >= bound)[codes]) if len(codes) else np.zeros(0, np.int64)
        pairs = np.unique(rows[hits] * max(1, len(words)) + codes[hits])
        out[:, column] = np.bincount(pairs // max(1, len(words)), minlength=len(texts))
    return out


def train(texts: Sequence[str | None], toxic: Sequence[int]) -> ToxicityModel:
    """A model of labelled texts (1: toxic). Without texts of both kinds every score is the share of toxic ones."""
    texts = [(t or "").lower() for t in texts]
    labels = np.array(toxic, bool)
    known: dict[str, int] = defaultdict(int)
    for text, bad in zip(texts, labels):
        if not bad:
            for word in _WORD.findall(text):
                known[word] += 1
    after: dict[str, set[str]] = defaultdict(set)
    times: dict[str, int] = defaultdict(int)
    for text, bad in zip(texts, labels):
        if bad:
            last = ""
            for word in _WORD.findall(text):
                if word not in known:
                    after[word].add(last)
                    times[word] += 1
                last = word
    telling = sorted((w for w, c in after.items() if len(c) >= max(CONTEXTS, VARIETY * times[w])), key=lambda w: (len(after[w]), w))
    common = sorted(known, key=lambda w: (known[w], w))[-DICTIONARY_BYTES // 4 :]
    pack = lambda words: "".join(f" {w} " for w in words).encode()[-DICTIONARY_BYTES:]
    model = ToxicityModel(pack(telling), pack(common), 1, [])
    bounds = range(3, 12)
    hits = _best(pa.array(texts, pa.large_string()), model, bounds)
    base = (labels.sum() + 0.5) / (len(labels) + 1)
    if not telling or labels.all() or not labels.any():
        return ToxicityModel(model.toxic, model.ordinary, max(bounds), [float(base)])
    apart = [(hits[labels, i] > 0).mean() - (hits[~labels, i] > 0).mean() for i in range(len(bounds))]
    best = int(np.argmax(apart[:-1]))
    seen = np.minimum(hits[:, best] + hits[:, best + 1], 6)
    chances = [(labels[seen == n].sum() + base) / ((seen == n).sum() + 1) for n in range(7)]
    chances = np.maximum.accumulate(chances) + np.arange(7) * 1e-6
    return ToxicityModel(model.toxic, model.ordinary, bounds[best], [float(min(c, 1.0)) for c in chances])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the chance that each whole text is toxic; a null text counts as empty, one without windows has no hit."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        hits = _best(texts, model, [model.hit, model.hit + 1]).sum(axis=1)
        return [pa.array(np.array(model.chances)[np.minimum(hits, len(model.chances) - 1)])]

    return with_computed(docs, F.col(text), compute, [T.StructField(into, T.DoubleType())], limit=BLOCK_BYTES)


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, usable: Column) -> tuple[list, list]:
    """About ``SAMPLE_TEXTS`` texts with labels 0 and 1, from the ``usable`` rows of ``labels``."""
    rows = labels.where(usable).where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).alias("label"))
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    ordinary, toxic = (wanted / max(1, counts.get(value, 0)) for value, wanted in enumerate(SAMPLE_TEXTS))
    share = F.when(F.col("label") == 1, toxic).otherwise(ordinary)
    some = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(some), "id").select("text", "label").toArrow()
    return texts.column("text").to_pylist(), texts.column("label").to_pylist()


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    One document in five, by checksum of its id, is held out: labels of the
    others alone train the model.
    """
    docs = read(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = train(*labelled_sample(docs, read(spark, root, "labels"), "doc_id", "text", "toxic", ~held_out))
    scored = with_toxicity(docs.select("doc_id", "text"), model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
