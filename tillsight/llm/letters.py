"""Interpolated modified Kneser-Ney models over letters.

Texts are read as UTF-8 bytes in a few dozen classes (letters, digits, white
space, common marks, second bytes of accented letters), so the counts of three
classes in a row have a fixed largest size whatever the corpus, and a model is
a plain table. Counting and scoring are array operations over slices of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import slices, text_bytes

#: Marks with a class of their own; all others share one.
MARKS = ".,!?'-"
#: Text bytes scored, and counted, at once: each takes some forty bytes meanwhile.
SCORED_BYTES = 1 << 20
COUNTED_BYTES = 4 << 20
#: Models that are fetched, or used, at once; more are taken in turn.
TOGETHER = 16


def byte_classes(fold_case: bool) -> tuple[np.ndarray, int]:
    """The class of each byte (0 is kept for the start of a text) and the number of classes."""
    out = np.zeros(256, np.int32)
    for b in range(256):
        if b >= 0xC0:
            out[b] = 1
        elif b >= 0x80:
            out[b] = 2 + b % 32
        elif chr(b).isdigit():
            out[b] = 34
        elif chr(b).isspace():
            out[b] = 35 if b == 0x20 else 36
        elif chr(b) in MARKS:
            out[b] = 37 + MARKS.index(chr(b))
        elif chr(b).isalpha():
            out[b] = 44 + ord(chr(b).lower()) - ord("a") + (26 if chr(b).isupper() and not fold_case else 0)
        else:
            out[b] = 43
    return out, int(out.max()) + 1


class Grams:
    """Every three classes in a row of some texts, as one number each."""

    def __init__(self, texts: pa.Array, fold_case: bool):
        classes, size = byte_classes(fold_case)
        data, self.starts = text_bytes(texts)
        now = classes[data]
        before = np.concatenate([[0], now[:-1]]).astype(np.int32)[: len(now)]
        begins = self.starts[:-1][self.starts[:-1] < len(now)]
        before[begins] = 0
        older = np.concatenate([[0], before[:-1]]).astype(np.int32)[: len(now)]
        older[begins] = 0
        self.codes = (older * size + before) * size + now

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` (one row per gram) over each text."""
        upto = np.zeros((len(values) + 1, *values.shape[1:]))
        np.cumsum(values, axis=0, dtype=np.float64, out=upto[1:])
        return upto[self.starts[1:]] - upto[self.starts[:-1]]


def count(texts: DataFrame, text: Column, group: Column, fold_case: bool) -> DataFrame:
    """How often three classes follow each other in the texts of each group: ``group``, ``gram``, ``n``.

    Each task counts its texts in arrays and hands on one row per group and
    gram; those are summed in shards of the grams.
    """
    size = byte_classes(fold_case)[1] ** 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                grams, names = Grams(part.column("text"), fold_case), part.column("group").dictionary_encode()
                of = np.repeat(names.indices.to_numpy(), np.diff(grams.starts))
                for i, name in enumerate(names.dictionary.to_pylist()):
                    own = np.bincount(grams.codes[of == i], minlength=size)
                    found[name] = found[name] + own if name in found else own
        for name, counts in found.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int32)), pa.array(counts[grams])],
                names=["group", "gram", "n"],
            )

    rows = texts.select(F.coalesce(text.cast("string"), F.lit("")).alias("text"), group.cast("string").alias("group"))
    return rows.where("group is not null").mapInArrow(run, "group string, gram int, n long").groupBy("group", "gram").agg(F.sum("n").alias("n"))


def discounts(often: Sequence[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, int(n)) for n in often)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def interpolated(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares of the last axis, with the mass taken off spread by ``lower``."""
    off = discounts([(counts == k).sum() for k in (1, 2, 3, 4)])[np.minimum(counts, 3).astype(np.int64)]
    total = counts.sum(axis=-1, keepdims=True)
    share = np.where(total > 0, (counts - off + off.sum(axis=-1, keepdims=True) * lower) / np.maximum(total, 1), lower)
    return share


def kneser_ney(grams: np.ndarray, counts: np.ndarray, fold_case: bool) -> np.ndarray:
    """The logarithm of the chance of each gram's last class after the other two, for all grams there can be."""
    size = byte_classes(fold_case)[1]
    three = np.zeros(size**3, np.int64)
    three[grams] = counts
    three = three.reshape(size, size, size)
    two = (three > 0).sum(axis=0)
    one = (two > 0).sum(axis=0)
    first = interpolated(one, np.full(size, 1 / size))
    second = interpolated(two, first[None, :])
    return np.log(interpolated(three, second[None, :, :])).astype(np.float32).reshape(-1)


def collected(counts: DataFrame, names: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grams, and how often each occurs, of each of ``names`` (groups of :func:`count`); some groups are fetched at a time."""
    for at in range(0, len(names), TOGETHER):
        some = list(names[at : at + TOGETHER])
        place = F.array_position(F.array(*[F.lit(x) for x in some]), F.col("group"))
        table = counts.where(F.col("group").isin(some)).select(place.cast("int").alias("place"), "gram", "n").toArrow()
        place, grams, n = (table.column(c).to_numpy() for c in ("place", "gram", "n"))
        for i in range(len(some)):
            yield grams[place == i + 1], n[place == i + 1]


def models(counts: DataFrame, names: Sequence[str], fold_case: bool) -> np.ndarray:
    """A model for each of ``names`` (groups of :func:`count`), side by side: one row per gram."""
    out = np.empty((byte_classes(fold_case)[1] ** 3, len(names)), np.float32)
    for i, (grams, n) in enumerate(collected(counts, names)):
        out[:, i] = kneser_ney(grams, n, fold_case)
    return out


class Tables:
    """Models of any number of groups, kept as counts; a table is built when it is asked for, and the last few stay."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], fold_case: bool):
        self.counts, self.fold_case = counts, fold_case
        self.built: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"built": {}}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.built:
            if len(self.built) >= TOGETHER:
                del self.built[next(iter(self.built))]
            self.built[name] = kneser_ney(*self.counts[name], self.fold_case)
        return self.built[name]
