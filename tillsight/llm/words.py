"""Interpolated modified Kneser-Ney models over pairs of words, with counts in shards.

Words are runs of letters, digits and bytes beyond ASCII, whatever their case.
The most frequent words of a language have numbers of their own; all others
share one, and are spelled by a model of letters. So what is known of single
words fits every task, while pairs of words stay in tables that grow with the
corpus: the most frequent pairs are looked up in place, and all others by a
join with the shard that holds their counts. Pairs travel as packed arrays,
one row per language and shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.letters import SCORED_BYTES, discounts, interpolated
from tillsight.llm.shared import slices, text_bytes, written

#: Words of a language with a number of their own, from 1; 0 stands for others and for the start of a text.
NUMBERED = (1 << 15) - 1
#: Pairs, of all languages, that are looked up in place.
FREQUENT = 1 << 18
#: Shards of the pairs of a language.
SHARDS = 64
#: Different pairs that a task holds before it hands them on.
HELD = 1 << 22
PACKED = "language int, shard int, pairs binary, n binary"

_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIGNS = np.array([(((b | 0x20) if 0x41 <= b <= 0x5A else b) + 1) * 0xD6E8FEB86659FD93 % 2**64 for b in range(256)], np.uint64)
_SIGNS ^= _SIGNS >> np.uint64(29)


class Words:
    """The words of some texts: a 64-bit hash of each, the text it is of, and its bytes."""

    def __init__(self, texts: pa.Array):
        data, starts = text_bytes(texts)
        inside = _WORD[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = starts[:-1][starts[:-1] < len(data)]
        begins[first] = inside[first]
        begin = np.flatnonzero(begins)
        self.texts = np.searchsorted(starts, begin, side="right") - 1
        #: Places of all bytes in words, and the word of each.
        self.bytes = np.flatnonzero(inside)
        self.word = np.cumsum(begins)[self.bytes] - 1
        place = self.bytes - begin[self.word]
        powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, _STEP, np.uint64), dtype=np.uint64)
        terms = _SIGNS[data[self.bytes]] * powers[place]
        self.hashes = (np.add.reduceat(terms, np.flatnonzero(place == 0)) if len(begin) else terms).view(np.int64)


@dataclass
class PairModel:
    """What each task knows of the words of each language, and of the most frequent pairs."""

    languages: dict[str, int]
    #: Hashes of the numbered words of each language, ascending.
    words: list[np.ndarray]
    #: How often each word is followed by another, the logarithm of what its followers leave to others, and of its own chance after any word.
    uses: list[np.ndarray] = field(default_factory=list)
    left: list[np.ndarray] = field(default_factory=list)
    alone: list[np.ndarray] = field(default_factory=list)
    discounts: list[np.ndarray] = field(default_factory=list)
    frequent: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    gains: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def pairs(self, words: Words, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of each word (-1: none known), and its number after that of the word before it, as one number."""
        own = np.array([self.languages.get(x, -1) for x in langs.to_pylist()], np.int64)[words.texts]
        numbers = np.zeros(len(own), np.int64)
        for language in np.unique(own[own >= 0]):
            mine, known = np.flatnonzero(own == language), self.words[language]
            if len(known):
                at = np.minimum(np.searchsorted(known, words.hashes[mine]), len(known) - 1)
                numbers[mine] = np.where(known[at] == words.hashes[mine], at + 1, 0)
        before = np.zeros_like(numbers)
        before[1:] = np.where(words.texts[1:] == words.texts[:-1], numbers[:-1], 0)
        return own, before << 16 | numbers

    def gain(self, language: int, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """By how much pairs seen ``n`` times are likelier, in logarithms, than if they had not been seen."""
        before, now = pairs >> 16, pairs & 0xFFFF
        unseen = np.exp(self.left[language][before] + self.alone[language][now])
        seen = (n - self.discounts[language][np.minimum(n, 3)]) / np.maximum(self.uses[language][before], 1)
        return np.log1p(seen / unseen).astype(np.float32)

    def found(self, own: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are among the most frequent, and the place of each there."""
        keys = own << 32 | pairs
        if not len(self.frequent):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
        return self.frequent[at] == keys, at

    def logs(self, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """The logarithm of each word's chance after the one before it, as far as it is known in place."""
        out = np.zeros(len(own))
        for language in np.unique(own[own >= 0]):
            mine = own == language
            out[mine] = self.left[language][pairs[mine] >> 16] + self.alone[language][pairs[mine] & 0xFFFF]
        hit, at = self.found(own, pairs)
        out[hit] += self.gains[at[hit]]
        return out


def _summed(keys: Sequence[np.ndarray], n: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order, and the sum of ``n`` over each."""
    found = np.concatenate(keys)
    order = np.argsort(found)
    found = found[order]
    begins = np.flatnonzero(np.concatenate([np.ones(min(1, len(found)), bool), found[1:] != found[:-1]]))
    return found[begins], np.add.reduceat(np.concatenate(n)[order], begins, dtype=np.int64)


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _packed(own: np.ndarray, shards: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """``columns`` as one row of bytes for each language and shard."""
    group = (own * SHARDS + shards).astype(np.int32)
    order = np.argsort(group, kind="stable")
    group = group[order]
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    ends = [*begins[1:], len(group)]
    out = [pa.array(group[begins] // SHARDS, pa.int32()), pa.array(group[begins] % SHARDS, pa.int32())]
    for column in columns:
        column = column[order]
        out.append(pa.array([column[b:e].tobytes() for b, e in zip(begins, ends)], pa.binary()))
    return out


def _spread(pairs: np.ndarray) -> np.ndarray:
    """The shard that tells of a pair; those of a frequent word are spread over all."""
    return (pairs * 2654435761 & 0xFFFFFFFF) * SHARDS >> 32


def _vocabulary(texts: DataFrame, languages: dict[str, int]) -> list[np.ndarray]:
    """The words to number in each language: all that occur as often as the rarest that fits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SCORED_BYTES):
                words = Words(part.column("text"))
                own = np.array([languages.get(x, -1) for x in part.column("lang").to_pylist()], np.int64)[words.texts]
                for language in np.unique(own[own >= 0]):
                    found, n = np.unique(words.hashes[own == language], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), language, np.int32)), pa.array(found), pa.array(n.astype(np.int32))], names=["language", "word", "n"])

    counts = written(texts.mapInArrow(run, "language int, word long, n int").groupBy("language", "word").agg(F.sum("n").alias("n")).where("n > 1"), "word-counts")
    least = {}
    for language, n, words in sorted(counts.groupBy("language", "n").count().collect(), reverse=True):
        total = least.get(language, (0, 0))[1] + words
        least[language] = (n if total <= NUMBERED else least.get(language, (n + 1, 0))[0], total)
    bounds = F.lit(None).cast("long")
    for language, (n, _) in least.items():
        bounds = F.when(F.col("language") == language, F.lit(n)).otherwise(bounds)
    table = counts.where(F.col("n") >= bounds).select("language", "word").toArrow()
    own, words = table.column("language").to_numpy(), table.column("word").to_numpy()
    return [np.sort(words[own == i]) for i in range(len(languages))]


def _pair_counts(texts: DataFrame, model: PairModel) -> DataFrame:
    """How often each pair occurs in ``texts``; all pairs that begin with one word are in one shard."""

    def packed(keys: list[np.ndarray], n: list[np.ndarray]) -> pa.RecordBatch:
        found, sums = _summed(keys, n)
        return pa.RecordBatch.from_arrays(_packed(found >> 32, (found >> 16 & 0xFFFF) % SHARDS, found.astype(np.uint32), sums.astype(np.uint32)), names=["language", "shard", "pairs", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = [], []
        for batch in batches:
            for part in slices(batch, "text", SCORED_BYTES):
                own, pairs = model.pairs(Words(part.column("text")), part.column("lang"))
                found = np.unique((own << 32 | pairs)[own >= 0], return_counts=True)
                keys.append(found[0]), n.append(found[1])
                if sum(map(len, keys)) > HELD:
                    yield packed(keys, n)
                    keys, n = [], []
        if keys:
            yield packed(keys, n)

    def merge(group: pa.Table) -> pa.Table:
        found, n = _summed([_joined(group.column("pairs"), np.uint32)], [_joined(group.column("n"), np.uint32)])
        return pa.table([group.column("language")[:1], group.column("shard")[:1], pa.array([found.tobytes()], pa.binary()), pa.array([n.astype(np.uint32).tobytes()], pa.binary())], names=["language", "shard", "pairs", "n"])

    return written(texts.mapInArrow(run, PACKED).groupBy("language", "shard").applyInArrow(merge, PACKED), "pair-counts")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for language, pairs, n in zip(*(batch.column(c) for c in ("language", "pairs", "n"))):
            yield language.as_py(), np.frombuffer(pairs.as_py(), np.uint32).astype(np.int64), np.frombuffer(n.as_py(), np.uint32).astype(np.int64)


def _add_chances(counts: DataFrame, model: PairModel) -> int:
    """Complete ``model`` from the counts of pairs; returns how often a pair must occur to be looked up in place."""

    def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, pairs, n in _unpacked(batches):
            before, now, size = pairs >> 16, pairs & 0xFFFF, NUMBERED + 1
            columns = [np.bincount(before, n, size), *(np.bincount(before[np.minimum(n, 3) == k], minlength=size) for k in (1, 2, 3)), np.bincount(now, minlength=size)]
            some = np.flatnonzero(columns[0] + columns[4])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), language, np.int32)), pa.array(some.astype(np.int32)), *(pa.array(c[some].astype(np.int64)) for c in columns)], names=names)

    def by_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, _, n in _unpacked(batches):
            n, pairs = np.unique(n, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), language, np.int32)), pa.array(n), pa.array(pairs)], names=["language", "n", "pairs"])

    names = ["language", "word", "uses", "once", "twice", "more", "before"]
    sums = counts.mapInArrow(by_word, "language int, word int, uses long, once long, twice long, more long, before long").groupBy("language", "word").agg(*[F.sum(c).alias(c) for c in names[2:]]).toArrow()
    columns = {c: sums.column(c).to_numpy() for c in names}
    often = counts.mapInArrow(by_count, "language int, n long, pairs long").groupBy("language", "n").agg(F.sum("pairs")).collect()
    for language, words in enumerate(model.words):
        mine, size = columns["language"] == language, len(words) + 1
        uses, once, twice, more, before = (np.bincount(columns["word"][mine], columns[c][mine], size) for c in names[2:])
        seen = {n: pairs for own, n, pairs in often if own == language}
        # A pair seen once says nothing: else each text would be known by its own pairs.
        off = np.array([0, 1, *discounts([seen.get(k, 0) for k in (1, 2, 3, 4)])[2:]])
        model.uses.append(uses)
        model.discounts.append(off)
        model.left.append(np.log(np.where(uses > 0, (once * off[1] + twice * off[2] + more * off[3]) / np.maximum(uses, 1), 1)))
        model.alone.append(np.log(interpolated(before, np.full(size, 1 / size))))
    least, total = 1 << 40, 0
    for n in sorted({n for _, n, _ in often if n > 1}, reverse=True):
        total += sum(pairs for _, k, pairs in often if k == n)
        if total > FREQUENT:
            break
        least = n
    return least


def fit(texts: DataFrame, languages: Sequence[str]) -> tuple[PairModel, DataFrame | None]:
    """A model of all ``texts`` (columns ``text`` and ``lang``) in ``languages``, and the shards of the pairs not looked up in place."""
    numbers = {name: i for i, name in enumerate(languages)}
    model = PairModel(numbers, _vocabulary(texts, numbers) if numbers else [])
    if not numbers:
        return model, None
    counts = _pair_counts(texts, model)
    least = _add_chances(counts, model)

    def run(frequent: bool):
        def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for language, pairs, n in _unpacked(batches):
                some = n >= least if frequent else (n > 1) & (n < least)
                pairs, gain = pairs[some], model.gain(language, pairs[some], n[some])
                yield pa.RecordBatch.from_arrays(_packed(np.full(len(pairs), language), _spread(pairs), pairs.astype(np.uint32), gain), names=["language", "shard", "pairs", "n"])

        return gains

    rare = written(counts.mapInArrow(run(False), PACKED), "pair-gains")
    table = counts.mapInArrow(run(True), PACKED).toArrow()
    rows = zip(*(table.column(c).to_pylist() for c in ("language", "pairs", "n")))
    parts = [(np.frombuffer(p, np.uint32).astype(np.int64) | language << 32, np.frombuffer(g, np.float32)) for language, p, g in rows]
    if parts:
        keys, gains = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys)
        model.frequent, model.gains = keys[order], gains[order]
    return model, rare


def joined_gains(texts: DataFrame, model: PairModel, rare: DataFrame) -> DataFrame:
    """What the pairs not looked up in place add to the texts that hold them: ``place``, ``gain``.

    ``texts`` has ``place``, ``text`` and ``lang``. Every pair goes to the shard that may know it.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, done = [], 0
            for part in slices(batch, "text", SCORED_BYTES):
                words = Words(part.column("text"))
                own, pairs = model.pairs(words, part.column("lang"))
                some = (own >= 0) & ~model.found(own, pairs)[0]
                asked.append((own[some].astype(np.int32), pairs[some].astype(np.uint32), (words.texts[some] + done).astype(np.uint32)))
                done += part.num_rows
            if asked:
                own, pairs, rows = (np.concatenate(x) for x in zip(*asked))
                places = batch.column("place").to_numpy()
                columns = _packed(own, _spread(pairs.astype(np.int64)), pairs, (places[rows] - places[0]).astype(np.uint32))
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(columns[0]), places[0]))], names=["language", "shard", "pairs", "rows", "first"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, gains = _joined(known.column("pairs"), np.uint32), _joined(known.column("n"), np.float32)
        order = np.argsort(keys)
        keys, gains, places, sums = keys[order], gains[order], [], []
        for pairs, rows, first in zip(*(asked.column(c).to_pylist() for c in ("pairs", "rows", "first"))):
            if len(keys):
                pairs, rows = np.frombuffer(pairs, np.uint32), np.frombuffer(rows, np.uint32)
                at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                hit = keys[at] == pairs
                found, of = np.unique(rows[hit], return_inverse=True)
                places.append(found.astype(np.int64) + first)
                sums.append(np.bincount(of, gains[at[hit]], len(found)))
        return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *places])), pa.array(np.concatenate([np.zeros(0), *sums]))], names=["place", "gain"])

    asked = texts.mapInArrow(ask, "language int, shard int, pairs binary, rows binary, first long")
    by = ["language", "shard"]
    answers = asked.groupBy(*by).cogroup(rare.groupBy(*by)).applyInArrow(answer, "place long, gain double")
    return answers.groupBy("place").agg(F.sum("gain").alias("gain"))
