"""Token groups of two tokenizers that cover the same bytes of a text.

Two tokenizers cut a text at different places. To carry values from the tokens
of one to those of the other (as when one model learns from the scores of
another), the text is cut wherever both have a token's end: between two such
places lies the smallest group of tokens of each that cover the same bytes.

Tokens that overlap belong to one group. Every token points to the token that
overlaps it and reaches farthest to the right, or to itself if none reaches
farther. Following pointers leads to the last token of the group, which names
it. Replacing all pointers by the pointers of their targets doubles the steps
they take, so the longest chain of overlaps takes few rounds over arrays.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.segments import ragged, segment
from tillsight.llm.shared import read, text_bytes, with_computed, written

#: Text bytes aligned at once: both tokenizations of them are in memory.
BLOCK_BYTES = 2 << 20
#: Segments of up to this many characters are remembered; when there are so many, those not met again since the last time are forgotten.
KNOWN_LENGTH, KNOWN = 32, 60_000


class Encoder:
    """Ids of texts by a tokenizer, which remembers short ones from batch to batch; ``pieces`` are the bytes of every id."""

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pa.array(pieces, pa.binary())
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        digits = np.array([str(i) for i in range(len(pieces))], "S")
        #: The decimal digits of every id, filled up with zero bytes.
        self.digits = digits.view(np.uint8).reshape(len(digits), -1)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers in a row."""
        if len(self.known) > KNOWN:
            self.older, self.known = self.known, {}
        out = list(map(self.known.get, texts))
        missing = [i for i, ids in enumerate(out) if ids is None]
        for i in missing:
            out[i] = self.older.get(texts[i])
        new = [i for i in missing if out[i] is None]
        for i, ids in zip(new, self.encode([texts[i] for i in new])):
            out[i] = array("i", ids).tobytes()
        self.known.update((texts[i], out[i]) for i in missing if len(texts[i]) <= KNOWN_LENGTH)
        return out


class Tokens:
    """Tokens of a batch of texts, where every distinct segment is encoded once.

    ``segments`` are the texts cut in order at ``first``; the encoder gets each
    without its first ``skip`` characters, which it adds itself. ``whole`` tells
    for each text whether the bytes of its tokens make up the text.
    """

    def __init__(self, segments: pa.Array, first: np.ndarray, encoder: Encoder, skip: int = 0):
        coded = segments.dictionary_encode()
        self.codes, self.first = coded.indices.to_numpy(), first
        words = pc.utf8_slice_codeunits(coded.dictionary, skip) if skip else coded.dictionary
        found = encoder(words.to_numpy(zero_copy_only=False).tolist())
        self.starts = np.concatenate([[0], np.cumsum(list(map(len, found)), dtype=np.int64) // 4]).astype(np.int64)
        self.ids = np.frombuffer(b"".join(found), np.int32)
        held, at = text_bytes(encoder.pieces)
        self.sizes = (at[1:] - at[:-1])[self.ids]
        words, begin = text_bytes(coded.dictionary)
        upto = np.concatenate([[0], np.cumsum(self.sizes)])[self.starts]
        same = np.diff(upto) == np.diff(begin)
        joined = ragged(held, at, self.ids)
        equal = np.flatnonzero(same)
        differ = ragged(joined, upto, equal) != ragged(words, begin, equal)
        same[np.repeat(equal, np.diff(begin)[equal])[differ]] = False
        wrong = np.concatenate([[0], np.cumsum(~same[self.codes])])[first]
        self.whole = np.diff(wrong) == 0

    def of(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and byte lengths of the tokens of some texts in a row."""
        codes = self.codes[ragged(np.arange(len(self.codes)), self.first, texts)]
        return ragged(self.ids, self.starts, codes), ragged(self.sizes, self.starts, codes)


@lru_cache(1)
def _byte_level(definition: str) -> Encoder:
    """Encoder of a byte-level tokenizer, which writes each byte as one character."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Visible Latin-1 characters stand for their own byte, those from 256 on for the others in order.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    vocabulary = tokenizer.get_vocab()
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = bytes(byte_of[c] for c in piece)
    return Encoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pieces)


@lru_cache(1)
def _sentence_pieces(model: bytes) -> tuple[Encoder, bool]:
    """Encoder of a sentencepiece model, and whether no piece has a space after another character."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    pieces = [bytes([int(n[3:5], 16)]) if processor.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Encoder(lambda texts: processor.encode(texts, num_threads=1), pieces), not any("▁" in n.lstrip("▁") for n in names)


def _words(texts: pa.Array, apart: bool) -> tuple[pa.Array, np.ndarray]:
    """Texts that begin with a space, cut before each first space after another character, and the first part of each.

    A single space that ends a text stays with the word before it: an encoder
    that adds the first space itself would get nothing.
    """
    data, starts = text_bytes(texts)
    begins = np.zeros(len(data) + 1, bool)
    if apart:
        space = data == 0x20
        begins[1:-1] = space[1:] & ~space[:-1]
    begins[starts[1:] - 1] = False
    begins[starts] = True
    at = np.flatnonzero(begins)
    found = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data))
    return found, np.searchsorted(at, starts)


def group_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every token of two sequences with these ascending byte ends, both ending at one place."""
    n = len(ends_a)
    tokens = np.arange(n + len(ends_b))
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # Where both sequences end, the second one's token is the last of its group and points to itself.
    last = ends_a[over_b] == ends_b
    target = np.concatenate([n + over_a, np.where(last, tokens[n:], over_b)])
    while True:
        farther = target[target]
        if (farther == target).all():
            break
        target = farther
    group = np.cumsum(last) - 1
    return group[target[:n] - n], group[target[n:] - n]


def _written(encoders: list[Encoder], ids: list[np.ndarray], groups: list[np.ndarray], last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of ids as the bytes of ``1,2|3;4|5,6``, and where the text of each group in ``last`` ends; nothing follows that group."""
    total = groups[1][-1] + 1
    upto = [np.searchsorted(g, np.arange(total + 1)) for g in groups]
    # In a group, the second tokenizer's ids follow those of the first.
    at = [np.arange(len(ids[0])) + upto[1][groups[0]], np.arange(len(ids[1])) + upto[0][groups[1] + 1]]
    width = max(e.digits.shape[1] for e in encoders)
    signs = np.zeros((len(ids[0]) + len(ids[1]), width + 1), np.uint8)
    for encoder, own, spots in zip(encoders, ids, at):
        signs[spots, : encoder.digits.shape[1]] = encoder.digits[own]
    signs[:, width] = ord(",")
    signs[at[0][upto[0][1:] - 1], width] = ord("|")
    ends = at[1][upto[1][1:] - 1]
    signs[ends, width] = ord(";")
    signs[ends[last], width] = 0
    shown = signs > 0
    return signs[shown], np.cumsum(shown.sum(axis=1))[ends[last]]


def _aligned(texts: pa.Array, definition: str, model: bytes) -> list[pa.Array]:
    """For each text: tokens of both tokenizers, links and groups."""
    filled = np.flatnonzero(pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
    good, counts = filled[:0], np.zeros((4, len(texts)), np.int64)
    links, written_groups = np.zeros(0, np.int64), np.zeros(0, np.uint8)
    if len(filled):
        spaced = pc.binary_join_element_wise(pa.scalar("", texts.type), texts.take(pa.array(filled)), pa.scalar(" ", texts.type))
        first, (second, apart) = _byte_level(definition), _sentence_pieces(model)
        left, right = Tokens(*segment(spaced), first), Tokens(*_words(spaced, apart), second, skip=1)
        good = np.flatnonzero(left.whole & right.whole)
    if len(good):
        (a, sizes_a), (b, sizes_b) = left.of(good), right.of(good)
        ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
        groups = group_tokens(ends_a, ends_b)
        last_a, last_b = (np.flatnonzero(np.diff(g, append=g[-1] + 1)) for g in groups)
        links = (a[last_a].astype(np.int64) << 32) | b[last_b]
        begins = text_bytes(spaced)[1]
        text_ends = np.cumsum(np.diff(begins)[good])
        tokens = [np.searchsorted(e, text_ends) + 1 for e in (ends_a, ends_b)]
        upto = groups[0][tokens[0] - 1] + 1
        written_groups, signs = _written([first, second], [a, b], groups, upto - 1)
        for row, ends in zip(counts, (*tokens, upto, signs)):
            row[filled[good]] = np.diff(ends, prepend=0)
    spots = [pa.array(np.concatenate([[0], np.cumsum(row)]), pa.int32()) for row in counts]
    return [
        pa.array(counts[0]),
        pa.array(counts[1]),
        pa.ListArray.from_arrays(spots[2], pa.array(links)),
        pa.StringArray.from_buffers(len(texts), spots[3].buffers()[1], pa.py_buffer(written_groups)),
    ]


def with_token_groups(df: DataFrame, text: Column, definition: str, model: bytes) -> DataFrame:
    """``df`` with the token groups of ``text`` by two tokenizers.

    ``definition`` is a byte-level tokenizer of the tokenizers library (JSON
    text), ``model`` the content of a sentencepiece model that puts a space
    before each text; the first one gets that space as well. Special tokens are
    plain text. New columns: ``n_a`` and ``n_b``, the tokens of each; ``groups``,
    the ids of all groups in order, as ``1,2|3;4|5,6``; and ``links``, the pairs
    of tokens that end at one byte, which are the last ones of each group, as
    ``id_a * 2**32 + id_b``. A text has no tokens if it is null or empty, or if
    the tokens of either do not give back its bytes. Columns of the same names
    are replaced.
    """
    long = T.LongType()
    fields = [T.StructField("n_a", long), T.StructField("n_b", long), T.StructField("links", T.ArrayType(long)), T.StructField("groups", T.StringType())]
    return with_computed(df, text, lambda texts: _aligned(texts, definition, model), fields, limit=BLOCK_BYTES)


def link_counts(links: DataFrame) -> DataFrame:
    """How often each ``link`` occurs: ``n``, and ``best``, whether no link with the same second id occurs more often.

    Of two linked tokens, which end at one byte, one has the other's bytes at
    its end. So there are at most as many links as both vocabularies have
    bytes, however long the corpus: the result may be broadcast.
    """
    counts = links.groupBy("link").agg(F.count("*").alias("n")).withColumn("b", F.col("link") % (1 << 32))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def document_token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document.

    One row per row of documents: ``doc_id``; tokens ``n_a`` and ``n_b``;
    ``n_groups``; ``n_links``, pairs of tokens that end at one byte, which are
    the last ones of each group; ``n_best``, links whose pair is the most
    frequent one of its second id in all documents; ``count_sum``, how often
    the pairs of all its links are linked in all documents; and
    ``groups_sha256``, a digest of the groups written as ``1,2|3;4|5,6``,
    empty without tokens. ``tokenizers`` is the folder of the vocabulary
    files, by default the one that TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read(spark, root, "documents").select("doc_id", "text")
    aligned = written(
        with_token_groups(docs, F.col("text"), definition, model).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), "links",
            F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256"),
        ),
        "alignment",
    )
    counts = written(link_counts(aligned.select(F.explode("links").alias("link"))), "alignment")
    whole = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    scored = aligned.select(*whole, F.explode_outer("links").alias("link")).join(F.broadcast(counts), "link", "left")
    return (
        scored.groupBy(*whole)
        .agg(F.count("link").alias("n_links"), F.count_if("best").alias("n_best"), F.coalesce(F.sum("n"), F.lit(0)).alias("count_sum"))
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )
