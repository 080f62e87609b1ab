"""Texts cut into segments that byte-level BPE encodes independently.

A byte-level tokenizer first splits a text into words, numbers, marks and white
space, and encodes these pieces one by one. No piece holds a space before a
visible character unless it begins with that space, a letter before a mark, or
a visible character before white space, and a line break between two visible
characters is a piece of its own. So a text may be cut at these places:
encoding the segments gives the same ids as encoding the text. Texts repeat
most segments, so encoding each distinct one of a batch once saves most of the
work.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from tillsight.llm.shared import slices, text_bytes

#: Text bytes cut into segments at once: each takes some ten bytes meanwhile.
CUT_BYTES = 2 << 20

#: A space is cut off before these next bytes: visible ASCII, and first bytes
#: of characters in blocks that hold no white space.
_AFTER_SPACE = np.zeros(256, bool)
_AFTER_SPACE[0x21:0x7F] = _AFTER_SPACE[0xC3:0xE1] = _AFTER_SPACE[0xE4:] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_MARK = np.array([_VISIBLE[b] and not chr(b).isalnum() for b in range(256)])
#: Second bytes, after 0xC3, of the letters in that block (all but the signs for times and divided by).
_LATIN = np.zeros(256, bool)
_LATIN[0x80:0xC0] = True
_LATIN[[0x97, 0xB7]] = False


def segment(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All segments of ``texts`` in order, and the number of the first segment of each text (and of the end)."""
    data, starts = text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    # What follows the last space of a text belongs to the next text.
    last = np.zeros(len(data) + 1, bool)
    last[starts[1:] - 1] = True
    spaces = np.flatnonzero((data[:-1] == 0x20) & ~last[: max(0, len(data) - 1)])
    cut[spaces[_AFTER_SPACE[data[spaces + 1]]]] = True
    breaks = np.flatnonzero((data[1:] >= 9) & (data[1:] <= 13)) + 1
    breaks = breaks[_VISIBLE[data[breaks - 1]]]
    cut[breaks] = True
    breaks = breaks[breaks + 1 < len(data)] + 1
    cut[breaks[_VISIBLE[data[breaks]]]] = True
    marks = np.flatnonzero(_MARK[data[1:]]) + 1
    before = data[marks - 1]
    cut[marks[_LETTER[before] | (_LATIN[before] & (data[marks - 2] == 0xC3) & (marks > 1))]] = True
    cut[starts] = True
    at = np.flatnonzero(cut)
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    found = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data))
    return found, np.searchsorted(at, starts)


_TOKENIZERS: dict[int, object] = {}


def _tokenizer(definition: str):
    """The tokenizer of a JSON definition, built once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = Tokenizer.from_str(definition)
        _TOKENIZERS[key].encode_special_tokens = True
    return _TOKENIZERS[key]


def ragged(values: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """``values[starts[p]:starts[p + 1]]`` for every ``p`` in ``picks``, in a row."""
    sizes = (starts[1:] - starts[:-1])[picks]
    ends = np.cumsum(sizes)
    shift = np.repeat(starts[picks] - (ends - sizes), sizes)
    return values[np.arange(len(shift)) + shift]


class Encoded:
    """Token ids of a batch of texts by the tokenizers library, each distinct segment encoded once.

    Texts are cut in small parts, of which only the numbers of their segments
    stay, so memory doesn't follow the many arrays that cutting takes.
    """

    def __init__(self, texts: pa.Array, definition: str):
        coded, firsts, done = [], [np.zeros(1, np.int64)], 0
        for part in slices(pa.record_batch([texts], ["text"]), "text", CUT_BYTES):
            found, first = segment(part.column("text"))
            coded.append(found.dictionary_encode())
            firsts.append(first[1:] + done)
            done += len(found)
        whole = pa.chunked_array(coded, pa.dictionary(pa.int32(), pa.large_string())).unify_dictionaries()
        self.first = np.concatenate(firsts)
        self.codes = np.concatenate([np.zeros(0, np.int32), *(c.indices.to_numpy() for c in whole.chunks)])
        words = whole.chunk(0).dictionary if whole.num_chunks else pa.array([], pa.large_string())
        del coded, whole
        tokenizer = _tokenizer(definition)
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(words), 5000):
            own = [one.ids for one in tokenizer.encode_batch_fast(words.slice(at, 5000).to_pylist(), add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, own), np.int64, len(own)))
            ids.append(np.fromiter(chain.from_iterable(own), np.uint32, int(sizes[-1].sum())))
        self.ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.counts = np.zeros(len(texts), np.int64)
        some = np.flatnonzero(np.diff(self.first))
        for at in range(0, len(some), 1000):
            rows = some[at : at + 1000]
            a, b = self.first[rows[0]], self.first[rows[-1] + 1]
            self.counts[rows] = np.add.reduceat(sizes[self.codes[a:b]], self.first[rows] - a)

    def of(self, a: int, b: int) -> np.ndarray:
        """The ids of texts ``a`` to ``b - 1`` in a row."""
        return ragged(self.ids, self.starts, self.codes[self.first[a] : self.first[b]])
