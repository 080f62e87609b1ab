"""Token alignment against a plain walk over both token lists. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tillsight.llm import alignment

TEXTS = [
    None, "", " ", "  ", "a", "word", " two  spaces ", "Tokenizers cut words differently, don't they?", "Ünïcode — “quotes” … 漢字 🙂",
    "a\n\n\tb\r\n ", "a▁b", "<|endoftext|> <s> </s> <0x0A>", "x" * 500, "12345 67.89\x00", " ".join(["again"] * 3000),
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def _plain(text, definition, model):
    """Groups of ids by walking along both token lists."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    if not text or "▁" in text:
        return []
    encoded, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    # A byte-level token has one character for each byte.
    size_a = [len(t) for t in encoded.tokens]
    size_b = [1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    groups, own, ends = [], ([], []), [0, 0]
    ids, sizes, at = (encoded.ids, b), (size_a, size_b), [0, 0]
    while at[0] < len(ids[0]) or at[1] < len(b):
        side = int(ends[1] < ends[0])
        own[side].append(ids[side][at[side]])
        ends[side] += sizes[side][at[side]]
        at[side] += 1
        if ends[0] == ends[1]:
            groups.append(own)
            own = ([], [])
    return groups


def test_groups_equal_a_walk_over_both_lists(spark, vocabularies):
    pick = random.Random(1)
    texts = TEXTS + ["".join(pick.choices("ab cdé\n—9 ", k=pick.randrange(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("groups", F.lit("old"))
    got = {r.doc_id: r for r in alignment.with_token_groups(docs, F.col("text"), *vocabularies).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        groups = _plain(text, *vocabularies)
        assert got[i].groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), text
        assert got[i].links == [(a[-1] << 32) + b[-1] for a, b in groups]
        assert (got[i].n_a, got[i].n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))


def test_pointers_meet_at_the_end_of_a_chain():
    import numpy as np

    # Tokens of both overlap in one long chain, then end together twice.
    a, b = np.array([*range(2, 4000, 2), 4001, 4005]), np.array([*range(1, 4000, 2), 4001, 4003, 4005])
    first, second = alignment.group_tokens(a, b)
    assert (first == [0] * (len(a) - 1) + [1]).all() and (second == [0] * (len(b) - 2) + [1, 1]).all()


def test_link_counts_mark_the_most_frequent(spark):
    links = [(1 << 32) + 7] * 3 + [(2 << 32) + 7] * 3 + [(3 << 32) + 7, (3 << 32) + 8]
    got = {r.link: (r.n, r.best) for r in alignment.link_counts(spark.createDataFrame([(x,) for x in links], "link long")).collect()}
    assert got == {(1 << 32) + 7: (3, True), (2 << 32) + 7: (3, True), (3 << 32) + 7: (1, False), (3 << 32) + 8: (1, True)}
