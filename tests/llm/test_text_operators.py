"""Text operators on small rows, against brute force, round trips and known answers.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillsight.llm import byte_bpe, embedding_dedup, exact_dedup, language_id, letters, packing, quality, quotations, segments, shared, simhash, token_store, toxicity, words

WORDS = "sun moon river stone bread cloud paper green seven winter garden silver".split()
ODD = [None, "", " \t\n", "a", "don't  stop\n\n now!!", "Ünïcode — “quotes” … 漢字 🙂", "x" * 300, "a b   c", "<|endoftext|> hi", "1234 5,6\r\n\r\n\tend "]


def _text(seed: int, words: int = 40) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def _docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in shared.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200}
    assert shared.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_groups(spark):
    texts = ["a b", "ab", "a\nb ", None, "", " ", "c", "A b"] + ["same text"] * 50
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(_docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    for content, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(members)[1], len(members), i == min(members)[1])
            assert got[i].text_sha256 == hashlib.sha256(content.encode()).hexdigest()


def test_near_fingerprints_match_all_pairs(spark):
    pick = random.Random(1)
    values = [pick.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    values += [v ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for v in values for _ in range(4)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for distance in (1, 2, 3):
        want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if bin((a ^ b) & ((1 << 64) - 1)).count("1") <= distance}
        assert {(r.a, r.b) for r in simhash.near_fingerprints(prints, distance).collect()} == want


def test_listed_fingerprints_are_never_broadcast(spark, scratch):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{scratch}/prints")
    plan = simhash.near_fingerprints(spark.read.parquet(f"{scratch}/prints"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_reach_their_texts_without_broadcast(spark):
    groups = simhash.simhash_duplicates(_docs(spark, [_text(1, 400), _text(2, 400), None]))
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") >= 3 and "Broadcast" not in plan


def test_near_copies_are_one_group(spark):
    long = _text(1, 4000)
    docs = _docs(spark, [long, long.replace("sun", "sun", 1) + " end", _text(2, 4000), None, " \n"])
    got = {r.doc_id: r for r in simhash.simhash_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(5)] == [0, 0, 2, 3, 3]
    assert got[3].fingerprint == "0" * 16


def test_token_files_round_trip(spark, tokenizers, scratch):
    from tokenizers import Tokenizer

    texts = ODD + [_text(i) for i in range(30)]
    tool = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    tool.encode_special_tokens = True
    docs = _docs(spark, texts).withColumn("doc_id", F.col("doc_id") * 7 - 50)
    placed = token_store.write_tokens(docs, "doc_id", "text", token_store.tokenizer_definition(tokenizers), 2, scratch, shards=3)
    index = token_store.write_index(placed, scratch)
    unknown = spark.createDataFrame([(1_000_000,), (None,)], "doc_id long")
    found = token_store.look_up(docs.select("doc_id").union(unknown), "doc_id", index, scratch)
    got = {r.key: (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in token_store.read_tokens(found, scratch).collect()}
    start, want = 0, {}
    for i, text in enumerate(texts):
        ids = tool.encode(text or "", add_special_tokens=False).ids + [2]
        want[i * 7 - 50] = (start, ids)
        start += len(ids)
    assert got == want


def test_closing_white_space_does_not_depend_on_the_next_text(tokenizers):
    from tokenizers import Tokenizer

    texts = ["ab  ", "cd", "ab\n ", "ef   ", "", "gh \n  ", "é", " ", "  ", "x "]
    tool = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    encoded = segments.Encoded(pa.array(texts), token_store.tokenizer_definition(tokenizers))
    for i, text in enumerate(texts):
        assert encoded.of(i, i + 1).tolist() == tool.encode(text, add_special_tokens=False).ids, text
    found, first = segments.segment(pa.array(["ab  ", "cd"]))
    assert found.to_pylist() == ["ab  ", "cd"] and first.tolist() == [0, 1, 2]


def test_encoding_a_large_block_takes_little_memory(tokenizers):
    import tracemalloc

    definition = token_store.tokenizer_definition(tokenizers)
    text = " ".join(f"word{i % 1000}" for i in range(10_000))
    texts = pa.array([text] * 200)
    one = segments.Encoded(texts.slice(0, 1), definition)
    tracemalloc.start()
    try:
        encoded = segments.Encoded(texts, definition)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert encoded.counts.tolist() == one.counts.tolist() * 200
    assert encoded.of(199, 200).tolist() == one.of(0, 1).tolist()
    assert peak < 3 * 200 * len(text)


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000, dtype=np.uint64))
    hashed = token_store.PerfectHash.of(keys)
    assert sorted(hashed.slots(keys)) == list(range(len(keys)))


def test_byte_bpe_equals_the_library_and_decodes(spark, tokenizers):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    tool = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    texts = ODD + [_text(i) for i in range(10)]
    tokens = byte_bpe.decode(byte_bpe.encode(_docs(spark, texts), "doc_id", "text", ranks), "token_ids", ranks)
    for row in tokens.collect():
        assert row.token_ids == tool.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_toxic_words_raise_the_score(spark):
    # Invented insults stand for toxic language.
    insults = ["grobnik", "zarfling", "mupwit"]
    pick = random.Random(3)
    usual = ["".join(pick.choices("aeiou", k=2) + pick.choices("lmnprst", k=3)) for _ in range(400)]

    def plain(i):
        return " ".join(random.Random(i).choices(usual, k=60))

    def toxic(i):
        words = plain(i).split()
        for _ in range(6):
            words.insert(pick.randrange(len(words)), pick.choice(insults))
        return " ".join(words)

    texts = [toxic(i) if i % 4 == 0 else plain(i) for i in range(400)]
    model = toxicity.train(texts[:300], [int(i % 4 == 0) for i in range(300)])
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(_docs(spark, texts[300:] + ODD), model).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(100))
    assert all(0 <= got[i] < 0.5 for i in range(100, 100 + len(ODD)))
    assert toxicity.train([], []).chances == [0.5]


def test_letter_models_are_distributions():
    pick = np.random.default_rng(0)
    size = letters.byte_classes(True)[1]
    grams = np.unique(pick.integers(0, size**3, 3000))
    chances = np.exp(letters.kneser_ney(grams, pick.integers(1, 9, len(grams)), True).astype(float)).reshape(size, size, size)
    assert np.allclose(chances.sum(axis=2), 1, atol=1e-4) and (chances > 0).all()


def test_quality_keeps_usual_texts(spark):
    texts = [_text(i) for i in range(300)] + ["%$#@! ^^&* ((~~ ||| }{}{ ==" * 5, "", None]
    docs = _docs(spark, texts)
    model = quality.fit(docs, docs.where("doc_id < 300").select("doc_id"))
    got = {r.doc_id: r.kept for r in quality.with_quality(docs, model).collect()}
    assert sum(got[i] for i in range(300)) >= 295 and not any(got[i] for i in (300, 301, 302))
    nothing = quality.fit(docs, docs.where("false").select("doc_id"))
    assert quality.with_quality(docs, nothing).where("kept").count() == 301


def test_quality_knows_which_words_follow_each_other(spark, monkeypatch):
    # Made-up words that letters can't tell apart by what stands before or after them.
    cycle = ["aba", "aca", "ada", "afa", "aga", "aha", "aja"]
    texts = [" ".join((cycle * 9)[i % 7 : i % 7 + 40]) for i in range(70)] + [" ".join((cycle * 9)[i : i + 40][::-1]) for i in range(7)] + ["", None]
    docs, trusted = _docs(spark, texts), spark.range(70).withColumnRenamed("id", "doc_id")
    found = []
    for frequent in (words.FREQUENT, 3, 0):  # pairs looked up in place, in part, or all by the join
        monkeypatch.setattr(words, "FREQUENT", frequent)
        model = quality.fit(docs, trusted)
        found.append({r.doc_id: (r.perplexity, r.kept) for r in quality.with_quality(docs, model).collect()})
    assert all(found[0][i][1] == (i < 70) for i in range(79))
    for other in found[1:]:
        assert all(np.isclose(other[i][0], found[0][i][0], rtol=1e-4) for i in range(77))


def test_chances_of_the_next_word_add_up(spark):
    docs = _docs(spark, [_text(i) + f" once{i}" for i in range(60)])
    model, _ = words.fit(docs.select("text", "lang"), ["en"])
    assert len(model.words[0]) == len(WORDS)  # words seen once share a number
    for before in range(len(WORDS) + 1):
        pairs = before << 16 | np.arange(len(WORDS) + 1)
        assert np.isclose(np.exp(model.logs(np.zeros(len(pairs), np.int64), pairs)).sum(), 1, atol=1e-4)


def test_languages_from_text_and_host(spark):
    german = "und der die das ist nicht eine schön für über auch werden".split()
    rows = [(i, " ".join(random.Random(i).choices(german if i % 2 else WORDS, k=30)), "de" if i % 2 else "en") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    asked = rows[:40] + [(900, "1234 !!", None), (901, None, "xx"), (902, "a", None)]
    frame = spark.createDataFrame([(i, t, lang, "com", "host-de" if i % 2 or i == 902 else "host-en") for i, t, lang in asked],
                                  "id long, text string, declared string, suffix string, host string")
    got = {r.id: r for r in language_id.identify(language_id.with_likelihoods(frame, model, F.col("text")), model).collect()}
    assert all(got[i].language == ("de" if i % 2 else "en") and got[i].accepted for i in range(40))
    assert not got[900].accepted and not got[901].accepted
    assert got[902].language == "de"  # one letter says little; the host decides


def _invented_languages(count: int, texts: int):
    """Texts in made-up languages, each with words of its own."""
    for number in range(count):
        pick = random.Random(number)
        alphabet, words = pick.sample("abcdefghijklmnopqrstuvwxyz", 9), []
        while len(words) < 30:
            words.append("".join(pick.choices(alphabet, k=pick.randrange(3, 8))))
        for i in range(texts):
            yield f"l{number:02}", " ".join(pick.choices(words, k=60 - 2 * number if i else 60))


def test_every_labelled_language_is_told_and_has_its_own_quality(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(_invented_languages(20, 12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    asked = docs.select(F.col("doc_id").alias("id"), "text", *[F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host")])
    told = {r.id: r.language for r in language_id.identify(language_id.with_likelihoods(asked, model, F.col("text")), model).collect()}
    assert told == {i: lang for i, _, lang in rows}
    usual = quality.fit(docs, docs)
    assert set(usual.thresholds) == {lang for _, _, lang in rows}
    # Each text under the name of the next language reads badly there.
    wrong = docs.withColumn("lang", F.format_string("l%02d", (F.substring("lang", 2, 2).cast("int") + 1) % 20))
    assert quality.with_quality(docs, usual).where("kept").count() >= 220
    assert quality.with_quality(wrong, usual).where("kept").count() == 0


def test_packing_keeps_every_token_and_every_rule(spark):
    pick = random.Random(5)
    rows = [(i, pick.randrange(0, 250), pick.choice(["a", "b", "c", "d", None]), str(i % 40)) for i in range(600)] + [(600, None, None, None), (601, 100, "a", None)]
    docs = spark.createDataFrame(rows, "id long, n_tokens int, source string, cluster string")
    pieces = packing.pack(docs, capacity=100).collect()
    tokens, bins = {}, {}
    for p in pieces:
        tokens[p.id] = tokens.get(p.id, 0) + p.n_tokens
        if p.n_tokens:
            bins.setdefault(p.bin, []).append(p)
    assert tokens == {r[0]: r[1] or 0 for r in rows}
    for held in bins.values():
        held.sort(key=lambda p: p.start)
        assert all(a.start + a.n_tokens == b.start for a, b in zip(held, held[1:])) and held[-1].start + held[-1].n_tokens <= 100
        for column in (2, 3):
            marks = [rows[p.id][column] for p in held if rows[p.id][column] is not None]
            assert len(marks) == len(set(marks))


def test_packing_finds_the_tightest_bin_among_many_sources(spark):
    pick = random.Random(6)
    rows = [(i, size, f"s{pick.randrange(300)}", f"c{pick.randrange(400)}") for i, size in enumerate(pick.sample(range(1, 5000), 1500))]
    bins = []  # free tokens, when last changed, sources and clusters
    for at, (_, size, source, cluster) in enumerate(sorted(rows, key=lambda r: -r[1])):
        fitting = [b for b in bins if b[0] >= size and not {source, cluster} & b[2]]
        chosen = min(fitting, key=lambda b: (b[0], -b[1]), default=None)
        if chosen is None:
            bins.append(chosen := [10_000, 0, set()])
        chosen[0], chosen[1] = chosen[0] - size, at
        chosen[2] |= {source, cluster}
    got = packing.pack(spark.createDataFrame(rows, "id long, n_tokens int, source string, cluster string"), capacity=10_000)
    assert sorted(r.n for r in got.groupBy("bin").agg(F.sum("n_tokens").alias("n")).collect()) == sorted(10_000 - b[0] for b in bins)


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    pick = np.random.default_rng(2)
    base = pick.standard_normal((60, 24))
    crowd = base[0] + pick.standard_normal((300, 24)) * 0.1
    vectors = np.concatenate([base, base[:30] + pick.standard_normal((30, 24)) * 0.15, crowd, base[:5] * 3, base[:5]])
    rows = [(i, v.tolist(), int(i % 2 == 0 or i > 90)) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, [1.0, None], 1), (905, [], 1), (906, [1.0, 0.0], 1)]
    monkeypatch.setattr(embedding_dedup, "PART", 50)  # crowded cells are searched and compared in parts
    monkeypatch.setattr(embedding_dedup, "SEARCHED", 100)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = np.arange(len(vectors))
    for _ in range(len(vectors)):
        new = np.minimum(root, np.where(near, root, len(root)).min(axis=1))
        if (new == root).all():
            break
        root = new
    assert got == {i: (int(near[i].sum()), int(root[i])) for i in range(len(vectors))} | {i: (0, i) for i in range(900, 907)}


def test_points_with_company_match_all_pairs():
    pick = np.random.default_rng(5)
    for count, spread in ((0, 1), (1, 1), (400, 1), (3000, 1), (3000, 0.01)):
        points = np.concatenate([pick.standard_normal((count, 8)) * spread, pick.standard_normal((count // 9, 8)) * 0.1 + 1])
        gaps = np.sqrt(((points[:, None, :4] - points[None, :, :4]) ** 2).sum(-1) + ((points[:, None, 4:] - points[None, :, 4:]) ** 2).sum(-1))
        np.fill_diagonal(gaps, np.inf)
        assert (embedding_dedup._accompanied(points, 0.6) == (gaps <= 0.6).any(axis=1)).all()


def test_very_large_and_small_vectors_are_compared(spark):
    rows = [(1, [1e300, 2e300], 1), (2, [1e-300, 2e-300], 1), (3, [1.0, -2.0], 1)]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (0, 3)}


def test_quotations_rebuild_conversations(spark):
    quote = lambda text: "\n".join(f"> {line}" for line in text.split("\n"))
    first = "Where is the key?\nI looked everywhere."
    second = "Under the mat.\n\nOn Monday Ann wrote:\n" + quote(first)
    third = "Found it, thanks.\n" + quote(second)
    rows = [(1, first), (2, "Another thread"), (3, second), (5, third), (6, quote("never sent") + "\nHm."), (8, None), (9, ""),
            (10, first), (11, "Try the door.\n" + quote(first)), (4, "Me too.\n>  Where is the KEY? I looked   everywhere.\nReally?\n> > unknown")]
    got = {r.message_id: r for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 1, 5: 3, 6: None, 8: None, 9: None, 10: None, 11: 10}
    assert [(got[i].conversation_id, got[i].depth, got[i].turn) for i in (1, 3, 4, 5)] == [(1, 0, 0), (1, 1, 1), (1, 1, 2), (1, 2, 3)]
    assert got[3].text == "Under the mat." and got[5].text == "Found it, thanks."


def test_empty_tables(spark, tokenizers, scratch):
    docs = _docs(spark, []).withColumn("n_tokens", F.lit(1)).withColumn("cluster", F.lit("c")).withColumn("id", F.col("doc_id"))
    assert exact_dedup.exact_duplicates(docs).count() == simhash.simhash_duplicates(docs).count() == packing.pack(docs).count() == 0
    assert quotations.link_quotations(docs, "doc_id").count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    model = language_id.fit(docs)
    rows = docs.select("id", "text", *[F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host")])
    assert language_id.identify(language_id.with_likelihoods(rows, model, F.col("text")), model).count() == 0
    assert quality.with_quality(docs, quality.fit(docs, docs)).count() == 0
    placed = token_store.write_tokens(docs, "doc_id", "text", token_store.tokenizer_definition(tokenizers), 2, scratch)
    assert token_store.read_tokens(token_store.look_up(docs, "doc_id", token_store.write_index(placed, scratch), scratch), scratch).count() == 0


def test_clashing_columns_pass_through(spark):
    docs = _docs(spark, ["a b c", None]).withColumns({"row": F.lit(1), "in0": F.lit(2), "out0": F.lit(3), "text.x": F.lit(4), "fingerprint": F.lit("old")})
    got = simhash.with_fingerprint(docs)
    assert sorted(got.columns) == sorted(docs.columns)
    assert {(r["row"], r["in0"], r["out0"], r["text.x"]) for r in got.collect()} == {(1, 2, 3, 4)}
    assert {r.fingerprint for r in got.where("doc_id = 1").collect()} == {0}
