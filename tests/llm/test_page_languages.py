"""What pages tell of their language, and sums over their hosts. All pages are made up for the tests."""

import random

from pyspark.sql import functions as F

from tillsight.llm import language_id

EVIDENCE = "id long, text string, declared string, suffix string, host string"
WORDS = {"en": "the house and water with this night".split(), "de": "das haus und wasser mit dieser nacht".split()}


def _text(lang, seed, words=12):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


def test_evidence_of_pages(spark):
    pages = [
        (1, "https://me:pw@News.Example.DE:8080/a?b=.fr", "<HTML class=x LANG = 'de-AT'><head><style>p {}</style><script>var a = '<p>';</script></head>Guten <b>Tag</b></html>"),
        (2, "http://localhost", '<html lang="">Hi<!-- lang="fr" --></html>'),
        (3, "no address", "<p lang=fr>Bonjour"),
        (4, None, None),
        (5, "", ""),
    ]
    rows = language_id.page_evidence(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.id: (r.declared, r.host, r.suffix) for r in rows} == {
        1: ("de", "news.example.de", "de"), 2: (None, "localhost", None), 3: (None, None, None), 4: (None, None, None), 5: (None, None, None)}
    assert {r.id: r.text and r.text.split() for r in rows} == {1: ["Guten", "Tag"], 2: ["Hi"], 3: ["Bonjour"], 4: None, 5: ""}


def test_frequent_hosts_count_like_rare_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(_text(lang, i), lang) for i in range(40) for lang in WORDS], "text string, lang string")
    model = language_id.fit(docs)
    rows = [(i, _text("de" if i % 3 else "en", i, 2), "de" if i % 4 == 0 else None, "de" if i % 2 else None, ["big.de", "big.de", f"h{i % 7}", None][i % 4]) for i in range(80)]
    rows += [(100, None, "de", "de", "big.de"), (101, "", None, None, "big.de"), (102, "1 2 3", None, None, None)]
    told = language_id.with_likelihoods(spark.createDataFrame(rows, EVIDENCE), model, F.col("text")).drop("text")
    run = lambda: {r.id: (r.language, r.probability and round(r.probability, 9), r.accepted) for r in language_id.identify(told, model).collect()}
    monkeypatch.setattr(language_id, "FREQUENT", 1)  # no host has more than all pages
    rare = run()
    assert len(rare) == len(rows) and rare[101] == rare[102] == (None, None, False)
    for share in (10, 1000):  # some, and all, are frequent
        monkeypatch.setattr(language_id, "FREQUENT", share)
        assert run() == rare
