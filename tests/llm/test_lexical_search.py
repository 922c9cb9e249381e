"""Ranked search against a plain scan that scores every text, over texts invented for the test."""

import math
import random
import re
from collections import Counter

from campuslens.llm import lexical_search
from campuslens.llm.lexical_search import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def by_scan(docs, items, top):
    bags = [(i, terms(t), sum(terms(t).values())) for i, t in docs if terms(t)]
    n_docs, n_terms = len(bags), sum(n for *_, n in bags)
    holders = Counter(t for _, bag, _ in bags for t in bag)
    rows = []
    for item, text in items:
        scores = []
        for doc, bag, n in bags:
            m = 25 + 75 * n * n_docs // n_terms
            scores.append((-sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                                * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, k in terms(text).items()), doc is None, doc))
        rows += [(item, rank + 1, doc, -s) for rank, (s, _, doc) in enumerate(sorted(x for x in scores if x[0])[:top])]
    return rows


def made_up(rng, n_docs):
    words = ["the", "Of", "a", *(f"w{i}" for i in range(80)), "Élan", "straße", "naïve"]
    prose = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, prose(rng.choice((3, 40, 150)))) for i in range(n_docs)]
    docs += [(n_docs, None), (n_docs + 1, ""), (n_docs + 2, "?! -"), (n_docs + 3, prose(20_000)), (None, docs[5][1]), *docs[:9]]
    return docs, [(1, docs[7][1]), (2, prose(12)), (3, "THE the the"), (4, None), (None, "w1-w2/w3"), (6, "élan"), (7, "unknown")]


def test_search_equals_a_plain_scan(spark, monkeypatch):
    docs, items = made_up(random.Random(3), 700)
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items, "item_id int, text string")
    order = lambda rows: sorted(map(tuple, rows), key=str)
    expected = order(by_scan(docs, items, 5))
    assert order(ranked_search(table, asked, top=5).collect()) == expected
    monkeypatch.setattr(lexical_search, "CELLS", 40)
    assert order(ranked_search(table, asked, top=5).collect()) == expected


def test_nothing_to_search_gives_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text"), (2, "?")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
    assert ranked_search(docs, items.filter("item_id = 2")).count() == 0
    assert ranked_search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
