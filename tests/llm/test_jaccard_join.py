"""Groups of similar texts against a comparison of all pairs, over texts invented for the test."""

import random
import re

import pytest

from campuslens.llm import jaccard_join
from campuslens.llm.jaccard_join import similar_texts

SCHEMA = "doc_id long, text string, component_id string"


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def by_all_pairs(texts, size, percent):
    sets = {i: shingle_set(t, size) for i, t in texts}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in range(a):
            if b in sets and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def texts():
    """Chains and stars of copies that differ in a few words, some just below the limit, with shared passages."""
    rng = random.Random(11)
    word = lambda: f"w{int(rng.expovariate(0.004))}"
    found = []
    for n in (6, 9, 14, 40, 90, 300, 1500):
        base = [word() for _ in range(n)]
        for _ in range(25):
            copy = list(base if rng.random() < 0.6 else found[-1].split() if found else base)
            for _ in range(int(rng.random() * n * 0.06) + (rng.random() < 0.3)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy = copy[:int(len(copy) * rng.uniform(0.8, 1))]
            found.append(" ".join(copy))
    passage = found[110]
    found += [f"{word()} {passage} {word()}", passage + " " + found[120], passage.upper(), passage.replace(" ", "\n"),
              None, "", " \t", "one", "One", "one two", "a " * 500, "a " * 9, " ".join(word() for _ in range(30_000))]
    order = list(range(len(found)))
    rng.shuffle(order)
    return list(zip(order, found))


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 80)])
def test_groups_equal_those_of_all_pairs(spark, texts, size, percent):
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts], SCHEMA).repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, size, percent).collect()}
    expected = by_all_pairs(texts, size, percent)
    assert found == expected
    assert len({g for _, g in expected.values()}) < len(texts) - 40


def test_rows_without_id_and_empty_tables(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(4, text, ""), (3, text, ""), (3, text, ""), (None, text, ""), (None, "other words here", "")], SCHEMA)
    found = sorted(((r.doc_id, r.component_id) for r in similar_texts(docs, 4, 85).collect()), key=str)
    assert found == [(3, 3), (3, 3), (4, 3), (None, 3), (None, None)]
    assert similar_texts(docs.limit(0)).count() == 0


def test_common_phrases_alone_do_not_make_texts_candidates(spark, monkeypatch):
    rng = random.Random(5)
    phrases = [f"p{i} q{i} r{i} s{i}" for i in range(15)]
    texts = [" ".join(rng.sample([*phrases, *(f"w{rng.random()}" for _ in range(240))], 255)) for _ in range(400)]
    texts.append(texts[7] + " end")
    steps = {}

    def recorded(df, name, write=jaccard_join.landed):
        steps[name] = write(df, name)
        return steps[name]

    monkeypatch.setattr(jaccard_join, "landed", recorded)
    found = similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 7 if i == 400 else i for i in range(401)}
    assert {r.id for r in steps["open-ids"].collect()} == {7, 400}
