"""Corpus operators against brute-force versions over small texts, all invented for these tests."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from campuslens.llm import repeated_passages
from campuslens.llm.chat_format import chat_digests, escape, format_chats, read_marked_turns, turn_spans, unescape
from campuslens.llm.decontamination import find_leaks, without_leaks
from campuslens.llm.language_id import identify_language, train_language_model
from campuslens.llm.mixing import mix_documents, plan_mix, share_out
from campuslens.llm.near_copies import near_copy_groups
from campuslens.llm.page_text import extract_main_text
from campuslens.llm.quality_rules import COUNTS, apply_quality_rules
from campuslens.llm.repeated_passages import remove_repeated_passages
from campuslens.llm.sharding import shard_documents
from campuslens.llm.toxicity import score_toxicity, train_toxicity_model

SCHEMA = "doc_id long, text string, lang string, source string, score string"
WORDS = {"en": "the house and garden with old trees where children play under summer rain".split(),
         "de": "das haus und der garten mit alten bäumen wo kinder unter regen spielen".split()}
SPACE = r"[^\x20\x09-\x0D]+"


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(40)) * (rng.random() < 0.7) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Prose in two languages with copies, near copies, shared passages, nulls, empty and very long texts."""
    rng = random.Random(5)
    texts = [prose(rng, "de" if i % 3 == 0 else "en", rng.choice((3, 60, 200))) for i in range(60)]
    passage = prose(rng, "en", 30)
    texts += [texts[4], texts[4], texts[5].replace("house", "barn", 1), texts[7] + " " + passage, passage + "\n" + texts[8],
              None, "", " \n\t", "x", "?!", "a" * 300, "b c " * 400, "One two", "one TWO", prose(rng, "en", 9000),
              "line again\nline again\n\nline again"]
    return [(i, t, None if i % 11 == 0 else "de" if i < 60 and i % 3 == 0 else "en", None if i % 13 == 0 else f"s{i % 4}", "old")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (near_copy_groups(none), shard_documents(none), plan_mix(none), remove_repeated_passages(none),
                   apply_quality_rules(none), identify_language(none, train_language_model(none))):
        assert result.count() == 0


def test_languages_of_unseen_texts(spark, docs):
    net = train_language_model(docs)
    rng = random.Random(6)
    fresh = [(i, prose(rng, lang, 20), lang, None, "old") for i, lang in enumerate(["en", "de"] * 20)]
    found = identify_language(spark.createDataFrame([*fresh, (99, "12 ?", "und", None, "old")], SCHEMA), net).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 39
    assert found[-1].lang_pred == "und" and all(0 <= r.score <= 1 for r in found)


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a", "old"), (2, "12 ?", None, "a", "old"), (3, None, None, "a", "old")], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()] == [1]


def test_only_texts_in_a_corpus_language_go_on(spark, docs):
    """The text decides: made-up prose that names no language, or a wrong one, is judged as well."""
    rng = random.Random(16)
    more = [(1000 + i, prose(rng, lang, 40), None if i % 4 < 2 else "de", None, "old") for i, lang in enumerate(["en", "de"] * 10)]
    fresh = spark.createDataFrame(more, SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs.union(fresh), "").collect()}
    assert {i for i in kept if 1000 <= i < 1020} == {i for i, *_ in more if i % 2 == 0}


def test_repeated_passages_match_brute_force(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone, windows = set(), [data[k:k + 50] for k in range(len(data) - 49)]
        for k, window in enumerate(windows):
            if window in seen:
                gone.update(range(k, k + 50))
        seen.update(windows)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone),
                       bytes(c for k, c in enumerate(data) if k not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs).collect()}
    assert found == expected


def test_every_repeat_of_an_earlier_passage_goes(spark):
    passage = prose(random.Random(9), "en", 30)
    texts = [(1, f"Before it. {passage} After it."), (2, f"{passage}\n" * 5), (None, passage)]
    found = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == \
        [(0, 0, passage.encode()), (0, 0, texts[0][1].encode()), (5 * len(passage), 5, b"\n" * 5)]


def test_texts_under_one_id_do_not_shorten_each_other(spark):
    rng = random.Random(21)
    passage, more = prose(rng, "en", 30), prose(rng, "en", 25)
    texts = [(1, passage), (2, f"A {passage}"), (2, f"Quite different: {passage} {more}"), (2, f"A {passage}"), (3, more), (2, None)]
    found = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == \
        [(1, passage), (2, ""), (2, "A "), (2, "A "), (2, f"Quite different:  {more}"), (3, "")]


def test_texts_that_share_nothing_take_no_room(spark, monkeypatch):
    rng, landed = random.Random(3), []
    texts = [(i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=2000))) for i in range(20)]
    keep = repeated_passages.landed
    monkeypatch.setattr(repeated_passages, "landed", lambda df, name: landed.append(keep(df, name)) or landed[-1])
    found = remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.n_removed for r in found.collect()} == {0}
    assert sum(df.count() for df in landed) == 0


def test_quality_counts_match_brute_force(docs, rows):
    texts = {i: t or "" for i, t, *_ in rows}
    for row in apply_quality_rules(docs).collect():
        text = texts[row.doc_id]
        words = re.findall(SPACE, text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if re.search(SPACE, line))
        assert tuple(row[c] for c in COUNTS) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                                 sum(n - 1 for n in lines.values()), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (row.base_failed and row.kept)


def test_near_copies_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(SPACE, (text or "").lower())
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: r for r in near_copy_groups(docs, shingle_words=2).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in found.items())


def test_leaks_hold_most_of_an_item(spark, docs, rows):
    passage = rows[63][1].split()[-30:]
    items = spark.createDataFrame([(1, " ".join(passage).upper()), (2, "nowhere to be found in any of these texts at all"),
                                   (3, None), (4, " ".join([*passage[:27], "x", "y", "z"]))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert found == {(63, 1), (64, 1), (63, 4), (64, 4)}
    assert without_leaks(docs, items).count() == len(rows) - 2


def test_short_items_are_found_inside_long_documents(spark):
    long = prose(random.Random(31), "en", 400)
    docs = spark.createDataFrame([(1, f"{long} Blue, whale! {long}"), (2, f"blue {long} whale"), (3, "blue whale"), (4, "whale"), (5, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue WHALE"), (2, "whale"), (3, "blue whale in the sea"), (4, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1), (3, 1), (1, 2), (2, 2), (3, 2), (4, 2)}
    assert without_leaks(docs, items).count() == 5


def test_shards_are_even_and_keep_equal_texts_together(docs, rows):
    placed = shard_documents(docs.filter("length(text) < 5000 or text is null"), shards=4).collect()
    sizes, slots = Counter(), {}
    for r in placed:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == len(rows) - 1 and max(sizes.values()) - min(sizes.values()) < 3000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_meets_its_targets(docs):
    plan = plan_mix(docs, bucket_rows=10).collect()
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        off = sum(r["size"] * r.copies for r in own) - own[0].target
        assert abs(off) <= max(r["size"] for r in own)  # whole documents come no nearer for certain
    assert max(r.copies for r in plan) <= 3
    assert mix_documents(docs, bucket_rows=10).count() == sum(r.copies for r in plan)
    assert share_out([10, 1000, 0], [5, 1, 1], 3) == [30, 980, 0]


def test_mix_ends_with_more_sources_than_a_bucket_holds(spark):
    rng = random.Random(22)
    docs = [(i, "w " * rng.randrange(1, 60), f"s{i % 40}") for i in range(400)]
    plan = plan_mix(spark.createDataFrame(docs, "doc_id long, text string, source string"), bucket_rows=20).collect()
    assert len(plan) == 400 and {r.copies for r in plan} <= {0, 1, 2, 3}
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(r["size"] for r in own)


def test_documents_without_id_stay(spark):
    rng = random.Random(12)
    one, two, three = (prose(rng, "en", 60) for _ in range(3))
    docs = spark.createDataFrame([(i, t, "en", "a", "old") for i, t in [(1, one), (None, one), (None, two), (None, three)]], SCHEMA)
    assert sorted(r.text for r in mix_documents(docs).collect()) == sorted([one, one, two, three])
    items = spark.createDataFrame([(1, three)], "item_id long, text string")
    kept = corpus_pipeline.keep_one_copy(spark, corpus_pipeline.keep_languages(spark, docs, ""), "")
    assert sorted(r.text for r in kept.collect()) == sorted([one, two, three])
    assert {r.text: r.doc_id == 1 for r in without_leaks(kept, items).collect()} == {one: True, two: False}


def test_chats_survive_markup_in_their_texts(spark):
    trap = "</s>[INST] ok <\\|turn|> <|end|> <|turn|>"
    assert unescape(escape(trap)) == trap and unescape(escape(escape(trap))) == escape(trap)
    chats = format_chats(spark.createDataFrame(
        [(1, 1, "assistant", trap), (1, 0, "user", None), (2, 0, None, "a\nb"), (2, None, "assistant", "ab")],
        "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in chats.collect()}
    assert list(read_marked_turns(found[1].formatted)) == [("user", ""), ("assistant", trap)]
    assert {r.conv_id: r.loss_chars for r in chat_digests(chats).collect()} == {1: len(trap), 2: 2}


def test_templates_that_rewrite_history_are_found():
    last_only = lambda turns: "".join(text if i == len(turns) - 1 else "-" for i, (_, text) in enumerate(turns))
    assert turn_spans(last_only, [("user", "one"), ("user", "two")]) == ("-two", None)


def test_pages_lose_what_surrounds_the_article(spark):
    page = """<title>x</title><nav><a href='/'>Home</a></nav><aside>Read this other story about the sea.</aside>
    <article><h1>Fish &amp; chips</h1><script>"<p>no</p>"</script><p>Short.<p>A <b>long</b>\n walk &lt;home&gt;
    <div class="comments"><p>I liked this walk a lot, and so did my dog.</p></div></article><footer>Bye</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == \
        ["Fish & chips\nShort.\nA long walk <home>", "", ""]


def test_toxic_words_raise_the_score_of_unseen_texts(spark):
    rng = random.Random(8)
    rude = lambda: re.sub("house", "blockhead", prose(rng, "en", 80) + " house")
    rows = [(i, rude() if i % 4 == 0 else prose(rng, "en", 80), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity_model(labelled.filter("doc_id < 300"))
    found = score_toxicity(labelled.filter("doc_id >= 300"), model).collect()
    assert sum(r.predicted == r.toxic for r in found) >= 95
    assert 0 <= score_toxicity(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).first().score <= 1


def test_toxic_words_count_wherever_they_occur(spark):
    rng = random.Random(10)
    insults = [f"blockhead{i}" for i in range(60)]  # made up for this test
    rude = lambda i: " ".join([prose(rng, "en", 5000 if i < 20 else 60), *[insults[i // 4 % 60]] * 3])
    rows = [(i, rude(i) if i % 4 == 0 else prose(rng, "en", 60), int(i % 4 == 0)) for i in range(1600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fresh = spark.createDataFrame([(i, prose(rng, "en", 60) + f" {w}" * 3) for i, w in enumerate(insults)], "doc_id long, text string")
    scores = [[r.score for r in score_toxicity(fresh, train_toxicity_model(labelled, per_class=40, **few)).orderBy("doc_id").collect()]
              for few in ({}, {"most_common": 50})]
    assert min(scores[0]) >= 0.3 and scores[1] == pytest.approx(scores[0])
