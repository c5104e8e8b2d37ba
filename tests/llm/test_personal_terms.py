"""Words that give away a protected entity, against counts over whole documents."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

from ridelake.llm.personal_data import find_personal_data, personal_data, sanitize_documents, term_counts

# Made up for the tests: people, addresses and the words they are known by.
PEOPLE = {"ada@example.org": "Œuvre", "bob@example.org": "tuba 李", "198.51.100.7": "router"}


def _texts(count):
    chance = random.Random(11)
    plain = "we met them at the market and talked for an hour about bread".split()
    texts = []
    for _ in range(count):
        entity, secret = chance.choice(list(PEOPLE.items()))
        words = chance.choices(plain, k=40)
        words.insert(chance.randrange(40), secret if chance.random() < 0.8 else "nothing")
        words.insert(chance.randrange(40), entity if chance.random() < 0.7 else "nobody")
        texts.append(" ".join(words))
    return texts + texts[:5] + [None, "", "ada@example.org"]


def _expected(texts):
    texts = [t or "" for t in texts]
    word = lambda t: [(m.start(), m.end(), m[0].lower()) for m in re.finditer(r"(?:[0-9A-Za-z]|[^\x00-\x7F])+", t)]
    free = lambda t: [w for w in word(t) if not any(a < w[1] and w[0] < b for a, _, b in personal_data(t))]
    held, together, different = defaultdict(int), defaultdict(int), defaultdict(set)
    for t in texts:
        for term in {w for *_, w in word(t)}:
            held[term] += 1
        for entity in {t[a:b] for a, _, b in personal_data(t)}:
            for term in {w for *_, w in free(t)}:
                together[entity, term] += 1
                different[entity, term].add(t)
    reveals = {k for k, n in together.items() if len(different[k]) >= 3 and 2 * n >= held[k[1]]}
    found = []
    for t in texts:
        named = {t[a:b] for a, _, b in personal_data(t)}
        terms = {(a, 4, b) for a, b, w in free(t) if any((e, w) in reveals for e in named)}
        found.append(sorted([*personal_data(t), *terms]))
    return found


def test_terms_are_those_of_whole_documents(spark):
    texts = _texts(120)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: [tuple(s) for s in r.found] for r in find_personal_data(docs).collect()}
    expected = _expected(texts)
    assert [found[n] for n in range(len(texts))] == expected
    assert any(kind == 4 for spans in expected for _, kind, _ in spans)
    clean = {r.doc_id: r.text for r in sanitize_documents(docs.withColumnRenamed("text", "found"), text="found").withColumnRenamed("found", "text").collect()}
    assert not any("@" in text for text in clean.values()) and clean[len(texts) - 1] == "[email]"
    for number, text in enumerate(texts):
        if "tuba" in (text or "") and "bob@" in text:
            assert "tuba" not in clean[number] and "[term]" in clean[number]


def test_texts_of_very_many_entities_take_seconds(spark):
    text = " ".join(f"user{n}@example.org logged in" for n in range(100_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    assert find_personal_data(docs).selectExpr("size(found)").first()[0] == 100_000
    assert time.monotonic() - began < 60


def test_empty_tables_stay_empty(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(nothing).collect() == [] == sanitize_documents(nothing).collect()


def test_words_are_summed_over_all_texts(spark):
    texts = ["bread and Bread", "bread", None, "tuba", ""] * 40
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    assert sorted(r.documents for r in term_counts(docs).collect()) == [40, 40, 80]
