"""Language model, quality, language and repeated passages on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.llm import language_id
from ridelake.llm.language_id import identify_held_out
from ridelake.llm.language_model import PRIOR, score_texts
from ridelake.llm.quality import keep_quality
from ridelake.llm.repeated_passages import PASSAGE_WORDS, repeated_passages


def texts_of(rng, letters, count, size):
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 7)))
    return [" ".join(word() for _ in range(rng.randint(1, size))) for _ in range(count)]


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "A a\ta", *texts_of(rng, "abB", 60, 40)]
    rows = [(i, t, i % 3 == 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score boolean").repartition(4)
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("score")).collect()}

    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), 0] for i, t, _ in rows}
    train = [tokens[i] for i, _, held in rows if not held]
    single = Counter(w for t in train for w in t)
    arcs = Counter(p for t in train for p in zip([1, *t], t))
    visits = single + Counter({1: len(train)})
    total, unseen = single.total(), sum(n == 1 for n in arcs.values()) / arcs.total()
    assert len(found) == len(rows)
    for i, _, held in rows:
        base = score = 0.0
        for state, token in zip([1, *tokens[i]], tokens[i]):
            p = (single[token] + 0.5) / (total + 0.5 * (len(single) + 1))
            n = visits[state]
            failure = (PRIOR + unseen * n) / (PRIOR + n)
            base += math.log10(p)
            score += math.log10((1 - failure) * arcs[state, token] / max(n, 1) + failure * p)
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held, len(tokens[i]), total)
        assert row["n_known"] == sum(t in single for t in tokens[i])
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score)


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(6)
    passage = texts_of(rng, "abcdeé", 1, 1)[0] + " " + " ".join(texts_of(rng, "abcdeé", 60, 1))
    clean = texts_of(rng, "abcdeé", 40, 200)
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [(100 + i, f"{t} {passage} {t[::-1]}") for i, t in enumerate(texts_of(rng, "abcdeé", 8, 60))]
    rows += [(200, None), (201, ""), (202, "short"), (203, "short")]
    found = {r["doc_id"]: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert sorted(found) == list(range(100, 108))
    texts = dict(rows)
    for i, row in found.items():
        (span,) = row["spans"]
        assert texts[i][span["start"] : span["end"]] in passage + " "
        assert row["removed"] == (0 if i == 100 else span["end"] - span["start"])
        assert len(row["text"]) == len(texts[i]) - row["removed"]


def test_common_phrases_in_a_new_order_are_no_repeat(spark):
    rng = random.Random(7)
    phrases = ["".join(rng.choices("abcdefghijklmnop ", k=50)) for _ in range(8)]
    seen, texts = set(), []
    while len(texts) < 60:  # two phrases often stand side by side, three never do twice
        order = rng.choices(range(8), k=5)
        threes = set(zip(order, order[1:], order[2:]))
        if len(threes) == 3 and not threes & seen:
            seen |= threes
            texts.append("".join(phrases[k] for k in order))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert repeated_passages(docs).count() == 0


def repeated_by_brute_force(texts, size):
    """Per id: spans of words that stand in ``size`` words which another text has too, and the text without later ones."""
    words = {i: list(re.finditer(r"[^\x20\x09-\x0D]+", t)) for i, t in texts.items()}
    windows = {i: [tuple(w.group() for w in ws[k : k + size]) for k in range(len(ws) - size + 1)] for i, ws in words.items()}
    holders = {}
    for i, found in windows.items():
        for window in found:
            holders.setdefault(window, set()).add(i)
    out = {}
    for i, found in windows.items():
        shared, later = set(), set()
        for k, window in enumerate(found):
            if len(holders[window]) > 1:
                shared |= set(range(k, k + size))
                later |= set(range(k, k + size)) if min(holders[window]) < i else set()
        spans, cut = ([(words[i][k].start(), words[i][last_of(k, marked)].end()) for k in sorted(marked) if k - 1 not in marked] for marked in (shared, later))
        if spans:
            out[i] = spans, "".join(c for at, c in enumerate(texts[i]) if not any(a <= at < b for a, b in cut))
    return out


def last_of(k, marked):
    while k + 1 in marked:
        k += 1
    return k


def test_repeated_passages_are_exact_to_the_word(spark):
    rng = random.Random(13)
    words = lambda n: "".join("".join(rng.choices("abcdeé", k=rng.randint(2, 8))) + rng.choice(["  ", " ", "\n"]) for _ in range(n))
    passages = [words(n) for n in (PASSAGE_WORDS - 1, 40, 51, 60, 300)]
    texts = {i: words(rng.randint(1, 150)) + "".join(rng.choice([*passages, words(30)]) + words(rng.randint(0, 9)) for _ in range(i % 4)) for i in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: ([tuple(s) for s in r["spans"]], r["text"]) for r in repeated_passages(docs).collect()}
    assert found == repeated_by_brute_force(texts, PASSAGE_WORDS)


def test_repeats_without_white_space(spark):
    # Made up like encoded data: no white space at all.
    rng = random.Random(14)
    letters = lambda n: "".join(rng.choices("abcdefghABCDEFGH0123456789+/", k=n))
    passage = letters(3000)
    rows = [(1, letters(900) + passage + letters(70)), (2, letters(40) + passage), (3, letters(4000)), (4, " " * 5000), (5, " " * 5000)]
    found = {r["doc_id"]: r for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sorted(found) == [1, 2] and found[1]["removed"] == 0 and found[2]["removed"] > 2800
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(nothing).count() == 0


def test_common_phrases_of_words_in_a_new_order_are_no_repeat(spark):
    rng = random.Random(15)
    phrases = [" ".join("".join(rng.choices("abcdefgh", k=7)) for _ in range(9)) for _ in range(8)]
    orders = [(a, b, c) for a in range(8) for b in range(8) for c in range(8) if len({a, b, c}) == 3]
    seen, texts = set(), []
    for order in rng.sample(orders, len(orders)):  # two phrases side by side have 18 words
        near = {(order[0], order[1]), (order[1], order[2])}
        if len(texts) < 15 and not near & seen:
            seen |= near
            texts.append(" ".join(phrases[k] for k in order))
    assert len(texts) == 15
    assert repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 0


def test_quality_keeps_good_texts(spark):
    rng = random.Random(8)
    vocabularies = texts_of(rng, "abcde", 1, 1)[0], texts_of(rng, "vwxyz", 1, 1)[0]
    vocabularies = [[v + a for a in texts_of(rng, "abcdevwxyz", 30, 1)] for v in vocabularies]
    good, bad = ([" ".join(rng.choices(v, k=40)) for _ in range(n)] for v, n in zip(vocabularies, (300, 60)))
    rows = [(i, t, None) for i, t in enumerate([*good, *bad, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string")
    labels = [(i, int(i < 300), 0) for i in range(0, 360, 2)] + [(1, None, None), (9999, 1, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = keep_quality(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & set(range(300))) >= 290 and len(ids & set(range(300, 360))) <= 3
    assert keep_quality(docs, labels.limit(0)).count() == len(rows)
    assert keep_quality(docs.limit(0), labels).count() == 0


def test_few_toxic_words_are_found_in_a_rare_language(spark):
    # Words made up from the syllables of ordinary text stand for the toxic ones.
    rng = random.Random(12)
    rows, labels, toxic = [], [], set()
    for letters, count in (("abcdefgh", 1500), ("stuvwxyz", 300)):
        syllables = [a + b for a in letters[:4] for b in letters[4:]]
        word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 6)))
        insults = ["".join(rng.choices(syllables, k=3)) for _ in range(5)]
        for _ in range(count):
            i, words = len(rows), [word() for _ in range(rng.randint(200, 500))]
            bad = rng.random() < 0.15
            for _ in range(4 * bad):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
            rows.append((i, " ".join(words)))
            labels.append((i, 1, int(bad)))
            toxic |= {i} if bad else set()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = {r["doc_id"] for r in keep_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    rare = {i for i in toxic if i >= 1500}
    assert len(kept & rare) <= 0.1 * len(rare)
    assert len(kept - toxic) >= 0.95 * (len(rows) - len(toxic))


def test_held_out_languages(spark):
    rng = random.Random(9)
    rows = [(i, t, name) for i, (t, name) in enumerate(
        (t, name) for name, letters in (("x", "abcde"), ("y", "cdefg"), ("z", "éßñde")) for t in texts_of(rng, letters, 80, 30)
    )]
    rows += [(900, None, "x"), (901, "12 !", "y"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in identify_held_out(docs, F.col("doc_id") % 4 == 0).collect()}
    assert all(found[i]["lang_pred"] == "und" for i in (900, 901, 902))
    held = [found[i]["lang_pred"] == name for i, _, name in rows if i % 4 == 0 and i < 900]
    assert sum(held) >= 0.9 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = identify_held_out(docs, F.lit(True)).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_a_rare_language_is_learned_from_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LABELLED", 100)
    rng = random.Random(10)
    rows = [(t, name) for name, letters, n in (("x", "abcde", 3000), ("y", "fghij", 3000), ("z", "klmno", 6)) for t in texts_of(rng, letters, n, 30)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    new = [(i, t, None) for i, t in enumerate(texts_of(rng, "klmno", 20, 30), len(rows))]
    docs = docs.union(spark.createDataFrame(new, docs.schema))
    found = identify_held_out(docs, F.col("lang").isNull()).where("held_out").collect()
    assert len(found) == 20 and sum(r["lang_pred"] == "z" for r in found) >= 18
