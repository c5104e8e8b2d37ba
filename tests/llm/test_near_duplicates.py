"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from ridelake.llm.near_duplicates import keep_one_of_each, near_duplicates, signatures
from ridelake.llm.words import mix


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def components(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root(i), root(j)))
                label[high] = low
    return {i: (len(s), root(i)) for i, s in sets}


def made_up_rows(seed=3):
    """Texts made up for the test: families of edited copies, odd and empty rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \t\n", "one", "One", "one two", "TWO one", "a b c d", "a b c d e", "a b c d e f"]
    for _ in range(60):
        base = [word() for _ in range(rng.choice([6, 9, 14, 40, 150, 400]))]
        if rng.random() < 0.3:
            base += passage
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.5 else base
    texts += [texts[20]] * 30
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_components_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r[0]: (r[1], r[2]) for r in near_duplicates(df).collect()}
    assert found == components(rows)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for _ in range(400):
        size = int(rng.integers(1, 300))
        a = mix(rng.integers(0, 2**62, size).astype(np.uint64))
        cut = int(size * rng.random() * 0.25)
        b = a[: size - cut]
        if 100 * len(b) < 80 * len(a):
            continue
        common = np.sort(rng.choice(a, int(size * rng.random()), replace=False))
        one, two = (signatures(np.sort(x), common) for x in (a, b))
        assert np.intersect1d(one, two).size


def test_empty_table_and_extra_columns(spark):
    schema = "doc_id long, text string, component_id string, set_id int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "x", 1), (2, "A b c d e f", "y", 2), (3, None, None, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "component_id", "set_id"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
