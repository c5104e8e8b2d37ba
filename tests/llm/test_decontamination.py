"""Quoted benchmark windows against a word-by-word search."""

from __future__ import annotations

import random
import re

from ridelake.llm import decontamination
from ridelake.llm.decontamination import drop_contaminated, mark_quotes


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, window=13):
    out = {}
    for doc, text in docs:
        own, hit, quoted = words(text), set(), set()
        for item, question in items:
            other = words(question)
            size = min(window, len(other))
            for i in range(len(other) - size + 1 if other else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == other[i : i + size]:
                        hit.update(range(j, j + size))
                        quoted.add(str(item))
        out[doc] = (len(own), len(hit), sorted(quoted))
    return out


def test_marks_equal_a_plain_search(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Zeit", "été", "a1", "x", "long", "tail", "niño"])
    items = [(i, " ".join(word() for _ in range(rng.choice([2, 5, 13, 14, 30])))) for i in range(12)]
    items += [(98, None), (99, " .,! "), (3, items[4][1])]  # no words, a repeated id
    docs = [(1, None), (2, ""), (3, "?!"), (4, items[0][1].upper()), (5, items[4][1])]
    for i in range(6, 80):
        parts = [word() for _ in range(rng.randint(0, 80))]
        parts.insert(rng.randint(0, len(parts)), rng.choice(items)[1] or "")
        docs.append((i, rng.choice([" ", ", "]).join(parts)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1000, 4):
        found = mark_quotes(frame, benchmark, items_per_block=block).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected(docs, items)


def test_long_items_are_looked_up_in_several_blocks(spark, monkeypatch):
    rng = random.Random(21)
    text = lambda n: " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(n))
    items = [(f"i{k}", text(rng.choice([3, 40, 300]))) for k in range(12)] + [("none", None)]
    docs = [(k, f"{text(20)} {items[k % 12][1][-120:]} {text(5)} {items[k % 7][1][:90]}") for k in range(30)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = sorted(map(tuple, mark_quotes(docs, benchmark).collect()), key=str)
    assert any(len(row[3]) > 1 for row in whole)
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 2500)
    assert len(list(decontamination._item_blocks(benchmark, 100))) > 2
    assert sorted(map(tuple, mark_quotes(docs, benchmark).collect()), key=str) == whole


def test_empty_benchmark_and_clashing_columns(spark):
    schema = "doc_id long, text string, items string, n_hit int"
    docs = spark.createDataFrame([(1, "a b c", None, 1), (2, None, "x", 2)], schema)
    none = spark.createDataFrame([], "item_id long, text string")
    assert sorted(map(tuple, mark_quotes(docs, none).collect())) == [(1, 3, 0, []), (2, 0, 0, [])]
    one = spark.createDataFrame([(7, "B c")], "item_id int, text string")
    assert [tuple(r) for r in drop_contaminated(docs, one).collect()] == [(2, None, "x", 2)]
    assert mark_quotes(docs.limit(0), one).count() == 0
