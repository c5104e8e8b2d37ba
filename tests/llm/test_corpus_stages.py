"""Dropping rows where ids are missing or repeated, and labels that are repeated."""

from __future__ import annotations

import base64
import random

from ridelake.llm.decontamination import drop_contaminated
from ridelake.llm.exact_dedup import drop_duplicates
from ridelake.llm.near_duplicates import keep_one_of_each
from ridelake.llm.quality import keep_quality, weigh

DOCUMENT = "doc_id long, text string, _row string"


def _kept(docs):
    return sorted(map(tuple, docs.select("text", "_row").collect()), key=str)


def test_copies_go_and_other_texts_of_their_ids_stay(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "1"), (None, "ab", "2"), (None, "other", "3"), (2, "ab", "4"), (2, "own", "5")], DOCUMENT
    )
    assert _kept(drop_duplicates(docs)) == [("a b", "1"), ("other", "3"), ("own", "5")]


def test_a_quote_does_not_take_other_texts_of_its_id_along(spark):
    benchmark = spark.createDataFrame([("i", "one two three four five")], "item_id string, text string")
    docs = spark.createDataFrame(
        [(None, "One two three four five", "1"), (None, "clean", "2"), (2, None, "3"), (2, "x one two three four five", "4")],
        DOCUMENT,
    )
    assert _kept(drop_contaminated(docs, benchmark)) == [("clean", "2"), (None, "3")]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4


def test_repeated_labels_do_not_repeat_documents(spark):
    docs = spark.createDataFrame([(n, f"some ordinary text {n}") for n in range(8)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(8)] * 2, "doc_id long, quality int, toxic int")
    assert weigh(docs, labels)[0].count() == 8


def test_one_of_each_repeated_row_stays(spark):
    # Columns have the names that the steps in between would like to use.
    columns = "doc_id long, text string, _row string, digest string, of string, kept string, hashed string"
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (None, "no id"), (None, "no id"), (None, "noid"), (3, None), (3, None), (4, "")]
    docs = spark.createDataFrame([(*row, "1", "x", "x", "x", "x") for row in rows], columns)
    left = drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, "no id"), (1, "a b"), (3, "")]


def test_near_copies_leave_other_texts_of_their_id(spark):
    long = " ".join(f"word{n}" for n in range(60))
    rows = [(1, long), (2, f"{long} more"), (2, "something else entirely"), (None, f"{long} again"), (None, "no id")]
    docs = spark.createDataFrame([(*row, "x", "x") for row in rows], "doc_id long, text string, of string, hashed string")
    assert sorted(r.text for r in keep_one_of_each(docs).collect()) == sorted(
        [long, "something else entirely", f"{long} again", "no id"]
    )


def test_noise_and_empty_texts_are_no_quality(spark):
    # Made up for the test: sentences of few words, and texts of random letters.
    chance = random.Random(3)
    words = "the river runs past old stone houses where people talk about weather and bread".split()
    good = [(n, " ".join(chance.choices(words, k=60))) for n in range(300)]
    noise = [(1000 + n, base64.b64encode(chance.randbytes(300)).decode()) for n in range(20)]
    empty = [(2000, ""), (2001, None), (2002, " \n")]
    docs = spark.createDataFrame(good + noise + empty, "doc_id long, text string")
    labels = spark.createDataFrame([(n, 1, 0) for n in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in keep_quality(docs, labels).collect()}
    assert len(kept & set(range(300))) >= 297 and max(kept) < 1000


def test_the_pipeline_takes_empty_tables(spark, scratch):
    import corpus_pipeline

    for name, columns in {
        "documents": "doc_id long, text string, lang string",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id string, text string",
    }.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).columns == ["doc_id", "lang", "token_ids"]
    rows = [(n, f"An ordinary sentence about item {n // 2} of the long list we keep", "en") for n in range(20)] + [(None, None, None)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.mode("append").parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 11
