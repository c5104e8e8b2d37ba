"""The Merkle manifest against a tree built in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ridelake.llm.merkle_manifest import DOCUMENT_COLUMNS, fold, merkle_manifest, merkle_proofs, row_digest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in DOCUMENT_COLUMNS))


def _tree(leaves):
    """(root, siblings of every leaf from the bottom up)."""
    at, nodes, proofs = list(range(len(leaves))), leaves, [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place - place % 8
            proofs[leaf] += nodes[run:place] + nodes[place + 1 : run + 8]
            at[leaf] = place // 8
        nodes = [_hash(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, _leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaf for *_, leaf in sorted(groups[lang])]) for lang in order}
    root, above = _tree([trees[lang][0] for lang in order])
    found = []
    for lang, upper in zip(order, above):
        subroot, proofs = trees[lang]
        found += [(d if some else None, leaf, subroot, root, _hash(*own, *upper)) for (some, d, leaf), own in zip(sorted(groups[lang]), proofs)]
    return found


def _found(docs, levels=4):
    rows = docs.select("doc_id", "lang", row_digest(*DOCUMENT_COLUMNS).alias("leaf"))
    siblings = F.sha2(F.array_join(F.transform("proof", lambda level: level["siblings"]), ""), 256)
    proved = merkle_proofs(rows, "leaf", "lang", "doc_id", levels)
    return proved.select("row.doc_id", "leaf", "subroot", "root", siblings, fold("leaf", "proof").alias("folded")).collect()


def _rows(count):
    """Made up for the test: texts with NULLs, several scripts and repeated ids."""
    langs = ["en"] * 6 + ["de", "é", None, "En"]
    return [
        (k // 2 if k % 11 == 0 else k, None if k % 7 == 0 else f"Text {k} ñ" * (k % 4), langs[k % 10], "web" if k % 3 else None, k)
        for k in range(count)
    ]


@pytest.mark.parametrize("levels", [1, 4])
@pytest.mark.parametrize("count", [1, 9, 700])
def test_proofs_are_those_of_a_tree_in_one_piece(spark, count, levels):
    # Small blocks make the exchange run several rounds, with last subtrees that aren't full.
    docs = spark.createDataFrame(_rows(count), COLUMNS).repartition(5)
    found = _found(docs, levels)
    assert all(row["folded"] == row["root"] for row in found)
    key = lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    assert sorted((tuple(row)[:5] for row in found), key=key) == sorted(_expected(docs.collect()), key=key)


def test_a_changed_row_misses_the_root(spark):
    docs = spark.createDataFrame(_rows(50), COLUMNS)
    manifest = merkle_manifest(docs)
    changed = docs.where("lang = 'de'").withColumn("text", F.concat(F.coalesce("text", F.lit("")), F.lit(".")))
    later = changed.select("doc_id", "lang", row_digest(*DOCUMENT_COLUMNS).alias("later"))
    assert manifest.where(fold("leaf", "proof") != F.col("root")).count() == 0
    assert later.join(manifest, ["doc_id", "lang"]).where(fold("later", "proof") == F.col("root")).count() == 0


def test_equal_rows_and_empty_tables(spark):
    row = (3, "same", "en", "web", 4)
    found = _found(spark.createDataFrame([row] * 20, COLUMNS))
    assert len(found) == 20 and all(r["folded"] == r["root"] for r in found)
    assert _found(spark.createDataFrame([], COLUMNS)) == []
