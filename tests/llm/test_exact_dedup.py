"""Exact duplicates against their DuckDB statement, and on odd rows."""

from __future__ import annotations

import duckdb
import pytest

from ridelake.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_duplicates,
    duplicate_groups,
    exact_dedup_report,
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_its_statement(spark, data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{folder}/documents.parquet'")
    found = exact_dedup_report(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def test_longest_text_then_smallest_id_stays(spark):
    rows = [(5, "a b"), (4, "a  b"), (3, "ab"), (-9, "a\t\nb"), (2, None), (1, ""), (7, "A b"), (8, "a b")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, content string")
    found = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in duplicate_groups(df).collect()}
    group = (-9, 4)
    assert found == {5: group, 4: group, 3: group, -9: group, 2: (1, 2), 1: (1, 2), 7: (7, 1), 8: (8, 1)}
    kept = drop_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [-9, 1, 7, 8]


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    found = duplicate_groups(spark.createDataFrame([(None, "a"), (None, "a"), (3, "a")], schema))
    assert sorted(r["kept"] for r in found.collect()) == [False, False, True]
