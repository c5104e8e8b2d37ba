"""Exact duplicates: texts that are equal once white space is deleted.

Copies are first merged where they are read (the map-side part of the
aggregation), then per salted digest group, and last across the salts.  Each
step groups by the digest and the full text, so two texts are merged only if
they are equal in full.  A text that makes up a third of all rows therefore
reaches the last step as a few rows.  The result goes back to the rows by digest
and a share of the ids, so the rows of one text are spread over several tasks.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.columns import unused

SALTS = 16
#: Shares that the ids of one text are dealt into; at most 63, the bits of a mask.
SHARES = 32

# Rank of a copy as one number, which hash aggregation can update in place:
# longest text first, then the smallest id.
_SPAN = "cast('18446744073709551616' as decimal(20,0))"
_SHIFT = "cast('9223372036854775808' as decimal(20,0))"
_RANK = (
    f"cast(2147483647 - n_chars as decimal(10,0)) * {_SPAN}"
    f" + (cast(doc_id as decimal(20,0)) + {_SHIFT})"
)
_RANKED_ID = f"cast(best % {_SPAN} - {_SHIFT} as bigint)"


def _without_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the id that stays, group size, kept, digest.

    Texts are equal when they are identical without white space
    (``[\\x20\\x09-\\x0D]``); NULL counts as empty.  Of equal texts the one with
    the most code points stays, then the smallest id.  Rows that repeat an id
    together with its text are all marked kept, and each counts in
    ``group_size``; a NULL id never stays unless its whole group has none.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.length(plain).alias("n_chars"),
        _without_space(plain).alias("content"),
    ).withColumns(
        {"text_sha256": F.sha2("content", 256), "share": F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")}
    )
    local = rows.withColumns(
        {
            "best": F.expr(_RANK),
            "shares": F.expr("shiftleft(1L, share)"),
            "salt": F.spark_partition_id() % F.lit(SALTS),
        }
    )
    merged = (F.min("best").alias("best"), F.bit_or("shares").alias("shares"))
    salted = local.groupBy("text_sha256", "content", "salt").agg(
        *merged, F.count(F.lit(1)).alias("group_size")
    )
    whole = (
        salted.repartition("text_sha256")
        .groupBy("text_sha256", "content")
        .agg(*merged, F.sum("group_size").alias("group_size"))
    )
    # Past this point the digest stands for the text, which holds while no
    # digest has two texts.
    groups = whole.groupBy("text_sha256").agg(
        *merged,
        F.sum("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("texts"),
    )
    groups = groups.select(
        "text_sha256",
        F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share a SHA-256 digest")))
        .otherwise(F.expr(_RANKED_ID))
        .cast("long")
        .alias("keep_id"),
        "group_size",
        # One row for each share that holds a copy.
        F.explode(F.expr(f"filter(sequence(0, {SHARES - 1}), s -> getbit(shares, s) = 1)")).alias("share"),
    )
    return (
        rows.select("doc_id", "text_sha256", "share")
        .join(groups, ["text_sha256", "share"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per group of equal texts, with all their columns.

    Rows are told apart by id and text, so a copy does not take another text of
    the same (or no) id along.  Of rows that repeat an id together with its text,
    the one with the longest text stays, and of equal ones any.
    """
    digest, of, known, kept = (unused(docs, name) for name in ("digest", "of", "known", "kept"))
    groups = duplicate_groups(docs, id_column, text).select(
        F.col("doc_id").alias(of), F.col("text_sha256").alias(known), F.col("kept").alias(kept)
    ).checkpoint()
    rows = docs.withColumn(digest, F.sha2(_without_space(F.coalesce(F.col(text), F.lit(""))), 256))
    same = F.col(id_column).eqNullSafe(F.col(of)) & (F.col(digest) == F.col(known))
    left = rows.join(groups.where(~F.col(kept)), same, "left_anti")
    counts = groups.where(F.col(kept)).groupBy(of, known).agg(F.count(F.lit(1)).alias(kept))
    repeated = counts.where(F.col(kept) > 1).checkpoint()
    if not repeated.isEmpty():
        # Spark drops the later ones where they are read, however many there are.
        place = unused(rows, "place")
        copies = Window.partitionBy(id_column, digest).orderBy(F.length(text).desc_nulls_last())
        once = left.join(repeated, same, "left_semi").withColumn(place, F.row_number().over(copies)).where(F.col(place) == 1)
        left = left.join(repeated, same, "left_anti").unionByName(once.drop(place))
    return left.drop(digest)


def exact_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate groups of the whole ``documents`` table."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))


#: The same result in DuckDB.
EXACT_DUPLICATES_SQL = r"""
WITH rows AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS content
    FROM documents
), ranked AS (
    SELECT doc_id, content,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size
    FROM rows
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM ranked
"""
