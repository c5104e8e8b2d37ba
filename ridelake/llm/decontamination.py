"""Benchmark decontamination: documents that quote items of a benchmark.

Every item is cut into windows of consecutive words.  A window can only occur
where all its shingles occur, so one shingle is enough to look for: the one
that is rarest in the corpus.  Looking up these prefix shingles in a text gives
candidate places; the shingle's position in its window tells where the window
would begin and end, which must lie inside the text, and a comparison of the
whole window settles it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.columns import unused
from ridelake.llm.words import ALPHANUMERIC, Texts, shingle_hashes, split_words, text_slices

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Items whose windows are looked up in one pass over the documents.
ITEMS_PER_BLOCK = 200_000
#: Characters after which a block ends, so that its windows take about 100 MB at most.
BLOCK_CHARACTERS = 4 << 20


class WindowIndex:
    """Windows of some benchmark items, found by their rarest shingle.

    Windows are grouped by length, since items shorter than a window are
    windows of their own length.
    """

    def __init__(self, items: pa.Table, window: int = WINDOW_WORDS) -> None:
        self.items = np.array(items["item_id"].to_pylist() + [None], dtype=object)[:-1]
        groups: dict[int, list[tuple[int, np.ndarray]]] = {}
        for texts in text_slices(items["text"]):
            words = split_words(texts, ALPHANUMERIC)
            for row in range(len(texts)):
                own = words.hash[words.bounds[row] : words.bounds[row + 1]]
                if len(own):
                    groups.setdefault(min(window, len(own)), []).append((texts.first + row, own))
        # Per window length: each window's words and its item.
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, found in groups.items():
            rows = [np.lib.stride_tricks.sliding_window_view(own, length) for _, own in found]
            owner = np.repeat([item for item, _ in found], [len(r) for r in rows])
            self.windows[length] = np.concatenate(rows), owner
        self.anchors: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def shingles(self) -> dict[int, np.ndarray]:
        """Sorted distinct shingles of the windows, by shingle length."""
        found: dict[int, list[np.ndarray]] = {}
        for length, (rows, _) in self.windows.items():
            size = min(SHINGLE_WORDS, length)
            found.setdefault(size, []).append(_window_shingles(rows, size).ravel())
        return {size: np.unique(np.concatenate(x)) for size, x in found.items()}

    def order_by_rarity(self, counts: dict[int, np.ndarray]) -> None:
        """Choose each window's rarest shingle, given counts aligned with :meth:`shingles`."""
        known = self.shingles()
        for length, (rows, _) in self.windows.items():
            size = min(SHINGLE_WORDS, length)
            shingles = _window_shingles(rows, size)
            rank = counts[size][np.searchsorted(known[size], shingles)]
            place = rank.argmin(axis=1)
            anchor = shingles[np.arange(len(rows)), place]
            order = np.argsort(anchor, kind="stable")
            self.anchors[length] = anchor[order], place[order], order

    def occurrences(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """(start words, items, window length) of the windows that occur in one text."""
        cache: dict[int, np.ndarray] = {}
        for length, (anchors, places, order) in self.anchors.items():
            size = min(SHINGLE_WORDS, length)
            if len(words) < length:
                continue
            if size not in cache:
                cache[size] = shingle_hashes(words, size)
            text = cache[size]
            low = np.searchsorted(anchors, text, "left")
            hit = np.flatnonzero(anchors[np.minimum(low, len(anchors) - 1)] == text)
            if not len(hit):
                continue
            many = np.searchsorted(anchors, text[hit], "right") - low[hit]
            entry = np.repeat(low[hit] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            begin = np.repeat(hit, many) - places[entry]
            inside = (begin >= 0) & (begin + length <= len(words))
            begin, window = begin[inside], order[entry[inside]]
            rows, owner = self.windows[length]
            same = np.ones(len(begin), dtype=bool)
            for k in range(length):
                same &= words[begin + k] == rows[window, k]
            yield begin[same], owner[window[same]], length


def _window_shingles(rows: np.ndarray, size: int) -> np.ndarray:
    """Shingles of windows given as a matrix of word hashes, one row per window."""
    count = rows.shape[1] - size + 1
    # One long sequence has the shingles of all rows; those across two rows are left out.
    found = np.append(shingle_hashes(rows.ravel(), size), np.zeros(size - 1, np.uint64))
    return found.reshape(rows.shape)[:, :count]


def _item_blocks(benchmark: DataFrame, size: int) -> Iterator[tuple[pa.Table, bool]]:
    """The benchmark in blocks of at most ``size`` items, and whether a block is the last.

    A block also ends once its texts reach BLOCK_CHARACTERS.  Blocks are fetched
    one after another; an empty benchmark is one empty block.
    """
    rows: list = []
    characters = 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if len(rows) == size or characters >= BLOCK_CHARACTERS:
            yield _item_table(rows), False
            rows, characters = [], 0
        rows.append(row)
        characters += len(row["text"] or "")
    yield _item_table(rows), True


def _item_table(rows: list) -> pa.Table:
    return pa.table(
        {
            "item_id": pa.array([r[0] for r in rows], pa.string()),
            "text": pa.array([r[1] for r in rows], pa.string()),
        }
    )


def _shingle_counts(texts: DataFrame, index: WindowIndex) -> dict[int, np.ndarray]:
    """How often each benchmark shingle occurs in the whole corpus."""
    known = index.shingles()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(x), np.int64) for size, x in known.items()}
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = split_words(part, ALPHANUMERIC).hash
                for size, shingles in known.items():
                    # Runs across two texts are counted too; they only shift the order.
                    found = shingle_hashes(words, size)
                    at = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
                    totals[size] += np.bincount(at[shingles[at] == found], minlength=len(shingles))
        for size, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), size)), pa.array(at), pa.array(total[at])],
                ["size", "place", "total"],
            )

    counted = texts.select("text").mapInArrow(count, "size long, place long, total long")
    counts = {size: np.zeros(len(x), np.int64) for size, x in known.items()}
    # At most one row per shingle of the block.
    for size, place, total in counted.groupBy("size", "place").agg(F.sum("total")).collect():
        counts[size][place] = total
    return counts


def mark_quotes(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Per document: id, ``n_words``, ``n_hit`` (words inside a quoted window) and ``items``.

    Words are runs of digits, letters and non-ASCII characters, A-Z
    lower-cased.  ``items`` lists the ids of the quoted items as sorted
    strings, each once; an item without text has no windows, and one without an
    id marks words but is not listed.  A benchmark
    larger than ``items_per_block`` is looked up block by block in the same
    scan, so a task holds one block per step however large the benchmark is.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    marked = rows.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "n_hit": F.lit(0).cast("long"),
            "hits": F.lit(None).cast("binary"),
            "items": F.array().cast("array<string>"),
        }
    )
    for block, last in _item_blocks(benchmark, items_per_block):
        index = WindowIndex(block, window)
        if index.windows:
            index.order_by_rarity(_shingle_counts(rows, index))
        shared = spark.sparkContext.broadcast(index)

        def mark(batches, shared=shared, last=last):
            for batch in batches:
                yield _mark(batch, shared.value, last)

        marked = marked.mapInArrow(mark, marked.schema)
    return marked.select("doc_id", "n_words", "n_hit", "items")


def _mark(batch: pa.RecordBatch, index: WindowIndex, last: bool) -> pa.RecordBatch:
    """Add one block's hits to a batch of documents; the last block drops the texts."""
    earlier, known = batch.column("hits"), batch.column("items")
    n_words, n_hit, hits, items = [], [], [], []
    for texts in text_slices(batch.column("text")):
        words = split_words(texts, ALPHANUMERIC)
        for row in range(len(texts)):
            own = words.hash[words.bounds[row] : words.bounds[row + 1]]
            packed, found = earlier[texts.first + row].as_py(), set()
            edges = np.zeros(len(own) + 1, np.int64)
            for begin, item, length in index.occurrences(own):
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + length, -1)
                found.update(x for x in index.items[np.unique(item)] if x is not None)
            hit = np.cumsum(edges)[:-1] > 0
            if packed:
                hit |= np.unpackbits(np.frombuffer(packed, np.uint8), count=len(own)).astype(bool)
            total = int(hit.sum())
            n_words.append(len(own))
            n_hit.append(total)
            hits.append(np.packbits(hit).tobytes() if total and not last else None)
            items.append(sorted(found | set(known[texts.first + row].as_py())) if total else [])
    text = pa.nulls(len(batch), pa.string()) if last else batch.column("text")
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            text,
            pa.array(n_words, pa.int64()),
            pa.array(n_hit, pa.int64()),
            pa.array(hits, pa.binary()),
            pa.array(items, pa.list_(pa.string())),
        ],
        ["doc_id", "text", "n_words", "n_hit", "hits", "items"],
    )


def is_contaminated() -> Column:
    """Whether a marked document quotes the benchmark with at least 5% of its words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.

    Rows are told apart by id and text, so ids may be missing or repeated.
    """
    found = unused(docs, "found")
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text"))
    marked = mark_quotes(docs.select(row.alias("id"), F.col(text).alias("text")), benchmark, "id", "text")
    dropped = marked.where(is_contaminated()).select(F.col("doc_id").alias(found))
    return docs.join(dropped, row.eqNullSafe(F.col(found)), "left_anti")


def decontamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted benchmark items of every document in the ``documents`` table."""
    marked = mark_quotes(
        spark.read.parquet(f"{folder}/documents.parquet"),
        spark.read.parquet(f"{folder}/benchmark.parquet"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
