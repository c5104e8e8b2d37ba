"""Passages that several documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text and ends a chunk wherever its top
bits are zero.  The cut depends only on the last 32 bytes, so an insertion moves
no cut but those next to it, and a copied passage has the same chunks wherever it
stands.  Short runs of chunks are compared by digest over the whole corpus.  They
show where passages may repeat, but not where these begin and end, and common
phrases in a new order share them too.  Around shared runs, every stretch of
PASSAGE_WORDS words is therefore compared in the same way.  Shared stretches that
overlap or touch make up one repeated passage, exact to the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.corpus_counts import (
    Keys,
    count_keys,
    pack_rows,
    read_answers,
    unpack,
    with_answers,
)
from ridelake.llm.words import NOT_SPACE, Texts, mix, powers, shingle_hashes, text_slices

#: A cut is made at one byte in 2 ** CUT_BITS on average.
CUT_BITS = 4
#: Bytes that decide on a cut.
CUT_WINDOW = 32
#: Shortest run of chunks that is compared, in bytes.
RUN_BYTES = 64
#: How far a passage may reach beyond its shared runs, in bytes: the window of the
#: first cut, and a chunk ten times as long as usual.
REACH_BYTES = 192
#: Shortest repeated passage, in words.
PASSAGE_WORDS = 20

_GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, 256, dtype=np.uint32)


def _cuts(texts: Texts) -> np.ndarray:
    """Places inside the texts where a chunk ends and the next one starts."""
    gear = _GEAR[texts.data]
    for step in (1, 2, 4, 8, 16):  # sums of 2, 4, ... 32 bytes, older ones shifted further
        older = gear[:-step] << np.uint32(step)
        gear[step:] += older
    cut = np.flatnonzero(gear >> np.uint32(32 - CUT_BITS) == 0) + 1
    # No cut in a text's first bytes, where the hash still holds the text before it,
    # nor inside a character.
    into = cut - texts.offsets[np.searchsorted(texts.offsets, cut, "right") - 1]
    return cut[(into >= CUT_WINDOW) & (texts.data[np.minimum(cut, len(texts.data) - 1)] & 0xC0 != 0x80)]


def _digests(data: np.ndarray, starts: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """Digests of the pieces of ``data`` from each start to the next; only ``counted`` bytes matter."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, length)
    codes = mix(data[starts[0] :].astype(np.uint64) + np.uint64(1)) * powers(int(length.max()))[place]
    if counted is not None:
        codes *= counted[starts[0] :]
    return mix(np.add.reduceat(codes, starts - starts[0]))


def _runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunk starts with a last entry for the end; first chunk, end and digest of each run.

    A run is the shortest one of at least RUN_BYTES from its first chunk.
    """
    starts = np.unique(np.concatenate([texts.offsets, _cuts(texts)]))
    chunks = _digests(texts.data, starts[:-1])
    ends_row = np.searchsorted(starts, texts.offsets)
    begin = np.arange(len(starts) - 1)
    end = np.searchsorted(starts, starts[:-1] + RUN_BYTES)
    inside = end <= ends_row[np.searchsorted(ends_row, begin, "right")]
    begin, end = begin[inside], end[inside]
    length = end - begin
    longest = int(length.max(initial=0))
    digests, factors, open_runs = length.astype(np.uint64), powers(longest + 2), np.arange(len(begin))
    for k in range(longest):
        open_runs = open_runs[length[open_runs] > k]
        digests[open_runs] += chunks[begin[open_runs] + k] * factors[k + 1]
    return starts, begin, end, mix(digests)


def _holders(digests: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct digests, how many owners hold each, and the smallest of these."""
    order = np.lexsort((owners, digests))
    digests, owners = digests[order], owners[order]
    new = np.ones(len(digests), dtype=bool)
    new[1:] = (digests[1:] != digests[:-1]) | (owners[1:] != owners[:-1])
    digests, owners = digests[new], owners[new]
    keys, first, counts = np.unique(digests, return_index=True, return_counts=True)
    return keys, counts, owners[first]


def _run_keys(rows: pa.Table) -> list[Keys]:
    """The runs of chunks of a pack, with the number of documents that hold each."""
    ids = rows["doc_id"].to_numpy()
    digests, owners = [], []
    for texts in text_slices(rows["text"]):
        starts, begin, _, found = _runs(texts)
        digests.append(found)
        owners.append(ids[_rows_of(texts, starts[begin])])
    keys, counts, _ = _holders(np.concatenate(digests), np.concatenate(owners))
    return [(keys, counts, None)]


def _rows_of(texts: Texts, places: np.ndarray) -> np.ndarray:
    return texts.first + np.searchsorted(texts.offsets, places, "right") - 1


def _covered(begin: np.ndarray, end: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` places lie in any of the spans."""
    return np.cumsum(np.bincount(begin, minlength=count + 1) - np.bincount(end, minlength=count + 1))[:count] > 0


def _stretches(marked: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every unbroken run of marked places in one row."""
    joined = marked[1:] & marked[:-1] & (row[1:] == row[:-1])
    first, last = marked.copy(), marked.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    return np.flatnonzero(first), np.flatnonzero(last)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with shared runs, and the bytes around these as lists of starts and ends."""
    for batch in batches:
        for blob, reply in zip(batch.column("rows"), batch.column("answers")):
            table = unpack(blob)
            parts = [(texts, *_runs(texts)) for texts in text_slices(table["text"])]
            _, at = np.unique(np.concatenate([p[4] for p in parts]), return_inverse=True)
            shared = read_answers(reply, 0)[0][at] > 1
            done = 0
            for texts, starts, begin, end, digests in parts:
                own = shared[done : done + len(digests)]
                done += len(digests)
                row = _rows_of(texts, starts[:-1])
                first, last = _stretches(_covered(begin[own], end[own], len(row)), row)
                held, cuts = np.unique(row[first], return_index=True)
                zero, stop = (texts.offsets[row[first] - texts.first + k] for k in (0, 1))
                lists = [
                    np.maximum(starts[first] - REACH_BYTES, zero) - zero,
                    np.minimum(starts[last + 1] + REACH_BYTES, stop) - zero,
                ]
                offsets = pa.array(np.append(cuts, len(first)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        table["doc_id"].combine_chunks().take(pa.array(held)),
                        pa.array(np.bincount(row - texts.first, minlength=len(texts))[held - texts.first]),
                        *(pa.ListArray.from_arrays(offsets, pa.array(v, pa.int64())) for v in lists),
                        table["text"].combine_chunks().take(pa.array(held)),
                    ],
                    ["doc_id", "n_chunks", "begin", "end", "text"],
                )


def _windows(rows: pa.Table) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(texts, word starts, word ends, first word and digest of each stretch to compare) of a pack.

    Where no white space stands, chunks take the place of words.
    """
    for texts in text_slices(rows["text"]):
        data, place = texts.data, np.arange(len(texts.data))
        filled = NOT_SPACE[data]
        begins = filled.copy()
        begins[1:] &= ~filled[:-1]
        edges = texts.offsets[:-1]
        begins[edges] = filled[edges]
        cut = _cuts(texts)
        cut = cut[cut < len(data)]
        spaces = np.maximum.accumulate(np.where(filled, -1, place))
        begins[cut[spaces[cut] < cut - CUT_WINDOW]] = True
        start = np.flatnonzero(begins)
        end = np.maximum.accumulate(np.where(filled, place, -1))[np.append(start[1:], len(data)) - 1] + 1
        own = rows.slice(texts.first, len(texts))
        lists = [own[name].combine_chunks() for name in ("begin", "end")]
        shift = np.repeat(edges, lists[0].value_lengths().to_numpy())
        near = _covered(*(v.flatten().to_numpy() + shift for v in lists), len(data))[start]
        digests = shingle_hashes(_digests(data, start, filled), PASSAGE_WORDS)
        row = _rows_of(texts, start)
        first = np.arange(len(digests))
        total = np.concatenate([[0], np.cumsum(near)])
        asked = (row[first] == row[first + PASSAGE_WORDS - 1]) & (
            total[first + PASSAGE_WORDS] - total[first] == PASSAGE_WORDS
        )
        yield texts, start, end, first[asked], digests[asked]


def _window_keys(rows: pa.Table) -> list[Keys]:
    """The stretches of words of a pack: how many documents hold each, and the smallest id of these."""
    ids = rows["doc_id"].to_numpy()
    parts = [(digests, ids[_rows_of(texts, start[first])]) for texts, start, _, first, digests in _windows(rows)]
    return [_holders(*(np.concatenate(p) for p in zip(*parts)))]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with repeated passages, where these stand, and the text without later copies."""
    for batch in batches:
        for blob, reply in zip(batch.column("rows"), batch.column("answers")):
            table = unpack(blob)
            ids = table["doc_id"].to_numpy()
            parts = list(_windows(table))
            _, at = np.unique(np.concatenate([p[4] for p in parts]), return_inverse=True)
            holders, smallest = (x[at] for x in read_answers(reply, 0))
            done = 0
            for texts, start, end, first, digests in parts:
                own = slice(done, done + len(digests))
                done += len(digests)
                row = _rows_of(texts, start)
                shared = holders[own] > 1
                later = shared & (smallest[own] != ids[row[first]])
                found, cut = (
                    _stretches(_covered(first[k], first[k] + PASSAGE_WORDS, len(start)), row) for k in (shared, later)
                )
                yield _marked(texts, table, row[found[0]], start[found[0]], end[found[1]], start[cut[0]], end[cut[1]])


def _marked(
    texts: Texts,
    table: pa.Table,
    row: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
    cut_begin: np.ndarray,
    cut_end: np.ndarray,
) -> pa.RecordBatch:
    """Result rows of some texts, given their passages (with rows) and what to cut, in bytes."""
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    keep = ~_covered(cut_begin, cut_end, len(texts.data))
    held, cuts = np.unique(row, return_index=True)
    out = []
    for at, a, b in zip(held, cuts, np.append(cuts[1:], len(row))):
        own = slice(*texts.offsets[at - texts.first : at - texts.first + 2])
        zero = characters[own.start]
        spans = [{"start": s, "end": e} for s, e in zip(characters[begin[a:b]] - zero, characters[end[a:b]] - zero)]
        left = texts.data[own][keep[own]].tobytes().decode("utf-8", "ignore")
        removed = int(characters[own.stop] - zero) - len(left)
        out.append((table["doc_id"][at].as_py(), table["n_chunks"][at].as_py(), spans, removed, left))
    columns = list(zip(*out)) or [[]] * 5
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds = [pa.int64(), pa.int64(), pa.list_(span), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_chunks", "spans", "removed", "text"]
    )


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that share passages: id, chunks, spans, and the text without later copies.

    ``spans`` lists the repeated passages as (start, end) in characters, end
    exclusive.  A passage has at least PASSAGE_WORDS words; white space between
    them does not count.  It stays in the document with the smallest id and is
    cut from ``text`` elsewhere (``removed`` characters).  Documents without a
    repeated passage, empty and NULL texts give no row; ids must be whole
    numbers that aren't NULL.  Repeats inside one document do not count.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")).where(
        "doc_id IS NOT NULL AND text != ''"
    )
    packs = pack_rows(rows)
    candidates = with_answers(packs, count_keys(packs, _run_keys)).mapInArrow(
        _candidates, "doc_id long, n_chunks long, begin array<long>, end array<long>, text string"
    )
    packs = pack_rows(candidates)
    return with_answers(packs, count_keys(packs, _window_keys)).mapInArrow(
        _passages, "doc_id long, n_chunks long, spans array<struct<start: long, end: long>>, removed long, text string"
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the ``documents`` table that share passages, with spans and what is cut."""
    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    spans = F.transform("spans", lambda s: F.concat_ws(":", s["start"], s["end"]))
    return found.select(
        "doc_id",
        "n_chunks",
        F.size("spans").cast("long").alias("n_passages"),
        F.array_join(spans, ",").alias("spans"),
        "removed",
        F.sha2("text", 256).alias("text_sha256"),
    )
