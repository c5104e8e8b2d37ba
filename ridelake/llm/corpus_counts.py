"""Counts over a whole corpus, brought back to the documents that ask for them.

Documents are packed into rows of a few megabytes.  Each pack sends its
distinct keys with their counts to shards, which add them up over all packs and
answer every pack for its own keys.  A key that occurs everywhere thus costs
one entry per pack, no task holds more than a shard or a pack, and nothing is
broadcast.  Keys are 64-bit hashes, of which 48 bits tell them apart in a shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.shards import partition_keys

PACK_BYTES = 8 << 20
SHARD_BYTES = 8 << 20

_KEY = np.dtype([("low", "<u4"), ("mid", "<u2")])

#: One group of keys: sorted distinct keys, counts to be summed, and optionally
#: an id per key of which the smallest is wanted.
Keys = tuple[np.ndarray, np.ndarray, np.ndarray | None]


def _squeeze(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _expand(blob: bytes, size: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(blob, size * 8, codec="zstd"), kind)


def pack_rows(rows: DataFrame, text: str = "text") -> DataFrame:
    """The rows of a frame packed by text size: (pack, size, rows), checkpointed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 100):
                waiting.append(batch.slice(at, 100))
                size += waiting[-1].column(text).slice(0).nbytes
                if size >= PACK_BYTES:
                    yield packed(waiting, size)
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting, size)

    def packed(batches: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
            writer.write_table(pa.Table.from_batches(batches).combine_chunks())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([uuid.uuid4().int >> 65], pa.int64()),
                pa.array([size], pa.int64()),
                pa.array([sink.getvalue().to_pybytes()], pa.binary()),
            ],
            ["pack", "size", "rows"],
        )

    return rows.mapInArrow(run, "pack long, size long, rows binary").checkpoint()


def unpack(blob: pa.Scalar) -> pa.Table:
    """The rows of one pack."""
    return pa.ipc.open_stream(blob.as_buffer()).read_all().combine_chunks()


def count_keys(packs: DataFrame, keys_of: Callable[[pa.Table], list[Keys]]) -> DataFrame:
    """Corpus totals for every pack's keys, checkpointed.

    ``keys_of`` gives the groups of keys of one pack.  The result has an answer
    per pack, group and shard, and per group and task a row without a pack that
    sums up the task's keys: ``distinct`` ones with a count, ``singles``, ``total``.
    """
    spark = packs.sparkSession
    size = packs.agg(F.sum("size")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES + 1)
    shards = partition_keys(spark, tasks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, blob in zip(batch.column("pack"), batch.column("rows")):
                for group, (keys, counts, owners) in enumerate(keys_of(unpack(blob))):
                    part = ((keys >> np.uint64(32)) * np.uint64(len(shards))) >> np.uint64(32)
                    cuts = np.searchsorted(part, np.arange(len(shards) + 1, dtype=np.uint64))
                    entries = np.empty(len(keys), _KEY)
                    entries["low"] = keys & np.uint64(0xFFFFFFFF)
                    entries["mid"] = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
                    spans = [(s, slice(cuts[s], cuts[s + 1])) for s in range(len(shards)) if cuts[s] < cuts[s + 1]]
                    rows = [
                        (
                            pack.as_py(),
                            group,
                            s,
                            int(shards[s]),
                            entries[at].tobytes(),
                            _squeeze(counts[at].astype("<i8")),
                            None if owners is None else _squeeze(owners[at].astype("<i8")),
                        )
                        for s, at in spans
                    ]
                    yield _rows(rows, asked)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, list] = {}
        for batch in batches:
            for pack, group, place, _, keys, counts, owners in zip(*(c.to_pylist() for c in batch.columns)):
                groups.setdefault(group, []).append((pack, place, keys, counts, owners))
        for group, rows in groups.items():
            local = {place: k for k, place in enumerate({row[1] for row in rows})}
            keys, counts = [], []
            for _, place, blob, count, _ in rows:
                entry = np.frombuffer(blob, _KEY)
                high = (np.uint64(local[place]) << np.uint64(16)) | entry["mid"].astype(np.uint64)
                keys.append((high << np.uint64(32)) | entry["low"])
                counts.append(_expand(count, len(entry), "<i8"))
            length = [len(k) for k in keys]
            known, at = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(at, np.concatenate(counts), len(known)).astype("<i8")
            first = None
            if rows[0][4] is not None:
                owners = np.concatenate([_expand(row[4], n, "<i8") for row, n in zip(rows, length)])
                first = np.full(len(known), np.iinfo(np.int64).max)
                np.minimum.at(first, at, owners)
            summary = (None, group, None, None, None, int((totals > 0).sum()), int((totals == 1).sum()), int(totals.sum()))
            yield _rows([summary], answered)
            ends = np.cumsum(length)
            for k in range(0, len(rows), 50):
                out = []
                for (pack, place, *_), n, end in zip(rows[k : k + 50], length[k : k + 50], ends[k : k + 50]):
                    own = at[end - n : end]
                    smallest = None if first is None else _squeeze(first[own])
                    out.append((pack, group, place, _squeeze(totals[own]), smallest, n, None, None))
                yield _rows(out, answered)

    asked = pa.schema(
        [("pack", pa.int64()), ("keys", pa.int64()), ("place", pa.int64()), ("shard", pa.int64())]
        + [("entries", pa.binary()), ("counts", pa.binary()), ("owners", pa.binary())]
    )
    answered = pa.schema(
        [("pack", pa.int64()), ("keys", pa.int64()), ("place", pa.int64()), ("counts", pa.binary())]
        + [("owners", pa.binary()), ("distinct", pa.int64()), ("singles", pa.int64()), ("total", pa.int64())]
    )
    return (
        packs.mapInArrow(
            ask, "pack long, keys long, place long, shard long, entries binary, counts binary, owners binary"
        )
        .repartition(tasks, "shard")
        .mapInArrow(
            answer,
            "pack long, keys long, place long, counts binary, owners binary, distinct long, singles long, total long",
        )
        .checkpoint()
    )


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def with_answers(packs: DataFrame, answers: DataFrame) -> DataFrame:
    """Each pack's rows together with the answers to it.

    There is a task for every pack on average, so tasks stay small however large the
    corpus is, and answers are never broadcast.
    """
    tasks = max(packs.count(), 1)
    own = (
        answers.where("pack IS NOT NULL")
        .repartition(tasks, "pack")
        .groupBy("pack")
        .agg(F.collect_list(F.struct("keys", "place", "distinct", "counts", "owners")).alias("answers"))
    )
    return packs.repartition(tasks, "pack").hint("merge").join(own, "pack", "left").select("rows", "answers")


def read_answers(answers: pa.Scalar, group: int) -> tuple[np.ndarray, np.ndarray]:
    """(totals, smallest ids) of one pack and group, in the order of its keys."""
    found = sorted((a for a in answers.as_py() or () if a["keys"] == group), key=lambda a: a["place"])
    none = np.zeros(0, np.int64)
    totals = [_expand(a["counts"], a["distinct"], "<i8") for a in found]
    owners = [_expand(a["owners"], a["distinct"], "<i8") for a in found if a["owners"] is not None]
    return np.concatenate([none, *totals]), np.concatenate([none, *owners])
