"""Near duplicates: an exact Jaccard join of documents on shingles of five words.

Two sets with a Jaccard similarity of at least ``t`` differ in at most
``k = (1 - t) / (1 + t) * (|A| + |B|)`` shingles.  The hash range of all
shingles is cut into more than ``k`` parts; a difference spoils one part, so at
least one part holds the same shingles in both sets.  Every non-empty part is
hashed to a signature, and similar sets share one.  The number of parts depends
on the size band of the larger set, so each set has signatures for its own
band and for the next one, where it may be the smaller partner.

A shared part proves something only if it is not empty.  A set that fills more
than ``k`` parts always has such a part in common with a similar set.  Shingles
that very many documents hold are left out of the parts at first, as they would
put unrelated documents together; sets that then fill too few parts get more
signatures, from all their shingles, and if need be from each single one.

Sets that share a signature form a bucket.  A sketch of each set, in which every
shingle flips one bit, rules out most chance meetings: two sketches differ in no
more bits than the sets in shingles.  What is left is compared exactly, at first
only with the smallest member of the bucket.  Links found so far join most
buckets into one component; in the others, members are compared with the most
promising ones of other components, until no possible link is left untested.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.columns import unused
from ridelake.llm.components import connected_components
from ridelake.llm.shards import partition_keys
from ridelake.llm.words import mix, powers, shingle_set, split_words, text_slices

SHINGLE_WORDS = 5
#: Similarity as a fraction of two whole numbers, so that comparisons are exact.
SIMILAR = (80, 100)
#: Largest set of band b: BAND ** b, rounded down.
BAND = 1.5
#: Shingles held by more than this share of all documents count as common.
COMMON_SHARE = 1e-3
#: Shingles whose signatures one task sorts at a time.
SHINGLES_PER_TASK = 2_000_000
#: Members of buckets that one task handles.  Every task leaves files for each exchange.
MEMBERS_PER_TASK = 20_000

_NONE = np.zeros(0, np.uint64)
# A signature within its shard, and the place of its set in the shard's list of
# sets.  40 bits are enough there: a shard has a bounded number of signatures,
# and a chance match costs one comparison.
_ENTRY = np.dtype([("low", "<u4"), ("top", "u1"), ("owner", "<u2")])


def _document_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingles) of every text in a column."""
    for texts in text_slices(column):
        words = split_words(texts)
        for row in range(len(texts)):
            own = words.hash[words.bounds[row] : words.bounds[row + 1]]
            yield texts.first + row, shingle_set(own, SHINGLE_WORDS)


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit hash for a whole set; equal sets have equal ids."""
    total = np.add.reduce(mix(shingles ^ powers(2)[1])) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit array of about two to four bits per shingle; each shingle flips one bit."""
    bits = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def _may_link(one: tuple, two: tuple) -> int | None:
    """Differing bits of two (size, bits, sketch) if the sets can be similar enough, else None."""
    (size, bits, x), (other, other_bits, y) = one, two
    similar, whole = SIMILAR
    if min(size, other) * whole < similar * max(size, other):
        return None
    while bits > other_bits:
        bits //= 2
        x = (x >> bits) ^ (x & ((1 << bits) - 1))
    while other_bits > bits:
        other_bits //= 2
        y = (y >> other_bits) ^ (y & ((1 << other_bits) - 1))
    differ = (x ^ y).bit_count()
    return differ if differ * (whole + similar) <= (whole - similar) * (size + other) else None


class _Frequent:
    """Shingles held by at least a share of the documents seen, with counts.

    Entries below the share are forgotten now and then, which bounds memory; a
    frequent shingle is never lost, and its count is short by at most the share.
    """

    def __init__(self, share: float) -> None:
        self.share, self.seen, self.waiting, self.pending = share, 0, 0, []
        self.keys, self.counts = _NONE, np.zeros(0, np.int64)

    def add(self, shingles: np.ndarray) -> None:
        self.seen += 1
        self.pending.append(shingles)
        self.waiting += len(shingles)
        if self.waiting > 1_000_000:
            self.merge()

    def merge(self) -> None:
        if self.pending:
            keys, counts = np.unique(np.concatenate(self.pending), return_counts=True)
            keys, place = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
            totals = np.zeros(len(keys), np.int64)
            np.add.at(totals, place, np.concatenate([self.counts, counts]))
            keep = totals > max(1, self.share * self.seen)
            self.keys, self.counts = keys[keep], totals[keep]
            self.pending, self.waiting = [], 0


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's size and id; at the end the task's frequent shingles."""
    frequent = _Frequent(COMMON_SHARE / 2)
    names = ["doc_id", "text_hash", "n_shingles", "set_id", "sketch", "shingle", "documents"]
    for batch in batches:
        sizes, ids, sketches = [], [], []
        for _, shingles in _document_sets(batch.column("text")):
            sizes.append(len(shingles))
            ids.append(_set_id(shingles) if len(shingles) else None)
            sketches.append(_sketch(shingles) if len(shingles) else None)
            frequent.add(shingles)
        none = pa.nulls(len(batch), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array(sizes, pa.int64()),
                pa.array(ids, pa.int64()),
                pa.array(sketches, pa.binary()),
                none,
                none,
            ],
            names,
        )
    frequent.merge()
    none = pa.nulls(len(frequent.keys), pa.int64())
    yield pa.RecordBatch.from_arrays(
        [
            none,
            none,
            none,
            none,
            none.cast(pa.string()).cast(pa.binary()),
            pa.array(frequent.keys.view(np.int64)),
            pa.array(frequent.counts),
        ],
        names,
    )


def _band_limits(size: int) -> tuple[int, int]:
    """The largest set size of the band that holds ``size``, and of the next band."""
    band = 1
    while int(BAND**band) < size:
        band += 1
    return int(BAND**band), int(BAND ** (band + 1))


def _parts(limit: int) -> tuple[int, int]:
    """(most differing shingles, parts of the hash range) for pairs whose larger set is in a band."""
    similar, whole = SIMILAR
    differ = (whole - similar) * 2 * limit // (whole + similar)
    return differ, differ + differ // 3 + 2


def _part_hashes(shingles: np.ndarray, parts: int, tag: int) -> np.ndarray:
    """A hash per non-empty part of the hash range; ``shingles`` are sorted."""
    if not len(shingles):
        return _NONE
    part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    heads = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    totals = np.add.reduceat(mix(shingles + np.uint64(tag)), heads)
    return mix(totals + part[heads] * powers(3)[2] + np.uint64(tag))


def signatures(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """All signatures of one set; ``common`` are the sorted shingles of very many documents."""
    if not len(shingles):
        return _NONE
    rare = shingles
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rare = shingles[common[at] != shingles]
    similar, whole = SIMILAR
    found = []
    own, above = _band_limits(len(shingles))
    for limit in (own, above):
        if limit == above and len(shingles) * whole < similar * (own + 1):
            continue  # every set of the next band is too large for this one
        differ, parts = _parts(limit)
        for kind, members in enumerate((rare, shingles)):
            hashes = _part_hashes(members, parts, 4 * limit + kind)
            found.append(hashes)
            if len(hashes) > differ:
                break
        else:
            found.append(mix(shingles + np.uint64(4 * limit + 2)))
    return np.concatenate(found)


def _signature_blobs(
    batches: Iterator[pa.RecordBatch], common: np.ndarray, shards: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Signatures packed by shard, with the sets they belong to; equal sets count once per task."""
    seen: set[int] = set()
    found: list[np.ndarray] = []
    owners: list[int] = []

    def packed() -> pa.RecordBatch:
        keys = np.concatenate(found)
        entries = np.empty(len(keys), _ENTRY)
        entries["low"] = keys & np.uint64(0xFFFFFFFF)
        entries["top"] = (keys >> np.uint64(32)) & np.uint64(0xFF)
        entries["owner"] = np.repeat(np.arange(len(owners)), [len(x) for x in found])
        shard = ((keys >> np.uint64(40)) * np.uint64(len(shards))) >> np.uint64(24)
        order = np.argsort(shard, kind="stable")
        entries = entries[order]
        cuts = np.searchsorted(shard[order], np.arange(len(shards) + 1, dtype=np.uint64))
        filled = np.flatnonzero(cuts[1:] > cuts[:-1])
        blobs, sets = [], []
        everyone = np.array(owners, np.int64)
        for at in filled:
            part = entries[cuts[at] : cuts[at + 1]]
            own, part["owner"] = np.unique(part["owner"], return_inverse=True)
            blobs.append(part.tobytes())
            sets.append(everyone[own].tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(shards[filled]), pa.array(blobs, pa.binary()), pa.array(sets, pa.binary())],
            ["shard", "signatures", "sets"],
        )

    waiting = 0
    for batch in batches:
        for _, shingles in _document_sets(batch.column("text")):
            if not len(shingles) or (owner := _set_id(shingles)) in seen:
                continue
            seen.add(owner)
            owners.append(owner)
            found.append(signatures(shingles, common))
            waiting += len(found[-1])
            if waiting > 2_000_000 or len(owners) == 1 << 16:
                yield packed()
                found.clear()
                owners.clear()
                waiting = 0
    if found:
        yield packed()


def _shared_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a signature: (bucket, member), equal buckets once."""
    keys, sets = [], []
    shards: dict[int, int] = {}
    for batch in batches:
        for shard, entries, owners in zip(*(batch.column(k) for k in range(3))):
            found = np.frombuffer(entries.as_buffer(), _ENTRY)
            high = shards.setdefault(shard.as_py(), len(shards)) << 8
            keys.append((found["top"].astype(np.uint64) + np.uint64(high) << np.uint64(32)) | found["low"])
            sets.append(np.frombuffer(owners.as_buffer(), np.int64)[found["owner"]])
    if not keys:
        return
    key, member = np.concatenate(keys), np.concatenate(sets)
    del keys, sets
    order = np.argsort(key, kind="stable")
    key, member = key[order], member[order]
    # Buckets of one entry are most of them; only the others need their members sorted.
    twin = np.zeros(len(key), dtype=bool)
    twin[1:] = key[1:] == key[:-1]
    twin[:-1] |= twin[1:]
    key, member = key[twin], member[twin]
    order = np.lexsort((member, key))
    key, member = key[order], member[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (member[1:] != member[:-1])
    key, member = key[new], member[new]
    if not len(key):
        return
    heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    length = np.diff(np.append(heads, len(key)))
    bucket = np.add.reduceat(mix(member.view(np.uint64)), heads) + length.astype(np.uint64)
    _, first = np.unique(bucket, return_index=True)
    first = first[length[first] > 1]
    if not len(first):
        return
    many = length[first]
    at = np.repeat(heads[first] - (np.cumsum(many) - many), many) + np.arange(many.sum())
    named = np.repeat(bucket[first].view(np.int64), many)
    for row in range(0, len(at), 100_000):
        part = slice(row, row + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(named[part]), pa.array(member[at[part]])], ["bucket", "member"])


def _buckets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    """(bucket, rows) of rows sorted by bucket, with each sketch as a whole number."""
    bucket, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != bucket:
                if rows:
                    yield bucket, rows
                bucket, rows = row["bucket"], []
            sketch = row["sketch"]
            row["set"] = row["n_shingles"], 8 * len(sketch), int.from_bytes(sketch, "little")
            rows.append(row)
    if rows:
        yield bucket, rows


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members that may link with another one of their bucket, with the smallest of these."""
    out: list[tuple] = []
    for bucket, rows in _buckets_of(batches):
        found: dict[int, None] = {}
        for k, row in enumerate(rows):
            # Those found already come first: in a group of copies one of them will do.
            others = chain(found, range(k + 1, len(rows)), range(k))
            if any(_may_link(row["set"], rows[j]["set"]) is not None for j in others):
                found[k] = None
        members = [rows[k]["member"] for k in found]
        out += [(bucket, members[0], member) for member in members]
        if len(out) > 50_000:
            yield _table(out, ["bucket", "pivot", "member"])
            out = []
    yield _table(out, ["bucket", "pivot", "member"])


def _untested(batches: Iterator[pa.RecordBatch], tries: int | None) -> Iterator[pa.RecordBatch]:
    """Pairs across the components of a bucket that may link and haven't been compared.

    Each member outside the largest component gives its ``tries`` closest ones, or all.
    """
    pairs: set[tuple[int, int]] = set()
    for _, rows in _buckets_of(batches):
        sizes = Counter(row["component"] for row in rows)
        if len(sizes) == 1:
            continue
        largest = max(sizes, key=lambda c: (sizes[c], -c))
        for row in rows:
            if row["component"] == largest:
                continue
            failed = set(row["failed"] or ())
            near = (
                (differ, other["member"])
                for other in rows
                if other["component"] != row["component"]
                and other["member"] not in failed
                and (differ := _may_link(row["set"], other["set"])) is not None
            )
            pairs.update(tuple(sorted((row["member"], x))) for _, x in (heapq.nsmallest(tries, near) if tries else near))
    yield _table(list(pairs), ["a", "b"])


def _shingle_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("member").to_pylist()
        # Rows that repeat an id with another text are not the set that is asked for.
        sets = [
            (members[row], s.view(np.int64))
            for row, s in _document_sets(batch.column("text"))
            if _set_id(s) == members[row]
        ]
        cuts = np.cumsum([0, *(len(s) for _, s in sets)])
        values = np.concatenate([np.zeros(0, np.int64), *(s for _, s in sets)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([member for member, _ in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values)),
            ],
            ["member", "shingles"],
        )


def _compared(pairs: DataFrame, sets: DataFrame, tasks: int) -> DataFrame:
    """The pairs (a, b) and whether their sets are similar enough, compared exactly, in so many tasks at most."""
    similar, whole = SIMILAR
    left = sets.select(F.col("member").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("member").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - both
    joined = pairs.join(left, "a").coalesce(tasks).join(right, "b")
    return joined.select("a", "b", (whole * both >= similar * either).alias("linked")).coalesce(tasks)


def _by_bucket(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket", "member")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles``, ``component_id``, and ``text_hash``, the xxhash64 of the text.

    A document's set holds its distinct shingles of five words (runs of
    anything but white space, A-Z lower-cased); a shorter text is one shingle.
    Two documents link when their Jaccard similarity is at least 0.8, and
    ``component_id`` is the smallest id that links lead to, a document's own
    included.  A document without words links with nothing.  Ids must be whole
    numbers.  Rows that repeat an id are compared each by its own text.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiled = rows.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _profile, "doc_id long, text_hash long, n_shingles long, set_id long, sketch binary, shingle long, documents long"
    ).checkpoint()
    profiles = profiled.where("n_shingles IS NOT NULL").select("doc_id", "text_hash", "n_shingles", "set_id")
    total, shingles = profiles.agg(F.count(F.lit(1)), F.sum("n_shingles")).first()
    # At most (mean set size / COMMON_SHARE) shingles are that frequent.
    frequent = (
        profiled.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") > max(2, COMMON_SHARE * total))
    )
    common = np.sort(np.array([r[0] for r in frequent.select("shingle").collect()], np.int64).view(np.uint64))
    shared = rows.sparkSession.sparkContext.broadcast(common)

    tasks = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        (shingles or 0) // SHINGLES_PER_TASK + 1,
    )
    shards = partition_keys(rows.sparkSession, tasks)
    buckets = (
        rows.select("text")
        .mapInArrow(
            lambda batches: _signature_blobs(batches, shared.value, shards),
            "shard long, signatures binary, sets binary",
        )
        .repartition(tasks, "shard")
        .mapInArrow(_shared_buckets, "bucket long, member long")
        .distinct()
    )
    groups = profiles.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    sketches = profiled.where("set_id IS NOT NULL").select(
        F.col("set_id").alias("member"), "n_shingles", "sketch"
    )
    buckets = buckets.checkpoint()
    few = buckets.count() // MEMBERS_PER_TASK + 1
    buckets = buckets.coalesce(few)
    sketches = (
        buckets.select("member").distinct().coalesce(few).join(sketches, "member").coalesce(few)
        .dropDuplicates(["member"]).coalesce(few).checkpoint()
    )
    buckets = (
        _by_bucket(buckets.join(sketches, "member").coalesce(few))
        .mapInArrow(_plausible, "bucket long, pivot long, member long")
        .coalesce(few)
        .checkpoint()
    )
    members = buckets.select("member").distinct().coalesce(few)
    readers = groups.join(members, groups["set_id"] == members["member"]).select("member", "first_id")
    sets = (
        rows.where("doc_id IS NOT NULL")
        .join(readers, F.col("doc_id") == F.col("first_id"))
        .select("member", "text")
        .mapInArrow(_shingle_arrays, "member long, shingles array<long>")
        .coalesce(few)
        .checkpoint()
    )
    stars = buckets.where("pivot != member").select(F.col("pivot").alias("a"), F.col("member").alias("b"))
    compared = _compared(stars.distinct().coalesce(few), sets, few).checkpoint()
    tries: int | None = 4
    labels = connected_components(compared.where("linked"), "a", "b")
    while True:
        failed = compared.where("NOT linked").select("a", "b")
        failed = failed.union(failed.select("b", "a")).groupBy("a").agg(F.collect_set("b").alias("failed")).coalesce(few)
        sides = buckets.join(labels, buckets["member"] == labels["node"], "left").select(
            "bucket", "member", F.coalesce("component", "member").alias("component")
        ).coalesce(few)
        mixed = sides.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high")
        )
        rest = (
            sides.join(mixed.where("low != high").select("bucket"), "bucket")
            .coalesce(few)
            .join(sketches, "member")
            .join(failed, F.col("member") == F.col("a"), "left")
            .drop("a")
            .coalesce(few)
        )
        untested = _by_bucket(rest).mapInArrow(lambda rows, n=tries: _untested(rows, n), "a long, b long")
        more = _compared(untested.coalesce(few).distinct().coalesce(few), sets, few).checkpoint()
        linked, pairs = more.agg(F.count_if("linked"), F.count("linked")).first()
        compared = compared.union(more)
        if linked:
            labels = connected_components(compared.where("linked"), "a", "b")
        elif pairs and tries:
            tries = None  # what is left is compared in full
        else:
            break

    named = groups.join(labels, groups["set_id"] == labels["node"], "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = named.join(smallest, "component").select("set_id", "component_id")
    return profiles.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"
    )


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id.

    Rows are told apart by id and text, so a near duplicate does not take another
    text of its id along.  Documents without an id stay.
    """
    of, hashed = unused(docs, "of"), unused(docs, "hashed")
    found = near_duplicates(docs, id_column, text).where("doc_id != component_id")
    dropped = found.select(F.col("doc_id").alias(of), F.col("text_hash").alias(hashed))
    same = F.col(id_column).eqNullSafe(F.col(of)) & (F.xxhash64(text) == F.col(hashed))
    return docs.join(dropped, same, "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
