"""Personal data in texts, and terms that give a protected person away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern; they are the protected entities.  A word of the same document can
reveal an entity even when the entity itself is masked.  How strongly it does is
estimated from the corpus: among all documents with the word, the share that
name the entity, which is the mutual information of the two measured against
the entity's own information.  Words above a threshold are reported as terms, and
:func:`sanitize` replaces entities and such terms by their kind.

Only entities that several different texts name can be estimated, so the words of
a document are paired with those of its entities alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.columns import unused
from ridelake.llm.words import ALPHANUMERIC, Texts, split_words, text_slices

KINDS = ("email", "ip", "card", "phone", "term")
#: A term reveals an entity if at least this share of the term's documents name it ...
DISCLOSURE = 0.5
#: ... in at least so many different texts.
LEAST_TEXTS = 3

#: So many text hashes (8 bytes each) are sent to every task at most; more are joined by exchange.
MOST_SENT = 1_000_000

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match begins where a run of digits begins; looking behind avoids trying every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, sought from each ``@`` so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the entities in a text, in order; kinds count as in ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _char_places(data: np.ndarray) -> np.ndarray:
    """For each byte of a text, and its end, how many characters come before."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def _outside(start: np.ndarray, end: np.ndarray, found: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of the words (in order) overlap no entity."""
    spans = np.array(found, np.int64).reshape(-1, 3)
    first, last = np.searchsorted(end, spans[:, 0], "right"), np.searchsorted(start, spans[:, 2], "left")
    covered = np.zeros(len(start) + 1, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, np.maximum(last, first), -1)
    return np.cumsum(covered)[:-1] == 0


def _words(texts: Texts, found: list[list[tuple[int, int, int]]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hash, start, end) of the words outside all entities, text by text; empty without entities."""
    none = np.zeros(0, np.int64)
    words = split_words(texts, ALPHANUMERIC) if any(found) else None
    for row, spans in enumerate(found):
        if not spans:
            yield none, none, none
            continue
        own, offset = slice(*words.bounds[row : row + 2]), texts.offsets[row]
        places = _char_places(texts.data[offset : texts.offsets[row + 1]])
        start, end = places[words.start[own] - offset], places[words.end[own] - offset]
        free = _outside(start, end, spans)
        yield words.hash[own].view(np.int64)[free], start[free], end[free]


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])


def _spans(found: list[list[tuple[int, int, int]]]) -> pa.Array:
    return pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in spans] for spans in found], pa.list_(_SPAN))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entities of every text; where there are any, also their digests and the other words."""
    longs = pa.list_(pa.int64())
    for batch in batches:
        column = batch.column("text")
        for texts in text_slices(column):
            values = column.slice(texts.first, len(texts)).to_pylist()
            found = [personal_data(text or "") for text in values]
            entities = [sorted({_digest(text[a:b]) for a, _, b in spans}) for text, spans in zip(values, found)]
            words = [np.unique(hashes) for hashes, *_ in _words(texts, found)]
            part = batch.slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), _spans(found), pa.array(entities, longs), pa.array(words, longs)],
                ["doc_id", "text_key", "found", "entities", "words"],
            )


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every occurrence of the given terms in a text."""
    for batch in batches:
        column = batch.column("text")
        for texts in text_slices(column):
            found = [personal_data(text or "") for text in column.slice(texts.first, len(texts)).to_pylist()]
            part, marked = batch.slice(texts.first, len(texts)), []
            for (hashes, start, end), terms in zip(_words(texts, found), part.column("terms").to_pylist()):
                own = np.isin(hashes, np.array(terms, np.int64))
                marked.append([(a, 4, b) for a, b in zip(start[own].tolist(), end[own].tolist())])
            yield pa.RecordBatch.from_arrays([part.column("text_key"), _spans(marked)], ["text_key", "terms"])


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each slice of texts with the number of texts that hold them."""
    for batch in batches:
        for texts in text_slices(batch.column("text"), 8 << 20):
            words = split_words(texts, ALPHANUMERIC)
            row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            order = np.lexsort((row, words.hash))
            term, row = words.hash[order], row[order]
            new = np.ones(len(term), dtype=bool)
            new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
            terms, counts = np.unique(term[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "documents"])


def term_counts(rows: DataFrame) -> DataFrame:
    """For each word's hash, in how many rows' ``text`` it stands."""
    words = rows.select("text").mapInArrow(_document_terms, "term long, documents long")
    return words.groupBy("term").agg(F.sum("documents").alias("documents"))


def _found(rows: DataFrame) -> DataFrame:
    """``found`` for rows of doc_id, text and text_key, the hash of the text."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start: long, kind: long, end: long>>"
    scanned = rows.mapInArrow(
        _scan, f"doc_id {kind}, text_key long, found {spans}, entities array<long>, words array<long>"
    ).checkpoint()
    # Copies of a text are one text that counts several times.
    texts = (
        scanned.where(F.size("entities") > 0)
        .groupBy("text_key")
        .agg(F.first("entities").alias("entities"), F.first("words").alias("words"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    named = texts.select("text_key", F.explode("entities").alias("entity"))
    several = named.groupBy("entity").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= LEAST_TEXTS)
    named = named.join(several.select("entity"), "entity").join(texts.select("text_key", "words", "copies"), "text_key")
    together = named.select("text_key", "entity", "copies", F.explode("words").alias("term"))
    # A frequent entity has one group per term, and its rows are summed where they are.
    pairs = (
        together.groupBy("entity", "term")
        .agg(F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("together"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .checkpoint()
    )
    # Summed before they meet the pairs, so a frequent word joins as one row.
    revealing = pairs.join(term_counts(rows), "term").where(F.col("together") >= DISCLOSURE * F.col("documents"))
    terms = (
        together.join(revealing.select("entity", "term"), ["entity", "term"])
        .groupBy("text_key")
        .agg(F.collect_set("term").alias("terms"))
        .checkpoint()
    )
    keys = terms.select("text_key")
    # Few texts have such terms; the others need not travel.
    chosen = rows.select("text_key", "text").join(
        F.broadcast(keys) if keys.count() <= MOST_SENT else keys, "text_key", "left_semi"
    )
    marked = (
        chosen.join(terms, "text_key")
        .mapInArrow(_mark, f"text_key long, terms {spans}")
        .dropDuplicates(["text_key"])
    )
    nothing = F.array().cast(scanned.schema["found"].dataType)
    return scanned.join(marked, "text_key", "left").select(
        "doc_id", "text_key", F.array_sort(F.concat("found", F.coalesce("terms", nothing))).alias("found")
    )


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id and ``found``, an array of (start, kind, end) in characters.

    ``kind`` is the place in ``KINDS``; spans are ordered by start, then kind.
    NULL counts as empty.  Words are runs of digits, letters and anything beyond ASCII,
    in lower case; every occurrence of a revealing one in the document is a term.
    """
    return _found(_keyed(docs, id_column, text)).drop("text_key")


def _keyed(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    plain = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(id_column).alias("doc_id"), plain.alias("text"), F.xxhash64(plain).alias("text_key"))


def sanitize(text: str, found: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end in sorted(found):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def sanitize_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing terms in the text replaced by their kind.

    A NULL text becomes the empty one.
    """
    key, spans = unused(docs, "text_key"), unused(docs, "found")
    # What is found depends on the text alone.
    found = _found(_keyed(docs, id_column, text)).where(F.size("found") > 0).dropDuplicates(["text_key"])
    found = found.select(F.col("text_key").alias(key), F.col("found").alias(spans))
    rows = docs.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    joined = rows.join(found, F.xxhash64(text) == F.col(key), "left").drop(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            pairs = zip(columns[text].to_pylist(), columns.pop(spans).to_pylist())
            columns[text] = pa.array([sanitize(t, [(s["start"], s["kind"], s["end"]) for s in f or ()]) for t, f in pairs], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return joined.mapInArrow(run, rows.schema)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of the whole ``documents`` table: counts and digest of entities, all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"].cast("int")), s["start"], s["end"])), ","
    )
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select(
        "doc_id",
        *map(count, range(4)),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
