"""Secrets in texts: known formats, and strings that look random.

Three formats are found by pattern: values assigned to names like ``password``,
access key ids, and long hexadecimal strings.  Other long strings are judged by
two Markov models over characters, one of random strings and one of ordinary
words and identifiers.  A string whose log-likelihood ratio speaks clearly for
the random model is reported as well.  Both models are trained on a labelled
sample of the corpus: strings that a known format marks as secret, and others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: Documents that the Markov models are trained on, about.
SAMPLED_DOCUMENTS = 20_000
#: Least log-likelihood ratio of a random string, in all and per character.
LEAST_TOTAL, LEAST_MEAN = 12.0, 0.5

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{8,}")
_LEAST_LENGTH = 20
# Strings in which letters touch digits may be secrets in no known format, so
# they aren't taken as examples of ordinary ones.
_MIXED = re.compile("[A-Za-z][0-9]|[0-9][A-Za-z]")


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the known formats, in order; kinds count as in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _others(text: str, known: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Longer strings of the text that overlap no known secret."""
    at = 0
    for match in _STRING.finditer(text):
        while at < len(known) and known[at][2] <= match.start():
            at += 1
        if not any(start < match.end() and match.start() < end for start, _, end in known[at : at + 3]):
            yield match


def _codes(string: str) -> np.ndarray:
    return np.frombuffer(string.encode("ascii"), np.uint8).astype(np.int64)


def train(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio (random to ordinary) of every character after every other.

    The sample is chosen by a hash of the text.  Random strings of all letters
    and digits are assumed to some extent, so the models also work where the
    corpus has few secrets or none.
    """
    step = max(1, docs.count() // SAMPLED_DOCUMENTS)
    chosen = F.col(text).isNotNull() & (F.pmod(F.xxhash64(text), F.lit(step)) == 0)
    sample = docs.where(chosen).select(F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 128 * 128), np.int64)
        for batch in batches:
            for value in batch.column("text").to_pylist():
                known = known_secrets(value)
                secrets = [re.split("[^A-Za-z0-9+/_.=-]", value[a:b])[-1] for a, _, b in known]
                ordinary = [m[0] for m in _others(value, known) if not _MIXED.search(m[0])]
                for label, strings in enumerate((secrets, ordinary)):
                    codes = _codes("\n".join(strings))
                    np.add.at(counts[label], codes[:-1] * 128 + codes[1:], 1)
        at = np.flatnonzero(counts.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["pair", "n"])

    counts = np.zeros(2 * 128 * 128)
    for pair, n in sample.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    random, ordinary = counts.reshape(2, 128, 128)
    alphabet = _codes("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    random = random / max(random.sum() / 1000, 1)
    random[np.ix_(alphabet, alphabet)] += 1
    models = [(m + 0.05) / (m + 0.05).sum(axis=1, keepdims=True) for m in (random, ordinary)]
    return np.log(models[0] / models[1])


def find_secrets(docs: DataFrame, ratio: np.ndarray, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id and ``found``, an array of (kind, start, end) in characters.

    Spans are ordered by start, then by kind as in ``KINDS``; NULL counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratio)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio = shared.value
        for batch in batches:
            out = []
            for value in batch.column("text"):
                value = value.as_py() or ""
                known = known_secrets(value)
                found = list(known)
                for match in _others(value, known):
                    if match.end() - match.start() >= _LEAST_LENGTH:
                        codes = _codes(match[0])
                        total = float(ratio[codes[:-1], codes[1:]].sum())
                        if total >= LEAST_TOTAL and total >= LEAST_MEAN * len(codes):
                            found.append((match.start(), 3, match.end()))
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, span)], ["doc_id", "found"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, found array<struct<kind: string, start: long, end: long>>")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole ``documents`` table: counts and digest of known formats, all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(docs, train(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
