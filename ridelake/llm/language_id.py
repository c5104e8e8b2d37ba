"""Language identification by a sparse multinomial logistic regression.

Features are hashed character n-grams (runs of two and three bytes), weighted by
TF-IDF with document frequencies from all training texts.  The regression is
trained with follow-the-regularised-leader and elastic-net penalties, which
leave useless n-grams at exactly zero.  Part of the sample is kept back to
calibrate the probabilities with a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.words import LOWER, mix, powers, text_slices

BUCKETS = 1 << 14
#: Labelled texts that the regression is trained on, about.  Languages share them
#: evenly, what a rare one leaves goes to the others.
MAX_LABELLED = 4_000
#: Texts that each language gets however many languages there are, if it has them.
LEAST_PER_LANGUAGE = 100
UNDETERMINED = "und"


def _counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, buckets, counts) of the n-grams of every text."""
    for texts in text_slices(column):
        data = LOWER[texts.data].astype(np.uint64)
        grams = []
        for size in (2, 3):
            count = max(len(data) - size + 1, 0)
            hashes = np.full(count, size, np.uint64)
            for k, factor in enumerate(powers(size + 1)[1:]):
                hashes += data[k : k + count] * factor
            grams.append((mix(hashes) % np.uint64(BUCKETS)).astype(np.int64))
        for row in range(len(texts)):
            begin, end = texts.offsets[row], texts.offsets[row + 1]
            own = np.concatenate([g[begin : max(end - k, begin)] for k, g in zip((1, 2), grams)])
            total = np.bincount(own, minlength=1)
            at = np.flatnonzero(total)
            yield texts.first + row, at, total[at]


@dataclass
class LanguageModel:
    """Weights per bucket and language, document-frequency weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[at]
        return values / max(float(np.sqrt(values @ values)), 1e-9)

    def probabilities(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.features(at, counts) @ self.weights[at] / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max())
    return raised / raised.sum()


def _follow_leader(
    model: LanguageModel, rows: list, passes: int = 4, rate: float = 1.0, l1: float = 0.05, l2: float = 0.05
) -> None:
    """Train ``model`` on (buckets, values, language) rows."""
    pull, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.Generator(np.random.PCG64(5))
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, values, language = rows[k]
            z, n = pull[at], squares[at]
            step = (1 + np.sqrt(n)) / rate + l2
            weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / step, 0.0)
            error = _softmax(values @ weights)
            error[language] -= 1
            slope = values[:, None] * error
            grown = n + slope * slope
            pull[at] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            squares[at] = grown
    step = (1 + np.sqrt(squares)) / rate + l2
    model.weights = np.where(np.abs(pull) > l1, (np.sign(pull) * l1 - pull) / step, 0.0)


def _share(sizes: list[int]) -> int:
    """The most texts that one language gives to the sample, given how many each has."""
    left = MAX_LABELLED
    for done, size in enumerate(sorted(sizes)):
        share = left // (len(sizes) - done)
        if size > share:
            return max(share, LEAST_PER_LANGUAGE)
        left -= size
    return max(sizes)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model from the texts with a language.

    Document frequencies come from all of them; the regression itself is fitted
    on about ``MAX_LABELLED`` different texts, those of each language with the
    smallest hashes, so that a rare language is learned from a table of any size.
    """
    rows = docs.where(F.col(lang).isNotNull() & (F.col(text) != "")).select(
        F.col(text).alias("text"), F.col(lang).alias("lang")
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            seen += len(batch)
            for _, at, _ in _counts(batch.column("text")):
                held[at] += 1
        held[BUCKETS] = seen  # the number of texts, as one more bucket
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["bucket", "n"])

    held = np.zeros(BUCKETS + 1)
    sums = rows.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in sums.collect():
        held[bucket] = n
    idf = np.log((1 + held[BUCKETS]) / (1 + held[:BUCKETS])) + 0.1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(at.astype(np.int32).tobytes(), n.astype(np.int32).tobytes()) for _, at, n in _counts(batch.column("text"))]
            at, n = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(at, pa.binary()), pa.array(n, pa.binary())], ["lang", "at", "n"]
            )

    # Copies of a text share its hash and count as one, so a text that makes up
    # a third of the rows can't fill the sample.
    ranked = rows.withColumn("rank", F.xxhash64("text"))
    sizes = dict(ranked.select("lang", "rank").distinct().groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)))
    # Hashes are spread evenly, so a share of their range holds that share of the texts.
    share = _share(list(sizes.values()))
    bounds = [(name, min(-(2**63) + 2**64 * share // size, 2**63 - 1)) for name, size in sizes.items()]
    bounds = docs.sparkSession.createDataFrame(bounds, "lang string, bound long")
    chosen = ranked.join(F.broadcast(bounds), "lang").where("rank <= bound")
    sample = chosen.groupBy("lang", "rank").agg(F.min("text").alias("text"))
    found = sample.select("lang", "text").mapInArrow(vectors, "lang string, at binary, n binary").collect()
    found.sort(key=lambda r: (r["lang"], r["at"], r["n"]))
    languages = sorted({r["lang"] for r in found})
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    data = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["n"], np.int32), languages.index(r["lang"])) for r in found if r["at"]]
    data = [data[k] for k in np.random.Generator(np.random.PCG64(3)).permutation(len(data))]
    training = [(at, model.features(at, n), language) for at, n, language in data]
    # Every fifth text of a language is kept back, so none is kept back as a whole.
    seen, kept_back, learned = [0] * len(languages), [], []
    for row in training:
        seen[row[2]] += 1
        (learned if seen[row[2]] % 5 else kept_back).append(row)
    _follow_leader(model, learned)
    scores = [(values @ model.weights[at], language) for at, values, language in kept_back]
    loss = lambda t: -sum(np.log(_softmax(s / t)[language] + 1e-12) for s, language in scores)
    model.temperature = float(min(np.geomspace(0.02, 5, 40), key=loss)) if scores else 1.0
    return model


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", others: tuple = ()) -> DataFrame:
    """Columns ``others`` of every row, with ``lang_pred`` and its probability ``score``.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*others, F.col(text).alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            letters = pc.match_substring_regex(column, r"\p{L}").fill_null(False).to_pylist()
            names, scores = [UNDETERMINED] * len(batch), [0.0] * len(batch)
            for row, at, counts in _counts(column):
                if letters[row] and model.languages:
                    chances = model.probabilities(at, counts)
                    best = int(chances.argmax())
                    names[row], scores[row] = model.languages[best], float(chances[best])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names), pa.array(scores)], [*batch.schema.names[:-1], "lang_pred", "score"]
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(predict, f"{kinds}{', ' if kinds else ''}lang_pred string, score double")


def identify_held_out(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predictions for every document by a model that learns only from those not held out."""
    rows = docs.select("doc_id", held_out.alias("held_out"), "text", "lang")
    return identify(rows, train(rows.where("NOT held_out")), others=("doc_id", "held_out"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole ``documents`` table; a fifth of it, chosen by id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_held_out(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
