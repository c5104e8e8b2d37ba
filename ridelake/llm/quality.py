"""Quality classifier by importance resampling.

Two generative models of hashed character n-grams and words are learned: one from
labelled good documents (the target), one from the whole raw corpus.  A document's
weight is the mean logarithm of how much more likely its n-grams are under the
target, and a share for its words.  Only n-grams and words that clearly speak
against the target count, so that a few bad passages are not made up for by a long
ordinary text.  N-grams tell junk from prose; words tell the few toxic ones of a
text that is ordinary otherwise, in rarer languages too.  Noise has n-grams that neither
model knows, so a text with more unknown ones than any labelled good text pays for the
excess, and a text without words weighs least of all.  The documents with the
largest weight plus Gumbel noise are kept, a sample without replacement.  How
many are kept follows from the labels: as many as weigh at least as much as the
cut that best tells good from bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.columns import unused
from ridelake.llm.words import ALPHANUMERIC, LOWER, mix, powers, split_words, text_slices

NGRAM = 6
BUCKETS = 1 << 18
#: Observations by which a bucket's ratio is drawn towards 1.
SMOOTHING = 5.0
#: Log ratios above this say nothing about a document.
AGAINST = -0.5
WORD_BUCKETS = 1 << 20
WORD_SMOOTHING = 2.0
WORD_AGAINST = -1.2
#: Share of the words in the weight.  Their sum is divided by the root of the text's
#: length, as the noise of ordinary words grows, so that length hides no toxic word.
WORD_SHARE = 0.06
#: Labelled documents that the target model and the cut are learned from, at most.
MAX_LABELLED = 10_000
#: Size of the noise in units of the weight.
TEMPERATURE = 0.001
#: What a text pays for n-grams that no good text has, beyond the usual share of them.
NOVELTY = 10.0
#: Weight of a text without words.
WORDLESS = -100.0


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, bucket per byte, its bounds, bucket per word, its bounds) of some texts.

    A byte has the n-gram that ends there; the first bytes of a text, where none
    ends, have bucket 0.  Word buckets follow those of the n-grams.
    """
    for texts in text_slices(column):
        data = LOWER[texts.data].astype(np.uint64)
        count = max(len(data) - NGRAM + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for k, factor in enumerate(powers(NGRAM + 1)[1:]):
            hashes += data[k : k + count] * factor
        buckets = np.zeros(len(data), np.int64)
        buckets[len(data) - count :] = 1 + mix(hashes) % np.uint64(BUCKETS - 1)
        for k in range(NGRAM - 1):
            buckets[np.minimum(texts.offsets[:-1] + k, texts.offsets[1:] - 1)[np.diff(texts.offsets) > 0]] = 0
        words = split_words(texts, ALPHANUMERIC)
        yield texts.first, buckets, texts.offsets, BUCKETS + (words.hash % np.uint64(WORD_BUCKETS)).astype(np.int64), words.bounds


def _against(raw: np.ndarray, target: np.ndarray, smoothing: float, limit: float) -> np.ndarray:
    """Log ratio per bucket of the target model to the raw model, where it is below ``limit``, else 0."""
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratio = np.log((target + smoothing) / (expected + smoothing))
    return np.where(ratio < limit, ratio, 0)


def _model(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log ratio per bucket of the target model to the raw model, and which n-grams the target lacks.

    ``docs`` has text and good.
    """
    pieces, size = 64, BUCKETS + WORD_BUCKETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            good = batch.column("good").fill_null(False).to_numpy(zero_copy_only=False)
            for first, grams, gram_bounds, words, word_bounds in _features(batch.column("text")):
                buckets = np.concatenate([grams, words])
                counts[0] += np.bincount(buckets, minlength=size)
                own = good[first : first + len(gram_bounds) - 1]
                chosen = np.concatenate([np.repeat(own, np.diff(b)) for b in (gram_bounds, word_bounds)])
                counts[1] += np.bincount(buckets[chosen], minlength=size)
        yield _pieces(range(pieces), np.split(counts, pieces, axis=1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, blob in zip(batch.column("piece").to_pylist(), batch.column("counts")):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(blob.as_buffer(), np.int64)
        yield _pieces(sums, sums.values())

    schema = "piece long, counts binary"
    parts = docs.select("text", "good").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema)
    counts = np.zeros((2, pieces, size // pieces))
    for piece, blob in parts.collect():
        counts[:, piece] = np.frombuffer(blob, np.int64).reshape(2, -1)
    raw, target = counts.reshape(2, -1)
    grams = _against(raw[:BUCKETS], target[:BUCKETS], SMOOTHING, AGAINST)
    grams[0] = 0
    new = target[:BUCKETS] == 0
    new[0] = False
    return np.concatenate([grams, _against(raw[BUCKETS:], target[BUCKETS:], WORD_SMOOTHING, WORD_AGAINST)]), new


def _pieces(numbers, counts) -> pa.RecordBatch:
    blobs = [np.ascontiguousarray(c).tobytes() for c in counts]
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(blobs, pa.binary())], ["piece", "counts"])


def _best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on labelled documents are best called good; losing a good one counts twice."""
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / max(good.sum(), 1)
    caught = np.concatenate([[0], np.cumsum(~good)]) / max((~good).sum(), 1)
    at = int(np.argmax(caught - 2 * lost))
    edges = np.concatenate([[weights[0] - 1], (weights[1:] + weights[:-1]) / 2, [weights[-1] + 1]])
    return float(edges[at])


def _usual_novelty(novel: np.ndarray, good: np.ndarray) -> float:
    """The largest share of new n-grams in labelled good documents, with a tenth to spare."""
    return float(1.1 * novel[good].max()) if good.any() else np.inf


def weigh(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """(doc_id, weight) of every document, and the cut between good and bad ones."""
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
        # A document labelled more than once is good only if every label says so.
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .select(
            F.col("doc_id").alias("_labelled"),
            ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"),
            # The cut is learned from labels that the model has not seen.
            (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(3)) == 0).alias("for_cut"),
        )
    )
    known = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_labelled"), "left").drop("_labelled")
    learned = known.select("text", (F.col("good") & ~F.col("for_cut")).alias("good"))
    model = docs.sparkSession.sparkContext.broadcast(_model(learned))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratio, new = model.value
        for batch in batches:
            weights, novel = np.zeros(len(batch)), np.zeros(len(batch))
            for first, grams, gram_bounds, words, word_bounds in _features(batch.column("text")):
                of_grams, of_words = (
                    np.diff(np.concatenate([[0.0], np.cumsum(ratio[buckets])])[bounds])
                    for buckets, bounds in ((grams, gram_bounds), (words, word_bounds))
                )
                own, size, count = slice(first, first + len(of_grams)), np.diff(gram_bounds) + 100, np.diff(word_bounds)
                weights[own] = of_grams / size + WORD_SHARE * of_words / np.sqrt(count + 100)
                weights[own][count == 0] = WORDLESS
                novel[own] = np.diff(np.concatenate([[0], np.cumsum(new[grams])])[gram_bounds]) / size
            columns = [batch.column("doc_id"), batch.column("good"), pa.array(weights), pa.array(novel)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "good", "weight", "novel"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    good = F.when(F.col("for_cut"), F.col("good")).alias("good")
    scored = known.select("doc_id", "text", good).mapInArrow(
        score, f"doc_id {kind}, good boolean, weight double, novel double"
    ).checkpoint()
    labelled = scored.where("good IS NOT NULL").select("weight", "good", "novel").limit(2 * MAX_LABELLED).collect()
    if not labelled:
        return scored.select("doc_id", "weight"), -np.inf
    weights, good, novel = map(np.array, zip(*labelled))
    usual = _usual_novelty(novel, good)
    cut = _best_cut(weights - NOVELTY * np.maximum(novel - usual, 0), good)
    excess = F.greatest(F.col("novel") - F.lit(usual), F.lit(0.0))
    return scored.select("doc_id", (F.col("weight") - NOVELTY * excess).alias("weight")), cut


def _largest(scored: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows with the largest ``key``, without sorting all of them.

    The value range is narrowed by histograms until few rows share the last bin.
    """
    low, high = scored.agg(F.min("key"), F.max("key")).first()
    above = 0
    while True:
        width = (high - low) / 1000
        inside = scored.where(F.col("key").between(low, high))
        bins = F.least(F.floor((F.col("key") - low) / width), F.lit(999)) if width > 0 else F.lit(0)
        rows = inside.groupBy(bins.alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")
        ).orderBy(F.desc("bin")).collect()
        for row in rows:
            if above + row["n"] > count:
                break
            above += row["n"]
        else:
            return scored.where(F.col("key") >= low)
        low, high, n = row["low"], row["high"], row["n"]
        if n <= 10_000 or low == high:
            last = scored.where(F.col("key").between(low, high)).orderBy(F.desc("key"), "doc_id")
            return scored.where(F.col("key") > high).union(last.limit(count - above))


def select_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The sampled documents: doc_id, ``weight`` and the noisy ``key`` they were chosen by.

    ``labels`` has doc_id, quality and toxic (1 or 0); at most MAX_LABELLED rows
    of it are used, chosen by a hash of the id.  Good documents have quality 1 and
    aren't toxic.  Texts without words (NULL included) weigh least.  Without labels
    all documents are kept.
    """
    scored, cut = weigh(docs.select("doc_id", "text"), labels)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = scored.withColumn("key", F.col("weight") - TEMPERATURE * F.log(-F.log(uniform)))
    count = scored.where(F.col("weight") >= cut).count()
    return _largest(keyed, count) if count else keyed.limit(0)


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose documents are sampled, with all their columns."""
    chosen = unused(docs, "chosen")
    sampled = select_quality(docs, labels).select(F.col("doc_id").alias(chosen)).distinct()
    return docs.join(sampled, F.col("doc_id").eqNullSafe(F.col(chosen)), "left_semi")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sampled documents of the whole ``documents`` table."""
    return select_quality(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
