"""A smoothed bigram model of a corpus, and the log-probability of every text under it.

The model is a weighted automaton.  A state is the previous token.  It has an
arc for every token that followed it in training, weighted with the smoothed
probability; any other token takes the failure arc, which costs a weight and
leads to the unigram state, where every token has an arc.  One pass from left to
right adds up the logarithms.  The state after a token is that token, so the
whole pass over many texts is a handful of array look-ups.

No task holds the whole automaton: each pack of documents gets the counts of
the states and arcs that its texts visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.corpus_counts import (
    Keys,
    count_keys,
    pack_rows,
    read_answers,
    unpack,
    with_answers,
)
from ridelake.llm.words import mix, powers, split_words, text_slices

#: Weight of the unigram estimate in a state, as a number of observations.
PRIOR = 5.0

_END = mix(np.array([1], np.uint64))
_START = mix(np.array([2], np.uint64))


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of some rows (words, then an end), the states before them, tokens per row."""
    found, lengths = [], []
    for texts in text_slices(rows["text"]):
        words = split_words(texts)
        found.append(np.insert(words.hash, words.bounds[1:], _END[0]))
        lengths.append(np.diff(words.bounds) + 1)
    tokens, length = np.concatenate(found), np.concatenate(lengths)
    states = np.concatenate([_START, tokens[:-1]])
    states[np.cumsum(length)[:-1]] = _START[0]
    return tokens, states, length


def _arcs(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(states * powers(2)[1] + tokens)


def _observed(rows: pa.Table) -> list[Keys]:
    """Tokens and arcs of a pack, counted where the row is for training."""
    tokens, states, length = _tokens(rows)
    train = np.repeat(~rows["held_out"].to_numpy(), length)
    out = []
    for values in (tokens, _arcs(states, tokens)):
        keys, at = np.unique(values, return_inverse=True)
        out.append((keys, np.bincount(at, train, len(keys)).astype(np.int64), None))
    return out


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``held_out``, token counts, and log10 probabilities of its text.

    The model learns from the rows that are not ``held_out``.  Tokens are runs
    of anything but white space, A-Z lower-cased, and one end per text; NULL
    counts as empty.  ``base_score`` uses single tokens with add-a-half
    smoothing; ``score`` mixes that with how often the token followed its
    predecessor, and trusts frequent predecessors more.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text")
    )
    packs = pack_rows(rows)
    answers = count_keys(packs, _observed)
    sums = {
        r["keys"]: r
        for r in answers.where("pack IS NULL").groupBy("keys").agg(
            F.sum("distinct").alias("distinct"), F.sum("singles").alias("singles"), F.sum("total").alias("total")
        ).collect()
    }
    total = sums[0]["total"] if sums else 0
    distinct = sums[0]["distinct"] if sums else 0
    # Share of observations whose arc was seen only once: the chance of a new arc.
    unseen = max(sums[1]["singles"] / total, 1e-3) if total else 1.0
    starts = rows.where("NOT held_out").count()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob, reply in zip(batch.column("rows"), batch.column("answers")):
                table = unpack(blob)
                tokens, states, length = _tokens(table)
                _, at = np.unique(tokens, return_inverse=True)
                seen = read_answers(reply, 0)[0][at]
                _, at = np.unique(_arcs(states, tokens), return_inverse=True)
                arc = read_answers(reply, 1)[0][at]
                visits = np.concatenate([[starts], seen[:-1]])
                visits[np.cumsum(length)[:-1]] = starts
                single = (seen + 0.5) / (total + 0.5 * (distinct + 1))
                failure = (PRIOR + unseen * visits) / (PRIOR + visits)
                weight = (1 - failure) * arc / np.maximum(visits, 1) + failure * single
                heads = np.cumsum(length) - length
                yield pa.RecordBatch.from_arrays(
                    [
                        table["doc_id"].combine_chunks(),
                        table["held_out"].combine_chunks(),
                        pa.array(length, pa.int64()),
                        pa.array(np.add.reduceat((seen > 0).astype(np.int64), heads)),
                        pa.array(np.full(len(length), total, np.int64)),
                        pa.array(np.add.reduceat(np.log10(single), heads)),
                        pa.array(np.add.reduceat(np.log10(weight), heads)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return with_answers(packs, answers).mapInArrow(
        walk,
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double",
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a fifth of it, chosen by id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
