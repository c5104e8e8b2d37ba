"""Byte-level BPE: exact encoding by backtracking, decoding by an offset table.

A word is encoded from left to right with the longest token that matches at
each place, as an Aho-Corasick automaton finds them.  A token may follow its
predecessor only if BPE, merging the text of both, would leave them apart; the
merge table decides that.  If it would not, the next shorter token is tried, and
if none fits, the predecessor is taken back.  Places from which no valid
continuation exists are remembered, so the work is linear in the word's length,
and the result is the one that merging in rank order gives.

Each task encodes a distinct word once and keeps its ids.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.columns import unused
from ridelake.llm.words import text_slices

#: How byte-level vocabularies cut a text into words (the published pattern).
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words whose ids one task keeps.
CACHED_WORDS = 300_000


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairEncoder:
    """Encoder and decoder for a byte-level BPE vocabulary in ``tokenizers`` JSON form."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = _byte_letters()
        self.ids = vocabulary
        text = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Tokens in merge order: the 256 bytes first, then one per merge.
        order = {token: -1 for token in vocabulary if len(token) == 1}
        self.pairs: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[str, str]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.pairs[left, right] = rank
            if left + right not in order:
                order[left + right] = rank
                self.halves[left + right] = left, right
        self.order = order
        # The next shorter token that a token begins with.
        self.shorter = {
            token: next((token[:k] for k in range(len(token) - 1, 0, -1) if token[:k] in order), None) for token in order
        }
        self.automaton = ahocorasick.Automaton()
        for token in order:
            self.automaton.add_word(token, len(token))
        self.automaton.make_automaton()
        self.letter_of = {b: c for c, b in letters.items()}
        self.apart: dict[tuple[str, str], bool] = {}
        self.words = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.cache: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        # Decoding: all tokens' bytes in a row, and where each begins.
        pieces = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, at in vocabulary.items():
            pieces[at] = text(token)
        for token, at in self.special.items():
            pieces[at] = token.encode()
        self.blob = np.frombuffer(b"".join(pieces), np.uint8)
        self.offsets = np.cumsum([0, *map(len, pieces)])

    def compatible(self, left: str, right: str) -> bool:
        """Whether BPE keeps two tokens apart when it encodes their joined text.

        Undoes the merges next to the boundary, latest first.  A merge across the
        boundary that would have come before the undone ones tears the pair apart.
        """
        order, limit = self.order, len(self.pairs)
        while True:
            across = self.pairs.get((left, right))
            if across is not None and across < limit:
                return False
            # Of equal ranks, the merge further left happens first.
            if order[left] > order[right]:
                limit, left = order[left], self.halves[left][1]
            elif order[right] >= 0:
                limit, right = order[right] + 1, self.halves[right][0]
            else:
                return True

    def _keeps_apart(self, left: str, right: str) -> bool:
        """The same, remembered for the pairs that were asked for lately."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= CACHED_WORDS:
                self.apart.clear()
            known = self.apart[left, right] = self.compatible(left, right)
        return known

    def _tokens(self, word: str) -> list[str]:
        """Tokens of a word given in byte letters."""
        if word in self.order:
            return [word]
        # Matches come in the order of their ends, so the last one at a place is its longest.
        longest = [0] * len(word)
        for end, length in self.automaton.iter(word):
            longest[end - length + 1] = length
        found: list[str] = []
        dead: set[tuple[int, int]] = set()  # (place, length of the token before it)
        at, before, token = 0, None, word[: longest[0]]
        while at < len(word):
            while token is not None:
                end = at + len(token)
                if (end, len(token)) not in dead and (before is None or self._keeps_apart(before, token)):
                    break
                token = self.shorter[token]
            if token is not None:
                found.append(token)
                at, before = end, token
                token = word[at : at + longest[at]] if at < len(word) else None
            else:
                dead.add((at, len(before)))
                at -= len(before)
                token = self.shorter[found.pop()]
                before = found[-1] if found else None
        return found

    def _word(self, word: str) -> bytes:
        """Ids of a word as 32-bit numbers, remembered for the next time."""
        ids = self.cache.get(word)
        if ids is None:
            ids = self.earlier.get(word)
            if ids is None:
                letters = word.encode().decode("latin-1").translate(self.letter_of)
                ids = array("i", map(self.ids.__getitem__, self._tokens(letters))).tobytes()
            # When the words fill the cache, those that no one asks for again are forgotten.
            if len(self.cache) >= CACHED_WORDS:
                self.earlier, self.cache = self.cache, {}
            self.cache[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written out in it count as such."""
        parts, at = [], 0
        for special in self.specials.finditer(text):
            parts += map(self._word, self.words.findall(text, at, special.start()))
            parts.append(np.array([self.special[special[0]]], np.int32).tobytes())
            at = special.end()
        parts += map(self._word, self.words.findall(text, at) if at else self.words.findall(text))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        begin = self.offsets[ids]
        length = self.offsets[ids + 1] - begin
        total = np.cumsum(length)
        if not len(ids):
            return b""
        return self.blob[np.repeat(begin - total + length, length) + np.arange(total[-1])].tobytes()


_encoders: dict[int, BytePairEncoder] = {}


def _encoder(definition: str) -> BytePairEncoder:
    """The encoder of a definition, built once per Python worker."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = BytePairEncoder(definition)
    return _encoders[key]


def _replace(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    at = batch.schema.get_field_index(name)
    columns = list(batch.columns)
    columns[at] = values
    return pa.RecordBatch.from_arrays(columns, batch.schema.names)


def encode(docs: DataFrame, definition: str, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the text column replaced by an array of token ids named ``to``.

    ``definition`` is the JSON of a byte-level BPE tokenizer.  NULL counts as
    empty and gives no ids.  No special tokens are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    source = unused(docs, f"{to}_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(source))
            for start in text_slices(column, 4 << 20):
                rows = range(start.first, start.first + len(start))
                found = [encoder.encode(column[r].as_py() or "") for r in rows]
                ids = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found))
                )
                part = batch.slice(start.first, len(start))
                part = _replace(part, to, ids)
                yield _replace(part, source, pa.nulls(len(part), pa.string()))

    others = [c for c in docs.columns if c not in (text, to)]
    rows = docs.select(*others, F.col(text).alias(source), F.lit(None).cast("array<int>").alias(to))
    return rows.mapInArrow(run, rows.schema).drop(source)


def decode(tokens: DataFrame, definition: str, ids: str = "token_ids", to: str = "text") -> DataFrame:
    """``tokens`` with a column ``to`` holding the text of each row's token ids.

    Bytes that are not UTF-8 become U+FFFD; NULL ids give the empty text.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                texts = [
                    encoder.decode(x.values.to_numpy(zero_copy_only=False) if x.is_valid else np.zeros(0, int))
                    for x in column.slice(row, 500)
                ]
                yield _replace(part, to, pa.array([t.decode("utf-8", "replace") for t in texts]))

    others = [c for c in tokens.columns if c != to]
    rows = tokens.select(*others, F.lit(None).cast("string").alias(to))
    return rows.mapInArrow(run, rows.schema)


def read_definition(path: str) -> str:
    """The JSON text of a tokenizer file on the machine that submits the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Per document: id, number of tokens, digest of the ids, digest of the decoded text."""
    tokens = encode(docs.select("doc_id", "text"), definition)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(tokens, definition).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenization_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The round trip over the whole ``documents`` table.

    ``tokenizer`` is the path of the vocabulary file; by default the file
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), read_definition(path))
