"""Language identification by unigrams of pieces, summed over all segmentations.

The pieces are the tokens of a fixed public vocabulary. Each language has a
probability for every piece. A word may be cut into pieces in many ways; the
forward algorithm adds up the probabilities of all of them, so no segmentation
has to be chosen. A text is as likely in a language as its words are, and the
language that makes it likeliest is predicted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from starforge.llm.bpe import read_ranks
from starforge.llm.common import held_out, unused, with_arrow_columns

UNKNOWN = "und"
#: White space that never occurs in a word but for the space before it, so pieces with it fit nowhere.
INSIDE_NO_WORD = re.compile(rb"[\x09-\x0D]|.\x20", re.S)
#: Odd multiplier of the hash by which pieces are found.
FACTOR = 0x9E3779B97F4A7C15
#: Places in words, times pieces and languages, that one step works on; bounds the memory.
ROOM = 1 << 20
#: Least probability that sums of plain numbers may reach.
SMALLEST = 1e-290
#: Documents of each language to learn from, and the words of them that are most frequent.
#: Both bound what reaches the driver; predictions always use every word.
SAMPLE, SAMPLE_WORDS = 1500, 25_000
#: Longest word, in bytes, to learn from; predictions use words of any length.
SAMPLE_WORD_BYTES = 500


class Pieces:
    """Pieces of a vocabulary, found in words by hash. All single bytes are among them."""

    def __init__(self, tokens: set[bytes]) -> None:
        tokens = tokens | {bytes([b]) for b in range(256)}
        self.tokens = sorted(tokens, key=self._hash)
        self.keys = np.array([self._hash(t) for t in self.tokens], np.uint64)
        self.lengths = np.array(sorted({len(t) for t in tokens}))
        self.starts = np.zeros(1 << 20, bool)
        self.starts[self.keys >> np.uint64(44)] = True
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces have the same hash")

    @staticmethod
    def _hash(token: bytes) -> int:
        key = 1
        for byte in token:
            key = (key * FACTOR + byte) % 2**64
        return key

    @classmethod
    def read(cls, vocabulary: bytes) -> "Pieces":
        return cls({t for t in read_ranks(vocabulary) if not INSIDE_NO_WORD.search(t)})

    def prefixes(self, words: np.ndarray) -> np.ndarray:
        """Hashes of all prefixes of words of equal length, from which those of all parts follow."""
        out = np.zeros((len(words), words.shape[1] + 1), np.uint64)
        for i in range(words.shape[1]):
            out[:, i + 1] = out[:, i] * np.uint64(FACTOR) + words[:, i]
        return out

    def between(self, prefixes: np.ndarray, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """The piece from ``start`` to ``end`` in every word, or ``len(keys)`` if there is none; one of both is a list."""
        powers = np.array([pow(FACTOR, int(n), 2**64) for n in np.atleast_1d(end - start)], np.uint64)
        before, after = (prefixes[:, np.atleast_1d(at)] for at in (start, end))
        key = after - (before - np.uint64(1)) * powers
        # Most parts of words are no piece, which the first bits of their hash tell already.
        likely = self.starts[key >> np.uint64(44)]
        some = key[likely]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out = np.full(key.shape, len(self.keys))
        out[likely] = np.where(self.keys[at] == some, at, len(self.keys))
        return out


def words_by_length(words: list[bytes], columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as a matrix of bytes, with their numbers, in parts that fit into ``ROOM``."""
    groups: dict[int, list[int]] = {}
    for number, word in enumerate(words):
        groups.setdefault(len(word), []).append(number)
    for length, numbers in groups.items():
        step = max(1, ROOM // (columns * max(1, length)))
        for start in range(0, len(numbers), step):
            part = numbers[start:start + step]
            yield np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), length), np.array(part)


def log_sum(logs: np.ndarray) -> np.ndarray:
    """Logarithm of the sum over the second axis of the numbers with these logarithms."""
    top = logs.max(1)
    return top + np.log(np.exp(logs - top[:, None]).sum(1))


def forward(pieces: Pieces, prefixes: np.ndarray, chance: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Log probability of each prefix of every word, over all segmentations; a column per language.

    ``plain`` is ``exp(chance)``. Sums are made of plain numbers, which is
    fastest, unless a word is so long that they could become too small.
    """
    width = prefixes.shape[1] - 1
    total = np.zeros((len(prefixes), width + 1, chance.shape[1]))
    small = width * np.log(max(plain[:-1].min(), SMALLEST)) < np.log(SMALLEST)
    sums = [np.ones((len(prefixes), chance.shape[1]))]
    for end in range(1, width + 1):
        starts = end - pieces.lengths[pieces.lengths <= end]
        found = pieces.between(prefixes, starts, end)
        if small:
            total[:, end] = log_sum(total[:, starts] + chance[found])
            continue
        here = np.zeros_like(sums[0])
        for start, piece in zip(starts, found.T):
            rows = np.flatnonzero(piece < len(pieces.keys))
            here[rows] += sums[start][rows] * plain[piece[rows]]
        sums.append(here)
        total[:, end] = np.log(here)
    return total


@dataclass
class LanguageModel:
    """Log probabilities of pieces: a row per piece and one more, of minus infinity, for what is no piece."""

    languages: list[str]
    pieces: Pieces
    chance: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language."""
        out, plain = np.zeros((len(words), len(self.languages))), np.exp(self.chance)
        for group, numbers in words_by_length(words, len(self.languages)):
            out[numbers] = forward(self.pieces, self.pieces.prefixes(group), self.chance, plain)[:, -1]
        return out

    @classmethod
    def fit(cls, counts: dict[str, dict[bytes, int]], pieces: Pieces, rounds: int = 4) -> "LanguageModel":
        """Learn piece probabilities from word counts by expectation maximisation."""
        languages, size = sorted(counts), len(pieces.keys)
        chance = np.full((size + 1, len(languages)), -np.inf)
        for column, language in enumerate(languages):
            words = sorted(counts[language])
            times = np.array([counts[language][w] for w in words], float)
            p = np.append(np.full(size, -np.log(size)), -np.inf)[:, None]
            for _ in range(rounds):
                seen = np.full(size + 1, 0.01)
                for group, numbers in words_by_length(words, 1):
                    seen += cls._uses(pieces, pieces.prefixes(group), p, times[numbers])
                p[:-1, 0] = np.log(seen[:-1] / seen[:-1].sum())
            chance[:, column] = p[:, 0]
        return cls(languages, pieces, chance)

    @staticmethod
    def _uses(pieces: Pieces, prefixes: np.ndarray, chance: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur so many ``times``."""
        width, size = prefixes.shape[1] - 1, len(chance)
        before = forward(pieces, prefixes, chance, np.exp(chance))[:, :, 0]
        after, uses = np.zeros_like(before), np.zeros(size)
        for start in range(width - 1, -1, -1):
            ends = start + pieces.lengths[pieces.lengths <= width - start]
            found = pieces.between(prefixes, start, ends)
            logs = after[:, ends] + chance[found, 0]
            after[:, start] = log_sum(logs)
            share = np.exp(logs + (before[:, start] - before[:, width])[:, None]) * times[:, None]
            uses += np.bincount(found.ravel(), weights=share.ravel(), minlength=size)
        return uses


def fit_language_model(docs: DataFrame, vocabulary_file: str) -> LanguageModel | None:
    """Learn from documents outside the held-out third that name their language.

    Takes the ``SAMPLE`` documents of each language whose ids hash lowest and
    counts their words with Spark. None if no such document has words.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (known.select("doc_id", "lang").distinct()
              .withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= SAMPLE).drop("_nth"))
    words = (known.select("doc_id", "lang", "text").join(sample, ["doc_id", "lang"])
             .select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
             .where((F.col("word") != "") & (F.octet_length("word") <= SAMPLE_WORD_BYTES)).groupBy("lang", "word").count())
    often = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    rows = words.withColumn("_nth", F.row_number().over(often)).where(F.col("_nth") <= SAMPLE_WORDS).collect()
    counts: dict[str, dict[bytes, int]] = {}
    for r in rows:
        counts.setdefault(r["lang"], {})[b" " + r["word"].encode()] = r["count"]
    return LanguageModel.fit(counts, Pieces.read(Path(vocabulary_file).read_bytes())) if counts else None


def identify_language(docs: DataFrame, model: LanguageModel | None, language: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """Append the likeliest language of every whole text and its probability among those learned.

    ``und`` with score 0 stands for a null text, one without a letter, and
    every text if there is no model. Ties go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        texts, known = rows.column("text"), shared.value
        lettered = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
        if known is None or not lettered.any():
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        scores = known.word_scores([b" " + w.encode() for w in coded.dictionary.to_pylist()])
        owner = np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
        index = coded.indices.to_numpy()
        total = np.stack([np.bincount(owner, weights=column[index], minlength=len(texts)) for column in scores.T], 1)
        best = total.argmax(1)
        chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [pa.array(np.where(lettered, np.array(known.languages, object)[best], UNKNOWN), pa.string()),
                pa.array(np.where(lettered, chance, 0.0))]

    return with_arrow_columns(docs, [StructField(language, StringType()), StructField(score, DoubleType())], compute)


def predicted_languages(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out from learning."""
    found = identify_language(docs.select("doc_id", "text"), fit_language_model(docs, vocabulary_file))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, vocabulary_file: str, least: float = 0.5) -> DataFrame:
    """The documents written in a learned language with at least that probability, with their own columns only."""
    language, chance = unused(docs, "language"), unused(docs, "chance")
    found = identify_language(docs, fit_language_model(docs, vocabulary_file), language, chance)
    return found.where((F.col(language) != UNKNOWN) & (F.col(chance) >= least)).drop(language, chance)
