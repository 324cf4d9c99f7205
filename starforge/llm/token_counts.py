"""Token counts of texts, without the tokens.

A word's count is the number of its symbols minus the merges that byte-pair
encoding makes among them. The symbols form a linked list, and a heap holds
the adjacent pairs that have a rank: the lowest one is merged until none is
left. No identifiers are written down.
"""

from __future__ import annotations

import functools
import heapq
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField

from starforge.llm.common import text_bytes, with_arrow_columns

#: Counts that a worker remembers of words and of their parts, and the longest word among them in bytes.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64


class Merges:
    """The ranked merges of a vocabulary, over numbered symbols."""

    def __init__(self, merges: list[list[str]], word_end: str):
        self.number: dict[str, int] = {}
        self.word_end = word_end
        self.ranks = {(self._of(left), self._of(right)): rank for rank, (left, right) in enumerate(merges)}
        self.merged = [self._of(left + right) for left, right in merges]

    def _of(self, symbol: str) -> int:
        return self.number.setdefault(symbol, len(self.number))

    def count(self, word: str) -> int:
        """The number of tokens in a word, given as one character for each of its bytes."""
        # A symbol that takes part in no merge needs no number of its own.
        symbols = [self.number.get(c, -1) for c in word[:-1]] + [self.number.get(word[-1] + self.word_end, -1)]
        rank_of, size = self.ranks.get, len(symbols)
        # The rank of the pair that begins at each symbol; an entry of the heap with another one is out of date.
        ranks = [*map(rank_of, zip(symbols, symbols[1:])), None]
        heap = [rank * size + at for at, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        before, after, tokens = list(range(-1, size - 1)), list(range(1, size + 1)), size
        while heap:
            rank, left = divmod(heapq.heappop(heap), size)
            if ranks[left] != rank:
                continue
            right, tokens = after[left], tokens - 1
            symbols[left], ranks[right] = self.merged[rank], None
            after[left] = following = after[right]
            ranks[left] = None
            if following < size:
                before[following] = left
                ranks[left] = rank = rank_of((symbols[left], symbols[following]))
                if rank is not None:
                    heapq.heappush(heap, rank * size + left)
            previous = before[left]
            if previous >= 0:
                ranks[previous] = rank = rank_of((symbols[previous], symbols[left]))
                if rank is not None:
                    heapq.heappush(heap, rank * size + previous)
        return tokens


class Remembered(dict):
    """Counts by key; a missing one is computed and kept if the key is short."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, key) -> int:
        tokens = self.count(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = tokens
        return tokens


class TokenCounter:
    """Counts the tokens of texts as the file's own library would.

    The file's rules for normalising a text and splitting it into words are
    applied by that library. They never look across ASCII white space, so each
    stretch between it is split by itself, and the count remembered.
    """

    def __init__(self, file: bytes):
        model = json.loads(file)
        rules = tokenizers.Tokenizer.from_buffer(file)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        # The strings of special tokens are one token each wherever they stand.
        special = sorted((t["content"] for t in model["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.parts = Remembered(Merges(merges, model["model"]["end_of_word_suffix"] or "").count)
        self.words = Remembered(self._count_word)

    def _count_word(self, word: bytes) -> int:
        text = word.decode()
        pieces = self.special.split(text)
        return len(pieces) - 1 + sum(self.parts[part] for piece in pieces if piece
                                     for part, _ in self.split(self.normalize(piece)))

    def __call__(self, text: bytes) -> int:
        return sum(map(self.words.__getitem__, text.split()))


@functools.lru_cache(maxsize=1)
def counter_of(file: bytes) -> TokenCounter:
    """A worker's counter for the content of a tokenizer file."""
    return TokenCounter(file)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Append n_bytes, n_tokens and over_limit, which is true for more than ``limit`` tokens.

    ``tokenizer_file`` is a JSON file of a byte-level vocabulary with word
    ends. Every row comes back, repeated or not. A null text counts as empty,
    which has no bytes and no tokens. Columns of ``docs`` with the names of
    the new ones are replaced; all others stay as they are.
    """
    file = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        count = counter_of(file.value)
        data, ends = text_bytes(rows.column(text))
        tokens = np.array([count(data[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], np.int64)
        return [pa.array(np.diff(ends)), pa.array(tokens), pa.array(tokens > limit)]

    return with_arrow_columns(docs, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()),
                                     StructField("over_limit", BooleanType())], compute)


def document_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The counts of every document's text by doc_id."""
    return count_tokens(docs.select(F.col("doc_id"), "text"), tokenizer_file).drop("text")
