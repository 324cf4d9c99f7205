"""Byte-level BPE by prefix dynamic programming.

The BPE encoding of a byte string ends in one particular token, and so does
the encoding of each of its prefixes. ``last[i]``, the last token of the
prefix of ``i`` bytes, is the only token that ends there and follows
``last[i - its length]`` as BPE itself would have it. The whole encoding is
read backwards from ``last``. The table makes appends exact without
re-encoding what stands before, and an edit is re-encoded only until the old
and new tables agree again.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField

from starforge.llm.common import with_arrow_columns

#: Unicode's White_Space, which Python's own ``\s`` exceeds by four control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The published split pattern of the vocabulary: each match is encoded by itself.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPLIT = regex.compile(PATTERN.replace(r"[^\s", "[^" + SPACE).replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]"))
#: A space amid white space, where a text can't be cut before it is split by the pattern.
UNCUTTABLE = regex.compile(r"[S] [S]".replace("S", SPACE))
#: Encoded words that a worker remembers, the longest word among them, and remembered pairs of tokens.
REMEMBERED, LONGEST_REMEMBERED, REMEMBERED_PAIRS = 450_000, 64, 350_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids, from a rank file or a tokenizer's JSON file."""
    if not data.lstrip().startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    model = json.loads(data)
    # The JSON file writes bytes as printable characters: those that print stand for
    # themselves, the others follow from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"] for t in model["added_tokens"] if t["special"]}
    return {bytes(byte_of[c] for c in token): rank
            for token, rank in model["model"]["vocab"].items() if token not in special}


class Pairs(dict):
    """Whether two tokens may stand side by side, remembered by pair."""

    def __init__(self, decide):
        super().__init__()
        self.decide = decide

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        self[pair] = answer = self.decide(*pair)
        return answer


class Vocabulary:
    """Tokens, and the two tokens that BPE merges into each."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.single = [ranks.get(bytes([b])) for b in range(256)]
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int] | None] = [None] * len(self.tokens)
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                pair = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if max(pair) < rank and self.adjacent(*pair):
                    self.parts[rank] = pair
                    self.merged[pair] = rank
                    break
        self.pairs = Pairs(self.adjacent)

    def adjacent(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side.

        Merges are undone from the latest to the earliest on both sides of
        the border. BPE would have crossed the border if the two tokens that
        touch it at some time form a token that comes before the merge which
        next took one of them away.
        """
        before = len(self.tokens)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            left_parts, right_parts = self.parts[left], self.parts[right]
            if left_parts is None and right_parts is None:
                return True
            # Of equal tokens BPE merges the left one first, so the right one is undone first.
            if right_parts is None or (left_parts is not None and left > right):
                before, left = left, left_parts[1]
            else:
                # At equal rank the leftmost merge wins, and the border lies left of this one.
                before, right = right + 1, right_parts[0]


class PrefixEncoding:
    """The encoding of one byte string, kept as the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; prefixes encoded so far stay as they are."""
        self.data += more
        self._extend(len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``end``; return how many prefixes were redone."""
        tail, old_size = self.last[end + 1:], len(self.data)
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start + 1:]
        shift, same = len(self.data) - old_size, 0
        for at in range(start + 1, len(self.data) + 1):
            self._extend(at)
            behind = at - shift - end  # bytes of the unchanged tail read so far
            same = same + 1 if behind > 0 and tail[behind - 1] == self.last[at] else 0
            # A token depends on the bytes it covers and on the token before it.
            if same >= 2 * self.vocabulary.longest:
                self.last += tail[behind:]
                return at - start
        return len(self.data) - start

    def _extend(self, size: int) -> None:
        """Find the last token of each further prefix up to ``size`` bytes."""
        token_of, pairs, single = self.vocabulary.ranks.get, self.vocabulary.pairs, self.vocabulary.single
        data, last = self.data, self.last
        for end in range(len(last), size + 1):
            # Some token always fits, so the search for a longer one ends.
            start = end - 1
            token = single[data[start]]
            while token is None or (start and not pairs[last[start], token]):
                start -= 1
                token = token_of(data[start:end])
            last.append(token)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Words(dict):
    """Encoded words as 32-bit ids; encodes a missing one."""

    def __init__(self, encode, before: str = ""):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(self.before + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes whole texts, word by word.

    A space between two characters that aren't both white space always
    begins a match of the split pattern, so words cut there are encoded
    apart and remembered.
    """

    def __init__(self, ids_of):
        def encode(word: str) -> bytes:
            return array("I", ids_of(word)).tobytes()

        self.first, self.next, self.whole = Words(encode), Words(encode, " "), encode

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if UNCUTTABLE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return b"".join([self.first[first], *map(self.next.__getitem__, rest)])


@functools.lru_cache(maxsize=2)
def vocabulary_of(data: bytes) -> Vocabulary:
    return Vocabulary(read_ranks(data))


@functools.lru_cache(maxsize=2)
def encoder_of(data: bytes) -> TextEncoder:
    """A worker's encoder for the content of a vocabulary file."""
    vocabulary = vocabulary_of(data)
    # Words differ more often by the marks around them than by their letters.
    matches = Words(lambda match: array("I", PrefixEncoding(vocabulary, match.encode()).ids()))
    return TextEncoder(lambda text: chain.from_iterable(map(matches.__getitem__, SPLIT.findall(text))))


def encode_texts(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Append the token ids of every whole text.

    Null and empty texts have no ids. The vocabulary file is read once on the
    driver and sent to the executors, so they need no copy of it.
    """
    file = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        encode = encoder_of(file.value)
        found = [encode(t) for t in rows.column(text).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        flat = np.frombuffer(b"".join(found), np.uint32).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]

    return with_arrow_columns(docs, [StructField(ids, ArrayType(IntegerType()))], compute)


def decode_ids(docs: DataFrame, vocabulary_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Append the bytes that a column of token ids stands for; null ids give no bytes."""
    file = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        token = vocabulary_of(file.value).tokens.__getitem__
        column = rows.column(ids)
        flat, out = column.flatten().to_numpy(zero_copy_only=False).tolist(), []
        end = 0
        for size in column.value_lengths().fill_null(0).to_pylist():
            out.append(b"".join(map(token, flat[end:end + size])))
            end += size
        return [pa.array(out, pa.binary())]

    return with_arrow_columns(docs, [StructField(decoded, BinaryType())], compute)


def token_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document: how many tokens its text has, and digests of its ids and of the decoded bytes.

    A row comes back for every row of ``docs``, repeated or not. The ids are
    decoded where they were made, so only the digests leave the worker.
    """
    file = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        encode, tokens = encoder_of(file.value), vocabulary_of(file.value).tokens
        sizes, of_ids, of_text = [], [], []
        for text in rows.column("text").to_pylist():
            ids = np.frombuffer(encode(text), np.uint32).tolist()
            sizes.append(len(ids))
            of_ids.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
            of_text.append(hashlib.sha256(b"".join(map(tokens.__getitem__, ids))).hexdigest())
        return [pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]

    return with_arrow_columns(docs.select("doc_id", "text"), [
        StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType())], compute).drop("text")
