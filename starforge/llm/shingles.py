"""Sets of word shingles and their MinHash signatures, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
#: Hashes in a signature.
HASHES = 60
_RANDOM = np.random.default_rng(20_240_607)
_FACTORS = _RANDOM.integers(1, 2 ** 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2 ** 63, HASHES, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Places of the parities of a set, a multiple of 64.
PLACES = 1024
#: Shingles hashed at once for a signature.
_CHUNK = 256


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted 64-bit hashes of the distinct shingles of each text.

    Letters A-Z count as a-z, and words are what stands between ASCII white
    space. A text with fewer than ``WORDS`` words has one shingle of them
    all, one without words has none.
    """
    texts = len(offsets) - 1
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    opens = np.concatenate([[True], gap[:-1]])[:len(data)]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    begins = np.flatnonzero(~gap & opens)
    if not len(begins):
        return [np.empty(0, np.uint64)] * texts
    # A word's hash is the sum of its bytes, each scattered with its place in the word.
    word = np.zeros(len(data), np.int64)
    word[begins] = 1
    place = np.arange(len(data)) - begins[np.maximum(np.cumsum(word) - 1, 0)]
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    codes = _mix(place.astype(np.uint64) * np.uint64(256) + lower + _STEP)
    codes[gap] = 0
    words = _mix(np.add.reduceat(codes, begins))

    firsts = np.searchsorted(begins, offsets)
    joined = words.copy()
    for ahead in range(1, WORDS):
        joined[:-ahead] = joined[:-ahead] * _STEP + words[ahead:]
    joined = _mix(joined)
    out = []
    for start, end in zip(firsts[:-1], firsts[1:]):
        if end - start >= WORDS:
            out.append(np.unique(joined[start:end - WORDS + 1]))
        else:
            whole = np.zeros(min(1, end - start), np.uint64)
            for w in words[start:end]:
                whole = whole * _STEP + w + np.uint64(1)
            out.append(_mix(whole))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a set that isn't empty: two sets agree in as many places as they are similar."""
    least = np.full(HASHES, 2 ** 64 - 1, np.uint64)
    for start in range(0, len(shingles), _CHUNK):
        part = shingles[start:start + _CHUNK, None]
        np.minimum(least, (part * _FACTORS + _TERMS).min(0), out=least)
    return (least >> np.uint64(33)).astype(np.int32)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PLACES`` places that hashes fall on, whether an odd number of shingles do, packed in 64-bit numbers."""
    odd = np.bincount((shingles % np.uint64(PLACES)).astype(np.int64), minlength=PLACES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)
