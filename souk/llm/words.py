"""Words of texts and 64-bit hashes of word sequences, as numpy arrays.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Sequences with equal hashes are taken as equal; with 64 bits, a chance match is as likely as
one in 2^64 for each pair of sequences.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hash a Python worker keeps; beyond it the store starts anew.
WORDS_KEPT = 300_000
#: An odd factor, and its inverse among 64-bit numbers.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Words whose bytes are hashed together.
TOGETHER = 1 << 14


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    if len(_hashes) > WORDS_KEPT:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def _powers(base: int, length: int) -> np.ndarray:
    factors = np.full(length, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def hash_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, one text after the other, and each text's number of words.

    No word becomes an object. A word's hash is the sum of its bytes, plus one each, times powers of
    ``FACTOR``: a difference of two running sums, divided by the power at the word's place.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    powers = inverses = np.zeros(0, np.uint64)
    for i in range(0, len(starts), TOGETHER):
        first, last = starts[i : i + TOGETHER], ends[i : i + TOGETHER]
        begin, length = first[0] - 1, last[-1] - first[0] + 1
        if length > len(powers):
            powers, inverses = _powers(FACTOR, length), _powers(INVERSE, length)
        sums = np.cumsum((data[begin : begin + length] + np.uint8(1)) * powers[:length])
        hashes[i : i + TOGETHER] = (sums[last - begin - 1] - sums[first - begin - 1]) * inverses[first - begin]
    bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
    return mix(hashes), np.diff(np.searchsorted(starts, bounds, side="right"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of hashes over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, by the place of the first."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(length if n else 0):
        total = total * np.uint64(FACTOR) + hashes[i : i + n]
    return mix(total)
