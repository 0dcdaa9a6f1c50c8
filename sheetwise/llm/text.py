"""Words and word shingles of one text, as NumPy arrays; used inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Texts come as UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import xxhash

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, in order; a shorter text is one run."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[i:n + i]
    return mix(out)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of the text (ASCII letters lower-cased), sorted."""
    return np.unique(window_hashes(word_hashes((text or b"").translate(LOWER).split()), size))
