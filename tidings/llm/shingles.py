"""Hashing of word shingles (overlapping word n-grams)."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so the hashes can be reproduced in SQL.
SEED = 42

_CHUNK_BYTES = 256 * 1024
_WHITESPACE_PATTERN = re.compile(rb"\s")


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hash of each shingle of ``width`` space-joined words, in bounded-size chunks.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces a single shingle, and a text with no words produces none.
    """
    words: list[bytes] = []
    has_full_shingle = False
    for chunk in _iter_chunks(text):
        words += chunk.lower().split()
        if (count := len(words) - width + 1) > 0:
            shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count
            )
            words, has_full_shingle = words[count:], True
    if words and not has_full_shingle:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes from ``shingle_hashes``."""
    return np.unique(
        np.concatenate([np.empty(0, np.uint64), *shingle_hashes(text, width)])
    )


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        whitespace = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
        end = whitespace.end() if whitespace else len(text)
        yield text[start:end]
        start = end
