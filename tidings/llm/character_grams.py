"""Hashed character n-gram features."""

import sys
from functools import cache

import numpy as np
import regex

_CHUNK_SIZE = 256 * 1024
_SPACE = ord(" ")
# Odd multipliers for the polynomial n-gram hash and for mixing the result into the high bits.
_CHAIN = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_LETTER = regex.compile(r"\p{L}")


def has_letter(text: str) -> bool:
    return _LETTER.search(text) is not None


def count_ngrams(text: str, max_n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature indices, all below ``2 ** bits``, and their counts.

    Features are hashed n-grams of 1 to ``max_n`` characters from the lower-cased text, with all but
    letters and combining marks replaced by spaces. Long texts are processed in overlapping chunks.
    """
    padded = f" {text.lower()} "
    chunk_features = (
        _hash_ngrams(padded[start : start + _CHUNK_SIZE + max_n - 1], max_n, bits)
        for start in range(0, len(padded), _CHUNK_SIZE)
    )
    if len(padded) <= _CHUNK_SIZE:
        return np.unique(next(chunk_features), return_counts=True)
    counts = sum(
        np.bincount(features, minlength=1 << bits) for features in chunk_features
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(chunk: str, max_n: int, bits: int) -> np.ndarray:
    """Return the feature indices of the n-grams that start before the overlap with the next chunk."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    code_points = np.where(
        _word_char_table()[code_points], code_points, np.uint32(_SPACE)
    )
    ngrams = code_points
    all_ngrams = [code_points[:_CHUNK_SIZE]]
    for offset in range(1, max_n):
        ngrams = ngrams[:-1] * _CHAIN + code_points[offset:]
        all_ngrams.append(ngrams[:_CHUNK_SIZE])
    hashes = np.concatenate(all_ngrams)
    return (hashes ^ hashes >> np.uint32(15)) * _SPREAD >> np.uint32(32 - bits)


@cache
def _word_char_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(code_points), bool)
    for match in regex.finditer(r"[\p{L}\p{M}]+", characters):
        table[match.start() : match.end()] = True
    return table
