"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

import re
import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

_CHUNK_SIZE = 256 * 1024
_FIRST_SUPPLEMENTARY_CODE_POINT = 0x10000
_SURROGATES = range(0xD800, 0xE000)


class PreTokenizer:
    """Splits text on special tokens, then into contractions, words, numbers, symbols and whitespace."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pretoken, self._safe_cut = _compile_patterns()

    def split(self, text: str) -> Iterator[list[str]]:
        """Yield pre-tokens in order, one chunk at a time. Each special token is a single pre-token."""
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                yield [part]
                continue
            start = 0
            while start < len(part):
                boundary = self._safe_cut.search(part, start + _CHUNK_SIZE)
                end = boundary.end() if boundary else len(part)
                yield self._pretoken.findall(part, start, end)
                start = end


@cache
def _compile_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile the regexes for a pre-token and for a guaranteed pre-token boundary.

    Character classes depend on the Unicode version, so they are derived from ``tokenizers``, the
    library that defines the file format.
    """
    points = np.r_[: _SURROGATES.start, _SURROGATES.stop : sys.maxunicode + 1].astype(
        "<u4"
    )
    characters = points.tobytes().decode("utf-32-le")

    def get_code_points(char_class: str) -> np.ndarray:
        matched = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            characters
        )
        return np.frombuffer(matched.encode("utf-32-le"), "<u4")

    letters = get_code_points(r"\p{L}")
    digits = get_code_points(r"\p{N}")
    whitespace = get_code_points(r"\s")
    symbols = np.setdiff1d(
        points, np.r_[letters, digits, whitespace], assume_unique=True
    )
    runs = "|".join(map(_char_run_pattern, (letters, digits, symbols)))
    space_class = _format_char_ranges(whitespace)
    pretoken = f"'(?:s|t|re|ve|m|ll|d)| ?(?:{runs})|[{space_class}]+(?![^{space_class}])|[{space_class}]+"
    return re.compile(pretoken), re.compile(f"[^{space_class}](?=[{space_class}])")


def _char_run_pattern(points: np.ndarray) -> str:
    """Build a regex matching one or more of the given code points.

    Python tests ranges above U+FFFF sequentially, so a lookahead skips them for BMP characters.
    """
    bmp = points[points < _FIRST_SUPPLEMENTARY_CODE_POINT]
    supplementary = points[points >= _FIRST_SUPPLEMENTARY_CODE_POINT]
    return rf"(?:[{_format_char_ranges(bmp)}]++|(?=[^\x00-￿])[{_format_char_ranges(supplementary)}])++"


def _format_char_ranges(points: np.ndarray) -> str:
    runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
