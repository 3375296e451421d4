r"""Clean message text and extract tokens, hashtags and mentions.

Patterns use Java regex syntax, where ``\w`` and ``\p{Alnum}`` match ASCII only. These predefined
character classes match faster than the equivalent bracket expressions.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns define cleaning: lower-case the text, then replace each in order with a space.
REPOST_PREFIX = r"RT @\w*:"
HANDLE = r"@\w+"
HASHTAG = r"#\w+"
LINK = r"https?://[A-Za-z0-9./]*"
SYMBOL = r"[^A-Za-z0-9 ]"
SINGLE_LETTER = r"\s+[A-Za-z]\s+"
REPEATED_SPACES = r" {2,}"
CLEANING_PATTERNS = (
    REPOST_PREFIX,
    HANDLE,
    HASHTAG,
    LINK,
    SYMBOL,
    SINGLE_LETTER,
    REPEATED_SPACES,
)

# On lower-case text, these four passes are equivalent to the seven above and much faster.
_COMBINED_PATTERNS = (r"[@#]\w+", LINK, r"\P{Alnum}+", r" \p{Lower} ")


def clean_text(text: Column | str, drop_repost_prefix: bool = False) -> Column:
    """Lower-case text and remove handles, hashtags, links, symbols and single letters.

    Equivalent to applying ``CLEANING_PATTERNS`` in order; the result is not trimmed. The repost
    prefix pattern is upper-case and the text is lower-cased first, so 'RT @ann: hi' keeps its
    'rt' unless ``drop_repost_prefix`` is set.
    """
    cleaned = F.lower(text)
    if drop_repost_prefix:
        cleaned = F.regexp_replace(cleaned, rf"(?i)\b{REPOST_PREFIX}", " ")
    for pattern in _COMBINED_PATTERNS:
        cleaned = F.regexp_replace(cleaned, pattern, " ")
    return cleaned


def apply_cleaning_step(text: Column | str, step: int) -> Column:
    """Apply a single cleaning step: 0 lower-cases, and 1 to 7 apply ``CLEANING_PATTERNS``."""
    if step == 0:
        return F.lower(text)
    pattern = CLEANING_PATTERNS[step - 1]
    if pattern == SINGLE_LETTER:
        # Equivalent pattern that avoids retrying at every position in a long run of whitespace.
        pattern = r"\s(?<!\s\s)\s*+\p{Alpha}\s+"
    return F.regexp_replace(text, pattern, " ")


def tokens(cleaned_text: Column | str) -> Column:
    """Split cleaned text into an ordered array of tokens."""
    return F.array_remove(F.split(cleaned_text, " "), "")


def rule_words(text: Column | str) -> Column:
    """Extract lower-case tokens from raw text for matching against filter rule keywords."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\w+"), 0)


def has_rule_word(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether any keyword is among the text's ``rule_words``, ignoring case."""
    words = [
        word
        for word in map(str.lower, keywords)
        if re.fullmatch(r"\w+", word, re.ASCII)
    ]
    # Start each pattern with the literal word so the regex engine can skip ahead to it.
    patterns = [rf"{word}(?!\w)(?<!\w{word})" for word in words]
    return F.lower(text).rlike("|".join(patterns)) if words else F.lit(False)


def hashtags(text: Column | str) -> Column:
    """Extract all hashtags from raw text, preserving the '#', order, case and duplicates."""
    return F.regexp_extract_all(text, F.lit(HASHTAG), 0)


def mentions(text: Column | str) -> Column:
    """Extract all @handles from raw text, preserving the '@', order, case and duplicates."""
    return F.regexp_extract_all(text, F.lit(HANDLE), 0)


def lower_all(strings: Column | str) -> Column:
    """Lower-case every element of a string array."""
    return F.transform(strings, lambda x: F.lower(x))
