"""PII detection in text using built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.person_names import GIVEN_NAMES, TITLES
from tidings.llm.spans import match_end_offset, find_matches

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_LOCAL_PART_CHAR = r"[\p{L}\d._%+-]"
_EMAIL = rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+@(?:[\p{{L}}\d-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}+"
# Patterns for numeric personal identifiers. If several match, the first determines the kind.
_NUMBERS = {
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"[2-6]\d{3}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3})|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9](?:[ .-]?\(?\d\)?){6,13}\d",
}
_NUMBER = rf"(?=[\d(+])(?<!\w|\d\.)(?:{'|'.join(_NUMBERS.values())})(?!\w|\.\d)"

_CAPITALISED_WORD_START = r"(?=\p{Lu})(?<![\p{L}\d])"
_NAME_WORD = r"(?:[OD]['’]|Ma?c)?\p{Lu}[\p{Ll}\p{M}]{1,30}+(?![\p{L}\d])"
_NAME_PREFIX = (
    rf"(?:(?:{'|'.join(GIVEN_NAMES)})(?: \p{{Lu}}\.)?|(?:{'|'.join(TITLES)})\.?)"
)
# The lookahead for two capitalised words avoids trying the long list of names at most positions.
_FULL_NAME = (
    rf"{_CAPITALISED_WORD_START}(?=\p{{L}}++\.? \p{{Lu}}){_NAME_PREFIX} {_NAME_WORD}"
)


def has_mentions(text: Column) -> Column:
    return (
        (text.contains("@") & text.rlike(_EMAIL))
        | text.rlike(_NUMBER)
        | text.rlike(_FULL_NAME)
    )


def find_mentions(blobs: DataFrame) -> DataFrame:
    """Return ``blob``, ``kind``, ``value``, ``start`` and ``end`` for each PII mention in ``text``.

    The kinds are email, ip, ssn, card, phone, given_name and family_name. Card numbers are matched by
    format only, since a mistyped number is still sensitive. A full name is a known given name or title
    followed by a capitalised word. If a text contains a full name, standalone occurrences of either
    name part in that text also count as mentions. Mentions never overlap.
    """
    text = F.col("text")
    identifier_pattern = f"{_EMAIL}|{_NUMBER}"
    # Group 1 captures the separator between a capitalised word and the next word.
    combined_pattern = rf"{identifier_pattern}|{_CAPITALISED_WORD_START}{_NAME_WORD}(?=( \p{{Lu}}\. |\. | |-)?)"
    matches = F.when(
        text.rlike(_FULL_NAME), find_matches(text, combined_pattern, joint=1)
    ).otherwise(find_matches(text, f"(?:{identifier_pattern})()", joint=1))
    matches_with_offsets = (
        blobs.select("blob", F.posexplode_outer(matches).alias("place", "piece"))
        .select("blob", "place", "piece.*")
        .withColumn("end", match_end_offset(["blob"], "place"))
    )
    value = F.col("match")
    kind = F.when(value.contains("@"), "email")
    for name, pattern in _NUMBERS.items():
        kind = kind.when(value.rlike(f"^(?:{pattern})$"), name)
    return (
        _with_name_parts(matches_with_offsets)
        .select(
            "blob",
            kind.otherwise(F.col("name_part")).alias("kind"),
            value.alias("value"),
            (F.col("end") - F.length(value)).alias("start"),
            "end",
        )
        .where(F.col("kind").isNotNull())
    )


def _with_name_parts(words: DataFrame) -> DataFrame:
    """Set ``name_part`` on every occurrence of a word that appears in a full name in the same text."""
    blob_window = Window.partitionBy("blob").orderBy("place")
    word, separator = F.col("match"), F.col("joint")
    is_given = word.isin(GIVEN_NAMES)
    is_title = word.isin(TITLES)

    def lag(column: Column | str) -> Column:
        return F.lag(column).over(blob_window)

    is_adjacent = (
        (F.col("gap") == F.length(lag(separator)))
        & word.rlike(f"^{_NAME_WORD}$")
        & ~is_title
    )
    is_name_prefix = (is_given & (separator != ". ")) | (is_title & (separator != "-"))
    is_hyphenated = F.col("adjacent") & lag(F.col("introduced") & (separator == "-"))
    in_full_name = (
        F.col("introduced")
        | is_hyphenated
        | is_given & F.lead("introduced").over(blob_window)
    )
    is_name_part = F.bool_or("in_name").over(Window.partitionBy("blob", "match"))
    return (
        words.withColumn("adjacent", is_adjacent)
        .withColumn("introduced", F.col("adjacent") & lag(is_name_prefix))
        .withColumn("in_name", in_full_name)
        .withColumn(
            "name_part",
            F.when(is_name_part & is_given, "given_name").when(
                is_name_part, "family_name"
            ),
        )
    )
