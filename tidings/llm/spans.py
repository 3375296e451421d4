"""Find and replace text spans with built-in Spark functions, in time linear in the text length.

Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tidings.functions.evaluation import bind

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str, **groups: int) -> Column:
    """Return the leftmost non-overlapping matches, or null if none. Matches must be non-empty.

    Each is a struct of the ``match``, the length of the preceding ``gap`` and the named groups.
    """
    captures = [
        F.regexp_extract_all(text, F.lit(pattern), group_index).alias(name)
        for name, group_index in {"match": 0, **groups}.items()
    ]
    gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap)).alias("gap")
    matches = F.filter(
        F.arrays_zip(gaps, *captures), lambda entry: entry["match"].isNotNull()
    )
    return F.when(text.rlike(pattern), matches)


def match_end_offset(partition_cols: Sequence[str], index_col: str) -> Column:
    """Return each match's end offset, given exploded ``find_matches`` rows partitioned per search."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(index_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(F.col("gap") + F.length("match")).over(window).cast("int")


def apply_edits(text: Column, edits: Column) -> Column:
    """Replace each edit's ``start`` to ``end`` span in ``text`` with its ``replacement``.

    Edits must be sorted and non-overlapping. With no edits, the text is returned unchanged. Spark
    scans a string to reach an offset, so segments are sliced from a fixed-width UTF-32 copy instead.
    """

    def rewrite(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a BOM so the decoder does not strip a leading U+FEFF from the segment itself.
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_edit(edit: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(edits, index - 1)["end"], F.lit(0))
            return F.concat(
                slice_text(previous_end, edit["start"]), edit["replacement"]
            )

        suffix = slice_text(F.element_at(edits, -1)["end"], F.length(text))
        return F.concat(F.array_join(F.transform(edits, render_edit), ""), suffix)

    edited = bind(F.encode(F.make_valid_utf8(text), "UTF-32"), rewrite)
    return F.when(F.size(edits) > 0, edited).otherwise(text)
