"""Parse the raw feed: JSON envelopes containing a message, author and place details, and rule tags.

An envelope is accepted if it is a single complete JSON object whose ``data`` is an object with the
keys ``text`` and ``created_at``; a key set to JSON null counts as present. All transformations
support both batch and streaming DataFrames, and parse only the fields they need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from tidings.functions.evaluation import bind, with_column_no_pushdown
from tidings.functions.json_lines import is_blank, parse_object, restore_number_literals
from tidings.functions.times import parse_instant
from tidings.schemas import ENVELOPE, STRING, WIRE_RECORD, struct

TEXT_AND_TIME_SCHEMA = struct(data=WIRE_RECORD)
ID_TEXT_AND_TIME_SCHEMA = struct(data=struct(id=STRING, text=STRING, created_at=STRING))
MESSAGE_AND_RULES_SCHEMA = StructType([ENVELOPE["data"], ENVELOPE["matching_rules"]])
MESSAGE_AND_INCLUDES_SCHEMA = StructType([ENVELOPE["data"], ENVELOPE["includes"]])


def parse(lines: DataFrame, schema: StructType = TEXT_AND_TIME_SCHEMA) -> DataFrame:
    """Add the parsed ``envelope`` and a rejection ``reason``, which is null for valid envelopes."""
    envelope = bind(parse_object(F.col("payload"), schema), _with_exact_text)
    parsed = with_column_no_pushdown(lines, "envelope", envelope)
    reason = (
        F.when(is_blank(F.col("payload")), "blank")
        .when(F.col("envelope").isNull(), "malformed")
        .when(F.col("envelope.data").isNull(), "no_data")
        .when(_is_data_key_missing("text"), "no_text")
        .when(_is_data_key_missing("created_at"), "no_created_at")
    )
    return with_column_no_pushdown(parsed, "reason", reason)


def _with_exact_text(envelope: Column) -> Column:
    text = restore_number_literals(
        envelope["data"]["text"], F.col("payload"), "data", "text"
    )
    return envelope.withField("data.text", text)


def _is_data_key_missing(key: str) -> Column:
    """Check whether ``key`` is absent from ``data``.

    A struct cannot distinguish a missing key from JSON null, so the few lines where the field is
    null are parsed again as a map.
    """
    data = parse_object(F.col("payload"), struct(data=MapType(STRING, STRING)))["data"]
    return F.col("envelope.data")[key].isNull() & ~F.map_contains_key(data, key)


def filter_accepted(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the lines that the relay forwards, with their parsed ``envelope``."""
    return (
        parse(lines, schema).where(F.col("reason").isNull()).drop("reason", "payload")
    )


def filter_rejected(lines: DataFrame) -> DataFrame:
    """Return the lines that the relay rejects, each with the first applicable reason."""
    return (
        parse(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "reason", "payload")
    )


def message_fields() -> dict[str, Column]:
    """Return typed message columns from an ``envelope`` parsed with ``MESSAGE_AND_RULES_SCHEMA``."""
    data = F.col("envelope.data")

    def coalesce_to_empty_array(values: Column) -> Column:
        return F.coalesce(values, F.array().cast("array<string>"))

    return {
        "message_id": data["id"],
        "author_id": data["author_id"],
        "lang": data["lang"],
        "text": data["text"],
        "created_at": parse_instant(data["created_at"]),
        "place_id": data["geo"]["place_id"],
        "ref_types": coalesce_to_empty_array(data["referenced_tweets"]["type"]),
        "ref_ids": coalesce_to_empty_array(data["referenced_tweets"]["id"]),
        "rule_tags": coalesce_to_empty_array(F.col("envelope.matching_rules.tag")),
    }


def decode(lines: DataFrame) -> DataFrame:
    """Return the accepted lines with the payload replaced by typed message columns."""
    return (
        filter_accepted(lines, MESSAGE_AND_RULES_SCHEMA)
        .withColumns(message_fields())
        .drop("envelope")
    )


def decode_minimal(lines: DataFrame) -> DataFrame:
    """Decode only ``message_id``, ``text`` and ``created_at``. Faster than ``decode``."""
    fields = message_fields()
    selected_fields = {
        name: fields[name] for name in ("message_id", "text", "created_at")
    }
    return (
        filter_accepted(lines, ID_TEXT_AND_TIME_SCHEMA)
        .withColumns(selected_fields)
        .drop("envelope")
    )


def extract_author_and_place(lines: DataFrame) -> DataFrame:
    """Resolve each accepted line's author and place from the ``includes`` of its own envelope."""
    author_id = F.col("envelope.data.author_id")
    place_id = F.col("envelope.data.geo.place_id")

    def find_first_by_id(array_col: str, target_id: Column) -> Column:
        return F.get(F.filter(array_col, lambda entry: entry["id"] == target_id), 0)

    author = find_first_by_id("envelope.includes.users", author_id)
    place = find_first_by_id("envelope.includes.places", place_id)
    return filter_accepted(lines, MESSAGE_AND_INCLUDES_SCHEMA).select(
        "line_id",
        author_id.alias("author_id"),
        *[author[name].alias(name) for name in ("location", "url")],
        place_id.alias("place_id"),
        *[place[name].alias(name) for name in ("country", "country_code")],
    )
