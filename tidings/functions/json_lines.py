"""Parse and serialise JSON Lines, with one object per line."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tidings.functions.evaluation import bind
from tidings.schemas import STRING, struct

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_MAYBE_NUMERIC_PATTERN = r'^(?:[-\d.E]+|"-?Infinity"|(?s:[\[{].*[\]}]))$'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][\d.eE+-]*+)'


def parse_object(line: Column, schema: StructType) -> Column:
    """Parse a line into a ``schema`` struct, or null unless it is exactly one complete JSON object.

    A field with a type mismatch becomes null without affecting other fields, so a line's validity
    never depends on ``schema``. A field declared as a string captures any value as JSON text.

    Spark's parser cannot recover from a mismatched array element. The few objects that do not match
    the schema are reparsed with array elements as strings, which are then parsed individually.
    """
    lenient = bind(
        F.from_json(line, _with_string_elements(schema)),
        lambda raw: _parse_array_elements(raw, schema),
    )
    is_object = _parse_strict_object(line, struct()).isNotNull()
    strict = _parse_strict_object(line, schema).dropFields("_mark")
    return F.coalesce(strict, F.when(is_object, lenient))


def _parse_strict_object(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct, or null unless it is one JSON object that matches ``schema``.

    Spark's parser ignores content after the first value, so the line is wrapped in an array between
    two sentinel objects. The sentinels hold the line's hash, which the line itself cannot contain,
    so any input that closes the array early or opens another is detected.
    """
    element_schema = StructType([*schema, *struct(_mark=STRING)])
    wrapper_schema = struct(values=ArrayType(element_schema), unparsed=STRING)

    def parse_wrapped(digest: Column) -> Column:
        def unwrap(parsed: Column) -> Column:
            first, value, last = (F.get(parsed["values"], index) for index in range(3))
            sentinels_match = (first["_mark"] == digest) & (last["_mark"] == digest)
            return F.when(parsed["unparsed"].isNull() & sentinels_match, value)

        prefix = F.lit('{"values":[{"_mark":"'), digest, F.lit('"},')
        suffix = F.lit(',{"_mark":"'), digest, F.lit('"}]}')
        return bind(
            F.from_json(
                F.concat(*prefix, line, *suffix), wrapper_schema, _READ_OPTIONS
            ),
            unwrap,
        )

    return bind(F.md5(line), parse_wrapped)


def _with_string_elements(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return struct(
            **{field.name: _with_string_elements(field.dataType) for field in dtype}
        )
    return ArrayType(STRING) if isinstance(dtype, ArrayType) else dtype


def _parse_array_elements(value: Column, dtype: DataType) -> Column:
    """Parse array elements that were read using ``_with_string_elements`` as flat objects."""
    if isinstance(dtype, StructType):
        fields = [
            _parse_array_elements(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType) and dtype.elementType != STRING:
        return F.transform(
            value,
            lambda text: F.when(
                text.startswith("{"), F.from_json(text, dtype.elementType)
            ),
        )
    return value


def restore_number_literals(text: Column, line: Column, *path: str) -> Column:
    """Restore the original number literals in ``text``, the ``parse_object`` field at ``path``.

    Spark parses numbers as doubles, which shortens ``1.50`` and rounds long values. The few values
    that may contain a number are reparsed from a copy of the line with numbers quoted and marked.
    """
    marker, schema = F.md5(line), STRING
    for name in reversed(path):
        schema = struct(**{name: schema})
    quoted = F.regexp_replace(
        line, _NEXT_NUMBER_PATTERN, F.concat(F.lit('$1"'), marker, F.lit('$2"'))
    )
    marked = reduce(getitem, path, F.from_json(quoted, schema))
    restored = F.regexp_replace(
        marked, F.concat(F.lit('"?'), marker, F.lit('([^"]*)"?')), "$1"
    )
    return F.when(text.rlike(_MAYBE_NUMERIC_PATTERN), restored).otherwise(text)


def format_object(*cols: Column | str) -> Column:
    """Serialise columns as one JSON line, preserving null fields and microsecond precision."""
    return F.to_json(F.struct(*cols), _WRITE_OPTIONS)


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty or only spaces, tabs and line breaks."""
    return line.isNull() | ~line.rlike(r"[^ \t\r\n]")
