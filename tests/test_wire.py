import json
from datetime import timedelta

from tests.support import START, create_df, collect_rows, lines, collect_sorted_rows
from tidings.operators import envelopes, wire

# Synthetic payloads and their expected decoded values. Most deliberately deviate from the schema.
DECODE_CASES = {
    '{"text": "a", "created_at": "2022-12-24T12:00:00.000Z"}': (True, "a", START),
    ' {"created_at": "2022-12-24T14:00:00+02:00", "text": " b ", "x": [1]} ': (
        True,
        " b ",
        START,
    ),
    r'{"text": "\"q\" \\ \n é 😀"}': (True, '"q" \\ \n é 😀', None),
    '{"text": "", "created_at": ""}': (True, "", None),
    '{"text": 5, "created_at": "soon"}': (True, "5", None),
    '{"text": true}': (True, "true", None),
    '{"text": {"k": [1, null]}}': (True, '{"k":[1,null]}', None),
    '{"text": null, "created_at": "2022-12-24T12:00:00Z"}': (True, None, START),
    '{"Text": "capital key"}': (True, None, None),
    '{"data": {"text": "nested"}}': (True, None, None),
    "{}": (True, None, None),
}
MALFORMED_PAYLOADS = [
    None,
    "",
    " \t",
    "plain words",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"text": "in a list"}]',
    '{"text": "cut',
    '{"text": "cut", "created_at": "2022-12',
    '{"text": "a"} trailing',
    '{"text": "a"}{"text": "b"}',
    '{"text": "a"}, {"text": "b"}',
    "{'text': 'single quotes'}",
    '{"text": "comma",}',
    '{"text":"a"}],"x":[1',
    '{"text":"a"}],"closed":true} junk',
    '{"text":"a"},{"_mark":""}]} junk',
    '{}],"values":[{},{"text":"a"}',
    r'{"text": "bad \q escape"}',
]


def decode_payloads(spark, payloads):
    decoded_df = wire.decode(lines(spark, payloads)).orderBy("line_id")
    return collect_rows(decoded_df, "well_formed", "text", "created_at")


def test_json_fields_are_decoded_independently(spark):
    assert decode_payloads(spark, DECODE_CASES) == list(DECODE_CASES.values())


def test_malformed_payloads_decode_to_nulls(spark):
    assert decode_payloads(spark, MALFORMED_PAYLOADS) == [(False, None, None)] * len(
        MALFORMED_PAYLOADS
    )


def test_numbers_in_text_field_preserve_original_formatting(spark):
    json_literals = [
        "1.50",
        "-0",
        "1e3",
        "1E999",
        "12345678901234567890.123",
        r'{"k\"1":[2.0e-1,"3.10",true]}',
    ]
    strings = ["1.50", '[a "1.0" \\]']
    records = [
        f'{{"n": 0.10, "text": {text}, "created_at": ""}}' for text in json_literals
    ]
    records += [
        json.dumps({"text": text, "created_at": "", "n": 1.5}) for text in strings
    ]
    expected = [(text,) for text in json_literals + strings]

    assert [(text,) for _, text, _ in decode_payloads(spark, records)] == expected
    envelopes_df = envelopes.decode(
        lines(spark, [f'{{"data": {record}}}' for record in records])
    )
    assert collect_rows(envelopes_df.orderBy("line_id"), "text") == expected


def test_lines_without_text_are_rejected_with_reason(spark):
    validated_df = wire.decode_and_validate(
        lines(spark, ['{"text": ""}', "{}", " ", "{", None])
    )
    assert collect_sorted_rows(
        wire.filter_accepted(validated_df), "line_id", "text"
    ) == [(1, "")]
    assert collect_sorted_rows(wire.filter_rejected(validated_df)) == [
        (2, "no_text", "{}"),
        (3, "blank", " "),
        (4, "malformed", "{"),
        (5, "blank", None),
    ]


def test_write_and_read_lines_round_trip(spark, tmp_path):
    texts = [
        '"q" \\',
        "a\nb\r\nc\rd e\x00",
        "  outer  ",
        "😀é",
        "",
        None,
        "twice",
        "twice",
    ]
    messages = [(text, START + timedelta(microseconds=1)) for text in texts] + [
        (None, None)
    ]
    messages_df = create_df(spark, "text string, created_at timestamp", messages)
    wire.write_lines(messages_df, str(tmp_path / "lines"))

    assert collect_sorted_rows(
        wire.read_lines(spark, str(tmp_path / "lines"))
    ) == collect_sorted_rows(messages_df)
    output_lines = b"".join(
        part_file.read_bytes() for part_file in tmp_path.glob("lines/part-*")
    ).splitlines()
    assert [list(json.loads(line)) for line in output_lines] == [
        ["text", "created_at"]
    ] * len(messages)
