import json
import random

from tests.support import START, lines, collect_sorted_rows
from tidings.operators import envelopes

MESSAGE = {"text": "hello", "created_at": "2022-12-24T12:00:00.000Z"}

# Synthetic invalid payloads, mapped to their expected rejection reasons.
REJECTED = {
    None: "blank",
    " \t\r\n": "blank",
    " ": "malformed",
    '{"data": {"text": "cut", "created_at": "2022': "malformed",
    "null": "malformed",
    f'[{{"data": {json.dumps(MESSAGE)}}}]': "malformed",
    '{"errors": [{"title": "reconnecting"}]}': "no_data",
    '{"data": null}': "no_data",
    '{"data":5,"k":1,"k":2}': "no_data",
    json.dumps({"data": json.dumps(MESSAGE)}): "no_data",
    f'{json.dumps({"data": MESSAGE})}],"x":[1': "malformed",
    '{"data": "text"}': "no_data",
    f'{{"data": [{json.dumps(MESSAGE)}]}}': "no_data",
    f'{{"Data": {json.dumps(MESSAGE)}}}': "no_data",
    '{"data": {}}': "no_text",
    '{"data": {"Text": "a", "created_at": null}}': "no_text",
    '{"data": {"text": null}}': "no_created_at",
}


def create_feed_df(spark, *records):
    return lines(spark, map(json.dumps, records))


def test_rejected_lines_report_first_matching_reason(spark):
    invalid_df = lines(spark, REJECTED)
    rejected_rows = collect_sorted_rows(envelopes.filter_rejected(invalid_df))
    assert {payload: reason for _, reason, payload in rejected_rows} == REJECTED
    assert envelopes.decode(invalid_df).count() == 0


def test_validation_is_consistent_across_operators(spark):
    edge_cases = [
        '{"data":{"text":"a","created_at":"x","geo":5,"k":1,"k":2}}',
        '{"data":{"text":{"z":1,"a":2},"created_at":null,"referenced_tweets":[7,{"id":"1"}]}}',
        '{"includes":{"users":[[]],"places":"x"},"data":{"text":null,"created_at":1},"k":1,"k":2}',
    ]
    lines_df = lines(spark, [*edge_cases, *REJECTED])
    accepted_df = envelopes.filter_accepted(lines_df, envelopes.TEXT_AND_TIME_SCHEMA)
    expected = [(1, "a"), (2, '{"z":1,"a":2}'), (3, None)]
    assert (
        collect_sorted_rows(accepted_df.select("line_id", "envelope.data.text"))
        == expected
    )
    assert (
        collect_sorted_rows(envelopes.decode(lines_df), "line_id", "text") == expected
    )
    assert (
        collect_sorted_rows(envelopes.decode_minimal(lines_df), "line_id", "text")
        == expected
    )
    assert collect_sorted_rows(
        envelopes.extract_author_and_place(lines_df), "line_id"
    ) == [(1,), (2,), (3,)]
    assert {
        payload
        for *_, payload in collect_sorted_rows(envelopes.filter_rejected(lines_df))
    } == REJECTED.keys()


def test_null_values_and_invalid_timestamps_are_accepted(spark):
    feed_df = create_feed_df(
        spark,
        {"data": {"text": None, "created_at": None}},
        {"data": {"text": "", "created_at": "soon", "id": 7}},
    )
    assert envelopes.filter_rejected(feed_df).count() == 0
    assert collect_sorted_rows(
        envelopes.decode(feed_df), "line_id", "message_id", "text", "created_at"
    ) == [
        (1, None, None, None),
        (2, "7", "", None),
    ]


def test_arrays_preserve_order_duplicates_and_nulls(spark):
    references = [{"type": "quoted", "id": "2"}, {"id": "1"}, {"type": "quoted"}]
    record = {
        "data": {**MESSAGE, "referenced_tweets": references, "geo": {"place_id": "p"}},
        "matching_rules": [{"tag": "b"}, {"id": "9"}, {"tag": "b"}, {"tag": ""}],
    }
    decoded_df = envelopes.decode(create_feed_df(spark, record, {"data": MESSAGE}))
    assert collect_sorted_rows(
        decoded_df, "line_id", "place_id", "ref_types", "ref_ids", "rule_tags"
    ) == [
        (1, "p", ["quoted", None, "quoted"], ["2", "1", None], ["b", None, "b", ""]),
        (2, None, [], [], []),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    record = {
        "data": {
            "geo": [{"text": "decoy"}],
            "referenced_tweets": {"id": "1"},
            **MESSAGE,
        },
        "matching_rules": [{"tag": "kept"}],
    }
    decoded_df = envelopes.decode(create_feed_df(spark, record))
    assert collect_sorted_rows(
        decoded_df, "text", "created_at", "place_id", "ref_ids", "rule_tags"
    ) == [("hello", START, None, [], ["kept"])]


def test_author_and_place_use_first_match_in_same_envelope(spark):
    users = [
        {"location": "no id"},
        {"id": "2", "location": "other"},
        {"id": "1", "location": " "},
        {"id": "1", "location": "later", "url": "https://later.example"},
    ]
    includes = {
        "users": users,
        "places": [{"id": "p", "country": "Norland", "country_code": "NL"}],
    }
    geotagged = {**MESSAGE, "author_id": "1", "geo": {"place_id": "p"}}
    records = {"data": geotagged, "includes": includes}, {
        "data": MESSAGE,
        "includes": includes,
    }
    assert collect_sorted_rows(
        envelopes.extract_author_and_place(
            create_feed_df(spark, *records, {"data": geotagged})
        )
    ) == [
        (1, "1", " ", None, "p", "Norland", "NL"),
        (2, None, None, None, None, None, None),
        (3, "1", None, None, "p", None, None),
    ]


def corrupt_json(value, rng):
    """Randomly corrupt a JSON value by dropping fields or substituting values of other types."""
    if rng.random() < 0.08:
        return rng.choice(
            [None, "", "é\n", 7, 1.5, True, [], {}, ["x"], [[]], {"text": "in"}]
        )
    if isinstance(value, list):
        return [corrupt_json(entry, rng) for entry in value]
    if isinstance(value, dict):
        keys = [
            key for key in rng.sample(list(value), len(value)) if rng.random() > 0.05
        ]
        return {key: corrupt_json(value[key], rng) for key in keys}
    return value


def get_nested_value(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_nested_text(value, *keys):
    nested_value = get_nested_value(value, *keys)
    is_text = nested_value is None or isinstance(nested_value, str)
    return nested_value if is_text else json.dumps(nested_value, separators=(",", ":"))


def get_nested_list(value, *keys):
    nested_value = get_nested_value(value, *keys)
    return nested_value if isinstance(nested_value, list) else []


def test_decoding_corrupted_envelopes_matches_python_reference(spark):
    metadata = {"id": "9", "author_id": "1", "geo": {"place_id": "p"}}
    valid_envelope = {
        "data": {
            **MESSAGE,
            **metadata,
            "referenced_tweets": [{"type": "quoted", "id": "2"}] * 2,
        },
        "includes": {
            "users": [{"id": "1", "url": "first"}, {"id": "1", "url": "second"}]
        },
        "matching_rules": [{"tag": "a"}, {"tag": "b"}],
    }
    rng = random.Random(11)
    records = [corrupt_json(valid_envelope, rng) for _ in range(3000)]
    expected_rows, expected_urls = [], []
    for line_id, record in enumerate(records, 1):
        data = get_nested_value(record, "data")
        if not isinstance(data, dict) or not data.keys() >= MESSAGE.keys():
            continue
        text_fields = (
            get_nested_text(data, "id"),
            get_nested_text(data, "text"),
            get_nested_text(data, "geo", "place_id"),
        )
        ref_ids = [
            get_nested_text(entry, "id")
            for entry in get_nested_list(data, "referenced_tweets")
        ]
        tags = [
            get_nested_text(entry, "tag")
            for entry in get_nested_list(record, "matching_rules")
        ]
        expected_rows.append((line_id, *text_fields, ref_ids, tags))
        author_id = get_nested_text(data, "author_id")
        users = (
            get_nested_list(record, "includes", "users")
            if author_id is not None
            else []
        )
        urls = [
            get_nested_text(user, "url")
            for user in users
            if get_nested_text(user, "id") == author_id
        ]
        expected_urls.append((line_id, next(iter(urls), None)))

    feed_df = create_feed_df(spark, *records)
    columns = ("line_id", "message_id", "text")
    assert (
        collect_sorted_rows(
            envelopes.decode(feed_df), *columns, "place_id", "ref_ids", "rule_tags"
        )
        == expected_rows
    )
    assert collect_sorted_rows(envelopes.decode_minimal(feed_df), *columns) == [
        row[:3] for row in expected_rows
    ]
    assert (
        collect_sorted_rows(
            envelopes.extract_author_and_place(feed_df), "line_id", "url"
        )
        == expected_urls
    )
    assert envelopes.filter_rejected(feed_df).count() == len(records) - len(
        expected_rows
    )
