"""All names, addresses and numbers in this module are synthetic test data."""

import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCASTS,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from tidings.llm.pii import replace_personal_data
from tidings.llm.person_names import SCRIPTS

KEY = b"made-up key"
LATIN, CYRILLIC, GREEK = SCRIPTS
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    generate_text(1).title(),
    "Apache License, Version 2.0. Version 1.2.3.4.5 of 2022-12-24 cost 1234567890, not 999.1.1.1.",
    "Maria went home. Then Peter. Later @home, a@b and 0123456789abcdef4111111111111111abc.",
]
PII_TEXTS = {
    "email": "Write to Jo.Doe7@corp.example.org, jo.doe7@corp.example.org or al@corp.example.org.",
    "phone": "😀 +1 (212) 555-0123, 212-555-0123; +44 20 7946 0958.",
    "card": "4111 1111 1111 1111 is 4111111111111111, not 4111111111111112",
    "other": "From 203.0.113.7. Number 078-05-1120",
    "latin": "Maria Vandermeer met John T. Vandermeer. Then Ms. Vandermeer left, said Maria.",
    "barrel": "Prof. Dr. Emma Quill-Harrow and Mr O'Dwyer",
    "cyrillic": "Иван Кузнецов и Анна Кузнецова",
    "greek": "Νίκος Καραμάνης",
    "elsewhere": "Ask Mr. Vandermeer at (212) 555-0123",
    "long": f"{generate_text(2, 20)} 203.0.113.7 " * 5000,
}


def luhn_checksum(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
    )


def shape(text):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.fixture(scope="module")
def results(spark):
    texts = [*PII_TEXTS.values(), *TEXTS_WITHOUT_PII]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "replacements", "edits"
    )
    replaced = replace_personal_data(docs.union(docs), KEY)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(replaced))
    rows = sorted(replaced.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    assert len(rows) == 2 * len(texts) and rows[::2] == rows[1::2]
    return list(zip(texts, rows[::2]))


@pytest.fixture(scope="module")
def new(results):
    return {name: row["text"] for name, (_, row) in zip(PII_TEXTS, results)}


def test_texts_without_pii_are_unchanged(results):
    for text, row in results[len(PII_TEXTS) :]:
        assert (row["text"], row["replacements"], row["edits"]) == (text, [], "extra")


def test_replaces_exactly_the_reported_spans(results):
    for text, row in results[: len(PII_TEXTS)]:
        segments, offset = [], 0
        for edit in row["replacements"]:
            assert edit["replacement"] != text[edit["start"] : edit["end"]]
            segments += [text[offset : edit["start"]], edit["replacement"]]
            offset = edit["end"]
        assert segments and "".join(segments) + text[offset:] == row["text"]


@pytest.mark.parametrize("name", ["email", "phone", "card", "other", "long"])
def test_surrogates_preserve_format(new, name):
    assert shape(new[name]) == shape(PII_TEXTS[name])


def test_entity_variants_share_a_surrogate_across_documents(new):
    mixed_case, lowercase, same_domain = re.findall(r"[\w.]+@[\w.]+org", new["email"])
    assert mixed_case != lowercase == mixed_case.lower() and "example" not in mixed_case
    assert same_domain.partition("@")[2] == mixed_case.partition("@")[2]
    international, national, uk_number = re.split(
        "[,;]", re.sub(r"[^\d,;]", "", new["phone"])
    )
    assert international == "1" + national and uk_number.startswith("44")
    assert re.sub(r"\D", "", new["elsewhere"]) == national != "2125550123"
    assert len(set(re.findall(r"\d+\.\d+\.\d+\.\d+", new["long"] + new["other"]))) == 1


def test_card_surrogates_preserve_luhn_checksum(new):
    spaced, unspaced, mistyped = re.findall(r"\d[\d ]+\d", new["card"])
    assert spaced.replace(" ", "") == unspaced and (
        luhn_checksum(unspaced),
        luhn_checksum(mistyped),
    ) == (0, 1)


def test_name_surrogates_preserve_gender_and_coreference(new):
    pattern = r"(\w+) (\w+) met (\w+) T\. \2\. Then Ms\. \2 left, said \1\."
    female_name, surname, male_name = re.fullmatch(pattern, new["latin"]).groups()
    assert female_name in LATIN.female.split() and male_name in LATIN.male.split()
    assert not {female_name, surname, male_name} & {"Maria", "Vandermeer", "John"}
    assert f"Mr. {surname} at" in new["elsewhere"]
    assert re.fullmatch(r"Prof\. Dr\. \w+ \w+-\w+ and Mr \w+", new["barrel"])
    assert not re.search("Emma|Quill|Harrow|Dwyer", new["barrel"])


def test_name_surrogates_preserve_script_and_suffix(new):
    male_name, stem, female_name = re.fullmatch(
        r"(\w+) ([А-Я][а-я]+)ов и (\w+) \2ова", new["cyrillic"]
    ).groups()
    assert (
        male_name in CYRILLIC.male.split()
        and female_name in CYRILLIC.female.split()
        and stem != "Кузнец"
    )
    given_name, surname = new["greek"].split()
    assert given_name in GREEK.male.split() and re.fullmatch("[Α-Ω][α-ω]+", surname)


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(spark):
    digits = range(1, 10)
    originals = [
        f"{a}.{b}.{c}.{d}"
        for a in (1, 2, 3)
        for b in digits
        for c in digits
        for d in digits
    ]
    with settings(spark, NO_BROADCASTS):
        replaced = collect_sorted_rows(
            replace_personal_data(create_documents_df(spark, originals), KEY), "text"
        )
    surrogates = {text for (text,) in replaced}
    assert len(surrogates) == len(originals) and not surrogates & set(originals)
    assert all(
        int(octet) < 256 for address in surrogates for octet in address.split(".")
    )


def test_surrogates_are_deterministic_per_key(spark, new):
    docs = create_documents_df(spark, [PII_TEXTS["other"]])
    assert collect_sorted_rows(replace_personal_data(docs, KEY), "text") == [
        (new["other"],)
    ]
    assert collect_sorted_rows(replace_personal_data(docs, b"another"), "text") != [
        (new["other"],)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(replace_personal_data(create_documents_df(spark, []), KEY))
        == []
    )
