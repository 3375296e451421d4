import re

import pytest
from hypothesis import given, settings, strategies

from tests import plain
from tests.support import evaluate_expression
from tidings.functions import text

# Synthetic fragments that combine to exercise the edge cases of every regex.
FRAGMENTS = (
    *"ab Z9_@#:/.-?\t\n\r\x0b",
    *(
        "  ",
        " a ",
        " I ",
        "RT ",
        "RT @",
        "http://",
        "https://",
        "HTTP://",
        "&amp;",
        "tree",
    ),
    *("é", "ß", "Σ", "İ", "K", " ", " ", "＃", "😀", "ね"),
)
MESSAGES = strategies.lists(
    strategies.lists(strategies.sampled_from(FRAGMENTS), min_size=4, max_size=25).map(
        "".join
    ),
    min_size=60,
    max_size=60,
)
property_test_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

CLEANING_CASES = {
    "RT @ann: So GOOD, a b c!": "rt so good b ",
    "RT @Bob: I love this! https://s.example/a_b?x=1 #Xmas a b c d end x": (
        "rt love this x 1 b d end x"
    ),
    "a start @x #café 5 e 😀 z": "a start 5 z",
    "mail a@b.example http://x.example/z#frag": "mail example ",
    "line1\nline2\t\tq\nw": "line1 line2 w",
    "İstanbul K": "i stanbul k",
    "no hash # #1 ##dbl #a_b-c #a#b": "no hash ",
    "   ": " ",
    "": "",
    None: None,
}


def test_clean_text_examples(spark):
    assert evaluate_expression(spark, text.clean_text, CLEANING_CASES) == list(
        CLEANING_CASES.values()
    )


@property_test_settings
@given(messages=MESSAGES)
def test_clean_text_matches_python_reference(spark, messages):
    expected = [plain.cleaning_steps(message)[-1] for message in messages]
    assert evaluate_expression(spark, text.clean_text, messages) == expected
    assert all(
        re.fullmatch("[a-z0-9 ]*", cleaned) and "  " not in cleaned
        for cleaned in expected
    )


@property_test_settings
@given(messages=MESSAGES)
def test_single_letter_step_matches_regex_substitution(spark, messages):
    step = text.CLEANING_PATTERNS.index(text.SINGLE_LETTER) + 1
    expected = [
        re.sub(text.SINGLE_LETTER, " ", message, flags=re.ASCII) for message in messages
    ]
    assert (
        evaluate_expression(
            spark, lambda raw: text.apply_cleaning_step(raw, step), messages
        )
        == expected
    )


def test_clean_text_drops_repost_prefix_when_enabled(spark):
    def clean_without_prefix(raw):
        return text.clean_text(raw, drop_repost_prefix=True)

    assert evaluate_expression(
        spark, clean_without_prefix, ["RT @ann: hi", "art @ann: hi"]
    ) == [" hi", "art hi"]


@pytest.mark.parametrize("filler", [" ", "😀", "#a ", "word "])
def test_clean_text_does_not_truncate_long_input(spark, filler):
    [cleaned] = evaluate_expression(
        spark, text.clean_text, [filler * 200_000 + " The END"]
    )
    assert cleaned.endswith(" the end")


def test_hashtags_preserve_order_case_and_duplicates(spark):
    cases = {
        "#café ##x #a_b-c #a#b #1": ["#caf", "#x", "#a_b", "#a", "#b", "#1"],
        "#Tree #tree #Tree": ["#Tree", "#tree", "#Tree"],
        "in#side http://x.example/z#frag": ["#side", "#frag"],
        "# ＃wide #é": [],
        None: None,
    }
    assert evaluate_expression(spark, text.hashtags, cases) == list(cases.values())


def test_mentions_are_extracted_at_any_position(spark):
    assert evaluate_expression(spark, text.mentions, ["@Ann, bo@mail.example @"]) == [
        ["@Ann", "@mail"]
    ]


def test_tokens_ignore_leading_and_trailing_spaces(spark):
    assert evaluate_expression(spark, text.tokens, [" so good ", " ", ""]) == [
        ["so", "good"],
        [],
        [],
    ]


@property_test_settings
@given(messages=MESSAGES)
def test_keywords_match_whole_tokens_only(spark, messages):
    keywords = ["TREE", "a", "z9", "a b", "é", "", "a|."]
    expected_tokens = [
        re.findall("[a-z0-9_]+", message.lower()) for message in messages
    ]
    assert evaluate_expression(spark, text.rule_words, messages) == expected_tokens
    matches = evaluate_expression(
        spark, lambda raw: text.has_rule_word(raw, keywords), messages
    )
    assert matches == [
        bool({"tree", "a", "z9"} & set(tokens)) for tokens in expected_tokens
    ]
