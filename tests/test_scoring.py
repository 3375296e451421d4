import random

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.plain import IDIOMS, TWO_WORD_MODIFIERS
from tests.support import (
    LEXICON,
    MODIFIERS,
    StreamInputDir,
    evaluate_expression,
    create_df,
    collect_rows,
    collect_sorted_rows,
    settings,
    wire_line,
)
from tidings import schemas
from tidings.functions.phrasing import full_rules
from tidings.functions.polarity import basic_rules, round_half_away, sentiment_label
from tidings.operators import scoring, wire
from tidings.operators.word_lists import WordLists
from tidings.sources.word_files import read_word_file

RESULT_COLUMNS = ("sentiment", *schemas.SCORES)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "!!!",
    ":)",
    "ねこ",
    "#good @bad",
    "good",
    "good",
    "so " * 5000 + "bad",
]


def messages(spark, texts):
    return create_df(spark, "id long, text string", enumerate(texts))


def random_texts():
    """Generate random texts from lexicon words, modifiers, idioms and special-rule trigger words."""
    vocabulary = [
        *LEXICON,
        *[word for word, *_ in MODIFIERS] * 2,
        *IDIOMS,
        *TWO_WORD_MODIFIERS,
    ]
    vocabulary += [
        "but",
        "BUT,",
        "this",
        "least",
        "at least",
        "or",
        "nor",
        "day",
        "the",
        "never so",
    ]
    rng = random.Random(1)
    return [
        " ".join(rng.choices(vocabulary, k=rng.randint(1, 10))) for _ in range(3000)
    ]


def sum_word_scores(spark, scorer, texts):
    scored_df = scoring.score(messages(spark, texts), scorer).orderBy("id")
    return [
        sum(filter(None, word_scores))
        for (word_scores,) in collect_rows(scored_df, "values")
    ]


@pytest.mark.parametrize("max_embedded", [1000, 0], ids=["embedded", "joined"])
@pytest.mark.parametrize(
    ("rules", "value_of"),
    [(basic_rules, plain.basic_value), (full_rules, plain.full_value)],
)
def test_scores_match_python_reference(
    spark, word_tables, rules, value_of, max_embedded
):
    texts = EDGE_CASE_TEXTS + random_texts()
    scorer = scoring.LexiconScorer(WordLists(*word_tables, max_embedded), rules)
    scored_df = scoring.score(messages(spark, [*texts, None]), scorer).orderBy("id")
    for text, result in zip(
        texts, collect_rows(scored_df, *RESULT_COLUMNS), strict=True
    ):
        assert result == pytest.approx(plain.score_text(text, value_of), abs=1e-6), text


def test_basic_rules_apply_boosters_negators_and_contrast(spark, scorer):
    cases = {
        "very good": 1.9 + 0.293,
        "very bad": -2.5 - 0.293,
        "slightly the bad": -2.5 + 0.293 * 0.95,
        "very the the good": 1.9 + 0.293 * 0.9,
        "very the the the good": 1.9,
        "very not good": (1.9 + 0.293 * 0.95) * -0.74,
        "not never good": 1.9 * 0.74**2,
        "pretty good": 1.1 + 1.9,
        "very joke": 0,
        "good but slow but bad": 1.9 * 0.5 - (0.9 + 2.5) * 1.5,
    }
    assert sum_word_scores(spark, scorer, cases) == pytest.approx(list(cases.values()))


def test_full_rules_handle_idioms_and_special_cases(spark, scorer):
    cases = {
        "no good": 1.9 * -0.74,
        "no day or good": -1.2 + 1.9 * -0.74,
        "pretty good": 1.9,
        "never so good": (1.9 + 0.293) * 1.25,
        "least good": 1.9 * -0.74,
        "at least good": 1.9,
        "it is kind of good": 1.9 - 0.293,
        "this is the bomb": 3.0,
        "without doubt good": -1.5 * -0.74 + 1.9,
    }
    full_scorer = scoring.LexiconScorer(scorer.word_lists, full_rules)
    assert sum_word_scores(spark, full_scorer, cases) == pytest.approx(
        list(cases.values())
    )


def test_valence_cancelled_by_booster_is_neutral(spark, scorer):
    scored_df = scoring.score(messages(spark, ["slightly okay"]), scorer)
    assert collect_sorted_rows(scored_df, *RESULT_COLUMNS) == [("neutral", 0, 1, 0, 0)]


def test_neutral_range_excludes_thresholds(spark):
    labels = evaluate_expression(
        spark, sentiment_label, [-0.05, -0.0499, None, 0.0499, 0.05], "float"
    )
    assert labels == ["negative", "neutral", "neutral", "neutral", "positive"]


def test_rounds_half_away_from_zero_despite_float_error(spark):
    scores = [0.0625, -0.0625, 0.0625 - 1e-12, 0.06249]
    rounded = evaluate_expression(
        spark, lambda score: round_half_away(score, 3), scores, "double"
    )
    assert rounded == [0.063, -0.063, 0.063, 0.062]


def test_score_all_keeps_rows_with_null_text(spark, scorer):
    scored_df = scoring.score_all(messages(spark, [None, ""]), scorer)
    assert collect_sorted_rows(scored_df, "cleaned_text", *RESULT_COLUMNS) == [
        (None,) * 6,
        ("", "neutral", 0, 0, 0, 0),
    ]


def test_word_share_scorer_returns_null_scores_without_tokens(spark, scorer):
    share_scorer = scoring.word_share_scorer(scorer.word_lists)
    scored_df = scoring.score(
        messages(spark, ["good good bad joke", "..."]), share_scorer
    )
    assert collect_sorted_rows(scored_df, *RESULT_COLUMNS) == [
        ("neutral", None, None, None, None),
        ("positive", 0.25, 0.25, 0.5, 0.25),
    ]


def test_python_scorer_calls_model_only_on_non_null_text(spark):
    def load_model():
        def model(text):
            if words := text.split():
                return {"neg": 1, "neu": 0, "pos": 0, "compound": -1 / len(words)}

        return model

    messages_df = messages(spark, ["Two words!", "", None])
    assert collect_sorted_rows(
        scoring.score_all(messages_df, scoring.python_scorer(load_model)),
        *RESULT_COLUMNS,
    ) == [
        (None, None, None, None, None),
        ("negative", 1, 0, 0, -0.5),
        ("neutral", None, None, None, None),
    ]


def test_column_scorer_accepts_map_result(spark):
    length_scorer = scoring.column_scorer(
        lambda text: F.create_map(F.lit("compound"), F.length(text))
    )
    scored_df = scoring.score(messages(spark, ["ab"]), length_scorer)
    assert collect_sorted_rows(scored_df, *RESULT_COLUMNS) == [
        ("positive", None, None, None, 2)
    ]


@pytest.mark.parametrize("more_words", [0, 60_000])
def test_stream_scoring_is_stateless_and_matches_batch(
    spark, scorer, word_tables, tmp_path, more_words
):
    lexicon_df, modifiers_df = word_tables
    padding_df = spark.range(more_words).selectExpr(
        "concat('w', id) AS tok", "1D AS valence"
    )
    padded_scorer = scoring.LexiconScorer(
        WordLists(lexicon_df.union(padding_df), modifiers_df)
    )
    texts = ["good", "good", None, "", "not very bad day"]
    input_dir = StreamInputDir(tmp_path / "in")
    input_dir.add_lines(*map(wire_line, texts))
    stream_df = wire.decode(input_dir.source.lines(spark))
    writer = scoring.score(stream_df, padded_scorer).select(*RESULT_COLUMNS).writeStream
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        query = writer.trigger(availableNow=True).start(
            str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
        )
        query.awaitTermination()

    expected = collect_sorted_rows(
        scoring.score(messages(spark, texts), scorer), *RESULT_COLUMNS
    )
    assert [label for label, *_ in expected] == ["neutral", *["positive"] * 3]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == expected
    assert (
        collect_sorted_rows(
            scoring.score(messages(spark, texts), padded_scorer), *RESULT_COLUMNS
        )
        == expected
    )
    assert query.lastProgress.stateOperators == []


def test_score_defaults_to_built_in_word_lists(spark):
    expected_labels = {
        **dict.fromkeys(
            ["good", "love it", "not bad", "She smiled happily"], "positive"
        ),
        **dict.fromkeys(["bad", "hate it", "not good", "It isn't great"], "negative"),
        **dict.fromkeys(["the train", "likely"], "neutral"),
    }
    assert (
        dict(
            collect_sorted_rows(
                scoring.score(messages(spark, expected_labels)), "text", "sentiment"
            )
        )
        == expected_labels
    )


def test_read_word_file_parses_published_lexicon_format(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_text('good\t1.9\t0.9\t[2, 1]\r\n":)\t2\t0.5\t[2, 2]\r\n\r\nunrated\r\n')
    assert collect_sorted_rows(read_word_file(spark, str(path), schemas.LEXICON)) == [
        ('":)', 2),
        ("good", 1.9),
    ]
