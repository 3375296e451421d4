import pytest

from tests import plain
from tests.support import START, create_df, post, create_posts_df, collect_sorted_rows
from tidings import schemas
from tidings.operators import scorer_audit


def test_cleaning_effects_count_each_post_once(spark):
    texts = ["RT @ann: So GOOD, a b c!", "#only https://s.example/x", "😀 é", ""]
    rows = [post(post_id, text) for post_id, text in enumerate([*texts, None])] * 2
    stages_per_text = [[text, *plain.cleaning_steps(text)] for text in texts]
    assert collect_sorted_rows(
        scorer_audit.measure_cleaning_effects(create_posts_df(spark, rows))
    ) == [
        (
            step,
            sum(stages[step] != stages[step + 1] for stages in stages_per_text),
            sum(len(stages[step + 1]) for stages in stages_per_text),
            sum(not stages[step + 1].strip(" ") for stages in stages_per_text),
        )
        for step in range(8)
    ]


def test_lexicon_coverage_distinguishes_out_of_vocabulary_from_neutral(spark, scorer):
    rows = [
        post(1, "good good day"),
        post(2, "a joke"),
        post(3, "very new"),
        post(4, None),
    ]
    rows += [post(5, "ねこ", lang=None)] * 2
    assert collect_sorted_rows(
        scorer_audit.compute_lexicon_coverage(create_posts_df(spark, rows), scorer)
    ) == [
        (None, 1, 0, 0, 1, 0, 1),
        ("en", 3, 7, 3, 0, 1, 2),
    ]


def test_top_words_are_ranked_by_context_adjusted_valence(spark, scorer):
    rows = [post(1, "fail, bad joke"), post(2, "not love"), *[post(3, "good good")] * 2]
    rows.append(post(4, "horrible horrible", created_at=None))
    assert collect_sorted_rows(
        scorer_audit.get_top_contributing_words(create_posts_df(spark, rows), scorer)
    ) == [
        (START.date(), "negative", 1, "bad", 1, -2.5),
        (START.date(), "negative", 2, "fail", 1, -2.5),
        (START.date(), "negative", 3, "love", 1, -2.368),
        (START.date(), "positive", 1, "good", 2, 3.8),
    ]


@pytest.mark.usefixtures("both_join_ways")
def test_evaluate_thresholds_returns_one_row_per_threshold_and_label(spark, scorer):
    rows = [
        post(1, "love great"),
        post(1, "love great"),
        post(2, "good"),
        post(3, "unrated"),
    ]
    label_rows = [(1, "positive", True), (2, "neutral", False), (99, "negative", False)]
    labels_df = create_df(spark, schemas.POST_LABELS, label_rows)
    assert collect_sorted_rows(
        scorer_audit.evaluate_thresholds(
            create_posts_df(spark, rows), labels_df, scorer, [5, 50]
        )
    ) == [
        (5, "negative", 0, 0, 0, None, None),
        (5, "neutral", 1, 0, 0, None, 0),
        (5, "positive", 1, 2, 1, 0.5, 1),
        (50, "negative", 0, 0, 0, None, None),
        (50, "neutral", 1, 1, 1, 1, 1),
        (50, "positive", 1, 1, 1, 1, 1),
    ]
