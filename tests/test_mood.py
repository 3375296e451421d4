import pytest

from tests.support import (
    START,
    at,
    create_df,
    post,
    create_posts_df,
    make_referencing_post,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.operators import mood, sentiment_trends
from tidings.operators.scoring import score

GOOD, BAD = 0.4404, -0.5423
GOOD_BAD_MEAN = pytest.approx((GOOD + BAD) / 2)


@pytest.fixture
def scored(spark, scorer):
    rows = [
        *[post(1, "good #tree #tree @Ann @ann", place_id="p")] * 2,
        make_referencing_post(
            2,
            1,
            "retweeted",
            "bad #tree #Tree @ann",
            place_id="unlisted",
            created_at=None,
        ),
        post(3, None, place_id="p"),
    ]
    return score(create_posts_df(spark, rows), scorer)


def test_counts_post_once_per_hashtag(scored):
    assert collect_sorted_rows(mood.summarise_by_hashtag(scored)) == [
        ("#Tree", 1, 1, 0, 0, BAD),
        ("#tree", 2, 1, 0, 1, GOOD_BAD_MEAN),
    ]


def test_mentions_ignore_case_and_reposts(scored):
    assert collect_sorted_rows(mood.summarise_by_mention(scored)) == [
        ("@ann", 1, 0, 0, 1, GOOD)
    ]


def test_groups_unknown_country_and_day_under_null(spark, scored):
    places_df = create_df(spark, schemas.PLACES, [("p", "Fir Town", "Norland", "NL")])
    assert collect_sorted_rows(
        mood.summarise_by_country_and_day(scored, places_df)
    ) == [
        (None, None, 1, 1, 0, 0, BAD),
        ("NL", START.date(), 1, 0, 0, 1, GOOD),
    ]


def test_counts_post_once_when_rules_share_a_tag(spark, scored):
    rules = [("1", "t", ["tree"]), ("2", "t", ["good"]), ("3", None, ["bad"])]
    assert collect_sorted_rows(
        mood.summarise_by_topic_and_hour(scored, create_df(spark, schemas.RULES, rules))
    ) == [
        ("t", None, 1, 1, 0, 0, BAD),
        ("t", START, 1, 0, 0, 1, GOOD),
    ]


@pytest.mark.parametrize(
    ("baseline_minute", "baseline", "negative", "alerts"),
    [
        (-1440, (10, 10), 12, [(START, 16, 12, 0.5, 2.0)]),
        (-1, (10, 10), 4, [(START, 16, 4, 0.5, -2.0)]),
        (-1, (10, 10), 11, []),
        (-1441, (10, 10), 16, []),
        (-1, (9, 10), 16, []),
        (-1, (0, 20), 16, []),
    ],
)
def test_sentiment_shift_alerts_at_boundary_values(
    spark, baseline_minute, baseline, negative, alerts
):
    def make_rows(timestamp, num_negative, num_positive):
        return [(timestamp, "negative")] * num_negative + [
            (timestamp, "positive")
        ] * num_positive

    rows = make_rows(at(baseline_minute), *baseline) + make_rows(
        at(14, 59), negative, 16 - negative
    )
    messages_df = create_df(
        spark, "created_at timestamp, sentiment string", rows + make_rows(None, 9, 0)
    )
    assert (
        collect_sorted_rows(sentiment_trends.detect_sentiment_shifts(messages_df))
        == alerts
    )
