"""Compare approximate and exact results on inputs large enough to exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import (
    START,
    at,
    create_df,
    post,
    create_posts_df,
    collect_sorted_rows,
)
from tidings.operators import feed_health, hashtag_audience, sentiment_trends


def assert_quantile(estimate, sorted_values, quantile, rank_error):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank, "the estimate must be one of the values"
    assert lower_rank <= (quantile + rank_error) * len(sorted_values) + 1
    assert upper_rank >= (quantile - rank_error) * len(sorted_values) - 1


def test_arrival_lag_quantiles_are_within_tolerance(spark):
    rng = random.Random(6)
    lags = [round(rng.lognormvariate(2, 2) - 1, 6) for _ in range(60_000)] + [600]
    rows = [(START, START - timedelta(seconds=lag)) for lag in lags]
    rows += [(START, None), (at(60), at(61)), (at(120), None)]
    messages_df = create_df(spark, "received_at timestamp, created_at timestamp", rows)

    busy_hour, quiet_hour = collect_sorted_rows(
        feed_health.compute_arrival_lag(messages_df)
    )
    assert busy_hour[:4] == (
        START,
        len(lags),
        sum(lag > 600 for lag in lags),
        max(lags),
    )
    for estimate, quantile in zip(busy_hour[4:], (0.5, 0.95, 0.99), strict=True):
        assert_quantile(estimate, sorted(lags), quantile, 0.002)
    assert quiet_hour == (at(60), 1, 0, -60, -60, -60, -60)


def test_compound_quantiles_are_within_tolerance(spark):
    rng = random.Random(7)
    scores = [rng.choice([0, rng.randint(-4096, 4096) / 4096]) for _ in range(40_000)]
    rows = [(at(59), score) for score in [*scores, None]] + [
        (None, 1.0),
        (at(60), None),
    ]
    messages_df = create_df(spark, "created_at timestamp, compound float", rows)

    [(hour, n, *estimates)] = collect_sorted_rows(
        sentiment_trends.compute_compound_quantiles(messages_df)
    )
    assert (hour, n) == (START, len(scores))
    for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9), strict=True):
        assert_quantile(estimate, sorted(scores), quantile, 0.01)


def test_total_reach_deduplicates_authors_across_days(spark):
    next_day = at(24 * 60)
    rows = [
        post(author_id, "#wide", author_id=author_id) for author_id in range(30_000)
    ]
    rows += [
        post(-author_id, "#wide", author_id=author_id, created_at=next_day)
        for author_id in range(20_000, 40_000)
    ]
    rows += [post(50_000, "#one #one")] * 2
    rows += [
        post(50_001, "#none", author_id=None),
        post(50_002, "#none", created_at=None),
    ]
    sketches_df = hashtag_audience.build_reach_sketches(create_posts_df(spark, rows))

    assert (
        max(len(sketch) for (sketch,) in collect_sorted_rows(sketches_df, "sketch"))
        < 17_000
    )
    assert collect_sorted_rows(hashtag_audience.estimate_reach(sketches_df)) == [
        ("#one", None, 1),
        ("#one", START.date(), 1),
        ("#wide", None, pytest.approx(40_000, rel=0.03)),
        ("#wide", START.date(), pytest.approx(30_000, rel=0.03)),
        ("#wide", next_day.date(), pytest.approx(20_000, rel=0.03)),
    ]


def test_sampled_shares_are_accurate_and_unaffected_by_order_or_duplicates(
    spark, scorer
):
    expected_shares = {"negative": 10, "neutral": 30, "positive": 60}
    texts = Counter(
        {"bad": 5_000, "day": 15_000, "good": 30_000, None: 1_000}
    ).elements()
    rows = [post(post_id, text) for post_id, text in enumerate(texts)]
    shares = collect_sorted_rows(
        sentiment_trends.estimate_sentiment_shares(create_posts_df(spark, rows), scorer)
    )

    assert sum(n for _, n, *_ in shares) == 20_000
    assert [(sentiment, *rest) for sentiment, _, *rest in shares] == [
        (sentiment, pytest.approx(percentage, abs=1.5), 20_000, 50_000)
        for sentiment, percentage in expected_shares.items()
    ]
    reordered_df = create_posts_df(spark, rows[::-1] + rows[:1] * 25_000)
    assert (
        collect_sorted_rows(
            sentiment_trends.estimate_sentiment_shares(reordered_df, scorer)
        )
        == shares
    )


def test_small_population_is_fully_sampled(spark, scorer):
    posts_df = create_posts_df(
        spark, [post(1, "good"), post(1, "good"), post(2, ""), post(3, None)]
    )
    assert collect_sorted_rows(
        sentiment_trends.estimate_sentiment_shares(posts_df, scorer)
    ) == [
        ("neutral", 1, 50, 2, 2),
        ("positive", 1, 50, 2, 2),
    ]
