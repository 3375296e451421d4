import random
from collections import Counter
from itertools import combinations

import pytest

from tests import plain
from tests.support import (
    START,
    at,
    create_df,
    minute_label,
    post,
    create_posts_df,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.operators import (
    hashtag_audience,
    hashtag_counts,
    hashtag_network,
    hashtag_trends,
)
from tidings.sinks.tables import KeyedTable, Table
from tidings.sinks.target import LoadId


def create_counts_df(spark, *rows):
    labelled_rows = [
        (hashtag, minute_label(minute), count) for hashtag, minute, count in rows
    ]
    return create_df(spark, schemas.HASHTAG_COUNTS, labelled_rows)


def create_posts_with_duplicate(spark, texts):
    """Create a DataFrame with one post per text, plus a duplicate of the first post."""
    rows = [post(post_id, text) for post_id, text in enumerate(texts)]
    return create_posts_df(spark, rows + rows[:1])


def test_explode_hashtags_assigns_positions_within_post(spark):
    occurrences_df = hashtag_counts.explode_hashtags(
        create_posts_df(spark, [post(1, "#b #a #b"), post(2, None), post(3)])
    )
    assert collect_sorted_rows(occurrences_df, "position", "hashtag") == [
        (1, "#b"),
        (2, "#a"),
        (3, "#b"),
    ]


def test_minute_counts_include_all_timestamped_occurrences(spark):
    rows = [post(1, "#a #a #A", created_at=at(0, 59.9))] * 2
    posts_df = create_posts_df(
        spark, [*rows, post(2, "#a", created_at=at(1)), post(3, "#a", created_at=None)]
    )
    expected_raw_df = create_counts_df(spark, ("#A", 0, 2), ("#a", 0, 4), ("#a", 1, 1))
    expected_deduped_df = create_counts_df(
        spark, ("#A", 0, 1), ("#a", 0, 2), ("#a", 1, 1)
    )
    assert collect_sorted_rows(
        hashtag_counts.count_by_minute(posts_df)
    ) == collect_sorted_rows(expected_raw_df)
    assert collect_sorted_rows(
        hashtag_counts.count_posts_by_minute(posts_df)
    ) == collect_sorted_rows(expected_deduped_df)


def test_merge_counts_is_idempotent_per_load_id(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), schemas.HASHTAG_COUNTS, hashtag_counts.KEY_COLUMNS
    )
    table.replace(create_counts_df(spark, ("#a", 0, 1), ("#b", 0, 1)))
    for _ in range(2):
        hashtag_counts.merge_counts(
            table, create_counts_df(spark, ("#a", 0, 2), ("#a", 1, 5)), LoadId("new")
        )
    expected_df = create_counts_df(spark, ("#a", 0, 3), ("#a", 1, 5), ("#b", 0, 1))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(expected_df)


def test_rollups_keep_the_earliest_peak(spark, tmp_path):
    hourly, daily = (
        Table(spark, f"{tmp_path}/{name}", hashtag_counts.ROLLUP_SCHEMA)
        for name in "hd"
    )
    counts_df = create_counts_df(
        spark, ("#a", 0, 1), ("#a", 7, 4), ("#a", 59, 4), ("#a", 60, 4)
    )
    hashtag_counts.write_rollups(counts_df, hourly, daily)
    expected_hourly = [("#a", START, 9, 3, 4, at(7)), ("#a", at(60), 4, 1, 4, at(60))]
    assert collect_sorted_rows(hourly.read()) == expected_hourly
    assert collect_sorted_rows(daily.read()) == [
        ("#a", START.replace(hour=0), 13, 4, 4, at(7))
    ]


def test_merge_case_variants_picks_spelling_by_count_then_sort_order(spark):
    counts_df = create_counts_df(
        spark, ("#fir", 0, 1), ("#fir", 1, 1), ("#Fir", 0, 2), ("#FIR", 0, 1)
    )
    assert collect_sorted_rows(hashtag_counts.merge_case_variants(counts_df)) == [
        ("#fir", 3, 5, "#Fir", 2)
    ]


def test_trend_lines_zero_fill_gaps_and_include_prior_minutes_in_moving_average(spark):
    counts_df = create_counts_df(
        spark, ("#a", -1, 4), ("#a", 1, 1), ("#a", 1, 1), ("#b", 2, 1), ("#old", -1, 99)
    )
    assert collect_sorted_rows(
        hashtag_trends.build_trend_lines(counts_df, limit=1, minutes=3, smoothing=2)
    ) == [
        ("#a", minute_label(0), 0, 2.0, 0),
        ("#a", minute_label(1), 2, 1.0, 2),
        ("#a", minute_label(2), 0, 1.0, 2),
    ]


def test_previous_rank_can_exceed_limit(spark):
    first_hour = ("#a", 0, 5), ("#b", 1, 2), ("#c", 2, 2), ("#d", 3, 2)
    counts_df = create_counts_df(spark, *first_hour, ("#c", 60, 1), ("#c", 180, 1))
    assert collect_sorted_rows(
        hashtag_trends.get_top_hashtags_by_hour(counts_df, limit=1)
    ) == [
        (at(0), 1, "#a", 5, None, 0),
        (at(60), 1, "#c", 1, 3, 2),
        (at(180), 1, "#c", 1, None, 0),
    ]


def test_burst_detection_uses_preceding_sixty_minutes_as_baseline(spark):
    steady = ("#steady", 0, 61), ("#steady", 60, 10)
    rising = ("#rising", -1, 9), ("#rising", 0, 60), ("#rising", 60, 10)
    assert collect_sorted_rows(
        hashtag_trends.detect_bursts(create_counts_df(spark, *steady, *rising))
    ) == [
        ("#rising", minute_label(0), 60, 9, 400.0),
        ("#rising", minute_label(60), 10, 60, 10.0),
        ("#steady", minute_label(0), 61, 0, None),
    ]


def test_author_concentration_reports_top_author(spark):
    author_ids = [7, 7, 3, 3, 9, None]
    rows = [
        post(post_id, "#a #a", author_id=author_id)
        for post_id, author_id in enumerate(author_ids)
    ]
    posts_df = create_posts_df(spark, [*rows, rows[0], post(99, "#rare")])
    assert collect_sorted_rows(
        hashtag_audience.compute_author_concentration(posts_df)
    ) == [("#a", 5, 3, 3, 0.4)]


@pytest.mark.usefixtures("both_join_ways")
def test_cooccurring_pairs_match_brute_force_including_posts_with_many_hashtags(spark):
    rng = random.Random(2)
    hashtags = [f"#t{i}" for i in range(400)]
    texts = [
        " ".join(rng.choices(hashtags[:12], k=rng.randint(0, 4))) for _ in range(200)
    ]
    texts += [
        " ".join(rng.sample(hashtags, 2 * hashtag_network.MAX_SMALL_SET_SIZE))
        for _ in range(3)
    ]
    tag_sets = [sorted(set(plain.extract_hashtags(text))) for text in texts if text]
    tag_counts = Counter(hashtag for tag_set in tag_sets for hashtag in tag_set)
    pair_counts = Counter(
        pair for tag_set in tag_sets for pair in combinations(tag_set, 2)
    )

    assert collect_sorted_rows(
        hashtag_network.find_cooccurring_pairs(
            create_posts_with_duplicate(spark, [*texts, None, "# alone"])
        )
    ) == [
        (
            a,
            b,
            n,
            tag_counts[a],
            tag_counts[b],
            pytest.approx(n * len(tag_sets) / (tag_counts[a] * tag_counts[b])),
        )
        for (a, b), n in sorted(pair_counts.items())
        if n >= 2
    ]


@pytest.mark.parametrize(("others", "cluster"), [(36, ("#a", 4)), (37, ("#hub", 1))])
def test_cluster_edge_requires_five_percent_of_posts_for_both_hashtags(
    spark, others, cluster
):
    texts = ["#a #b", "#b #c", "#c #hub"] * 2 + ["#hub"] * others + ["#a #once"]
    result = collect_sorted_rows(
        hashtag_network.cluster_hashtags(create_posts_with_duplicate(spark, texts))
    )
    assert [cluster_name for _, cluster_name, _ in result[:3]] == ["#a"] * 3
    assert result[3:] == [("#hub", *cluster), ("#once", "#once", 1)]


def test_related_hashtags_ignore_case_and_follow_highest_weight_edge(spark):
    texts = [
        "#Tree #a",
        "#tree #A",
        *["#TREE #b", "#a #c", "#x #y"] * 2,
        *["#b #c"] * 3,
    ]
    assert collect_sorted_rows(
        hashtag_network.find_related_hashtags(
            create_posts_with_duplicate(spark, texts), "#Tree"
        )
    ) == [
        ("#a", 1, "#tree", 2),
        ("#b", 1, "#tree", 2),
        ("#c", 2, "#b", 3),
    ]
