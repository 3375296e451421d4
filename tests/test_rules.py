import pytest

from tests.support import (
    at,
    create_df,
    post,
    create_posts_df,
    make_referencing_post,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.operators import hashtag_audience, rules
from tidings.sinks.tables import Table

RULES = [
    ("1", "tree", ["Tree", "fir", "tree"], "en", ["retweeted", None]),
    ("2", "tree", ["pine", "fir"], None, None),
    ("3", None, ["snow"], None, []),
    ("4", "never", ["two words", None, "", " tree"], None, None),
    ("5", "never", None, None, None),
]
POSTS = [
    post(1, "#TREE and fir #a #a #b"),
    post(1, "#TREE and fir #a #a #b"),
    make_referencing_post(2, 1, "retweeted", "tree"),
    post(3, "tree in snow", lang=None),
    post(4, "two words, tree_top, trees"),
    make_referencing_post(5, 1, "quoted", "the tree's top #b"),
    post(6, None),
]


@pytest.fixture
def inputs(spark):
    return create_posts_df(spark, POSTS), create_df(spark, schemas.RULES, RULES)


def create_rule_changes_df(spark, *changes):
    """Create rule changes from (change_id, minute, rule_id, keyword) tuples; no keyword means delete."""
    rows = [
        (
            change_id,
            at(minute),
            "add" if keyword else "delete",
            rule_id,
            keyword,
            keyword and [keyword],
        )
        for change_id, minute, rule_id, keyword in changes
    ]
    return create_df(spark, schemas.RULE_CHANGES, rows)


def test_topic_filter_keeps_original_english_posts_including_duplicates(spark):
    filtered_df = rules.filter_by_topic(
        create_posts_df(spark, POSTS), rules.Topic("trees", ["Tree"])
    )
    assert collect_sorted_rows(filtered_df, "post_id", "tag") == [
        (1, "trees"),
        (1, "trees"),
    ]


def test_topic_filter_conditions_are_configurable(spark):
    topic = rules.Topic(
        "any", ["snow", "tree"], lang=None, excluded_ref_types=["quoted"]
    )
    filtered_df = rules.filter_by_topic(create_posts_df(spark, POSTS), topic)
    assert collect_sorted_rows(filtered_df, "post_id") == [(1,), (1,), (2,), (3,)]


@pytest.mark.usefixtures("both_join_ways")
def test_tag_posts_returns_one_row_per_matched_post_with_all_tags(inputs):
    assert collect_sorted_rows(rules.tag_posts(*inputs)) == [
        (1, 2, ["tree"]),
        (3, 1, []),
        (5, 1, ["tree"]),
    ]


def test_funnel_counts_posts_remaining_after_each_condition(inputs):
    assert collect_sorted_rows(rules.compute_funnel(*inputs)) == [
        ("1", "tree", 4, 3, 2, 1),
        ("2", "tree", 1, 1, 1, 0),
        ("3", None, 1, 1, 1, 1),
        ("4", "never", 0, 0, 0, 0),
        ("5", "never", 0, 0, 0, 0),
    ]


def test_topic_share_denominator_includes_hashtags_beyond_limit(inputs):
    assert collect_sorted_rows(
        hashtag_audience.get_top_hashtags_by_topic(*inputs, limit=2)
    ) == [
        ("tree", 1, "#a", 2, 0.4),
        ("tree", 2, "#b", 2, 0.4),
    ]


def test_rule_changes_apply_in_timestamp_order_and_are_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.RULES)
    table.replace(create_df(spark, schemas.RULES, RULES[:3]))
    changes_df = create_rule_changes_df(
        spark,
        (1, 9, "2", "back"),
        (2, 0, "2", None),
        (3, 5, "3", "brief"),
        (4, 5, "3", None),
        (5, 0, "unknown", None),
    )
    for _ in range(2):
        rules.update_rule_table(table, changes_df)
        assert collect_sorted_rows(table.read()) == [
            RULES[0],
            ("2", "back", ["back"], None, None),
        ]


def test_rules_are_upserted_and_deleted_by_id(spark, tmp_path):
    table = Table(spark, str(tmp_path), schemas.RULES)
    rules.add_rules(
        table, {"1": rules.Topic("old", ("a",)), "2": rules.Topic("gone", ("b",))}
    )
    rules.add_rules(table, {"1": rules.Topic("new", ("c", "d"), None, ())})
    rules.delete_rules(table, ["2", ""])
    assert collect_sorted_rows(table.read()) == [("1", "new", ["c", "d"], None, [])]


def test_match_as_of_uses_rules_active_at_arrival_time(spark):
    rows = [
        post(minute, "snow ice fog", received_at=at(minute)) for minute in (0, 1, 2, 3)
    ]
    changes_df = create_rule_changes_df(
        spark, (1, 1, "3", "fog"), (2, 1, "3", "ice"), (3, 3, "3", None)
    )
    initial_rules_df = create_df(spark, schemas.RULES, RULES)
    matched_df = rules.match_as_of(
        create_posts_df(spark, rows), initial_rules_df, changes_df
    )
    assert collect_sorted_rows(matched_df) == [
        (0, "3", None),
        (1, "3", "ice"),
        (2, "3", "ice"),
    ]
