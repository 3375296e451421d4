"""Tests for the physical plan properties that determine performance on large inputs."""

import re

import pytest

from tests.support import get_executed_plan, settings
from tidings.plans.catalog import JOBS


@pytest.fixture
def plan(spark, data_root):
    """Return a function that gets a job's physical plan, using many splits to simulate a large input."""

    def get_job_plan(job_name):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
            return get_executed_plan(JOBS[job_name](spark, str(data_root / "sf0.01")))

    return get_job_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("wire_decode", 0),
        ("envelope_decode", 0),
        ("envelope_expansions", 0),
        ("topic_rule_filter", 0),
        ("clean_text", 0),
        ("hashtag_occurrences", 0),
        ("sentiment_scores", 1),
        ("sentiment_scores_full_rules", 1),
        ("custom_scorer_labels", 1),
        ("rule_tagging", 1),
        ("top_hashtags", 1),
        ("hashtag_sentiment", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_expensive_operators(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search("EvalPython|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_scoring_reads_two_columns_and_cleans_each_text_once(plan):
    plan_text = plan("sentiment_scores")
    assert plan_text.count("FileScan") == plan_text.count("lower(text") == 1
    assert "ReadSchema: struct<post_id:bigint,text:string>" in plan_text


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("topic_rule_filter", "EqualTo(lang,en)"),
        ("recent_negative_messages", "EqualTo(sentiment,negative)"),
        ("sentiment_shares", "ReadSchema: struct<sentiment:string>"),
        ("top_hashtags", "TakeOrderedAndProject(limit=20"),
        ("top_hashtag_timeline", "LeftSemi, BuildRight"),
        ("sentiment_driver_words", "WindowGroupLimit"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(plan, name, expected):
    assert expected in plan(name)
