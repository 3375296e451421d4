"""Jobs that manage and apply the filter rules defining tracked topics."""

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import hashtag_audience, hashtag_network, mood, rules
from tidings.plans.inputs import lexicon_scorer, scored_posts, create_stream_paths
from tidings.scaling.scratch import create_scratch_dir
from tidings.schemas import RULES
from tidings.sinks.tables import Table
from tidings.sources.dataset import Dataset
from tidings.sources.streams import Source
from tidings.streaming import topics
from tidings.streaming.application import Application

DEFAULT_TOPIC = rules.Topic(tag="christmas", keywords=("christmas",))


def topic_rule_filter(
    spark: SparkSession, data_dir: str, topic: rules.Topic = DEFAULT_TOPIC
) -> DataFrame:
    """Filter posts by topic, defaulting to original English posts about Christmas.

    Keywords match whole words, case-insensitively. Duplicate posts are retained.
    """
    matched_df = rules.filter_by_topic(Dataset(spark, data_dir).table("posts"), topic)
    return matched_df.select("post_id", "text", "created_at", "tag")


def topic_overview_stream(
    spark: SparkSession, data_dir: str, topic: rules.Topic = DEFAULT_TOPIC
) -> DataFrame:
    """Filter the post stream by topic and compute per-minute sentiment and hashtag metrics.

    The schema matches ``both_streams_together``. Posts are not deduplicated.
    """
    data = Dataset(spark, data_dir)
    feed_path, checkpoint_path = create_stream_paths(spark, "topic-feed")
    post_source = data.source("posts")
    topics.start_topic_feed(
        spark, post_source, feed_path, checkpoint_path, topic, once=True
    ).awaitTermination()
    application = Application(
        spark, create_scratch_dir(spark, "topic").path, lexicon_scorer(data)
    )
    application.start_analyses(Source(feed_path), once=True).await_termination()
    return application.minute_overview()


def rule_set_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rule set, apply all requested adds and deletes, and return the updated rules.

    Changes are applied in timestamp order. An add is an upsert by rule id that replaces all clauses.
    """
    data = Dataset(spark, data_dir)
    table = _create_rule_table(data)
    rules.update_rule_table(table, data.table("rule_changes"))
    return table.read()


def rule_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all posts against all rules and tag each matching post.

    Returns one row per matching post. Untagged rules count towards ``rule_count`` but not ``tags``.
    """
    data = Dataset(spark, data_dir)
    return rules.tag_posts(data.texts("posts"), data.table("stream_rules"))


def rule_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the post stream by the stored rule set and return matching posts with their tags."""
    data = Dataset(spark, data_dir)
    output_path, checkpoint_path = create_stream_paths(spark, "delivery")
    post_source = data.source("posts")
    rule_table = _create_rule_table(data)
    topics.start_delivery(
        spark, post_source, output_path, checkpoint_path, rule_table, once=True
    ).awaitTermination()
    return topics.open_delivered_table(spark, output_path).read()


def rule_tagging_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each post against the rules that were active when it was received.

    Returns one row per post and matching rule, with the rule's tag as of that time.
    """
    data = Dataset(spark, data_dir)
    initial_rules_df = data.table("stream_rules")
    changes_df = data.table("rule_changes")
    return rules.match_as_of(data.texts("posts"), initial_rules_df, changes_df)


def rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule, count the posts that pass each clause and those that match only that rule.

    Every rule gets a row, which exposes rules with no matches or no exclusive matches.
    """
    data = Dataset(spark, data_dir)
    return rules.compute_funnel(data.texts("posts"), data.table("stream_rules"))


def rule_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by tracked topic and hour.

    A topic is a rule tag. Each post counts once per matching topic.
    """
    data = Dataset(spark, data_dir)
    return mood.summarise_by_topic_and_hour(
        scored_posts(data), data.table("stream_rules")
    )


def rule_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 20 most frequent hashtags per tracked topic.

    ``share`` is relative to all hashtag occurrences in the topic, not just those of the top 20.
    """
    data = Dataset(spark, data_dir)
    return hashtag_audience.get_top_hashtags_by_topic(
        data.texts("posts"), data.table("stream_rules")
    )


def topic_hashtag_expansion(
    spark: SparkSession, data_dir: str, hashtag: str = f"#{DEFAULT_TOPIC.tag}"
) -> DataFrame:
    """Suggest hashtags to expand a topic, based on their graph distance from its seed hashtag.

    An edge connects two hashtags that co-occur in at least two posts, ignoring case. ``via`` is the
    neighbour with the strongest edge among those on a shortest path to the seed.
    """
    return hashtag_network.find_related_hashtags(
        Dataset(spark, data_dir).texts("posts"), hashtag
    )


def _create_rule_table(data: Dataset) -> Table:
    table = Table(data.spark, create_scratch_dir(data.spark, "rules").path, RULES)
    table.replace(data.table("stream_rules"))
    return table
