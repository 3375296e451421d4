"""Filter rules that assign posts to tracked topics.

A rule matches a post if one of its keywords is a word in the post, its language is null or equals
the post's, and it does not exclude the post's reference type. Matching is an equi-join on the word,
so its cost does not grow with the number of non-matching rules.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import has_rule_word, lower_all, rule_words
from tidings.scaling.joins import lookup_join
from tidings.schemas import REACTION_TYPES, RULES
from tidings.sinks.target import Target


@dataclass(frozen=True)
class Topic:
    """A single rule defined in code. By default it matches only original posts in English."""

    tag: str
    keywords: Sequence[str]
    lang: str | None = "en"
    excluded_ref_types: Sequence[str] = REACTION_TYPES


def filter_by_topic(posts: DataFrame, topic: Topic) -> DataFrame:
    """Filter batch or streaming posts to those matching one rule, and add its ``tag``."""
    if topic.lang is not None:
        posts = posts.where(F.col("lang") == topic.lang)
    ref_type = F.col("ref_type")
    return (
        posts.where(ref_type.isNull() | ~ref_type.isin(list(topic.excluded_ref_types)))
        .where(has_rule_word("text", topic.keywords))
        .withColumn("tag", F.lit(topic.tag))
    )


def apply_changes(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rule set after applying the latest change (add or delete) for each ``rule_id``."""
    change = F.struct("change_kind", *RULES.names)
    latest_changes = (
        changes.groupBy("rule_id")
        .agg(F.max_by(change, F.struct("changed_at", "change_id")).alias("change"))
        .select("change.*")
    )
    unchanged = rules.join(changes, "rule_id", "left_anti").select(*RULES.names)
    return unchanged.union(
        latest_changes.where(F.col("change_kind") == "add").select(*RULES.names)
    )


def update_rule_table(table: Target, changes: DataFrame) -> None:
    """Apply adds and deletes to a stored rule set. This operation is idempotent."""
    table.replace(apply_changes(table.read(), changes))


def add_rules(table: Target, topics: Mapping[str, Topic]) -> None:
    """Upsert rules by ID, fully replacing any existing rule with the same ID."""
    existing = table.read()
    new_rules = [
        {"rule_id": rule_id, **asdict(topic)} for rule_id, topic in topics.items()
    ]
    unchanged = existing.where(~F.col("rule_id").isin(list(topics)))
    table.replace(
        unchanged.unionByName(existing.sparkSession.createDataFrame(new_rules, RULES))
    )


def delete_rules(table: Target, rule_ids: Iterable[str]) -> None:
    """Delete stored rules by ID. Unknown IDs are ignored."""
    table.replace(table.read().where(~F.col("rule_id").isin(list(rule_ids))))


def build_rule_history(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of every rule with its validity interval (SCD Type 2).

    ``valid_from`` is null for the initial rules, and ``valid_until`` is null for current versions.
    """
    initial_rules = rules.withColumn("change_kind", F.lit("add"))
    rule_window = Window.partitionBy("rule_id").orderBy(
        F.asc_nulls_first("changed_at"), "change_id"
    )
    return (
        initial_rules.unionByName(changes, allowMissingColumns=True)
        .withColumn("valid_until", F.lead("changed_at").over(rule_window))
        .where(F.col("change_kind") == "add")
        .select(*RULES.names, F.col("changed_at").alias("valid_from"), "valid_until")
    )


def match_keywords(posts: DataFrame, rules: DataFrame, *post_columns: str) -> DataFrame:
    """Join posts to rules on keyword, returning one row per post row, rule and matched keyword.

    ``in_language`` flags whether the language clause passes, and ``matches`` whether all clauses do.
    The output includes the rule's columns, ``post_id`` and the given ``post_columns``.
    """
    keyword = F.explode(F.array_distinct(lower_all("keywords")))
    keywords = rules.withColumn("word", keyword).drop("keywords")
    word = F.explode(F.array_distinct(rule_words("text"))).alias("word")
    words = posts.select("post_id", "lang", "ref_type", *post_columns, word)
    joined = lookup_join(
        words, keywords.withColumnRenamed("lang", "rule_lang"), ["word"]
    )
    in_language = F.col("rule_lang").isNull() | F.col("rule_lang").eqNullSafe(
        F.col("lang")
    )
    is_excluded = F.array_contains("excluded_ref_types", F.col("ref_type")).eqNullSafe(
        True
    )
    return joined.withColumns(
        {"in_language": in_language, "matches": in_language & ~is_excluded}
    )


def tag_posts(posts: DataFrame, rules: DataFrame, *post_columns: str) -> DataFrame:
    """Return one row per matched post with ``post_columns``, ``rule_count`` and sorted ``tags``."""
    return (
        match_keywords(posts, rules, *post_columns)
        .where("matches")
        .groupBy("post_id", *post_columns)
        .agg(
            F.size(F.collect_set("rule_id")).cast("long").alias("rule_count"),
            F.sort_array(F.collect_set("tag")).alias("tags"),
        )
    )


def posts_by_tag(posts: DataFrame, rules: DataFrame, *post_columns: str) -> DataFrame:
    """Return one row per ``tag`` and matching ``post_id``, with the given ``post_columns``."""
    return (
        match_keywords(posts, rules.where(F.col("tag").isNotNull()), *post_columns)
        .where("matches")
        .select("tag", "post_id", *post_columns)
        .distinct()
    )


def match_as_of(posts: DataFrame, rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per post and matching rule, using the rule versions as of ``received_at``."""
    return (
        match_keywords(posts, build_rule_history(rules, changes), "received_at")
        .where("matches")
        .where("valid_from IS NULL OR valid_from <= received_at")
        .where("valid_until IS NULL OR received_at < valid_until")
        .select("post_id", "rule_id", "tag")
        .distinct()
    )


def compute_funnel(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule, count the posts remaining after each clause and those only it matches."""
    rule_result = F.struct("rule_id", "in_language", "matches")
    matched_rule_count = F.size(F.filter("verdicts", lambda rule: rule["matches"]))
    stages = {
        "keyword_posts": F.lit(True),
        "language_posts": F.col("in_language"),
        "delivered_posts": F.col("matches"),
        "sole_posts": F.col("matches") & (F.col("delivering_rules") == 1),
    }
    counts = (
        match_keywords(posts, rules)
        .groupBy("post_id")
        .agg(F.collect_set(rule_result).alias("verdicts"))
        .withColumn("delivering_rules", matched_rule_count)
        .select("delivering_rules", F.inline("verdicts"))
        .groupBy("rule_id")
        .agg(
            *[F.count_if(condition).alias(stage) for stage, condition in stages.items()]
        )
    )
    return (
        rules.select("rule_id", "tag")
        .join(counts, "rule_id", "left")
        .fillna(0, list(stages))
    )
