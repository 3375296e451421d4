"""Unsupervised topic discovery for posts, without rules or hashtags.

Two words are associated if they co-occur far more often than expected by chance, and not just as a
collocation (a fixed phrase). Each word's parent is the more frequent word it is most significantly
associated with, and a topic is the set of words that share a root. A first clustering identifies
words that co-occur with many topics; the topics are then recomputed without those words.

This determines the number of topics automatically, takes a fixed number of passes over the posts,
and suits short texts better than per-document topic models, which get very little signal from each
document.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators import mood
from tidings.operators.graphs import find_roots
from tidings.operators.posts import deduplicate_posts
from tidings.operators.word_lists import ENTRY_SCHEMA, WordLists
from tidings.scaling.joins import lookup_join
from tidings.scaling.ordering import top_per_group
from tidings.scaling.scratch import Materialized, materialize

CONTEXT_WINDOW_SIZE = 5
MIN_LIFT = 2.0
# Standard errors by which a pair must exceed MIN_LIFT times its expected weight: one-sided 95%.
MIN_Z_SCORE = 1.645
# A pair with at least this share of its weight at a single distance and order is a collocation.
COLLOCATION_SHARE = 0.8
# Minimum concentration of a word's neighbours in its own topic, from chance (0) to exclusive (1).
MIN_TOPIC_COHESION = 1 / 8
MIN_TOPIC_WORDS = 3
TYPICAL_WORD_COUNT = 10

_NOT_PROSE = r"[@#]\w+|https?://\S*|&\w+;"
_WORD = r"\p{L}[\p{L}\p{M}]{2,}"


def discover_topics(scored: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each topic with its ``typical_words``, post count and sentiment summary.

    A ``topic`` is named after the word whose in-topic co-occurrence weight most exceeds chance.
    Each post is assigned the topic that most of its words belong to, with ties going to rarer words.
    Posts without topic words are grouped under a null topic, so every scored post is counted once.
    """
    posts = materialize(
        _extract_content_words(scored, word_lists), "content-words"
    ).rows
    topic_words = materialize(
        extract_topic_words(posts.select("words").distinct()), "theme-words"
    )
    post_words = posts.select(
        "post_id", "compound", F.explode_outer("words").alias("word")
    )
    post_topics = (
        lookup_join(post_words, topic_words, ["word"], "left")
        .groupBy("post_id", "compound", "topic")
        .agg(F.count("topic").alias("votes"), F.min("usage").alias("usage"))
        .groupBy("post_id", "compound")
        .agg(
            F.min_by("topic", F.struct(-F.col("votes"), "usage", "topic")).alias(
                "topic"
            )
        )
    )
    typical_words = (
        top_per_group(
            topic_words.rows, ["topic"], [F.desc("excess"), "word"], TYPICAL_WORD_COUNT
        )
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "typical_words"
            )
        )
    )
    topic_stats = mood.summarise_sentiment(post_topics, "topic")
    return typical_words.join(topic_stats, "topic", "right").orderBy(
        F.desc("posts"), "topic"
    )


def extract_topic_words(texts: DataFrame) -> DataFrame:
    """Cluster the ``words`` of texts, returning ``word``, ``topic``, ``excess`` and ``usage``."""
    pairs = materialize(
        _compute_cooccurrences(texts), "word-pairs", total=F.sum("weight")
    )
    word_weights = pairs.rows.select(
        F.explode(F.array("a", "b")).alias("word"), "weight"
    )
    usage = materialize(
        word_weights.groupBy("word").agg(F.sum("weight").alias("usage")), "word-usage"
    )

    # A pair below this weight cannot be significant, regardless of its expected weight.
    frequent = pairs.rows.where(F.col("weight") >= MIN_Z_SCORE * F.col("error"))
    frequent = lookup_join(frequent, usage.select(a="word", usage_a="usage"), ["a"])
    frequent = lookup_join(frequent, usage.select(b="word", usage_b="usage"), ["b"])
    expected_weight = (
        F.col("usage_a") / (2.0 * (pairs.measures["total"] or 1)) * F.col("usage_b")
    )
    z_score = (F.col("weight") - MIN_LIFT * expected_weight) / F.col("error")
    significant = frequent.withColumn("certainty", z_score).where(
        F.col("certainty") >= MIN_Z_SCORE
    )
    significant = materialize(significant, "associations").rows
    is_collocation = F.col("peak") >= COLLOCATION_SHARE * F.col("weight")
    associations = significant.where(~is_collocation)
    context_pairs = pairs.rows.join(
        significant.where(is_collocation).select("a", "b"), ["a", "b"], "left_anti"
    )

    cohesive = materialize(
        _filter_cohesive_words(
            context_pairs, materialize(_find_chain_roots(associations), "draft")
        ),
        "focused-words",
    )
    for key in ("a", "b"):
        associations = lookup_join(
            associations, cohesive.select(**{key: "word"}), [key], "left_semi"
        )
    members = materialize(
        _find_chain_roots(associations).join(cohesive.rows, "word"), "members"
    ).rows
    most_distinctive = F.min_by("word", F.struct(-F.col("excess"), "word")).alias(
        "topic"
    )
    topics = members.groupBy("head").agg(most_distinctive, F.count("*").alias("words"))
    topic_words = lookup_join(
        members, topics.where(F.col("words") >= MIN_TOPIC_WORDS), ["head"]
    )
    return topic_words.select("word", "topic", "excess").join(usage.rows, "word")


def _find_chain_roots(associations: DataFrame) -> DataFrame:
    """Return the root (``head``) of each associated ``word``, found by following its parents."""
    a_is_parent = F.col("usage_a") >= F.col("usage_b")
    parents = (
        associations.withColumn(
            "leader", F.when(a_is_parent, F.col("a")).otherwise(F.col("b"))
        )
        .groupBy(F.when(a_is_parent, F.col("b")).otherwise(F.col("a")).alias("node"))
        .agg(F.max_by("leader", F.struct("certainty", "leader")).alias("parent"))
    )
    node_and_root = F.explode(F.array("node", "root")).alias("word")
    return (
        find_roots(parents)
        .select(node_and_root, F.col("root").alias("head"))
        .distinct()
    )


def _filter_cohesive_words(pairs: DataFrame, initial_topics: Materialized) -> DataFrame:
    """Return each ``word`` meeting the cohesion threshold, with its in-topic ``excess`` over chance."""
    both_directions = (
        "inline(array(struct(a AS word, b AS other), struct(b AS word, a AS other)))"
    )
    edges = lookup_join(
        pairs.selectExpr(both_directions, "weight"), initial_topics, ["word"]
    )
    edges = lookup_join(
        edges, initial_topics.select(other="word", other_head="head"), ["other"]
    )
    in_topic_weight = F.when(
        F.col("head") == F.col("other_head"), F.col("weight")
    ).otherwise(0)
    words = edges.groupBy("word", "head").agg(
        F.sum(in_topic_weight).alias("home"), F.sum("weight").alias("all")
    )
    words = materialize(words, "word-company", total=F.sum("all"))
    topic_shares = words.rows.groupBy("head").agg(
        (F.sum("all") / (words.measures["total"] or 1)).alias("share")
    )
    expected_weight = F.col("share") * F.col("all")
    return (
        lookup_join(words.rows, topic_shares, ["head"])
        .withColumn("excess", F.col("home") - expected_weight)
        .where(F.col("excess") >= MIN_TOPIC_COHESION * (F.col("all") - expected_weight))
        .select("word", "excess")
    )


def _extract_content_words(scored: DataFrame, word_lists: WordLists) -> DataFrame:
    """Return each post's distinct ``words`` in any script, excluding stop words and sentiment words."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    prose = F.regexp_replace(F.lower("text"), _NOT_PROSE, " ")
    candidates = F.array_distinct(F.regexp_extract_all(prose, F.lit(_WORD), 0))

    def is_content_word(word: Column, position: Column) -> Column:
        entry = F.get("entries", position)
        in_word_lists = F.greatest(
            *[entry[field].isNotNull() for field in ENTRY_SCHEMA.names]
        )
        return ~in_word_lists & ~word.isin(stop_words)

    with_entries = word_lists.look_up(
        scored.select("post_id", "compound", candidates.alias("tokens"))
    )
    return deduplicate_posts(
        with_entries, "compound", F.filter("tokens", is_content_word).alias("words")
    )


def _compute_cooccurrences(texts: DataFrame) -> DataFrame:
    """Compute the co-occurrence ``weight`` and standard ``error`` of each word pair ``a`` < ``b``.

    ``peak`` is the pair's maximum weight at any single signed distance.

    Each word splits a fixed weight among its neighbours; otherwise all words in long texts would
    appear associated. Weights are integers so that their sums do not depend on row order.
    """
    neighbour_count = F.least(F.size("words") - 1, F.lit(2 * CONTEXT_WINDOW_SIZE))
    right_context = F.slice("words", F.col("index") + 2, CONTEXT_WINDOW_SIZE)
    return (
        texts.where(F.size("words") > 1)
        .withColumn("share", F.floor(1000 / neighbour_count))
        .select("*", F.posexplode("words").alias("index", "word"))
        .select("share", "word", F.posexplode(right_context).alias("between", "other"))
        .groupBy(
            F.least("word", "other").alias("a"),
            F.greatest("word", "other").alias("b"),
            F.col("word") < F.col("other"),
            "between",
        )
        .agg(F.sum("share").alias("weight"), F.sum(F.pow("share", 2)).alias("variance"))
        .groupBy("a", "b")
        .agg(
            F.sum("weight").alias("weight"),
            F.sqrt(F.sum("variance")).alias("error"),
            F.max("weight").alias("peak"),
        )
    )
