"""Suggest hashtags for posts using word-to-hashtag association rules.

A rule's confidence is the share of a word's tagged posts that contain the hashtag. A hashtag's score
for a post is its highest confidence across the post's words. Each of a post's top three hashtags is
therefore in the top three of one of its words, so keeping only those rules per word is lossless.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import HASHTAG, clean_text, hashtags, tokens
from tidings.scaling.joins import lookup_join
from tidings.scaling.lists import explode_and_repartition
from tidings.scaling.ordering import top_per_group
from tidings.scaling.scratch import materialize

DEFAULT_SUGGESTION_LIMIT = 3
# Pseudocount added to each word's post count, so that rare words do not yield overconfident rules.
SMOOTHING_POSTS = 10
# Posts with at most this many word-hashtag pairs are exploded without repartitioning.
NARROW_POST = 4096

# Added to every post as both a word and a hashtag. As a word, its rules provide the most used
# hashtags as a fallback. As a hashtag, it counts the posts that contain each word.
_WILDCARD = ""


def learn(posts: DataFrame, limit: int = DEFAULT_SUGGESTION_LIMIT) -> DataFrame:
    """Return each word's ``limit`` most confident rules: ``word``, ``hashtag`` and ``confidence``."""
    tags = F.array_union(hashtags("text"), F.array(F.lit(_WILDCARD)))
    tagged = materialize(
        _extract_words(posts.where(F.col("text").rlike(HASHTAG)), tags.alias("tags")),
        "tagged",
    )
    is_narrow = F.size("words").cast("long") * F.size("tags") <= NARROW_POST
    narrow_post_words = tagged.rows.where(is_narrow).select(
        F.explode("words").alias("word"), "tags"
    )
    wide_post_words = explode_and_repartition(
        tagged.rows.where(~is_narrow), "words", "word"
    )
    pair_counts = (
        narrow_post_words.union(wide_post_words.select("word", "tags"))
        .withColumn("hashtag", F.explode_outer("tags"))
        .groupBy("word", "hashtag")
        .count()
        .where((F.col("count") > 1) | (F.col("word") == _WILDCARD))
    )
    word_post_count = F.max("count").over(Window.partitionBy("word"))
    return (
        top_per_group(pair_counts, ["word"], [F.desc("count"), "hashtag"], limit + 1)
        .withColumn("confidence", F.col("count") / (word_post_count + SMOOTHING_POSTS))
        .where(F.col("hashtag") != _WILDCARD)
        .select("word", "hashtag", "confidence")
    )


def suggest(
    posts: DataFrame, rules: DataFrame, limit: int = DEFAULT_SUGGESTION_LIMIT
) -> DataFrame:
    """Suggest up to ``limit`` distinct, ranked hashtags per post with text, using only its words."""
    candidate = F.struct((-F.col("confidence")).alias("doubt"), "hashtag")
    ranked_hashtags = F.array_distinct(
        F.sort_array(F.collect_list(candidate))["hashtag"]
    )
    post_words = _extract_words(posts).select(
        "post_id", F.explode("words").alias("word")
    )
    return (
        lookup_join(post_words, materialize(rules, "rules"), ["word"])
        .groupBy("post_id")
        .agg(F.slice(ranked_hashtags, 1, limit).alias("best"))
        .select("post_id", F.posexplode("best").alias("rank", "hashtag"))
        .withColumn("rank", F.col("rank") + 1)
    )


def _extract_words(posts: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the distinct ``words`` of each distinct post with text.

    Deduplicates on ``post_id`` alone, so that a later grouping by post needs no second shuffle.
    """
    with_text = posts.where(F.col("text").isNotNull())
    cleaned = with_text.select(
        "post_id", clean_text("text").alias("cleaned_text"), *extra_columns
    )
    words = F.array_union(tokens("cleaned_text"), F.array(F.lit(_WILDCARD)))
    return (
        cleaned.dropDuplicates(["post_id"])
        .withColumn("words", words)
        .drop("cleaned_text")
    )
