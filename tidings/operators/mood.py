"""Aggregate post sentiment by hashtag, mentioned account, topic and country."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.polarity import (
    COMPOUND_SCALE,
    compound_to_fixed_point,
    sentiment_label,
)
from tidings.functions.text import hashtags, lower_all, mentions
from tidings.functions.times import HOUR, period_start, utc_date
from tidings.operators.posts import deduplicate_posts
from tidings.operators.rules import posts_by_tag
from tidings.scaling.joins import lookup_join
from tidings.schemas import REPOST, SENTIMENTS


def summarise_sentiment(
    scored_posts: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Return the number of ``posts``, the count per sentiment and ``mean_compound`` for each group.

    Compound scores are summed as fixed-point integers, so the mean does not depend on row order.
    """
    compound = F.col("compound")
    return scored_posts.groupBy(*group_cols).agg(
        F.count("*").alias("posts"),
        *[
            F.count_if(sentiment_label(compound) == label).alias(label)
            for label in SENTIMENTS
        ],
        (
            F.sum(compound_to_fixed_point(compound)) / (F.count("*") * COMPOUND_SCALE)
        ).alias("mean_compound"),
    )


def summarise_by_hashtag(scored_posts: DataFrame) -> DataFrame:
    """Summarise sentiment per hashtag. A post counts once for each distinct hashtag in it."""
    return _explode_and_summarise(scored_posts, hashtags("text"), "hashtag")


def summarise_by_mention(scored_posts: DataFrame) -> DataFrame:
    """Summarise sentiment per mentioned handle, ignoring case. Reposts are excluded."""
    non_reposts = scored_posts.where(~F.col("ref_type").eqNullSafe(REPOST))
    return _explode_and_summarise(non_reposts, lower_all(mentions("text")), "handle")


def summarise_by_topic_and_hour(scored_posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Summarise sentiment per rule tag and hour. Posts with no timestamp are grouped in a null hour."""
    with_hour = scored_posts.withColumn("hour_start", period_start("created_at", HOUR))
    return summarise_sentiment(
        posts_by_tag(with_hour, rules, "hour_start", "compound"), "tag", "hour_start"
    )


def summarise_by_country_and_day(
    scored_posts: DataFrame, places: DataFrame
) -> DataFrame:
    """Summarise sentiment per country and day. Unknown values are null, so every post counts once."""
    posts = deduplicate_posts(
        scored_posts, "place_id", utc_date("created_at").alias("day"), "compound"
    )
    with_country = lookup_join(
        posts, places.select("place_id", "country_code"), ["place_id"], "left"
    )
    return summarise_sentiment(with_country, "country_code", "day")


def _explode_and_summarise(
    scored_posts: DataFrame, items: Column, output_col: str
) -> DataFrame:
    with_items = scored_posts.where(F.size(items) > 0)
    posts = deduplicate_posts(
        with_items, F.array_distinct(items).alias("items"), "compound"
    )
    return summarise_sentiment(
        posts.withColumn(output_col, F.explode("items")), output_col
    )
