"""Detect high-volume accounts that distort the dashboards, and compute metrics robust to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.times import HOUR, period_start, utc_date
from tidings.operators.posts import deduplicate_posts
from tidings.schemas import SENTIMENTS


def detect_automated_accounts(
    posts: DataFrame, min_hours: int = 22, min_hourly_posts: int = 60
) -> DataFrame:
    """Return authors whose active hours or posting rate suggest automation.

    An author is flagged for posting in at least ``min_hours`` hours of one day (``longest_day``) or
    at least ``min_hourly_posts`` times in one hour (``busiest_hour``). Posts with no author or no
    timestamp are excluded.
    """
    hour = period_start("created_at", HOUR).alias("hour")
    hourly_counts = (
        deduplicate_posts(
            posts.dropna(subset=["author_id", "created_at"]), "author_id", hour
        )
        .groupBy("author_id", "hour")
        .count()
    )
    daily_stats = hourly_counts.groupBy("author_id", utc_date("hour")).agg(
        F.sum("count").alias("posts"),
        F.count("*").alias("hours"),
        F.max("count").alias("peak"),
    )
    return (
        daily_stats.groupBy("author_id")
        .agg(
            F.sum("posts").alias("posts"),
            F.max("hours").alias("longest_day"),
            F.max("peak").alias("busiest_hour"),
        )
        .where(
            (F.col("longest_day") >= min_hours)
            | (F.col("busiest_hour") >= min_hourly_posts)
        )
    )


def compute_author_weighted_shares(scored_posts: DataFrame) -> DataFrame:
    """Compute each sentiment's percentage of posts, both unweighted and with authors weighted equally.

    An author's weight is split across sentiments in proportion to their posts. A gap between the two
    percentages means a few high-volume accounts dominate the sentiment. Posts with no author are
    excluded.
    """
    author_counts = (
        deduplicate_posts(
            scored_posts.where(F.col("author_id").isNotNull()), "author_id", "sentiment"
        )
        .groupBy("author_id")
        .agg(
            F.count("*").alias("own_posts"),
            *[
                F.count_if(F.col("sentiment") == label).alias(label)
                for label in SENTIMENTS
            ],
        )
    )
    totals = (
        author_counts.unpivot("own_posts", SENTIMENTS, "sentiment", "posts")
        .groupBy("sentiment")
        .agg(F.sum("posts").alias("posts"), F.expr("sum(posts / own_posts) AS votes"))
    )
    global_window = Window.partitionBy()
    return totals.select(
        "sentiment",
        "posts",
        (100 * F.col("posts") / F.sum("posts").over(global_window)).alias(
            "post_percentage"
        ),
        (100 * F.col("votes") / F.sum("votes").over(global_window)).alias(
            "author_percentage"
        ),
    )
