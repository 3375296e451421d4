"""Hashtag audience metrics: author concentration, reach and top hashtags per topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidings.functions.text import hashtags
from tidings.functions.times import utc_date
from tidings.operators.rules import posts_by_tag
from tidings.scaling.ordering import top_per_group
from tidings.scaling.scratch import materialize
from tidings.schemas import DATE, STRING, struct

REACH_SKETCHES = struct(hashtag=STRING, day=DATE, sketch=BinaryType())
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REACH_PRECISION = 14


def compute_author_concentration(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Return each hashtag's post and author counts, and its top author's share of the posts."""
    author_counts = (
        posts.where(F.col("author_id").isNotNull())
        .select("post_id", "author_id", F.explode(hashtags("text")).alias("hashtag"))
        .distinct()
        .groupBy("hashtag", "author_id")
        .count()
    )
    return (
        author_counts.groupBy("hashtag")
        .agg(
            F.sum("count").alias("posts"),
            F.count("*").alias("authors"),
            F.min_by("author_id", F.struct(-F.col("count"), "author_id")).alias(
                "top_author_id"
            ),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
        .where(F.col("posts") >= min_posts)
    )


def build_reach_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of authors per hashtag and day. Duplicate posts have no effect."""
    return (
        posts.dropna(subset=["author_id", "created_at"])
        .withColumn("hashtag", F.explode(hashtags("text")))
        .groupBy("hashtag", utc_date("created_at").alias("day"))
        .agg(F.hll_sketch_agg("author_id", REACH_PRECISION).alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``authors`` per hashtag and day. Rows with a null day cover all days."""
    overall = sketches.groupBy("hashtag").agg(F.hll_union_agg("sketch").alias("sketch"))
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        "hashtag", "day", F.hll_sketch_estimate("sketch").alias("authors")
    )


def get_top_hashtags_by_topic(
    posts: DataFrame, rules: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top hashtags per rule tag, with their ``share`` of its hashtag occurrences."""
    with_hashtags = posts.where(F.col("text").contains("#")).withColumn(
        "hashtags", hashtags("text")
    )
    topic_posts = posts_by_tag(with_hashtags, rules, "hashtags")
    exploded = topic_posts.withColumn("hashtag", F.explode_outer("hashtags"))
    counts = materialize(
        exploded.dropna(subset="hashtag").groupBy("tag", "hashtag").count(), "uses"
    ).rows
    totals = counts.groupBy("tag").agg(F.sum("count").alias("total"))
    return (
        top_per_group(counts, ["tag"], [F.desc("count"), "hashtag"], limit)
        .join(totals, "tag")
        .select(
            "tag",
            "rank",
            "hashtag",
            "count",
            (F.col("count") / F.col("total")).alias("share"),
        )
    )
