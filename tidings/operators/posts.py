"""Operators for posts (typed messages). A posts table may contain any number of exact duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.scaling.joins import lookup_join
from tidings.schemas import REACTION_TYPES


def deduplicate_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``post_id`` with the given columns.

    Duplicates have identical derived columns, so this is best applied last: the shuffle then moves
    a few small columns instead of the text, and each task deduplicates its own partition first.
    """
    return posts.select("post_id", *columns).distinct()


def get_labelled_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the deduplicated ``text`` and ``label`` of each post that has both."""
    texts = posts.select("post_id", "text")
    labelled = lookup_join(texts, labels.select("post_id", "label"), ["post_id"])
    return deduplicate_posts(labelled.where(F.col("text").isNotNull()), "text", "label")


def is_reaction() -> Column:
    """Return whether a post is a repost of, reply to or quote of another post."""
    return F.col("ref_post_id").isNotNull() & F.col("ref_type").isin(*REACTION_TYPES)
