"""Analysis of references between posts: reactions, threads and author influence."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.times import seconds_between
from tidings.operators.graphs import find_roots, page_rank
from tidings.operators.posts import is_reaction, deduplicate_posts
from tidings.operators.scoring import Scorer, score_all
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize
from tidings.scaling.sizes import Sized
from tidings.schemas import DOUBLE, LONG, QUOTE, REPLY, REPOST, STRING, struct

EARLY_REACTIONS = struct(
    reaction_id=LONG,
    ref_type=STRING,
    post_id=LONG,
    author_id=LONG,
    delay_seconds=DOUBLE,
)


def summarise_reactions(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Count reactions by type and sentiment for each referenced post, even if it is not in ``posts``."""
    labelled = materialize(
        deduplicate_posts(
            score_all(posts, scorer), "ref_type", "ref_post_id", "sentiment"
        ),
        "labelled",
    ).rows
    ref_type = F.col("ref_type")
    sentiment = F.col("sentiment")
    count_conditions = {
        "reposts": ref_type == REPOST,
        "replies": ref_type == REPLY,
        "quotes": ref_type == QUOTE,
        "negative_responses": (ref_type != REPOST) & (sentiment == "negative"),
        "positive_responses": (ref_type != REPOST) & (sentiment == "positive"),
    }
    return (
        labelled.where(is_reaction())
        .groupBy(F.col("ref_post_id").alias("post_id"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .join(labelled.select("post_id", "sentiment"), "post_id", "left")
        .select("post_id", "sentiment", *count_conditions)
    )


def find_early_reactions(
    reactions: DataFrame, posts: Sized, max_delay: timedelta
) -> DataFrame:
    """Find reactions to another post within ``max_delay`` of its creation. Inputs must be deduplicated."""
    candidates = reactions.where(is_reaction()).selectExpr(
        "post_id AS reaction_id",
        "ref_type",
        "ref_post_id AS post_id",
        "created_at AS reacted_at",
    )
    return (
        lookup_join(
            candidates, posts.select("post_id", "author_id", "created_at"), ["post_id"]
        )
        .where(F.col("reaction_id") != F.col("post_id"))
        .withColumn("delay_seconds", seconds_between("created_at", "reacted_at"))
        .where(F.col("delay_seconds").between(0, max_delay.total_seconds()))
        .select(*EARLY_REACTIONS.names)
    )


def resolve_threads(posts: DataFrame) -> DataFrame:
    """Return the thread ``root_id``, ``depth`` and ``thread_size`` for each post.

    A post is a root if it has no reference or references a missing post. All three columns are null
    if the post's reference chain leads to a cycle.
    """
    unique_posts = materialize(deduplicate_posts(posts, "ref_post_id"), "references")
    existing_ids = unique_posts.select(parent="post_id")
    references = unique_posts.rows.dropna().toDF("node", "parent")
    edges = materialize(
        lookup_join(references, existing_ids, ["parent"], "left_semi"), "links"
    ).rows
    roots = unique_posts.rows.join(
        edges.selectExpr("node AS post_id"), "post_id", "left_anti"
    )

    descendants = edges.join(find_roots(edges), "node", "left").selectExpr(
        "node AS post_id", "root AS root_id", "CAST(depth AS INT)"
    )
    descendants = materialize(descendants, "thread-members").rows
    descendant_counts = materialize(
        descendants.dropna().groupBy("root_id").count(), "thread-sizes"
    )
    all_posts = descendants.union(
        roots.selectExpr("post_id", "post_id AS root_id", "0 AS depth")
    )
    thread_size = F.when(
        F.col("root_id").isNotNull(), 1 + F.coalesce("count", F.lit(0))
    )
    return lookup_join(all_posts, descendant_counts, ["root_id"], "left").select(
        "post_id", "root_id", "depth", thread_size.alias("thread_size")
    )


def compute_author_influence(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each author's PageRank and incoming reference count in the author reference graph."""
    authored_posts = posts.where(F.col("author_id").isNotNull())
    unique_posts = materialize(
        deduplicate_posts(authored_posts, "author_id", "ref_post_id"), "references"
    )
    post_authors = unique_posts.select(ref_post_id="post_id", target="author_id")
    references = unique_posts.rows.dropna().withColumnRenamed("author_id", "source")
    edges = materialize(
        lookup_join(references, post_authors, ["ref_post_id"])
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight")),
        "attention",
    )
    authors = unique_posts.rows.select(F.col("author_id").alias("node")).distinct()
    incoming_counts = (
        edges.rows.groupBy("target").sum("weight").toDF("node", "received")
    )
    return (
        page_rank(authors, edges, iterations, damping)
        .join(incoming_counts, "node", "left")
        .fillna(0, "received")
        .toDF("author_id", "influence", "references_received")
    )
