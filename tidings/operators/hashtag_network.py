"""Hashtag co-occurrence graph: pairs, clusters and shortest paths."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import hashtags, lower_all
from tidings.operators.graphs import connected_components, find_shortest_paths
from tidings.operators.posts import deduplicate_posts
from tidings.scaling.joins import lookup_join
from tidings.scaling.lists import explode_and_repartition
from tidings.scaling.scratch import Materialized, materialize
from tidings.scaling.sizes import ensure_parallelism

MIN_SHARED_POSTS = 2
# For posts with up to this many hashtags, pairs are generated within a single task.
MAX_SMALL_SET_SIZE = 64


def find_cooccurring_pairs(
    posts: DataFrame, min_support: int = MIN_SHARED_POSTS
) -> DataFrame:
    """Return hashtag pairs that co-occur in at least ``min_support`` posts, with their ``lift``."""
    tag_sets = _count_hashtag_sets(posts, hashtags("text"))
    num_tagged_posts = float(tag_sets.measures["posts"] or 0)
    count_product = F.col("posts_a").cast("double") * F.col("posts_b")
    return _with_post_counts(
        _count_cooccurrences(tag_sets, min_support), _count_posts_per_hashtag(tag_sets)
    ).select(
        F.col("a").alias("hashtag_a"),
        F.col("b").alias("hashtag_b"),
        "together",
        "posts_a",
        "posts_b",
        (F.col("together") * num_tagged_posts / count_product).alias("lift"),
    )


def cluster_hashtags(
    posts: DataFrame,
    min_support: int = MIN_SHARED_POSTS,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Return each hashtag's ``cluster``, labelled by its smallest member, and the ``cluster_size``.

    Two hashtags are linked if they co-occur in at least ``min_support`` posts and the Jaccard
    similarity of their posts is at least ``min_jaccard``. Clusters are the connected components.
    """
    tag_sets = _count_hashtag_sets(posts, hashtags("text"))
    post_counts = _count_posts_per_hashtag(tag_sets)
    union_size = F.col("posts_a") + F.col("posts_b") - F.col("together")
    edges = _with_post_counts(
        _count_cooccurrences(tag_sets, min_support), post_counts
    ).where(
        F.col("together") * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    components = connected_components(edges).withColumnRenamed("node", "hashtag")
    clusters = components.groupBy("component").agg(
        F.min("hashtag").alias("cluster"), F.count("*").alias("cluster_size")
    )
    assignments = lookup_join(
        components, materialize(clusters, "clusters"), ["component"]
    )
    return post_counts.rows.join(assignments, "hashtag", "left").select(
        "hashtag",
        F.coalesce("cluster", "hashtag").alias("cluster"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def find_related_hashtags(
    posts: DataFrame, hashtag: str, min_support: int = MIN_SHARED_POSTS
) -> DataFrame:
    """Return hashtags reachable from ``hashtag`` by co-occurrence, with hop counts. Ignores case."""
    pair_counts = _count_cooccurrences(
        _count_hashtag_sets(posts, lower_all(hashtags("text"))), min_support
    )
    paths = find_shortest_paths(
        pair_counts.withColumnRenamed("together", "weight"), hashtag.lower()
    )
    return paths.selectExpr("node AS hashtag", "hops", "via", "weight AS shared_posts")


def _count_hashtag_sets(posts: DataFrame, tags: Column) -> Materialized:
    """Count the ``posts`` for each distinct sorted set of hashtags (``tags``)."""
    tagged_posts = posts.where(F.col("text").contains("#"))
    tag_sets = (
        deduplicate_posts(
            tagged_posts, F.sort_array(F.array_distinct(tags)).alias("tags")
        )
        .groupBy("tags")
        .agg(F.count_if(F.size("tags") > 0).alias("posts"))
    )
    return materialize(
        tag_sets, "hashtag-sets", posts=F.sum("posts"), widest=F.max(F.size("tags"))
    )


def _count_posts_per_hashtag(tag_sets: Materialized) -> Materialized:
    exploded = tag_sets.rows.select(F.explode("tags").alias("hashtag"), "posts")
    return materialize(
        exploded.groupBy("hashtag").agg(F.sum("posts").alias("posts")), "hashtag-usage"
    )


def _with_post_counts(pair_counts: DataFrame, post_counts: Materialized) -> DataFrame:
    with_posts_a = lookup_join(
        pair_counts, post_counts.select(a="hashtag", posts_a="posts"), ["a"]
    )
    return lookup_join(
        with_posts_a, post_counts.select(b="hashtag", posts_b="posts"), ["b"]
    )


def _count_cooccurrences(tag_sets: Materialized, min_support: int) -> DataFrame:
    """Return pairs ``a`` < ``b`` whose shared post count (``together``) is at least ``min_support``.

    Pairs are generated within each set rather than by a self-join, so hot hashtags add no extra cost.
    Large sets are pruned of hashtags too rare to appear in any result, then repartitioned across
    tasks before their pairs are generated.
    """
    is_small = F.size("tags") <= MAX_SMALL_SET_SIZE
    small_sets = ensure_parallelism(tag_sets.rows).where(is_small)
    candidates = _with_pair_candidates(
        small_sets.select("*", F.posexplode("tags").alias("index", "a"))
    )
    if (tag_sets.measures["widest"] or 0) > MAX_SMALL_SET_SIZE:
        large_sets = _drop_rare_hashtags(
            tag_sets.rows.where(~is_small),
            _count_posts_per_hashtag(tag_sets),
            min_support,
        )
        candidates = candidates.union(
            _with_pair_candidates(explode_and_repartition(large_sets, "tags", "a"))
        )
    return (
        candidates.select("a", F.explode("partners").alias("b"), "posts")
        .groupBy("a", "b")
        .agg(F.sum("posts").alias("together"))
        .where(F.col("together") >= min_support)
    )


def _with_pair_candidates(exploded: DataFrame) -> DataFrame:
    following_tags = F.slice("tags", F.col("index") + 2, F.size("tags"))
    return exploded.select("a", following_tags.alias("partners"), "posts")


def _drop_rare_hashtags(
    tag_sets: DataFrame, post_counts: Materialized, min_posts: int
) -> DataFrame:
    frequent_hashtags = post_counts.where(F.col("posts") >= min_posts)
    exploded = tag_sets.withColumn(
        "set_id", F.sha2(F.array_join("tags", ""), 256)
    ).select("set_id", "posts", F.explode("tags").alias("hashtag"))
    return (
        lookup_join(exploded, frequent_hashtags, ["hashtag"], "left_semi")
        .groupBy("set_id", "posts")
        .agg(F.sort_array(F.collect_list("hashtag")).alias("tags"))
    )
