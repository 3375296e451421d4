"""Jobs that analyse authors and the references between their posts."""

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import conversations, loud_accounts
from tidings.operators.authors import enrich_posts, resolve_author_countries
from tidings.plans.inputs import lexicon_scorer, scored_posts, create_stream_paths
from tidings.sinks.tables import Table
from tidings.sources.dataset import Dataset
from tidings.streaming import authors, reactions


def post_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each post with its country and its author's profile as of the post's arrival time.

    Uses the latest profile snapshot up to that time, even if its fields are null or empty.
    """
    data = Dataset(spark, data_dir)
    return enrich_posts(
        data.table("posts"), data.table("author_profiles"), data.table("places")
    )


def author_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author's country from the free-text location in their latest profile.

    ``status`` is resolved, ambiguous or unknown. Only resolved authors have a ``country_code``.
    """
    data = Dataset(spark, data_dir)
    return resolve_author_countries(data.table("author_profiles"), data.table("places"))


def post_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each post's repost, reply and quote counts and the sentiment of its reactions.

    Returns one row per post with reactions. A referenced post missing from the dataset still gets a
    row, with a null sentiment.
    """
    data = Dataset(spark, data_dir)
    return conversations.summarise_reactions(data.texts("posts"), lexicon_scorer(data))


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post to the root post of its thread.

    Reference chains can be arbitrarily deep. Posts with cyclic references have no thread.
    """
    return conversations.resolve_threads(Dataset(spark, data_dir).table("posts"))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by the reactions they receive, weighted by each reacting author's influence.

    Runs 20 iterations of PageRank over reposts, replies and quotes. The scores sum to 1.
    """
    return conversations.compute_author_influence(
        Dataset(spark, data_dir).table("posts")
    )


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bots: accounts that post at all hours or faster than a person could."""
    return loud_accounts.detect_automated_accounts(
        Dataset(spark, data_dir).table("posts")
    )


def sentiment_shares_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment percentages weighted equally per post and equally per author."""
    return loud_accounts.compute_author_weighted_shares(
        scored_posts(Dataset(spark, data_dir))
    )


def author_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of author profile snapshots into a table of current profiles.

    Keeps the latest snapshot per author, regardless of arrival order.
    """
    output_path, checkpoint_path = create_stream_paths(spark, "profiles")
    profile_source = Dataset(spark, data_dir).source("author_profiles")
    authors.start_profiles(
        spark, profile_source, output_path, checkpoint_path, once=True
    ).awaitTermination()
    return authors.open_profiles_table(spark, output_path).read()


def author_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the post stream by author, with hashtag usage and sentiment per session.

    A session ends after more than 30 minutes of inactivity. A late post can merge two sessions.
    """
    data = Dataset(spark, data_dir)
    output_path, checkpoint_path = create_stream_paths(spark, "sessions")
    post_source = data.source("posts")
    scorer = lexicon_scorer(data)
    authors.start_sessions(
        spark, post_source, output_path, checkpoint_path, scorer, once=True
    ).awaitTermination()
    return authors.open_sessions_table(spark, output_path).read()


def early_reactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts and join each one to the reactions created within 30 minutes of it.

    The join uses event time. Either side may arrive first, and may be arbitrarily late.
    """
    output_path, checkpoint_path = create_stream_paths(spark, "reactions")
    table = Table(spark, output_path, conversations.EARLY_REACTIONS)
    post_source = Dataset(spark, data_dir).source("posts")
    reactions.start_early_reactions(
        spark, post_source, table, checkpoint_path, once=True
    ).awaitTermination()
    return table.read()
