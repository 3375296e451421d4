"""Author profile history and sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import hashtags
from tidings.functions.times import period_index, shift_timestamp
from tidings.operators.posts import deduplicate_posts
from tidings.scaling.joins import lookup_join
from tidings.scaling.ordering import fill_forward
from tidings.scaling.scratch import materialize
from tidings.schemas import LONG, STRING, TIMESTAMP, struct

PROFILES = struct(
    author_id=LONG,
    username=STRING,
    location=STRING,
    url=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    sightings=LONG,
)

SESSION_GAP = timedelta(minutes=30)
_SESSION_COUNT_COLUMNS = ("posts", "hashtags", "negative", "positive")
SESSIONS = struct(
    author_id=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    **dict.fromkeys(_SESSION_COUNT_COLUMNS, LONG),
)


def get_latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Return each author's latest profile from a table or stream of snapshots in any order."""
    latest = F.max_by(
        F.struct("username", "location", "url"), F.struct("seen_at", "profile_id")
    )
    return (
        snapshots.groupBy("author_id")
        .agg(
            latest.alias("latest"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        .select("author_id", "latest.*", "first_seen", "last_seen", "sightings")
    )


def enrich_posts(
    posts: DataFrame, snapshots: DataFrame, places: DataFrame
) -> DataFrame:
    """Enrich each post with its country and the author's profile as of the time it was received.

    The as-of join unions posts and profile snapshots into one timeline per author and forward-fills
    the details. This avoids joining each post to every snapshot of its author.
    """
    post_events = deduplicate_posts(
        posts, "author_id", F.col("received_at").alias("at"), "place_id"
    )
    profile_events = snapshots.select(
        "author_id",
        F.col("seen_at").alias("at"),
        "profile_id",
        F.struct("location", "url").alias("details"),
    )
    timeline = post_events.unionByName(profile_events, allowMissingColumns=True)
    snapshots_first_order = ["at", F.asc_nulls_last("profile_id"), "post_id"]
    filled = fill_forward(timeline, "details", ["author_id"], snapshots_first_order)
    enriched = filled.where(F.col("post_id").isNotNull()).select(
        "post_id", "author_id", "details.*", "place_id"
    )
    countries = places.select("place_id", "country", "country_code")
    return lookup_join(enriched, countries, ["place_id"], "left").drop("place_id")


def resolve_author_countries(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Resolve each author's latest ``location`` to a ``country_code`` and a ``status``.

    Each distinct comma-separated part counts as a match for every country with that place or country
    name, ignoring case and surrounding spaces. The status is 'resolved' if one country has the most
    matches, 'ambiguous' for a tie and 'unknown' for no match. Each distinct location is resolved once.
    """

    def normalize_name(name: Column) -> Column:
        return F.trim(F.lower(name))

    authors = materialize(
        get_latest_profiles(snapshots).select("author_id", "location"), "locations"
    ).rows
    normalized_names = F.transform(F.array("full_name", "country"), normalize_name)
    names = places.select("country_code", F.explode(normalized_names).alias("name"))
    names = materialize(
        names.where("country_code IS NOT NULL AND name <> ''").distinct(), "place-names"
    )
    parts = F.array_distinct(F.transform(F.split("location", ","), normalize_name))
    location_parts = (
        authors.select("location").distinct().withColumn("name", F.explode(parts))
    )
    min_top_country = F.min(F.struct(-F.col("count"), "country_code"))["country_code"]
    max_top_country = F.max(F.struct("count", "country_code"))["country_code"]
    resolutions = (
        lookup_join(location_parts, names, ["name"])
        .groupBy("location", "country_code")
        .count()
        .groupBy("location")
        .agg(
            F.when(min_top_country == max_top_country, min_top_country).alias(
                "country_code"
            ),
            F.when(min_top_country == max_top_country, "resolved")
            .otherwise("ambiguous")
            .alias("status"),
        )
    )
    joined = lookup_join(
        authors, materialize(resolutions, "countries"), ["location"], "left"
    )
    return joined.select("author_id", "location", "country_code", "status").fillna(
        "unknown", "status"
    )


def session_count_columns() -> dict[str, Column]:
    """Return expressions for a scored post's contribution to each session count."""
    return {
        "posts": F.lit(1),
        "hashtags": F.coalesce(F.array_size(hashtags("text")), F.lit(0)),
        "negative": F.col("sentiment").eqNullSafe("negative").cast("int"),
        "positive": F.col("sentiment").eqNullSafe("positive").cast("int"),
    }


def build_partial_sessions(posts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sum the ``session_count_columns`` of deduplicated posts per author and ``gap``-sized time bucket.

    An author's posts in one bucket always share a session, so even the most active author is reduced
    to one row per bucket before any sort. Posts with a null author or timestamp are dropped.
    """
    valid_posts = posts.dropna(subset=["author_id", "created_at"])
    intervals = valid_posts.withColumns(
        dict.fromkeys(("first_at", "last_at"), F.col("created_at"))
    )
    return _aggregate_sessions(intervals, period_index("created_at", gap)).select(
        *SESSIONS.names
    )


def merge_sessions(
    sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge ``build_partial_sessions`` output into existing sessions, allowing gaps of up to ``gap``.

    Returns new and updated sessions, plus existing sessions that were merged into a longer one,
    which are flagged as ``absorbed``.
    """
    old = sessions.withColumn("is_new", F.lit(False))
    new = partial_sessions.withColumn("is_new", F.lit(True))
    author_window = Window.partitionBy("author_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.col("reached").isNull() | (
        F.col("first_at") > shift_timestamp("reached", gap)
    )
    row_bounds = F.array("first_at", "last_at")
    merged_bounds = F.array(
        "start", F.max("last_at").over(Window.partitionBy("author_id", "start"))
    )
    # An absorbed session contributes to the merged session and is also emitted under its own key.
    is_absorbed = ~F.col("is_new") & (row_bounds != F.col("joint"))
    keys = F.when(is_absorbed, F.array("joint", row_bounds)).otherwise(F.array("joint"))
    keyed = (
        old.unionByName(new)
        .withColumn("reached", max_previous_end)
        .withColumn(
            "start",
            F.max(F.when(is_session_start, F.col("first_at"))).over(author_window),
        )
        .withColumn("joint", merged_bounds)
        .withColumn("key", F.explode(keys))
    )
    absorbed = F.bool_or(F.col("key") != F.col("joint")).alias("absorbed")
    aggregated = _aggregate_sessions(
        keyed, "key", absorbed, F.bool_or("is_new").alias("is_new")
    )
    return aggregated.where("is_new OR absorbed").select(*SESSIONS.names, "absorbed")


def _aggregate_sessions(
    df: DataFrame, group_key: Column | str, *extra_aggs: Column
) -> DataFrame:
    return df.groupBy("author_id", group_key).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *[F.sum(name).alias(name) for name in _SESSION_COUNT_COLUMNS],
        *extra_aggs,
    )
