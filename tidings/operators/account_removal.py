"""Delete accounts' messages and their hashtag count contributions from the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import hashtags
from tidings.functions.times import MINUTE, period_start
from tidings.operators import hashtag_counts
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize, temporary_results
from tidings.sinks.tables import KeyedTable
from tidings.sinks.target import Target


def get_most_active_authors(messages: DataFrame, limit: int) -> DataFrame:
    """Return the ``author_id`` of the top accounts by message count, breaking ties by lowest id."""
    totals = messages.where(F.col("author_id").isNotNull()).groupBy("author_id").count()
    return totals.orderBy(F.desc("count"), "author_id").limit(limit).select("author_id")


def remove_accounts(
    messages: Target, counts: KeyedTable, accounts: DataFrame
) -> DataFrame:
    """Delete the messages of each ``author_id`` in ``accounts`` and update the hashtag counts.

    Minutes in which these accounts used a hashtag are recomputed from the remaining messages, and
    messages are deleted last. An interrupted or completed run can therefore be retried without
    subtracting anything twice. Rows whose count drops to 0 are deleted.

    Returns the pre-deletion message ``count`` per ``sentiment`` and ``minute``, which is computed in
    the same pass that finds the affected minutes.
    """
    existing = messages.read()
    account_ids = materialize(accounts.select("author_id").distinct(), "accounts")
    minute = period_start("created_at", MINUTE).alias("minute")
    with_minute = existing.select(
        "author_id", "sentiment", "text", "created_at", minute
    )
    joined = lookup_join(
        with_minute,
        account_ids.select("author_id", listed="author_id"),
        ["author_id"],
        "left",
    )
    marked = joined.withColumn("leaves", F.col("listed").isNotNull())
    by_minute = marked.groupBy("sentiment", "minute").agg(
        F.count("*").alias("count"),
        F.count_if("leaves").alias("leaving"),
        F.bool_or(F.col("leaves") & (F.size(hashtags("text")) > 0)).alias("affected"),
    )
    timeline = materialize(by_minute, "timeline", leaving=F.sum("leaving"))
    if timeline.measures["leaving"]:
        _recompute_counts(counts, marked, timeline.rows.where("affected"))
        messages.replace(lookup_join(existing, account_ids, ["author_id"], "left_anti"))
    account_ids.discard()
    return timeline.rows.select("sentiment", "minute", "count")


@temporary_results()
def _recompute_counts(
    counts: KeyedTable, marked: DataFrame, affected: DataFrame
) -> None:
    """Recompute each affected ``minute`` and upsert counts for hashtags in messages flagged ``leaves``."""
    minutes = materialize(affected.select("minute").distinct(), "minutes")
    messages_to_recount = lookup_join(marked, minutes, ["minute"], "left_semi")
    recounted = hashtag_counts.count_by_minute(
        messages_to_recount, leaving=F.count_if("leaves")
    )
    corrected = recounted.where("leaving > 0").withColumn(
        "count", F.col("count") - F.col("leaving")
    )
    counts.upsert(corrected, remove_if=F.col("count") == 0)
