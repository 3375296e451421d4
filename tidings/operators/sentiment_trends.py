"""Aggregate statistics for scored messages: sentiment shifts, quantiles and sample estimates."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.times import DAY, HOUR, period_index, period_start
from tidings.operators.posts import deduplicate_posts
from tidings.operators.scoring import Scorer, score
from tidings.scaling.ordering import sum_preceding
from tidings.scaling.scratch import Materialized, materialize
from tidings.scaling.sizes import ensure_parallelism

COMPOUND_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
COMPOUND_RELATIVE_ERROR = 0.001


def detect_sentiment_shifts(
    messages: DataFrame,
    period: timedelta = timedelta(minutes=15),
    baseline: timedelta = DAY,
    min_messages: int = 5,
    min_baseline: int = 20,
    min_z: int = 2,
) -> DataFrame:
    """Return periods whose negative share is at least ``min_z`` standard errors from the baseline.

    The baseline is the trailing window just before the period. A period is not flagged if it or its
    baseline has too few messages, or if the baseline is 0% or 100% negative.
    """
    is_negative = F.col("sentiment") == "negative"
    periods = (
        messages.where(F.col("created_at").isNotNull())
        .groupBy(period_start("created_at", period).alias("period_start"))
        .agg(F.count("*").alias("n"), F.count_if(is_negative).alias("negative"))
    )
    index = period_index("period_start", period)
    with_baseline = sum_preceding(
        periods, index, baseline // period, base="n", base_negative="negative"
    )

    # Clearing the share's denominator gives z = excess / sqrt(scaled_variance * n) with integer terms,
    # so the comparison is exact. Fall back to the floating-point z only on overflow beyond 38 digits.
    n, negative, base, base_negative = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("n", "negative", "base", "base_negative")
    )
    excess = negative * base - n * base_negative
    scaled_variance = base_negative * (base - base_negative)
    z = F.try_divide(excess.cast("double"), F.sqrt(scaled_variance.cast("double") * n))
    is_significant = F.try_multiply(excess, excess) >= F.try_multiply(
        scaled_variance, n * min_z**2
    )
    return (
        with_baseline.where(
            (n >= min_messages) & (base >= min_baseline) & (scaled_variance > 0)
        )
        .where(F.coalesce(is_significant, F.abs(z) >= min_z))
        .select(
            *periods.columns,
            (F.col("base_negative") / F.col("base")).alias("baseline_share"),
            z.alias("z"),
        )
    )


def compute_compound_quantiles(messages: DataFrame) -> DataFrame:
    """Compute hourly ``compound`` quantiles with a rank error of about ``COMPOUND_RELATIVE_ERROR``."""
    quantiles = F.percentile_approx(
        "compound",
        list(COMPOUND_QUANTILES.values()),
        round(1 / COMPOUND_RELATIVE_ERROR),
    )
    return (
        messages.dropna(subset=["created_at", "compound"])
        .groupBy(period_start("created_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(COMPOUND_QUANTILES)
            ],
        )
    )


def estimate_sentiment_shares(
    posts: DataFrame, scorer: Scorer, sample_size: int = 20_000, seed: int = 0
) -> DataFrame:
    """Estimate each sentiment's share by scoring only a random sample of ``sample_size`` posts."""
    with_text = posts.where(F.col("text").isNotNull())
    population = deduplicate_posts(with_text).count()
    sample = _sample_posts(with_text, min(sample_size, population), population, seed)
    return (
        score(ensure_parallelism(sample.rows), scorer)
        .groupBy("sentiment")
        .agg(F.count("*").alias("n"))
        .withColumn("percentage", F.try_divide(100 * F.col("n"), F.lit(sample.count)))
        .withColumn("sample_size", F.lit(sample.count).cast("long"))
        .withColumn("population", F.lit(population).cast("long"))
    )


def _sample_posts(
    posts: DataFrame, sample_size: int, population: int, seed: int
) -> Materialized:
    """Draw a uniform sample, independent of row order, by taking the posts with the lowest ID hashes.

    Rows are pre-filtered by hash to reduce the shuffle. If too few pass, retry with twice the fraction.
    """
    id_hash = F.xxhash64("post_id", F.lit(seed))
    fraction = (sample_size + 10 * math.sqrt(sample_size)) / max(population, 1)
    while True:
        candidates = deduplicate_posts(
            posts.where(id_hash / 2.0**64 + 0.5 <= fraction), "text"
        )
        sample = materialize(
            candidates.orderBy(id_hash, "post_id").limit(sample_size), "sample"
        )
        if sample.count == sample_size or fraction >= 1:
            return sample
        fraction *= 2
