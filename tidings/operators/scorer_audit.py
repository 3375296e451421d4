"""Scorer diagnostics: cleaning effects, lexicon coverage, word contributions, precision and recall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.polarity import (
    COMPOUND_SCALE,
    VALUE_DECIMALS,
    compound_to_fixed_point,
    sentiment_label,
)
from tidings.functions.text import CLEANING_PATTERNS, apply_cleaning_step
from tidings.functions.times import utc_date
from tidings.operators.posts import deduplicate_posts, get_labelled_posts
from tidings.operators.scoring import LexiconScorer, Scorer, score
from tidings.scaling.ordering import top_per_group
from tidings.schemas import SENTIMENTS

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))


def measure_cleaning_effects(posts: DataFrame) -> DataFrame:
    """Count the changed posts, remaining characters and blank texts after each cleaning step."""
    texts = deduplicate_posts(posts.where(F.col("text").isNotNull()), "text")
    before, effects = F.col("text"), []
    for step in range(len(CLEANING_PATTERNS) + 1):
        texts = texts.withColumn(f"after_{step}", apply_cleaning_step(before, step))
        after = F.col(f"after_{step}")
        effect = F.struct(
            F.lit(step).alias("step"),
            F.count_if(after != before).alias("posts_changed"),
            F.coalesce(F.sum(F.length(after)), F.lit(0)).alias("chars_after"),
            F.count_if(F.trim(after) == "").alias("blank_after"),
        )
        effects.append(effect)
        before = after
    return texts.agg(F.array(*effects).alias("effects")).select(F.inline("effects"))


def compute_lexicon_coverage(posts: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Compute lexicon coverage per language, showing how often 'neutral' means out-of-vocabulary."""
    known_entries = F.filter("entries", lambda entry: entry["valence"].isNotNull())
    post_stats = deduplicate_posts(
        score(posts, scorer),
        "lang",
        F.size("tokens").alias("words"),
        F.size(known_entries).alias("known"),
        (F.col("sentiment") == "neutral").alias("is_neutral"),
    )
    return post_stats.groupBy("lang").agg(
        F.count("*").alias("posts"),
        F.sum("words").alias("tokens"),
        F.sum("known").alias("known_tokens"),
        F.count_if(F.col("words") == 0).alias("empty_posts"),
        F.count_if((F.col("words") > 0) & (F.col("known") == 0)).alias("unknown_posts"),
        F.count_if("is_neutral").alias("neutral_posts"),
    )


def get_top_contributing_words(
    posts: DataFrame, scorer: LexiconScorer, limit: int = 20
) -> DataFrame:
    """Return each day's top positive and negative words by total context-adjusted valence.

    Valences are summed as decimals so that ties and zero totals are exact.
    """
    scored = score(posts.where(F.col("created_at").isNotNull()), scorer)
    known_words = F.filter(
        F.arrays_zip("tokens", "entries", "values"),
        lambda word: word["entries"]["valence"].isNotNull(),
    )
    word_values = F.transform(
        known_words,
        lambda word: F.struct(
            word["tokens"].alias("word"), word["values"].alias("value")
        ),
    )
    day = utc_date("created_at").alias("day")
    contribution = F.col("contribution")
    totals = (
        deduplicate_posts(scored, day, word_values.alias("words"))
        .select("day", F.inline_outer("words"))
        .groupBy("day", "word")
        .agg(
            F.count("*").alias("occurrences"),
            F.sum(F.col("value").cast(f"decimal(28, {VALUE_DECIMALS})")).alias(
                "contribution"
            ),
        )
        .where(contribution != 0)
        .withColumn(
            "direction", F.when(contribution > 0, "positive").otherwise("negative")
        )
    )
    sort_order = [F.abs(contribution).desc(), "word"]
    return top_per_group(totals, ["day", "direction"], sort_order, limit).select(
        "day", "direction", "rank", "word", "occurrences", contribution.cast("double")
    )


def evaluate_thresholds(
    posts: DataFrame,
    labels: DataFrame,
    scorer: Scorer,
    threshold_percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute precision and recall against ground-truth labels for each neutral threshold.

    Only labelled posts are scored. They are aggregated into a histogram by label and compound score,
    and thresholds are evaluated on that histogram. A zero-count bin ensures that every threshold and
    label has an output row.
    """
    histogram = (
        score(get_labelled_posts(posts, labels), scorer)
        .groupBy(
            F.col("label").alias("rating"),
            compound_to_fixed_point(F.col("compound")).alias("units"),
        )
        .count()
    )
    empty_bin = posts.sparkSession.range(1).select(F.lit(0).alias("count"))
    prediction = sentiment_label(
        F.col("units") * 100, F.col("threshold_pct") * COMPOUND_SCALE
    )
    is_actual = F.col("rating") == F.col("label")
    is_predicted = prediction == F.col("label")
    conditions = {
        "rated": is_actual,
        "predicted": is_predicted,
        "agreed": is_actual & is_predicted,
    }
    return (
        histogram.unionByName(empty_bin, allowMissingColumns=True)
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_percents))))
        .withColumn("label", F.explode(F.lit(list(SENTIMENTS))))
        .groupBy("threshold_pct", "label")
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .withColumn("precision", F.try_divide("agreed", "predicted"))
        .withColumn("recall", F.try_divide("agreed", "rated"))
    )
