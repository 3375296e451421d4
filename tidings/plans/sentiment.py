"""Jobs that clean and score posts, evaluate the scorer and aggregate sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tidings.functions import text
from tidings.functions.phrasing import full_rules
from tidings.operators import mood, scorer_audit, sentiment_trends
from tidings.operators.posts import deduplicate_posts
from tidings.operators.scoring import Scorer, score, score_all, word_share_scorer
from tidings.operators.word_lists import WordLists
from tidings.plans.inputs import lexicon_scorer, scored_posts
from tidings.schemas import SCORES
from tidings.sources.dataset import Dataset


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the text of every post for scoring.

    Only lowercase words, digits and single spaces remain. Duplicates and null texts are retained.
    """
    posts_df = Dataset(spark, data_dir).texts("posts")
    return posts_df.select("post_id", text.clean_text("text").alias("cleaned_text"))


def cleaning_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each cleaning step changes and removes.

    Step 0 is lowercasing, and steps 1 to 7 apply the ``CLEANING_PATTERNS`` in order.
    """
    return scorer_audit.measure_cleaning_effects(
        Dataset(spark, data_dir).table("posts")
    )


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each post using the lexicon with booster, negation and contrast rules.

    Returns one row per distinct post with text. Posts with no words are neutral, with all scores 0.
    """
    return deduplicate_posts(
        scored_posts(Dataset(spark, data_dir)), "sentiment", *SCORES
    )


def sentiment_scores_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label posts with all rules, including idioms, 'kind of', 'no', 'least', 'never so'.

    Returns the same posts and schema as ``sentiment_scores``.
    """
    return deduplicate_posts(
        scored_posts(Dataset(spark, data_dir), full_rules), "sentiment", *SCORES
    )


def default_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post with the bundled English word lists and join its ground-truth label.

    Returns the same posts as ``sentiment_scores``. ``rated`` holds the label, or null if unlabelled.
    """
    data = Dataset(spark, data_dir)
    labels_df = data.table("post_labels").selectExpr("post_id", "label AS rated")
    scored_df = deduplicate_posts(score(data.texts("posts")), "sentiment", *SCORES)
    return scored_df.join(labels_df, "post_id", "left")


def custom_scorer_labels(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Label each post with a custom scorer, defaulting to the word-share scorer.

    Returns one row per distinct post. Posts with no text or no scorer result are labelled 'neutral'
    and have null scores.
    """
    data = Dataset(spark, data_dir)
    scorer = scorer or word_share_scorer(WordLists(data.table("lexicon")))
    scored_df = score_all(data.texts("posts"), scorer).fillna("neutral", "sentiment")
    return deduplicate_posts(scored_df, "sentiment", *SCORES)


def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top 20 positive and top 20 negative words by sentiment contribution.

    ``contribution`` sums a word's context-adjusted valences, so a negated 'good' counts as negative.
    """
    data = Dataset(spark, data_dir)
    return scorer_audit.get_top_contributing_words(
        data.texts("posts"), lexicon_scorer(data)
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lexicon coverage per language.

    Posts with no words or no lexicon matches default to neutral and are counted separately.
    """
    data = Dataset(spark, data_dir)
    return scorer_audit.compute_lexicon_coverage(
        data.texts("posts"), lexicon_scorer(data)
    )


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the scorer against ground-truth labels across thresholds to tune the neutral band.

    Returns one row per label and threshold. Thresholds are in hundredths of ``compound``, from 5 to
    95 in steps of 5.
    """
    data = Dataset(spark, data_dir)
    posts_df = data.table("posts")
    labels_df = data.table("post_labels")
    return scorer_audit.evaluate_thresholds(posts_df, labels_df, lexicon_scorer(data))


def sentiment_shares_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each sentiment by scoring a random sample of 20,000 posts.

    Sampling depends only on post ids, so it is deterministic. The standard error is at most 0.36
    percentage points.
    """
    data = Dataset(spark, data_dir)
    return sentiment_trends.estimate_sentiment_shares(
        data.table("posts"), lexicon_scorer(data)
    )


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 15-minute windows whose negative share deviates from that of the preceding 24 hours.

    ``z`` is the deviation in standard errors. Deviations of 2 or more are flagged.
    """
    return sentiment_trends.detect_sentiment_shifts(
        Dataset(spark, data_dir).table("scored_archive")
    )


def compound_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly compound score quantiles to reveal polarisation that a mean would hide.

    ``n`` is exact. Each quantile is an observed value with a rank error of at most about 0.1%.
    """
    return sentiment_trends.compute_compound_quantiles(
        Dataset(spark, data_dir).table("scored_archive")
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment by hashtag.

    Each post counts once per distinct hashtag. Hashtags are case-sensitive.
    """
    return mood.summarise_by_hashtag(scored_posts(Dataset(spark, data_dir)))


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mention counts and sentiment by mentioned account.

    Handles are lowercased. Reposts are excluded because they only repeat another author's text.
    """
    return mood.summarise_by_mention(scored_posts(Dataset(spark, data_dir)))


def country_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by country and day.

    Posts with an unknown country or day are grouped under null, so each scored post counts once.
    """
    data = Dataset(spark, data_dir)
    return mood.summarise_by_country_and_day(scored_posts(data), data.table("places"))
