"""Model training and inference jobs."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.learning import classifier, forecast, suggestions, themes
from tidings.learning.lexicon_induction import extend_lexicon, induce_lexicon
from tidings.operators.scoring import score
from tidings.plans.inputs import archived_counts, lexicon_scorer
from tidings.scaling.scratch import create_scratch_dir, materialize
from tidings.sources.dataset import Dataset


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on labelled posts, then classify all posts with the saved model.

    Holdout labels are used only to log accuracy. ``holdout`` is null for unlabelled posts.
    """
    data = Dataset(spark, data_dir)
    labels_df = data.table("post_labels")
    model_path = create_scratch_dir(spark, "sentiment-model").path
    classifier.train(data.table("posts"), labels_df, model_path)
    predictions_df, _ = classifier.label_posts(
        data.texts("posts"), labels_df, model_path
    )
    return predictions_df


def lexicon_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn valences for out-of-vocabulary words and write the extended lexicon.

    Returns one row per new word found in at least five labelled posts. Holdout labels are excluded.
    """
    data = Dataset(spark, data_dir)
    lexicon_df = data.table("lexicon")
    vocab_df = lexicon_df.select("tok").union(
        data.table("word_modifiers").select("tok")
    )
    induced_df = materialize(
        induce_lexicon(data.table("posts"), data.table("post_labels"), vocab_df),
        "learned",
    ).rows
    extend_lexicon(lexicon_df, induced_df).write.parquet(
        create_scratch_dir(spark, "extended-lexicon").path
    )
    return induced_df


def hashtag_suggestions(
    spark: SparkSession,
    data_dir: str,
    new_from: datetime = datetime(2022, 12, 25, tzinfo=UTC),
) -> DataFrame:
    """Learn word-hashtag associations from earlier posts and suggest three hashtags per new post.

    Suggestions use only the cleaned text, never a new post's own hashtags.
    """
    posts_df = Dataset(spark, data_dir).texts("posts")
    is_new = F.col("received_at") >= F.lit(new_from)
    return suggestions.suggest(
        posts_df.where(is_new), suggestions.learn(posts_df.where(~is_new))
    )


def hashtag_volume_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2022, 12, 25)
) -> DataFrame:
    """Forecast one day's hourly counts for the top 20 hashtags, alongside the actual counts.

    Both the forecast and the hashtag selection use only data from before ``day``.
    """
    return forecast.forecast_day(archived_counts(Dataset(spark, data_dir)), day)


def message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in the posts and report each topic's top terms, size and sentiment.

    Each post with text is assigned to one topic, or to the null topic if none fits.
    """
    data = Dataset(spark, data_dir)
    scorer = lexicon_scorer(data)
    return themes.discover_topics(score(data.texts("posts"), scorer), scorer.word_lists)
