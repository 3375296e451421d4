"""Learn valences from labelled posts for slang and other words missing from the lexicon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import clean_text, tokens
from tidings.learning.classifier import get_training_posts
from tidings.scaling.scratch import materialize
from tidings.schemas import LEXICON

MAX_VALENCE = 4.0
# An effect of this many standard errors is shrunk by half.
SHRINKAGE_STD_ERRORS = 1.5
_MAX_BASELINE_POLARITY = 0.5


def induce_lexicon(
    posts: DataFrame, labels: DataFrame, known_words: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Estimate a ``valence`` for each unknown word (``tok``) in at least ``min_posts`` training posts.

    A word's polarity is its share of positive posts minus its share of negative ones. The part
    explained by the corpus baseline is removed, and the rest is shrunk towards 0 the less significant
    it is. Common words therefore score near 0 and do not bias the messages that contain them.
    """
    label = F.col("label")
    label_score = (
        F.when(label == "positive", 1).when(label == "negative", -1).otherwise(0)
    )
    words = F.array_distinct(tokens(clean_text("text")))
    training = materialize(
        get_training_posts(posts, labels).select(
            words.alias("words"), label_score.alias("vote")
        ),
        "rated-words",
        lean=F.avg("vote"),
    )
    mean_polarity = training.measures["lean"] or 0.0
    baseline = max(-_MAX_BASELINE_POLARITY, min(mean_polarity, _MAX_BASELINE_POLARITY))

    polarity = F.col("lean")
    baseline_part = F.greatest(
        F.lit(min(baseline, 0.0)), F.least(polarity, F.lit(max(baseline, 0.0)))
    )
    effect = polarity - baseline_part
    # A label score has variance at most 1, so this is a lower bound on the effect's squared z-score.
    z_squared = effect * effect * F.col("posts")
    valence = MAX_VALENCE * effect * z_squared / (z_squared + SHRINKAGE_STD_ERRORS**2)
    return (
        training.rows.select(F.explode("words").alias("tok"), "vote")
        .groupBy("tok")
        .agg(F.count("*").alias("posts"), F.avg("vote").alias("lean"))
        .where(F.col("posts") >= min_posts)
        .join(known_words, "tok", "left_anti")
        .select("tok", "posts", valence.alias("valence"))
    )


def extend_lexicon(lexicon: DataFrame, learned_words: DataFrame) -> DataFrame:
    """Append the learned words to the lexicon, keeping the schema used for scoring."""
    return lexicon.select(*LEXICON.names).union(learned_words.select(*LEXICON.names))
