"""Clean, score and label messages using the built-in scorer or a custom one."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.evaluation import with_column_no_pushdown
from tidings.functions.polarity import (
    WordRules,
    basic_rules,
    contrast_position,
    polarity_scores,
    polarity_weights,
    sentiment_label,
    word_valences,
)
from tidings.functions.text import clean_text, tokens
from tidings.operators.word_lists import WordLists
from tidings.schemas import DOUBLE, SCORES, struct

Scorer = Callable[[DataFrame], DataFrame]
"""A function that adds a ``scores`` column to rows with non-null ``cleaned_text``.

The column is a struct or map of ``neg``, ``neu``, ``pos`` and ``compound``, or null for no result.
"""


def score(messages: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Add ``cleaned_text``, four scores and ``sentiment``, dropping messages with null ``text``.

    Accepts batch or streaming input, requires no key and preserves duplicates. Uses
    ``default_scorer`` if no ``scorer`` is given.
    """
    return _with_sentiment(
        messages.where(F.col("text").isNotNull()), F.col("text"), scorer
    )


def score_all(messages: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Like ``score``, but keep rows with null text and set their six output columns to null.

    Null text is passed to the scorer as an empty string, which avoids a second scan for these rows.
    """
    scored = _with_sentiment(messages, F.coalesce("text", F.lit("")), scorer)
    output_columns = ("cleaned_text", "sentiment", *SCORES)
    has_text = F.col("text").isNotNull()
    return scored.withColumns(
        {name: F.when(has_text, F.col(name)) for name in output_columns}
    )


def _with_sentiment(
    messages: DataFrame, text: Column, scorer: Scorer | None
) -> DataFrame:
    scorer = scorer or default_scorer(messages.sparkSession)
    scored = scorer(messages.withColumn("cleaned_text", clean_text(text)))
    return (
        with_column_no_pushdown(scored, "scores", F.col("scores"))
        .withColumns({name: F.col("scores")[name].cast("float") for name in SCORES})
        .withColumn("sentiment", sentiment_label(F.col("compound")))
        .drop("scores")
    )


@dataclass(frozen=True)
class LexiconScorer:
    """The built-in scorer. Its output also includes ``tokens``, ``entries`` and ``values``."""

    word_lists: WordLists
    rules: WordRules = basic_rules

    def __call__(self, messages: DataFrame) -> DataFrame:
        df = self.word_lists.look_up(
            messages.withColumn("tokens", tokens("cleaned_text"))
        )
        for name, expr in _build_scoring_columns(self.rules).items():
            df = df.withColumn(name, expr)
        return df.drop("contrast", "weights")


def default_scorer(spark: SparkSession) -> LexiconScorer:
    """Return the built-in scorer with the bundled English word lists."""
    return LexiconScorer(WordLists.english(spark))


@cache
def _build_scoring_columns(rules: WordRules) -> Mapping[str, Column]:
    """Build the expressions that derive scores from word entries, cached for reuse across batches."""
    return {
        "contrast": contrast_position(F.col("tokens")),
        "values": word_valences(
            F.col("tokens"), F.col("entries"), F.col("contrast"), rules
        ),
        "weights": polarity_weights(F.col("values")),
        "scores": polarity_scores(F.col("weights")),
    }


def word_share_scorer(word_lists: WordLists) -> Scorer:
    """Build a scorer from the shares of positive, negative and other words (null if no words)."""

    def add_scores(messages: DataFrame) -> DataFrame:
        with_entries = word_lists.look_up(
            messages.withColumn("tokens", tokens("cleaned_text"))
        )
        total = F.size("entries")
        positive = F.size(F.filter("entries", lambda entry: entry["valence"] > 0))
        negative = F.size(F.filter("entries", lambda entry: entry["valence"] < 0))
        counts = {
            "neg": negative,
            "neu": total - positive - negative,
            "pos": positive,
            "compound": positive - negative,
        }
        shares = [
            F.try_divide(count, total).alias(name) for name, count in counts.items()
        ]
        return with_entries.withColumn("scores", F.when(total > 0, F.struct(*shares)))

    return add_scores


def column_scorer(score_fn: Callable[[Column], Column]) -> Scorer:
    """Build a scorer from a function of the ``cleaned_text`` column, such as an expression or UDF."""
    return lambda messages: messages.withColumn(
        "scores", score_fn(F.col("cleaned_text"))
    )


def python_scorer(
    load_model: Callable[[], Callable[[str], Mapping[str, float] | None]],
) -> Scorer:
    """Build a scorer from a Python model.

    ``load_model`` runs once per task and returns a function that scores a single text.
    """
    score_columns = list(SCORES)

    @F.pandas_udf(struct(**dict.fromkeys(score_columns, DOUBLE)))
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for texts in batches:
            results = [model(text) or {} for text in texts]
            yield pd.DataFrame(results, columns=score_columns, dtype="float64")

    return column_scorer(score_batches)
