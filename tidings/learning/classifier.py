"""Sentiment classifier trained on labelled posts, as an alternative to lexicon scoring.

The model is a logistic regression on binary word and emoji features. A word shortly after a
negation becomes a separate feature, and each word after a 'but' produces an additional feature.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.evaluation import with_column_no_pushdown
from tidings.functions.polarity import BOOSTER_DAMPING, contrast_position
from tidings.functions.text import clean_text, tokens
from tidings.operators.posts import deduplicate_posts, get_labelled_posts
from tidings.scaling.scratch import materialize
from tidings.schemas import SENTIMENTS

log = logging.getLogger(__name__)

# English negations as they appear after text cleaning: "isn't" becomes "isn".
NEGATIONS = (
    "aint aren cannot cant didn didnt doesn doesnt don dont hardly isn isnt neither never no nor "
    "not wasn wasnt without wont"
).split()
# Feature hashing uses every term without storing a vocabulary. Allocating about this many weights
# per term keeps collisions rare until the model reaches its maximum size.
WEIGHTS_PER_TERM = 4
MODEL_BITS = range(12, 21)
# L2 penalty strength, divided by the number of examples so it weakens as the training set grows.
REGULARISATION_STRENGTH = 3.0
MAX_ITERATIONS = 30

_EMOJI = r"\p{So}"
_BIAS_TOKEN = "<post>"


def train(posts: DataFrame, labels: DataFrame, path: str) -> None:
    """Train on labelled posts outside the holdout set and save the model to a new directory."""
    training = _with_terms(get_training_posts(posts, labels))
    label_index = F.array_position(F.lit(list(SENTIMENTS)), F.col("label")) - 1
    # Add one bias-only example per sentiment so all three classes exist even if the labels omit one.
    priors = posts.sparkSession.range(len(SENTIMENTS), numPartitions=1)
    examples = materialize(
        training.select("terms", label_index.alias("label")).union(
            priors.select(F.array(F.lit(_BIAS_TOKEN)), "id")
        ),
        "examples",
    )
    terms = examples.rows.select(F.explode("terms").alias("term"))
    target_size = (
        WEIGHTS_PER_TERM * terms.agg(F.approx_count_distinct("term")).first()[0]
    )
    bits = min(max(target_size.bit_length(), MODEL_BITS[0]), MODEL_BITS[-1])
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << bits, binary=True
    )
    regression = LogisticRegression(
        family="multinomial",
        regParam=REGULARISATION_STRENGTH / examples.count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(hashing_tf.transform(examples.rows))
    PipelineModel([hashing_tf, regression]).save(path)


def predict(posts: DataFrame, path: str) -> DataFrame:
    """Return the saved model's ``predicted`` label and ``confidence`` for each post with text."""
    with_text = posts.where(F.col("text").isNotNull())
    hashing_tf, regression = PipelineModel.load(path).stages
    classified = hashing_tf.transform(_with_terms(with_text)).select(
        "post_id",
        _compute_margins(posts.sparkSession, regression, F.col("features")).alias(
            "margins"
        ),
    )
    margins = F.col("margins")
    max_margin = F.array_max("margins")
    predicted = F.get(
        F.lit(list(SENTIMENTS)), F.array_position(margins, max_margin).cast("int") - 1
    )
    confidence = 1 / sum(F.exp(margins[i] - max_margin) for i in range(len(SENTIMENTS)))
    return deduplicate_posts(
        classified, predicted.alias("predicted"), confidence.alias("confidence")
    )


def label_posts(
    posts: DataFrame, labels: DataFrame, path: str
) -> tuple[DataFrame, float | None]:
    """Return the predictions with each post's ``holdout`` flag, and the holdout accuracy."""
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    evaluated = materialize(
        predict(posts, path).join(labels, "post_id", "left"),
        "predictions",
        held_out=F.count_if("holdout"),
        accuracy=F.avg(F.when(F.col("holdout"), is_correct)),
    )
    log.info(
        "accuracy on %(held_out)d held-out posts: %(accuracy)s", evaluated.measures
    )
    predictions = evaluated.rows.select("post_id", "holdout", "predicted", "confidence")
    return predictions, evaluated.measures["accuracy"]


def get_training_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` and ``label`` of each distinct labelled post outside the holdout set."""
    return get_labelled_posts(posts, labels.where(~F.col("holdout")))


def _compute_margins(
    spark: SparkSession, regression: LogisticRegressionModel, features: Column
) -> Column:
    """Compute each class's margin: its intercept plus the weights of a post's binary ``features``.

    The model's own ``transform`` scans all its sparse weights for every post, which costs
    O(posts * vocabulary). This looks up only each post's terms; ``MODEL_BITS`` bounds the broadcast.
    """
    broadcast_weights = spark.sparkContext.broadcast(
        regression.coefficientMatrix.toArray()
    )
    intercepts = regression.interceptVector.toArray()

    @F.arrow_udf("array<double>")
    def sum_weights(indices: pa.Array) -> pa.Array:
        row_ids = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
        weights = broadcast_weights.value[:, indices.flatten().to_numpy()]
        margins = (
            np.column_stack([np.bincount(row_ids, w, len(indices)) for w in weights])
            + intercepts
        )
        return pa.ListArray.from_arrays(
            np.arange(len(indices) + 1) * len(intercepts), margins.ravel()
        )

    return sum_weights(F.unwrap_udt(features)["indices"])


def _with_terms(posts: DataFrame) -> DataFrame:
    def prefix_if_negated(word: Column, position: Column) -> Column:
        negations = [
            F.get("negates", position - distance) for distance in BOOSTER_DAMPING
        ]
        return F.when(F.greatest(*negations), F.concat(F.lit("not:"), word)).otherwise(
            word
        )

    after_but = F.slice(
        "words", contrast_position(F.col("tokens")) + 2, F.size("words")
    )
    contrast_terms = F.transform(after_but, lambda word: F.concat(F.lit("but:"), word))
    emoji = F.regexp_extract_all("text", F.lit(_EMOJI), 0)
    terms = F.concat(
        "words", F.coalesce(contrast_terms, F.array()), emoji, F.lit([_BIAS_TOKEN])
    )
    return (
        with_column_no_pushdown(posts, "tokens", tokens(clean_text("text")))
        .withColumn("negates", F.transform("tokens", lambda word: word.isin(NEGATIONS)))
        .withColumn("words", F.transform("tokens", prefix_if_negated))
        .withColumn("terms", terms)
    )
