"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled texts. The classifier is fitted on a bounded
sample using iterative parameter mixing (McDonald, Hall and Mann, 2010): in each epoch, every shard
of the sample runs FTRL from the broadcast state, and Spark averages the updates.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.character_grams import count_ngrams, has_letter
from tidings.llm.frames import pack, unpack, sanitise_text
from tidings.llm.ftrl import Ftrl, fit_temperature, softmax
from tidings.llm.workers import (
    apply_batch_udf,
    to_sparse_batch,
    sum_batches,
    sum_sparse_entries,
)
from tidings.scaling.ordering import number_rows
from tidings.scaling.scratch import Materialized, materialize, temporary_results

UNDETERMINED = "und"
# The model is broadcast, so its size is capped: more languages means fewer features per language.
MAX_WEIGHTS = 1 << 22
MAX_LANGUAGES = 1 << 10

_CALIBRATION_STRIDE = 5
_SHARD_EXAMPLES = 2000


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. ``sample_size`` caps the distinct labelled texts used for the classifier.

    The cap is split equally between languages, and a fifth of the sample is held out for calibration.
    """

    sample_size: int = 16_000
    longest_gram: int = 3
    feature_bits: int = 18
    epochs: int = 3
    learner: Ftrl = Ftrl()


@dataclass(frozen=True)
class TfidfVectoriser:
    """Converts text to L2-normalised TF-IDF vectors with logarithmic term frequencies."""

    longest_gram: int
    bits: int
    idf: np.ndarray

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        indices, counts = count_ngrams(text, self.longest_gram, self.bits)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(indices)
        return indices, values / np.linalg.norm(values)


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier with mostly zero ``weights[feature, language]`` and a softmax temperature."""

    languages: list[str]
    features: TfidfVectoriser
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        indices, values = self.features.of(text)
        return values.astype(np.float64) @ self.weights.take(indices, axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


@temporary_results()
def train(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang`` only, skipping rows with no language or no letters."""
    examples = labelled.select(
        sanitise_text("text").alias("text"), F.col("lang").cast("string")
    )
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    examples = examples.withColumn("lot", F.xxhash64("text"))
    text_hashes = materialize(examples.select("lang", "lot").distinct(), "lots").rows
    distinct_languages = text_hashes.select("lang").distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(distinct_languages.toArrow()["lang"].to_pylist())
    if len(languages) > min(MAX_LANGUAGES, training.sample_size):
        raise ValueError(
            f"more languages than the sample size, or than {MAX_LANGUAGES}"
        )

    max_bits = (MAX_WEIGHTS // max(len(languages), 1)).bit_length() - 1
    vectoriser = _fit_features(
        examples, training.longest_gram, min(training.feature_bits, max_bits)
    )
    if not languages:
        return LanguageModel(
            [], vectoriser, np.zeros((len(vectoriser.idf), 0), np.float32)
        )

    ranked = number_rows(text_hashes, "rank", ["lot"], ["lang"])
    sampled_keys = ranked.where(F.col("rank") <= training.sample_size // len(languages))
    sample = examples.join(F.broadcast(sampled_keys), ["lang", "lot"]).dropDuplicates(
        ["lang", "lot"]
    )
    sample = sample.select(
        "text",
        "lot",
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("label"),
        (F.col("rank") % _CALIBRATION_STRIDE == 0).alias("kept_back"),
    )
    sample = materialize(sample, "sample")
    model = LanguageModel(
        languages, vectoriser, _fit_weights(sample, vectoriser, languages, training)
    )
    return replace(
        model, temperature=_fit_temperature(sample.rows.where("kept_back"), model)
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language, ``lang_pred``, and its probability, ``score``, to every row.

    Predictions use the full ``text`` and no other column; ties are broken alphabetically. Null texts
    and texts without letters get ``und`` with a score of 0, as do all texts if the model had no
    training data. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    predictions = pack(docs, prediction=_prediction_column(docs, model)).select(
        "*", "prediction.*"
    )
    return unpack(predictions, "lang_pred", "score")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, where ``predict_language`` finds a language scoring at least ``min_score``."""
    predictions = pack(docs, prediction=_prediction_column(docs, model))
    has_language = F.col("prediction.lang_pred") != UNDETERMINED
    return unpack(
        predictions.where(has_language & (F.col("prediction.score") >= min_score))
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.predict, texts.to_pylist()), result_type
        )

    return apply_batch_udf(
        predict, "struct<lang_pred: string, score: double>", sanitise_text("text")
    )


def _fit_features(
    examples: DataFrame, max_ngram_length: int, bits: int
) -> TfidfVectoriser:
    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((1 << bits) + 1)
        for text in batch["text"].to_pylist():
            counts[count_ngrams(text, max_ngram_length, bits)[0]] += 1
        counts[-1] = len(batch)
        return counts

    counts = sum_batches(
        examples.select("text"), count_doc_frequencies, ((1 << bits) + 1,)
    )
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    return TfidfVectoriser(max_ngram_length, bits, idf.astype(np.float32))


def _fit_weights(
    sample: Materialized,
    vectoriser: TfidfVectoriser,
    languages: list[str],
    training: TrainingConfig,
) -> np.ndarray:
    num_shards = -(-sample.count // _SHARD_EXAMPLES)
    by_shard = sample.rows.where("NOT kept_back").groupBy(F.pmod("lot", num_shards))
    state = np.zeros((2, len(vectoriser.idf), len(languages)), np.float32)
    for epoch in range(training.epochs):
        broadcast_state = sample.rows.sparkSession.sparkContext.broadcast(
            (state, vectoriser)
        )
        train_shard = _make_shard_trainer(broadcast_state, training.learner, epoch)
        delta = sum_sparse_entries(
            by_shard.applyInArrow(train_shard, "cell long, value double"), state.shape
        )
        state = (state + delta / num_shards).astype(np.float32)
        broadcast_state.unpersist()
    return training.learner.weights(state)


def _make_shard_trainer(broadcast_state, learner: Ftrl, epoch: int):
    def train_shard(shard: pa.Table) -> pa.Table:
        initial_state, vectoriser = broadcast_state.value
        order = np.random.default_rng(epoch).permutation(len(shard))
        shard = shard.sort_by([("lot", "ascending"), ("label", "ascending")]).take(
            order
        )
        labelled = zip(shard["text"].to_pylist(), shard["label"].to_pylist())
        state = initial_state.copy()
        learner.learn(
            state, ((*vectoriser.of(text), label) for text, label in labelled)
        )
        return pa.Table.from_batches([to_sparse_batch(state - initial_state)])

    return train_shard


def _fit_temperature(held_out: DataFrame, model: LanguageModel) -> float:
    broadcast_model = held_out.sparkSession.sparkContext.broadcast(model)

    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.logits, texts.to_pylist()), pa.list_(pa.float64())
        )

    logits = apply_batch_udf(compute_logits, "array<double>", F.col("text")).alias(
        "logits"
    )
    examples = held_out.select(logits, "label").toArrow()
    matrix = np.array(examples["logits"].to_pylist()).reshape(
        len(examples), len(model.languages)
    )
    return fit_temperature(matrix, examples["label"].to_numpy())
