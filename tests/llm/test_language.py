import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tidings.llm import language
from tidings.llm.character_grams import count_ngrams
from tidings.llm.ftrl import Ftrl, fit_temperature, softmax


def create_labelled_docs(spark, seeds, words):
    langs = list(SYLLABLES)
    rows = [
        (seed, generate_text(seed, words, langs[seed % 4]), langs[seed % 4])
        for seed in seeds
    ]
    return create_df(spark, DOCUMENTS, rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = create_df(
        spark, DOCUMENTS, [(1, None, "xx"), (2, "123", "yy"), (None, "text", None)]
    )
    docs = create_labelled_docs(spark, range(400), words=12).union(invalid_docs)
    return language.train(
        with_conflicting_columns(docs.union(docs), "label"),
        language.TrainingConfig(sample_size=240),
    )


@pytest.mark.parametrize("repeats", [1, 60_000])
def test_counts_all_ngrams_regardless_of_text_length(repeats):
    normalised = " " + "abé  ба " * repeats + " "
    ngrams = Counter(
        normalised[i : i + n] for n in (1, 2, 3) for i in range(len(normalised) - n + 1)
    )
    assert sorted(count_ngrams("AbÉ, ба1" * repeats, 3, 20)[1]) == sorted(
        ngrams.values()
    )


def test_ftrl_matches_published_update_rule():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    state = np.zeros((2, 3, 2))
    learner.learn(state, [(np.array([0, 2]), np.array([1.0, 0.05]), 0)] * 2)
    w1 = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 0.2)
    gradient = 1 / (1 + math.exp(-2 * w1)) - 1
    sqrt_n = math.sqrt(0.25 + gradient**2)
    z = -0.5 + gradient - (sqrt_n - 0.5) / 0.5 * w1
    w2 = -(z + 0.1) / ((1 + sqrt_n) / 0.5 + 0.2)
    assert learner.weights(state).ravel() == pytest.approx([w2, -w2, 0, 0, 0, 0])


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(4000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.15)


def test_sparse_model_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == sorted(SYLLABLES) and model.temperature != 1
    assert 0 < np.count_nonzero(model.weights) < model.weights.size / 50
    predictions = language.predict_language(
        create_labelled_docs(spark, range(1000, 1200), words=5), model
    )
    rows = collect_sorted_rows(predictions, "lang", "lang_pred", "score")
    assert np.mean([lang == predicted for lang, predicted, _ in rows]) >= 0.98
    assert 0.9 < np.mean([score for *_, score in rows]) < 1


def test_sharded_training_learns_all_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "_SHARD_EXAMPLES", 40)
    merged_model = language.train(create_labelled_docs(spark, range(200), words=12))
    assert [
        merged_model.predict(generate_text(999, 8, lang))[0] for lang in SYLLABLES
    ] == list(SYLLABLES)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [
        None,
        "",
        "12 ² ... 😀",
        generate_text(1, 80_000, "de"),
        generate_text(2, 30, "ru"),
        "日本語",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "prediction"
    )
    rows = collect_sorted_rows(
        language.predict_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in rows[:3]] == [("und", 0.0)] * 3
    assert [row[1] for row in rows[3:5]] == ["de", "ru"] and rows[5][1] in SYLLABLES
    filtered = language.filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns and collect_sorted_rows(
        filtered, "doc_id"
    ) == [(3,), (4,)]


def test_single_language_model_scores_one_and_empty_model_is_undetermined(spark):
    docs = create_documents_df(spark, ["some words"])
    assert language.train(docs).predict("other") == ("en", 1.0)
    empty_model = language.train(docs.limit(0))
    assert empty_model.predict("other") == ("und", 0.0)
    assert (
        collect_sorted_rows(language.predict_language(docs.limit(0), empty_model)) == []
    )
