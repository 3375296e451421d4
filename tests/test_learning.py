"""Tests for the ML models, using synthetic posts with known ground truth."""

import math
import random
import timeit
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    START,
    create_df,
    minute_label,
    post,
    create_posts_df,
    collect_sorted_rows,
)
from tidings import schemas
from tidings.learning import (
    classifier,
    forecast,
    lexicon_induction,
    suggestions,
    themes,
)
from tidings.operators.scoring import score

FILLER_WORDS = [
    prefix + suffix
    for prefix in ("ka", "lo", "mi", "nu", "pe")
    for suffix in ("dra", "vel")
]
SENTIMENT_PHRASES = {
    "negative": ["grim", "not splendid", "splendid but grim", "😡"],
    "neutral": ["", "ordinary"],
    "positive": ["splendid", "not grim", "grim but splendid", "😀"],
}
TOPIC_WORDS = {
    "#baking": ["oven", "dough", "ginger", "icing"],
    "#football": ["goal", "keeper", "penalty", "referee"],
    "#garden": ["hedge", "lawn", "shovel", "tulip"],
    "#music": ["album", "chorus", "encore", "guitar"],
    "#travel": ["airport", "ferry", "luggage", "ticket"],
    "#weather": ["fog", "frost", "snow", "storm"],
}


def generate_topic_posts(count, first_id=0):
    """Yield (hashtag, post) pairs, where each post contains three words from the hashtag's topic."""
    rng = random.Random(first_id)
    for post_id in range(first_id, first_id + count):
        hashtag = rng.choice(list(TOPIC_WORDS))
        words = [
            *rng.sample(TOPIC_WORDS[hashtag], 3),
            rng.choice(FILLER_WORDS),
            "the",
            hashtag,
        ]
        yield hashtag, post(
            post_id, " ".join(words) + (" bad" if hashtag == "#weather" else "")
        )


def test_classifier_learns_negation_and_ignores_holdout_labels(spark, tmp_path):
    rng = random.Random(8)
    true_labels = rng.choices(list(SENTIMENT_PHRASES), k=600)
    texts = [
        f"{rng.choice(FILLER_WORDS)} {rng.choice(SENTIMENT_PHRASES[label])}"
        for label in true_labels
    ]
    edge_cases = [
        post(600, ""),
        post(601, "unheard of"),
        post(601, "unheard of"),
        post(602, None),
    ]
    posts_df = create_posts_df(
        spark, [post(post_id, text) for post_id, text in enumerate(texts)] + edge_cases
    )

    def train_and_evaluate(relabel_holdout, model_name):
        label_rows = [
            (
                post_id,
                relabel_holdout(label) if post_id % 4 == 0 else label,
                post_id % 4 == 0,
            )
            for post_id, label in enumerate(true_labels)
        ]
        labels_df = create_df(
            spark, schemas.POST_LABELS, [*label_rows, (999, "neutral", False)]
        )
        classifier.train(posts_df, labels_df, str(tmp_path / model_name))
        predictions_df, accuracy = classifier.label_posts(
            posts_df, labels_df, str(tmp_path / model_name)
        )
        return collect_sorted_rows(predictions_df), accuracy

    predictions, accuracy = train_and_evaluate(lambda label: label, "honest")
    assert accuracy > 0.95
    assert [post_id for post_id, *_ in predictions] == list(range(602))
    assert [holdout for _, holdout, *_ in predictions[-3:]] == [False, None, None]
    assert all(1 / 3 <= confidence <= 1 for *_, confidence in predictions)

    relabelled_predictions, relabelled_accuracy = train_and_evaluate(
        lambda label: "neutral", "misled"
    )
    assert relabelled_accuracy < 0.5
    assert relabelled_predictions == [
        pytest.approx(prediction, abs=1e-3) for prediction in predictions
    ]


@pytest.fixture(scope="module")
def saved_models(spark, tmp_path_factory):
    """Return the paths of two briefly trained models, with 300-word and 150,000-word vocabularies."""

    def train_and_save(words_per_post):
        texts = [
            " ".join(
                f"w{post_id + 300 * position}" for position in range(words_per_post)
            )
            for post_id in range(300)
        ]
        posts_df = create_posts_df(
            spark, [post(post_id, text) for post_id, text in enumerate(texts)]
        )
        label_rows = [
            (post_id, schemas.SENTIMENTS[post_id % 3], False) for post_id in range(300)
        ]
        model_path = str(tmp_path_factory.mktemp("sentiment") / "model")
        classifier.train(
            posts_df, create_df(spark, schemas.POST_LABELS, label_rows), model_path
        )
        return model_path

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifier, "MAX_ITERATIONS", 2)
        return train_and_save(1), train_and_save(500)


def test_prediction_slowdown_is_bounded_for_large_vocabulary(spark, saved_models):
    posts_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id AS post_id", "'w1 w2 w' || id AS text"
    )

    def time_prediction(model_path):
        writer = (
            classifier.predict(posts_df, model_path)
            .write.format("noop")
            .mode("overwrite")
        )
        return min(timeit.repeat(writer.save, number=1, repeat=3))

    small_model_seconds, large_model_seconds = map(time_prediction, saved_models)
    assert large_model_seconds < 4 * small_model_seconds


def test_labels_and_confidences_match_saved_pipeline_model(spark, saved_models):
    texts = [
        "",
        "unheard of",
        "w0",
        "w1 w1",
        "w2 w302 w149999",
        "w0 w300 w1",
        "w4 w7 w10 w2 new",
    ]
    posts_df = create_posts_df(
        spark, [post(post_id, text) for post_id, text in enumerate(texts)] * 2
    )
    terms = [[*text.split(), "<post>"] for text in texts]
    terms_df = create_df(spark, "post_id long, terms array<string>", enumerate(terms))
    for model_path in saved_models:
        assert collect_sorted_rows(classifier.predict(posts_df, model_path)) == [
            (
                row.post_id,
                schemas.SENTIMENTS[int(row.prediction)],
                pytest.approx(max(row.probability)),
            )
            for row in PipelineModel.load(model_path)
            .transform(terms_df)
            .orderBy("post_id")
            .collect()
        ]


def test_lexicon_induction_learns_slang_polarity_and_keeps_fillers_neutral(
    spark, word_tables
):
    lexicon_df, _ = word_tables
    rng = random.Random(9)
    slang = {"negative": "naff bad", "neutral": "meh", "positive": "ace ace good"}
    labels = rng.choices(list(slang), k=300)
    rows = [
        post(post_id, f"{slang[label]} {FILLER_WORDS[post_id % 2]}")
        for post_id, label in enumerate(labels)
    ]
    rows += [post(300, "copied")] * 5 + [
        post(post_id, "hidden") for post_id in range(301, 310)
    ]
    label_rows = [
        (post_id, label, post_id > 300)
        for post_id, label in enumerate(labels + ["positive"] * 10)
    ]
    induced_df = lexicon_induction.induce_lexicon(
        create_posts_df(spark, rows),
        create_df(spark, schemas.POST_LABELS, label_rows),
        lexicon_df.select("tok"),
    )

    valences = dict(collect_sorted_rows(induced_df, "tok", "valence"))
    assert valences.keys() == {"ace", "naff", "meh", *FILLER_WORDS[:2]}
    assert -4 <= valences.pop("naff") < -3 and 3 < valences.pop("ace") <= 4
    assert all(abs(valence) < 0.3 for valence in valences.values())
    assert ("ace", labels.count("positive")) in collect_sorted_rows(
        induced_df, "tok", "posts"
    )
    extended_df = lexicon_induction.extend_lexicon(lexicon_df, induced_df)
    assert collect_sorted_rows(extended_df) == sorted(
        collect_sorted_rows(lexicon_df)
        + collect_sorted_rows(induced_df, "tok", "valence")
    )


@pytest.mark.usefixtures("both_join_ways")
def test_suggestions_rank_true_hashtag_first_for_unseen_posts(spark):
    rules_df = suggestions.learn(
        create_posts_df(spark, [row for _, row in generate_topic_posts(300)])
    )
    true_hashtags, unseen_posts = zip(*generate_topic_posts(60, first_id=1000))
    edge_cases = [
        post(1, ""),
        post(2, "unheard of #own"),
        post(2, "unheard of #own"),
        post(3, None),
    ]
    suggested = collect_sorted_rows(
        suggestions.suggest(
            create_posts_df(spark, [*edge_cases, *unseen_posts]), rules_df
        )
    )

    assert [rank for _, rank, _ in suggested] == [1, 2, 3] * 62
    assert len({(post_id, hashtag) for post_id, _, hashtag in suggested}) == len(
        suggested
    )
    assert {hashtag for *_, hashtag in suggested} <= TOPIC_WORDS.keys()
    assert [hashtag for _, rank, hashtag in suggested[6:] if rank == 1] == list(
        true_hashtags
    )


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark):
    rng = random.Random(10)
    forecast_date = START.date() + timedelta(days=1)

    def sample_count(level, hour):
        return round(
            level * (1.2 + math.sin(hour * math.pi / 12)) * rng.uniform(0.6, 1.6)
        )

    hours = range(12 - 3 * 24, 12 + 24)
    counts = {
        (f"#t{level}", hour): sample_count(level, hour)
        for level in (10, 30, 90)
        for hour in hours
    }
    counts["#t30", 0] = 2000
    counts["#t10", -200] = 1

    def run_forecast(overrides):
        rows = [
            (tag, minute_label(60 * hour), n)
            for (tag, hour), n in (counts | overrides).items()
            if n
        ]
        return collect_sorted_rows(
            forecast.forecast_day(
                create_df(spark, schemas.HASHTAG_COUNTS, rows), forecast_date
            )
        )

    def sum_squared_log_errors(pairs):
        return sum(
            (math.log1p(predicted) - math.log1p(actual)) ** 2
            for predicted, actual in pairs
        )

    result = run_forecast({})
    forecast_keys = sorted((tag, hour) for tag, hour in counts if hour >= 12)
    assert [actual for *_, actual in result] == [counts[key] for key in forecast_keys]
    baseline = [
        (counts[tag, hour - 24], counts[tag, hour]) for tag, hour in forecast_keys
    ]
    assert sum_squared_log_errors(
        row[2:] for row in result
    ) < 0.6 * sum_squared_log_errors(baseline)

    perturbed_result = run_forecast({("#t10", 12): 9999, ("#new", 13): 9999})
    assert [row[2] for row in perturbed_result] == pytest.approx(
        [row[2] for row in result]
    )


@pytest.mark.parametrize("days_ago", [0, 40])
def test_forecast_is_robust_to_stale_history_and_one_off_hashtags(spark, days_ago):
    steady_rows = [
        ("#a", minute_label(60 * (hour - 24 * days_ago)), 100)
        for hour in range(-84, 12)
    ]
    one_off_rows = [(f"#once{i}", minute_label(-60 * 24 * 9), 1) for i in range(100)]
    counts_df = create_df(spark, schemas.HASHTAG_COUNTS, steady_rows + one_off_rows)
    forecast_df = forecast.forecast_day(counts_df, START.date() + timedelta(days=1))
    assert (
        collect_sorted_rows(forecast_df.where("hashtag = '#a'"), "forecast")
        == [(pytest.approx(100),)] * 24
    )


def test_discover_topics_ignores_frequent_filler_phrases(spark, scorer):
    rng = random.Random(2)
    phrases = ["kadra lovel midra", "nuvel pedra", "lodra"]
    rows = [
        post(row["post_id"], f"{rng.choice(phrases)} {row['text']}")
        for _, row in generate_topic_posts(900)
    ]
    topics_df = themes.discover_topics(
        score(create_posts_df(spark, rows), scorer), scorer.word_lists
    )
    topics = collect_sorted_rows(topics_df, "topic", "typical_words")
    assert sorted(sorted(words) for _, words in topics) == sorted(
        map(sorted, TOPIC_WORDS.values())
    )
    assert all(topic == words[0] for topic, words in topics)


def test_suggestion_rules_are_unchanged_when_long_posts_are_split_across_tasks(
    spark, monkeypatch
):
    words = " ".join(f"word{i}" for i in range(200))
    posts_df = create_posts_df(
        spark, [post(post_id, f"{words} #a #b{post_id % 2}") for post_id in range(4)]
    )
    single_task_rules = collect_sorted_rows(suggestions.learn(posts_df))
    monkeypatch.setattr(suggestions, "NARROW_POST", 0)
    assert collect_sorted_rows(suggestions.learn(posts_df)) == single_task_rules


def test_discover_topics_reports_words_post_counts_and_sentiment(spark, scorer):
    hashtags, rows = zip(*generate_topic_posts(600))
    posts_df = create_posts_df(
        spark, [*rows, rows[0], post(-1, "good"), post(-2, ""), post(-3, None)]
    )
    topics_df = themes.discover_topics(score(posts_df, scorer), scorer.word_lists)

    unassigned, *topics = collect_sorted_rows(
        topics_df, "typical_words", "posts", "negative"
    )
    assert unassigned == (None, 2, 0)
    assert {
        frozenset(words) - set(FILLER_WORDS): tuple(counts) for words, *counts in topics
    } == {
        frozenset(words): (
            hashtags.count(tag),
            hashtags.count(tag) * (tag == "#weather"),
        )
        for tag, words in TOPIC_WORDS.items()
    }
