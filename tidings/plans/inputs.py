"""Shared helpers for building job inputs from a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tidings.functions.polarity import WordRules, basic_rules
from tidings.operators import hashtag_counts
from tidings.operators.scoring import LexiconScorer, score
from tidings.operators.word_lists import WordLists
from tidings.scaling.scratch import create_scratch_dir
from tidings.sources.dataset import Dataset


def word_lists(data: Dataset) -> WordLists:
    return WordLists(data.table("lexicon"), data.table("word_modifiers"))


def lexicon_scorer(data: Dataset, rules: WordRules = basic_rules) -> LexiconScorer:
    return LexiconScorer(word_lists(data), rules)


def scored_posts(data: Dataset, rules: WordRules = basic_rules) -> DataFrame:
    """Score every row of ``posts`` that has text, without deduplicating."""
    return score(data.texts("posts"), lexicon_scorer(data, rules))


def archived_counts(data: Dataset) -> DataFrame:
    """Return hashtag counts from all previous runs, with one row per hashtag, minute and run."""
    return hashtag_counts.normalize_archive(data.table("tag_archive"))


def hashtag_table(data: Dataset) -> DataFrame:
    """Return hashtag counts summed across all previous runs, one row per hashtag and minute."""
    return hashtag_counts.sum_counts(archived_counts(data))


def create_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    """Return new output and checkpoint paths for a stream."""
    base_dir = create_scratch_dir(spark, label).path
    return f"{base_dir}/result", f"{base_dir}/progress"
