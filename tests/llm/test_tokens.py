"""Test encoding, decoding and token counting against the reference ``tokenizers`` library."""

import os
import random
from dataclasses import fields

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import evaluate_expression, get_executed_plan, collect_sorted_rows
from tidings.llm import bpe, token_counts
from tidings.llm.jobs import VOCABULARY_FILE

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_text(1, 400, lang) for lang in SYLLABLES],
    *["repeated row"] * 2,
    "it's I'M they'll 'd ''s  two  blanks \n\n x\t",
    "<|endoftext|> a <|endoftext|><|endoftext|>b <|endoftext|",
    "a" * 20_001 + " " * 3000 + "ab" * 5000,
    generate_text(2, 60_000).replace("ly ", "ly  \n "),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], VOCABULARY_FILE)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@trials(deadline=None, max_examples=400)
@given(text=st.text() | st.text(" 'stredvml1.\n\t é𝒜𝟙"))
def test_encode_matches_reference_for_arbitrary_text(vocabulary, library, text):
    assert vocabulary.encode(text).tolist() == reference_token_ids(library, text)


def test_pretokenization_matches_reference_across_unicode_planes(vocabulary, library):
    code_points = [
        code for code in range(0, 0x110000, 23) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(
        f"a{chr(code)}1{chr(code)}." for code in [*range(0x3100), *code_points]
    )
    spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    pretokens = [
        pretoken for chunk in vocabulary.splitter.split(text) for pretoken in chunk
    ]
    assert pretokens == [text[start:end] for start, end in spans]


def test_encode_decode_round_trip_is_lossless(spark, vocabulary, library):
    encoded_df = bpe.encode(
        with_conflicting_columns(create_documents_df(spark, TEXTS), "ids"), vocabulary
    )
    round_trip_df = encoded_df.select("doc_id", "ids", bpe.decode("ids", vocabulary))
    assert collect_sorted_rows(round_trip_df) == [
        (n, reference_token_ids(library, text), text or "")
        for n, text in enumerate(TEXTS)
    ]
    assert "Exchange" not in get_executed_plan(round_trip_df)


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary, library):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(limit) for _ in range(30)]
        for limit in (256, 50_257, 60_000) * 40
    ]
    decoded = evaluate_expression(
        spark,
        lambda ids: bpe.decode(ids, vocabulary),
        [*id_lists, [], None, [None, -5]],
        "array<int>",
    )
    assert (
        decoded
        == [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
        + [""] * 3
    )


def test_vocabulary_is_broadcast_once_without_caches(spark, vocabulary):
    ids = vocabulary.encode("fills the cache").tolist()
    assert vocabulary.shared(spark) is vocabulary.shared(spark)
    broadcast_vocabulary = vocabulary.shared(spark).value
    assert set(vars(broadcast_vocabulary)) == {
        field.name for field in fields(vocabulary)
    }
    assert broadcast_vocabulary.encode("fills the cache").tolist() == ids


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load("word_bpe_49k.json")


def test_worker_cache_is_bounded_and_retains_earliest_entries():
    cache = bpe.WorkerCache(len, entries=10)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 10 and "x" in cache and "x" * 99 not in cache


def test_token_count_table_contains_only_listed_short_pretokens(vocabulary):
    words = sorted(set(generate_text(3, 5000, "fr").split()))
    listed = [*words[::2], "\x00", "a" * 15, "b" * 16]
    unlisted = [*words[1::2], "\x00\x00", "a" * 16]
    counts = token_counts.TokenCountTable(listed, vocabulary).get(
        pa.array(listed + unlisted)
    )
    expected_counts = [
        len(vocabulary.encode_pretoken(word)) * (len(word.encode()) < 16)
        for word in listed
    ]
    assert counts.tolist() == expected_counts + [0] * len(unlisted)


@pytest.mark.parametrize("listed", [None, []], ids=["own table", "empty table"])
def test_token_counts_match_reference(spark, vocabulary, library, listed):
    lookup_table = (
        None if listed is None else token_counts.TokenCountTable(listed, vocabulary)
    )
    docs_df = with_conflicting_columns(create_documents_df(spark, TEXTS), "n_tokens")
    counts_df = token_counts.count_tokens(docs_df, vocabulary, lookup_table)
    expected = [
        (doc_id, len(reference_token_ids(library, text)))
        for doc_id, text in enumerate(TEXTS)
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected
    assert "Exchange" not in get_executed_plan(counts_df)


def test_frequent_pretokens_survive_pruning_and_merging(spark, vocabulary):
    docs_df = create_documents_df(
        spark,
        [" the" * 30 + " of" * 20 + f" {generate_text(seed)}" for seed in range(60)],
    )
    frequent = token_counts.find_frequent_pretokens(
        docs_df.repartition(20), vocabulary.splitter, entries=5
    )
    assert len(frequent) == 5 and frequent[:2] == [" the", " of"]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_sorted_rows(bpe.encode(create_documents_df(spark, []), vocabulary))
        == []
    )
    assert (
        collect_sorted_rows(
            token_counts.count_tokens(create_documents_df(spark, []), vocabulary)
        )
        == []
    )
