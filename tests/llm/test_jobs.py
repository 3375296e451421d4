"""Test the built-in jobs against Python reference implementations on a sample dataset."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, brute_force_components
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_simhash import reference_simhash
from tests.support import collect_sorted_rows
from tidings.llm import bpe, jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_and_counts_match_reference_tokenizer(spark, folder, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], jobs.VOCABULARY_FILE)
    )
    encoded = [
        (doc, tokenizer.encode(doc["text"], add_special_tokens=False).ids)
        for doc in docs
    ]
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, folder)) == [
        (doc["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        for doc, ids in encoded
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, folder)) == [
        (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 1024)
        for doc, ids in encoded
    ]


def test_simhash_components_match_brute_force(spark, folder, docs):
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    labels = brute_force_components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert collect_sorted_rows(jobs.simhash_components(spark, folder)) == [
        (doc["doc_id"], f"{fingerprint:016x}", docs[label]["doc_id"])
        for doc, fingerprint, label in zip(docs, fingerprints, labels)
    ]


def test_shards_cover_all_documents_and_are_balanced_by_bytes(spark, folder, docs):
    rows = collect_sorted_rows(
        jobs.hilbert_shards(spark, folder), "doc_id", "size", "text_crc32", "shard"
    )
    encoded = [(doc["doc_id"], doc["text"].encode()) for doc in docs]
    assert [row[:3] for row in rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    ]
    sizes = np.bincount([row[3] for row in rows], [row[1] for row in rows])
    assert len(sizes) == 16 and np.abs(sizes - sizes.mean()).max() <= max(
        row[1] for row in rows
    )


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, folder, docs):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b4\d{15}\b"
    )
    rows = collect_sorted_rows(
        jobs.personal_data_surrogates(spark, folder), "doc_id", "text"
    )
    for doc, (_, text) in zip(docs, rows, strict=True):
        originals = re.findall(pii_pattern, doc["text"])
        assert (text != doc["text"]) == bool(originals)
        assert not any(original in text for original in originals)


def test_language_id_accuracy_on_held_out_documents(spark, folder, docs):
    rows = collect_sorted_rows(jobs.document_languages(spark, folder))
    assert [row[1] for row in rows] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in docs
    ]
    assert (
        np.mean([row[2] == doc["lang"] for row, doc in zip(rows, docs) if row[1]])
        >= 0.95
    )


def test_embedding_neighbours_meet_recall_target(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    exact = brute_force_neighbours(vectors, np.flatnonzero(ids % 20 == 0), 20)
    expected = {(ids[query], ids[row], score) for query, _, row, score in exact}
    actual = collect_sorted_rows(
        jobs.embedding_neighbours(spark, folder), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )
