from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    brute_force_components,
    generate_text,
    shingles,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCASTS,
    create_df,
    collect_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from tidings.llm import minhash
from tidings.llm.shingles import shingle_hashes
from tidings.llm.tiles import compare_in_tiles


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], generate_text(1, 150_000), "x" * 600_000], ids=len
)
def test_shingles_cover_the_whole_text(text):
    hashes = [
        value for block in shingle_hashes(text.encode(), 5) for value in block.tolist()
    ]
    assert hashes == [
        xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 5)
    ]


def test_signature_is_minimum_hash_per_permutation():
    scheme = minhash.MinHash(permutations=8)
    text = generate_text(2, 1500)
    keys = [
        xxh64_intdigest(shingle.encode(), 42) >> 32 for shingle in shingles(text, 5)
    ]
    coeffs = [xxh64_intdigest(str(i).encode(), scheme.seed) for i in range(16)]
    expected = [
        min((a * key + b) % 2**64 >> 32 for key in keys)
        for a, b in zip(coeffs, coeffs[8:])
    ]
    assert scheme.signature(text.encode()).tolist() == expected


def test_minhash_estimates_jaccard_similarity(spark):
    pairs = [
        (
            generate_text(seed, 300),
            make_near_duplicate(generate_text(seed, 300), seed, seed),
        )
        for seed in range(80)
    ]
    df = create_df(spark, "a string, b string", pairs)
    estimates = collect_rows(df.select(minhash.fingerprints("a", "b")[1]["likeness"]))
    exact = [jaccard(set(shingles(a, 5)), set(shingles(b, 5))) for a, b in pairs]
    errors = np.ravel(estimates) - exact
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.17


def test_fingerprints_handle_edge_case_texts(spark):
    df = create_df(
        spark, "a string, b string", [(None, ""), (" ", ""), ("A b", "a  B"), ("", "a")]
    )
    fingerprints = [
        row[0] for row in collect_rows(df.select(minhash.fingerprints("a", "b")))
    ]
    assert [b["likeness"] for _, b in fingerprints] == [1, 1, 1, 0]
    assert [a["fingerprint"] == b["fingerprint"] for a, b in fingerprints] == [
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("crowded", [False, True], ids=["plain", "tiled and shuffled"])
def test_components_match_brute_force(spark, monkeypatch, crowded):
    chain = [generate_text(1, 200)]
    for step in range(12):
        chain.append(make_near_duplicate(chain[-1], step, 3))
    borderline = [
        make_near_duplicate(generate_text(2, 200), seed, 1 + seed % 6)
        for seed in range(60)
    ]
    shared_prefix = [
        f"{generate_text(3, 70)} {generate_text(seed, 2 + seed % 25)}"
        for seed in range(100, 150)
    ]
    exactly_at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    texts = [
        *chain,
        *borderline,
        *shared_prefix,
        *exactly_at_threshold,
        *EDGE_CASE_TEXTS,
        *[generate_text(4)] * 30,
    ]
    if crowded:
        monkeypatch.setattr(minhash, "_BLOCK_TEXTS", 16)
    with settings(spark, NO_BROADCASTS if crowded else {}):
        actual = collect_sorted_rows(
            minhash.find_near_duplicates(
                with_conflicting_columns(create_documents_df(spark, texts), "digest")
            )
        )
    shingle_sets = [set(shingles(text, 5)) for text in texts]
    assert actual == list(
        enumerate(
            brute_force_components(shingle_sets, lambda a, b: jaccard(a, b) >= 0.8)
        )
    )


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [
        (7, "same"),
        (7, "same"),
        (None, "same"),
        (7, "other"),
        (3, "other"),
        (None, "alone"),
    ]
    actual = collect_sorted_rows(
        minhash.find_near_duplicates(create_documents_df(spark, rows))
    )
    assert actual == [(None, None), (None, 7), (3, 3), (7, 3), (7, 7), (7, 7)]


def test_empty_input_returns_no_components(spark):
    assert (
        collect_sorted_rows(
            minhash.find_near_duplicates(create_documents_df(spark, []))
        )
        == []
    )


@pytest.mark.parametrize("crowded", [False, True], ids=["plain", "tiled and shuffled"])
def test_finds_near_duplicates_with_null_or_duplicate_ids(spark, monkeypatch, crowded):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    labelled_rows = [
        *[(5, a, 4)] * 3,
        (9, a, 4),
        (None, a, 4),
        (4, make_near_duplicate(a, 1, 1), 4),
        *[(None, b, 5)] * 2,
        (5, make_near_duplicate(b, 1, 1), 5),
        (6, make_near_duplicate(b, 2, 1), 5),
        (None, c, None),
        (None, make_near_duplicate(c, 1, 1), None),
        (8, None, 1),
        (7, "", 1),
        (1, " \n", 1),
    ]
    if crowded:
        monkeypatch.setattr(minhash, "_BLOCK_TEXTS", 1)
    with settings(spark, NO_BROADCASTS if crowded else {}):
        actual = collect_sorted_rows(
            minhash.find_near_duplicates(
                create_documents_df(spark, [row[:2] for row in labelled_rows])
            )
        )
    assert Counter(actual) == Counter(
        (doc_id, component_id) for doc_id, _, component_id in labelled_rows
    )


def test_texts_in_same_group_match_only_if_they_share_an_lsh_band(spark):
    scheme = minhash.MinHash(permutations=24, band_rows=8)
    texts = [
        make_near_duplicate(generate_text(2, 200), seed, 1 + seed % 6)
        for seed in range(80)
    ]
    bands_and_shingles = [
        (set(scheme.bands(text.encode())), set(shingles(text, 5))) for text in texts
    ]
    expected = brute_force_components(
        bands_and_shingles, lambda a, b: a[0] & b[0] and jaccard(a[1], b[1]) >= 0.8
    )
    actual = collect_sorted_rows(
        minhash.find_near_duplicates(create_documents_df(spark, texts), scheme=scheme)
    )
    assert actual == list(enumerate(expected))


def test_small_groups_send_each_text_for_verification_once(spark, monkeypatch):
    def spy_compare_in_tiles(rows, compare, schema, load):
        payload_columns = [
            name for name in rows.columns if name in ("text", "shingles")
        ]
        payload_counts.append(rows.dropna(how="all", subset=payload_columns).count())
        load_plans.append(get_executed_plan(rows.select("bucket", "probe", load)))
        return compare_in_tiles(rows, compare, schema, load)

    payload_counts, load_plans = [], []
    texts = [
        make_near_duplicate(generate_text(seed % 4, 200), seed, 1 + seed % 5)
        for seed in range(40)
    ]
    monkeypatch.setattr(minhash, "compare_in_tiles", spy_compare_in_tiles)
    minhash.find_near_duplicates(create_documents_df(spark, texts * 2))
    assert sum(payload_counts) == len(texts)
    assert not any("shingles" in plan for plan in load_plans)
