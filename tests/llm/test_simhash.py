import itertools
import random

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
from tests.support import NO_BROADCASTS, create_df, collect_sorted_rows, settings
from tidings.llm import pigeonhole, simhash, workers


def reference_simhash(text):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 4)]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def signed(code):
    return code - 2**64 if code >= 2**63 else code


def generate_clustered_fingerprints():
    """Generate random fingerprints, plus clusters with pairs above and below small Hamming thresholds."""
    rng = random.Random(5)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    bit_flips = (rng.sample(range(64), rng.randint(0, 6)) for _ in range(700))
    clustered = {
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    return sorted(clustered | {rng.getrandbits(64) for _ in range(200)})


def test_components_match_brute_force(spark):
    near_duplicates = [
        make_near_duplicate(generate_text(seed % 3, 600), seed, 1 + seed % 9)
        for seed in range(90)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        "a b c d e",
        generate_text(8, 70_000),
        *[generate_text(9)] * 20,
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    labels = brute_force_components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 4)
    actual = simhash.find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, texts), "fingerprint")
    )
    assert collect_sorted_rows(actual) == list(
        zip(range(len(texts)), map(signed, fingerprints), labels)
    )
    assert 10 < len(set(labels)) < len(set(fingerprints))


@pytest.mark.parametrize(("distance", "parts"), [(4, None), (4, 3), (2, 2), (6, 8)])
def test_tiling_and_small_batches_preserve_connectivity(
    spark, monkeypatch, distance, parts
):
    fingerprints = generate_clustered_fingerprints()
    df = create_df(
        spark, "id long", [(signed(fingerprint),) for fingerprint in fingerprints]
    )
    monkeypatch.setattr(pigeonhole, "_BLOCK_CODES", 16)
    with settings(spark, {workers.BATCH_BYTES_CONF: "4000"}):
        edges = collect_sorted_rows(
            pigeonhole.find_hamming_edges(df, len(fingerprints), distance, parts)
        )
    edges = {frozenset((a % 2**64, b % 2**64)) for a, b in edges}
    assert brute_force_components(
        fingerprints, lambda a, b: {a, b} in edges
    ) == brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(50, 3, 6)).cumsum(axis=2)
    allocations = [
        units for units in itertools.product(range(6), repeat=3) if sum(units) == 5
    ]
    for cost, thresholds in zip(costs, pigeonhole.allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            allocations, key=lambda units: cost[range(3), units].sum()
        )


def test_groups_correlated_bits_and_skips_the_skewed_part(spark):
    rng = random.Random(1)
    correlated_bits = list(range(1, 64, 4))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = np.array(
        [
            signed(rng.getrandbits(64) & ~mask | rng.choice([0, mask]))
            for _ in range(9000)
        ]
    )
    signs = pigeonhole.to_bit_matrix(fingerprints) * 2.0 - 1
    groups = pigeonhole.group_bits(signs.T @ signs, 4)
    assert sorted(groups[0]) == correlated_bits
    df = create_df(
        spark, "id long", [(fingerprint,) for fingerprint in fingerprints.tolist()]
    )
    thresholds = pigeonhole.Plan.measure(df, groups, 4).thresholds(fingerprints)
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 1).all()


def test_part_count_decreases_with_corpus_size():
    assert [pigeonhole.choose_part_count(10**power, 4) for power in (3, 9, 12)] == [
        4,
        3,
        2,
    ]


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (2, generate_text(1)),
        (2, generate_text(1)),
        (8, None),
        (9, ""),
        (None, generate_text(2)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "stays")
    with settings(spark, NO_BROADCASTS):
        deduplicated = simhash.deduplicate(docs)
        assert collect_sorted_rows(deduplicated, "doc_id", "stays") == [
            (None, "extra"),
            (2, "extra"),
            (8, "extra"),
        ]
    assert deduplicated.columns == docs.columns


def test_empty_input_returns_no_components(spark):
    assert (
        collect_sorted_rows(
            simhash.find_near_duplicates(create_documents_df(spark, []))
        )
        == []
    )
