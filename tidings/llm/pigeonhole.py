"""Hamming distance similarity search over 64-bit codes, using the generalised pigeonhole principle.

Split the bits into m parts and give each a threshold of at least -1, so that the thresholds sum to
``distance - m + 1``. Two codes within the distance are then within the threshold in some part. Any
such allocation finds every matching pair, so each code uses the one with the lowest estimated cost
(Qin, Wang, Xiao, Wang, Lin and Ishikawa, ICDE 2018).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.classes import EDGE_SCHEMA, UnionFind
from tidings.llm.tiles import compare_in_tiles, expand_ranges, tile_offsets
from tidings.llm.workers import Batches, map_batches, sum_batches

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

_HISTOGRAM_BITS = 16
_BLOCK_CODES = 4096
_ROW_BATCH_SIZE = 1 << 19


def find_hamming_edges(
    codes: DataFrame, count: int, distance: int, num_parts: int | None
) -> DataFrame:
    """Return edges ``(a, b)`` over the ``count`` distinct codes in ``id``. Two codes share a connected
    component exactly when a path joins them with at most ``distance`` differing bits per step.
    """
    groups = group_bits(
        _bit_moments(codes), num_parts or choose_part_count(count, distance)
    )
    plan = codes.sparkSession.sparkContext.broadcast(
        Plan.measure(codes, groups, distance)
    )

    def generate_entries(batches: Batches) -> Batches:
        for batch in batches:
            yield from plan.value.entries(batch["id"].to_numpy())

    rows = map_batches(codes, generate_entries, "bucket long, id long, probe boolean")
    load = F.lit(1 / _BLOCK_CODES)
    return compare_in_tiles(
        rows, lambda tiles: [_verify_candidates(tiles, distance)], EDGE_SCHEMA, load
    )


def to_bit_matrix(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of 64 bits, least significant first."""
    return np.unpackbits(codes.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def choose_part_count(count: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Wider parts yield fewer false positives but need more probes, so they pay off in a larger corpus.
    """

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        num_probes = sum(
            _hamming_ball_size(width, (distance + 1 + part) // num_parts - 1)
            for part in range(num_parts)
        )
        return num_probes * (PROBE_COST + count / 2**width)

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def group_bits(moments: np.ndarray, num_parts: int) -> list[list[int]]:
    """Greedily group the most correlated or anti-correlated bits into parts of near-equal width.

    Correlated bits cause bucket skew. Grouping them confines the skew to one part, which codes in a
    hot bucket can skip, instead of spreading it across all parts.
    """
    affinity = np.abs(moments) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for part in range(num_parts):
        group: list[int] = []
        for _ in range((BITS + part) // num_parts):
            scores = affinity[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds ``[code, part]``, given ``costs[code, part, threshold + 1]``.

    Uses dynamic programming over the parts, vectorised across codes. A threshold t uses t + 1 units
    of a budget of distance + 1.
    """
    num_codes, num_parts, num_levels = costs.shape
    min_costs = costs[:, 0].copy()
    choices = np.empty((num_parts, num_codes, num_levels), np.int64)
    choices[0] = np.arange(num_levels)
    for part in range(1, num_parts):
        for budget in reversed(range(num_levels)):
            options = costs[:, part, : budget + 1] + min_costs[:, budget::-1]
            choices[part, :, budget], min_costs[:, budget] = options.argmin(
                axis=1
            ), options.min(axis=1)
    units = np.empty((num_codes, num_parts), np.int64)
    remaining = np.full(num_codes, num_levels - 1)
    for part in reversed(range(num_parts)):
        units[:, part] = choices[part, np.arange(num_codes), remaining]
        remaining -= units[:, part]
    return units - 1


@dataclass(frozen=True)
class Plan:
    """The bit positions of each part and its cost table, indexed by ``[low bits, threshold + 1]``.

    Histograms use at most the low 16 bits of each value, so plan size is independent of corpus size.
    """

    groups: list[list[int]]
    costs: list[np.ndarray]

    @classmethod
    def measure(
        cls, codes: DataFrame, groups: list[list[int]], distance: int
    ) -> "Plan":
        num_bins = 1 << _HISTOGRAM_BITS

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            values = _part_values(batch["id"].to_numpy(), groups)
            return np.array(
                [np.bincount(value % num_bins, minlength=num_bins) for value in values]
            )

        counts = sum_batches(codes, compute_histograms, (len(groups), num_bins))
        return cls(
            groups,
            [
                _estimate_costs(*part, distance)
                for part in zip(counts, map(len, groups))
            ],
        )

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        values = _part_values(codes, self.groups)
        costs = [table[value % len(table)] for table, value in zip(self.costs, values)]
        return allocate_thresholds(np.stack(costs, axis=1))

    def entries(self, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield member rows for each code's own buckets and probe rows for those within its thresholds."""
        thresholds = self.thresholds(codes)
        for part, values in enumerate(_part_values(codes, self.groups)):
            yield self._entries(part, values, codes, probe=False)
            for threshold in range(thresholds[:, part].max() + 1):
                code_idx = np.flatnonzero(thresholds[:, part] == threshold)
                masks = _flip_masks(len(self.groups[part]), threshold)
                chunk_size = max(1, _ROW_BATCH_SIZE // len(masks))
                for start in range(0, len(code_idx), chunk_size):
                    chunk = code_idx[start : start + chunk_size]
                    probe_values = (values[chunk, None] ^ masks).ravel()
                    yield self._entries(
                        part, probe_values, codes[chunk].repeat(len(masks)), probe=True
                    )

    def _entries(
        self, part: int, values: np.ndarray, codes: np.ndarray, probe: bool
    ) -> pa.RecordBatch:
        buckets = values * len(self.groups) + part
        return pa.record_batch(
            {"bucket": buckets, "id": codes, "probe": np.full(len(codes), probe)}
        )


def _bit_moments(codes: DataFrame) -> np.ndarray:
    """Count agreements minus disagreements across all codes for each pair of bits."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        signs = to_bit_matrix(batch["id"].to_numpy()) * 2.0 - 1
        return signs.T @ signs

    return sum_batches(codes, compute_moments, (BITS, BITS))


def _part_values(codes: np.ndarray, groups: list[list[int]]) -> list[np.ndarray]:
    bits = to_bit_matrix(codes)
    return [bits[:, group] @ (1 << np.arange(len(group))) for group in groups]


def _estimate_costs(counts: np.ndarray, width: int, distance: int) -> np.ndarray:
    """Estimate candidate count plus probe cost, assuming bits outside the histogram are uniformly random."""
    histogram_bits = min(width, _HISTOGRAM_BITS)
    values = np.arange(1 << histogram_bits)
    remaining_bits = width - histogram_bits
    at_distance = np.zeros((distance + 1, len(values)))
    at_distance[0] = counts[values]
    for bit in range(histogram_bits):
        at_distance[1:] += at_distance[:-1, values ^ (1 << bit)]
    thresholds = range(-1, distance + 1)
    ball_sizes = [
        [_hamming_ball_size(remaining_bits, limit - used) for limit in thresholds]
        for used in range(distance + 1)
    ]
    num_probes = np.array([_hamming_ball_size(width, limit) for limit in thresholds])
    return (
        at_distance.T @ np.array(ball_sizes) / 2**remaining_bits
        + PROBE_COST * num_probes
    ).astype(np.float32)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, flipped) for flipped in range(radius + 1))


@cache
def _flip_masks(width: int, radius: int) -> np.ndarray:
    bits = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bits, size)
        ]
    )


def _verify_candidates(tiles: pa.Table, distance: int) -> pa.RecordBatch:
    """Compare each probe with the smaller members of its tile; larger members issue their own probes."""
    codes = tiles["id"].to_numpy()
    is_probe = tiles["probe"].to_numpy()
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(~is_probe)
    starts = tile_offsets(tiles)
    first_member = np.searchsorted(
        members, starts[np.searchsorted(starts, probes, "right") - 1]
    )
    lengths = np.searchsorted(members, probes) - first_member
    split_points = np.searchsorted(
        lengths.cumsum(), np.arange(0, lengths.sum(), _ROW_BATCH_SIZE)[1:]
    )
    union_find = UnionFind(codes)
    for chunk in np.split(np.arange(len(probes)), split_points):
        a = probes[chunk].repeat(lengths[chunk])
        b = members[expand_ranges(first_member[chunk], lengths[chunk])]
        is_match = np.bitwise_count((codes[a] ^ codes[b]).view(np.uint64)) <= distance
        union_find.link(a[is_match], b[is_match])
    return union_find.links()
