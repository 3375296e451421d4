"""Exact token counts without materializing tokens, using a two-tier lookup in each map task.

The first tier is a broadcast hash table of token counts for the corpus's frequent pre-tokens.
Other pre-tokens are encoded on demand and cached per worker. Texts are never exploded or shuffled
by pre-token, and the counts do not depend on the contents of the table.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidings.llm.bpe import Vocabulary, WorkerCache
from tidings.llm.frames import sanitise_text
from tidings.llm.pretokens import PreTokenizer
from tidings.llm.workers import Batches, apply_batch_udf, map_batches
from tidings.scaling.sizes import split_count

TABLE_ENTRIES = 1 << 17

_KEY_BYTES = 15
_PRETOKEN_BATCH_SIZE = 1 << 17
_SUMMARIES_PER_MERGE = 16
_SUMMARY_SCHEMA = "pretokens array<string>, counts array<long>"
# Odd multipliers that mix both halves of a key into the high bits of their sum.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class TokenCountTable:
    """Open-addressing hash table with linear probing, a load factor of at most 0.5 and 17-byte slots.

    Each key stores the pre-token itself (up to 15 bytes) and its length, so there are no false hits.
    """

    def __init__(self, pretokens: Sequence[str], vocabulary: Vocabulary):
        self._bits = max(2 * len(pretokens) - 1, 1).bit_length()
        self._keys = np.zeros((1 << self._bits, 2), np.uint64)
        self._lengths = np.zeros(1 << self._bits, np.uint8)
        indices, keys = _pack_keys(pa.array(pretokens, pa.string()))
        for index, key, slot in zip(indices, keys, self._home(keys).tolist()):
            while self._lengths[slot]:
                slot = (slot + 1) % len(self._lengths)
            self._keys[slot] = key
            self._lengths[slot] = len(vocabulary.encode_pretoken(pretokens[index]))

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        counts = np.zeros(len(pretokens), np.int64)
        pending, keys = _pack_keys(pretokens)
        slots = self._home(keys)
        while len(pending):
            hit = (self._keys[slots] == keys).all(axis=1)
            counts[pending[hit]] = self._lengths[slots[hit]]
            collision = ~hit & (self._lengths[slots] > 0)
            pending = pending[collision]
            keys = keys[collision]
            slots = (slots[collision] + 1) % len(self._lengths)
        return counts

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = ((keys ^ (keys >> np.uint64(29))) * _HASH_MULTIPLIERS).sum(axis=1)
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, table: TokenCountTable | None = None
) -> DataFrame:
    """Add an ``n_tokens`` column with the number of ids that ``bpe.encode`` produces for ``text``.

    If ``table`` is omitted, it is built in an extra pass; reusing a table from a similar corpus
    avoids this. Null or empty texts have 0 tokens, long texts are not truncated, duplicate rows are
    preserved, and an existing ``n_tokens`` column is overwritten.
    """
    if table is None:
        table = TokenCountTable(
            find_frequent_pretokens(docs, vocabulary.splitter), vocabulary
        )
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        _TieredTokenCounter(vocabulary, table)
    )
    counts = apply_batch_udf(
        lambda texts: broadcast_counter.value.count(texts),
        "long",
        sanitise_text("text"),
    )
    return docs.withColumn("n_tokens", counts)


def find_frequent_pretokens(
    docs: DataFrame, pretokenizer: PreTokenizer, entries: int = TABLE_ENTRIES
) -> list[str]:
    """Return the approximate top ``entries`` short pre-tokens in the corpus, most frequent first.

    Each task emits a bounded-size summary as a single row. Summaries are merged by tree reduction,
    so neither a task nor the driver ever holds more than a few.
    """

    def summarise_partition(batches: Batches) -> Batches:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                for pretokens in pretokenizer.split(text):
                    counts.update(pretokens)
                    if len(counts) > 4 * entries:
                        counts = _top_short_pretokens(counts, entries)
        yield _build_summary_batch(counts, entries)

    def merge_summaries(batches: Batches) -> Batches:
        counts: Counter[str] = Counter()
        for batch in batches:
            for pretokens, frequencies in zip(*batch.columns):
                counts.update(
                    dict(zip(pretokens.as_py(), frequencies.values.to_numpy().tolist()))
                )
                if len(counts) > 4 * entries:
                    counts = _top_short_pretokens(counts, entries)
        yield _build_summary_batch(counts, entries)

    texts = docs.select(sanitise_text("text").alias("text"))
    summaries = map_batches(texts, summarise_partition, _SUMMARY_SCHEMA)
    num_partitions = split_count(texts)
    while num_partitions > 1:
        num_partitions = -(-num_partitions // _SUMMARIES_PER_MERGE)
        summaries = map_batches(
            summaries.repartition(num_partitions), merge_summaries, _SUMMARY_SCHEMA
        )
    return pc.list_flatten(summaries.toArrow()["pretokens"]).to_pylist()


@dataclass(frozen=True)
class _TieredTokenCounter:
    vocabulary: Vocabulary
    table: TokenCountTable

    def count(self, texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        for pretokens, row_indices, offsets in self._portions(texts):
            encoded = pa.array(pretokens, pa.string()).dictionary_encode()
            counts = self.table.get(encoded.dictionary)
            miss_indices = np.flatnonzero(counts == 0)
            missing_pretokens = encoded.dictionary.take(miss_indices).to_numpy(
                zero_copy_only=False
            )
            counts[miss_indices] = [
                self._cache[pretoken] for pretoken in missing_pretokens
            ]
            np.add.at(
                totals,
                row_indices,
                np.add.reduceat(counts[encoded.indices.to_numpy()], offsets),
            )
        return pa.array(totals)

    def _portions(
        self, texts: pa.Array
    ) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Yield batches of pre-tokens to look up, with each chunk's row index and start offset."""
        pretokens, row_indices, offsets = [], [], []
        for row_index, text in enumerate(texts.to_pylist()):
            for chunk in self.vocabulary.splitter.split(text):
                row_indices.append(row_index)
                offsets.append(len(pretokens))
                pretokens += chunk
                if len(pretokens) >= _PRETOKEN_BATCH_SIZE:
                    yield pretokens, row_indices, offsets
                    pretokens, row_indices, offsets = [], [], []
        if pretokens:
            yield pretokens, row_indices, offsets

    @cached_property
    def _cache(self) -> WorkerCache:
        return WorkerCache(
            lambda pretoken: len(self.vocabulary.encode_pretoken(pretoken))
        )


def _pack_keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pre-tokens short enough for the table, and their keys as uint64 pairs."""
    sizes = pc.binary_length(pretokens).to_numpy()
    indices = np.flatnonzero(sizes <= _KEY_BYTES)
    sizes = sizes[indices]
    keys = np.zeros((len(indices), _KEY_BYTES + 1), np.uint8)
    content = np.frombuffer(
        pretokens.take(indices).buffers()[2] or b"", np.uint8, sizes.sum()
    )
    keys[np.arange(_KEY_BYTES + 1) < sizes[:, None]] = content
    keys[:, _KEY_BYTES] = sizes
    return indices, keys.view(np.uint64)


def _top_short_pretokens(counts: Counter[str], entries: int) -> Counter[str]:
    short_pretokens = [
        pretoken for pretoken in counts if len(pretoken.encode()) <= _KEY_BYTES
    ]
    short_pretokens.sort(key=counts.__getitem__, reverse=True)
    return Counter(
        {pretoken: counts[pretoken] for pretoken in short_pretokens[:entries]}
    )


def _build_summary_batch(counts: Counter[str], entries: int) -> pa.RecordBatch:
    top_counts = _top_short_pretokens(counts, entries)
    pretokens = pa.array([list(top_counts)], pa.list_(pa.string()))
    frequencies = pa.array([list(top_counts.values())], pa.list_(pa.int64()))
    return pa.record_batch({"pretokens": pretokens, "counts": frequencies})
