"""Byte-level BPE encoding and decoding using the vocabulary from a ``tokenizers`` JSON file."""

import json
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import sanitise_text
from tidings.llm.pretokens import PreTokenizer
from tidings.llm.workers import apply_batch_udf

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHE_ENTRIES = 1 << 19
MAX_CACHED_LENGTH = 64

_MERGED_SENTINEL = -1


class WorkerCache(dict):
    """Bounded cache of a function's results for short pre-tokens. When full, it evicts the newest
    half of its entries, because frequent pre-tokens tend to be inserted early."""

    def __init__(
        self, compute: Callable[[str], object], entries: int = MAX_CACHE_ENTRIES
    ):
        super().__init__()
        self._compute, self._entries = compute, entries

    def __missing__(self, pretoken: str):
        result = self._compute(pretoken)
        if len(pretoken) <= MAX_CACHED_LENGTH:
            if len(self) >= self._entries:
                for _ in range(self._entries // 2):
                    self.popitem()
            self[pretoken] = result
        return result


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the id-to-bytes and byte-to-id mappings, and the merge rules.

    ``merge_ranks[left][right]`` is a pair's 1-based rank, and ``merged_ids[rank]`` is its merged id.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    merge_ranks: list[dict[int, int]]
    merged_ids: list[int]
    special_ids: dict[str, int]
    splitter: PreTokenizer

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default from ``$TOKENIZER_DIR``. Executors need no access to it."""
        directory = (
            os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
            if directory is None
            else directory
        )
        with open(os.path.join(directory, filename), encoding="utf-8") as file:
            config = json.load(file)
        _check_supported(config)
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in special_ids.items()
        } | {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in ids.items()
            if token not in special_ids
        }
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        # The extra trailing dict is indexed by ``_MERGED_SENTINEL``, which never merges.
        merge_ranks = [{} for _ in range(len(tokens) + 1)]
        merged_ids = [_MERGED_SENTINEL]
        for rank, merge in enumerate(config["model"]["merges"], 1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merge_ranks[ids[left]][ids[right]] = rank
            merged_ids.append(ids[left + right])
        byte_ids = [ids[char] for char in alphabet]
        return cls(
            tokens,
            byte_ids,
            merge_ranks,
            merged_ids,
            special_ids,
            PreTokenizer(special_ids),
        )

    def shared(self, spark: SparkSession) -> Broadcast:
        """Return this vocabulary's broadcast variable, creating it once per application.

        A worker evicts every broadcast that its next task does not use. With separate broadcasts for
        encoding and decoding, it would lose its cache each time it switched between them.
        """
        sc = spark.sparkContext
        if sc.applicationId not in self._broadcasts:
            self._broadcasts[sc.applicationId] = sc.broadcast(self)
        return self._broadcasts[sc.applicationId]

    def encode_pretoken(self, pretoken: str) -> list[int]:
        """Encode a pre-token by merging adjacent pairs, lowest rank then leftmost, in O(n log n).

        The symbols form a doubly linked list, and candidate merges are kept in a heap. An entry is
        skipped as stale if its rank no longer matches that of the pair at its position.
        """
        if pretoken in self.special_ids:
            return [self.special_ids[pretoken]]
        merge_ranks = self.merge_ranks
        merged_ids = self.merged_ids
        byte_ids = self.byte_ids
        # The trailing sentinel never merges, and as index -1 it also precedes the first symbol.
        symbols = [byte_ids[byte] for byte in pretoken.encode()] + [_MERGED_SENTINEL]
        num_symbols = len(symbols)
        prev_index = list(range(-1, num_symbols))
        next_index = list(range(1, num_symbols))
        ranks = [merge_ranks[left].get(right) for left, right in pairwise(symbols)]
        # Pack rank and position into one integer, which compares much faster than a tuple.
        heap = [rank * num_symbols + left for left, rank in enumerate(ranks) if rank]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), num_symbols)
            if ranks[left] != rank:
                continue
            right, merged = next_index[left], merged_ids[rank]
            symbols[left], symbols[right], ranks[right] = merged, _MERGED_SENTINEL, None
            previous = prev_index[left]
            following = next_index[right]
            next_index[left], prev_index[following] = following, left
            ranks[previous] = left_rank = merge_ranks[symbols[previous]].get(merged)
            ranks[left] = right_rank = merge_ranks[merged].get(symbols[following])
            if left_rank:
                heappush(heap, left_rank * num_symbols + previous)
            if right_rank:
                heappush(heap, right_rank * num_symbols + left)
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]

    def encode(self, text: str) -> np.ndarray:
        encode_cached = self._packed_ids.__getitem__
        chunks = (
            b"".join(map(encode_cached, pretokens))
            for pretokens in self.splitter.split(text)
        )
        return np.frombuffer(b"".join(chunks), np.int32)

    def decode(self, ids: pa.ListArray) -> Iterator[str]:
        """Decode each list of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.values.fill_null(-1).to_numpy()
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.tokens)), flat_ids, len(self.tokens)
        )
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self._spellings.take(indices)
        )
        return (
            text.decode(errors="replace")
            for text in pc.binary_join(token_bytes, b"").to_pylist()
        )

    @cached_property
    def _packed_ids(self) -> WorkerCache:
        return WorkerCache(
            lambda pretoken: array("i", self.encode_pretoken(pretoken)).tobytes()
        )

    @cached_property
    def _broadcasts(self) -> dict[str, Broadcast]:
        return {}

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.binary())

    def __getstate__(self) -> dict:
        """Exclude process-local caches from the pickled state."""
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token ids of each row's full ``text``.

    The ids match the ``tokenizers`` library with no inserted tokens, truncation or padding. A special
    token in the text maps to its id, and null text gives an empty array. Rows are encoded
    independently, with no shuffle or deduplication. An existing ``ids`` column is replaced.
    """
    broadcast_vocab = vocabulary.shared(docs.sparkSession)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_vocab.value.encode, texts.to_pylist()), pa.list_(pa.int32())
        )

    return docs.withColumn(
        "ids", apply_batch_udf(encode_batch, "array<int>", sanitise_text("text"))
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ids to text, including special tokens. Null arrays and null ids decode as empty."""
    broadcast_vocab = vocabulary.shared(SparkSession.active())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(broadcast_vocab.value.decode(id_lists), pa.string())

    return apply_batch_udf(decode_batch, "string", F.coalesce(ids, F.array()))


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    chars = map(chr, range(0x100))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(any(map(token.get, token_options)) for token in config["added_tokens"])
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
