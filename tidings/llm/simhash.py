"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Null texts and texts with no words have a fingerprint of zero and are matched like any other.
Long texts are hashed in chunks, without truncation. See ``shingles`` for how words are split.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.classes import assign_class_ids
from tidings.llm.frames import ROW, pack, unpack, sanitise_text
from tidings.llm.pigeonhole import BITS, to_bit_matrix, find_hamming_edges
from tidings.llm.shingles import shingle_hashes
from tidings.llm.workers import apply_batch_udf
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a long, with each bit set if it is set in over half the shingle hashes."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bit_vectors = [
            _compute_simhash_bits(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(np.packbits(bit_vectors, bitorder="little").view("<i8"))

    return apply_batch_udf(
        fingerprint_batch, "long", sanitise_text(text).cast("binary")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    num_parts: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest connected id).

    All fingerprints within a Hamming distance of ``max_distance`` are connected; the search is exact.
    ``num_parts``, the number of index parts, only affects performance and by default is derived from
    the corpus size. Identical fingerprints are searched once. Duplicate rows are preserved, null ids
    never identify a component, and empty input returns no rows. Only ``doc_id`` and ``text`` are
    read.
    """
    if (
        shingle_words < 1
        or not 0 <= max_distance < BITS
        or not 2 <= (num_parts or 2) <= BITS
    ):
        raise ValueError(
            "need a word per shingle, a distance from 0 to 63, and 2 to 64 parts"
        )
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("node")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = fingerprints.rows.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        distinct_fingerprints.coalesce(fingerprints.partitions), "distinct"
    )
    edges = find_hamming_edges(
        nodes.select(id="node").rows, nodes.count, max_distance, num_parts
    )
    labelled = lookup_join(
        fingerprints.rows, assign_class_ids(nodes.rows, edges, "node"), ["node"], "left"
    )
    return labelled.selectExpr(
        "doc_id", "node AS fingerprint", "coalesce(class_id, doc_id) AS component_id"
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document in each ``find_near_duplicates`` component, with all its columns.

    Rows that share an id are treated as one document, represented by the row whose text sorts first.
    Rows with a null id cannot be distinguished, so all of them are kept.
    """
    decisions = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS stays"),
            F.count("*").alias("rows"),
        )
        .where("NOT stays OR rows > 1")
    )
    decisions = materialize(
        decisions.drop("rows"), "verdicts", repeated=F.count_if("stays")
    )
    flagged = lookup_join(
        pack(docs, doc_id=F.col("doc_id")), decisions, ["doc_id"], "left"
    )
    deduped = flagged.where("stays IS NULL").select(ROW)
    if decisions.measures["repeated"]:
        first_row = F.min_by(ROW, sanitise_text(f"{ROW}.text")).alias(ROW)
        deduped = deduped.union(
            flagged.where("stays").groupBy("doc_id").agg(first_row).select(ROW)
        )
    return unpack(deduped)


def _compute_simhash_bits(text: bytes, width: int) -> np.ndarray:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for hashes in shingle_hashes(text, width):
        bit_counts += to_bit_matrix(hashes).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles
