"""Interleave sources according to target weights using proportionate-fair scheduling.

The mix is a sequence of slots, each holding one block from one source. For a source with share w,
block k (zero-based) is released at slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot
takes the released block with the earliest deadline. After any t slots, each source's block count
differs from w * t by less than one (Baruah, Cohen, Plaxton and Varvel, 1996).
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.frames import pack, unpack
from tidings.llm.offsets import with_offsets
from tidings.scaling.joins import lookup_join
from tidings.scaling.scratch import materialize

# The schedule's period, in slots, is the sum of the weights reduced to their smallest integer ratio.
# Only one period is computed and broadcast, regardless of corpus size.
MAX_PERIOD = 1 << 20
WEIGHT_RESOLUTION = 1 << 14

Weights = Mapping[str | None, int | float | Fraction]


def mix(
    docs: DataFrame,
    weights: Weights,
    total: int,
    block_size: int = 1,
    size: Column | None = None,
    repeat: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Build a mix of ``total`` units, sampling each ``source`` in proportion to ``weights``.

    A unit is a document, or whatever ``size`` measures, such as tokens. Each source's documents are
    ordered by a hash of ``doc_id`` and ``seed``, concatenated and split into blocks of ``block_size``
    units. A document is sampled if it starts in a scheduled block, and is never truncated. An
    exhausted source restarts, or leaves its remaining slots empty if ``repeat=False``.

    Returns one row each time a document is sampled, with all input columns plus its ``epoch``, its
    ``block`` within the source, that block's ``slot`` and its starting ``position`` in units. All four
    are zero-based, and an unsampled document gets a single row where they are null. These columns and
    the source's ``target_weight`` overwrite existing columns with the same names. Sort by
    ``position`` to read the mix in order.

    Null is a valid source, and sources without a weight are not sampled. Duplicate rows and ids are
    treated as separate documents. Sizes that are null or less than 1 count as 1. Text is not read,
    and empty input gives an empty result.
    """
    if block_size < 1 or total < 0:
        raise ValueError("block_size must be positive, and total must not be negative")
    shares = to_integer_shares(weights)
    period = max(sum(shares.values()), 1)
    schedule, quotas = _build_schedule(
        docs.sparkSession, shares, -(-total // block_size)
    )
    packed = pack(
        docs,
        source=F.struct(F.col("source").cast("string").alias("name")),
        lot=F.xxhash64("doc_id", F.lit(seed)),
        size=_units(size),
    )
    docs_with_offsets = with_offsets(packed, ["lot"], "size", ["source"])
    source_lengths = docs_with_offsets.groupBy("source").agg(
        F.sum("size").alias("length")
    )
    sources = materialize(source_lengths.join(F.broadcast(quotas), "source"), "sources")

    unit_quota = (
        f"blocks * {block_size}" if repeat else f"least(blocks * {block_size}, length)"
    )
    epochs_expr = f"if(offset < {unit_quota}, sequence(0, ({unit_quota} - 1 - offset) DIV length), NULL)"
    scheduled_docs = (
        lookup_join(docs_with_offsets, sources, ["source"], "left")
        .withColumn("epoch", F.explode_outer(F.expr(epochs_expr)))
        .withColumn("start", F.expr("epoch * length + offset"))
        .withColumn("block", F.expr(f"start DIV {block_size}"))
        .withColumn("turn", F.expr("first_turn + block % share"))
        .join(F.broadcast(schedule), "turn", "left")
        .withColumn("slot", F.expr(f"(block DIV share) * {period} + slot_in_period"))
    )
    position = F.col("slot") * block_size + F.col("start") % block_size
    weight = F.coalesce(F.col("share") / period, F.lit(0.0))
    return unpack(
        scheduled_docs,
        "epoch",
        "block",
        "slot",
        position=position,
        target_weight=weight,
    )


def source_sizes(docs: DataFrame, size: Column | None = None) -> dict[str | None, int]:
    """Return total units per source, for deriving weights. Raise if there are too many sources to mix."""
    sizes = docs.groupBy(F.col("source").cast("string")).agg(F.sum(_units(size)))
    names, totals = sizes.limit(MAX_PERIOD + 1).toArrow().columns
    if len(names) > MAX_PERIOD:
        raise ValueError(f"more than {MAX_PERIOD} sources; group them before mixing")
    return dict(zip(names.to_pylist(), totals.to_pylist()))


def quantise_weights(
    weights: Weights, steps: int = WEIGHT_RESOLUTION
) -> dict[str | None, int]:
    """Scale nonzero ``weights`` to integers summing to about ``steps``, rounding up so none is lost."""
    total = sum(weights.values())
    return {
        name: math.ceil(steps * weight / total)
        for name, weight in weights.items()
        if weight
    }


def amounts_to_weights(
    amounts: Mapping[str | None, int],
) -> tuple[dict[str | None, int], int]:
    """Return the weights and total that sample the given units per source with a block size of 1.

    If the amounts sum to more than ``WEIGHT_RESOLUTION``, each is rounded up to a multiple of
    ``ceil(sum / WEIGHT_RESOLUTION)``.
    """
    step = max(-(-sum(amounts.values()) // WEIGHT_RESOLUTION), 1)
    weights = {name: -(-amount // step) for name, amount in amounts.items()}
    return weights, step * sum(weights.values())


def to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Reduce the positive weights to their smallest exact integer ratio, ordered by source name."""
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight
    }
    if any(weight < 0 for weight in exact_weights.values()):
        raise ValueError("weights must not be negative")
    common_divisor = Fraction(
        math.gcd(*(weight.numerator for weight in exact_weights.values())),
        math.lcm(*(weight.denominator for weight in exact_weights.values())),
    )
    names = sorted(exact_weights, key=lambda name: (name is None, name))
    shares = {name: int(exact_weights[name] / common_divisor) for name in names}
    if sum(shares.values()) > MAX_PERIOD:
        raise ValueError(
            "the weights are too finely graded; pass them through rounded_weights"
        )
    return shares


def earliest_deadline_first(shares: Sequence[int]) -> np.ndarray:
    """Return the source index for each slot in one period. Ties go to the lowest index."""
    period = sum(shares)
    waiting = [(0, source, 0) for source in range(len(shares))]
    released: list[tuple[int, int, int]] = []
    order = np.empty(period, np.int64)
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, block = heapq.heappop(waiting)
            deadline = -(-(block + 1) * period // shares[source])
            heapq.heappush(released, (deadline, source, block))
        _, source, block = heapq.heappop(released)
        order[slot] = source
        heapq.heappush(
            waiting, ((block + 1) * period // shares[source], source, block + 1)
        )
    return order


def _units(size: Column | None) -> Column:
    return (F.lit(1) if size is None else F.greatest(size, F.lit(1))).cast("long")


def _build_schedule(
    spark: SparkSession, shares: Mapping[str | None, int], num_slots: int
) -> tuple[DataFrame, DataFrame]:
    """Build one period's turn-to-slot lookup, in source order, and per-source quotas for ``num_slots``."""
    order = earliest_deadline_first(list(shares.values()))
    share = np.array(list(shares.values()), np.int64)
    full_periods, remainder = divmod(num_slots, max(len(order), 1))
    schedule = {
        "turn": np.arange(len(order)),
        "slot_in_period": np.argsort(order, kind="stable"),
    }
    quotas = {
        "source": pa.StructArray.from_arrays(
            [pa.array(list(shares), pa.string())], ["name"]
        ),
        "share": share,
        "first_turn": share.cumsum() - share,
        "blocks": full_periods * share
        + np.bincount(order[:remainder], minlength=len(share)),
    }
    return spark.createDataFrame(pa.table(schedule)), spark.createDataFrame(
        pa.table(quotas)
    )
