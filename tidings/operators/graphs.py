"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to the shared scratch folder, which keeps query plans small and limits
recomputation after an executor loss to one iteration. Skew from high-degree nodes is handled by
partial aggregation and by ``lookup_join``, which salts hot keys.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.scaling.joins import Salting, lookup_join
from tidings.scaling.scratch import Materialized, cached, materialize
from tidings.scaling.sizes import Sized

_ORDERED_PASSES = 3
# Frontiers of up to this many nodes use an IN filter that can be pushed down; larger ones use a join.
_NAMED_NODES = 256


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest, given its ``parent``.

    Roots have no row in ``edges`` and are omitted from the result, as are nodes whose ancestors form
    a cycle. Uses pointer jumping: each iteration advances every node to its ancestor's ancestor, so
    a chain of n edges takes about log2(n) iterations. If an iteration resolves no nodes, only cycles
    remain.
    """
    initial = edges.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS settled"
    )
    current = materialize(initial, "ancestors")
    resolved_batches = []
    while current.count:
        ancestors = Sized.union([current, *resolved_batches]).select(
            ancestor="node",
            next_ancestor="ancestor",
            next_depth="depth",
            next_settled="settled",
        )
        updated = lookup_join(
            current.where("NOT settled"), ancestors, ["ancestor"], "left"
        ).selectExpr(
            "node",
            "coalesce(next_ancestor, ancestor) AS ancestor",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_settled, true) AS settled",
        )
        resolved_batches.append(current.where("settled"))
        current = materialize(updated, "ancestors", settled=F.count_if("settled"))
        if current.measures["settled"] in (0, current.count):
            break
    resolved = Sized.union([current, *resolved_batches]).rows.where("settled")
    return resolved.select("node", F.col("ancestor").alias("root"), "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``(a, b)`` with its ``component``, a member node's ID.

    Uses randomised contraction: each iteration merges every node into whichever of itself and its
    neighbours has the lowest hash. Rehashing every iteration shrinks any graph, even a long chain, by
    an expected constant factor, so the iterations are logarithmic in number and progressively cheaper
    (Bögeholz, Brand and Todor, ICDE 2020). The first iterations order by node ID instead, which
    immediately collapses the star graphs that callers typically supply.
    """
    remaining = materialize(edges.select("a", "b"), "edges")
    mappings = []
    for iteration in count():
        partitions = remaining.partitions
        mappings.append(
            materialize(
                _find_min_neighbours(remaining.rows, iteration).coalesce(partitions),
                "merges",
            )
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining.rows, "a", mappings[-1]), "b", mappings[-1]
        )
        contracted = relabelled.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        previous = remaining
        remaining = materialize(contracted.distinct().coalesce(partitions), "edges")
        previous.discard()
        if not remaining.count:
            break

    def compose_mappings(acc: Materialized, mapping: Materialized) -> Materialized:
        return materialize(_relabel_nodes(mapping.rows, "component", acc), "components")

    return reduce(compose_mappings, reversed(mappings)).rows


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        priority = (
            F.lit(0)
            if iteration < _ORDERED_PASSES
            else F.xxhash64(node_col, F.lit(iteration))
        )
        return F.struct(priority.alias("lot"), F.col(node_col).alias("node"))

    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(
            F.min(F.least(build_sort_key("a"), build_sort_key("b")))["node"].alias(
                "component"
            )
        )
    )


def _relabel_nodes(rows: DataFrame, node_col: str, mapping: Materialized) -> DataFrame:
    """Replace each node in ``node_col`` with the node it was merged into, if any."""
    labels = mapping.select(**{node_col: "node"}, merged_into="component")
    joined = lookup_join(rows, labels, [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("merged_into", node_col)).select(
        *rows.columns
    )


def find_shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Run a breadth-first search from ``start`` over undirected edges ``(a, b, weight)``.

    Returns each reachable ``node`` with its distance in ``hops``, plus the ``weight`` and predecessor
    (``via``) of its highest-weight edge to the previous level. Ties go to the smallest predecessor.
    A neighbour of the frontier is always in the previous, current or next level, so checking the last
    two levels is enough to exclude visited nodes.

    Directed edges are stored sorted by source, so a small frontier reads only the Parquet pages that
    contain its edges. A large frontier needs a full scan, which also prunes its incoming edges.
    """

    def materialize_sorted(rows: DataFrame) -> DataFrame:
        return materialize(
            rows.repartitionByRange("via", "node").sortWithinPartitions("via"), "arcs"
        ).rows

    bidirectional_expr = (
        "inline(array(struct(a AS via, b AS node), struct(b AS via, a AS node)))"
    )
    adjacency = materialize(edges, "edges").rows.selectExpr(
        bidirectional_expr, "weight"
    )
    adjacency = materialize_sorted(adjacency.where(F.col("node") != start))
    frontier_edges = adjacency.where(F.col("via") == start)
    levels = []
    for hops in count(1):
        level = frontier_edges.groupBy("node").agg(
            F.lit(hops).alias("hops"),
            F.min_by("via", F.struct(-F.col("weight"), "via")).alias("via"),
            F.max("weight").alias("weight"),
        )
        for visited in levels[-2:]:
            level = level.join(visited.rows, "node", "left_anti")
        levels.append(materialize(level, "level"))
        frontier = levels[-1]
        if not frontier.count:
            reader = edges.sparkSession.read.schema(frontier.rows.schema)
            return reader.parquet(
                *[stored_level.folder.path for stored_level in levels]
            )
        if frontier.count <= _NAMED_NODES:
            nodes = [row["node"] for row in frontier.rows.take(frontier.count)]
            frontier_edges = adjacency.where(F.col("via").isin(nodes))
        else:
            # A broadcast anti join preserves the sort order; a shuffle join requires a re-sort.
            pruned = lookup_join(
                adjacency, frontier.select("node"), ["node"], "left_anti"
            )
            adjacency = (
                materialize(pruned, "arcs").rows
                if frontier.is_small
                else materialize_sorted(pruned)
            )
            frontier_edges = lookup_join(
                adjacency, frontier.select(via="node"), ["via"], "left_semi"
            )


def page_rank(
    nodes: DataFrame, edges: Sized, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over edges ``(source, target, weight)``.

    Runs a fixed number of ``iterations``. Scores start uniform and sum to 1. A dangling node
    distributes its score over all nodes. The score not propagated along edges is the same for every
    node, so it is tracked as a scalar and each iteration processes only the edges. The edges are
    partitioned and sorted once, and are not shuffled again.
    """
    num_nodes = max(nodes.count(), 1)
    out_weights = edges.rows.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    salting = Salting.of(edges.rows, ["source"])
    transitions = (
        salting.split(edges.rows)
        .join(salting.copy(out_weights), salting.keys)
        .withColumn("share", damping * F.col("weight") / F.col("outgoing"))
        .select(*salting.keys, "target", "share")
        .repartition(edges.partitions, *salting.keys)
        .sortWithinPartitions(*salting.keys)
    )

    base_score = 1 / num_nodes
    contribs = materialize(
        edges.rows.select("source", F.lit(0.0).alias("received")).limit(0), "scores"
    )
    with cached(transitions):
        for _ in range(iterations):
            score = base_score + F.coalesce("received", F.lit(0.0))
            next_contribs = (
                transitions.join(salting.copy(contribs.rows), salting.keys, "left")
                .groupBy("target")
                .agg(F.sum(score * F.col("share")))
                .toDF("source", "received")
            )
            previous, contribs = contribs, materialize(
                next_contribs, "scores", total=F.sum("received")
            )
            previous.discard()
            base_score = (1 - (contribs.measures["total"] or 0)) / num_nodes
    return nodes.join(
        contribs.rows.withColumnRenamed("source", "node"), "node", "left"
    ).select("node", (base_score + F.coalesce("received", F.lit(0.0))).alias("score"))
