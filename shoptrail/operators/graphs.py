"""Iterative graph algorithms over an edge table. Intermediate state is checkpointed to the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.operators.joins import lookup_join, tiled_join
from shoptrail.workspace import IterationState, materialize

# Square a transition matrix while that takes at most this many multiplications per core, or as many as a few iterations.
_PRODUCTS_PER_CORE = 500_000
# Nodes with a higher out-degree than this have their edges split across multiple tasks.
_EDGES_PER_TILE = 10_000
_ITERATIONS_PER_SAVE = 7


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``source``, ``target``) with its ``component``'s minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain of n nodes takes about log(n) iterations.
    """
    state = IterationState(edges.sparkSession)
    links = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("parent"),
    )
    changed = True
    while changed:
        links, changed = state.save(_small_star(_large_star(links)), bool_or("moved"))
    roots = links.select(col("parent").alias("node"), "parent").distinct()
    return (
        links.select("node", "parent")
        .unionByName(roots)
        .withColumnRenamed("parent", "component")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_parents = links.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return lookup_join(links, min_parents, "parent", "left").select(
        "node",
        coalesce("least", "parent").alias("parent"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("least"))
    is_min_parent = col("parent") == col("least")
    return (
        lookup_join(links, min_parents, "node")
        .select(
            when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
            col("least").alias("parent"),
            (col("moved") | ~is_min_parent).alias("moved"),
        )
        .groupBy("node", "parent")
        .agg(bool_or("moved").alias("moved"))
    )


def detect_communities(edges: DataFrame, passes: int) -> DataFrame:
    """Assign each ``node`` a ``community`` by label propagation on symmetric edges (``source``, ``target``, ``weight``).

    In each pass a node adopts the label with the highest weight among its neighbours (Raghavan, Albert and Kumara,
    2007). To prevent oscillation, its own label gets its maximum edge weight and ties go to the smallest label.
    """
    self_loops = (
        edges.groupBy("source")
        .agg(F.max("weight").alias("weight"))
        .withColumn("target", col("source"))
    )
    votes = materialize(edges.unionByName(self_loops))
    state = IterationState(edges.sparkSession)
    labels = self_loops.select("source", "target").toDF("node", "community")
    for _ in range(passes):
        label_scores = lookup_join(
            votes, labels.toDF("target", "community"), "target"
        ).groupBy("source", "community")
        # Floating-point sums vary slightly between runs, so round them to keep tie-breaking deterministic.
        label_scores = label_scores.agg((-F.round(F.sum("weight"), 9)).alias("deficit"))
        best_labels = label_scores.groupBy("source").agg(
            F.min(struct("deficit", "community")).community
        )
        labels, _ = state.save(best_labels.toDF("node", "community"))
    return labels


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` in the edges (``source``, ``target``, ``weight``).

    Dangling nodes all distribute their score uniformly, so they are collapsed into one null node linked to every node
    (Ipsen and Selee, "PageRank Computation, with Special Attention to Dangling Nodes", 2007). An iteration
    then needs no global sum. It shuffles only scores, and several iterations reuse one shuffle of the edges.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    links = materialize(_collapse_dangling_nodes(materialize(edges)))
    state = IterationState(edges.sparkSession)
    source, share = col("source"), col("share")
    target_cols = [
        when(col("target_sends"), col("target")).alias("node"),
        col("target_tiles").alias("tiles"),
    ]
    contribution = share * (
        damping * col("score") + when(source.isNull(), 1 - damping).otherwise(0)
    )
    node_tile = explode(sequence(lit(0), col("tiles") - 1)).alias("node_tile")
    join_condition = [source.eqNullSafe(col("node")), col("tile") == col("node_tile")]

    scores = (
        links.filter(source.isNull())
        .groupBy(*target_cols)
        .agg(F.sum(share).alias("score"))
    )
    for remaining in reversed(range(iterations)):
        scored_links = links.join(
            scores.select("node", "score", node_tile), join_condition
        )
        scores = scored_links.groupBy(*(target_cols if remaining else ["target"])).agg(
            F.sum(contribution).alias("score")
        )
        if remaining % _ITERATIONS_PER_SAVE == 1:
            scores, _ = state.save(scores, F.sum("score"))
    return scores.filter(col("target").isNotNull()).withColumnRenamed("target", "node")


def _collapse_dangling_nodes(edges: DataFrame) -> DataFrame:
    """Return the input edges plus the null node's edges, each with its ``share``, ``tile`` and target metadata."""
    endpoints = edges.select("source", "weight").union(
        edges.select("target", lit(None))
    )
    nodes = materialize(
        endpoints.groupBy("source").agg(
            F.sum("weight").alias("total"), count("weight").alias("degree")
        )
    )
    node_count = lit(max(nodes.count(), 1))
    null_node_edges = nodes.select(
        col("source").alias("target"),
        lit(1).alias("weight"),
        node_count.alias("total"),
        node_count.alias("degree"),
    )
    # The null node's edges also handle teleportation. A zero-weight self-loop retains it if it has no incoming edges.
    self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        lit(0.0).alias("share"),
        lit(0).alias("tile"),
        ceil(node_count / _EDGES_PER_TILE).alias("target_tiles"),
    )
    has_out_edges = col("degree") > 0
    num_tiles = ceil(
        when(has_out_edges, col("degree")).otherwise(node_count) / _EDGES_PER_TILE
    )
    links = (
        lookup_join(edges, nodes, "source")
        .unionByName(null_node_edges, allowMissingColumns=True)
        .select(
            "source",
            "target",
            col("weight") / col("total"),
            pmod(xxhash64("target"), num_tiles),
        )
        .toDF("source", "target", "share", "tile")
    )
    targets = nodes.select("source", has_out_edges, num_tiles).toDF(
        "target", "target_sends", "target_tiles"
    )
    return lookup_join(links, targets, "target").unionByName(
        self_loop, allowMissingColumns=True
    )


def absorption_probabilities(
    states: DataFrame, transitions: DataFrame, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the probability (``chance``) that each ``node`` of an absorbing Markov chain reaches the goal.

    ``states`` holds each node's one-step goal probability (``direct``), and ``transitions`` the probability (``share``)
    of moving from ``source`` to ``target``. The remainder ends in failure. Absorption must be possible from every node.

    Squaring the matrix doubles the steps it covers but makes it denser, so it is squared only while that is cheap. It
    is then applied until no node's unabsorbed probability, which bounds its error, exceeds ``tolerance``.
    """
    state = IterationState(states.sparkSession)
    budget = _PRODUCTS_PER_CORE * states.sparkSession.sparkContext.defaultParallelism
    matrix, num_entries = state.save(_remove_self_loops(states, transitions))
    while num_entries:
        squaring_cost, residual = _squaring_cost_and_residual(matrix)
        if residual <= tolerance or squaring_cost > max(
            budget, _ITERATIONS_PER_SAVE * num_entries
        ):
            break
        matrix, num_entries = state.save(_square_matrix(matrix))
    return _iterate_probabilities(matrix, tolerance)


def _remove_self_loops(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Drop self-loops and renormalize, preserving absorption probabilities. A null ``target`` denotes the goal."""
    is_self_loop = col("source") == col("target")
    self_loops = transitions.filter(is_self_loop).select(
        "source", col("share").alias("stays")
    )
    goal_transitions = states.select("node", lit(None), "direct")
    entries = (
        transitions.filter(~is_self_loop)
        .select("source", "target", "share")
        .union(goal_transitions)
    )
    normalized_share = (col("share") / (1 - zeroifnull("stays"))).alias("share")
    return lookup_join(entries, self_loops, "source", "left").select(
        "source", "target", normalized_share
    )


def _squaring_cost_and_residual(matrix: DataFrame) -> tuple[int, float]:
    """Return the multiplication count to square the matrix, and the maximum unabsorbed probability after applying it."""
    outgoing = matrix.groupBy("source").agg(
        count("*").alias("ways_out"),
        _sum_transition_probability(goal=False).alias("open"),
    )
    incoming = matrix.groupBy(col("target").alias("source")).agg(
        count("*").alias("ways_in")
    )
    squaring_cost = F.sum(col("ways_out") * zeroifnull("ways_in"))
    return (
        outgoing.join(incoming, "source", "left")
        .agg(squaring_cost, F.max("open"))
        .first()
    )


def _square_matrix(matrix: DataFrame) -> DataFrame:
    first_hop = matrix.filter(col("target").isNotNull()).toDF(
        "source", "via", "first_share"
    )
    in_degrees = first_hop.groupBy("via").agg(count("*").alias("size"))
    first_hop, second_hop = (
        lookup_join(side, in_degrees, "via")
        for side in (first_hop, matrix.toDF("via", "target", "share"))
    )
    paths = tiled_join(first_hop, second_hop, "via", size="size", split_by="source")
    two_hop_entries = paths.select(
        "source", "target", col("first_share") * col("share")
    )
    goal_entries = matrix.filter(col("target").isNull())
    return (
        goal_entries.union(two_hop_entries)
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )


def _sum_transition_probability(goal: bool) -> Column:
    return F.sum(when(col("target").isNull() == goal, col("share")).otherwise(0))


def _iterate_probabilities(matrix: DataFrame, tolerance: float) -> DataFrame:
    """Apply the matrix repeatedly until ``open``, the unabsorbed probability, is within ``tolerance``."""
    state = IterationState(matrix.sparkSession)
    prob_cols = ("chance", "open")
    initial = (
        matrix.groupBy("source")
        .agg(
            _sum_transition_probability(goal=True),
            _sum_transition_probability(goal=False),
        )
        .toDF("node", *prob_cols)
    )
    goal_entries = (
        matrix.filter(col("target").isNull())
        .select("source", "share", lit(0.0))
        .toDF("node", *prob_cols)
    )
    estimates, error = state.save(initial, F.max("open"))
    while error and error > tolerance:
        for _ in range(_ITERATIONS_PER_SAVE):
            propagated = lookup_join(
                matrix, estimates.withColumnRenamed("node", "target"), "target"
            ).select(
                col("source").alias("node"),
                *[(col("share") * col(name)).alias(name) for name in prob_cols],
            )
            estimates = (
                goal_entries.unionByName(propagated)
                .groupBy("node")
                .agg(*[F.sum(name).alias(name) for name in prob_cols])
            )
        estimates, error = state.save(estimates, F.max("open"))
    return estimates.drop("open")
