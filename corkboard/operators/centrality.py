"""PageRank on the item co-occurrence graph, where each shared basket adds 1 to an edge's weight.

The iteration tracks each node's ``share``: its score divided by its weighted degree. Short baskets
become ordinary weighted edges. A long basket becomes one virtual relay node that averages its
items' shares and propagates the result back, which is equivalent to connecting all its pairs.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.baskets import Baskets
from corkboard.operators.cooccurrence import count_neighbours, count_short_basket_pairs
from corkboard.operators.joins import join_skewed
from corkboard.workspace import discard, materialize

# A node's state is three numbers, so this limit caps the total broadcast size at about 100 MB.
BROADCAST_NODES = 2_000_000
_STEPS_PER_CHECK = 5


def rank_items(
    baskets: Baskets,
    damping: float = 0.85,
    tolerance: float = 0.01,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Compute PageRank, returning one (item, neighbours, score) row per item with a neighbour.

    Iterates until the residual guarantees that every score's relative error is within
    ``tolerance``. At most ``broadcast_nodes`` node states are broadcast across all iterations;
    later iterations fall back to a shuffle join.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    pairs = materialize(count_short_basket_pairs(baskets))
    pairs = pairs.union(pairs.select("b", "a", "shared"))
    links = _build_weighted_edges(pairs, baskets.distinct_long, damping)
    nodes = materialize(
        links.groupBy(F.col("target").alias("node"))
        .agg(*(F.sum(name).alias(name) for name in ("weight", "pull", "mass")))
        .withColumn("id", F.monotonically_increasing_id())
    )
    is_item = ~F.col("node.is_relay")
    node_count, item_count, total_weight = nodes.agg(
        F.count("*"), F.count_if(is_item), F.sum(F.when(is_item, F.col("weight")))
    ).first()
    teleport = F.when(is_item, (1 - damping) / max(item_count, 1)).otherwise(0) / F.col(
        "mass"
    )
    terms = materialize(_build_update_terms(links, nodes.withColumn("base", teleport)))

    momenta = _chebyshev_momenta(
        damping if baskets.long is None else math.sqrt(damping)
    )
    min_share = damping / (total_weight or 1)
    state = nodes.select("id", (teleport + min_share).alias("share"))
    state = state.withColumns({"previous": F.col("share"), "estimate": F.col("share")})
    converged, stale_states = item_count == 0, []
    cumulative_states = 0
    while not converged:
        for _ in range(_STEPS_PER_CHECK):
            cumulative_states += node_count
            state = _run_iteration(
                terms, state, next(momenta), cumulative_states <= broadcast_nodes
            )
        state = materialize(state)
        discard(*stale_states)
        stale_states = [state]
        converged, min_share = _check_convergence(state, min_share, tolerance)

    score = F.col("estimate") * F.col("weight")
    scores = (
        state.join(nodes.filter(is_item), "id")
        .select("node.name", score)
        .toDF("item", "score")
    )
    return count_neighbours(baskets, pairs).join(scores, "item")


def _chebyshev_momenta(spectral_radius: float) -> Iterator[float]:
    """Yield the optimal momentum per iteration for real eigenvalues within ``spectral_radius``.

    The eigenvalues are real because the edges are symmetric. Chebyshev acceleration needs about a
    third as many steps as plain power iteration.
    """
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - momentum * spectral_radius**2 / 4)
        yield momentum


def _build_weighted_edges(
    pairs: DataFrame, long_df: DataFrame | None, damping: float
) -> DataFrame:
    """Build directed edges such that share = base + sum(pull * source share) / sum(mass)."""

    def make_node(name: str, is_relay: bool = False) -> Column:
        return F.struct(F.col(name).alias("name"), F.lit(is_relay).alias("is_relay"))

    shared, size = F.col("shared"), F.col("size")
    links = pairs.select(
        make_node("a"), make_node("b"), shared, shared * damping, shared
    )
    links = links.toDF("source", "target", "weight", "pull", "mass")
    if long_df is None:
        return links
    # Each of the two hops applies sqrt(damping). The average includes the item's own share,
    # which is cancelled by adding ``damping`` to ``mass``.
    item = make_node("item")
    relay = make_node("basket", is_relay=True)
    hop_damping = math.sqrt(damping)
    to_relay = long_df.select(item, relay, F.lit(1), F.lit(hop_damping), F.lit(1))
    per_copy_terms = (size - 1, size * hop_damping, size - 1 + damping)
    from_relay = long_df.select(
        relay, item, *(term * F.col("copies") for term in per_copy_terms)
    )
    return links.union(to_relay).union(from_relay)


def _build_update_terms(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges as (id, target, factor), plus a self-loop per node with its constants."""
    sources = nodes.select(F.col("node").alias("source"), "id")
    targets = nodes.select("node", "id", "mass").toDF(
        "target", "target_id", "total_mass"
    )
    factor = F.col("pull") / F.col("total_mass")
    slack = 1 - F.col("pull") / F.col("mass")
    self_loops = nodes.select(
        "id", F.col("id").alias("target"), "base", slack.alias("slack")
    )
    return (
        links.join(sources, "source")
        .join(targets, "target")
        .select("id", F.col("target_id").alias("target"), factor.alias("factor"))
        .unionByName(self_loops, allowMissingColumns=True)
        .hint("rebalance", "target")
    )


def _run_iteration(
    terms: DataFrame, state: DataFrame, momentum: float, broadcast: bool
) -> DataFrame:
    """Run one iteration: ``estimate`` is the plain update, and ``share`` applies momentum to it."""
    shares = state.select("id", "share", "previous")
    if broadcast:
        contributions = terms.join(F.broadcast(shares), "id")
    else:
        # The hint avoids sorting the terms and prevents an automatic broadcast join.
        contributions = join_skewed(terms, shares.hint("shuffle_hash"), "id")

    def get_self_loop_value(name: str) -> Column:
        return F.max(F.when(F.col("factor").isNull(), F.col(name)))

    estimate = F.max("base") + F.sum(F.col("factor") * F.col("share"))
    return contributions.groupBy(F.col("target").alias("id")).agg(
        estimate.alias("estimate"),
        (estimate * momentum + get_self_loop_value("previous") * (1 - momentum)).alias(
            "share"
        ),
        get_self_loop_value("share").alias("previous"),
        F.max("base").alias("base"),
        F.max("slack").alias("slack"),
    )


def _check_convergence(
    state: DataFrame, scale: float, tolerance: float
) -> tuple[bool, float]:
    """Return whether the estimates converged, and their minimum as the next ``scale`` if positive.

    The equations are linear with non-negative terms, so if no residual exceeds
    e * (base + scale * slack), each share's error is at most e * (its true value + scale).
    """
    residual = F.abs(F.col("estimate") - F.col("previous"))
    scaled_residual = residual / (F.col("base") + F.col("slack") * scale)
    max_residual, min_estimate = state.agg(
        F.max(scaled_residual), F.min("estimate")
    ).first()
    if min_estimate <= 0:
        return False, scale
    return (
        max_residual * (1 + scale / min_estimate) <= tolerance / (1 + tolerance),
        min_estimate,
    )
