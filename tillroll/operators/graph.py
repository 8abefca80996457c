"""Iterative algorithms on an undirected graph given as an edge list (``item_1``, ``item_2``).

Each pass is checkpointed to a table, so losing an executor recomputes one pass, not the whole run.
"""

from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tillroll.operators.bulk import Twins
from tillroll.operators.joins import choose_lookup, lookup_join
from tillroll.operators.pairs import both_directions
from tillroll.operators.shuffles import repartition_by_keys
from tillroll.sources.scratch import materialize, scratch_tables

# Adjacency lists with more arcs than this are split into chunks of about this length.
LIST_ARCS = 4096

_STEPS_PER_PASS = 5
_MAX_PASSES = 100
_STATE_COLUMNS = ("partners", "strength", "score", "previous")

RepartitionFn = Callable[[DataFrame], DataFrame]
PersistFn = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges are rewired until each component is a star, as in Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). A path graph needs a number of passes logarithmic in its length.
    """
    with scratch_tables(edges.sparkSession, latest_only=True) as persist:
        endpoint_cols = ("item_1", "item_2")
        links = edges.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
        links = persist(links.filter(col("node") != col("root")))
        while not _is_star_forest(links):
            links = persist(_run_small_star(persist(_large_star(links))))
        return materialize(links)


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(links).withColumnRenamed("node", "root")
    joined = lookup_join(links, min_neighbours, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _run_small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("root") == col("lowest")
    return (
        lookup_join(links, _find_min_neighbours(links), "node")
        .select(when(is_min_neighbour, col("node")).otherwise(col("root")), "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has degree 1."""
    endpoints = links.select(posexplode(array("root", "node")).alias("is_upper", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).isEmpty()


def pagerank(
    edges: DataFrame, damping: float, tolerance: float, cliques: DataFrame | None = None
) -> DataFrame:
    """Compute each ``node``'s degree (``partners``) and PageRank ``score``, using edge ``weight``.

    ``cliques`` optionally lists additional baskets as ``basket`` and ``item`` rows. Each basket
    adds 1 to the weight between every pair of its items. Cliques are never expanded into edges: an
    item's inflow from a basket is the basket's sum minus the item's own contribution.

    Every score is within the relative ``tolerance`` of the exact solution. An undirected graph
    allows Chebyshev acceleration, which needs under a third of the steps that plain power
    iteration can take at the usual damping factor.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    with scratch_tables(edges.sparkSession) as persist:
        arcs = both_directions(
            persist(edges.select("item_1", "item_2", "weight")), "node", "target"
        )
        nodes = persist(_compute_degrees(arcs, cliques))
        num_nodes, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
        if not num_nodes:
            return materialize(
                nodes.select("node", "partners", lit(0.0).alias("score"))
            )

        # A self-loop carries each node's state forward, which avoids a second join per step. Its
        # negative weight cancels what the node sends to itself through its cliques.
        self_loops = nodes.selectExpr("node", "node AS target", "-cliques AS weight")
        arcs = arcs.unionByName(self_loops).withColumn("to_clique", lit(False))
        if cliques:
            clique_arcs = cliques.selectExpr(
                "item AS node", "basket AS target", "1 AS weight"
            )
            arcs = arcs.unionByName(clique_arcs.withColumn("to_clique", lit(True)))
        adjacency = _build_adjacency_lists(arcs, nodes, persist)
        restart_prob = (1 - damping) / num_nodes
        stationary = col("strength") / total_strength
        initial_score = restart_prob + damping * stationary
        state = nodes.withColumns({"score": initial_score, "previous": initial_score})
        propagate = (
            _make_clique_propagator(adjacency, state, cliques)
            if cliques
            else _make_edge_propagator(adjacency, state)
        )

        # If every residual is at most e * (1 - damping) * (1 / num_nodes + stationary), then every
        # error is at most e * (score + stationary).
        residual_scale = (1 - damping) * (1 / num_nodes + stationary)
        error_bound = F.max(F.abs("residual") / residual_scale) * (
            1 + F.max(stationary / F.abs("previous"))
        )

        weights = _chebyshev_weights(damping)
        for _ in range(_MAX_PASSES):
            for weight in islice(weights, _STEPS_PER_PASS):
                state = _pagerank_step(propagate(state), damping, restart_prob, weight)
            state = persist(state)
            if state.agg(error_bound).first()[0] <= tolerance / (1 + tolerance):
                score = col("previous") + col("residual")
                return materialize(
                    state.select("node", "partners", score.alias("score"))
                )
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _compute_degrees(arcs: DataFrame, cliques: DataFrame | None) -> DataFrame:
    """Compute each node's distinct ``partners``, total weight (``strength``) and clique count."""
    if cliques is None:
        contributions = arcs.selectExpr(
            "node", "1 AS partners", "weight AS strength", "0 AS cliques"
        )
    else:
        item_groups = Twins(cliques)
        by_edge = item_groups.shared(arcs, "node", "target")
        by_edge = by_edge.selectExpr(
            "node", "int(share = 0) AS partners", "weight AS strength"
        )
        group_sizes = item_groups.items.selectExpr("item AS other", "twins")
        group_degrees = lookup_join(
            item_groups.links, group_sizes, "other", keys_from=group_sizes
        ).groupBy("leader")
        group_degrees = materialize(
            group_degrees.agg((F.sum("twins") - 1).alias("partners"))
        )
        by_group = lookup_join(item_groups.items, group_degrees, "leader").selectExpr(
            "item AS node", "partners"
        )
        by_clique = lookup_join(cliques, cliques.groupBy("basket").count(), "basket")
        contributions = by_clique.selectExpr(
            "item AS node", "count - 1 AS strength", "1 AS cliques"
        )
        for contribution in by_edge, by_group:
            contributions = contributions.unionByName(
                contribution, allowMissingColumns=True
            )
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("partners", "strength", "cliques")
    ]
    return contributions.groupBy("node").agg(*sums)


def _build_adjacency_lists(
    arcs: DataFrame, nodes: DataFrame, persist: PersistFn
) -> DataFrame:
    """Persist each node's arcs as arrays, so each step joins one row per node instead of per arc."""
    num_chunks = ceil((col("partners") + col("cliques")) / LIST_ARCS).alias("parts")
    hubs = persist(nodes.select("node", num_chunks).filter(col("parts") > 1))
    if not hubs.isEmpty():
        chunk_id = pmod(F.hash("target"), "parts")
        arcs = (
            lookup_join(arcs, hubs, "node", "left")
            .withColumn("part", chunk_id)
            .drop("parts")
        )
    keys = arcs.drop("target", "weight").columns
    arc_list = collect_list(struct("target", "weight")).alias("arcs")
    adjacency = repartition_by_keys(arcs, *keys).groupBy(*keys).agg(arc_list)
    return persist(adjacency.select("node", "to_clique", "arcs.target", "arcs.weight"))


def _make_edge_propagator(
    adjacency: DataFrame, initial_state: DataFrame
) -> RepartitionFn:
    """Return a function that computes the ``inflow`` of each node and target clique from a state."""
    join = choose_lookup(adjacency, initial_state, "node", narrow=False)
    inflow = F.sum(col("score") * col("weight") / col("strength")).alias("inflow")
    is_self_loop = (col("node") == col("target")) & ~col("to_clique")
    state_aggs = [
        F.max(when(is_self_loop, col(name))).alias(name) for name in _STATE_COLUMNS
    ]

    def propagate(state: DataFrame) -> DataFrame:
        messages_by_target = (
            join(adjacency, state.select("node", *_STATE_COLUMNS))
            .select(
                "node",
                "to_clique",
                *_STATE_COLUMNS,
                inline(arrays_zip("target", "weight")),
            )
            .groupBy("to_clique", "target")
        )
        return messages_by_target.agg(inflow, *state_aggs).withColumnRenamed(
            "target", "node"
        )

    return propagate


def _make_clique_propagator(
    adjacency: DataFrame, initial_state: DataFrame, cliques: DataFrame
) -> RepartitionFn:
    """Return a propagator with a second hop that sends each clique's sum to its items.

    Ordinary nodes are routed to themselves in the second hop.
    """
    first_hop = _make_edge_propagator(adjacency, initial_state)
    join_key = concat_ws(":", "to_clique", "node").alias("stop")
    routes = cliques.selectExpr("true AS to_clique", "basket AS node", "item")
    routes = routes.union(initial_state.selectExpr("false", "node", "node"))
    routes = materialize(routes.select(join_key, col("item").alias("node")))
    # There are no more join keys than routes, so this bounds the size of the second hop's lookup.
    lookup_upper_bound = routes.select(
        "stop", *[lit(0.0).alias(name) for name in ("inflow", *_STATE_COLUMNS)]
    )
    join = choose_lookup(routes, lookup_upper_bound, "stop")
    aggregates = [
        F.sum("inflow").alias("inflow"),
        *[F.max(name).alias(name) for name in _STATE_COLUMNS],
    ]

    def propagate(state: DataFrame) -> DataFrame:
        first_hop_inflows = first_hop(state).select(join_key, "inflow", *_STATE_COLUMNS)
        return join(routes, first_hop_inflows).groupBy("node").agg(*aggregates)

    return propagate


def _pagerank_step(
    state: DataFrame, damping: float, restart_prob: float, weight: float
) -> DataFrame:
    updated_score = restart_prob + damping * col("inflow")
    return state.select(
        "node",
        "partners",
        "strength",
        (weight * updated_score + (1 - weight) * col("previous")).alias("score"),
        col("score").alias("previous"),
        (updated_score - col("score")).alias("residual"),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
