"""Graph algorithms as iterative joins. Each iteration is checkpointed to the shared directory.

A node's neighbours are only aggregated or joined, never collected into a list, so the
algorithms tolerate skew where a single address accounts for most of the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealbook.operators.frames import union_by_name
from sealbook.operators.joins import skew_join
from sealbook.scratch import IterationStore, materialize, materialize_with_metric

# Broadcast frontiers of up to this many nodes to avoid shuffling the edges.
BROADCAST_NODES = 200_000

# Number of frontiers a search accumulates before compacting them into one checkpoint.
FRONTIERS_PER_SAVE = 8

# Nodes with a higher out-degree are salted to spread their edges across tasks.
EDGES_PER_LANE = 50_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node, `least`. Minimum nodes have no row.

    `input_edges` has two columns. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014), so the number of iterations is
    logarithmic in the length of a chain.
    """
    edges = input_edges.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS least"
    ).distinct()
    checkpoints = IterationStore(input_edges.sparkSession)
    edges = checkpoints.save(edges)
    while not _is_star_forest(edges):
        edges = checkpoints.save(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("least").alias("best"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "least")
    joined = skew_join(edges, min_neighbours, ["least"], "left")
    return joined.selectExpr("node", "coalesce(best, least) AS least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(least = best, node, least) AS node", "best AS least"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, least, false) AS (node, points)")
    flagged = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return flagged.filter("tangled").isEmpty()


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `source` and the distance in `hops`.

    Ties go to the smallest source. `edges` has two columns (from, to); `sources` has one. Path
    length is unbounded. Funds often move through long chains of single-use addresses, which a
    breadth-first search would traverse one hop per iteration. Each chain is therefore contracted
    into one weighted edge, and the search runs only between the remaining junction nodes.
    """
    sources = materialize(sources.toDF("node").distinct())
    edges = edges.toDF("node", "next").filter("node != next").distinct()
    edges = materialize(skew_join(edges, sources.toDF("next"), ["next"], "anti"))
    chain_nodes = _contract_chains(edges)

    junction_edges = skew_join(
        edges, chain_nodes.selectExpr("node AS next"), ["next"], "anti"
    )
    contracted_edges = skew_join(
        junction_edges, chain_nodes, ["node"], "left"
    ).selectExpr(
        "coalesce(leader, node) AS node", "next", "coalesce(length, 0) + 1 AS length"
    )
    junction_paths = materialize(
        _shortest_paths(materialize(contracted_edges), sources)
    )
    chain_paths = skew_join(
        chain_nodes, junction_paths.withColumnRenamed("node", "leader"), ["leader"]
    )
    paths = union_by_name(
        [
            junction_paths,
            chain_paths.selectExpr("node", "hops + length AS hops", "source"),
        ]
    )
    return paths.selectExpr("node", "int(hops) AS hops", "source")


def _contract_chains(edges: DataFrame) -> DataFrame:
    """Map each `node` of in-degree 1 to its upstream junction (`leader`) and distance (`length`).

    Uses pointer jumping, so the distance covered doubles with each iteration. Nodes on a cycle
    with no incoming edge never resolve to a junction and are unreachable.
    """
    in_degrees = edges.groupBy("next").agg(
        F.count("*").alias("ways"), F.min("node").alias("leader")
    )
    chain_nodes = in_degrees.filter("ways = 1").selectExpr(
        "next AS node", "leader", "1L AS length"
    )
    checkpoints = IterationStore(edges.sparkSession)
    num_updated = None
    while True:
        ancestors = chain_nodes.selectExpr(
            "node AS leader", "leader AS above", "length AS further"
        )
        updated = skew_join(chain_nodes, ancestors, ["leader"], "left").selectExpr(
            "node",
            "coalesce(above, leader) AS leader",
            "length + coalesce(further, 0) AS length",
            "above IS NOT NULL AS moved",
        )
        chain_nodes = checkpoints.save(updated)
        prev_num_updated = num_updated
        num_updated = chain_nodes.filter("moved").count()
        if num_updated in (0, prev_num_updated):
            return chain_nodes.drop("moved")


def _shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find multi-source shortest paths, relaxing edges weighted by `length` until convergence."""
    frontier = sources.selectExpr("node", "struct(0L AS hops, node AS source) AS path")
    visited: list[DataFrame] = []
    while True:
        frontier, frontier_size = materialize_with_metric(frontier, F.count("*"))
        visited.append(frontier)
        if not frontier_size:
            return _best_paths(union_by_name(visited)).select("node", "path.*")
        if len(visited) > FRONTIERS_PER_SAVE:
            visited = [materialize(_best_paths(union_by_name(visited)))]
        if frontier_size <= BROADCAST_NODES:
            out_edges = edges.join(F.broadcast(frontier), "node")
        else:
            out_edges = skew_join(edges, frontier, ["node"])
        extended_path = (
            "struct(path.hops + length AS hops, path.source AS source) AS path"
        )
        candidates = _best_paths(out_edges.selectExpr("next AS node", extended_path))
        known = union_by_name(visited).toDF("known_node", "known_path")
        frontier = candidates.join(
            known, F.expr("known_node = node AND known_path <= path"), "anti"
        )


def _best_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node").agg(F.min("path").alias("path"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its weighted PageRank `score` and in-degree (`incoming`).

    `edges` has three columns (from, to, positive weight) and one row per pair. The score of a
    dangling node, which has no outgoing edges, is distributed uniformly over all nodes.
    """
    edges, num_edges = materialize_with_metric(
        edges.toDF("sender", "receiver", "weight"), F.count("*")
    )
    nodes, num_nodes = materialize_with_metric(_assign_node_ids(edges), F.count("*"))

    # Each score is the uniform `base_score` plus the damped `inflow`.
    base_score = 1 / max(num_nodes, 1)
    inflows = nodes.selectExpr("id", "lanes", "0D AS inflow").limit(0)
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(num_edges // EDGES_PER_LANE + 2, max_partitions)
    # The edges are partitioned once; each iteration shuffles only scores and partial sums.
    transitions = (
        _transition_probabilities(edges, nodes)
        .repartition(num_partitions, "id", "lane")
        .persist()
    )
    try:
        for _ in range(iterations if num_nodes else 0):
            salted_inflows = inflows.filter("lanes > 0").selectExpr(
                "id", "explode(sequence(0L, lanes - 1)) AS lane", "inflow"
            )
            score = base_score + damping * F.coalesce("inflow", F.lit(0.0))
            inflows, total_inflow = materialize_with_metric(
                transitions.join(
                    salted_inflows.hint("shuffle_hash"), ["id", "lane"], "left"
                )
                .groupBy(F.col("to_id").alias("id"), F.col("to_lanes").alias("lanes"))
                .agg(F.sum(F.col("share") * score).alias("inflow")),
                F.sum("inflow"),
            )
            base_score = (1 - damping * total_inflow) / num_nodes
    finally:
        transitions.unpersist()
    score = base_score + damping * F.coalesce("inflow", F.lit(0.0))
    scored = nodes.join(inflows.drop("lanes"), "id", "left")
    return scored.select("node", score.alias("score"), "incoming")


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Assign each node a numeric `id`, which is cheaper to shuffle than an address."""
    endpoints = edges.selectExpr(
        "stack(2, sender, weight, receiver, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight").alias("outflow"),
        F.ceil(F.count("weight") / EDGES_PER_LANE).alias("lanes"),
        F.expr("count_if(weight IS NULL) AS incoming"),
    )
    return nodes.withColumn("id", F.monotonically_increasing_id())


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's transition probability (`share`) and salt (`lane`)."""
    senders = nodes.selectExpr("node AS sender", "id", "lanes", "outflow")
    receivers = nodes.selectExpr("node AS receiver", "id AS to_id", "lanes AS to_lanes")
    joined = skew_join(skew_join(edges, senders, ["sender"]), receivers, ["receiver"])
    return joined.selectExpr(
        "id",
        "pmod(xxhash64(to_id), lanes) AS lane",
        "to_id",
        "to_lanes",
        "double(weight) / double(outflow) AS share",
    )
