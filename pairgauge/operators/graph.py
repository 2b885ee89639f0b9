"""Connected components and bridges of an undirected graph with edge endpoints ``u`` and ``v``.

Both use star contraction. At each level, every vertex selects the neighbour with the smallest hash,
and unselected vertices are merged into the neighbour they selected. This collapses a whole star at
once and a constant fraction of any other component, so there are O(log n) levels regardless of path
length. Each level takes a few aggregations, plus lookups salted on high-degree vertices (hubs).
Once no edges remain, the results are propagated back down the levels.

The merge edges form a spanning forest. To find the bridges among them, each non-forest edge is
labelled with a 64-bit hash (``mark``), and each forest edge with the XOR of the labels of the edges
leaving its subtree. It is a bridge when that XOR is zero (Pritchard and Thurimella, "Fast
computation of small cuts via cycle space sampling"), with a false positive probability of 2**-64.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgauge.operators.joins import lookup
from pairgauge.operators.reshape import union_all
from pairgauge.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys_from_counts,
    crowd_limit,
    find_hot_keys,
)
from pairgauge.sources.storage import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)


@dataclass(frozen=True)
class _ContractionLevel:
    """A graph and the merges (``vertex`` into ``neighbour`` along ``edge``) that contract it."""

    edges: DataFrame
    hubs: HotKeys
    merges: DataFrame


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component`` (smallest vertex ID) and ``component_size``."""
    edges_with_ids = _assign_edge_ids(edges.select("u", "v"))
    members = _resolve_roots(_contract_graph(edges_with_ids, keep_edges=False))

    # A vertex with only self-loops is a root with no members.
    self_loops = (
        edges_with_ids.where(F.col("u") == F.col("v"))
        .select(F.col("u").alias("root"))
        .distinct()
    )
    self_loop_roots = lookup(
        self_loops, members.select("vertex"), {"root": "vertex"}, "left_anti"
    )
    by_root = union_all([members, self_loop_roots]).groupBy("root")
    component_stats = by_root.agg(
        F.least("root", F.min("vertex")).alias("component"),
        (F.count("vertex") + 1).alias("component_size"),
    )
    components, hot_keys = _materialize_with_hot_keys(
        component_stats, "components", "root", "component_size"
    )
    non_roots = lookup(members, components, ["root"], crowds=hot_keys).drop("root")
    return non_roots.unionByName(components.withColumnRenamed("root", "vertex"))


def find_bridges(edges: DataFrame) -> DataFrame:
    """Add ``component_size``, ``is_bridge`` and, for bridges, ``u_side`` and ``v_side`` to each edge.

    The side columns count the vertices still connected to each endpoint if the edge is removed.
    Each row is a separate edge, so parallel edges and self-loops are never bridges.
    """
    edges_with_ids = _assign_edge_ids(edges)
    levels = _contract_graph(edges_with_ids, keep_edges=True)
    forest = edges.sparkSession.range(0).selectExpr(
        "id AS edge", "id AS flow", "id AS mark"
    )
    for level, previous_sizes in reversed(
        list(zip(levels, [None, *_compute_level_sizes(levels[:-1])]))
    ):
        forest = forest.unionByName(
            materialize(_compute_merge_flows(level, previous_sizes, forest), "flows")
        )

    members = _resolve_roots(levels)
    member_counts = members.groupBy("root").agg(F.count("*").alias("others"))
    edges_with_roots = lookup(
        edges_with_ids, members, {"u": "vertex"}, crowds=levels[0].hubs
    )
    edges_with_roots = edges_with_roots.withColumn("root", F.coalesce("root", "u"))
    bridges = forest.where(F.col("mark") == 0).select("edge", "flow")

    size = F.coalesce("others", F.lit(0)) + 1
    flow = F.col("flow")
    u_side = F.when(flow > 0, flow).otherwise(size + flow)
    return (
        lookup(
            edges_with_roots,
            member_counts,
            ["root"],
            crowds=find_hot_keys(members, ["root"]),
        )
        .join(bridges, "edge", "left")
        .select(
            *edges.columns,
            size.alias("component_size"),
            flow.isNotNull().alias("is_bridge"),
            u_side.alias("u_side"),
            (size - u_side).alias("v_side"),
        )
    )


def _assign_edge_ids(edges: DataFrame) -> DataFrame:
    """Add a unique ``edge`` ID and materialize the result to keep the IDs stable."""
    return materialize(
        edges.withColumn("edge", F.monotonically_increasing_id()), "edges"
    )


def _contract_graph(
    edges_with_ids: DataFrame, keep_edges: bool
) -> list[_ContractionLevel]:
    """Contract the graph level by level until no edges remain.

    Without ``keep_edges``, parallel edges are deduplicated and each level's edges are deleted once
    the next level is checkpointed. What remains is enough to identify the components.
    """
    levels: list[_ContractionLevel] = []
    edges = edges_with_ids.select("edge", "u", "v").where(F.col("u") != F.col("v"))
    checkpointer = IterationCheckpointer("edges")
    while True:
        vertices = _find_merges_and_hubs(edges, seed=len(levels))
        vertices, hubs = _materialize_with_hot_keys(
            vertices, "merges", "vertex", "degree"
        )
        merges = vertices.where("is_merged").drop("is_merged", "degree")
        levels.append(_ContractionLevel(edges, hubs, merges))
        merge_targets = merges.select("vertex", "neighbour")
        for endpoint in ("u", "v"):
            joined = lookup(edges, merge_targets, {endpoint: "vertex"}, crowds=hubs)
            edges = joined.withColumn(endpoint, F.coalesce("neighbour", endpoint)).drop(
                "neighbour"
            )
        edges = edges.where(F.col("u") != F.col("v"))
        if keep_edges:
            edges, counts = materialize_with_metrics(edges, "edges", edges=F.count("*"))
        else:
            endpoints = F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
            deduplicated = edges.groupBy(*endpoints).agg(F.min("edge").alias("edge"))
            edges, counts = checkpointer.store(deduplicated, edges=F.count("*"))
        if not counts["edges"]:
            return levels


def _materialize_with_hot_keys(
    df: DataFrame, label: str, key_column: str, count_column: str
) -> tuple[DataFrame, HotKeys]:
    """Materialize per-key counts and find hot keys, running an extra job only if there are any."""
    materialized, metrics = materialize_with_metrics(
        df, label, most=F.max(count_column)
    )
    is_balanced = (metrics["most"] or 0) <= crowd_limit(df.sparkSession)
    return materialized, (
        NO_HOT_KEYS
        if is_balanced
        else find_hot_keys_from_counts(materialized, [key_column], count_column)
    )


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with ``sign`` 1 from ``u`` and -1 from ``v``."""
    both_directions = F.stack(F.lit(2), "u", "v", F.lit(1), "v", "u", F.lit(-1))
    return edges.select("edge", both_directions.alias("vertex", "neighbour", "sign"))


def _find_merges_and_hubs(edges: DataFrame, seed: int) -> DataFrame:
    """Find one level's hubs and vertices to merge. A merge target is never itself merged."""
    priority = F.xxhash64("neighbour", F.lit(seed))
    selections = (
        _to_directed_edges(edges)
        .groupBy("vertex")
        .agg(
            F.struct(F.count("*").alias("degree"), "vertex").alias("standing"),
            F.min(
                F.struct(priority.alias("priority"), "neighbour", "edge", "sign")
            ).alias("pick"),
        )
    )
    targets = selections.groupBy(F.col("pick.neighbour").alias("vertex")).agg(
        F.count("*").alias("pickers"), F.max("standing").alias("picker")
    )
    # On mutual selection, merge the lower (degree, vertex) unless another vertex also selected it.
    loses_tiebreak = (
        (F.col("pickers") == 1)
        & (F.col("picker.vertex") == F.col("pick.neighbour"))
        & (F.col("picker") > F.col("standing"))
    )
    return (
        selections.join(targets, "vertex", "left")
        .withColumn("is_merged", F.col("pickers").isNull() | loses_tiebreak)
        .select("vertex", "standing.degree", "is_merged", "pick.*")
        .drop("priority")
        .where(F.col("is_merged") | (F.col("degree") > crowd_limit(edges.sparkSession)))
    )


def _resolve_roots(levels: list[_ContractionLevel]) -> DataFrame:
    """Map each non-root ``vertex`` to the ``root`` of its component."""
    members = levels[-1].merges.select("vertex", F.col("neighbour").alias("root"))
    for level in reversed(levels[:-1]):
        merged = lookup(
            level.merges, members, {"neighbour": "vertex"}, crowds=level.hubs
        ).select("vertex", F.coalesce("root", "neighbour").alias("root"))
        members = members.unionByName(materialize(merged, "members"))
    return members


def _compute_level_sizes(levels: list[_ContractionLevel]) -> list[DataFrame]:
    """Count the original vertices ``absorbed`` by each ``vertex`` as of the end of each level."""
    sizes: list[DataFrame] = []
    for level in levels:
        increments = _with_vertex_size(
            level.merges, sizes[-1] if sizes else None, "vertex", "size"
        ).select(F.col("neighbour").alias("vertex"), F.col("size").alias("absorbed"))
        by_vertex = union_all([increments, *sizes[-1:]]).groupBy("vertex")
        sizes.append(
            materialize(by_vertex.agg(F.sum("absorbed").alias("absorbed")), "sizes")
        )
    return sizes


def _with_vertex_size(
    df: DataFrame, sizes: DataFrame | None, vertex_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column``: the number of original vertices each contracted vertex represents."""
    if sizes is None:
        return df.withColumn(output_column, F.lit(1).cast("long"))
    joined = lookup(df, sizes, {vertex_column: "vertex"})
    return joined.withColumn(output_column, F.coalesce("absorbed", F.lit(0)) + 1).drop(
        "absorbed"
    )


def _compute_merge_flows(
    level: _ContractionLevel, sizes: DataFrame | None, forest: DataFrame
) -> DataFrame:
    """Compute ``flow`` and ``mark`` for a level's merge edges from the higher levels' forest.

    A merged vertex's outflow is its own size plus the net inflow along its other edges.
    """
    edge_hash = F.xxhash64("edge")
    inflows = (
        _to_directed_edges(level.edges)
        .join(forest, "edge", "left")
        .groupBy("vertex")
        .agg(
            F.sum(-F.col("sign") * F.coalesce("flow", F.lit(0))).alias("inflow"),
            F.bit_xor(F.coalesce("mark", edge_hash)).alias("marks"),
        )
    )
    return (
        _with_vertex_size(level.merges, sizes, "vertex", "size")
        .join(inflows, "vertex")
        .select(
            "edge",
            (F.col("sign") * (F.col("size") + F.col("inflow"))).alias("flow"),
            F.col("marks").bitwiseXOR(edge_hash).alias("mark"),
        )
    )
