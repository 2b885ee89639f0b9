"""Resolve pointer chains to their terminal nodes using pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgauge.operators.joins import lookup
from pairgauge.operators.reshape import union_all
from pairgauge.operators.skew import NO_HOT_KEYS, HotKeys, crowd_limit, find_hot_keys
from pairgauge.sources.storage import materialize, materialize_with_metrics


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Find the terminal node for each ``node`` in a table with one ``next`` pointer per node.

    Returns ``node``, ``end`` (the first node reached that has no pointer) and ``hops``; the last
    two are null if the chain leads to a cycle. Each iteration doubles the distance covered, so a
    chain of n hops takes about log2(n) iterations, each writing only the nodes still pending.
    """
    pending = materialize(
        pointers.select(
            "node",
            "next",
            F.lit(1).cast("long").alias("hops"),
            F.lit(False).alias("ended"),
        ),
        "chains",
    )
    resolved_dfs: list[DataFrame] = []
    hot_keys = find_hot_keys(pending, ["next"])
    while True:
        advanced, counts = materialize_with_metrics(
            _jump_pointers(pending, union_all([pending, *resolved_dfs]), hot_keys),
            "chains",
            nodes=F.count("*"),
            ended=F.count_if("ended"),
        )
        resolved_dfs.append(advanced.where("ended"))
        pending = advanced.where(~F.col("ended"))
        # Each pending acyclic chain resolves a node per iteration, so zero means only cycles remain.
        if counts["ended"] in (0, counts["nodes"]):
            break
        is_small = counts["nodes"] - counts["ended"] <= crowd_limit(
            pending.sparkSession
        )
        hot_keys = NO_HOT_KEYS if is_small else find_hot_keys(pending, ["next"])

    resolved = union_all(resolved_dfs).select(
        "node", F.col("next").alias("end"), "hops"
    )
    return union_all([resolved, pending.select("node")])


def _jump_pointers(
    pending: DataFrame, all_pointers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Advance each pending node's pointer to its target's successor."""
    targets = all_pointers.select(
        "node", F.struct("next", "hops", "ended").alias("ahead")
    )
    return lookup(pending, targets, {"next": "node"}, crowds=hot_keys).select(
        "node",
        F.coalesce("ahead.next", "next").alias("next"),
        (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
        F.coalesce("ahead.ended", F.lit(True)).alias("ended"),
    )
