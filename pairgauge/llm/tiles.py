"""Find verified links between distinct n-gram sets from their band hashes, with bounded task size.

1. Shuffle the sets by band hash and discard those that share no bucket with another set.
2. Group the rest into neighbourhoods keyed by their largest nearby bucket, the anchor.
3. Compare each set in a large neighbourhood with its most central set. Sufficiently similar sets
   form a core: a separate neighbourhood that needs no internal comparisons.
4. Hash-partition each neighbourhood into blocks. Two blocks whose neighbourhoods share a bucket
   form a tile, in which one task compares the full sets. Each pair belongs to one tile, however
   many bands match. A small group of near-duplicates fits in one tile; a very large one spans many.
5. Emit link counts and spanning trees for each core and tile, never the individual pairs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.llm.minhash import (
    JaccardJoinConfig,
    build_ngram_sets,
    jaccard_similarities,
)
from pairgauge.llm.texts import flatten_struct, with_text_metrics
from pairgauge.operators.joins import lookup
from pairgauge.operators.ranking import top_n_per_group
from pairgauge.operators.skew import HotKeys, find_hot_keys_from_counts
from pairgauge.sources.storage import materialize

# A text takes one extra block slot per this many n-grams, which bounds a tile's memory usage.
_NGRAMS_PER_BLOCK_SLOT = 4096


@dataclass(frozen=True)
class _SharedBuckets:
    """Buckets with multiple sets. ``entries`` has ``set``, ``bucket`` and the bucket's ``count``."""

    entries: DataFrame
    crowds: HotKeys

    def hand_out(self, per_bucket: DataFrame) -> DataFrame:
        """Join each ``set`` to the rows of ``per_bucket`` that match its buckets."""
        return lookup(self.entries, per_bucket, ["bucket"], "inner", self.crowds)


def find_verified_links(
    sets: DataFrame, texts: DataFrame, join: JaccardJoinConfig, core_similarity: float
) -> DataFrame:
    """Return a (``set``, ``root``, ``links``) row for each core or tile in which a set is linked.

    ``sets`` must have ``set``, ``digest``, ``buckets``, ``n_grams``, ``copies`` and a ``key`` that
    references ``texts``. A set is in the same class as each of its roots, and ``links`` counts
    documents. Sets with at least ``core_similarity`` to a centre form a core and are all counted
    as linked to each other.
    """
    buckets = _find_shared_buckets(sets)
    n_slots = (1 + F.floor(F.col("n_grams") / _NGRAMS_PER_BLOCK_SLOT)).alias("places")
    anchored_sets = _compute_anchors(buckets).join(
        sets.select("set", "digest", "copies", "key", n_slots), "set"
    )
    # Duplicate rows in texts share a key, so keep only one row per key.
    with_text = top_n_per_group(
        anchored_sets.join(texts, "key"), ["key"], ["set"], 1, "copy"
    )
    candidates = materialize(with_text.drop("key", "copy"), "candidates")

    neighbourhoods = candidates.groupBy("anchor").agg(
        F.sum("places").alias("all_places"),
        F.max_by("set", F.struct("centrality", "digest")).alias("set"),
    )
    hot_anchors = find_hot_keys_from_counts(neighbourhoods, ["anchor"], "all_places")
    centre_ids = neighbourhoods.where(F.col("all_places") > join.block_size).select(
        "set"
    )
    centres = candidates.join(centre_ids, "set").selectExpr(
        "anchor", "set AS root", "text AS centre"
    )
    with_similarity = with_text_metrics(
        lookup(candidates, centres, ["anchor"], "inner", hot_anchors),
        partial(_similarity_to_centre, join.width),
        "similarity double",
        F.col("centre"),
    )
    core_members = with_similarity.where(F.col("similarity") >= core_similarity).select(
        "set", "root"
    )
    members = candidates.drop("text").join(
        materialize(core_members, "cores"), "set", "left"
    )
    block_assignments = materialize(
        _assign_blocks(members, hot_anchors, join.block_size), "blocks"
    )

    tile_assignments = _assign_tiles(block_assignments, buckets).join(
        candidates.select("set", "copies", "text"), "set"
    )
    tiles = tile_assignments.select(
        "set", "copies", "text", F.inline("places")
    ).groupBy("tile")
    tile_links = tiles.applyInArrow(
        lambda tile: _verify(join, tile), "set long, root long, links long"
    )
    cores = block_assignments.where(F.col("root").isNotNull())
    return tile_links.union(
        cores.select("set", "root", F.col("all_copies") - F.col("copies"))
    )


def _find_shared_buckets(sets: DataFrame) -> _SharedBuckets:
    set_buckets = sets.select("set", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        set_buckets.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    hot_buckets = find_hot_keys_from_counts(shared_buckets, ["bucket"], "count")
    entries = lookup(set_buckets, shared_buckets, ["bucket"], "inner", hot_buckets)
    return _SharedBuckets(materialize(entries, "entries"), hot_buckets)


def _compute_anchors(buckets: _SharedBuckets) -> DataFrame:
    """Compute each set's ``centrality`` and ``anchor``.

    A set's anchor is the largest bucket of any set it shares a bucket with.
    """
    largest_per_set = buckets.entries.groupBy("set").agg(
        F.max(F.struct("count", "bucket")).alias("largest")
    )
    largest_per_bucket = (
        buckets.entries.join(largest_per_set, "set")
        .groupBy("bucket")
        .agg(F.max("largest").alias("largest"))
    )
    return (
        buckets.hand_out(largest_per_bucket)
        .groupBy("set")
        .agg(
            F.max("largest")["bucket"].alias("anchor"),
            F.sum("count").alias("centrality"),
        )
    )


def _assign_blocks(members: DataFrame, crowds: HotKeys, block_size: int) -> DataFrame:
    """Add each set's ``block``, ``neighbourhood`` and neighbourhood totals (``blocks``, ``all_copies``)."""
    is_core = F.col("root").isNotNull()
    size = F.struct(
        F.ceil(F.sum("places") / block_size).alias("blocks"),
        F.sum("copies").alias("all_copies"),
    )
    sizes = (
        members.groupBy("anchor", is_core.alias("is_core"))
        .agg(size.alias("size"))
        .groupBy("anchor")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("is_core", "size"))).alias(
                "sizes"
            )
        )
    )
    with_sizes = lookup(members, sizes, ["anchor"], "inner", crowds)
    return (
        flatten_struct(with_sizes.withColumn("sizes", F.col("sizes")[is_core]), "sizes")
        .withColumn("neighbourhood", F.xxhash64("anchor", is_core))
        .withColumn(
            "block", F.array("neighbourhood", F.pmod(F.xxhash64("digest"), "blocks"))
        )
    )


def _assign_tiles(block_assignments: DataFrame, buckets: _SharedBuckets) -> DataFrame:
    """Return each ``set`` with ``places``, an array of its (``tile``, ``side``) assignments."""
    neighbourhood_info = F.struct("neighbourhood", "blocks").alias("met")
    bucket_neighbourhoods = (
        buckets.entries.join(block_assignments, "set")
        .select("bucket", neighbourhood_info)
        .distinct()
    )
    candidate_neighbourhoods = (
        buckets.hand_out(bucket_neighbourhoods)
        .groupBy("set")
        .agg(F.collect_set("met").alias("met"))
    )

    def needs_comparison(other: Column) -> Column:
        return F.col("root").isNull() | (
            other["neighbourhood"] != F.col("neighbourhood")
        )

    def build_neighbourhood_assignments(other: Column) -> Column:
        def build_assignment(block_index: Column) -> Column:
            block = F.array(other["neighbourhood"], block_index)
            tile = F.concat(F.least("block", block), F.greatest("block", block))
            return F.struct(tile.alias("tile"), (F.col("block") > block).alias("side"))

        return F.transform(F.sequence(F.lit(0), other["blocks"] - 1), build_assignment)

    assignments = F.flatten(
        F.transform(F.filter("met", needs_comparison), build_neighbourhood_assignments)
    )
    return block_assignments.join(candidate_neighbourhoods, "set").select(
        "set", assignments.alias("places")
    )


def _similarity_to_centre(width: int, texts: pa.Array, centres: pa.Array) -> dict:
    encoded = centres.dictionary_encode()
    centre_sets = build_ngram_sets(encoded.dictionary, width)
    similarities = []
    for ngrams, centre_index in zip(
        build_ngram_sets(texts, width), encoded.indices.tolist()
    ):
        intersection_size = len(
            np.intersect1d(ngrams, centre_sets[centre_index], assume_unique=True)
        )
        similarities.append(
            intersection_size
            / (len(ngrams) + len(centre_sets[centre_index]) - intersection_size)
        )
    return {"similarity": similarities}


def _verify(join: JaccardJoinConfig, tile: pa.Table) -> pa.Table:
    """Return a tile's linked sets, each with its spanning tree root and linked document count."""
    tile = tile.sort_by("side")
    sets = build_ngram_sets(tile["text"].combine_chunks(), join.width)
    block_pair = tile["tile"][0].as_py()
    n_left = np.count_nonzero(~tile["side"].to_numpy())

    adjacency = np.zeros((len(sets), len(sets)), bool)
    if block_pair[:2] == block_pair[2:]:
        adjacency = np.triu(jaccard_similarities(sets) >= join.threshold, 1)
    else:
        adjacency[:n_left, n_left:] = (
            jaccard_similarities(sets[:n_left], sets[n_left:]) >= join.threshold
        )
    adjacency |= adjacency.T

    set_ids = roots = tile["set"].to_numpy()
    while (
        (min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table({"set": set_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )
