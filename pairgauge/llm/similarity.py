"""Jaccard similarity self-join on word n-grams using MinHash LSH, and near-duplicate removal.

Documents with identical n-gram sets are deduplicated first, so exact duplicates add no further
cost. Candidate pairs of distinct sets are generated from band hashes and verified in ``tiles``.
Similarity classes are the connected components of the verified links.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairgauge.llm.minhash import JaccardJoinConfig, choose_banding, signatures
from pairgauge.llm.texts import (
    document_key,
    unique_column_name,
    valid_utf8_text,
    with_text_metrics,
)
from pairgauge.llm.tiles import find_verified_links
from pairgauge.operators.graph import connected_components
from pairgauge.operators.joins import lookup
from pairgauge.operators.ranking import top_n_per_group
from pairgauge.operators.skew import find_hot_keys_from_counts
from pairgauge.sources.storage import materialize, materialize_with_cleanup


def find_similarity_classes(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``class_size`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their n-gram sets is at or above the
    threshold. Text is split on ASCII whitespace and lowercased. A class contains all directly or
    transitively linked documents, and its ``class_id`` is its smallest ``doc_id``.

    A text shorter than one n-gram is linked only to texts with the same words. Null and empty
    texts are linked to each other. Texts are never truncated. Duplicate rows count as linked
    documents. Rows with a null id are included; a class with only such rows has a null
    ``class_id``. Other columns of ``docs`` are ignored.
    """
    # Jaccard distance satisfies the triangle inequality, so two sets within half the maximum
    # distance of a third set are guaranteed to be linked.
    return _get_class_assignments(
        docs, join, core_similarity=(1 + join.threshold) / 2
    ).select(
        "key.doc_id",
        F.col("first.key.doc_id").alias("class_id"),
        "class_size",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep exactly one row per similarity class, choosing one with the smallest ``doc_id``."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    # Link counts are not needed here, and all sets linked to a centre share its class, so cores
    # can use the join threshold.
    assignments = _get_class_assignments(docs, join, core_similarity=join.threshold)
    representatives = assignments.where(F.col("key") == F.col("first.key"))
    deduplicated = top_n_per_group(
        docs.withColumn(key_col, document_key()), [key_col], ["doc_id"], 1, rank_col
    )
    return deduplicated.join(
        representatives.select(F.col("key").alias(key_col)), key_col, "left_semi"
    ).drop(key_col, rank_col)


def _get_class_assignments(
    docs: DataFrame, join: JaccardJoinConfig, core_similarity: float
) -> DataFrame:
    """Return each document's ``key``, ``n_links``, class representative (``first``) and class size."""
    compute = partial(_compute_class_assignments, docs, join, core_similarity)
    return materialize_with_cleanup(docs.sparkSession, compute, "classes")


def _compute_class_assignments(
    docs: DataFrame, join: JaccardJoinConfig, core_similarity: float
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), valid_utf8_text().alias("text"))
    banding = choose_banding(join.threshold, join.recall, join.max_hashes)
    signature_fn = partial(signatures, join.width, banding)
    doc_signatures = with_text_metrics(
        texts, signature_fn, "digest binary, n_grams long, buckets array<long>"
    )
    doc_signatures = materialize(doc_signatures.drop("text"), "signatures")

    id_nulls_last = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_sets = doc_signatures.groupBy("digest").agg(
        F.min(id_nulls_last).alias("first"),
        F.count("*").alias("copies"),
        *(F.any_value(name).alias(name) for name in ("n_grams", "buckets")),
    )
    sets = materialize(
        distinct_sets.withColumn("set", F.monotonically_increasing_id()), "sets"
    )

    keyed_sets = sets.withColumn("key", F.col("first.key"))
    verified_links = materialize(
        find_verified_links(keyed_sets, texts, join, core_similarity), "links"
    )
    edges = verified_links.where(F.col("set") != F.col("root")).selectExpr(
        "set AS u", "root AS v"
    )
    components = connected_components(edges).select(
        F.col("vertex").alias("set"), "component"
    )
    link_counts = verified_links.groupBy("set").agg(F.sum("links").alias("links"))
    set_assignments = materialize(
        sets.join(link_counts.join(components, "set"), "set", "left").select(
            "digest",
            "first",
            "copies",
            F.coalesce("component", "set").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        ),
        "classed-sets",
    )

    classes = set_assignments.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    hot_components = find_hot_keys_from_counts(classes, ["component"], "class_size")
    sets_with_class = lookup(
        set_assignments.drop("first", "copies"),
        classes,
        ["component"],
        "inner",
        hot_components,
    )
    hot_digests = find_hot_keys_from_counts(sets, ["digest"], "copies")
    doc_assignments = lookup(
        doc_signatures.select("key", "digest"),
        sets_with_class,
        ["digest"],
        "inner",
        hot_digests,
    )
    return doc_assignments.drop("digest", "component")
