"""Exact similarity join for texts within edit distance two, without an all-pairs comparison.

Texts are first bucketed by blocking key, and are compared once either side of a bucket is small.
In an oversized bucket, the indexed texts are split into four even segments. Two edits affect at
most two segments, so a matching probe contains the other two, at offsets determined by how the
edits changed the length. Each choice of two segments to keep defines a new bucket. The edits then
lie in the remaining half of the text, which is split in the same way if that bucket is still
oversized.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairgauge.functions.values import literal_struct_array
from pairgauge.operators.joins import salted_lookup
from pairgauge.operators.reshape import union_all
from pairgauge.sources.storage import materialize_with_metrics

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 4
# A shape omits the segment ranges [a, b) and [c, d). The growth fields hold the net change in
# length, in code points, that edits caused in each of these two gaps.
_SHAPE_TYPES = dict.fromkeys(
    ("a", "b", "c", "d", "first_growth", "second_growth"), "int"
)


def find_fuzzy_matches(
    texts: DataFrame, blocking_keys: Sequence[str], split_threshold: int = 500
) -> DataFrame:
    """Match each probe to every indexed text in its block within edit distance two.

    ``texts`` must have distinct rows of the blocking keys, ``text`` and ``is_probe``, without nulls.
    Returns the blocking keys, the probe's ``text``, the matching ``close_text`` and their
    ``distance``. A bucket is compared directly if either side has at most ``split_threshold``
    texts, as that is cheaper than splitting it.
    """
    id_columns = [*blocking_keys, "text", "is_probe"]
    initial_columns = {"bucket": F.xxhash64(*blocking_keys), "rest": F.col("text")}
    entries = texts.select(*id_columns).withColumns(initial_columns)
    candidate_dfs = []
    while True:
        entries, counts = materialize_with_metrics(
            salted_lookup(
                entries,
                _find_shared_buckets(entries, split_threshold),
                ["bucket"],
                "inner",
            ),
            "buckets",
            crowded=F.count_if("is_crowded"),
        )
        candidate_dfs.append(entries.where(~F.col("is_crowded")))
        if not counts["crowded"]:
            return _match_within_buckets(union_all(candidate_dfs), blocking_keys)
        entries = _refine_buckets(entries.where("is_crowded"), id_columns)


def _find_shared_buckets(entries: DataFrame, split_threshold: int) -> DataFrame:
    """Find buckets with texts on both sides, flagging the smaller side and whether to split."""
    is_probe = F.col("is_probe")
    probe_count = F.count_if(is_probe)
    indexed_count = F.count_if(~is_probe)
    is_splittable = F.bool_or(~is_probe & (F.length("rest") > MAX_EDIT_DISTANCE))
    buckets = entries.groupBy("bucket").agg(
        F.least(probe_count, indexed_count).alias("partners"),
        (probe_count < indexed_count).alias("has_fewer_probes"),
        (is_splittable & (F.least(probe_count, indexed_count) > split_threshold)).alias(
            "is_crowded"
        ),
    )
    # Force a sort-merge join: Spark's size estimates ignore the per-text fan-out, so it might broadcast.
    return buckets.where(F.col("partners") > 0).drop("partners").hint("merge")


def _match_within_buckets(
    entries: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Join each bucket's smaller side to its larger side and filter the pairs by edit distance."""
    join_keys = ["bucket", *blocking_keys]
    is_probe = F.col("is_probe")
    is_smaller_side = is_probe == F.col("has_fewer_probes")
    smaller_side = entries.where(is_smaller_side).select(
        *join_keys, F.col("text").alias("partner")
    )
    text, candidate = F.col("text"), F.col("partner")
    return (
        salted_lookup(
            entries.where(~is_smaller_side),
            smaller_side.hint("merge"),
            join_keys,
            "inner",
        )
        .select(
            *blocking_keys,
            F.when(is_probe, text).otherwise(candidate).alias("text"),
            F.when(is_probe, candidate).otherwise(text).alias("close_text"),
            F.levenshtein(text, candidate, MAX_EDIT_DISTANCE).alias("distance"),
        )
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _refine_buckets(entries: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Emit one entry per shape, bucketed by its kept segments, with its gaps as the new ``rest``."""
    a, b, c, d, first_delta, second_delta = map(F.col, _SHAPE_TYPES)
    total_delta = first_delta + second_delta
    indexed_length = F.length("rest") - total_delta

    def get_offset(segment: Column) -> Column:
        return (segment * indexed_length / _NUM_SEGMENTS).cast("int")

    def get_substring(start: Column, end: Column) -> Column:
        return F.col("rest").substr(start + 1, end - start)

    gaps = [
        (get_offset(a), get_offset(b) + first_delta),
        (get_offset(c) + first_delta, get_offset(d) + total_delta),
    ]
    kept_spans = [
        (F.lit(0), gaps[0][0]),
        (gaps[0][1], gaps[1][0]),
        (gaps[1][1], F.length("rest")),
    ]
    bucket = F.xxhash64(
        "bucket", a, d, indexed_length, *(get_substring(*span) for span in kept_spans)
    )
    shapes = F.when(F.col("is_probe"), _enumerate_shapes(edited=True)).otherwise(
        _enumerate_shapes(edited=False)
    )
    return (
        entries.select("*", F.inline(shapes))
        .where((gaps[0][0] <= gaps[0][1]) & (gaps[1][0] <= gaps[1][1]))
        .select(
            *id_columns,
            bucket.alias("bucket"),
            F.concat(*(get_substring(*gap) for gap in gaps)).alias("rest"),
        )
    )


def _enumerate_shapes(edited: bool) -> Column:
    """Enumerate every pair of segments to omit, with all possible length changes if ``edited``."""
    shapes = []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        if second == first + 1:
            # Adjacent segments form a single gap, which also covers two edits in the same segment.
            bounds = (first, first, first, second + 1)
            deltas = product([0], range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1))
        else:
            bounds = (first, first + 1, second, second + 1)
            deltas = product((-1, 0, 1), repeat=2)
        shapes += [(*bounds, *delta) for delta in deltas if edited or delta == (0, 0)]
    return literal_struct_array(
        [dict(zip(_SHAPE_TYPES, shape)) for shape in shapes], _SHAPE_TYPES
    )
