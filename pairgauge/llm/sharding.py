"""Partition a corpus into shards, minimising the size of the largest shard.

Rows form atomic groups ordered by a 64-bit hash, and each shard is a contiguous range of groups.
A binary search finds the smallest capacity at which greedy packing fits all groups into the shards.

The search never collects all groups. It works on the sizes of hash ranges and assumes that a
multi-group range can be split anywhere, so its capacity is a lower bound. Spark then re-aggregates
the ranges around the cut points at a finer granularity, until all cuts fall between groups and the
bound is optimal. Rows are processed with DataFrame functions only and shuffled once, to number them.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable
from itertools import accumulate
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairgauge.llm.copies import with_copy_numbers
from pairgauge.llm.texts import unique_column_name, valid_utf8_text
from pairgauge.sources.storage import materialize

# Split each range into 2**8 subranges, or 2**4 if there are more than 2**8 ranges to refine.
_STEP_BITS = 8
_SMALL_STEP_BITS = 4
# Maximum number of times the refinement margin around the cut points can double.
_MAX_DOUBLINGS = 4
# Rows are numbered in this many independent buckets per shuffle partition.
_BUCKETS_PER_PARTITION = 8


class _KeyRange(NamedTuple):
    """An inclusive range of group keys, ``first`` to ``last``, that differ only in their low ``bits``."""

    first: int
    last: int
    bits: int
    size: int
    rows: int


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one for the trailing separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``group_key``, and zero-based ``shard`` and ``slot`` columns to each row.

    ``size`` defaults to ``text_size``; nulls and values below 1 are treated as 1. ``group`` defaults
    to the text, with null treated as empty. Shards are ordered by ``group_key``. Among partitionings
    with the smallest capacity, a balanced one is chosen. Slots are contiguous within a shard and
    ordered by a hash of ``doc_id``, so even a very large group is numbered across many tasks.

    Duplicate rows and rows without an id each get a unique slot, and are also spread across tasks
    to avoid skew. Shards can be empty if there are few groups or one is much larger than the rest.
    Existing columns with the output names are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there has to be at least one shard")
    keyed_docs = docs.withColumns(
        {
            "size": F.greatest(text_size() if size is None else size, F.lit(1)).cast(
                "long"
            ),
            "group_key": F.xxhash64(valid_utf8_text() if group is None else group),
        }
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = _BUCKETS_PER_PARTITION * num_partitions // num_shards + 1
    bucket_col, first_slot_col, copy_col = (
        unique_column_name(docs, name) for name in ("lane", "first_slot", "copy")
    )
    keyed_docs = (
        with_copy_numbers(keyed_docs, F.col("group_key"), copy_col)
        .withColumn(
            bucket_col,
            F.pmod(F.xxhash64("doc_id", "group_key", copy_col), F.lit(num_buckets)),
        )
        .drop(copy_col)
    )
    sizes = materialize(keyed_docs.select("group_key", "size", bucket_col), "sizes")
    shard_id = _count_keys_up_to(
        _find_shard_boundaries(sizes, num_shards), F.col("group_key")
    )

    # Small enough to broadcast: one row per shard and bucket, regardless of corpus size.
    running_window = Window.partitionBy("shard").orderBy(bucket_col)
    bucket_offsets = (
        sizes.groupBy(shard_id.alias("shard"), bucket_col)
        .count()
        .select(
            F.struct("shard", bucket_col),
            F.sum("count").over(running_window) - F.col("count"),
        )
        .toDF(bucket_col, first_slot_col)
    )
    sharded_docs = (
        keyed_docs.withColumn("shard", shard_id)
        .withColumn(bucket_col, F.struct("shard", bucket_col))
        .join(F.broadcast(bucket_offsets), bucket_col, "left")
    )
    bucket_window = Window.partitionBy(bucket_col).orderBy(
        F.xxhash64("doc_id"), "doc_id", "group_key"
    )
    slot = F.col(first_slot_col) + F.row_number().over(bucket_window) - 1
    return sharded_docs.withColumn("slot", slot).drop(bucket_col, first_slot_col)


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


class _CumulativeRanges:
    """Sorted key ranges with prefix sums. An offset is the total size of all preceding data."""

    def __init__(self, ranges: Iterable[_KeyRange]) -> None:
        self.ranges = sorted(ranges)
        self.edges = [0, *accumulate(key_range.size for key_range in self.ranges)]
        self.total = self.edges[-1]

    def cut_near(self, offset: int, upward: bool = False) -> int:
        """Return the nearest valid cut point at or below ``offset`` (at or above if ``upward``)."""
        offset = min(max(offset, 0), self.total)
        i = bisect_right(self.edges, offset) - 1
        if self.edges[i] < offset and self.ranges[i].first == self.ranges[i].last:
            return self.edges[i + upward]
        return offset

    def fits(self, capacity: int, num_shards: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = self.cut_near(offset + capacity)
        return offset == self.total

    def cuts(self, num_shards: int) -> list[int]:
        """Return the start offset of each shard after the first, at the smallest feasible capacity."""
        capacity = bisect_left(
            range(self.total), True, key=lambda size: self.fits(size, num_shards)
        )
        min_offsets = [self.total]
        for _ in range(num_shards - 1):
            min_offsets.append(self.cut_near(min_offsets[-1] - capacity, upward=True))

        cuts, offset = [], 0
        for remaining in range(num_shards - 1, 0, -1):
            even_split = offset + (self.total - offset) // (remaining + 1)
            lower = self.cut_near(even_split)
            upper = self.cut_near(even_split + 1, upward=True)
            preferred_cut = (
                lower
                if lower > offset and even_split - lower <= upper - even_split
                else upper
            )
            offset = min(
                max(preferred_cut, min_offsets[remaining]),
                self.cut_near(offset + capacity),
            )
            cuts.append(offset)
        return cuts

    def coarse_near(self, cuts: list[int], margin: int = 0) -> set[_KeyRange]:
        """Return the multi-group ranges that are split by a cut or closer to one than ``margin``."""
        coarse_ranges = set()
        for cut in cuts:
            start = max(bisect_right(self.edges, cut - margin) - 1, 0)
            nearby_ranges = self.ranges[start : bisect_left(self.edges, cut + margin)]
            coarse_ranges.update(
                key_range
                for key_range in nearby_ranges
                if key_range.first < key_range.last
            )
        return coarse_ranges


def _find_shard_boundaries(sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the starting group key of each shard after the first."""
    new_ranges = _measure(sizes, F.lit(64 - _STEP_BITS))
    histogram, doublings = _CumulativeRanges(new_ranges), 0
    # Each shard can fall short of capacity by up to one group, so the cuts drift like a random walk.
    drift = (
        isqrt(num_shards)
        * histogram.total
        // max(sum(key_range.rows for key_range in new_ranges), 1)
    )
    while split_ranges := histogram.coarse_near(cuts := histogram.cuts(num_shards)):
        if not split_ranges.issubset(new_ranges):
            doublings = min(doublings + 1, _MAX_DOUBLINGS)
        coarse_ranges = histogram.coarse_near(cuts, drift << doublings)
        new_ranges = _measure(sizes, _subrange_bits(coarse_ranges))
        histogram = _CumulativeRanges(
            [*(r for r in histogram.ranges if r not in coarse_ranges), *new_ranges]
        )
    return [
        histogram.ranges[bisect_left(histogram.edges, cut)].first
        for cut in cuts
        if cut < histogram.total
    ]


def _subrange_bits(coarse_ranges: set[_KeyRange]) -> Column:
    """Build the ``bits`` expression for refining ranges. Those with few rows split into single groups."""
    step = _STEP_BITS if len(coarse_ranges) <= 1 << _STEP_BITS else _SMALL_STEP_BITS
    prefixes = defaultdict(list)
    for key_range in coarse_ranges:
        refined_bits = (
            max(key_range.bits - step, 0) if key_range.rows > 1 << _STEP_BITS else 0
        )
        prefixes[key_range.bits, refined_bits].append(
            f"{key_range.first >> key_range.bits}L"
        )
    # Build a single SQL expression to avoid a JVM call for each of thousands of prefixes.
    cases = (
        f"WHEN shiftright(group_key, {bits}) IN ({', '.join(literals)}) THEN {refined_bits}"
        for (bits, refined_bits), literals in prefixes.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _measure(sizes: DataFrame, bits: Column) -> list[_KeyRange]:
    """Aggregate keys into ranges by the prefix above their low ``bits``, skipping null ``bits``."""
    ranges = (
        sizes.withColumn("bits", bits)
        .where(F.col("bits").isNotNull())
        .groupBy("bits", F.expr("shiftright(group_key, bits)"))
        .agg(
            F.min("group_key").alias("first"),
            F.max("group_key").alias("last"),
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
        )
    )
    return [_KeyRange(*row) for row in ranges.select(*_KeyRange._fields).collect()]


def _count_keys_up_to(sorted_keys: list[int], key: Column) -> Column:
    """Count the keys less than or equal to ``key`` using binary search."""
    keys = F.lit(sorted_keys).cast("array<long>")
    steps = [1 << bit for bit in range(len(sorted_keys).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(keys, count + step - 1) <= key, count + step).otherwise(
            count
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)
