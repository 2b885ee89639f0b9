from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from pairgauge.llm import sharding
from pairgauge.llm.queries import shard_manifest
from pairgauge.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import make_documents, collect_ordered
from tests.support.rows import make_dataframe


def reference_minimax_capacity(sizes, num_shards):
    """Compute the minimax shard capacity by dynamic programming over prefixes of the groups."""
    capacities = prefix_sums = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        prev_capacities = capacities
        capacities = []
        split = 0
        for total in prefix_sums:
            while prev_capacities[split] < total - prefix_sums[split]:
                split += 1
            capacities.append(
                min(prev_capacities[split], total - prefix_sums[max(split - 1, 0)])
            )
    return capacities[-1]


def check_minimax_shard_loads(sharded_df, num_shards):
    rows = sorted(sharded_df.select("group_key", "shard", "slot", "size").collect())
    group_sizes, loads = Counter(), Counter()
    for row in rows:
        group_sizes[row.group_key] += row.size
        loads[row.shard] += row.size
    assert len({row[:2] for row in rows}) == len(group_sizes)
    assert [row.shard for row in rows] == sorted(row.shard for row in rows)
    assert set(loads) <= set(range(num_shards))
    for shard in loads:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert max(loads.values()) == reference_minimax_capacity(
        group_sizes.values(), num_shards
    )
    return loads


@pytest.mark.parametrize(
    ("rows", "shards"), [(3, 8), (40, 1), (40, 8), (20_000, 8), (5000, 50)]
)
def test_minimizes_max_shard_size(rows, shards):
    rng = Random(rows)
    records = [
        (doc_id, rng.randrange(rows), int(rng.paretovariate(1.5)))
        for doc_id in range(rows)
    ]
    docs = make_dataframe(records, doc_id="bigint", host="int", tokens="int")
    sharded_df = assign_shards(docs, shards, size=F.col("tokens"), group=F.col("host"))
    loads = check_minimax_shard_loads(sharded_df, shards)
    assert sum(loads.values()) == sum(size for _, _, size in records)


def test_finds_optimal_boundaries_for_many_shards_with_few_ranges_and_passes(
    spark, monkeypatch
):
    original_measure = sharding._measure
    pass_results = []

    def measure_spy(*args):
        pass_results.append(original_measure(*args))
        return pass_results[-1]

    monkeypatch.setattr(sharding, "_measure", measure_spy)
    docs = spark.range(600_000).selectExpr(
        "id AS doc_id", "1 + pmod(hash(id), 4000) AS tokens"
    )
    sharded_df = assign_shards(docs, 300, size=F.col("tokens"), group=F.col("doc_id"))
    table = sharded_df.toArrow().sort_by("group_key")
    assert len(pass_results) <= 8 and sum(map(len, pass_results)) < len(table) / 2

    loads = table.group_by("shard").aggregate([("size", "sum")])["size_sum"].to_pylist()
    reduced_capacity = max(loads) - 1
    num_shards = 1
    load = 0
    for size in table["size"].to_pylist():
        num_shards, load = (
            (num_shards, load + size)
            if load + size <= reduced_capacity
            else (num_shards + 1, size)
        )
    assert num_shards > len(loads) == 300


def test_equal_size_groups_are_distributed_evenly():
    sharded_df = assign_shards(make_documents(f"{i:03}" for i in range(17)), 8)
    assert sorted(check_minimax_shard_loads(sharded_df, 8).values()) == [8] * 7 + [12]


def test_oversized_group_is_not_split():
    docs = make_documents(["the same"] * 300 + [f"text {i}" for i in range(600)])
    loads = check_minimax_shard_loads(assign_shards(docs, 8), 8)
    assert max(loads.values()) == 300 * 9


def test_manifest_measures_utf8_bytes_without_python_udfs(spark, tmp_path):
    make_documents([None, "", "é", "123456789"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = shard_manifest(spark, str(tmp_path))
    assert collect_ordered(manifest_df, "size", "text_crc32") == [
        (1, 0),
        (1, 0),
        (3, 0x0E048D3E),
        (10, 0xCBF43926),
    ]
    assert "Python" not in manifest_df._jdf.queryExecution().toString()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents(map(str, range(50))), 2), str(tmp_path / "shards")
    )
    slots = [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=1")).collect()
    ]
    assert slots and slots == list(range(len(slots)))
