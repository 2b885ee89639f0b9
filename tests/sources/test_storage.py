from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pairgauge import ConfigError
from pairgauge.sources.batches import PARTITIONS_SETTING, BatchLog, UpsertTable
from pairgauge.sources.storage import (
    IterationCheckpointer,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_shared_folder,
)
from tests.support.compare import to_sorted_tuples
from tests.support.failures import failing_rows
from tests.support.rows import make_dataframe

TYPES = {"key": "string", "version": "int"}


def mock_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def get_input_file_path(df):
    return Path(df.inputFiles()[0].removeprefix("file://"))


def test_cluster_requires_checkpoint_dir():
    assert (
        get_shared_folder(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_path = get_input_file_path(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        inner_path = get_input_file_path(materialize(spark.range(3), "inside"))
        assert inner_path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
    assert outer_path.exists()
    assert not inner_path.exists()


def test_intermediate_tables_are_deleted(spark):
    checkpointer = IterationCheckpointer("step")
    files = []

    def double_twice():
        df = spark.range(3)
        for _ in range(2):
            df, _ = checkpointer.store(df.selectExpr("2 * id AS id"), size=F.count("*"))
            files.append(get_input_file_path(df))
        assert [file.exists() for file in files] == [False, True]
        return df

    assert to_sorted_tuples(
        materialize_with_cleanup(spark, double_twice, "result")
    ) == [(0,), (4,), (8,)]
    assert not files[-1].exists()


def test_rewriting_batch_overwrites_only_that_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), TYPES)
    assert to_sorted_tuples(log.read()) == []
    log.write(make_dataframe([("a", 1)], **TYPES), 0)
    log.write(make_dataframe([("b", 1)], **TYPES), 1)
    log.write(make_dataframe([("c",)], key="string"), 0)
    assert to_sorted_tuples(log.read()) == [("b", 1, 1), ("c", None, 0)]


def test_failed_batch_write_is_not_committed(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), TYPES)
    with failing_rows(spark, "key") as failing_df:
        log.write(failing_df, 0)
    assert log.batches() == []


def test_upserts_keep_highest_version_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), TYPES, ["key"], ["version"], compact_after=2
    )
    table.initialize(make_dataframe([("a", None), ("b", None)], **TYPES))
    table.initialize(make_dataframe([("ignored", None)], **TYPES))
    for batch_id, row in enumerate(
        [("a", 5), (None, 1), ("a", 4), (None, 2), ("c", 1)]
    ):
        table.upsert(make_dataframe([row], **TYPES), batch_id)

    assert table.snapshots.batches()[1:] == [1, 3]
    assert to_sorted_tuples(table.read()) == [
        (None, 2),
        ("a", 5),
        ("b", None),
        ("c", 1),
    ]
    assert to_sorted_tuples(table.read(before=3)) == [(None, 1), ("a", 5), ("b", None)]
    assert to_sorted_tuples(
        table.read(only=make_dataframe([("a",)], key="string"))
    ) == [("a", 5)]


def test_lookup_and_compaction_prune_partitions(spark, tmp_path, configure):
    def get_partitions(df):
        return {Path(file).parent.name for file in df.inputFiles()}

    def open_table():
        return UpsertTable(spark, str(tmp_path), TYPES, ["key"], compact_after=1)

    configure({PARTITIONS_SETTING: 5})
    open_table().initialize(make_dataframe([(f"k{i}", 0) for i in range(100)], **TYPES))
    configure({PARTITIONS_SETTING: 3})
    table = open_table()
    change_df = make_dataframe([("k7", 1)], **TYPES)
    table.upsert(change_df, 0)

    assert len(get_partitions(table.read())) == 5
    assert len(get_partitions(table.read(only=change_df))) == 1
    assert get_partitions(table.snapshots.read([0])) == get_partitions(
        table.read(only=change_df)
    )
    assert to_sorted_tuples(table.read(only=change_df)) == [("k7", 1)]
    assert to_sorted_tuples(table.read().groupBy("version").count()) == [
        (0, 99),
        (1, 1),
    ]
