import pytest

from pairgauge.catalog import QUERIES
from pairgauge.cli import EXIT_BAD_INPUT, EXIT_RELEASE_FAILED, EXIT_SUCCESS, main
from pairgauge.schema import ER_TABLE, EXCEPTION_TABLE, RERUN_TABLE, TRUTH_TABLE
from pairgauge.sources.tables import register_tables
from tests.support.compare import to_sorted_tuples
from tests.support.rows import append_rows, make_pair


@pytest.fixture
def data_dir(tmp_path):
    """Write five pairs that the baseline matcher classifies correctly and the rerun misclassifies."""
    rows = [make_pair(f"s{i}", "t") for i in range(5)]
    append_rows(tmp_path, ER_TABLE, rows)
    append_rows(tmp_path, TRUTH_TABLE, rows)
    append_rows(tmp_path, RERUN_TABLE, [row | {"er_rank": 2} for row in rows])
    append_rows(tmp_path, EXCEPTION_TABLE, [])
    return str(tmp_path)


def test_audits_catalog_tables_by_default(spark, data_dir, capsys):
    register_tables(spark, data_dir, ER_TABLE, TRUTH_TABLE, EXCEPTION_TABLE)
    assert main([]) == EXIT_SUCCESS
    stdout = capsys.readouterr().out
    assert "|source_primary_key|" in stdout
    assert "\nmatching_records: 5" in stdout


def test_audit_with_config_file_writes_output(spark, data_dir, tmp_path):
    (tmp_path / "trial.json").write_text('{"er_table": "er_rerun"}')
    args = f"audit --data-dir {data_dir} --config {tmp_path}/trial.json --batch-id 7"
    assert (
        main([*args.split(), "--output", f"{tmp_path}/out", "--format", "json"])
        == EXIT_SUCCESS
    )
    saved_df = spark.read.json(f"{tmp_path}/out")
    assert to_sorted_tuples(saved_df, "error_matrix", "batch_id") == [("FN", "7")] * 5


def test_run_writes_query_tables_to_store(data_dir, tmp_path, capsys):
    store_dir = tmp_path / "store"
    assert (
        main(["run", "reconcile_pairs", "--data-dir", data_dir, f"--store={store_dir}"])
        == EXIT_SUCCESS
    )
    assert (store_dir / "unkeyed").is_dir()
    assert "mismatch_type" in capsys.readouterr().out


def test_gate_exit_code_reflects_result(data_dir, tmp_path):
    assert main(["gate", "--data-dir", data_dir]) == EXIT_RELEASE_FAILED
    append_rows(
        tmp_path,
        RERUN_TABLE,
        [make_pair(f"s{i}", "t", row_id=10 + i) for i in range(5)],
    )
    assert main(["gate", "--data-dir", data_dir]) == EXIT_SUCCESS


def test_diff_compares_tables_by_key(spark, data_dir, tmp_path):
    table_paths = [f"{data_dir}/{name}.parquet" for name in (ER_TABLE, RERUN_TABLE)]
    assert (
        main(["diff", *table_paths, "--keys", "row_id", "--output", f"{tmp_path}/out"])
        == EXIT_SUCCESS
    )
    assert (
        to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "mismatches_columns")
        == [("er_rank",)] * 5
    )


def test_diff_rejects_duplicate_keys(data_dir, capsys):
    table_path = f"{data_dir}/{ER_TABLE}.parquet"
    assert (
        main(["diff", table_path, table_path, "--keys", "target_primary_key"])
        == EXIT_BAD_INPUT
    )
    assert "5 rows with {'target_primary_key': 't'}" in capsys.readouterr().err


def test_invalid_input_prints_error_message(tmp_path, capsys):
    assert main(["audit", "--data-dir", str(tmp_path)]) == EXIT_BAD_INPUT
    assert "er_pairs.parquet" in capsys.readouterr().err
    assert (
        main(["run", "error_matrix", "--data-dir", "data", "--store", "store"])
        == EXIT_BAD_INPUT
    )
    assert "stores no tables" in capsys.readouterr().err


def test_list_prints_all_queries_with_descriptions(capsys):
    assert main(["list"]) == EXIT_SUCCESS
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
