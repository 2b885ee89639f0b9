import gzip
import logging
from dataclasses import asdict
from datetime import datetime, timedelta, timezone
from math import nan

import pytest
from pyspark.sql import functions as F

from pairgauge import (
    DEFAULT_CONFIG,
    Audit,
    AuditNotRunError,
    ConfigError,
    RecordComparison,
)
from pairgauge.catalog import QUERIES
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from pairgauge.plans.audit.reconcile import reconcile_pairs
from pairgauge.plans.audit.statuses import load_er, load_truth, null_filled_pairs
from pairgauge.plans.audit.validation import run_folder_audit, validation_export
from pairgauge.schema import (
    MISMATCH_CODE,
    ENTITY_ID,
    ER_STATUS,
    ERROR_CLASS,
    KEYS,
    SOURCE_KEY,
    TRUTH_STATUS,
)
from pairgauge.sources.exports import write_export
from tests.support.compare import (
    assert_same_table,
    index_by_key,
    run_sql_definition,
    to_sorted_tuples,
)
from tests.support.rows import (
    append_rows,
    er_table,
    exception_table,
    make_pair,
    truth_table,
)

ER_ROWS = [
    make_pair("same", "t"),
    make_pair("moved", "t", target_entity_id="E2"),
    make_pair("extra", "t"),
]
TRUTH_ROWS = [
    make_pair("same", "t"),
    make_pair("same", "t"),
    make_pair("moved", "t"),
    make_pair("missing", "t"),
]


def build_audit(er, truth, **settings):
    er.createOrReplaceTempView("proposed")
    truth.createOrReplaceTempView("reviewed")
    tables = {
        "er_table": "proposed",
        "truth_table": "reviewed",
        "exception_table": None,
    }
    return Audit(config=DEFAULT_CONFIG.override(**tables, **settings))


def build_small_audit(**settings):
    return build_audit(er_table(*ER_ROWS), truth_table(*TRUTH_ROWS), **settings)


def test_show_prints_and_returns_report(capsys):
    columns = [
        SOURCE_KEY,
        ERROR_CLASS,
        MISMATCH_CODE,
        "mismatch_deviation",
        "mismatch_type",
    ]
    audit = build_small_audit(report_columns=columns, exception_pairs=[("moved", "t")])
    audit.run()
    report = audit.show()
    assert report.columns == columns
    assert to_sorted_tuples(report) == [
        (None, None, "0" * 21, 87, "Record Missing from ER Output"),
        ("extra", None, "0" * 21, 87, "Extra Record in ER Output"),
        ("moved", "FP", "1" * 18 + "0" + "1" * 10, 4, "Only WE_PID mismatch"),
        ("same", "TP", "1" * 29, 0, "NA"),
    ]
    assert "Only WE_PID mismatch" in capsys.readouterr().out


@pytest.mark.parametrize("crowded_from", [1, 100])
def test_truth_deduplication_merges_nan_and_null_but_not_signed_zeros(
    configure, crowded_from
):
    configure({HOT_KEY_ROWS_SETTING: crowded_from})
    scores = {"nan": [nan, nan], "null": [None, None], "zero": [0.0, -0.0, 0.0]}
    truth_rows = [
        make_pair(key, "t", city_score=score) for key in scores for score in scores[key]
    ]
    result = build_audit(
        er_table(*(make_pair(key, "t") for key in scores)), truth_table(*truth_rows)
    ).run()
    assert to_sorted_tuples(result, SOURCE_KEY) == [
        ("nan",),
        ("null",),
        ("zero",),
        ("zero",),
    ]


def test_reads_catalog_tables_by_qualified_name(spark, tmp_path):
    table_names = {
        "er_table": "spark_catalog.matching.scored",
        "truth_table": "matching.reviewed",
    }
    spark.sql(f"CREATE DATABASE matching LOCATION '{tmp_path}'")
    er_table(*ER_ROWS).write.saveAsTable(table_names["er_table"])
    truth_table(*TRUTH_ROWS).write.saveAsTable(table_names["truth_table"])
    audit = Audit(spark, DEFAULT_CONFIG.override(**table_names, exception_table=None))
    assert_same_table(audit.run("same batch"), build_small_audit().run("same batch"))


def test_save_overwrites_output_and_logs_counts(spark, tmp_path, caplog):
    write_export(spark.range(5), str(tmp_path))
    audit = build_small_audit()
    result = audit.run()
    with caplog.at_level(logging.INFO, "pairgauge"):
        audit.save(str(tmp_path))
        audit.save(str(tmp_path))

    assert_same_table(spark.read.parquet(str(tmp_path)), result)
    assert asdict(audit.counts()) == {
        "source_records": 3,
        "target_records": 4,
        "matching_records": 2,
        "mismatching_records": 1,
        "extra_records": 1,
        "missing_records": 1,
    }
    assert "'matching_records': 2" in caplog.text


def test_batch_id_defaults_to_utc_start_time():
    audit = build_small_audit()
    [(batch_id,)] = to_sorted_tuples(audit.run().select("batch_id").distinct())
    start_time = datetime.strptime(batch_id, "%Y%m%d%H%M%S").replace(
        tzinfo=timezone.utc
    )
    assert (
        timedelta(0) <= datetime.now(timezone.utc) - start_time < timedelta(minutes=5)
    )
    assert audit.run("20250601000000").first().batch_id == "20250601000000"


def test_reporting_or_writing_before_run_raises(tmp_path):
    audit = build_small_audit()
    for report_method in (audit.report, audit.show, audit.counts):
        with pytest.raises(AuditNotRunError, match="call run"):
            report_method()
    for write_method in (audit.save, audit.export):
        with pytest.raises(AuditNotRunError):
            write_method(str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "settings, complaint",
    [
        (
            {"selected_columns": [*KEYS, "feed"]},
            "table reviewed lacks the columns: feed",
        ),
        ({"sequence_column": "loaded"}, "table proposed lacks the columns: loaded"),
        ({"report_columns": "verdict"}, "lacks the columns: verdict"),
    ],
)
def test_config_error_names_missing_column(settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        build_small_audit(**settings).run()


def test_rejects_non_numeric_scores():
    er = er_table().withColumn("city_score", F.lit("high"))
    with pytest.raises(
        ConfigError, match="city_score of table proposed must be numeric"
    ):
        build_audit(er, truth_table()).run()


def test_result_is_independent_of_row_order_without_sequence_column():
    versions = [make_pair("s", "t", er_score=score) for score in (0.3, 0.7, 0.9)]

    def run_audit(rows):
        tables = (
            make_table(*rows).drop("row_id") for make_table in (er_table, truth_table)
        )
        return build_audit(*tables, sequence_column=None).run("1").toArrow()

    assert run_audit(versions).num_rows == 3
    assert_same_table(run_audit(versions), run_audit(versions[::-1]))


def test_custom_join_keys_use_latest_row_per_pair():
    er = er_table(make_pair("s", "t"), make_pair("s", "t", target_entity_id="E2"))
    truth = truth_table(make_pair("s", "u", target_entity_id="E2"), make_pair("s", "t"))
    result = build_audit(er, truth, key_columns=[SOURCE_KEY, ENTITY_ID]).run()
    assert to_sorted_tuples(result, ENTITY_ID, ERROR_CLASS, MISMATCH_CODE) == [
        (None, None, "0" * 21),
        ("E2", "TP", "10" + "1" * 27),
    ]


def test_custom_join_keys_do_not_report_superseded_rows_as_extra():
    er = er_table(
        make_pair("s", "t", target_entity_id="outdated"),
        make_pair("s", "t"),
        make_pair("x", "t"),
    )
    config = DEFAULT_CONFIG.override(key_columns=[SOURCE_KEY, ENTITY_ID])
    extra_df = RecordComparison(
        er, truth_table(make_pair("s", "u")), None, config
    ).extra()
    assert to_sorted_tuples(extra_df, SOURCE_KEY) == [("x",)]


@pytest.mark.parametrize("keep, expected", [(False, 0), (True, 1)])
def test_mismatch_with_null_source_key_is_kept_only_when_configured(keep, expected):
    er = er_table(make_pair(None, "t"))
    truth = truth_table(make_pair("", "t", er_rank=2))
    assert build_audit(er, truth, keep_null_keys=keep).run().count() == expected


@pytest.mark.parametrize(
    "settings, differing",
    [
        ({}, "source_last_name,source_city"),
        ({"names_by_word": True}, "source_first_name,source_city"),
        ({"fill_blanks": True}, "source_last_name"),
    ],
)
def test_name_and_blank_settings_control_mismatched_columns(settings, differing):
    er_row = make_pair(
        "s", "t", source_first_name="Ada", source_last_name="QUILL", source_city=""
    )
    truth_row = make_pair(
        "s", "t", source_first_name="Ida", source_last_name="quill", source_city=None
    )
    result = build_audit(er_table(er_row), truth_table(truth_row), **settings).run()
    assert to_sorted_tuples(result, "mismatches_columns") == [(differing,)]


def test_identify_missing_populates_keys_of_missing_records():
    missing_df = (
        build_small_audit(identify_missing=True).run().where("extra_or_missing_flag")
    )
    assert to_sorted_tuples(missing_df, *KEYS, ENTITY_ID, "er_score") == [
        ("missing", "t", "E1", None)
    ]


def test_supports_numeric_keys():
    numeric_keys = {key: F.col(key).cast("bigint") for key in KEYS}
    tables = (
        make_table(make_pair("1", "2"), make_pair("1", "3"))
        for make_table in (er_table, truth_table)
    )
    audit = build_audit(
        *(df.withColumns(numeric_keys) for df in tables), exception_pairs=[(1, 3)]
    )
    assert to_sorted_tuples(audit.run(), *KEYS, ERROR_CLASS) == [
        (1, 2, "TP"),
        (1, 3, "FP"),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("limit", [1, 10_000])
def test_result_and_counts_are_independent_of_hot_key_threshold(
    spark, awkward_dir, configure, limit
):
    configure({HOT_KEY_ROWS_SETTING: limit})
    audit = run_folder_audit(spark, awkward_dir)
    assert_same_table(
        audit.result.drop("batch_id"), run_sql_definition(awkward_dir, "audit_result")
    )
    [expected_counts] = run_sql_definition(
        awkward_dir, "validation_stage_counts"
    ).to_pylist()
    assert asdict(audit.counts()) == expected_counts


def test_result_supports_filtering_on_derived_columns_and_self_join():
    result = build_small_audit().run()
    mismatched_df = result.where(
        F.col(MISMATCH_CODE).contains("0") & (F.col("src_tgt_md5_hash_column") > "")
    )
    joined_df = mismatched_df.join(result.select(SOURCE_KEY), SOURCE_KEY)
    assert to_sorted_tuples(joined_df, SOURCE_KEY) == [("extra",), ("moved",)]


def test_matches_and_mismatches_are_separate_results():
    comparison = RecordComparison(er_table(*ER_ROWS), truth_table(*TRUTH_ROWS))
    assert to_sorted_tuples(comparison.matches(), SOURCE_KEY) == [("same",), ("same",)]
    assert to_sorted_tuples(
        comparison.mismatches(), ENTITY_ID, f"{ENTITY_ID}_truth"
    ) == [("E2", "E1")]


def test_exports_overwrite_existing_output_and_preserve_values(
    spark, awkward_dir, tmp_path
):
    for file_format in ("csv", "json", "orc"):
        write_export(spark.range(3), str(tmp_path / file_format), file_format)
    exported_df = validation_export(spark, awkward_dir, str(tmp_path))
    assert exported_df.select("batch_id").distinct().count() == 1
    for file_format in ("csv", "json", "orc"):
        format_df = exported_df.where(F.col("file_format") == file_format).drop(
            "file_format", "batch_id"
        )
        assert_same_table(format_df, run_sql_definition(awkward_dir, "audit_result"))


def test_text_exports_compress_to_less_than_half_size(spark, awkward_dir, tmp_path):
    validation_export(spark, awkward_dir, str(tmp_path))
    for file_format in ("csv", "json"):
        compressed_parts = [
            path.read_bytes() for path in (tmp_path / file_format).glob("part-*")
        ]
        assert (
            sum(map(len, compressed_parts))
            < sum(len(gzip.decompress(part)) for part in compressed_parts) / 2
        )


@pytest.mark.parametrize("options, suffix", [({}, ".gz"), ({"text_codec": None}, "")])
def test_text_exports_are_compressed_unless_codec_is_disabled(
    tmp_path, options, suffix
):
    audit = build_small_audit()
    audit.run()
    assert audit.export(str(tmp_path), ["json", "csv"], **options).count() == 8
    extensions = {path.name.partition(".")[2] for path in tmp_path.glob("*/part-*")}
    assert extensions == {f"json{suffix}", f"csv{suffix}"}


def test_load_er_by_table_name_derives_status_from_unselected_scores():
    er_table(
        make_pair("s", "t"), make_pair("s", "u", er_rank=2)
    ).createOrReplaceTempView("proposed")
    loaded_df = load_er("proposed", KEYS)
    assert loaded_df.columns == ["row_id", *KEYS, ER_STATUS]
    assert index_by_key(loaded_df, "row_id", ER_STATUS) == {
        1: "Matched",
        2: "NOT Matched",
    }


def test_load_truth_handles_missing_empty_duplicate_and_null_key_exceptions():
    truth = truth_table(make_pair("s", "t"), make_pair(None, "t"), make_pair("S", "t"))

    def get_inverted_row_ids(exceptions):
        loaded_df = load_truth(truth, exceptions)
        return to_sorted_tuples(
            loaded_df.where(F.col(TRUTH_STATUS) == "NOT Matched"), "row_id"
        )

    assert get_inverted_row_ids(None) == get_inverted_row_ids(exception_table()) == []
    assert get_inverted_row_ids(
        exception_table(("s", "t"), ("s", "t"), (None, "t"))
    ) == [(1,)]


@pytest.mark.parametrize("name", ["truth_match_status", "validation_run"])
def test_exception_table_is_optional_in_data_dir(spark, tmp_path, name):
    for table in ("er_pairs", "reviewed_pairs"):
        append_rows(tmp_path, table, [make_pair("s", "t")])
    assert to_sorted_tuples(QUERIES[name](spark, str(tmp_path)), TRUTH_STATUS) == [
        ("Matched",)
    ]


def test_temp_views_expose_both_inputs_before_null_filling(spark, awkward_dir):
    null_filled_pairs(spark, awkward_dir)
    views = {
        "source_data_view": "error_matrix",
        "target_data_view": "truth_match_status",
    }
    for view, definition in views.items():
        assert_same_table(
            spark.table(view), run_sql_definition(awkward_dir, definition)
        )


def test_pair_audit_quarantines_rows_with_missing_keys(spark, awkward_dir, tmp_path):
    reconcile_pairs(spark, awkward_dir, str(tmp_path))
    rows = run_sql_definition(awkward_dir, "pair_rows").to_pylist()
    expected = [(row["side"], row["row_id"]) for row in rows if not row["keyed"]]
    quarantined_rows = to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unkeyed")), "side", "row_id"
    )
    assert quarantined_rows == sorted(
        row for row in expected if row[0] in ("er", "truth")
    )
