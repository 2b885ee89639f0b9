from itertools import product

from pyspark.sql import functions as F

from pairgauge import RecordComparison, pair_up
from pairgauge.operators.sides import TRUTH
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from pairgauge.operators.text_lines import TextColumnPacker
from pairgauge.plans.audit.reconcile import select_audit_columns, reconcile
from pairgauge.schema import ER_TYPES, TRUTH_TYPES
from tests.support.compare import assert_same_table
from tests.support.rows import exception_table, make_dataframe, make_pair

# Synthetic values: the packer's delimiter and null marker, partial markers, and deliberately invalid UTF-8.
EDGE_CASE_TEXTS = [
    None,
    b"",
    b"a",
    b"\t",
    b"a\t",
    b"\\N",
    b"\\",
    b"N",
    b"\0\n",
    b"\xc3",
    b"\xa9",
]
EDGE_CASE_COLUMNS = ("source_first_name", "source_city")


def make_edge_case_df(rows, column_types):
    df = make_dataframe(
        rows, **column_types | dict.fromkeys(EDGE_CASE_COLUMNS, "binary")
    )
    return df.withColumns(
        {name: F.col(name).cast("string") for name in EDGE_CASE_COLUMNS}
    )


def make_edge_case_inputs():
    """Build inputs with every pairing of edge-case strings, plus duplicates, null keys and unmatched pairs."""
    er_rows, truth_rows = [], []
    for i, (name, er_value, truth_value) in enumerate(
        product(EDGE_CASE_COLUMNS, EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)
    ):
        er_rows.append(make_pair(str(i), "t", row_id=i, **{name: er_value}))
        truth_rows.append(make_pair(str(i), "t", row_id=i, **{name: truth_value}))
    er_rows += [
        *er_rows[:20],
        make_pair(None, "t"),
        make_pair("extra", "t", source_city=b"\t"),
    ]
    truth_rows += [*truth_rows[10:30], make_pair(None, "t"), make_pair("missing", "t")]
    return make_edge_case_df(er_rows, ER_TYPES), make_edge_case_df(
        truth_rows, TRUTH_TYPES
    )


def test_packing_round_trips_strings_byte_for_byte():
    values = list(product([*EDGE_CASE_TEXTS, "é 字 😀".encode()], repeat=2))
    df = make_edge_case_df(values, {})
    packer = TextColumnPacker(df, EDGE_CASE_COLUMNS, TRUTH)
    unpacked_df = packer.unfold(packer.fold(df))
    binary_df = unpacked_df.select(
        *(TRUTH(name).cast("binary") for name in EDGE_CASE_COLUMNS)
    )
    assert list(map(tuple, binary_df.collect())) == values


def test_packing_leaves_non_string_columns_unchanged():
    df = make_dataframe([(1234, 0.5)], postal_code="int", score="double")
    packer = TextColumnPacker(df, df.columns, TRUTH)
    assert_same_table(packer.unfold(packer.fold(df)), df)


def test_pair_audit_matches_full_row_join_on_edge_case_strings():
    inputs = make_edge_case_inputs()
    assert_same_table(
        reconcile(*inputs), select_audit_columns(pair_up(*inputs, how="full"))
    )


def test_record_audit_default_and_skew_plans_agree_on_edge_cases(configure):
    er, truth = make_edge_case_inputs()
    signed_zero_rows = [
        make_pair("2", "t", row_id=-1, er_score=0.0),
        make_pair("2", "t", row_id=-2, er_score=-0.0),
    ]
    truth = truth.union(make_dataframe(signed_zero_rows, **TRUTH_TYPES))
    exceptions = exception_table(("3", "t"), ("3", "t"), ("unknown", "t"), (None, "t"))

    def compare_records():
        records_df = RecordComparison(er, truth, exceptions).records(merge_copies=True)
        text_columns = [*EDGE_CASE_COLUMNS, *map(TRUTH.name, EDGE_CASE_COLUMNS)]
        hex_df = records_df.withColumns({name: F.hex(name) for name in text_columns})
        return hex_df.drop("opens_pair", "opens_truth_row")

    default_plan_df = compare_records()
    configure({HOT_KEY_ROWS_SETTING: 1})
    assert_same_table(default_plan_df, compare_records())
