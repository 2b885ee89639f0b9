from pairgauge.operators.reshape import fill_blank_text, with_rollup_totals
from pairgauge.operators.sides import TRUTH
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import make_dataframe


def test_fill_replaces_only_null_and_empty_strings_and_is_idempotent():
    df = make_dataframe(
        [(None, None), ("", float("nan")), (" ", 1.0)], text="string", number="double"
    )
    expected = [("null", None), ("null", float("nan")), (" ", 1.0)]
    assert_same_rows(to_sorted_tuples(fill_blank_text(df)), expected)
    assert_same_rows(to_sorted_tuples(fill_blank_text(fill_blank_text(df))), expected)


def test_rollup_level_distinguishes_null_dimension_from_grand_total():
    counts_df = make_dataframe([("crm", 2), (None, 3)], feed="string", pairs="bigint")
    assert to_sorted_tuples(with_rollup_totals(counts_df, ["feed"])) == [
        ("all", None, 5),
        ("feed", None, 3),
        ("feed", "crm", 2),
    ]


def test_suffix_is_added_and_removed_only_at_end_of_column_name():
    df = make_dataframe([], id="int", ground_truth_level="int")
    assert TRUTH.tag(df).columns == ["id_truth", "ground_truth_level_truth"]
    assert TRUTH.tag(df, ["id"]).columns == ["id_truth", "ground_truth_level"]
    assert TRUTH.untag(TRUTH.tag(df, ["id"])).columns == df.columns
