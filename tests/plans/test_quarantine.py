import pytest
from pyspark.sql import functions as F

from pairgauge import ConfigError
from pairgauge.plans.inputs.quarantine import validate_inputs
from tests.support.compare import assert_same_table, to_sorted_tuples
from tests.support.rows import er_table, make_pair, truth_table


def test_keeps_valid_rows_and_quarantines_invalid_rows(tmp_path):
    invalid_row = make_pair(
        "",
        "t ",
        row_id=9,
        target_entity_id=None,
        er_rank=0,
        er_score=None,
        city_score=-1,
    )
    valid_row = make_pair("s", "t", row_id=1, city_score=None)
    truth = truth_table(
        valid_row, make_pair("s", "t", er_score=float("nan"), human_review="match")
    )

    result = validate_inputs(
        er_table(valid_row, valid_row, invalid_row, invalid_row), truth, str(tmp_path)
    )

    assert_same_table(result.clean_er, er_table(valid_row, valid_row))
    assert_same_table(result.clean_truth, truth_table(valid_row))
    assert to_sorted_tuples(
        result.quarantine, "side", "row_id", "human_review", "reasons"
    ) == [
        ("er", 9, None, "no_key,padded_key,no_entity,bad_rank,no_score,bad_score"),
        ("truth", 2, "match", "bad_score"),
    ]


def test_validates_schemas_before_writing(tmp_path):
    wrong_type_df = truth_table().withColumn("er_rank", F.lit("first"))
    with pytest.raises(ConfigError, match="er_rank is string, expected int"):
        validate_inputs(er_table(), wrong_type_df, str(tmp_path))
    with pytest.raises(ConfigError, match="lacks the columns: source_city"):
        validate_inputs(er_table().drop("source_city"), truth_table(), str(tmp_path))
    assert not list(tmp_path.iterdir())
