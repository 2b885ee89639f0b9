"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairgauge.plans.sketches import estimates
from pairgauge.schema import ENTITY_ID, KEYS, SCORES, SOURCE_KEY, TARGET_KEY
from tests.support.compare import index_by_key, run_sql_definition, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_pairs(spark, start, end):
    id_col = F.col("id")
    return spark.range(start, end).select(
        id_col.cast("string").alias(SOURCE_KEY),
        F.floor(F.sqrt(id_col) * 100).cast("string").alias(TARGET_KEY),
        F.when(id_col % 2 == 0, F.floor(600_000 / (id_col + 1)))
        .cast("string")
        .alias(ENTITY_ID),
    )


def assert_overlap_estimates_close(estimates_df, er, truth):
    columns_by_item = {
        "pair": list(KEYS),
        **{name: [name] for name in (*KEYS, ENTITY_ID)},
    }
    estimates_by_item = index_by_key(estimates_df, *estimates_df.columns)
    assert estimates_by_item.keys() == columns_by_item.keys()
    for item, columns in columns_by_item.items():
        er_keys, truth_keys = (
            set(
                pdf.dropna(subset=[*KEYS, *columns])[columns].itertuples(
                    index=False, name=None
                )
            )
            for pdf in (er, truth)
        )
        *distinct_counts, overlap_count = estimates_by_item[item]
        assert distinct_counts == pytest.approx(
            [len(er_keys), len(truth_keys), len(er_keys | truth_keys)], rel=0.03
        )
        assert overlap_count == pytest.approx(
            len(er_keys & truth_keys), abs=0.05 * len(er_keys | truth_keys)
        )


def assert_heavy_hitters(estimates_pdf, input_pdf):
    for name in (*KEYS, ENTITY_ID):
        exact_counts, error_bound = (
            Counter(input_pdf[name].dropna()),
            len(input_pdf) / 1000,
        )
        reported_pdf = estimates_pdf[estimates_pdf.column_name == name].set_index(
            "key_value"
        )
        assert {
            value for value in exact_counts if exact_counts[value] > 2 * error_bound
        } <= set(reported_pdf.index)
        for value, estimate in reported_pdf.estimated_rows.items():
            assert exact_counts[value] >= error_bound
            assert abs(estimate - exact_counts[value]) <= error_bound
    assert set(estimates_pdf.total_rows) == {len(input_pdf)}


@pytest.fixture
def awkward_sides(awkward_dir):
    pairs_pdf = run_sql_definition(awkward_dir, "pair_rows").to_pandas()
    return {side: pairs_pdf[pairs_pdf.side == side] for side in ("er", "truth")}


def test_estimates_overlap_on_large_inputs(spark):
    er = generate_pairs(spark, 0, 200_000)
    truth = generate_pairs(spark, 120_000, 300_000)
    assert_overlap_estimates_close(
        estimates.estimate_overlap(er, truth), er.toPandas(), truth.toPandas()
    )


def test_estimates_overlap_on_edge_case_inputs(spark, awkward_dir, awkward_sides):
    assert_overlap_estimates_close(
        estimates.approx_key_overlap(spark, awkward_dir), **awkward_sides
    )


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    pairs_df = generate_pairs(spark, 0, 300_000)
    assert_heavy_hitters(
        estimates.estimate_hot_values(pairs_df).toPandas(), pairs_df.toPandas()
    )


def test_finds_heavy_hitters_in_edge_case_inputs(spark, awkward_dir, awkward_sides):
    estimates_pdf = estimates.approx_hot_keys(spark, awkward_dir).toPandas()
    for side, input_pdf in awkward_sides.items():
        assert_heavy_hitters(estimates_pdf[estimates_pdf.side == side], input_pdf)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_quantiles_are_input_values_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    er_pdf = run_sql_definition(data_dir, "er_match_status").to_pandas()
    quantiles = to_sorted_tuples(estimates.approx_score_quantiles(spark, data_dir))
    assert len(quantiles) == 2 * len(SCORES) * len(estimates.PERCENTS)
    for status, score, percent, count, estimate in quantiles:
        values = er_pdf[score][
            (er_pdf.match_status_er == status) & np.isfinite(er_pdf[score])
        ]
        assert count == len(values)
        assert estimate in set(values)
        assert sum(values < estimate) <= (percent / 100 + 0.001) * count + 1
        assert sum(values <= estimate) >= (percent / 100 - 0.001) * count - 1


def test_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    num_rows = 1_000_000
    permuted_score = (F.col("id") * 7919 % num_rows).cast("double")
    er = spark.range(num_rows, numPartitions=24).withColumns(
        {"er_rank": F.lit(2), **dict.fromkeys(SCORES, permuted_score)}
    )
    quantiles = to_sorted_tuples(
        estimates.estimate_quantiles(er), "percent", "n", "estimate"
    )
    assert len(quantiles) == len(SCORES) * len(estimates.PERCENTS)
    for percent, reported_count, estimate in quantiles:
        assert reported_count == num_rows
        assert estimate == pytest.approx(num_rows * percent / 100, abs=num_rows / 1000)


def test_empty_tables(spark, empty_dir):
    assert estimates.approx_hot_keys(spark, empty_dir).isEmpty()
    assert estimates.approx_score_quantiles(spark, empty_dir).isEmpty()
    assert (
        to_sorted_tuples(estimates.approx_key_overlap(spark, empty_dir).drop("item"))
        == [(0,) * 4] * 4
    )
