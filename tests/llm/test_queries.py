"""Check that reports expressible in SQL match their reference queries in DuckDB."""

import pytest

from pairgauge.llm.queries import archived_pages, benchmark_contamination
from tests.support.compare import assert_same_table, run_sql_definition


@pytest.mark.parametrize("query", [archived_pages, benchmark_contamination])
def test_report_matches_sql_definition(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir), run_sql_definition(sample_dir, query.__name__)
    )
