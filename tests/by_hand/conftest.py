from collections.abc import Callable, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pairgauge.catalog import QUERIES
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import append_rows


@pytest.fixture
def expect(spark: SparkSession, tmp_path: Path) -> Callable[..., None]:
    """Return a helper that runs a query on the given tables and asserts on its output.

    Only the selected ``columns`` of rows matching ``where`` are compared.
    """

    def assert_result(
        query: str, tables: Mapping, columns: str, expected: list, where: str = "true"
    ) -> None:
        for name, rows in tables.items():
            append_rows(tmp_path / query, name, rows)
        result_df = QUERIES[query](spark, str(tmp_path / query))
        assert_same_rows(
            to_sorted_tuples(result_df.where(where), *columns.split()), expected
        )

    return assert_result
