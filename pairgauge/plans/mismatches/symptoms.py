"""Symptoms of a mismatched pair: the columns that differ and the kind of each difference."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairgauge.operators.sides import ER, TRUTH
from pairgauge.plans.mismatches.cells import (
    SCORE_TOLERANCE,
    names_swapped,
    classify_score_change,
    classify_text_difference,
)
from pairgauge.schema import TEXT_VALUE_COLUMNS, VALUE_COLUMNS

_NUMERIC_COLUMNS = tuple(
    name for name in VALUE_COLUMNS if name not in TEXT_VALUE_COLUMNS
)


def symptoms() -> Column:
    """Build an array with one '<column>:<kind>' entry per mismatched column of a ``pair_up`` row."""
    return F.concat(
        _build_symptoms(TEXT_VALUE_COLUMNS, _classify_text_symptom),
        _build_symptoms(_NUMERIC_COLUMNS, _classify_numeric_symptom),
    )


def _build_symptoms(
    columns: Sequence[str], classify: Callable[[Column], Column]
) -> Column:
    cells = (
        F.struct(
            F.lit(name).alias("column"),
            ER(name).alias("er"),
            TRUTH(name).alias("truth"),
            names_swapped(name).alias("swapped"),
        )
        for name in columns
    )
    mismatched_cells = F.filter(
        F.array(*cells), lambda cell: ~cell.er.eqNullSafe(cell.truth)
    )
    return F.transform(
        mismatched_cells, lambda cell: F.concat_ws(":", cell.column, classify(cell))
    )


def _classify_text_symptom(cell: Column) -> Column:
    """Extend ``classify_text_difference`` to detect lost leading zeros, truncation and accents."""
    er = F.nullif(cell.er, F.lit(""))
    truth = F.nullif(cell.truth, F.lit(""))
    return (
        F.when(
            truth.endswith(er) & (F.lpad(er, F.length(truth), "0") == truth),
            "lost_zeros",
        )
        .when(truth.startswith(er) & (F.rtrim(truth) != er), "cut_short")
        .when(F.collate(er, "UNICODE_AI") == F.collate(truth, "UNICODE_AI"), "accents")
        .otherwise(classify_text_difference(cell.er, cell.truth, cell.swapped))
    )


def _classify_numeric_symptom(cell: Column) -> Column:
    is_percentage = (
        F.abs(F.try_divide(cell.er, 100 * cell.truth) - 1) <= SCORE_TOLERANCE
    )
    return F.when(is_percentage, "percent_scaled").otherwise(
        classify_score_change(cell.er, cell.truth)
    )
