"""End-to-end audit: read the configured catalog tables, then show or save the result."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pairgauge.config import DEFAULT_CONFIG, AuditConfig, ConfigError
from pairgauge.functions.codes import decode_mismatch_code, mismatch_type
from pairgauge.functions.values import column
from pairgauge.operators.reshape import fill_blank_text, union_all, union_labelled
from pairgauge.operators.sides import TRUTH
from pairgauge.plans.audit.records import (
    RecordComparison,
    aligned_input_counts,
    input_counts,
    outcome_counts,
)
from pairgauge.schema import (
    MISMATCH_CODE,
    ENTITY_ID,
    ER_STATUS,
    ERROR_CLASS,
    FINGERPRINT,
    KEY_TYPES,
    KEYS,
    PAIR_COLUMNS,
    RERUN_TABLE,
    REVIEW,
    ROW_ID,
    SCORES,
    SIDE_FLAG,
    TRUTH_STATUS,
    VALIDATION_STATUS,
)
from pairgauge.sources.exports import replace_table
from pairgauge.sources.storage import join_path, new_scratch_path
from pairgauge.sources.tables import (
    create_literal_table,
    register_tables,
    require_columns,
)

logger = logging.getLogger(__name__)

EXPORT_FORMATS = ("orc", "csv", "json")

_COLUMNS_THROUGH_RANK = PAIR_COLUMNS[: PAIR_COLUMNS.index("er_rank") + 1]

# Config for evaluating a new matcher version: a stricter threshold, no exception pairs, and no
# comparison of the component scores, which a new version is expected to change.
RERUN_CONFIG = DEFAULT_CONFIG.override(
    er_table=RERUN_TABLE,
    er_score_threshold=0.85,
    exception_table=None,
    key_columns="source_primary_key, target_primary_key",
    selected_columns=_COLUMNS_THROUGH_RANK,
    lookup=_COLUMNS_THROUGH_RANK,
)


class AuditNotRunError(RuntimeError):
    """Raised when a result is accessed before ``Audit.run`` has been called."""


@dataclass(frozen=True)
class StageCounts:
    """Input and outcome record counts for an audit, including duplicate truth rows."""

    source_records: int
    target_records: int
    matching_records: int
    mismatching_records: int
    extra_records: int
    missing_records: int


@dataclass
class _AuditRun:
    """A lazy audit plan. Writing it sets the ``stored`` table and the ``observed`` counts."""

    comparison: RecordComparison
    aligned: DataFrame
    columns: list[Column]
    stored: DataFrame | None = None
    observed: dict[str, int | None] | None = None

    @cached_property
    def records(self) -> DataFrame:
        return self.comparison.judged(self.aligned)

    @cached_property
    def counts(self) -> StageCounts:
        counts = self.observed or self.records.agg(*outcome_counts()).first().asDict()
        if counts.get("source_records") is None:
            single_row_df = self.aligned.sparkSession.range(1, numPartitions=1)
            counts = (
                counts
                | single_row_df.select(*input_counts(self.comparison)).first().asDict()
            )
        return StageCounts(**counts)

    def store(
        self,
        path: str,
        file_format: str,
        column_names: Sequence[str] = ("*",),
        text_codec: str | None = None,
    ) -> DataFrame:
        """Write the selected result columns and collect all counts in the same pass."""
        input_obs = Observation()
        outcome_obs = Observation()
        records_df = self.comparison.judged(
            self.aligned.observe(input_obs, *aligned_input_counts())
        )
        result_df = records_df.observe(outcome_obs, *outcome_counts()).select(
            *self.columns
        )
        self.stored = replace_table(
            result_df.select(*column_names), path, file_format, text_codec
        )
        self.observed = input_obs.get | outcome_obs.get
        return self.stored


class Audit:
    """Audits a matcher table against a truth table in the caller's session.

    ``run`` validates the inputs, detects hot keys and builds the query plan. ``save`` then computes
    the result and its counts in one pass.
    """

    def __init__(
        self, spark: SparkSession | None = None, config: AuditConfig = DEFAULT_CONFIG
    ) -> None:
        self.spark = spark or SparkSession.active()
        self.config = config
        self._last_run: _AuditRun | None = None

    def run(self, batch_id: str | None = None) -> DataFrame:
        """Return one row per compared, extra and missing record, with the matcher's values.

        ``batch_id`` is added to every row and defaults to the current UTC timestamp.
        """
        batch_id = batch_id or new_batch_id()
        comparison = RecordComparison(
            self._pair_table(self.config.er_table),
            self._pair_table(self.config.truth_table, REVIEW),
            self._exceptions(),
            self.config,
        )
        run = _AuditRun(
            comparison, comparison.aligned(merge_copies=True), self._columns(batch_id)
        )
        result_df = run.records.select(*run.columns)
        require_columns(
            result_df, self.config.report_columns, "the result for the report"
        )
        self._last_run = run
        return result_df

    @property
    def result(self) -> DataFrame:
        return self._run.records.select(*self._run.columns)

    def report(self) -> DataFrame:
        """Return the configured report columns, reading from the saved result if there is one."""
        stored_df = self._run.stored
        return (self.result if stored_df is None else stored_df).select(
            *self.config.report_columns
        )

    def show(self, rows: int = 20) -> DataFrame:
        """Print the first rows of the report and return the full report, computing it only once."""
        if self._run.stored is None:
            scratch_path = new_scratch_path(self.spark, "report")
            self._run.store(scratch_path, "parquet", self.config.report_columns)
        report_df = self.report()
        report_df.show(rows, truncate=40)
        return report_df

    def counts(self) -> StageCounts:
        """Return the stage counts.

        ``show`` and ``save`` collect them during the write, unless there are hot keys.
        """
        return self._run.counts

    def save(self, path: str, file_format: str = "parquet") -> DataFrame:
        """Overwrite directory ``path`` with the result, log the counts and return the saved rows."""
        saved_df = self._run.store(path, file_format)
        logger.info("Saved the audit to %s: %s", path, asdict(self.counts()))
        return saved_df

    def export(
        self,
        output_dir: str,
        formats: Sequence[str] = EXPORT_FORMATS,
        text_codec: str | None = "gzip",
    ) -> DataFrame:
        """Overwrite ``<output_dir>/<format>`` for each format, computing the result only once.

        The other exports are copied from the first, so list a columnar format first. Returns the
        rows read back from each export, labelled by ``file_format``.

        Uncompressed CSV and JSON are many times larger than the inputs, so they are compressed
        with ``text_codec``. Pass None for a consumer that needs uncompressed files.
        """
        first_format, *other_formats = formats
        saved_df = self._run.store(
            join_path(output_dir, first_format), first_format, text_codec=text_codec
        )
        other_exports = {
            fmt: replace_table(saved_df, join_path(output_dir, fmt), fmt, text_codec)
            for fmt in other_formats
        }
        return union_labelled("file_format", {first_format: saved_df, **other_exports})

    @property
    def _run(self) -> _AuditRun:
        if self._last_run is None:
            raise AuditNotRunError("this audit has no result yet: call run() first")
        return self._last_run

    def _pair_table(self, table_name: str, *extra_columns: str) -> DataFrame:
        """Load an input table, validate its schema and add ``row_id``.

        ``row_id`` is the sequence column if one is configured, otherwise a row hash.
        """
        df = self.spark.table(table_name)
        sequence_column = self.config.sequence_column
        required = [*self.config.selected_columns, *SCORES, "er_rank", *extra_columns]
        require_columns(
            df,
            [*required, sequence_column] if sequence_column else required,
            f"table {table_name}",
        )
        for field in df.select(*SCORES, "er_rank").schema:
            if not isinstance(field.dataType, NumericType):
                raise ConfigError(
                    f"column {field.name} of table {table_name} must be numeric"
                )
        if self.config.fill_blanks:
            df = fill_blank_text(df, [name for name in required if name not in KEYS])
        if sequence_column:
            return df.withColumn(ROW_ID, F.col(sequence_column))
        return df.withColumn(
            ROW_ID, F.md5(F.to_json(F.struct(*dict.fromkeys(required))))
        )

    def _exceptions(self) -> DataFrame | None:
        exception_dfs = []
        if table_name := self.config.exception_table:
            df = self.spark.table(table_name)
            require_columns(df, KEYS, f"table {table_name}")
            exception_dfs.append(df.select(*KEYS))
        if pairs := [dict(zip(KEYS, pair)) for pair in self.config.exception_pairs]:
            exception_dfs.append(create_literal_table(self.spark, pairs, KEY_TYPES))
        return union_all(exception_dfs) if exception_dfs else None

    def _columns(self, batch_id: str) -> list[Column]:
        """Build the output column expressions to select from the compared records."""
        code = F.col(MISMATCH_CODE)
        lookup = self.config.lookup
        truth_fallback_columns = (
            (*KEYS, ENTITY_ID) if self.config.identify_missing else ()
        )

        def resolve_column(name: str) -> Column:
            if name not in truth_fallback_columns:
                return column(name)
            return (
                F.when(F.col(SIDE_FLAG), TRUTH(name))
                .otherwise(column(name))
                .alias(name)
            )

        return [
            *map(
                resolve_column, (*self.config.selected_columns, ER_STATUS, ERROR_CLASS)
            ),
            F.col(FINGERPRINT).alias("src_tgt_md5_hash_column"),
            *map(
                column,
                (TRUTH_STATUS, REVIEW, VALIDATION_STATUS, MISMATCH_CODE, SIDE_FLAG),
            ),
            *decode_mismatch_code(code, lookup),
            mismatch_type(code, F.col(SIDE_FLAG), lookup).alias("mismatch_type"),
            F.lit(batch_id).alias("batch_id"),
        ]


def new_batch_id() -> str:
    """Return the current UTC time as ``yyyyMMddHHmmss``."""
    return f"{datetime.now(timezone.utc):%Y%m%d%H%M%S}"


def register_inputs(spark: SparkSession, data_dir: str, config: AuditConfig) -> None:
    """Register the configured tables from ``data_dir`` in the session catalog."""
    table_names = (config.er_table, config.truth_table, config.exception_table)
    register_tables(spark, data_dir, *filter(None, table_names))


def run_folder_audit(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> Audit:
    """Run an audit on the configured tables in ``data_dir`` and return the ``Audit``."""
    register_inputs(spark, data_dir, config)
    audit = Audit(spark, config)
    audit.run()
    return audit


def validation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full audit, save its result as Parquet and return the saved rows."""
    return run_folder_audit(spark, data_dir).save(
        output_dir or new_scratch_path(spark, "audit")
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit, print the first rows of its report and return the report."""
    return run_folder_audit(spark, data_dir).show(rows=5)


def validation_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the audit as CSV, JSON Lines and ORC, and return the rows read back from each."""
    return run_folder_audit(spark, data_dir).export(
        output_dir or new_scratch_path(spark, "exports")
    )


def validation_custom_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit report for the new matcher version, using ``RERUN_CONFIG``."""
    return run_folder_audit(spark, data_dir, RERUN_CONFIG).report()
