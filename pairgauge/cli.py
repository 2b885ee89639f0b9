"""Command-line interface. Runs the audit with the default configuration if no command is given."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pairgauge.catalog import QUERIES
from pairgauge.config import DEFAULT_CONFIG, AuditConfig, ConfigError
from pairgauge.operators.diff import diff_tables
from pairgauge.plans.audit.validation import Audit, register_inputs
from pairgauge.plans.releases.versions import release_gate, release_passes
from pairgauge.session import create_session
from pairgauge.sources.exports import write_export
from pairgauge.sources.storage import materialize, scratch_scope

EXIT_SUCCESS = 0
EXIT_BAD_INPUT = 2
EXIT_RELEASE_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    argv = sys.argv[1:] if argv is None else argv
    options = _build_parser().parse_args(argv or ["audit"])
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return EXIT_SUCCESS

    spark = create_session()
    try:
        with scratch_scope(spark):
            return options.handler(spark, options)
    except (ConfigError, AnalysisException) as error:
        print(f"pairgauge: {str(error).splitlines()[0]}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", help="folder to replace with the result")
    output.add_argument("--format", default="parquet", help="format of --output")
    output.add_argument("--rows", type=int, default=20, help="number of rows to print")

    parser = argparse.ArgumentParser(
        prog="pairgauge", description="Audit an entity matcher."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the queries")

    audit = commands.add_parser(
        "audit", parents=[output], help="run the audit, show its report"
    )
    audit.add_argument(
        "--data-dir", help="read the tables from this folder, not the catalog"
    )
    audit.add_argument(
        "--config", help="JSON file with the settings that differ from the defaults"
    )
    audit.add_argument(
        "--batch-id", help="label of the run; by default its UTC start time"
    )
    audit.set_defaults(handler=_run_audit)

    run = commands.add_parser(
        "run", parents=[output], help="run one query on a data folder"
    )
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the listed names"
    )
    run.add_argument("--data-dir", required=True, help="folder with the input tables")
    run.add_argument(
        "--store", help="lasting folder for the tables and checkpoints of the query"
    )
    run.set_defaults(handler=_run)

    gate = commands.add_parser(
        "gate",
        parents=[output],
        help=f"exit with {EXIT_RELEASE_FAILED} if the new version is worse",
    )
    gate.add_argument("--data-dir", required=True, help="folder with the input tables")
    gate.set_defaults(handler=_run_gate)

    diff = commands.add_parser(
        "diff", parents=[output], help="compare two Parquet tables by key"
    )
    diff.add_argument("left", help="path of the first table")
    diff.add_argument("right", help="path of the second table")
    diff.add_argument("--keys", required=True, help="key columns, separated by commas")
    diff.set_defaults(handler=_run_diff)
    return parser


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> int:
    config = AuditConfig.from_file(options.config) if options.config else DEFAULT_CONFIG
    if options.data_dir:
        register_inputs(spark, options.data_dir, config)
    audit = Audit(spark, config)
    audit.run(options.batch_id)
    if options.output:
        audit.save(options.output, options.format)
    audit.show(options.rows)
    for stage, count in asdict(audit.counts()).items():
        print(f"{stage}: {count}")
    return EXIT_SUCCESS


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    query = QUERIES[options.query]
    query_kwargs = {"output_dir": options.store} if options.store else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise ConfigError(
            f"{options.query} stores no tables; save its result with --output"
        )
    _output_result(query(spark, options.data_dir, **query_kwargs), options)
    return EXIT_SUCCESS


def _run_gate(spark: SparkSession, options: argparse.Namespace) -> int:
    gate_df = materialize(release_gate(spark, options.data_dir), "gate")
    _output_result(gate_df, options)
    return EXIT_SUCCESS if release_passes(gate_df) else EXIT_RELEASE_FAILED


def _run_diff(spark: SparkSession, options: argparse.Namespace) -> int:
    left_df = spark.read.parquet(options.left)
    right_df = spark.read.parquet(options.right)
    _output_result(diff_tables(left_df, right_df, options.keys), options)
    return EXIT_SUCCESS


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        write_export(result_df, options.output, options.format)
    else:
        result_df.show(options.rows, truncate=40)
