"""Test delivery parsing against Python's CSV and JSON parsers. Malformed lines are synthetic."""

import csv
import json
import re

import pyarrow.parquet as pq
import pytest

from pairgauge.catalog import QUERIES
from pairgauge.plans.inputs.deliveries import DeliveryStore
from pairgauge.schema import (
    LINE_TABLE,
    LINE_TYPES,
    PAIR_COLUMNS,
    PAIR_TYPES,
    SOURCE_KEY,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import append_rows, make_dataframe, make_pair

HEADER = ",".join(PAIR_COLUMNS)
NULL_VALUES = (None,) * len(PAIR_COLUMNS)
NUMBER_PATTERNS = {"double": r"-?\d+(\.\d+)?([eE][-+]?\d+)?", "int": r"-?\d+"}


def make_csv_line(**fields):
    return ",".join(str(make_pair("s", "t", **fields)[name]) for name in PAIR_COLUMNS)


CSV_LINES = [
    "",
    " ",
    HEADER,
    "," * 28,
    make_csv_line(),
    make_csv_line() + ",",
    make_csv_line()[:60],
    *(
        make_csv_line(source_primary_key=text)
        for text in (
            '""',
            '"a,b"',
            '"a""b"',
            '""""',
            "a\\",
            '"a\\"',
            " 007 ",
            "#",
            'a"b',
            "𠮷",
        )
    ),
    make_csv_line(source_address_line='"' + "x" * 50_000 + '"'),
    make_csv_line(source_city='"open'),
    make_csv_line(suffix_score='"0.5'),
    *(
        make_csv_line(er_score=text)
        for text in (
            "",
            '""',
            '"0.5"',
            "-1e-3",
            "7",
            "NaN",
            "high",
            '"0,5"',
            "1d",
            " 1",
            "+1",
        )
    ),
    *(
        make_csv_line(er_rank=text)
        for text in ("", "007", "1.0", "1e0", "2147483647", "2147483648")
    ),
]
JSON_LINES = [
    "",
    " ",
    "{}",
    " {} ",
    "{} {}",
    "{},{}",
    "{}]",
    "[{}]",
    "null",
    "7",
    '{"source_city": "cut',
    "{'source_city': 'x'}",
    '{"er_score": NaN}',
    "{1: 2}",
    *(
        f'{{"source_city": {value}}}'
        for value in ("01", "1.", "-", "1 2", '"1, 2]"', '"\\"1,"')
    ),
    '{"ER_SCORE": "ignored", "unknown": [1, {}], "er_rank": null}',
    json.dumps(make_pair("s", "", source_city='\t"é𠮷\\\n')),
    *(
        f'{{"source_city": {value}}}'
        for value in ("10482", "1.5", "true", '[1, {"a": "b"}]')
    ),
    *(
        f'{{"er_score": {value}}}'
        for value in ("1", "1e-3", '"0.5"', '"NaN"', '""', "true", "[1]")
    ),
    *(
        f'{{"er_rank": {value}}}'
        for value in ("-3", "1.0", "1e0", '"1"', "2147483648", "{}")
    ),
]


def read_csv(line):
    try:
        fields = next(csv.reader([line], strict=True))
    except csv.Error:
        return None
    if len(fields) != len(PAIR_COLUMNS):
        return None
    record = {}
    for (name, dtype), text in zip(PAIR_TYPES.items(), fields):
        is_number = dtype != "string" and re.fullmatch(NUMBER_PATTERNS[dtype], text)
        record[name] = (
            (float if dtype == "double" else int)(text) if is_number else text or None
        )
    return record


def read_json(line):
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def expected_parsed_row(record):
    """Return the expected status and pair column values for a parsed record."""
    if record is None:
        return "malformed", *NULL_VALUES
    columns = []
    for name, dtype in PAIR_TYPES.items():
        value = record.get(name)
        if value is None or (dtype == "string" and isinstance(value, str)):
            columns.append(value)
        elif dtype == "string":
            columns.append(json.dumps(value, separators=(",", ":")))
        elif dtype == "double" and type(value) in (int, float):
            columns.append(float(value))
        elif type(value) is int and -(2**31) <= value < 2**31:
            columns.append(value)
        else:
            return "bad_number", *NULL_VALUES
    return "ok", *columns


def expected_parse_results(lines, file_format):
    parse, skipped_lines = (
        (read_csv, ("", HEADER)) if file_format == "csv" else (read_json, ("",))
    )
    return [
        (line_id, file_name, *expected_parsed_row(parse(text)))
        for line_id, file_name, text in lines
        if file_name.endswith(f".{file_format}") and text not in skipped_lines
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_parses_sample_lines(spark, sample_dir, file_format):
    table = pq.read_table(f"{sample_dir}/pair_lines.parquet", columns=list(LINE_TYPES))
    lines = [tuple(row.values()) for row in table.to_pylist()]
    loaded_df = QUERIES[f"load_{file_format}_deliveries"](spark, sample_dir)
    assert_same_rows(
        to_sorted_tuples(loaded_df), expected_parse_results(lines, file_format)
    )


@pytest.mark.parametrize(
    "file_format, texts", [("csv", CSV_LINES), ("json", JSON_LINES)]
)
def test_parses_edge_case_lines(spark, tmp_path, file_format, texts):
    lines = [
        (line_id, f"a.{file_format}", text) for line_id, text in enumerate(texts * 2)
    ]
    store = DeliveryStore(spark, str(tmp_path))
    store.load(make_dataframe(lines, **LINE_TYPES), file_format)
    assert_same_rows(
        to_sorted_tuples(store.outcomes(file_format)),
        expected_parse_results(lines, file_format),
    )


def test_load_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    first_batch = [
        (1, "a.csv", make_csv_line()),
        (2, "a.csv", "too,short"),
        (3, "a.json", "{}"),
    ]
    second_batch = [(4, "b.csv", make_csv_line(source_primary_key="later"))]
    store = DeliveryStore(spark, str(tmp_path))
    for lines in (first_batch, first_batch, first_batch + second_batch):
        store.load(make_dataframe(lines, **LINE_TYPES), "csv")
    assert to_sorted_tuples(store.pairs(), "line_id", SOURCE_KEY) == [
        (1, "s"),
        (4, "later"),
    ]
    assert to_sorted_tuples(store.quarantine()) == [
        (2, "a.csv", "malformed", "too,short")
    ]


def test_preserves_json_number_literals_in_string_columns(spark, tmp_path):
    literals = [
        "0.12345678901234567890123",
        "1e999",
        "12345678.5",
        "1.10",
        "-0",
        '[1.0,{"a":2E1}]',
    ]
    lines = [
        (line_id, "a.json", f'{{"source_city": {text} }}')
        for line_id, text in enumerate(literals)
    ]
    store = DeliveryStore(spark, str(tmp_path))
    store.load(make_dataframe(lines, **LINE_TYPES), "json")
    assert to_sorted_tuples(store.pairs(), "line_id", "source_city") == list(
        enumerate(literals)
    )


def test_store_supports_appended_lines_and_mixed_formats(spark, tmp_path):
    def append_and_load(file_format, *lines):
        append_rows(
            tmp_path, LINE_TABLE, [dict(zip(LINE_TYPES, line)) for line in lines]
        )
        load = QUERIES[f"load_{file_format}_deliveries"]
        return to_sorted_tuples(
            load(spark, str(tmp_path), str(tmp_path / "store")), "line_id", "status"
        )

    assert append_and_load("csv", (1, "a.csv", make_csv_line())) == [(1, "ok")]
    assert append_and_load("json", (2, "a.json", "{}")) == [(2, "ok")]
    assert append_and_load("csv", (3, "a.csv", "cut,short")) == [
        (1, "ok"),
        (3, "malformed"),
    ]
