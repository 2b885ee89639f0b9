import gzip
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from pairgauge.llm.warc import coalesce_reads, read_pages, write_archive
from pairgauge.operators.skew import HOT_KEY_ROWS_SETTING
from tests.llm.corpus import generate_text
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import make_dataframe

# All pages are synthetic. This one contains a fake WARC record boundary.
HTML_WITH_WARC_HEADER = (
    "<p>é😀</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "x" * 100
)


def make_pages(*rows):
    return make_dataframe(rows, page_id="bigint", url="string", html="string")


@pytest.mark.usefixtures("as_on_a_cluster")
def test_round_trip_preserves_all_pages_and_payloads(spark, tmp_path, configure):
    configure({HOT_KEY_ROWS_SETTING: 5})
    expected = [
        (1, "response", None, HTML_WITH_WARC_HEADER),
        (1, "response", None, HTML_WITH_WARC_HEADER),
        (None, "response", None, HTML_WITH_WARC_HEADER),
        *((page_id, "revisit", 1, HTML_WITH_WARC_HEADER) for page_id in range(20, 60)),
        *((page_id, "response", None, "x" * 99) for page_id in (2, 3)),
        (4, "response", None, "é" * 50),
        (5, "revisit", 4, "é" * 50),
        (6, "response", None, None),
        (7, "response", None, ""),
        (8, "response", None, generate_text(1, 300_000)),
    ]
    archive_dir = str(tmp_path / "an archive")
    rows = [(page_id, "https://example.org/", html) for page_id, _, _, html in expected]
    index_df = write_archive(make_pages(*rows), archive_dir, max_file_bytes=1500)
    assert index_df.select("file").distinct().count() > 8
    assert_same_rows(
        to_sorted_tuples(
            read_pages(spark, archive_dir),
            "page_id",
            "record_type",
            "refers_to",
            "payload",
        ),
        [(*metadata, (html or "").encode()) for *metadata, html in expected],
    )


def test_writes_standard_warc_files_with_per_record_index(tmp_path):
    pages_df = make_pages(
        (1, "https://example.org/a b\r\nX: y", HTML_WITH_WARC_HEADER),
        (2, None, HTML_WITH_WARC_HEADER),
    )
    index_df = write_archive(
        pages_df, str(tmp_path), datetime(2025, 3, 1, tzinfo=timezone.utc)
    )
    response, revisit = (
        gzip.decompress(
            (tmp_path / file).read_bytes()[offset : offset + length]
        ).decode()
        for _, file, offset, length in to_sorted_tuples(
            index_df, "page_id", "file", "offset", "length"
        )
    )
    assert response.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert "\r\nWARC-Target-URI: https://example.org/a%20b%0D%0AX:%20y\r\n" in response
    assert response.endswith(f"{HTML_WITH_WARC_HEADER}\r\n\r\n")
    assert (
        f"WARC-Refers-To: {re.search('WARC-Record-ID: (<.*>)', response)[1]}\r\n"
        in revisit
    )
    assert (
        "WARC-Date: 2025-03-01T00:00:00Z\r\nWARC-Target-URI: about:blank\r\n" in revisit
    )
    assert HTML_WITH_WARC_HEADER not in revisit
    for file in tmp_path.glob("*.warc.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )


def test_filtered_read_skips_corrupt_record_that_fails_full_scan(spark, tmp_path):
    pages_df = make_pages(
        (1, "a", HTML_WITH_WARC_HEADER),
        (2, "b", "to be damaged"),
        (3, "c", HTML_WITH_WARC_HEADER),
    )
    corrupt_record = write_archive(pages_df, str(tmp_path)).where("page_id = 2").first()
    with open(tmp_path / corrupt_record.file, "r+b") as file:
        file.seek(corrupt_record.offset + 30)
        file.write(b"made-up damage")

    filtered_df = read_pages(spark, str(tmp_path), F.col("url") == "c")
    assert to_sorted_tuples(filtered_df, "page_id", "payload") == [
        (3, HTML_WITH_WARC_HEADER.encode())
    ]
    with pytest.raises(
        PythonException, match=f"damaged record in {corrupt_record.file}"
    ):
        read_pages(spark, str(tmp_path)).collect()


def test_existing_archive_is_not_overwritten(tmp_path):
    write_archive(make_pages((1, "a", "first")), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(make_pages((1, "a", "second")), str(tmp_path))
    assert len(list(tmp_path.glob("*.warc.gz"))) == 1


def test_coalesces_nearby_reads_up_to_size_limit():
    byte_ranges = [
        (0, 100),
        (100, 50),
        (60_000, 10),
        (200_000, 10),
        (200_010, 5 << 20),
        (6 << 20, 1),
    ]
    batches = coalesce_reads(
        {"offset": offset, "length": length} for offset, length in byte_ranges
    )
    assert [len(batch) for batch in batches] == [3, 1, 1, 1]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    conflicting_columns = dict.fromkeys(
        ["payload", "original", "file", "offset"], F.lit(1)
    )
    assert write_archive(
        make_pages().withColumns(conflicting_columns), str(tmp_path)
    ).isEmpty()
    assert read_pages(spark, str(tmp_path)).collect() == []
