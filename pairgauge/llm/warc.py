"""Indexed web archives: write pages as WARC files and read records back selectively.

Writing produces an index with the file, offset, length, URL and digest of every record. Readers
filter the index like any other table. Selected entries are sorted by file and offset, and nearby
records are coalesced into a single read.

Tasks access files through ``pyarrow.fs``, so the folder must be on storage shared by all executors:
HDFS, an object store or a mounted path. Each task attempt writes uniquely named files, and only
those from the successful attempt are indexed. A lost executor therefore leaves at most some
orphaned files.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from datetime import datetime, timezone
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pairgauge.llm.warc_format import (
    REVISIT_PROFILE,
    WarcError,
    decode_record,
    encode_record,
    build_http_header,
    extract_http_payload,
    encode_target_uri,
)
from pairgauge.operators.joins import lookup, semi_join
from pairgauge.operators.skew import find_hot_keys_from_counts, find_hot_keys
from pairgauge.sources.storage import (
    to_absolute_uri,
    join_path,
    materialize,
    scratch_scope,
)

RESPONSE, REVISIT = "response", "revisit"

_IDENTITY_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema([*_IDENTITY_FIELDS, *_LOCATION_FIELDS])
_RECORD_SCHEMA = pa.schema([*_IDENTITY_FIELDS, ("payload", pa.binary())])

# Maximum gap between records in a coalesced read, and maximum read size. A single record may
# exceed the size limit.
_MAX_GAP_BYTES = 64 << 10
_MAX_READ_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a record per page (``page_id``, ``url``, ``html``) to a new folder; return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response, and the others as revisit records with no payload.
    Records are timestamped with ``captured_at`` (default: now). A task rolls over to a new file
    once the current one reaches ``max_file_bytes``.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``. A page
    with a null id is a response that no revisit references. Duplicate rows each get a record of
    the same type. Other columns are ignored. Fails if the folder already contains an index.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    duplicate_payloads = (
        hashed_pages.where(
            (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
        )
        .groupBy("payload_digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    spark = pages.sparkSession
    write_partition = partial(
        _write_records, to_absolute_uri(spark, folder), date, max_file_bytes
    )

    with scratch_scope(spark):
        originals = materialize(duplicate_payloads, "originals")
        hot_digests = find_hot_keys_from_counts(originals, ["payload_digest"], "copies")
        is_revisit = F.col("page_id") > F.col("original.page_id")
        records = lookup(
            hashed_pages,
            originals.drop("copies"),
            ["payload_digest"],
            crowds=hot_digests,
        )
        records = records.withColumn("original", F.when(is_revisit, F.col("original")))
        index = records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
        index.write.parquet(join_path(folder, "index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record, with its ``file``, ``offset`` and compressed ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        join_path(folder, "index")
    )


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index entries as stored, without resolving revisit payloads.

    The job fails if a record is corrupt or its digest does not match its index entry.
    """
    sorted_entries = (
        entries.select("file", "offset", "length", "payload_digest")
        .repartitionByRange("file", "offset")
        .sortWithinPartitions("file", "offset")
    )
    read_partition = partial(
        _read_records, to_absolute_uri(entries.sparkSession, folder)
    )
    return sorted_entries.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(
    spark: SparkSession, folder: str, predicate: Column | None = None
) -> DataFrame:
    """Read the records whose index entries match ``predicate``, resolving revisit payloads."""
    index = read_index(spark, folder)
    selected = index if predicate is None else index.where(predicate)
    is_revisit = F.col("record_type") == REVISIT
    revisits = selected.where(is_revisit)

    join_keys = ["payload_digest"]
    originals = semi_join(index.where(~is_revisit), revisits, join_keys).dropDuplicates(
        join_keys
    )
    payloads = read_records(originals, folder).select(*join_keys, "payload")
    revisit_records = read_records(revisits, folder).drop("payload")
    resolved = lookup(
        revisit_records, payloads, join_keys, crowds=find_hot_keys(revisits, join_keys)
    )
    return read_records(selected.where(~is_revisit), folder).unionByName(resolved)


def coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group one file's entries, sorted by ``offset``, so each group can be fetched in one read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > _MAX_GAP_BYTES
            or _end_offset(entry) - group[0]["offset"] > _MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a URI, mapping Hadoop's s3a scheme to Arrow's s3."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_records(
    folder: str, date: str, max_file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    with ExitStack() as current_file:
        offset = max_file_bytes
        for batch in batches:
            entries = []
            for page in (row.as_py() for row in batch.to_struct_array()):
                if offset >= max_file_bytes:
                    current_file.close()
                    file_name = f"{uuid.uuid4().hex}.warc.gz"
                    stream = file_system.open_output_stream(
                        f"{path}/{file_name}", None, _MAX_READ_BYTES
                    )
                    offset = current_file.enter_context(stream).write(
                        _build_warcinfo_record(file_name, date)
                    )
                entry, record = _build_page_record(page, date)
                entries.append(
                    {
                        **entry,
                        "file": file_name,
                        "offset": offset,
                        "length": len(record),
                    }
                )
                offset += stream.write(record)
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _make_record_id(*parts: object) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        headers, b"software: pairgauge\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index entry (without location fields) and its encoded record."""
    original = page.pop("original")
    payload = page.pop("payload")
    digest = page["payload_digest"]
    entry = {**page, "record_type": REVISIT if original else RESPONSE}
    headers = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": _make_record_id(date, digest, page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = build_http_header(len(payload))
    if not original:
        return entry, encode_record(headers, http_header + payload)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            date, digest, original["page_id"], original["url"]
        ),
        "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return entry | {"refers_to": original["page_id"]}, encode_record(
        headers, http_header
    )


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with file_system.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_reads(file_entries):
                start = group[0]["offset"]
                data = file.read_at(_end_offset(group[-1]) - start, start)
                records = [
                    _parse_record(data[e["offset"] - start : _end_offset(e) - start], e)
                    for e in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(gzip_member: bytes, entry: dict) -> dict:
    location = f"{entry['file']} at byte {entry['offset']}"
    try:
        headers, block = decode_record(gzip_member)
    except (OSError, EOFError, ValueError, zlib.error) as error:
        raise WarcError(f"damaged record in {location}: {error}") from error

    payload = extract_http_payload(block) if headers["WARC-Type"] == RESPONSE else None
    declared_digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha256:")
    digest = declared_digest if payload is None else sha256(payload).hexdigest()
    if digest != entry["payload_digest"]:
        raise WarcError(f"the record in {location} does not have the indexed digest")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload": payload,
    }
