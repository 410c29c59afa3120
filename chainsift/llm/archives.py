"""Convert legacy ARC files to WARC, deduplicating large payloads.

The first pass indexes every record with its payload digest. Spark groups the index by digest to decide which records
become revisits, and the second pass rewrites each file accordingly. Payloads are never shuffled, and each task
holds one record in memory at a time.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from chainsift.llm import archive_formats as formats
from chainsift.llm.files import ensure_empty_folder, new_file
from chainsift.llm.frames import get_shuffle_partitions
from chainsift.operators.skew import lookup_join
from chainsift.session import checkpoint, ship_library

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_RESPONSE = "application/http;msgtype=response"
_TEXT, _NUMBER = pa.string(), pa.int64()
_RECORD_INDEX_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "position": _NUMBER,
        "record_id": _TEXT,
        "record_type": _TEXT,
        "url": _TEXT,
        "date": _TEXT,
        "payload_bytes": _NUMBER,
        "payload_digest": _TEXT,
        "problem": _TEXT,
    }
)
_WARC_RECORD_SCHEMA = pa.schema(
    {
        "archive": _TEXT,
        "record_id": _TEXT,
        "record_type": _TEXT,
        "url": _TEXT,
        "date": _TEXT,
        "content_type": _TEXT,
        "refers_to": _TEXT,
        "refers_to_url": _TEXT,
        "payload_bytes": _NUMBER,
        "payload_digest": _TEXT,
        "is_intact": pa.bool_(),
        "payload": pa.binary(),
    }
)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Convert each `.arc` and `.arc.gz` under `source` to a `.warc.gz` in `target`, which must be new or empty.

    Returns one row per record: `archive`, `position` in that archive, `record_id`, `record_type`, `url`, `date`,
    `payload_bytes`, `payload_digest` (hex), `problem` (if any) and `refers_to` (for revisits). An unreadable section
    produces a row with only `archive`, `position` and `problem`. Record IDs are derived from the path, position, URL
    and date, so they are stable across runs.

    Complete HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with
    the lowest `precedence` is kept and the rest become revisit records. `precedence` is an expression over the
    columns above and defaults to the date. Ties are broken by archive and position.
    """
    ship_library(spark)
    folder = ensure_empty_folder(spark, target)
    index_df = checkpoint(
        _files(spark, source, "*.{arc,arc.gz}").mapInArrow(
            _list_records, from_arrow_schema(_RECORD_INDEX_SCHEMA)
        )
    )

    is_complete_response = (
        (col("record_type") == "response")
        & ~col("url").startswith("dns:")
        & col("problem").isNull()
    )
    is_dedup_candidate = is_complete_response & (
        col("payload_bytes") >= min_revisit_bytes
    )
    sort_key = struct(
        col("date") if precedence is None else precedence, "archive", "position"
    )
    originals_df = (
        index_df.where(is_dedup_candidate)
        .groupBy("payload_digest")
        .agg(
            min_by(struct("record_id", "url", "date"), sort_key).alias("original"),
            count("*").alias("count"),
        )
        .where(col("count") > 1)
    )
    is_revisit = is_dedup_candidate & (col("original.record_id") != col("record_id"))
    classified_df = lookup_join(
        index_df, originals_df.drop("count"), ["payload_digest"], spread_by="record_id"
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
        }
    )
    # Include each file's first record so that files with no revisits are still converted.
    plan_df = classified_df.where("original IS NOT NULL OR position = 0").select(
        "archive", "position", "original"
    )
    (
        plan_df.repartition(get_shuffle_partitions(plan_df), "archive")
        .sortWithinPartitions("archive", "position")
        .mapInArrow(partial(_convert_files, folder.uri(), gzip_level), "archive string")
        .write.format("noop")
        .save(mode="append")
    )
    return classified_df.select(
        *_RECORD_INDEX_SCHEMA.names, col("original.record_id").alias("refers_to")
    )


def read_warc_records(
    spark: SparkSession, source: str, with_payload: bool = True
) -> DataFrame:
    """Read the records of every `.warc` and `.warc.gz` file under `source`.

    `payload_bytes` and `payload_digest` are computed from the payload. Revisits have no payload, so they report the
    original's values from their headers. `is_intact` checks the block against its declared digest, if present.
    """
    ship_library(spark)
    records_df = _files(spark, source, "*.{warc,warc.gz}").mapInArrow(
        partial(_read_records, with_payload), from_arrow_schema(_WARC_RECORD_SCHEMA)
    )
    return records_df if with_payload else records_df.drop("payload")


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List matching file paths, partitioned by file size. Tasks stream the contents later."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(col("_metadata.file_path").alias("archive"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_records_with_ids(
    archive: str,
) -> Iterator[tuple[int, str, formats.ArcRecord]]:
    """Yield (position, WARC record ID, record) for each record in an ARC file."""
    with formats.open_archive(archive) as stream:
        for position, record in enumerate(formats.read_arc(stream)):
            record_key = f"{archive}#{position} {record.url} {record.date}"
            yield position, f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", record


def _list_records(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        _build_index_entry(file["archive"], *indexed_record)
        for file in _iter_rows(files)
        for indexed_record in _iter_records_with_ids(file["archive"])
    )
    for batch in batched(entries, 4096):
        yield pa.RecordBatch.from_pylist(list(batch), _RECORD_INDEX_SCHEMA)


def _build_index_entry(
    archive: str, position: int, record_id: str, record: formats.ArcRecord
) -> dict:
    base_entry = {"archive": archive, "position": position, "problem": record.problem}
    if record.url is None:
        return base_entry
    return base_entry | {
        "record_id": record_id,
        "record_type": record.warc_type,
        "url": record.url,
        "date": record.date,
        "payload_bytes": len(record.payload),
        "payload_digest": hashlib.sha1(record.payload).hexdigest(),
    }


def _convert_files(
    target: str, gzip_level: int, orders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive, plan_rows in groupby(_iter_rows(orders), itemgetter("archive")):
        # Append a hash of the path so that files with the same name in different folders do not collide.
        stem = re.sub(r"\.arc(\.gz)?$", "", posixpath.basename(archive))
        filename = f"{stem}-{hashlib.sha1(archive.encode()).hexdigest()[:16]}.warc.gz"
        plan_row, warcinfo_id = next(plan_rows), None
        with new_file(f"{target}/{filename}") as output:
            for position, record_id, record in _iter_records_with_ids(archive):
                original = None
                if plan_row and plan_row["position"] == position:
                    original, plan_row = plan_row["original"], next(plan_rows, None)
                if record.warc_type == "warcinfo":
                    warcinfo_id = record_id
                    headers, block = {
                        "WARC-Filename": filename,
                        "Content-Type": record.content_type,
                    }, record.block
                elif record.warc_type:
                    headers, block = _build_capture_record(
                        record, original, warcinfo_id
                    )
                else:
                    continue
                record_type = "revisit" if original else record.warc_type
                common_headers = {
                    "WARC-Type": record_type,
                    "WARC-Record-ID": record_id,
                    "WARC-Date": record.date,
                }
                output.write(
                    formats.encode_warc_record(
                        common_headers | headers, block, gzip_level
                    )
                )
        yield pa.record_batch({"archive": [filename]})


def _build_capture_record(
    record: formats.ArcRecord, original: dict | None, warcinfo_id: str | None
) -> tuple[dict, bytes]:
    headers = {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Truncated": "unspecified" if record.problem == "truncated" else None,
        "WARC-Payload-Digest": formats.compute_warc_digest(record.payload),
        "Content-Type": _HTTP_RESPONSE if record.is_http else record.content_type,
    }
    if original is None:
        return headers, record.block
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "Payload-Length": str(len(record.payload)),
    }
    return headers | revisit_headers, record.block.removesuffix(record.payload)


def _read_records(
    with_payload: bool, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in _iter_rows(files):
        with formats.open_archive(file["archive"]) as stream:
            rows = (
                file | _warc_record_to_row(headers, block, with_payload)
                for headers, block in formats.read_warc(stream)
            )
            for batch in batched(rows, 64 if with_payload else 4096):
                yield pa.RecordBatch.from_pylist(list(batch), _WARC_RECORD_SCHEMA)


def _warc_record_to_row(
    headers: dict[str, str], block: bytes, with_payload: bool
) -> dict:
    if headers.get("warc-type") == "revisit":
        payload = None
        digest = formats.warc_digest_to_hex(headers.get("warc-payload-digest"))
        size = int(headers["payload-length"]) if "payload-length" in headers else None
    else:
        payload = (
            formats.extract_http_body(block)
            if headers.get("content-type", "").startswith("application/http")
            else block
        )
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    expected_block_digest = formats.warc_digest_to_hex(headers.get("warc-block-digest"))
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "content_type": headers.get("content-type"),
        "refers_to": headers.get("warc-refers-to"),
        "refers_to_url": headers.get("warc-refers-to-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "is_intact": expected_block_digest
        and expected_block_digest == hashlib.sha1(block).hexdigest(),
        "payload": payload if with_payload else None,
    }
