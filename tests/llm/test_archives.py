"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
import zlib

import pytest

from chainsift.errors import JobError
from chainsift.llm.archive_formats import (
    warc_digest_to_hex,
    compute_warc_digest,
    open_archive,
)
from chainsift.llm.archives import convert_arc_to_warc, read_warc_records
from tests.support import collect_by_key, rows, collect_sorted_tuples

LARGE, SMALL = b"x" * 1000, b"y" * 999
# A payload that mimics an ARC header line and an HTTP header terminator, and contains non-text bytes.
ADVERSARIAL_PAYLOAD = (
    b"\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 5\n\r\n\r\n\xff\x00"
)


def make_arc_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "20010203040506",
    mime: str = "text/html",
) -> bytes:
    v2_fields = " 200 - - 0 some.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {mime}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_archive(version: int, *captures: tuple) -> list[bytes]:
    file_header = make_arc_record(
        version,
        "filedesc://some.arc",
        f"{version} 0 test\nfields\n".encode(),
        mime="text/plain",
    )
    return [file_header, *(make_arc_record(version, *capture) for capture in captures)]


def make_http_response(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n" + payload


def convert(spark, tmp_path, files: dict[str, bytes], output_dir: str = "warc"):
    (tmp_path / "arc").mkdir(exist_ok=True)
    for name, content in files.items():
        (tmp_path / "arc" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "arc" / name).write_bytes(content)
    manifest_df = convert_arc_to_warc(
        spark, str(tmp_path / "arc"), str(tmp_path / output_dir)
    )
    return manifest_df, read_warc_records(spark, str(tmp_path / output_dir))


@pytest.mark.parametrize("version", [1, 2])
def test_payloads_round_trip_for_each_record_type(spark, tmp_path, version):
    captures = [
        (
            "http://a.example/with space/é",
            make_http_response(ADVERSARIAL_PAYLOAD),
            "199612312359",
            "text/html; charset=x",
        ),
        ("http://a.example/empty", make_http_response(b"")),
        ("http://a.example/long", make_http_response(b"z" * 20_000_000)),
        (
            "dns:a.example",
            b"a.example. 60 IN A 192.0.2.1",
            "20010203040506",
            "text/dns",
        ),
        ("ftp://a.example/file", b"HTTP/ by chance", "20010203040506", "no-type"),
    ]
    manifest_df, warc_df = convert(
        spark,
        tmp_path,
        {
            "my crawl.arc.gz": b"".join(
                map(gzip.compress, make_arc_archive(version, *captures))
            )
        },
    )
    records_by_url = collect_by_key(warc_df, "url")
    assert {
        url: (row["record_type"], row["payload"]) for url, row in records_by_url.items()
    } == {
        None: ("warcinfo", f"{version} 0 test\nfields\n".encode()),
        "http://a.example/with%20space/%C3%A9": ("response", ADVERSARIAL_PAYLOAD),
        "http://a.example/empty": ("response", b""),
        "http://a.example/long": ("response", b"z" * 20_000_000),
        "dns:a.example": ("response", captures[3][1]),
        "ftp://a.example/file": ("resource", captures[4][1]),
    }
    assert (
        records_by_url["http://a.example/with%20space/%C3%A9"]["date"]
        == "1996-12-31T23:59:00Z"
    )
    assert all(row["is_intact"] for row in records_by_url.values())
    shared_columns = (
        "record_id",
        "record_type",
        "date",
        "payload_bytes",
        "payload_digest",
    )
    assert collect_sorted_tuples(manifest_df, *shared_columns) == collect_sorted_tuples(
        warc_df, *shared_columns
    )


def test_large_duplicate_payloads_become_revisits_of_earliest_record_across_files(
    spark, tmp_path, at_any_size
):
    later_archive = make_arc_archive(
        1,
        ("http://late/", make_http_response(LARGE), "20200101000000"),
        *[("http://small/", make_http_response(SMALL))] * 2,
    )
    earlier_archive = make_arc_archive(
        2,
        ("http://first/", make_http_response(LARGE)),
        ("http://tied/", make_http_response(LARGE)),
    )
    _, warc_df = convert(
        spark,
        tmp_path,
        {
            "a/same.arc": b"".join(later_archive),
            "b/same.arc": b"".join(earlier_archive),
        },
    )
    assert len(collect_by_key(warc_df, "record_id")) == 7
    assert collect_sorted_tuples(
        warc_df.filter("url IS NOT NULL"),
        "url",
        "record_type",
        "refers_to_url",
        "payload_bytes",
        "payload",
    ) == [
        ("http://first/", "response", None, 1000, LARGE),
        ("http://late/", "revisit", "http://first/", 1000, None),
        *[("http://small/", "response", None, 999, SMALL)] * 2,
        ("http://tied/", "revisit", "http://first/", 1000, None),
    ]
    [(original_id,)] = collect_sorted_tuples(
        warc_df.filter("url = 'http://first/'"), "record_id"
    )
    revisits = collect_sorted_tuples(
        warc_df.filter("record_type = 'revisit'"), "refers_to", "payload_digest"
    )
    assert revisits == [(original_id, hashlib.sha1(LARGE).hexdigest())] * 2


def test_reports_corruption_and_converts_remaining_records(spark, tmp_path):
    concatenated = [
        *make_arc_archive(1, ("http://one/", b"1", "20019999000000")),
        b"junk\nmore junk\n",
        *make_arc_archive(2, ("http://two/", b"2345")),
    ]
    truncated = b"".join(
        map(
            gzip.compress,
            make_arc_archive(1, ("http://three/", b"3"), ("http://lost/", LARGE)),
        )
    )[:-25]
    manifest_df, warc_df = convert(
        spark,
        tmp_path,
        {
            "joined.arc": b"".join(concatenated)[:-3],
            "cut.arc.gz": truncated,
            "none.arc": b"",
        },
    )
    assert collect_sorted_tuples(
        manifest_df.filter("problem IS NOT NULL"), "problem", "url"
    ) == [
        ("bad_compression", None),
        ("bad_date", "http://one/"),
        ("bad_header", None),
        ("truncated", "http://two/"),
    ]
    payloads_by_url = collect_by_key(
        warc_df.filter("url IS NOT NULL"), "url", "payload"
    )
    assert payloads_by_url == {
        "http://one/": b"1",
        "http://two/": b"23",
        "http://three/": b"3",
    }


def test_conversion_is_deterministic_and_never_overwrites(spark, tmp_path):
    files = {
        "a.arc": b"".join(make_arc_archive(1, ("http://a/", make_http_response(LARGE))))
    }
    for output_dir in ("first", "second"):
        convert(spark, tmp_path, files, output_dir)
    [first], [second] = (
        [path.read_bytes() for path in (tmp_path / name).iterdir()]
        for name in ("first", "second")
    )
    assert first == second and gzip.decompress(first).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    with pytest.raises(JobError):
        convert(spark, tmp_path, files, "first")


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert [rows(df) for df in convert(spark, tmp_path, {})] == [[], []]


def decompress_archive(tmp_path, content: bytes) -> bytes:
    (tmp_path / "some.gz").write_bytes(content)
    with open_archive(str(tmp_path / "some.gz")) as stream:
        return stream.read()


@pytest.mark.parametrize("padding", [0, 1, 20_000])
def test_decompression_matches_gzip_module_for_any_member_size(tmp_path, padding):
    parts = [
        b"",
        b"x" * 3_000_000,
        *(
            random.Random(size).randbytes(size)
            for size in (1, *range(8150, 8200), 200_000)
        ),
    ]
    content = b"".join(gzip.compress(part) + bytes(padding) for part in parts)
    assert (
        decompress_archive(tmp_path, content)
        == gzip.decompress(content)
        == b"".join(parts)
    )


def test_truncated_gzip_member_or_bad_checksum_raises(tmp_path):
    member = gzip.compress(LARGE)
    for size in range(2, len(member)):
        with pytest.raises(EOFError):
            decompress_archive(tmp_path, member[:size])
    with pytest.raises(zlib.error):
        decompress_archive(tmp_path, member[:-8] + bytes(4) + member[-4:])


def test_parses_base32_and_hex_digests_case_insensitively():
    for content in (b"%d" % number for number in range(300)):
        digest = hashlib.sha1(content).hexdigest()
        variants = (
            compute_warc_digest(content),
            compute_warc_digest(content).lower(),
            f"SHA1:{digest.upper()}",
        )
        assert {warc_digest_to_hex(variant) for variant in variants} == {digest}
    assert [
        warc_digest_to_hex(field)
        for field in (None, "", "md5:" + "A" * 32, "sha1:" + "İ" * 32)
    ] == [None] * 4
