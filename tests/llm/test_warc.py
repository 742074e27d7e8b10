import hashlib
import io
import random
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gigatlas.llm import jobs, sql, warc, warc_format
from gigatlas.operators import lookups
from tests.llm.corpora import LONG_TEXT, run_duckdb_query, generate_text
from tests.support import assert_same_rows, make_df, collect_by_key, collect_records

CAPTURE_TIME = datetime(2024, 3, 1, 10, tzinfo=UTC)
PAGES_SCHEMA = "page_id bigint, url string, html string, original string, sha string"
# All pages and records are synthetic test data.
LARGE, SMALL = "é" * 500, "x" * 999
RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
PAGES = [
    *((page_id, f"http://a.example/{page_id}", LARGE) for page_id in (-3, 1, 9, 2)),
    *((page_id, "http://a.example/small", SMALL) for page_id in (3, 4)),
    (5, None, None),
    (6, "http://a.example/a b\r\nWARC-Type: revisit/é", RECORD_LIKE_PAYLOAD),
    (7, "", LONG_TEXT),
    (8, "http://a.example/twice", "second"),
    (8, "http://a.example/twice", "first"),
    (None, "http://a.example/unnamed", LARGE),
    *(
        (100 + n, f"http://b.example/{n}", f"<p>{generate_text(n, 200)}</p>")
        for n in range(300)
    ),
]
WARC_HEADERS = {
    "WARC-Type": "metadata",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-03-01",
}
RECORDS = [
    warc_format.record(WARC_HEADERS, generate_text(n, 50).encode()) for n in range(40)
]
(ARCHIVE,) = warc_format.build_archives(RECORDS, 1 << 20, 3)


def read(archive):
    return list(warc_format.read_records(archive, 1 << 20))


def split_zstd_dictionary(archive):
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    return zstandard.decompress(archive[8 : 8 + size]), archive[8 + size :]


@pytest.mark.parametrize("broadcast_rows", [1_000, 0], ids=["broadcast", "shuffle"])
def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    path = str(tmp_path / "crawl")
    warc.write_archives(
        make_df(spark, PAGES, PAGES_SCHEMA), path, CAPTURE_TIME, archive_bytes=30_000
    )
    stored_df = warc.read_archives(spark, path).withColumns(
        {
            "page_id": warc.parse_page_id("record_id"),
            "original": warc.parse_page_id("refers_to"),
        }
    )
    actual = collect_by_key(warc.resolve_revisits(stored_df), "page_id")

    payloads = {
        page_id: (html or "").encode()
        for page_id, _, html in PAGES
        if page_id is not None
    }
    assert {page_id: row["payload"] for page_id, row in actual.items()} == payloads
    for page_id, row in actual.items():
        assert row["payload_bytes"] == len(payloads[page_id])
        assert (
            row["payload_digest"]
            == f"sha1:{hashlib.sha1(payloads[page_id]).hexdigest()}"
        )
        is_duplicate = page_id in (-3, 1, 2)
        assert (row["record_type"], row["original"]) == (
            ("revisit", 9) if is_duplicate else ("response", None)
        )
    assert set(collect_by_key(stored_df.filter("payload IS NULL"), "page_id")) == {
        -3,
        1,
        2,
    }
    assert actual[5]["target_uri"] == actual[7]["target_uri"] == "about:blank"
    assert (
        actual[6]["target_uri"]
        == "http://a.example/a%20b%0D%0AWARC-Type:%20revisit/%C3%A9"
    )
    assert actual[9]["date"] == "2024-03-01T10:00:00Z"
    archive_names = {row["archive"] for row in actual.values()}
    assert len(archive_names) > 4 and all(
        name.endswith(".warc.zst") for name in archive_names
    )


def test_standard_zstd_decoder_reads_whole_archive_and_individual_frames(
    spark, tmp_path
):
    pages = make_df(spark, PAGES[-300:], PAGES_SCHEMA).coalesce(1)
    warc.write_archives(pages, str(tmp_path / "crawl"), CAPTURE_TIME)
    (file,) = tmp_path.glob("crawl/*.warc.zst")
    archive = file.read_bytes()
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(split_zstd_dictionary(archive)[0])
    )
    decompressed = decoder.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()

    rows = sorted(
        collect_records(warc.read_archives(spark, str(file))),
        key=lambda row: row["offset"],
    )
    frames = [archive[row["offset"] :][: row["frame_bytes"]] for row in rows]
    assert b"".join(map(decoder.decompress, frames)) == decompressed
    assert (
        decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == len(frames) == 300
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(frames[0])


def test_handles_uncompressed_or_missing_dictionary_and_frames_without_content_size():
    dictionary, frames = split_zstd_dictionary(ARCHIVE)
    uncompressed_dict_archive = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary + frames
    )
    compressor = zstandard.ZstdCompressor(write_content_size=False)
    no_dict_archive = warc_format.EMPTY_FRAME.join(map(compressor.compress, RECORDS))
    expected = [generate_text(n, 50).encode() for n in range(40)]
    for archive in (ARCHIVE, uncompressed_dict_archive, no_dict_archive):
        assert [row["payload"] for row in read(archive)] == expected
    assert read(b"") == []


def test_parses_folded_headers_mixed_case_names_and_hex_digests():
    digest = hashlib.sha256(b"body").hexdigest()
    parsed = warc_format.parse_record(
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-RECORD-ID: <urn:x:1>\r\nNote: one\r\n\ttwo\r\n"
        b"WARC-Date: 2024-03-01T10:00:00.5Z\r\nWARC-Target-URI: file:///a\r\nContent-Length: 4\r\n"
        + f"WARC-Payload-Digest: SHA-256:{digest}\r\n\r\nbody\r\n\r\n".encode()
    )
    assert (parsed["payload"], parsed["payload_digest"]) == (
        b"body",
        f"sha256:{digest}",
    )
    assert dict(parsed["fields"])["note"] == "one two"


# Deliberately corrupted records.
@pytest.mark.parametrize(
    ("right", "wrong", "problem"),
    [
        (b"WARC/1.1", b"WARC/9.9", "unknown version"),
        (b"WARC-Date: ", b"WARC-Date ", "malformed header"),
        (b"2024-03-01", b"yesterday", "malformed header"),
        (b"Content-Length: 4", b"Content-Length: -4", "malformed header"),
        (b"WARC-Record-ID", b"Other", "no warc-record-id"),
        (b"metadata", b"response", "no warc-target-uri"),
        (b"Content-Length: 4", b"Content-Length: 3", "wrong length"),
        (b"Content-Length: 4", b"Content-Length: 40", "wrong length"),
        (b"body\r\n\r\n", b"body\r\n\r\n" + RECORDS[0], "wrong length"),
        (b"body", b"BODY", "wrong digest"),
        (b"body", bytes(2 << 20), "too large"),
    ],
    ids=range(11),
)
def test_invalid_record_is_reported_without_affecting_other_records(
    right, wrong, problem
):
    invalid_record = warc_format.record(WARC_HEADERS, b"body").replace(right, wrong)
    archive = b"".join(
        map(zstandard.compress, [RECORDS[0], invalid_record, RECORDS[1]])
    )
    assert [row.get("problem") for row in read(archive)] == [None, problem, None]


@settings(deadline=None, max_examples=300)
@given(st.integers(0, len(ARCHIVE) - 1), st.integers(1, 255), st.booleans())
def test_corruption_at_any_offset_is_reported_and_yields_no_incorrect_records(
    offset, flipped_bits, is_truncated
):
    corrupted = ARCHIVE[:offset] + (
        b"" if is_truncated else bytes([ARCHIVE[offset] ^ flipped_bits])
    )
    rows = read(corrupted if is_truncated else corrupted + ARCHIVE[offset + 1 :])
    original_rows = read(ARCHIVE)
    valid_rows = [row for row in rows if "problem" not in row]
    assert all(row in original_rows for row in valid_rows)
    if is_truncated:
        assert valid_rows == [
            row for row in original_rows if row["offset"] + row["frame_bytes"] <= offset
        ]
        assert (valid_rows == rows) == (
            offset in {0, *(row["offset"] for row in original_rows)}
        )
    else:
        assert valid_rows == original_rows or valid_rows != rows
        assert (
            len(valid_rows) >= len(original_rows) - 1
            or offset < original_rows[0]["offset"]
        )


def test_truncated_archive_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.zst").write_bytes(ARCHIVE[:-5])
    with pytest.raises(PythonException, match="cut.warc.zst at byte .*: cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()
    problem_counts = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .groupBy("problem")
        .count()
    )
    assert dict(map(tuple, problem_counts.collect())) == {None: 39, "cut off": 1}


def read_archive_splits(archive, target_split_bytes):
    def read_at(size, start):
        return archive[start : start + size]

    preamble = warc_format.read_preamble(read_at, 1 << 20)
    splits = list(
        warc_format.iter_splits(read_at, len(archive), target_split_bytes, 1 << 20)
    )
    assert b"".join(read_at(size, start) for start, size in splits) == archive
    return splits, [
        {**row, "offset": start + row["offset"]}
        for start, size in splits
        for row in warc_format.read_records(read_at(size, start), 1 << 20, preamble)
    ]


@settings(deadline=None)
@given(st.integers(1, 3_000))
def test_split_read_matches_full_read_with_nested_zstd_frame(target_split_bytes):
    inner_frame = zstandard.compress(random.Random(0).randbytes(9_000))
    outer_frame = zstandard.compress(warc_format.record(WARC_HEADERS, inner_frame))
    archive = (
        ARCHIVE
        + outer_frame
        + warc_format.EMPTY_FRAME
        + split_zstd_dictionary(ARCHIVE)[1]
    )
    splits, rows = read_archive_splits(archive, target_split_bytes)
    assert inner_frame in outer_frame and rows == read(archive) and len(rows) == 81
    assert max(size for _, size in splits) <= 2 * len(outer_frame) + 32


@settings(deadline=None, max_examples=300)
@given(st.integers(0, len(ARCHIVE) - 1), st.integers(1, 255), st.integers(1, 2_000))
def test_split_read_recovers_same_records_as_full_read_after_corruption(
    offset, flipped_bits, target_split_bytes
):
    corrupted = (
        ARCHIVE[:offset]
        + bytes([ARCHIVE[offset] ^ flipped_bits])
        + ARCHIVE[offset + 1 :]
    )
    (_, split_rows), unsplit_rows = read_archive_splits(
        corrupted, target_split_bytes
    ), read(corrupted)
    valid_rows = [row for row in split_rows if "problem" not in row]
    assert valid_rows == [row for row in unsplit_rows if "problem" not in row]
    assert (valid_rows == split_rows) == (valid_rows == unsplit_rows)


def test_large_archive_is_split_across_partitions_and_supports_fetch_by_offset(
    spark, tmp_path
):
    (tmp_path / "100% large #1.warc.zst").write_bytes(ARCHIVE)
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(RECORDS[0]))
    unsplit_df = warc.read_archives(spark, str(tmp_path))
    split_df = warc.read_archives(
        spark, f"{tmp_path}/*.zst", max_whole_bytes=len(ARCHIVE) // 4
    )
    assert_same_rows(split_df, unsplit_df)
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 4

    subset_df = unsplit_df.filter("offset % 3 = 0")
    index_df = spark.createDataFrame(subset_df.drop("payload").toArrow())
    null_offset_df = index_df.withColumn("offset", index_df["offset"] + None)
    assert_same_rows(warc.fetch_records(index_df.union(null_offset_df)), subset_df)
    assert warc.fetch_records(index_df.limit(0)).isEmpty()


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(
        make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "crawl"), CAPTURE_TIME
    )
    assert warc.read_archives(spark, str(tmp_path / "crawl")).isEmpty()


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_query(sql.statement("archived_pages"), data_dir, "pages")
    assert_same_rows(jobs.archived_pages(spark, data_dir), expected)
