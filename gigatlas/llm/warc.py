"""Write web pages to Zstandard-compressed WARC archives and read WARC records as a DataFrame.

File I/O goes through Spark, so any file system it supports works and task retries leave no
duplicates. A task holds one archive in memory at a time. Spark can only read binary files whole,
so large archives and individual records are read by byte range through Arrow.
"""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gigatlas.llm import warc_format
from gigatlas.llm.batches import BATCH_BYTES, Batches, map_batches
from gigatlas.llm.corpus import dedupe_by_id, sanitised_text
from gigatlas.operators.lookups import join_lookup, prepare_join_keys
from gigatlas.sources import folders
from gigatlas.sources.scratch import materialise

ARCHIVE_BYTES = 64 << 20
MAX_WHOLE_BYTES = 2 * ARCHIVE_BYTES
MAX_RECORD_BYTES = 1 << 30
MIN_REVISIT_BYTES = 1_000
SUFFIX = ".warc.zst"

# Maps Hadoop URI schemes to Arrow's, for the file systems that Arrow supports.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "gs": "gs", "s3": "s3", "s3a": "s3"}
_PLACE = "archive string, offset bigint, frame_bytes bigint"
_RECORD_SCHEMA = f"""
    {_PLACE}, problem string,
    record_type string, record_id string, target_uri string, date string, refers_to string,
    payload_digest string, payload_bytes bigint, fields map<string, string>,
    http_head binary, payload binary
"""
_RECORD_ID_TEMPLATE = "<urn:x-page:{date}:{page_id}>"
_PAGE_ID_PATTERN = r"^<urn:x-page:.*:(-?\d+)>$"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# The WARC 1.1 profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the ``original`` storing its payload, shuffling only digests."""
    # SHA-1 collisions exist on the web, so compare payloads by SHA-256.
    large_df = pages.where(F.octet_length("html") >= min_bytes)
    digests_df = materialise(
        large_df.selectExpr("page_id", "unhex(sha2(html, 256)) AS sha"), "payloads"
    )
    originals_df = (
        digests_df.groupBy("sha")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates_df = join_lookup(digests_df, originals_df, ["sha"], spread_by="page_id")
    return duplicates_df.where("page_id <> original").select("page_id", "original")


def _build_page_record(
    date: str, page_id: int, url: str, html: bytes, original: int | None
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(date=date, page_id=page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": warc_format.labelled_sha1(html),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(html)).encode()
    if original is None:
        return warc_format.record(fields, http_header + html)
    fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = _RECORD_ID_TEMPLATE.format(date=date, page_id=original)
    fields["WARC-Truncated"] = "length"
    return warc_format.record(fields, http_header)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored as a response record and the others as revisit records referring to it.
    Record ids are built from ``page_id`` and the crawl timestamp, ``captured_at``.

    Null HTML is written as empty, and an oversized page makes its archive larger. Whitespace,
    control and non-ASCII characters in a URL are percent-encoded, and a null or empty URL becomes
    ``about:blank``. Null and duplicate ids are handled as in
    :func:`~gigatlas.llm.corpus.dedupe_by_id`. Other columns are ignored, and empty input writes no
    records.
    """
    spark = pages.sparkSession
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    sanitised_df = pages.select(
        F.col("page_id").cast("bigint"), sanitised_text("url"), sanitised_text("html")
    )
    deduped_df = dedupe_by_id(sanitised_df, "page_id", "html").withColumn(
        "html", F.expr("binary(html)")
    )
    revisits_df = _find_revisits(deduped_df, min_revisit_bytes)
    output_df = join_lookup(
        deduped_df, revisits_df, ["page_id"], "left", spread_by="page_id"
    )

    def serialise_pages(batches: Batches) -> Batches:
        records = (
            _build_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for archive in warc_format.build_archives(
            records, archive_bytes, compression_level
        ):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    # The text writer emits each row's raw bytes plus a separator, so use a frame all decoders skip.
    writer = (
        map_batches(output_df, serialise_pages, "archive binary")
        .selectExpr("string(archive)")
        .write
    )
    writer.option("maxRecordsPerFile", 1).text(
        path, "none", warc_format.EMPTY_FRAME.decode()
    )
    for name in folders.children(spark, path):
        if name.endswith(".txt"):
            file_system, source_path = folders.locate(spark, f"{path}/{name}")
            _, target_path = folders.locate(
                spark, f"{path}/{name.removesuffix('.txt')}{SUFFIX}"
            )
            if not file_system.rename(source_path, target_path):
                raise OSError(f"could not name the archive {target_path}")


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += record["frame_bytes"] + len(record.get("payload") or b"")
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    yield batch


def _records_to_df(
    sources: DataFrame, record_reader: Callable[[Batches], Iterator[dict]], strict: bool
) -> DataFrame:
    spark_schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def validate_record(record: dict) -> dict:
        if strict and "problem" in record:
            raise ValueError("{archive} at byte {offset}: {problem}".format_map(record))
        return record

    def read_batches(batches: Batches) -> Batches:
        for records in _batch_records(map(validate_record, record_reader(batches))):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(sources, read_batches, spark_schema)


def _open_archive(archive: str) -> pa.NativeFile:
    scheme, _, rest = archive.partition(":")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def fetch_records(
    ranges_df: DataFrame, strict: bool = True, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Fetch :func:`read_archives` rows by byte range (``archive``, ``offset``, ``frame_bytes``).

    Only those bytes and the archives' compression dictionaries are read, so a stored table of these
    three columns serves as a crawl index. A range may span several frames. Ranges containing a null
    are skipped, duplicate ranges return duplicate rows, and other columns are ignored.
    """

    def iter_records(batches: Batches) -> Iterator[dict]:
        ranges = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        for archive_path, archive_ranges in groupby(ranges, itemgetter(0)):
            with _open_archive(archive_path) as file:
                preamble = warc_format.read_preamble(
                    file.read_at, min(max_record_bytes, file.size())
                )
                for _, start, size in archive_ranges:
                    frames = file.read_at(size, start)
                    if len(frames) < size:
                        raise OSError(f"{archive_path} ends before byte {start + size}")
                    for record in warc_format.read_records(
                        frames, max_record_bytes, preamble
                    ):
                        yield {
                            **record,
                            "archive": archive_path,
                            "offset": start + record["offset"],
                        }

    valid_df = ranges_df.select("archive", "offset", "frame_bytes").dropna()
    return _records_to_df(
        valid_df.sortWithinPartitions("archive", "offset"), iter_records, strict
    )


def _plan_splits(
    files_df: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split archives into byte ranges of about ``split_bytes``, one per task."""

    def split_archives(batches: Batches) -> Batches:
        for archive_path in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            with _open_archive(archive_path) as file:
                limits = file.size(), split_bytes, max_record_bytes
                offsets, sizes = map(
                    list, zip(*warc_format.iter_splits(file.read_at, *limits))
                )
            paths = [archive_path] * len(sizes)
            yield pa.record_batch(
                {"archive": paths, "offset": offsets, "frame_bytes": sizes}
            )

    splits_df = materialise(
        map_batches(files_df.select("path"), split_archives, _PLACE), "stretches"
    )
    return splits_df.repartition(splits_df.count())


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    max_whole_bytes: int = MAX_WHOLE_BYTES,
) -> DataFrame:
    """Read archives from a file, directory or glob pattern, returning one row per record.

    Each row has the record's ``archive``, the ``offset`` and ``frame_bytes`` of its frame, and all
    header ``fields``, with the main ones also as columns. ``payload`` is the content block without
    its ``http_head``, or null for a revisit; ``payload_bytes`` and ``payload_digest`` (such as
    ``sha1:<hex>``) describe the full payload in either case.

    The version, required fields, declared length and both digests are validated. An invalid record,
    or one larger than ``max_record_bytes``, raises an error if ``strict``. Otherwise it produces a
    row with only its byte range and ``problem``, and the remaining records are still read. An empty
    file has no records.

    An archive larger than ``max_whole_bytes`` is read in parallel, in splits of that size. This
    requires a file system that Arrow supports; on any other, Spark reads it whole, up to 2 GB.
    """

    def iter_records(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for record in warc_format.read_records(
                    content.as_py(), max_record_bytes
                ):
                    yield {"archive": archive_path, **record}

    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    is_large = F.col("length") > max_whole_bytes
    can_seek = folders.qualify_path(spark, path).partition(":")[0] in _ARROW_SCHEMES
    if not (can_seek and files_df.where(is_large).count()):
        return _records_to_df(files_df.select("path", "content"), iter_records, strict)
    unsplit_df = _records_to_df(
        files_df.where(~is_large).select("path", "content"), iter_records, strict
    )
    splits_df = _plan_splits(
        files_df.where(is_large), max(max_whole_bytes, 1), max_record_bytes
    )
    return unsplit_df.union(fetch_records(splits_df, strict, max_record_bytes))


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a :func:`write_archives` record id; return null for other ids."""
    return F.regexp_extract(record_id, _PAGE_ID_PATTERN, 1).try_cast("bigint")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its original record in :func:`read_archives` output.

    The payload stays null if the original is not in the input. Only revisits and their originals
    are joined. The input is scanned three times, so it is best to materialise it first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = materialise(records.where(is_revisit).drop("payload"), "revisits")
    originals_df = (
        records.where(~is_revisit)
        .selectExpr("record_id AS refers_to", "payload")
        .join(
            prepare_join_keys(revisits_df.select("refers_to")), "refers_to", "left_semi"
        )
        .groupBy("refers_to")
        .agg(F.min("payload").alias("payload"))
    )
    resolved_df = join_lookup(
        revisits_df, originals_df, ["refers_to"], "left", spread_by="record_id"
    )
    return records.where(~is_revisit).unionByName(resolved_df)
