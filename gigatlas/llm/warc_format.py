"""Read and write ``.warc.zst`` archives: WARC 1.1 records (ISO 28500) in Zstandard frames.

An archive may start with a skippable frame containing a compression dictionary. Each record has its
own frame, so it can be decompressed independently and a corrupt record does not affect the others.
"""

import hashlib
import re
import struct
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain

import zstandard

# Magic numbers for compressed frames, skippable frames and the dictionary frame.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
# A skippable frame header consists of the magic number and the content size.
_SKIPPABLE, _SKIPPABLE_BYTES = "<II", 8
EMPTY_FRAME = struct.pack(_SKIPPABLE, _SKIPPABLE_MAGICS[0], 0)

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
# Header fields required on every record, and additional ones required per record type.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_LENGTH = re.compile(r"[0-9]{1,18}")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_HTTP_LENGTH = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\s*$")

_DICTIONARY_BYTES = 110 << 10
_TRAINING_BYTES = 2 << 20
_TRUNCATED = "cut off"

# Positional read: takes (size, offset) and returns up to that many bytes of the archive.
ReadAt = Callable[[int, int], bytes]


class CorruptRecordError(ValueError):
    """Raised when a frame or the record it contains is invalid."""


def labelled_sha1(content: bytes) -> str:
    return f"sha1:{b32encode(hashlib.sha1(content).digest()).decode()}"


def record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialise a WARC record, adding the block's digest and length to the header fields."""
    headers = {
        **fields,
        "WARC-Block-Digest": labelled_sha1(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items())
    return _BLANK_LINE.join(["\r\n".join([_VERSIONS[-1], *lines]).encode(), block, b""])


def _take_bytes(chunks: Iterator[bytes], n_bytes: int) -> Iterator[bytes]:
    """Yield chunks up to and including the one that brings their total size to ``n_bytes``."""
    for chunk in chunks:
        yield chunk
        n_bytes -= len(chunk)
        if n_bytes <= 0:
            return


def _train_dictionary(
    samples: list[bytes], level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on sample records, or return None if there are too few."""
    prefixes = [sample[:_DICTIONARY_BYTES] for sample in samples]
    size = min(_DICTIONARY_BYTES, sum(map(len, prefixes)) // 20)
    try:
        return zstandard.train_dictionary(
            size, prefixes, k=256, d=8, split_point=1, level=level
        )
    except zstandard.ZstdError:
        return None


def build_archives(
    records: Iterable[bytes], target_bytes: int, level: int
) -> Iterator[bytes]:
    """Yield archives of about ``target_bytes``, training a dictionary on each's first records."""
    records = iter(records)
    while samples := list(_take_bytes(records, min(_TRAINING_BYTES, target_bytes))):
        dictionary = _train_dictionary(samples, level)
        preamble = b""
        if dictionary:
            packed = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary.as_bytes()
            )
            preamble = struct.pack(_SKIPPABLE, _DICTIONARY_MAGIC, len(packed)) + packed
        compress = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        ).compress
        head = [preamble, *map(compress, samples)]
        tail = _take_bytes(map(compress, records), target_bytes - sum(map(len, head)))
        yield b"".join(chain(head, tail))


def _skippable_end(archive: bytes, start: int) -> int | None:
    """Return the end offset of the skippable frame at ``start``, or None if there isn't one."""
    if start + _SKIPPABLE_BYTES > len(archive):
        return None
    magic, size = struct.unpack_from(_SKIPPABLE, archive, start)
    if magic not in _SKIPPABLE_MAGICS:
        return None
    if start + _SKIPPABLE_BYTES + size > len(archive):
        raise CorruptRecordError(_TRUNCATED)
    return start + _SKIPPABLE_BYTES + size


def _leading_frame(content: memoryview) -> memoryview:
    """Return the leading compressed frame, using its block headers to find where it ends."""
    if content[:4] != _FRAME_MAGIC:
        raise CorruptRecordError("not a frame")
    end = zstandard.frame_header_size(content)
    is_last = False
    while not is_last and end + 3 <= len(content):
        header = int.from_bytes(content[end : end + 3], "little")
        is_last, is_rle = header & 1, header >> 1 & 3 == 1
        end += 3 + (1 if is_rle else header >> 3)
    end += 4 * zstandard.get_frame_parameters(content).has_checksum
    if not is_last or end > len(content):
        raise CorruptRecordError(_TRUNCATED)
    return content[:end]


def _decompress_frame(
    content: memoryview, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the leading frame and return its content and compressed size."""
    try:
        frame = _leading_frame(content)
        if zstandard.frame_content_size(frame) > max_bytes:
            raise CorruptRecordError("too large")
        return decompressor.decompress(frame, max_output_size=max_bytes), len(frame)
    except zstandard.ZstdError as error:
        raise CorruptRecordError("undecodable frame") from error


def _make_decompressor(archive: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Create a decompressor with the archive's dictionary, which may be compressed or absent."""
    default_decompressor = zstandard.ZstdDecompressor()
    if int.from_bytes(archive[:4], "little") != _DICTIONARY_MAGIC:
        return default_decompressor
    dict_data = archive[_SKIPPABLE_BYTES : _skippable_end(archive, 0)]
    if dict_data.startswith(_FRAME_MAGIC):
        dict_data, _ = _decompress_frame(
            memoryview(dict_data), default_decompressor, max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse and validate a record header, returning its fields keyed by lowercase name."""
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise CorruptRecordError("unknown version")
    parts = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in parts):
        raise CorruptRecordError("malformed header")
    fields = {name.lower(): value.strip(" \t") for name, _, value in parts}
    for name in (
        *_REQUIRED_FIELDS,
        *_REQUIRED_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if not fields.get(name):
            raise CorruptRecordError(f"no {name}")
    if not (
        _DATE.fullmatch(fields["warc-date"])
        and _LENGTH.fullmatch(fields["content-length"])
    ):
        raise CorruptRecordError("malformed header")
    return fields


def _verify_digest(declared_digest: str | None, content: bytes | None) -> str | None:
    """Normalise a digest to ``algorithm:hex``, verifying it against ``content`` if provided."""
    label, _, value = (declared_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return declared_digest
    actual = hashlib.new(algorithm, content or b"").digest()
    unpadded = value.rstrip("=")
    try:
        is_hex = len(unpadded) == 2 * len(actual)
        padded = unpadded + "=" * (-len(unpadded) % 8)
        expected = (
            bytes.fromhex(unpadded) if is_hex else b32decode(padded, casefold=True)
        )
    except ValueError as error:
        raise CorruptRecordError("malformed header") from error
    if content is not None and expected != actual:
        raise CorruptRecordError("wrong digest")
    return f"{algorithm}:{expected.hex()}"


def parse_record(content: bytes) -> dict:
    """Parse exactly one WARC record, validating its header, length and digests."""
    header, _, rest = content.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = int(fields["content-length"])
    record_type = fields["warc-type"]
    if rest[length:] != _BLANK_LINE:
        raise CorruptRecordError("wrong length")
    block = rest[:length]
    _verify_digest(fields.get("warc-block-digest"), block)

    is_http = fields.get("content-type", "").startswith("application/http")
    http_head = block[: _HTTP_HEADER_END.search(block).end()] if is_http else b""
    payload = None if record_type == "revisit" else block[len(http_head) :]
    full_payload = None if "warc-truncated" in fields else payload
    declared_length = next(map(int, _HTTP_LENGTH.findall(http_head)), None)
    return {
        "record_type": record_type,
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": _verify_digest(
            fields.get("warc-payload-digest"), full_payload
        ),
        "payload_bytes": declared_length if full_payload is None else len(full_payload),
        "fields": list(fields.items()),
        "http_head": http_head,
        "payload": payload,
    }


def _last_frame_offset(buffer: bytes) -> int:
    """Walk the frame headers and return the offset of the last frame found, or 0 if none is."""
    view = memoryview(buffer)
    start = 0
    last_offset = 0
    while 0 <= start < len(buffer):
        if buffer.startswith(_FRAME_MAGIC, start):
            last_offset = start
        try:
            start = _skippable_end(buffer, start) or start + len(
                _leading_frame(view[start:])
            )
        except (CorruptRecordError, zstandard.ZstdError) as error:
            if str(error) == _TRUNCATED:
                break
            start = buffer.find(_FRAME_MAGIC, start + 1)
    return last_offset


def iter_splits(
    read_at: ReadAt, total_bytes: int, target_bytes: int, max_record_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield frame-aligned ``(offset, size)`` splits of an archive without decompressing it.

    Boundaries are found by walking the frame headers, so bytes inside a record can't be mistaken
    for the start of another. A split exceeds ``target_bytes`` only to fit a frame larger than that.
    """
    start, size = 0, target_bytes
    while start + size < total_bytes:
        buffer = read_at(size, start)
        split_size = _last_frame_offset(buffer)
        if split_size or size > max_record_bytes:
            split_size = split_size or max(buffer.find(_FRAME_MAGIC, 1), 0) or size
            yield start, split_size
            start, size = start + split_size, target_bytes
        else:
            size *= 2
    yield start, total_bytes - start


def read_preamble(read_at: ReadAt, max_bytes: int) -> bytes:
    """Read the start of an archive, including its dictionary frame if present."""
    header = read_at(_SKIPPABLE_BYTES, 0)
    magic, size = struct.unpack(_SKIPPABLE, header.ljust(_SKIPPABLE_BYTES))
    return (
        read_at(len(header) + min(size, max_bytes), 0)
        if magic == _DICTIONARY_MAGIC
        else header
    )


def read_records(
    archive: bytes, max_record_bytes: int, preamble: bytes = b""
) -> Iterator[dict]:
    """Yield each frame's ``offset`` and ``frame_bytes`` with its parsed record or a ``problem``.

    If a frame can't be decompressed, reading resumes at the next one. When ``preamble`` is given,
    ``archive`` may be any frame-aligned split, and offsets are relative to the start of the split.
    """
    try:
        decompressor = _make_decompressor(preamble or archive, max_record_bytes)
    except (CorruptRecordError, zstandard.ZstdError):
        yield {
            "offset": 0,
            "frame_bytes": len(archive),
            "problem": "unreadable dictionary",
        }
        return
    view, start = memoryview(archive), 0
    while start < len(archive):
        size = None
        try:
            if end := _skippable_end(archive, start):
                start = end
                continue
            content, size = _decompress_frame(
                view[start:], decompressor, max_record_bytes
            )
            result = parse_record(content)
        except CorruptRecordError as error:
            result = {"problem": str(error)}
        if size is None:
            next_offset = archive.find(_FRAME_MAGIC, start + 1)
            size = (len(archive) if next_offset < 0 else next_offset) - start
        yield {"offset": start, "frame_bytes": size, **result}
        start += size
