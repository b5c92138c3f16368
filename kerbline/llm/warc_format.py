"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

# Header fields copied from the first segment to its continuation records.
_REPEATED_FIELDS = ("WARC-Date", "WARC-Target-URI")
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"(?im)^transfer-encoding:.*\bchunked[ \t]*\r?$"
)
_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

HeaderFields = dict[str, str]


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    frames = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return _RESPONSE_HEADER + b"".join(frames)


def extract_response_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is invalid."""
    if not (header_end := _HEADER_END_PATTERN.search(message)):
        return None
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, line_end = [], header_end
    while line_end and (
        size_match := _CHUNK_SIZE_PATTERN.match(message, line_end.end())
    ):
        chunk_end = size_match.end() + int(size_match[1], 16)
        if chunk_end == size_match.end():
            return b"".join(chunks)
        chunks.append(message[size_match.end() : chunk_end])
        line_end = _LINE_END_PATTERN.match(message, min(chunk_end, len(message)))
    return None


def split_record(
    fields: HeaderFields, block: bytes, segment_bytes: int
) -> Iterator[tuple[HeaderFields, bytes]]:
    """Yield the record unchanged if its block fits, otherwise a first segment and continuations."""
    if len(block) <= segment_bytes:
        yield fields, block
        return
    origin_id = fields["WARC-Record-ID"]
    yield fields | {"WARC-Segment-Number": "1"}, block[:segment_bytes]
    for segment_num, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{segment_num}>",
            **{name: fields[name] for name in _REPEATED_FIELDS if name in fields},
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": str(segment_num),
        }
        if start + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = str(len(block))
        yield continuation, block[start : start + segment_bytes]


def serialize_record(fields: HeaderFields, block: bytes) -> bytes:
    """Serialize a single WARC record to bytes."""
    lines = [f"{name}: {value}\r\n" for name, value in fields.items()]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def parse_archive(content: bytes) -> Iterator[tuple[HeaderFields, bytes | None]]:
    """Yield the records of a plain or gzipped archive, with lowercase field names.

    If the archive is corrupt, parsing stops at the error and yields a final ``({}, None)``.
    """
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if not line.strip():
                continue
            fields = _read_header_fields(stream)
            length = int(fields["content-length"])
            if not (line.startswith(b"WARC/") and 0 <= length < 2**31):
                raise ValueError("Not the start of a record.")
            if len(block := stream.read(length)) < length:
                raise EOFError
            yield fields, block
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error):
        yield {}, None


def _read_header_fields(stream: io.BufferedIOBase) -> HeaderFields:
    fields, name = {}, ""
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields
