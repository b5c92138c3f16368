"""Write pages to WARC archives and read archives back into complete payloads.

A long record is stored as a first segment plus continuation records, which may span several files.
The reader groups segments by origin id, sorts them by segment number, validates the numbering and
total length, and then decodes the chunked transfer encoding of the HTTP body.
"""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import warc_format
from kerbline.llm.texts import BATCH_BYTES, limit_arrow_batch_size, text_or_empty
from kerbline.operators.joins import join_lookup
from kerbline.scratch import materialize

# Error codes reported in the ``fault`` column.
DAMAGED = "damaged_archive"
INCOMPLETE = "missing_segment"
WRONG_LENGTH = "wrong_length"
BAD_FRAMING = "bad_framing"
NO_ORIGINAL = "missing_original"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"
# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648 Base32, respectively.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORD_SCHEMA = "archive string, fields map<string, string>, block binary"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    file_bytes: int = 2**26,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a ``response`` record and the rest get ``revisit`` records. Blocks over ``segment_bytes`` are
    segmented. Each record is a gzip member, and each file holds at most ``file_bytes`` of block
    data. Spark commits the files, so task retries leave no duplicates, and names them ``part-*.txt``.

    A null ``html`` becomes an empty payload. A null ``url`` or ``page_id`` omits that header field,
    and control characters and spaces in URLs are percent-encoded. Duplicate rows produce duplicate
    records with the same id. Other columns are ignored, and empty input produces an empty archive.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            for fields, payload in zip(batch["fields"].to_pylist(), batch["payload"]):
                block = b""
                if payload.is_valid:
                    block = warc_format.build_chunked_response(
                        payload.as_py(), chunk_bytes
                    )
                for record in warc_format.split_record(
                    dict(fields), block, segment_bytes
                ):
                    members.append(
                        _gzip_without_last_byte(warc_format.serialize_record(*record))
                    )
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    limit_arrow_batch_size(pages.sparkSession)
    records = _build_page_records(pages, min_revisit_bytes, date).mapInArrow(
        serialize_batches, "member binary"
    )
    writer = records.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1)).text(
        path, "none", "\0"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the logical records from the plain or gzipped archives under ``path``.

    Returns the ``archive`` in which each record starts, its header ``fields`` keyed by lowercase
    name, and its ``payload``. Unreadable records have a ``fault`` and a null payload. Segments may
    be in any order and are deduplicated. A corrupt archive is read up to the first error. Each task
    holds one raw archive in memory, and only segmented records are shuffled.
    """
    limit_arrow_batch_size(spark)
    archives = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    unsegmented = _parse_archives(archives, segmented=False)
    unsegmented = unsegmented.withColumn(
        "fault", F.when(F.col("block").isNull(), DAMAGED)
    )
    records = unsegmented.unionByName(
        reassemble_segments(_parse_archives(archives, segmented=True))
    )

    def extract_payloads(blocks: pa.Array, http_flags: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), http_flags.to_pylist())
        bodies = [
            warc_format.extract_response_payload(b) if b and is_http else b
            for b, is_http in pairs
        ]
        return pa.array(bodies, pa.binary())

    is_http = F.lower(_get_header_field("content-type")).startswith("application/http")
    decoded = records.withColumn(
        "payload", F.arrow_udf(extract_payloads, "binary")("block", is_http)
    )
    fault = F.coalesce("fault", F.when(F.col("payload").isNull(), BAD_FRAMING))
    return decoded.select("archive", "fields", "payload", fault.alias("fault"))


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge segment rows of ``archive``, ``fields`` and ``block`` into one row per origin id.

    Adds a ``fault`` column that flags missing segments and length mismatches.
    """
    origin_id = F.coalesce(
        _get_header_field("warc-segment-origin-id"), _get_header_field("warc-record-id")
    )
    segment_num = _get_header_field("warc-segment-number").try_cast("int")
    grouped = segments.groupBy(origin_id.alias("origin")).agg(
        F.min_by(F.struct("archive", "fields"), segment_num).alias("first"),
        F.sort_array(
            F.collect_set(F.struct(segment_num.alias("number"), "block"))
        ).alias("parts"),
        F.max(_get_header_field("warc-segment-total-length").try_cast("long")).alias(
            "total"
        ),
    )
    parts = F.array_distinct("parts")
    # Casting between string and binary preserves the bytes.
    block = F.array_join(parts["block"].cast("array<string>"), "").cast("binary")
    is_contiguous = parts["number"] == F.sequence(F.lit(1), F.size(parts))
    merged = grouped.select(
        "first.*", "total", is_contiguous.alias("gapless"), block.alias("block")
    )
    fault = F.when(~F.col("gapless") | F.col("total").isNull(), INCOMPLETE).when(
        F.octet_length("block") != F.col("total"), WRONG_LENGTH
    )
    valid_block = F.when(fault.isNull(), F.col("block"))
    return merged.select(
        "archive", "fields", valid_block.alias("block"), fault.alias("fault")
    )


def index_captures(records: DataFrame) -> DataFrame:
    """Return one row of metadata per response or revisit record from :func:`read_records`.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` (computed from the decoded
    payload, or the original's for a revisit), ``record_type``, ``refers_to`` (the original's page
    id), ``url`` and ``fault``. Duplicate records are dropped.
    """
    captures = materialize(
        records.where(_get_header_field("warc-type").isin("response", "revisit"))
        .select(
            _get_header_field("warc-record-id").alias("record_id"),
            _get_header_field("warc-refers-to").alias("original_id"),
            _get_header_field("warc-page-id").try_cast("long").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
            _get_header_field("warc-type").alias("record_type"),
            _get_header_field("warc-target-uri").alias("url"),
            "fault",
        )
        .distinct()
    )
    responses = captures.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "sha1",
    )
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes", "sha1")
    referenced_originals = originals.join(
        revisits.select("original_id").distinct(), "original_id"
    )
    resolved = join_lookup(revisits, referenced_originals, ["original_id"])
    resolved = resolved.withColumn("fault", F.when(F.col("sha1").isNull(), NO_ORIGINAL))
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _hex_to_base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        "fault",
    )


def _build_page_records(
    pages: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    """Build each page's header ``fields`` and ``payload``. The payload is null for revisits."""
    captures = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("content", F.sha2("payload", 256))
    captures = captures.withColumn("record_id", _record_id("page_id", "url", "content"))
    first_capture = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))
    originals = materialize(
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            first_capture["record_id"].alias("original_id"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_revisit = F.col("original_id") != F.col("record_id")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": _escape_url("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original_id")),
        "Content-Type": F.when(is_revisit, None).otherwise(_HTTP_RESPONSE),
    }
    header = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return (
        join_lookup(captures, originals, ["content"])
        .withColumn("sha1", F.sha1("payload"))
        .select(
            F.map_filter(header, lambda _, value: value.isNotNull()).alias("fields"),
            F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
        )
    )


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the text writer's separator restores."""
    if len(record) >= 2**24:
        raise ValueError("A segment with its header must stay below 16 MiB.")
    return gzip.compress(record, compresslevel=4, mtime=0)[:-1]


def _parse_archives(archives: DataFrame, segmented: bool) -> DataFrame:
    arrow_types = {
        "archive": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for fields, block in warc_format.parse_archive(content.as_py()):
                    if ("warc-segment-number" in fields) == segmented:
                        rows.append({"archive": path, "fields": fields, "block": block})
                        buffered_bytes += len(block or b"") + 2**9
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(arrow_types))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, pa.schema(arrow_types))

    return archives.select("path", "content").mapInArrow(parse_batches, _RECORD_SCHEMA)


def _get_header_field(name: str) -> Column:
    return F.col("fields")[name]


def _record_id(*columns: str) -> Column:
    """Generate a name-based UUID so that record ids are stable across task retries."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url_col: str) -> Column:
    def escape_char(char: Column) -> Column:
        percent_encoded = F.concat(F.lit("%"), F.hex(char))
        return F.when(char.between("\0", " "), percent_encoded).otherwise(char)

    escaped_url = F.array_join(F.transform(F.split(url_col, ""), escape_char), "")
    return F.when(F.col(url_col).rlike(r"[\x00-\x20]"), escaped_url).otherwise(
        F.col(url_col)
    )


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every ten hex digits to eight characters."""
    parts = (
        F.lpad(F.conv(F.substring(sha1_col, i, 10), 16, 32), 8, "0")
        for i in range(1, 40, 10)
    )
    return F.translate(F.concat(*parts), _BASE32HEX_DIGITS, _BASE32_DIGITS)
