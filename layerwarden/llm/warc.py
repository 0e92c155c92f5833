"""Read and write WARC archives, including segmented records.

A long record is stored as a first segment plus continuations, which may be in any file and order.
The reader groups segments by origin ID, sorts them by segment number, and validates that they are
complete and add up to the declared length before decoding the HTTP framing.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from layerwarden.functions.columns import col
from layerwarden.llm import warc_format
from layerwarden.llm.frames import join_lookup, broadcast_if_small
from layerwarden.session import materialize
from layerwarden.sources.folders import Folder

MAX_SEGMENT_BYTES = 8 << 20
_BYTES_PER_FILE = 256 << 20
_BYTES_PER_BATCH = 4 << 20

# Maps each column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_FIELDS, "archive", "problem", "payload_digest", "block_digest"], pa.string()
    )
    | {"block": pa.binary(), "payload": pa.binary()}
    | dict.fromkeys(["block_bytes", "payload_bytes", "copies"], pa.int64())
    | {"segments": pa.int32()}
)
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting in small slices because a full batch of pages is large."""
    for batch in batches:
        slice_size = max(1, len(batch) * _BYTES_PER_BATCH // max(batch.nbytes, 1))
        for offset in range(0, len(batch), slice_size):
            yield from batch.slice(offset, slice_size).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row.values() if isinstance(value, (bytes, str))
        )
        if buffer_size >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the ``Capture`` fields from pages with ``id``, ``url`` and ``payload`` columns."""
    content_hash = F.sha2("payload", 256)
    hashed_pages = pages.withColumn("content", content_hash).withColumn(
        "record_id", F.sha2(F.to_json(F.struct("id", "url", "content")), 256)
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .select("content", F.struct("id", "record_id").alias("candidate"))
        .groupBy(F.col("content").alias("key"))
        .agg(
            F.max("candidate")["record_id"].alias("record_id"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    captures = join_lookup(
        hashed_pages,
        F.col("content"),
        broadcast_if_small(originals),
        lambda original: {
            "refers_to": F.nullif(original["record_id"], F.col("record_id"))
        },
    )
    return captures.select(
        "record_id",
        F.url_encode(F.col("id").cast("string")).alias("page_id"),
        "url",
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
        F.unhex(F.sha1("payload")).alias("payload_sha1"),
        "refers_to",
    )


def _to_gzip_members(record: bytes) -> Iterator[bytes]:
    """Compress a record into gzip members, dropping the last byte of each.

    That byte is the most significant byte of the uncompressed size, so it is 0 below 16 MiB.
    Spark's text writer restores it as the line separator, which lets the archives be written with
    Spark's commit protocol.
    """
    max_member_bytes = 2 * MAX_SEGMENT_BYTES - 1
    for offset in range(0, len(record), max_member_bytes):
        yield gzip.compress(
            record[offset : offset + max_member_bytes], compresslevel=2, mtime=0
        )[:-1]


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in ``folder``, which must not exist yet.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes
    a response record and the others become revisit records. Null IDs rank lowest, and ties are
    broken by record ID. Payloads larger than ``chunk_bytes`` use chunked transfer encoding, and
    blocks larger than ``segment_bytes`` are segmented. The ``Page-ID`` header holds the
    percent-encoded ID. The folder is published atomically.

    A null payload is written as empty. A null ID or URL omits that header, and whitespace and
    control characters in URLs are percent-encoded. Duplicate rows produce duplicate records. Other
    columns are ignored, and an empty DataFrame produces an empty archive.
    """
    if not (1 <= segment_bytes <= MAX_SEGMENT_BYTES and chunk_bytes >= 1):
        raise ValueError(
            f"chunks need a byte at least, and segments 1 to {MAX_SEGMENT_BYTES}"
        )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            {"member": member}
            for capture in (warc_format.Capture(**row) for row in _rows(batches))
            for record in warc_format.build_records(
                capture, date, segment_bytes, chunk_bytes
            )
            for member in _to_gzip_members(record.to_bytes())
        )
        return _to_record_batches(members, pa.schema({"member": pa.binary()}))

    pages = pages.select(
        col(id_column).alias("id"),
        F.make_valid_utf8(col(url_column).cast("string")).alias("url"),
        F.coalesce(col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    members = _build_captures(pages, min_revisit_bytes).mapInArrow(
        encode_batches, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    parent, _, name = folder.rstrip("/").rpartition("/")
    with Folder(pages.sparkSession, parent or ".").publishing(name) as temp_path:
        writer.option("maxRecordsPerFile", _BYTES_PER_FILE // segment_bytes)
        writer.text(temp_path, compression="none", lineSep="\0")
        Folder(pages.sparkSession, temp_path).change_suffixes(".txt", ".warc.gz")


def _decode_record(record: dict) -> dict:
    """Decode the block of a complete record into its payload and verify the digest."""
    if record.get("problem") or record["record_type"] == "revisit":
        return record | {"block": None}
    payload = record["block"]
    try:
        if (record["content_type"] or "").lower().startswith("application/http"):
            payload = warc_format.extract_http_payload(payload)
        sha1 = hashlib.sha1(payload).digest()
        if warc_format.is_digest_mismatch(record["declared_digest"], sha1):
            raise ValueError("the payload does not have its declared digest")
    except ValueError as error:
        return record | {"block": None, "problem": str(error)}
    return record | {
        "block": None,
        **dict(zip(_PAYLOAD_COLUMNS, (payload, len(payload), sha1.hex()))),
    }


def _parse_archive(archive: dict) -> Iterator[dict]:
    """Yield decoded records and raw segments. On corrupt data, yield an error row and stop."""
    try:
        for fields, block in warc_format.read_records(archive["content"]):
            record = {name: fields.get(field) for name, field in _FIELDS.items()}
            record |= {"archive": archive["path"], "block": block, "segments": 1}
            if record["segment_number"] is None:
                yield _decode_record(record)
            else:
                digest = hashlib.sha256(block).hexdigest()
                yield record | {"block_bytes": len(block), "block_digest": digest}
    except ValueError as error:
        yield {"archive": archive["path"], "problem": str(error)}


def _parse_archive_batches(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (record for file in _rows(files) for record in _parse_archive(file)),
        _RECORD_SCHEMA,
    )


def _decode_record_batches(
    records: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(map(_decode_record, _rows(records)), _RECORD_SCHEMA)


def _validate_segments(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return the ``segments`` count and any ``problem`` per ``origin``, without reading blocks."""
    total_length = F.col("total_length").try_cast("bigint").alias("total")
    metadata = segments.select(
        "origin", "number", total_length, "block_bytes", "block_digest"
    ).distinct()
    segment_count = F.count("*")
    record_bytes = F.sum("block_bytes")
    problem = (
        F.when(
            F.count_distinct("number") < segment_count, "segments contradict each other"
        )
        .when(
            (F.min("number") != 1) | (F.max("number") != segment_count),
            "a segment is missing",
        )
        .when(F.max_by("total", "number").isNull(), "the last segment is missing")
        .when(
            F.max_by("total", "number") != record_bytes,
            "the segments do not have their total length",
        )
        .when(
            record_bytes > max_record_bytes,
            "the record is too long to be held in one row",
        )
    )
    aggregates = problem.alias("problem"), segment_count.cast("int").alias("segments")
    return metadata.groupBy("origin").agg(*aggregates)


def _reassemble_segments(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Return one decoded record per first segment, and one per origin with no first segment.

    Segment numbers and lengths are validated first, so only blocks of valid records are shuffled.
    Blocks are deduplicated before the shuffle, so each group holds at most one record.
    """
    origin = F.col("origin")
    segment_number = F.col("number")
    segments = segments.withColumns(
        {
            "origin": F.coalesce("origin_id", "record_id", F.lit("")),
            "number": F.col("segment_number").try_cast("int"),
        }
    )
    invalid_origins = _validate_segments(segments, max_record_bytes).dropna(
        subset="problem"
    )
    segments = join_lookup(
        segments,
        origin,
        materialize(invalid_origins.withColumnRenamed("origin", "key")),
        lambda matched: {name: matched[name] for name in ("problem", "segments")},
    )
    valid_segment = F.when(F.col("problem").isNull(), F.struct(segment_number, "block"))
    sorted_blocks = F.sort_array(F.collect_set(valid_segment))["block"]
    reassembled = (
        segments.groupBy(origin, "problem")
        .agg(
            F.min(F.when(segment_number == 1, F.struct(*_FIELDS, "archive"))).alias(
                "first"
            ),
            F.array_join(sorted_blocks.cast("array<string>"), "")
            .cast("binary")
            .alias("block"),
            F.coalesce(F.max("segments"), F.max(segment_number)).alias("segments"),
            F.greatest(F.count_if(segment_number == 1), F.lit(1)).alias("copies"),
        )
        .select("first.*", origin, "problem", "block", "segments", "copies")
        .withColumn("record_id", origin)
    )
    records = materialize(
        reassembled.mapInArrow(
            _decode_record_batches, from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    return records.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))


def _resolve_revisits(records: DataFrame) -> DataFrame:
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    originals = (
        records.where(F.col("payload_digest").isNotNull())
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("key"))
        .agg(
            *(
                F.max_by(name, "payload_digest").alias(name)
                for name in (*_PAYLOAD_COLUMNS, "page_id")
            )
        )
        .withColumnRenamed("page_id", "refers_to_page")
    )
    # Join as separate columns so that column pruning skips payloads when only digests are selected.
    resolved = (
        revisits.drop(*_PAYLOAD_COLUMNS)
        .join(originals, F.col("refers_to_record").eqNullSafe(F.col("key")), "left")
        .withColumn(
            "problem", F.when(F.col("key").isNull(), "the revisited record is missing")
        )
    )
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def read_archives(
    spark: SparkSession, path: str, *, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the plain or gzipped archives at ``path``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id`` (string), ``url``, ``date``,
    ``payload``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``refers_to_record``,
    ``refers_to_page``, ``segments``, ``archive`` and ``problem``. A revisit record gets the payload
    of the record it refers to. Missing fields are null, and duplicate records are preserved.

    Bad data never fails the job. A record that is incomplete, malformed, fails its digest check or
    exceeds ``max_record_bytes`` has a ``problem`` and no payload. A corrupt file yields the records
    before the corruption plus one error row. Each task holds one file in memory, up to 2 GiB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed = materialize(
        files.mapInArrow(_parse_archive_batches, from_arrow_schema(_RECORD_SCHEMA))
    )
    is_segment = F.col("segment_number").isNotNull()
    records = parsed.where(~is_segment).unionByName(
        _reassemble_segments(parsed.where(is_segment), max_record_bytes)
    )
    return _resolve_revisits(records).select(
        "record_id",
        "record_type",
        F.try_url_decode("page_id").alias("page_id"),
        "url",
        "date",
        *_PAYLOAD_COLUMNS,
        "refers_to_record",
        F.try_url_decode("refers_to_page").alias("refers_to_page"),
        "segments",
        "archive",
        "problem",
    )
