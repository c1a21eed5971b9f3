"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.texts import limit_arrow_batch_size, iter_slices
from marketpanel.llm.warc_format import RECORD_END, compress_gzip_member, locate
from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint_as_table
from marketpanel.sources.files import HadoopFileSystem

REVISIT_MIN_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to an empty shared directory.

    Returns the `path`, `size` and `records` count of each archive. Identical payloads of at least
    `revisit_min_bytes` are deduplicated: the page with the lowest ID (then URL) is written as a
    response and the rest as revisits. Set `gzip_level` to None to disable compression. Each task
    writes one archive to a temporary file and renames it on completion, so retries are idempotent.

    Null HTML becomes an empty payload, a null URL becomes about:blank, and a null ID sorts last and
    is omitted from the header. Duplicate rows produce identical records. Payloads are never
    truncated. Extra columns are ignored, and empty input produces no archives.

    Tasks write using PyArrow and its credentials. Fails fast if PyArrow cannot resolve `output_dir`.
    """
    locate(output_dir)
    if HadoopFileSystem(pages.sparkSession, output_dir).names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    limit_arrow_batch_size(pages.sparkSession)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_original_captures(pages, revisit_min_bytes).select(
        _serialize_record(date)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            archive_info = _write_archive(
                chain([first_batch], batches), output_dir, gzip_level
            )
            yield pa.RecordBatch.from_pylist([archive_info])

    return checkpoint_as_table(
        records.mapInArrow(write_partition, "path string, size long, records long")
    )


def _with_original_captures(pages: DataFrame, revisit_min_bytes: int) -> DataFrame:
    """Return each page's `payload`, `digest` and `capture`, plus the `original` for revisits."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    uri = F.coalesce(F.col("url"), F.lit("about:blank"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    page_id = F.col("page_id").cast("long")
    capture = F.struct(
        page_id.isNull().alias("last"), page_id.alias("id"), uri.alias("uri")
    )
    captures = pages.select(payload, F.sha2(payload, 256), capture)
    captures = captures.toDF("payload", "digest", "capture")
    eligible = captures.filter(F.octet_length("payload") >= revisit_min_bytes)
    by_digest = eligible.groupBy("digest").agg(
        F.min("capture").alias("first"), F.count("*").alias("n")
    )
    originals = by_digest.filter("n > 1").select("digest", "first.*")
    joined = join_lookup(captures, originals, ["digest"], "left")
    original = F.struct("last", "id", "uri")
    is_revisit = F.col("uri").isNotNull() & (original != F.col("capture"))
    return joined.select(
        *captures.columns, F.when(is_revisit, original).alias("original")
    )


def _record_id(capture_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without reading it."""
    key = F.concat_ws("\n", f"{capture_col}.id", f"{capture_col}.uri", "digest")
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(key), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _serialize_record(date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_head = F.format_string(_HTTP_HEADER_TEMPLATE, F.octet_length("payload"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("capture"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("capture.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("capture.id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_head) + F.octet_length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_head)
    return F.concat(headers.cast("binary"), body, F.lit(RECORD_END)).alias("record")


def _write_archive(
    batches: Iterator[pa.RecordBatch], output_dir: str, gzip_level: int | None
) -> dict:
    name = f"part-{TaskContext.get().partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
    filesystem, fs_path = locate(output_dir)
    filesystem.create_dir(fs_path)
    temp_path = f"{fs_path}/.draft-{uuid.uuid4().hex}"
    n_records = 0
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for batch in batches:
            for chunk in iter_slices(batch["record"], batch["record"]):
                records = chunk.to_pylist()
                if gzip_level is not None:
                    records = [
                        compress_gzip_member(record, gzip_level) for record in records
                    ]
                stream.write(b"".join(records))
                n_records += len(records)
        size = stream.tell()
    filesystem.move(temp_path, f"{fs_path}/{name}")
    return {"path": f"{output_dir}/{name}", "size": size, "records": n_records}
