"""Read WARC archives in parallel byte ranges, verifying every record boundary.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
the first pass only emits candidate offsets and their successors. Real records are those reachable
from offset 0. They are found by pointer jumping, first within each range and then across ranges
using joins. A second pass reads each range from its first verified record.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.warc_format import RECORD_END, ByteRange, open_range
from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint_as_table

RANGE_BYTES = 8 * 1024 * 1024
DAMAGED = "damaged"

_RANGES_PER_TASK = 8
_BATCH_BYTES = 4 * 1024 * 1024
_RECORD_SCHEMA = "path string, offset long, headers map<string,string>, http_head binary, payload binary"
_RECORD_ARROW_TYPES = [
    pa.string(),
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    *[pa.binary()] * 2,
]


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `path` and `size` of the .warc and .warc.gz files in a directory."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(directory)
    return files.select("path", F.col("length").alias("size"))


def read_records(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the archives listed by `path` and `size`, returning one row per record.

    Columns are `path`, `offset`, `record_type`, `headers` (keyed by lowercase name), and the content
    block split into `http_head` (null for non-HTTP records) and `payload`. Records may span ranges.
    For a truncated or corrupt archive, one 'damaged' row marks the offset where parsing stopped.
    Empty, null and duplicate archive entries are skipped.
    """
    files = (
        archives.select("path", "size")
        .filter("path IS NOT NULL AND size > 0")
        .distinct()
    )
    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = files.select("path", "size", F.explode(starts).alias("start"))
    end = F.least(F.col("start") + range_bytes, "size").alias("end")
    ranges = checkpoint_as_table(ranges.select("path", "start", end))
    n_ranges, max_start = ranges.agg(F.count("*"), F.max("start")).first()
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(n_ranges, 2 * parallelism), math.ceil(n_ranges / _RANGES_PER_TASK), 1
    )

    candidates = ranges.repartition(n_partitions).mapInArrow(
        _find_candidate_offsets, "path string, offset long, jump long"
    )
    offsets = _resolve_range_offsets(
        checkpoint_as_table(candidates), hops=(max_start or 0) // range_bytes
    )
    offsets = offsets.withColumn(
        "start", F.col("offset") - F.col("offset") % range_bytes
    )
    aligned_ranges = ranges.join(offsets, ["path", "start"]).select(
        "path", "offset", "end"
    )
    records = aligned_ranges.repartition(n_partitions).mapInArrow(
        _read_record_batches, _RECORD_SCHEMA
    )
    record_type = F.when(F.col("headers").isNull(), DAMAGED).otherwise(
        F.col("headers")["warc-type"]
    )
    return records.withColumn("record_type", record_type)


def build_page_index(records: DataFrame) -> DataFrame:
    """Index response, revisit and damaged records, resolving each revisit to its response.

    `payload_bytes` and `payload_digest` are computed from the response payload as read. For a
    revisit, `refers_to` is the response's `page_id`, and all three columns are null if that
    response is missing from `records`.
    """
    headers = F.col("headers")
    metadata = records.filter(
        F.col("record_type").isin("response", "revisit", DAMAGED)
    ).select(
        headers["page-id"].try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        "path",
        "offset",
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
    )
    index = checkpoint_as_table(metadata)
    fields = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    revisits = index.filter("record_type = 'revisit'")
    referenced_ids = revisits.select("response").distinct()
    responses = index.filter("record_type = 'response'").groupBy("response")
    targets = responses.agg(F.min(fields).alias("facts")).join(
        referenced_ids, "response", "left_semi"
    )
    targets = targets.select("response", "facts.*")
    resolved = join_lookup(
        revisits.drop(*targets.columns[1:]), targets, ["response"], "left"
    )
    return (
        index.filter("record_type != 'revisit'").unionByName(resolved).drop("response")
    )


def _find_candidate_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate offset with `jump`, the first offset in its chain beyond the range.

    `jump` is null if the successor chain breaks within the range. Offset 0 is always emitted.
    """
    for path, start, end in _rows(batches):
        with open_range(path, start, end) as reader:
            parsed = (
                (offset, reader.successor_at(offset))
                for offset in reader.magic_offsets()
            )
            links = {0: 0} if start == 0 else {}
            links |= {offset: successor for offset, successor in parsed if successor}
        offsets, successors = np.array(list(links.items()), np.int64).reshape(-1, 2).T
        next_idx = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
        tail_idx = np.where(
            offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
        )
        while not np.array_equal(new_tail_idx := tail_idx[tail_idx], tail_idx):
            tail_idx = new_tail_idx
        jumps = pa.array(successors[tail_idx], mask=successors[tail_idx] < end)
        paths = pa.repeat(pa.scalar(path, pa.string()), len(offsets))
        yield pa.record_batch({"path": paths, "offset": offsets, "jump": jumps})


def _resolve_range_offsets(candidates: DataFrame, hops: int) -> DataFrame:
    """Return the `path` and first `offset` in each range that is reachable from the file start.

    Only candidates that start a file or are jump targets are considered. Each iteration doubles
    both the jump length and the prefix of the chain known to be reachable.
    """
    join_keys = ["path", "offset"]
    roots = candidates.filter("offset = 0").select(*join_keys)
    entry_points = roots.union(candidates.select("path", "jump")).distinct()
    chain = candidates.join(entry_points, join_keys, "left_semi").withColumn(
        "reached", F.col("offset") == 0
    )
    reachable = roots
    for _ in range(hops.bit_length()):
        chain = checkpoint_as_table(chain)
        targets = (
            chain.filter("reached AND jump IS NOT NULL")
            .select("path", "jump")
            .toDF(*join_keys)
        )
        reachable = reachable.union(targets)
        next_jumps = chain.select(*join_keys, "jump").toDF("path", "jump", "further")
        flagged = chain.join(
            targets.withColumn("landed", F.lit(True)), join_keys, "left"
        )
        is_reachable = (F.col("reached") | F.col("landed").isNotNull()).alias("reached")
        joined = flagged.join(next_jumps, ["path", "jump"], "left")
        chain = joined.select(*join_keys, F.col("further").alias("jump"), is_reachable)
    return reachable


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "offset", "headers", "http_head", "payload"]
    for path, start, end in _rows(batches):
        with open_range(path, start, end) as reader:
            for rows in _iter_row_batches(path, reader):
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows), _RECORD_ARROW_TYPES)), names
                )


def _iter_row_batches(path: str, reader: ByteRange) -> Iterator[list[tuple]]:
    """Yield size-bounded batches of rows from a range that starts on a record boundary."""
    rows, batch_bytes, offset = [], 0, reader.start
    while offset < reader.end and (record := reader.record_at(offset)):
        http_head, payload = None, record.block
        if (
            record.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            http_head, _, payload = payload.partition(RECORD_END)
        rows.append((path, offset, record.headers, http_head, payload))
        batch_bytes = batch_bytes + len(record.block)
        offset = record.successor
        if batch_bytes >= _BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    if offset < reader.end:
        rows.append((path, offset, None, None, None))
    if rows:
        yield rows


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())
