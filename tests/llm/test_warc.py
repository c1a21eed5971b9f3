import gzip
import hashlib
import random
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from marketpanel.llm.warc_format import open_range
from marketpanel.llm.warc_reader import list_archives, build_page_index, read_records
from marketpanel.llm.warc_writer import write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: a\r\n b\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read(spark, archive_dir, range_bytes):
    return read_records(list_archives(spark, str(archive_dir)), range_bytes).orderBy(
        "path", "offset"
    )


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_round_trip_preserves_pages(spark, tmp_path, gzip_level):
    embedded_records = (record(b"inner") * 40).decode()
    htmls = [
        *EDGE_CASE_TEXTS,
        embedded_records,
        prose(random.Random(1), 2000),
        "é" * 50,
        "é" * 49 + "x",
    ]
    rows = [
        (page_id, f"http://site.example/{page_id}", html)
        for page_id, html in enumerate(htmls * 2)
    ]
    rows += [
        (None, None, "é" * 50),
        (99, "http://site.example/\r\nWARC-Type: x", ""),
        rows[13],
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "digest", "payload", "id", "original"
    )
    archives_df = write_archives(
        pages_df.coalesce(2), f"file:{tmp_path}/a b", gzip_level=gzip_level
    )
    records_df = read_records(archives_df, range_bytes=20_000)

    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = htmls.index(html) if len(payload) >= 100 else page_id
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields
        ] += 1
    assert (
        Counter(tuple(row[:5]) for row in build_page_index(records_df).collect())
        == expected
    )
    assert sum(archive.records for archive in archives_df.collect()) == len(rows)
    assert {
        row.payload for row in records_df.filter("record_type = 'revisit'").collect()
    } == {b""}
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{tmp_path}/a b")


@pytest.mark.parametrize("range_bytes", [150, 10**6])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, range_bytes):
    # The last embedded record ends at the same offset as its enclosing record, so both lead to the same next record.
    blocks = [
        b"first",
        (record(b"inner") * 9)[:-4],
        b"",
        gzip.compress(record(b"x")) * 9,
        b"last",
    ]
    (tmp_path / "a b.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(b), 0) for b in blocks)
    )
    rows = read(spark, tmp_path, range_bytes).collect()
    assert [row.payload for row in rows] == blocks * 2
    assert {(row.record_type, row.headers["note"]) for row in rows} == {
        ("resource", "a b")
    }


def test_reports_corruption_at_first_unparseable_offset(spark, tmp_path):
    # These archives are intentionally corrupt.
    valid_record = record(b"x" * 27)
    (tmp_path / "cut.warc").write_bytes((valid_record * 3)[:-10])
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "garbled.warc.gz").write_bytes(b"not an archive")
    (tmp_path / "holed.warc").write_bytes(valid_record + b"?" + valid_record * 3)
    rows = read(spark, tmp_path, 150).collect()
    assert [
        (Path(row.path).name, row.offset / len(valid_record), row.record_type)
        for row in rows
    ] == [
        ("cut.warc", 0, "resource"),
        ("cut.warc", 1, "resource"),
        ("cut.warc", 2, "damaged"),
        ("garbled.warc.gz", 0, "damaged"),
        ("holed.warc", 0, "resource"),
        ("holed.warc", 1, "damaged"),
    ]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    pages_df = spark.range(0, 25_000, numPartitions=1)
    pages_df = pages_df.selectExpr("id AS page_id", "'u' AS url", "string(id) AS html")
    write_archives(pages_df.mapInArrow(fail_once, PAGES_SCHEMA), str(tmp_path))
    assert read(spark, tmp_path, 10**8).count() == 25_000


def test_empty_input_writes_no_records(spark, tmp_path):
    archives_df = write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert (
        archives_df.count() == build_page_index(read_records(archives_df)).count() == 0
    )


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_scans_fake_record_headers_within_time_limit(tmp_path, suffix):
    # Synthetic payloads that mimic record headers.
    fake_headers = [
        b"WARC/1.0\r\n",
        b"A: WARC/1.0\r\n",
        b"WARC/1.0\r\nContent-Length: 359996\r\n\r\n",
    ]
    blocks = [
        header * (10**6 // len(header))
        for header in [*fake_headers, b"\x1f\x8b\x08\x08name"]
    ]
    encode = (lambda data: gzip.compress(data, 0)) if suffix.endswith("gz") else bytes
    path = tmp_path / f"hostile.{suffix}"
    size = path.write_bytes(b"".join(encode(record(b)) for b in blocks))
    start_time = time.process_time()
    with open_range(str(path), 0, size) as reader:
        successors, offset = {
            start: reader.successor_at(start) for start in reader.magic_offsets()
        }, 0
        for block in blocks:
            assert reader.record_at(offset).block == block
            offset = successors[offset]
    assert offset == size and time.process_time() - start_time < 10


def test_write_fails_fast_on_path_inaccessible_to_executors(spark):
    with pytest.raises(ValueError, match="cannot reach"):
        write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), "wasbs://box@account/archives"
        )
