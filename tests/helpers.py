"""Helpers to build test inputs and compare results. All posts, accounts and prices are synthetic."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from dataclasses import dataclass
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketpanel import DataFolder, Store
from marketpanel.queries.definitions import load_query_sql
from marketpanel.sources.schemas import Schema, to_ddl


class InjectedFailure(Exception):
    """Raised by a test to interrupt a job mid-run."""


def arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(to_ddl(schema.columns)))
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


class LandingFolder(DataFolder):
    """A test data folder that writes files with increasing modification times."""

    def deliver(self, schema: Schema, rows: pa.Table | Iterable[Mapping]) -> None:
        table = rows if isinstance(rows, pa.Table) else arrow_table(schema, rows)
        folder = Path(self.root, f"{schema.name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        file_index = len(list(folder.iterdir()))
        # Write to a hidden file and rename it, as a collector must, so that a running stream
        # never reads a partial file.
        temp_path = folder / f".{file_index}"
        pq.write_table(table, temp_path)
        os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
        temp_path.rename(folder / f"{file_index}.parquet")


def corrupt_files(df: DataFrame) -> None:
    """Overwrite a DataFrame's input files with invalid data so that any later read fails."""
    paths = df.inputFiles()
    assert paths
    for path in paths:
        Path(unquote(urlparse(path).path)).write_text("not parquet")


def bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of bytes a job reads from files, including checkpoints."""

    def get_total_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    # Vectored reads bypass the counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        before = get_total_bytes_read()
        job()
        return get_total_bytes_read() - before
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


@dataclass(frozen=True)
class JobMetrics:
    tasks: int
    shuffled_rows: int
    shuffled_bytes: int


def measure_job(spark: SparkSession, job: Callable[[], object]) -> JobMetrics:
    """Return a job's task and shuffle metrics, with auto-broadcast off to simulate large tables."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    threshold_key = "autoBroadcastJoinThreshold"
    spark.conf.set(f"spark.sql.{threshold_key}", "-1")
    context.addJobTag(tag)
    try:
        job()
    finally:
        context.removeJobTag(tag)
        spark.conf.unset(f"spark.sql.{threshold_key}")
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for job_info in jobs for stage_id in job_info.stageIds}
    # Spark evicts skipped stages from the status store first.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in retained_ids
    ]
    return JobMetrics(
        sum(stage.numCompleteTasks() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


def list_table_versions(store: Store) -> list[Path]:
    """List the published version files of all tables in a store."""
    return sorted(Path(store.root).rglob("_versions/*.json"))


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect(config={"threads": 2})
    for entry in Path(data_dir).glob("*.parquet"):
        files = entry / "*.parquet" if entry.is_dir() else entry
        connection.sql(f"CREATE VIEW {entry.stem} AS SELECT * FROM '{files}'")
    return connection


def run_checks_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run a check for each name in a thread pool, since small Spark jobs are mostly idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name) for name in names}


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def values(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    selected = table.select(columns) if columns else table
    return _sort_rows(zip(*(column.to_pylist() for column in selected.columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert multiset equality, comparing floats within a relative or absolute `tolerance`."""
    actual, expected = (
        values(rows) if isinstance(rows, (DataFrame, pa.Table)) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that columns, types and rows match the reference SQL, and return the row count."""
    expected = connect_duckdb(data_dir).sql(load_query_sql(query)).to_arrow_table()
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        f.type.id for f in expected.schema
    ]
    assert_same_rows(
        _normalize_float_notation(actual), _normalize_float_notation(expected)
    )
    return actual.num_rows


def _normalize_float_notation(table: pa.Table) -> pa.Table:
    """Normalize floats in the `detail` column, as Spark writes 1.0E-5 where DuckDB writes 1e-05."""
    if "detail" not in table.column_names:
        return table
    details = [
        re.sub(r"(?<==)\S+", lambda match: repr(float(match[0]) + 0.0), detail)
        for detail in table["detail"].to_pylist()
    ]
    column_index = table.column_names.index("detail")
    return table.set_column(column_index, "detail", pa.array(details, pa.string()))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
