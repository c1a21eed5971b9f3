"""Repartition small inputs to parallelize expensive per-row work."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame

from marketpanel.sources.files import HadoopFileSystem

_BYTES_PER_CORE = 32 * 1024 * 1024
_MIN_REPARTITION_BYTES = 256 * 1024


def repartition_small_input(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a DataFrame read from a few small files across all cores.

    Rows are distributed round-robin, or by `partition_cols`, which should have few rows per key.
    Parquet is read one row group at a time, so a small file yields a single task. Inputs with
    enough files or bytes to use every core are returned unchanged, without a shuffle.
    """
    # Keep the file list in the JVM, since a large table has too many paths to copy to Python.
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(paths) < num_cores:
        return df
    total_bytes = sum(
        HadoopFileSystem(spark, path).size(path) for path in map(unquote, paths)
    )
    if not _MIN_REPARTITION_BYTES < total_bytes < num_cores * _BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, *partition_cols)
