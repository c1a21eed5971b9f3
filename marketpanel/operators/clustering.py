"""Range clustering: lay out rows so that writes produce well-sized files at any data volume.

The same strategy handles small tests and years of high-volume data. Adjacent small partitions share
a folder, larger partitions get their own, and very large ones are split into sorted ranges.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.literals import typed_literal

FILE_ROWS = 1_000_000
# A larger gap between partitions starts a new folder, keeping old outliers out of current folders.
_MAX_PARTITION_GAP = 30


def plan_clusters(
    partition_sizes: Mapping[int, int], folder_rows: int, lanes: int = 1
) -> dict[int, int]:
    """Map each partition number to the first partition in its folder.

    Partitions that share a folder total at most `folder_rows` rows and belong to the same bucket
    (partition number modulo `lanes`).
    """
    clusters = {}
    folder = None
    prev = None
    row_count = 0
    for partition in sorted(partition_sizes, key=lambda p: (p % lanes, p)):
        within_gap = prev is not None and partition - prev in range(
            lanes, (_MAX_PARTITION_GAP + 1) * lanes, lanes
        )
        if not within_gap or row_count + partition_sizes[partition] > folder_rows:
            folder, row_count = partition, 0
        clusters[partition], prev, row_count = (
            folder,
            partition,
            row_count + partition_sizes[partition],
        )
    return clusters


def cluster_rows(
    rows: DataFrame,
    partition_col: str,
    clusters: Mapping[int, int],
    order: Sequence[str],
    partition_sizes: Mapping[int, int],
) -> DataFrame:
    """Remap `partition_col` to its folder, then repartition and sort into roughly file-sized tasks.

    `partition_sizes` maps each partition to its row count.
    """
    df, folder_sizes = rows, Counter()
    if remapped := {
        partition: folder
        for partition, folder in clusters.items()
        if partition != folder
    }:
        df = rows.withColumn(
            partition_col,
            F.coalesce(_lookup_by_partition(partition_col, remapped), partition_col),
        )
    for partition, folder in clusters.items():
        folder_sizes[folder] += partition_sizes[partition]
    row_count = folder_sizes.total()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(row_count / FILE_ROWS), min(len(folder_sizes), parallelism)
    )
    if num_tasks == 1:
        df = df.coalesce(1)
    elif row_count > FILE_ROWS and max(folder_sizes.values()) > row_count / num_tasks:
        df = df.repartitionByRange(num_tasks, partition_col, *order)
    else:
        # No folder needs splitting, so avoid the extra sampling pass of range partitioning.
        df = df.repartitionById(
            num_tasks,
            _lookup_by_partition(
                partition_col, _assign_folders_to_tasks(folder_sizes, num_tasks)
            ).cast("int"),
        )
    return df.sortWithinPartitions(partition_col, *order)


def _assign_folders_to_tasks(folders: Counter[int], num_tasks: int) -> dict[int, int]:
    """Greedily assign each folder, largest first, to the task with the fewest rows."""
    task_loads = [(0, task) for task in range(num_tasks)]
    assignments = {}
    for folder, size in folders.most_common():
        load, assignments[folder] = task_loads[0]
        heapq.heapreplace(task_loads, (load + size, assignments[folder]))
    return assignments


def _lookup_by_partition(partition_col: str, table: Mapping[int, int]) -> Column:
    values = [table.get(partition) for partition in range(min(table), max(table) + 1)]
    return F.get(
        typed_literal(values, "array<bigint>"),
        (F.col(partition_col) - min(table)).cast("int"),
    )
