"""An external-memory priority queue for time-forward processing (Chiang et al., 1995).

To evaluate a graph too large for one machine, nodes are labelled in evaluation order. Each node
enqueues its result under the label of the node that depends on it, and the queue delivers those
inputs when that node is evaluated. This avoids random access to the graph.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.keyed import stack
from marketpanel.session import scratch_folder
from marketpanel.sources.files import HadoopFileSystem


class LabelQueue:
    """A message queue ordered by recipient `label`, a struct whose first field is an integer `time`.

    Each push writes sorted Parquet runs to shared storage, partitioned by time, so a message is
    written once, persists until needed, and survives executor loss. Nodes with the same time must
    not depend on each other, since their messages are delivered in the same batch.
    """

    def __init__(self, latest_first: bool = False) -> None:
        self._next = max if latest_first else min
        self._runs: dict[int, list[DataFrame]] = defaultdict(list)

    def push(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        folder = scratch_folder(spark, "queue")
        with_time = messages.withColumn("time", F.col("label.time"))
        with_time.sortWithinPartitions("time", "label").write.partitionBy(
            "time"
        ).parquet(folder)
        for name in HadoopFileSystem(spark, folder).names(folder):
            if name.startswith("time="):
                run = spark.read.schema(messages.schema).parquet(f"{folder}/{name}")
                self._runs[int(name.removeprefix("time="))].append(run)

    def __iter__(self) -> Iterator[tuple[int, DataFrame]]:
        """Pop `(time, messages)` batches until the queue is empty. Pushing while iterating is allowed."""
        while self._runs:
            time = self._next(self._runs)
            yield time, stack(self._runs.pop(time))
