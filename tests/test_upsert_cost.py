"""An upsert shuffles unchanged rows only once, regardless of how many rows it updates."""

import pytest
from pyspark.sql import functions as F

from marketpanel import Store
from marketpanel.operators import joins
from marketpanel.settings import DAY
from marketpanel.sources.schemas import BARS
from tests.helpers import values, measure_job
from tests.rows import START, bar

MIDNIGHT = START - START % DAY


@pytest.mark.parametrize("adopted", [False, True])
def test_upsert_shuffles_unchanged_rows_only_on_write(
    store, landing, rows_of, monkeypatch, adopted
):
    table = Store(store.spark, store.root, folder_rows=100).bars
    timestamps = [
        MIDNIGHT + day * DAY + second for day in range(4) for second in range(1500)
    ]
    if adopted:
        landing.deliver(BARS, map(bar, timestamps))
        table.adopt(landing.path(BARS))
    else:
        table.append(rows_of(BARS, *map(bar, timestamps)))
    new_closes = dict.fromkeys([*timestamps[::100], MIDNIGHT - 1], 9.0)
    updates_df = rows_of(BARS, *(bar(*item) for item in new_closes.items()))
    monkeypatch.setattr(joins, "FEW_KEYS", 10)
    assert measure_job(
        store.spark, lambda: table.upsert(updates_df)
    ).shuffled_rows < 1.5 * len(timestamps)
    expected = dict.fromkeys(timestamps, 2.0) | new_closes
    assert values(table.read(), "ts_open", "close") == sorted(expected.items())


def test_drops_day_partition_when_all_its_rows_are_deleted(store, rows_of, monkeypatch):
    monkeypatch.setattr(joins, "FEW_KEYS", 0)
    store.bars.append(rows_of(BARS, bar(START), bar(START + DAY)))
    int_keys_df = rows_of(BARS, bar(START)).withColumn(
        "ts_open", F.col("ts_open").cast("int")
    )
    store.bars.append(rows_of(BARS), replacing=int_keys_df)
    version = store.bars.version()
    assert [partition // version.lanes for partition in version.folders] == [
        START // DAY + 1
    ]
    assert values(store.bars.read(), "ts_open") == [(START + DAY,)]
