"""Embed small Python collections in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested list or dict to a single typed literal that Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def in_int_set(col: Column, values: Collection[int]) -> Column:
    """Test integer set membership with a single lookup. `values` should span a narrow range."""
    min_value, members = min(values), set(values)
    flags = bytes(value in members for value in range(min_value, max(values) + 1))
    flag = F.substring(F.lit(flags), (col - min_value + 1).cast("int"), 1)
    return (col >= min_value) & (flag == F.lit(b"\1"))
