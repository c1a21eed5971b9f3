"""Table aggregates that can be updated incrementally from inserted and deleted rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.keyed import stack
from marketpanel.sources.schemas import TableSchema, to_ddl, typed_columns

_LOST, _KEPT, _GAINED = -1, 0, 1


@dataclass(frozen=True, eq=False)
class TotalsSpec:
    """Aggregates per `group`: `row_count`, `first_ts`, `last_ts` and `sums` of SQL expressions.

    If `keeps_latest` is set, the `latest` struct holds the group's most recent row. Rows with a
    null in any grouping column are excluded.
    """

    source: TableSchema
    group: tuple[str, ...]
    sums: Mapping[str, str] = field(default_factory=dict)
    keeps_latest: bool = False

    @cached_property
    def shape(self) -> TableSchema:
        columns = {name: self.source.columns[name] for name in self.group}
        columns |= typed_columns(
            "bigint", "row_count", *self.sums, "first_ts", "last_ts"
        )
        if self.keeps_latest:
            columns["latest"] = f"struct<{to_ddl(self.source.columns)}>"
        return TableSchema(
            f"{self.source.name}_totals", columns, self.group, self.group
        )

    def of(self, df: DataFrame) -> DataFrame:
        time_col = self.source.time_column
        agg_exprs = [
            F.count("*").alias("row_count"),
            *(
                F.expr(f"coalesce(sum({sql}), 0)").alias(name)
                for name, sql in self.sums.items()
            ),
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
        ]
        if self.keeps_latest:
            latest_fields = (
                (F.col(name) if name in self.group else F.max_by(name, time_col)).alias(
                    name
                )
                for name in self.source.columns
            )
            agg_exprs.append(F.struct(*latest_fields).alias("latest"))
        return df.dropna(subset=list(self.group)).groupBy(*self.group).agg(*agg_exprs)

    def updated(
        self, totals: DataFrame, inserted: DataFrame, deleted: DataFrame | None
    ) -> DataFrame:
        """Apply inserted and deleted rows to the totals. An update is a delete plus an insert.

        Sums are always exact. A group whose first or last row is deleted without replacement is
        marked `stale`, since the new bound can only be computed from its remaining rows.
        """
        totals_by_type = {_KEPT: totals, _GAINED: self.of(inserted)}
        if deleted is not None:
            totals_by_type[_LOST] = self.of(deleted)
        change_type = F.col("role")
        is_retained = change_type != _LOST

        def is_bound_stale(bound: Column) -> Column:
            change_types = (_LOST, _KEPT, _GAINED)
            removed, current, added = (
                F.max(F.when(change_type == t, bound)) for t in change_types
            )
            return F.coalesce(
                (removed >= current) & (added.isNull() | (added < removed)),
                F.lit(False),
            )

        sign = F.when(is_retained, 1).otherwise(-1)
        agg_exprs = [
            *(
                F.sum(sign * F.col(name)).alias(name)
                for name in ("row_count", *self.sums)
            ),
            F.min(F.when(is_retained, F.col("first_ts"))).alias("first_ts"),
            F.max(F.when(is_retained, F.col("last_ts"))).alias("last_ts"),
            (
                is_bound_stale(F.bitwise_not("first_ts"))
                | is_bound_stale(F.col("last_ts"))
            ).alias("stale"),
        ]
        if self.keeps_latest:
            sort_key = F.when(is_retained, F.struct("last_ts", "role"))
            agg_exprs.append(F.max_by("latest", sort_key).alias("latest"))
        combined = stack(
            df.withColumn("role", F.lit(t)) for t, df in totals_by_type.items()
        )
        return (
            combined.groupBy(*self.group).agg(*agg_exprs).filter(F.col("row_count") > 0)
        )
