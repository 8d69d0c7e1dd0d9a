"""Running totals, row numbers and previous values over groups of any size.

A window partitioned by bidder sends the busiest bidder's entire history to one task. To avoid
this skew, sorted rows are split into slices of similar size, regardless of group boundaries.
Windows run within each slice and are combined with the group's aggregates from preceding slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealbook.scratch import materialize_with_metric

# Slices are small so that each task gets many and the load is balanced. Slice size grows with
# the data to cap the slice count at this value, plus two per partition.
MAX_SLICES = 50_000
LEAST_ROWS_PER_SLICE = 1_000

_SLICE, _SERIAL = "_slice", "_serial"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in a fixed order within each group, split into balanced slices."""

    sliced: DataFrame
    group: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Sort `df` ascending within each group. An empty `group` treats all rows as one group.

        The sorted rows get monotonically increasing IDs and are checkpointed, so that downstream
        stages and task retries all see the same IDs.
        """
        row_id = F.monotonically_increasing_id()
        sorted_df = df.repartitionByRange(*group, *order).sortWithinPartitions(
            *group, *order
        )
        numbered, num_rows = materialize_with_metric(
            sorted_df.withColumn(_SERIAL, row_id), F.count("*")
        )
        rows_per_slice = max(LEAST_ROWS_PER_SLICE, math.ceil(num_rows / MAX_SLICES))
        return cls(
            numbered.selectExpr("*", f"{_SERIAL} div {rows_per_slice} AS {_SLICE}"),
            group,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice and row IDs."""
        return self.sliced.drop(_SLICE, _SERIAL)

    def with_earlier(
        self,
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add aggregates over the preceding rows in each group, excluding the current row.

        Each entry in `sums` adds a running sum, which defaults to 0. Each entry in `latest`
        adds the last non-null value.
        """
        sums, latest = sums or {}, latest or {}
        preceding = (
            Window.partitionBy(_SLICE, *self.group)
            .orderBy(_SERIAL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        within_slice = self.sliced.withColumns(
            {name: F.sum(value).over(preceding) for name, value in sums.items()}
            | {
                name: F.last(value, True).over(preceding)
                for name, value in latest.items()
            }
        )

        # Only a slice's first group can start earlier, so at most one row per slice is broadcast.
        carryover = F.broadcast(self._carried(sums, latest))
        condition = " AND ".join(
            f"{name} <=> _carried.{name}" for name in (_SLICE, *self.group)
        )
        combined = within_slice.join(carryover, F.expr(condition), "left").withColumns(
            {
                name: F.expr(f"coalesce({name}, 0) + coalesce(_carried.{name}, 0)")
                for name in sums
            }
            | {name: F.expr(f"coalesce({name}, _carried.{name})") for name in latest}
        )
        return replace(self, sliced=combined.drop("_carried"))

    def with_place(self, name: str) -> OrderedGroups:
        """Add a zero-based row number within each group."""
        return self.with_earlier(sums={name: F.lit(1)})

    def _carried(
        self, sums: Mapping[str, Column], latest: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate a group's preceding slices, for each of its slices after the first."""
        per_slice = self.sliced.groupBy(_SLICE, *self.group).agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), F.col(_SERIAL))).alias(name)
                for name, value in latest.items()
            ),
        )
        window = Window.partitionBy(*self.group).orderBy(_SLICE)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        summary = F.struct(
            _SLICE,
            *self.group,
            *(F.sum(name).over(preceding).alias(name) for name in sums),
            *(F.last(name, True).over(preceding).alias(name) for name in latest),
        )
        return (
            per_slice.select(
                summary.alias("_carried"), F.row_number().over(window).alias("turn")
            )
            .filter("turn > 1")
            .select("_carried")
        )
