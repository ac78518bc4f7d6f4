"""Running sums, lag and lead over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricewright.distributed.hot_groups import SLICE_COLUMN, HotGroups, find_hot_groups
from pricewright.distributed.joins import lookup_join
from pricewright.functions.sql import (
    CUMULATIVE_FRAME,
    FULL_PARTITION_FRAME,
    with_columns,
    named_columns,
    over,
)
from pricewright.sources.scratch import stage

_GLOBAL_GROUP_KEY = "_whole_table"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-resistant window functions over ordered groups of rows.

    A regular window processes each group in a single task. This class first splits hot groups into
    contiguous slices. Windows run per slice, and a table with one row per slice propagates totals and
    boundary values between slices. If there are no hot groups, each method uses a regular window function.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _has_slices: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group by ``keys``, or treat the whole table as one group if ``keys`` is empty.

        ``order_by`` lists ascending SQL sort expressions that uniquely identify a row within its group.
        """
        if not keys:
            rows = rows.selectExpr("*", f"true AS {_GLOBAL_GROUP_KEY}")
            keys = [_GLOBAL_GROUP_KEY]
        return cls.of_stored(stage(rows, "ordered"), keys, order_by)

    @classmethod
    def of_stored(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Like ``of``, but skip staging for input that is cheap to scan repeatedly."""
        hot_groups = find_hot_groups(rows, keys)
        if hot_groups is None:
            return cls(rows, keys, order_by, False)
        unsliced = hot_groups.outside(rows).selectExpr("*", f"0 AS {SLICE_COLUMN}")
        return cls(
            unsliced.unionByName(hot_groups.sliced(rows, order_by)),
            keys,
            order_by,
            True,
        )

    @classmethod
    def of_slices(
        cls, sliced: DataFrame, hot_groups: HotGroups, order_by: Sequence[str]
    ) -> OrderedGroups:
        """Wrap rows that ``hot_groups.sliced`` has already partitioned with the same ``order_by``."""
        return cls(sliced, hot_groups.keys, order_by, True)

    def totals(self, **terms: str) -> OrderedGroups:
        """Add the sum of each term over the whole group."""
        rows = with_columns(
            self._rows,
            **{
                name: f"sum({term}) {self._over(FULL_PARTITION_FRAME)}"
                for name, term in terms.items()
            },
        )
        if self._has_slices:
            group_totals = {
                f"_all_{name}": f"sum(sum({term})) {over(self._keys)}"
                for name, term in terms.items()
            }
            rows = self._with_slice_values(rows, **group_totals)
            rows = with_columns(
                rows, **{name: f"coalesce(_all_{name}, {name})" for name in terms}
            ).drop(*group_totals)
        return replace(self, _rows=rows)

    def running_sums(self, **terms: str) -> OrderedGroups:
        """Add the running sum of each non-null term, including the current row. Use ``"1"`` for row numbers."""
        rows = with_columns(
            self._rows,
            **{
                name: f"sum({term}) {self._over(CUMULATIVE_FRAME)}"
                for name, term in terms.items()
            },
        )
        if self._has_slices:
            preceding_window = over(
                self._keys, SLICE_COLUMN, frame=_PRECEDING_ROWS_FRAME
            )
            offsets = {
                f"_before_{name}": f"sum(sum({term})) {preceding_window}"
                for name, term in terms.items()
            }
            rows = self._with_slice_values(rows, **offsets)
            rows = with_columns(
                rows,
                **{name: f"{name} + coalesce(_before_{name}, 0)" for name in terms},
            ).drop(*offsets)
        return replace(self, _rows=rows)

    def previous(self, **expressions: str) -> OrderedGroups:
        """Add values from the previous row (lag), or null for the first row of a group."""
        return self._neighbour("lag", "max_by", expressions)

    def following(self, **expressions: str) -> OrderedGroups:
        """Add values from the next row (lead), or null for the last row of a group."""
        return self._neighbour("lead", "min_by", expressions)

    def where(self, condition: str) -> OrderedGroups:
        """Filter by ``condition``. Subsequent operations see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def frame(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self._rows.drop(SLICE_COLUMN, _GLOBAL_GROUP_KEY)

    def _neighbour(
        self, offset_fn: str, boundary_fn: str, expressions: dict[str, str]
    ) -> OrderedGroups:
        struct_expr = f"struct({', '.join(f'{expression} AS {name}' for name, expression in expressions.items())})"
        rows = with_columns(
            self._rows, _neighbour=f"{offset_fn}({struct_expr}) {self._over()}"
        )
        if self._has_slices:
            boundary_row = (
                f"{boundary_fn}({struct_expr}, struct({', '.join(self._order)}))"
            )
            rows = self._with_slice_values(
                rows,
                _across_cut=f"{offset_fn}({boundary_row}) {over(self._keys, SLICE_COLUMN)}",
            )
            rows = with_columns(rows, _neighbour="coalesce(_neighbour, _across_cut)")
        rows = with_columns(
            rows, **{name: f"_neighbour.{name}" for name in expressions}
        )
        return replace(self, _rows=rows.drop("_neighbour", "_across_cut"))

    def _over(self, frame: str = "") -> str:
        return over(
            [*self._keys, SLICE_COLUMN] if self._has_slices else self._keys,
            *self._order,
            frame=frame,
        )

    def _with_slice_values(self, rows: DataFrame, **aggregates: str) -> DataFrame:
        """Broadcast join per-slice aggregates: at most one row per hot group plus one per split, both capped."""
        slice_keys = [*self._keys, SLICE_COLUMN]
        per_slice = (
            self._rows.where(f"{SLICE_COLUMN} > 0")
            .groupBy(*slice_keys)
            .agg(*named_columns(**aggregates))
        )
        return lookup_join(rows, broadcast(per_slice), slice_keys, "left")
