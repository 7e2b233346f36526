"""Exponential moving averages computed as window sums, without Python UDFs or row-by-row iteration.

With q = 1 - weight, an average is the sum of all contributions so far, each multiplied by q to the power of its age.
Within a chunk of rows, this equals q ** offset times the running sum of contribution / q ** offset. Chunks are short
enough to avoid overflow. A chunk's carry-out is an affine function of its carry-in, so chunks are chained by folding
over their totals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from closecast.functions.sql import with_sql_columns
from closecast.operators.series import Series
from closecast.operators.skew import number_rows, range_partition
from closecast.runtime import get_task_count

CHUNK_ROWS = 1024

# A double underflows to 0 when its natural logarithm is below this value.
_LOG_UNDERFLOW_LIMIT = -746


class Smoothing(NamedTuple):
    """An exponential moving average of the SQL expression ``value``.

    It starts at position ``first`` and is seeded with the simple mean of the first ``seed`` values.
    """

    value: str
    weight: float
    first: int = 0
    seed: int = 1

    def decay(self, n_rows: str | int) -> str:
        return f"pow({1 - self.weight!r}D, {n_rows})"

    @property
    def contribution(self) -> str:
        """SQL for a row's contribution. Seed values are scaled up to decay to ``1 / seed`` by the last seed row."""
        seed_end = self.first + self.seed - 1
        return f"""
            CASE WHEN position > {seed_end} THEN ({self.value}) * {self.weight!r}D
                 WHEN position >= {self.first} THEN ({self.value}) / {self.seed} * {self.decay(f"position - {seed_end}")}
                 ELSE 0D END"""


@dataclass(frozen=True)
class Scan:
    """A scan for series of calendar-bounded length. Each series stays in its partition, so no extra shuffle is needed."""

    series: Series
    chunk_rows: int = CHUNK_ROWS

    def split_by(self, column: str) -> Self:
        """Return a copy of this scan with ``column`` added to the partition key."""
        return replace(
            self, series=Series((*self.series.key, column), self.series.order)
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based ``position`` in its series."""
        return with_sql_columns(df, position=f"row_number() {self.series.ordered} - 1")

    def with_previous(self, numbered: DataFrame, **values: str) -> DataFrame:
        """Add a column for each expression in ``values``, lagged by one row."""
        return with_sql_columns(
            numbered,
            **{
                name: f"lag({sql}) {self.series.ordered}"
                for name, sql in values.items()
            },
        )

    def smooth(self, numbered: DataFrame, **averages: Smoothing) -> DataFrame:
        """Add a column for each of the ``averages``. Values are not valid until the seed period is complete."""
        offset = f"position % {self.chunk_rows}"
        running_window = self._chunks.so_far
        sum_exprs = {
            name: f"sum({ema.contribution} / {ema.decay(offset)}) {running_window}"
            for name, ema in averages.items()
        }
        with_carry = self._with_carried(
            with_sql_columns(self._chunked(numbered), **sum_exprs), averages
        )
        ema_exprs = {
            name: f"({name} + {name}_carried) * {ema.decay(offset)}"
            for name, ema in averages.items()
        }
        return with_sql_columns(with_carry, **ema_exprs).drop(
            *(f"{name}_carried" for name in averages)
        )

    @property
    def _chunks(self) -> Series:
        return Series((*self.series.key, "chunk"), "position")

    def _chunked(self, numbered: DataFrame) -> DataFrame:
        return with_sql_columns(numbered, chunk=f"position DIV {self.chunk_rows}")

    def _with_carried(
        self, running_sums: DataFrame, averages: Mapping[str, Smoothing]
    ) -> DataFrame:
        """Add each average's carry-in from the preceding chunks."""
        is_chunk_end = f"(position + 1) % {self.chunk_rows} = 0"
        preceding_window = Series(self.series.key, "chunk").below
        carry_exprs = {
            f"{name}_carried": self._folded(
                f"collect_list(IF({is_chunk_end}, {name}, NULL)) {preceding_window}",
                ema,
            )
            for name, ema in averages.items()
        }
        return with_sql_columns(running_sums, **carry_exprs)

    def _folded(self, totals_expr: str, ema: Smoothing) -> str:
        return f"aggregate({totals_expr}, 0D, (carried, total) -> (carried + total) * {ema.decay(self.chunk_rows)})"


class DistributedScan(Scan):
    """A scan for unbounded series, such as a high-volume ticker's trades.

    Only one row per chunk is shuffled into the window that spans the whole series.
    """

    def number(self, df: DataFrame) -> DataFrame:
        key, order = self.series.key, self.series.order
        return number_rows(
            range_partition(df.drop("chunk"), [*key, *order.split(", ")]),
            "position",
            key,
            order,
        )

    def with_previous(self, numbered: DataFrame, **values: str) -> DataFrame:
        # Copy each chunk's last row into the next chunk so that lag() works across the boundary.
        current_chunk = f"position DIV {self.chunk_rows}"
        next_row_chunk = f"(position + 1) DIV {self.chunk_rows}"
        with_overlap = self._dealt_out(
            with_sql_columns(
                numbered, chunk=f"explode(sequence({current_chunk}, {next_row_chunk}))"
            )
        )
        lag_exprs = {
            name: f"lag({sql}) {self._chunks.ordered}" for name, sql in values.items()
        }
        return with_sql_columns(with_overlap, **lag_exprs).filter(
            f"chunk = {current_chunk}"
        )

    def _chunked(self, numbered: DataFrame) -> DataFrame:
        return (
            numbered
            if "chunk" in numbered.columns
            else self._dealt_out(super()._chunked(numbered))
        )

    def _dealt_out(self, chunked: DataFrame) -> DataFrame:
        return chunked.repartition(
            get_task_count(chunked.sparkSession), *self._chunks.key
        )

    def _with_carried(
        self, running_sums: DataFrame, averages: Mapping[str, Smoothing]
    ) -> DataFrame:
        # The sums are computed twice within their partitions. Materializing them would add a shuffle to the join below.
        chunk_key = list(self._chunks.key)
        carry_columns = [f"{name}_carried" for name in averages]
        chunk_totals = running_sums.filter(f"(position + 1) % {self.chunk_rows} = 0")
        chunk_series = Series(self.series.key, "chunk")
        carry_exprs = {}
        for name, ema in averages.items():
            # Older chunks have decayed to exactly 0 in double precision. Skipping them keeps the collected lists short.
            lookback_chunks = math.ceil(
                _LOG_UNDERFLOW_LIMIT / math.log(1 - ema.weight) / self.chunk_rows
            )
            carry_exprs[f"{name}_carried"] = self._folded(
                f"collect_list({name}) {chunk_series.last(lookback_chunks)}", ema
            )
        carry_in = with_sql_columns(
            with_sql_columns(chunk_totals, **carry_exprs), chunk="chunk + 1"
        ).select(*chunk_key, *carry_columns)
        joined = running_sums.join(carry_in.hint("shuffle_hash"), chunk_key, "left")
        return with_sql_columns(
            joined, **{name: f"coalesce({name}, 0)" for name in carry_columns}
        )
