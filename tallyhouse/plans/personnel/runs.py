"""The calendar of sync runs: one business date and one run timestamp for each complete extract."""

from collections.abc import Container
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, get

from tallyhouse.functions.times import days_array, micros_to_datetime, is_in_dates

COMPLETE = "complete"


@dataclass(frozen=True, order=True)
class Run:
    """One attempt to extract the personnel views."""

    day: date
    clock: datetime
    status: str = COMPLETE


@dataclass(frozen=True)
class RunCalendar:
    """Runs in date order.

    There is at most one run per day regardless of headcount, so runs are held on the driver. Their dates
    are pushed down to scans as literal filters, which prune partitions and row groups.
    """

    runs: tuple[Run, ...]

    @classmethod
    def of(cls, extracts: DataFrame) -> Self:
        """Build a calendar from all attempts in the extract log."""
        rows = extracts.selectExpr(
            "snapshot_date", "unix_micros(run_ts)", "extract_status"
        ).collect()
        runs = (
            Run(day, micros_to_datetime(micros), status) for day, micros, status in rows
        )
        return cls(tuple(sorted(runs)))

    def __bool__(self) -> bool:
        return bool(self.runs)

    @property
    def days(self) -> list[date]:
        """The business dates, oldest first."""
        return [run.day for run in self.runs]

    @property
    def last(self) -> Run:
        """The latest run."""
        return self.runs[-1]

    def complete(self) -> Self:
        """Return the runs with a complete extract. A partial extract would deactivate the people missing from it."""
        return type(self)(tuple(run for run in self.runs if run.status == COMPLETE))

    def newest(self, count: int = 1) -> Self:
        """Return the latest ``count`` runs, or all runs if there are fewer."""
        return type(self)(self.runs[-count:])

    def after(self, day: date | None) -> Self:
        """Return the runs later than ``day``, or all runs if it is ``None``."""
        return type(self)(
            tuple(run for run in self.runs if day is None or run.day > day)
        )

    def without(self, days: Container[date]) -> Self:
        """Return the runs whose date is not in ``days``."""
        return type(self)(tuple(run for run in self.runs if run.day not in days))

    def select(self, snapshots: DataFrame) -> DataFrame:
        """Filter to the rows whose ``snapshot_date`` is in this calendar."""
        return snapshots.filter(is_in_dates("snapshot_date", self.days))

    def previous_day(self, date_column: str) -> Column:
        """Return the run date before the one in ``date_column``, or null for the first run."""
        return get(days_array(self.days), self.index(date_column) - 1)

    def next_day(self, date_column: str) -> Column:
        """Return the run date after the one in ``date_column``, or null for the last run."""
        return get(days_array(self.days), self.index(date_column) + 1)

    def clock(self, date_column: str) -> Column:
        """Return the run timestamp for the date in ``date_column``."""
        timestamps_sql = ", ".join(
            f"TIMESTAMP_LTZ '{run.clock.isoformat()}'" for run in self.runs
        )
        return get(
            expr(f"CAST(array({timestamps_sql}) AS array<timestamp_ltz>)"),
            self.index(date_column),
        )

    def index(self, date_column: str) -> Column:
        """Return the zero-based run index for the date in ``date_column``."""
        return array_position(days_array(self.days), col(date_column)).cast("int") - 1
