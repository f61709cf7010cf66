"""Map runs to trading days using the exchange calendar.

Ticks have no date, and a run at night, on a weekend or on a holiday returns the previous session's
data. Each run is therefore assigned to the latest session that had opened when the run started.
"""

from bisect import bisect_right
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A calendar has at most one row per date, so limiting its date range also limits its row count.
MAX_CALENDAR_DAYS = 200 * 366


def _array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal from a single string to avoid one Spark call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )


class TradingCalendar:
    """Stores sessions as array literals, so trade date lookups need no join or shuffle."""

    def __init__(self, sessions: DataFrame):
        """Load ``(trade_date, open_ts, close_ts)`` rows; sessions must open on their trade date."""
        rows = sessions.orderBy("trade_date").limit(MAX_CALENDAR_DAYS + 1).collect()
        dates = [row.trade_date for row in rows]
        num_days = (dates[-1] - dates[0]).days + 1 if dates else 0
        if num_days > MAX_CALENDAR_DAYS:
            raise ValueError(f"the calendar spans more than {MAX_CALENDAR_DAYS} days")
        if len(set(dates)) < len(dates):
            raise ValueError("the calendar lists a date twice")
        if any(row.open_ts.date() != row.trade_date for row in rows):
            raise ValueError("a session opens on another day than its trade_date")

        days = (dates[0] + timedelta(offset) for offset in range(num_days))
        self._span = num_days
        self._latest_by_day = _array_literal(
            (bisect_right(dates, day) - 1 for day in days), "int"
        )
        self._dates = _array_literal(dates, "date")
        self._opens = _array_literal((row.open_ts for row in rows), "timestamp_ntz")
        self._closes = _array_literal((row.close_ts for row in rows), "timestamp_ntz")

    def session_on(self, day: Column) -> Column:
        """Return the zero-based index of the latest session on or before ``day``, or null."""
        offset = F.datediff(day, F.get(self._dates, 0))
        max_offset = self._span - 1
        return F.get(
            self._latest_by_day,
            F.when(offset > max_offset, max_offset).otherwise(offset),
        )

    def session_at(self, run_ts: Column) -> Column:
        """Return the index of the latest session opened by ``run_ts``, assuming one exists."""
        session_index = self.session_on(run_ts.cast("date"))
        return session_index - (run_ts < F.get(self._opens, session_index)).cast("int")

    def date_of(self, session_index: Column) -> Column:
        """Return the trade date for a session index."""
        return F.get(self._dates, session_index)

    def trade_date(self, run_ts: Column) -> Column:
        """Return a run's trade date, or null if the run precedes the first session."""
        return self.date_of(self.session_at(run_ts))

    def is_dated(self, run_ts: Column) -> Column:
        """Return whether a run has a trade date, in a form that supports predicate pushdown."""
        return run_ts >= F.get(self._opens, 0)

    def is_after_close(self, run_ts: Column) -> Column:
        """Return whether a run started at or after its session's close, covering the full day."""
        return run_ts >= F.get(self._closes, self.session_at(run_ts))
