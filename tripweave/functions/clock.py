"""Formatting and bucketing of service-day times.

A service time has at most two hour digits, so it is always below ``SERVICE_DAY_LIMIT_S``. Many
operators rely on this: once a group is aggregated to one row per second, its size is bounded
regardless of how much of the feed falls into it.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat_ws,
    floor,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    when,
)

from tripweave.functions.parsing import as_column

HOUR_S = 3600
DAY_S = 24 * HOUR_S
SERVICE_DAY_LIMIT_S = 100 * HOUR_S


def count_elapsed_periods(seconds: Column | str, period_s: int) -> Column:
    """Return the number of whole periods elapsed at a service time."""
    return floor(as_column(seconds) / period_s).cast("int")


def clock_label(seconds: Column | str, *, with_seconds: bool = True) -> Column:
    """Format a service time as ``HH:MM:SS`` or ``HH:MM``, wrapping at midnight and truncating fractions."""
    units = [(HOUR_S, 24), (60, 60), (1, 60)][: 3 if with_seconds else 2]
    parts = [
        pmod(floor(as_column(seconds) / unit_s), modulus) for unit_s, modulus in units
    ]
    label = concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))
    return when(as_column(seconds).isNotNull(), label)


@dataclass(frozen=True)
class TimeGrid:
    """A grid of evenly spaced service times, by default every ten minutes from 05:00 to 25:40."""

    first_s: int = 18000
    last_s: int = 92400
    step_s: int = 600

    def marks_within(self, from_s: Column, until_s: Column) -> Column:
        """Return the array of grid times in ``[from_s, until_s)``, or null if there are none."""
        first_index = ceil(
            (greatest(from_s, lit(self.first_s)) - self.first_s) / self.step_s
        )
        start_s = (self.first_s + first_index * self.step_s).cast("int")
        end_s = least(until_s - 1, lit(self.last_s))
        return when(start_s <= end_s, sequence(start_s, end_s, lit(self.step_s)))


TEN_MINUTE_GRID = TimeGrid()
