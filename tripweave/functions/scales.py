"""Scales that map stops and times to plot coordinates."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, nullif, when

from tripweave.functions.parsing import as_column


def get_axis_index(name: Column | str, axis: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of a name on an axis, or null if it is absent."""
    return (nullif(array_position(axis, as_column(name)), lit(0)) - 1).cast("int")


def scale_slot(slot: Column, num_slots: Column, extent: float) -> Column:
    """Map a slot index to one of ``num_slots`` evenly spaced positions in ``[0, extent]``, centring a single slot."""
    return when(num_slots > 1, slot * float(extent) / (num_slots - 1)).when(
        slot.isNotNull(), extent / 2
    )


def interpolate(
    at_s: Column | str,
    start: Column | str,
    end: Column | str,
    from_s: Column | str = "from_s",
    to_s: Column | str = "to_s",
) -> Column:
    """Linearly interpolate the value at ``at_s`` between ``start`` at ``from_s`` and ``end`` at ``to_s``."""
    fraction = (as_column(at_s) - as_column(from_s)) / (
        as_column(to_s) - as_column(from_s)
    )
    return as_column(start) + fraction * (as_column(end) - as_column(start))
