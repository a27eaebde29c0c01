"""Unit tests for column functions."""

import datetime

import pytest
from pyspark.sql.functions import lit

from tripweave.functions.clock import TimeGrid, clock_label
from tripweave.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_integer,
    parse_time,
)
from tripweave.functions.scales import scale_slot
from tripweave.operators.axes import strip_side_key


def evaluate(spark, column_fn, inputs):
    """Return the result of a column function for each input, given as a literal or a tuple of literals."""
    exprs = [
        column_fn(*map(lit, value if isinstance(value, tuple) else [value]))
        for value in inputs
    ]
    return list(spark.range(1).select(*exprs).first())


# The rejected strings are synthetic examples of malformed input.
@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (
            parse_integer,
            {"0": 0, "007": 7, "999999999": 999999999},
            ["", "-1", "+1", "1.0", "1 ", "1\n", "1234567890"],
        ),
        (
            parse_time,
            {"8:05:09": 29109, "25:45:00": 92700, "99:59:59": 359999},
            [
                "08:05",
                "08:60:00",
                "100:00:00",
                " 08:05:00",
                "08:05:00\n",
                "０８:０５:００",
            ],
        ),
        (
            parse_date,
            {
                "20160229": datetime.date(2016, 2, 29),
                "29991231": datetime.date(2999, 12, 31),
            },
            ["20150229", "20161301", "18991231", "30000101", "2016-12-01", "161201"],
        ),
        (
            parse_decimal,
            {"-0.5": -0.5, "52": 52.0},
            ["5e1", "52,1", "+1", ".5", "5.", "NaN"],
        ),
    ],
)
def test_parsers_accept_only_strict_format(spark, parse, accepted, rejected):
    assert evaluate(spark, parse, [*accepted, *rejected]) == [
        *accepted.values(),
        *[None] * len(rejected),
    ]


def test_clock_label_wraps_at_midnight_and_truncates_fractional_seconds(spark):
    assert evaluate(spark, clock_label, [0, 59.9, 86399, 92700]) == [
        "00:00:00",
        "00:00:59",
        "23:59:59",
        "01:45:00",
    ]


def test_grid_marks_include_start_and_exclude_end(spark):
    intervals = [(0, 131), (110, 120), (111, 120), (120, 110), (135, 999)]
    marks = evaluate(spark, TimeGrid(100, 145, 10).marks_within, intervals)
    assert marks == [[100, 110, 120, 130], [110], None, None, [140]]


def test_scale_slot_spaces_slots_evenly_and_centres_single_slot(spark):
    positions = evaluate(
        spark,
        lambda slot, num_slots: scale_slot(slot, num_slots, 500),
        [(0, 5), (1.5, 5), (4, 5), (0, 1)],
    )
    assert positions == [0, 187.5, 500, 250]


def test_strip_side_key_drops_last_two_chars_if_key_contains_separator(spark):
    assert evaluate(spark, strip_side_key, ["Hub|A", "Hub", "A|B Road", "|"]) == [
        "Hub",
        "Hub",
        "A|B Ro",
        "",
    ]
