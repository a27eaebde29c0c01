"""Test that CSV reads drop only malformed lines, regardless of split boundaries. All malformed data is synthetic."""

import csv
import gzip
import io
import random
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.plan_checks import get_physical_plan
from tests.small_feeds import make_aliases, make_area
from tests.support import assert_same_rows, create_session_with_conf, write_tables
from tripweave.plans import extraction
from tripweave.scaling.sizing import MAX_GROUP_ROWS_SETTING
from tripweave.sources import csv_records
from tripweave.sources.csv_records import (
    BAD_QUOTING,
    EXTRA_FIELDS,
    MISSING_FIELDS,
    read_csv,
)
from tripweave.sources.feed_csv import MalformedFeedWarning, read_quarantined_lines
from tripweave.sources.versions import get_current_version

HEADER = "id,name,time"

# Case name -> (content after the header, expected "name" values, expected errors as (line number, error type)).
CSV_CASES = {
    "stray quote": ('\r\n1,12" gate,8\n2,b,9\n3,c,10\n', ['12" gate', "b", "c"], []),
    "line break": (
        '\r\n1,"north\nside",8\n2,b,9\r\n3,"x\r\n\ny\rz",10',
        ["north\nside", "b", "x\r\n\ny\rz"],
        [],
    ),
    "never closed": ('\n1,a,8\n2,"open,9\n3,c,10\n', ["a", "c"], [(3, BAD_QUOTING)]),
    "opened twice": (
        '\n1,"open,8\n2,"a, b",9\n3,"up\ndown",10\n',
        ["a, b", "up\ndown"],
        [(2, BAD_QUOTING)],
    ),
    "closed by chance": (
        '\n1,"open,8\n2,"a",9\n3,12",10\n',
        ["a", '12"'],
        [(2, BAD_QUOTING)],
    ),
    "closed elsewhere": (
        '\n1,"open,8\n2,b,9\n3,c,10"\n',
        ["b", "c"],
        [(2, BAD_QUOTING)],
    ),
    "text after quote": ('\n1,"Mill" West,8\n2,b,9\n', ["b"], [(2, BAD_QUOTING)]),
    "records in a field": (
        f'\n1,"a\n2,,9\r\n3,"",9\n{HEADER}\nb",8\n',
        [f'a\n2,,9\r\n3,",9\n{HEADER}\nb'],
        [],
    ),
    "ragged": (
        "\n1,a\n2,b,9,more\n\n  \n3,c,10\n",
        ["a", "b", "c"],
        [(2, MISSING_FIELDS), (3, EXTRA_FIELDS)],
    ),
    "old endings": (f"\r1,a,8\r2,b,9\n{HEADER}\r3,c,10\r", ["a", "b", "c"], []),
    "open too long": ('\n1,"a\n\n\n\n\nb",8,9\n', ["8"], [(2, BAD_QUOTING)]),
}


def create_session_with_split_size(spark, split_size):
    return create_session_with_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(split_size),
            MAX_GROUP_ROWS_SETTING: "50",
        },
    )


@pytest.mark.parametrize("columns", [None, ["name", "absent"]])
def test_malformed_lines_do_not_affect_other_records(spark, tmp_path, columns):
    for name, (content, _, _) in CSV_CASES.items():
        (tmp_path / name.replace(" ", "-")).write_bytes((HEADER + content).encode())
    records_df, errors_df = read_csv(spark, str(tmp_path), columns, max_record_lines=5)
    assert records_df.columns == (["name"] if columns else HEADER.split(","))
    assert_same_rows(
        records_df.select("name"),
        [(name,) for _, names, _ in CSV_CASES.values() for name in names],
    )
    expected = [
        (name.replace(" ", "-"), line_no, error_type, content.splitlines()[line_no - 1])
        for name, (content, _, expected_errors) in CSV_CASES.items()
        for line_no, error_type in expected_errors
    ]
    assert_same_rows(errors_df, expected)


@pytest.mark.parametrize("width, ending", [(1, "\n"), (3, "\r\n"), (2, "\r")])
def test_random_valid_csv_round_trips(spark, tmp_path, width, ending):
    rng = random.Random(width)
    symbols = ["a", "é", ",", ",", '"', "\n", "\n", "\r\n", "\r"]
    rows = [
        tuple("".join(rng.choices(symbols, k=rng.randint(1, 6))) for _ in range(width))
        for _ in range(600)
    ]
    # These rows have ambiguous boundaries: each line could be either the start or the end of a record.
    rows[200:400] = [("\n",) * width] * 200
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(
        [("x", "y.z", "file")[:width], *rows]
    )
    (tmp_path / "table.txt").write_bytes(buffer.getvalue().encode())
    records_df, errors_df = read_csv(
        create_session_with_split_size(spark, 700), str(tmp_path / "table.txt")
    )
    assert_same_rows(records_df, rows)
    assert errors_df.isEmpty()


def test_large_file_with_multiline_record_is_split_without_shuffle(spark, tmp_path):
    lines = [f"{i},plain,8" for i in range(5000)]
    lines[2500] = '2500,"two\nlines",8'
    (tmp_path / "table.txt").write_text("\n".join([HEADER, *lines]))
    records_df, _ = read_csv(
        create_session_with_split_size(spark, "5k"), str(tmp_path / "table.txt")
    )
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000 and max(partition_sizes) < 500
    assert "Exchange hashpartitioning" not in get_physical_plan(records_df)


@pytest.mark.parametrize("count", [500, 5000])
def test_partition_size_is_bounded_regardless_of_file_size(
    spark, tmp_path, monkeypatch, count
):
    rows = [(f"{i:04}", "abc", "8") for i in range(count)]
    (tmp_path / "table.txt").write_text(
        "\n".join([HEADER, *map(",".join, rows), 'x,"a\n1,b,9\nc",8'])
    )
    parser_spy = mock.Mock(wraps=csv_records._parsed)
    monkeypatch.setattr(csv_records, "_parsed", parser_spy)
    monkeypatch.setattr(
        csv_records, "MAX_SPLIT_BYTES", 400 * len("0000,abc,8\n"), raising=False
    )
    session = create_session_with_split_size(spark, "2g")
    records_df, errors_df = read_csv(session, str(tmp_path / "table.txt"))
    partition_sizes_df = (
        parser_spy.call_args.args[0].groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 400
    assert_same_rows(records_df, [*rows, ("x", "a\n1,b,9\nc", "8")])
    assert records_df.sparkSession is errors_df.sparkSession is session
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "2g"


def test_pruned_column_still_determines_record_boundaries(as_if_large, tmp_path):
    (tmp_path / "table.txt").write_text(
        f'{HEADER}\n1,"a\n2,b,9\n\nc",8\n3,"open,10\n4,d,11\n'
    )
    records_df, errors_df = read_csv(
        as_if_large, str(tmp_path / "table.txt"), ["time", "id"]
    )
    assert_same_rows(records_df.select("id", "time"), [("1", "8"), ("4", "11")])
    assert_same_rows(errors_df, [("table.txt", 6, BAD_QUOTING, '3,"open,10')])


def test_reads_compressed_files_and_duplicate_column_names(spark, tmp_path):
    (tmp_path / "0.csv").write_text("")
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"a,b,a,\n1,2,3,\n"))
    records_df, errors_df = read_csv(spark, str(tmp_path))
    assert [row.asDict() for row in records_df.collect()] == [
        {"a": "1", "b": "2"}
    ] and errors_df is None


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="2.csv does not start with the same header"):
        read_csv(spark, str(tmp_path))


def test_extraction_quarantines_malformed_line_and_continues(spark, tmp_path):
    areas_dir = write_tables(
        tmp_path / "areas",
        {"areas": [make_area()], "stop_aliases": make_aliases(rail=["Hub", "North"])},
    )
    header = "trip_id,stop_sequence,stop_id,stop_headsign,departure_time\r\n"
    valid_lines = 't,1,Hub,12" gate,08:00:00\nt,3,North,,soon\nt,4,Far,,08:30:00\n'
    malformed_line = 't,2,Hub,"open,08:10:00'
    (tmp_path / "calendar_dates.txt").write_text("service_id,date\ns,20161201\n")
    (tmp_path / "trips.txt").write_text("trip_id,route_id,service_id\nt,r,s\n")
    (tmp_path / "stop_times.txt").write_bytes(
        f"{header}{malformed_line}\n{valid_lines}".encode()
    )
    with pytest.warns(MalformedFeedWarning, match="'bad_quoting': 1"):
        timetable_sizes = extraction.extract_timetables(
            spark, str(tmp_path), str(tmp_path / "out"), areas_dir=areas_dir
        )
    assert_same_rows(timetable_sizes, [(1, "rail", "station", 1, 2)])
    expected_totals = {
        "entries": 1,
        "unaliased_trips": 0,
        "calls": 3,
        "unaliased": 1,
        "untimed": 1,
    }
    assert (
        get_current_version(spark, str(tmp_path / "out")).manifest["totals"]
        == expected_totals
    )
    quarantine_dir = str(tmp_path / "out" / "quarantine")
    assert_same_rows(
        read_quarantined_lines(spark, quarantine_dir, "stop_times"),
        [("stop_times.txt", 2, BAD_QUOTING, malformed_line)],
    )

    (tmp_path / "stop_times.txt").write_text(header + "t,1,Hub,,08:00:00\n")
    corrected_df = extraction.read_damaged_feed(spark, str(tmp_path), quarantine_dir)
    assert_same_rows(
        corrected_df, [("t", "1", "Hub", None, "08:00:00", None, None, None, None)]
    )
    assert read_quarantined_lines(spark, quarantine_dir, "stop_times").isEmpty()
