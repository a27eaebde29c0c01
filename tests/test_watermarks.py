"""Tests that watermarked streams keep their state bounded and quarantine late rows."""

import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.small_feeds import make_area, at, make_timetable_file
from tests.support import make_arrow_table, assert_same_rows, create_session_with_conf
from tests.test_streams import inject_commit_failure
from tripweave.plans import streams
from tripweave.schemas import SCHEMAS
from tripweave.sources.tables import stream_table
from tripweave.streaming.maintain import MaintainedTable, get_late_rows_table
from tripweave.streaming.viewers import get_probe_state_table

START_TIME = datetime.datetime(2016, 12, 1, tzinfo=datetime.UTC)


@pytest.fixture
def folder(tmp_path):
    """Create an input folder in which trip ``early`` is running at 08:05 and trip ``late`` at 09:05."""
    timetable_file = make_timetable_file(
        1, "bus", {"early": "Hub 08:00, Mill 08:10", "late": "Hub 09:00, Mill 09:10"}
    )
    (tmp_path / "in" / "probes.parquet").mkdir(parents=True)
    for name, rows in (("areas", [make_area()]), ("timetable_files", [timetable_file])):
        pq.write_table(
            make_arrow_table(name, rows), tmp_path / "in" / f"{name}.parquet"
        )
    return tmp_path / "in"


def write_probe_batch(input_dir, clock_by_minute):
    """Write one Parquet file of probes from a mapping of send minute (also the probe ID) to queried clock time."""
    rows = [
        {"probe_id": minute, "session_id": 1, "area_id": 1, "probe_s": at(clock)}
        | {"sent_at": START_TIME + datetime.timedelta(minutes=minute)}
        for minute, clock in clock_by_minute.items()
    ]
    file_index = len(os.listdir(input_dir / "probes.parquet"))
    pq.write_table(
        make_arrow_table("probes", rows),
        path := input_dir / "probes.parquet" / f"{file_index}.parquet",
    )
    os.utime(path, (0, START_TIME.timestamp() + file_index))


def test_state_size_stays_constant_over_fifty_batches(spark, folder, tmp_path):
    for batch_id in range(50):
        write_probe_batch(
            folder,
            dict.fromkeys(
                range(max(0, 10 * batch_id - 2), 10 * batch_id + 10), "08:05"
            ),
        )
    conf = {
        "shuffle.partitions": "1",
        "streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
    }
    session = create_session_with_conf(
        spark, {f"spark.sql.{name}": value for name, value in conf.items()}
    )
    probes_df = stream_table(session, str(folder), "probes", files_per_batch=1)
    merged_rows = []
    table = MaintainedTable(
        probes_df,
        str(tmp_path / "out"),
        lambda batch_df, _: merged_rows.extend(batch_df.collect()),
        list,
    )
    query = table.with_watermark("sent_at", lateness_s=900).start(availableNow=True)
    query.awaitTermination()
    state_row_counts = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    assert len(state_row_counts) >= 50 and set(state_row_counts[3:50]) == {25}
    assert sorted(row.probe_id for row in merged_rows) == list(range(500))


def test_late_probes_are_quarantined_and_duplicates_dropped(spark, folder, tmp_path):
    output_dir = str(tmp_path / "out")
    write_probe_batch(folder, {0: "08:05", 60: "08:05"})
    streams.stream_vehicle_positions(spark, str(folder), output_dir, lateness_s=600)
    write_probe_batch(folder, {49: "09:05", 55: "09:05", 60: "08:05"})
    positions_df = streams.stream_vehicle_positions(
        spark, str(folder), output_dir, lateness_s=600
    )
    assert_same_rows(
        positions_df.select("probe_id", "trip_id"),
        [(0, "early"), (55, "late"), (60, "early")],
    )
    assert_same_rows(
        get_late_rows_table(spark, output_dir, SCHEMAS["probes"])
        .read()
        .select("probe_id"),
        [(49,)],
    )


def test_sessions_evict_old_probes_without_changing_results(
    spark, folder, tmp_path, monkeypatch
):
    def run_stream():
        return streams.stream_live_trip_changes(
            spark, str(folder), output_dir, lateness_s=600, idle_s=1200
        )

    output_dir = str(tmp_path / "out")
    write_probe_batch(
        folder, {0: "08:05", 50: "08:05", 65: "08:05", 80: "08:05", 100: "08:05"}
    )
    run_stream()
    write_probe_batch(folder, {85: "09:05", 95: "09:05"})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        inject_commit_failure(patch, f"{output_dir}/sessions", 1, committed=True)
        run_stream()
    write_probe_batch(folder, {101: "08:05"})
    expected = [
        (0, "early", "enter"),
        (50, "early", "enter"),
        (95, "early", "exit"),
        (95, "late", "enter"),
    ]
    expected += [(100, "late", "exit"), (100, "early", "enter")]
    assert_same_rows(run_stream().select("probe_id", "trip_id", "change"), expected)
    assert_same_rows(
        get_probe_state_table(spark, output_dir).read().select("probe_id"),
        [(80,), (95,), (100,), (101,)],
    )
    assert_same_rows(
        get_late_rows_table(spark, output_dir, SCHEMAS["probes"])
        .read()
        .select("probe_id"),
        [(85,)],
    )
