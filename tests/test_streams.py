"""Check that streaming jobs converge to the batch result regardless of arrival order or point of failure."""

import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    assert_same_rows,
    read_rows,
    run_reference_sql,
)
from tripweave import filesystem
from tripweave.plans import streams
from tripweave.plans.steps import DEFAULT_DATE, get_active_trips
from tripweave.sources.tables import open_tables, stream_table
from tripweave.streaming import feed, uploads

STREAMED_TABLES = {
    "stream_vehicle_positions": "probes",
    "stream_trip_changes": "probes",
    "stream_probe_demand": "probes",
    "stream_route_timetable": "stop_times",
    "stream_stop_frequency": "stop_times",
    "stream_stop_time_updates": "stop_time_updates",
    "stream_timetable_uploads": "timetable_files",
}


def deliver_micro_batches(input_dir, streamed_table, pieces):
    """Write the static tables, then add one randomly ordered micro-batch of the streamed table per iteration."""
    tables = generate_edge_case_tables(seed=1)
    rows = tables.pop(streamed_table)
    random.Random(0).shuffle(rows)
    (input_dir / f"{streamed_table}.parquet").mkdir(parents=True)
    for name, static_rows in tables.items():
        pq.write_table(
            make_arrow_table(name, static_rows), input_dir / f"{name}.parquet"
        )
    for batch_id in range(pieces):
        pq.write_table(
            make_arrow_table(streamed_table, rows[batch_id::pieces]),
            input_dir / f"{streamed_table}.parquet" / f"{batch_id}.parquet",
        )
        yield str(input_dir)


def inject_commit_failure(monkeypatch, output_dir, commit_number, *, committed):
    """Fail on the nth commit to tables under ``output_dir``: just after it if ``committed``, else just before."""
    write_manifest = filesystem.write_text
    commit_counter = itertools.count(1)

    def write_or_fail(spark, path, text):
        should_fail = (
            path.startswith(output_dir) and next(commit_counter) == commit_number
        )
        if committed or not should_fail:
            write_manifest(spark, path, text)
        if should_fail:
            raise OSError("simulated crash")

    monkeypatch.setattr(filesystem, "write_text", write_or_fail)


@pytest.mark.parametrize(
    ("name", "commit", "committed"),
    [
        *((name, 1, True) for name in STREAMED_TABLES),
        ("stream_trip_changes", 2, True),
        ("stream_timetable_uploads", 2, True),
        ("stream_vehicle_positions", 1, False),
    ],
)
def test_output_is_exactly_once_across_restarts_and_replays(
    spark, odd_folder, tmp_path, monkeypatch, name, commit, committed
):
    job = getattr(streams, name)
    output_dir = str(tmp_path / "output")
    batches = deliver_micro_batches(tmp_path / "input", STREAMED_TABLES[name], pieces=3)
    job(spark, next(batches), output_dir)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        inject_commit_failure(patch, output_dir, commit, committed=committed)
        job(spark, next(batches), output_dir)
    assert_matches_reference_sql(
        job(spark, next(batches), output_dir), odd_folder, name
    )


def test_running_stream_processes_new_files(spark, odd_folder, tmp_path):
    batches = deliver_micro_batches(tmp_path / "input", "stop_time_updates", pieces=3)
    updates_df = stream_table(
        spark, next(batches), "stop_time_updates", files_per_batch=1
    )
    history = feed.maintain_call_history(updates_df, str(tmp_path / "output"))
    query = history.start(processingTime="0 seconds")
    try:
        for _ in batches:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_reference_sql(
        history.catch_up(), odd_folder, "stream_stop_time_updates"
    )


def test_unreadable_uploads_are_quarantined_unchanged(spark, odd_folder, tmp_path):
    streams.stream_timetable_uploads(spark, odd_folder, str(tmp_path))
    readable_ids = run_reference_sql(odd_folder, "readable_files")[
        "file_id"
    ].to_pylist()
    expected = [
        row
        for row in read_rows(odd_folder, "timetable_files")
        if row["file_id"] not in readable_ids
    ]
    assert_same_rows(
        uploads.get_upload_quarantine_table(spark, str(tmp_path)).read(), expected
    )


def test_stop_frequency_stream_uses_no_state_store(spark, odd_folder, tmp_path):
    trips_df = get_active_trips(open_tables(spark, odd_folder), DEFAULT_DATE)
    frequencies = feed.maintain_stop_frequencies(
        stream_table(spark, odd_folder, "stop_times"), trips_df, str(tmp_path)
    )
    query = frequencies.start(availableNow=True)
    query.awaitTermination()
    assert query.recentProgress and not any(
        progress.stateOperators for progress in query.recentProgress
    )
    assert_matches_reference_sql(
        frequencies.read(), odd_folder, "stream_stop_frequency"
    )
