"""Tests for the on-disk output of jobs that write data, and their behaviour on rerun."""

import datetime
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, inline, raise_error

from tests.brute_force import query_records
from tests.odd_tables import generate_edge_case_tables
from tests.plan_checks import get_physical_plan
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_rows,
    run_reference_sql,
    write_tables,
)
from tripweave.operators.losses import build_timetables_with_metrics
from tripweave.operators.timetables import (
    ENTRY_KEYS,
    ROUTE_ENTRY_KEYS,
    get_expected_timetables,
)
from tripweave.plans import drawing, extraction, quality
from tripweave.plans.steps import (
    DEFAULT_DATE,
    extracted_entries,
    select_timetable_trips_for_date,
)
from tripweave.scaling.scratch import materialize
from tripweave.schemas import (
    FEED_COLUMNS,
    ROUTE_ENTRIES_SCHEMA,
    STOPS_TYPE,
    TIMETABLE_KEYS,
)
from tripweave.sources import timetable_json
from tripweave.sources.dated_table import DatedTable
from tripweave.sources.feed_csv import read_feed_table, write_feed_table
from tripweave.sources.keyed_table import KeyedTable
from tripweave.sources.tables import open_tables
from tripweave.sources.versions import get_current_version, iter_published_versions


@pytest.mark.parametrize("setup_name", ["shared", "odd"])
def test_csv_extraction_overwrites_previous_output(spark, folder, tmp_path):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "output")
    for name in FEED_COLUMNS:
        write_feed_table(getattr(open_tables(spark, folder), name), feed_dir, name)
    extraction.extract_timetables(
        spark, feed_dir, output_dir, "20161203", areas_dir=folder
    )
    counts_df = extraction.extract_timetables(
        spark, feed_dir, output_dir, areas_dir=folder
    )

    stop_counts = {
        (row["area_id"], "bus", row["route_id"]): []
        for row in read_rows(folder, "area_routes")
    }
    stop_counts |= {
        (row["area_id"], "rail", "station"): [] for row in read_rows(folder, "areas")
    }
    for entry in query_records(folder, "extracted_entries"):
        stop_counts[entry.area_id, entry.network, entry.selection].append(
            len(entry.stops)
        )
    assert_same_rows(
        counts_df,
        [
            (*timetable_key, len(counts), sum(counts))
            for timetable_key, counts in stop_counts.items()
        ],
    )
    losses = run_reference_sql(folder, "extraction_losses").to_pandas()
    expected_totals = {
        name: losses[name].sum()
        for name in ("entries", "calls", "unaliased", "untimed")
    }
    assert (
        get_current_version(spark, output_dir).manifest["totals"].items()
        > expected_totals.items()
    )


@pytest.mark.parametrize("setup_name", ["odd-as-if-large", "empty"])
def test_entries_and_loss_metrics_share_a_single_scan(setups, setup_name, folder):
    tables = open_tables(*setups[setup_name])
    observation = Observation()
    selected_trips = select_timetable_trips_for_date(tables, tables, DEFAULT_DATE)
    entries_df = build_timetables_with_metrics(
        selected_trips, tables.stop_times, tables.stop_aliases, observation
    )
    assert (
        len(
            re.findall(
                r"FileScan parquet \S*departure_time", get_physical_plan(entries_df)
            )
        )
        == 1
    )
    assert_matches_reference_sql(
        materialize(entries_df).select(*ENTRY_KEYS, "stops"),
        folder,
        "extracted_entries",
    )
    assert observation.get["unaliased"] == sum(
        run_reference_sql(folder, "extraction_losses")["unaliased"].to_pylist()
    )


def test_large_timetable_is_split_across_array_files(spark, odd_folder, tmp_path):
    tables = open_tables(spark, odd_folder)
    expected_df = get_expected_timetables(tables.areas, tables.area_routes)
    timetable_json.write_timetable_arrays(
        extracted_entries(tables, tables, DEFAULT_DATE), expected_df, str(tmp_path), 5
    )

    files = list(
        Path(get_current_version(spark, str(tmp_path)).folder).glob(
            "area_id=*/timetable=*/*"
        )
    )
    arrays = [json.loads(file.read_text(encoding="utf-8")) for file in files]
    assert (
        [] in arrays
        and len(files) > len({file.parent for file in files}) == expected_df.count()
    )
    assert all(
        stop.keys() == {"stop", "time"}
        for array in arrays
        for entry in array
        for stop in entry["stops"]
    )
    entries_df = timetable_json.read_timetable_arrays(spark, str(tmp_path)).select(
        *TIMETABLE_KEYS, inline("entries")
    )
    assert_matches_reference_sql(entries_df, odd_folder, "extracted_entries")


def test_array_files_are_resolved_via_catalog_for_special_character_ids(
    spark, tmp_path
):
    route_ids = ["r", "", "../r", "a b", "a+b", "%2A", "*", "é=1"]
    rows = [
        (1, "bus", route_id, f"trip {route_id}", [("Hub", "08:00:00")])
        for route_id in route_ids
    ]
    schema = f"area_id long, network string, selection string, trip_id string, stops {STOPS_TYPE}"
    entries_df = materialize(spark.createDataFrame(rows, schema))
    timetable_json.write_timetable_arrays(
        entries_df, entries_df.select(*TIMETABLE_KEYS), str(tmp_path)
    )
    version_dir = Path(get_current_version(spark, str(tmp_path)).folder)
    # Simulate the partial file a task attempt leaves behind when its executor is lost mid-write.
    (version_dir / "area_id=1/timetable=bus-r/.lost.part").write_text('[{"trip_id":')

    arrays_df = timetable_json.read_timetable_arrays(spark, str(tmp_path))
    assert_same_rows(arrays_df.select(*TIMETABLE_KEYS, inline("entries")), rows)
    assert_same_rows(
        spark.read.json(str(version_dir)).select("trip_id"), [row[3:4] for row in rows]
    )

    (version_dir / "area_id=1/timetable=bus-r/part-0.json").unlink()
    filtered_df = timetable_json.read_timetable_arrays(
        spark, str(tmp_path), area_id=1, selection="*"
    )
    assert_same_rows(filtered_df.select("entries.trip_id"), [(["trip *"],)])
    with pytest.raises(Exception, match="part-0.json"):
        arrays_df.collect()


def test_single_timetable_read_uses_partition_pruning(spark, odd_folder, tmp_path):
    all_rows = extraction.route_timetable(spark, odd_folder, str(tmp_path)).collect()
    area_id, route_id = all_rows[0][:2]
    filtered_df = timetable_json.read_timetable_lines(
        spark, str(tmp_path), area_id=area_id, route_id=route_id
    )
    assert_same_rows(
        filtered_df, [row for row in all_rows if row[:2] == (area_id, route_id)]
    )
    assert (
        "PartitionFilters: []"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_json_lines_are_compact_complete_and_partitioned_by_network(
    spark, odd_folder, tmp_path
):
    columns = drawing.timetable_json_lines(spark, odd_folder, str(tmp_path)).columns
    for network in ("bus", "rail"):
        files = Path(get_current_version(spark, str(tmp_path)).folder).glob(
            f"folder={network}/part-*"
        )
        lines = [
            line
            for file in files
            for line in file.read_text(encoding="utf-8").splitlines()
        ]
        assert lines
        for line in lines:
            entry = json.loads(line)
            assert list(entry) == columns and entry["network"] == network
            assert line == json.dumps(entry, separators=(",", ":"), ensure_ascii=False)


def test_area_feed_extract_preserves_source_rows(spark, odd_folder, tmp_path):
    extracted_keys = {
        row[:2]
        for row in extraction.area_feed_extract(
            spark, odd_folder, str(tmp_path)
        ).collect()
    }
    for name, columns in FEED_COLUMNS.items():
        written_df = read_feed_table(
            spark, get_current_version(spark, str(tmp_path)).folder, name
        )
        assert_same_rows(
            written_df,
            [
                row
                for row in read_rows(odd_folder, name)
                if (name, row[columns[0]]) in extracted_keys
            ],
        )


def test_backfill_resumes_and_rewrites_single_dates(
    spark, odd_folder, tmp_path, monkeypatch
):
    def get_committed_dates():
        return [
            day
            for version in iter_published_versions(spark, str(tmp_path))
            for day in version.manifest["dates"]
        ]

    original_write = DatedTable.write

    def fail_during_second_commit(table, rows, dates):
        failing_df = rows.withColumn(
            "type", raise_error("simulated crash").cast("string")
        )
        original_write(
            table,
            (
                failing_df
                if table.path == str(tmp_path) and get_committed_dates()
                else rows
            ),
            dates,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(DatedTable, "write", fail_during_second_commit)
        extraction.backfill_route_timetables(
            spark, odd_folder, str(tmp_path), dates_per_commit=5
        )
    assert len(get_committed_dates()) == 5

    resumed_df = extraction.backfill_route_timetables(spark, odd_folder, str(tmp_path))
    assert_matches_reference_sql(resumed_df, odd_folder, "backfill_route_timetables")
    committed_dates = get_committed_dates()
    assert len(committed_dates) == len(set(committed_dates))

    rewritten_df = extraction.backfill_route_timetables(
        spark, odd_folder, str(tmp_path), rewrite_date=DEFAULT_DATE
    )
    assert get_committed_dates() == ["2016-12-01", *committed_dates]
    assert_matches_reference_sql(rewritten_df, odd_folder, "backfill_route_timetables")
    stored_df = DatedTable(
        spark, str(tmp_path), f"{ROUTE_ENTRIES_SCHEMA}, service_date date"
    ).read()
    single_date_df = stored_df.where(
        col("service_date") == datetime.date(2016, 12, 1)
    ).drop("service_date")
    assert_matches_reference_sql(single_date_df, odd_folder, "route_timetable")


def test_update_merge_is_order_independent_and_idempotent(spark, odd_folder, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    store_dir = str(tmp_path / "store")
    for batch in (0, 1):
        updates = tables["stop_time_updates"][batch::2]
        batch_dir = write_tables(
            tmp_path / str(batch), {**tables, "stop_time_updates": updates}
        )
        merged_df = extraction.apply_stop_time_updates(spark, batch_dir, store_dir)
    assert_matches_reference_sql(merged_df, odd_folder, "apply_stop_time_updates")
    replayed_df = extraction.apply_stop_time_updates(spark, odd_folder, store_dir)
    assert_matches_reference_sql(replayed_df, odd_folder, "apply_stop_time_updates")


def test_incremental_refresh_matches_full_extraction(spark, odd_folder, tmp_path):
    changes_df = extraction.refresh_route_timetables(spark, odd_folder, str(tmp_path))
    assert {row.change for row in changes_df.collect()} == {
        "added",
        "removed",
        "changed",
    }
    assert extraction.refresh_route_timetables(
        spark, odd_folder, str(tmp_path)
    ).isEmpty()
    store = KeyedTable(
        spark, f"{tmp_path}/{DEFAULT_DATE}", ROUTE_ENTRIES_SCHEMA, ROUTE_ENTRY_KEYS
    )
    assert_matches_reference_sql(store.read(), odd_folder, "corrected_route_timetable")


def test_ingestion_quarantines_invalid_rows_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    for _ in range(2):
        quality.ingest_stop_times(spark, odd_folder, str(tmp_path))
    version_dir = get_current_version(spark, str(tmp_path)).folder
    accepted = spark.read.parquet(f"{version_dir}/outcome=accepted").collect()
    quarantined = spark.read.parquet(f"{version_dir}/outcome=quarantine").collect()
    assert {row.status for row in accepted} == {"ok"}
    assert len({(row.trip_id, row.seq) for row in accepted}) == len(accepted)
    assert len({row.status for row in quarantined} - {"ok"}) == 6
    assert sum(row.copies for row in accepted + quarantined) == len(
        read_rows(odd_folder, "stop_times")
    )
