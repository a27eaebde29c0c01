"""Tests for readers, versioned outputs and the shared scratch directory."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.support import assert_same_rows, create_session_with_conf
from tripweave import filesystem
from tripweave.operators.published import parse_bodies
from tripweave.scaling.scratch import (
    LoopState,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from tripweave.sources.appended_table import AppendedTable
from tripweave.sources.keyed_table import KeyedTable
from tripweave.sources.tables import open_tables, read_feed
from tripweave.sources.timetable_json import read_timetable
from tripweave.sources.versions import (
    GRACE_PERIOD_SETTING,
    get_current_version,
    publish,
    iter_published_versions,
)


@pytest.mark.parametrize("headsign", ['A, "B"', "two\nlines"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("mark", ["", "\N{BYTE ORDER MARK}"])
def test_csv_columns_are_resolved_by_name_and_read_as_strings(
    spark, tmp_path, mark, line_end, headsign
):
    escaped = headsign.replace('"', '""')
    lines = [
        '"service_id",extra,trip_headsign,trip_id,route_id',
        f'007,x,"{escaped}", 1,r',
        "",
        '"",y,,02,',
        "",
    ]
    (tmp_path / "trips.txt").write_bytes((mark + line_end.join(lines)).encode())
    trips_df = read_feed(spark, str(tmp_path)).trips
    assert_same_rows(
        trips_df.select(
            "trip_id", "route_id", "service_id", "trip_headsign", "block_id"
        ),
        [(" 1", "r", "007", headsign, None), ("02", None, "", None, None)],
    )


def test_missing_required_column_is_named_in_error(spark, tmp_path):
    (tmp_path / "calendar_dates.txt").write_text("service_id,day\n1,20161201\n")
    with pytest.raises(ValueError, match="no column date"):
        read_feed(spark, str(tmp_path)).calendar_dates.count()


def test_single_line_csv_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "stops.txt").write_text(
        "stop_id,stop_name\n" + '1,"Mill, West"\n' * 5000
    )
    stops_df = read_feed(
        create_session_with_conf(spark, {"spark.sql.files.maxPartitionBytes": "10k"}),
        str(tmp_path),
    ).stops
    assert (
        stops_df.count() == 5000
        and stops_df.groupBy(spark_partition_id()).count().count() > 5
    )


def test_parse_bodies_rejects_json_injection(spark):
    # Synthetic payloads that try to escape the JSON envelope wrapped around each body for parsing.
    entries_json = '[{"trip_id":"a"}]'
    suffixes = [
        "",
        '],"x":[[1]',
        '],"closed":true} junk',
        f",{entries_json}]}}",
        f'],"arrays":[{entries_json},{entries_json}',
        ",[]",
    ]
    files_df = spark.createDataFrame(
        list(enumerate(entries_json + suffix for suffix in suffixes)),
        "file_id long, body string",
    )
    assert_same_rows(
        parse_bodies(files_df).where("entries IS NOT NULL"), [(0, [("a", None)])]
    )


def test_missing_table_is_named_in_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table stop_times"):
        open_tables(spark, str(tmp_path)).stop_times.count()


def test_read_timetable_accepts_compact_and_indented_json(spark, tmp_path):
    for name, indent in (("a", None), ("b", 2)):
        entries = [{"trip_id": name, "stops": [{"stop": "Café", "time": "25:00:00"}]}]
        (tmp_path / f"{name}.json").write_text(json.dumps(entries, indent=indent))
    (tmp_path / "empty.json").write_text("[]")
    assert_same_rows(
        read_timetable(spark, str(tmp_path)),
        [(name, [("Café", "25:00:00")]) for name in "ab"],
    )


def test_failed_write_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with publish(spark, str(tmp_path), run=1) as version:
        spark.range(3).write.parquet(version.folder)
    with pytest.raises(OSError), publish(spark, str(tmp_path), run=2) as version:
        spark.range(5).write.parquet(version.folder)
        raise OSError("simulated crash")
    assert (
        spark.read.parquet(get_current_version(spark, str(tmp_path)).folder).count()
        == 3
    )

    with publish(spark, str(tmp_path), run=3) as version:
        spark.range(7).write.parquet(version.folder)
    assert [
        version.manifest["run"]
        for version in iter_published_versions(spark, str(tmp_path))
    ] == [3, 1]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_keyed_table_replaces_all_rows_of_a_key_and_compacts(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], merges_per_snapshot=3
    )

    def make_df(*rows):
        return spark.createDataFrame(list(rows), table.schema)

    assert not table.exists() and table.read().isEmpty()
    table.replace(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)))
    table.merge(make_df(("a", 6), (None, 7)), cleared=make_df(("a", 0), ("b", 0)))
    assert_same_rows(table.read(), [("a", 6), (None, 7), ("c", 5)])
    table.merge(make_df(("b", 8), ("b", 8)), cleared=make_df((None, 0)))
    assert_same_rows(table.read(), [("a", 6), ("b", 8), ("b", 8), ("c", 5)])
    table.merge(make_df())
    table.merge(make_df(("b", 8), ("b", 8)))
    assert all(
        len(bucket["merges"]) < 3
        for bucket in get_current_version(spark, str(tmp_path)).manifest["buckets"]
    )
    assert len(table.read_near(make_df(("b", 0))).inputFiles()) == 1
    assert_same_rows(table.read(), [("a", 6), ("b", 8), ("b", 8), ("c", 5)])


def test_small_merge_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value long", ["id"], merges_per_snapshot=16
    )
    table.replace(spark.range(1000).withColumn("value", lit(0)))
    initial_files = set(table.read().inputFiles())
    for value in range(1, 51):
        update_df = spark.range(7, 8).withColumn("value", lit(value))
        table.merge(update_df)
    assert (
        len(initial_files) == 4
        and len(initial_files & set(table.read().inputFiles())) == 3
    )
    assert len(table.read_near(update_df).inputFiles()) == 1 + 50 % 16
    assert_same_rows(table.read().agg(count("*"), F.sum("value")), [(1000, 50)])


def test_appended_table_compacts_parts(spark, tmp_path):
    table = AppendedTable(spark, str(tmp_path), "id long", parts_per_level=3)
    for batch_id in [*range(10), 9]:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2
    assert_same_rows(table.read(), [(batch_id,) for batch_id in range(10)])


def test_long_running_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "v0000000001").mkdir()
    session = create_session_with_conf(spark, {})
    table = KeyedTable(session, str(tmp_path), "id long", ["id"], merges_per_snapshot=2)
    table.merge(session.range(9))
    old_version_df = table.read()
    table.merge(session.range(9))
    assert old_version_df.count() == 9

    session.conf.set(GRACE_PERIOD_SETTING, "0")
    for _ in range(4):
        table.merge(session.range(20))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == [
        "v0000000001",
        "v0000000010",
    ]
    assert table.read().count() == 20


def test_loop_state_keeps_only_latest_table(spark):
    state = LoopState()
    first_df = state.store(spark.range(3))
    first_file = first_df.inputFiles()[0]
    assert state.store(first_df.union(first_df)).count() == 6
    assert not filesystem.exists(spark, first_file)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_dirs(spark):
    before_dir = create_scratch_dir(spark)
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark)
    after_dir = create_scratch_dir(spark)
    assert [
        filesystem.exists(spark, folder)
        for folder in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_checkpoint_dir_is_required_on_a_cluster():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_shared_dir(make_fake_session("local[8]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn"))


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(OSError):
        filesystem.make_temporary_folder(spark, str(tmp_path))
