"""Reading a JSON array returns the same entries regardless of how it is split across tasks."""

import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id, substring_index

from tests.support import assert_same_rows
from tripweave.plans import drawing
from tripweave.sources.timetable_json import read_numbered_entries


def make_json_like_entries(count):
    """Generate entries whose trip IDs and stop names contain JSON delimiters and escape characters."""
    rng = random.Random(0)

    def random_name():
        tokens = ['"', "\\", "\\" * 300, "},{", "],[", ",", "é", "😀", "\n", "a"]
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    return [
        {
            "trip_id": random_name(),
            "stops": [
                {"stop": random_name(), "time": None} for _ in range(rng.randrange(4))
            ],
        }
        for _ in range(count)
    ]


@pytest.mark.parametrize("split_bytes", [7, 500, 1 << 20])
def test_entry_numbers_are_independent_of_split_size(spark, tmp_path, split_bytes):
    input_dir = tmp_path / "café 100%"
    input_dir.mkdir()
    entries_by_file = {
        "many": make_json_like_entries(60),
        "indented": make_json_like_entries(9),
        "one": make_json_like_entries(1),
        "none": [],
    }
    for name, entries in entries_by_file.items():
        text = json.dumps(
            entries,
            indent=2 if name == "indented" else None,
            ensure_ascii=name == "indented",
        )
        (input_dir / name).write_text(
            f"\N{BYTE ORDER MARK}\n\n{text}      \n", encoding="utf-8"
        )
    entries_df = read_numbered_entries(spark, str(input_dir), split_bytes).withColumn(
        "file", substring_index("file", "/", -1)
    )
    expected = [
        (name, entry_no, *entry.values())
        for name in entries_by_file
        for entry_no, entry in enumerate(entries_by_file[name], start=1)
    ]
    assert_same_rows(entries_df, expected)


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path):
    entries = [
        {"trip_id": str(entry_no), "stops": [{"stop": "Hub", "time": "25:00:00"}]}
        for entry_no in range(1, 3001)
    ]
    (tmp_path / "all.json").write_text(json.dumps(entries))
    events_df = drawing.load_timetable_files(spark, str(tmp_path), 4096)
    events = events_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[1:-1] for row in events],
        [(n, 1, str(n), "Hub", "25:00:00", 90000) for n in range(1, 3001)],
    )
    assert len({row.task for row in events}) == 4


@pytest.mark.parametrize(
    "damaged", ["[{},{},{},{", "[{},{},,{},{}]", "[{},{},{},]", "[{},{}],[{},{}]"]
)
def test_malformed_file_raises_on_read(spark, tmp_path, damaged):
    (tmp_path / "made-up.json").write_text(damaged)
    with pytest.raises(Exception, match="made-up.json is not a well-formed array"):
        read_numbered_entries(spark, str(tmp_path), split_bytes=1).collect()
