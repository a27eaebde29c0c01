"""Check that drawings are built from published timetables without shuffling their entries."""

from tests.small_feeds import make_aliases, make_area, make_feed
from tests.support import assert_matches_reference_sql, write_tables
from tests.volume import run_with_shuffle_count
from tripweave.operators.frames import build_site_drawings
from tripweave.plans.steps import DEFAULT_DATE, publish_timetables_for_date
from tripweave.sources.tables import open_tables
from tripweave.sources.timetable_site import read_site

# Synthetic trips, some with decreasing, repeated or deliberately malformed times.
TRIP_SPECS = (
    "Hub 08:00, Mill 08:10, Centre 08:35",
    "Centre 08:05, Mill 08:45, Hub 08:15, Mill 08:25, Centre 09:05",
    "Hub 08:05, Mill 08:10, Mill 08:10, Shed 08:25, Centre 08:40",
    "Hub xx:xx, Mill 04:35, Centre 05:15",
    "Hub 09:00, Centre 08:00",
    "Hub xx:xx, Centre xx:xx",
    "South 25:25, Hub 25:35, North 26:05",
)


def test_site_drawings_shuffle_files_but_not_entries(spark, tmp_path):
    trips = {f"bus-{index}": spec for index, spec in enumerate(TRIP_SPECS * 20)}
    config_tables = {
        "areas": [make_area()],
        "area_routes": [{"area_id": 1, "route_id": "bus", "type": "1"}],
        "stop_aliases": make_aliases(
            bus=["Hub", "Mill", "Shed", "Centre"], rail=["North", "Hub", "South"]
        ),
    }
    tables_dir = write_tables(tmp_path / "tables", make_feed(trips) | config_tables)
    site_dir = str(tmp_path / "site")
    tables = open_tables(spark, tables_dir)
    publish_timetables_for_date(tables, site_dir, DEFAULT_DATE)
    drawings, shuffled_rows = run_with_shuffle_count(
        lambda: build_site_drawings(read_site(spark, site_dir), tables.areas)
    )
    assert_matches_reference_sql(drawings, tables_dir, "draw_published_timetables")
    assert drawings.num_rows == 2 * len(trips) and shuffled_rows < 10
