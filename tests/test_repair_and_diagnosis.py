"""Repair of rejected lines and diagnosis of breakdowns, on made-up rows."""

import datetime as dt

from fleetlake.operators import  trips
from fleetlake.sources import landing, repair, stage
from fleetlake.storage import TableStore
from lines import MAINT_HEADER, lines_df


def test_repaired_lines_land_once_and_the_others_stay_in_quarantine(spark, scratch):
    lines = lines_df(spark, {"maintenance_log_1.csv": [
        MAINT_HEADER,
        "W1,V1,05/06/2025,Oil,T1,N/A,\"12,345\",2.5,\"n/a, 1,000\"",  # all three repairs; text stays
        "W2,V1,31/02/2025,Oil,T1,1,1,1,x",                            # no such day
        "W3,V1,2025-06-05,Oil,T1,1,\"1,23\",1,x",                     # not groups of three
        "W4,V1,05/06/2025,Oil",                                       # too few fields
        "W5,V1,2025-06-05,Oil,T1,1,1,1,x"]})
    store = TableStore(spark, scratch)
    landing.land(store, lines, stage.MAINTENANCE_TARGET, batch="a", load_id=1)
    now = dt.datetime(2025, 7, 1)
    for _ in range(2):
        got = {r["line_no"]: r["fields"] for r in repair.repair_rejects(store, now).collect()}
        assert got == {2: ["W1", "V1", "2025-06-05", "Oil", "T1", None, "12345", "2.5", "n/a, 1,000"],
                       3: None, 4: None, 5: None}
        landed = landing.read_landing(store, stage.MAINTENANCE_TARGET).orderBy("line_no").collect()
        assert [r["work_order_id"] for r in landed] == ["W1", "W5"]
        assert landed[0]["service_date"] == dt.date(2025, 6, 5) and landed[0]["parts_cost_inr"] == 12345


def test_trip_distance_spans_hours_and_skips_missing_places(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-06-01 {text}")
    wide = spark.createDataFrame([
        ("f", 1, "A", at("10:50"), 0.0, 0.0, 40.0, True), ("f", 2, "A", at("11:00"), None, 0.0, None, None),
        ("f", 3, "A", at("11:10"), 0.0, 1.0, 60.0, False), ("f", 4, "A", at("11:10"), 50.0, 50.0, 70.0, True),
        ("f", 5, "A", at("11:26"), 9.0, 9.0, None, True)],
        "file_path string, line_no bigint, vehicle_id string, event_ts timestamp_ntz, gps_lat double, gps_lon double, "
        "speed_kmph double, harsh_braking boolean")
    first, second = trips.vehicle_trips(wide).orderBy("trip_start").collect()
    assert (first["trip_end"], first["readings"], first["max_speed_kmph"], first["harsh_braking_events"]) == (
        at("11:10"), 4, 70.0, 2)
    assert abs(first["distance_km"] - 111.19) < 0.01  # one degree along the equator
    assert (second["trip_start"], second["readings"], second["distance_km"]) == (at("11:26"), 1, 0.0)
