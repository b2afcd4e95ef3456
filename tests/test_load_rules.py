"""Rules of the loads that only show in odd lines, and the generic loader's landing table."""

import datetime as dt

from fleetlake import jobs, schemas
from fleetlake.operators import telemetry as tel
from fleetlake.sources import feeds, landing, repair, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import tables
from lines import VEHICLE_HEADER, lines_df

SALES_HEADER = ",".join(schemas.SALES_TYPES)
SALE = "T1,VH1,2025-06-03 10:00:00,Shell,12.5,77.2,40.125,4000.00,1200"


def test_a_document_may_repeat_a_key(spark, scratch):
    store = TableStore(spark, scratch)
    line = '{"vehicle_id":"VH1","rpm":1,"rpm":2}'
    lines = lines_df(spark, {"telemetry/2025/06/01/telemetry_batch_000_000001.json": [line]})
    landed = landing.land(store, lines, stage.TELEMETRY_TARGET, batch="b", load_id=1)
    assert [r["data"] for r in landed.collect()] == [line]
    assert tel.backfill(landed).first()["rpm"] == 2


def test_a_stray_carriage_return_is_no_boolean_date_or_number(spark):
    files = {"sales/pos_fuel_20250603_000.csv": [SALES_HEADER, f"{SALE},true\r", f"{SALE},true\r\r"]}
    kinds = feeds.classify_csv_lines(lines_df(spark, files), feeds.SALES_FEED).orderBy("line_no").collect()
    assert [r["kind"] for r in kinds] == ["header", "accepted", "rejected"]
    feed = feeds.feed_from_ddl("t", ".*[.]csv", "a date, b bigint")
    lines = lines_df(spark, {"x.csv": ["a,b", "2025-06-01,5\r\r", "2025-06-01,5"]})
    assert [r["kind"] for r in feeds.classify_csv_lines(lines, feed).orderBy("line_no").collect()] == ["header", "rejected", "accepted"]


def test_any_feed_lands_in_a_table_of_its_own(spark, scratch):
    store = TableStore(spark, scratch)
    feed = feeds.feed_from_ddl("tolls", "tolls/.*[.]csv", "gate string, paid decimal(8,2)")
    lines = lines_df(spark, {"tolls/a.csv": ["gate,paid", "G1,12.345", "G2,free"], "other/a.csv": ["gate,paid", "G3,1"]})
    for _ in range(2):
        landed = landing.land(store, lines, "tolls", batch="one", load_id=1, load_ts=dt.datetime(2025, 7, 1), feed=feed)
        assert [(r["gate"], float(r["paid"]), r["load_ts"]) for r in landed.collect()] == [("G1", 12.35, dt.datetime(2025, 7, 1))]
    assert store.batches("tolls") == ["one"]
    assert [(r["target"], r["line_no"]) for r in landing.latest_rejects(store).collect()] == [("tolls", 3)]


def test_a_repaired_line_is_as_old_as_its_file(spark, scratch):
    store = TableStore(spark, scratch)
    row = lambda depot, date: f"VH1,VIN,KA01,Make,Model,2020,{depot},active,1000,diesel,{date}"
    lines = lines_df(spark, {"fleet/vehicles_master_20250501_000.csv": [VEHICLE_HEADER, row("Old", "01/05/2025")],
                             "fleet/vehicles_master_20250601_000.csv": [VEHICLE_HEADER, row("New", "2025-06-01")]})
    landing.land(store, lines, stage.VEHICLES_TARGET, batch="b", load_id=1)
    assert repair.repair_rejects(store).where("repaired").count() == 1
    rows = landing.read_landing(store, stage.VEHICLES_TARGET)
    assert rows.count() == 2
    tables.upsert_vehicles(store, rows.withColumnRenamed("load_ts", "arrived_ts"))
    assert tables.read_vehicles(store).first()["depot"] == "New"


def test_callers_choose_pattern_and_columns(spark, data_root):
    sales = jobs.load_pos_transactions(spark, f"{data_root}/sf0.001", columns=", ".join(f"c{i} string" for i in range(10)))
    every = jobs.load_pos_transactions(spark, f"{data_root}/sf0.001")
    assert sales.columns[2:-1] == [f"c{i}" for i in range(10)] and sales.count() > every.count() > 0
