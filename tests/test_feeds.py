"""Landing rules of the CSV and JSON feeds on hand-made lines."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlake.sources import feeds, loads
from lines import MAINT_HEADER, VEHICLE_HEADER, lines_df

V = "fleet/vehicles_master_20250601_000_01.csv"
M = "fleet/maintenance_log_2025_06_04_000_01.csv"


def _by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_vehicle_lines_parse_quoting_crlf_and_nulls(spark):
    lines = lines_df(spark, {V: [
        VEHICLE_HEADER + "\r",
        'VH1,VIN1,REG1,Tessaro,"Trek ""LX""",2019,D1,IDLE,100,DIESEL,2025-06-01\r',
        'VH2,VIN2,,Meridan,"Cargo, XL",20244,D2,ACTIVE,-1,CNG,\r',
        "   ",
        "VH3,VIN3,REG3,Korvat,4018,20l1,D1,ACTIVE,5,DIESEL,2025-06-01",
        "VH4,VIN4,REG4,Korvat,4018,2020,D1,ACTIVE,5,DIESEL,01/06/2025",
        'VH5,VIN5,REG5,Korvat,4018,2020,D1,ACTIVE,"12,345",DIESEL,2025-06-01',
        "VH6,VIN6,REG6,Korvat,4018,2020,D1,ACTIVE,5",
        ",VIN7,REG7,Korvat,4018,2020,D1,ACTIVE,5,DIESEL,2025-02-30",
    ]})
    c = _by_line(loads.classify_vehicles(lines))
    assert c[1]["kind"] == "header" and c[4]["kind"] == "blank"
    assert c[2]["kind"] == "accepted" and c[2]["model"] == 'Trek "LX"'
    assert c[2]["last_updated"] == dt.date(2025, 6, 1)
    assert c[3]["kind"] == "accepted" and c[3]["model"] == "Cargo, XL"
    assert c[3]["registration_no"] is None and c[3]["last_updated"] is None
    assert c[3]["year"] == 20244 and c[3]["odometer_km"] == -1
    for n in (5, 6, 7, 8, 9):
        assert c[n]["kind"] == "rejected", n
        assert c[n]["error"]
    assert c[9]["vehicle_id"] is None
    rejects = loads.load_rejects(lines, lines.limit(0)).collect()
    assert {r["line_no"] for r in rejects} == {5, 6, 7, 8, 9}
    assert all(not r["record"].endswith("\r") for r in rejects)


def test_maintenance_accepts_both_date_orders(spark):
    lines = lines_df(spark, {M: [
        MAINT_HEADER,
        "WO1,VH1,04-03-2025,Oil Change,T1,1.5,1200,2.0,",
        "WO2,VH1,2025-03-05,Oil Change,T1,1.5,1200,2.0,note",
        "WO3,VH1,30-02-2025,Oil Change,T1,1.5,1200,2.0,",
        "WO4,VH1,03/06/2025,Oil Change,T1,1.5,1200,2.0,",
        "WO5,VH1,,Oil Change,T1,n/a,1200,2.0,",
        "WO6,VH1,,Oil Change,T1,,,,",
        'WO7,VH1,05-03-2025,Brake Service,T2,2.0,-15,3.5,"long text, with ""quotes"""',
    ]})
    c = _by_line(loads.classify_maintenance(lines))
    assert c[2]["service_date"] == dt.date(2025, 3, 4)
    assert c[3]["service_date"] == dt.date(2025, 3, 5)
    assert [c[n]["kind"] for n in (4, 5, 6)] == ["rejected"] * 3
    assert c[7]["kind"] == "accepted" and c[7]["labour_hours"] is None
    assert c[8]["parts_cost_inr"] == Decimal(-15)
    assert c[8]["notes"] == 'long text, with "quotes"'


def test_json_lines_accept_whole_values_only(spark):
    path = "telemetry/2025/06/01/telemetry_batch_000_000001.json"
    lines = lines_df(spark, {path: [
        '{"vehicle_id":"VH1"}', "", "  \t", '{"vehicle_id":"VH1"', '[{"a":1},{"a":2}]',
        '{"a":1} trailing', "null", '{"a":1}\r',
    ]})
    c = _by_line(loads.classify_telemetry(lines))
    assert [c[i]["kind"] for i in range(1, 9)] == [
        "accepted", "blank", "blank", "rejected", "accepted", "rejected", "accepted", "accepted"]
    assert c[8]["data"] == '{"a":1}\r'


def test_patterns_match_whole_relative_path(spark):
    lines = lines_df(spark, {
        "fleet/README_vehicles_master_000.txt": ["text"],
        "fleet/vehicles_master_20250601_000_01.csv.tmp": [VEHICLE_HEADER],
        "telemetry/2025/06/01/telemetry_batch_000_000029.json.tmp": ["{}"],
        "telemetry/_manifest_000.csv": ["file,lines"],
    })
    summary = loads.file_load_summary(lines, lines).collect()
    assert summary == []


def test_accepted_plus_rejected_reconcile_with_files(spark, data_root):
    from fleetlake import jobs
    folder = f"{data_root}/sf0.001"
    s = jobs.file_load_summary(spark, folder)
    assert s.where(F.col("accepted") + F.col("rejected") != F.col("data_lines")).count() == 0
    st = jobs.stage_lines(spark, folder)
    tl = jobs.telemetry_lines(spark, folder)
    classified = loads.all_classified(st, tl)
    per_file = classified.groupBy("file_path").count()
    lines = st.unionByName(tl).groupBy(F.col("path").alias("file_path")).count()
    assert per_file.exceptAll(lines.join(per_file.select("file_path"), "file_path")).count() == 0


def test_generic_loader_types_caller_columns(spark):
    lines = lines_df(spark, {"pos/pos_2025.csv": [
        "txn,amount,day", "T1,12.5,2025-01-02", "T2,x,2025-01-02"]})
    out = loads.load_table(lines, "pos", ".*pos.*[.]csv", "txn string, amount double, day date",
                           "2025-01-03 00:00:00").collect()
    assert len(out) == 1 and out[0]["amount"] == 12.5
    assert out[0]["load_ts"] == dt.datetime(2025, 1, 3)
    assert feeds.feed_from_ddl("t", "p", "a int, b number").columns == (
        ("a", "bigint"), ("b", "decimal(38,0)"))


def test_generic_loader_types_sales_columns(spark):
    lines = lines_df(spark, {"pos/pos_2025.csv": [
        "txn,price,paid,at", "T1,12.345,true,2025-01-02 10:30:00", "T2,,no,2025-01-02T10:30",
        "T3,1.5,maybe,2025-01-02", "T4,123456789.5,true,2025-01-02", "T5,1.5,true,2025-13-02"]})
    out = loads.load_table(lines, "pos", ".*pos.*[.]csv",
                           "txn string, price decimal(10, 2), paid boolean, at timestamp",
                           "2025-01-03 00:00:00").orderBy("txn").collect()
    half_past = dt.datetime(2025, 1, 2, 10, 30)
    assert [(r["txn"], r["price"], r["paid"], r["at"]) for r in out] == [
        ("T1", Decimal("12.35"), True, half_past), ("T2", None, False, half_past)]
    with pytest.raises(ValueError):
        feeds.feed_from_ddl("t", "p", "a map<string,string>")
