"""Typing of telemetry documents and the daily fact on hand-made documents."""

import datetime as dt

from fleetlake.operators import telemetry as tel
from lines import reading

# Made-up device documents, including the habits the typing must tolerate.
DOCS = [
    '{"vehicle_id":"VH1","event_ts":"2025-06-01T10:00:00.123Z","speed_kmph":"61.5",'
    '"engine_temp_c":"n/a","rpm":1102.5,"fuel_pct":15,"coolant_ok":"true","harsh_braking":true,'
    '"gps":{"lat":12.5},"dtc_codes":["P0217","P0217"]}',
    '{"vehicle_id":"VH1 ","timestamp":"2025-06-01 11:00:00+05:30","rpm":"-2.5","fuel_pct":null}',
    '{"vehicle_id":7,"event_ts":1748597474,"timestamp":"2025-06-02T00:00:01"}',
    '{"event_ts":"2025-06-01","timestamp":"bad","coolant_ok":false,"dtc_codes":[]}',
    '[{"vehicle_id":"VH1"}]',
    '{"Vehicle_ID":"VH9","event_ts":"2025-06-01T10:00:00","timestamp":"2025-06-03T00:00:00"}',
]


def _wide(spark):
    raw = spark.createDataFrame([("f.json", i + 1, d) for i, d in enumerate(DOCS)],
                                "file_path string, line_no bigint, data string")
    return {r["line_no"]: r for r in tel.flatten(raw).collect()}


def test_fields_are_typed_by_the_rules(spark):
    w = _wide(spark)
    assert w[1]["vehicle_id"] == "VH1"
    assert w[1]["event_ts"] == dt.datetime(2025, 6, 1, 10, 0, 0, 123000)
    assert w[1]["speed_kmph"] == 61.5 and w[1]["engine_temp_c"] is None
    assert w[1]["rpm"] == 1103 and w[1]["fuel_pct"] == 15.0
    assert w[1]["coolant_ok"] is None and w[1]["harsh_braking"] is True
    assert w[1]["gps_lat"] == 12.5 and w[1]["gps_lon"] is None
    assert w[1]["dtc_codes"] == ["P0217", "P0217"]
    assert w[2]["vehicle_id"] == "VH1 "
    assert w[2]["event_ts"] == dt.datetime(2025, 6, 1, 11, 0, 0)
    assert w[2]["rpm"] == -3 and w[2]["fuel_pct"] is None
    assert w[3]["vehicle_id"] is None
    assert w[3]["event_ts"] == dt.datetime(2025, 6, 2, 0, 0, 1)
    assert w[4]["event_ts"] is None and w[4]["coolant_ok"] is False and w[4]["dtc_codes"] == []
    assert all(v is None for v in w[5].asDict().values() if not isinstance(v, (str, int)))
    assert w[5]["vehicle_id"] is None
    assert w[6]["vehicle_id"] is None
    assert w[6]["event_ts"] == dt.datetime(2025, 6, 1, 10, 0, 0)


def test_daily_fact_thresholds_and_nulls(spark):
    docs = [reading("VH1", "2025-06-01T08:00:00", temp=105.0, fuel=15.0, braking=True),
            reading("VH1", "2025-06-01T09:00:00", temp=106.0, fuel=None, braking=False),
            reading("VH1", "2025-06-01T09:00:00", temp=106.0, fuel=None, braking=False),
            '{"vehicle_id":"VH1","engine_temp_c":200}']
    raw = spark.createDataFrame([("f.json", i + 1, d) for i, d in enumerate(docs)],
                                "file_path string, line_no bigint, data string")
    curated = tel.backfill(raw)
    daily = {r["event_date"]: r for r in tel.fct_telemetry_daily(curated).collect()}
    d = daily[dt.date(2025, 6, 1)]
    assert d["high_temp_events"] == 2 and d["harsh_braking_events"] == 1
    assert d["min_fuel_pct"] == 15.0 and d["avg_fuel_pct"] == 15.0
    assert daily[None]["max_engine_temp_c"] == 200.0
    flags = {(r["engine_temp_c"], r["high_temp_flag"], r["low_fuel_flag"])
             for r in tel.fct_telemetry(curated).collect()}
    assert (105.0, 0, 0) in flags and (106.0, 1, 0) in flags


def test_partials_merge_to_the_batch_fact(spark):
    docs = [reading("VH1", f"2025-06-0{1 + i % 3}T0{i % 9}:00:00", temp=90 + i, fuel=10 + i,
                    braking=i % 2 == 0) for i in range(30)]
    raw = spark.createDataFrame([("f.json", i + 1, d) for i, d in enumerate(docs)],
                                "file_path string, line_no bigint, data string")
    curated = tel.backfill(raw)
    a, b = curated.where("line_no <= 11"), curated.where("line_no > 11")
    merged = tel.merge_partials(tel.daily_partials(a), tel.daily_partials(b))
    streamed = sorted(tuple(r) for r in tel.daily_from_partials(merged).collect())
    batch = sorted(tuple(r) for r in tel.fct_telemetry_daily(curated).collect())
    assert len(streamed) == len(batch)
    for s, t in zip(streamed, batch):
        assert s[:2] == t[:2] and s[-2:] == t[-2:]
        for x, y in zip(s[2:-2], t[2:-2]):
            assert abs(x - y) < 1e-9
