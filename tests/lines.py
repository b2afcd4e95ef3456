"""Builders of small line tables for tests."""

from __future__ import annotations

import datetime as dt

from fleetlake import schemas

T0 = dt.datetime(2025, 6, 1, 8, 0, 0)


def line_rows(files: dict[str, list[str]], arrived: dict[str, dt.datetime] | None = None):
    rows = []
    for i, (path, lines) in enumerate(files.items()):
        ts = (arrived or {}).get(path, T0 + dt.timedelta(hours=i))
        for n, text in enumerate(lines, start=1):
            rows.append((path, n, text, ts))
    return rows


def lines_df(spark, files, arrived=None):
    return spark.createDataFrame(line_rows(files, arrived), schemas.LINE_SCHEMA)


VEHICLE_HEADER = ("vehicle_id,vin,registration_no,make,model,year,depot,status,odometer_km,"
                  "fuel_type,last_updated")
MAINT_HEADER = ("work_order_id,vehicle_id,service_date,work_type,technician,labour_hours,"
                "parts_cost_inr,downtime_hours,notes")


def reading(vehicle="VH1", ts="2025-06-01T10:00:00", temp=80.0, fuel=50.0, braking=False,
            speed=40.0, rpm=1500):
    """A telemetry document as a JSON line (made up for tests)."""
    import json
    doc = {"vehicle_id": vehicle, "event_ts": ts, "gps": {"lat": 12.5, "lon": 77.25},
           "speed_kmph": speed, "engine_temp_c": temp, "rpm": rpm, "fuel_pct": fuel,
           "coolant_ok": True, "dtc_codes": [], "harsh_braking": braking}
    return json.dumps(doc)
