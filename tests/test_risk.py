"""The maintenance risk model learns a planted signal and scores every vehicle."""

import datetime as dt
import random

from fleetlake.operators import risk

WIDE = ("file_path string, line_no bigint, vehicle_id string, event_ts timestamp_ntz, "
        "gps_lat double, gps_lon double, speed_kmph double, engine_temp_c double, rpm bigint, "
        "fuel_pct double, coolant_ok boolean, dtc_codes array<string>, harsh_braking boolean")
MAINT = "vehicle_id string, service_date date, work_type string"


def test_model_finds_planted_signal_on_held_out_week(spark):
    # Made-up fleet: in any week a vehicle runs hot, it needs a coolant flush the week after.
    rng = random.Random(3)
    start = dt.datetime(2025, 5, 5)
    readings, orders = [], []
    for v in range(60):
        vid = f"VH{v:04d}"
        for w in range(8):
            hot = rng.random() < 0.3
            for k in range(6):
                ts = start + dt.timedelta(days=7 * w + k % 5, hours=k)
                temp = 110.0 + rng.random() * 5 if hot else 80.0 + rng.random() * 10
                readings.append(("f", len(readings), vid, ts, 1.0, 2.0, 40.0, temp, 1500,
                                 50.0, True, [], False))
            if hot and w < 7:
                orders.append((vid, (start + dt.timedelta(days=7 * (w + 1) + 2)).date(),
                               "Coolant Flush"))
            if rng.random() < 0.2:
                orders.append((vid, (start + dt.timedelta(days=7 * w + 3)).date(), "Oil Change"))
    wide = spark.createDataFrame(readings, WIDE)
    maint = spark.createDataFrame(orders, MAINT)
    features = risk.feature_rows(wide, maint).cache()
    fitted = risk.train(features)
    assert fitted.holdout_auc is not None and fitted.holdout_auc > 0.9
    vehicles = spark.createDataFrame([(f"VH{v:04d}", "D1", "M", "X") for v in range(60)],
                                     "vehicle_id string, depot string, make string, model string")
    report = risk.evaluate(fitted, features).first()
    assert report["auc"] == fitted.holdout_auc
    assert report["top_decile_rate"] > report["base_rate"]
    scores = risk.score_latest(fitted, features, vehicles).collect()
    assert len(scores) == 60
    assert all(0.0 <= r["risk_score"] <= 1.0 for r in scores)
