"""Escalation of vehicles that keep reporting fault codes, over several micro-batches."""

import datetime as dt
import json

from fleetlake.sources import landing, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import escalations
from lines import lines_df

DAY = dt.datetime(2025, 6, 1)


def report(vehicle, hours, *codes):
    """A made-up telemetry document."""
    return json.dumps({"vehicle_id": vehicle, "event_ts": (DAY + dt.timedelta(hours=hours)).isoformat(), "dtc_codes": codes})


def test_late_reports_correct_episodes_and_restarts_repeat_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    at = lambda hours: DAY + dt.timedelta(hours=hours)

    def after(name, documents):
        path = f"telemetry/2025/06/01/telemetry_batch_000_00000{name}.json"
        landing.land(store, lines_df(spark, {path: documents}), stage.TELEMETRY_TARGET, batch=name,
                     load_id=landing.next_load_id(store))
        for _ in range(2):
            escalations.start_fault_escalation(spark, store, f"{scratch}/e", trigger={"availableNow": True}).awaitTermination()
        return sorted(tuple(r) for r in escalations.read_escalations(store).collect())

    assert after("1", [report("V1", 0, "P2"), report("V1", 30, "P1"), report("V1", 31), report("V2", 0, "P1", None),
                       report("V2", 0.5, "P3"), report("V2", 0.5, "P1"), report("V2", 24.5, "P1")]) == [
        ("V2", at(0), at(24.5), at(24.5), 3, ["P1", "P3"])]
    # The late report joins two runs of V1; V2 stays.
    found = after("2", [report("V1", 10, "P9"), report("V1", 10, "P9"), report("V3", 1, "P1")])
    assert found == [("V1", at(0), at(30), at(30), 3, ["P1", "P2", "P9"]), ("V2", at(0), at(24.5), at(24.5), 3, ["P1", "P3"])]
