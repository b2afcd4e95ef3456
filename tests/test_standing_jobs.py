"""Ingests and refreshes of all feeds on one store, from stage files made up for the test."""

import os

from fleetlake.operators.vehicles import vehicle_records
from fleetlake.sources import landing, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import standing, tables
from lines import MAINT_HEADER, VEHICLE_HEADER, reading


def deliver(root, path, lines, arrived):
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w") as file:
        file.write("\n".join(lines) + "\n")
    os.utime(target, (arrived, arrived))


def snapshot(*depots):
    return [VEHICLE_HEADER, *[f"{v},VIN,REG,Make,Model,2020,{depot},ACTIVE,{km},Diesel,2025-06-01" for v, depot, km in depots]]


def test_last_arrival_wins_and_a_restart_repeats_nothing(spark, scratch):
    root, store = f"{scratch}/stage", TableStore(spark, f"{scratch}/tables")
    stages = dict.fromkeys((stage.VEHICLES_TARGET, stage.MAINTENANCE_TARGET, stage.TELEMETRY_TARGET), root)

    def run():
        standing.finish(standing.start_standing_jobs(spark, stages, store, f"{scratch}/checkpoints",
                                                     trigger={"processingTime": "1 second"}))

    # The file that sorts first by name arrived last.
    deliver(root, "fleet/vehicles_master_20250601_a.csv", snapshot(("V1", "NEW", 20)), 1_750_000_900)
    deliver(root, "fleet/vehicles_master_20250601_b.csv", snapshot(("V1", "OLD", 10), ("V2", "OLD", "x")), 1_750_000_000)
    deliver(root, "telemetry/2025/06/01/telemetry_batch_000_000001.json", [reading("V1"), reading("V1"), "{"], 1_750_000_000)
    run()
    deliver(root, "fleet/maintenance_log_2025_06_04_000_01.csv", [MAINT_HEADER, "WO1,V3,04-06-2025,X,T,1,2,3,"], 1_740_000_000)
    run()
    records = vehicle_records(tables.read_vehicles(store), tables.read_telemetry(store), tables.read_maintenance(store))
    assert sorted(map(tuple, records.collect())) == [("V1", "NEW", "ACTIVE", 20, 2, 0), ("V3", None, None, None, 0, 1)]
    rejects = store.read_appended(landing.REJECTS_TABLE, landing.REJECTS_SCHEMA)
    assert sorted(r["line_no"] for r in rejects.collect()) == [3, 3]
