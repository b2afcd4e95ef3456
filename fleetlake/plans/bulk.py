"""Bulk loads into a table store: land every feed once and report the counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.operators import telemetry as tel
from fleetlake.sources import landing, stage
from fleetlake.storage import TableStore

WIDE_TELEMETRY = "telemetry_wide"


def bulk_load(store: TableStore, stage_lines: DataFrame, telemetry_lines: DataFrame, *,
              load_id: int, load_ts: dt.datetime | None = None,
              on_error: str = landing.CONTINUE) -> dict[str, dict[str, int]]:
    """Land all feed files not yet loaded; per target, rows landed and lines rejected.

    Files already in the load history are skipped, so running the same load
    again lands nothing.
    """
    batch = f"load-{load_id:09d}"
    report = {}
    for target, lines in ((stage.VEHICLES_TARGET, stage_lines),
                          (stage.MAINTENANCE_TARGET, stage_lines),
                          (stage.TELEMETRY_TARGET, telemetry_lines)):
        landed = landing.land(store, lines, target, batch=batch, load_id=load_id,
                              load_ts=load_ts, on_error=on_error)
        rejects = store.read_appended(landing.REJECTS_TABLE, landing.REJECTS_SCHEMA).where(
            (F.col("load_id") == load_id) & (F.col("target") == target))
        report[target] = {"landed": landed.count(), "rejected": rejects.count()}
    return report


def publish_wide_telemetry(store: TableStore) -> int:
    """Write the wide reading table from every landed document as a new version,
    replacing the earlier one for readers."""
    raw = landing.read_landing(store, stage.TELEMETRY_TARGET)
    wide = tel.flatten(raw).select(*schemas.SOURCE_COLUMNS, *schemas.WIDE_TELEMETRY_COLUMNS)
    return store.write_version(WIDE_TELEMETRY, wide)
