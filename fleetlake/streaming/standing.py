"""All standing jobs of the feeds, side by side on one store.

Three ingests land what arrives in the stages while three refreshes curate what
has landed.  The jobs share tables but no state: each can stop and start again on
its own, and a backfill may run beside them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake.sources import landing, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import incremental, ingest

REFRESHES = {
    stage.VEHICLES_TARGET: incremental.start_vehicles_incremental,
    stage.MAINTENANCE_TARGET: incremental.start_maintenance_incremental,
    stage.TELEMETRY_TARGET: incremental.start_telemetry_incremental,
}


def start_standing_jobs(spark: SparkSession, stages: dict[str, str], store: TableStore, checkpoints: str, *,
                        on_error: str = landing.CONTINUE, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start an ingest and a refresh per feed; `stages` gives the stage folder of each.

    Rows are stamped with the arrival of their file, so the last arrival wins in
    the curated vehicles however the files are split into batches.  `trigger`
    replaces the usual ones (a minute for ingests, five for refreshes).  The
    ingests come first in the list.
    """
    ingests = [ingest.start_ingest(spark, root, store, f"{checkpoints}/ingest-{target}", target, on_error=on_error,
                                   trigger=trigger, max_files_per_trigger=max_files_per_trigger, stamp_arrival=True)
               for target, root in stages.items()]
    return ingests + [REFRESHES[target](spark, store, f"{checkpoints}/refresh-{target}", trigger=trigger)
                      for target in stages]


def finish(jobs: list[StreamingQuery]) -> None:
    """Stop the jobs once each has taken everything that is there; raises the error of one that failed.

    A job is stopped before the next one is waited for, so list jobs before those that read from them.
    """
    try:
        for job in jobs:
            job.processAllAvailable()
            job.stop()
    finally:
        for job in jobs:
            job.stop()
