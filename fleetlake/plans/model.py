"""The fleet model: every table of the pipeline as a lazy DataFrame.

Given the stage lines of the CSV feeds and the telemetry lines, the model
derives the landing tables, the curated tables and the reporting star schema
on demand.  Nothing runs until a result is written or collected, so a job
that needs only the alerts plans only the steps behind them, and Catalyst
prunes columns and pushes filters across the whole chain.

::

    stage lines --load--> vehicles landing  --upsert--> curated vehicles --> dim_vehicle --+
                   `----> maintenance landing --append--> curated work orders -> fct_maintenance
    telemetry lines -load-> telemetry_raw --type--> curated readings -> fct_telemetry(_daily)
                                                                              `--> alerts
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.functions import calendar
from fleetlake.operators import alerts as al
from fleetlake.operators import maintenance as mt
from fleetlake.operators import telemetry as tel
from fleetlake.operators import vehicles as vh
from fleetlake.sources import feeds, loads


class FleetModel:
    """Lazy tables of the fleet pipeline over one set of stage lines.

    `load_ts` stamps landed rows; by default each file counts as loaded when
    it arrived.
    """

    def __init__(self, stage_lines: DataFrame, telemetry_lines: DataFrame, load_ts=None):
        self.stage_lines = stage_lines
        self.telemetry_lines = telemetry_lines
        self.load_ts = load_ts

    # -- landing ----------------------------------------------------------------
    @cached_property
    def vehicles_classified(self) -> DataFrame:
        return loads.classify_vehicles(self.stage_lines)

    @cached_property
    def maintenance_classified(self) -> DataFrame:
        return loads.classify_maintenance(self.stage_lines)

    @cached_property
    def telemetry_classified(self) -> DataFrame:
        return loads.classify_telemetry(self.telemetry_lines)

    def _landing(self, classified: DataFrame, columns: list[str]) -> DataFrame:
        if self.load_ts is None:
            return loads.landed_at_arrival(classified, columns)
        return feeds.landed_rows(classified, columns, self.load_ts)

    @cached_property
    def vehicles_landing(self) -> DataFrame:
        return self._landing(self.vehicles_classified, schemas.VEHICLE_COLUMNS)

    @cached_property
    def maintenance_landing(self) -> DataFrame:
        return self._landing(self.maintenance_classified, schemas.MAINTENANCE_COLUMNS)

    @cached_property
    def telemetry_raw(self) -> DataFrame:
        return self._landing(self.telemetry_classified, ["data"])

    @cached_property
    def vehicles_arrivals(self) -> DataFrame:
        """Accepted vehicle rows with their file arrival, in upsert order."""
        return (self.vehicles_classified.where(F.col("kind") == feeds.ACCEPTED)
                .select("file_path", "line_no", "arrived_ts", *schemas.VEHICLE_COLUMNS))

    # -- curated ----------------------------------------------------------------
    @cached_property
    def vehicles(self) -> DataFrame:
        return vh.vehicle_upsert(self.vehicles_arrivals)

    @cached_property
    def maintenance(self) -> DataFrame:
        return mt.curate(self.maintenance_landing)

    @cached_property
    def telemetry_wide(self) -> DataFrame:
        """Wide readings with their file's arrival time carried along."""
        return self.telemetry_fields()

    def telemetry_fields(self, *fields: str) -> DataFrame:
        """Readings with only the given columns looked up, or all of them."""
        docs = (self.telemetry_classified.where(F.col("kind") == feeds.ACCEPTED)
                .select("file_path", "line_no", "_doc", "arrived_ts"))
        return tel.flatten_docs(docs, keep=("arrived_ts",), fields=fields)

    @cached_property
    def telemetry(self) -> DataFrame:
        return tel.curate(self.telemetry_wide)

    # -- reporting ----------------------------------------------------------------
    def dim_vehicle(self, role: str | None) -> DataFrame:
        return vh.dim_vehicle(self.vehicles, role)

    @cached_property
    def fct_telemetry(self) -> DataFrame:
        return tel.fct_telemetry(self.telemetry)

    @cached_property
    def fct_telemetry_daily(self) -> DataFrame:
        return tel.fct_telemetry_daily(self.telemetry)

    @cached_property
    def fct_maintenance(self) -> DataFrame:
        return mt.fct_maintenance(self.maintenance)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.fct_telemetry_daily, self.fct_maintenance)

    @cached_property
    def daily_with_vehicle(self) -> DataFrame:
        return al.daily_with_vehicle(self.fct_telemetry_daily, self.vehicles)

    @cached_property
    def alert_history(self) -> DataFrame:
        return al.alert_history(self.daily_with_vehicle)

    @cached_property
    def active_alerts(self) -> DataFrame:
        return al.active_alerts(self.alert_history)


def dim_date(daily: DataFrame, maintenance_fact: DataFrame) -> DataFrame:
    """Calendar rows for every date seen in telemetry or maintenance; no gap filling."""
    dates = (daily.select(F.col("event_date").alias("date_key"))
             .unionByName(maintenance_fact.select(F.col("service_date").alias("date_key")))
             .where(F.col("date_key").isNotNull()).distinct())
    return dates.select("date_key", *calendar.date_attributes(F.col("date_key")))
