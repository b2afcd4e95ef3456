"""Writers that overlap on one store: no update is lost and no reading counts twice."""

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import telemetry as tel
from fleetlake.sources import landing, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import incremental, tables
from lines import VEHICLE_HEADER, lines_df, reading

NOW = {"availableNow": True}


def once(fn):
    """Runs `fn` at the first call only."""
    left = [fn]
    return lambda: left.pop()() if left else None


def land(store, name, lines, target=stage.TELEMETRY_TARGET):
    landing.land(store, lines, target, batch=name, load_id=landing.next_load_id(store))


def document(vehicle, day):
    return {f"telemetry/2025/06/0{day}/telemetry_batch_000_00000{day}.json": [
        reading(vehicle, f"2025-06-0{day}T08:00:00", temp=120.0, braking=True)]}


def arrivals(spark, vehicle):
    line = f"{vehicle},VIN,KA01,Make,Model,2020,Pune,active,1000,diesel,2025-05-01"
    lines = lines_df(spark, {f"fleet/vehicles_master_2025050{vehicle[-1]}_000.csv": [VEHICLE_HEADER, line]})
    return landing.classify(lines, stage.VEHICLES_TARGET).where("kind = 'accepted'")


def test_two_upserts_at_the_same_moment_both_survive(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    meanwhile = once(lambda: tables.upsert_vehicles(store, arrivals(spark, "VH2"), "second"))
    apply = tables.vh.apply_upsert

    def overlapped(current, rows):
        meanwhile()
        return apply(current, rows)

    monkeypatch.setattr(tables.vh, "apply_upsert", overlapped)
    tables.upsert_vehicles(store, arrivals(spark, "VH1"), "first")
    assert {r["vehicle_id"] for r in tables.read_vehicles(store).collect()} == {"VH1", "VH2"}
    assert tables.upsert_vehicles(store, arrivals(spark, "VH3"), "first") == 1
    assert store.versions(tables.VEHICLES_CURATED) == [0, 1]


@pytest.mark.parametrize("other_day", ["1", "2"])
def test_two_rollup_updates_at_the_same_moment_both_count(spark, scratch, monkeypatch, other_day):
    store = TableStore(spark, scratch)
    typed = lambda day: tel.backfill(spark.createDataFrame(
        [("f", 1, reading("VH1", f"2025-06-0{day}T08:00:00", braking=True))], "file_path string, line_no bigint, data string"))
    meanwhile = once(lambda: tables.update_rollup(store, tables.DAILY_ROLLUP, typed(other_day), "second"))
    merge = tel.merge_partials

    def overlapped(current, rows):
        meanwhile()
        return merge(current, rows)

    monkeypatch.setattr(tel, "merge_partials", overlapped)
    tables.update_rollup(store, tables.DAILY_ROLLUP, typed("1"), "first")
    events = tables.read_daily(store).agg(F.sum("harsh_braking_events")).first()[0]
    assert events == 2


def test_a_reading_that_lands_during_a_backfill_is_there_afterwards(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/store")
    land(store, "one", lines_df(spark, document("VH1", 1)))
    consume = lambda: incremental.start_telemetry_incremental(
        spark, store, f"{scratch}/t", trigger=NOW).awaitTermination()

    def land_and_consume():
        land(store, "two", lines_df(spark, document("VH2", 2)))
        consume()

    meanwhile, add = once(land_and_consume), tables.add_readings

    def overlapped(*args):
        meanwhile()
        add(*args)

    monkeypatch.setattr(tables, "add_readings", overlapped)
    incremental.rebuild_telemetry(store)
    for _ in range(2):
        assert sorted(r["vehicle_id"] for r in tables.read_telemetry(store).collect()) == ["VH1", "VH2"]
        assert {r["vehicle_id"]: r["harsh_braking_events"] for r in tables.read_daily(store).collect()} == {"VH1": 1, "VH2": 1}
        consume()


def test_a_backfill_that_ends_within_a_micro_batch_doubles_nothing(spark, scratch, monkeypatch):
    store = TableStore(spark, f"{scratch}/store")
    land(store, "one", lines_df(spark, document("VH1", 1)))
    meanwhile, append = once(lambda: incremental.rebuild_telemetry(store)), TableStore.append

    def overlapped(self, table, df, batch):
        done = append(self, table, df, batch)
        if table == tables.TELEMETRY_CURATED and "incr-" in batch:
            meanwhile()
        return done

    monkeypatch.setattr(TableStore, "append", overlapped)
    incremental.start_telemetry_incremental(spark, store, f"{scratch}/t", trigger=NOW).awaitTermination()
    assert tables.telemetry_generation(store) == 1
    assert tables.read_telemetry(store).count() == 1
    assert tables.read_daily(store).first()["harsh_braking_events"] == 1


def test_a_repeated_claim_gets_the_same_rows(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([("a", "a/1"), ("a", "a/2"), ("b", "b/1")], "_raw_batch string, _raw_file string")
    files = lambda taken: sorted(r["_raw_file"] for r in taken.collect())
    assert files(tables.take(store, "t", rows.where("_raw_file <> 'a/2'"), "first")) == ["a/1", "b/1"]
    assert files(tables.take(store, "t", rows, "second")) == ["a/2"]
    assert files(tables.take(store, "t", rows, "first")) == ["a/1", "b/1"]
    assert files(tables.take(store, "t", rows, "first", "other-")) == ["a/1", "a/2", "b/1"]
