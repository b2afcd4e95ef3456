"""Logs stay cheap to look up however many entries they have."""

import datetime as dt

from fleetlake.sources import landing, stage
from fleetlake.storage import TableStore
from fleetlake.streaming import tables

T0 = dt.datetime(2025, 6, 1)


def _history(spark, n):
    return spark.createDataFrame([(n, f"fleet/f{n}.csv", "vehicles", T0)], landing.HISTORY_SCHEMA).coalesce(1)


def test_a_long_history_is_read_from_few_files(spark, scratch):
    store = TableStore(spark, scratch)
    for n in range(1, 20):
        landing.add_history(store, _history(spark, n), f"load-{n}")
    landing.add_history(store, _history(spark, 99), "load-7")  # a repeated load changes nothing
    history = landing.read_history(store)
    assert sorted(r["path"] for r in history.collect()) == sorted(f"fleet/f{n}.csv" for n in range(1, 20))
    assert len(history.inputFiles()) == 5  # two merged copies of eight entries, and three entries
    assert landing.next_load_id(store) == 20


def test_a_log_is_whole_where_a_merged_copy_is_missing(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    monkeypatch.setattr(store, "_merge_entries", lambda *_: None)  # as if each writer stopped before it
    for n in range(1, 10):
        landing.add_history(store, _history(spark, n), f"load-{n}")
    assert landing.read_history(store).count() == 9


def test_documents_of_one_file_are_typed_by_all_cores(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(100).coalesce(1).selectExpr("id", "'b' as _raw_batch", "'b/part-0' as _raw_file")
    taken = tables.take(store, stage.TELEMETRY_TARGET, rows, "k")
    sizes = taken.rdd.glom().map(len).collect()
    assert sum(sizes) == 100 and sum(size > 0 for size in sizes) == spark.sparkContext.defaultParallelism


def test_a_store_from_before_the_logs_keeps_its_history_and_keys(spark, scratch):
    store = TableStore(spark, scratch)
    store.append(landing.HISTORY_TABLE, _history(spark, 4), "vehicles-load-4")
    assert [r["path"] for r in landing.read_history(store).collect()] == ["fleet/f4.csv"]
    assert landing.next_load_id(store) == 5
    store.write_version("claims", _history(spark, 1), key="a")
    store.write_version("claims", _history(spark, 2), key="b")
    for key, entry in (("b", 1), ("a", 0), ("c", 2)):
        assert store.add_entry("claims", lambda _: _history(spark, 3), landing.HISTORY_SCHEMA, key) == entry
