"""What keeps standing jobs fast when files are many: few listing tasks, and documents typed once."""

import os

from pyspark.sql import functions as F

from fleetlake.operators import telemetry as tel
from fleetlake.storage import TableStore
from fleetlake.streaming import tables
from lines import reading


def test_many_files_are_listed_by_a_few_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    paths = [f"{scratch}/{n}.txt" for n in range(20 * cores)]
    for path in paths:
        with open(path, "w") as file:
            file.write("x\n")
    TableStore(spark, f"{scratch}/tables")
    spark.sparkContext.setJobGroup(scratch, "listing")
    try:
        files = spark.read.text(paths)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup(scratch) for stage in status.getJobInfo(job).stageIds]
    assert stages and all(status.getStageInfo(stage).numTasks <= 4 * cores for stage in stages)
    assert files.count() == len(paths)


def test_a_batch_of_readings_is_typed_once_for_the_table_and_its_rollup(spark, scratch):
    store, read = TableStore(spark, f"{scratch}/tables"), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    raw = spark.createDataFrame([("a.json", n, reading(f"V{n}")) for n in range(5)],
                                "file_path string, line_no long, data string")
    for _ in range(2):  # a repeated batch changes nothing
        tables.add_readings(store, 0, tel.backfill(raw.withColumn("data", counted("data"))), "batch")
    assert read.value == 5
    assert tables.read_telemetry(store).count() == tables.read_daily(store).count() == 5
    assert os.listdir(f"{store.path(tables.TELEMETRY_CURATED)}/_staging") == []
