"""Stage files read in several blocks keep their lines and line numbers."""

import os

import pytest

from fleetlake.sources import stage

FILES = {
    "fleet/telemetry_batch_1.json": [f'{{"vehicle_id":"VH{n}"}}' + " " * (n % 17) for n in range(500)],
    "fleet/telemetry_batch_2.json": ['{"vehicle_id":"A"}\r', "", "{}", '{"vehicle_id":"é"}'],
    "other/notes.txt": ["one line"],
}


@pytest.fixture()
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture()
def stage_root(scratch):
    for path, lines in FILES.items():
        target = os.path.join(scratch, "stage", path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + ("\n" if path.endswith(".json") else ""))
    return f"{scratch}/stage"


def test_lines_are_numbered_across_blocks(spark, small_blocks, stage_root):
    lines = stage.read_stage_files(spark, stage_root)
    got = sorted((r["path"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == sorted((path, number, line) for path, known in FILES.items()
                         for number, line in enumerate(known, 1))
