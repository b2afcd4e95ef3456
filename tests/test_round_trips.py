"""Round trips: values written as CSV or JSON lines come back unchanged."""

import csv
import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.operators import telemetry as tel
from fleetlake.sources import feeds
from lines import lines_df

TEXT = st.text(alphabet=st.sampled_from(list('ab ,"xyZ-_\'é;')), min_size=0, max_size=12)
ROWS = st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=25)
FEED = feeds.feed_from_ddl("t", ".*t[.]csv", "a string, b string, c string")


def _csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_csv_fields_round_trip(spark, rows):
    lines = ["a,b,c"] + [_csv_line(r) for r in rows]
    df = lines_df(spark, {"s/t.csv": lines})
    got = {r["line_no"]: r for r in feeds.classify_csv_lines(df, FEED).collect()}
    for i, r in enumerate(rows, start=2):
        if all(x.strip() == "" for x in r) and _csv_line(r).strip() == "":
            assert got[i]["kind"] == "blank"
            continue
        assert got[i]["kind"] == "accepted", (r, _csv_line(r))
        assert (got[i]["a"], got[i]["b"], got[i]["c"]) == tuple(x if x != "" else None for x in r)


NUM = st.one_of(st.none(), st.integers(-10**6, 10**6),
                st.floats(allow_nan=False, allow_infinity=False, width=32))
DOC = st.fixed_dictionaries({
    "vehicle_id": st.one_of(st.none(), TEXT),
    "speed_kmph": NUM, "engine_temp_c": NUM, "fuel_pct": NUM,
    "harsh_braking": st.one_of(st.none(), st.booleans()),
    "dtc_codes": st.one_of(st.none(), st.lists(TEXT, max_size=4)),
})


@settings(max_examples=15, deadline=None)
@given(st.lists(DOC, min_size=1, max_size=20))
def test_json_fields_round_trip(spark, docs):
    raw = spark.createDataFrame([("f.json", i + 1, json.dumps(d)) for i, d in enumerate(docs)],
                                "file_path string, line_no bigint, data string")
    got = {r["line_no"]: r for r in tel.flatten(raw).collect()}
    for i, d in enumerate(docs, start=1):
        r = got[i]
        assert r["vehicle_id"] == d["vehicle_id"]
        for k in ("speed_kmph", "engine_temp_c", "fuel_pct"):
            assert (r[k] is None) == (d[k] is None)
            if d[k] is not None:
                assert abs(r[k] - float(d[k])) <= 1e-9 * max(1.0, abs(float(d[k])))
        assert r["harsh_braking"] == d["harsh_braking"]
        assert r["dtc_codes"] == d["dtc_codes"]
