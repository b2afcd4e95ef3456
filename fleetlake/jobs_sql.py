"""Reference SQL of the jobs, written for DuckDB over the same raw tables.

Each constant states what one job in :mod:`fleetlake.jobs` returns, as an
independent formulation: CSV fields are split with RE2 expressions and JSON
is read with DuckDB's JSON functions, so agreement between the two engines
checks the Spark code rather than mirroring it.  The tables are expected as
views named ``stage_lines``, ``telemetry_lines``, ``pos_lines``,
``load_history``, ``task_runs`` and ``breakdowns``.

Known difference: DuckDB rounds midpoints of doubles differently.
"""

from __future__ import annotations

_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'
_NUM = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
_TIME = ("([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)"
         "(?:Z|[+-][0-9]{2}:[0-9]{2})?")


def _num(path: str) -> str:
    t = f"json_type(line, '{path}')"
    s = f"json_extract_string(line, '{path}')"
    return (f"(CASE WHEN {t} IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') THEN TRY_CAST({s} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END)")


def _bool(path: str) -> str:
    return (f"(CASE WHEN json_type(line, '{path}') = 'BOOLEAN' "
            f"THEN json_extract_string(line, '{path}') = 'true' END)")


def _str(path: str) -> str:
    return (f"(CASE WHEN json_type(line, '{path}') = 'VARCHAR' "
            f"THEN json_extract_string(line, '{path}') END)")


def _time(path: str) -> str:
    s = _str(path)
    return (f"(CASE WHEN regexp_full_match({s}, '{_TIME}') THEN TRY_CAST("
            f"regexp_extract({s}, '{_TIME}', 1) || ' ' || regexp_extract({s}, '{_TIME}', 2) "
            f"AS TIMESTAMP) END)")


def _csv_typed(kind: str, t: str, formats=("%Y-%m-%d",)) -> str:
    if kind == "bigint":
        return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"
    if kind == "double":
        return (f"(CASE WHEN regexp_full_match({t}, '[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)') "
                f"THEN TRY_CAST({t} AS DOUBLE) END)")
    if kind == "decimal":
        return (f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') "
                f"THEN TRY_CAST({t} AS DECIMAL(38,0)) END)")
    shapes = {"%Y-%m-%d": "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%d-%m-%Y": "[0-9]{2}-[0-9]{2}-[0-9]{4}"}
    parts = [f"CASE WHEN regexp_full_match({t}, '{shapes[f]}') "
             f"THEN CAST(try_strptime({t}, '{f}') AS DATE) END" for f in formats]
    return f"coalesce({', '.join(parts)})"


_VEHICLE_KINDS = [("vehicle_id", "string"), ("vin", "string"), ("registration_no", "string"),
                  ("make", "string"), ("model", "string"), ("year", "bigint"),
                  ("depot", "string"), ("status", "string"), ("odometer_km", "bigint"),
                  ("fuel_type", "string"), ("last_updated", "date")]
_MAINT_KINDS = [("work_order_id", "string"), ("vehicle_id", "string"),
                ("service_date", "date2"), ("work_type", "string"), ("technician", "string"),
                ("labour_hours", "double"), ("parts_cost_inr", "decimal"),
                ("downtime_hours", "double"), ("notes", "string")]


def _csv_feed(name: str, pattern: str, kinds) -> str:
    raw = ", ".join(f"fs[{i + 1}] AS {c}_t" for i, (c, _) in enumerate(kinds))
    conv = []
    checks = [f"well_formed", f"n = {len(kinds)}"]
    for c, k in kinds:
        if k == "string":
            conv.append(f"{c}_t AS {c}")
            continue
        expr = (_csv_typed("date", f"{c}_t", ("%Y-%m-%d", "%d-%m-%Y")) if k == "date2"
                else _csv_typed(k, f"{c}_t"))
        conv.append(f"{expr} AS {c}")
        checks.append(f"({c}_t IS NULL OR {c} IS NOT NULL)")
    return f"""
{name}_raw AS (
  SELECT file_path, line_no, arrived_ts, record, is_header, is_blank, well_formed,
         len(fs) AS n, {raw}
  FROM csv_fields WHERE regexp_full_match(file_path, '{pattern}')
),
{name}_conv AS (
  SELECT *, {', '.join(conv)} FROM {name}_raw
),
{name}_class AS (
  SELECT *, CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank'
                 WHEN {' AND '.join(checks)} THEN 'accepted' ELSE 'rejected' END AS kind
  FROM {name}_conv
)"""


VEHICLE_COLS = ", ".join(c for c, _ in _VEHICLE_KINDS)
MAINT_COLS = ", ".join(c for c, _ in _MAINT_KINDS)
WIDE_COLS = ("vehicle_id, event_ts, gps_lat, gps_lon, speed_kmph, engine_temp_c, rpm, "
             "fuel_pct, coolant_ok, dtc_codes, harsh_braking")
CURATED_COLS = "vehicle_id, event_ts, speed_kmph, engine_temp_c, rpm, fuel_pct, harsh_braking"
DAILY_MEASURES = ("avg_speed_kmph, max_speed_kmph, avg_engine_temp_c, max_engine_temp_c, "
                  "avg_fuel_pct, min_fuel_pct, harsh_braking_events, high_temp_events")

# The landing, curated and reporting tables of the fleet model, as CTEs.
FLEET_MODEL_CTES = f"""WITH
csv_fields AS (
  SELECT path AS file_path, line_no, arrived_ts, record,
         list_transform(regexp_extract_all(',' || record, ',({_FIELD})', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"')
                            THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                            ELSE f END, '')) AS fs,
         regexp_full_match(record, '{_FIELD}(?:,{_FIELD})*') AS well_formed,
         line_no = 1 AS is_header,
         regexp_full_match(record, '\\s*') AS is_blank
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS record FROM stage_lines)
),
{_csv_feed("veh", ".*vehicles_master.*[.]csv", _VEHICLE_KINDS)},
{_csv_feed("mnt", ".*maintenance_log.*[.]csv", _MAINT_KINDS)},
tel_class AS (
  SELECT path AS file_path, line_no, arrived_ts, line,
         regexp_replace(line, '\\r$', '') AS record,
         CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
              WHEN json_valid(line) THEN 'accepted' ELSE 'rejected' END AS kind
  FROM telemetry_lines WHERE regexp_full_match(path, '.*telemetry_batch.*[.]json')
),
tel_wide AS (
  SELECT file_path, line_no, arrived_ts,
         {_str('$.vehicle_id')} AS vehicle_id,
         coalesce({_time('$.event_ts')}, {_time('$.timestamp')}) AS event_ts,
         {_num('$.gps.lat')} AS gps_lat, {_num('$.gps.lon')} AS gps_lon,
         {_num('$.speed_kmph')} AS speed_kmph, {_num('$.engine_temp_c')} AS engine_temp_c,
         CAST(round({_num('$.rpm')}) AS BIGINT) AS rpm, {_num('$.fuel_pct')} AS fuel_pct,
         {_bool('$.coolant_ok')} AS coolant_ok,
         CASE WHEN json_type(line, '$.dtc_codes') = 'ARRAY'
              THEN json_extract_string(line, '$.dtc_codes[*]') END AS dtc_codes,
         {_bool('$.harsh_braking')} AS harsh_braking,
         line
  FROM tel_class WHERE kind = 'accepted'
),
curated AS (SELECT file_path, line_no, {CURATED_COLS} FROM tel_wide),
fct_tel AS (
  SELECT vehicle_id, event_ts, CAST(event_ts AS DATE) AS event_date, speed_kmph,
         engine_temp_c, fuel_pct, rpm, harsh_braking,
         CAST(CASE WHEN engine_temp_c > 105 THEN 1 ELSE 0 END AS INTEGER) AS high_temp_flag,
         CAST(CASE WHEN fuel_pct < 15 THEN 1 ELSE 0 END AS INTEGER) AS low_fuel_flag
  FROM curated
),
daily AS (
  SELECT vehicle_id, CAST(event_ts AS DATE) AS event_date,
         avg(speed_kmph) AS avg_speed_kmph, max(speed_kmph) AS max_speed_kmph,
         avg(engine_temp_c) AS avg_engine_temp_c, max(engine_temp_c) AS max_engine_temp_c,
         avg(fuel_pct) AS avg_fuel_pct, min(fuel_pct) AS min_fuel_pct,
         CAST(sum(CASE WHEN harsh_braking THEN 1 ELSE 0 END) AS BIGINT) AS harsh_braking_events,
         CAST(sum(CASE WHEN engine_temp_c > 105 THEN 1 ELSE 0 END) AS BIGINT) AS high_temp_events
  FROM curated GROUP BY 1, 2
),
veh_arrivals AS (
  SELECT file_path, line_no, arrived_ts, {VEHICLE_COLS} FROM veh_class WHERE kind = 'accepted'
),
vehicles AS (
  SELECT {VEHICLE_COLS} FROM veh_arrivals WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id
                             ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
  UNION ALL
  SELECT {VEHICLE_COLS} FROM veh_arrivals WHERE vehicle_id IS NULL
),
maint AS (
  SELECT file_path, line_no, {MAINT_COLS} FROM mnt_class WHERE kind = 'accepted'
),
fct_maint AS (
  SELECT work_order_id, vehicle_id, service_date, work_type, technician, labour_hours,
         downtime_hours, parts_cost_inr, notes FROM maint
),
dwv AS (
  SELECT d.vehicle_id, d.event_date, v.depot, v.make, v.model, {', '.join('d.' + c for c in DAILY_MEASURES.split(', '))}
  FROM daily d JOIN vehicles v ON d.vehicle_id = v.vehicle_id
),
alert_hist AS (
  SELECT vehicle_id, event_date, depot, make, model,
         CASE WHEN max_engine_temp_c > 105 THEN 'High Temp'
              WHEN min_fuel_pct < 15 THEN 'Low Fuel'
              WHEN harsh_braking_events >= 4 THEN 'Harsh Braking' END AS alert_type,
         max_engine_temp_c, min_fuel_pct, harsh_braking_events
  FROM dwv
  WHERE max_engine_temp_c > 105 OR min_fuel_pct < 15 OR harsh_braking_events >= 4
),
active AS (
  SELECT vehicle_id, depot, make, model, alert_type, event_date FROM alert_hist
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_date DESC NULLS FIRST) = 1
)
"""


def _q(body: str) -> str:
    return FLEET_MODEL_CTES + body


_STAGE_LOAD_TS = "(SELECT CAST(max(arrived_ts) AS TIMESTAMP) FROM stage_lines)"
_TEL_LOAD_TS = "(SELECT CAST(max(arrived_ts) AS TIMESTAMP) FROM telemetry_lines)"

LOAD_VEHICLES_SQL = _q(f"SELECT file_path, line_no, {VEHICLE_COLS}, {_STAGE_LOAD_TS} AS load_ts "
                       f"FROM veh_class WHERE kind = 'accepted'")
LOAD_MAINTENANCE_SQL = _q(f"SELECT file_path, line_no, {MAINT_COLS}, {_STAGE_LOAD_TS} AS load_ts "
                          f"FROM mnt_class WHERE kind = 'accepted'")
LOAD_TELEMETRY_RAW_SQL = _q(f"SELECT file_path, line_no, line AS data, {_TEL_LOAD_TS} AS load_ts "
                            f"FROM tel_class WHERE kind = 'accepted'")
LOAD_TABLE_SQL = LOAD_VEHICLES_SQL
LOAD_REJECTS_SQL = _q("""
SELECT 'vehicles' AS target, file_path, line_no, record FROM veh_class WHERE kind = 'rejected'
UNION ALL SELECT 'maintenance', file_path, line_no, record FROM mnt_class WHERE kind = 'rejected'
UNION ALL SELECT 'telemetry_raw', file_path, line_no, record FROM tel_class WHERE kind = 'rejected'
""")
FILE_LOAD_SUMMARY_SQL = _q("""
SELECT target, file_path, CAST(sum(CASE WHEN kind IN ('accepted','rejected') THEN 1 ELSE 0 END) AS BIGINT) AS data_lines,
       CAST(sum(CASE WHEN kind = 'accepted' THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
       CAST(sum(CASE WHEN kind = 'rejected' THEN 1 ELSE 0 END) AS BIGINT) AS rejected
FROM (SELECT 'vehicles' AS target, file_path, kind FROM veh_class
      UNION ALL SELECT 'maintenance', file_path, kind FROM mnt_class
      UNION ALL SELECT 'telemetry_raw', file_path, kind FROM tel_class)
GROUP BY 1, 2
""")
STAGE_LISTING_SQL = """
SELECT 'fleet' AS stage, path AS file_path, max(arrived_ts) AS arrived_ts,
       CAST(count(*) AS BIGINT) AS line_count
FROM stage_lines GROUP BY path
UNION ALL
SELECT 'telemetry', path, max(arrived_ts), CAST(count(*) AS BIGINT)
FROM telemetry_lines GROUP BY path
"""
LOAD_NEW_FILES_SQL = """
WITH files AS (
  SELECT path, max(arrived_ts) AS arrived_ts FROM
    (SELECT path, arrived_ts FROM stage_lines UNION ALL SELECT path, arrived_ts FROM telemetry_lines)
  GROUP BY path
), typed AS (
  SELECT CASE WHEN regexp_full_match(path, '.*vehicles_master.*[.]csv') THEN 'vehicles'
              WHEN regexp_full_match(path, '.*maintenance_log.*[.]csv') THEN 'maintenance'
              WHEN regexp_full_match(path, '.*telemetry_batch.*[.]json') THEN 'telemetry_raw'
         END AS target, path AS file_path, arrived_ts FROM files
)
SELECT target, file_path, arrived_ts FROM typed t
WHERE target IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM load_history h WHERE h.path = t.file_path AND h.target = t.target)
"""
RECENT_RUNS_SQL = """
SELECT load_id, max(loaded_ts) AS run_ts, CAST(count(*) AS BIGINT) AS files,
       CAST(count(DISTINCT target) AS BIGINT) AS targets
FROM load_history GROUP BY load_id ORDER BY run_ts DESC, load_id DESC LIMIT 20
"""
ROW_COUNTS_SQL = _q("""
SELECT 'vehicles' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM veh_arrivals
UNION ALL SELECT 'maintenance', count(*) FROM maint
UNION ALL SELECT 'telemetry_raw', count(*) FROM tel_wide
UNION ALL SELECT 'vehicles_processed', count(*) FROM vehicles
UNION ALL SELECT 'maintenance_processed', count(*) FROM maint
UNION ALL SELECT 'telemetry_processed', count(*) FROM curated
""")

TELEMETRY_FLATTEN_SQL = _q(f"SELECT file_path, line_no, {WIDE_COLS} FROM tel_wide")
TELEMETRY_BACKFILL_SQL = _q(f"SELECT file_path, line_no, {CURATED_COLS} FROM curated")
TIME_KEY_AUDIT_SQL = _q("""
SELECT CASE WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
            WHEN json_exists(line, '$.event_ts') AND json_exists(line, '$.timestamp') THEN 'both'
            WHEN json_exists(line, '$.event_ts') THEN 'event_ts'
            WHEN json_exists(line, '$.timestamp') THEN 'timestamp'
            ELSE 'neither' END AS time_key,
       CAST(count(*) AS BIGINT) AS documents, CAST(count(event_ts) AS BIGINT) AS with_time
FROM tel_wide GROUP BY 1
""")
LATE_READINGS_SQL = _q("""
SELECT file_path, line_no, vehicle_id, event_ts, arrived_ts,
       date_diff('microsecond', event_ts, arrived_ts) / 3600e6 AS lag_hours
FROM tel_wide
WHERE event_ts IS NOT NULL AND date_diff('microsecond', event_ts, arrived_ts) > 24 * 3600e6
""")
VEHICLE_TEMP_SPEED_SQL = _q("""
SELECT vehicle_id, CAST(round(CAST(avg(engine_temp_c) AS DECIMAL(38,6)), 2) AS DOUBLE) AS avg_temp, max(speed_kmph) AS max_speed
FROM tel_wide GROUP BY vehicle_id ORDER BY avg_temp DESC
""")
FAULT_CODE_COUNTS_SQL = _q("""
SELECT code, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM (SELECT vehicle_id, event_ts, unnest(dtc_codes) AS code FROM tel_wide)
WHERE code IS NOT NULL GROUP BY code
""")
LAST_KNOWN_POSITION_SQL = _q("""
SELECT vehicle_id, event_ts, gps_lat, gps_lon FROM tel_wide
WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL AND gps_lat IS NOT NULL
  AND gps_lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY event_ts DESC, arrived_ts DESC,
                           file_path DESC, line_no DESC) = 1
""")
SENSOR_OUTLIERS_SQL = _q(f"""
SELECT file_path, line_no, {CURATED_COLS} FROM curated
WHERE fuel_pct > 100 OR engine_temp_c > 150 ORDER BY fuel_pct DESC NULLS FIRST
""")
DUPLICATE_READINGS_SQL = _q(f"""
SELECT {CURATED_COLS}, CAST(count(*) AS BIGINT) AS copies FROM curated
GROUP BY ALL HAVING count(*) > 1
""")
TELEMETRY_FRESHNESS_SQL = _q("SELECT max(event_ts) AS latest_event_ts FROM curated")
REPORTING_GAPS_SQL = _q("""
SELECT vehicle_id, gap_start, gap_end, gap_hours FROM (
  SELECT vehicle_id, lag(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS gap_start,
         event_ts AS gap_end,
         date_diff('microsecond', lag(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts),
                   event_ts) / 3600e6 AS gap_hours
  FROM (SELECT DISTINCT vehicle_id, event_ts FROM curated
        WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL))
WHERE gap_hours > 24
""")
ORPHAN_READINGS_SQL = _q("""
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS readings, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts
FROM curated c
WHERE vehicle_id IS NULL OR NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = c.vehicle_id)
GROUP BY vehicle_id
""")
FCT_TELEMETRY_SQL = _q("SELECT * FROM fct_tel")
FCT_TELEMETRY_DAILY_SQL = _q("SELECT * FROM daily")
RISKY_DAYS_SQL = _q("""
SELECT vehicle_id, event_date, harsh_braking_events, max_engine_temp_c, min_fuel_pct FROM daily
WHERE harsh_braking_events >= 4 OR max_engine_temp_c > 105 OR min_fuel_pct > 100
ORDER BY event_date DESC NULLS FIRST
""")
FLEET_EXTREMES_SQL = _q("""
SELECT max(max_engine_temp_c) AS hottest_temp, min(min_fuel_pct) AS lowest_fuel,
       max(harsh_braking_events) AS most_braking_events FROM daily
""")
DAILY_FLEET_SUMMARY_SQL = _q("""
SELECT event_date, CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles_reporting,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(sum(CASE WHEN harsh_braking THEN 1 ELSE 0 END) AS BIGINT) AS harsh_braking_events,
       CAST(sum(high_temp_flag) AS BIGINT) AS high_temp_readings,
       CAST(sum(low_fuel_flag) AS BIGINT) AS low_fuel_readings
FROM fct_tel GROUP BY event_date
""")
HARSH_BRAKING_RATES_SQL = _q("""
SELECT v.depot, CAST(date_trunc('month', f.event_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(sum(CASE WHEN f.harsh_braking THEN 1 ELSE 0 END) AS BIGINT) AS harsh_braking_events,
       sum(CASE WHEN f.harsh_braking THEN 1 ELSE 0 END) * 1000.0 / count(*) AS per_1000
FROM fct_tel f JOIN vehicles v ON f.vehicle_id = v.vehicle_id GROUP BY 1, 2
""")

VEHICLE_UPSERT_SQL = _q(f"SELECT {VEHICLE_COLS} FROM vehicles")
VEHICLES_AS_OF_SQL = _q(f"""
SELECT {VEHICLE_COLS} FROM veh_arrivals
WHERE vehicle_id IS NOT NULL AND arrived_ts <= TIMESTAMP '2025-06-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY vehicle_id
                           ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
UNION ALL
SELECT {VEHICLE_COLS} FROM veh_arrivals
WHERE vehicle_id IS NULL AND arrived_ts <= TIMESTAMP '2025-06-01 00:00:00'
""")
LANDING_AS_OF_SQL = _q(f"""
SELECT file_path, line_no, {VEHICLE_COLS}, arrived_ts AS load_ts FROM veh_arrivals
WHERE arrived_ts <= TIMESTAMP '2025-06-01 00:00:00'
""")
_MASKED = VEHICLE_COLS.replace("vin, registration_no", "'************' AS vin, '******' AS registration_no")
MASKED_READ_SQL = _q(f"SELECT file_path, line_no, {_MASKED}, {_STAGE_LOAD_TS} AS load_ts "
                     f"FROM veh_class WHERE kind = 'accepted'")
DIM_VEHICLE_SQL = _q("""
SELECT vehicle_id, '************' AS vin, '******' AS registration_no, make, model, year, depot,
       fuel_type, odometer_km, status, last_updated FROM vehicles
""")
VEHICLES_PER_DEPOT_SQL = _q("""
SELECT depot, CAST(count(*) AS BIGINT) AS vehicle_count FROM veh_arrivals GROUP BY depot
ORDER BY vehicle_count DESC
""")
FLEET_STATUS_BY_DEPOT_SQL = _q("""
SELECT depot, status, fuel_type, CAST(count(*) AS BIGINT) AS vehicles FROM vehicles GROUP BY ALL
""")
VEHICLE_DATA_QUALITY_SQL = _q("""
SELECT vehicle_id, 'negative_odometer' AS issue, CAST(odometer_km AS VARCHAR) AS value
FROM vehicles WHERE vehicle_id IS NOT NULL AND odometer_km < 0
UNION ALL SELECT vehicle_id, 'implausible_year', CAST(year AS VARCHAR) FROM vehicles
WHERE vehicle_id IS NOT NULL AND (year < 1980 OR year > 2030)
UNION ALL SELECT vehicle_id, 'missing_registration', NULL FROM vehicles
WHERE vehicle_id IS NOT NULL AND registration_no IS NULL
UNION ALL SELECT vehicle_id, 'missing_vin', NULL FROM vehicles
WHERE vehicle_id IS NOT NULL AND vin IS NULL
UNION ALL SELECT vehicle_id, 'unknown_status', status FROM vehicles
WHERE vehicle_id IS NOT NULL
  AND (status IS NULL OR status NOT IN ('ACTIVE', 'IDLE', 'MAINTENANCE', 'DECOMMISSIONED'))
""")
_VEH_VALUES = [c for c, _ in _VEHICLE_KINDS if c != "vehicle_id"]
_DIFF_LIST = ("list_filter([" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _VEH_VALUES)
    + "], lambda x: x IS NOT NULL)")
SNAPSHOT_DIFF_SQL = _q(f"""
, snap AS (
  SELECT regexp_extract(file_path, 'vehicles_master_([0-9]{{8}})', 1) AS snap_date, *
  FROM veh_arrivals WHERE vehicle_id IS NOT NULL
), b AS (
  SELECT * FROM snap WHERE snap_date = '20250601'
  QUALIFY row_number() OVER (PARTITION BY vehicle_id
                             ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
), a AS (
  SELECT * FROM snap WHERE snap_date = '20250615'
  QUALIFY row_number() OVER (PARTITION BY vehicle_id
                             ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
)
SELECT coalesce(a.vehicle_id, b.vehicle_id) AS vehicle_id,
       CASE WHEN b.vehicle_id IS NULL THEN 'new' WHEN a.vehicle_id IS NULL THEN 'dropped'
            WHEN len({_DIFF_LIST}) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN a.vehicle_id IS NOT NULL AND b.vehicle_id IS NOT NULL THEN {_DIFF_LIST}
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM b FULL OUTER JOIN a ON a.vehicle_id = b.vehicle_id
""".replace("\n, snap AS", ", snap AS", 1))
_CHG_LIST = ("list_filter([" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VEH_VALUES)
    + "], lambda x: x IS NOT NULL)")
VEHICLE_CHANGE_LOG_SQL = _q(f"""
SELECT vehicle_id, file_path, line_no, arrived_ts,
       CASE WHEN rn = 1 THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN rn = 1 THEN CAST([] AS VARCHAR[]) ELSE chg END AS changed_columns
FROM (
  SELECT vehicle_id, file_path, line_no, arrived_ts, row_number() OVER w AS rn, {_CHG_LIST} AS chg
  FROM veh_arrivals WHERE vehicle_id IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY arrived_ts, file_path, line_no))
WHERE rn = 1 OR len(chg) > 0
""")

FCT_MAINTENANCE_SQL = _q("SELECT * FROM fct_maint")
MAINTENANCE_BY_DEPOT_MONTH_SQL = _q("""
SELECT v.depot, CAST(date_trunc('month', m.service_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS work_orders, sum(m.labour_hours) AS labour_hours,
       CAST(sum(m.parts_cost_inr) AS DECIMAL(38,0)) AS parts_cost_inr,
       sum(m.downtime_hours) AS downtime_hours
FROM fct_maint m JOIN vehicles v ON m.vehicle_id = v.vehicle_id GROUP BY 1, 2
""")
MAINTENANCE_BY_WORK_TYPE_SQL = _q("""
SELECT work_type, CAST(count(*) AS BIGINT) AS work_orders, avg(labour_hours) AS avg_labour_hours,
       avg(downtime_hours) AS avg_downtime_hours,
       CAST(sum(parts_cost_inr) AS DECIMAL(38,0)) AS total_parts_cost
FROM fct_maint GROUP BY work_type
""")
TECHNICIAN_WORKLOAD_SQL = _q("""
SELECT technician, CAST(date_trunc('month', service_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS work_orders, sum(labour_hours) AS labour_hours,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles
FROM fct_maint GROUP BY 1, 2
""")
VEHICLE_DOWNTIME_RANKING_SQL = _q("""
SELECT CAST(row_number() OVER (ORDER BY total_downtime_hours DESC, vehicle_id) AS INTEGER) AS rank,
       vehicle_id, total_downtime_hours, work_orders
FROM (SELECT vehicle_id, sum(downtime_hours) AS total_downtime_hours,
             CAST(count(*) AS BIGINT) AS work_orders
      FROM fct_maint WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
      HAVING sum(downtime_hours) IS NOT NULL)
ORDER BY rank LIMIT 10
""")
DUPLICATE_WORK_ORDERS_SQL = _q(f"""
SELECT work_order_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT ({MAINT_COLS})) AS BIGINT) AS versions,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM maint WHERE work_order_id IS NOT NULL GROUP BY work_order_id HAVING count(*) > 1
""")
SERVICE_INTERVALS_SQL = _q("""
SELECT vehicle_id, CAST(count(DISTINCT service_date) AS BIGINT) AS services,
       min(service_date) AS first_service, max(service_date) AS last_service,
       CAST(max(service_date) - min(service_date) AS DOUBLE) / (count(DISTINCT service_date) - 1)
         AS mean_interval_days
FROM fct_maint WHERE vehicle_id IS NOT NULL AND service_date IS NOT NULL
GROUP BY vehicle_id HAVING count(DISTINCT service_date) >= 2
""")
ORPHAN_WORK_ORDERS_SQL = _q("""
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS work_orders,
       min(service_date) AS first_service_date, max(service_date) AS last_service_date
FROM fct_maint m
WHERE vehicle_id IS NULL OR NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = m.vehicle_id)
GROUP BY vehicle_id
""")

DIM_DATE_SQL = _q("""
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       strftime(date_key, '%b') AS month_name, CAST(quarter(date_key) AS INTEGER) AS quarter,
       strftime(date_key, '%a') AS day_name, CAST(date_trunc('week', date_key) AS DATE) AS week_start
FROM (SELECT event_date AS date_key FROM daily WHERE event_date IS NOT NULL
      UNION SELECT service_date FROM fct_maint WHERE service_date IS NOT NULL)
""")
DAILY_WITH_VEHICLE_SQL = _q("SELECT * FROM dwv")
ALERT_HISTORY_SQL = _q("SELECT * FROM alert_hist")
ACTIVE_ALERTS_SQL = _q("SELECT * FROM active")
ALERTS_BY_DEPOT_SQL = _q("""
SELECT depot, alert_type, CAST(count(*) AS BIGINT) AS alerts FROM active GROUP BY 1, 2
""")
ALERT_TO_SERVICE_SQL = _q("""
SELECT a.vehicle_id, a.event_date, a.alert_type, s.work_order_id, s.service_date,
       CAST(s.service_date - a.event_date AS INTEGER) AS days_to_service
FROM alert_hist a
LEFT JOIN LATERAL (
  SELECT work_order_id, service_date FROM fct_maint m
  WHERE m.vehicle_id = a.vehicle_id AND m.service_date >= a.event_date
  ORDER BY service_date, work_order_id LIMIT 1) s ON true
WHERE a.event_date IS NOT NULL
""")
DEPOT_DAILY_SUMMARY_SQL = _q("""
SELECT d.depot, d.event_date, CAST(count(*) AS BIGINT) AS vehicles,
       CAST(sum(d.harsh_braking_events) AS BIGINT) AS harsh_braking_events,
       CAST(sum(d.high_temp_events) AS BIGINT) AS high_temp_events,
       CAST(count(a.vehicle_id) AS BIGINT) AS alerting_vehicles
FROM dwv d LEFT JOIN alert_hist a
  ON a.vehicle_id = d.vehicle_id AND a.event_date IS NOT DISTINCT FROM d.event_date
GROUP BY 1, 2
""")
VEHICLE_HEALTH_SCORECARD_SQL = _q("""
SELECT v.vehicle_id, v.depot, v.status,
       CAST(coalesce((SELECT count(event_date) FROM daily d WHERE d.vehicle_id = v.vehicle_id), 0) AS BIGINT) AS reporting_days,
       CAST(coalesce((SELECT count(*) FROM alert_hist a WHERE a.vehicle_id = v.vehicle_id), 0) AS BIGINT) AS alert_days,
       CAST(coalesce((SELECT count(*) FROM fct_maint m WHERE m.vehicle_id = v.vehicle_id), 0) AS BIGINT) AS work_orders,
       coalesce((SELECT sum(downtime_hours) FROM fct_maint m WHERE m.vehicle_id = v.vehicle_id), 0.0) AS total_downtime_hours,
       CAST(coalesce((SELECT sum(parts_cost_inr) FROM fct_maint m WHERE m.vehicle_id = v.vehicle_id), 0) AS DECIMAL(38,0)) AS total_parts_cost
FROM vehicles v WHERE v.vehicle_id IS NOT NULL
""")


# Standing jobs end in the same tables as their batch counterparts.
TELEMETRY_INCREMENTAL_SQL = TELEMETRY_BACKFILL_SQL
MAINTENANCE_INCREMENTAL_SQL = _q("SELECT * FROM maint")
VEHICLES_INCREMENTAL_SQL = VEHICLE_UPSERT_SQL
TELEMETRY_DAILY_STREAM_SQL = FCT_TELEMETRY_DAILY_SQL
ACTIVE_ALERTS_STREAM_SQL = ACTIVE_ALERTS_SQL
FLEET_REFRESH_SQL = ACTIVE_ALERTS_SQL


FAULT_CODE_FOLLOW_UP_SQL = _q("""
, reports AS (
  SELECT DISTINCT vehicle_id, CAST(event_ts AS DATE) AS day, code
  FROM (SELECT vehicle_id, event_ts, unnest(dtc_codes) AS code FROM tel_wide
        WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL)
  WHERE code IS NOT NULL
), lead AS (
  SELECT r.code, r.vehicle_id, r.day,
         (SELECT min(m.service_date) FROM fct_maint m
          WHERE m.vehicle_id = r.vehicle_id AND m.service_date >= r.day) - r.day AS d
  FROM reports r
)
SELECT code, CAST(count(*) AS BIGINT) AS vehicle_days,
       CAST(sum(CASE WHEN d <= 14 THEN 1 ELSE 0 END) AS BIGINT) AS followed_up,
       sum(CASE WHEN d <= 14 THEN 1 ELSE 0 END) / count(*) AS follow_up_rate,
       avg(CASE WHEN d <= 14 THEN d END) AS avg_days_to_service
FROM lead GROUP BY code
""".replace("\n, reports AS", ", reports AS", 1))
VEHICLE_UTILISATION_SQL = _q("""
SELECT vehicle_id, CAST(event_ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS readings,
       CAST(sum(CASE WHEN speed_kmph > 5 THEN 1 ELSE 0 END) AS BIGINT) AS moving_readings,
       CAST(sum(CASE WHEN speed_kmph = 0 THEN 1 ELSE 0 END) AS BIGINT) AS idle_readings,
       min(event_ts) AS first_reading, max(event_ts) AS last_reading,
       date_diff('microsecond', min(event_ts), max(event_ts)) / 3600e6 AS active_span_hours,
       sum(CASE WHEN speed_kmph > 5 THEN 1 ELSE 0 END) / count(*) AS moving_share
FROM curated WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2
""")
DEPOT_SERVICE_BACKLOG_SQL = _q("""
, lead AS (
  SELECT a.depot, CAST(date_trunc('week', a.event_date) AS DATE) AS week_start,
         (SELECT min(m.service_date) FROM fct_maint m
          WHERE m.vehicle_id = a.vehicle_id AND m.service_date >= a.event_date) - a.event_date AS d
  FROM alert_hist a WHERE a.event_date IS NOT NULL
)
SELECT depot, week_start, CAST(count(*) AS BIGINT) AS alerts,
       CAST(sum(CASE WHEN d <= 7 THEN 1 ELSE 0 END) AS BIGINT) AS serviced,
       CAST(sum(CASE WHEN d <= 7 THEN 0 ELSE 1 END) AS BIGINT) AS backlog
FROM lead GROUP BY 1, 2
""".replace("\n, lead AS", ", lead AS", 1))


TELEMETRY_QUALITY_BY_FILE_SQL = _q("""
, lines AS (
  SELECT file_path, max(arrived_ts) AS arrived_ts,
         CAST(sum(CASE WHEN kind IN ('accepted', 'rejected') THEN 1 ELSE 0 END) AS BIGINT) AS data_lines,
         CAST(sum(CASE WHEN kind = 'rejected' THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
         CAST(sum(CASE WHEN kind = 'accepted' THEN 1 ELSE 0 END) AS BIGINT) AS documents,
         CAST(sum(CASE WHEN kind = 'accepted' AND NOT starts_with(ltrim(line), '{') THEN 1 ELSE 0 END)
              AS BIGINT) AS not_objects
  FROM tel_class GROUP BY file_path
), docs AS (
  SELECT file_path,
         sum(CASE WHEN vehicle_id IS NULL THEN 1 ELSE 0 END) AS without_vehicle,
         sum(CASE WHEN event_ts IS NULL THEN 1 ELSE 0 END) AS without_time,
         sum(CASE WHEN fuel_pct > 100 OR engine_temp_c > 150 THEN 1 ELSE 0 END) AS implausible,
         sum(CASE WHEN date_diff('microsecond', event_ts, arrived_ts) > 24 * 3600e6 THEN 1 ELSE 0 END)
           AS late
  FROM tel_wide GROUP BY file_path
), copies AS (
  SELECT file_path, sum(n - 1) AS repeated_documents
  FROM (SELECT file_path, line, count(*) AS n FROM tel_class WHERE kind = 'accepted'
        GROUP BY file_path, line)
  GROUP BY file_path
)
SELECT l.file_path, l.arrived_ts, l.data_lines, l.rejected, l.documents, l.not_objects,
       CAST(coalesce(d.without_vehicle, 0) AS BIGINT) AS without_vehicle,
       CAST(coalesce(d.without_time, 0) AS BIGINT) AS without_time,
       CAST(coalesce(d.implausible, 0) AS BIGINT) AS implausible,
       CAST(coalesce(d.late, 0) AS BIGINT) AS late,
       CAST(coalesce(c.repeated_documents, 0) AS BIGINT) AS repeated_documents
FROM lines l LEFT JOIN docs d USING (file_path) LEFT JOIN copies c USING (file_path)
""".replace("\n, lines AS", ", lines AS", 1))


FAULT_CODE_WORK_TYPES_SQL = _q("""
, reports AS (
  SELECT DISTINCT vehicle_id, CAST(event_ts AS DATE) AS day, code
  FROM (SELECT vehicle_id, event_ts, unnest(dtc_codes) AS code FROM tel_wide
        WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL)
  WHERE code IS NOT NULL
), firsts AS (
  SELECT r.code, r.vehicle_id, r.day, m.work_order_id, m.service_date, m.work_type
  FROM reports r
  JOIN LATERAL (
    SELECT work_order_id, service_date, work_type FROM fct_maint m
    WHERE m.vehicle_id = r.vehicle_id AND m.service_date >= r.day
    ORDER BY service_date, work_order_id NULLS LAST, work_type LIMIT 1) m ON true
  WHERE m.service_date - r.day <= 14
), per_type AS (
  SELECT code, work_type, CAST(count(*) AS BIGINT) AS vehicle_days FROM firsts GROUP BY 1, 2
)
SELECT code, work_type, vehicle_days,
       vehicle_days / sum(vehicle_days) OVER (PARTITION BY code) AS share
FROM per_type
""".replace("\n, reports AS", ", reports AS", 1))


FUEL_ANOMALIES_SQL = _q("""
, ordered AS (
  SELECT vehicle_id, CAST(event_ts AS DATE) AS event_date, event_ts, fuel_pct, speed_kmph,
         lag(event_ts) OVER w AS prev_ts, lag(fuel_pct) OVER w AS prev_fuel
  FROM curated
  WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL AND fuel_pct IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_ts, file_path, line_no)
), pairs AS (
  SELECT vehicle_id, event_date,
         fuel_pct - prev_fuel > 5 AND coalesce(speed_kmph > 5, false) AS rise,
         fuel_pct - prev_fuel < -10
           AND date_diff('microsecond', prev_ts, event_ts) / 3600e6 <= 1 AS steep
  FROM ordered WHERE prev_ts IS NOT NULL
)
SELECT vehicle_id, event_date, CAST(count(*) AS BIGINT) AS pairs,
       CAST(sum(CASE WHEN rise THEN 1 ELSE 0 END) AS BIGINT) AS rises_while_moving,
       CAST(sum(CASE WHEN steep THEN 1 ELSE 0 END) AS BIGINT) AS steep_drops
FROM pairs GROUP BY 1, 2
HAVING sum(CASE WHEN rise THEN 1 ELSE 0 END) > 0 OR sum(CASE WHEN steep THEN 1 ELSE 0 END) > 0
""".replace("\n, ordered AS", ", ordered AS", 1))


IDLE_FUEL_BURN_SQL = _q("""
, ordered AS (
  SELECT vehicle_id, CAST(event_ts AS DATE) AS event_date, event_ts, fuel_pct, speed_kmph, rpm,
         lag(event_ts) OVER w AS prev_ts, lag(fuel_pct) OVER w AS prev_fuel,
         lag(speed_kmph) OVER w AS prev_speed, lag(rpm) OVER w AS prev_rpm
  FROM curated
  WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL AND fuel_pct IS NOT NULL
    AND speed_kmph IS NOT NULL AND rpm IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_ts, file_path, line_no)
)
SELECT vehicle_id, event_date, CAST(count(*) AS BIGINT) AS idle_pairs,
       sum(date_diff('microsecond', prev_ts, event_ts) / 3600e6) AS idle_hours,
       sum(greatest(prev_fuel - fuel_pct, 0.0)) AS idle_fuel_used_pct
FROM ordered
WHERE prev_ts IS NOT NULL AND speed_kmph = 0 AND rpm > 0 AND prev_speed = 0 AND prev_rpm > 0
GROUP BY 1, 2
""".replace("\n, ordered AS", ", ordered AS", 1))


DEPOT_WEEKLY_KPIS_SQL = _q("""
, base AS (
  SELECT depot, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
         CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles,
         CAST(sum(CASE WHEN max_engine_temp_c > 105 OR min_fuel_pct < 15
                        OR harsh_braking_events >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS alert_days
  FROM dwv WHERE event_date IS NOT NULL GROUP BY 1, 2
), lead AS (
  SELECT a.depot, CAST(date_trunc('week', a.event_date) AS DATE) AS week_start,
         avg((SELECT min(m.service_date) FROM fct_maint m
              WHERE m.vehicle_id = a.vehicle_id AND m.service_date >= a.event_date)
             - a.event_date) AS mean_days_to_service
  FROM alert_hist a WHERE a.event_date IS NOT NULL GROUP BY 1, 2
), down AS (
  SELECT v.depot, CAST(date_trunc('week', m.service_date) AS DATE) AS week_start,
         sum(m.downtime_hours) AS downtime_hours
  FROM fct_maint m JOIN vehicles v ON m.vehicle_id = v.vehicle_id
  WHERE m.service_date IS NOT NULL GROUP BY 1, 2
)
SELECT b.depot, b.week_start, b.vehicles, b.alert_days,
       b.alert_days / b.vehicles AS alert_days_per_vehicle, l.mean_days_to_service,
       d.downtime_hours, d.downtime_hours / b.vehicles AS downtime_per_vehicle
FROM base b
LEFT JOIN lead l ON l.depot IS NOT DISTINCT FROM b.depot AND l.week_start = b.week_start
LEFT JOIN down d ON d.depot IS NOT DISTINCT FROM b.depot AND d.week_start = b.week_start
""".replace("\n, base AS", ", base AS", 1))


TASK_HISTORY_SQL = """
SELECT *, date_diff('microsecond', started_ts, finished_ts) / 1e6 AS duration_s
FROM task_runs ORDER BY scheduled_ts DESC NULLS LAST, run_id DESC NULLS LAST LIMIT 20
"""

CURATION_DELAY_SQL = """
WITH loads AS (
  SELECT *, row_number() OVER () AS row_id,
         CASE target WHEN 'vehicles' THEN 'vehicles_task' WHEN 'maintenance' THEN 'maintenance_task'
                     WHEN 'telemetry_raw' THEN 'telemetry_task' END AS task
  FROM load_history
), first_run AS (
  SELECT row_id, min({'started_ts': started_ts, 'run_id': run_id, 'finished_ts': finished_ts}) AS run
  FROM loads JOIN task_runs ON task = task_name AND started_ts >= loaded_ts
  WHERE state = 'SUCCEEDED' AND finished_ts IS NOT NULL GROUP BY 1
), failures AS (
  SELECT l.row_id, count(*) AS n
  FROM loads l LEFT JOIN first_run f ON l.row_id = f.row_id
  JOIN task_runs t ON task = task_name AND t.started_ts >= loaded_ts
    AND (run IS NULL OR t.started_ts < run.started_ts)
  WHERE state IN ('FAILED', 'CANCELLED') GROUP BY 1
)
SELECT load_id, path, target, loaded_ts, run.finished_ts AS curated_ts,
       date_diff('microsecond', loaded_ts, run.finished_ts) / 6e7 AS delay_minutes,
       coalesce(n, 0) AS failed_runs
FROM loads LEFT JOIN first_run USING (row_id) LEFT JOIN failures USING (row_id)
"""

TELEMETRY_CLEAN_SQL = FLEET_MODEL_CTES + """
SELECT DISTINCT nullif(upper(trim(vehicle_id, ' ')), '') AS vehicle_id, event_ts, speed_kmph,
       engine_temp_c, rpm, fuel_pct, harsh_braking
FROM curated
WHERE nullif(trim(vehicle_id, ' '), '') IS NOT NULL AND event_ts IS NOT NULL
  AND coalesce(fuel_pct, 0) <= 100 AND coalesce(engine_temp_c, 0) <= 150
"""

DEPOT_CHARGEBACK_SQL = FLEET_MODEL_CTES + """
, orders AS (
  SELECT *, row_number() OVER () AS order_id FROM mnt_class WHERE kind = 'accepted'
  QUALIFY work_order_id IS NULL OR row_number() OVER (
    PARTITION BY work_order_id ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
), held AS (
  SELECT order_id, arg_max({'name': v.depot}, {'a': v.arrived_ts, 'f': v.file_path, 'l': v.line_no}) AS depot
  FROM orders o JOIN veh_arrivals v ON v.vehicle_id = o.vehicle_id
    AND v.arrived_ts < o.service_date + INTERVAL 1 DAY GROUP BY 1
)
SELECT depot.name AS depot, CAST(date_trunc('month', service_date) AS DATE) AS month,
       count(*) AS work_orders, sum(labour_hours) AS labour_hours,
       CAST(sum(parts_cost_inr) AS DECIMAL(38,0)) AS parts_cost_inr, sum(downtime_hours) AS downtime_hours
FROM orders LEFT JOIN held USING (order_id) GROUP BY 1, 2
"""

_KM = ("2 * 6371 * asin(sqrt(least(1, sin(radians({2} - {0}) / 2) ** 2 + cos(radians({0})) * cos(radians({2})) "
       "* sin(radians({3} - {1}) / 2) ** 2)))")

VEHICLE_TRIPS_SQL = FLEET_MODEL_CTES + f"""
, ordered AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts, file_path, line_no) AS before
  FROM tel_wide WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR event_ts > before + INTERVAL 15 MINUTE)
    OVER (PARTITION BY vehicle_id ORDER BY event_ts, file_path, line_no) AS trip FROM ordered
), places AS (
  SELECT * FROM numbered WHERE gps_lat IS NOT NULL AND gps_lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_ts ORDER BY file_path, line_no) = 1
), steps AS (
  SELECT *, lag(gps_lat) OVER w AS from_lat, lag(gps_lon) OVER w AS from_lon
  FROM places WINDOW w AS (PARTITION BY vehicle_id, trip ORDER BY event_ts)
), distances AS (
  SELECT vehicle_id, trip, sum({_KM.format('from_lat', 'from_lon', 'gps_lat', 'gps_lon')}) AS km
  FROM steps WHERE from_lat IS NOT NULL GROUP BY 1, 2
)
SELECT vehicle_id, min(event_ts) AS trip_start, max(event_ts) AS trip_end, count(*) AS readings,
       coalesce(any_value(km), 0) AS distance_km, max(speed_kmph) AS max_speed_kmph,
       count(*) FILTER (harsh_braking) AS harsh_braking_events
FROM numbered LEFT JOIN distances USING (vehicle_id, trip) GROUP BY vehicle_id, trip
"""

_TRUE, _FALSE = "('true', 'yes', '1')", "('false', 'no', '0')"
_SALES_NUMBER = "-?[0-9]+([.][0-9]+)?"

# Accepted fuel-card sales, as further CTEs.
SALES_CTES = f"""
sale_fields AS (
  SELECT path AS file_path, line_no, record,
         list_transform(regexp_extract_all(',' || record, ',({_FIELD})', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                            ELSE f END, '')) AS fs
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS record FROM pos_lines)
  WHERE regexp_full_match(path, '.*pos.*[.]csv') AND line_no > 1 AND NOT regexp_full_match(record, '\\s*')
    AND regexp_full_match(record, '{_FIELD}(?:,{_FIELD})*')
), sale_values AS (
  SELECT *, fs[1] AS transaction_id, fs[2] AS vehicle_id,
         CASE WHEN regexp_full_match(fs[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_CAST(fs[3] AS TIMESTAMP) END AS sold_at, fs[4] AS station,
         CASE WHEN regexp_full_match(fs[5], '{_SALES_NUMBER}') THEN TRY_CAST(fs[5] AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(fs[6], '{_SALES_NUMBER}') THEN TRY_CAST(fs[6] AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(fs[7], '{_SALES_NUMBER}') THEN TRY_CAST(fs[7] AS DECIMAL(10,2)) END AS litres,
         CASE WHEN regexp_full_match(fs[8], '{_SALES_NUMBER}') THEN TRY_CAST(fs[8] AS DECIMAL(12,2)) END AS amount_inr,
         CASE WHEN regexp_full_match(fs[9], '-?[0-9]+') THEN TRY_CAST(fs[9] AS BIGINT) END AS odometer_km,
         CASE WHEN lower(fs[10]) IN {_TRUE} THEN true WHEN lower(fs[10]) IN {_FALSE} THEN false END AS pin_entered
  FROM sale_fields WHERE len(fs) = 10
), sales AS (
  SELECT * FROM sale_values
  WHERE (fs[3] IS NULL OR sold_at IS NOT NULL) AND (fs[5] IS NULL OR lat IS NOT NULL)
    AND (fs[6] IS NULL OR lon IS NOT NULL) AND (fs[7] IS NULL OR litres IS NOT NULL)
    AND (fs[8] IS NULL OR amount_inr IS NOT NULL) AND (fs[9] IS NULL OR odometer_km IS NOT NULL)
    AND (fs[10] IS NULL OR pin_entered IS NOT NULL)
)"""

LOAD_POS_TRANSACTIONS_SQL = f"""WITH {SALES_CTES}
SELECT file_path, line_no, transaction_id, vehicle_id, sold_at, station, lat, lon, litres, amount_inr,
       odometer_km, pin_entered, (SELECT max(arrived_ts) FROM pos_lines) AS load_ts
FROM sales
"""

FUEL_CARD_AUDIT_SQL = f"""{FLEET_MODEL_CTES}, {SALES_CTES}
SELECT s.file_path, s.line_no, transaction_id, s.vehicle_id, sold_at, count(*) AS readings,
       min({_KM.format('lat', 'lon', 'gps_lat', 'gps_lon')}) AS nearest_km
FROM sales s JOIN tel_wide t ON s.vehicle_id = t.vehicle_id
  AND t.event_ts BETWEEN sold_at - INTERVAL 30 MINUTE AND sold_at + INTERVAL 30 MINUTE
WHERE lat IS NOT NULL AND lon IS NOT NULL AND gps_lat IS NOT NULL AND gps_lon IS NOT NULL
GROUP BY ALL HAVING nearest_km > 50
"""

SERVICE_DISTANCE_SQL = f"""{FLEET_MODEL_CTES}, {SALES_CTES}
, read AS (
  SELECT vehicle_id, sold_at AS read_at, max(odometer_km) AS km FROM sales
  WHERE vehicle_id IS NOT NULL AND sold_at IS NOT NULL AND odometer_km IS NOT NULL GROUP BY 1, 2
), kept AS (
  SELECT * FROM read QUALIFY km >= max(km) OVER (PARTITION BY vehicle_id ORDER BY read_at)
), services AS (
  SELECT DISTINCT vehicle_id, work_type, service_date FROM fct_maint
  WHERE vehicle_id IS NOT NULL AND work_type IS NOT NULL AND service_date IS NOT NULL
), around AS (
  SELECT s.*, (SELECT max({{'read_at': read_at, 'km': km}}) FROM kept k
               WHERE k.vehicle_id = s.vehicle_id AND read_at < service_date) AS a,
         (SELECT min({{'read_at': read_at, 'km': km}}) FROM kept k
          WHERE k.vehicle_id = s.vehicle_id AND read_at >= service_date) AS b
  FROM services s
), known AS (
  SELECT *, CASE WHEN b.read_at = service_date THEN b.km
                 ELSE a.km + (b.km - a.km) * (date_diff('microsecond', a.read_at, CAST(service_date AS TIMESTAMP))
                                              / date_diff('microsecond', a.read_at, b.read_at)) END AS km
  FROM around
)
SELECT vehicle_id, work_type, service_date, lag(service_date) OVER w AS previous_date,
       service_date - lag(service_date) OVER w AS days, km - lag(km) OVER w AS km
FROM known WINDOW w AS (PARTITION BY vehicle_id, work_type ORDER BY service_date)
QUALIFY previous_date IS NOT NULL
"""


SENSOR_DRIFT_SQL = f"""WITH clean AS ({TELEMETRY_CLEAN_SQL}), readings AS (
  SELECT vehicle_id, event_ts, engine_temp_c AS t, CAST(round(engine_temp_c * 1000000) AS HUGEINT) AS m
  FROM clean WHERE engine_temp_c IS NOT NULL
), sides AS (
  SELECT vehicle_id, event_ts, count(*) OVER whole AS n, sum(m) OVER whole AS s,
         min(t) OVER whole < max(t) OVER whole AS varies,
         count(*) OVER earlier AS n1, coalesce(sum(m) OVER earlier, 0) AS s1
  FROM readings WINDOW whole AS (PARTITION BY vehicle_id), earlier AS (
    PARTITION BY vehicle_id ORDER BY event_ts
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
), best AS (
  SELECT * FROM sides WHERE varies AND n1 >= 30 AND n - n1 >= 30
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY
    CAST(s1 * n - s * n1 AS DOUBLE) * CAST(s1 * n - s * n1 AS DOUBLE) / n1 / (n - n1) DESC, event_ts) = 1
)
SELECT vehicle_id, event_ts AS split_at, s1 / n1 / 1000000 AS mean_before,
       (s - s1) / (n - n1) / 1000000 AS mean_after, n AS readings,
       abs((s - s1) / (n - n1) - s1 / n1) > 5000000 AS shifted
FROM best
"""

FAULT_ESCALATION_STREAM_SQL = FLEET_MODEL_CTES + """
, faults AS (
  SELECT vehicle_id, event_ts, unnest(dtc_codes) AS code FROM tel_wide
  WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
), reports AS (
  SELECT vehicle_id, event_ts, list(code) AS codes FROM faults WHERE code IS NOT NULL GROUP BY 1, 2
), begun AS (
  SELECT *, coalesce(event_ts > lag(event_ts) OVER v + INTERVAL 24 HOUR, true) AS begins
  FROM reports WINDOW v AS (PARTITION BY vehicle_id ORDER BY event_ts)
), numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS episode FROM begun
)
SELECT vehicle_id, min(event_ts) AS episode_start, list_sort(list(event_ts))[3] AS escalated_at,
       max(event_ts) AS last_report, count(*) AS reports, list_sort(list_distinct(flatten(list(codes)))) AS codes
FROM numbered GROUP BY vehicle_id, episode HAVING count(*) >= 3
"""

TIME_TO_FAILURE_SQL = FLEET_MODEL_CTES + """
, services AS (
  SELECT DISTINCT vehicle_id, work_type, service_date AS d FROM fct_maint
  WHERE vehicle_id IS NOT NULL AND work_type IS NOT NULL AND service_date < DATE '2025-07-01'
), ends AS (
  SELECT *, least(lead(d) OVER (PARTITION BY vehicle_id, work_type ORDER BY d), DATE '2025-07-01') AS stop,
    (SELECT min(CAST(reported_ts AS DATE)) FROM breakdowns b WHERE b.vehicle_id = services.vehicle_id
       AND CAST(reported_ts AS DATE) > services.d AND reported_ts < DATE '2025-07-01') AS failed
  FROM services
), spells AS (
  SELECT work_type, coalesce(failed <= stop, false) AS fails,
         date_diff('day', d, CASE WHEN failed <= stop THEN failed ELSE stop END) AS days FROM ends
), points AS (
  SELECT work_type, days, count(*) FILTER (fails) AS failures,
         (SELECT count(*) FROM spells o WHERE o.work_type = s.work_type AND o.days >= s.days) AS at_risk
  FROM spells s GROUP BY work_type, days
)
SELECT work_type, days, at_risk, failures, product(1 - failures / at_risk) OVER (PARTITION BY work_type ORDER BY days) AS survival
FROM points WHERE failures > 0
"""


FLEET_AVAILABILITY_SQL = FLEET_MODEL_CTES + """
, orders AS (
  SELECT * FROM mnt_class WHERE kind = 'accepted'
  QUALIFY work_order_id IS NULL OR row_number() OVER (
    PARTITION BY work_order_id ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
), days AS (
  SELECT CAST(unnest(generate_series(DATE '2025-05-01', DATE '2025-06-30', INTERVAL 1 DAY)) AS DATE) AS day
), fleet AS (
  SELECT day, vehicle_id, arg_max({'name': depot}, {'a': arrived_ts, 'f': file_path, 'l': line_no}) AS depot
  FROM days JOIN veh_arrivals ON arrived_ts < day + INTERVAL 1 DAY WHERE vehicle_id IS NOT NULL GROUP BY 1, 2
), downtime AS (
  SELECT day, vehicle_id, max(least(24, downtime_hours - 24 * (day - service_date))) AS hours
  FROM days JOIN orders ON service_date <= day AND downtime_hours > 24 * (day - service_date) GROUP BY 1, 2
)
SELECT day, depot.name AS depot, count(*) AS vehicles, coalesce(sum(hours), 0) AS hours_out,
       1 - coalesce(sum(hours), 0) / (24 * count(*)) AS availability
FROM fleet LEFT JOIN downtime USING (day, vehicle_id) GROUP BY 1, 2
"""

RUNNING_COSTS_SQL = f"""{FLEET_MODEL_CTES}, {SALES_CTES}
, arrived AS (SELECT DISTINCT path AS file_path, line_no, arrived_ts FROM pos_lines), sold AS (
  SELECT * FROM sales JOIN arrived USING (file_path, line_no)
  QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
), orders AS (
  SELECT * FROM mnt_class WHERE kind = 'accepted'
  QUALIFY work_order_id IS NULL OR row_number() OVER (
    PARTITION BY work_order_id ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
), read AS (
  SELECT vehicle_id, sold_at, max(odometer_km) AS km FROM sold
  WHERE vehicle_id IS NOT NULL AND sold_at IS NOT NULL AND odometer_km IS NOT NULL GROUP BY 1, 2
), kept AS (
  SELECT * FROM read QUALIFY km >= max(km) OVER (PARTITION BY vehicle_id ORDER BY sold_at)
), steps AS (
  SELECT vehicle_id, sold_at, km - lag(km) OVER w AS km,
         ceil(date_diff('microsecond', lag(sold_at) OVER w, sold_at) / 864e8) AS days
  FROM kept WINDOW w AS (PARTITION BY vehicle_id ORDER BY sold_at)
), amounts AS (
  SELECT vehicle_id, CAST(date_trunc('month', sold_at) AS DATE) AS month, litres, amount_inr AS fuel_inr,
         NULL AS parts_inr, NULL AS km FROM sold
  UNION ALL SELECT vehicle_id, CAST(date_trunc('month', service_date) AS DATE), NULL, NULL, parts_cost_inr, NULL FROM orders
  UNION ALL SELECT vehicle_id, CAST(date_trunc('month', sold_at) AS DATE), NULL, NULL, NULL, km
  FROM steps WHERE km <= 1500 * days
)
SELECT vehicle_id, month, coalesce(sum(litres), 0) AS litres, coalesce(sum(fuel_inr), 0) AS fuel_inr,
       coalesce(sum(parts_inr), 0) AS parts_inr, sum(km) AS km,
       (coalesce(sum(fuel_inr), 0) + coalesce(sum(parts_inr), 0)) / nullif(CAST(sum(km) AS DOUBLE), 0) AS cost_per_km
FROM amounts GROUP BY 1, 2
"""

UNASSIGNED_SALES_SQL = f"""{FLEET_MODEL_CTES}, {SALES_CTES}
, known AS (SELECT DISTINCT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL), unknown AS (
  SELECT * FROM sales WHERE vehicle_id IS NULL OR vehicle_id NOT IN (SELECT vehicle_id FROM known)
), near AS (
  SELECT s.file_path, s.line_no, t.vehicle_id, abs(date_diff('microsecond', sold_at, event_ts)) AS apart,
         {_KM.format('lat', 'lon', 'gps_lat', 'gps_lon')} AS km
  FROM unknown s JOIN tel_wide t ON t.event_ts BETWEEN sold_at - INTERVAL 30 MINUTE AND sold_at + INTERVAL 30 MINUTE
  WHERE t.vehicle_id IN (SELECT vehicle_id FROM known)
    AND lat IS NOT NULL AND lon IS NOT NULL AND gps_lat IS NOT NULL AND gps_lon IS NOT NULL
), best AS (
  SELECT file_path, line_no, count(DISTINCT vehicle_id) AS candidates,
         min({{'km': km, 'apart': apart, 'vehicle_id': vehicle_id}}) AS nearest
  FROM near WHERE km <= 10 GROUP BY 1, 2
)
SELECT file_path, line_no, transaction_id, vehicle_id, nearest.vehicle_id AS likely_vehicle_id,
       nearest.km AS nearest_km, coalesce(candidates, 0) AS candidates
FROM unknown LEFT JOIN best USING (file_path, line_no)
"""


WORKSHOP_LOAD_SQL = f"""{FLEET_MODEL_CTES}
, orders AS (
  SELECT * FROM mnt_class WHERE kind = 'accepted'
  QUALIFY work_order_id IS NULL OR row_number() OVER (
    PARTITION BY work_order_id ORDER BY arrived_ts DESC, file_path DESC, line_no DESC) = 1
), out AS (
  SELECT vehicle_id, service_date, CAST(service_date AS TIMESTAMP) AS start,
         least(CAST(service_date AS TIMESTAMP) + to_minutes(CAST(ceil(least(downtime_hours, 1e6) * 60) AS BIGINT)),
               TIMESTAMP '2025-07-01') AS stop
  FROM orders WHERE vehicle_id IS NOT NULL AND downtime_hours > 0
), marks AS (
  SELECT start AS mark FROM out UNION SELECT stop FROM out UNION SELECT TIMESTAMP '2025-05-01' UNION SELECT TIMESTAMP '2025-06-01'
), slices AS (
  SELECT mark, lead(mark) OVER (ORDER BY mark) AS until FROM marks
  WHERE mark BETWEEN TIMESTAMP '2025-05-01' AND TIMESTAMP '2025-07-01'
), away AS (
  SELECT mark, until, vehicle_id, min(service_date) AS since_day FROM slices JOIN out ON start <= mark AND mark < stop
  WHERE until IS NOT NULL GROUP BY 1, 2, 3
), placed AS (
  SELECT mark, until, a.vehicle_id,
         arg_max({{'name': depot}}, {{'a': arrived_ts, 'f': file_path, 'l': line_no}}).name AS depot
  FROM away a LEFT JOIN veh_arrivals v ON a.vehicle_id = v.vehicle_id AND arrived_ts < since_day + INTERVAL 1 DAY
  GROUP BY 1, 2, 3
), levels AS (
  SELECT depot, CAST(date_trunc('month', mark) AS DATE) AS month, mark, count(*) AS n,
         date_diff('minute', mark, until) / 60 AS hours
  FROM placed GROUP BY depot, mark, until
), tops AS (SELECT *, max(n) OVER (PARTITION BY depot, month) AS top FROM levels)
SELECT depot, month, max(n) AS most_out, min(mark) FILTER (n = top) AS since,
       sum(hours) FILTER (n = top) AS hours_at_most, sum(n * hours) AS vehicle_hours
FROM tops GROUP BY depot, month
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name, for the jobs whose result SQL can state."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
