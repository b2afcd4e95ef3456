"""Column lists and Spark types of the fleet tables.

Every column is nullable: the feeds declare no keys or NOT NULL constraints.
"""

from pyspark.sql import types as T

# Vehicle snapshot columns, in file order.
VEHICLE_COLUMNS = [
    "vehicle_id", "vin", "registration_no", "make", "model", "year",
    "depot", "status", "odometer_km", "fuel_type", "last_updated",
]

# Work-order columns, in file order.
MAINTENANCE_COLUMNS = [
    "work_order_id", "vehicle_id", "service_date", "work_type", "technician",
    "labour_hours", "parts_cost_inr", "downtime_hours", "notes",
]

# Curated (seven-column) telemetry reading.
CURATED_TELEMETRY_COLUMNS = [
    "vehicle_id", "event_ts", "speed_kmph", "engine_temp_c", "rpm",
    "fuel_pct", "harsh_braking",
]

# Wide telemetry reading, as flattened from one JSON document.
WIDE_TELEMETRY_COLUMNS = [
    "vehicle_id", "event_ts", "gps_lat", "gps_lon", "speed_kmph",
    "engine_temp_c", "rpm", "fuel_pct", "coolant_ok", "dtc_codes",
    "harsh_braking",
]

# Every fact row keeps the location of the line it came from.
SOURCE_COLUMNS = ["file_path", "line_no"]

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_ts", T.TimestampNTZType()),
])

VEHICLE_TYPES = {
    "vehicle_id": "string", "vin": "string", "registration_no": "string",
    "make": "string", "model": "string", "year": "bigint", "depot": "string",
    "status": "string", "odometer_km": "bigint", "fuel_type": "string",
    "last_updated": "date",
}

MAINTENANCE_TYPES = {
    "work_order_id": "string", "vehicle_id": "string", "service_date": "date",
    "work_type": "string", "technician": "string", "labour_hours": "double",
    "parts_cost_inr": "decimal(38,0)", "downtime_hours": "double",
    "notes": "string",
}

# Fuel-card sales, in file order.
SALES_TYPES = {
    "transaction_id": "string", "vehicle_id": "string", "sold_at": "timestamp_ntz",
    "station": "string", "lat": "double", "lon": "double", "litres": "decimal(10,2)",
    "amount_inr": "decimal(12,2)", "odometer_km": "bigint", "pin_entered": "boolean",
}

_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "date": T.DateType(),
    "double": T.DoubleType(), "decimal(38,0)": T.DecimalType(38, 0),
    "decimal(10,2)": T.DecimalType(10, 2), "decimal(12,2)": T.DecimalType(12, 2),
    "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
}


def spark_type(name):
    """Spark type object of a simple type name used in this module."""
    return _TYPES[name]


VEHICLE_LANDING_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, spark_type(t)) for c, t in VEHICLE_TYPES.items()]
    + [T.StructField("load_ts", T.TimestampNTZType())]
)

MAINTENANCE_LANDING_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, spark_type(t)) for c, t in MAINTENANCE_TYPES.items()]
    + [T.StructField("load_ts", T.TimestampNTZType())]
)

SALES_LANDING_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, spark_type(t)) for c, t in SALES_TYPES.items()]
    + [T.StructField("load_ts", T.TimestampNTZType())]
)

TELEMETRY_RAW_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("data", T.StringType()),
    T.StructField("load_ts", T.TimestampNTZType()),
])

CURATED_TELEMETRY_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("speed_kmph", T.DoubleType()),
    T.StructField("engine_temp_c", T.DoubleType()),
    T.StructField("rpm", T.LongType()),
    T.StructField("fuel_pct", T.DoubleType()),
    T.StructField("harsh_braking", T.BooleanType()),
])

REJECT_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("record", T.StringType()),
    T.StructField("error", T.StringType()),
])
