"""Typing of telemetry JSON fields with variant expressions.

A document is parsed once into a VARIANT.  Typing then runs in two steps:
:func:`field_lookups` reads each field once by path (as JSON text and as a
string), and :func:`typed_fields` applies the rules below to those values.
The rules tolerate the devices' habits:

* numbers may be JSON numbers or strings holding a decimal number; anything
  else (``"n/a"``, booleans, objects) is NULL;
* booleans must be JSON ``true`` or ``false``;
* strings must be JSON strings and are kept exactly;
* times are ``yyyy-MM-dd`` then ``T`` or a space then ``HH:mm:ss`` with an
  optional fraction; a trailing ``Z`` or ``+hh:mm`` is ignored so the written
  wall-clock time is kept.  Epoch numbers and other forms are NULL.

Keys are case-sensitive and a missing key or JSON null gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_TEXT = "^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?\\z"
_TIME_TEXT = ("^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]"
              "([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?\\z")

# (name, JSON path, kind) of the wide reading, in output order.
READING_FIELDS = [
    ("vehicle_id", "$.vehicle_id", "string"),
    ("event_ts", "$.event_ts", "time"),
    ("timestamp", "$.timestamp", "time"),
    ("gps_lat", "$.gps.lat", "number"),
    ("gps_lon", "$.gps.lon", "number"),
    ("speed_kmph", "$.speed_kmph", "number"),
    ("engine_temp_c", "$.engine_temp_c", "number"),
    ("rpm", "$.rpm", "whole"),
    ("fuel_pct", "$.fuel_pct", "number"),
    ("coolant_ok", "$.coolant_ok", "boolean"),
    ("dtc_codes", "$.dtc_codes", "array"),
    ("harsh_braking", "$.harsh_braking", "boolean"),
]


def accept_repeated_keys(rows: DataFrame) -> None:
    """Let the session of `rows` parse objects that repeat a key; the last value counts.

    JSON allows them and some devices send them.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def field(doc: Column, path: str) -> Column:
    """The variant at a JSON path, NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def has_key(doc: Column, key: str) -> Column:
    """True when the object has the key, even if its value is JSON null."""
    return field(doc, f"$.{key}").isNotNull()


def field_lookups(doc: Column, fields: tuple[str, ...] = ()) -> list[Column]:
    """One path lookup per value the typing rules need, for some reading columns or all.

    ``_j_<name>`` is the field as JSON text (strings keep their quotes) and
    ``_s_<name>`` the field cast to text.
    """
    needed = {*fields, "timestamp"} if "event_ts" in fields else set(fields)
    out = []
    for name, path, kind in READING_FIELDS:
        if needed and name not in needed:
            continue
        if kind in ("string", "time", "boolean"):
            out.append(F.to_json(field(doc, path)).alias(f"_j_{name}"))
        if kind in ("string", "time", "number", "whole"):
            out.append(F.try_variant_get(doc, path, "string").alias(f"_s_{name}"))
        if kind == "array":
            out.append(F.try_variant_get(doc, path, "array<string>").alias(f"_a_{name}"))
    return out


def _string(name: str) -> Column:
    return F.when(F.startswith(F.col(f"_j_{name}"), F.lit('"')), F.col(f"_s_{name}"))


def _number(name: str) -> Column:
    text = F.col(f"_s_{name}")
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def _boolean(name: str) -> Column:
    text = F.col(f"_j_{name}")
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def time_text(text: Column) -> Column:
    """A zone-less timestamp from text in the accepted time shapes."""
    day = F.regexp_extract(text, _TIME_TEXT, 1)
    clock = F.regexp_extract(text, _TIME_TEXT, 2)
    return F.when(text.rlike(_TIME_TEXT),
                  F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz"))


def typed_fields(fields: tuple[str, ...] = ()) -> list[Column]:
    """The eleven wide reading columns, or some, from the lookups of :func:`field_lookups`.

    event_ts comes from key event_ts when that yields a time, else from key
    timestamp; rpm is rounded half away from zero.
    """
    typed = {
        "vehicle_id": _string("vehicle_id"),
        "event_ts": F.coalesce(time_text(_string("event_ts")), time_text(_string("timestamp"))),
        "gps_lat": _number("gps_lat"),
        "gps_lon": _number("gps_lon"),
        "speed_kmph": _number("speed_kmph"),
        "engine_temp_c": _number("engine_temp_c"),
        "rpm": F.round(_number("rpm"), 0).try_cast("bigint"),
        "fuel_pct": _number("fuel_pct"),
        "coolant_ok": _boolean("coolant_ok"),
        "dtc_codes": F.col("_a_dtc_codes"),
        "harsh_braking": _boolean("harsh_braking"),
    }
    return [typed[name].alias(name) for name in fields or typed]
