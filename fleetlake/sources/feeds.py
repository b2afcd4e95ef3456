"""Landing rules of the CSV and JSON feeds.

A load reads the lines of the files that match a feed's pattern and sorts
each line into one of four kinds:

* ``header``   - the first line of a CSV file;
* ``blank``    - empty or only white space; ignored, never a reject;
* ``accepted`` - lands as one typed row;
* ``rejected`` - fails to parse or convert; kept with a reason for reports.

CSV fields are comma-separated and may be double-quoted, with a doubled quote
standing for one quote.  Fields fill the columns by position, text is kept
exactly and an empty field is NULL.  All of this is done with built-in column
expressions (regular expressions and higher-order functions), so a load is a
single narrow projection that runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake import schemas
from fleetlake.functions.json_fields import accept_repeated_keys
from fleetlake.functions.once import compute_once
from fleetlake.sources import stage

HEADER, BLANK, ACCEPTED, REJECTED = "header", "blank", "accepted", "rejected"

# One CSV field: a quoted field with doubled quotes inside, or plain text
# without commas or quotes.  Possessive quantifiers keep matching linear.
_FIELD = '(?:"(?:[^"]|"")*+"|[^,"]*+)'
_WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# Every field is preceded by a comma once the line is prefixed with one, so
# no match is empty (an empty first field would otherwise be skipped).
_FIELD_AFTER_COMMA = f",({_FIELD})"

# Patterns end with \\z: a dollar sign would let a line break through at the end.
_INTEGER = "^-?[0-9]+\\z"
_DECIMAL = "^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)\\z"
_TIMESTAMP = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?\\z"
_BOOLEAN = "^(?i:true|yes|1|false|no|0)\\z"
_BLANK = "^\\s*\\z"


@dataclass(frozen=True)
class CsvFeed:
    """A positional CSV feed: target table, file pattern and typed columns.

    `columns` pairs each column name with one of ``string``, ``bigint``,
    ``double``, ``decimal(p,s)``, ``boolean``, ``timestamp_ntz`` or ``date``.
    Dates are tried against `date_formats` in order; the first real date wins.
    Digits beyond a decimal's scale are rounded; a scale of 0 takes whole
    numbers only.  `number` and `time` are the shapes that numbers with a
    fraction and times must have.
    """

    target: str
    pattern: str
    columns: tuple[tuple[str, str], ...]
    date_formats: tuple[str, ...] = ("yyyy-MM-dd",)
    number: str = _DECIMAL
    time: str = _TIMESTAMP

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


VEHICLES_FEED = CsvFeed(
    target=stage.VEHICLES_TARGET,
    pattern=stage.VEHICLES_PATTERN,
    columns=tuple(schemas.VEHICLE_TYPES.items()),
)

# Service dates come year-first in some files and day-first in others.
MAINTENANCE_FEED = CsvFeed(
    target=stage.MAINTENANCE_TARGET,
    pattern=stage.MAINTENANCE_PATTERN,
    columns=tuple(schemas.MAINTENANCE_TYPES.items()),
    date_formats=("yyyy-MM-dd", "dd-MM-yyyy"),
)

# Fuel-card sales as the tills export them.
SALES_FEED = CsvFeed(
    target=stage.SALES_TARGET,
    pattern=stage.SALES_PATTERN,
    columns=tuple(schemas.SALES_TYPES.items()),
    number="^-?[0-9]+(?:[.][0-9]+)?\\z",
    time="^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z",
)


_COLUMN_KINDS = {
    "int": "bigint", "integer": "bigint", "long": "bigint", "bigint": "bigint",
    "float": "double", "real": "double", "double": "double",
    "timestamp": "timestamp_ntz", "datetime": "timestamp_ntz", "timestamp_ntz": "timestamp_ntz",
    "boolean": "boolean", "bool": "boolean", "string": "string", "date": "date",
}


def _column_kind(text: str) -> str:
    """The type that a caller's column type stands for."""
    kind = text.lower().replace(" ", "")
    number = re.fullmatch(r"(?:decimal|numeric|number)(?:\(([0-9]+)(?:,([0-9]+))?\))?", kind)
    if number:
        return f"decimal({number[1] or 38},{number[2] or 0})"
    if kind not in _COLUMN_KINDS:
        raise ValueError(f"unsupported column type {text!r}")
    return _COLUMN_KINDS[kind]


def feed_from_ddl(target: str, pattern: str, ddl: str,
                  date_formats: tuple[str, ...] = ("yyyy-MM-dd",), **shapes: str) -> CsvFeed:
    """Build a feed from a caller's column list such as ``"id string, price decimal(10,2)"``.

    `shapes` may give other patterns for `number` and `time`.
    """
    parts = [part.split(None, 1) for part in re.split(r",(?![^(]*\))", ddl) if part.strip()]
    return CsvFeed(target=target, pattern=pattern,
                   columns=tuple((name, _column_kind(kind)) for name, kind in parts),
                   date_formats=tuple(date_formats), **shapes)


def timestamp_literal(value) -> Column:
    """A zone-less timestamp column from a datetime, an ISO string or a Column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def _format_regex(fmt: str) -> str:
    """Shape of a fixed-width date pattern: letters become digits."""
    return "^" + "".join("[0-9]" if ch.isalpha() else re.escape(ch) for ch in fmt) + "\\z"


def _unquote(field: Column) -> Column:
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(field.startswith('"'), inner).otherwise(field)
    return F.nullif(text, F.lit(""))


def typed(raw: Column, kind: str, feed: CsvFeed) -> tuple[Column, Column]:
    """(typed value, ok flag) of one raw text field."""
    if kind == "string":
        return raw, F.lit(True)
    if kind == "bigint":
        value = F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))
    elif kind == "double":
        value = F.when(raw.rlike(feed.number), raw.try_cast("double"))
    elif kind.startswith("decimal"):
        shape = _INTEGER if kind.endswith(",0)") else feed.number
        value = F.when(raw.rlike(shape), raw.try_cast(kind))
    elif kind == "timestamp_ntz":
        value = F.when(raw.rlike(feed.time), raw.try_cast(kind))
    elif kind == "boolean":
        value = F.when(raw.rlike(_BOOLEAN), raw.try_cast(kind))
    elif kind == "date":
        value = F.coalesce(*[
            F.when(raw.rlike(_format_regex(fmt)),
                   F.call_function("try_to_date", raw, F.lit(fmt)))
            for fmt in feed.date_formats])
    else:
        raise ValueError(kind)
    return value, raw.isNull() | value.isNotNull()


def csv_fields(record: Column) -> Column:
    """The fields of a well-formed line as text, NULL where empty."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.transform(raw, _unquote)


def well_formed(record: Column) -> Column:
    """True when a line's quotes are balanced and enclose whole fields."""
    return record.rlike(_WELL_FORMED)


def classify_csv_lines(lines: DataFrame, feed: CsvFeed) -> DataFrame:
    """Sort the lines of a feed's files into header, blank, accepted, rejected.

    Returns ``target, file_path, line_no, arrived_ts, record, kind, error``
    followed by the feed's typed columns (NULL unless accepted).
    """
    record = F.regexp_replace(F.col("line"), "\r\\z", "")
    base = (lines.where(stage.matches_pattern(F.col("path"), feed.pattern))
            .select(F.col("path").alias("file_path"), "line_no", "arrived_ts",
                    record.alias("record")))
    keep = ["file_path", "line_no", "arrived_ts", "record"]
    with_fields = compute_once(base, keep, [
        csv_fields(F.col("record")).alias("_fields"),
        well_formed(F.col("record")).alias("_well_formed")])
    fields = F.col("_fields")
    n = len(feed.columns)
    checks = [
        F.when(~F.col("_well_formed"), F.lit("malformed quoting")),
        F.when(F.size(fields) != n,
               F.concat(F.lit(f"expected {n} fields, found "), F.size(fields).cast("string"))),
    ]
    values = []
    for i, (name, kind) in enumerate(feed.columns):
        raw = F.get(fields, i)
        value, ok = typed(raw, kind, feed)
        values.append(value.alias(name))
        if kind != "string":
            checks.append(F.when(~ok, F.concat(F.lit(f"bad {name}: "), raw)))
    checked = compute_once(with_fields, keep, [F.coalesce(*checks).alias("_error"), *values])
    error = F.col("_error")
    kind_col = (F.when(F.col("line_no") == 1, F.lit(HEADER))
                .when(F.col("record").rlike(_BLANK), F.lit(BLANK))
                .when(error.isNull(), F.lit(ACCEPTED))
                .otherwise(F.lit(REJECTED)))
    return checked.select(
        F.lit(feed.target).alias("target"), "file_path", "line_no", "arrived_ts",
        "record", kind_col.alias("kind"),
        F.when(kind_col == REJECTED, error).alias("error"),
        *[F.when(kind_col == ACCEPTED, F.col(name)).alias(name) for name in feed.names])


# Follows each line inside a JSON list; no device sends it.
_END_OF_LINE = "<end of telemetry line>"


def parsed_with_end(line: Column) -> Column:
    """The text and an end mark as a JSON list; NULL when that isn't JSON.

    The parser stops after the first value it finds, so a text alone would
    pass with anything behind it; inside a list, the mark must come next.
    """
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END_OF_LINE}"]')))


def holds_one_value(parsed: Column) -> Column:
    """True when a list of :func:`parsed_with_end` holds one value and the mark."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _END_OF_LINE, F.lit(False))


def classify_json_lines(lines: DataFrame, pattern: str = stage.TELEMETRY_PATTERN,
                        target: str = stage.TELEMETRY_TARGET) -> DataFrame:
    """Sort telemetry lines into blank, accepted and rejected documents.

    Returns ``target, file_path, line_no, arrived_ts, record, kind, error,
    data, _doc``; `data` is the line's text unchanged and `_doc` its parsed
    variant, both set for accepted documents only.  Each line is parsed once.
    """
    accept_repeated_keys(lines)
    record = F.regexp_replace(F.col("line"), "\r\\z", "")
    base = (lines.where(stage.matches_pattern(F.col("path"), pattern))
            .select(F.lit(target).alias("target"), F.col("path").alias("file_path"),
                    "line_no", "arrived_ts", record.alias("record"), "line"))
    parsed = compute_once(base, base.columns, [parsed_with_end(F.col("line")).alias("_list")])
    kind_col = (F.when(F.col("line").rlike(_BLANK), F.lit(BLANK))
                .when(holds_one_value(F.col("_list")), F.lit(ACCEPTED))
                .otherwise(F.lit(REJECTED)))
    kinds = compute_once(parsed, ["target", "file_path", "line_no", "arrived_ts", "record",
                                  "line"],
                         [F.try_variant_get("_list", "$[0]", "variant").alias("_doc"),
                          kind_col.alias("kind")])
    accepted = F.col("kind") == ACCEPTED
    return kinds.select(
        "target", "file_path", "line_no", "arrived_ts", "record", "kind",
        F.when(F.col("kind") == REJECTED, F.lit("not a complete JSON value")).alias("error"),
        F.when(accepted, F.col("line")).alias("data"),
        F.when(accepted, F.col("_doc")).alias("_doc"))


def landed_rows(classified: DataFrame, columns: list[str], load_ts) -> DataFrame:
    """Accepted rows of a classified load, stamped with the load time."""
    return (classified.where(F.col("kind") == ACCEPTED)
            .select("file_path", "line_no", *columns,
                    timestamp_literal(load_ts).alias("load_ts")))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines of a classified load: where, what and why."""
    return (classified.where(F.col("kind") == REJECTED)
            .select("target", "file_path", "line_no", "record", "error"))
