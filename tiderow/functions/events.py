"""JSON events from topic values, as Column expressions.

A value decoded as UTF-8 becomes events:

* a JSON object is one event (``pos`` 0);
* a non-empty top-level array made only of objects gives one event per
  element (``pos`` = index); ``[]`` gives none;
* anything else -- invalid JSON, objects repeating a field name, scalars,
  arrays mixing objects with other values -- is one *failure* event whose
  ``doc`` is null and whose ``message`` holds the text.

The event time is the document's ``@timestamp`` when it is a string
``yyyy-MM-ddTHH:mm:ss[.fraction]`` ending in ``Z`` or ``+HH:MM``/``-HH:MM``
that names a real instant; otherwise it is the record time, and an existing
but invalid ``@timestamp`` earns the tag ``_timestampparsefailure``.

Parsing uses Spark's variant type (``try_parse_json``), which is strict about
duplicate field names; :func:`one_value` also rejects text after the value
(``{"a":1}}``, ``[1],[2]``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FIELD = "@timestamp"
ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
JSON_SPACE = " \t\n\r"

DEFAULT_TYPE = "log"
DECORATION_TAGS = ["log", "kafka_source"]
JSON_FAILURE_TAG = "_jsonparsefailure"
TIMESTAMP_FAILURE_TAG = "_timestampparsefailure"


def field_path(name: str) -> str:
    """Variant path of a top-level field, quoting names such as ``@timestamp``."""
    return '$["' + name.replace('"', '\\"') + '"]'


def field(doc: Column, name: str) -> Column:
    """A top-level field as a variant: SQL null when absent, variant null for JSON null."""
    return F.try_variant_get(doc, field_path(name), "variant")


def json_kind(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array`` (null if absent)."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(schema == "VOID", F.lit("null"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def as_double(value: Column) -> Column:
    """A JSON number as a double; null for any other kind (numeric strings too)."""
    return F.when(json_kind(value) == "number", F.try_variant_get(value, "$", "double"))


def as_integral_long(value: Column) -> Column:
    """A JSON number with an integral value that fits a 64-bit integer, else null."""
    as_long = F.try_variant_get(value, "$", "bigint")
    # A decimal may differ from an integer by less than a double can tell.
    exact = F.when(F.schema_of_variant(value).startswith("DECIMAL"),
                   F.try_variant_get(value, "$", "string").rlike(r"\A-?\d+(\.0+)?\z")
                   ).otherwise(as_long.cast("double") == F.try_variant_get(value, "$", "double"))
    return F.when((json_kind(value) == "number") & exact, as_long)


def one_value(text: Column) -> Column:
    """The JSON value that ``text`` holds, or null if it holds anything else.

    The parser stops after the first value, so the text is parsed inside a list
    and inside an object: only one whole value leaves both valid and gives the
    list one element.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((F.size(listed) == 1) & named.isNotNull(), F.get(listed, F.lit(0)))


def one_object(text: Column) -> Column:
    """The JSON object that ``text`` holds, or null if it holds anything else."""
    return F.when(F.btrim(text, F.lit(JSON_SPACE)).startswith("{"), one_value(text))


def parsed_columns(text: Column) -> dict[str, Column]:
    """Columns to add before :func:`events_of`: the parsed text and its first
    and last non-space characters.

    Parsing happens once per value in this projection; expressions built on
    ``try_parse_json`` inside conditionals or generators would parse the text
    once per reference.
    """
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    return {"_parsed": one_value(text),
            "_first": F.substring(trimmed, 1, 1),
            "_last": F.substring(trimmed, -1, 1)}


def element_column() -> Column:
    """The elements of a parsed top-level array (null for anything else)."""
    parsed = F.col("_parsed")
    return F.when(parsed.isNotNull() & (F.col("_first") == "[") & (F.col("_last") == "]"),
                  F.try_variant_get(parsed, "$", "array<variant>"))


def events_of(text: Column) -> Column:
    """Array of ``struct(pos, body, doc, failed)`` from the columns of
    :func:`parsed_columns` and ``_elements`` (:func:`element_column`).

    ``body`` is the event's variant (null for failures) and ``doc`` its JSON
    text: the original text for a top-level object, a re-serialisation for
    array elements.
    """
    parsed, elements = F.col("_parsed"), F.col("_elements")
    is_object = parsed.isNotNull() & (F.col("_first") == "{") & (F.col("_last") == "}")
    all_objects = F.forall(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT"))

    def event(pos, body, doc, failed):
        return F.struct(pos.cast("int").alias("pos"), body.alias("body"),
                        doc.cast("string").alias("doc"), F.lit(failed).alias("failed"))

    failure = F.array(event(F.lit(0), F.lit(None).cast("variant"), F.lit(None), True))
    return (F.when(is_object, F.array(event(F.lit(0), parsed, text, False)))
            .when(elements.isNotNull() & (F.size(elements) == 0), F.array().cast(failure_type()))
            .when(elements.isNotNull() & all_objects,
                  F.transform(elements, lambda e, i: event(i, e, F.to_json(e), False)))
            .otherwise(failure))


def failure_type() -> str:
    """Spark type of the event array built by :func:`events_of`."""
    return "array<struct<pos:int,body:variant,doc:string,failed:boolean>>"


def event_time(body: Column, record_ts: Column) -> tuple[Column, Column]:
    """``(event_ts, timestamp_failed)`` for an event body and its record time."""
    raw = field(body, TIMESTAMP_FIELD)
    text = F.when(json_kind(raw) == "string", F.try_variant_get(raw, "$", "string"))
    valid = F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
    return F.coalesce(valid, record_ts), raw.isNotNull() & valid.isNull()


def string_field(body: Column, name: str) -> Column:
    """A top-level field if it is a JSON string, else null."""
    raw = field(body, name)
    return F.when(json_kind(raw) == "string", F.try_variant_get(raw, "$", "string"))


def own_type(body: Column, default: str = DEFAULT_TYPE) -> Column:
    """The event's own non-empty string ``type``, else ``default``."""
    text = string_field(body, "type")
    return F.when(text != "", text).otherwise(F.lit(default))


def own_tags(body: Column) -> Column:
    """The event's own tags: a string array's string elements, or one string."""
    raw = field(body, "tags")
    kind = json_kind(raw)
    items = F.try_variant_get(raw, "$", "array<variant>")
    strings = F.transform(F.filter(items, lambda e: F.schema_of_variant(e) == "STRING"),
                          lambda e: F.try_variant_get(e, "$", "string"))
    return (F.when(kind == "array", strings)
            .when(kind == "string", F.array(F.try_variant_get(raw, "$", "string")))
            .otherwise(F.array().cast("array<string>")))


def decorated_tags(own: Column, json_failed: Column, ts_failed: Column,
                   tags: Sequence[str] = DECORATION_TAGS) -> Column:
    """Own tags, then failure tags, then the decoration tags, in that order."""
    failures = F.concat(
        F.when(json_failed, F.array(F.lit(JSON_FAILURE_TAG))).otherwise(F.array().cast("array<string>")),
        F.when(ts_failed, F.array(F.lit(TIMESTAMP_FAILURE_TAG))).otherwise(F.array().cast("array<string>")))
    return F.concat(own, failures, F.array(*[F.lit(t) for t in tags]).cast("array<string>"))
