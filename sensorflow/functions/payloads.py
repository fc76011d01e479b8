"""JSON payload functions for the weather message flow.

Messages arrive as bytes. They are read as UTF-8 with invalid sequences replaced by U+FFFD, parsed
permissively (a field of the wrong JSON kind becomes NULL alone), classified, and re-serialised
with a fresh ingest time before publishing. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.columns import col_of, format_timestamp

# The observation record every message is parsed into; undeclared keys are ignored.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ])),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
    ])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]))),
    T.StructField("name", T.StringType()),
    T.StructField("ingest_time", T.StringType()),
])

OBSERVATION_FIELDS = [f.name for f in OBSERVATION_SCHEMA.fields]

# The same record as parsed: text fields arrive as variants so that only JSON strings become text
# (Spark would otherwise render a number or an object in a text field as its JSON text).
_PARSE_SCHEMA = T.StructType([
    OBSERVATION_SCHEMA["coord"],
    OBSERVATION_SCHEMA["main"],
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("main", T.VariantType()),
        T.StructField("description", T.VariantType()),
        T.StructField("icon", T.VariantType()),
    ]))),
    T.StructField("name", T.VariantType()),
    T.StructField("ingest_time", T.VariantType()),
])

# Message outcomes, in the order they are tested.
MESSAGE_OUTCOMES = ["null_value", "empty", "malformed", "not_object", "error_body", "observation"]


def decode_value(c: Column | str) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD instead of failing."""
    return F.make_valid_utf8(col_of(c).cast("string"))


def json_text(v: Column) -> Column:
    """A variant's value as text when it is a JSON string; NULL for any other kind.

    A number, boolean, object or array read as text starts with a digit, '-', '{' or '[' or is
    'true'/'false', so only values of that shape need the (slower) check of their kind.
    """
    s = F.try_variant_get(v, "$", "string")
    looks_other = s.rlike(r"^(-?[0-9]|[\[{]|true$|false$)")
    return F.when(looks_other, F.when(F.schema_of_variant(v) == "STRING", s)).otherwise(s)


def parse_record(text: Column | str) -> Column:
    """Parse JSON text once into the raw observation struct (text fields still as variants).

    NULL when the text is not one JSON object. Select it as its own column and build the final
    record from that column with ``observation_record``: every field then reads the parsed value
    instead of parsing the text again.
    """
    text = col_of(text)
    return F.when(is_json_object(text), F.from_json(text, _PARSE_SCHEMA, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}))


def observation_record(parsed: Column | str) -> Column:
    """The observation struct from a ``parse_record`` column.

    Numbers of the wrong kind (a string for a number, a fraction for an integer) and text fields
    holding anything but a JSON string are NULL alone.
    """
    p = col_of(parsed)
    weather = F.transform(p["weather"], lambda w: F.struct(
        w["id"].alias("id"), json_text(w["main"]).alias("main"),
        json_text(w["description"]).alias("description"), json_text(w["icon"]).alias("icon")))
    return F.struct(p["coord"].alias("coord"), p["main"].alias("main"), weather.alias("weather"),
                    json_text(p["name"]).alias("name"), json_text(p["ingest_time"]).alias("ingest_time"))


def parse_payload(text: Column | str) -> Column:
    """Parse JSON text into ``OBSERVATION_SCHEMA`` in one expression (for ad-hoc use; DataFrame
    plans select ``parse_record`` first and then ``observation_record``, which parses once)."""
    return observation_record(parse_record(text))


JSON_WHITESPACE = " \t\r\n"
END_MARK = "end of the text"


def json_variant(text: Column | str) -> Column:
    """The text as a variant when it is one JSON value (outer white space ignored), else NULL.

    The parser stops after the first value and would accept any text behind it, so the text is read
    as the first element of an array and the mark behind it must come out as the second.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), col_of(text), F.lit(f',"{END_MARK}"]')))
    whole = F.transform(F.array(pair), lambda p: F.when(
        F.try_variant_get(p, "$[1]", "string") == END_MARK, F.try_variant_get(p, "$[0]", "variant")))
    return F.get(whole, F.lit(0))


def json_kind(v: Column) -> Column:
    """The kind of a JSON value held as a variant: object, array, string, number, boolean or null."""
    # The one-element array lets every branch read the description worked out once.
    kinds = F.transform(F.array(F.schema_of_variant(v)), lambda described: (
        F.when(described.startswith("OBJECT"), "object").when(described.startswith("ARRAY"), "array")
        .when(described == "STRING", "string").when(described == "BOOLEAN", "boolean")
        .when(described == "VOID", "null").otherwise("number")))
    return F.get(kinds, F.lit(0))


def schema_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The paths of all values that a schema declares, with ``[]`` for the elements of an array."""
    if isinstance(kind, T.ArrayType):
        return [path + "[]", *schema_paths(kind.elementType, path + "[]")]
    if not isinstance(kind, T.StructType):
        return []
    paths = []
    for field in kind.fields:
        below = f"{path}.{field.name}" if path else field.name
        paths += [below, *schema_paths(field.dataType, below)]
    return paths


def _opens_object(text: Column | str) -> Column:
    # Valid JSON whose first non-blank character is '{' is an object; this avoids describing the
    # parsed value's whole schema just to learn its kind.
    return F.ltrim(col_of(text), F.lit(JSON_WHITESPACE)).startswith("{")


def is_json_object(text: Column | str, v: Column | None = None) -> Column:
    """True when the text holds one JSON object. Pass ``v``, the text's parsed variant, when a
    plan already holds it."""
    v = json_variant(text) if v is None else v
    return F.coalesce(_opens_object(text) & v.isNotNull(), F.lit(False))


def has_key(text: Column | str, key: str, v: Column | None = None) -> Column:
    """True when the text is a JSON object with ``key`` at top level, whatever its value."""
    v = json_variant(text) if v is None else v
    return is_json_object(text, v) & F.try_variant_get(v, f"$.{key}", "variant").isNotNull()


def has_non_null_key(text: Column | str, key: str, v: Column | None = None) -> Column:
    """True when the text is a JSON object whose ``key`` holds a value other than JSON null."""
    v = json_variant(text) if v is None else v
    field = F.try_variant_get(v, f"$.{key}", "variant")
    return is_json_object(text, v) & field.isNotNull() & ~F.coalesce(F.is_variant_null(field), F.lit(True))


def message_outcome(value: Column | str, text: Column | None = None, v: Column | None = None) -> Column:
    """Classify raw message bytes by what they hold (see ``MESSAGE_OUTCOMES``).

    ``text`` and ``v`` may pass the decoded text and its parsed variant when a plan holds them.
    """
    value = col_of(value)
    text = decode_value(value) if text is None else text
    v = json_variant(text) if v is None else v
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.length(value) == 0, F.lit("empty"))
            .when(v.isNull(), F.lit("malformed"))
            .when(~_opens_object(text), F.lit("not_object"))
            .when(has_key(text, "message", v) & ~has_key(text, "main", v), F.lit("error_body"))
            .otherwise(F.lit("observation")))


def encode_payload(*cols: Column | str) -> Column:
    """Serialise columns as one UTF-8 JSON object, keeping NULL fields."""
    return F.to_json(F.struct(*[col_of(c) for c in cols]), {"ignoreNullFields": "false"}).cast("binary")


def stamp_ingest_time(body: Column | str, ingest_time_text: Column | str, v: Column | None = None) -> Column:
    """Set or replace ``ingest_time`` in a JSON object, keeping every other key and its value.

    Returns JSON text, or NULL when the body is not one JSON object. Key order and the spelling of
    numbers may change (1.50 becomes 1.5); the values do not.
    """
    body = col_of(body)
    as_map = F.try_variant_get(json_variant(body) if v is None else v, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: k != F.lit("ingest_time"))
    # The new value as a JSON string variant: serialise it inside a one-field object, take it out.
    wrapped = F.parse_json(F.to_json(F.struct(col_of(ingest_time_text).alias("v"))))
    stamp = F.try_variant_get(wrapped, "$.v", "variant")
    stamped = F.map_concat(kept, F.create_map(F.lit("ingest_time"), stamp))
    return F.when(is_json_object(body, v), F.to_json(stamped))


def ingest_time_text(ts: Column | str) -> Column:
    """A fetch time as ISO text with six fraction digits, or none when the fraction is zero."""
    return format_timestamp(ts, "iso")
