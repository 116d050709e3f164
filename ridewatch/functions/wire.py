"""The JSON wire format of trip events: decoding, parsing and encoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.time import iso_text, parse_iso_timestamp
from ridewatch.schemas import WIRE_EVENT


def decode_payload(value: Column) -> Column:
    """Topic record bytes as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Non-finite number literals that JSON readers commonly accept.
_NON_FINITE_LITERAL = r"[+-]?(NaN|Infinity)"


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object (truncation fails it).

    Bare NaN and Infinity literals are accepted as numbers: they are swapped
    for 0 before the structural check, which leaves strings valid and
    anything malformed still malformed.
    """
    finite = F.regexp_replace(text, _NON_FINITE_LITERAL, "0")
    # As the first of two items of a list, the object must be complete and nothing may follow it.
    alone = F.json_array_length(F.concat(F.lit("["), finite, F.lit(",0]"))) == 2
    return finite.rlike(r"^\s*\{") & F.coalesce(alone, F.lit(False))


# A non-finite literal written as a bare JSON token (not inside quotes).
_BARE_NON_FINITE = {"NaN": r"NaN\b", "Infinity": r"\+?Infinity\b", "-Infinity": r"-Infinity\b"}


def _number_only(value: Column, text: Column, field: str) -> Column:
    """Keep a parsed coordinate only if it was a JSON number.

    The JSON reader also turns the quoted strings "NaN" and "Infinity" into
    doubles; those are NULL here unless the field holds the bare literal.
    """
    bare = rf'"{field}"\s*:\s*'
    nan = F.isnan(value) & ~text.rlike(bare + _BARE_NON_FINITE["NaN"])
    pos = (value == F.lit(float("inf"))) & ~text.rlike(bare + _BARE_NON_FINITE["Infinity"])
    neg = (value == F.lit(float("-inf"))) & ~text.rlike(bare + _BARE_NON_FINITE["-Infinity"])
    return F.when(F.coalesce(nan | pos | neg, F.lit(False)), F.lit(None).cast("double")).otherwise(value)


def with_wire_event(df: DataFrame, text: Column, keep=(), event: str = "_event") -> DataFrame:
    """Add the eight flat event columns of a JSON text as a struct in column ``event``.

    Only a well-formed JSON object is read; anything else (NULL, empty,
    truncated, ``null``, an array) gives NULL. Fields are read permissively: a
    field of the wrong type is NULL without blanking the others, unknown
    fields are ignored, and a bare number in a text field keeps its digits.
    The JSON is parsed once per row: the parse runs in its own projection,
    which Catalyst keeps separate because its result is used many times.
    """
    keep = list(keep)
    staged = df.select(*keep, text.alias("_wire_text"))
    parsed = staged.select(*keep, "_wire_text",
                           is_json_object(F.col("_wire_text")).alias("_wire_object"),
                           F.from_json(F.col("_wire_text"), WIRE_EVENT, {"mode": "PERMISSIVE"})
                           .alias("_wire_data"))
    d = F.col("_wire_data")
    text_col = F.col("_wire_text")
    fields = F.struct(
        d["event_type"].alias("event_type"), d["trip_id"].alias("trip_id"),
        d["rider_id"].alias("rider_id"), d["driver_id"].alias("driver_id"), d["city"].alias("city"),
        parse_iso_timestamp(d["timestamp"]).alias("timestamp"),
        _number_only(d["location"]["lat"], text_col, "lat").alias("lat"),
        _number_only(d["location"]["lon"], text_col, "lon").alias("lon"))
    return parsed.select(*keep, "_wire_text",
                         F.when(F.col("_wire_object"), fields).alias(event))


# Non-finite doubles are written as bare JSON literals (NaN, Infinity).
_QUOTED_NON_FINITE = r'"(lat|lon)":"(NaN|Infinity|-Infinity)"'


def encode_event_json(event_type: Column, trip_id: Column, rider_id: Column,
                      driver_id: Column, city: Column, timestamp: Column,
                      lat: Column, lon: Column) -> Column:
    """Encode one event as wire JSON text.

    Keys come in wire order, every key is present (NULL as ``null``), the
    location is nested, and the time is zone-less UTC ISO text with its
    fraction omitted when zero, so parsing gives back every microsecond.
    """
    body = F.to_json(F.struct(
        event_type.alias("event_type"), trip_id.alias("trip_id"),
        rider_id.alias("rider_id"), driver_id.alias("driver_id"), city.alias("city"),
        iso_text(timestamp).alias("timestamp"),
        F.struct(lat.alias("lat"), lon.alias("lon")).alias("location"),
    ), {"ignoreNullFields": "false"})
    # The location object is always last, so anchoring on it leaves string
    # fields (which are escaped) untouched.
    return F.regexp_replace(
        F.regexp_replace(body, _QUOTED_NON_FINITE + r"(,|\}\}$)", '"$1":$2$3'),
        _QUOTED_NON_FINITE + r"(,|\}\}$)", '"$1":$2$3')
