"""Tolerant readers for message bytes, JSON payloads, threat texts and event times.

All of them turn junk into NULL instead of failing, independent of the session's ANSI
setting, so one bad message never stops a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlake.config import PAYLOAD_SCHEMA

# Patterns end with \z (the very end of the text): Java's $ would also match before a
# final line terminator.
# Optional sign, digits, optional fraction, surrounded by optional white space.
_LENIENT_NUMBER = r"^\s*([+-]?\d+)(?:\.\d*)?\s*\z"

# ISO-8601 date-time: date, T or space, time with an optional fraction of up to six
# digits, then an optional Z or +hh:mm / -hh:mm offset.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"
# Standard JSON only: bare NaN and Infinity tokens make the text invalid.
_STRICT_JSON = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
# Field of the object that follows a payload in the array it is parsed in.
_END_FIELD = "payload_end"


def decode_utf8(value: Column) -> Column:
    """Message bytes to text; invalid UTF-8 sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(raw_json: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse a JSON payload with a fixed, all-nullable schema.

    Missing keys and JSON null give NULL; extra keys are ignored; keys match
    case-sensitively. A number read into a STRING field keeps its text; a wrongly typed
    value (``"3"`` for an INT) nulls only that field. Text that is not exactly one JSON
    object (malformed, truncated, trailing text, an array, a scalar, empty) gives NULL.

    The text is parsed once, as the first element of an array whose second element is a
    marker. Spark's JSON reader ignores whatever follows a complete value, so parsing the
    text alone would accept an object followed by junk; in the array, junk breaks the
    parse, and further values make the array longer.
    """
    listed = F.concat(F.lit("["), raw_json, F.lit(',{"' + _END_FIELD + '":1}]'))
    item = T.StructType([*schema.fields, T.StructField(_END_FIELD, T.IntegerType())])
    parsed = F.from_json(listed, T.ArrayType(item), _STRICT_JSON)
    payload = F.struct(*[parsed[0][f.name].alias(f.name) for f in schema.fields])
    return F.when((F.size(parsed) == 2) & parsed[0].isNotNull() & (parsed[1][_END_FIELD] == 1), payload)


# Pieces of valid JSON text, for finding a value's own stretch of it. Patterns cannot nest
# without end, so values nested deeper than this keep the parser's rendering.
_NESTING = 6
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _json_value(depth: int = _NESTING) -> str:
    inside = r'[^\[\]{}"]++|' + _STRING
    body = f"(?:{inside})*+"
    for _ in range(depth - 1):
        body = rf"(?:{inside}|[\[{{]{body}[\]}}])*+"
    return rf'(?:{_STRING}|[^\s,:"\[\]{{}}]++|[\[{{]{body}[\]}}])'


_VALUE = _json_value()
# Text that Spark's JSON reader may have rendered anew: a fraction, an exponent, a zero that
# may have been written as -0, an object or an array. Plain integers keep their literal text.
_RERENDERED = r"^(0|-?[0-9]+\.[0-9]+(E-?[0-9]+)?|-?[0-9]+E-?[0-9]+|[{\[](?s:.*))\z"


def literal_text(raw_json: Column, key: str, parsed: Column) -> Column:
    """The text of a top-level value that was read into a STRING field, as it was written.

    Spark's reader renders some values anew (``1.50`` as ``1.5``, ``{"a": 1}`` without its
    space). Where the parsed text looks like that, the value written after the last such key
    of the object is taken from the raw text instead. Strings are never touched: their
    stretch of the raw text starts with a quote.
    """
    members = rf"^\s*\{{(?:\s*{_STRING}\s*:\s*{_VALUE}\s*,)*"
    written = F.regexp_extract(raw_json, rf'{members}\s*"{key}"\s*:\s*({_VALUE})', 1)
    # Spark may evaluate both sides of an AND for every row, but a branch only where it is taken.
    literal = F.when((written != "") & ~written.startswith('"'), written).otherwise(parsed)
    return F.when(parsed.rlike(_RERENDERED), literal).otherwise(parsed)


def lenient_int(text: Column) -> Column:
    """Threat text to INT: optional sign, digits and fraction, truncated toward zero.

    ``'100.9'`` gives 100 and ``'-0.5'`` gives 0; labels, exponents, empty text, NaN and
    values outside the INT range give NULL.
    """
    whole = F.regexp_extract(text, _LENIENT_NUMBER, 1)
    return F.nullif(whole, F.lit("")).try_cast(T.IntegerType())


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to an instant; no offset means UTC; anything else gives NULL.

    Impossible calendar values (February 30, hour 24) are NULL as well.
    """
    with_zone = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_INSTANT), with_zone.try_cast(T.TimestampType()))
