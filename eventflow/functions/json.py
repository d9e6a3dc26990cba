"""Column expressions that read JSON payloads with exact JSON types.

A payload is parsed once with ``from_json`` into a struct whose fields are
typed ``VARIANT``: the parser streams over the text, skips fields nobody asked
for (such as multi-KB referrers) and keeps each wanted field's JSON type.
Malformed text lands in a corrupt-record column.  Each field is then rendered
back to compact JSON text with ``to_json``, and type checks become cheap tests
on that text: a JSON string starts with a quote, a number with a digit or a
minus sign.  All of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"

# The last epoch millisecond that a timestamp (microseconds in a long) can hold.
LAST_MILLISECOND = (2**63 - 1) // 1000


def parse_fields(payload: str, fields: list[str]) -> Column:
    """Struct of the top-level ``fields`` of a JSON object, each as a VARIANT.

    The struct is null for null or empty text; its ``_corrupt`` field holds
    the text when it is not a single well-formed JSON object.
    """
    schema = ", ".join([f"`{f}` variant" for f in fields] + [f"{CORRUPT} string"])
    return F.from_json(F.col(payload), schema,
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                        "allowSingleQuotes": "false"})


def is_object(parsed: Column, payload: str) -> Column:
    """The payload is one JSON object with nothing but white space around it.

    The parser stops at the end of the first object; as the only element of an
    array, the payload must end there too.
    """
    alone = F.json_array_length(F.concat(F.lit("["), F.col(payload), F.lit("]"))) == 1
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT].isNull()
                      & F.col(payload).rlike(r"^[ \t\r\n]*\{") & alone, F.lit(False))


def text(v: Column, path: str | None = None) -> Column:
    """Compact JSON text of a VARIANT (or of the value at ``path`` inside it); null when absent."""
    target = v if path is None else F.variant_get(v, path, "variant")
    return F.to_json(target)


def is_string(t: Column) -> Column:
    return F.coalesce(t.startswith('"'), F.lit(False))


def is_integer(v: Column) -> Column:
    """The VARIANT is a JSON number written without a fraction or exponent.

    Integers beyond a long are held as decimals of 19 or more digits.
    """
    return F.coalesce(F.schema_of_variant(v).rlike(r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$"), F.lit(False))


def is_number(t: Column) -> Column:
    return F.coalesce(t.rlike("^-?[0-9]"), F.lit(False))


def string_value(v: Column) -> Column:
    """The string held by a VARIANT that is a JSON string (null otherwise)."""
    return F.try_variant_get(v, "$", "string")


def number_value(t: Column, sql_type: str) -> Column:
    """The number whose JSON text is ``t`` cast to ``sql_type``; null when not a number."""
    return F.when(is_number(t), t.try_cast(sql_type))


def integer_or_digits(v: Column, signed: bool = False) -> Column:
    """A long from a VARIANT holding an integer or a string of decimal digits; else null."""
    quoted = '^"-?[0-9]+"$' if signed else '^"[0-9]+"$'
    t = text(v)
    return (F.when(is_integer(v), t.try_cast("bigint"))
            .when(F.coalesce(t.rlike(quoted), F.lit(False)),
                  F.regexp_replace(t, '"', "").try_cast("bigint")))


def numeric_map(v: Column) -> Column:
    """Entries of a JSON object whose values are numbers, as doubles (empty when not an object)."""
    m = F.coalesce(F.try_variant_get(v, "$", "map<string,variant>"),
                   F.create_map().cast("map<string,variant>"))
    return F.transform_values(
        F.map_filter(m, lambda k, x: is_number(F.to_json(x))),
        lambda k, x: F.to_json(x).try_cast("double"))


def string_map(v: Column) -> Column:
    """Entries of a JSON object whose values are strings (empty when not an object)."""
    m = F.coalesce(F.try_variant_get(v, "$", "map<string,variant>"),
                   F.create_map().cast("map<string,variant>"))
    return F.transform_values(F.map_filter(m, lambda k, x: is_string(F.to_json(x))),
                              lambda k, x: F.try_variant_get(x, "$", "string"))


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when outside the timestamp range."""
    return F.when(ms.between(-LAST_MILLISECOND, LAST_MILLISECOND), F.timestamp_millis(ms))
