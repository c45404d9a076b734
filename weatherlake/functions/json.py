"""Strict JSON handling on Spark columns.

Spark's ``try_parse_json`` rejects ``NaN`` and ``Infinity`` literals but reads
only the first JSON value of its input and ignores what follows.  A text is
one strict JSON object when it parses both as the sole element of an array and
as the value of an object member: any trailing text breaks at least one of the
two wrappings (a stray ``]`` breaks the member, a stray ``}`` the element, and
a ``,`` cannot continue both).  Types are read from the parsed variant with
``schema_of_variant``, so that ``"12.5"`` is a string and ``61.0`` is not an
integer literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_BRACE = r"^[ \t\n\r]*\{"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")


def utf8_text(raw: Column) -> Column:
    """Binary decoded as UTF-8, or null when the bytes are not valid UTF-8."""
    return F.when(F.is_valid_utf8(raw), raw.cast("string"))


def utf8_text_replaced(raw: Column) -> Column:
    """Binary decoded as UTF-8 with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(raw)


def strict_json_object(text: Column) -> Column:
    """Variant holding ``text`` when it is exactly one strict JSON object, else null."""
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.when(
        as_element.isNotNull() & text.rlike(_LEADING_BRACE),
        F.variant_get(as_member, "$.k", "variant"),
    )


def json_type(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def json_member(obj: Column, path: str) -> Column:
    """The variant at ``path``; SQL null when absent, a variant null when the JSON value is null."""
    return F.variant_get(obj, path, "variant")


def json_string(value: Column) -> Column:
    """The string a JSON string holds; null for any other JSON type."""
    return F.when(json_type(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """A JSON number as a double; null for any other JSON type."""
    t = json_type(value)
    return F.when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), value.cast("double"))


def json_integer(value: Column) -> Column:
    """A JSON integer literal as an int; null for other types, fractions and out-of-range values."""
    return F.when(json_type(value).isin(*_INTEGER_TYPES), value.try_cast("int"))


def json_array(obj: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(obj, path, "array<variant>")
