"""Strict JSON parsing on top of ``from_json``.

Spark's parser ignores trailing text after the first value, and reads ``7`` and ``"7"`` as the same string. To
work around both, every string in the input is tagged with a prefix before parsing. The first character of a parsed
value then identifies its type, and an untagged sentinel appended to the input confirms that the parser reached
the end. ``parse`` returns a tagged value, which the accessor functions take as input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

STRING_PREFIX = "s"
END = "end"
STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# The parser rejects numbers over 1,000 digits. Only their syntax matters here, so long digit runs are truncated.
STRING_OR_LONG_DIGITS = r'(?s)("(?:[^"\\]++|\\.)*+"?)|([0-9]{20})[0-9]++'
ESCAPE_OR_PLAIN_RUN = r"\\u[0-9A-F]{4}|\\.|[^\\]+"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(text: Column | str) -> Column:
    """Return the tagged form of ``text`` if it is exactly one JSON value, otherwise null.

    Spark's parser supports a maximum nesting depth of 999. Anything deeper is treated as invalid JSON.
    """
    truncated = regexp_replace(text, STRING_OR_LONG_DIGITS, "$1$2")
    tagged = regexp_replace(truncated, STRING_TOKEN, f'"{STRING_PREFIX}$1')
    items = from_json(
        concat(lit("["), tagged, lit(f',"{END}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        return when(get(parsed, 1) == END, coalesce(get(parsed, 0), lit("null")))

    # Bind the items to a lambda variable so the text is parsed once rather than once per reference.
    return transform(array(items), extract_single_value)[0]


def is_object(value: Column) -> Column:
    """Check whether a parsed value is a JSON object. Never returns null."""
    return coalesce(value.startswith("{"), lit(False))


def member(value: Column, key: str) -> Column:
    """Return the parsed value of a top-level ``key``, or null if missing. Duplicate keys resolve to the last value."""
    field = STRING_PREFIX + key
    schema = StructType([StructField(field, StringType())])
    return when(is_object(value), from_json(value, schema, STRICT_JSON_OPTIONS)[field])


def extract_string_elements(value: Column) -> Column:
    """Return only the string elements of a parsed array, in order. Non-array values yield an empty array."""
    elements = from_json(value, "array<string>", STRICT_JSON_OPTIONS)
    tagged = F.filter(elements, lambda element: element.startswith(STRING_PREFIX))
    strings = transform(
        tagged, lambda element: substr(element, lit(len(STRING_PREFIX) + 1))
    )
    return coalesce(strings, array())


def to_ascii_array(strings: Column | str) -> Column:
    """Serialize strings as a JSON array in printable ASCII, with ``, `` separators and lowercase ``\\u`` escapes."""

    def quote(string: Column) -> Column:
        singleton_json = to_json(
            array(string), {"writeNonAsciiCharacterAsCodePoint": "true"}
        )
        return btrim(singleton_json, lit("[]"))

    text = concat(lit("["), array_join(transform(strings, quote), ", "), lit("]"))
    tokens = regexp_extract_all(text, lit(ESCAPE_OR_PLAIN_RUN), 0)
    normalized = transform(
        tokens,
        lambda token: when(token.startswith("\\"), lower(token)).otherwise(token),
    )
    return replace(array_join(normalized, ""), lit("\x7f"), lit("\\u007f"))
