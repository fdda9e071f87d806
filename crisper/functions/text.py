"""Helpers for parsing CSV and JSON stored in string columns."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive to avoid stack overflows when matching long input.
_CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
_CSV_FIELD = r',((?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^,]*+)'
_UP_TO_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'
# Group 1 captures a prefix of the JSON string, long enough to hold any key that is looked up.
_JSON_STRING = r'"((?:[^"\\]|\\u....|\\.){0,32}+)(?:[^"\\]++|\\.)*+"'

# By default, Spark's JSON parser treats strings over 20 million characters as malformed.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Spark's `lower` takes seconds per executor to load Unicode tables."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def text_lines(text: Column, limit: int = -1) -> Column:
    """Split text on every LF or CRLF, keeping empty lines."""
    return F.split(text, r"\r?\n", limit)


def split_csv_records(text: Column) -> Column:
    """Split well-formed CSV text into records, preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(text, F.lit(_CSV_RECORD), 0)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields. An unclosed quote runs to the end of the line."""

    def unquote(field: Column) -> Column:
        unescaped = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def bare_nan_to_null(json_text: Column) -> Column:
    """Replace unquoted NaN tokens in JSON text with null."""
    repaired = F.regexp_replace(json_text, _UP_TO_BARE_NAN, "$1null")
    return F.when(json_text.contains("NaN"), repaired).otherwise(json_text)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the fields in `schema`, returning null unless the text is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in
    a two-element array ending in a sentinel, and accepted only if the sentinel directly follows it.
    """
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(',{"end_of_text":true}]')),
        f"array<struct<{schema}, end_of_text boolean>>",
        _STRICT_JSON,
    )

    def extract_object(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & F.get(parsed, 1)["end_of_text"], F.get(parsed, 0)
        )

    return bind_once(items, extract_object)


def parse_json_variants(text: Column, schema: str) -> Column:
    """Parse JSON fields as variants with truncated strings, for type checks with `is_string`.

    A field read as a string may originally have been a number or an object. Variants preserve the
    JSON type but have a size limit, hence the truncation.
    """
    return F.from_json(
        F.regexp_replace(text, _JSON_STRING, '"$1"'), schema, _STRICT_JSON
    )


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(value).eqNullSafe("STRING")
