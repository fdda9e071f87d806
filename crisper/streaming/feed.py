"""Parse and validate feed messages, each containing one daily CSV file as JSON `{file, data}`."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.functions.dates import parse_date
from crisper.functions.numbers import parse_plain_number
from crisper.functions.text import (
    ascii_lower,
    blank_to_null,
    csv_fields,
    is_string,
    parse_json_object,
    parse_json_variants,
    text_lines,
    bind_once,
)
from crisper.operators.columns import evaluated_once
from crisper.operators.ordering import latest
from crisper.schemas import (
    CHUNK_SCHEMA,
    CHUNK_HEADERS,
    LISTING_DAY_KEYS,
    COLUMN_ALIASES,
)

# Among feed rows for the same listing and day, the latest version sorts highest on these columns.
VERSION_COLUMNS = ["message_id", "line_pos"]

_NUMERIC_COLUMNS = {
    name: dtype
    for name, dtype in CHUNK_SCHEMA.items()
    if dtype not in ("string", "date")
}
# Matches the start of text that could be a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[-0-9\[{]|true|false)"


def parse_envelopes(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages and extract `file_name` and `data`; `usable` means both are present."""

    def get_string_field(key: str) -> Column:
        text = F.col("parsed")[key]
        is_json_string = is_string(
            parse_json_variants(F.col("body"), f"{key} variant")[key]
        )
        return F.when(
            ~F.left(text, F.lit(5)).rlike(_MAYBE_NON_STRING_PATTERN) | is_json_string,
            text,
        )

    parsed_body = parse_json_object(F.col("body"), "file string, data string")
    payload = F.struct(
        blank_to_null(get_string_field("file")).alias("file_name"),
        blank_to_null(get_string_field("data")).alias("data"),
    )
    parsed_df = evaluated_once(
        messages_df.dropDuplicates(["message_id"]), "parsed", parsed_body
    )
    is_usable = F.col("file_name").isNotNull() & F.col("data").isNotNull()
    return parsed_df.select(
        *messages_df.columns, F.inline(F.array(payload))
    ).withColumn("usable", is_usable)


def split_lines(files_df: DataFrame, lines: Column) -> DataFrame:
    """Explode each file into one row per non-empty data line, with its fields as strings.

    Adds `line_pos`, `raw_text`, `fits_header` and one `<column>_text` per inventory column. A
    file with no lines produces one row in which all of these are null.
    """
    with_header_df = evaluated_once(files_df, "lines", lines).select(
        "*", F.inline(F.array(_parse_header(F.get("lines", 0))))
    )
    # Extract positions once per file so the per-line code is small enough for the JVM to compile.
    with_header_df = with_header_df.withColumns(
        {
            f"{name}_at": F.get("positions", index)
            for index, name in enumerate(CHUNK_SCHEMA)
        }
    )
    exploded_df = with_header_df.select(
        "*", F.posexplode_outer("lines").alias("line_pos", "raw_text")
    ).filter(
        F.isnull("line_pos") | ((F.col("line_pos") > 0) & (F.col("raw_text") != ""))
    )
    text_exprs = [
        f"nullif(get(fields, {name}_at), '') AS {name}_text" for name in CHUNK_SCHEMA
    ]
    return exploded_df.withColumn("fields", csv_fields(F.col("raw_text"))).selectExpr(
        *files_df.columns,
        "line_pos",
        "raw_text",
        "size(fields) = width AS fits_header",
        *text_exprs,
    )


def validate_lines(envelopes_df: DataFrame) -> DataFrame:
    """Parse and validate every non-empty data line. Invalid lines get a `reason` and `raw_text`.

    An unusable message body is reported as an invalid line at position 0.
    """
    text_cols = {name: F.col(f"{name}_text") for name in CHUNK_SCHEMA}
    numeric_cols = {
        name: parse_plain_number(text_cols[name], dtype)
        for name, dtype in _NUMERIC_COLUMNS.items()
    }
    typed_cols = {**text_cols, **numeric_cols, "day": parse_date(text_cols["day"])}
    parse_failures = [
        text_cols[name].isNotNull() & F.col(name).isNull() for name in _NUMERIC_COLUMNS
    ]
    reason = (
        F.when(~F.col("usable"), "bad_body")
        .when(~F.col("fits_header"), "field_count")
        .when(F.col("day").isNull(), "bad_date")
        .when(F.col("store_id").isNull() | F.col("product_id").isNull(), "missing_id")
        .when(reduce(or_, parse_failures), "bad_number")
    )
    envelopes_df = evaluated_once(
        envelopes_df, "bad_body", F.when(~F.col("usable"), F.col("body"))
    )
    lines_df = split_lines(
        envelopes_df, F.when(F.col("usable"), text_lines(F.col("data")))
    )
    lines_df = lines_df.withColumns(
        {**typed_cols, "line_pos": F.coalesce("line_pos", F.lit(0))}
    )
    rejected_text = F.when(F.isnotnull("reason"), F.coalesce("raw_text", "bad_body"))
    return evaluated_once(lines_df, "reason", reason).select(
        *VERSION_COLUMNS,
        "file_name",
        "enqueued_at",
        *CHUNK_SCHEMA,
        "reason",
        rejected_text.alias("raw_text"),
    )


def filter_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return lines_df.filter(F.col("reason").isNull()).drop("reason", "raw_text")


def filter_rejected_lines(lines_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the lines that failed validation, with their reason, raw text and `extra_cols`."""
    return lines_df.filter(F.col("reason").isNotNull()).select(
        *VERSION_COLUMNS, "reason", "raw_text", *extra_cols
    )


def feed_rows(messages_df: DataFrame) -> DataFrame:
    """Parse messages into valid inventory rows. Rows from resent files are not deduplicated."""
    return filter_valid_lines(validate_lines(parse_envelopes(messages_df)))


def current_versions(rows: DataFrame) -> DataFrame:
    """Return the latest feed row for each listing and day."""
    return latest(rows, LISTING_DAY_KEYS, VERSION_COLUMNS)


def _parse_header(header: Column) -> Column:
    """Return a header's field count (`width`) and inventory column `positions` (null if absent).

    Matching is case-insensitive, treats spaces and slashes as underscores, and takes the first
    match. Nearly every file has the standard header, which skips matching.
    """
    column_names = F.lit(list(CHUNK_SCHEMA))
    aliases = F.lit([COLUMN_ALIASES.get(name, name) for name in CHUNK_SCHEMA])

    def build_layout(width: Column, positions: Column) -> Column:
        return F.struct(width.alias("width"), positions.alias("positions"))

    def match_columns(header_fields: Column) -> Column:
        def find_first_position(column_name: Column, alias: Column) -> Column:
            positions = [
                F.nullifzero(F.array_position(header_fields, name))
                for name in (column_name, alias)
            ]
            return (F.least(*positions) - 1).cast("int")

        return build_layout(
            F.size(header_fields),
            F.zip_with(column_names, aliases, find_first_position),
        )

    standard_layout = build_layout(
        F.lit(len(CHUNK_SCHEMA)), F.sequence(F.lit(0), F.lit(len(CHUNK_SCHEMA) - 1))
    )
    matched_layout = bind_once(
        csv_fields(F.translate(ascii_lower(header), " /", "__")), match_columns
    )
    return F.when(
        header == ",".join(CHUNK_HEADERS.values()), standard_layout
    ).otherwise(matched_layout)
