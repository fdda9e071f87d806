"""Read and write JSON bundles, the format for exchanging a star schema between systems.

External bundles are single JSON objects with one array per section. Exported bundles can be
arbitrarily large, so each is a directory with one subdirectory of gzipped JSON Lines per section.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crisper.functions.dates import parse_iso_day
from crisper.functions.numbers import parse_count, parse_measure
from crisper.functions.text import (
    UNLIMITED_STRING_OPTIONS,
    bare_nan_to_null,
    blank_to_null,
    is_string,
    parse_json_object,
    parse_json_variants,
)
from crisper.operators.columns import empty_table, evaluated_once
from crisper.operators.quality import DataQualityError, table_counts
from crisper.schemas import RAW_TABLE_SCHEMAS, to_ddl
from crisper.session import run_concurrently
from crisper.sources import files

# Per-section mapping of column name to (JSON key, data type).
SECTIONS = {
    "fact": {
        "product_id": ("Product_ID", "string"),
        "category": ("Category", "string"),
        "date_received": ("Date_Received", "date"),
        "stock_quantity": ("Stock_Quantity", "bigint"),
        "units_sold": ("Units_Sold", "bigint"),
        "weather_temp": ("meantemp", "double"),
        "weather_humidity": ("humidity", "double"),
        "predicted_waste_risk": ("predicted_waste_risk", "string"),
    },
    "dim_products": {
        "product_id": ("Product_ID", "string"),
        "product_name": ("Product_Name", "string"),
        "category": ("Category", "string"),
        "unit_price": ("Unit_Price", "string"),
    },
    "dim_dates": {"day": ("Date", "date")},
    "optimized": {
        "product_id": ("Product_ID", "string"),
        "total_units_sold": ("Total_Units_Sold", "bigint"),
    },
}
# Fallback JSON keys for producers that use a different spelling.
KEY_ALIASES = {"Units_Sold": "Units Sold"}
LOADED_SECTIONS = ("fact", "dim_products", "dim_dates")

# Matches a JSON string starting with a brace, which would be mistaken for an object once unquoted.
_BRACE_IN_QUOTES = r'"(?:\{|\\u007[bB])'
_PARSERS = {
    "string": blank_to_null,
    "date": parse_iso_day,
    "bigint": parse_count,
    "double": parse_measure,
}


def write_bundle(
    spark: SparkSession, path: str, status: str, sections: Mapping[str, DataFrame]
) -> None:
    """Overwrite the bundle at `path`. Omitted sections are written empty.

    The status is "incomplete" until all sections are written, then set to `status` with row counts.
    """

    def write_section(section: str) -> int:
        fields, df, observation = (
            SECTIONS[section],
            sections.get(section),
            Observation(),
        )
        if df is None:
            df = empty_table(
                spark, {name: dtype for name, (_, dtype) in fields.items()}
            )
        json_cols = [
            F.col(name).alias(fields[name][0]) for name in df.columns if name in fields
        ]
        observed = df.select(json_cols).observe(observation, F.count("*").alias("rows"))
        writer = observed.write.options(
            maxRecordsPerFile=files.MAX_ROWS_PER_FILE, **files.GZIP
        )
        writer.json(f"{path}/{section}", "overwrite", ignoreNullFields=False)
        return observation.get["rows"]

    files.write_metadata(spark, f"{path}/status.json", {"status": "incomplete"})
    counts = run_concurrently(
        spark, *[partial(write_section, section) for section in SECTIONS]
    )
    metadata = {"status": status, "rows": dict(zip(SECTIONS, counts))}
    files.write_metadata(spark, f"{path}/status.json", metadata)


def find_exports(spark: SparkSession, base_dir: str) -> list[str]:
    """List exported bundle paths: `base_dir` if it is a bundle, else those directly under it."""
    if files.glob_paths(spark, f"{base_dir}/{{status.json,fact}}"):
        return [base_dir]
    marker_paths = files.glob_paths(spark, f"{base_dir}/*/{{status.json,fact}}")
    return sorted({path.rpartition("/")[0] for path in marker_paths})


def read_export(
    spark: SparkSession, path: str
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Return the `LOADED_SECTIONS` of an exported bundle and their row counts.

    Raises `DataQualityError` if the export is incomplete or row counts differ from its metadata.
    """
    metadata = files.read_metadata(spark, f"{path}/status.json") or {}
    if metadata.get("status") not in ("ok", "fallback"):
        raise DataQualityError(f"the export to {path} is incomplete")
    sections = {
        name: read_bundle_section(spark, path, name) for name in LOADED_SECTIONS
    }
    actual = dict(table_counts(sections).select("table_name", "row_count").collect())
    expected = {name: metadata.get("rows", actual)[name] for name in sections}
    if actual != expected:
        raise DataQualityError(
            f"{path} holds the rows {actual}, but {expected} were exported"
        )
    return sections, actual


def read_bundle_status(spark: SparkSession, path: str) -> str | None:
    """Return the status of an exported bundle, or None if there is no bundle."""
    return (files.read_metadata(spark, f"{path}/status.json") or {}).get("status")


def read_bundle_section(spark: SparkSession, path: str, section: str) -> DataFrame:
    """Read one section of an exported bundle, mapping JSON keys to standard column names."""
    fields = SECTIONS[section]
    reader = spark.read.options(mode="FAILFAST", **UNLIMITED_STRING_OPTIONS)
    return reader.json(f"{path}/{section}", to_ddl(dict(fields.values()))).toDF(*fields)


def read_bundle_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read single-object bundle files as `handover_bundles` rows, keyed by file path hash."""
    if not (paths := files.glob_paths(spark, pattern)):
        return empty_table(spark, RAW_TABLE_SCHEMAS["handover_bundles"])
    return spark.read.text(paths, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("bundle_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.col("value").alias("payload"),
    )


def split_payloads(bundles: DataFrame) -> DataFrame:
    """Parse each payload into a `usable` flag and an array of raw JSON entries per section."""
    payload = bare_nan_to_null(F.col("payload"))

    def nullify_string_items(section: str) -> Column:
        items = F.col("parsed")[section]
        variants = parse_json_variants(payload, f"{section} array<variant>")[section]
        masked = F.zip_with(
            items, variants, lambda item, variant: F.when(~is_string(variant), item)
        )
        return F.coalesce(
            F.when(F.col("payload").rlike(_BRACE_IN_QUOTES), masked), items
        )

    schema = ", ".join(f"{section} array<string>" for section in LOADED_SECTIONS)
    return evaluated_once(bundles, "parsed", parse_json_object(payload, schema)).select(
        "bundle_id",
        F.col("parsed").isNotNull().alias("usable"),
        *[nullify_string_items(section).alias(section) for section in LOADED_SECTIONS],
    )


def is_entry(item: Column) -> Column:
    """Check whether a section item is a JSON object. Other array elements are skipped."""
    return item.startswith("{")


def parse_section_entries(payloads: DataFrame, section: str) -> DataFrame:
    """Parse each object in a section into a typed row. Invalid values become null; rows are kept."""
    fields = SECTIONS[section]
    keys = [key for key, _ in fields.values()] + list(KEY_ALIASES.values())
    raw_entry = F.from_json(
        "text", to_ddl(dict.fromkeys(keys, "string")), UNLIMITED_STRING_OPTIONS
    )

    def parse(key: str, dtype: str) -> Column:
        parsed = _PARSERS[dtype](F.col(key))
        return (
            F.coalesce(parsed, parse(KEY_ALIASES[key], dtype))
            if key in KEY_ALIASES
            else parsed
        )

    return (
        payloads.select("bundle_id", F.posexplode(section).alias("position", "text"))
        .filter(is_entry(F.col("text")))
        .select("bundle_id", "position", F.inline(F.array(raw_entry)))
        .select(
            "bundle_id",
            (F.col("position") + 1).alias("entry_no"),
            *[parse(key, dtype).alias(name) for name, (key, dtype) in fields.items()],
        )
    )
