"""Shared operator helpers for reading tables, building document keys and joining results back."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.schemas import quoted
from crisper.session import work_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Document columns that operators read or update.
DOCUMENT_COLUMNS = ("doc_id", "text", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise `rows` as compressed Parquet in the shared work directory and read it back."""
    path = work_folder(rows.sparkSession, label)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(*also: str) -> list[Column]:
    """Return `doc_id` and a text `checksum` that distinguishes rows with null or duplicate ids.

    Columns named in `also` are included in the checksum.
    """
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(), *also).alias("checksum"),
    ]


def annotate(
    docs_df: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Left join annotations to documents and add the columns `build_columns` derives from them.

    `annotations_df` must have at most one row per `document_key(*also)`. `build_columns` receives
    that row as a struct, which is null for unmatched documents. Input columns pass through unless
    an output column has the same name.
    """
    join_key = temp_column_name()
    annotation_col = temp_column_name()
    value_cols = [
        name for name in annotations_df.columns if name not in ("doc_id", "checksum")
    ]
    packed_df = annotations_df.select(
        F.struct("doc_id", "checksum").alias(join_key),
        F.struct(*value_cols).alias(annotation_col),
    )
    # Compute the join key as its own column so text is only shuffled when the output needs it.
    joined_df = docs_df.withColumn(join_key, F.struct(*document_key(*also))).join(
        packed_df, join_key, "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(annotation_col)))).drop(
        join_key, annotation_col
    )


def pack_extra_columns(docs_df: DataFrame) -> DataFrame:
    """Pack columns outside `DOCUMENT_COLUMNS` into an `others` struct so they are not overwritten."""
    document_cols = [name for name in docs_df.columns if name in DOCUMENT_COLUMNS]
    extra_cols = [quoted(name) for name in docs_df.columns if name not in document_cols]
    return docs_df.select(*document_cols, F.struct(*extra_cols).alias("others"))


def restore_columns(rows: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Undo `pack_extra_columns(docs_df)` on `rows`, selecting only the columns of `docs_df`."""
    return rows.select(
        *[
            (
                F.col(name)
                if name in DOCUMENT_COLUMNS
                else F.col("others")[name].alias(name)
            )
            for name in docs_df.columns
        ]
    )


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def bounded_sample(rows: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by `row_hash`."""
    candidates_df = rows.filter(
        F.pmod(row_hash, F.lit(max(rows.count(), 1))) < 2 * max_rows
    )
    return candidates_df.orderBy(row_hash).limit(max_rows)
