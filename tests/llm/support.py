"""Test helpers for small corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vö wi xa ze".split()
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "checksum",
    "salt",
    "digest",
    "lines",
    "host",
    "node",
    "others",
    "range",
    "row",
    "a.b",
)


def make_text(seed: object, num_words: int) -> str:
    """Generate a text of random words. Texts with different seeds share no long substring."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create documents from (id, text[, source]) rows, with extra columns to expose name collisions."""
    padded_rows = [(*row, "site")[:3] for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id long, text string, source string"
    ).coalesce(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents from texts, with sequential ids starting at 0."""
    return make_documents(spark, list(enumerate(texts)))


def write_input_folder(df: DataFrame, data_dir, table: str = "documents") -> str:
    """Write a job input table as Parquet under `data_dir` and return the directory."""
    df.write.parquet(f"{data_dir}/{table}.parquet")
    return str(data_dir)


def collect_records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts, sorted by `sort_key` with nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[sort_key] is None, row[sort_key])
    )


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    """Assert that the extra columns added by `make_documents` are unchanged."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
