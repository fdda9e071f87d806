"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns and recompute `n_chars` when they modify the text.
Empty input yields empty output. Each stage documents how it handles nulls and duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.llm.byte_pairs import encode_texts, read_tokenizer
from crisper.llm.corpus import read_table, restore_columns, pack_extra_columns, stored
from crisper.llm.line_quality import apply_quality_rules
from crisper.llm.near_duplicates import drop_near_duplicates
from crisper.llm.personal_data import find_personal_data
from crisper.llm.source_mix import assign_cyclic_weights, measure_documents, mix_sources


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop rejected documents, including null and empty ones."""
    evaluated = apply_quality_rules(pack_extra_columns(docs))
    return restore_columns(
        _replace_text(evaluated.filter("kept"), F.col("clean_text")), docs
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest `doc_id` per group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`, preserving all rows and null texts."""
    with_pii = find_personal_data(pack_extra_columns(docs))
    return restore_columns(_replace_text(with_pii, F.col("redacted")), docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight, up to three copies each. Rows with no words are dropped."""
    mixed = mix_sources(
        measure_documents(pack_extra_columns(docs)), assign_cyclic_weights(docs)
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return restore_columns(mixed.withColumn("copies", copies), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and packed token `ids` for each row. Null text has no tokens."""
    return encode_texts(docs, read_tokenizer(spark))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", keep_one_of_each),
    ("pii_redaction", redact_personal_data),
    ("source_mix", mix_by_source),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder's `documents`, saving intermediate output to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )
