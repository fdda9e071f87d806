"""Jobs that run each operator with default settings on a full table from a Parquet directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.llm import personal_data, secret_scan
from crisper.llm.byte_pairs import decode_ids, encode_texts, read_tokenizer
from crisper.llm.corpus import read_table, stored
from crisper.llm.line_quality import QUALITY_METRICS, apply_quality_rules
from crisper.llm.main_text import extract_main_text
from crisper.llm.maximal_repeats import remove_repeats
from crisper.llm.near_duplicates import find_near_duplicates
from crisper.llm.nearest_neighbours import nearest_neighbours
from crisper.llm.repeated_units import remove_repeated_units
from crisper.llm.source_mix import assign_cyclic_weights, measure_documents, mix_sources
from crisper.llm.spans import Rule, format_spans, filter_by_kind


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, with counts by kind and their spans."""
    docs_df = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.build_training_samples(docs_df)
    )
    return _span_report(secret_scan.find_secrets(docs_df, model), secret_scan.RULES)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clustered_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered_df.select("doc_id", "class_id", "class_size", "is_representative")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    quality_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *QUALITY_METRICS, "kept", "n_removed_lines", "depleted"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) in each document, with counts by kind and their spans."""
    findings_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _span_report(findings_df, personal_data.RULES)


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by `every`."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % every == 0)
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document with cyclic source weights 1, 2, 3, 1, 2, 3, ..."""
    measured_df = measure_documents(read_table(spark, data_dir, "documents"))
    sizes_df = stored(
        measured_df.select("doc_id", "source", "size", "sampling_key"), "sizes"
    )
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    mixed_df = mix_sources(sizes_df, assign_cyclic_weights(sizes_df))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def texts_without_repeated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each text and report the removed spans."""
    deduplicated_df = remove_repeated_units(read_table(spark, data_dir, "documents"))
    n_removed_chars = F.zeroifnull(F.length("text") - F.length("clean_text")).cast(
        "long"
    )
    return deduplicated_df.select(
        "doc_id",
        n_removed_chars.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "removed",
        F.col("clean_text").alias("text"),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_json = read_tokenizer(spark, tokenizer_path)
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), tokenizer_json)
    decoded_df = decode_ids(
        encoded_df.withColumn("ids_sha256", F.sha2("ids", 256)), tokenizer_json
    )
    return decoded_df.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, in spans of at least 50 bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _span_report(findings_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    spans = F.col("spans")
    kinds = [rule.kind for rule in rules]
    return findings_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
