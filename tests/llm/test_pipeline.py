"""Tests for each stage of the corpus pipeline. The email address is synthetic."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from crisper.llm.byte_pairs import decode_ids, read_tokenizer
from crisper.llm.corpus import stored
from tests.llm.support import (
    write_input_folder,
    assert_extra_columns_preserved,
    make_documents,
    numbered,
    make_text,
    collect_records,
)

RESULT_NAMES = ("kept", "spans", "size", "copies", "class_id", "repeat")


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {doc_id: make_text(doc_id, 100) for doc_id in range(1, 7)}
    rows = [
        (doc_id, f"{text}\nAll rights reserved.", "a")
        for doc_id, text in clean_texts.items()
    ]
    rows += [(7, f"{make_text(7, 99)} someone@example.com", None)] * 2
    rows += [(8, f"{clean_texts[1]} again", "b"), (None, clean_texts[2], "b")]
    rows += [(9, "short"), (10, None), (11, "")]
    docs_df = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = docs_df.withColumns({name: F.lit("mine") for name in RESULT_NAMES})

    outputs, current_df = [], docs_df
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs_df.dtypes
        outputs.append(
            collect_records(current_df := stored(stage(spark, current_df, ""), name))
        )
    filtered, deduplicated, redacted, mixed, _ = outputs

    assert [row["doc_id"] for row in filtered] == [1, 2, 3, 4, 5, 6, 7, 7, 8, None]
    assert [row["text"] for row in deduplicated] == [*clean_texts.values(), rows[6][1]]
    assert redacted[-1]["text"] == f"{make_text(7, 99)} [EMAIL]"
    # The null source would get two thirds of the 700-word budget, but is capped at three epochs.
    assert Counter(row["source"] for row in mixed) == {"a": 4, None: 3}
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert {row[name] for row in mixed for name in RESULT_NAMES} == {"mine"}
    assert_extra_columns_preserved(mixed)
    decoded = collect_records(decode_ids(current_df, read_tokenizer(spark)))
    assert [row["text"] for row in decoded] == [row["text"] for row in mixed]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_input_folder(numbered(spark, []), tmp_path)
    )
    assert result_df.columns == ["doc_id", "n_tokens", "ids"] and result_df.isEmpty()
