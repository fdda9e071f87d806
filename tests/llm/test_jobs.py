"""Test every document job on empty input and all-null rows."""

import pytest

from crisper.llm import jobs
from tests.llm.support import write_input_folder, make_documents, collect_records

# Expected output of each job for a document with a null id, text and source.
NULL_ROW_RESULTS = {
    jobs.secret_report: {"n_hex": 0, "spans": ""},
    jobs.near_duplicate_classes: {"class_id": None, "class_size": 2},
    jobs.quality_report: {"n_words": 0, "kept": False},
    jobs.personal_data_report: {"n_email": 0, "spans": ""},
    jobs.source_mix_report: {"size": 0, "target": 0, "taken": 0},
    jobs.texts_without_repeated_units: {"n_removed": 0, "text": None},
    jobs.token_report: {"n_tokens": 0},
    jobs.repeated_bytes_report: {"n_bytes": 0, "n_spans": 0},
}
parametrize_all_jobs = pytest.mark.parametrize(
    "job", NULL_ROW_RESULTS, ids=lambda job: job.__name__
)


@parametrize_all_jobs
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_input_folder(make_documents(spark, []), tmp_path)).isEmpty()


@parametrize_all_jobs
def test_preserves_duplicate_null_rows(spark, tmp_path, job):
    expected = {"doc_id": None, **NULL_ROW_RESULTS[job]}
    actual = collect_records(
        job(
            spark,
            write_input_folder(
                make_documents(spark, [(None, None, None)] * 2), tmp_path
            ),
        )
    )
    assert [{name: row[name] for name in expected} for row in actual] == [expected] * 2
