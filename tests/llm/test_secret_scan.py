"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from crisper.llm import jobs
from crisper.llm.secret_scan import (
    find_secrets,
    build_training_samples,
    train_randomness_model,
)
from tests.llm.support import (
    write_input_folder,
    assert_extra_columns_preserved,
    assert_native_plan,
    make_documents,
    numbered,
    make_text,
    collect_records,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TOKEN = "q7Zk2Xv9LmP4wRt8Yb3NcJ6h"
# Held-out words: none of these is used to build the training samples.
UNSEEN_WORDS = ["invoice", "shipment", "graph", "warehouse", "balance"]
UNSEEN_WORDS += ["planner", "monthly", "widget", "render", "quota"]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = numbered(spark, [make_text(i, 100) for i in range(20)])
    return train_randomness_model(build_training_samples(docs_df))


def reference_spans(text):
    matches_by_kind = [
        [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 12
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    ]
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    kind_names = ["assign", "access", "hex"]
    return [
        *map(len, matches_by_kind),
        ",".join(f"{kind_names[kind]}:{start}:{end}" for start, kind, end in spans),
    ]


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "short",
    ]
    fragments += [
        "AKIA",
        "ABCDEFG1234567",
        "0123abcd",
        "deadbeef",
        "token=",
        "secret='",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(150)]
    texts += [None, "", "f" * 300_000, "0123456789abcdef " * 20_000]
    report_df = jobs.secret_report(
        spark, write_input_folder(numbered(spark, texts), tmp_path)
    )
    assert_native_plan(report_df)
    for row, text in zip(collect_records(report_df), texts, strict=True):
        *counts, serialized_spans = reference_spans(text or "")
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == counts
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert (
            ",".join(s for s in row["spans"].split(",") if "random" not in s)
            == serialized_spans
        )


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=32)) for _ in range(300)]
    identifiers = [
        formatter(rng.sample(UNSEEN_WORDS, 4))
        for formatter in (
            "_".join,
            "-".join,
            lambda words: "".join(map(str.title, words)) + "2",
        )
        for _ in range(100)
    ]
    rows = [(token, token in keys) for token in keys + identifiers]
    tokens_df = spark.createDataFrame(rows, "token string, is_key boolean")
    flagged_rate = F.avg((model.score(F.col("token")) >= 10).cast("int"))
    rates = dict(tokens_df.groupBy("is_key").agg(flagged_rate).collect())
    assert rates[True] >= 0.95 and rates[False] <= 0.01


def test_model_adds_only_spans_missed_by_rules(spark, model):
    rows = [
        (1, f"é {TOKEN} getMonthlyInvoiceBalance"),
        (2, f"token={TOKEN}"),
        (3, None),
    ]
    results = collect_records(
        find_secrets(make_documents(spark, [*rows, rows[0], (None, "")]), model)
    )
    spans = [
        [(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in results
    ]
    assert spans == [
        [("random", 2, 26)],
        [("random", 2, 26)],
        [("assign", 0, 30)],
        [],
        [],
    ]
    assert_extra_columns_preserved(results)


def test_empty_input_returns_empty_report(spark, tmp_path):
    assert jobs.secret_report(
        spark, write_input_folder(numbered(spark, []), tmp_path)
    ).isEmpty()
