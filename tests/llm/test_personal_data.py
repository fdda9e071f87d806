"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from crisper.llm import jobs
from crisper.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.support import (
    write_input_folder,
    assert_extra_columns_preserved,
    assert_native_plan,
    make_documents,
    numbered,
    collect_records,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def test_rules_match_reference_regexes(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "b.c",
        "x@y.z",
        " ",
        "-",
        "😀",
        "+1",
        "(555)",
        "010-2030",
        "256.",
    ]
    fragments += [
        "10.0.",
        "007.",
        "4111 1111 1111 1111",
        "4111111111111112",
        "\n",
        "9" * 12 + ".",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)] + [
        "a@b.c_d@e.f",
        "",
        None,
    ]
    report_df = jobs.personal_data_report(
        spark, write_input_folder(numbered(spark, texts), tmp_path)
    )
    assert_native_plan(report_df)
    for row, text in zip(collect_records(report_df), texts, strict=True):
        expected = reference_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in expected
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert (
            ",".join(s for s in row["spans"].split(",") if "likely" not in s)
            == serialized_spans
        )
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[3] == kind for span in expected)


def test_bootstrapping_learns_patterns_iteratively_from_seed_matches(spark):
    local_numbers = [f"555 01{number}0" for number in range(8)]
    texts = [
        "Please dial extension 77-88-99.",
        f"Call me at {local_numbers[0]}!",
        "See the 2024-01-05 minutes.",
        *(f"Call me at +1 555 010 20{number:02}!" for number in range(20)),
        *(f"Call me at {number}!" for number in local_numbers),
        *(f"Please dial extension {number}." for number in local_numbers),
        *(
            f"See the u{number}@example.com or the 10.0.0.{number}"
            for number in range(8)
        ),
        *(f"See the 10.0.1.{number}" for number in range(8)),
    ]

    def get_redacted_texts(config):
        results = collect_records(find_personal_data(numbered(spark, texts), config))
        return [row["redacted"] for row in results[:4]]

    expected_first_pass = [
        texts[0],
        "Call me at [LIKELY_PHONE]!",
        texts[2],
        "Call me at [PHONE]!",
    ]
    assert get_redacted_texts(BootstrapConfig(turns=1)) == expected_first_pass
    assert get_redacted_texts(BootstrapConfig()) == [
        "Please dial extension [LIKELY_PHONE].",
        *expected_first_pass[1:],
    ]


def test_edge_case_rows_are_preserved_and_redacted(spark):
    long_text = "x" * 200_000 + " " + "7" * 200_000 + " a@" + "b." * 50_000 + "c"
    rows = [
        (1, "😀 a@b.c"),
        (1, "😀 a@b.c"),
        (2, None),
        (3, long_text),
        (4, "1.2.3.4, " * 10_000),
    ]
    results = collect_records(
        find_personal_data(make_documents(spark, [*rows, (None, "+1 10.20.30.40 é")]))
    )
    assert [row["redacted"] for row in results] == [
        "😀 [EMAIL]",
        "😀 [EMAIL]",
        None,
        long_text[:400_002] + "[EMAIL]",
        "[IP], " * 10_000,
        "[PHONE] é",
    ]
    assert_extra_columns_preserved(results)
