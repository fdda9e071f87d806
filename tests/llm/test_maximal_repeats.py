"""Test suffix array deduplication against brute-force substring enumeration."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from crisper.llm import jobs
from crisper.llm.maximal_repeats import remove_repeats, find_repeat_groups
from crisper.llm.suffix_array import maximal_repeats
from tests.llm.support import (
    write_input_folder,
    make_documents,
    numbered,
    make_text,
    collect_records,
)


def brute_force_remove_repeats(texts, window):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    first_doc_ids = {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_doc_ids.setdefault(data[start : start + window], doc_id) < doc_id:
                duplicate_mask[start : start + window] = b"\1" * window
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes


@pytest.mark.parametrize("seed", range(20))
def test_maximal_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    strings = sorted(
        {bytes(rng.choices(b"\0a\xff", k=rng.randint(3, 12))) for _ in range(12)}
    )
    copy_counts = [rng.randint(1, 2) for _ in strings]
    occurrences_by_substring = defaultdict(list)
    for string_id, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                context = string[max(start - 1, 0) : start], string[end : end + 1]
                occurrences_by_substring[string[start:end]] += [
                    (string_id, start, *context)
                ] * copy_counts[string_id]
    expected = {
        (len(substring), frozenset(occurrence[:2] for occurrence in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and all(
            len(set(adjacent_bytes)) > 1 or b"" in adjacent_bytes
            for adjacent_bytes in list(zip(*occurrences))[2:]
        )
    }

    matrix = np.array(strings, "S12").view(np.uint8).reshape(-1, 12)
    actual = maximal_repeats(
        matrix, np.array(list(map(len, strings))), np.array(copy_counts), 3
    )
    groups = defaultdict(set)
    for repeat_id, length, string, offset in zip(*actual):
        groups[repeat_id, length].add((string, offset))
    assert {
        (length, frozenset(positions)) for (_, length), positions in groups.items()
    } == expected
    assert len(groups) == len(expected)


@pytest.mark.parametrize("window", [5, 50])
def test_remove_repeats_matches_brute_force(spark, window):
    rng = random.Random(window)
    source_text = make_text("pool", 400) + "😀\0" * 30 + "a" * 200
    shared_text = make_text("in every third text", 15)

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return rng.choice(
            [
                source_text[start : start + rng.randint(40, 130)],
                make_text(rng.random(), 9),
            ]
        )

    texts = [
        sample_fragment()
        + shared_text * (n % 3 == 0)
        + sample_fragment()
        + sample_fragment()
        for n in range(300)
    ]
    long_text = make_text("long", 12_000)
    texts += [
        None,
        "",
        "a" * 49,
        "a" * 50,
        long_text,
        texts[0],
        long_text[:40_000] + "!" + long_text[40_000:],
        "",
    ]
    actual = collect_records(remove_repeats(numbered(spark, texts), window))
    for row, (expected_ranges, expected_bytes) in zip(
        actual, brute_force_remove_repeats(texts, window), strict=True
    ):
        assert [
            (span["start"], span["end"]) for span in row["removed"]
        ] == expected_ranges
        assert row["kept"] == expected_bytes


def test_report_handles_edge_case_rows(spark, tmp_path):
    text = make_text(1, 30)
    num_bytes = len(text.encode())
    rows = [
        (-5, text),
        (-5, text),
        (1, text[:20]),
        (2, text[20:40]),
        (3, None),
        (None, f"é{text}"),
    ]
    report = collect_records(
        jobs.repeated_bytes_report(
            spark, write_input_folder(make_documents(spark, rows), tmp_path)
        )
    )
    assert [(row["n_removed"], row["n_spans"]) for row in report] == [(0, 0)] * 5 + [
        (num_bytes, 1)
    ]
    assert report[-1]["n_bytes"] == num_bytes + 2
    assert report[-1]["kept_sha256"] == hashlib.sha256("é".encode()).hexdigest()
    assert remove_repeats(numbered(spark, [])).isEmpty()


def test_groups_list_all_occurrences_of_each_maximal_repeat(spark):
    passage, line = (
        re.sub("[éö]", "", text) for text in (make_text(1, 200), make_text(2, 20))
    )
    texts = [f"A{passage}B", f"CC{passage}D{line}E{line}F", passage, make_text(3, 100)]
    groups = find_repeat_groups(numbered(spark, texts)).collect()
    line_offset = len(passage) + 3
    assert sorted(map(tuple, groups)) == [
        (0, 1, len(passage), 3, 0, 1),
        (0, 1, len(passage), 3, 1, 2),
        (0, 1, len(passage), 3, 2, 0),
        (1, line_offset, len(line), 2, 1, line_offset),
        (1, line_offset, len(line), 2, 1, line_offset + len(line) + 1),
    ]
