"""Tests for line, paragraph and passage deduplication."""

import random

from crisper.llm import jobs
from crisper.llm.repeated_units import PARAGRAPH, Units, remove_repeated_units
from tests.llm.support import (
    write_input_folder,
    assert_extra_columns_preserved,
    make_documents,
    numbered,
    make_text,
    collect_records,
)


def test_keeps_only_first_occurrence_of_each_line(spark):
    rng = random.Random(9)
    lines = [f"😀{make_text(i, rng.choice([2, 15]))}" for i in range(60)]
    formatters = [str, str.upper, lambda line: line.replace(" ", " \t")]
    texts = [
        "".join(rng.choice(formatters)(line) + "\n" for line in rng.choices(lines, k=6))
        for _ in range(40)
    ]
    results = collect_records(
        remove_repeated_units(numbered(spark, texts), Units(stretch_words=0))
    )
    seen = set()
    for row, text in zip(results, texts, strict=True):
        expected_lines = []
        for line in text.splitlines(keepends=True):
            normalized = " ".join(line.lower().split())
            expected_lines += [line] * (normalized not in seen)
            seen.add(normalized)
        assert row["clean_text"] == "".join(expected_lines)
        for span in reversed(row["removed"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["clean_text"]


def test_deduplicates_short_lines_and_short_documents(spark):
    texts = ["Hi.\n\nAll rights reserved."] * 2 + [
        "x\n\nall  rights reserved.\nX\ny",
        " \n",
    ]
    results = collect_records(remove_repeated_units(numbered(spark, texts)))
    assert [row["clean_text"] for row in results] == [texts[0], "", "x\n\ny", " \n"]


def test_removes_only_duplicate_passage_within_line(spark, tmp_path):
    passages = [make_text(f"passage {i}", 50) for i in range(20)]
    parts = [
        (make_text(n, 30 + n), passages[n % 20], make_text(-n - 1, 40))
        for n in range(60)
    ]
    folder = write_input_folder(numbered(spark, list(map(" ".join, parts))), tmp_path)
    results = collect_records(jobs.texts_without_repeated_units(spark, folder))
    for row, (prefix, _, suffix) in zip(results, parts, strict=True):
        assert row["text"].startswith(prefix) and row["text"].endswith(suffix)
        passage_word_count = (
            len(row["text"].split()) - len(prefix.split()) - len(suffix.split())
        )
        assert passage_word_count == (50 if row["doc_id"] < 20 else 0)


def test_passage_removal_matches_brute_force_ngram_search(spark):
    rng, texts = random.Random(4), []
    sources = [make_text("source", 400).split(), ["ha", "ho"] * 200]
    for seed in range(80):
        words = make_text(seed, 3).split()
        for _ in range(3):
            start = rng.randrange(300)
            words += rng.choice(sources)[
                start : start + rng.choice([24, 25, 26, 40, 90])
            ]
        texts += [" ".join(words)] * rng.choice([1, 1, 2])
    rng.shuffle(texts)
    results = collect_records(remove_repeated_units(numbered(spark, texts)))
    seen = set()
    for row, words in zip(results, map(str.split, texts), strict=True):
        ngrams = [tuple(words[i : i + 25]) for i in range(len(words) - 24)]
        removed_indices = {
            i + k for i, ngram in enumerate(ngrams) if ngram in seen for k in range(25)
        }
        assert row["clean_text"].split() == [
            w for i, w in enumerate(words) if i not in removed_indices
        ]
        seen.update(ngrams)


def test_paragraph_deduplication_handles_edge_cases(spark):
    paragraph = f"{make_text(1, 6)}\n{make_text(2, 6)}"
    long_text = make_text(3, 50_000)
    rows = [
        (1, paragraph),
        (1, paragraph),
        (2, f"new\n\n{paragraph}"),
        (3, None),
        (4, ""),
    ]
    rows += [(5, long_text), (None, long_text)]
    results = collect_records(
        remove_repeated_units(make_documents(spark, rows), Units(PARAGRAPH))
    )
    expected = [paragraph, paragraph, "new\n\n", None, "", long_text, ""]
    assert [row["clean_text"] for row in results] == expected
    assert_extra_columns_preserved(results)
    assert remove_repeated_units(numbered(spark, [])).isEmpty()
