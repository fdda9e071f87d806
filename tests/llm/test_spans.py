"""Tests for span array expressions against pure Python reference implementations."""

import random
import re

from pyspark.sql import functions as F

from crisper.llm import spans

RANGES_SCHEMA = "array<struct<start:int,end:int>>"


def test_match_offsets_use_code_points(spark):
    texts = ["", "none", "7", "😀 12 é 345😀6", "1 " * 3000]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    results = df.select(
        "text", spans.find_matches(F.col("text"), "[0-9]+", "n", 0)
    ).collect()
    for text, matches in results:
        expected = [(*match.span(), match[0]) for match in re.finditer("[0-9]+", text)]
        assert [(match.start, match.end, match.value) for match in matches] == expected


def test_exclude_merge_and_replace_match_set_based_reference(spark):
    rng, text = random.Random(1), "\ufeffa😀é" * 10

    def make_random_ranges():
        starts = rng.sample(range(34), rng.randint(0, 6))
        return sorted((start, start + rng.randint(1, 6)) for start in starts)

    pairs = [(make_random_ranges(), make_random_ranges()) for _ in range(80)]
    df = spark.createDataFrame(pairs, f"a {RANGES_SCHEMA}, b {RANGES_SCHEMA}")
    a, b = F.col("a"), F.col("b")
    remaining_text_col = spans.replace_spans(F.lit(text), b, lambda _: F.lit(""))
    for a_spans, b_spans, non_overlapping, merged, remaining_text in df.select(
        a, b, spans.exclude_overlapping(a, b), spans.merge_ranges(b), remaining_text_col
    ).collect():
        covered = {i for span in b_spans for i in range(*span)}
        mask = "".join("01"[i in covered] for i in range(len(text)))
        assert sorted(non_overlapping) == [
            span for span in a_spans if covered.isdisjoint(range(*span))
        ]
        assert merged == [match.span() for match in re.finditer("1+", mask)]
        assert remaining_text == "".join(
            char for i, char in enumerate(text) if i not in covered
        )
