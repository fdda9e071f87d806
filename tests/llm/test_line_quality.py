"""Test quality metrics against a Python reference, and boilerplate removal on a synthetic site."""

import random
from collections import Counter

from crisper.llm import jobs
from crisper.llm.line_quality import (
    QUALITY_METRICS,
    BoilerplateThresholds,
    apply_quality_rules,
)
from tests.llm.support import (
    WORD,
    write_input_folder,
    assert_extra_columns_preserved,
    assert_native_plan,
    make_documents,
    numbered,
    make_text,
    collect_records,
)


def reference_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    ]


def test_metrics_match_reference(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a ",
        "b ",
        "c\n",
        "😀",
        "#",
        "<|>",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\xa0",
        " ",
        "d ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(150)]
    texts += [None, "", " \n ", "a a a", "a a a a"]
    texts += [make_text(1, 49), make_text(2, 50), make_text(3, 30_000) * 2]
    report = jobs.quality_report(
        spark, write_input_folder(numbered(spark, texts), tmp_path)
    )
    assert_native_plan(report)
    for row, text in zip(collect_records(report), texts, strict=True):
        assert [row[name] for name in QUALITY_METRICS] == reference_metrics(text or "")
        assert row["kept"] == (not row["base_failed"] and not row["depleted"])


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    terms = make_text("terms", 70)
    pages = [
        (n, f"Visit {n} times - SHOP!\n{make_text(n, 200)}\n\n{terms}", None)
        for n in range(4)
    ]
    rows = [
        *pages,
        (4, f"visit 99 times, shop\n{terms}\n{make_text(4, 20)}", None),
        (5, pages[0][1], "elsewhere"),
        *[(n, make_text("copied", 60), None) for n in (6, 7, 8, 9, None)],
        pages[3],
    ]
    actual = collect_records(apply_quality_rules(make_documents(spark, rows)))
    assert [row["clean_text"] for row in actual[:5]] == [
        f"{make_text(doc_id, 200)}\n" for doc_id in (0, 1, 2, 3, 3)
    ]
    assert [row["doc_id"] for row in actual if not row["kept"]] == [4]
    assert all(row["clean_text"] == row["text"] for row in actual[6:])
    assert_extra_columns_preserved(actual)


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    texts = [
        f"{make_text(n, 9)}\n{'rare' * (n < 5)}\n{'common' * (n < 9)}"
        for n in range(40)
    ]

    def count_removed_lines(thresholds):
        actual = collect_records(
            apply_quality_rules(numbered(spark, texts), limits=thresholds)
        )
        return actual[0]["n_removed_lines"]

    assert count_removed_lines(BoilerplateThresholds(max_share=0.5)) == 0
    assert (
        count_removed_lines(BoilerplateThresholds(max_share=0.5, max_documents=8)) == 1
    )


def test_long_line_threshold_is_independent_of_host_size(spark):
    template = make_text("template", 12)
    quote = make_text("quote", 12)
    texts = [
        f"{make_text(n, 9)}\n{template}\nThanks!\n{quote * (n < 3)}" for n in range(4)
    ]
    texts += [make_text(n, 9) for n in range(4, 600)]
    actual = collect_records(apply_quality_rules(numbered(spark, texts)))
    assert [row["clean_text"] for row in actual] == [
        t.replace(f"{template}\n", "") for t in texts
    ]
