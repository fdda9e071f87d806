"""Test article extraction on synthetic pages with different markup styles."""

import numpy as np
import pytest

from crisper.llm import jobs
from crisper.llm.main_text import gaussian_smooth, main_text, two_means_threshold
from tests.llm.support import write_input_folder, make_text, collect_records

BLOCKS = [
    "A title",
    make_text(1, 80),
    "Short.",
    "A heading",
    make_text(2, 900),
    "The end.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
OPENING = f"<p>{BLOCKS[1]}<p><b>{BLOCKS[2]}</b><br>"
CLOSING = f"<h2>{BLOCKS[3]}</h2><p>{BLOCKS[4]}</p><ul><li>{BLOCKS[5]}</ul>"
BODY = OPENING + CLOSING
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
OTHER_TEXT = make_text("other", 60)

PAGES = {
    "landmarks": f"""<html><head><title>T</title><style>p{{}}</style><script>a="</p>"</script>
        </head><body><header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}
        <p>By someone</p></header>{OPENING}<div class="ad">{OTHER_TEXT}</div><!-- {OTHER_TEXT} -->{CLOSING}
        <footer>Tags</footer></article><section id="comments"><article><p>{OTHER_TEXT * 30}</article>
        </section></main><aside>{OTHER_TEXT}</aside><form>{OTHER_TEXT}<input></form>
        <footer>{OTHER_TEXT}</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieNotice">{OTHER_TEXT}</div>
        <div class="page with-sidebar"><div class="post">{TITLE}<div class="text">{BODY}</div></div>
        <div class="sidebar"><p>{OTHER_TEXT}</p></div></div><div id="footer">{OTHER_TEXT}</div></body>""",
    "no hints": f"""<div class="a">{LINKS}</div><div class="b">{OTHER_TEXT}</div>
        <div class="c">{TITLE}{BODY}{LINKS}</div>
        <div class="d">{f'<div class="e"><a href="/u">name</a><p>{OTHER_TEXT}</p></div>' * 3}</div>""",
    "split article": f"""{TITLE}<div class="x">{OPENING}</div><div class="y">Buy now</div>
        <div class="x">{CLOSING}</div>""",
    "nested comments": f"""<article class="has-comments">{TITLE}{BODY}
        <article><p>{OTHER_TEXT}</article></article><aside>{OTHER_TEXT * 50}</aside>""",
    "page in a form": f"<form><div>{LINKS}</div><div id='c' class='c'>{TITLE}{BODY}</div></form>",
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_full_article_without_boilerplate(style):
    assert main_text(PAGES[style]).split("\n") == BLOCKS


@pytest.mark.parametrize("body_words", [90, 900])
@pytest.mark.parametrize(
    "layout",
    [
        '{title}<div class="lead">{lead}</div><div class="body">{body}</div>',
        '<div class="lead">{title}{lead}</div>{ad}<div class="body">{body}</div>',
        '<div>{title}<div class="lead">{lead}</div>{ad}<div><section>{body}</section></div></div>',
        '<main><div class="lead">{title}{lead}</div>{ad}<div><section>{body}</div></main>',
        '{title}{lead}<div class="body">{body}</div>',
    ],
    ids=range(5),
)
def test_extracts_article_split_across_different_containers(layout, body_words):
    lead = make_text(3, 40)
    body = make_text(4, body_words)
    ad = f'<div class="ad">{OTHER_TEXT}</div>'
    article = layout.format(
        title=TITLE, lead=f"<p>{lead}</p>", body=f"<p>{body}</p>", ad=ad
    )
    page = f"<body><div>{LINKS}</div>{article}<aside>{OTHER_TEXT}</aside></body>"
    assert main_text(page).split("\n") == [BLOCKS[0], lead, body]


def test_uses_tag_ratios_when_page_has_no_containers():
    boilerplate = "".join(f"<span><i></i><b>item {n}</b></span><br>" for n in range(9))
    page = f"<body>{boilerplate}{LINKS}{TITLE}<p>{BLOCKS[1]}</p><p>Short.</p>{LINKS}{boilerplate}</body>"
    assert main_text(page).split("\n") == BLOCKS[:3]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a &amp;amp;\n\tb&#233;&lt;<i>c</i>d <a href=x>e</a> </p>",
            "a &amp; bé<cd e",
        ),
        ("plain text", "plain text"),
        ("<p>seen<span hidden>not</span><![odd]> too</div></p><p", "seen too"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<article><p class=ad>buy<p>story", "story"),
        (f"<nav>{LINKS}</nav><footer>{OTHER_TEXT}</footer>", ""),
    ],
    ids=range(6),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 5) == pytest.approx([2, 2, 2])
    assert 1 < two_means_threshold(np.array([0, 1, 0, 9, 10, 8.0])) < 8


def test_returns_one_row_per_input_page(spark, tmp_path):
    rows = [
        (1, "u", "<p>😀é</p>", "x"),
        (1, "u", "<p>😀é</p>", "x"),
        (2, None, None, "x"),
    ]
    schema = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([*rows, (None, "v", "", "x")], schema)
    actual = collect_records(
        jobs.page_texts(spark, write_input_folder(pages, tmp_path, "pages")), "page_id"
    )
    assert [(row["text"], row["n_chars"]) for row in actual] == [("😀é", 2)] * 2 + [
        ("", 0)
    ] * 2
    assert jobs.page_texts(
        spark, write_input_folder(pages.limit(0), tmp_path / "none", "pages")
    ).isEmpty()
