import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.helpers import collect_by_id, generate_text
from tillroll.llm import queries
from tillroll.llm.html_blocks import split_blocks
from tillroll.llm.main_text import BlockThresholds, Label, extract_page_text

# All pages defined here, including their notices and reader comments, are synthetic test data.
FIRST = generate_text(1, 70)
SECOND = generate_text(2, 70)
OTHER = generate_text(3, 70)
LINK_LIST_HTML = (
    "<ul>" + "<li><a href='/x'>Another story worth reading</a></li>" * 4 + "</ul>"
)
KEYWORDS = "cheap flights hotels rentals cruises insurance tickets deals offers discounts bargains"


@pytest.mark.parametrize(
    "markup, label",
    [
        (FIRST, Label.GOOD),
        (FIRST[:150], Label.NEAR_GOOD),
        (FIRST[:60], Label.SHORT),
        (KEYWORDS, Label.BAD),
        (f"<a href=x>{FIRST}</a> and more", Label.BAD),
        (f"<a name=x>{FIRST}</a>", Label.GOOD),
    ],
)
def test_first_pass_labels(markup, label):
    assert [BlockThresholds().label(block) for block in split_blocks(markup)] == [label]


def test_short_blocks_inherit_labels_from_nearest_classified_neighbours():
    page = f"""
        <div>{LINK_LIST_HTML}<p>Sign in</p>{LINK_LIST_HTML}</div><div>Tuesday</div>
        <div><h1>Title</h1></div>
        <div><p>{FIRST}<p>Between.<p>Also between.<p>{SECOND}<p>The end.</div>
        <div>Back to top</div><div>{KEYWORDS}</div><div>{OTHER[:120]}</div>{LINK_LIST_HTML}"""

    assert extract_page_text(page).split("\n") == [
        "Title",
        FIRST,
        "Between.",
        "Also between.",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize(
    "start, end", [("article",) * 2, ("main",) * 2, ("div id=story", "div")]
)
def test_removes_boilerplate_even_if_it_contains_prose(start, end):
    page = f"""<body class="has-sidebar menu-open"><header><h1>Site</h1>{OTHER}</header>
        <div class="cookieNotice">{OTHER}</div>
        <{start}><header><h1>Title</h1><span>By someone</span></header>
        <p>{FIRST} <button>Share</button></p><div class="ad-slot">{OTHER}</div><p>Brief.
        <aside><article>{OTHER}</article></aside><p hidden>{OTHER}<pre>{KEYWORDS}</pre>{LINK_LIST_HTML}
        <section id="comments"><article><p>{OTHER}</p></article></section></{end}>
        <div>{OTHER}</div><form><p>{OTHER}</form><footer>{OTHER}"""

    assert extract_page_text(page).split("\n") == ["Title", FIRST, "Brief.", KEYWORDS]


@pytest.mark.parametrize(
    "inside, text",
    [
        ("a &amp;amp; b&nbsp;\n\t&#233;&#x1F642; &lt;p&gt;", "a &amp; b é🙂 <p>"),
        ("un<b>bro</b>ken<br>line<br> <br/>next", "unbroken line\nnext"),
        (
            'x<script>var s = "</p><p>no";</script><!-- <p>no --><style>p{}</style>y',
            "xy",
        ),
        ("<P title=\"a > b\">1 < 2<img alt='>' src=x> ok", "1 < 2 ok"),
        ("</div></span>kept<script>never closed", "kept"),
        ("kept<a href='never closed", "kept"),
        ("&#" + "9" * 5000 + "; &#0;", "� �"),
        ("", ""),
    ],
)
def test_strips_markup_and_decodes_character_references(inside, text):
    assert extract_page_text(f"<article>{inside}") == text


@pytest.mark.parametrize("wrapper", ["form", "div class=content-sidebar-wrap"])
def test_extracts_titled_article_inside_boilerplate_wrapper(wrapper):
    article = f"<article><h1><a href=self>Title</a></h1>{FIRST}</article>"

    assert (
        extract_page_text(f"<{wrapper}>{LINK_LIST_HTML}{article}<p>{OTHER}")
        == f"Title\n{FIRST}"
    )
    assert extract_page_text(f"<{wrapper}><article>{OTHER}</article>") == ""


def test_parses_pathological_html_in_linear_time():
    assert (
        extract_page_text("<article>" + "<div>" * 50_000 + "deep" + "</b>" * 50_000)
        == "deep"
    )
    assert extract_page_text("<article>ok" + "<a b='" * 100_001) == "ok"
    assert extract_page_text("<article>ok" + "<!--" * 100_000) == "ok"


def test_keeps_short_untagged_article_and_returns_empty_for_link_page():
    assert (
        extract_page_text(f"{LINK_LIST_HTML}<div><h1>Title</h1>{FIRST[:99]}</div>")
        == f"Title\n{FIRST[:99]}"
    )
    assert extract_page_text(f"{LINK_LIST_HTML}<p>Imprint</p>") == ""


def test_falls_back_to_title_container_without_article_tag():
    page = f"""<div><h1>Site</h1>A motto</div>{LINK_LIST_HTML}<div>{OTHER[:120]}</div>
        <div><div><h1>Title</h1></div><div>{FIRST}</div><div><pre>{KEYWORDS}</pre></div></div>
        <div>{OTHER[:120]}</div>"""

    assert extract_page_text(page).split("\n") == ["Title", FIRST, KEYWORDS]


def test_keeps_text_that_continues_after_title_container():
    page = f"{LINK_LIST_HTML}<div><h1>Title</h1>{FIRST}</div><div>{SECOND}</div><div>{KEYWORDS}</div>"

    assert extract_page_text(page).split("\n") == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "inside, outside", [("", ""), (LINK_LIST_HTML, "<div>Imprint</div>")]
)
def test_page_or_menu_wrapper_is_not_treated_as_article(inside, outside):
    page = f"<div><h1>Title</h1><p>{FIRST}<p>{KEYWORDS}{inside}</div>{outside}"

    assert extract_page_text(page).split("\n") == ["Title", FIRST]


def test_removes_copyright_notice_unless_inside_article():
    notice = f"© {OTHER[:120].strip()}"

    assert extract_page_text(f"<p>{FIRST}<p>{notice}") == FIRST
    assert extract_page_text(f"<article><p>{FIRST}<p>{notice}") == f"{FIRST}\n{notice}"


def test_extracts_sample_articles_without_semantic_tags_or_classes(sample):
    pages = pq.read_table(sample / "pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]

    match_count = sum(
        extract_page_text(stripped) == extract_page_text(page)
        for stripped, page in zip(stripped_pages, pages)
    )

    assert match_count >= 0.95 * len(pages)


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    actual = collect_by_id(queries.html_extraction(spark, str(sample)))

    for page in spark.read.parquet(str(sample / "pages.parquet")).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected_text = "\n".join(filter(None, blocks))
        assert tuple(actual[page.page_id]) == (
            page.page_id,
            page.url,
            expected_text,
            len(expected_text),
        )
