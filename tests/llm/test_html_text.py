"""Tests for HTML main-text extraction. All pages are synthetic, including the malformed ones."""

import time

import pytest

from flintwork.llm.html_text import extract_main_text, extract_page_text
from flintwork.llm.tables import SCHEMAS
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan

FIRST, SECOND, OTHER = (prose(seed, 60) for seed in range(3))
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"


def test_uses_text_heuristics_without_semantic_markup():
    keywords = "kettle teapot saucer spoon ladle whisk sieve grater colander skillet tureen platter"
    page = (
        f"<div>{NAV_LINKS_HTML}Welcome back</div><div><h1>Title</h1><p>{FIRST}<p>Short.<ul><li>One<li>Two</ul>"
        f"<p>{SECOND}<p>The end.</div><div>{keywords}</div>{NAV_LINKS_HTML}<div>Between links</div>{NAV_LINKS_HTML}<p>&copy; 2020"
    )
    assert extract_page_text(page).split("\n") == [
        "Title",
        FIRST,
        "Short.",
        "One",
        "Two",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article><p>{}</article></aside>",
        "<form><label>{}</label></form>",
        "<div class='x cookieBanner'><p>{}</div>",
        "<section id=comments><h2>Replies</h2><article><p>{}</p></article></section>",
        "<div style='display: none'>{}</div>",
        "<SCRIPT>a = '</p>{}'</script >",
        "<!-- <p>{} -->",
        "<header><p>{}</header>",
    ],
)
def test_removes_boilerplate_containing_prose(furniture):
    boilerplate = furniture.format(OTHER)
    assert (
        extract_page_text(
            f"{boilerplate}<article><p>{FIRST}</p>{boilerplate}<p>Short.</p></article>{boilerplate}"
        )
        == f"{FIRST}\nShort."
    )
    assert (
        extract_page_text(
            f"{boilerplate}<div><p>{FIRST}</p>{boilerplate}<p>{SECOND}</p></div>{boilerplate}"
        )
        == f"{FIRST}\n{SECOND}"
    )


@pytest.mark.parametrize(
    "wrapper",
    ["<form>", "<div class='page sidebar-left'>", "<article class='comments-open'>"],
)
def test_article_wrapper_is_not_treated_as_boilerplate(wrapper):
    page = f"{wrapper}<nav>{NAV_LINKS_HTML}</nav><h1>Title</h1><p>{FIRST}<p>{SECOND}<div class='ad'>{OTHER}</div>"
    assert extract_page_text(page).split("\n") == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            f"{NAV_LINKS_HTML}<div><h1>Title</h1><p>A few words.</div>{NAV_LINKS_HTML}",
            ["Title", "A few words."],
        ),
        (
            f"<table><tr><td>{NAV_LINKS_HTML}<td>{FIRST}<br><br>End.<td>Aside</table>",
            [FIRST, "End."],
        ),
        (f"<main><p>{FIRST}<h2>3 Comments</h2><p>{OTHER}</main>", [FIRST]),
    ],
    ids=["short article", "table layout", "unmarked comments"],
)
def test_extracts_text_from_simple_layouts(page, blocks):
    assert extract_page_text(page).split("\n") == blocks


def test_article_element_keeps_short_and_non_english_blocks_and_drops_link_lists():
    page = (
        f"<body class='sidebar'><div class='has-sidebar'><header><h1>Site</h1></header><p>{OTHER}<article><header>"
        f"<h1><a href='/self'>Title</a></h1></header><p>{'日本語' * 40}<p>See <a href='/x'>this</a> page."
        f"<h3>More to read</h3>{NAV_LINKS_HTML}</article>"
    )
    assert extract_page_text(page).split("\n") == [
        "Title",
        "日本語" * 40,
        "See this page.",
    ]


def test_handles_entities_whitespace_and_malformed_markup():
    page = (
        "<title>No</title><article></b><p title='a>b'> x&amp;y &lt;p&gt;\n&#233;&#x1F600;&nbsp; 1 < 2<b>un</b>cut"
        f"<br>same<br> <br>next &#{'0' * 5000}65; &#{'9' * 5000};<p><p><img src=x/></article><p>outside<a href="
    )
    assert (
        extract_page_text(page)
        == "x&y <p> é\N{GRINNING FACE} 1 < 2uncut same\nnext A \ufffd"
    )


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<div>", "<b></i>", "<!--", "<p a='", "<script>", "&", "<p><b>", "x"],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000)
    assert time.process_time() - start_time < 20


def test_extract_main_text_handles_edge_cases_without_shuffle(spark):
    long_text = "\n".join(prose(seed, 40) for seed in range(3000))
    page = "<p>" + long_text.replace("\n", "<p>")
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", NAV_LINKS_HTML),
        (3, "u", page),
        (3, "u", page),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, rows, SCHEMAS["pages"])
    ).selectExpr("*", "1 AS text", "2 AS n_chars")
    texts_df = extract_main_text(pages_df)
    assert_rows_equal(
        texts_df,
        [
            (1, None, "", 0),
            (None, "u", "", 0),
            (2, "u", "", 0),
            *[(3, "u", long_text, len(long_text))] * 2,
        ],
    )
    assert "Exchange" not in get_physical_plan(texts_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
