"""All HTML pages in these tests are synthetic."""

import html
import re

import pytest

from candleworks.llm.main_text import LineBlocks
from candleworks.llm.queries import page_texts
from candleworks.llm.tables import PAGES
from tests.llm.corpora import preserves_clashing_columns, prose, with_clashing_columns

FIRST = prose(80, 1)
SECOND = prose(60, 2)
ASIDE = prose(14, 3)
MENU_HTML = "".join(f'<li><a href="/{i}">{prose(3, i)}</a>' for i in range(40))


def test_extracts_article_by_text_density_without_semantic_markup():
    page = f"""<div><ul>{MENU_HTML}</ul></div><div><p>{ASIDE}</p><p>Accept</p></div>
        <div><h1>Title</h1><div><p>{FIRST}</p><p>Yes.</p><div>{SECOND}</div><p>End.</p></div></div>
        <div>{ASIDE}</div><div>Imprint</div>"""
    assert LineBlocks().main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Yes.",
        SECOND,
        "End.",
    ]
    assert "Imprint" in LineBlocks(surge_chars=10).main_text(page)


def test_table_layout_splits_on_cells_but_not_nested_containers():
    page = f"""<p>{ASIDE}</p><table><tr><td>{ASIDE}<td><h2>Title</h2>Lead.<div><p>{FIRST}<p>{SECOND}</div>End.
        <td><div><b>a reader</b><p>{ASIDE}</div></table><p>Imprint</p>"""
    assert LineBlocks().main_text(page).split("\n\n") == [
        "Title",
        "Lead.",
        FIRST,
        SECOND,
        "End.",
    ]


def test_keeps_all_high_density_regions():
    container = f"<div><p>{FIRST}</p><p>More.</p></div>"
    assert (
        LineBlocks()
        .main_text(f"{container}<div><p>a</p><p>b</p></div>{container}")
        .split("\n\n")
        == [FIRST, "More."] * 2
    )


@pytest.mark.parametrize(
    "layout, box",
    [
        ("<main>{}</main>", "div"),
        ("<div>{}</div>", "div"),
        ("{}", "div"),
        ("<table>{}</table>", "td"),
    ],
)
def test_long_paragraph_does_not_suppress_other_sections(layout, box):
    long_text = prose(500, 4)
    page = layout.format(
        f"<{box}><h1>Title</h1><p>{long_text}</{box}><{box}><h2>Next</h2><p>{FIRST}<p>{SECOND}</{box}>"
    )
    assert LineBlocks().main_text(f"{page}<div>{ASIDE}</div>").split("\n\n") == [
        "Title",
        long_text,
        "Next",
        FIRST,
        SECOND,
    ]


@pytest.mark.parametrize(
    "box", ["main", "div role=main", "div id=content", "section class='wide post-body'"]
)
def test_keeps_short_sections_in_content_container(box):
    page = f"""<div><p>{ASIDE}<p>Accept</div><{box}><div><h1>Title</h1><p>Lead.</div><div><h2>Body</h2><p>{FIRST}</div>
        <div><ul>{MENU_HTML}</ul></div><div><h2>End</h2><p>Yes.</div></{box.split()[0]}><div><p>{ASIDE}<p>Imprint</div>"""
    assert LineBlocks().main_text(page).split("\n\n") == [
        "Title",
        "Lead.",
        "Body",
        FIRST,
        "End",
        "Yes.",
    ]


def test_keeps_generic_container_from_first_to_last_dense_region():
    page = f"""<div class=justify-content-center><div><p>{ASIDE}<p>Accept</div><div><h1>Title</h1><p>{FIRST}</div>
        <div><h2>Short</h2><p>Yes.</div><div><h2>End</h2><p>{SECOND}</div><div><p>{ASIDE}<p>Imprint</div></div>"""
    assert LineBlocks().main_text(page).split("\n\n") == [
        "Title",
        FIRST,
        "Short",
        "Yes.",
        "End",
        SECOND,
    ]


def test_extracts_only_article_from_content_container():
    page = f"<div id=content><article><p>{FIRST}</article><div><a href=/>Home</a></div><p>Imprint</div>"
    assert LineBlocks().main_text(page) == FIRST


def test_removes_marked_boilerplate_regardless_of_length():
    page = f"""<body class="sidebar"><header><h1>Site</h1></header><div id=cookie-notice><div>{FIRST}</div>{FIRST}</div>
        <div class="has-sidebar"><article><header><h1>Short</h1></header><p>One.<div class="ad_slot">{FIRST}</div>
        <p>Two.<form><p>{FIRST}</form><p hidden>{FIRST}<ul>{MENU_HTML}</ul><p><a href=/source>Source</a></article>
        <section class='userComments comments'><article><p>{FIRST}</article></section><aside>{FIRST}</aside></div>
        <footer>{FIRST}"""
    assert LineBlocks().main_text(page) == "Short\n\nOne.\n\nTwo.\n\nSource"


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><div id=nav>{aside}</div><div>{article}</div><form>{aside}</form></form>",
        '<div class="layout sidebar-left"><div>{article}</div><div class=sidebar>{aside}</div></div><p>Imprint',
        "<form><div class=content-sidebar-wrap><main>{article}</main><aside>{aside}</aside></div></form>",
        "<header><a href=/>Home</a><main>{article}</main><footer>{aside}</footer>",
        '<article class="post comments-open">{article}</article><div class=comments>{aside}</div>',
    ],
)
def test_article_wrapper_is_not_treated_as_boilerplate(layout):
    page = layout.format(
        article=f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>", aside=ASIDE
    )
    assert LineBlocks().main_text(page).split("\n\n") == ["Title", FIRST, SECOND]


@pytest.mark.parametrize(
    "page, text",
    [
        (
            f"<div class=cookie-modal><h1>Cookies</h1><p>{FIRST}</div><article>Short.</article>",
            "Short.",
        ),
        (f"<header><h1>Site</h1><p>{FIRST}</header><div class=ad>{SECOND}</div>", ""),
        ("<form><h1>Sign in</h1><p>Your name</form>", ""),
        (
            f"<div hidden><main><h1>Draft</h1><p>{FIRST}</main></div><template><main>{SECOND}</main></template>",
            "",
        ),
    ],
)
def test_boilerplate_with_heading_is_not_treated_as_article_wrapper(page, text):
    assert LineBlocks().main_text(page) == text


@pytest.mark.parametrize(
    "page, text",
    [
        ("<P>a &amp;amp; <b>b</b>c&#233;\n\t&nbsp;&lt;p&gt; </P>", "a &amp; bcé <p>"),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">kept',
            "kept",
        ),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        (
            "<p>see <a href=x>this</a> for more</i></div><p>next<p class=",
            "see this for more\n\nnext",
        ),
        ("<p>before<script>never closed", "before"),
        (f"<ul>{MENU_HTML}</ul>", ""),
        ("<p>one<br>block<br> <br/>and another", "one block\n\nand another"),
        ("<a name=top><div>no link</div>", "no link"),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65; &#0; &#1114109;",
            "\ufffd A \ufffd \U0010fffd",
            id="numbers",
        ),
    ],
)
def test_markup_is_stripped(page, text):
    assert LineBlocks().main_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<", "<a ", "<!--", "</p>", "<b><i>", '<a x="']
)
def test_parses_malformed_markup_in_linear_time(unit):
    assert LineBlocks().main_text("<p>text" + unit * 100_000).startswith("text")


def test_extract_handles_null_empty_duplicate_and_long_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 3000
    pages_df = spark.createDataFrame(
        [(None,), ("",), ("<p>same",), ("<p>same",), (long_page,)], "html string"
    )
    extracted_df = with_clashing_columns(pages_df).withColumn(
        "main", LineBlocks().extract("html")
    )
    rows = extracted_df.collect()
    assert [row.main for row in rows] == [
        "",
        "",
        "same",
        "same",
        "\n\n".join([FIRST] * 3000),
    ]
    assert (
        preserves_clashing_columns(rows)
        and extracted_df.filter("html = 'none'").collect() == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    for row in (
        page_texts(spark, data_dir)
        .join(PAGES.load(spark, data_dir), ["page_id", "url"])
        .collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(
            row.text
        )
