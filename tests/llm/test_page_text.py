"""Articles come out of their sites' templates whole. All pages are made up for the tests."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import read_rows
from tripwake.llm import dom, queries
from tripwake.llm.page_text import extract_main_text, extract_host
from tripwake.llm.tables import SCHEMAS
from tripwake.llm.wrappers import Slot, Wrapper, match_trees
from tripwake.session import BROADCAST_ROWS

MENU = "<ul>" + "".join(f'<li><a href="/{n}">Part {n}</a>' for n in range(5)) + "</ul>"
LEGAL_TEXT = generate_text(99, 400)
LAYOUTS = {
    "marked_up": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>
        <h1>{{title}}</h1></header>{{body}}<aside>{{advert}}</aside>
        <div class="ad-2">{{advert}}</div>
        <form><p>Join us<input></form><section id="comments">{{comments}}</section></article></main>
        <footer>{LEGAL_TEXT}</footer>""",
    "bare": f"""<div>{MENU}</div><div><div><h1>{{title}}</h1>{{body}}<p>Tell a friend.</p></div>
        <div><p>{{advert}}</p></div></div><div>{{comments}}</div><div><p>{LEGAL_TEXT}</p></div>""",
    "opaque_names": f"""<div class="qa">{LEGAL_TEXT}</div><div class="qb"><div class="qc"><h1>{{title}}
        </h1></div><div class="qd">{{body}}<div class="qe">Print this</div>{{links}}</div>
        <div class="qf">{{comments}}</div></div>""",
    "misleading_names": f"""<div id="header"><h1>Site</h1></div><div class="page sidebar-left">
        <div class="story"><h2>{{title}}</h2>{{body}}</div><div class="side">{{advert}}</div>
        <div><article>{{advert}}</article><article>{{title}}</article></div></div>""",
    "sections": f"""<nav>{MENU}</nav><div><h1>{{title}}</h1><section id="lead"></section>
        <div class="cookie-notice">{LEGAL_TEXT}</div><section id="rest">{{body}}</section>
        <section class="replies">{{comments}}</section></div>""",
    "table": f"""<table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}<td>{{advert}}
        <tr><td>{LEGAL_TEXT}</table>""",
}


def extract_main_texts(*pages: str) -> list[str]:
    trees = [dom.parse(page) for page in pages]
    return list(map(Wrapper(trees).main_text, trees))


def make_page(layout: str, seed: int) -> tuple[str, str]:
    paragraphs = [generate_text(100 * seed + k, 60) for k in range(2 + seed % 4)]
    page = LAYOUTS[layout].format(
        title=generate_text(-seed, 5),
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        advert=generate_text(7000 + seed % 3, 12),
        links="<ol>"
        + "".join(f'<li><a href="/">Story {seed + k}</a>' for k in range(4))
        + "</ol>",
        comments="".join(
            f"<div><p>{generate_text(9000 + 9 * seed + k, 40)}</p></div>"
            for k in range(seed % 9)
        ),
    )
    return page, "\n".join([generate_text(-seed, 5), *paragraphs])


def test_tree_matching_preserves_order_and_ancestry():
    def make_tree(label: str, *children: Slot) -> Slot:
        return Slot((label, ""), [], list(children))

    left = make_tree(
        "r",
        make_tree("a", make_tree("x"), make_tree("y")),
        make_tree("b"),
        make_tree("a", make_tree("z")),
    )
    right = make_tree(
        "r", make_tree("b"), make_tree("a", make_tree("z")), make_tree("x")
    )
    assert match_trees(left, right) == (4, [(1, 0, []), (2, 1, [(0, 0, [])])])
    assert match_trees(left, make_tree("other", make_tree("b"))) == (0, [])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate_and_preserves_article(layout):
    pages, articles = zip(*(make_page(layout, n) for n in range(1, 25)))
    assert extract_main_texts(*pages) == list(articles)


@pytest.mark.parametrize(
    "layout", ["marked_up", "misleading_names", "sections", "table"]
)
def test_extracts_article_from_single_page(layout):
    page, article = make_page(layout, 4)
    assert extract_main_texts(page) == [article]


@pytest.mark.parametrize("depth", [130, 3000])
@pytest.mark.parametrize("layout", ["marked_up", "opaque_names", "sections"])
def test_detects_boilerplate_inside_deeply_nested_unclosed_tags(layout, depth):
    pages, articles = zip(*(make_page(layout, n) for n in range(1, 9)))
    unclosed_tags = '<div><div class="box">' * (depth // 2)
    assert extract_main_texts(*(unclosed_tags + page for page in pages)) == list(
        articles
    )


def test_preserves_article_in_near_duplicate_pages():
    page, article = make_page("marked_up", 4)
    near_duplicates = [
        page.replace("</header><p>", f"</header><p>Issue {n}<p>") for n in range(9)
    ]
    assert extract_main_texts(*near_duplicates) == [
        article.replace("\n", f"\nIssue {n}\n", 1) for n in range(9)
    ]


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>a &amp;amp; b&#233;&nbsp;\n <b>c</b>d<br>e<p>f < g",
            "a &amp; bé cd\ne\nf < g",
        ),
        (
            '<script>"</p>"</script><P title="a>b">x<!-- <p>y --></P><style>p{}</style>',
            "x",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        (
            '<p>a<span hidden>b</span><svg/><button>c</button> d<div style="display:none">e',
            "a d",
        ),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
        ("</div></p>plain", "plain"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            "<article>" + "<p>word</p>" * 20_000,
            "\n".join(["word"] * 20_000),
            id="long",
        ),
    ],
)
def test_handles_malformed_and_unusual_markup(source, text):
    assert extract_main_texts(source) == [text]


HTML_FRAGMENTS = "<div> </div> <p> </p> <h1> </h1> <article> <li> <td> <nav> <svg> </svg> < <!-- a b".split()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_handles_arbitrary_malformed_html(pages):
    assert len(extract_main_texts(*pages)) == len(pages)


def test_extracts_host_from_url(spark):
    urls = ["HTTPS://u:p@Www.A.example:80/x", "a.example/x?y", "//a.example#z", None]
    hosts_df = spark.createDataFrame(zip(urls), "url string").select(
        extract_host(col("url"))
    )
    assert [host for (host,) in hosts_df.collect()] == [
        "www.a.example",
        "a.example",
        "a.example",
        "",
    ]


def test_extracts_large_host_in_cohorts_with_edge_case_rows(spark):
    cases = [
        (n, f"http://big.example/{n}", *make_page("bare", n)) for n in range(1, 121)
    ]
    cases += [(None, None, None, ""), (200, "http://x.example", "", ""), cases[0]]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], SCHEMAS["pages"])
    )
    result_df = extract_main_text(
        pages_df.withColumn("text", lit("old")), cohort_pages=30
    )
    assert result_df.columns == ["page_id", "url", *CONFLICTING_COLUMNS, "text"]
    actual = sorted((row.page_id or 0, row.text) for row in result_df.collect())
    assert actual == sorted((case[0] or 0, case[3]) for case in cases)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def run_extraction(spark, pages: list[str], **options) -> list[str]:
    rows = [(n, f"http://big.example/{n}", page) for n, page in enumerate(pages)]
    result_df = extract_main_text(
        spark.createDataFrame(rows, SCHEMAS["pages"]), **options
    )
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.parametrize("broadcast_rows", [2, 1000])
def test_extracts_articles_from_rare_layout_in_large_host(
    spark, set_limit, broadcast_rows
):
    set_limit(BROADCAST_ROWS, broadcast_rows)
    cases = [make_page("opaque_names", n) for n in range(1, 21)]
    cases += [make_page("marked_up", n) for n in range(21, 2001)]
    pages, articles = map(list, zip(*cases))
    # A page with a unique element must still be grouped with other pages of the same layout.
    for n, class_name in enumerate(["gallery", "chart", "poll"]):
        pages[n] += f'<div class="{class_name}"></div>'
    assert run_extraction(spark, pages) == articles


def test_cohort_extraction_matches_unpartitioned_host_for_rare_layout(spark):
    pages = [make_page("opaque_names", n)[0] for n in range(1, 6)]
    pages += [make_page("marked_up", n)[0] for n in range(6, 601)]
    assert run_extraction(spark, pages, cohort_pages=30) == extract_main_texts(*pages)


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    expected = {}
    for row in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[row["page_id"]] = (row["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in queries.page_texts(spark, sample_dir).collect()
    } == expected
