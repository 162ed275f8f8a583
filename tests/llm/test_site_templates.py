import html
import re

import pytest

from fieldbook.llm.queries import page_texts
from fieldbook.llm.site_templates import main_text, with_main_text
from tests.llm.support import (
    collect_and_check_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(page_number, paragraphs):
    """Build an HTML page with no semantic markup to distinguish content from boilerplate."""
    article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f"<div class=k{page_number}><div>Daily Example</div><div><p>World<p>Sport</div></div><div>Offer {page_number % 3}</div>"
        f"<div>{article}<div>Tell a friend</div></div><div>All rights reserved</div>"
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<p> a \n b&nbsp;<b>c</b>d<br>e<p>&lt;p&gt; &amp;amp; &#x41;&eacute",
            "a b cd e\n\n<p> &amp; Aé",
        ),
        (
            "<title>t</title><STYLE>p{}</STYLE><script>'</p>'</script><!-- <p>x -->a < b <i title='>'>c",
            "a < b c",
        ),
        (
            "<header>h</header><nav>n</nav><main>a<form>f</form>b</main><aside>s</aside><footer>f",
            "a\n\nb",
        ),
        (
            "x<article><header><h1>T</h1></header><p>a<span class=ad>b</span>c</article>y",
            "T\n\nac",
        ),
        ("<article>a</article><div id=comments><article>c</article></div>", "a"),
        (
            "<form><div class='has-sidebar'><article><h1 id=related-work>T</h1></article></div></form>",
            "T",
        ),
        (
            "<div class='cookie-notice'>c</div><p hidden>h<p style='display: none'>n<p class=loaded>a",
            "a",
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            "a\n\nb\n\nc\n\nd\n\ne\n\nf",
        ),
        (
            "<b><p>a</b>b</p></div><svg/>c<button>d</button><script>never closed",
            "ab\n\nc",
        ),
        (
            "<div><a href=/>Home</a></div><div><p>A longer story<p><a>its link</a></div>",
            "A longer story\n\nits link",
        ),
        ("<nav>n</nav><article></article><div class=ad>x</div>", ""),
        pytest.param("<div>" * 30_000 + "deep" + "</b>" * 30_000, "deep", id="deep"),
        pytest.param("a" + "<a x='" * 30_000, "a", id="unclosed"),
    ],
)
def test_extracts_main_text_from_single_page(markup, expected):
    assert main_text(markup)[0] == expected


@pytest.mark.parametrize("max_broadcast_digests", [0, 10**6])
def test_detects_host_template_by_frequency_alone(spark, max_broadcast_digests):
    # A common sentence and a duplicated article also repeat, and the second host's main text is the first host's footer.
    articles = [
        [
            generate_text(n, 30),
            generate_text(-n, 20),
            *(["More follows."] * (n % 3 == 0)),
        ]
        for n in range(1, 25)
    ]
    pages = [
        (
            n,
            f"http://{'www.' * (n % 2)}example.com/{n}",
            make_non_semantic_page(n, articles[n]),
        )
        for n in range(24)
    ]
    pages += [(100 + n, "http://example.com/copy", pages[0][2]) for n in range(300)]
    pages += [(99, "http://example.org", "<div>All rights reserved</div>")]
    rows_by_id = collect_by_key(
        with_main_text(
            spark.createDataFrame(pages, PAGES_SCHEMA), None, max_broadcast_digests
        ),
        "page_id",
    )
    assert [rows_by_id[n].text for n in range(24)] == [
        "\n\n".join(article) for article in articles
    ]
    assert (
        rows_by_id[100].text == rows_by_id[0].text
        and rows_by_id[0].n_template_chars == 62
    )
    assert rows_by_id[99].text == "All rights reserved"


def test_extracts_article_from_each_sample_page(spark, sample_dir, sample_table, plans):
    expected = []
    for page_id, url, markup in sample_table("pages", "page_id", "url", "html"):
        parts = re.split(
            r"</?(?:p|h1)>", re.search(r"<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir).drop("n_template_chars"), expected)


def test_handles_edge_case_rows(spark):
    pages = [
        (page_id, url, text)
        for page_id, text in make_edge_case_rows()
        for url in (None, "::", "http://example.com")
    ]
    rows = collect_and_check_conflicting_columns(
        with_main_text(
            add_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
        )
    )
    expected = [
        (page_id, url, " ".join((text or "").split())) for page_id, url, text in pages
    ]
    assert_same_rows([(row.page_id, row.url, row.text) for row in rows], expected)
