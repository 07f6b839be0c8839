"""Tests for main-text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import math
import random
import re
import time

import pytest

from orderloom.llm import jobs
from orderloom.llm.extraction import extract_main_text, extract_page_text, measure
from orderloom.llm.markup import parse_html
from tests.comparing import assert_same_rows
from tests.llm.documents import generate_text, split_words

# Page templates for a title and a two-part article. Only the first four have semantic tags or class/ID hints.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{menu}</header><div role=alert>{line}</div><main><article><header><h1>{title}"
    "</h1></header><div>{first}<aside>{line}</aside>{second}</div><article>{talk}</article><footer>{line}</footer>"
    "</article><section id=comments>{talk}</section></main><form>{line}<button>Go</button></form>",
    "named": "<div class='page has-sidebar'><div class=cookieNotice>{line}</div><div class=post><h1>{title}</h1>"
    "<div class=entry>{first}<div class='box ad-slot'>{line}</div>{second}</div></div><ol class=comment-list>{talk}"
    "</ol><div id=sidebar_left>{talk}</div></div>",
    "in a form": "<form><nav>{menu}</nav><div><h1>{title}</h1>{first}{second}</div><div hidden>{talk}</div></form>",
    "sections": "<nav>{menu}</nav><div><h1>{title}</h1><div><section>{first}</section><section>{second}</section>"
    "</div></div><footer>{line}{menu}</footer>",
    "plain": "<div>{menu}</div><div>{line}</div><div><div><h1>{title}</h1>{first}{second}</div><div>{teasers}</div>"
    "</div><div><p>{line}</p>{menu}</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{first}{second}<td>{teasers}<tr><td>{line}</table>",
    "split": "<div>{menu}</div><div class=k7><h2>{title}</h2>{first}</div><div>{teasers}</div><div>{line}</div>"
    "<div class=k7>{second}</div><div>{menu}</div>",
}


def generate_page(layout, rng):
    title, paragraphs = generate_text(rng, 5), [
        generate_text(rng, rng.choice([2, 40, 90])) for _ in range(4)
    ]
    paragraphs = [generate_text(rng, 80), *paragraphs, generate_text(rng, 80)]
    links = [f"<a href='/{i}'>{generate_text(rng, 3)}</a>" for i in range(8)]
    page = layout.format(
        title=title,
        first="".join(f"<p>{text}</p>" for text in paragraphs[:3]),
        second="".join(f"<p>{text}\n" for text in paragraphs[3:]),
        menu=f"<ul><li>{'<li>'.join(links)}</ul>",
        teasers="".join(f"<div>{link} {generate_text(rng, 4)}</div>" for link in links),
        line=generate_text(rng, 12),
        talk="".join(f"<p>{generate_text(rng, 100)}</p>" for _ in range(9)),
    )
    return page, " ".join([title, *paragraphs])


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_full_article_without_boilerplate(name):
    rng = random.Random(1)
    for _ in range(50):
        page, article = generate_page(LAYOUTS[name], rng)
        assert extract_page_text(page) == article


def test_node_densities_match_published_formula():
    nodes = parse_html(generate_page(LAYOUTS["plain"], random.Random(2))[0])

    def count_chars_and_tags(index):
        subtree = nodes[index : nodes[index].end]
        text_stats = [
            (len(node.text.strip()), nodes[node.parent].tag == "a")
            for node in subtree
            if not node.tag
        ]
        link_chars = sum(
            size for size, is_linked in text_stats if is_linked and nodes[index].tag
        )
        tags = [node.tag for node in subtree[1:] if node.tag]
        return (
            sum(size for size, _ in text_stats),
            link_chars,
            len(tags),
            tags.count("a"),
        )

    def compute_density(index):
        (c, lc, t, lt), (page_c, page_lc, _, _) = count_chars_and_tags(
            index
        ), count_chars_and_tags(0)
        base = math.log(c / (c - lc or 1) * (lc or 1) + page_lc / page_c * c + math.e)
        return (
            c
            / (t or 1)
            * math.log(c / (lc or 1) * (t or 1) / (lt or 1))
            / math.log(base)
        )

    for index, metrics in measure(nodes, list(range(len(nodes)))).items():
        children = [
            child for child in range(1, len(nodes)) if nodes[child].parent == index
        ]
        assert (metrics.density, metrics.density_sum) == pytest.approx(
            (compute_density(index), sum(map(compute_density, children)))
        )


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>un<b>bro</b>ken<br>line<p>next", "unbroken line next"),
        (
            "<p> a &amp;lt; b&#x21;&#33; &eacute &nbsp;\n\t&#10;c &unknown;",
            "a &lt; b!! é \xa0 c &unknown;",
        ),
        (
            "<script>'</p><p>no'</script ><STYLE>p{}</STYLE><!-- <p>no --><p title='a > b'>yes",
            "yes",
        ),
        ("1 < 2 and 3 > 2 <3", "1 < 2 and 3 > 2 <3"),
        (
            "\ufeff<title>no</title><b><p>one</b> two</p></div></p>three<p class='cut",
            "one two three",
        ),
        (
            "<pre><span class=comment># kept</span></pre><h2 id=comments>Kept</h2>",
            "# kept Kept",
        ),
        (
            "<article><p><a href=a>all</a> <a href=b>in</a> <a href=c>links</a><ul><li>x<li>y",
            "all in links x y",
        ),
        ("<nav>menu</nav><footer>nothing else</footer>", ""),
        (
            "<ul><li><a href=a>only</a><li><a href=b>a</a><li><a href=c>menu</a></ul>",
            "",
        ),
        ("<article><p>one tie</article><article><p>two tie</article>", "one tie"),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", "\ufffdA"),
    ],
    ids=lambda value: value[:20],
)
def test_decoding_and_whitespace_match_browser_rendering(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b><p>", "</i>", "<", "<a ", "<p x='", "<!--", "<li><ul>", "&#", "<td>"],
)
def test_parses_repeated_malformed_markup_in_linear_time(piece):
    start = time.process_time()
    assert extract_page_text(f"<article><p>kept</p>{piece * 30_000}").startswith("kept")
    assert time.process_time() - start < 10


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = generate_text(random.Random(3), 200_000)
    rows = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>x", "x"),
        (3, f"<p>{long_text}", long_text),
        (4, "é", "é"),
        (4, "é", "é"),
    ]
    schema = "page_id long, html string, text string, `a``b` string"
    pages = spark.createDataFrame(
        [(*row[:2], "other", "other") for row in rows], schema
    )
    assert_same_rows(extract_main_text(pages), [(*row, "other") for row in rows])
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_article_from_every_sample_page(spark, large_sample_dir):
    expected = []
    for page_id, url, page in jobs.read_table(
        spark, large_sample_dir, "pages"
    ).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, large_sample_dir), expected)
