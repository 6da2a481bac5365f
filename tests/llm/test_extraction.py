"""Tests that the HTML parser tolerates malformed markup and the main-text extractor generalizes to unseen layouts."""

from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nightcast.llm import queries
from nightcast.llm.extraction import extract_main_text, fit_extractor, bootstrap_labels
from nightcast.llm.text.dom import parse_page
from nightcast.llm.text.layouts import layout_example
from tests.comparing import collect_sorted
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"

# Synthetic site templates, each filled in with an article and surrounding boilerplate.
SITE_TEMPLATES = {
    "semantic": """<header><h1>{name}</h1><nav>{links}</nav></header><div class=cookie-bar><p>{blurb}</p></div><main>
        <article><header>{title}</header>{body}<aside><p>{blurb}</p></aside><footer>{name}</footer></article>
        <section id=comments><article><p>{essay}</p></article></section></main><footer><p>{blurb}</p></footer>""",
    "named": """<div id=wrap><div id=hd class=site-header>{name}</div><div class=topNav>{links}</div>
        <div class="layout has-sidebar"><div class=sidebar-left><p>{essay}</p></div><div class=post>{title}
        <div class=post-body>{body}<div class=ad-slot>{blurb}</div></div><div class=comment-list><p>{essay}</p></div>
        </div></div><form><p>{blurb}</p><input name=q></form><div id=footer>{blurb}</div></div>""",
    "opaque": """<div class=c1><a href=/>{name}</a></div><div class=c2>{links}</div><div class=c3>{blurb}
        <button>OK</button></div><div class=c4><div class=c5>{title}{body}</div>
        <div class=c6><h4>{name}</h4>{links}</div>
        </div><div class=c7><div class=c8><span>{name}</span><p>{essay}</p></div><div class=c8><span>{name}</span>
        <p>{blurb}</p></div></div><div class=c9>&copy; {name}</div>""",
    "unmarked comments": """<nav>{links}</nav><main><article>{title}<span class=sponsored>{blurb}</span>{body}</article>
        <section><p><b>{name}</b> {essay}</p><p><b>{name}</b> {blurb}</p></section></main>""",
    "table": """<table><tr><td colspan=2><b>{name}</b><tr><td>{links}<td>{title}{body}
        <tr><td colspan=2><small>&copy; {name}</small></table>""",
}


def extract_text_blocks(html: str) -> list[str]:
    return [node.text for node in parse_page(html) if node.text]


@pytest.fixture(scope="module")
def extractor(make):
    return fit_extractor(bootstrap_labels(make.frame(PAGES_SCHEMA)))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c&nbsp;&lt;d&gt; &amp;amp; &#x1F600;<p>e<br>f",
            ["ab c <d> &amp; 😀", "e", "f"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p><p>y"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<p title='a > b' data-x=it's>1 < 2 <3</div></span>!", ["1 < 2 <3!"]),
        (
            "a<div hidden>b<p>c</div><span style='display: none'>d</span><svg><text>e</text></svg><svg/>f",
            ["af"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            list("abcdefg"),
        ),
        ("<h1>a</h2>b<p>c<a href='cut off", ["a", "b", "c"]),
        (f"a&#{'9' * 5000};<script>never closed", ["a\ufffd"]),
    ],
    ids=[
        "inline",
        "invisible",
        "stray signs",
        "hidden",
        "implied ends",
        "cut off",
        "overlong",
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert extract_text_blocks(html) == blocks


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <li> <td> <div> </div> <svg> <h1> </h2> <!-- < > = ' x &".split()
        )
    )
)
def test_malformed_html_yields_subset_of_text_blocks(extractor, fragments):
    (text,) = extractor.extract(pa.array(["".join(fragments)]))
    assert set(text.splitlines()) <= set(extract_text_blocks("".join(fragments)))


def test_page_texts_query_returns_article_text(spark, medium_data):
    article_html = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    pages = collect_sorted(
        spark.read.parquet(f"{medium_data}/pages.parquet"),
        "page_id",
        "url",
        article_html,
    )
    expected = [
        (page_id, url, "\n".join(extract_text_blocks(html)))
        for page_id, url, html in pages
    ]
    assert collect_sorted(queries.page_texts(spark, medium_data)) == [
        (*row, len(row[2])) for row in expected
    ]


@pytest.mark.parametrize(
    ("site", "paragraphs"), list(product(SITE_TEMPLATES, [1, 3, 12]))
)
def test_extracts_article_from_unseen_sites(extractor, site, paragraphs):
    sentences = (f"{prose(10 + n, [45, 2, 90][n % 3])}." for n in range(paragraphs))
    blocks = [prose(1, 6), *sentences, prose(2, 3), prose(3, 4)]
    body = (
        "".join(f"<p>{block}</p>" for block in blocks[1:-2])
        + f"<ul><li>{blocks[-2]}<li>{blocks[-1]}</ul>"
    )
    boilerplate = {
        "name": prose(4, 2),
        "blurb": f"{prose(5, 25)}.",
        "essay": f"{prose(6, 120)}.",
    }
    links = "".join(
        f"<div><a href=/{n}>{prose(100 + n, 2)}</a></div>" for n in range(5)
    )
    html = SITE_TEMPLATES[site].format(
        title=f"<h1>{blocks[0]}</h1>", body=body, links=links, **boilerplate
    )
    assert extractor.extract(pa.array([html]))[0].split("\n") == blocks


def test_precision_and_recall_on_held_out_layouts(extractor):
    pages, articles = zip(*map(layout_example, range(10_000, 10_400)))
    actual, expected = (
        {
            (page_index, line)
            for page_index, text in enumerate(texts)
            for line in text.splitlines()
        }
        for texts in (extractor.extract(pa.array(pages)), articles)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_training_labels_determine_extracted_blocks(make):
    template = "<aside><p>{}</p></aside><article><p>{}</p></article>"
    labelled_rows = [
        (template.format(prose(n, 20), prose(-n - 99, 30)), prose(n, 20))
        for n in range(20)
    ]
    aside_extractor = fit_extractor(
        make.frame(
            "html string, main_text string", *labelled_rows, (None, "x"), ("x", None)
        )
    )
    assert aside_extractor.extract(
        pa.array([template.format(prose(50, 20), prose(51, 30))])
    ) == [prose(50, 20)]


def test_handles_edge_case_rows(make, extractor):
    long_article = [f"{prose(n, 30)}." for n in range(5000)]
    paragraph = f"{prose(1, 40)}."
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav><a href=/>home</a></nav>"),
        (4, f"<article><p>{'<p>'.join(long_article)}"),
    ]
    rows += [
        (5, "<div>" * 3000 + f"<article><p>{paragraph}"),
        (None, f"<p>{paragraph}"),
        (None, f"<p>{paragraph}"),
    ]
    texts = extract_main_text(
        with_conflicting_columns(make.frame(PAGES_SCHEMA, *rows), "text", "main_text"),
        extractor,
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n".join(long_article)),
        (5, paragraph),
        (None, paragraph),
        (None, paragraph),
    ]
    assert collect_sorted(texts, "page_id", "text") == expected
    assert collect_sorted(extract_main_text(make.frame(PAGES_SCHEMA), extractor)) == []
