"""Test main-text extraction on synthetic HTML pages with known article text."""

import math
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanflow.llm import extraction
from loanflow.llm.extraction import (
    boundary,
    extract_text,
    main_text,
    gaussian_smooth,
    find_cluster_threshold,
)
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

PARAGRAPHS = [
    "Short.",
    generate_text(1, 60),
    "No.",
    "Yes.",
    generate_text(2, 900),
    generate_text(3, 40),
    "End.",
]
ARTICLE = " ".join(["The headline", *PARAGRAPHS])
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(8))
PARTS = {
    "h": "<h1>The headline</h1>",
    "p": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "open": "".join(f"<p><b>{text}<br>" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "breaks": "<br><br>".join(PARAGRAPHS),
    "sections": "<div class=ad>Buy</div>".join(
        f"<section><p>{t}</section>" for t in PARAGRAPHS
    ),
    "halves": "<div class=a>{}</div><div class=share><ul>{}</ul></div><div class=b>{}</div>".format(
        "<p>".join(PARAGRAPHS[:3]), LINKS, "<p>".join(PARAGRAPHS[3:])
    ),
    "menu": f"<ul>{LINKS}</ul>",
    "x": generate_text(9, 50),
    "long": generate_text(10, 3000),
}
LAYOUTS = [
    "<header>{x}</header><nav>{menu}</nav><article>{h}{open}</article><footer>{x}</footer>",
    "<main><article><header>{h}</header>{p}<form>{x}</form><article>{x}</article></article>{x}",
    "<div class=cookieBar>{x}</div><div>{h}{sections}</div><div id=comments><p>{long}</div>",
    "<div>{menu}</div><div><p>{x}</p>{menu}</div><div>{h}{p}</div><div><p>{x}<p>{x}</div>",
    "<div class=a>{x}</div><div class=b>{h}<div class=c>{divs}</div></div><div class=d>{long}",
    "<table><tr><td>{menu}<td>{h}{breaks}<td>{menu}{x}</table>",
    "<form><div class='has-sidebar'><div>{h}{p}{menu}</div><aside>{x}</aside></div></form>",
    "<div>{x}</div>{menu}{h}{p}<p hidden>{x}</p>{menu}<div>{x}</div>",
    "<nav>{menu}<article>{h}{p}</article><article><h2>Next</h2><p>{x}</p></article>",
]
HTML_FRAGMENTS = "<p> </p> <div> </div> <article> <h1> <a> <nav> <td> <li> <![x <!-- &# < word".split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = (
        '<title>The headline | Site</title><style>p{}</style><script>t="</p>"</script>'
    )
    assert (
        main_text(f"<html><head>{head}</head><body>{layout.format(**PARTS)}") == ARTICLE
    )


@pytest.mark.parametrize("box", ["div", "div class=box", "section", "td"])
@pytest.mark.parametrize("body", ["p", "divs", "breaks", "sections", "halves"])
def test_extracts_article_from_containers_without_semantic_names(box, body):
    comments = "<div class=k><a>someone</a><p>{x}</p><a>Reply</a></div>" * 30
    blocks = [
        "{menu}",
        "<p>{x}</p><button>OK</button>",
        f"{{h}}{{{body}}}",
        comments,
        "{x}{menu}",
    ]
    page = "".join(f"<{box}>{content}</{box.split()[0]}>" for content in blocks)
    assert main_text(f"<main>{page.format(**PARTS)}</main>") == ARTICLE


ONE = generate_text(1, 60)
TWO = generate_text(2, 50)
MORE = generate_text(3, 40)
TITLE = "<h1>Title</h1>"
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title {ONE} {TWO}"
SITE_HEADER = f"<header><h1>Site</h1></header><div>{PARTS['menu']}</div>"
COMMENT_HTML = (
    "<div><b>someone</b> <i>today</i><p>So <b>true</b>, <i>well</i> put.</p></div>"
)
# Pages where class names, IDs, links or containers must not cause article text to be dropped.
FULL_EXTRACTION_CASES = [
    (f'<article class="post tag-social"><h2>Title</h2>{BODY}</article>', TEXT),
    (
        f'<main><article class="post comments-open"><h2>Title</h2>{BODY}</article></main>',
        TEXT,
    ),
    (
        f'<div class="content has-sidebar"><article><h2>Title</h2>{BODY}</article></div>',
        TEXT,
    ),
    (f'<div class="widget"><h2>Title</h2>{BODY}</div>', TEXT),
    (
        f"<article>{TITLE}{BODY}<section id=related-work><h2>A</h2><p>{MORE}",
        f"{TEXT} A {MORE}",
    ),
    (
        f"<article>{TITLE}{BODY}<section id=side-effects><p>{MORE}</section>",
        f"{TEXT} {MORE}",
    ),
    (
        f"<article>{TITLE}{BODY}<p>At <span class=share-price>42</span> now",
        f"{TEXT} At 42 now",
    ),
    (
        f"<article>{TITLE}{BODY}<div>A <span class=share>half</span> each",
        f"{TEXT} A half each",
    ),
    (
        f"<article>{TITLE}{BODY}<table><tr><td><a>France</a><td>68</table>",
        f"{TEXT} France 68",
    ),
    (
        f"<div>{TITLE}{BODY}<table><tr><td>68<td><a>France</a></table></div>",
        f"{TEXT} 68 France",
    ),
    (
        f"<article>{TITLE}<ul><li><a>A</a><li><a>B</a></ul>{BODY}",
        f"Title A B {ONE} {TWO}",
    ),
    (
        f"{TITLE}<div class=a>{BODY}</div><div class=b>{BODY}</div>",
        f"{TEXT} {ONE} {TWO}",
    ),
]
# Pages where only the text-to-tag ratios distinguish the article from boilerplate.
TAG_RATIO_PAGES = [
    f"<article>{TITLE}{BODY}<div>{COMMENT_HTML * 6}</div></article>",
    f"<article>{TITLE}<p>{ONE}</p><div class=ad>Buy now</div><p>{TWO}</p></article>",
    f"<article>{TITLE}{BODY}<div class=share-this>Tell a friend</div></article>",
    f"<article>{TITLE}{BODY}<div class=comment-list><p>{MORE}</p></div></article>",
    f"{TITLE}<div class=a>{BODY}</div><div class=b>{COMMENT_HTML * 6}</div>",
]


@pytest.mark.parametrize("before", ["", SITE_HEADER], ids=["alone", "in a site"])
@pytest.mark.parametrize("case", range(len(FULL_EXTRACTION_CASES)))
def test_preserves_all_article_text(before, case):
    page, expected = FULL_EXTRACTION_CASES[case]
    assert main_text(before + page) == expected


@pytest.mark.parametrize("case", range(len(TAG_RATIO_PAGES)))
def test_clustering_determines_article_boundary(monkeypatch, case):
    assert (
        main_text(TAG_RATIO_PAGES[case])
        == main_text(SITE_HEADER + TAG_RATIO_PAGES[case])
        == TEXT
    )
    monkeypatch.setattr(extraction, "boundary", lambda ratios: 0)
    assert main_text(TAG_RATIO_PAGES[case]) != TEXT


@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_smoothing_and_clustering_match_reference(size):
    values = np.random.default_rng(size).uniform(0, 6, size)
    kernel = {offset: math.exp(-(offset**2) / 2) for offset in range(-3, 4)}
    windows = (
        [values[min(max(i + offset, 0), size - 1)] for offset in kernel]
        for i in range(size)
    )
    smoothed = [
        np.dot(window, list(kernel.values())) / sum(kernel.values())
        for window in windows
    ]
    assert gaussian_smooth(values) == pytest.approx(smoothed)

    sorted_values = sorted([0, *smoothed])
    splits = ((sorted_values[:i], sorted_values[i:]) for i in range(1, size + 1))
    best_split = min(
        splits,
        key=lambda split: sum(len(cluster) * np.var(cluster) for cluster in split),
    )
    assert boundary(gaussian_smooth(values)) == pytest.approx(
        fmean(map(fmean, best_split))
    )


def test_tag_ratios_distinguish_prose_from_longer_tag_heavy_text():
    tag_heavy_html = "<p><i>one</i> <i>two</i> <i>six</i></p>" * 300
    prose_html = f"<p>{generate_text(1, 60)}</p><p>{generate_text(2, 60)}</p>"
    page = f"<div>{tag_heavy_html}</div><div>{prose_html}</div>"
    assert main_text(page) == f"{generate_text(1, 60)} {generate_text(2, 60)}"


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.array([0, 0, 0, 1, 0, 0, 0])).round(2)[1:4].tolist() == [
        0.05,
        0.24,
        0.4,
    ]
    assert find_cluster_threshold(np.array([0, 1, 0.5, 6, 4, 5])) == 4


def test_decodes_html_entities_and_collapses_whitespace():
    page = (
        "<p> a&amp;amp;\n\t<b>b</b>c&#233; <!-- no --> <a>d</a><br>e </p><p>&lt;f&gt;"
    )
    assert main_text(page) == "a&amp; bcé d e <f>"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_normalizes_whitespace_for_arbitrary_input(html):
    assert main_text(html) == " ".join(main_text(html).split())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        (PARTS["menu"], ""),
        ("plain", "plain"),
        ("plain", "plain"),
    ]
    cases += [
        ("<div>" * 20_000 + long_text, long_text),
        (f"<p>a &#{'9' * 5000};", "a �"),
    ]
    pages_df = with_conflicting_columns(
        create_documents_df(spark, cases, "html string, wanted string"), "text"
    )
    assert [row.text for row in extract_text(pages_df).collect()] == [
        expected for _, expected in cases
    ]
    assert extract_text(pages_df.limit(0)).collect() == []
