"""Main-text extraction tests. All pages are synthetic."""

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pacewright.llm import queries
from pacewright.llm.extraction import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from pacewright.llm.min_cut import find_source_side
from tests.llm.layouts import HELD_OUT_LAYOUTS, made_up_page
from tests.llm.support import prose, with_clashing_columns
from tests.made_up import make_df

ONE = prose(1, 48)
TWO = prose(2, 36)
OTHER = prose(3, 24)
BODY = f"<p>{ONE}</p><p>Short</p><p>{TWO}</p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
MENU = "<ul>" + '<li><a href="/x">Elsewhere</a>' * 6 + "</ul>"
COMMENTS = f"<div><b>Reader</b><p>{prose(4, 96)}</p></div>" * 4
FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in "a p li td h1 br nav main style".split()
        for slash in ("", "/")
    ),
    *(
        "<",
        ">",
        "</",
        "<!",
        "<![",
        "<!--",
        "<?",
        "&#",
        '"',
        "<div id=",
        "<p/>",
        " ",
        "\n",
        "text",
    ),
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>"
    f'<section id="comments"><article><p>{OTHER}</p></article></section></main>'
    f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    "named": f'<div class="page sidebar-left"><div id="cookieNotice">{OTHER}</div>'
    f'<div class="post-body">{ARTICLE}</div><div class="sidebar"><p>{OTHER}</p></div></div>',
    "unnamed": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{COMMENTS}</div><div>© Site</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>{OTHER}<tr><td>© Site</table>",
    "interrupted": f"<article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}"
    '<div class="ad">'
    f"{OTHER}</div><p>Short<form>Sign up <button>now</button></form><p>{TWO}{MENU}</article>",
    "unseen": f"<title>Site</title><style>p{{}}</style><article>{ARTICLE}<script>'<p>no'</script>"
    f'<!-- <p>no</p> --><p hidden>{OTHER}</p><p style="display: none">{OTHER}</p></article>',
    "form around all": f"<form><div>{MENU}</div><div>{ARTICLE}</div></form>",
    "line breaks": f"<div>{MENU}</div><div><h1>Title</h1>{ONE}<br><br>Short<br> <br/>{TWO}</div>",
    "qualified": f'<article class="tag-cookies">{ARTICLE}</article><div id="replies">{COMMENTS}',
    "bare": ARTICLE,
    "in two boxes": f'<article><h1>Title</h1><div class="a"><p>{ONE}<p>Short</div><div><p>{TWO}',
    "state in a name": f'<h1>Title</h1><article class="post share-enabled">{BODY}</article>',
    "state in a plain name": f'<h1>Title</h1><div class="entry-content comments-open">{BODY}</div>'
    f'<div id="comments">{COMMENTS}</div>',
    "topics as ids": f'<article><h1>Title</h1><p>{ONE}</p><section id="related-work"><h2>Short</h2>'
    f'</section><section id="discussion"><p>{TWO}</p></section></article>',
    "readers' discussion": f'<article>{ARTICLE}<section id="discussion">{COMMENTS}</article>',
    "inline adverts": f'<article><h1>Title</h1><p>{ONE}</p><span class="ad">{OTHER}</span>'
    f'<p>Sh<b class="ad">Buy</b>ort</p><ins class="advert">{OTHER}</ins><p>{TWO}</p></article>',
    "inline names": f'<h1>Title</h1><p>{ONE}<pre><span class="comment">Short</span></pre><p>{TWO}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(f"<html><body>{LAYOUTS[layout]}").split("\n") == [
        "Title",
        ONE,
        "Short",
        TWO,
    ]


def test_default_weights_are_reproducible_and_generalize_to_held_out_layouts(spark):
    training_df = make_df(
        spark, "html string, text string", map(made_up_page, range(400))
    )
    zero_weights = DEFAULT_WEIGHTS._make([0] * len(DEFAULT_WEIGHTS))
    fitted_weights = fit_weights(
        training_df, prior=zero_weights, penalty=0.01, passes=6
    )
    assert fitted_weights == pytest.approx(DEFAULT_WEIGHTS, abs=0.1)
    held_out = [made_up_page(seed, HELD_OUT_LAYOUTS) for seed in range(1000, 1300)]
    assert sum(
        extract_page_text(page) == text for page, text in held_out
    ) >= 0.95 * len(held_out)


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in queries.read_corpus(spark, sample_dir, "pages").collect():
        fragments = re.split(
            "<p>", page[page.index("<article>") : page.index("</article>")]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
            for fragment in fragments
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.main_texts(spark, sample_dir).collect()) == sorted(expected)


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<p> a&amp;b &lt;p&gt;\n\t&#x1F600;&nbsp; wo<b>r</b>d<br>next &amp;amp; </p>"
    assert extract_page_text(page) == "a&b <p> \U0001f600 word next &amp;"


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_trimmed_blocks(page):
    text = extract_page_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_smoothing_keeps_ambiguous_block_between_content_blocks():
    page = f'<article><p>{ONE}</p><p><a href="/source">The source</a></p><p>{TWO}</p></article>'
    assert extract_page_text(page) == f"{ONE}\nThe source\n{TWO}"
    assert extract_page_text(page, smoothness=0) == f"{ONE}\n{TWO}"


def test_classifier_learns_site_specific_links_as_content(spark):
    def make_example(n):
        titles = [f"Item {n} number {item}" for item in range(8)]
        links = "".join(f'<li><a href="/x">{title}</a>' for title in titles)
        return f"<nav>{MENU}</nav><main><p>{ONE}<ul>{links}</ul></main>", "\n".join(
            [ONE, *titles]
        )

    training_df = make_df(
        spark, "html string, text string", [*map(make_example, range(9)), (None, None)]
    )
    held_out_page, expected = make_example(99)
    assert extract_page_text(held_out_page) == ONE
    assert (
        extract_page_text(held_out_page, fit_weights(training_df, passes=8)) == expected
    )
    assert fit_weights(training_df.limit(0)) == DEFAULT_WEIGHTS


def test_handles_edge_case_pages_and_column_collisions(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "no markup &amp": "no markup &",
        "<p>cut off" + "<a " * 20_000: "cut off",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\ufffd",
        "</p></div><![bogus[ x ]]><p class>é</p><script>": "é",
        "<div>" * 20_000 + "deep": "deep",
        "<p>Many." * 20_000: "\n".join(["Many."] * 20_000),
    }
    pages_df = make_df(
        spark, "html string, text string", [(page, "old") for page in [*expected] * 2]
    )
    extracted = extract_main_text(with_clashing_columns(pages_df)).collect()
    assert [(row.text, row.n_chars) for row in extracted] == [
        (text, len(text)) for text in expected.values()
    ] * 2
    assert extract_main_text(pages_df.limit(0)).isEmpty()


@pytest.mark.parametrize("seed", range(25))
def test_min_cut_returns_smallest_optimal_source_side(seed):
    rng = random.Random(seed)
    gains = [rng.randint(-6, 6) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 3)) for _ in range(12)]

    def objective(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_weight, -sum(labels)

    assert tuple(find_source_side(gains, edges)) == max(
        product([False, True], repeat=9), key=objective
    )
