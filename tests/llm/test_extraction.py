import html
import re

import numpy as np
import pytest

from revtide.llm.extraction.blocks import extract_leaf_blocks
from revtide.llm.extraction.layouts import generate_synthetic_pages
from revtide.llm.extraction.lstm import BiLstm
from revtide.llm.extraction.main_text import (
    extract_main_text,
    starter_labeller,
    train_labeller,
)
from revtide.llm.queries import page_texts
from tests.llm.support import collect_column_by_id, generate_text, read_column
from tests.support import assert_rows_equal, make_df

# A synthetic page, written independently of the labeller's training layouts.
NEWS_PAGE = """<!doctype html><html><head><title>Daily</title><body class="has-sidebar">
<div id="cookieBanner"><p>This site stores small files on your device.</p><button>OK</button></div>
<header><h1>The Daily Tide</h1><nav><a href=/>Front</a> <a href=/w>World</a></nav></header>
<main><article><h1>Harbour reopens</h1>
<p>Boats   returned on Monday, after <a href=/s>the storm</a> had&nbsp;passed.
<div class="ad-slot"><p>Ten tricks that every sailor should know about knots.</p></div>
<h2>Repairs &amp; costs</h2><ul><li>New piles<li>A dredged channel</ul><p>Ends.</p>
<script>document.write("<p>hidden</p>")</script></article>
<section id="comments"><h3>2 thoughts</h3><div class="comment"><p>I saw it all, and it took them far
too long to open again.</p></div></section></main>
<aside><h3>Elsewhere</h3><p>A long teaser about another story that goes on for a while.</p></aside>
<form><label>Mail</label><input><button>Go</button></form><footer><p>Tide Press</p></footer>"""


def extract_texts(spark, html_pages, labeller):
    pages_df = make_df(spark, "page_id bigint, html string", enumerate(html_pages))
    return collect_column_by_id(
        extract_main_text(pages_df, labeller), "text", "page_id"
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("", []),
        ("bare  text\n&lt;b&gt; &#x41;&amp;amp; 1 < 2", ["bare text <b> A&amp; 1 < 2"]),
        (
            "<p><b>one<br>line<br><p>t<i>w</i>o</b></div>three",
            ["one line", "two", "three"],
        ),
        (
            '<script>s="</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        ("<div>a<svg><text>b</div>c<![bogus]>d", ["a", "cd"]),
        ("a<br> <br>b<br>c &#" + "9" * 5_000 + ";", ["a", "b c \ufffd"]),
        ("<div>" * 5_000 + "deep<script>x</script>", ["deep"]),
    ],
    ids=["empty", "references", "unclosed", "unrendered", "bogus", "breaks", "deep"],
)
def test_extracts_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8])
    lstm = BiLstm(rng.normal(size=(2, 5, 8)), rng.normal(size=(2, 1, 8)))
    inputs = rng.normal(size=(8, 3))
    output_grad = rng.normal(size=(8, 4))
    tape = []
    base_loss = (lstm.forward(inputs, offsets, tape) * output_grad).sum()
    gradients = lstm.backward(tape, output_grad)
    for values, gradient in zip(
        [inputs, lstm.weights, lstm.biases], gradients, strict=True
    ):
        perturbation = rng.normal(size=values.shape) * 1e-7
        values += perturbation
        loss_delta = (lstm.forward(inputs, offsets) * output_grad).sum() - base_loss
        values -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-4)


def test_extracts_articles_from_sample_pages(spark, sample_source):
    def extract_article(page):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        extract_article(page) for page in read_column(sample_source, "pages", "html")
    ]
    extracted_df = page_texts(spark, sample_source).drop("url")
    assert_rows_equal(
        extracted_df, [(i, text, len(text)) for i, text in enumerate(expected)]
    )


def test_extracts_unseen_and_very_long_pages(spark):
    paragraphs = [" ".join(generate_text(30, seed).split()) for seed in range(6_000)]
    long_page = (
        f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article><footer>x"
    )
    news = "Harbour reopens|Boats returned on Monday, after the storm had passed.|Repairs & costs"
    news += "|New piles|A dredged channel|Ends."
    actual = extract_texts(
        spark, [NEWS_PAGE, long_page, None, "<p> </p>"], starter_labeller()
    )
    assert actual == [news.replace("|", "\n\n"), "\n\n".join(paragraphs), "", ""]


# Synthetic layouts whose class names, IDs or nesting make the main content easy to misclassify.
MISLEADING_LAYOUTS = {
    "wrapper named after its sidebar": """<div class="layout with-sidebar"><div class="content">
        {title}{first}{second}</div><div class="sidebar">{other}</div></div>""",
    "topics as classes": """<article class="post has-comments tag-social category-menu">
        {title}{first}{second}</article><div id="comments">{other}</div>""",
    "form around the page": """<form id="pageForm"><div id="header"><a>Home</a></div>
        <div id="content">{title}{first}{second}</div><div id="footer">Copyright</div></form>""",
    "form with a title": """<article>{title}{first}{second}</article>
        <form><h1>Sign in</h1><button>Go</button></form>""",
    "compound name": """<div id="main">{title}{first}{second}
        <ol class="commentlist"><li>{other}</li><li>{other}</li></ol></div>""",
    "article in boxes": """<main>{title}<div class="text">{first}</div><aside>{other}</aside>
        <div class="text">{second}</div></main>""",
}


@pytest.mark.parametrize("name", MISLEADING_LAYOUTS)
def test_extracts_only_article_from_misleading_layouts(spark, name):
    title, first, second, other = (
        " ".join(generate_text(n, n).split()) for n in (4, 15, 16, 17)
    )
    paragraphs = {"first": first, "second": second, "other": other}
    page = MISLEADING_LAYOUTS[name].format(
        title=f"<h1>{title}</h1>",
        **{key: f"<p>{text}</p>" for key, text in paragraphs.items()},
    )
    assert extract_texts(spark, [page], starter_labeller()) == [
        f"{title}\n\n{first}\n\n{second}"
    ]


def test_exact_match_rate_on_held_out_layouts(spark):
    html_pages, expected = zip(*generate_synthetic_pages(300, seed=1), strict=True)
    assert (
        np.mean(
            np.equal(extract_texts(spark, html_pages, starter_labeller()), expected)
        )
        > 0.92
    )


def test_labeller_learns_context_dependent_labels(spark):
    def make_page(seed):
        before, main, after = (
            [f"w{seed}.{part}.{n}" for n in range(1 + (seed + part) % 4)]
            for part in range(3)
        )
        return "<p>" + "<p>".join(
            [*before, "begin", *main, "finish", *after]
        ), "\n\n".join(main)

    train_df = make_df(
        spark, "html string, text string", [*map(make_page, range(60)), (None, "x")]
    )
    html_pages, expected = zip(*map(make_page, range(100, 110)), strict=True)
    assert extract_texts(spark, html_pages, train_labeller(train_df)) == list(expected)


def test_untrained_labeller_keeps_all_blocks(spark):
    untrained_labeller = train_labeller(make_df(spark, "html string, text string", []))
    assert extract_texts(spark, ["<nav>a</nav>b"], untrained_labeller) == ["a\n\nb"]
