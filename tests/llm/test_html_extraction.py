"""All HTML pages in these tests are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from stillwatch.llm import jobs
from stillwatch.llm.html_blocks import parse_blocks
from stillwatch.llm.html_extraction import ContentExtractor
from stillwatch.llm.tables import read_table
from stillwatch.llm.tree_model import Forest, TreeModel
from tests.llm import corpus, naive

FIELDS = {"page_id": "int64", "url": "string", "html": "string", "text": "string"}
FIRST, SECOND, OTHER = (f"{corpus.make_text(seed, 50)}." for seed in range(3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Title\n{FIRST}\nShort.\n{SECOND}"
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"


@pytest.fixture(scope="module")
def extractor(spark, sample_tables):
    return ContentExtractor.fit(read_table(spark, sample_tables, "pages"))


def extract_texts(spark, extractor, pages):
    pages_df = corpus.table(
        spark, FIELDS, [(None, None, page, "in the way") for page in pages]
    )
    return [row.text for row in extractor.extract(pages_df).collect()]


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a <b>b</b>c\n&amp;lt;&#233;&nbsp; d<br>e<p>f", ["a bc &lt;é d e", "f"]),
        ("<div>a<p>b</p>c<hr>d</div>e", ["a", "b", "c", "d", "e"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<p>a<span hidden>x</span><button>y</button> b<div style='display: none'><p>z",
            ["a b"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></b></div><![if x]>1 < 2",
            [*"abc", "1 < 2"],
        ),
        ("<ul><li hidden>a<li>b</ul><svg><title/>x</svg>c", ["b", "c"]),
    ],
)
def test_parse_blocks_returns_visible_text(page, blocks):
    assert [node.text for node in parse_blocks(page) if node.text] == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0, 4, 5, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0])
    forest = Forest(parents, depths, rng.integers(2, size=8), rng.normal(size=(8, 3)))
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    labellings = np.array(list(product([0, 1], repeat=8)))
    edge_scores = model.potentials[forest.kinds, labellings[:, parents], labellings] @ (
        depths > 0
    )
    weights = np.exp(labellings @ forest.features @ model.weights + edge_scores)
    assert model.marginals(forest) == pytest.approx(
        weights @ labellings / weights.sum()
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_tables):
    def parse_article(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n".join(filter(None, blocks))

    pages = zip(*pq.read_table(f"{sample_tables}/pages.parquet").to_pydict().values())
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    naive.assert_rows_equal(jobs.main_texts(spark, sample_tables), expected)


def test_generalises_to_unseen_layouts(spark, extractor):
    layouts = [
        f"<header><h1>Site</h1>{MENU}</header><main>{BODY}<aside><p>{OTHER}</aside></main>",
        f"<article>{BODY}<section id=comments><article><p>{OTHER * 5}</article></section>",
        f"<div class=cookieNotice><p>{OTHER}</div><div class='post has-comments'>{BODY}</div>",
        f"<form><div>{MENU}</div><article>{BODY}<form><p>Sign up now.</form></article></form>",
        f"<div>{MENU}</div><div>{BODY}</div><div>© 2020 Some site</div>",
        f"<table><tr><td>{MENU}<td>{BODY}</table>",
        f"<article>{BODY}<span class=ad>Buy it.</span></article><div><p>{OTHER}</div>",
        f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<footer>Tags</footer>",
        BODY,
    ]
    assert extract_texts(spark, extractor, layouts) == [ARTICLE] * len(layouts)


def test_preserves_lists_tables_and_links_in_article(spark, extractor):
    extras = "<ul><li>one<li><a href=/x>two</a></ul><table><tr><td>3</table><div>four</div>five"
    pages = [
        f"<article>{BODY}{extras}</article>",
        f"<div id=content>{BODY}{extras}</div>",
    ]
    assert (
        extract_texts(spark, extractor, pages)
        == [f"{ARTICLE}\none\ntwo\n3\nfour\nfive"] * 2
    )


def test_training_on_labelled_pages_corrects_prior_errors(spark):
    rng = random.Random(1)

    def make_page():
        verses = [" ".join(corpus.words(rng, 3)) for _ in range(rng.randrange(3, 9))]
        poem = "".join(f"<div>{verse}</div>" for verse in verses)
        boilerplate = " ".join(corpus.words(rng, 40))
        return (
            f"<div>{MENU}</div><div>{poem}</div><div><p>{boilerplate}.</div>",
            "\n".join(verses),
        )

    train_rows = [make_page() for _ in range(60)]
    model = ContentExtractor.fit(
        corpus.table(spark, {"html": "string", "main_text": "string"}, train_rows)
    )
    test_pages, expected = map(list, zip(*(make_page() for _ in range(20))))
    assert extract_texts(spark, ContentExtractor(), test_pages) != expected
    assert extract_texts(spark, model, test_pages) == expected


def test_handles_edge_case_rows(spark, extractor):
    long_text = corpus.make_text(1, 100_000)
    expected = {
        None: "",
        "": "",
        "<html><body> <img></body>": "",
        f"<nav>{MENU}</nav>": "",
        FIRST: FIRST,
        f"<article>{'<div>' * 5000}{long_text}": long_text,
    }
    assert extract_texts(spark, extractor, [*expected] * 2) == [*expected.values()] * 2
    edge_case_df = corpus.table(
        spark, FIELDS, [(None, None, page, None) for page in expected]
    )
    for pages_df in edge_case_df, edge_case_df.limit(0):
        assert (
            ContentExtractor.fit(pages_df, max_bytes=350).extract(pages_df).count()
            == pages_df.count()
        )
