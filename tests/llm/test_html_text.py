"""Main text of web pages: probabilities against all states, parsing, made-up layouts and the pages of the tables."""

import html
import itertools
import re

import numpy as np
import pytest

from reefer.llm import html_text

SCHEMA = "page_id long, url string, html string, text string, tag int"


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")


@pytest.fixture(scope="module")
def model(pages):
    return html_text.train_on_pages(pages.where("page_id % 2 = 0"))


def test_marginals_equal_sums_over_all_states():
    draw = np.random.default_rng(2)
    parent = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depth = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    forest = html_text.Forest(parent, depth, draw.integers(0, 4, 9), draw.integers(0, html_text.WEIGHTS, (9, 3)))
    model = html_text.Model(draw.normal(size=html_text.WEIGHTS), draw.normal(size=(4, 2, 2)))
    own, both = np.zeros(9), np.zeros((9, 2, 2))
    total = 0
    for states in itertools.product((0, 1), repeat=9):
        score = sum(s * model.weights[f].sum() for s, f in zip(states, forest.features))
        weight = np.exp(score + sum(model.pairs[forest.kind[k], states[p], states[k]] for k, p in enumerate(parent) if p >= 0))
        total += weight
        own += weight * np.array(states)
        for k, p in enumerate(parent):
            both[k, states[p], states[k]] += weight
    found, pairs = html_text.marginals(forest, model)
    assert np.allclose(found, own / total)
    assert np.allclose(pairs[parent >= 0], both[parent >= 0] / total)


def test_unseen_pages_of_the_tables(pages, model):
    rows = [r for r in pages.where("page_id % 2 = 1").collect() if "<article>" in r["html"]]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(pages, model).collect()}
    assert len(rows) > 50
    for r in rows:
        article = r["html"].split("<article>")[1].split("</article>")[0]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", re.sub("</?b>", "", article))]
        assert found[r["page_id"]] == "\n".join(b for b in blocks if b)


# Made-up pages in layouts that the tables lack.
BODY = "<h1>A day at the  harbour</h1><p>Ships left early, and the crews&nbsp;were <b>glad</b>&amp;tired.</p>"
MORE = "<p>Later the wind turned. Nobody had expected that, so most boats stayed out until the evening.</p><p>Yes.</p>"
TEXT = ("A day at the harbour\nShips left early, and the crews were glad&tired.\n"
        "Later the wind turned. Nobody had expected that, so most boats stayed out until the evening.\nYes.")
NAV = "<nav><ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul></nav>"
COMMENTS = "<section class='comments'><p>I was there too, and it was a wonderful day for all of us who came.</p><p>Same here!</p></section>"


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>T</title><body>{NAV}<main>{BODY}{MORE}</main><footer>&copy; 2020</footer>", TEXT),
    (f"<body><header>The Daily</header>{NAV}<div id=content>{BODY}<div class='advert'>Buy boats now.</div>{MORE}</div><aside><p>Most read this week</p></aside>", TEXT),
    (f"<body><div class=cookie-notice>We use cookies.</div><article>{BODY}<script>if (a<b) x('<p>no</p>')</script>{MORE}{COMMENTS}</article>", TEXT),
    (f"<body><article>{BODY}<form><p>Your mail</p><input><button>Send</button></form>{MORE}</article>{COMMENTS}<style>p{{}}</style>", TEXT),
    ("<article><p>One<br>two<p>three <i>f</i>our<!-- <p>x --><table><tr><td>5<td>6</table></article></article></b>", "One two\nthree four\n5\n6"),
    (None, ""), ("", ""), ("  \n", ""), ("<", ""), ("<nav><a href=/>Home</a></nav>", ""),
])
def test_layouts(spark, model, page, text):
    (row,) = html_text.main_text(spark.createDataFrame([(1, None, page, "x", 2)], SCHEMA), model).collect()
    assert row["text"] == text


def test_deep_long_and_missing_pages(spark, model):
    deep = "<div>" * 3000 + "<article><p>Here</p></article>"
    long = "<article>" + "<p>word word</p>" * 50_000 + "</article>"
    docs = spark.createDataFrame([(1, "a", deep, "x", 2), (2, "a", long, "x", 2), (2, "a", long, "x", 2)], SCHEMA)
    found = sorted((r["page_id"], r["text"]) for r in html_text.main_text(docs, model).collect())
    assert found == [(1, "Here")] + [(2, "\n".join(["word word"] * 50_000))] * 2
    assert html_text.main_text(docs.limit(0), html_text.train_on_pages(docs.limit(0))).count() == 0
