"""The main text of web pages, by a graphical model over their element tree.

Every element and every piece of text is a node that either belongs to the
main text or not.  What a node looks like (its tag, what its class and id
say, how much text it holds and how much of that are links) speaks for one
or the other; a potential for every pair of parent and child says how well
their states go together.  Messages passed up and then down the tree give
each node's exact probability.  The weights are learned from pages whose
authors marked the main text with an ``article`` element, and from the same
texts in other layouts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefer.llm.tables import batch, land

SAMPLE_PAGES, LONGEST_SAMPLE = 400, 40_000  # labelled pages to learn from, and the most characters of each

# Elements that part blocks of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose text is never shown as text.
UNSHOWN = frozenset("applet audio button canvas datalist head iframe math noembed noframes noscript object script select style svg template textarea title video".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening one ends, and those that keep it from doing so.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "body": ("head",)}
FENCES = frozenset("ul ol menu dl table td th caption button object body".split())

# Words in tags, classes, ids and roles that speak for the main text, for the top of a page or an article, and for what surrounds it.
MAIN_WORDS = frozenset("article articlebody body content entry main page post story text".split())
TOP_WORDS = frozenset("header heading headline hero title top".split())
SIDE_WORDS = frozenset("""ad ads adsense advert advertisement advertising adverts alert alerts announcement aside author banner bio breadcrumb breadcrumbs
    byline captcha comment commentlist comments complementary consent contact contentinfo cookie cookies copyright credits dialog disclaimer discussion
    disqus feedback fieldset follow foot footer footnav form gdpr hidden legal links login masthead menu menubar meta modal more nav navbar navigation
    newsletter notice notices notification overlay pager pagination paywall popular popup privacy promo promoted promotion rail rating reaction
    reactions readers recommendations recommended register related replies reply respond response responses search share sharing sidebar signup
    skip social sponsor sponsored subscribe subscription survey tags teaser teasers thread toast toolbar topbar trending warning widget widgets""".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

TEXT, INLINE, BLOCK, NAMED = range(4)  # kinds of nodes; a named one has a word of the last list
LOOKS = ("text", "a", "inline", "p", "heading", "li", "list", "table", "block")
SIZES, SHARES = 12, 5
WEIGHTS = len(LOOKS) * 4 + 3 * SIZES + 3 * SHARES


class Model(NamedTuple):
    weights: np.ndarray  # what each feature adds to the log-odds of a node
    pairs: np.ndarray  # by kind of child, state of parent, state of child


class Forest(NamedTuple):
    parent: np.ndarray  # -1: a page's root
    depth: np.ndarray
    kind: np.ndarray
    features: np.ndarray  # three for every node


def first_guess() -> Model:
    """Weights before any training: words in names decide, children follow their parents."""
    weights, pairs = np.zeros(WEIGHTS), np.zeros((4, 2, 2))
    for k in range(len(LOOKS)):
        weights[4 * k + 1], weights[4 * k + 3] = 3, -4
    pairs[:, 0, 1], pairs[:, 1, 0] = -2, -2
    pairs[TEXT, 0, 1] = pairs[TEXT, 1, 0] = pairs[INLINE, 0, 1] = pairs[INLINE, 1, 0] = -6
    return Model(weights, pairs)


def look(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[int, int]:
    """Kind of an element, and the feature for its tag and names."""
    words, hidden = {tag}, False
    for name, value in attributes:
        if name in ("class", "id", "role"):
            words.update(w.lower() for w in WORD.findall(value or ""))
        hidden = hidden or name == "hidden"
    side = hidden or not words.isdisjoint(SIDE_WORDS)
    hint = 3 if side else 2 if not words.isdisjoint(TOP_WORDS) else 1 if tag != "body" and not words.isdisjoint(MAIN_WORDS) else 0
    if tag in BLOCKS:
        name = ("p" if tag == "p" else "heading" if tag[0] == "h" and tag[1:].isdigit() else "li" if tag == "li" else "list" if tag in ("ul", "ol", "dl")
                else "table" if tag in ("table", "tbody", "thead", "tr", "td", "th") else "block")
    else:
        name = "a" if tag == "a" else "inline"
    return NAMED if side else BLOCK if tag in BLOCKS else INLINE, 4 * LOOKS.index(name) + hint


class Page(HTMLParser):
    """A page's nodes in document order, and its pieces of text with the block and node of each."""

    def __init__(self, html: str, marks: str | None = None):
        """With ``marks``, elements with that attribute label themselves and what they hold."""
        super().__init__()
        self.parent, self.depth, self.kind, self.look, self.block = [-1], [0], [BLOCK], [4 * LOOKS.index("block")], [0]
        self.chars, self.linked, self.last, self.label = [0], [0], [0], [0]
        self.stack, self.open, self.pieces, self.run, self.unshown, self.links = [("", 0)], {}, [], 0, "", 0
        self.marks, self.seen = marks, {}
        self.feed(html)
        self.close()
        while self.stack:
            self.pop()

    def node(self, kind: int, looks: int, block: bool) -> int:
        at, up = len(self.parent), self.stack[-1][1]
        for values, value in ((self.parent, up), (self.depth, self.depth[up] + 1), (self.kind, kind), (self.look, looks), (self.chars, 0), (self.linked, 0),
                              (self.last, at), (self.label, self.label[up]), (self.block, at if block else self.block[up])):
            values.append(value)
        return at

    def pop(self) -> None:
        tag, at = self.stack.pop()
        self.last[at] = len(self.parent) - 1
        self.links -= tag == "a"
        if tag:
            self.open[tag] -= 1
            self.run += tag in BLOCKS

    def end(self, tags: tuple[str, ...], fences: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, and those in it, unless a fence stands before it."""
        if any(self.open.get(t) for t in tags):
            for k in range(len(self.stack) - 1, 0, -1):
                if self.stack[k][0] in tags:
                    while len(self.stack) > k:
                        self.pop()
                    return
                if self.stack[k][0] in fences:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unshown and not (self.unshown == "head" and tag in BLOCKS):  # a head that nobody closed
            return
        self.unshown = ""
        if tag in BLOCKS:
            self.run += 1
            self.end(("p",), FENCES)
        if tag in ENDS:
            self.end(ENDS[tag], FENCES - {"td", "th"} if tag == "tr" else FENCES - {*ENDS[tag]})
        if tag in EMPTY:
            if tag == "br":
                self.pieces.append((self.run, 0, " "))
            return
        if tag in UNSHOWN:
            self.unshown = tag
            return
        key = tag, *(a for a in attrs if a[0] in ("class", "id", "role", "hidden"))
        if key not in self.seen:
            self.seen[key] = look(tag, attrs)
        at = self.node(*self.seen[key], tag in BLOCKS)
        if self.marks:
            self.label[at] = int(dict(attrs).get(self.marks, self.label[at]))
        self.stack.append((tag, at))
        self.open[tag] = self.open.get(tag, 0) + 1
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not end an HTML element

    def handle_endtag(self, tag: str) -> None:
        if self.unshown:
            self.unshown = "" if tag == self.unshown else self.unshown
        else:
            self.run += tag in BLOCKS
            self.end((tag,), FENCES - {tag} if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.unshown:
            return
        if data.isspace():
            self.pieces.append((self.run, 0, " "))
            return
        at = self.node(TEXT, 4 * LOOKS.index("text"), False)
        self.chars[at] = len(data)
        self.linked[at] = len(data) if self.links else 0
        self.pieces.append((self.run, at, data))

    def forest(self) -> Forest:
        block, last = np.array(self.block), np.array(self.last)
        total = lambda values: (np.r_[0, np.cumsum(values)])[last + 1] - (np.r_[0, np.cumsum(values)])[:-1]
        kind, chars = np.array(self.kind), total(self.chars)[block]
        size = np.minimum(np.log2(1 + chars).astype(int), SIZES - 1)
        share = np.searchsorted([0.01, 0.3, 0.6, 0.95], total(self.linked)[block] / np.maximum(chars, 1))
        base = len(LOOKS) * 4
        plain = np.minimum(kind, BLOCK)
        return Forest(np.array(self.parent), np.array(self.depth), kind,
                      np.stack([np.array(self.look), base + plain * SIZES + size, base + 3 * SIZES + plain * SHARES + share], axis=1))

    def text(self, main: np.ndarray) -> str:
        """The blocks of the nodes in ``main``, white space in each turned into one space."""
        out, parts, now = [], [], -1
        for run, node, data in [*self.pieces, (-2, 0, "")]:
            if run != now:
                out.append(" ".join("".join(parts).split()))
                parts, now = [], run
            if not node or main[node]:
                parts.append(data)
        return "\n".join(b for b in out if b)


def joined(forests: list[Forest]) -> Forest:
    starts = np.cumsum([0] + [len(f.parent) for f in forests])
    parent = np.concatenate([np.where(f.parent < 0, -1, f.parent + s) for f, s in zip(forests, starts)])
    return Forest(parent, *(np.concatenate([f[k] for f in forests]) for k in (1, 2, 3)))


def marginals(forest: Forest, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each node's probability to be main text, and that of every state of its parent and itself, by sum-product messages."""
    n = len(forest.parent)
    order = np.argsort(forest.depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(forest.depth[order])) + 1)
    pairs = model.pairs[forest.kind]  # node, state of its parent, its own state
    below = np.zeros((n, 2))  # of the node's own looks and its children
    below[:, 1] = model.weights[forest.features].sum(axis=1)
    up, above = np.zeros((n, 2)), np.zeros((n, 2))
    for rows in reversed(levels[1:]):
        up[rows] = np.logaddexp(pairs[rows, :, 0] + below[rows, None, 0], pairs[rows, :, 1] + below[rows, None, 1])
        np.add.at(below, forest.parent[rows], up[rows])
    for rows in levels[1:]:
        rest = above[forest.parent[rows]] + below[forest.parent[rows]] - up[rows]
        above[rows] = np.logaddexp(pairs[rows, 0] + rest[:, 0, None], pairs[rows, 1] + rest[:, 1, None])
    both = (above + below)[forest.parent][:, :, None] - up[:, :, None] + pairs + below[:, None, :]
    both = np.exp(both - both.max(axis=(1, 2), keepdims=True))
    odds = above + below
    return 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -700, 700))), both / both.sum(axis=(1, 2), keepdims=True)


def train(forest: Forest, labels: np.ndarray, steps: int = 150, pull: float = 0.02) -> Model:
    """The weights under which the labels are likeliest, held near the first guess where pages tell nothing."""
    start = first_guess()
    model = Model(start.weights.copy(), start.pairs.copy())
    inner = forest.parent >= 0
    truth = np.zeros((len(labels), 2, 2))
    truth[np.arange(len(labels)), labels[forest.parent], labels] = 1
    speeds = [np.full_like(p, 1e-3) for p in model]
    for _ in range(steps):
        own, both = marginals(forest, model)
        error = np.bincount(forest.features.ravel(), np.repeat(labels - own, 3), WEIGHTS)
        off = np.zeros((4, 2, 2))
        np.add.at(off, forest.kind[inner], (truth - both)[inner])
        for value, first, step, speed in zip(model, start, (error, off), speeds):
            step = step / len(labels) ** 0.5 - pull * (value - first)
            speed += step**2
            value += 0.5 * step / np.sqrt(speed)
    return model


def rearranged(blocks: list[str], others: list[str], draw: random.Random) -> str:
    """A page whose main text is ``blocks``, in a layout drawn at random; ``data-main`` marks where it begins and ends.

    ``others`` are texts from elsewhere for what surrounds it.
    """
    one = lambda: escape(draw.choice(others)[:draw.choice([20, 80, 300])])
    link = lambda: f'<a href="/">{escape(" ".join(draw.choice(others).split()[:3]))}</a>'
    filled = {
        "links": lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(draw.randrange(2, 9))) + "</ul>",
        "line": lambda: draw.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).format(one()),
        "prose": lambda: "".join(f"<{t}>{escape(draw.choice(others))}</{t}>" for t in draw.choices(["p", "div", "li"], k=draw.randrange(1, 5))),
        "fields": lambda: f"<label>{one()}</label><input name=q><button>Go</button>",
    }

    def part(names: str, content: str) -> str:
        name = draw.choice(names.split())
        head = name if name in BLOCKS else draw.choice(["div", "section", "div"]) + draw.choice([f' class="{name}"', f' id="{name}"', f' class="box {name}-1"'])
        return f'<{head} data-main="0">{filled[content]()}</{head.split()[0]}>'

    top = [part("header masthead topbar", draw.choice(["line", "links"])), part("nav menu navbar breadcrumb", "links"), part("cookie notice alert banner", "line")]
    amid = [part("ad advert sponsored promo", "line"), part("share social related tags", "links"), part("newsletter form subscribe", "fields"), part("notice aside", "line")]
    end = [part("comments comment-list discussion replies", "prose"), part("sidebar aside widget related", draw.choice(["links", "line", "prose"])),
           part("footer copyright legal", draw.choice(["line", "links"]))]
    some = lambda parts, share: [p for p in parts if draw.random() < share]
    body = [f"<h1>{escape(blocks[0])}</h1>" if k == 0 else f"<p>{escape(b)}</p>" for k, b in enumerate(blocks)]
    if draw.random() < 0.2:
        body[0] = f"<header>{body[0]}</header>"
    for p in some(amid, 0.3):
        body.insert(draw.randrange(1, len(body) + 1), p)
    inside = some(end[:1], 0.3)
    shell = draw.choice(["article", "article", "main", 'div class="content"', 'div id="story"', 'div class="post-body"', "div", "section", ""])
    main = "".join(body + inside)
    main = f'<{shell} data-main="1">{main}</{shell.split()[0]}>' if shell else main
    rest = [p for p in some(end, 0.6) if p not in inside]
    return f'<html><body{"" if shell else " data-main=1"}>{"".join(some(top, 0.6))}{main}{"".join(rest)}</body></html>'


def train_on_pages(pages: DataFrame, rows: int = SAMPLE_PAGES, longest: int = LONGEST_SAMPLE) -> Model:
    """Learn from at most ``rows`` pages with one ``article`` element and at most ``longest`` characters: those whose page_id hashes lowest.

    Each page counts as it is and in two other layouts.  Without such pages
    the first guess stays.
    """
    labelled = pages.where((F.length("html") <= longest) & (F.regexp_count("html", F.lit("(?i)<article[\\s>]")) == 1))
    chosen = land(labelled.select("html", F.xxhash64("page_id").alias("order")).orderBy("order", "html").limit(rows), "labelled_pages").orderBy("order", "html").collect()
    marked = [Page(re.sub("(?i)<article", '<article data-main="1"', r["html"], count=1), "data-main") for r in chosen]
    texts = [p.text(np.array(p.label)).split("\n") for p in marked]
    others = [b for t in texts for b in t if b] or ["-"]
    draw = random.Random(6)
    marked += [Page(rearranged(t, others, draw), "data-main") for t in texts for _ in range(2) if t[0]]
    return train(joined([p.forest() for p in marked]), np.concatenate([p.label for p in marked])) if marked else first_guess()


def main_text(pages: DataFrame, model: Model) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (page_id, url, html; other columns are ignored).

    ``text`` is the main text without menus, adverts, comments and the like:
    its blocks in page order, one to a line, with character references
    decoded and white space in a block turned into one space.  It is empty
    where a page is NULL, empty or has no main text.  Pages are read whole,
    whatever their length, and broken markup is read as far as it goes.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
        for rows in batches:
            for low in range(0, rows.num_rows, 128):
                some = rows.slice(low, 128)
                found = [Page(h or "") for h in some.column(2).to_pylist()]
                forests = [p.forest() for p in found]
                main = marginals(joined(forests), model)[0] > 0.5
                parts = np.split(main, np.cumsum([len(f.parent) for f in forests])[:-1])
                yield batch(schema, some.column(0).cast(pa.int64()), some.column(1), [p.text(m) for p, m in zip(found, parts)])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
