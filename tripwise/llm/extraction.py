"""Extract the main text of web pages with a graphical model over their element trees."""

from __future__ import annotations

import html
import random
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import hashed_sample, table

MAX_TRAINING_PAGES = 1000

#: Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote caption center dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is never text of the page. What a ``head`` may hold has no text but the title.
_HIDDEN = frozenset("title template noscript svg iframe select button object".split())
#: An element of the first kind ends an open one of the second kind beside it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: The rest of a tag that ends in ``/>``, unless the slash belongs to a value without quotes.
_EMPTY = r"""(?:[^>"'=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]*+)|"[^"]*+"|'[^']*+')*+/>"""
_CLOSED = re.compile(_EMPTY)
#: Within script, style and textarea, and within a title that ends, tags are plain characters.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea)(?=[\s/>])(?!" + _EMPTY + r").*?(?:</(?P=raw)\s*>|\Z)"
    r"|<title(?=[\s>])(?:(?!<(?:title|body)\b).)*?</title\s*>|<[!?][^>]*>"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|data-(?P<truth>main))\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Tree(NamedTuple):
    """A page's blocks: elements and, below them, their pieces of text; parents come first."""

    parent: list[int]
    features: list[list[str]]
    text: list[str | None]
    truth: list[int]


def _hidden_parts(page: str, tokens: list[re.Match]) -> dict[int, int]:
    """First and last token of each hidden element.

    An end tag belongs to the last open element of its name. An element without
    one hides nothing, so no page is lost to it.
    """
    parts, waiting = {}, {name: [] for name in _HIDDEN}
    for k, token in enumerate(tokens):
        started = waiting.get((token["tag"] or "").lower())
        if started is None:
            continue
        if not token["close"]:
            if not _CLOSED.match(page, token.start("rest")):
                started.append(k)
        elif started:
            parts[started.pop()] = k
    return parts


def page_tree(page: str, labelled: bool = False) -> Tree:
    """Parse a page as it comes: unclosed and misplaced tags included.

    Only ``labelled`` pages, those made for training, have their ``data-main``
    attributes read; elsewhere these are the site's own.
    """
    tree = Tree([-1], [["tag body"]], [None], [0])
    open_tags, open_nodes = ["body"], [0]
    words: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            tree.parent.append(open_nodes[-1])
            share = linked / max(sum(map(len, words)), 1)
            tree.features.append([f"in {open_tags[-1]}", f"length {min(len(text).bit_length(), 9)}", f"linked {round(2 * share)}",
                                  "sentence" if text[-1] in ".!?" else "fragment", "rights" if "©" in text else "plain"])
            tree.text.append(text)
            tree.truth.append(tree.truth[open_nodes[-1]])
        words.clear()
        linked = 0

    at, hidden_to = 0, -1
    tokens = list(MARKUP.finditer(page))
    hidden = _hidden_parts(page, tokens)
    for k, token in enumerate(tokens):
        if k <= hidden_to:
            at = token.end()
            continue
        if token.start() > at:
            words.append(page[at:token.start()])
            linked += in_link * len(words[-1])
        at = token.end()
        hidden_to = hidden.get(k, -1)
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["close"]
        elif tag == "br":
            words.append(" ")
        elif labelled and tag == "body" and 'data-main="1"' in token["rest"]:
            tree.truth[0] = 1
        if tag not in BLOCKS:
            continue
        flush()
        if token["close"]:
            if tag in open_tags:
                while open_tags.pop() != tag:
                    open_nodes.pop()
                open_nodes.pop()
            continue
        if open_tags[-1] == "p" or open_tags[-1] in _ENDS.get(tag, ()):
            open_tags.pop()
            open_nodes.pop()
        names, truth = [], tree.truth[open_nodes[-1]]
        for found in _NAMES.finditer(token["rest"]):
            value = found[2] or found[3] or found[4] or ""
            if found["truth"]:
                truth = int(value) if labelled else truth
            else:
                names += [f"named {w.lower()}" for w in _WORD.findall(value)]
        tree.parent.append(open_nodes[-1])
        tree.features.append([f"tag {tag}", *(names or [f"unnamed {tag}"])])
        tree.text.append(None)
        tree.truth.append(truth)
        if tag != "hr":
            open_tags.append(tag)
            open_nodes.append(len(tree.parent) - 1)
    words.append(page[at:])
    flush()
    return tree


class Forest:
    """The trees of many pages as arrays, so that messages pass level by level for all at once."""

    def __init__(self, trees: list[Tree], names: dict[str, int]):
        sizes = np.array([len(t.parent) for t in trees])
        first = np.concatenate(([0], np.cumsum(sizes)))
        self.pages = first
        self.parent = np.array([p + f if p >= 0 else -1 for t, f in zip(trees, first) for p in t.parent])
        known = [[names[f] for f in fs if f in names] for t in trees for fs in t.features]
        self.row = np.repeat(np.arange(len(known)), [len(k) for k in known])
        self.column = np.array([f for k in known for f in k], int)
        depth = np.zeros(len(self.parent), int)
        for k, p in enumerate(self.parent.tolist()):
            depth[k] = depth[p] + 1 if p >= 0 else 0
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each block's log-odds of being content, given its whole page.

        ``pair[a, b]`` is the potential of a parent labelled ``a`` with a child
        labelled ``b``. Sum-product messages run from the leaves up to the root
        and back down, which is exact on a tree. Also returns, per block, the
        log-odds of the two ends of its edge to the parent without that edge.
        """
        belief = np.bincount(self.row, weights[self.column], len(self.parent))
        up, above = np.zeros(len(belief)), np.zeros(len(belief))
        for at in reversed(self.levels):
            x = belief[at]
            up[at] = np.logaddexp(pair[1, 0], pair[1, 1] + x) - np.logaddexp(pair[0, 0], pair[0, 1] + x)
            np.add.at(belief, self.parent[at], up[at])
        below = belief.copy()
        for at in self.levels:
            x = above[at] = belief[self.parent[at]] - up[at]
            belief[at] += np.logaddexp(pair[0, 1], pair[1, 1] + x) - np.logaddexp(pair[0, 0], pair[1, 0] + x)
        return belief, above, below


class ContentModel(NamedTuple):
    """Evidence of single blocks by feature, and how strongly a block goes with its parent."""

    names: dict[str, int]
    weights: np.ndarray
    pair: np.ndarray

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """Per page, the blocks that are more likely content than not, in page order.

        Where none is, the likeliest ones count if they are no less likely than one in eight.
        """
        trees = [page_tree(p or "") for p in pages]
        forest = Forest(trees, self.names)
        odds = forest.marginals(self.weights, self.pair)[0]
        texts = []
        for tree, first in zip(trees, forest.pages):
            found = [(t, o) for t, o in zip(tree.text, odds[first:]) if t is not None]
            least = min(0.0, max(max((o for _, o in found), default=0.0) - 1, -2.0))
            texts.append("\n\n".join(t for t, o in found if o >= least))
        return texts


#: What sites call the parts of a page. Training pages are dressed in these names.
CONTENT_NAMES = ["article-body", "post-content", "entry-content", "story", "main-content", "content", "post", "article", "text", "blog-post"]
OTHER_NAMES = {
    "nav": ["menu", "navbar", "breadcrumbs", "navigation", "top-links", "nav", "main-menu", "pagination"],
    "header": ["header", "site-header", "masthead", "page-header", "topbar", "logo"],
    "footer": ["footer", "site-footer", "copyright", "page-footer", "bottom-bar", "legal"],
    "aside": ["sidebar", "related-posts", "widget", "side-column", "recommended", "popular", "tags", "share-buttons", "author-bio", "social"],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "banner", "promo", "ad-slot"],
    "notice": ["cookie-notice", "notice", "consent", "gdpr-banner", "alert", "popup", "modal", "disclaimer", "message", "warning"],
    "comments": ["comments", "comment-list", "comment", "reader-comments", "discussion", "responses", "replies", "reply"],
    "form": ["newsletter", "subscribe", "search-form", "login", "contact-form", "signup"],
}
_OWN_TAGS = {"nav", "header", "footer", "aside", "form"}


PLAIN_ARTICLE = "<h1>An evening by the river</h1>" + "".join(f"<p>{line}</p>" for line in (
    "The boats came back late, and most of the town had gone down to meet them.",
    "Nobody had expected the weather to hold, so the nets were full and the talk was loud.",
    "By nine the lamps were lit along the quay.", "What was left over went to the kitchens behind the market hall."))


def dressed_pages(articles: list[str], seed: int = 7) -> list[str]:
    """1,000 labelled pages or more: articles in varied markup, among parts that other articles' lines fill.

    ``data-main`` marks what is content (1) and what is not (0). Since both
    hold the same kind of text, the model has to learn from the markup.
    """
    draw = random.Random(seed)
    articles = [re.sub(r"(?i)\bdata-main(?=\s*=)", "data-own", a) for a in articles]
    lines = [t for a in articles for t in re.findall(r"<p>([^<]+)", a)] or ["text"]

    def part(kind: str) -> str:
        tag = kind if kind in _OWN_TAGS and draw.random() < 0.6 else draw.choice(["div", "div", "section"])
        name = f' {draw.choice(["class", "id"])}="{draw.choice(OTHER_NAMES[kind])}"' if tag != kind or draw.random() < 0.5 else ""
        some = [draw.choice(lines) for _ in range(draw.randint(1, 4))]
        if kind in ("nav", "aside", "footer") and draw.random() < 0.7:
            inner = "<ul>" + "".join(f'<li><a href="/">{" ".join(s.split()[:3])}</a></li>' for s in some) + "</ul>"
        else:
            inner = some[0] if draw.random() < 0.4 else "".join(f"<p>{s}</p>" for s in some)
        if draw.random() < 0.3:
            inner = f"<h2>{' '.join(some[0].split()[:3])}</h2>{inner}"
        return f'<{tag}{name} data-main="0">{inner}</{tag}>'

    def varied(piece: str) -> str:
        """Some paragraphs as lists, quotes, subheadings, captions or table cells."""
        if not piece.startswith("<p>") or draw.random() < 0.7:
            return piece
        inner = piece[3:].replace("</p>", "")
        start, end = draw.choice([("<ul><li>", "</li></ul>"), ("<ol><li>", "</li></ol>"), ("<blockquote>", "</blockquote>"), ("<h2>", "</h2>"),
                                  ("<h3>", "</h3>"), ("<figure><figcaption>", "</figcaption></figure>"), ("<div>", "</div>"),
                                  ("<section><p>", "</p></section>"), ("<pre>", "</pre>"), ("<table><tr><td>", "</td></tr></table>")])
        return start + inner + end

    out = []
    for article in articles * -(-1000 // len(articles)):
        around = [part(k) if draw.random() < 0.5 else "" for k in ("header", "nav", "notice", "ad", "aside", "comments", "form", "footer")]
        pieces = [varied(piece) for piece in re.split(r"(?=<p>)", article)]
        for _ in range(draw.choice([0, 1, 1, 2])):
            pieces.insert(draw.choice([len(pieces), draw.randint(0, len(pieces))]), part(draw.choice(["ad", "aside", "comments", "form", "notice", "nav"])))
        if draw.random() < 0.15:
            out.append(f'<html><body data-main="1">{"".join(around[:4])}{"".join(pieces)}{"".join(around[4:])}</body></html>')
            continue
        tag = draw.choice(["article", "article", "main", "div", "div", "section"])
        name = f' class="{draw.choice(CONTENT_NAMES)}"' if draw.random() < (0.6 if tag in ("div", "section") else 0.3) else ""
        body = f'<{tag}{name} data-main="1">{"".join(pieces)}</{tag}>'
        if draw.random() < 0.4:
            body = f'<div class="{draw.choice(["wrapper", "container", "page", "row", "layout"])}">{body}{part("aside") if draw.random() < 0.5 else ""}</div>'
        out.append(f'<html><body>{"".join(around[:4])}{body}{"".join(around[4:])}</body></html>')
    return out


def fit_content_model(labelled: list[str], rounds: int = 150) -> ContentModel:
    """Learn from pages whose ``data-main`` attributes say what is content.

    Climbs the likelihood of the labels: each round compares the labelled
    blocks, and labelled pairs of parent and child, with what the messages
    expect under the potentials so far.
    """
    trees = [page_tree(p, labelled=True) for p in labelled]
    names = {f: k for k, f in enumerate(sorted({f for t in trees for fs in t.features for f in fs}))}
    forest = Forest(trees, names)
    truth = np.array([y for t in trees for y in t.truth])
    inner = np.flatnonzero(forest.parent >= 0)
    seen = np.bincount(2 * truth[forest.parent[inner]] + truth[inner], minlength=4)
    values, speed = np.zeros(len(names) + 4), np.full(len(names) + 4, 1e-6)
    for _ in range(rounds):
        pair = values[-4:].reshape(2, 2)
        belief, above, below = forest.marginals(values[:-4], pair)
        miss = truth - 1 / (1 + np.exp(-np.clip(belief, -35, 35)))
        joint = np.stack([a * above[inner] + b * below[inner] + pair[a, b] for a in (0, 1) for b in (0, 1)], 1)
        joint = np.exp(joint - joint.max(1, keepdims=True))
        slope = np.concatenate((np.bincount(forest.column, miss[forest.row], len(names)),
                                seen - (joint / joint.sum(1, keepdims=True)).sum(0))) - 0.05 * values
        speed += slope ** 2
        values += 0.5 * slope / np.sqrt(speed)
    return ContentModel(names, values[:-4], values[-4:].reshape(2, 2))


def learned_from(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> ContentModel:
    """Fit the model on about ``max_pages`` pages that mark their article by an ``article`` element.

    Without such pages it learns from a plain article of its own.
    """
    article = F.regexp_extract("html", r"(?is)<article\b[^>]*>(.*?)</article\s*>", 1)
    rows = hashed_sample(pages.where(F.col("html").rlike("(?i)<article")), "page_id", max_pages).select("page_id", article).collect()
    return fit_content_model(dressed_pages([text for _, text in sorted(rows) if text] or [PLAIN_ARTICLE]))


def main_texts(pages: DataFrame, model: ContentModel) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, from its whole markup.

    Blocks are joined by an empty line; white space within them becomes one
    space. Null, empty and textless pages have an empty text. Repeated rows are
    each read; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = shared.value.main_texts(part.column(2).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, root, "pages")
    return main_texts(pages, learned_from(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
