"""Main text of web pages by a tree-structured graphical model.

Every element of a page is either part of the article or not. What an
element looks like (its name, class names, length and share of links)
speaks for one or the other, and a child mostly agrees with its parent. Messages passed
from the leaves to the root and back give each element's exact probability under both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from html import unescape
from math import exp, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import text_or_empty
from tessera.llm.page_samples import labelled_pages
from tessera.sources.tables import read_table

# Attributes up to the tag's end. A tag or quotation that is never closed reaches to the end of the page, so
# no part of the page is searched again and again for an end that is not there.
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+"""
# Comments and declarations, elements whose content is no markup, then single tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe|select)\b" + _ATTRIBUTES + r"(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)(" + _ATTRIBUTES + r")(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|\shidden\b(?!\s*=\s*[\"']?false)", re.IGNORECASE)
LABEL = re.compile(r'data-main="([01])"')
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr img input label button".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "nav ol p pre section table ul".split()
)
# An open element of the key ends where another of its group begins.
SIBLINGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr",),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
SIZES = (1, 25, 100, 400)  # characters of text of an element's own
TEXT_WEIGHT = 0.25  # of length and links against names; comments are as long as articles


class Page(NamedTuple):
    """Elements in page order (parents first) and the text, as (element, block, text) pieces."""

    parents: list[int]
    features: list[list[str]]
    labels: list[int | None]
    pieces: list[tuple[int, int, str]]


@lru_cache(maxsize=100_000)
def _described(tag: str, attributes: str) -> tuple[str, ...]:
    found = ["<" + tag]
    for match in NAMES.finditer(attributes):
        spaced = re.sub(r"([a-z])([A-Z])", r"\1 \2", match[1] or match[2] or match[3] or "")
        found += {"." + w for w in re.findall(r"[a-z]+", spaced.lower())}
    if HIDDEN.search(attributes):
        found.append("hidden")
    return tuple(found)


def parse_page(html: str) -> Page:
    """The page's tree. Unclosed, misnested and stray tags are read as browsers mostly do."""
    parents, features, labels = [-1], [["<root"]], [None]
    pieces: list[tuple[int, int, str]] = []
    own, linked = [0], [0]
    open_tags, open_nodes = ["root"], [0]  # inline elements without names share their parent's node
    n_open = Counter()  # of each tag, so that the open ones need not be searched for those that are not there
    block, links, at = 0, False, 0

    def add_text(text: str) -> None:
        if text:
            node, n = open_nodes[-1], len(text)
            pieces.append((node, block, text))
            own[node] += 0 if text.isspace() else n
            linked[node] += n if links else 0

    def close(last: int) -> None:
        n_open.subtract(open_tags[last:])
        del open_tags[last:], open_nodes[last:]

    for match in MARKUP.finditer(html):
        add_text(html[at : match.start()])
        at = match.end()
        tag = match[3]
        if not tag:
            continue
        tag, closing, attributes = tag.lower(), match[2], match[4]
        inline = tag in INLINE
        if tag == "br":
            pieces.append((open_nodes[-1], block, " "))
            continue
        if not inline:
            block += 1
        if closing:
            last = len(open_tags) - 1 if n_open[tag] else 0
            while last and open_tags[last] != tag and not (inline and open_tags[last] not in INLINE):
                last -= 1
            if last and open_tags[last] == tag:
                close(last)
                links = links and n_open["a"] > 0
            continue
        ending = ("p",) if tag in ENDS_PARAGRAPH and n_open["p"] else SIBLINGS.get(tag, ())
        for last in range(len(open_tags) - 1, 0, -1) if ending else ():
            if open_tags[last] in ending:
                close(last)
                break
            if open_tags[last] not in INLINE:
                break
        if tag in VOID:
            continue
        node = open_nodes[-1]
        if not inline or "class" in attributes or "id=" in attributes or tag in ("button", "label"):
            label = LABEL.search(attributes)
            parents.append(node)
            labels.append(int(label[1]) if label else labels[node])
            features.append(list(_described(tag, attributes)))
            own.append(0)
            linked.append(0)
            node = len(parents) - 1
        open_tags.append(tag)
        n_open[tag] += 1
        open_nodes.append(node)
        links = links or tag == "a"
    add_text(html[at:])
    for node, n in enumerate(own):
        features[node].append(f"size{sum(n >= s for s in SIZES)}")
        if n:
            share = f"links{min(3, 4 * linked[node] // n)}"
            # In cells, which have no telling names, links count in full.
            features[node].append(f"<cell {share}" if features[node][0] in ("<td", "<th") else share)
    return Page(parents, features, labels, pieces)


class Model(NamedTuple):
    """Log-odds of each feature for the article against the rest, and how often a child goes with its parent."""

    odds: dict[str, float]
    stays_out: float
    stays_in: float


def train(pages: Sequence[str]) -> Model:
    """Fit the potentials to pages whose elements carry ``data-main`` labels."""
    seen, moves, totals = (Counter(), Counter()), Counter(), Counter()
    for page in map(parse_page, pages):
        for parent, features, label in zip(page.parents, page.features, page.labels, strict=True):
            if label is not None:
                totals[label] += 1
                seen[label].update(features)
                if parent > 0 and page.labels[parent] is not None:
                    moves[page.labels[parent], label] += 1
    odds = {}
    for name in seen[0].keys() | seen[1].keys():
        share = [(seen[k][name] + 0.5) / (totals[k] + 1) for k in (0, 1)]
        odds[name] = log(share[1] / share[0]) * (1.0 if name[0] in "<." else TEXT_WEIGHT)
    odds["hidden"] = -log(1000)
    stays = [(moves[k, k] + 1) / (moves[k, 0] + moves[k, 1] + 2) for k in (0, 1)]
    return Model(odds, *stays)


def marginals(page: Page, model: Model) -> list[float]:
    """Each element's probability of being part of the article, by messages up and down the tree."""
    odds, parents, n = model.odds, page.parents, len(page.parents)
    to_in, to_out = 1 - model.stays_out, 1 - model.stays_in
    # Beliefs as log-odds; a message is the log-odds that a child lends its parent.
    belief = [sum(odds.get(f, 0.0) for f in features) for features in page.features]
    belief[0] -= 5.0  # the page as a whole is no article
    message = [0.0] * n
    for k in range(n - 1, 0, -1):
        e = exp(max(-60.0, min(60.0, belief[k])))
        message[k] = log((to_out + model.stays_in * e) / (model.stays_out + to_in * e))
        belief[parents[k]] += message[k]
    for k in range(1, n):
        e = exp(max(-60.0, min(60.0, belief[parents[k]] - message[k])))  # the parent without this child
        belief[k] += log((to_in + model.stays_in * e) / (model.stays_out + to_out * e))
    return [1 / (1 + exp(-max(-60.0, min(60.0, b)))) for b in belief]


def main_text(html: str, model: Model) -> str:
    """The article's blocks in page order, one on each line; empty if the page has none."""
    page = parse_page(html)
    # A page without elements is plain text, all of it its own.
    chances = marginals(page, model) if len(page.parents) > 1 else [1.0]
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if chances[node] > 0.5:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def with_main_text(pages: DataFrame, model: Model, html: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, and ``n_chars``, its length; both replace columns of the same names.

    A null or empty page has an empty text. The whole page is read, whatever its length.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py(), model) for page in batch], pa.string())

    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    found = pages.select(*kept, F.arrow_udf(extract, "string")(text_or_empty(html)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``[page_id, url, text, n_chars]``: the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages, train(labelled_pages())).select("page_id", "url", "text", "n_chars")
