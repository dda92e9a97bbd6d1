"""Labelled web pages to train the main-text model on.

Every page is put together from invented filler in the layouts that sites
commonly use. An element with ``data-main`` says whether its text, and that
of the elements in it, belongs to the article.
"""

from __future__ import annotations

from random import Random

# Element names, usual class or id names, and the kind of text inside.
AROUND = (
    (("nav", "div", "ul"), ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination"), "links"),
    (("header", "div"), ("header", "masthead", "topbar", "banner", "branding", "logo"), "links"),
    (("footer", "div"), ("footer", "copyright", "colophon", "legal"), "notes"),
    (("aside", "div", "section"), ("sidebar", "related", "widget", "recommended", "trending", "tags"), "links"),
    (("div", "ul"), ("share", "social", "follow", "author", "byline", "meta"), "links"),
    (("div", "section", "aside"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor"), "notes"),
    (("div", "section"), ("cookie", "cookies", "notice", "consent", "alert", "popup", "modal", "disclaimer"), "notes"),
    (("form", "div", "section"), ("form", "search", "login", "signup", "newsletter", "subscribe", "contact"), "fields"),
    (("section", "div", "ol"), ("comments", "comment", "replies", "discussion", "respond", "reviews"), "prose"),
)
ARTICLE = (
    ("article", "main", "div", "section"),
    ("article", "content", "post", "entry", "story", "main", "body", "text"),
)
TELLING = frozenset(("nav", "header", "footer", "aside", "form", "article", "main"))  # without a class name too


def _words(rng: Random, least: int, most: int) -> str:
    syllables = ("la", "mi", "ro", "te", "un", "sa")
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))]
    return (" ".join(w + "," * (rng.random() < 0.08) for w in words) + ".").capitalize()


def _inside(rng: Random, kind: str) -> str:
    if kind == "links":
        items = [f'<a href="/x">{_words(rng, 1, 4)}</a>' for _ in range(rng.randint(2, 9))]
        return "<ul><li>" + "</li><li>".join(items) + "</li></ul>" if rng.random() < 0.6 else " ".join(items)
    if kind == "fields":
        return f"<label>{_words(rng, 1, 3)}</label><input><button>{_words(rng, 1, 2)}</button>"
    if kind == "notes":
        text = _words(rng, 3, 30)
        return f"<p>{text}</p>" if rng.random() < 0.5 else text
    parts = [f"<p>{_words(rng, 3, 80)}</p>" for _ in range(rng.randint(2, 10))]
    return "".join(parts) if rng.random() < 0.5 else "".join(f"<div>{p}</div>" for p in parts)


def _comments(rng: Random) -> str:
    """Readers' comments, each of them marked up as an article of its own, as blogs do."""
    name = rng.choice(("comment", "reply"))
    each = [
        f'<li class="comment"><article class="{name}"><footer class="comment-meta"><b>{_words(rng, 1, 2)}</b></footer>'
        f'<div class="{name}"><p>{_words(rng, 3, 80)}</p></div></article></li>'
        for _ in range(rng.randint(1, 3))
    ]
    return f'<ol class="comment-list">{"".join(each)}</ol>'


def _table_page(rng: Random) -> str:
    """A page laid out as a table: menu cells beside one that holds the article, none of them named."""

    def menu() -> str:
        links = [f'<a href="/x">{_words(rng, 1, 3)}</a>' for _ in range(rng.randint(1, 12))]
        return f'<td data-main="0">{rng.choice(("<br>", " | ", " ")).join(links)}</td>'

    text = "".join(f'<p data-main="1">{_words(rng, 10, 160)}</p>' for _ in range(rng.randint(2, 9)))
    cells = [menu() for _ in range(rng.randint(1, 3))]
    cells.insert(rng.randint(0, len(cells)), f'<td data-main="1"><h1>{_words(rng, 3, 12)}</h1>{text}</td>')
    top, bottom = (f"<tr>{menu()}</tr>" if rng.random() < 0.6 else "" for _ in range(2))
    return f'<html><body data-main="0"><table>{top}<tr>{"".join(cells)}</tr>{bottom}</table></body></html>'


def _block(rng: Random) -> str:
    """A heading, paragraph, quotation, list or table of an article."""
    tag = rng.choice(("p",) * 12 + ("h2", "h3", "blockquote", "ul", "ol", "table", "pre", "div"))
    if tag in ("ul", "ol"):
        text = "".join(f"<li>{_words(rng, 2, 25)}</li>" for _ in range(rng.randint(2, 6)))
    elif tag == "table":
        text = "".join(f"<tr><td>{_words(rng, 1, 4)}</td><td>{_words(rng, 1, 4)}</td></tr>" for _ in range(3))
    else:
        text = _words(rng, 2, 10 if tag[0] == "h" else 160)
    return f'<{tag} data-main="1">{text}</{tag}>'


def _region(rng: Random, tags: tuple[str, ...], names: tuple[str, ...], text: str, main: bool) -> str:
    tag = rng.choice(tags)
    named = "" if tag in TELLING and rng.random() < 0.5 else f' {rng.choice(("class", "id"))}="{rng.choice(names)}"'
    return f'<{tag}{named} data-main="{int(main)}">{text}</{tag}>'


def labelled_page(rng: Random) -> str:
    """One page: an article, with other regions before, in and after it."""

    def others(least: int, most: int) -> list[str]:
        found = []
        for tags, names, kind in [rng.choice(AROUND) for _ in range(rng.randint(least, most))]:
            title = f"<{(tag := rng.choice(('h2', 'h3', 'h4')))}>{_words(rng, 1, 4)}</{tag}>" if rng.random() < 0.5 else ""
            inside = _comments(rng) if "comments" in names and rng.random() < 0.08 else _inside(rng, kind)
            found.append(_region(rng, tags, names, title + inside, False))
        return found

    blocks = [f'<h1 data-main="1">{_words(rng, 3, 12)}</h1>', *[_block(rng) for _ in range(rng.randint(1, 14))]]
    for region in others(0, 2):
        blocks.insert(rng.randint(1, len(blocks)), region)
    text = "".join(blocks)
    # Some pages have no element of its own around the article.
    article = text if rng.random() < 0.15 else _region(rng, *ARTICLE, text, True)
    page = [*others(1, 4), article, *others(1, 4)]
    if rng.random() < 0.5:
        page = [f'<div class="{rng.choice(("page", "wrapper", "container"))}">', *page, "</div>"]
    return '<html><body data-main="0">' + "".join(page) + "</body></html>"


def labelled_pages(n: int = 600, seed: int = 5) -> list[str]:
    rng = Random(seed)
    return [_table_page(rng) if k % 6 == 0 else labelled_page(rng) for k in range(n)]
