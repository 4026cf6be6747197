"""Made-up web pages of many layouts, in which the article text is marked, to train extraction on."""

from __future__ import annotations

import random

#: Starts every block of article text in an example.
MARK = "\N{SECTION SIGN}"
_CONTENT = ["article", "post", "post-content", "entry-content", "story-body", "content", "main-text", "articleBody", "prose", "blog-post", "text"]
_MENU = ["menu", "main-menu", "navbar", "navigation", "breadcrumbs", "site-nav", "tabs", "pagination"]
_HEADER = ["header", "site-header", "masthead", "topbar", "banner", "branding"]
_FOOTER = ["footer", "site-footer", "bottom", "legal", "copyright"]
_SIDEBAR = ["sidebar", "widget", "related-posts", "recommended", "popular", "more-stories", "rail", "trending"]
_ADVERT = ["ad", "ads", "advert", "sponsored", "promo", "ad-slot", "advertisement", "taboola"]
_NOTICE = ["cookie-notice", "consent", "alert", "notice", "gdpr-banner", "modal", "popup", "privacy-notice"]
_COMMENTS = ["comments", "comment-list", "responses", "discussion", "disqus_thread", "replies", "user-comments"]
_FORM = ["newsletter", "signup", "search-form", "contact-form", "subscribe", "login"]
_SHARE = ["share", "social", "byline", "post-meta", "author-box", "tags"]


def example_page(seed: int) -> str:
    """A page drawn at random; equal seeds give equal pages."""
    draw = random.Random(seed)
    chance = lambda share: draw.random() < share

    def words(count: int) -> str:
        made = ["".join(draw.choices("aeiounrstlmdh", k=draw.randint(2, 9))) for _ in range(count)]
        return " ".join(w + ("," if chance(0.08) else "") for w in made).capitalize()

    def prose(most: int = 6) -> str:
        return " ".join(words(draw.randint(2, 25)) + "." for _ in range(draw.randint(1, most)))

    def element(tag: str, names: list[str], inner: str, named: float = 0.85) -> str:
        kind = draw.choice(["class", "class", "id"])
        return f'<{tag} {kind}="{draw.choice(names)}">{inner}</{tag}>' if chance(named) else f"<{tag}>{inner}</{tag}>"

    def part(own: str, names: list[str], inner: str) -> str:
        """The element made for a purpose, or a named division."""
        return element(own, names, inner, 0.3) if chance(0.5) else element("div" if chance(0.8) else "section", names, inner, 0.95)

    def links(most: int) -> str:
        items = [f'<a href="/{i}">{words(draw.randint(1, 6))}</a>' for i in range(draw.randint(2, most))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if chance(0.7) else " | ".join(items)

    def box(names: list[str], own: str = "div") -> str:
        inner = (f"<h3>{words(3)}</h3>" if chance(0.4) else "") + (f"<p>{prose(2)}</p>" if chance(0.5) else prose(2))
        return part(own, names, inner + (links(6) if chance(0.4) else "") + ("<button>Ok</button>" if chance(0.3) else ""))

    def comments() -> str:
        tag = draw.choice(["div", "li", "article"])
        each = [element(tag, ["comment", "reply", "comment-body"], f"<p>{words(2)}</p><p>{prose(4)}</p>", 0.7) for _ in range(draw.randint(1, 8))]
        return element(draw.choice(["div", "section"]), _COMMENTS, f"<h3>{words(2)}</h3>" * chance(0.6) + "".join(each), 1)

    def form() -> str:
        return part("form", _FORM, f"<p>{prose(1)}</p>" * chance(0.7) + f'<label>{words(2)}</label><input name="q">' * draw.randint(1, 3))

    def body_block() -> str:
        kind, text = draw.random(), MARK + prose()
        if kind < 0.8:
            return f"<p>{text}" + "</p>" * chance(0.9)
        if kind < 0.87:
            return f"<h2>{MARK}{words(4)}</h2>"
        if kind < 0.91:
            return "<ul>" + "".join(f"<li>{MARK}{words(draw.randint(2, 12))}</li>" for _ in range(draw.randint(2, 6))) + "</ul>"
        if kind < 0.95:
            return f"<blockquote><p>{text}</p></blockquote>" if chance(0.5) else f"<pre>{text}</pre>"
        return "<table>" + "".join(f"<tr><td>{MARK}{words(2)}</td><td>{MARK}{words(3)}</td></tr>" for _ in range(3)) + "</table>"

    title = f"<h1>{MARK}{words(draw.randint(2, 12))}</h1>"
    article = (f"<header>{title}</header>" if chance(0.1) else title) if chance(0.9) else ""
    for _ in range(draw.choice([1, 2, 4, 8, 15])):
        article += body_block() + box(draw.choice([_ADVERT, _SIDEBAR, _FORM])) * chance(0.04)
    article += element("div", _SHARE, links(5), 1) * chance(0.2)
    main = element("article" if chance(0.5) else "main", _CONTENT, article, 0.4) if chance(0.65) else element("div", _CONTENT, article, 0.95)
    around = [main]
    for make, share in ((lambda: box(_ADVERT), 0.4), (lambda: box(_SIDEBAR, "aside"), 0.5), (comments, 0.4), (form, 0.25), (lambda: box(_NOTICE), 0.2)):
        if chance(share):
            around.insert(draw.randint(0, len(around)), make()) if make is not comments else around.append(make())
    middle = "".join(around)
    for _ in range(draw.choice([0, 0, 1, 2])):
        middle = element("div", ["wrapper", "container", "row", "page", "layout", "column"], middle, 0.7)
    top = [part("nav", _MENU, links(9))] * chance(0.85) + [part("header", _HEADER, words(3) + links(5) * chance(0.5))] * chance(0.6) + [box(_NOTICE)] * chance(0.3)
    draw.shuffle(top)
    bottom = [part("footer", _FOOTER, f"&copy; {prose(2)}" + links(6) * chance(0.5))] * chance(0.85) + [box(_NOTICE)] * chance(0.15)
    return f"<html><head><title>{words(3)}</title></head><body>{''.join(top)}{middle}{''.join(bottom)}</body></html>"
