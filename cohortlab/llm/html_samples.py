"""Labelled pages to train the text extractor on.

The pages are made up. Each is put together from one kind of article container
and several kinds of surroundings, whose tags and names are those that common
publishing systems use. Texts are random words, so that the extractor learns
from structure and shape rather than from wording. Blocks of the main text
start with ``MARK``.
"""

from __future__ import annotations

import random

MARK = "✦"

#: Opening and closing tags around a main text.
ARTICLES = (
    ("<article>", "</article>"),
    ("<main><article class='post'>", "</article></main>"),
    ("<main>", "</main>"),
    ("<div class='content'>", "</div>"),
    ("<div id='main-content'><div class='entry-content'>", "</div></div>"),
    ("<div class='article-body'>", "</div>"),
    ("<section class='story text'>", "</section>"),
    ("<div id='content'><article class='article'>", "</article></div>"),
)
#: Surroundings with one slot for each text; all of it is left out.
BEFORE = (
    "<header><h1>{}</h1><p>{}</p></header>",
    "<header class='site-header top'><div class='logo'>{}</div></header>",
    "<nav><ul><li><a href='/'>{}</a></li><li><a href='/a'>{}</a></li><li><a href='/b'>{}</a></li></ul></nav>",
    "<div class='menu navigation'><a href='/'>{}</a> <a href='/a'>{}</a></div>",
    "<div class='breadcrumbs breadcrumb'><a href='/'>{}</a></div>",
    "<div class='cookie-notice consent banner'><p>{}</p><button>{}</button></div>",
    "<div class='ad'>{}</div>",
    "<div class='notice alert' role='alert'>{}</div>",
    "<form class='search'><label>{}</label><select><option>{}</option></select></form>",
)
#: Surroundings that also turn up between the paragraphs of an article.
WITHIN = (
    "<div class='ad'>{}</div>",
    "<div class='advert advertisement sponsored'><p>{}</p></div>",
    "<aside><p>{}</p></aside>",
    "<aside class='related'><h3>{}</h3><ul><li><a href='/r'>{}</a></li></ul></aside>",
    "<div class='share social'><a href='#'>{}</a></div>",
    "<div class='newsletter subscribe promo'><p>{}</p><form><label>{}</label></form></div>",
)
AFTER = (
    "<footer>&copy; {}</footer>",
    "<footer class='site-footer bottom'><p>{}</p><p><a href='/i'>{}</a></p></footer>",
    "<div id='footer' class='copyright'><p>{}</p></div>",
    "<aside class='sidebar widget'><h2>{}</h2><p>{}</p></aside>",
    "<div id='sidebar' class='side'><p>{}</p></div>",
    "<section id='comments' class='comments'><h2>{}</h2><div class='comment'><p>{}</p><p>{}</p></div></section>",
    "<div class='comments discussion responses replies'><ul><li class='comment reply'><p>{}</p></li><li><p>{}</p></li></ul></div>",
    "<section class='comments'><article class='comment'><p>{}</p></article></section>",
    "<form><p>{}</p><textarea>{}</textarea><button>{}</button></form>",
    "<div class='related recommended more'><h3>{}</h3><p><a href='/m'>{}</a></p></div>",
)
#: Shapes of one main block.
PARAGRAPHS = (
    "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}</b><br>", "<p>{}", "<h2>{}</h2>", "<blockquote>{}</blockquote>",
    "<ul><li>{}</li></ul>", "<pre>{}</pre>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>",
)


def labelled_pages(n: int = 240, seed: int = 7) -> list[str]:
    draw = random.Random(seed)

    def text() -> str:
        words = ["".join(draw.choices("aeioulnrst", k=draw.randint(1, 9))) for _ in range(draw.choice((1, 3, 8, 20, 60)))]
        return " ".join(words) + draw.choice((".", ".", "", "!"))

    def fill(parts: list[str], mark: str = "") -> str:
        return "".join(p.format(*(mark + text() for _ in range(p.count("{}")))) for p in parts)

    pages = []
    for _ in range(n):
        start, end = draw.choice(ARTICLES)
        body = [fill(["<h1>{}</h1>"], MARK)] if draw.random() < 0.7 else []
        for _ in range(draw.randint(0, 7)):
            body.append(fill([draw.choice(PARAGRAPHS)], MARK))
            if draw.random() < 0.15:
                body.append(fill([draw.choice(WITHIN)]))
        pages.append(
            f"<html><head><title>{text()}</title></head><body>"
            + fill(draw.sample(BEFORE, draw.randint(0, 4)))
            + start + "".join(body) + end
            + fill(draw.sample(AFTER, draw.randint(0, 4)))
            + "</body></html>"
        )
    return pages
