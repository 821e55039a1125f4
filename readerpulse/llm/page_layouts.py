"""Labelled example pages that teach the main-text model common page layouts.

The pages are composed by rule and their words are filler: what they teach is
where main text stands in a page. The element with the attribute `data-main`
holds the main text, except for the parts marked `data-other`. On every fourth
page that is `body`: the main text stands directly in the page.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

MAIN, OTHER = "data-main", "data-other"
#: Elements that hold the main text.
CONTAINERS = (
    "<article {m}>{t}</article>", "<main {m}>{t}</main>", "<main><article {m}>{t}</article></main>", "<div class='content' {m}>{t}</div>",
    "<div id='main'><div class='post entry' {m}>{t}</div></div>", "<div class='article body' {m}>{t}</div>", "<section class='story' {m}>{t}</section>",
    "<article {m}><div class='text'>{t}</div></article>", "<div {m}>{t}</div>",
    "<div id='content'><div id='bodyContent' {m}>{t}</div></div>", "<div class='page'><div class='text' {m}>{t}</div></div>",
)
#: Parts of a page beside the main text; s stands for a few words, t for sentences (in main text some words are links), l for a list of links.
BEFORE = (
    "<nav>{l}</nav>", "<nav class='menu'>{l}</nav>", "<header><h1>{s}</h1><p>{s}</p>{l}</header>", "<div class='header top'><h2>{s}</h2>{l}</div>",
    "<div class='ad'>{t}</div>", "<div class='advert banner'>{s}</div>", "<div class='breadcrumb'>{l}</div>", "<div class='cookie notice'><p>{t}</p></div>",
    "<form class='search'><p>{s}</p></form>", "<div class='menu navigation'>{l}</div>", "<div role='alert'>{t}</div>",
)
AFTER = (
    "<footer>{t}</footer>", "<footer><p>{s}</p>{l}</footer>", "<div class='footer'>{t}</div>", "<aside>{l}<p>{t}</p></aside>", "<aside class='sidebar'><h3>{s}</h3><p>{t}</p></aside>",
    "<div class='sidebar widget'><h3>{s}</h3>{l}</div>", "<form class='newsletter subscribe'><p>{t}</p></form>", "<div class='related'><h2>{s}</h2>{l}</div>",
    "<section class='comments' id='comments'><h2>{s}</h2><div class='comment'><p>{t}</p></div><div class='comment'><p>{t}</p><p>{t}</p></div></section>",
    "<div id='comments'><ul><li><p>{t}</p></li><li><p>{t}</p></li></ul></div>", "<div class='ads sponsored promo'>{t}</div>", "<div class='share social'>{l}</div>",
    "<div id='disqus_thread'><p>{t}</p><p>{t}</p></div>", "<div id='respond' class='replies'><div class='reply'><p>{t}</p></div></div>", "<ol class='commentlist'><li class='comment'><p>{t}</p></li></ol>",
    "<div class='discussion responses'><div><p>{t}</p></div><div><p>{t}</p></div></div>",
    "<div class='disclaimer notice'>{t}</div>",
)
#: Parts that also stand inside the main text's element.
WITHIN = ("<div class='ad' {o}>{t}</div>", "<aside {o}><p>{t}</p></aside>", "<div class='share' {o}>{l}</div>", "<form {o}><p>{t}</p></form>", "<div class='comments' {o}><p>{t}</p></div>", "<div class='related' {o}>{l}</div>",
    "<footer {o}>{s}</footer>", "<footer class='meta' {o}><p>{s} <a href='#'>{s}</a></p></footer>", "<div id='disqus_thread' {o}><p>{t}</p><p>{t}</p></div>")
TEXT = ("<p>{t}</p>",) * 12 + ("<p>{s}</p>", "<p>{s}</p>", "<h2>{s}</h2>", "<ul><li>{s}</li><li>{t}</li></ul>", "<blockquote><p>{t}</p></blockquote>", "<table><tr><td>{s}</td><td>{s}</td></tr></table>", "<pre>{t}</pre>", "<figure><figcaption>{s}</figcaption></figure>", "<div>{t}</div>")


def layout(number: int) -> str:
    """The example page of this number, always the same."""
    pick = random.Random(number)

    def words(least: int, most: int) -> str:
        return " ".join("x" * pick.randint(2, 9) for _ in range(pick.randint(least, most)))

    def linked(text: str) -> str:
        """Sentences with up to three links in them."""
        found = text.split()
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(found))
            if "<" not in found[at]:
                found[at] = f"<a href='#'>{found[at]}</a>"
        return " ".join(found)

    def fill(part: str) -> str:
        links = "<ul>" + "".join(f"<li><a href='#'>{words(1, 3)}</a></li>" for _ in range(pick.randint(2, 8))) + "</ul>"
        while "{s}" in part or "{t}" in part:
            part = part.replace("{s}", words(1, 8), 1).replace("{t}", linked(words(6, 90)) if links_inside else words(6, 90), 1)
        return part.replace("{l}", links).replace("{o}", OTHER)

    links_inside = pick.random() < 0.5
    inner = [f"<h1>{words(2, 9)}</h1>"] * pick.randint(0, 1) + [fill(pick.choice(TEXT)) for _ in range(pick.randint(1, 12))]
    links_inside = False
    inner += [fill(pick.choice(WITHIN))] * (pick.random() < 0.3)
    main = pick.choice(CONTAINERS).format(m=MAIN, t="".join(inner))
    before = [fill(part) for part in pick.sample(BEFORE, pick.randint(1, 4))]
    after = [fill(part) for part in pick.sample(AFTER, pick.randint(1, 5))]
    if number % 4 == 3:
        before, after = ([re.sub(r"^<\w+", rf"\g<0> {OTHER}", part) for part in parts] for parts in (before, after))
        main = "".join(inner) + fill("{t}") * (pick.random() < 0.3)
        return f"<html><body {MAIN}>{''.join(before)}{main}{''.join(after)}</body></html>"
    # A few words may stand beside an article that has an element of its own.
    after += [fill("<p>{s}</p>")] * (number % 16 == 0)
    return f"<html><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def labelled_pages(spark: SparkSession, pages: int = 600, first: int = 0) -> DataFrame:
    """Example pages as a table with the column `html`."""
    return spark.createDataFrame([(layout(n),) for n in range(first, first + pages)], "html string")
