"""Labelled pages to learn from: common layouts of web pages, written by rule.

A page strings together the parts that sites have around an article.  As the rule that
writes a block knows which part it belongs to, every block comes with its label.  The
words are invented: what a text says plays no role, only where it stands and how it looks.
"""

from __future__ import annotations

import numpy as np

#: Tags, ids and class names by which sites mark each part of a page.
ARTICLE = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post">', '<div class="entry-content">', '<div class="article-body">', '<div class="story">', '<section class="text">', '<div role="main">', '<div itemprop="articleBody">', '<div id="content">', "<div>", ""]
MENU = ["<nav>", '<div class="nav">', '<div id="menu">', '<ul class="navbar">', '<div class="breadcrumbs">', '<div role="navigation">', '<div class="pagination">', '<div class="toc">', '<div class="tags">']
HEADER = ["<header>", '<div id="header">', '<div class="masthead">', '<div class="topbar">', '<div class="logo">', '<div role="banner">']
FOOTER = ["<footer>", '<div id="footer">', '<div class="copyright">', '<div role="contentinfo">', '<div class="legal">', '<div class="colophon">']
SIDEBAR = ["<aside>", '<div class="sidebar">', '<div id="right-sidebar">', '<div class="widget">', '<div class="related">', '<div role="complementary">', '<div class="recommended">', '<div class="popular">', '<div class="trending">']
NOTICE = ['<div class="cookie-notice">', '<div id="consent">', '<div class="banner">', '<div class="popup">', '<div class="modal">', '<div class="alert">', '<div role="dialog">', '<div style="display:none">', "<div hidden>", '<div class="gdpr">', '<div class="notice">', '<div class="overlay">', '<div class="paywall">', '<dialog>']
ADVERT = ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">', '<div class="promo">', '<div id="banner-ad">', '<aside class="ad">', '<div class="sponsor">', '<section class="promotion">']
FORM = ["<form>", '<form class="search">', '<div class="newsletter">', '<div class="subscribe">', '<div class="login">', '<form id="signup">', '<div class="share">', '<div class="social">', '<fieldset>']
COMMENTS = ['<div class="comments">', '<section id="comments">', '<div class="comment">', '<ol class="commentlist">', '<div id="disqus_thread">', '<article class="comment">', '<div class="replies">', '<div class="reviews">', '<section class="discussion">', '<div class="responses">']
#: Containers that may hold any part.
AROUND = ["", "<div>", '<div class="container">', '<div id="page">', '<div class="wrapper">', "<main>", "<section>", '<div class="row">', '<div class="content">', "<table><tr><td>"]
#: Invented words: syllables of one to three letters, put together.
WORDS = [a + b + c for a in ("al", "en", "ro", "s", "ti") for b in ("", "an", "os", "te") for c in ("er", "ing", "le", "o")]


class _Page:
    def __init__(self, rng: np.random.Generator):
        self.rng, self.parts, self.labels = rng, [], []

    def some(self, options: list[str]) -> str:
        return options[self.rng.integers(len(options))]

    def words(self, most: int) -> str:
        n = int(most ** self.rng.random()) + (self.rng.random() < 0.5)
        return " ".join(WORDS[i] for i in self.rng.integers(len(WORDS), size=n)).capitalize() + self.some([".", ".", ".", "", "!", "?", ":"])

    def block(self, tag: str, text: str, label: bool) -> None:
        self.parts.append(f"<{tag}>{text}</{tag}>")
        self.labels.append(label)

    def part(self, options: list[str], write, *arguments) -> None:
        """Whatever ``write`` adds, inside one of the containers ``options``."""
        start = self.some(options)
        self.parts.append(start)
        write(*arguments)
        self.parts += [f"</{t.split()[0].rstrip('>')}>" for t in reversed(start.split("<")[1:])]

    def links(self) -> None:
        for _ in range(self.rng.integers(1, 7)):
            self.block(self.some(["li", "li", "p", "div"]), f'<a href="/">{self.words(8)}</a>', False)

    def line(self) -> None:
        """Text that stands in the part itself."""
        self.parts.append(self.words(20))
        self.labels.append(False)

    def prose(self, title: str = "h3") -> None:
        if self.rng.random() < 0.4:
            self.block(title, self.words(5), False)
        for _ in range(self.rng.integers(1, 4)):
            self.block(self.some(["p", "p", "div", "h3", "li"]), self.words(60), False)

    def beside(self) -> None:
        """One part that does not belong to the article."""
        kind = self.rng.integers(8)
        options = [MENU, HEADER, FOOTER, SIDEBAR, NOTICE, ADVERT, FORM, COMMENTS][kind]
        linked = self.rng.random() < (0.9, 0.5, 0.4, 0.6, 0.1, 0.2, 0.3, 0.1)[kind]
        told = [self.prose, "h1" if options is HEADER else self.some(["h2", "h3", "h4"])]
        self.part(options, *([self.links] if linked else self.some([told, told, [self.line]])))

    def article(self) -> None:
        if self.rng.random() < 0.8:
            self.part(["", "", "", "", "<header>"], self.block, "h1", self.words(12), True)
        for _ in range(self.rng.integers(1, 12)):
            if self.rng.random() < 0.1:
                self.part(self.some([SIDEBAR, ADVERT, ADVERT, FORM, NOTICE]), self.some([self.links, self.prose, self.line]))
            text = self.words(150)
            if self.rng.random() < 0.15:
                text += f' <a href="/">{self.words(6)}</a>'
            self.block(self.some(["p"] * 8 + ["h2", "h3", "li", "blockquote", "pre", "td", "figcaption"]), text, True)

    def whole(self) -> None:
        for _ in range(self.rng.integers(0, 5)):
            self.beside()
        # Most sites use the tags made for it.
        self.part(["<article>"] if self.rng.random() < 0.4 else ARTICLE, self.article)
        for _ in range(self.rng.integers(0, 5)):
            self.beside()


def labelled_pages(n: int, seed: int = 1) -> list[tuple[str, list[bool]]]:
    """``n`` pages with a label per leaf block: whether it belongs to the article."""
    pages = []
    for i in range(n):
        page = _Page(np.random.default_rng([seed, i]))
        page.part(AROUND, page.whole if i % 20 else page.article)
        pages.append((f"<html><head><title>x</title></head><body>{''.join(page.parts)}</body></html>", page.labels))
    return pages
