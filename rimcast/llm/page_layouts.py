"""Generate labelled pages to train an extractor on common layouts that a single crawl may lack.

The pages contain placeholder text. Articles use a different placeholder word from the rest of the
page, which identifies their blocks. This does not leak the label, as no feature depends on spelling.
"""

from random import Random

from rimcast.llm.html_blocks import extract_leaf_blocks

_ARTICLE_WORD, _OTHER_WORD = "lorem", "ipsat"


def generate_layout_examples(count: int, seed: int = 0) -> list[tuple[str, list[bool]]]:
    """Return ``(html, labels)`` pairs, where each label says whether a leaf block is main text."""
    pages = (_SyntheticPage(Random(f"{seed}-{index}")).page() for index in range(count))
    return [
        (html, [_ARTICLE_WORD in block.text for block in extract_leaf_blocks(html)])
        for html in pages
    ]


class _SyntheticPage:
    """Builder for a random page that uses semantic tags, descriptive class names, or neither."""

    def __init__(self, rng: Random):
        self.random = rng
        self.markup = rng.choice(["tags", "names", "bare"])
        self.in_article = False
        self.paragraphs = rng.choice(
            ["<p>{}</p>"] * 4 + ["<div>{}</div>", "<div><p>{}</div>"]
        )

    def page(self) -> str:
        before = self.some(0.6, self.notice, self.header, self.menu, self.advert)
        after = self.some(
            0.5, self.comments, self.sidebar, self.form, self.advert, self.teasers
        )
        has_main = self.chance(0.4)
        body = self.article(is_marked=not has_main or self.chance(0.6)) + after
        if has_main:
            body = self.landmark("main", self.some(0.3, self.menu, self.sidebar) + body)
        return f"<html><body>{before}{body}{self.footer()}{self.some(0.2, self.notice)}</body>"

    def article(self, is_marked: bool) -> str:
        self.in_article, tag = True, "h1" if self.chance(0.75) else "h2"
        headline = f"<{tag}>{self.text(2, 12, _ARTICLE_WORD, 0.3)}</{tag}>"
        is_headline_outside = tag == "h1" and self.chance(0.15)
        if (
            self.markup != "bare"
            and tag == "h1"
            and not is_headline_outside
            and self.chance(0.3)
        ):
            headline = self.part(
                "header", "header", f"{headline}<p>{self.text(2, 6)}</p>"
            )
        parts = [headline * (not is_headline_outside), self.paragraph(5, 120)]
        for _ in range(self.random.randint(0, 9)):
            parts.append(self.passage())
            if self.markup != "bare":
                parts.append(
                    self.some(0.04, self.advert, self.sidebar, self.form, self.notice)
                )
        parts.append(self.links(8) * self.chance(0.2))
        if self.markup != "bare":
            parts.append(self.some(0.2, self.sharing, self.footer, self.comments))
        self.in_article, inner_html = False, "".join(parts)
        article_html = (
            self.landmark("article", inner_html)
            if is_marked
            else f"<div>{inner_html}</div>"
        )
        return headline * is_headline_outside + article_html

    def passage(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            texts = (self.text(1, max_words, _ARTICLE_WORD, 0.4) for _ in range(3))
            return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

        if self.chance(0.6):
            return self.paragraph(*self.random.choice([(1, 8), (8, 40), (30, 150)]))
        tag = self.random.choice(["h2", "h2", "h3", "blockquote", "pre", "div"])
        element = f"<{tag}>{self.text(1, 9 if tag[0] == 'h' else 60, _ARTICLE_WORD, 0.4)}</{tag}>"
        return self.random.choice(
            [
                element,
                f"<section>{element}{self.paragraph(5, 80)}</section>",
                f"<blockquote>{self.paragraph(5, 40)}</blockquote>",
                f"<ul>{render_items('li', 20)}</ul>",
                f"<table><tr>{render_items('td', 4)}</tr></table>",
            ]
        )

    def paragraph(self, min_words: int, max_words: int) -> str:
        link = (
            f'<a href="/">{self.text(1, 6, _ARTICLE_WORD)}</a> '
            if self.chance(0.25)
            else ""
        )
        return self.paragraphs.format(
            link + self.text(min_words, max_words, _ARTICLE_WORD, 0.85)
        )

    def menu(self) -> str:
        return self.part("nav", "menu", self.links(2))

    def header(self) -> str:
        tag = self.random.choice(["h1", "div", "p"])
        site_name = (
            self.link(3)
            if self.markup == "bare" or self.chance(0.5)
            else self.text(1, 6)
        )
        return self.part("header", "header", f"<{tag}>{site_name}</{tag}>")

    def footer(self) -> str:
        legal = f"{'© ' * self.chance(0.7)}{self.text(3, 20, stop=0.6)}"
        legal = self.random.choice(
            ["{}", "<p>{}</p>", "<table><tr><td>{}</table>"]
        ).format(legal)
        return self.part(
            "footer", "footer", (self.links(2) if self.chance(0.4) else "") + legal
        )

    def sidebar(self) -> str:
        about = f"<p>{self.text(8, 70, stop=0.9)}</p>" if self.chance(0.5) else ""
        return self.part(
            "aside", "sidebar", f"<h3>{self.text(1, 3)}</h3>{about}{self.links(8)}"
        )

    def teasers(self) -> str:
        teasers = (
            f"<h3>{self.link(8)}</h3><p>{self.text(8, 30, stop=0.8)}</p>"
            for _ in range(2)
        )
        return "".join(self.landmark("article", teaser) for teaser in teasers)

    def notice(self) -> str:
        button = f"<button>{self.text(1, 2)}</button>" if self.chance(0.5) else ""
        return self.part(None, "notice", f"<p>{self.text(8, 45, stop=0.9)}</p>{button}")

    def advert(self) -> str:
        text = self.link(10) if self.chance(0.4) else self.text(1, 30, stop=0.7)
        return self.part(None, "ad", f"<p>{text}</p>" if self.chance(0.4) else text)

    def sharing(self) -> str:
        return self.part(None, "share", self.links(2))

    def form(self) -> str:
        return f"<form><p>{self.text(2, 25, stop=0.6)}</p><button>{self.text(1, 2)}</button></form>"

    def comments(self) -> str:
        comment_blocks = (
            f"<div><div>{self.link(2)}</div><p>{self.text(3, 90, stop=0.8)}</p></div>"
            for _ in range(self.random.randint(1, 4))
        )
        return self.part(
            None, "comments", f"<h2>{self.text(1, 2)}</h2>{''.join(comment_blocks)}"
        )

    def landmark(self, name: str, inner_html: str) -> str:
        if self.markup == "tags":
            return f"<{name}>{inner_html}</{name}>"
        return f'<div class="{name * (self.markup == "names")}">{inner_html}</div>'

    def part(self, tag: str | None, class_name: str, inner_html: str) -> str:
        if tag and self.markup == "tags":
            return f"<{tag}>{inner_html}</{tag}>"
        # Elements outside an explicitly marked article often have site-specific class names.
        has_class = self.markup != "bare" and (self.in_article or self.chance(0.7))
        return f'<div class="{class_name * has_class}">{inner_html}</div>'

    def links(self, max_words: int) -> str:
        links = [self.link(max_words) for _ in range(self.random.randint(2, 5))]
        return (
            " | ".join(links)
            if self.chance(0.3)
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.text(1, max_words)}</a>'

    def text(
        self, min_words: int, max_words: int, word: str = _OTHER_WORD, stop: float = 0.1
    ) -> str:
        return " ".join(
            [word] * self.random.randint(min_words, max_words)
        ) + "." * self.chance(stop)

    def some(self, probability: float, *builders) -> str:
        return "".join(build() for build in builders if self.chance(probability))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
