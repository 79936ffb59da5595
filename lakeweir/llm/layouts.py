"""Synthetic labelled training pages: common web layouts filled with placeholder text.

They bootstrap the content model when no labelled data is available, and reduce overfitting when the labelled pages
all come from a few sites.
"""

import random

from lakeweir.llm.dom import ARTICLE_KEYWORDS, BOILERPLATE_KEYWORDS

PLACEHOLDER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()

# Markup styles: semantic HTML5 tags, descriptive class names, semantic tags on all but the article, or no hints.
SEMANTIC, NAMED, FRAMED, BARE = STYLES = ("semantic", "named", "framed", "bare")


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate `count` pairs of page HTML and expected main text."""
    rng = random.Random(seed)
    return [
        _SyntheticPage(rng, STYLES[index % len(STYLES)]).build()
        for index in range(count)
    ]


class _SyntheticPage:
    def __init__(self, rng: random.Random, style: str):
        self._chance = rng
        self._style = style
        self._main_text = []
        self._paragraph = rng.choice(["p", "p", "p", "div"])
        self._headline = rng.choice(["h1", "h1", "h1", "h2"])

    def build(self) -> tuple[str, str]:
        if self._style == BARE and self._chance.random() < 0.25:
            fragment = self._content("span", 200) + "".join(
                self._block() for _ in range(self._chance.randrange(3))
            )
            return fragment, "\n".join(self._main_text)
        logo = self._chance.choice(
            ["<h1>{}</h1>", "<h1><a href='/'>{}</a></h1>", "<p>{}</p>"]
        ).format(self._words(3))
        top = self._some(
            self._part("header", logo + self._menu()), self._menu(), self._notice()
        )
        middle = (
            self._some(self._sidebar())
            + self._article()
            + self._some(self._comments(), self._sidebar())
        )
        if self._chance.random() < 0.5:
            middle = self._element("main", ARTICLE_KEYWORDS, middle)
        bottom = self._some(
            self._form(),
            self._notice(),
            self._part("footer", self._words(25) + self._menu()),
        )
        wrapper = self._chance.choice(
            [
                "{}",
                "{}",
                "<div id='page'>{}</div>",
                "<div class='with-sidebar'>{}</div>",
            ]
        )
        return (
            f"<html><body>{wrapper.format(top + middle + bottom)}</body></html>",
            "\n".join(self._main_text),
        )

    def _article(self) -> str:
        headline = self._content(self._headline, 10)
        sections = []
        for _ in range(self._chance.choice([1, 1, 1, 2, 3])):
            blocks = "".join(
                self._block() for _ in range(self._chance.choice([0, 1, 3, 6, 12]))
            )
            sections.append(blocks + self._content(self._paragraph, 120))
        wrapper = self._chance.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        boilerplate = (
            self._some(self._menu(), self._comments(), self._form())
            if self._style != BARE
            else ""
        )
        body = "".join(map(wrapper.format, sections)) + boilerplate
        if self._style == FRAMED:
            return self._chance.choice(
                [
                    headline + body,
                    f"<table><tr><td>{self._links()}<td>{headline}{body}</table>",
                ]
            )
        if self._chance.random() < 0.1:
            return headline + self._element("article", ARTICLE_KEYWORDS, body)
        if self._headline == "h1" and self._chance.random() < 0.3:
            headline = self._element("header", ["header"], headline)
        return (
            self._stray()
            + self._element("article", ARTICLE_KEYWORDS, headline + body)
            + self._stray()
        )

    def _block(self) -> str:
        match self._chance.randrange(14):
            case 0:
                return self._content(self._chance.choice(["h2", "h3"]), 8)
            case 1:
                return (
                    "<ul>"
                    + "".join(self._content("li", 15) for _ in range(3))
                    + "</ul>"
                )
            case 2:
                return (
                    "<table><tr>"
                    + self._content("th", 2)
                    + self._content("td", 5)
                    + "</tr></table>"
                )
            case 3:
                return "<blockquote>" + self._content("p", 40) + "</blockquote>"
            case 4:
                return self._content(
                    self._chance.choice(["pre", "div", "blockquote", "figcaption"]), 40
                )
            case 5:
                return self._content("p", 20, "<a href='/'>{}</a>")
            case 6 if self._style != BARE:
                return self._notice()
            case _:
                return self._content(
                    self._paragraph, self._chance.choice([2, 30, 100, 300])
                )

    def _content(self, tag: str, max_words: int, template: str = "{}") -> str:
        self._main_text.append(self._words(max_words))
        return f"<{tag}>{template.format(self._main_text[-1])}</{tag}>"

    def _menu(self) -> str:
        return self._part("nav", self._links())

    def _links(self) -> str:
        links = [
            f"<a href='/'>{self._words(4)}</a>"
            for _ in range(self._chance.randint(2, 7))
        ]
        list_html = "<ul><li>" + "<li>".join(links) + "</ul>"
        return self._chance.choice([list_html, " | ".join(links)])

    def _sidebar(self) -> str:
        teaser = self._element("article", ARTICLE_KEYWORDS, f"<p>{self._words(40)}</p>")
        title = f"<h3>{self._words(3)}</h3>"
        return self._part(
            "aside",
            title + self._some(f"<p>{self._words(60)}</p>", teaser, self._menu()),
        )

    def _notice(self) -> str:
        return self._part(
            None, self._chance.choice(["{}", "<p>{}</p>"]).format(self._words(30))
        )

    def _stray(self) -> str:
        """Randomly generate unmarked boilerplate. Skipped for BARE, where it is indistinguishable from the article."""
        text = self._chance.choice(["<div>{}</div>", "<div><p>{}</p></div>"]).format(
            self._words(100)
        )
        return "" if self._style == BARE else self._some(text)

    def _form(self) -> str:
        return f"<form><p>{self._words(15)}</p><label>{self._words(3)}</label><input></form>"

    def _comments(self) -> str:
        max_words = 30 if self._style == BARE else 200
        template = self._chance.choice(
            ["<p>{}</p>", "<div><p>{}</p></div>", self._part(None, "<p>{}</p>")]
        )
        comments = "".join(
            template.format(self._words(max_words))
            for _ in range(self._chance.randint(1, 6))
        )
        return self._part(None, f"<h2>{self._words(2)}</h2>{comments}")

    def _part(self, tag: str | None, inner_html: str) -> str:
        return self._element(tag, BOILERPLATE_KEYWORDS, inner_html)

    def _element(
        self, semantic_tag: str | None, class_keywords, inner_html: str
    ) -> str:
        if self._style in (SEMANTIC, FRAMED) and semantic_tag:
            return f"<{semantic_tag}>{inner_html}</{semantic_tag}>"
        class_name = (
            "" if self._style == BARE else self._chance.choice(sorted(class_keywords))
        )
        tag = self._chance.choice(["div", "div", "section"])
        return f"<{tag} class='{class_name}'>{inner_html}</{tag}>"

    def _some(self, *parts: str) -> str:
        return "".join(part for part in parts if self._chance.random() < 0.5)

    def _words(self, max_words: int) -> str:
        return " ".join(
            self._chance.choices(
                PLACEHOLDER_WORDS, k=self._chance.randint(1, max_words)
            )
        )
