"""A small labelled dataset of synthetic pages for training the default block classifier.

Pages are built from common site components in three markup styles: semantic tags, `div`s with class names and
bare `div`s. The classifier uses word counts rather than the words themselves, so the text is numbered placeholders.
"""

from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_MARKUP_STYLES = ("semantic", "named", "bare")


class _SyntheticPage:
    def __init__(self, seed: int):
        self._draw = Random(seed)
        self._style = _MARKUP_STYLES[seed % len(_MARKUP_STYLES)]
        self._numbers = count()
        self.main_text: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate placeholder text with a log-uniformly distributed word count."""
        length = round(min_words * (max_words / min_words) ** self._draw.random())
        return " ".join(f"w{next(self._numbers)}" for _ in range(length))

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._draw.random() < probability else ""

    def _box(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == "bare":
            return f"<div>{inner_html}</div>"
        if self._style == "semantic" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _furniture(self, tag: str, class_name: str, inner_html: str) -> str:
        """Wrap boilerplate, sometimes in a bare `div`, since even well-structured sites leave some of it unmarked."""
        return (
            f"<div>{inner_html}</div>"
            if self._draw.random() < 0.3
            else self._box(tag, class_name, inner_html)
        )

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._draw.randint(3, 6))
        ]
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _kept(
        self, tag: str, min_words: int, max_words: int, link_chance: float = 0.0
    ) -> str:
        link_text = self._maybe(link_chance, self._words(1, 6))
        text = self._maybe(
            1 if link_chance < 1 else 0, self._words(min_words, max_words)
        )
        self.main_text.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _article(self) -> str:
        has_markup_hints, outer_headline, parts = self._style != "bare", "", []
        if self._draw.random() < 0.85:
            headline = self._kept("h1", 1, 16)
            placement = self._draw.random()
            if placement < 0.2:
                outer_headline = headline
            else:
                parts.append(
                    self._box("header", "header", headline)
                    if placement < 0.45
                    else headline
                )
        for _ in range(
            self._draw.choice((1, 2, 4, 8, 12) if has_markup_hints else (3, 5, 8, 12))
        ):
            parts.append(
                self._kept("p", 1 if has_markup_hints else 4, 250, link_chance=0.25)
            )
            variant = self._draw.randrange(20)
            if variant < 4:
                parts.append(
                    self._kept(("h2", "h3", "p", "blockquote")[variant], 1, 10)
                )
            elif variant == 4:
                parts.append(
                    f"<ul>{''.join(self._kept('li', 1, 12, link_chance=0.2) for _ in range(3))}</ul>"
                )
            elif variant == 5:
                parts.append(self._furniture("aside", "related", self._links(9)))
            elif variant == 6 and has_markup_hints:
                parts += [self._kept("p", 1, 6, link_chance=1), self._kept("p", 1, 250)]
            elif variant < 9 and has_markup_hints:
                inline_boilerplate = self._draw.choice(
                    ("{}", "{}", '<a href="/">{}</a>')
                ).format(self._words(1, 120))
                parts.append(
                    self._box(
                        "div",
                        self._draw.choice(("ad", "share", "comments")),
                        inline_boilerplate,
                    )
                )
        if has_markup_hints and self._draw.random() < 0.4:
            split_index = self._draw.randrange(len(parts))
            parts = [
                f"<div>{''.join(section)}</div>"
                for section in (parts[:split_index], parts[split_index:])
            ]
        body = self._box(
            *self._draw.choice([("article", "post")] * 3 + [("main", "content")]),
            "".join(parts),
        )
        return f"<div>{outer_headline}{body}</div>"

    def _comments(self) -> str:
        has_markup_hints = self._draw.random() < 0.7
        comments = [
            f"<p>{self._words(1, 4)}<p>{self._words(4, 70)}"
            for _ in range(self._draw.randint(1, 4))
        ]
        tag = "article" if has_markup_hints and self._style == "semantic" else "div"
        inner_html = f"<h3>{self._words(1, 3)}</h3>" + "".join(
            f"<{tag}>{comment}</{tag}>" for comment in comments
        )
        return (
            self._box("div", "comments", inner_html)
            if has_markup_hints
            else f"<div>{inner_html}</div>"
        )

    def _sidebar(self) -> str:
        if self._draw.random() < 0.6:
            return self._furniture(
                "aside", "sidebar", f"<p>{self._words(1, 50)}{self._links(9)}"
            )
        teasers = [
            f'<h3><a href="/">{self._words(3, 9)}</a></h3><p>{self._words(5, 40)}'
            for _ in range(2)
        ]
        return self._box(
            "aside",
            "sidebar",
            "".join(self._box("article", "post", teaser) for teaser in teasers),
        )

    def html(self) -> str:
        """Build the page's HTML, populating `main_text` as a side effect."""
        site_name_templates = [
            '<h1><a href="/">{}</a></h1>',
            "<p>{}</p>",
            "{}" if self._style == "bare" else "<h1>{}</h1>",
        ]
        inline_link = f'<a href="/">{self._words(3, 12)}</a>'
        menu = self._furniture(
            "nav", "menu", self._draw.choice([self._links(2), inline_link])
        )
        header = self._box(
            "header",
            "masthead",
            self._draw.choice(site_name_templates).format(self._words(1, 4)) + menu,
        )
        notice = self._maybe(
            0.5, self._furniture("dialog", "cookie-notice", f"<p>{self._words(8, 50)}")
        )
        advert = self._maybe(0.5, self._furniture("div", "advert", self._words(2, 30)))
        sidebar = self._maybe(0.6, self._sidebar())
        form = self._maybe(
            0.4, f"<form><label>{self._words(2, 20)}</label><input></form>"
        )
        footer = self._furniture(
            "footer", "footer", self._maybe(0.5, self._links(2)) + self._words(3, 40)
        )
        if self._style != "bare" and self._draw.random() < 0.1:
            return (
                header
                + self._box("aside", "sidebar", self._words(1, 50))
                + self._box("footer", "footer", inline_link)
            )
        content = self._article() + self._maybe(0.5, self._comments()) + form
        if self._draw.random() < 0.5:
            content = self._box("main", "main", content)
        columns = "".join(self._draw.sample([content, sidebar, advert], 3))
        return f"<html><body>{notice}{self._draw.choice((header, menu))}{columns}{footer}</body></html>"


def generate_example_pages(spark: SparkSession, seeds: range = range(600)) -> DataFrame:
    """Return one `(html, text)` row per seed, holding a synthetic page and its main text."""
    pages = [_SyntheticPage(seed) for seed in seeds]
    return spark.createDataFrame(
        pa.table(
            {
                "html": [page.html() for page in pages],
                "text": ["\n".join(page.main_text) for page in pages],
            }
        )
    )
