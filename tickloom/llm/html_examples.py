"""Generate a small synthetic training set of HTML pages, for users without labelled data.

Pages combine common layouts with placeholder text. The classifier ignores the words themselves, so
only structural features matter: lengths, links, neighbouring blocks and markup.
"""

from itertools import count
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Each section's start tag by markup style: semantic tags, class names, or unmarked.
_MARKUP = {
    "article": ("article", 'div class="post"', "div"),
    "menu": ("nav", 'div id="menu"', "div"),
    "masthead": ("header", 'div class="masthead"', "div"),
    "notice": ('div role="dialog"', 'div class="cookie-notice"', "div"),
    "advert": ("aside", 'div class="ad"', "div"),
    "sidebar": ("aside", 'div class="sidebar"', "div"),
    "comments": ('section id="comments"', 'div class="comments"', "div"),
    "footer": ("footer", 'div id="footer"', "div"),
}
# The fourth style is a flat sequence of blocks, with no wrapper elements around sections.
_SEMANTIC, _UNMARKED, _FLAT = 0, 2, 3


def generate_example_pages(
    spark: SparkSession, n_pages: int = 400, seed: int = 0
) -> DataFrame:
    """Generate rows of `html` and `main_text`, the article's blocks joined by blank lines."""
    rng = Random(seed)
    pages, texts = zip(*(_PageGenerator(rng, i % 4).page() for i in range(n_pages)))
    return spark.createDataFrame(pa.table({"html": pages, "main_text": texts}))


class _PageGenerator:
    def __init__(self, rng: Random, style: int) -> None:
        self.rng = rng
        self.style = style
        self.serial = count()
        self.main = []

    def page(self) -> tuple[str, str]:
        body = self._flat_body() if self.style == _FLAT else self._nested_body()
        return f"<html><body>{body}</body></html>", "\n\n".join(self.main)

    def _flat_body(self) -> str:
        def generate_boilerplate() -> str:
            builders = (lambda: f"<p>{self._filler(1, 10)}</p>", lambda: self._links(4))
            return "".join(
                make() for make in self.rng.choices(builders, k=self.rng.randint(2, 6))
            )

        article = [self._kept("h1", 1, 14)]
        for _ in range(self.rng.randint(1, 8)):
            article += [self._kept("h2", 1, 8)] if self.rng.random() < 0.2 else []
            article.append(
                self._kept("p", 12, 120, linked=self.rng.choice((0, 0, 0.2)))
            )
        return generate_boilerplate() + "".join(article) + generate_boilerplate()

    def _nested_body(self) -> str:
        top_sections = {
            "notice": f"<p>{self._filler(8, 25)} {self._link(2)}</p>",
            "masthead": f"<h1>{self._link(3)}</h1><p>{self._filler(2, 8)}</p>",
            "menu": self._links(2),
            "advert": self._filler(2, 20),
        }
        bottom_sections = {
            "comments": "".join(
                f"<div><p>{self._link(2)}</p><p>{self._filler(3, 45)}</p></div>"
                for _ in range(3)
            ),
            "sidebar": f"<h3>{self._filler(1, 3)}</h3>{self._links(16)}{self._filler(5, 30)}",
            "footer": f"<p>{self._filler(3, 20)}</p>{self._links(2)}",
        }
        content = self._article() + self._some(bottom_sections)
        wrap_in_main = self.style == _SEMANTIC and self.rng.random() < 0.5
        return self._some(top_sections) + (
            f"<main>{content}</main>" if wrap_in_main else content
        )

    def _article(self) -> str:
        is_marked = self.style != _UNMARKED
        max_words = self.rng.choice((4, 20, 90, 150)) if is_marked else 120
        parts = [self._kept("h1", 1, 14)]
        for _ in range(self.rng.randint(1 if is_marked else 3, 10)):
            parts.append(
                self._kept(
                    "p", 1, max_words, linked=self.rng.choice((0, 0, 0, 0.1, 0.3))
                )
            )
            match self.rng.randrange(12):
                case 0 | 1:
                    parts.append(self._kept("h2", 1, 8))
                case 2:
                    parts.append(
                        f"<ul>{''.join(self._kept('li', 1, 12) for _ in range(3))}</ul>"
                    )
                case 3:
                    parts.append(self._kept("p", 1, 4))
                case 4 if is_marked:
                    section_name = self.rng.choice(
                        ("advert", "notice", "comments", "footer")
                    )
                    parts.append(
                        self._part(section_name, self._filler(1, 150), self.style)
                    )
                case 5 if is_marked:
                    parts += [
                        self._kept("p", 1, 12, linked=1),
                        self._kept("p", 1, max_words),
                    ]
                case 6 if is_marked:
                    parts.append(f"<section>{self._kept('p', 1, max_words)}</section>")
                case 7 if is_marked:
                    parts.append(f'<p class="promo">{self._filler(1, max_words)}</p>')
        if self.rng.random() < 0.25:
            parts.append(self._links(14))
        return self._part("article", "".join(parts), self.style)

    def _some(self, sections: dict[str, str]) -> str:
        """Render a shuffled random subset of sections. Some may be unmarked in any page style."""
        names = self.rng.sample(list(sections), self.rng.randint(0, len(sections)))
        return "".join(self._around(name, sections[name]) for name in names)

    def _around(self, name: str, inner_html: str) -> str:
        if self.style == _UNMARKED or self.rng.random() < 0.25:
            return self._part(name, inner_html, _UNMARKED)
        long_paragraph = (
            f"<p>{self._filler(40, 200)}</p>" if self.rng.random() < 0.3 else ""
        )
        return self._part(name, inner_html + long_paragraph, self.style)

    def _part(self, name: str, inner_html: str, style: int) -> str:
        start_tag = _MARKUP[name][style]
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _kept(self, tag: str, min_words: int, max_words: int, linked: float = 0) -> str:
        self.main.append(self._filler(min_words, max_words))
        words = self.main[-1].split()
        n_linked = int(len(words) * linked)
        return f'<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'

    def _links(self, max_words: int) -> str:
        items = (
            f"<li>{self._link(max_words)}</li>" for _ in range(self.rng.randint(3, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._filler(1, max_words)}</a>'

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self.serial)}"] * self.rng.randint(min_words, max_words)
        )
