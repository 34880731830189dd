"""Generate synthetic labelled pages to bootstrap the extraction model.

Filler text is inserted into randomly combined page layouts, so the main text is known by
construction. The layouts range from fully semantic markup to containers with no descriptive class
names, which makes the model learn from structure as well as from markup.
"""

from __future__ import annotations

import random

_FILLER = "".join(
    "".join(random.Random(i).choices("aeiolnrst", k=2 + i % 7)) + " "
    for i in range(4000)
)


def labelled_layouts(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic pages as (html, main text) pairs."""
    return [_LayoutGenerator(random.Random(f"{seed} {i}")).page() for i in range(count)]


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._chance, self._content = rng, []
        # Probabilities that a component of this page gets a semantic tag or a descriptive class name.
        self._tags, self._names = rng.choice(
            [(1, 1), (0.6, 0.8), (0, 1), (0, 0.6), (0, 0), (0, 0)]
        )
        self._has_classes = rng.random() < 0.7

    def page(self) -> tuple[str, str]:
        top = self._some(
            self._masthead, self._menu, self._notice, self._advert, self._trail
        )
        middle = self._article() + self._some(
            self._related, self._comments, self._form, self._advert
        )
        middle += self._some(self._teasers, share=0.2)
        if self._maybe(0.5):
            middle = self._box(middle, "main", "content")
        left, right = (
            self._sidebar() if self._maybe(share) else "" for share in (0.3, 0.5)
        )
        if not self._tags and self._maybe(0.15):
            footer_row = f"<tr><td>© {self._prose(3, 40)}" * self._maybe(0.5)
            middle = f"<table><tr><td>{left}<td>{middle}<td>{right}{footer_row}</table>"
        else:
            middle = left + middle + right
            middle = self._box(middle) if self._maybe(0.4) else middle
        body = (
            top
            + middle
            + self._some(self._footer, share=0.9)
            + self._some(self._notice, share=0.2)
        )
        if self._maybe(0.4):
            body = self._box(body)
        return f"<html><body>{body}</body></html>", "\n".join(self._content)

    def _maybe(self, share: float) -> bool:
        return self._chance.random() < share

    def _some(self, *builders, share: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self._maybe(share))

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        start = self._chance.randrange(len(_FILLER) - 6 * max_words)
        return _FILLER[
            start : start
            + int(6 * min_words * (max_words / min_words) ** self._chance.random())
        ].strip()

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._maybe(0.85)

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _box(
        self, inner: str, tag: str = "", name: str = "", is_marked: bool = False
    ) -> str:
        if tag and self._maybe(self._tags):
            return f"<{tag}>{inner}</{tag}>"
        if not (name and (is_marked or self._maybe(self._names))):
            name = "".join(self._chance.choices("kqxz", k=5)) * self._has_classes
        return f'<div class="{name}">{inner}</div>' if name else f"<div>{inner}</div>"

    def _links(self, max_words: int = 3) -> str:
        if self._maybe(0.6):
            return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}', 3, 8)}</ul>"
        return self._several(
            lambda: self._link(max_words) + "| " * self._has_classes, 2, 7
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>" * self._maybe(0.6)

    def _blurb(self, max_words: int = 50) -> str:
        return (
            f"<p>{self._prose(5, max_words)}</p>"
            if self._maybe(0.7)
            else self._prose(5, max_words)
        )

    def _menu(self) -> str:
        return self._box(self._links(), "nav", "menu")

    def _trail(self) -> str:
        return self._box(
            self._link() + self._link() + self._words(1, 2), name="breadcrumbs"
        )

    def _masthead(self) -> str:
        site_name = self._chance.choice([self._link(), self._link(), self._words(1, 3)])
        tag = self._chance.choice(["h1", "div", "div", "h2"])
        tagline = f"<p>{self._words(3, 12)}</p>" * self._maybe(0.4)
        return self._box(
            f"<{tag}>{site_name}</{tag}>{tagline}{self._some(self._menu)}",
            "header",
            "header",
        )

    def _notice(self) -> str:
        action = self._chance.choice(["<button>OK</button>", self._link(), ""])
        return self._box(self._blurb() + action, name="notice")

    def _advert(self, is_marked: bool = False) -> str:
        inner = self._link(12) if self._maybe(0.3) else self._blurb(40)
        return self._box(inner, name="ad", is_marked=is_marked)

    def _related(self) -> str:
        return self._box(self._heading() + self._links(10), "aside", "related")

    def _teasers(self) -> str:
        template = self._box(
            "<h3>{}</h3><p>{}</p>", "article", self._chance.choice(["post", ""])
        )
        cards = self._several(
            lambda: template.format(self._link(10), self._prose(8, 60)), 2, 5
        )
        return self._box(self._heading() + cards)

    def _form(self) -> str:
        return self._box(
            self._heading() + self._blurb(25) + "<input>", "form", "newsletter"
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            inner = self._heading() + (
                self._links(8) if self._maybe(0.6) else self._blurb(80)
            )
            return self._box(inner) if self._maybe(0.5) else inner

        return self._box(self._several(build_widget, 1, 3), "aside", "sidebar")

    def _footer(self) -> str:
        copyright_notice = f"<p>{'© ' * self._maybe(0.7)}{self._prose(3, 40)}</p>"
        return self._box(self._some(self._links) + copyright_notice, "footer", "footer")

    def _comments(self, is_marked: bool = False) -> str:
        author = self._chance.choice(
            ['<a href="/">{}</a>', "<b>{}</b>", "<div>{}</div>", ""]
        )
        inner = author + self._chance.choice(
            ["<p>{text}</p>", "<p>{text}</p>", " {text}"]
        )
        inner += self._link(1) * self._maybe(0.4)
        is_list = self._maybe(0.25)
        template = (
            f"<li>{inner}</li>"
            if is_list
            else self._box(inner, "article" * self._maybe(0.5))
        )

        def build_comment() -> str:
            return template.format(self._words(1, 4), text=self._prose(4, 120))

        thread = self._several(build_comment, 1, 7)
        thread = self._heading() + (f"<ol>{thread}</ol>" if is_list else thread)
        name = "comments" * (is_marked or self._maybe(0.8))
        return self._box(
            thread + self._some(self._form, share=0.3), name=name, is_marked=is_marked
        )

    def _kept(self, text: str, template: str = "<p>{}</p>") -> str:
        self._content.append(text)
        if self._maybe(0.15):
            link_end = int(
                len(text) * self._chance.choice([0.1, 0.1, 0.2, 0.3, 0.5, 1])
            )
            text = f'<a href="/">{text[:link_end]}</a>{text[link_end:]}'
        return template.format(text)

    def _article(self) -> str:
        template = self._chance.choices(
            ["<p>{}</p>", self._box("{}"), "{}<br><br>"], [7, 2, 1]
        )[0]
        max_words = self._chance.choice([15, 80, 200, 400])

        def build_items(item_template: str) -> str:
            return self._several(
                lambda: self._kept(self._prose(1, 20), item_template), 2, 4
            )

        def build_row() -> str:
            return f"<tr>{build_items('<td>{}')}"

        builder_weights = {
            lambda: self._kept(self._prose(4, max_words), template): 30,
            lambda: self._kept(
                "© " * self._maybe(0.1) + self._prose(1, 8), template
            ): 4,
            lambda: self._kept(self._words(1, 8), "<h2>{}</h2>"): 3,
            lambda: self._kept(self._prose(4, 60), "<blockquote>{}</blockquote>"): 1.5,
            lambda: self._kept(
                self._prose(3, 20), "<figure><figcaption>{}</figure>"
            ): 1,
            lambda: f"<ul>{build_items('<li>{}')}</ul>": 1.5,
            lambda: f"<table>{self._several(build_row, 1, 3)}</table>": 0.7,
            lambda: self._advert(is_marked=True): 1.5,
            self._related: 0.7,
            self._form: 0.3,
        }

        def build_passage() -> str:
            builders = self._chance.choices(
                list(builder_weights),
                builder_weights.values(),
                k=self._chance.randint(0, 9),
            )
            return self._kept(self._prose(4, max_words), template) + "".join(
                builder() for builder in builders
            )

        title_templates = ["<h1>{}</h1>", "<h2>{}</h2>", self._box("{}"), ""]
        title_template = self._chance.choices(title_templates, [7, 1, 1, 1])[0]
        title = (
            self._kept(self._words(2, 12) + "." * self._maybe(0.2), title_template)
            if title_template
            else ""
        )
        if self._maybe(0.15):
            section_template = self._box(
                "{}", "section", self._chance.choice(["story", ""])
            )
            body = self._several(lambda: section_template.format(build_passage()), 2, 3)
        else:
            body = (
                self._box(build_passage(), name="entry")
                if self._maybe(0.3)
                else build_passage()
            )
        if self._names and self._maybe(0.15):
            body += self._comments(is_marked=True)
        if self._maybe(0.08):
            return self._box(title + self._box(body, "article", "post"))
        title = self._box(title, "header", "header") if self._maybe(0.15) else title
        return self._box(title + body, "article", "post")
