"""Synthetic labelled pages in common web layouts, used to bootstrap the extraction model without manual labels.

The text is random filler. The model learns page structure, with semantic tags, descriptive class names or neither.
"""

import random
import string
from functools import partial

from nightcast.llm.text.page_features import CONTENT_WORDS, NOTICE_PHRASES

# Per markup style, the probabilities that an element gets a semantic tag and a descriptive class name.
_MARKUP_STYLE_PROBABILITIES = [(1, 0.3), (1, 1), (0.5, 0.5), (0, 1), (0, 0), (0, 0)]
_INLINE_AD_TEMPLATES = [
    "<div class=ad>{}</div>",
    "<p class=ad>{}</p>",
    "<span class=ad>{}</span><br>",
    "<aside><p>{}</aside>",
    "<div><a href=/>{}</a></div>",
]
# Each template takes the author and the comment text.
_COMMENT_TEMPLATES = [
    "<div>{}</div><p>{}</p>",
    "<b>{}</b><p>{}</p>",
    "<a href=/>{}</a><div>{}</div>",
    "<p><b>{}</b> {}</p>",
]


def layout_example(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _LayoutGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.main_blocks: list[str] = []
        self.semantic_share, self.named_share = self.random.choice(
            _MARKUP_STYLE_PROBABILITIES
        )
        self.classless = self.chance(0.3)

    def page(self) -> str:
        header = self.some(
            (self.notice, 0.3),
            (self.site_header, 0.7),
            (self.menu, 0.7),
            (self.advert, 0.4),
        )
        main_column = self.some((self.menu, 0.2), (self.advert, 0.1)) + self.article()
        any_style_comments = partial(self.comments, signed=False)
        main_column += self.some(
            (self.advert, 0.2),
            (self.teasers, 0.3),
            (any_style_comments, 0.5),
            (self.form, 0.2),
        )
        if self.chance(0.5):
            main_column = self.box("main", "main", main_column)
        columns = [main_column, self.some((self.sidebar, 0.5))]
        self.random.shuffle(columns)
        content = "".join(columns)
        if self.chance(0.1):
            content = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        elif self.chance(0.4):
            content = self.box(
                "div",
                self.random.choice(["container", "row", "with-sidebar", "content"]),
                content,
            )
        body = (
            header
            + content
            + self.some((self.advert, 0.1), (self.footer, 0.9), (self.notice, 0.2))
        )
        return (
            self.box(self.random.choice(["div", "div", "form"]), "page", body)
            if self.chance(0.3)
            else body
        )

    def article(self) -> str:
        title_tag = self.random.choice(["h1"] * 8 + ["h2", ""])
        title = self.main(title_tag, self.words(2, 12)) if title_tag else ""
        if title and self.chance(0.2):
            title = self.box("header", "entry-header", title)
        style = self.random.choice(["p"] * 6 + ["div", "br", "boxed"])
        sections = [
            self.section(style) for _ in range(self.random.choice([1, 1, 1, 2, 3]))
        ]
        if len(sections) > 1 and self.chance(0.6):
            sections = map(self.box("section", "part", "{}").format, sections)
        body = "".join(sections)
        if self.chance(0.3):
            body = self.box("div", self.random.choice(CONTENT_WORDS), body)
        boilerplate = self.some(
            (self.menu, 0.2),
            (self.teasers, 0.08),
            (self.comments, 0.15),
            (self.footer, 0.05),
        )
        return self.box(
            "article", self.random.choice(CONTENT_WORDS), title + body + boilerplate
        )

    def section(self, style: str) -> str:
        parts = [self.main("h2", self.words(1, 7))] if self.chance(0.3) else []
        for _ in range(self.random.choice([1, 2, 3, 4, 6, 9])):
            parts.append(
                self.main(style, self.prose(self.random.choice([3, 15, 40, 80, 150])))
            )
            parts.append(
                self.some(
                    (self.inset, 0.15),
                    (self.inner_advert, 0.08),
                    (self.form, 0.02),
                    (self.menu, 0.02),
                )
            )
        return "".join(parts)

    def inset(self) -> str:
        tag = self.random.choice(["ul", "table", "blockquote", "pre", "h3"])
        count = self.random.randint(2, 5)
        if tag == "ul":
            return f"<ul>{''.join(self.main('li', self.words(1, 16)) for _ in range(count))}</ul>"
        if tag == "table":
            rows = (
                "".join(self.main("td", self.words(1, 3)) for _ in range(2))
                for _ in range(count)
            )
            return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        return self.main(tag, self.words(1, 7) if tag == "h3" else self.prose(30))

    def main(self, tag: str, text: str) -> str:
        """Record ``text`` as main content and render it as a block, occasionally with a link."""
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 3 and self.chance(0.25):
            num_link_words = self.random.randint(1, min(8, len(words) // 2))
            text = f"<a href=/>{' '.join(words[:num_link_words])}</a> {' '.join(words[num_link_words:])}"
        special_cases = {
            "br": f"{text}<br><br>",
            "boxed": f"<div class=block><p>{text}</p></div>",
        }
        return special_cases.get(tag, f"<{tag}>{text}</{tag}>")

    def site_header(self) -> str:
        name_template = self.random.choice(
            [
                "<h1><a href=/>{}</a></h1>",
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<a href=/>{}</a>",
            ]
        )
        tagline = f"<p>{self.prose(12)}</p>" if self.chance(0.4) else ""
        extras = self.some((self.menu, 0.5), (self.form, 0.1))
        return self.box(
            "header",
            "header",
            name_template.format(self.words(1, 3)) + tagline + extras,
        )

    def menu(self) -> str:
        links = [self.link(3) for _ in range(self.random.randint(2, 7))]
        links_html = (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.chance(0.5)
            else " | ".join(links)
        )
        return self.box(
            "nav", self.random.choice(["menu", "share", "breadcrumb"]), links_html
        )

    def notice(self) -> str:
        text = (
            f"{self.random.choice(NOTICE_PHRASES) * self.chance(0.5)} {self.prose(40)}"
        )
        control = self.random.choice(["<button>x</button>", self.link(2), ""])
        return self.box(
            "div", "notice", (f"<p>{text}</p>" if self.chance(0.5) else text) + control
        )

    def advert(self) -> str:
        template = self.random.choice(["{}", "<p>{}</p>", "<a href=/>{}</a>"])
        return self.box("div", "advert", template.format(self.prose(30)))

    def inner_advert(self) -> str:
        """Render an ad between paragraphs, where only its class, tag or link distinguishes it from the article."""
        return self.random.choice(_INLINE_AD_TEMPLATES).format(self.prose(30))

    def teasers(self) -> str:
        template = self.box(
            "article", "card", "<h3>{}</h3><p>{}</p>" if self.chance(0.6) else "{}"
        )
        cards = (
            template.format(self.link(8), self.prose(40))
            for _ in range(self.random.randint(2, 4))
        )
        return self.box("section", "related", self.heading() + "".join(cards))

    def comments(self, signed: bool = True) -> str:
        template = self.random.choice(
            _COMMENT_TEMPLATES if signed else [*_COMMENT_TEMPLATES, "<p>{} {}</p>"]
        )
        if self.chance(0.75):
            template = self.box(
                self.random.choice(["div", "article", "li"]), "comment", template
            )
        thread = (
            template.format(self.words(1, 4), self.prose(90))
            for _ in range(self.random.randint(1, 6))
        )
        return self.box(
            "section",
            "comments",
            self.heading() + "".join(thread) + self.some((self.form, 0.3)),
        )

    def form(self) -> str:
        description = f"<p>{self.prose(25)}</p>" if self.chance(0.6) else ""
        return f"<form>{description}<label>{self.words(1, 3)}</label><input><button>x</button></form>"

    def sidebar(self) -> str:
        paragraphs = "".join(
            f"<p>{self.prose(50)}</p>" for _ in range(self.random.randint(0, 2))
        )
        widgets = self.some(
            (self.menu, 0.7), (self.teasers, 0.3), (self.advert, 0.3), (self.form, 0.1)
        )
        return self.box("aside", "sidebar", self.heading() + paragraphs + widgets)

    def footer(self) -> str:
        legal_text = (
            f"{self.random.choice(NOTICE_PHRASES) * self.chance(0.7)} {self.prose(35)}"
        )
        legal_html = f"<p>{legal_text}</p>" if self.chance(0.5) else legal_text
        return self.box("footer", "footer", self.some((self.menu, 0.5)) + legal_html)

    def box(self, tag: str, class_name: str, inner_html: str) -> str:
        """Wrap ``inner_html`` in an element. The page's markup style sets the odds of using ``tag`` and ``class_name``."""
        tag = tag if self.chance(self.semantic_share) else "div"
        class_name = (
            class_name
            if self.chance(self.named_share)
            else "" if self.classless else f"x{self.random.getrandbits(20)}"
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def heading(self) -> str:
        return f"<h3>{self.words(1, 3)}</h3>" if self.chance(0.6) else ""

    def link(self, max_words: int) -> str:
        return f"<a href=/>{self.words(1, max_words)}</a>"

    def prose(self, max_words: int) -> str:
        return self.words(1 + max_words // 4, max_words) + "." * self.chance(0.85)

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.random.choices(
            range(3, 9), k=self.random.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.random.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def some(self, *parts: tuple) -> str:
        """Render each ``(render_fn, probability)`` part with the given probability and concatenate the results."""
        return "".join(
            render_fn() for render_fn, probability in parts if self.chance(probability)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
