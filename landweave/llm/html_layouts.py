"""Augment the block labeller's training data by rendering page text in synthetic layouts.

Labels can only be inferred for pages with descriptive markup, and a model trained on those alone would
overfit to that markup. Their paragraphs are therefore also rendered in random layouts with known labels,
using semantic tags, descriptive class names, or neither.
"""

from html import escape
from random import Random

from landweave.llm.html_blocks import ROLE_KEYWORDS, TAG_ROLES, Page, parse_page

# Sentinel that marks article blocks during parsing.
MAIN_PLACEHOLDER = "\N{OBJECT REPLACEMENT CHARACTER}"
# Typical boilerplate text for each page role.
BOILERPLATE_PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 20%"],
    "footer": [
        "© 2024 All rights reserved.",
        "Copyright 2019. Terms of use and privacy.",
    ],
    "sidebar": ["Related articles", "Most read", "You may also like"],
    "comments": ["Comments", "12 comments", "Leave a reply"],
    "form": ["Subscribe to our newsletter", "Your email address", "Search"],
    "byline": ["Share this article", "Posted on 3 May 2021"],
}


def generate_random_page(rng: Random, paragraphs: list[str]) -> tuple[Page, list[bool]]:
    """Return a synthetic page built from sampled paragraphs, with per-block labels (True for article content)."""
    page = parse_page(_LayoutGenerator(rng, paragraphs).page())
    labels = [MAIN_PLACEHOLDER in block.text for block in page.blocks]
    for block in page.blocks:
        block.text = block.text.replace(MAIN_PLACEHOLDER, "")
    return page, labels


class _LayoutGenerator:
    def __init__(self, rng: Random, paragraphs: list[str]):
        self.random, self.paragraphs = rng, paragraphs
        self.semantic, self.named = rng.choice(
            [(1, 0.2), (0.9, 0.9), (0.5, 0.5), (0, 1), (0, 0.6), (0, 0), (0, 0)]
        )
        rare_templates = ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"]
        self.paragraph_markup = rng.choice(["<p>{}</p>"] * 10 + rare_templates)
        self.tabular = not self.semantic and self.chance(0.2)
        self.title = self.words(3, 10)

    def page(self) -> str:
        main_column = self.some(0.2, self.menu, self.advert) + self.article()
        main_column += self.some(
            0.35, self.comments, self.sidebar, self.advert, self.form
        )
        columns = [
            (
                self.wrap("content", main_column)
                if self.chance(0.4)
                else self.plain(main_column, 0.4)
            )
        ]
        for _ in range(self.random.choice([0, 1, 1, 2])):
            columns.insert(
                self.random.choice([0, len(columns)]),
                self.advert() if self.chance(0.2) else self.sidebar(),
            )
        top = self.some(0.55, self.header, self.menu, self.notice, self.advert)
        bottom = (
            self.some(0.2, self.comments, self.menu)
            + self.some(0.85, self.footer)
            + self.some(0.2, self.notice)
        )
        if self.tabular:
            rows = (
                "".join(f"<td>{cell}</td>" for cell in cells)
                for cells in ([top], columns, [bottom])
            )
            body = "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        else:
            misleading_class = self.random.choice(
                ["sidebar-right", "sidebar-left", "nav-open", "ads-enabled"]
            )
            wrapper_class = self.random.choice(
                ["", "", "", "content", misleading_class]
            )
            body = top + self.plain("".join(columns), 0.5, wrapper_class) + bottom
        title = self.random.choice(
            [self.title, f"{self.title} | {self.words(1, 2)}", self.words(1, 4)]
        )
        return f"<html><head><title>{title}</title></head><body>{self.plain(body, 0.4)}</body></html>"

    def article(self) -> str:
        level = self.random.choice("1111112")
        heading = (
            f"<h{level}>{MAIN_PLACEHOLDER}{self.title}</h{level}>"
            if self.chance(0.85)
            else ""
        )
        if self.chance(0.3 * self.named):
            heading += f'<div class="{self.name("byline")}">{self.phrase("byline", 2, 6)}</div>'
        if self.chance(0.2):
            heading = self.wrap("header", heading)
        n_parts = self.random.choice([1, 1, 2, 2, 3, 4, 5, 6, 8, 12, 20])
        parts = [
            self.feature() if i and self.chance(0.2) else self.paragraph()
            for i in range(n_parts)
        ]
        parts = self.interrupted(parts)
        if self.chance(0.22):
            tag = self.random.choice(["section", "div"])
            section_size = self.random.randint(2, max(3, len(parts) - 1))
            sections = (
                "".join(parts[start : start + section_size])
                for start in range(0, len(parts), section_size)
            )
            parts = self.interrupted(
                [
                    f"<{tag}>{self.some(0.4, self.subheading)}{text}</{tag}>"
                    for text in sections
                ]
            )
        body = self.plain(
            "".join(parts),
            0.35,
            self.name("content") if self.chance(self.named) else "",
        )
        return self.wrap(
            "content", heading + body + self.some(0.12, self.footer, self.comments)
        )

    def interrupted(self, parts: list[str]) -> list[str]:
        """Return the article parts with boilerplate randomly inserted among them."""
        for factory in (
            self.advert,
            self.advert,
            self.sidebar,
            self.form,
            self.notice,
            self.menu,
        ):
            if self.chance(0.04 + 0.1 * max(self.named, self.semantic)):
                position = self.random.randint(1, len(parts))
                parts = [*parts[:position], factory(), *parts[position:]]
        return parts

    def paragraph(self) -> str:
        text = MAIN_PLACEHOLDER + (
            self.words(1, 6) if self.chance(0.15) else self.prose()
        )
        if self.chance(0.25):
            text += f" {self.link(1, 4)} {self.words(3, 30)}"
        return self.paragraph_markup.format(text)

    def subheading(self) -> str:
        level = self.random.choice("2234")
        return f"<h{level}>{MAIN_PLACEHOLDER}{self.words(1, 8)}</h{level}>"

    def feature(self) -> str:
        """Generate a non-paragraph article element, such as a subheading, list, quote or table."""

        def generate_items(tag: str, max_words: int) -> str:
            return self.times(
                2,
                5,
                lambda: f"<{tag}>{MAIN_PLACEHOLDER}{self.words(1, max_words)}</{tag}>",
            )

        factories = [
            self.subheading,
            self.subheading,
            lambda: f"<ul>{generate_items('li', 20)}</ul>",
            lambda: f"<ol>{generate_items('li', 20)}</ol>",
            lambda: f"<dl>{generate_items(self.random.choice(['dt', 'dd']), 12)}</dl>",
            lambda: f"<blockquote>{self.random.choice(['<p>', ''])}{MAIN_PLACEHOLDER}{self.prose()}</blockquote>",
            lambda: f"<pre>{MAIN_PLACEHOLDER}{self.prose()}</pre>",
            lambda: f"<figure><img><figcaption>{MAIN_PLACEHOLDER}{self.words(3, 15)}</figcaption></figure>",
            lambda: f"<table><tr>{generate_items('th', 2)}<tr>{generate_items('td', 4)}<tr>{generate_items('td', 4)}</table>",
        ]
        return self.random.choice(factories)()

    def menu(self) -> str:
        return self.wrap("menu", self.links(2))

    def header(self) -> str:
        tag = self.random.choice(["div", "div", "p", "h1", "h2"])
        site_name = self.link(1, 3) if self.chance(0.6) else self.words(1, 4)
        tagline = self.loose(self.words(3, 14)) if self.chance(0.4) else ""
        return self.wrap(
            "header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self.some(0.4, self.menu, self.form)}",
        )

    def footer(self) -> str:
        lines = self.times(
            1,
            2,
            lambda: self.loose(
                self.random.choice(["© ", ""]) + self.phrase("footer", 3, 35)
            ),
        )
        return self.wrap("footer", self.some(0.5, lambda: self.links(3)) + lines)

    def sidebar(self) -> str:
        def generate_teaser() -> str:
            return self.plain(
                f"<h4>{self.link(2, 9)}</h4>{self.loose(self.words(8, 40))}", 0.7
            )

        def generate_widget() -> str:
            level = self.random.choice("2334")
            type_draw = self.random.random()
            heading = (
                f"<h{level}>{self.phrase('sidebar', 1, 3)}</h{level}>"
                if self.chance(0.7)
                else ""
            )
            if type_draw < 0.5:
                return self.plain(heading + self.links(9), 0.5)
            content = (
                self.times(1, 3, generate_teaser)
                if type_draw < 0.75
                else self.loose(self.prose())
            )
            return self.plain(heading + content, 0.5)

        return self.wrap("sidebar", self.times(1, 2, generate_widget))

    def notice(self) -> str:
        action = self.random.choice(
            ["", f"<button>{self.words(1, 2)}</button>", self.link(1, 2)]
        )
        return self.wrap(
            "notice", f"{self.loose(self.phrase('notice', 6, 45))} {action}"
        )

    def advert(self) -> str:
        return self.wrap(
            "advert",
            self.loose(
                self.link(2, 15) if self.chance(0.4) else self.phrase("advert", 2, 30)
            ),
        )

    def form(self) -> str:
        tag = self.random.choice(["label", "p", "h3"])
        fields = f"<{tag}>{self.phrase('form', 1, 20)}</{tag}><input><button>{self.words(1, 2)}</button>"
        return self.plain(f"<form>{fields}</form>", 0.3)

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.semantic else "div"]
        )
        class_attr = ' class="comment"' if self.chance(self.named) else ""
        body_class = (
            self.random.choice(["", "", "text", "comment-body"]) if class_attr else ""
        )
        author_templates = [
            "<b>{}</b> ",
            "<div>{} 12.03.2021</div>",
            "<h4>{}</h4>",
            '<a href="#">{}</a> ',
            "",
        ]
        author_template = self.random.choice(author_templates)
        reply_link = f"<div>{self.link(1, 1)}</div>" if self.chance(0.4) else ""

        def generate_comment() -> str:
            paragraphs = self.times(
                1, self.random.choice([1, 1, 2]), lambda: f"<p>{self.prose()}</p>"
            )
            text = self.plain(paragraphs, bool(body_class), body_class)
            return f"<{tag}{class_attr}>{author_template.format(self.words(1, 2))}{text}{reply_link}</{tag}>"

        level = self.random.choice("233")
        thread = self.times(1, 6, generate_comment)
        heading = (
            f"<h{level}>{self.phrase('comments', 1, 3)}</h{level}>"
            if self.chance(0.7)
            else ""
        )
        comments_html = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self.wrap(
            "comments", heading + comments_html + self.some(0.3, self.form)
        )

    def wrap(self, role: str, inner_html: str) -> str:
        """Wrap a page section in a container, using semantic tags and descriptive classes at this layout's rates."""
        if self.tabular and self.chance(0.6):
            return f"<table><tr><td>{inner_html}</td></tr></table>"
        tags = [
            tag
            for tag, tag_role in TAG_ROLES.items()
            if tag_role == role and tag != "form"
        ]
        tag = (
            self.random.choice(tags or ["div", "section"])
            if self.chance(self.semantic)
            else "div"
        )
        use_role_class = self.chance(
            self.named if tag in TAG_ROLES else max(self.named, 0.8 * self.semantic)
        )
        class_name = (
            self.name(role) if use_role_class else f"x{self.random.randrange(999)}"
        )
        return f'<{tag} class="{class_name}">{self.plain(inner_html, 0.15)}</{tag}>'

    def name(self, role: str) -> str:
        return self.random.choice(ROLE_KEYWORDS[role].split()) + (
            "-content" if self.chance(0.15) else ""
        )

    def plain(self, inner_html: str, probability: float, class_name: str = "") -> str:
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self.chance(probability)
            else inner_html
        )

    def loose(self, text: str) -> str:
        return self.random.choice([f"<p>{text}</p>", f"{text}<br>"])

    def links(self, max_words: int) -> str:
        template = self.random.choice(
            ["<li>{}</li>", "<li>{}</li>", "{} | ", "{} ", "<div>{}</div>", "<p>{}</p>"]
        )
        links = self.times(2, 7, lambda: template.format(self.link(1, max_words)))
        return f"<ul>{links}</ul>" if "li" in template else f"{links}<br>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="#">{self.words(min_words, max_words)}</a>'

    def phrase(self, role: str, min_words: int, max_words: int) -> str:
        return (
            self.random.choice(BOILERPLATE_PHRASES[role])
            if self.chance(0.25)
            else self.words(min_words, max_words)
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.prose().split()[: self.random.randint(min_words, max_words)]
        )

    def prose(self) -> str:
        return escape(
            self.random.choice(self.paragraphs).replace(MAIN_PLACEHOLDER, "?")
        )

    def some(self, probability: float, *factories) -> str:
        return "".join(
            factory()
            for factory in self.random.sample(factories, len(factories))
            if self.chance(probability)
        )

    def times(self, min_count: int, max_count: int, factory) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
