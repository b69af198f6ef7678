"""Parse a web page into leaf blocks of visible text, each with its ancestor tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML elements, grouped by rendering behavior.
CONTAINER_TAGS = "article aside body center details dialog div fieldset footer form header main menu nav section".split()
TEXT_BLOCK_TAGS = """address blockquote button caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 label legend li ol p pre
    summary table td th tr ul""".split()
IGNORED_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in class names, ids and ARIA roles, grouped by the page section they usually indicate.
ROLE_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tabs toolbar topnav",
    "header": "brand hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert banner consent cookie cookies disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement promo promoted sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "cmt comment comments discussion disqus feedback replies reply responses thread",
    "byline": "author byline date meta share sharing social tags",
}
TAG_ROLES = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}

TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(CONTAINER_TAGS + TEXT_BLOCK_TAGS)}
ROLE_BITS = {
    role: 1 << bit for bit, role in enumerate(ROLE_KEYWORDS, start=len(TAG_BITS))
}
KEYWORD_BITS = {
    word: ROLE_BITS[role]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}
NUM_PATH_BITS = len(TAG_BITS) + len(ROLE_BITS)
NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes, as in "post has-comments tag-social", describe an element's contents or topic rather than its role.
MODIFIER_CLASS_RE = re.compile(
    r"(?<!\S)(?:has|with|without)[-_]\S*|(?<=\s)(?:category|no|tag)[-_]\S*"
)
OVERLONG_CHAR_REF_RE = re.compile("&#[0-9]{99,}")
HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Box:
    """A container element with its CSS class, the block range it spans, and the size of its direct child blocks."""

    parent: "Box | None"
    first: int
    style: str = ""
    last: float = float("inf")
    n_blocks: int = 0
    plain_chars: int = 0


@dataclass
class Element:
    """An open element. ``path`` is a bitmask of tags and roles from the root to it; ``role`` is the innermost role."""

    tag: str
    path: int
    role: int
    block_tag: str
    depth: int
    box: Box
    seen: bool = True
    linked: bool = False


@dataclass
class Block:
    """Text between two block boundaries. ``closed`` counts the containers closed since the previous block."""

    text: str
    link_chars: int
    closed: int
    element: Element


@dataclass
class Page:
    """A parsed page with its title and its blocks in document order."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML into blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Marked sections and overlong numeric references can crash HTMLParser. Browsers treat them as comments and U+FFFD.
    parser.feed(OVERLONG_CHAR_REF_RE.sub("&#xFFFD", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page()
        self._stack = [Element("", 0, 0, "body", 0, Box(None, 0))]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._longest = 0
        self._owner = None
        self._shallowest = 0

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and accounts for a sixth of the parse time."""
        return end

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in TAG_BITS or tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS:
            return
        while tag in TAG_BITS and (
            (open_tag := self._stack[-1].block_tag) == "p"
            or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self.handle_endtag(open_tag)
        parent = self._stack[-1]
        role, is_displayed = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else (0, True)
        )
        role |= ROLE_BITS.get(TAG_ROLES.get(tag), 0)
        path = parent.path | TAG_BITS.get(tag, 0) | role
        is_visible = parent.seen and is_displayed and tag not in IGNORED_TAGS
        is_container = tag in CONTAINER_TAGS or tag == "td"
        box = (
            Box(parent.box, len(self.page.blocks), dict(attributes).get("class") or "")
            if is_container
            else parent.box
        )
        block_tag = tag if tag in TAG_BITS else parent.block_tag
        in_link = parent.linked or tag == "a"
        self._stack.append(
            Element(
                tag,
                path,
                role or parent.role,
                block_tag,
                parent.depth + is_container,
                box,
                is_visible,
                in_link,
            )
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closing = self._open[tag] > 0
        while closing:
            if self._stack[-1].tag in TAG_BITS:
                self.end_block()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.box is not self._stack[-1].box:
                element.box.last = len(self.page.blocks)
                self._shallowest = min(self._shallowest, element.depth - 1)
            closing = element.tag != tag

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.seen:
            self._pieces.append(data)
            n_chars = len(data.strip())
            self._link_chars += n_chars * element.linked
            if n_chars > self._longest:
                self._longest, self._owner = n_chars, element
        elif element.tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def end_block(self) -> None:
        """Flush the buffered text into a block, using the tag path of its longest fragment."""
        if self._longest:
            blocks = self.page.blocks
            text = " ".join("".join(self._pieces).split())
            element = self._owner
            n_closed = blocks[-1].element.depth - self._shallowest if blocks else 0
            blocks.append(
                Block(text, min(self._link_chars, len(text)), n_closed, element)
            )
            element.box.n_blocks += 1
            element.box.plain_chars += len(text) - blocks[-1].link_chars
            self._shallowest = element.depth
        self._pieces, self._link_chars, self._longest = [], 0, 0


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return the role bitmask inferred from an element's attributes and whether the element is displayed."""
    role, is_displayed = 0, True
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            for word in NAME_TOKEN_RE.findall(MODIFIER_CLASS_RE.sub("", value or "")):
                role |= KEYWORD_BITS.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_RE.search(value or "")
        ):
            is_displayed = False
    return role, is_displayed
