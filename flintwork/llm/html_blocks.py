"""Split a web page into text blocks with a single-pass, linear-time parser that tolerates malformed HTML."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Tags grouped by how they affect text extraction.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Each start tag implicitly closes an open element with one of these tags if only inline elements lie between them.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Keywords in a class, id or role that identify boilerplate, a header, or the main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADER_WORDS = frozenset({"head", "header", "topbar"})
CONTENT_WORDS = frozenset({"article", "content", "entry", "main", "post", "story"})
# Names such as has-sidebar or tag-social are modifiers and do not identify the element's role.
QUALIFIERS = frozenset({"category", "has", "no", "tag", "with", "without"})

# Content marker levels, from the weakest to the strongest signal that an element holds the main text.
UNMARKED, NAMED_CONTENT, MAIN, ARTICLE = range(4)

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    ``block`` is the tag of the nearest block element, ``number`` its offset and ``parent`` the offset of its parent
    block. ``furniture`` is the offset of the innermost boilerplate element, or 0 if there is none.
    """

    tag: str = ""
    number: int = -1
    block: str = ""
    parent: int = -1
    mark: int = UNMARKED
    furniture: int = 0
    header: bool = False
    unseen: bool = False
    link: bool = False


class Block(NamedTuple):
    """A block's normalized text, the fraction of that text inside links, and the element where it starts."""

    text: str
    link_density: float
    element: Element


def split_blocks(html: str) -> list[Block]:
    """Return the blocks with visible text, in page order. One ``<br>`` is a space; two in a row end a block."""
    parser, pos = _BlockParser(), 0
    while match := MARKUP_PATTERN.search(html, pos):
        parser.add_text(html[pos : match.start()])
        closing, tag, attributes = match.groups()
        pos, tag = match.end(), (tag or "").lower()
        if closing:
            parser.close(tag)
        elif tag in RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        elif tag:
            parser.open(tag, attributes, pos)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [Element()]
        self.open_tags = Counter()
        self.parts: list[tuple[str, Element]] = []
        self.after_break = False

    def add_text(self, raw: str) -> None:
        if raw and not self.stack[-1].unseen and (self.parts or not raw.isspace()):
            self.parts.append(
                (unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw)), self.stack[-1])
            )
            self.after_break = self.after_break and raw.isspace()

    def end_block(self) -> None:
        if words := "".join(part for part, _ in self.parts).split():
            link_words = "".join(
                part for part, element in self.parts if element.link
            ).split()
            self.blocks.append(
                Block(
                    " ".join(words),
                    sum(map(len, link_words)) / sum(map(len, words)),
                    self.parts[0][1],
                )
            )
        self.parts, self.after_break = [], False

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag == "br" and not self.after_break:
            self.add_text(" ")
            self.after_break = True
        elif tag == "br":
            self.end_block()
        elif tag in BLOCK_TAGS:
            self.end_block()
            while (innermost := self.stack[-1].block) in (
                "p",
                *HEADING_TAGS,
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(innermost)
        elif tag == "a" and self.stack[-1].tag == "a":
            self.close("a")
        if tag not in VOID_TAGS and not (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            self.stack.append(
                _create_child_element(self.stack[-1], tag, attributes, offset)
            )
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its open descendants. An unmatched end tag closes no element."""
        if tag in BLOCK_TAGS:
            self.end_block()
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining, 0):
            self.open_tags[self.stack.pop().tag] -= 1


def _create_child_element(
    parent: Element, tag: str, attributes: str, offset: int
) -> Element:
    attr_map = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    words = (
        set() if tag in ("html", "body") else _extract_attribute_words(attr_map, tag)
    )
    has_boilerplate_name = not BOILERPLATE_WORDS.isdisjoint(words)
    is_hidden = (
        parent.unseen
        or tag in HIDDEN_TAGS
        or "hidden" in attr_map
        or attr_map.get("aria-hidden") == "true"
    )
    is_hidden = is_hidden or (
        tag not in ("html", "body")
        and INVISIBLE_STYLE.search(attr_map.get("style", "")) is not None
    )
    if tag not in BLOCK_TAGS:
        # In code blocks, class names such as "comment" are only used for syntax highlighting.
        is_hidden = is_hidden or (has_boilerplate_name and parent.block != "pre")
        return parent._replace(
            tag=tag,
            unseen=is_hidden,
            link=parent.link or (tag == "a" and "href" in attr_map),
        )

    is_main = tag == "main" or attr_map.get("role") == "main"
    mark = (
        ARTICLE
        if tag == "article"
        else MAIN if is_main else NAMED_CONTENT if CONTENT_WORDS & words else UNMARKED
    )
    boilerplate_offset = (
        0
        if is_main
        else (
            offset
            if tag in BOILERPLATE_TAGS or has_boilerplate_name
            else parent.furniture
        )
    )
    in_header = mark < MAIN and (
        parent.header or tag == "header" or not HEADER_WORDS.isdisjoint(words)
    )
    effective_mark = parent.mark if in_header else max(mark, parent.mark)
    return Element(
        tag,
        offset,
        tag,
        parent.number,
        effective_mark,
        boilerplate_offset,
        in_header,
        is_hidden,
        parent.link,
    )


def _extract_attribute_words(attributes: dict[str, str], tag: str) -> set[str]:
    """Tokenize an element's class, role and id. A heading's id is skipped because it repeats the heading text."""
    attr_keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    names = " ".join(attributes.get(key, "") for key in attr_keys).split()
    tokenized_names = (
        [part.lower() for part in NAME_PART_PATTERN.findall(name)] for name in names
    )
    return {
        part
        for parts in tokenized_names
        if QUALIFIERS.isdisjoint(parts)
        for part in parts
    }
