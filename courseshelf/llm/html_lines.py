"""Parse HTML with the standard library's parser into lines, each holding a block's text and its tag count."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

PARSER_CHUNK_CHARS = 2**16
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements and ARIA roles that mark boilerplate around a page's main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Elements that group blocks, and all elements that end a line.
CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "article body center div main section td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hr html li ol p pre summary table "
        "th tr ul".split()
    )
)
# Elements that are not tracked: void elements, and inline formatting tags, which pages often leave unclosed.
UNTRACKED_TAGS = frozenset(
    "area b base br col em embed font hr i img input link meta param source strong track u wbr".split()
)
# Elements whose content is not prose.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class names and ids that indicate ads, and those that indicate any boilerplate.
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-comments" or "tag-social" do not indicate an element's purpose.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element with flags derived from its markup. It references only its ancestors; no DOM tree is built."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    is_furniture: bool = False
    is_silent: bool = False
    is_link: bool = False

    def __post_init__(self):
        self.block = (
            self if self.tag in BLOCK_TAGS or not self.parent else self.parent.block
        )
        self.container = (
            self
            if self.tag in CONTAINER_TAGS or not self.parent
            else self.parent.container
        )


@dataclass
class Line:
    """A block's text, the length of its link text, and the number of tags since the previous line."""

    text: str
    linked: int
    tags: int
    block: Element


def _open_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    is_link = parent.is_link or tag == "a" and "href" in attributes
    element = Element(
        tag,
        parent,
        "",
        tag in BOILERPLATE_TAGS,
        parent.is_silent or tag in NON_TEXT_TAGS,
        is_link,
    )
    if attributes.keys() - {"href"} and tag not in ("html", "body"):
        element.classes = attributes.get("class") or ""
        # The id of a heading or section usually repeats its title, which could match a keyword by accident.
        element_id = attributes.get("id") or ""
        if (
            tag in HEADING_TAGS
            or tag == "section"
            and len(NAME_TOKEN_PATTERN.findall(element_id)) > 1
        ):
            element_id = ""
        tokens = {
            token.lower()
            for token in NAME_TOKEN_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", f"{element.classes} {element_id}")
            )
        }
        element.is_furniture |= attributes.get("role") in BOILERPLATE_ROLES or bool(
            tokens & BOILERPLATE_KEYWORDS
        )
        element.is_silent |= "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element.is_silent |= tag not in BLOCK_TAGS and bool(tokens & AD_KEYWORDS)
    return element


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.current = Element("")
        self.elements, self.lines = [self.current], []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_line()
            if (
                self.current.block.tag == "p"
                and self.current.is_silent == self.current.block.is_silent
            ):
                self._close("p")
        self._tags += 1
        if tag not in UNTRACKED_TAGS:
            while self.current.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self.current.tag)
            self.current = _open_element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in BLOCK_TAGS:
            self.end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self.current.is_silent:
            self._pieces.append(data)
            if self.current.is_link:
                self._linked += len(data.strip())

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_line(self):
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(
                        text,
                        min(self._linked, len(text)),
                        self._tags,
                        self.current.block,
                    )
                )
                self._tags = 0
            self._pieces, self._linked = [], 0

    def _close(self, tag):
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self.current = self.current.tag, self.current.parent
            self._open_tags[closed_tag] -= 1


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible text lines and its elements, both in document order. Never raises on malformed HTML."""
    parser = _LineParser()
    for start in range(0, len(html), PARSER_CHUNK_CHARS):
        parser.feed(html[start : start + PARSER_CHUNK_CHARS])
    parser.close()
    parser.end_line()
    return parser.lines, parser.elements
