"""Parse HTML into text blocks, each linked to its DOM element and the boilerplate hints in its markup.

Malformed markup never raises an error, and parsing is linear in the page length regardless of nesting depth.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

# Matches a comment, a declaration or a tag. Tags are captured as (slash, name, attributes).
MARKUP = re.compile(
    r"""<!--.*?(?:(?<=--)>|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Tag categories: elements whose content is never page text, void elements and inline elements.
SKIPPED_TAGS = "iframe noscript script style svg template textarea title".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_ENDS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in an id, class or role, that indicate an element's purpose.
BOILERPLATE_TAGS = set("aside button dialog footer form label menu nav select".split())
ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog foot footer login masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "related replies reply search share sidebar signup social subscribe toolbar topbar widget".split()
)
MAIN_CONTENT_WORDS = set("article content entry main post story".split())
# Keywords that only describe structure or position, such as "list" in "comment-list".
LAYOUT_WORDS = set(
    "area bar block body bottom box container inner item left links list page right section site slot text top wrap "
    "wrapper".split()
)
# Class prefixes that mark a modifier rather than the element's purpose, as in "has-sidebar".
MODIFIER_WORDS = set("category has is no tag with without".split())

SENTENCE_ENDS = tuple('.!?…。！？:"”')
# Minimum non-link characters for a block to count as a paragraph. The threshold is halved for sentences.
PARAGRAPH_CHARS = 80

SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in SKIPPED_TAGS
}


class BoilerplateHint(IntEnum):
    """How strongly the markup of an element, or of one of its ancestors, indicates boilerplate.

    "comment-list" is unambiguous (``FURNITURE``). "binary-search" and "comments-open" mix a boilerplate keyword with
    unrelated words (``SUSPECT``).
    """

    PLAIN = 0
    SUSPECT = 1
    FURNITURE = 2


@dataclass(eq=False)
class Element:
    """A DOM element, containing the blocks in ``page.blocks[first_block:end_block]``.

    ``name`` is its boilerplate hint and ``prose`` is the length of its non-link text.

    An element with a style signature (``look``) is a *box*: a container set apart from the surrounding text, unlike a
    section or a list. ``box`` is the nearest box among the element and its ancestors. ``route`` is a path id shared by
    elements nested under the same sequence of signatures.
    """

    tag: str
    parent: "Element | None"
    attributes: str = ""
    name: BoilerplateHint = BoilerplateHint.PLAIN
    look: str | None = None
    box: "Element | None" = None
    article: "Element | None" = None
    route: int = 0
    first_block: int = 0
    end_block: int | None = None
    prose: float = 0
    in_link: bool = False
    in_main: bool = False
    in_header: bool = False
    is_title: bool = False
    holds_title: bool = False

    def lineage(self) -> Iterator["Element"]:
        """Yield the element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass
class Block:
    text: str
    link_share: float
    element: Element

    def __post_init__(self):
        self.prose = len(self.text) * (1 - min(self.link_share, 1))
        self.is_heading = self.element.tag in HEADING_TAGS
        self.is_sentence = self.text.endswith(SENTENCE_ENDS)
        self.is_paragraph = (
            self.prose >= PARAGRAPH_CHARS / (1 + self.is_sentence)
            and not self.is_heading
        )


def _build_element(tag: str, parent: Element, attributes: str) -> Element:
    """Create an element with hints derived from its own tag, id, classes and role."""
    element = Element(
        tag, parent, attributes, in_main=tag == "main", in_header=tag == "header"
    )
    attrs = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attrs
        or INVISIBLE.search(attrs.get("style", ""))
    ):
        element.name = BoilerplateHint.FURNITURE
    if tag in HEADING_TAGS:
        # Heading ids are slugs of the heading text, so they don't indicate the element's purpose.
        attrs.pop("id", None)
    names = (
        " ".join(
            [attrs.get(key, "") for key in ("class", "id", "role", "itemprop")]
        ).split()
        if attrs
        else []
    )
    for name in names:
        words = [word.lower() for word in NAME_PART.findall(name)]
        if not words or words[0] in MODIFIER_WORDS:
            continue
        unknown_words = (
            set(words) - BOILERPLATE_WORDS - MAIN_CONTENT_WORDS - LAYOUT_WORDS
        )
        if not (ADVERT_WORDS if tag in INLINE_TAGS else BOILERPLATE_WORDS).isdisjoint(
            words
        ):
            element.name = max(
                element.name,
                BoilerplateHint.SUSPECT if unknown_words else BoilerplateHint.FURNITURE,
            )
        elif unknown_words == {"header"}:
            element.in_header |= tag == "div"
        else:
            element.in_main |= not unknown_words and not MAIN_CONTENT_WORDS.isdisjoint(
                words
            )
    if names and tag == "div" and not element.in_main:
        element.look = "div." + (
            names[0].rstrip("0123456789") if attrs.get("class", "").strip() else ""
        )
    return element


class Page:
    """A page's DOM tree and text blocks, with character references decoded and whitespace collapsed."""

    def __init__(self):
        root = Element("body", None)
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._containers = [root]
        self._n_open = Counter()
        self._pieces, self._link_chars = [], 0

    def extent(self, element: Element) -> range:
        """Return the indices of the blocks inside an element."""
        return range(len(self.blocks))[element.first_block : element.end_block]

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        if self._open[-1].in_link:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._link_chars / len(text), self._containers[-1])
            )
            self._containers[-1].prose += self.blocks[-1].prose
        self._pieces, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "a" and self._open[-1].tag == "a":
            self.end("a")
        elif tag not in INLINE_TAGS:
            self.end_block()
            while (
                open_tag := self._containers[-1].tag
            ) == "p" or open_tag in IMPLIED_ENDS.get(tag, ()):
                self.end(open_tag)
        if tag in VOID_TAGS:
            return
        element = _build_element(tag, self._containers[-1], attributes)
        element.in_link = self._open[-1].in_link or (
            tag == "a" and "href" in attributes.lower()
        )
        self._open.append(element)
        self._n_open[tag] += 1
        if tag not in INLINE_TAGS or element.name == BoilerplateHint.FURNITURE:
            self.end_block()
            element.first_block = len(self.blocks)
            self._containers.append(element)
            self.elements.append(element)

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Inline end tags never close block-level elements."""
        while self._n_open[tag] and (
            tag not in INLINE_TAGS or self._open[-1].tag in INLINE_TAGS
        ):
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed is self._containers[-1]:
                self.end_block()
                self._containers.pop().end_block = len(self.blocks)
            if closed.tag == tag:
                return
        if tag not in INLINE_TAGS:
            self.end_block()

    def _mark_titles(self, site_header: set[Element]) -> None:
        """Mark every h1 outside the site header as a title, falling back to the first highest-ranked heading."""
        headings = [
            block.element
            for block in self.blocks
            if block.is_heading and block.element not in site_header
        ]
        titles = [heading for heading in headings if heading.tag == "h1"]
        for title in (
            titles
            or sorted(headings, key=lambda heading: (not heading.article, heading.tag))[
                :1
            ]
        ):
            title.is_title = True

    def _mark_threads(self) -> None:
        """Mark siblings that each start with a short linked line, such as a comment byline, as boxes.

        No class or id is required. Their parent is also marked if it contains little other text.
        """
        entries_by_parent = defaultdict(list)
        for element in self.elements:
            if (
                element.tag in ("div", "li")
                and len(self.extent(element)) > 1
                and not element.holds_title
            ):
                line = self.blocks[element.first_block]
                if line.link_share and not (
                    line.is_paragraph or line.is_sentence or line.is_heading
                ):
                    entries_by_parent[element.parent].append(element)
        for parent, entries in entries_by_parent.items():
            is_thread = (
                parent.prose - sum(entry.prose for entry in entries) < PARAGRAPH_CHARS
                and not parent.holds_title
            )
            if len(entries) > 1:
                for element in [*entries, parent] if is_thread else entries:
                    element.look = element.look or "thread"

    def _hand_down_boxes(self) -> None:
        root, *elements = self.elements
        root.box, path_ids = root, {}
        for element in elements:
            parent = element.parent
            signature = (
                element.look,
                element.name == BoilerplateHint.FURNITURE != parent.name,
            )
            element.box = element if any(signature) else parent.box
            element.route = (
                path_ids.setdefault((parent.route, signature), len(path_ids) + 1)
                if any(signature)
                else parent.route
            )

    def settle(self) -> None:
        """Finalize the tree after parsing by propagating properties between ancestors and descendants."""
        root, *elements = self.elements
        site_header = set()
        for element in elements:
            parent = element.parent
            element.in_main |= parent.in_main
            element.article = element if element.tag == "article" else parent.article
            if parent in site_header or element.in_header and parent is root:
                site_header.add(element)
        self._mark_titles(site_header)

        content_ancestors = set()
        for element in reversed(elements):
            element.parent.prose += element.prose
            element.parent.holds_title |= element.holds_title or element.is_title
            if (
                element.tag == "main"
                or element.is_title
                or element in content_ancestors
            ):
                content_ancestors.add(element.parent)

        for element in elements:
            parent = element.parent
            # By HTML convention, a nested article is a user comment on the outer article.
            is_comment = (
                element.tag == "article" and parent.article and not element.holds_title
            )
            if element in site_header or is_comment:
                element.name = BoilerplateHint.FURNITURE
            # An element containing the title and most of the text is a page wrapper, regardless of its hint.
            is_wrapper_candidate = (
                element in content_ancestors
                or element.tag == "form"
                and not root.holds_title
            )
            if (
                is_wrapper_candidate
                and 2 * element.prose > root.prose
                and element.tag != "nav"
            ):
                element.name, element.in_header = (
                    BoilerplateHint.PLAIN,
                    element.tag == "header",
                )
            if element.in_header:
                element.look = "header" if element.holds_title else None
            element.in_header = element.look == "header" or parent.in_header
            element.name = max(element.name, parent.name)
        self._mark_threads()
        self._hand_down_boxes()


def parse_page(markup: str) -> Page:
    page, position = Page(), 0
    while match := MARKUP.search(markup, position):
        if match.start() > position:
            page.add_text(markup[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in SKIPPED_TAG_END_PATTERNS:
            if not closing_slash and not attributes.endswith("/"):
                position = SKIPPED_TAG_END_PATTERNS[tag].search(markup, position).end()
        elif tag in ("", "html", "head", "body"):
            continue
        elif closing_slash and tag != "br":
            page.end(tag)
        else:
            page.start(tag, attributes)
    page.add_text(markup[position:])
    page.end_block()
    page.settle()
    return page
