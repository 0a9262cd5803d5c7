"""Parse an HTML page into visible text blocks and the tree of block elements containing them."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain text, as opposed to layout containers.
TEXT_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup legend main menu"
    " nav section table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to any open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords used to classify page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments foot footer login masthead menu modal nav"
    " navbar navigation newsletter pager pagination popup replies sidebar signup subscribe toolbar"
    " topbar widget".split()
)
# These can indicate boilerplate, but just as often describe the topic of a section.
_AMBIGUOUS_WORDS = frozenset(
    "consent cookie cookies copyright disclaimer discussion gdpr notice recommended related reply"
    " share sharing side social".split()
)
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box container item left links list right section slot top wrap"
    " wrapper".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's state or topic rather than its role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
# HTMLParser fails on decimal references with thousands of digits. Eight are enough to decode one.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementRole(Enum):
    """An element's semantic role, inferred from its markup."""

    PLAIN = auto()
    ARTICLE = auto()
    MAIN = auto()
    NAMED_CONTENT = auto()
    HEADER = auto()
    CHROME = auto()


class BoilerplateHint(Enum):
    """How strongly an element's classes and id indicate boilerplate.

    ``comment-list`` is a clear signal (``PLAIN``), whereas ``comments-open`` and ``related-work``
    are ambiguous (``DOUBTFUL``).
    """

    NONE = auto()
    DOUBTFUL = auto()
    PLAIN = auto()


@dataclass(slots=True)
class Element:
    """A tree node. ``parent`` indexes the page's element list, where parents precede children."""

    tag: str
    classes: str
    part: ElementRole
    naming: BoilerplateHint
    parent: int
    depth: int


@dataclass(slots=True)
class Block:
    text: str
    element: int
    link_share: float


def parse_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return the page's text blocks and elements in document order.

    Character references are decoded and whitespace is collapsed.
    """
    parser = _BlockParser()
    # The newline flushes trailing text. Calling close() would emit incomplete markup as text.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html) + "\n")
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", "", ElementRole.PLAIN, BoilerplateHint.NONE, 0, 0)]
        # Stack of open tags as (tag, index of the current block element, is_hidden, in_link).
        self._open = [("", 0, False, False)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
            return
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self.elements[self._open[-1][1]].tag
            ) == "p" or current_tag in tags_to_close:
                self.handle_endtag(current_tag)
        elif tag == "a" == self._open[-1][0]:
            self.handle_endtag(tag)
        _, element_index, is_hidden, in_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            is_hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        classes = attributes.get("class", "")
        names = f"{classes} {attributes.get('id', '')}"
        role, hint = _classify_element(tag, attributes.get("role", ""), names)
        if (
            tag in _BLOCK_TAGS
            or hint is not BoilerplateHint.NONE
            and self._is_between_texts()
        ):
            self.end_block()
            depth = self.elements[element_index].depth + 1
            self.elements.append(
                Element(tag, classes, role, hint, element_index, depth)
            )
            element_index = len(self.elements) - 1
        elif hint is BoilerplateHint.PLAIN and _words(names) & _ADVERT_WORDS:
            # Hide inline ads, since a separate block would split the surrounding sentence.
            is_hidden = True
        self._open.append(
            (
                tag,
                element_index,
                is_hidden,
                in_link or tag == "a" and "href" in attributes,
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            if self._open[-1][1] != self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if in_link else 0
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![" as a comment. The inherited method raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._open[-1][1], min(self._link_chars / len(text), 1))
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _is_between_texts(self) -> bool:
        current_tag = self.elements[self._open[-1][1]].tag
        return current_tag not in TEXT_TAGS and not any(
            map(str.strip, reversed(self._pieces))
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _words(names: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


@lru_cache(4096)
def _classify_element(
    tag: str, role: str, names: str
) -> tuple[ElementRole, BoilerplateHint]:
    word_sets = (
        []
        if tag in HEADING_TAGS
        else [_words(n) for n in _QUALIFIER_PATTERN.sub("", names).split()]
    )
    hint_words = _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS
    candidates = [words - _LAYOUT_WORDS for words in word_sets if words & hint_words]
    is_content = any(
        words & _CONTENT_WORDS and not words & hint_words for words in word_sets
    )
    is_boilerplate = any(
        w <= hint_words and (len(w) > 1 or w <= _BOILERPLATE_WORDS) for w in candidates
    )
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return ElementRole.CHROME, BoilerplateHint.NONE
    if "main" in (tag, role):
        return ElementRole.MAIN, BoilerplateHint.NONE
    if tag == "form" or is_boilerplate and not is_content:
        return ElementRole.PLAIN, BoilerplateHint.PLAIN
    hint = BoilerplateHint.DOUBTFUL if candidates else BoilerplateHint.NONE
    if "article" in (tag, role):
        return ElementRole.ARTICLE, hint
    if tag == "header" or any("header" in words for words in word_sets):
        return ElementRole.HEADER, hint
    return ElementRole.NAMED_CONTENT if is_content else ElementRole.PLAIN, hint
