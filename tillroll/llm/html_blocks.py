"""Split a web page into text blocks, tolerating malformed HTML."""

import functools
import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple


class Region(IntEnum):
    """Page region type inferred from the markup. ``FURNITURE`` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    CONTENT = 2
    ARTICLE = 3


class Block(NamedTuple):
    text: str
    link_density: float
    region: Region
    heading_level: int
    container: int
    # Number of ancestor containers shared with the previous block.
    shared_depth: int


# HTML tags grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav"
    " section".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_LEVELS.keys()
    | frozenset(
        "address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary"
        " table tbody td tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template"
    " video".split()
)
# ARIA roles and class/id keywords that sites commonly use to label page regions.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies reply share sharing sidebar signup social"
    " sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_STATE_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")

# Each alternative can also terminate at the end of the input, so matching never backtracks.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
      | [!?/][^>]*>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
# These are not valid code points, and the longest exceed Python's integer parsing limit.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def split_blocks(page: str, unwrap: bool = False) -> list[Block]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    An article nested in boilerplate is assumed to be a teaser or comment and is classified as
    boilerplate, unless ``unwrap`` is set.
    """
    splitter, position = _BlockSplitter(unwrap), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            splitter.add_text(page[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            splitter.close(tag.lower())
        elif tag:
            splitter.open(tag.lower(), attributes, position)
    splitter.add_text(page[position:])
    splitter.end_block()
    return splitter.blocks


class _Element(NamedTuple):
    tag: str = ""
    region: Region = Region.UNMARKED
    # Region for a nested <h1>. An article's own header is boilerplate except for its title.
    title_region: Region = Region.UNMARKED
    in_link: bool = False
    heading_level: int = 0
    container: int = 0
    depth: int = 0


class _BlockSplitter:
    def __init__(self, unwrap: bool):
        self.blocks: list[Block] = []
        self._unwrap = unwrap
        self._stack, self._open = [_Element()], Counter()
        self._runs: list[tuple[str, _Element]] = []
        self._after_break = False
        self._shared_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
        self._runs.append((text, self._stack[-1]))
        self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str, position: int) -> None:
        if (
            tag == "br"
        ):  # A single <br> is whitespace; two in a row are a paragraph break.
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self.close("p")
        if tag == "a" or (tag in _SIBLING_CLOSED_TAGS and self._stack[-1].tag == tag):
            self.close(tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        self._open[tag] += 1
        self._stack.append(
            _Element(
                tag,
                *_resolve_regions(tag, attributes, parent, self._unwrap),
                in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
                heading_level=_HEADING_LEVELS.get(tag, parent.heading_level),
                container=position if tag in _CONTAINER_TAGS else parent.container,
                depth=parent.depth + (tag in _CONTAINER_TAGS),
            )
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            self._open[self._stack.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._stack[-1].depth)

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        # Strip inline boilerplate, such as a button, from blocks that also contain other text.
        content_runs = [run for run in runs if run[1].region is not Region.FURNITURE]
        runs = content_runs if any(text.strip() for text, _ in content_runs) else runs
        if text := " ".join("".join([text for text, _ in runs]).split()):
            link_chars = sum(
                len(" ".join(text.split())) for text, element in runs if element.in_link
            )
            first = next(element for text, element in runs if text.strip())
            metadata = (
                first.region,
                first.heading_level,
                first.container,
                self._shared_depth,
            )
            self.blocks.append(Block(text, link_chars / len(text), *metadata))
            self._shared_depth = first.depth


def _resolve_regions(
    tag: str, attributes: str, parent: _Element, unwrap: bool
) -> tuple[Region, Region]:
    """Return the region of a new element and the region of any title nested in it."""
    if tag == "h1":
        return parent.title_region, parent.title_region
    declared, is_header = _get_declared_region(tag, attributes)
    if declared is Region.UNMARKED:
        return parent.region, parent.title_region
    if declared is Region.FURNITURE:
        is_content_header = is_header and parent.title_region >= Region.CONTENT
        return declared, parent.title_region if is_content_header else declared
    if parent.region is Region.FURNITURE and not (unwrap or tag == "main"):
        return parent.region, parent.title_region
    return (max(declared, parent.region),) * 2


@functools.lru_cache(maxsize=4096)
def _get_declared_region(tag: str, attributes: str) -> tuple[Region, bool]:
    """Return the region implied by an element's tag and attributes, and whether it is a header."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    names = [name for name in names if not name.startswith(_STATE_PREFIXES)]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    role = attrs.get("role", "").lower()
    if tag in ("html", "body"):
        return Region.UNMARKED, False
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
        or (tag in _BLOCK_TAGS and tag != "main" and words & _BOILERPLATE_WORDS)
    ):
        return Region.FURNITURE, tag == "header" or "header" in words
    if "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
        return Region.ARTICLE, False
    if "main" in (tag, role) or (tag in _CONTAINER_TAGS and words & _CONTENT_WORDS):
        return Region.CONTENT, False
    return Region.UNMARKED, False
