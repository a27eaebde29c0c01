"""Fault-tolerant HTML parsing into text blocks, each labelled with its root-to-leaf tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level elements start a new text block. All others are inline and only join a path if they wrap a whole block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
# Block-level elements used for page layout rather than for structuring prose.
LAYOUT_TAGS = frozenset(
    "article aside center div fieldset footer form header main menu nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Void elements have no end tag. Skipped elements contain text that is not part of the page's prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
# Truncates numeric character references to eight digits, which is already outside the Unicode range,
# because Python refuses to parse integers with thousands of digits.
_CHAR_REF_DIGITS_PATTERN = re.compile("(?<=&#)0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class PathElement(NamedTuple):
    """One element of a tag path: its tag, its tokenized class, id and role names, and whether it is hidden."""

    tag: str
    names: frozenset[tuple[str, ...]] = frozenset()
    hidden: bool = False
    # Distinguishes otherwise identical containers (layout elements that hold multiple blocks).
    container_no: int | None = None


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its link count and link text length."""

    path: int
    text: str
    links: int
    link_chars: int


@dataclass
class PageOutline:
    """A page's blocks in document order and its distinct paths. Path 0 is the root, and parents precede children."""

    parents: list[int] = field(default_factory=lambda: [0])
    steps: list[PathElement] = field(default_factory=lambda: [PathElement("body")])
    blocks: list[TextBlock] = field(default_factory=list)

    def add_path(self, parent: int, element: PathElement) -> int:
        """Add a path that extends ``parent`` by one element and return its index."""
        self.parents.append(parent)
        self.steps.append(element)
        return len(self.steps) - 1

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each path's flag to all of its descendants, in place."""
        for path, parent in enumerate(self.parents):
            flags[path] |= flags[parent]
        return flags

    def subtree_totals(self, values: list[int]) -> list[int]:
        """Add each path's value to all of its ancestors, in place."""
        for path in range(len(values) - 1, 0, -1):
            values[self.parents[path]] += values[path]
        return values


@lru_cache(maxsize=4096)
def _parse_path_element(tag: str, attributes: str) -> PathElement:
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are anchors generated from the heading text.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = (
        _NAME_WORD_PATTERN.findall(name)
        for attr in name_attrs
        for name in attrs.get(attr, "").split()
    )
    hidden = (
        tag in _SKIPPED_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return PathElement(
        tag, frozenset(tuple(map(str.lower, words)) for words in names if words), hidden
    )


class _OutlineBuilder:
    """Builds an outline from tag and text events, assigning a separate path to each element."""

    def __init__(self):
        self.outline = PageOutline()
        self._path = 0
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._links = self._link_chars = 0
        self._in_link = False
        # Stack holding the open named inline element, plus one entry per nested element with the same tag.
        self._open_inline: list[PathElement] = []
        # The enclosing named inline element, if any, of each non-blank text fragment in the current block.
        self._wrappers: list[PathElement | None] = []

    def add_text(self, text: str) -> None:
        if not self.outline.steps[self._path].hidden:
            self._pieces.append(
                unescape(
                    _CHAR_REF_DIGITS_PATTERN.sub(r"\1", text) if "&#" in text else text
                )
            )
            if stripped := self._pieces[-1].strip():
                self._link_chars += len(stripped) if self._in_link else 0
                self._wrappers.append(
                    self._open_inline[0] if self._open_inline else None
                )

    def end_block(self) -> None:
        if self._pieces and not self.outline.steps[self._path].hidden:
            text = b" ".join("".join(self._pieces).encode().split()).decode()
            if self._wrappers:
                leaf = self._wrappers[0] if all(self._wrappers) else None
                # Use <a> as the leaf of link-only list items, to distinguish menus from prose lists.
                if (
                    self._link_chars >= len(text)
                    and self.outline.steps[self._path].tag == "li"
                ):
                    leaf = PathElement("a")
                path = self._child(leaf) if leaf else self._path
                self.outline.blocks.append(
                    TextBlock(path, text, self._links, min(self._link_chars, len(text)))
                )
            self._pieces, self._wrappers, self._links, self._link_chars = [], [], 0, 0

    def _child(self, element: PathElement) -> int:
        return self.outline.add_path(self._path, element)

    def _enter(self, element: PathElement) -> None:
        self._path = self._child(
            element._replace(hidden=True)
            if self.outline.steps[self._path].hidden
            else element
        )
        self._open_tags[element.tag] += 1

    def _leave(self) -> str:
        self.end_block()
        tag = self.outline.steps[self._path].tag
        self._open_tags[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._open_inline.clear()
        self._path, self._in_link = self.outline.parents[self._path], False
        return tag

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.outline.steps[self._path].tag in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self._leave()
            self._open_inline.clear()
            self._enter(_parse_path_element(tag, attributes))
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link
            self._start_inline(
                _parse_path_element(tag, attributes)
                if "class" in attributes
                else PathElement(tag)
            )
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            if self._open_tags[tag] or _parse_path_element(tag, attributes).hidden:
                self._enter(PathElement(tag, hidden=True))
            else:
                self._start_inline(_parse_path_element(tag, attributes))

    def _start_inline(self, element: PathElement) -> None:
        if (
            self._open_inline[0].tag == element.tag
            if self._open_inline
            else element.names
        ):
            self._open_inline.append(element)

    def end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._leave() != tag:
                pass
        elif self._open_inline and self._open_inline[0].tag == tag:
            self._open_inline.pop()

    def finish(self) -> None:
        while self._path:
            self._leave()
        self.end_block()


def _merge_equal_paths(page: PageOutline) -> PageOutline:
    """Deduplicate identical paths. Containers stay separate because page columns often have identical markup."""
    block_counts = Counter(block.path for block in page.blocks)
    subtree_block_counts = page.subtree_totals(
        [block_counts[path] for path in range(len(page.steps))]
    )
    merged = PageOutline()
    path_by_key = {}
    merged_paths = [0]
    for path, element in enumerate(page.steps[1:], start=1):
        if element.tag in LAYOUT_TAGS and subtree_block_counts[path] > 1:
            element = element._replace(container_no=path)
        key = merged_paths[page.parents[path]], element
        if key not in path_by_key:
            path_by_key[key] = merged.add_path(*key)
        merged_paths.append(path_by_key[key])
    merged.blocks = [
        block._replace(path=merged_paths[block.path]) for block in page.blocks
    ]
    return merged


def outline(html: str) -> PageOutline:
    """Parse an HTML page into an outline in a single pass.

    Unmatched end tags are ignored. Unclosed elements are closed with their parent or at the end of the page.
    """
    builder, position = _OutlineBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.finish()
    return _merge_equal_paths(builder.outline)
