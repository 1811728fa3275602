"""Parse HTML into a sequence of leaf blocks: text spans not interrupted by a block-level tag."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements, grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav noscript ol option p pre section select summary table tbody td textarea tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
UNRENDERED_TAGS = frozenset("iframe script style svg template title".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"button", "noscript", "select", "textarea"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
NAMING_ATTRIBUTES = frozenset("class id role itemprop aria-label".split())
# Attribute words also emit a prefix of this length, so that "commentlist" matches "comment".
STEM_LENGTH = 7
ARTICLE_TAGS = frozenset("article h1 main".split())
# As in browsers, elements nested deeper than this are flattened into their ancestor.
MAX_DEPTH = 512

# References this long are not valid code points, and int() rejects thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
# Names such as "has-sidebar" or "tag-social" describe an element's content rather than its role.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![A-Za-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block(NamedTuple):
    """A text block and its features.

    ``cues`` encode the ancestor tags and attribute words, the leaf tag, word count and link
    density, and the DOM distance from the previous block.
    """

    text: str
    cues: tuple[str, ...]


@dataclass(frozen=True, slots=True)
class _Element:
    tag: str
    path: frozenset[str]
    block_depth: int
    rendered: bool


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return non-blank blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_block()
    return _remove_page_form_cues(parser.blocks, parser.article_form)


def _remove_page_form_cues(
    blocks: list[Block], form_cues: frozenset[str]
) -> list[Block]:
    """Drop the cues of a form that wraps the article and most of the text; they carry no signal."""
    form_chars = sum(
        len(block.text)
        for block in blocks
        if form_cues and form_cues.issubset(block.cues)
    )
    if 2 * form_chars <= sum(len(block.text) for block in blocks):
        return blocks
    return [
        Block(text, tuple(cue for cue in cues if cue not in form_cues))
        for text, cues in blocks
    ]


def _extract_cues(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    names = " ".join(value or "" for name, value in attrs if name in NAMING_ATTRIBUTES)
    words = [
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
    ]
    return {
        f"<{tag}",
        *(f".{variant}" for word in words for variant in (word, word[:STEM_LENGTH])),
    }


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        # Path cues of a form that contains an article or its title.
        self.article_form: frozenset[str] = frozenset()
        self._open = [_Element("", frozenset(), 0, True)]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[str] = []
        self._linked_chars = 0
        self._line_is_blank = False
        # (depth, element) of the outermost element directly containing text of the current block.
        self._holder: tuple[int, _Element] | None = None
        self._previous_depth = self._common_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and self._open[-1].rendered:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(
                self._open[self._open[-1].block_depth].tag, ()
            ):
                self._close_from(self._open[-1].block_depth)
        elif tag == "br":
            self._break_line()
        if tag in VOID_TAGS or len(self._open) > MAX_DEPTH + (tag in UNRENDERED_TAGS):
            return
        parent = self._open[-1]
        if tag in ARTICLE_TAGS and self._open_tags["form"]:
            self.article_form = next(
                elem.path for elem in self._open if elem.tag == "form"
            )
        # Skip root elements, whose classes (such as "left-sidebar") describe the whole page layout.
        path = (
            parent.path
            if tag in ("html", "body")
            else parent.path | _extract_cues(tag, attrs)
        )
        depth = len(self._open) if tag in BLOCK_TAGS else parent.block_depth
        self._open.append(
            _Element(tag, path, depth, parent.rendered and tag not in UNRENDERED_TAGS)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and (self._open[-1].rendered or self._open_tags[tag]):
            self.end_block()
        if not self._open_tags[tag]:
            return
        depth = next(
            i for i in range(len(self._open) - 1, 0, -1) if self._open[i].tag == tag
        )
        closes_blocks = tag in BLOCK_TAGS or tag in UNRENDERED_TAGS
        if closes_blocks or depth > self._open[-1].block_depth:
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].rendered:
            return
        self._runs.append(data)
        if data.strip():
            self._line_is_blank = False
            self._linked_chars += len(data) if self._open_tags["a"] else 0
            if self._holder is None or len(self._open) < self._holder[0]:
                self._holder = len(self._open), self._open[-1]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; some HTMLParser versions raise instead."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._holder is not None:
            words = "".join(self._runs).split()
            text = " ".join(words)
            depth = self._open[-1].block_depth
            structural_cues = (
                f"leaf:{self._open[depth].tag}",
                f"words:{min(len(words).bit_length(), 7)}",
                f"links:{min(3 * self._linked_chars // len(text), 2)}",
                f"up:{min(self._previous_depth - self._common_depth, 4)}",
                f"down:{min(depth - self._common_depth, 4)}",
            )
            self.blocks.append(
                Block(text, (*sorted(self._holder[1].path), *structural_cues))
            )
            self._previous_depth = self._common_depth = depth
        self._runs, self._linked_chars, self._holder = [], 0, None

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and a blank line as a block boundary."""
        if self._line_is_blank:
            self.end_block()
        self._runs.append(" ")
        self._line_is_blank = True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1
        self._common_depth = min(self._common_depth, depth - 1)
