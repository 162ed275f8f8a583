"""Parse a possibly malformed HTML page into text blocks and the hashed subtrees that contain them."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

import xxhash

from fieldbook.runtime import register_module_by_value

register_module_by_value(__name__)

# Element roles inferred from the page's markup. FURNITURE marks boilerplate.
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main nav section td".split()
)
_PARAGRAPH_TAGS = "address blockquote caption dd dl dt figcaption figure hr li menu ol p pre summary table th tr ul"
_BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | frozenset(_PARAGRAPH_TAGS.split())
_CHILDLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Optional end tags: start tag -> (open tags it implicitly closes, nested scope tags that prevent the close).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice pagination popup promo related
    share sidebar sponsor sponsored subscribe""".split()
)
_HEADER_WORDS = frozenset(["header", "masthead"])

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ROLE_HINT_ATTRIBUTE = re.compile("class|hidden|id|role|style")
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[a-z]+")
_ANY_BLOCK = "any block"


class Subtree(NamedTuple):
    """An element or text block that spans the page's blocks in the half-open range ``[first, end)``."""

    first: int
    end: int
    digest: int
    tag: str = ""
    role: str | None = None


class Page(NamedTuple):
    """A parsed page. ``subtrees`` is in post-order, and ``linked`` counts the link text characters in each block."""

    blocks: list[str]
    linked: list[int]
    subtrees: list[Subtree]


def text_digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _infer_role(tag: str, attributes: str) -> str | None:
    if tag in _BOILERPLATE_TAGS or tag in _SKIPPED_TAGS:
        return FURNITURE
    if attributes and _ROLE_HINT_ATTRIBUTE.search(attributes := attributes.lower()):
        values = {
            name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in values or "display:none" in values.get("style", "").replace(
            " ", ""
        ):
            return FURNITURE
        # Ignore heading ids, which usually just repeat the heading text.
        hints = f"{values.get('class', '')} {values.get('role', '')} {'' if tag in HEADING_TAGS else values.get('id', '')}"
        words = _WORD.findall(_MODIFIER_CLASS.sub("", hints))
        if not _BOILERPLATE_WORDS.isdisjoint(words) and tag != MAIN:
            return FURNITURE
        if not _HEADER_WORDS.isdisjoint(words):
            return HEADER
        if values.get("role") in (ARTICLE, MAIN):
            return values["role"]
    return tag if tag in (ARTICLE, MAIN, HEADER) else None


class _BlockParser:
    """Non-recursive parser that tracks open elements on a stack, with constant-time lookup by tag name."""

    def __init__(self):
        self.page = Page([], [], [])
        self._open: list[tuple[str, str | None, int]] = []
        self._depths: dict[str, list[int]] = defaultdict(lambda: [-1])
        self._children: list[list[int]] = [[]]
        self._pieces: list[str] = []
        self._n_linked = self._n_muting = 0

    def text(self, fragment: str) -> None:
        if not self._n_muting:
            self._pieces.append(html.unescape(fragment))
            if self._depths["a"][-1] >= 0:
                self._n_linked += len(fragment.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_unless_nested(("p",), ())
            if tag in _IMPLICIT_CLOSE_RULES:
                self._end_unless_nested(*_IMPLICIT_CLOSE_RULES[tag])
            self.end_block()
        if tag == "br":
            self.text(" ")
        if tag in _CHILDLESS_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            return
        role = _infer_role(tag, attributes)
        self._depths[tag].append(len(self._open))
        if tag in _BLOCK_TAGS:
            self._depths[_ANY_BLOCK].append(len(self._open))
            self._children.append([])
        elif role == FURNITURE:
            self._n_muting += 1
        self._open.append((tag, role, len(self.page.blocks)))

    def end(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS:
            self.end_block()
        # A misnested formatting end tag, as in <b><p></b>, must not close the block opened inside it.
        is_formatting = depth >= 0 and not (
            tag in _BLOCK_TAGS or tag == "a" or self._open[depth][1]
        )
        if depth > (self._depths[_ANY_BLOCK][-1] if is_formatting else -1):
            self.close_from(depth)

    def _end_unless_nested(
        self, tags: tuple[str, ...], scopes: tuple[str, ...]
    ) -> None:
        for tag in tags:
            if (depth := self._depths[tag][-1]) >= 0 and all(
                self._depths[scope][-1] < depth for scope in scopes
            ):
                self.close_from(depth)

    def end_block(self) -> None:
        if self._pieces and (block := " ".join("".join(self._pieces).split())):
            blocks, link_char_counts, subtrees = self.page
            self._children[-1].append(digest := text_digest(block))
            subtrees.append(Subtree(len(blocks), len(blocks) + 1, digest))
            blocks.append(block)
            link_char_counts.append(self._n_linked)
        self._pieces, self._n_linked = [], 0

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, role, first_block = self._open.pop()
            self._depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self.end_block()
                self._depths[_ANY_BLOCK].pop()
                if children := self._children.pop():
                    # A single-child wrapper reuses its child's digest, so both count as the same subtree.
                    digest = (
                        children[0]
                        if len(children) == 1
                        else text_digest(f"{tag}{children}")
                    )
                    self._children[-1].append(digest)
                    self.page.subtrees.append(
                        Subtree(first_block, len(self.page.blocks), digest, tag, role)
                    )
            elif role == FURNITURE:
                self._n_muting -= 1


def read_page(markup: str | None) -> Page:
    """Extract a page's visible text. Subtree digests cover tags and text, but not attributes or inline markup."""
    parser = _BlockParser()
    parts = _MARKUP.split((markup or "").removeprefix("\ufeff"))
    parser.text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.close_from(0)
    parser.end_block()
    return parser.page
