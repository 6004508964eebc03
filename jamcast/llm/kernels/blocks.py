"""Split HTML into leaf text blocks and extract a feature vector for each block.

The parser accepts any input. It ignores unmatched end tags, closes unclosed elements, and does not
recurse, so malformed or deeply nested pages are parsed in linear time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jamcast.llm.kernels.ragged import lengths_to_offsets, parent_indices
from jamcast.llm.kernels.text import Texts

WORD_BUCKETS = 32

# HTML elements, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Tag groups encoded in the tag path features. Any other tag is treated as a generic container.
_TAG_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl",
    "li dd dt",
    "table",
    "td th",
    "blockquote pre",
)
_GROUP_BIT = {
    tag: 1 << bit for bit, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Each vector starts with the markup hints: whether the block is boilerplate, is inside or outside
# the main content, and whether that content is marked by a weaker signal than an article element.
FURNITURE, CONTENT, OUTSIDE_CONTENT, LOOSELY_MARKED = range(4)
# Content ranks: how strongly the markup identifies an element as main content.
_NAMED, _MAIN, _ARTICLE = 1, 2, 3


class Blocks(NamedTuple):
    """Block texts and feature vectors in document order, with the start offset of each page."""

    texts: pa.Array
    vectors: np.ndarray
    offsets: np.ndarray


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    path: int = 0
    depth: int = 0
    is_furniture: bool = False
    content_rank: int = 0
    holds_headline: bool = False
    n_chars: int = 0


class _Leaf(NamedTuple):
    text: str
    element: _Element
    link_share: float
    n_closed: int
    n_opened: int


def parse_blocks(pages: Sequence[str | None]) -> Blocks:
    """Parse pages into text blocks with tag path, structural and hashed bag-of-words features."""
    texts, rows, n_blocks = [], [], []
    for page in pages:
        elements, leaves = _scan(page or "")
        texts += [leaf.text for leaf in leaves]
        rows += _extract_leaf_features(elements, leaves)
        n_blocks.append(len(leaves))
    text_array = pa.array(texts, pa.string())
    raw_features = np.array(rows, np.float32).reshape(-1, 15)
    tag_bits = raw_features[:, -2:, None].astype(int) >> np.arange(len(_TAG_GROUPS)) & 1
    feature_groups = [
        raw_features[:, :-5],
        np.log1p(np.minimum(raw_features[:, -5:-2], (4, 4, 1000))) / (1.6, 1.6, 7),
        tag_bits.reshape(-1, 2 * len(_TAG_GROUPS)),
        _word_vectors(text_array),
    ]
    return Blocks(
        text_array,
        np.hstack(feature_groups, dtype=np.float32),
        lengths_to_offsets(n_blocks),
    )


def _scan(page: str) -> tuple[list[_Element], list[_Leaf]]:
    """Return a page's block-level elements in document order and the text between their tags."""
    current = _Element("")
    elements, leaves, open_counts = [current], [], Counter()
    text_parts, n_link_chars, in_link, min_depth = [], 0, False, 0

    def flush_leaf() -> None:
        nonlocal n_link_chars, min_depth
        if text := " ".join("".join(text_parts).split()):
            n_closed = leaves[-1].element.depth - min_depth if leaves else 0
            link_density = min(n_link_chars / len(text), 1.0)
            leaves.append(
                _Leaf(text, current, link_density, n_closed, current.depth - min_depth)
            )
            min_depth = current.depth
        text_parts.clear()
        n_link_chars = 0

    def close_element() -> str:
        nonlocal current, min_depth, in_link
        tag, current, in_link = current.tag, current.parent, False
        open_counts[tag] -= 1
        min_depth = min(min_depth, current.depth)
        return tag

    tokens = _MARKUP_PATTERN.split(page)
    for text, slash, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            text_parts.append(html.unescape(text))
            n_link_chars += len(text) * in_link
        if not tag:
            continue
        if (tag := tag.lower()) == "a":
            in_link = not slash
        elif tag == "br":
            text_parts.append(" ")
        elif slash:
            if open_counts[tag]:
                flush_leaf()
                while close_element() != tag:
                    pass
        elif tag not in _INLINE_TAGS or (
            attributes
            and current.tag != "pre"
            and _parse_attribute_hints(attributes)[0]
        ):
            if text_parts:
                flush_leaf()
            is_block = tag not in _INLINE_TAGS
            while (current.tag == "p" and is_block) or tag in _IMPLICITLY_CLOSED_BY.get(
                current.tag, ()
            ):
                close_element()
            if tag not in _VOID_TAGS:
                elements.append(current := _open_element(tag, attributes, current))
                open_counts[tag] += 1
    text_parts.append(html.unescape(tokens[-1]))
    flush_leaf()
    return elements, leaves


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    use_attributes = attributes and tag not in ("html", "body")
    is_boilerplate, words = (
        _parse_attribute_hints(attributes) if use_attributes else (False, ())
    )
    is_page_header = (
        tag == "header" or "header" in words
    ) and _CONTENT_WORDS.isdisjoint(words)
    attribute_rank = 0 if _CONTENT_WORDS.isdisjoint(words) else _NAMED
    rank = {"article": _ARTICLE, "main": _MAIN}.get(tag, attribute_rank)
    return _Element(
        tag,
        parent,
        parent.path | _GROUP_BIT.get(tag, 0),
        parent.depth + 1,
        is_boilerplate
        or tag in _BOILERPLATE_TAGS
        or (is_page_header and parent.content_rank < _MAIN),
        max(rank, parent.content_rank),
    )


def _parse_attribute_hints(attributes: str) -> tuple[bool, set[str]]:
    """Return whether an element is hidden or boilerplate, and its class, id and role keywords."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _LAYOUT_MODIFIER_PATTERN.sub(
        "", " ".join(values.get(key, "") for key in ("class", "id", "role"))
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words), words


def _extract_leaf_features(
    elements: list[_Element], leaves: list[_Leaf]
) -> list[tuple]:
    """Return a row per leaf: markup hints, ratios and flags, three counts and two tag bitmasks."""
    for leaf in leaves:
        leaf.element.n_chars += len(leaf.text)
        leaf.element.holds_headline = leaf.element.tag == "h1"
    for element in reversed(elements[1:]):
        element.parent.n_chars += element.n_chars
        element.parent.holds_headline |= element.holds_headline
    total_chars = elements[0].n_chars
    for element in elements[1:]:
        is_page_wrapper = element.holds_headline and element.n_chars > total_chars / 2
        element.is_furniture = element.parent.is_furniture or (
            element.is_furniture and not is_page_wrapper
        )

    ranks = (
        leaf.element.content_rank for leaf in leaves if not leaf.element.is_furniture
    )
    max_rank = max(ranks, default=0)
    # Treat the headline as content even when it appears just before the content container.
    h1_elements = (
        element
        for element in elements
        if element.tag == "h1" and not element.is_furniture
    )
    headline = max(h1_elements, key=lambda element: element.content_rank, default=None)
    if max_rank == _ARTICLE and headline and not headline.content_rank:
        headline = None
    rows, seen_headline = [], False
    for text, element, link_density, n_closed, n_opened in leaves:
        parent = element.parent or element
        seen_headline |= element.tag == "h1"
        rank = max_rank if element is headline else element.content_rank
        rows.append(
            (
                element.is_furniture,
                0 < max_rank <= rank,
                rank < max_rank,
                0 < max_rank < _ARTICLE,
                link_density,
                parent.n_chars / total_chars,
                len(text) / parent.n_chars,
                parent.holds_headline,
                seen_headline,
                text[-1] in ".!?",
                n_closed,
                n_opened,
                len(text),
                element.path,
                _GROUP_BIT.get(element.tag, 0),
            )
        )
    return rows


def _word_vectors(text_array: pa.Array) -> np.ndarray:
    """Return each block's normalized term frequencies, using feature hashing.

    Short blocks give noisy estimates, so their frequencies are shrunk towards zero.
    """
    texts = Texts(text_array, lower_ascii=True)
    starts, ends, offsets = texts.words()
    buckets = (texts.hash(starts, ends) % WORD_BUCKETS).view(np.int64)
    flat_indices = parent_indices(offsets) * WORD_BUCKETS + buckets
    counts = np.bincount(
        flat_indices, minlength=len(text_array) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    return counts / (np.diff(offsets)[:, None] + WORD_BUCKETS)
