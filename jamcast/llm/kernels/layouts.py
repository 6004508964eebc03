"""Generate weakly supervised training data for the block classifier, with no manual labels.

Labels come from markup that identifies blocks as boilerplate or content. These hints are often
masked during training, so the model generalizes to pages without them. Because a sample may cover
only a few sites, its text is also used to generate synthetic pages with many other layouts.
"""

from __future__ import annotations

import html
from collections.abc import Callable, Iterator, Sequence
from random import Random

import numpy as np

from jamcast.llm.kernels.blocks import (
    CONTENT,
    FURNITURE,
    LOOSELY_MARKED,
    OUTSIDE_CONTENT,
    Blocks,
)
from jamcast.llm.kernels.ragged import lengths_to_offsets, parent_indices, concat_ranges

PAGES_PER_BATCH = 24
BLOCKS_PER_EXAMPLE = 64

_FILLER_WORDS = 2000
# Probability of applying each markup augmentation to a page.
_AUGMENTATION_PROBABILITIES = {
    "none": 0.22,
    "no clues": 0.33,
    "only furniture named": 0.12,
    "only content named": 0.11,
    "content loosely named": 0.12,
    "everything called content": 0.1,
}


def generate_training_batches(
    blocks: Blocks, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield ``(vectors, offsets, labels, weights)`` batches indefinitely.

    Blocks whose original markup provides no label get a weight of 0.
    """
    is_boilerplate, is_content, is_outside = blocks.vectors.T[
        [FURNITURE, CONTENT, OUTSIDE_CONTENT]
    ]
    labels = is_content * (1 - is_boilerplate)
    has_label = is_boilerplate + is_content + is_outside > 0
    n_blocks = np.diff(blocks.offsets)
    while True:
        pages = rng.choice(np.flatnonzero(n_blocks), PAGES_PER_BATCH)
        lengths = np.minimum(n_blocks[pages], BLOCKS_PER_EXAMPLE)
        # Randomly crop long pages, sampling the start, middle and end with equal probability.
        crop_starts = (n_blocks[pages] - lengths) * np.clip(
            rng.uniform(-1, 2, len(pages)), 0, 1
        )
        row_indices = concat_ranges(
            blocks.offsets[pages] + crop_starts.astype(int), lengths
        )
        vectors = blocks.vectors[row_indices]
        offsets = lengths_to_offsets(lengths)
        augmentations = rng.choice(
            list(_AUGMENTATION_PROBABILITIES),
            len(pages),
            p=list(_AUGMENTATION_PROBABILITIES.values()),
        )
        _augment_markup_features(vectors, augmentations[parent_indices(offsets)])
        yield vectors, offsets, labels[row_indices], has_label[row_indices] / len(
            row_indices
        )


def _augment_markup_features(vectors: np.ndarray, augmentations: np.ndarray) -> None:
    vectors[augmentations == "no clues", : LOOSELY_MARKED + 1] = 0
    vectors[augmentations == "only furniture named", CONTENT : LOOSELY_MARKED + 1] = 0
    vectors[
        (augmentations == "only content named") & (vectors[:, OUTSIDE_CONTENT] > 0),
        FURNITURE,
    ] = 0
    vectors[augmentations == "content loosely named", LOOSELY_MARKED] = 1
    vectors[augmentations == "everything called content", : LOOSELY_MARKED + 1] = (
        0,
        1,
        0,
        1,
    )


class PageSynthesizer:
    """Generates random page layouts from sampled text, with markup that labels every section."""

    def __init__(self, texts: Sequence[str], seed: int) -> None:
        self.random = Random(seed)
        # Filler words cover every hash bucket, even when the sample has little text.
        filler_words = [f"w{i}" + "." * (i % 6 == 0) for i in range(_FILLER_WORDS)]
        self.words = html.escape(" ".join(texts)).split() + filler_words

    def page(self) -> str:
        """Generate an HTML page with an article surrounded by boilerplate."""
        header = self._some(
            self._notice, self._masthead, self._menu, self._advert, self._sidebar
        )
        aside = self._some(self._comments, self._sidebar, self._form, self._advert)
        footer = self._some(self._footer, self._footer, self._notice)
        if self.random.random() < 0.15:
            body = f"{self._cell(self._menu())}<td>{self._article()}{self._cell(aside)}"
            return f"<table><tr>{self._cell(header)}<tr>{body}<tr>{self._cell(footer)}</table>"
        body = self._wrapped(self._article() + aside)
        return f"<html><body>{self._wrapped(header + body + footer)}</body></html>"

    def _article(self) -> str:
        choice = self.random.choice
        paragraph_template = choice(["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br><br>"])
        title_template = choice(
            ["<h1>{}</h1>"] * 5 + ["<h2>{}</h2>", "<div>{}</div>", ""]
        )
        parts = [self._wrapped(title_template.format(self._phrase(1, 12)))]
        body = []
        for _ in range(choice([1, 1, 2, 3, 4, 6, 9, 14])):
            body.append(paragraph_template.format(self._prose()))
            if self.random.random() < 0.25:
                body.append(choice([self._insert, self._insert, self._advert])())
        parts.append(self._wrapped("".join(body)))
        if self.random.random() < 0.35:
            builders = [
                self._comments,
                self._menu,
                self._form,
                self._sidebar,
                self._footer,
            ]
            parts.append(choice([*builders, self._notice, self._advert])())
        return f"<article>{''.join(parts)}</article>"

    def _insert(self) -> str:
        return self.random.choice(
            [
                f"<h2>{self._phrase(1, 8)}</h2><p>{self._prose()}</p>",
                f"<ul>{self._list('<li>{}</li>', 14)}</ul>",
                f"<table><tr>{self._list('<td>{}</td>', 4)}</tr></table>",
                f"<blockquote>{self._prose()}</blockquote>",
                f"<p>{self._phrase(0, 30)} <a>{self._phrase(1, 5)}</a> {self._phrase(0, 9)}</p>",
            ]
        )

    def _masthead(self) -> str:
        template = self.random.choice(
            ["<a>{}</a>", "<h1><a>{}</a></h1>", "<p>{}</p>", "{}"]
        )
        return f"<header>{template.format(self._phrase(1, 8))}{self._some(self._menu)}</header>"

    def _menu(self) -> str:
        if self.random.random() < 0.6:
            return f"<nav><ul>{self._list('<li><a>{}</a></li>', 2)}</ul></nav>"
        template = self.random.choice(["<a>{}</a> | ", "<div><a>{}</a></div>"])
        return f"<nav>{self._list(template, 2)}</nav>"

    def _sidebar(self) -> str:
        items = self.random.choice(
            [
                f"<ul>{self._list('<li><a>{}</a></li>', 9)}</ul>",
                self._list("<p>{}.</p>", 25),
            ]
        )
        return f"<aside><h3>{self._phrase(0, 3)}</h3>{items}</aside>"

    def _comments(self) -> str:
        template = self.random.choice(
            [
                "<div><b>{}</b><p>{}</p></div>",
                "<li><a>{}</a> {}</li>",
                "<div><p>{} {}</p></div>",
            ]
        )
        comments = (
            template.format(self._phrase(1, 3), self._prose())
            for _ in range(self.random.randint(1, 5))
        )
        return f'<section id="comments"><h3>{self._phrase(0, 3)}</h3>{"".join(comments)}</section>'

    def _advert(self) -> str:
        template = self.random.choice(["{}", "<a>{}</a>", "<p><a>{}</a></p>"])
        return f'<div class="ad">{template.format(self._phrase(2, 18))}</div>'

    def _notice(self) -> str:
        tag = self.random.choice(["div", "p"])
        text = f"{self._phrase(5, 30)}. <a>{self._phrase(0, 2)}</a>"
        return f'<div class="notice"><{tag}>{text}</{tag}></div>'

    def _form(self) -> str:
        return f"<form><p>{self._phrase(0, 12)}</p>{self._list('<label>{}</label>', 3)}</form>"

    def _footer(self) -> str:
        template = self.random.choice(["{}", "<p>{}</p>"])
        return f"<footer>{self._some(self._menu)}{template.format(self._phrase(3, 25))}</footer>"

    def _cell(self, markup: str) -> str:
        content = self.random.choice(
            [markup, self._phrase(2, 20), self._list("<a>{}</a><br>", 2)]
        )
        return f'<td class="side">{content}'

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self.random.random() < 0.4)

    def _wrapped(self, markup: str) -> str:
        return f"<div>{markup}</div>" if self.random.random() < 0.35 else markup

    def _list(self, template: str, max_words: int) -> str:
        n_items = self.random.randint(2, 6)
        return "".join(
            template.format(self._phrase(1, max_words)) for _ in range(n_items)
        )

    def _prose(self) -> str:
        return self._phrase(
            1, self.random.choice([12, 60, 60, 120, 300])
        ) + self.random.choice("...?\n")

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )
