"""Extract the main text of web pages with a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks. A bidirectional LSTM reads a feature vector of
each block's tag path and hashed words, so every prediction uses the whole page as context
(Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020).
The network has a few thousand weights and is serialized with the tasks. Extraction needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from jamcast.llm.frames import fit_on_sample, apply_in_slices, with_struct_fields
from jamcast.llm.kernels.blocks import parse_blocks
from jamcast.llm.kernels.layouts import PageSynthesizer, generate_training_batches
from jamcast.llm.kernels.lstm import Network, init_network, train
from jamcast.llm.kernels.ragged import to_list_array, to_struct_array

MAX_TRAINING_PAGES = 400
MAX_TRAINING_BYTES = 2**23
MAX_SYNTHESIS_SOURCE_PAGES = 50
SYNTHETIC_PAGES = 1600
TRAINING_STEPS = 400


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
    seed: int = 0,
) -> Network:
    """Train the block labeller on a sample of ``html``, deriving labels from semantic markup.

    The sample is capped by ``max_pages`` and ``max_bytes`` and selected by hash, so the same pages
    produce the same network. Empty input still yields a usable one, trained on synthetic pages only.
    """

    def fit(table: pa.Table) -> Network:
        sample = table["html"].to_pylist()
        synthesizer = PageSynthesizer(
            parse_blocks(sample[:MAX_SYNTHESIS_SOURCE_PAGES]).texts.to_pylist(), seed
        )
        blocks = parse_blocks(
            sample + [synthesizer.page() for _ in range(SYNTHETIC_PAGES)]
        )
        rng = np.random.default_rng(seed)
        network = init_network(blocks.vectors.shape[1], rng)
        return train(network, generate_training_batches(blocks, rng), TRAINING_STEPS)

    return fit_on_sample(pages.select("html"), "html", max_pages, max_bytes, fit)


def extract_main_text(pages: DataFrame, labeller: Network) -> DataFrame:
    """Add or replace ``text``, ``n_chars``, ``n_blocks`` and ``n_kept_blocks``, based on ``html``.

    Pages are never truncated. The text is the main article, excluding menus, headers, footers,
    sidebars, notices, ads, forms, scripts and reader comments. Character references are decoded,
    whitespace is collapsed, and blocks are joined with a single space in document order.

    A null page, or one with no article, yields an empty string. Rows are processed independently.
    """

    def extract(column: pa.Array) -> pa.StructArray:
        blocks = parse_blocks(column.to_pylist())
        content_indices = np.flatnonzero(
            labeller.probabilities(blocks.vectors, blocks.offsets) >= 0.5
        )
        offsets = np.searchsorted(content_indices, blocks.offsets)
        return to_struct_array(
            text=pc.binary_join(
                to_list_array(blocks.texts.take(content_indices), offsets), " "
            ),
            n_blocks=np.diff(blocks.offsets),
            n_kept_blocks=np.diff(offsets),
        )

    extracted = apply_in_slices(
        extract, "html", "text string, n_blocks long, n_kept_blocks long"
    )
    return with_struct_fields(pages, extracted).withColumn(
        "n_chars", length("text").cast("long")
    )
