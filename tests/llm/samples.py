"""Small synthetic corpora for the tests."""

import random
import re

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two",
    "\x00\x00 \x00",
    "naïve café 東京 😀 ΣΑΣ İ a b é \x1c \x85",
    "x" * 3000,
    "again " * 400,
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random nonsense words."""
    syllables = "an be co di el fa gu hi jo ka lu mé no pi ro su ta vi wo zü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_documents_df(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows with three partitions."""
    return frame(spark, DOCS_SCHEMA, rows).repartition(3)
