"""CLI for the text operators. Each command reads a Parquet table and writes its result as Parquet."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jamcast.llm import (
    bpe,
    chat,
    fingerprints,
    html_extraction,
    language_model,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    toxicity,
)
from jamcast.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    parser = argparse.ArgumentParser(
        prog="jamcast.llm", description="Prepare text for training."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="new folder for the result")
        for flag, default in options.items():
            if default is None:
                subparser.add_argument(flag, required=True, metavar="PATH")
            else:
                subparser.add_argument(
                    flag, type=int, default=default, help="default: %(default)s"
                )
    args = parser.parse_args(argv)
    input_df = (spark or build_session()).read.parquet(args.input)
    args.command(input_df, args).write.parquet(args.output)


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Replace each page's HTML with its main text."""
    labeller = html_extraction.fit_block_labeller(pages)
    return html_extraction.extract_main_text(pages, labeller).drop("html")


def _score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add toxicity scores and spans using a model trained on the labelled documents."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))


def _score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add quality metrics, the probability of high quality, and a predicted label."""
    metrics_df = quality.add_quality_metrics(docs)
    return quality.score_quality(metrics_df, quality.fit_label_model(metrics_df))


def _near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return near_dedup.drop_near_duplicates(docs, args.shingle_words, args.percent)


def _remove_duplicate_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return substring_dedup.remove_duplicate_spans(docs, args.min_bytes)


def _fingerprint(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its FracMinHash sketch."""
    return docs.withColumn(
        "sketch", fingerprints.compute_sketch("text", scale=args.scale)
    ).drop("text")


def _score(docs: DataFrame, args: Namespace) -> DataFrame:
    """Score documents with a language model trained on a separate corpus."""
    model = language_model.train_language_model(
        docs.sparkSession.read.parquet(args.training)
    )
    return language_model.score_documents(docs, model)


def _score_adaptively(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each text's code length under an adaptive model trained only on that text."""
    return language_model.score_adaptively(docs, args.order)


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each text with its token ids."""
    codec = bpe.load_codec(docs.sparkSession, args.tokenizer)
    return docs.withColumn("ids", bpe.encode("text", codec)).drop("text")


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    codec = bpe.load_codec(docs.sparkSession, args.tokenizer)
    return packing.assemble_sequences(
        packing.pack_documents(docs, codec, args.tokens, args.end_id)
    )


def _render_chat(events: DataFrame, args: Namespace) -> DataFrame:
    """Replay a chat event log and render the conversations with loss spans."""
    return chat.render_conversations(chat.resolve_latest_messages(events))


# Command name -> (handler, options). Each option maps to an int default, or None for a required path.
_COMMANDS = {
    "extract": (_extract, {}),
    "toxicity": (_score_toxicity, {"--labels": None}),
    "quality": (_score_quality, {}),
    "near-dedup": (
        _near_dedup,
        {
            "--shingle-words": near_dedup.SHINGLE_WORDS,
            "--percent": near_dedup.SIMILARITY_PERCENT,
        },
    ),
    "cut-repeats": (
        _remove_duplicate_passages,
        {"--min-bytes": substring_dedup.MIN_BYTES},
    ),
    "fingerprint": (_fingerprint, {"--scale": fingerprints.SCALE}),
    "score": (_score, {"--training": None}),
    "score-adaptively": (_score_adaptively, {"--order": language_model.NGRAM_ORDER}),
    "encode": (_encode, {"--tokenizer": None}),
    "pack": (
        _pack,
        {"--tokenizer": None, "--tokens": packing.SEQUENCE_TOKENS, "--end-id": 0},
    ),
    "chat": (_render_chat, {}),
}

if __name__ == "__main__":
    main()
