"""Each pipeline stage removes only the test data it is meant to filter out.

The documents, including the insults they contain, are synthetic.
"""

import random
from collections import defaultdict

import corpus_pipeline
from jamcast.llm.frames import materialize
from jamcast.llm.tables import CORPUS_TABLES, read_corpus
from tests.llm.samples import replace_random_words, random_text
from tests.llm.test_bpe import library_ids
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import write_stream_input, collect_sorted_rows

CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "row",
    "n_words",
    "identity",
    "key",
    "repeats",
    "length",
]


def write_corpus(corpus_dir, rows, labels):
    documents = [(doc_id, text, None, "made_up", None) for doc_id, text in rows]
    write_stream_input(
        corpus_dir / "documents.parquet", CORPUS_TABLES["documents"], documents
    )
    write_stream_input(corpus_dir / "labels.parquet", CORPUS_TABLES["labels"], labels)
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean = {doc_id: random_text(rng, 150) for doc_id in [None, *range(120)]} | {
        120: random_text(rng, 3000)
    }
    toxic = {doc_id: generate_toxic_text(rng) for doc_id in range(200, 240)}
    low_quality = {
        300: None,
        301: "",
        302: "spam " * 200,
        303: random_text(rng, 90).replace(" ", "### "),
    }
    duplicates = {400: clean[1], 401: replace_random_words(rng, clean[2], 1)}
    unique_text = random_text(rng, 100)
    passage = " ".join(clean[3].split()[20:80])
    rows = [
        *(clean | toxic | low_quality | duplicates).items(),
        (500, f"{unique_text}\n{passage}"),
        (5, clean[5]),
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in [*range(100), *range(200, 230)]
    ]
    corpus_dir = write_corpus(tmp_path, rows, labels)

    docs_df = read_corpus(spark, corpus_dir, "documents")
    docs_df = docs_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), removed in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, duplicates, {}]
    ):
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, remaining_ids = result_df, remaining_ids - set(removed)
        assert set(collect_sorted_rows(docs_df, "doc_id", *CONFLICTING_COLUMNS)) == {
            (doc_id, *["mine"] * len(CONFLICTING_COLUMNS)) for doc_id in remaining_ids
        }
    expected = clean | {500: f"{unique_text}\n"}
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected.items()
    ]

    tokens_by_doc = defaultdict(list)
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    for doc_id, _, token_ids in collect_sorted_rows(
        pieces_df, "doc_id", "piece", "ids"
    ):
        tokens_by_doc[doc_id] += token_ids
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in expected.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert not collect_sorted_rows(
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))
    )
