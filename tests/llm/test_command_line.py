"""Test that CLI commands can be chained, each reading an earlier command's output."""

import os

from jamcast.llm.__main__ import main
from jamcast.llm.tables import TOKENIZER_FILE
from tests.support import collect_sorted_rows


def test_encode_and_pack_produce_same_tokens_from_quality_output(
    spark, tiny_dir, tmp_path
):
    tokenizer_arg = (
        f"--tokenizer={os.path.join(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE)}"
    )
    quality_dir, encoded_dir, packed_dir = (
        str(tmp_path / name) for name in ("judged", "encoded", "packed")
    )
    main(["quality", f"{tiny_dir}/documents.parquet", quality_dir], spark)
    main(["encode", quality_dir, encoded_dir, tokenizer_arg], spark)
    main(
        [
            "pack",
            quality_dir,
            packed_dir,
            tokenizer_arg,
            "--tokens=512",
            "--end-id=49407",
        ],
        spark,
    )
    documents, sequences = (
        collect_sorted_rows(spark.read.parquet(path), "ids")
        for path in (encoded_dir, packed_dir)
    )
    assert max(len(ids) for (ids,) in sequences) == 512
    expected = sorted(token for (ids,) in documents for token in [*ids, 49407])
    assert sorted(token for (ids,) in sequences for token in ids) == expected
