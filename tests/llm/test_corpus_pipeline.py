"""The whole chain from raw documents to packed sequences, on small rows made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from songlytics.llm import secrets
from songlytics.llm.tokens import tokenizer_file


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfgklmnprst')}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_every_stage_takes_effect(spark, tmp_path):
    item, good, keyed, long = prose(1, 30), prose(2, 120), prose(3, 120), prose(4, 2500)
    texts = {1: good, 2: good.upper(), 3: good + " end", 4: "too short", 5: None, 6: item + " " + prose(5, 60),
             7: keyed + " token = abcdef0123456789", 8: long}
    spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_str(tokenizer_file())
    expected = {1: good, 7: f"{keyed} {secrets.MASK}", 8: long}
    lengths = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in expected.items()}
    assert {i: sum(r["length"] for r in rows if r["doc_id"] == i) for i in {r["doc_id"] for r in rows}} == lengths

    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
