"""Counts of chunked texts against encoding them in one piece."""

import os
import random

import pytest
import sentencepiece

from quarry.llm.tokencounts import count_tokens
from tests.llm.helpers import documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
def test_chunks_give_the_whole_count(spark):
    rng = random.Random(6)
    parts = ["the ", "Straße ", "  ", "\n", "<s>", "漢字", "é ", "unbelievable ", "\t", "x" * 40, "😀", "</s> ", "1234 "]
    texts = ["".join(rng.choice(parts) for _ in range(n)) for n in (0, 1, 5, 50, 300, 900, 2500)]
    texts += ["a" * 3000, " " * 2000, "漢字" * 1500, "word " * 700, None]
    rows = [*enumerate(texts), (3, texts[6]), (None, texts[5]), (6, texts[6])]
    got = count_tokens(documents(spark, rows, extra=True), MODEL, chunk_chars=400, overlap=30).collect()
    sp = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = [(i, len((t or "").encode()), len(sp.encode(t or ""))) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(documents(spark, []), MODEL).count() == 0
