"""SentencePiece coding against the sentencepiece library itself."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from finlens.llm import sentencepiece_bpe


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(model: sentencepiece.SentencePieceProcessor) -> list[str]:
    """Random texts made up for the test: characters that merge often, white space, other scripts, joined tokens."""
    rng = random.Random(5)
    alphabets = ["ab ", "aeinrst", " ▁a", "0123456789abcdef", "=-#* ", "日本語の中国人 ", "éàü ñaeiou\n\t 🎉你\x00"]
    texts = ["".join(rng.choice(a) for _ in range(rng.randrange(300))) for a in alphabets for _ in range(100)]
    tokens = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.get_piece_size())]
    texts += ["".join(rng.choice(tokens) for _ in range(rng.randrange(60))) for _ in range(300)]
    return texts + ["", " ", " " * 16, " " * 33 + "\n" + " " * 31, " " * 200_000, "x" * 100_000, "<s> </s> <0x0A>"]


def test_ids_and_texts_equal_the_library(spark, model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = [*made_up_texts(model), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("ids", F.lit("another column"))
    coded = sentencepiece_bpe.decode(sentencepiece_bpe.encode(rows, model_file), model_file).collect()
    assert len(coded) == len(texts)
    for row in coded:
        expected = [*model.encode(texts[row["doc_id"]] or ""), model.eos_id()]
        assert row["ids"] == expected
        assert row["decoded"] == model.decode(expected)


def test_no_documents_give_no_rows(spark, model_file):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert sentencepiece_bpe.decode(sentencepiece_bpe.encode(empty, model_file), model_file).collect() == []
