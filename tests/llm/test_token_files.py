"""Token ids against the library's own, and files of ids read back whole and one by one."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crossbar.llm import jobs, token_files, token_ids

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str]:
    """Made-up texts from pieces that byte-level tokenizers treat in special ways."""
    rng = random.Random(8)
    pieces = ["the", "It", "'s", "'ll", "'re", "'", "''s", "don't", "l'eau", "'st", "12", "3²", "½", " ", "  ", "\n", "\n\n", "\t", " ", "\x85"]
    pieces += ["...", "***", "_", "_a_", "é", "ß", "ñandú", "-", "€", "漢字", "\x1c", "<|endoftext|>", "", "🙂", "'S", "'ve'", "'l", "x'"]
    return ["".join(rng.choice(pieces) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(30))) for _ in range(3000)]


@pytest.mark.parametrize("window", [40, 4_000_000])
def test_ids_equal_the_library(monkeypatch, window):
    monkeypatch.setattr(token_ids, "WINDOW", window)
    monkeypatch.setattr(token_ids, "MOST_WORDS", 50)
    texts = ["", " ", "'s", "a"] + made_up_texts()
    if window == 40:  # Texts cut into windows must not hold a special token across a cut.
        texts = [t.replace("<|endoftext|>", "") for t in texts]
    want = [e.ids for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in token_ids._encoded(texts, TOKENIZER)]
    bad = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    assert not bad, bad[:3]


def test_documents_round_trip(spark, tmp_path):
    texts = made_up_texts()[:200] + [None, "", "word " * 300_000]
    rows = [(i * 3 - 50, t, "clash", b"clash") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids binary").repartition(4)
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.tokenized_documents(spark, str(tmp_path), TOKENIZER).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(got) == len(rows)
    for doc_id, text, *_ in sorted(rows):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_single_documents_and_a_foreign_dictionary(spark, tmp_path):
    texts = spark.range(500).select(F.col("id").alias("doc_id"), F.format_string("the %d cats sat on %d mats", "id", "id").alias("text"))
    ids = token_ids.encode_texts(texts, TOKENIZER)
    dictionary = token_files.train_dictionary(ids)
    assert dictionary.data
    path = f"{tmp_path}/files"
    token_files.write_token_files(ids.orderBy("doc_id"), path, dictionary)
    want = {r["doc_id"]: bytes(r["ids"]) for r in ids.collect()}
    assert token_files.read_document(path, 321) == want[321] and token_files.read_document(path, 9999) is None
    files = token_files.TokenFiles(path)
    files.dictionary = token_files.Dictionary(b"another")
    with pytest.raises(ValueError, match="another dictionary"):
        files.open(files.files[0][0])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.tokenized_documents(spark, str(tmp_path), TOKENIZER).count() == 0
