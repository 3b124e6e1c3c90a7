"""Encoding by distinct pieces gives the ids of the tokenizer library, and decoding gives the texts back."""

import os
import random

import numpy as np
import pytest
import tiktoken

from malthouse.llm.bpe import SPLIT_PATTERN, decode_tokens, encode_texts, read_ranks


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def made_up_texts():
    """Made-up texts with every kind of white space, scripts, contractions and special-looking strings."""
    rng = random.Random(0)
    parts = ["it's", " ", "  ", "\n", " \n ", "\t", " ", " ", "été", "日本語", "🙂", "don't", "<|endoftext|>", "12", "3.5", "a", "Zoo", "''", "'", "é", "\x00", "\r\n", "ΣΑΣ"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    return [None, "", " ", "   ", "\n", "x" * 5000, "word " * 30_000, *texts]


@pytest.mark.parametrize("block_bytes", [8 << 20, 500])
def test_ids_and_round_trip(spark, rank_file, block_bytes):
    rows = [(i, t, 1, "x") for i, t in enumerate(made_up_texts())]
    rows += [rows[20], (None, "no id", 2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, block int, ids string").repartition(3)
    found = decode_tokens(encode_texts(docs, rank_file, block_bytes=block_bytes), rank_file).collect()
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    want = [(i, whole.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)


def test_empty_table_and_null_ids(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert encode_texts(docs, rank_file).count() == 0
    assert decode_tokens(spark.createDataFrame([(None,)], "ids binary"), rank_file).first().decoded is None
