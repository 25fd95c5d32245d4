import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from reelhouse.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'", "'s", "'ll", "s", " ", "  ", "\n", "\t", "\xa0", "a", "the", " the", "12", "!", "!!",
         "é", "日本", "😀", "<|endoftext|>", "<|", "—", " ", "ing", "\r\n", "ñ", "٣"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_joined_halves_equal_one_pass(tokenizer):
    codec = bpe.encoding(bpe.pack_vocabulary(PATH))
    rng = random.Random(3)
    for case in range(20000):
        few = rng.sample(PARTS, rng.randint(1, 6))
        text = "".join(rng.choice(few) for _ in range(rng.randint(0, 120)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode_text(codec, text, leaf=rng.choice([4, 9, 30])).tolist() == want, text


def test_documents_with_long_unsplit_text(spark, tokenizer):
    texts = {1: None, 2: "", 3: "plain text", 4: "x" * 900 + "日本" * 500, 5: "aé!" * 700,
             6: "word " * 400, 7: "<|endoftext|>" * 90}
    rows = [(i, t, "other") for i, t in texts.items()] + [(5, texts[5], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    vocabulary = bpe.pack_vocabulary(PATH)
    encoded = bpe.encode_documents(docs, vocabulary, piece_chars=100)
    got = bpe.decode_documents(encoded, vocabulary).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 4, 5, 5, 6, 7]
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_round_trip_digests(spark, sf001, tokenizer):
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = bpe.encode_round_trip(spark, sf001).collect()
    assert len(got) == len(text)
    for row in got:
        ids = tokenizer.encode(text[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vocabulary = bpe.pack_vocabulary(PATH)
    assert bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary).count() == 0
