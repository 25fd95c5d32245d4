import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelhouse.llm import repair


def test_any_stretch_of_a_shard_decodes():
    rng = np.random.default_rng(3)
    for case in range(300):
        few = rng.integers(1, 12)
        ids = rng.integers(0, few, rng.integers(0, 400)).astype(np.uint32)
        if case % 3 == 0:
            ids = np.tile(ids[:rng.integers(1, 9)], 60) if len(ids) else ids
        sequence, rules, lengths = (x.astype("<u4") for x in repair.compress(ids, 12))
        assert len(sequence) <= len(ids)
        shard = repair.Shard(sequence.tobytes(), rules.tobytes(), lengths.tobytes(), 12)
        assert shard.ids(0, len(ids)).tolist() == ids.tolist()
        for _ in range(5):
            a, b = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
            assert shard.ids(a, b).tolist() == ids[a:b].tolist()


def test_repeated_phrases_get_short():
    ids = np.tile(np.arange(8, dtype=np.uint32), 1000)
    sequence, rules, lengths = repair.compress(ids, 8)
    assert len(sequence) + len(rules) < 60 and lengths.max() >= 128


@pytest.mark.parametrize("shard_text", [1 << 22, 20_000])
def test_files_hold_all_documents_in_order(spark, sf001, monkeypatch, shard_text):
    monkeypatch.setattr(repair, "SHARD_TEXT", shard_text)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect())
    got = {r.doc_id: r for r in repair.write_and_read_corpus(spark, sf001).collect()}
    start = 0
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], dtype="<u4")
        assert tuple(got.pop(doc_id)) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got


def test_odd_rows(spark, tmp_path):
    vocabulary = repair.default_vocabulary()
    docs = spark.createDataFrame([(None, "a"), (3, None), (3, None), (1, "a b", )], "doc_id long, text string")
    for n, table in enumerate((docs, docs.limit(0))):
        repair.write_shards(table, str(tmp_path / str(n)), vocabulary)
        got = repair.read_shards(spark, str(tmp_path / str(n)), vocabulary).orderBy("start").collect()
        assert [(r.doc_id, r.start, len(r.ids) // 4) for r in got] == (
            [] if n else [(None, 0, 2), (1, 2, 3), (3, 5, 1), (3, 6, 1)])
