"""Byte-level BPE encoding and decoding of whole texts, however long.

A text is encoded as a tree: halves are encoded on their own, then joined. A join
re-encodes a window of tokens around the cut and widens it until the window's first and
last tokens are the ones the two halves already had there; from that point on both sides
agree, so the joined ids are exactly those of encoding the text in one go. (A BPE
sequence is right if and only if each adjacent pair of tokens re-encodes to itself, and
every pair of the joined sequence lies in a part that was encoded as one.)
"""

from __future__ import annotations

import base64
import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import id_and_text, read_table, small_batches

# How byte-level BPE files split text before merging, and how white space is told there.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
WHITE_SPACE = frozenset("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                        "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
LEAF_CHARS = 1 << 13    # longest text encoded in one go
PIECE_CHARS = 1 << 16   # longest text encoded in one task
FIRST_WINDOW = 8        # tokens on each side of a join at first


def pack_vocabulary(path: str) -> bytes:
    """Read a tokenizer file (on the driver) and pack what encoding needs.

    The file must hold a byte-level BPE model whose ids follow the order of its merges.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level files write each byte as a printable character: printable Latin-1
    # characters stand for themselves, the other bytes follow from U+0100 on.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))]
              for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids do not follow the order of the merges")
    ranks = {base64.b64encode(bytes(byte_of[c] for c in token)).decode(): i
             for token, i in vocabulary.items() if token not in special}
    return zlib.compress(json.dumps([ranks, special]).encode())


class Codec:
    """Encoder and decoder of texts that are short enough to be handled in one go."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, special_tokens=special,
                                     mergeable_ranks=ranks)
        self.special = list(special)
        self.size = self.bpe.n_vocab

    def encode(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bpe.decode_bytes(ids.tolist())


@functools.lru_cache(maxsize=2)
def encoding(packed: bytes) -> Codec:
    """The codec for a packed vocabulary, built once in each Python worker."""
    ranks, special = json.loads(zlib.decompress(packed))
    return Codec({base64.b64decode(t): i for t, i in ranks.items()}, special)


def cut_point(codec: Codec, text: str, middle: int, reach: int) -> int:
    """Where to cut a text near ``middle``: before white space that follows other text, a
    place where encoding always splits, or else anywhere but inside a special token."""
    for at in range(middle, max(1, middle - reach), -1):
        if text[at] in WHITE_SPACE and text[at - 1] not in WHITE_SPACE:
            return at
    for token in codec.special:
        begin = text.find(token, max(0, middle - len(token) + 1), middle + len(token) - 1)
        if 0 < begin < middle:
            return begin
    return middle


def join_ids(codec: Codec, left: str, left_ids: np.ndarray,
             right: str, right_ids: np.ndarray) -> np.ndarray:
    """Ids of ``left + right`` from the ids of both parts."""
    if not left or not right or (right[0] in WHITE_SPACE and left[-1] not in WHITE_SPACE):
        return np.concatenate([left_ids, right_ids])
    width = FIRST_WINDOW
    while width < max(len(left_ids), len(right_ids)):
        # Whole tokens on both sides; a window may not begin or end inside a character.
        before = codec.decode(left_ids[-width:])
        after = codec.decode(right_ids[:width])
        from_start, to_end = width >= len(left_ids), width >= len(right_ids)
        try:
            window = (before + after).decode("utf-8")
        except UnicodeDecodeError:
            width += 1
            continue
        if not to_end and window[-1] in WHITE_SPACE:  # its split depends on what follows
            width += 1
            continue
        ids = codec.encode(window)
        if ((from_start or ids[0] == left_ids[-width])
                and (to_end or ids[-1] == right_ids[width - 1])):
            return np.concatenate([left_ids[:-width] if not from_start else left_ids[:0],
                                   ids, right_ids[width:]])
        width *= 2
    return codec.encode(left + right)


def encode_text(codec: Codec, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
    """Ids of a text, its halves encoded first when it is longer than ``leaf``."""
    if len(text) <= leaf:
        return codec.encode(text)
    at = cut_point(codec, text, len(text) // 2, leaf // 4)
    left, right = text[:at], text[at:]
    return join_ids(codec, left, encode_text(codec, left, leaf),
                    right, encode_text(codec, right, leaf))


def join_pieces(codec: Codec, texts: list[str], ids: list[np.ndarray]) -> np.ndarray:
    """Join neighbouring pieces pair by pair until one is left."""
    while len(texts) > 1:
        ids = [join_ids(codec, texts[k], ids[k], texts[k + 1], ids[k + 1])
               if k + 1 < len(texts) else ids[k] for k in range(0, len(texts), 2)]
        texts = ["".join(texts[k:k + 2]) for k in range(0, len(texts), 2)]
    return ids[0]


def id_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode_documents(documents: DataFrame, vocabulary: bytes,
                     piece_chars: int = PIECE_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text.

    A text longer than ``piece_chars`` is cut into pieces that different tasks encode;
    its pieces then meet again by document to be joined. NULL and empty texts have no
    ids; repeated rows give repeated results; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    texts = id_and_text(documents)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in small_batches(batches, "text"):
            ids = [encode_text(codec, t) for t in batch.column("text").to_pylist()]
            kept = {n: batch.column(n) for n in batch.schema.names
                    if n != "text" or "piece" in batch.schema.names}   # pieces are joined later
            yield pa.RecordBatch.from_pydict(kept | {"ids": id_lists(ids)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in small_batches(batches, "text", 1 << 20):
            rows = {"doc_id": [], "row_hash": [], "piece": [], "text": []}
            for doc_id, row_hash, text in zip(*(batch.column(n).to_pylist()
                                                for n in ("doc_id", "row_hash", "text"))):
                piece = 0
                while text:
                    at = (cut_point(codec, text, piece_chars, piece_chars // 4)
                          if len(text) > piece_chars else len(text))
                    for name, value in zip(rows, (doc_id, row_hash, piece, text[:at])):
                        rows[name].append(value)
                    text, piece = text[at:], piece + 1
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(
                [("doc_id", pa.int64()), ("row_hash", pa.int64()), ("piece", pa.int32()),
                 ("text", pa.string())]))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        codec = encoding(shared.value)
        copies = int((group["piece"] == 0).sum())
        group = group.drop_duplicates("piece").sort_values("piece")
        ids = join_pieces(codec, list(group["text"]),
                          [np.asarray(x, dtype=np.uint32) for x in group["ids"]])
        return pd.DataFrame({"doc_id": [group["doc_id"].iloc[0]] * copies,
                             "ids": [ids.astype(np.int32)] * copies})

    long = F.length("text") > piece_chars
    short_ids = texts.where(~long).mapInArrow(encode, "doc_id bigint, ids array<int>")
    long_ids = (texts.where(long).withColumn("row_hash", F.xxhash64("text"))
                .mapInArrow(cut, "doc_id bigint, row_hash bigint, piece int, text string")
                .repartition("doc_id", "row_hash", "piece")
                .mapInArrow(encode, "doc_id bigint, row_hash bigint, piece int, text string, "
                                    "ids array<int>")
                .groupBy("doc_id", "row_hash").applyInPandas(join, "doc_id bigint, ids array<int>"))
    return short_ids.unionByName(long_ids)


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``: the text that each row's ``ids`` stand for, special tokens
    included; bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(shared.value)
        for batch in small_batches(batches, "ids"):
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum(
                [0, *ids.value_lengths().to_pylist()])
            texts = [codec.decode(flat[a:b]).decode("utf-8", "replace")
                     for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": ids,
                                              "decoded": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id bigint, ids array<int>, decoded string")


def default_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary at ``path``, by default the 50k byte-level file in TOKENIZER_DIR."""
    return pack_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"],
                                                "byte_bpe_50k.json"))


def encode_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document; digests of ids and text show both exactly.

    ``n_tokens``, ``ids_sha256`` over the decimal ids joined by commas, and
    ``decoded_sha256`` over the decoded text.
    """
    vocabulary = default_vocabulary()
    encoded = encode_documents(read_table(spark, source, "documents"), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
