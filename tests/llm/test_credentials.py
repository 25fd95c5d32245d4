"""All keys, tokens and passwords here are made up for the tests."""

import base64
import hashlib
import hmac
import json
import random
import re

from reelhouse.llm import credentials


def der(tag, content):
    size = len(content)
    head = bytes([size]) if size < 128 else (lambda n: bytes([0x80 + len(n)]) + n)(size.to_bytes((size.bit_length() + 7) // 8, "big"))
    return bytes([tag]) + head + content


def number(value):
    return der(2, value.to_bytes(value.bit_length() // 8 + 1, "big"))


RNG = random.Random(4)
RSA = der(0x30, number(0) + b"".join(number(RNG.getrandbits(bits)) for bits in (512, 17, 510, 256, 256, 255, 254, 256)))
CURVE = der(0x30, number(1) + der(4, RNG.randbytes(32)) + der(0xA0, der(6, bytes.fromhex("2a8648ce3d030107"))))
WRAPPED = der(0x30, number(0) + der(0x30, der(6, bytes.fromhex("2a864886f70d010101")) + der(5, b"")) + der(4, RSA))
PUBLIC = der(0x30, der(0x30, der(6, bytes.fromhex("2a864886f70d010101")) + der(5, b"")) + der(3, b"\0" + RNG.randbytes(90)))
SSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + (1).to_bytes(4, "big") + b"".join(
    len(x).to_bytes(4, "big") + x for x in (RNG.randbytes(51), RNG.randbytes(136)))


def plain(data):
    return base64.b64encode(data).decode()


def lines(data, end="\n", width=64):
    text = plain(data)
    return end.join(text[i:i + width] for i in range(0, len(text), width))


def token(header, size=32):
    parts = [base64.urlsafe_b64encode(json.dumps(p).encode()).rstrip(b"=") for p in (header, {"sub": "made-up"})]
    signature = hmac.new(b"made-up", b".".join(parts), "sha512").digest()[:size]
    return b".".join([*parts, base64.urlsafe_b64encode(signature).rstrip(b"=")]).decode()


def confirmed(text):
    return [(kind, text[a:b]) for kind, a, b in credentials.spans_in(text) if kind not in credentials.BASE_KINDS]


def test_structures_are_confirmed_whole():
    for kind, data in (("key", RSA), ("key", CURVE), ("key", WRAPPED), ("ssh", SSH)):
        for written in (plain(data), lines(data), lines(data, "\r\n"), lines(data, "\\n", 70), data.hex(), data.hex().upper()):
            assert confirmed(f"é text\n{written}\n-----END") == [(kind, written)]
        twice = plain(f"-----BEGIN PRIVATE KEY-----\n{lines(data)}\n-----END PRIVATE KEY-----\n".encode())
        assert confirmed(f"data: {twice}") == [(kind, twice)]
    for good in (token({"alg": "HS256"}), token({"typ": "JWT", "alg": "ES256"}, 64)):
        assert confirmed(f"Bearer {good}, é") == [("jwt", good)]


def test_other_encoded_data_is_left_alone():
    broken = RSA[:40] + bytes([RSA[40] ^ 1]) + RSA[41:]
    shifted = RSA[:7] + b"\x21" + RSA[8:]
    for data in (PUBLIC, RNG.randbytes(300), shifted, RSA[:-3], SSH[:-5], b"plain text, encoded " * 9, b""):
        assert confirmed(f"x {plain(data)} y {data.hex()} z") == []
    assert confirmed(plain(broken))        # a wrong digit inside a number changes no length
    for bad in (token({"alg": "none"}), token({"alg": "HS256"}, 31), token({"kid": "a"}), token(["alg"]), "eyJhbGciOi.a.b"):
        assert confirmed(f" {bad} ") == []


def base_by_definition(text):
    """Every match of the three plain patterns, short ones dropped afterwards."""
    found = []
    letters = lambda word: "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)
    names = "|".join(map(letters, ("password", "passwd", "secret", "token", "api_?key")))
    for order, (kind, pattern, group, least) in enumerate((
            ("assign", f"({names})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24))):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(s for _, _, s in sorted(found))


def test_counts_and_digests_of_all_documents(spark, tmp_path):
    pieces = ["password", "PassWd", "ſecret", "secret", "toKen", "toKen", "api_key", "apikey", "=", ":", " ", '"', "'", "abcdef",
              "0123456789ab", "AKIA", "ABCDEFGH12345678", "é", "\n", "x", "==", "-", "tok", token({"alg": "HS256"}), plain(CURVE)]
    texts = [None, "", "token: secret=abcdef1", "secret=token:abcdef", "x" * 300_000 + " token=abcdef"]
    texts += ["".join(RNG.choices(pieces, k=RNG.randrange(1, 25))) for _ in range(3000)]
    rows = [(None if i == 7 else i, t, "s") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, spans string").write.parquet(str(tmp_path / "documents.parquet"))
    got = credentials.scan_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        want = base_by_definition(texts[7 if r.doc_id is None else r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(want.count(k) for k in ("assign", "access", "hex"))
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))
    assert any("jwt" in r.spans for r in got) and any("key" in r.spans for r in got)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert credentials.find_credentials(docs.limit(0)).count() == 0
