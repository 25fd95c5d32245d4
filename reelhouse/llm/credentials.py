"""Finds credentials in texts: by their look, and by what decoding them reveals.

Three kinds are told by their look alone:

- ``assign``: a value assigned to a name like password, token or api_key,
- ``access``: cloud access key ids, which begin with AKIA,
- ``hex``: long strings of lower-case hexadecimal digits.

Long base64 and hexadecimal strings are common in crawled pages: images, hashes, fonts. They
are decoded, and reported only if the bytes have the structure of a credential:

- ``key``: a private key in DER, the format inside PEM files. The lengths of all nested
  elements must fill their parents exactly, and the elements must be those of an RSA, DSA, elliptic-curve,
  PKCS #8 or encrypted PKCS #8 key. Public keys and certificates are no secrets.
- ``ssh``: an OpenSSH private key, whose length-prefixed fields must fit as well.
- ``jwt``: a signed token: a JSON header that names the algorithm, a payload, and a
  signature as long as this algorithm makes it.

Keys may be broken into lines, also by a written ``\\n`` as in JSON files, and may be encoded twice.
A pattern match on whole Arrow columns picks the texts worth a closer look.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text import id_and_text, read_table, small_batches

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "key", "ssh", "jwt"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_VALUE = 6      # characters of an assigned value

LINE_END = r"(?:\r?\n|\\r\\n|\\n)"
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/]{60,76}" + LINE_END +
                    r")+[A-Za-z0-9+/]{1,76}|[A-Za-z0-9+/_-]{40,})={0,2}")
ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{80,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")

# Texts without any of these have nothing to report.
WORTH_A_LOOK = (r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
                r"|[0-9A-Fa-f]{80}|[A-Za-z0-9+/_-]{40}|ey[A-Za-z0-9_-]{8}")

INTEGER, BITS, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))  # PKCS #5, #12

# Bytes of a signature, by the algorithm named in the header.
SIGNATURE_BYTES = {"HS256": {32}, "HS384": {48}, "HS512": {64}, "ES256": {64}, "ES256K": {64},
                   "ES384": {96}, "ES512": {132}, "EdDSA": {64, 114}}
RSA_BYTES = range(128, 1025)


def der_element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag and content bounds of the element at ``at``; None if it doesn't fit before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end:
            return None
        size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if size < 0x80:      # a short length in the long form
            return None
    return (tag, at, at + size) if at + size <= end else None


def der_children(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``data[at:end]`` exactly, or None."""
    found = []
    while at < end:
        element = der_element(data, at, end)
        if element is None or len(found) > 16:
            return None
        found.append(element)
        at = element[2]
    return found


def private_key_bytes(data: bytes) -> int:
    """Length of the DER private key that ``data`` begins with; 0 if there is none."""
    outer = der_element(data, 0, len(data))
    if outer is None or outer[0] != SEQUENCE:
        return 0
    parts = der_children(data, *outer[1:])
    if not parts:
        return 0
    tags = [tag for tag, _, _ in parts]

    def algorithm(part: tuple[int, int, int]) -> bytes:
        inner = der_children(data, *part[1:]) if part[0] == SEQUENCE else None
        return data[inner[0][1]:inner[0][2]] if inner and inner[0][0] == OBJECT_ID else b""

    version = int.from_bytes(data[parts[0][1]:parts[0][2]], "big") if tags[0] == INTEGER else None
    known = ((version in (0, 1) and tags[:9] == [INTEGER] * 9 and len(tags) <= 10)             # RSA
             or (version == 0 and tags == [INTEGER] * 6)                                       # DSA
             or (version == 1 and tags[:2] == [INTEGER, OCTETS] and set(tags[2:]) <= {0xA0, 0xA1})  # curve
             or (version in (0, 1) and tags[1:3] == [SEQUENCE, OCTETS] and algorithm(parts[1]))  # PKCS #8
             or (tags == [SEQUENCE, OCTETS] and algorithm(parts[0]).startswith(PASSWORD_BASED)))
    return outer[2] if known else 0


def ssh_key_bytes(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` begins with; 0 if there is none."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return 0
    at = len(magic)

    def field() -> bool:
        nonlocal at
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 + size
        return at <= len(data)

    if not (field() and field() and field()):     # cipher, key derivation, its options
        return 0
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    # One public part for each key, then the private parts together.
    return at if 1 <= keys <= 16 and all(field() for _ in range(keys + 1)) else 0


def from_base64(text: str) -> bytes:
    """Decode either base64 alphabet with or without padding; empty if it can't be."""
    text = text.rstrip("=")
    text = text[:-1] if len(text) % 4 == 1 else text
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None,
                                validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(header: str, signature: str) -> bool:
    try:
        fields = json.loads(from_base64(header))
    except (ValueError, RecursionError):
        return False
    name = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(name, str):
        return False
    lengths = RSA_BYTES if name[:2] in ("RS", "PS") else SIGNATURE_BYTES.get(name, ())
    return len(from_base64(signature)) in lengths


def structure_of(data: bytes, depth: int) -> tuple[str, int] | None:
    """Kind of credential that decoded bytes hold, and how many of the bytes it takes."""
    if size := private_key_bytes(data):
        return "key", size
    if size := ssh_key_bytes(data):
        return "ssh", size
    if depth and data.isascii():     # text that was encoded once more
        inner = confirmed(data.decode("ascii"), depth - 1)
        if inner:
            return inner[0][0], len(data)
    return None


def confirmed(text: str, depth: int = 1) -> list[tuple[str, int, int]]:
    """Kind, start and end of every encoded credential whose structure holds."""
    found = [("jwt", m.start(), m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[1], m[3])]
    for m in BASE64.finditer(text):
        breaks = [(b.start(), b.end()) for b in re.finditer(LINE_END, m[0])]
        known = structure_of(from_base64(re.sub(LINE_END, "", m[0])), depth)
        if known:
            end = -(-known[1] * 4 // 3)     # characters that hold these bytes, line ends apart
            for start, stop in breaks:
                end += stop - start if start < end else 0
            padding = len(m[0]) - end
            found.append((known[0], m.start(), m.start() + end + (padding if m[0][end:] in ("=", "==") else 0)))
    for m in ANY_HEX.finditer(text):
        known = structure_of(bytes.fromhex(m[0][:len(m[0]) // 2 * 2]), depth)
        if known:
            found.append((known[0], m.start(), m.start() + 2 * known[1]))
    return found


def spans_in(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of all credentials, in order of start, then kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found + confirmed(text), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_credentials(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text: ``kind``, ``start`` and ``end`` in
    characters, end exclusive. Spans of different kinds may overlap.

    NULL and empty texts have no spans; repeated rows give repeated results; a NULL
    ``doc_id`` stays NULL; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = batch.column("text")
            look = pc.match_substring_regex(texts, WORTH_A_LOOK).to_pylist()
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in spans_in(texts[i].as_py())] if worth else []
                     for i, worth in enumerate(look)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "spans": pa.array(spans, pa.list_(span))})

    return id_and_text(documents).mapInArrow(
        scan, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def scan_documents(spark: SparkSession, source: str) -> DataFrame:
    """Credentials in all documents: counts by kind, all spans as text, and a digest of
    those told by their look, for comparing runs."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = find_credentials(read_table(spark, source, "documents"))
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(written(F.filter("spans", lambda s: s.kind.isin(BASE_KINDS))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
