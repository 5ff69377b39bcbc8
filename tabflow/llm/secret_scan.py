"""Credentials in text: patterns, confirmed by structure where the text encodes something.

Three patterns find what looks like a credential: an assignment to a secret's
name, a cloud access key id, and a long hexadecimal run.  Beyond those, every
base64 or hexadecimal candidate is decoded and reported only if the bytes parse:
as a DER key, whose nested lengths must add up, as an OpenSSH key, or as a signed
token, whose header must be JSON that names an algorithm.  Long candidates may go on over
several lines, and may also hold a text in which one of these is found.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tabflow.sources import read_table

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

#: Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
PARSED_KINDS = ("signed_token", "pem_key", "der_key", "openssh_key", "encoded_secret")
KINDS = PATTERN_KINDS + PARSED_KINDS

_LONG_HEX = re.compile(r"[0-9a-f]{%d,}" % LEAST_HEX)
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(ey[A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
#: Line ends as string literals write them, and what else a backslash stands before in them.
_ESCAPE = r"\\++(?:[nrt/\s]|u000[aAdD])"
_PEM = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----"
    rf"((?:(?:\s|{_ESCAPE})*+[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+)*+)"  # headers, as in encrypted keys
    rf"((?:[A-Za-z0-9+/=\s]++|{_ESCAPE})*+)(?:-----END \1-----)?")
_ESCAPED = re.compile(r"\\+(?:[nrt]|u000[aAdD])?")
#: A DER sequence always starts with M in base64.  The first letter comes before the look at what
#: precedes it, which makes the search fast.
_BASE64 = re.compile(
    r"[Mb](?:(?<![A-Za-z0-9+/_-].)|(?<=\\[nrt].))(?:(?<=M)|3BlbnNzaC)[A-Za-z0-9+/_-]{30,}={0,2}")
#: Long base64 text: full lines, and what may be the last one.
_LINE = r"[A-Za-z0-9+/_-]{60,}+={0,2}"
_LONG_BASE64 = re.compile(
    rf"(?<![A-Za-z0-9+/_-]){_LINE}(?:(?:\s|{_ESCAPE})++{_LINE})*+(?P<last>(?:\s|{_ESCAPE})++[A-Za-z0-9+/_-]++={{0,2}})?")
_ANY_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{46,}")

#: Starts of the object ids of PKCS #5 and PKCS #12 encryption; digests have the same layout as encrypted keys.
PASSWORD_CIPHERS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

SPANS = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()),
]))


class Span(NamedTuple):
    """A finding: its kind and place in code points, the end exclusive."""

    kind: str
    start: int
    end: int


def _decoded(text: str) -> bytes:
    """Bytes of a base64 text in either alphabet, white space and padding optional; empty if invalid."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of consecutive DER elements; None unless their lengths fill ``data``."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            n = length & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            length, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + length > len(data):
            return None
        items.append((tag, data[at:at + length]))
        at += length
    return items


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one sequence laid out like a private or public key.

    Private keys start with a version number, followed by an integer, an
    algorithm sequence or a key string; public keys hold an algorithm sequence
    and a bit string, or two integers.  Encrypted private keys hold a sequence that
    names a password-based cipher and a string.
    """
    outer = _der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_items(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] == 0x02:
        if len(inner[0][1]) == 1 and inner[0][1][0] <= 3:
            return tags[1] in (0x02, 0x04) or (
                tags[1] == 0x30 and len(tags) > 2 and tags[2] == 0x04 and _names_algorithm(inner[1][1]))
        return tags == [0x02, 0x02] and len(inner[0][1]) >= 64
    if tags == [0x30, 0x04]:
        cipher = _der_items(inner[0][1])
        return bool(cipher) and cipher[0][0] == 0x06 and cipher[0][1].startswith(PASSWORD_CIPHERS)
    return tags == [0x30, 0x03] and _names_algorithm(inner[0][1])


def _names_algorithm(sequence: bytes) -> bool:
    items = _der_items(sequence)
    return bool(items) and items[0][0] == 0x06


def is_openssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key: the magic, then strings with lengths that fit."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):  # cipher, key derivation, its options
        length = int.from_bytes(data[at:at + 4], "big")
        at += 4 + length
        if at > len(data):
            return False
    return at + 4 <= len(data)


def is_signed_token(header: str) -> bool:
    """Whether a token's first part is a JSON object that names its algorithm."""
    try:
        fields = json.loads(_decoded(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def pattern_spans(text: str) -> list[Span]:
    """Findings of the three patterns; matches that are too short are passed over."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= LEAST_ACCESS]
    # A run is as long as it gets, so asking for the length at once finds the same runs as HEX.
    found += [Span("hex", *m.span()) for m in _LONG_HEX.finditer(text)]
    return found


def _content(data: bytes) -> str | None:
    """The kind of secret that decoded bytes are."""
    if is_der_key(data):
        return "der_key"
    if is_openssh_key(data):
        return "openssh_key"
    return "encoded_secret" if data.isascii() and parsed_spans(data.decode(), whole=False) else None


def parsed_spans(text: str, whole: bool = True) -> list[Span]:
    """Findings whose decoded bytes have the structure of a key or a signed token.

    In a ``whole`` text, long base64 candidates may also encode a text with findings.
    """
    found = []
    if "ey" in text:
        found += [Span("signed_token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[1])]
    if "-----BEGIN " in text:
        for m in _PEM.finditer(text):
            data = _decoded(_ESCAPED.sub("", m[3]))
            # The bytes of a key that its headers call encrypted have no structure but whole cipher blocks.
            encrypted = "ENCRYPTED" in m[2] and len(data) >= 16 and len(data) % 8 == 0
            if encrypted or is_der_key(data) or is_openssh_key(data):
                found.append(Span("pem_key", *m.span()))
    taken = [(s.start, s.end) for s in found]
    for m in _LONG_BASE64.finditer(text) if whole else ():
        if any(a < m.end() and m.start() < b for a, b in taken):
            continue
        bodies = {end: _ESCAPED.sub("", text[m.start():end]) for end in (m.end(), m.start("last")) if end > 0}
        # A word of the text behind a key may look like its last line, but rarely completes it.
        for end in sorted(bodies, key=lambda e: (len("".join(bodies[e].split())) % 4 > 0, -e)):
            kind = _content(_decoded(bodies[end]))
            if kind:
                found.append(Span(kind, m.start(), end))
                taken.append((m.start(), end))
                break
    for pattern, decode in ((_BASE64, _decoded), (_ANY_HEX, _unhexed)):
        for m in pattern.finditer(text):
            if any(a <= m.start() < b for a, b in taken):
                continue
            data = decode(m[0])
            kind = "der_key" if is_der_key(data) else "openssh_key" if is_openssh_key(data) else None
            if kind:
                found.append(Span(kind, *m.span()))
    return found


def _unhexed(text: str) -> bytes:
    return bytes.fromhex(text) if len(text) % 2 == 0 else b""


def secret_spans(text: str | None) -> list[Span]:
    """All findings in one text, by start, then kind."""
    if not text:
        return []
    return sorted(pattern_spans(text) + parsed_spans(text), key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(text: Column) -> Column:
    """Findings of each text as an array of ``(kind, start, end)``; empty for NULL.

    Places are in code points.  Spans of different kinds may overlap.
    """

    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in secret_spans(t)] for t in texts], dtype=object)

    return F.pandas_udf(spans, SPANS)(text)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every finding replaced by ``[kind]``; overlapping ones are replaced together."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at:span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the credentials in a text column by the name of their kind.

    Texts without findings, NULL included, and all other columns are unchanged.
    """

    def clean(texts: pd.Series) -> pd.Series:
        found = ((t, secret_spans(t)) for t in texts)
        return pd.Series([masked(t, spans) if spans else t for t, spans in found], dtype=object)

    return docs.withColumn(text, F.pandas_udf(clean, StringType())(F.col(f"`{text}`")))


@F.pandas_udf(StructType([
    StructField("n_assign", IntegerType()), StructField("n_access", IntegerType()),
    StructField("n_hex", IntegerType()), StructField("base_sha256", StringType()),
    StructField("spans", StringType()),
]))
def _digest(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = secret_spans(text)
        base = [s for s in spans if s.kind in PATTERN_KINDS]
        count = [sum(s.kind == kind for s in base) for kind in PATTERN_KINDS]
        rows.append((*count, sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document.

    Returns ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``: how
    often each pattern is found, a digest of those places, and all places as
    ``kind:start:end`` joined by commas.
    """
    docs = read_table(spark, data_dir, "documents")
    counts = ("n_assign", "n_access", "n_hex")
    return docs.select("doc_id", _digest("text").alias("found")).select(
        "doc_id", *[F.col(f"found.{c}").cast("bigint").alias(c) for c in counts],
        "found.base_sha256", "found.spans")
